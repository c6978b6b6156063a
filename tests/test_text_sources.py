import gzip
import os
import zipfile
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from ascentry.operators.stations import restrict_to_roster
from ascentry.plans.roster import build_roster
from ascentry.schemas import ARCHIVE_FILES_SCHEMA
from ascentry.session import overridden
from ascentry.sources import archive
from ascentry.sources.dataset import Dataset
from ascentry.sources.downloads import read_station_files, write_station_files
from ascentry.sources.lines import read_numbered_lines
from ascentry.sources.pieces import MAX_LINE_BYTES, split_large_texts
from ascentry.sources.roster import read_roster, read_roster_lines
from tests.support import assert_tables_equal, collect_sorted, create_df, utc
from tests.texts import header_line, inventory_line, level_line


def test_line_numbers_are_consecutive_across_partitions_and_files(spark, tmp_path):
    lines = [f"line {n}" for n in range(1, 1501)]
    (tmp_path / "a.txt").write_bytes("\r\n".join(lines[:1000]).encode())
    (tmp_path / "b.txt").write_text("\n".join(lines[1000:]) + "\n")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert collect_sorted(read_numbered_lines(spark, str(tmp_path))) == list(
            enumerate(lines, 1)
        )


def test_roster_handles_comments_whitespace_and_duplicates(spark, tmp_path):
    (tmp_path / "roster.txt").write_text(
        "# note\n\n USM00000001\t\r\nUSM00000001\n  # x\n"
    )
    roster_df = read_roster(spark, str(tmp_path / "roster.txt"))
    assert collect_sorted(roster_df) == [("# x",), ("USM00000001",), ("USM00000001",)]
    levels_df = create_df(spark, [("USM00000001",), ("usm00000001",)])
    assert collect_sorted(restrict_to_roster(levels_df, roster_df), "station") == [
        ("USM00000001",)
    ]


def test_build_roster_overwrites_existing_roster(spark, tmp_path):
    end_years = {
        "USM1": 2025,
        "USM2": 2024,
        "CAM3": 2024,
        "RQM4": 2025,
        "USM5": 2026,
        "CAM6": 2025,
    }
    inventory_path = tmp_path / "inventory.txt"
    roster_path = str(tmp_path / "roster")
    inventory_path.write_text(
        "\n".join(inventory_line(s, end_year=year) for s, year in end_years.items())
    )
    build_roster(spark, str(inventory_path), roster_path)
    assert collect_sorted(read_roster_lines(spark, roster_path)) == [("RQM4",)]
    build_roster(
        spark,
        str(inventory_path),
        roster_path,
        prefixes=["CA", "US"],
        year=2024,
        skip_lines=0,
    )
    assert collect_sorted(read_roster_lines(spark, roster_path)) == [
        ("CAM3",),
        ("USM2",),
    ]


def test_plain_and_gzip_files_are_decoded_and_ordered_by_mtime(spark, tmp_path):
    newer_path = tmp_path / "USM1-data.txt"
    older_path = tmp_path / "USM2-data-beg2025.txt.gz"
    newer_path.write_text(f"{header_line()}\n{level_line(84990)}\n")
    older_path.write_bytes(
        gzip.compress(f"\n{header_line()}\r\n{level_line(t=-8888)}".encode())
    )
    os.utime(newer_path, (2000, 2000))
    os.utime(older_path, (1000, 1000))
    noon = utc("2025-10-01 12:00")
    assert collect_sorted(
        archive.scan_levels(read_station_files(spark, str(tmp_path)))
    ) == [
        (1000 * 10**6, 3, "USM2", noon, 850, 1500, None, None, 5.5, 270),
        (2000 * 10**6, 2, "USM1", noon, 849.9, 1500, 10.5, 7.5, 5.5, 270),
    ]


def test_reads_valid_zip_and_marks_truncated_zip_corrupt(spark, tmp_path):
    valid_zip_path = tmp_path / "USM1-data.txt.zip"
    with zipfile.ZipFile(valid_zip_path, "w", zipfile.ZIP_DEFLATED) as zip_file:
        zip_file.writestr("USM1-data.txt", f"{header_line()}\n{level_line()}\n")
    # Simulate a truncated download.
    (tmp_path / "USM2-data.txt.zip").write_bytes(valid_zip_path.read_bytes()[:60])
    files_df = read_station_files(spark, str(tmp_path))
    outcomes = collect_sorted(archive.validate_files(files_df), "station", "outcome")
    assert outcomes == [("USM1", "ok"), ("USM2", "corrupt")]
    assert collect_sorted(archive.scan_levels(files_df), "station", "t") == [
        ("USM1", 10.5)
    ]


def test_station_files_write_read_round_trip(spark, awkward_data, tmp_path):
    files_df = Dataset(spark, awkward_data).archive_files()
    output_dir = str(tmp_path / "down loads")
    write_station_files(files_df, output_dir)
    has_text = "file_text != ''"
    reloaded_df = read_station_files(spark, output_dir).drop("piece")
    assert collect_sorted(reloaded_df.filter(has_text)) == collect_sorted(
        files_df.filter(has_text)
    )


@pytest.mark.parametrize(
    "data, piece_bytes", [("awkward_data", 40), ("sample_data", 20_000)]
)
def test_chunking_files_does_not_change_results(
    spark, request, tmp_path, data, piece_bytes
):
    files_df = (
        Dataset(spark, request.getfixturevalue(data))
        .archive_files()
        .filter("file_text != ''")
    )
    write_station_files(files_df, str(tmp_path / "down loads"))
    file_chunks_df = read_station_files(
        spark, str(tmp_path / "down loads"), piece_bytes
    )
    table_chunks_df = split_large_texts(files_df, piece_bytes)
    assert min(file_chunks_df.count(), table_chunks_df.count()) > files_df.count()
    scans = (archive.scan_levels, archive.scan_launches, archive.scan_releases)
    for operator in (archive.audit_files, *scans):
        expected = operator(files_df).toArrow()
        for chunks_df in (file_chunks_df, table_chunks_df):
            assert_tables_equal(operator(chunks_df).toArrow(), expected)


def test_header_validation_accepts_only_valid_calendar_dates(spark):
    def get_expected_outcome(*date_parts):
        try:
            return date(*date_parts) and "ok"
        except ValueError:
            return "corrupt"

    years = (0, 1, 1900, 1996, 2000, 2023, 2024, 2100)
    dates = [
        (year, month, day) for year in years for month in range(14) for day in range(33)
    ]
    files = [
        (n, "A", header_line("%04d %02d %02d 12" % ymd)) for n, ymd in enumerate(dates)
    ]
    validated_df = archive.validate_files(create_df(spark, files, ARCHIVE_FILES_SCHEMA))
    assert collect_sorted(validated_df, "file_id", "outcome") == [
        (n, get_expected_outcome(*ymd)) for n, ymd in enumerate(dates)
    ]


def test_large_file_is_corrupt_only_if_it_has_bad_lines(spark, tmp_path):
    # Simulate corruption: A has no header and B is a single oversized line.
    (tmp_path / "A-data.txt").write_text(f"{level_line()}\n" * 2000)
    (tmp_path / "B-data.txt").write_text("x" * 100_000)
    (tmp_path / "C-data.txt").write_text(
        f"{header_line()}\n" + f"{level_line()}\n" * 2000
    )
    chunks_df = read_station_files(spark, str(tmp_path), piece_bytes=1000)
    max_chunk_lengths = dict(
        collect_sorted(chunks_df.groupBy("file_name").agg(F.max(length("file_text"))))
    )
    assert max_chunk_lengths["A-data.txt"] < 1100 > max_chunk_lengths["C-data.txt"]
    assert max_chunk_lengths["B-data.txt"] < 1100 + MAX_LINE_BYTES
    outcomes = collect_sorted(
        archive.validate_files(chunks_df), "station", "outcome", "bad_lines"
    )
    assert outcomes == [("A", "corrupt", 2000), ("B", "corrupt", 1), ("C", "ok", 0)]
    levels = collect_sorted(archive.scan_levels(chunks_df), "station", "line_no")
    assert levels == [("C", line_no) for line_no in range(2, 2002)]
