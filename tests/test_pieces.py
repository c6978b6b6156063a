"""Station files must parse the same regardless of file or chunk size. All files are synthetic."""

import gzip
import io
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from ascentry.operators.cleaning import IngestRange
from ascentry.plans import ingest
from ascentry.schemas import ARCHIVE_FILES_SCHEMA
from ascentry.sources import archive, pieces
from ascentry.sources.downloads import read_station_files, watch_station_files
from ascentry.sources.pieces import MAX_LINE_BYTES
from ascentry.streaming import loading
from ascentry.streaming.feeds import Schedule
from tests.installation import RUN_END
from tests.support import collect_sorted, create_df, get_physical_plan, utc
from tests.texts import header_line, level_line

LEVEL_COUNT = 3000
LONG_LAUNCH = [
    header_line(count=7),
    *(level_line(100_000 - n, n) for n in range(LEVEL_COUNT)),
]
NEXT_LAUNCH = [header_line("2025 10 02 00"), level_line()]
BYTE_FRAGMENTS = [
    b"#",
    b"x",
    b" ",
    b"\r",
    b"\n",
    *(b" " * (MAX_LINE_BYTES - n) for n in range(3)),
]


def store(directory, file_name, lines):
    data = "\r\n".join(lines).encode()
    if file_name.endswith(".zip"):
        with zipfile.ZipFile(
            directory / file_name, "w", zipfile.ZIP_DEFLATED
        ) as zip_file:
            zip_file.writestr("data.txt", data)
    else:
        (directory / file_name).write_bytes(
            gzip.compress(data) if file_name.endswith(".gz") else data
        )


def parse_significant_content(data):
    """Return what the parser uses from each line: its field bytes and whether it is blank."""
    lines = data.replace(b"\r\n", b"\n").split(b"\n")
    return [(line[:300], not line.strip(b" ")) for line in lines]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=12),
    st.sampled_from([1, 2, 3, 4000, 4097]),
)
def test_chunking_preserves_lines_and_tracks_preceding_header(
    tmp_path_factory, fragments, chunk_size
):
    data, consumed = b"".join(fragments), b""
    for position, chunk in pieces._split_into_chunks([io.BytesIO(data)], chunk_size):
        headers = [
            (n, line)
            for n, line in enumerate(consumed.split(b"\n"), 1)
            if line[:1] == b"#"
        ]
        line_no, header = headers[-1] if headers else (None, None)
        assert position == (
            consumed.count(b"\n"),
            line_no,
            header and header[:MAX_LINE_BYTES].decode(),
        )
        assert len(chunk) <= chunk_size + MAX_LINE_BYTES + 4
        consumed += chunk
    assert parse_significant_content(consumed) == parse_significant_content(data)

    if len(data) < 50 * chunk_size:
        (file := tmp_path_factory.getbasetemp() / "ranges.txt").write_bytes(data)
        ranges = [
            {"uri": file.as_uri(), "start": start}
            for start in range(0, len(data), chunk_size)
        ]
        assert parse_significant_content(
            b"".join(pieces._read_range(r, chunk_size) for r in ranges)
        ) == parse_significant_content(data)


def test_directory_and_table_reads_match_for_any_launch_length(spark, tmp_path):
    padded_launch = [
        header_line() + "é" * 50_000,
        level_line() + "x" * 50_000,
        " " * 50_000,
    ]
    missing_hour_launch = [header_line("2025 10 02 99"), *LONG_LAUNCH[1:]]
    lines = ["", *LONG_LAUNCH, *padded_launch, *missing_hour_launch, *NEXT_LAUNCH]
    file_names = ["A-data.txt", "B-data.txt.gz", "C-data.txt.zip"]
    for file_id, name in enumerate(file_names):
        store(tmp_path, f"{file_id}_{name}", lines)
    table_df = create_df(
        spark,
        [(*file, "\r\n".join(lines)) for file in enumerate(file_names)],
        ARCHIVE_FILES_SCHEMA,
    )
    directory_df = read_station_files(spark, str(tmp_path), piece_bytes=5000)
    expected = collect_sorted(archive.scan_levels(table_df))
    assert collect_sorted(archive.scan_levels(directory_df)) == expected and len(
        expected
    ) == 3 * (LEVEL_COUNT + 2)
    assert collect_sorted(archive.scan_launches(directory_df)) == collect_sorted(
        archive.scan_launches(table_df)
    )


def test_uncompressed_launch_is_read_in_parallel_without_shuffling_text(
    spark, tmp_path
):
    store(tmp_path, "A-data.txt", LONG_LAUNCH)
    levels = archive.decode_levels(
        read_station_files(spark, str(tmp_path), piece_bytes=2000)
    )
    partition_counts = levels.groupBy(spark_partition_id().alias("task")).count()
    assert (
        max(row_count for _, row_count in collect_sorted(partition_counts))
        < LEVEL_COUNT / 10
    )
    assert "Exchange" not in get_physical_plan(levels).partition("MapInArrow")[0]


@pytest.mark.parametrize("name", ["A-data.txt", "A-data.txt.gz"])
def test_each_bad_line_is_counted_once_through_end_of_file(spark, tmp_path, name):
    invalid_date_launch = [header_line("2025 02 30 12"), *LONG_LAUNCH[1:]]
    lines = [
        *LONG_LAUNCH,
        *invalid_date_launch,
        " " * 50_000 + "x",
        *NEXT_LAUNCH,
        "cut",
    ]
    store(tmp_path, name, lines)
    validation_df = archive.validate_files(
        read_station_files(spark, str(tmp_path), piece_bytes=5000)
    )
    assert collect_sorted(validation_df, "outcome", "bad_lines", "first_bad_line") == [
        ("corrupt", 3, LEVEL_COUNT + 2)
    ]


def test_handles_empty_truncated_and_multi_member_archives(spark, tmp_path):
    members = {"A": [""], "B": ["\n".join(NEXT_LAUNCH)] * 2, "C": NEXT_LAUNCH}
    for station, texts in members.items():
        with zipfile.ZipFile(tmp_path / f"{station}-data.zip", "w") as zip_file:
            for index, text in enumerate(texts):
                zip_file.writestr(f"{index}.txt", text)
    (tmp_path / "D-data.zip").write_bytes(b"PK")
    files = read_station_files(spark, str(tmp_path))
    outcomes = collect_sorted(
        archive.validate_files(files), "station", "outcome", "first_bad_line"
    )
    assert outcomes[:2] == [("A", "empty", None), ("B", "ok", None)]
    assert outcomes[2:] == [("C", "corrupt", 2), ("D", "corrupt", 1)]
    assert collect_sorted(archive.scan_levels(files), "line_no") == [(2,), (4,)]


@pytest.mark.parametrize("job", ["batch", "stream"])
def test_station_with_long_launch_is_fully_ingested(spark, site, tmp_path, job):
    (downloads := tmp_path / "downloads").mkdir()
    # The last level duplicates the key of the first, many chunks later. Deduplication must keep the first.
    for name in ("A-data.txt", "B-data.txt.zip"):
        store(downloads, name, [*LONG_LAUNCH, level_line(100_000, 9), *NEXT_LAUNCH])
    if job == "batch":
        paths = (str(downloads), site.roster, site.table, site.rejects)
        report = ingest.ingest_station_files(
            spark, *paths, IngestRange(RUN_END), piece_bytes=5000
        )
        assert (
            report.rows_ingested == 2 * (LEVEL_COUNT + 1) and report.rejects.isEmpty()
        )
    else:
        stream = watch_station_files(spark, str(downloads))
        schedule = Schedule(site.home.path("log"))
        paths = (site.table, site.rejects)
        loading.ingest_station_files(
            stream, *paths, schedule, piece_bytes=5000
        ).awaitTermination()
    levels = [
        (utc("2025-10-01 12:00"), n, (100_000 - n) / 100) for n in range(LEVEL_COUNT)
    ]
    levels.append((utc("2025-10-02 00:00"), 1500, 850))
    expected = [(station, *level) for station in "AB" for level in levels]
    assert site.stored("station", "obs_time", "gph", "pressure") == expected
