"""Tests for publishing zipped station files. All levels and data corruption are synthetic."""

import zipfile
import zlib
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ascentry.plans.archives import publish_archives, get_published_folder
from ascentry.session import overridden
from ascentry.sources import archive, archive_writer
from ascentry.sources.downloads import read_station_files
from ascentry.sources.scratch import materialize
from ascentry.sources.tables import superseded
from tests.support import INF, NAN, collect_sorted, create_df, get_physical_plan, utc

A, B = "USM00000001", "USM00000002"
NOON = utc("2025-10-01 12:00")


@pytest.fixture
def publish(spark, tmp_path):
    def publish_rows(rows):
        return publish_archives(
            create_df(spark, rows), f"{tmp_path}/zips", f"{tmp_path}/rejects"
        )

    return publish_rows


def read_archive_lines(archive_dir, station):
    with zipfile.ZipFile(f"{archive_dir}/{station}-data.txt.zip") as zip_file:
        assert zip_file.namelist() == [f"{station}-data.txt"]
        return zip_file.read(f"{station}-data.txt").decode().splitlines()


@given(st.binary(), st.binary(), st.integers(1, 10_000))
def test_combined_block_crcs_match_crc_of_concatenated_data(first, second, repeats):
    shifted = archive_writer._shift_crc(zlib.crc32(first), len(second) * repeats)
    assert shifted ^ zlib.crc32(second * repeats) == zlib.crc32(
        first + second * repeats
    )


def test_rounds_sorts_and_formats_valid_levels_and_reports_rejects(publish):
    valid_rows = [(A, utc("2025-10-01 12:30"), NAN, None, None, 3.0, 0.25, -0.4)]
    valid_rows += [(A, NOON, 500.0, -2.5, -0.25), (A, NOON, 500.001, -3.0, -0.3)]
    valid_rows += [
        (A, NOON, 849.9, 1500.0, 10.5, td, 5.5, 270.0) for td in (None, 7.5, -1.0)
    ]
    invalid_rows = [
        ("usm00000001", NOON),
        (B, NOON, 10_000.0),
        (B, NOON, None, -8888.0),
    ]
    invalid_rows += [
        (A, NOON, None, None, 0.0, 999.9),
        (A, NOON, None, None, None, None, INF),
    ]
    report = publish(valid_rows + invalid_rows)
    assert [file.name for file in Path(report.folder).iterdir()] == [
        f"{A}-data.txt.zip"
    ]
    assert read_archive_lines(report.folder, A) == [
        "#USM00000001 2025 10 01 12 9999    4",
        "          84990  1500   105         115   270    55",
        "          84990  1500   105          30   270    55",
        "          84990  1500   105       -9999   270    55",
        "          50000    -3    -3       -9999 -9999 -9999",
        "#USM00000001 2025 10 01 12 9999    1",
        "          -9999 -9999 -9999       -9999     0     3",
    ]
    assert collect_sorted(report.levels)[-1] == (
        A,
        7,
        NOON,
        None,
        None,
        None,
        None,
        0.3,
        0,
    )
    assert collect_sorted(report.rejects, "station", "reason") == [
        (A, "depression_tenths would read as missing"),
        (A, "speed_tenths does not fit its field"),
        (B, "metres would read as missing"),
        (B, "pascals does not fit its field"),
        ("usm00000001", "the station id is not 11 capitals or digits"),
    ]


def test_station_compressed_by_multiple_tasks_forms_one_valid_archive(spark, publish):
    multi_block_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    }
    with overridden(spark, multi_block_settings):
        report = publish([(B, NOON), *[(A, NOON, n / 100) for n in range(12_000)]])
    assert [
        int(line[:15]) for line in read_archive_lines(report.folder, A)[1:]
    ] == list(range(12_000))[::-1]
    launches_df = archive.scan_launches(read_station_files(spark, report.folder))
    assert collect_sorted(launches_df, "declared_levels", "found_levels") == [
        (1, 1),
        (9999, 12_000),
    ]


def test_rerun_replaces_all_files_unless_verification_fails(
    spark, publish, monkeypatch
):
    first = publish([(A, NOON), (B, NOON)])
    second = publish([(A, NOON, 500.0)])
    path = str(Path(first.folder).parent)
    assert superseded(spark, path) == [first.folder]
    assert collect_sorted(second.levels, "station", "pressure") == [(A, 500)]

    original_write = archive_writer.write_zips
    monkeypatch.setattr(
        archive_writer,
        "write_zips",
        lambda df, dest: original_write(df.fillna(0), dest),
    )
    with pytest.raises(OSError, match="do not hold"):
        publish([(A, NOON)])
    assert get_published_folder(spark, path) == second.folder


def test_rounding_is_not_repeated_for_each_validation_rule(spark):
    levels_df = materialize(
        create_df(spark, [(A, NOON, 850.0, 1500.0, 1.0, 0.0, 5.0, 90.0)])
    )
    for df in archive_writer.split_writable(levels_df):
        assert get_physical_plan(df).count("FLOOR(") <= len(archive_writer.STEPS) + 1
