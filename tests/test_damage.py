"""Tests for reporting and salvaging corrupt station files. All corruption is synthetic."""

import pytest

from ascentry.operators.cleaning import IngestRange
from ascentry.plans.ingest import ingest_station_files
from ascentry.sources import damage
from ascentry.sources.downloads import read_station_files
from ascentry.sources.pieces import CHUNK_BYTES
from tests.installation import RUN_END
from tests.support import collect_sorted, collect_rows
from tests.texts import header_line, level_line

LINES = [
    "Moved permanently",
    *[
        header_line("2025 10 01 00"),
        level_line(metres=1),
        " ",
        level_line(50000, metres=2),
    ],
    *[
        header_line("2025 10 01 12"),
        level_line(metres=3),
        level_line(t="1O5"),
        level_line()[:50],
    ],
    *[header_line("2025 10 32 00"), level_line(metres=4)],
    *[header_line("2025 10 02 24"), level_line(metres=5)],
    *[
        header_line("2025 10 03 00"),
        level_line(metres=6),
        "?" + header_line()[1:],
        level_line(),
    ],
    *[header_line("2025 10 04 00"), level_line(metres=7)],
]


@pytest.fixture
def downloads(tmp_path):
    (download_dir := tmp_path / "downloads").mkdir()
    (download_dir / "1_A-data.txt").write_bytes("\r\n".join(LINES).encode())
    (download_dir / "2_B-data.txt").write_text(
        f"{header_line()}\n{level_line(metres=8)}"
    )
    return str(download_dir)


@pytest.mark.parametrize("piece_bytes", [CHUNK_BYTES, 70])
def test_reports_each_malformed_line_with_header_and_reason(
    spark, downloads, piece_bytes
):
    bad_lines_df = damage.bad_lines(read_station_files(spark, downloads, piece_bytes))
    assert collect_sorted(bad_lines_df, "line_no", "header_line", "fault") == [
        (1, None, "no header above"),
        (8, 6, "t_tenths is not a number"),
        (9, 6, "cut short"),
        (10, 10, "no real date"),
        (12, 12, "no real hour"),
        (16, 14, "pascals is not a number"),
    ]


@pytest.mark.parametrize("piece_bytes", [CHUNK_BYTES, 70])
def test_salvage_loads_only_launches_without_malformed_lines(
    spark, site, downloads, piece_bytes
):
    paths = (downloads, site.roster, site.table, site.rejects)
    report = ingest_station_files(
        spark, *paths, IngestRange(RUN_END), None, piece_bytes, salvage=True
    )
    assert site.stored("station", "gph") == [("A", 1), ("A", 2), ("A", 7), ("B", 8)]
    assert collect_rows(report.rejects) == [
        ("A", 1, "A-data.txt", "6 bad line(s), the first at line 1")
    ]
