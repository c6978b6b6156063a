import gzip
from datetime import datetime
from pathlib import Path

import pytest

from ascentry.clock import DAY, periods_since_epoch
from ascentry.operators.cleaning import (
    IngestRange,
    normalize_levels,
    filter_usable_levels,
)
from ascentry.plans import maintenance
from ascentry.plans.catch_up import catch_up, read_run_log
from ascentry.plans.daily import run_daily_update
from ascentry.plans.ingest import ingest_pulls, ingest_station_files
from ascentry.sources import archive
from ascentry.sources.dataset import Dataset
from ascentry.sources.downloads import read_station_files
from ascentry.sources.levels import Batch, LevelTable
from ascentry.sources.metric_tables import MetricTables
from tests.installation import (
    NEXT_RUN_END,
    NOON,
    RUN_END,
    make_raw_level,
    stopped_when_publishing,
)
from tests.support import NAN, collect_sorted, create_df, collect_rows, utc
from tests.texts import header_line, inventory_line, level_line


def ingest(site, *rows):
    return ingest_pulls(site.raw(*rows), site.roster, site.table, site.rejects)


@pytest.mark.parametrize(
    "time, time_type",
    [
        (NOON, "string"),
        (utc(NOON), "timestamp"),
        (datetime(2025, 10, 1, 12), "timestamp_ntz"),
    ],
)
def test_raw_columns_are_matched_by_name(spark, time, time_type):
    schema = (
        f"extra int, temperature double, height int, date {time_type}, station string"
    )
    levels = normalize_levels(create_df(spark, [(1, NAN, 1500, time, "A")], schema))
    assert collect_rows(levels) == [
        ("A", utc(NOON), None, 1500, None, None, None, None, False)
    ]


@pytest.mark.parametrize(
    "options", [{"end": datetime(2025, 1, 1)}, {"end": "2025"}, {"days": -1}]
)
def test_invalid_ingest_ranges_are_rejected(options):
    with pytest.raises(ValueError):
        IngestRange(**options)


def test_ingest_replaces_entire_row_with_first_duplicate_and_is_idempotent(site):
    site.store((850.0, 10.0), (500.0, -10.0), (500.0, -10.0), (None, 1.0), (NAN, 1.0))
    batch = [
        make_raw_level(2, 850.0, 11.0),
        make_raw_level(1, 850.0),
        make_raw_level(3, 700.0, 3.0),
        make_raw_level(4, NAN, 2.0),
    ]
    for _ in range(2):
        report = ingest(site, *batch)
        assert (report.rows_ingested, report.days) == (
            3,
            (periods_since_epoch(utc(NOON), DAY),),
        )
        assert site.stored() == [
            (500, -10),
            (500, -10),
            (700, 3),
            (850, None),
            (None, 2),
        ]


def test_failed_pull_is_reported_without_blocking_other_pulls(site):
    rows = [
        make_raw_level(1),
        make_raw_level(2, time="garbled"),
        make_raw_level(3, station="B"),
        make_raw_level(4, station="C"),
    ]
    assert collect_rows(ingest(site, *rows).rejects) == [(RUN_END, "A", 1, 2)]
    assert site.stored("station") == [("B",)]


def test_empty_batch_creates_no_table(site):
    report = ingest(
        site,
        make_raw_level(1, time=None),
        make_raw_level(2, time="2025-10-01 06:00:00"),
    )
    assert report.rows_ingested == 0 and not Path(site.table).exists()


def test_only_affected_partitions_are_rewritten(site):
    site.store((850.0, 10.0))
    october_partition = site.version().partitions["2025-10-01"]
    ingest(site, make_raw_level(1, time="2025-09-30 12:00:00"))
    assert (
        site.version().partitions["2025-10-01"] == october_partition
        and len(site.stored()) == 2
    )


def test_interrupted_upsert_preserves_data_and_can_be_retried(site):
    site.store((850.0, 10.0), (500.0, -10.0))
    batch = Batch.stage(
        filter_usable_levels(
            site.raw(make_raw_level(1, 850.0, 11.0), make_raw_level(2, 700.0, 3.0))
        )
    )
    with stopped_when_publishing(site.table):
        maintenance.upsert_levels(batch, site.table)
    assert site.stored() == [(500, -10), (850, 10)]
    for outcomes in ([("inserted",), ("updated",)], [("unchanged",)] * 2):
        assert (
            collect_sorted(maintenance.upsert_levels(batch, site.table), "outcome")
            == outcomes
        )


def test_station_with_corrupt_file_is_rejected_with_reason(spark, site, tmp_path):
    downloads = tmp_path / "downloads"
    valid_text = f"{header_line()}\n{level_line()}\n"
    downloads.mkdir()
    # The malformed line and corrupt archive are synthetic.
    for name, text in {
        "A-1.txt": valid_text,
        "A-2.txt": valid_text + "cut",
        "B-1.txt": valid_text,
    }.items():
        (downloads / name).write_text(text)
    (downloads / "unlisted-1.txt.zip").write_text("not a zip archive")
    report = ingest_station_files(
        spark,
        str(downloads),
        site.roster,
        site.table,
        site.rejects,
        IngestRange(RUN_END),
    )
    reasons = collect_rows(report.rejects, "station", "reason")
    assert reasons == [("A", "1 bad line(s), the first at line 3")]
    assert report.rows_ingested == 1 and site.stored("station") == [("B",)]


def test_single_scan_returns_levels_and_corrupt_files(spark, tmp_path):
    launch = f"{header_line()}\n{level_line()}\n"
    # The malformed lines are synthetic.
    texts = {
        "1_A-x": launch * 3,
        "2_B-x": launch + f"{launch}cut\n" * 2,
        "3_C-x": header_line(),
    }
    for name, text in {**texts, "4_D-x": ""}.items():
        (tmp_path / f"{name}.txt.gz").write_bytes(gzip.compress(text.encode()))
    chunks = read_station_files(spark, str(tmp_path), piece_bytes=16)
    levels, corrupt_files = archive.validate_and_decode(
        chunks, IngestRange(RUN_END).keeps()
    )

    for file in tmp_path.glob("*.gz"):
        file.write_bytes(b"replaced by a later download")
    valid_lines = [("A", 2), ("A", 4), ("A", 6), ("B", 2), ("B", 4), ("B", 7)]
    assert collect_sorted(levels, "station", "line_no") == valid_lines
    assert collect_rows(corrupt_files) == [
        ("B", 2, "B-x.txt.gz", "2 bad line(s), the first at line 5")
    ]


def test_catch_up_run_log_is_consistent_after_interruption_at_each_step(spark, site):
    site.store((850.0, 10.0), (850.0, 10.0))
    raw = site.raw(
        make_raw_level(1, 850.0, 1.0),
        make_raw_level(2, 700.0, 1.0),
        make_raw_level(3, 700.0, 2.0, run=NEXT_RUN_END),
        make_raw_level(4, station="B", time="garbled", run=NEXT_RUN_END),
    )
    log_path = site.home.path("log")
    for path, after_publish in [
        (site.table, False),
        (log_path, False),
        (log_path, True),
    ]:
        with stopped_when_publishing(path, after_publish):
            catch_up(raw, site.roster, site.table, log_path)
    assert catch_up(raw, site.roster, site.table, log_path) == 0
    assert collect_sorted(read_run_log(spark, log_path)) == [
        (RUN_END, 1, 0, 2, 1, 1, 2),
        (NEXT_RUN_END, 1, 1, 1, 0, 1, 2),
    ]
    assert site.stored() == [(700, 2), (850, 1)] and site.version().number == 3


def test_daily_update_resumes_from_interrupted_stage(spark, site, tmp_path):
    inventory = tmp_path / "inventory.txt"
    inventory.write_text("\n" * 3 + inventory_line("USM1"))
    raw = site.raw(make_raw_level(1, station="USM1"), make_raw_level(2, station="USM2"))

    def run_update():
        return run_daily_update(raw, str(inventory), site.home, RUN_END, now=RUN_END)

    with stopped_when_publishing(site.table):
        run_update()
    assert run_update() == ["ingest", "metrics"]
    assert run_update() == []
    metric_tables = MetricTables(spark, site.home.path("metrics"))
    assert collect_rows(metric_tables.read_for_display("station_uptime", "30d")) == [
        ("USM1", utc(NOON), 14)
    ]


def test_compaction_keeps_most_complete_row_and_is_idempotent(spark, site):
    site.store(
        (850.0, None),
        (850.0, 12.0),
        (850.0, 11.0),
        (None, 1.0),
        (NAN, 1.0),
        (500.0, 0.0),
    )
    compacted = maintenance.compact_levels(spark, site.table)
    assert collect_sorted(compacted, "pressure", "t", "copies") == [
        (500, 0, 1),
        (850, 11, 3),
        (None, 1, 2),
    ]
    assert (
        collect_sorted(maintenance.compact_levels(spark, site.table), "copies")
        == [(1,)] * 3
    )
    assert site.version().number == 2


def test_union_of_valid_and_quarantined_levels_equals_input(spark, site, awkward_data):
    levels = Dataset(spark, awkward_data).soundings()
    quarantined = maintenance.quarantine_invalid_levels(
        levels, site.table, site.rejects
    ).drop("failed_rules")
    combined = LevelTable(spark, site.table).read().unionByName(quarantined)
    assert collect_sorted(combined) == collect_sorted(levels.replace(NAN, None))
