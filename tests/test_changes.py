"""Tests for change detection. All stations and readings are synthetic."""

import csv
import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from ascentry.cli import main
from ascentry.operators import changes, merge
from ascentry.operators.cleaning import IngestRange
from ascentry.plans.catch_up import catch_up, read_run_log
from ascentry.plans.ingest import ingest_pulls, ingest_station_files
from ascentry.schemas import LEVELS_SCHEMA
from ascentry.sources.levels import LevelTable
from ascentry.sources.tables import Table
from tests.installation import (
    NEXT_RUN_END,
    NOON,
    RUN_END,
    make_raw_level,
    stopped_when_publishing,
)
from tests.support import (
    INF,
    NAN,
    arrow,
    collect_sorted,
    create_df,
    get_physical_plan,
    utc,
)
from tests.texts import header_line, level_line

TIME = utc(NOON)


def make_random_levels(seed, num_stations=400):
    """Generate low-cardinality levels so that different seeds often yield identical launches."""
    rng = random.Random(seed)
    return [
        (
            f"S{index}",
            TIME,
            rng.choice([500.0, None, NAN]),
            None,
            rng.choice([INF, None, NAN]),
        )
        for index in range(num_stations)
        for _ in range(rng.randint(0, 2))
    ]


def reference_changes(before, after):
    launches = defaultdict(lambda: (Counter(), Counter()))
    for side, rows in enumerate([before, after]):
        for row in rows:
            launches[row[:2]][side][tuple(v if v == v else None for v in row[2:])] += 1
    change_types = {
        (False, True): "added",
        (True, False): "removed",
        (True, True): "revised",
    }
    return collect_sorted(
        (*launch_key, old.total(), new.total(), change_types[bool(old), bool(new)])
        for launch_key, (old, new) in launches.items()
        if old != new
    )


def ingest(site, *rows):
    return ingest_pulls(
        site.raw(*rows), site.roster, site.table, site.rejects, only_changes=True
    )


def test_hash_based_diff_matches_full_row_comparison(spark):
    before = [("moved", TIME, 500.0, 1.0, None), ("zero", TIME, 0.0), (None, None, 1.0)]
    after = [("moved", TIME, 500.0, None, 1.0), ("zero", TIME, -0.0), (None, None, 2.0)]
    before += [("pairs", TIME, 1.0)] * 2 + make_random_levels(1)
    after += [("pairs", TIME, 2.0)] * 2 + make_random_levels(2)
    diff_df = changes.diff_launches(create_df(spark, before), create_df(spark, after))
    assert get_physical_plan(diff_df).count(
        "Exchange"
    ) == 1 and "partial_sum" in get_physical_plan(diff_df)
    assert collect_sorted(diff_df) == reference_changes(before, after)
    assert changes.diff_launches(
        create_df(spark, before), create_df(spark, before[::-1])
    ).isEmpty()


def test_changed_levels_match_inserts_and_updates_of_full_upsert(spark):
    rows_by_key = {(row[0], row[2] == 500): row for row in make_random_levels(4)}
    stored_df = create_df(spark, make_random_levels(3))
    batch_df = create_df(spark, rows_by_key.values())
    columns = "station", "pressure", "t", "rows_replaced", "outcome"
    merged = collect_sorted(
        merge.replace_nan_with_null(merge.upsert(stored_df, batch_df)), *columns
    )
    assert {row[-1] for row in merged} == {"inserted", "updated", "unchanged", None}
    launches_df = changes.find_changed_launches_in_batch(stored_df, batch_df)
    changed = collect_sorted(
        merge.replace_nan_with_null(
            changes.find_changed_levels(stored_df, batch_df, launches_df)
        ),
        *columns,
    )
    assert changed == [row for row in merged if row[-1] in ("inserted", "updated")]


def test_incremental_ingest_rewrites_only_changed_partitions(site):
    daily_rows = [
        make_raw_level(day, t=1.0, time=f"2025-10-0{day} 12:00:00")
        for day in (1, 2, 3, 4)
    ]
    ingest(site, *daily_rows[:3], make_raw_level(5, 500.0, -9.0))
    partitions_before = site.version().partitions

    # This batch omits the first launch's upper level, so the stored level is left unchanged.
    second_batch = [
        daily_rows[0],
        {**daily_rows[1], "temperature": None},
        *daily_rows[2:],
    ]
    with stopped_when_publishing(site.table):
        ingest(site, *second_batch)
    assert ingest(site, *second_batch).rows_ingested == 2
    rewritten = site.version().partitions.items() - partitions_before.items()
    assert {name for name, _ in rewritten} == {"2025-10-02", "2025-10-04"}
    assert site.stored() == [(500, -9), (850, 1), (850, 1), (850, 1), (850, None)]

    assert ingest(site, *second_batch).days == () and site.version().number == 2


def test_no_op_run_is_fully_logged_without_writing_table(spark, site):
    raw_df = site.raw(make_raw_level(1), make_raw_level(2, run=NEXT_RUN_END))
    log_path = site.home.path("log")
    catch_up(raw_df, site.roster, site.table, log_path, max_runs=1, only_changes=True)
    with stopped_when_publishing(log_path):
        catch_up(raw_df, site.roster, site.table, log_path, only_changes=True)
    assert catch_up(raw_df, site.roster, site.table, log_path, only_changes=True) == 0
    assert collect_sorted(read_run_log(spark, log_path)) == [
        (RUN_END, 1, 0, 1, 1, 0, 1),
        (NEXT_RUN_END, 1, 0, 1, 0, 1, 1),
    ]
    assert site.version().number == 1


def test_reingesting_identical_download_writes_nothing(spark, site, tmp_path):
    (tmp_path / "files").mkdir()
    paths = str(tmp_path / "files"), site.roster, site.table, site.rejects
    for download_id, expected_count in [(1, 1), (2, 0)]:
        (tmp_path / f"files/{download_id}_A-data.txt").write_text(
            f"{header_line()}\n{level_line()}"
        )
        report = ingest_station_files(
            spark, *paths, IngestRange(RUN_END), only_changes=True
        )
        assert report.rows_ingested == expected_count and site.version().number == 1


def test_load_is_not_published_when_verification_fails(spark, site):
    site.store((850.0, 10.0))
    levels_df = create_df(spark, [("B", TIME, 500.0), ("B", TIME, 500.0)])
    original_write = Table._write
    with patch.object(
        Table,
        "_write",
        lambda table, df, dest: original_write(table, df.distinct(), dest),
    ):
        with pytest.raises(ValueError, match="1 launch"):
            LevelTable(spark, site.table).load(levels_df, verify=True)
    assert site.stored() == [(850, 10)]
    LevelTable(spark, site.table).load(levels_df, verify=True)
    assert site.stored() == [(500, None)] * 2


def test_cli_imports_and_compares_table(spark, site, tmp_path):
    pq.write_table(
        arrow([("A", TIME, 500.0), ("B", TIME, NAN)], LEVELS_SCHEMA), tmp_path / "new"
    )
    pq.write_table(arrow([("B", TIME, None)], LEVELS_SCHEMA), tmp_path / "old")
    main(f"import --source {tmp_path}/new --table {site.table} --verify".split())
    main(
        f"compare --source {tmp_path}/old --table {site.table} --output {tmp_path}/out".split()
    )
    part_files = (tmp_path / "out").glob("*.csv")
    rows = [
        row
        for file in part_files
        for row in csv.reader(file.read_text().splitlines()[1:])
    ]
    assert rows == [["A", "2025-10-01T12:00:00.000Z", "0", "1", "added"]]
