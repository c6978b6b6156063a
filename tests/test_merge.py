"""Tests for merge results and output file counts across table sizes."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from ascentry.operators.cleaning import rank_by_file, filter_usable_levels
from ascentry.plans.ingest import ingest_pulls
from ascentry.plans.maintenance import upsert_levels
from ascentry.schemas import LEVELS_SCHEMA
from ascentry.session import overridden
from ascentry.sources.levels import Batch, Grain, LevelTable
from tests.installation import NEXT_RUN_END, NOON, RUN_END, make_raw_level
from tests.support import NAN, collect_sorted, create_df, utc

MANY_TASKS_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def merge(site, *rows, only_newer=False):
    batch = Batch.stage(filter_usable_levels(site.raw(*rows)))
    LevelTable(site.spark, site.table).upsert(batch, only_newer=only_newer)


def get_revisions_at_850(site):
    stored = LevelTable(site.spark, site.table).table.read().filter("pressure = 850")
    return collect_sorted(
        stored.selectExpr("t", "timestamp_micros(revision)", "position")
    )


@pytest.mark.parametrize("unrelated", [0, 50])
def test_upsert_with_unchanged_values_updates_revision_and_position(site, unrelated):
    site.store((850.0, 5.0), *[(float(p), 0.0) for p in range(unrelated)])
    merge(site, make_raw_level(7, t=5.0, run=NEXT_RUN_END))
    merge(site, make_raw_level(1, t=99.0, run=RUN_END), only_newer=True)
    assert get_revisions_at_850(site) == [(5, NEXT_RUN_END, 7)]


@pytest.mark.parametrize("unrelated", [0, 50])
def test_null_replaces_stored_nan(site, unrelated):
    site.store((850.0, NAN), *[(float(p), 0.0) for p in range(unrelated)])
    merge(site, make_raw_level(1, t=None))
    assert get_revisions_at_850(site) == [(None, RUN_END, 1)]


def test_latest_revision_wins_within_feed_and_last_write_wins_across_feeds(spark, site):
    def merge_file(file_id, t):
        row = (file_id, 2, "A", utc(NOON), 850.0, None, t)
        levels = rank_by_file(
            create_df(spark, [row], f"file_id bigint, line_no bigint, {LEVELS_SCHEMA}")
        )
        LevelTable(spark, site.table).upsert(Batch.stage(levels), only_newer=True)

    merge(site, make_raw_level(1, t=1.0))
    merge_file(12, 2.0)
    merge_file(11, 3.0)
    assert site.stored() == [(850, 2)]
    merge(site, make_raw_level(2, t=4.0, run=NEXT_RUN_END), only_newer=True)
    assert site.stored() == [(850, 4)]


@pytest.mark.parametrize("grain", Grain)
def test_upsert_handles_timestamps_outside_years_1_to_9999(site, grain):
    times = ["9999-12-31T23:00:00-05:00", "0001-01-01 00:00:00+05:00", NOON]
    raw = site.raw(*[make_raw_level(n, time=time) for n, time in enumerate(times)])
    batch = Batch.stage(filter_usable_levels(raw))
    for outcome in ("inserted", "unchanged"):
        assert (
            collect_sorted(upsert_levels(batch, site.table, grain), "outcome")
            == [(outcome,)] * 3
        )
    assert len(site.stored()) == 3


def test_multi_partition_upsert_writes_about_one_file_per_day(spark, site):
    def make_levels(step):
        return spark.range(0, 64_000, step, 16).selectExpr(
            "if(id % 3 = 0, 'busy', string(id % 97)) as station",
            "timestamp_seconds(1750000000 + id % 64 * 86400) as obs_time",
            *[
                f"double(id) as {name}"
                for name in ("pressure", "gph", "t", "td", "wspd", "wdir")
            ],
        )

    table = LevelTable(spark, site.table)
    with overridden(spark, MANY_TASKS_SETTINGS):
        table.load(make_levels(1), Grain.DAY)
        table.upsert(Batch.stage(make_levels(5)))
    file_counts = Counter(Path(file).parent.name for file in table.read().inputFiles())
    assert (
        len(file_counts) == 64
        and file_counts.total() < 64 + 32
        and max(file_counts.values()) <= 2
    )
    assert table.read().count() == 64_000


def test_correction_does_not_rewrite_other_partitions(spark, site):
    def ingest_and_list_files(*rows, grain=None):
        ingest_pulls(
            site.raw(*rows), site.roster, site.table, site.rejects, grain=grain
        )
        return set(LevelTable(spark, site.table).read().inputFiles())

    times = [f"{utc(NOON) + timedelta(days=n):%F %T}" for n in range(5)]
    before = ingest_and_list_files(
        *[make_raw_level(n, time=time) for n, time in enumerate(times)]
    )
    after = ingest_and_list_files(make_raw_level(9, t=1.0, time=times[2]))
    assert [Path(file).parent.name for file in before - after] == ["period=2025-10-03"]
    assert len(before & after) == 4
    with pytest.raises(ValueError, match="partitioned by day"):
        ingest_and_list_files(make_raw_level(10), grain=Grain.MONTH)


def test_table_retains_initial_partition_grain(site):
    ingest_pulls(
        site.raw(make_raw_level(1)),
        site.roster,
        site.table,
        site.rejects,
        grain=Grain.WEEK,
    )
    merge(site, make_raw_level(2, time="2025-10-05 12:00:00"))
    assert list(site.version().partitions) == ["2025-09-29"]
