"""Tests for metric rollups. All stations and readings are synthetic."""

import random
import re

import pyarrow.parquet as pq
import pytest

from ascentry.cli import main
from ascentry.clock import DAY, HOUR, MICROSECOND
from ascentry.operators import metrics
from ascentry.operators.lookback import LookbackWindow, build_lookback_windows
from ascentry.plans.refresh import refresh_metrics, refresh_windows
from ascentry.plans.rollups import MetricRollups
from ascentry.schemas import RAW_LEVELS_SCHEMA
from ascentry.sources.levels import Batch, Grain, LevelTable
from ascentry.sources.metric_tables import MetricTables
from tests.installation import NOON, make_raw_level, stopped_when_publishing
from tests.support import (
    NAN,
    arrow,
    assert_tables_equal,
    collect_sorted,
    create_df,
    utc,
)
from tests.texts import inventory_line

MIDNIGHT = utc("2025-10-05 00:00")
END = MIDNIGHT + 12 * HOUR
WINDOWS = [
    *build_lookback_windows(END, ["7d", "1yr"]),
    LookbackWindow("instant", END, END),
    LookbackWindow("midnights", MIDNIGHT - 4 * DAY, MIDNIGHT - DAY),
    LookbackWindow("whole", MIDNIGHT - 10 * DAY, MIDNIGHT - 8 * DAY - MICROSECOND),
]


def make_random_levels(seed, count=500):
    rng = random.Random(seed)

    def make_level():
        obs_time = (
            END
            - rng.randint(-3, 44) * 6 * HOUR
            + rng.choice([-1, 0, 0, 1]) * MICROSECOND
        )
        pressure = rng.choice([1010.0, 850.0, 300.0, 100.0, None, NAN])
        return (
            f"S{rng.randint(1, 30)}",
            obs_time,
            pressure,
            None,
            rng.random(),
            NAN,
            3.5,
        )

    return [make_level() for _ in range(count)]


@pytest.fixture
def table(spark, site):
    level_table = LevelTable(spark, site.table)
    level_table.load(create_df(spark, make_random_levels(1)))
    return level_table


@pytest.mark.parametrize("grain", [Grain.DAY, Grain.MONTH])
def test_rollup_metrics_match_direct_scan_for_any_window_bounds(spark, site, grain):
    LevelTable(spark, site.table).load(create_df(spark, make_random_levels(2)), grain)

    def refresh_and_collect(name, rollups_path):
        refresh_windows(
            spark, site.table, site.home.path(name), WINDOWS, END, rollups_path
        )
        return MetricTables(spark, site.home.path(name)).read_stacked().toArrow()

    assert_tables_equal(
        refresh_and_collect("rolled", site.home.path("rollups")),
        refresh_and_collect("scanned", None),
    )


def test_only_window_boundary_days_are_read_from_level_table(site, table):
    station_days = MetricRollups(table, site.home.path("rollups")).station_days(
        build_lookback_windows(END, ["7d"])
    )
    scanned_partitions = re.findall(
        r"/levels/[^/]+/period=([\d-]+)", " ".join(station_days.inputFiles())
    )
    assert sorted(scanned_partitions) == ["2025-09-28", "2025-10-05"]
    assert sum("/rollups/" in file for file in station_days.inputFiles()) == 2


def test_rollup_refreshes_after_upserts_failed_commits_and_reloads(spark, site, table):
    rollups_path = site.home.path("rollups")

    def refresh_and_verify():
        rollup = MetricRollups(LevelTable(spark, site.table), rollups_path).days
        stale_partitions = rollup.stale_partitions()
        assert collect_sorted(rollup.up_to_date()) == collect_sorted(
            metrics.station_dates(table.read())
        )
        return stale_partitions

    assert refresh_and_verify() == table.table.version.partitions.keys()
    assert refresh_and_verify() == set()

    table.upsert(Batch.stage(create_df(spark, [("late", utc(NOON), 500.0)])))
    with stopped_when_publishing(rollups_path):
        refresh_and_verify()
    assert refresh_and_verify() == {"2025-10-01"}

    table.load(
        create_df(spark, [("only", utc("2025-09-30 00:00"), 500.0)]), Grain.MONTH
    )
    assert refresh_and_verify() > {"2025-09-01", "2025-09-30", "2025-10-01"}


def test_rollups_require_existing_level_table(spark, site):
    with pytest.raises(ValueError, match="need a level table"):
        refresh_metrics(
            spark, site.table, site.home.path("m"), rollups_path=site.home.path("r")
        )


def test_refresh_reuses_rollups_from_daily_run(spark, site, tmp_path):
    (tmp_path / "inventory").write_text("\n" * 3 + inventory_line("USM1"))
    pq.write_table(
        arrow([make_raw_level(1, station="USM1")], RAW_LEVELS_SCHEMA),
        tmp_path / "pulls",
    )
    for command in (
        "daily --inventory @/inventory --pulls @/pulls --home @ --end 2025101512 --only-changes",
        "refresh --table @/levels --metrics @/metrics --rollups @/rollups --end 2025100312",
    ):
        main(command.replace("@", str(tmp_path)).split())
    rollups = MetricRollups(LevelTable(spark, site.table), site.home.path("rollups"))
    assert rollups.days.table.version.number == rollups.stats.table.version.number == 1
    uptime = MetricTables(spark, site.home.path("metrics")).read_for_display(
        "station_uptime", "7d"
    )
    assert collect_sorted(uptime, "station", "last_seen") == [("USM1", utc(NOON))]
