"""Compute and store the four metric tables for each lookback window."""

import logging
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from ascentry.clock import validate_utc
from ascentry.operators import metrics
from ascentry.operators.lookback import LookbackWindow, build_lookback_windows, span
from ascentry.plans.rollups import MetricRollups
from ascentry.plans.together import run_concurrently
from ascentry.sources.levels import LevelTable, read_levels
from ascentry.sources.metric_tables import MetricTables
from ascentry.sources.scratch import job_scratch, materialize

log = logging.getLogger(__name__)


def refresh_metrics(
    spark: SparkSession,
    levels_path: str,
    metrics_path: str,
    end: datetime | str | None = None,
    labels: Iterable[str] | None = None,
    days: int | None = None,
    now: datetime | None = None,
    rollups_path: str | None = None,
) -> list[LookbackWindow]:
    """Refresh the named windows (default: all six), plus a custom ``days``-day window if given.

    Windows end at ``end``, and staleness is measured at ``now``; both default to the current time.
    Invalid options raise before anything is written. Returns the windows that were refreshed.
    """
    now = validate_utc(now or datetime.now(UTC))
    windows = build_lookback_windows(now if end is None else end, labels, days)
    refresh_windows(spark, levels_path, metrics_path, windows, now, rollups_path)
    return windows


def refresh_windows(
    spark: SparkSession,
    levels_path: str,
    metrics_path: str,
    windows: Sequence[LookbackWindow],
    now: datetime | Column,
    rollups_path: str | None = None,
) -> None:
    """Overwrite the windows' rows in all four tables, even with empty results; keep other labels.

    The levels are scanned twice regardless of the number of windows: once for the statistics, and
    once for the station-days that the other three metrics share. Missing tables are created even
    if ``windows`` is empty. With ``rollups_path``, daily rollups are maintained there, and the
    scans cover only changed partitions and those in which a window starts or ends.

    All four tables are staged before any is published, so a failed computation changes none of
    them. Readers can see a mix of old and new metrics only while the four small version files are
    being written.
    """
    if not windows:
        MetricTables(spark, metrics_path).create_missing()
        return
    labels = [window.label for window in windows]
    if rollups_path:
        rollups = MetricRollups(LevelTable(spark, levels_path), rollups_path)
        compute_band_stats, compute_station_days = (
            rollups.band_stats_daily,
            rollups.station_days,
        )
    else:
        levels = read_levels(spark, levels_path, between=span(windows))
        compute_band_stats = partial(metrics.band_stats_daily, levels)
        compute_station_days = partial(metrics.station_days, levels)
    tables = MetricTables(spark, metrics_path).tables
    staged_versions = {}

    def stage(name: str, df: DataFrame) -> None:
        staged_versions[name] = tables[name].prepare(df, labels)

    def stage_statistics() -> None:
        stage("band_stats_daily", compute_band_stats(windows))

    def stage_counts() -> None:
        station_days = materialize(compute_station_days(windows))
        last_seen = station_days.selectExpr("station", "last_seen as obs_time")
        run_concurrently(
            spark,
            partial(
                stage,
                "launches_by_cycle",
                metrics.launches_by_cycle(station_days, windows),
            ),
            partial(
                stage,
                "missingness_by_band",
                metrics.missingness_by_band(station_days, windows),
            ),
            partial(
                stage, "station_uptime", metrics.station_uptime(last_seen, windows, now)
            ),
        )

    with job_scratch(spark):
        run_concurrently(spark, stage_statistics, stage_counts)
    for name, table in tables.items():
        table.publish(staged_versions[name])
    log.info("refreshed %s in %s", ", ".join(labels), metrics_path)
