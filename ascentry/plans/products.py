"""Derived datasets: the quality-controlled release, maps, thinned profiles and gap-filled series."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ascentry.clock import validate_utc
from ascentry.models import gaps
from ascentry.operators.groups import fits_one_task
from ascentry.operators.lookback import build_lookback_windows
from ascentry.operators.maps import interpolate_cycle_maps
from ascentry.operators.thinning import significant_levels
from ascentry.operators.verdicts import RELEASED, classify_levels
from ascentry.plans.daily import TablePaths
from ascentry.plans.refresh import refresh_windows
from ascentry.plans.together import run_concurrently
from ascentry.schemas import LEVELS_SCHEMA
from ascentry.sources.levels import Grain, LevelTable
from ascentry.sources.scratch import materialize
from ascentry.sources.tables import Table

RELEASE_QUARANTINE_SCHEMA = f"{LEVELS_SCHEMA}, copies bigint, verdict string"
MAPS_SCHEMA = "cycle timestamp, measure string, lat double, lon double, stations bigint, estimate double"
SIGNIFICANT_LEVELS_SCHEMA = "station string, obs_time timestamp, measure string, pressure double, reading double"
FILLED_SERIES_SCHEMA = (
    "station string, pressure double, cycle timestamp, t double, estimated boolean"
)
SCORES_SCHEMA = (
    "pressure double, scored bigint, model_error double, linear_error double"
)

log = logging.getLogger(__name__)


def publish_release(
    levels: DataFrame,
    release: TablePaths,
    end: datetime | str | None = None,
    now: datetime | None = None,
    grain: Grain = Grain.DAY,
) -> DataFrame:
    """Run the quality checks and write the release's ``levels``, ``quarantine`` and ``metrics``.

    Metrics are computed from the released levels for all windows ending at ``end``. Each table is
    fully overwritten, so an interrupted run is safe to retry. Returns every row with its verdict.
    """
    spark = levels.sparkSession
    now = validate_utc(now or datetime.now(UTC))
    windows = build_lookback_windows(end or now)
    table = LevelTable(spark, release.path("levels"))
    quarantine = Table(spark, release.path("quarantine"), RELEASE_QUARANTINE_SCHEMA)
    classified = classify_levels(levels)
    is_released = col("verdict") == RELEASED
    is_large = not fits_one_task(classified.count())
    run_concurrently(
        spark,
        lambda: table.load(
            classified.filter(is_released), grain, in_time_order=is_large
        ),
        lambda: quarantine.replace(classified.filter(~is_released)),
    )
    refresh_windows(
        spark, release.path("levels"), release.path("metrics"), windows, now
    )
    return classified


def publish_maps(
    levels: DataFrame, locations: DataFrame, path: str, pressure: float = 500.0
) -> DataFrame:
    """Overwrite the table at ``path`` with interpolated maps for every cycle, and return it."""
    table = Table(levels.sparkSession, path, MAPS_SCHEMA)
    # Sort within files so that queries for a single cycle can skip most row groups.
    table.replace(
        interpolate_cycle_maps(levels, locations, pressure).sortWithinPartitions(
            "cycle", "measure"
        )
    )
    return table.read()


def publish_significant_levels(levels: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the significant levels; return all points."""
    points = materialize(significant_levels(levels))
    Table(levels.sparkSession, path, SIGNIFICANT_LEVELS_SCHEMA).replace(
        points.filter("kept")
    )
    return points


def publish_filled_series(levels: DataFrame, path: str, scores_path: str) -> DataFrame:
    """Overwrite two tables: the gap-filled temperature series and their estimation errors.

    Returns every row with both its observed and estimated value.
    """
    spark = levels.sparkSession
    filled = gaps.fill_gaps(levels)
    series = Table(spark, path, FILLED_SERIES_SCHEMA)
    scores = Table(spark, scores_path, SCORES_SCHEMA)
    run_concurrently(
        spark,
        lambda: series.replace(gaps.coalesce_estimates(filled)),
        lambda: scores.replace(gaps.score_estimates(filled)),
    )
    if overall := scores.read().filter("pressure is null").first():
        log.info(
            "%d held-out readings: mean error %.3f °C, of a line %.3f °C", *overall[1:]
        )
    return filled
