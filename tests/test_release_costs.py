"""Shuffle cost of publishing a quality-checked release. All levels are synthetic."""

from ascentry.operators import groups
from ascentry.operators.verdicts import classify_levels
from ascentry.plans.daily import TablePaths
from ascentry.plans.products import publish_release
from ascentry.schemas import LEVEL_COLUMNS
from ascentry.session import overridden
from ascentry.sources.dataset import Dataset
from ascentry.sources.levels import LevelTable
from tests.growth import shuffled_rows, soundings
from tests.support import assert_tables_equal, collect_sorted, create_df, utc


def test_large_release_shuffles_levels_about_once_per_check(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(groups, "TASK_ROWS", 600)
    levels = create_df(spark, soundings())
    paths = TablePaths(str(tmp_path))
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with overridden(spark, no_broadcast_conf), shuffled_rows(spark) as rows_per_task:
        classified_df = publish_release(levels, paths, utc("2025-10-04 00:00"))
    # Three checks and the classification shuffle levels; the rest is per-launch rows and metrics.
    assert sum(rows_per_task) < 6 * levels.count()
    released_df = classified_df.filter("verdict = 'released'")
    assert collect_sorted(
        LevelTable(spark, paths.path("levels")).read()
    ) == collect_sorted(released_df, *LEVEL_COLUMNS)


def test_splitting_oversized_launches_preserves_classification(spark, awkward_data):
    levels = Dataset(spark, awkward_data).soundings()
    split_df = classify_levels(levels, max_group_rows=7)
    assert_tables_equal(split_df.toArrow(), classify_levels(levels).toArrow())
