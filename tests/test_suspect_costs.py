"""Shuffle cost of scoring launches. All levels are synthetic."""

from ascentry.models.suspects import launch_scores
from ascentry.operators import groups
from ascentry.session import overridden
from tests.growth import shuffled_rows, soundings
from tests.support import SKEW_JOIN_SETTINGS, assert_tables_equal, create_df


def test_launches_are_partially_aggregated_in_join_stage(spark, monkeypatch):
    levels = create_df(spark, soundings())
    expected = launch_scores(levels).toArrow()
    monkeypatch.setattr(groups, "TASK_ROWS", 600)
    with overridden(spark, SKEW_JOIN_SETTINGS):
        scores = launch_scores(levels)
        with shuffled_rows(spark) as rows_per_task:
            actual = scores.toArrow()
    assert sum(rows_per_task) < 1.25 * levels.count()
    assert_tables_equal(actual, expected)
