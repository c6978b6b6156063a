"""Tests for gap filling: row coverage, data leakage and accuracy against linear interpolation."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from ascentry.clock import HOUR
from ascentry.functions.times import floor_time
from ascentry.models import gaps
from ascentry.plans.products import (
    FILLED_SERIES_SCHEMA,
    SCORES_SCHEMA,
    publish_filled_series,
)
from ascentry.queries.learned_sql import SERIES_WITH_GAPS
from ascentry.sources.dataset import Dataset
from ascentry.sources.tables import Table
from tests.support import assert_tables_equal, collect_sorted, create_df, run_sql, utc


@pytest.fixture(scope="module")
def published(spark, sample_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("filled")
    levels = Dataset(spark, sample_data).soundings()
    return (
        publish_filled_series(levels, f"{output_dir}/series", f"{output_dir}/scores"),
        output_dir,
    )


def assert_rows_and_estimates(filled, data_dir):
    table = filled.toArrow()
    assert_tables_equal(
        table.drop_columns("t_estimate"), run_sql(SERIES_WITH_GAPS, data_dir)
    )
    rows = table.to_pandas()
    assert (rows.t_estimate.notna() == (rows.t.isna() | rows.held_out)).all()
    assert rows.t_estimate.dropna().between(-100, 60).all()


def test_every_gap_and_held_out_cycle_has_an_estimate(
    spark, published, sample_data, awkward_data
):
    assert_rows_and_estimates(published[0], sample_data)
    filled_edge_cases = gaps.fill_gaps(Dataset(spark, awkward_data).soundings())
    assert_rows_and_estimates(filled_edge_cases, awkward_data)


def test_stored_series_has_no_gaps_and_outperforms_linear_interpolation(
    spark, published
):
    filled, output_dir = published
    rows = filled.toArrow().to_pandas().sort_values("cycle")
    abs_errors = []
    for _, series in rows.dropna(subset="t").groupby(["station", "pressure"]):
        train = series[~series.held_out]
        held_out = series[series.held_out]
        if len(train):
            times = held_out.cycle.astype(int), train.cycle.astype(int)
            baseline = np.interp(*times, train.t, np.nan, np.nan)
            abs_errors.append(
                np.abs(np.c_[held_out.t_estimate - held_out.t, baseline - held_out.t])[
                    ~np.isnan(baseline)
                ]
            )
    model_mae, linear_mae = np.vstack(abs_errors).mean(axis=0)
    overall = collect_sorted(
        Table(spark, f"{output_dir}/scores", SCORES_SCHEMA).read()
    )[-1]
    assert overall == (
        None,
        len(np.vstack(abs_errors)),
        pytest.approx(model_mae),
        pytest.approx(linear_mae),
    )
    assert model_mae < 0.92 * linear_mae

    stored = (
        Table(spark, f"{output_dir}/series", FILLED_SERIES_SCHEMA)
        .read()
        .toArrow()
        .to_pandas()
    )
    assert (stored.t.count(), stored.estimated.sum()) == (
        len(rows),
        rows.t.isna().sum(),
    )
    assert stored.t.sum() == pytest.approx(rows.t.fillna(rows.t_estimate).sum())


def test_estimates_ignore_held_out_values_and_duplicate_rows(
    spark, published, sample_data
):
    filled = published[0]
    levels = Dataset(spark, sample_data).soundings()
    held_out = (
        filled.where("held_out").select("station", "cycle", "held_out").distinct()
    )
    flagged = levels.withColumn("cycle", floor_time("obs_time", HOUR))
    flagged = flagged.join(held_out, ["station", "cycle"], "left")
    perturbed = flagged.withColumn(
        "t", expr("if(held_out and t between -100 and 60, t / 2, t)")
    )
    refilled = gaps.fill_gaps(perturbed.union(perturbed.where("wdir < 90")))
    assert_tables_equal(refilled.drop("t").toArrow(), filled.drop("t").toArrow())


def test_estimates_follow_diurnal_cycle_and_ignore_adjacent_outlier(spark):
    # Synthetic series: 10 °C at night and 14 °C during the day, with one outlier.
    readings = {n: 10.0 + 4 * (n % 2) for n in range(400) if n not in (101, 202)} | {
        201: 55.0
    }
    start = utc("2025-01-01 00:00")
    levels = [
        ("A", start + timedelta(hours=12 * n), 850.0, None, t)
        for n, t in readings.items()
    ]
    estimates = collect_sorted(
        gaps.fill_gaps(create_df(spark, levels)).where("t is null"),
        "cycle",
        "t_estimate",
    )
    assert [t for _, t in estimates] == pytest.approx([14, 10], abs=0.2)
