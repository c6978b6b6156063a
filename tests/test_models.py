"""Evaluate models on held-out rows and on synthetic data with injected anomalies."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ascentry.models.air_masses import PROFILE_PRESSURES, cluster_profiles
from ascentry.models.change_points import (
    detect_instrument_change_points,
    find_untestable_stations,
)
from ascentry.models.dewpoint import impute_dewpoint
from ascentry.models.forecast import forecast_next_cycle
from ascentry.models.suspects import rank_suspect_launches
from ascentry.operators.launches import sample_launches
from ascentry.plans.maintenance import write_sample
from ascentry.queries import learned, readings
from ascentry.queries.dates import DEWPOINT_CUTOFF, FORECAST_START, REPORT_END
from ascentry.queries.shared_sql import ENRICHED_LEVELS
from ascentry.sources.dataset import Dataset
from ascentry.sources.levels import LevelTable
from tests.support import (
    assert_tables_equal,
    collect_sorted,
    create_df,
    collect_rows,
    run_sql,
    utc,
)

NEW_YEAR = utc("2025-01-01 00:00")


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query",
    [
        learned.dewpoint_imputation,
        learned.gap_filled_series,
        learned.analog_launches,
        readings.significant_levels,
        learned.next_cycle_forecast,
        learned.profile_clusters,
        learned.instrument_change_points,
        learned.suspect_launch_scores,
        readings.sample_launches,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).isEmpty()


def test_dewpoint_is_imputed_from_cutoff_and_never_exceeds_temperature(spark, data_dir):
    result = learned.dewpoint_imputation(spark, data_dir).toArrow()
    reference_sql = f"""
        SELECT station, obs_time, pressure, avg(t) AS t, avg(td) FILTER (isfinite(td)) AS td
        FROM {ENRICHED_LEVELS} WHERE pressure BETWEEN 200 AND 1000 AND isfinite(t)
             AND obs_time >= '{DEWPOINT_CUTOFF}' GROUP BY ALL"""
    assert_tables_equal(
        result.drop_columns("td_estimate"), run_sql(reference_sql, data_dir)
    )
    rows = result.to_pandas()
    assert (np.isfinite(rows.td_estimate) & (rows.td_estimate <= rows.t)).all()


def test_dewpoint_estimates_outperform_constant_depression_without_leakage(
    spark, sample_data
):
    levels = Dataset(spark, sample_data).soundings()
    before_cutoff = col("obs_time") < DEWPOINT_CUTOFF
    train = levels.where(before_cutoff).where("pressure between 200 and 1000")
    median_depression = train.selectExpr("median(t - td)")
    estimates = impute_dewpoint(levels, DEWPOINT_CUTOFF).toArrow()
    rows = estimates.to_pandas()
    baseline_mae = (rows.t - median_depression.first()[0] - rows.td).abs().mean()
    assert (rows.td_estimate - rows.td).abs().mean() < 0.8 * baseline_mae
    masked_estimates = impute_dewpoint(
        levels.withColumn("td", when(before_cutoff, col("td"))), DEWPOINT_CUTOFF
    )
    assert_tables_equal(
        masked_estimates.drop("td").toArrow(), estimates.drop_columns("td")
    )


def test_forecast_covers_every_known_station_and_cycle(spark, data_dir):
    result = learned.next_cycle_forecast(spark, data_dir).toArrow()
    reference_sql = f"""
        SELECT station, cycle, count(obs_time) > 0 AS reported
        FROM (SELECT DISTINCT station,
                     TIMESTAMPTZ '{FORECAST_START}' + to_hours(12 * unnest(range(14))) AS cycle
              FROM (SELECT DISTINCT station FROM {ENRICHED_LEVELS} WHERE cycle < '{FORECAST_START}'))
        LEFT JOIN {ENRICHED_LEVELS} USING (station, cycle) GROUP BY ALL"""
    assert_tables_equal(
        result.drop_columns("probability"), run_sql(reference_sql, data_dir)
    )
    assert result.to_pandas().probability.between(0, 1).all()


def test_forecasts_outperform_base_rate_without_leakage(spark, sample_data):
    levels = Dataset(spark, sample_data).soundings()
    cycle = FORECAST_START + timedelta(days=2)
    forecasts = forecast_next_cycle(levels, FORECAST_START, REPORT_END)
    rows = forecasts.toArrow().to_pandas()
    assert ((rows.probability - rows.reported) ** 2).mean() < 0.8 * rows.reported.var(
        ddof=0
    )
    past_only_forecasts = forecast_next_cycle(
        levels.where(col("obs_time") < cycle), FORECAST_START, cycle
    )
    full_data_forecasts = forecasts.where(col("cycle") <= cycle)
    assert_tables_equal(
        past_only_forecasts.drop("reported").toArrow(),
        full_data_forecasts.drop("reported").toArrow(),
    )


def test_clusters_are_compact_and_converged(spark, sample_data):
    mean_exprs = ", ".join(
        f"avg(t) FILTER (pressure = {p}) AS {name}"
        for name, p in PROFILE_PRESSURES.items()
    )
    profiles_sql = f"SELECT station, obs_time, {mean_exprs} FROM soundings WHERE t BETWEEN -100 AND 60"
    profiles = run_sql(f"{profiles_sql} GROUP BY ALL", sample_data).to_pandas().dropna()
    result = learned.profile_clusters(spark, sample_data).toArrow().to_pandas()
    rows = result.merge(profiles, validate="one_to_one")
    assert len(rows) == len(result) == len(profiles) and set(rows.cluster_no) == set(
        range(8)
    )
    points = rows[list(PROFILE_PRESSURES)]
    centroids = points.groupby(rows.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assert rows.distance.tolist() == pytest.approx(
        distances[rows.index, rows.cluster_no]
    )
    assert (distances.argmin(axis=1) == rows.cluster_no).mean() >= 0.98
    assert (rows.distance**2).mean() < 0.25 * points.var(ddof=0).sum()


@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_similar_but_distinct_profiles_form_separate_clusters(spark, distinct):
    launches = [(f"S{n}", 0.1 * min(n, distinct - 1)) for n in range(40)]
    levels = [
        (s, NEW_YEAR, p, None, t)
        for s, t in launches
        for p in PROFILE_PRESSURES.values()
    ]
    clusters = collect_rows(
        cluster_profiles(create_df(spark, levels)), "cluster_no", "distance"
    )
    assert {cluster_no for cluster_no, _ in clusters} == set(range(distinct))
    assert max(distance for _, distance in clusters) < 1e-9


def test_change_point_has_correct_station_date_and_shift(spark):
    rng = np.random.default_rng(6)
    weather = 8 * np.sin(np.arange(160) / 58) + rng.normal(0, 3, 160)
    levels = [
        (
            f"S{n}",
            NEW_YEAR + timedelta(days=day),
            pressure,
            None,
            t + rng.normal(0, 0.8),
        )
        for n in range(6)
        for day in rng.choice(160, 140, replace=False).tolist()
        for t in [weather[day] - 25 - n + (2.5 if n == 2 and day >= 90 else 0)]
        for pressure in (500.0, 300.0, 200.0)
    ]
    station_rows = [(f"S{n}", 40.0, float(n)) for n in range(6)]
    stations = create_df(spark, station_rows, "station string, lat double, lon double")
    [(station, day, shift, *_)] = collect_rows(
        detect_instrument_change_points(create_df(spark, levels), stations)
    )
    assert station == "S2" and shift == pytest.approx(2.5, abs=0.5)
    assert (day - NEW_YEAR.date()).days == pytest.approx(90, abs=2)


def detect_change_points(
    spark, num_stations, offset_fn, pressures=(850.0, 500.0, 300.0, 200.0), seed=3
):
    """Detect change points in a synthetic network with autocorrelated shared and local weather."""
    rng = np.random.default_rng(seed)

    def make_autocorrelated_noise(stddev):
        return np.convolve(rng.normal(0, stddev, 219), 0.6 ** np.arange(20), "valid")

    shared_weather = 8 * np.sin(np.arange(200) / 58) + make_autocorrelated_noise(3)
    levels = [
        (
            f"S{n}",
            NEW_YEAR + timedelta(days=day),
            p,
            None,
            t + offset_fn(n, day, p) + rng.normal(),
        )
        for n in range(num_stations)
        for day, t in enumerate(shared_weather + make_autocorrelated_noise(0.4) - 25)
        for p in pressures[: rng.integers(2, 5)]
        if rng.random() < 0.9
    ]
    station_rows = [(f"S{n}", 40.0 + n // 8, float(n % 8)) for n in range(num_stations)]
    stations = create_df(spark, station_rows, "station string, lat double, lon double")
    change_points = collect_rows(
        detect_instrument_change_points(create_df(spark, levels), stations)
    )
    return [
        (station, (day - NEW_YEAR.date()).days) for station, day, *_ in change_points
    ]


@pytest.mark.parametrize("stations", [1, 2, 3])
def test_network_wide_shift_is_not_a_change_point(spark, stations):
    assert (
        detect_change_points(spark, stations, lambda n, day, p: 6.0 * (day >= 100))
        == []
    )


def test_network_without_shifts_has_no_change_points(spark):
    assert detect_change_points(spark, 64, lambda n, day, p: 0.0, seed=11) == []


@pytest.mark.parametrize("shifted_above_hpa", [0, 600])
def test_shift_is_detected_in_truncated_soundings_and_at_low_altitude(
    spark, shifted_above_hpa
):
    def get_offset(n, day, p):
        return 4.0 * (n == 1 and day >= 100 and p > shifted_above_hpa)

    change_points = detect_change_points(
        spark, 3, get_offset, pressures=(850.0, 700.0, 500.0, 300.0)
    )
    assert change_points == [("S1", pytest.approx(100, abs=2))]


def test_shift_is_detected_without_standard_pressure_levels(spark):
    rng = np.random.default_rng(5)

    def make_level(n, day, p):
        t = 300 * (p / 1000) ** 0.18 - 273 + 2.0 * (n == 1 and day >= 60) + rng.normal()
        return f"S{n}", NEW_YEAR + timedelta(days=day), p, None, t

    days_per_station = [*[(n, 120) for n in range(5)], (5, 29)]
    rows = [
        make_level(n, day, p)
        for n, days in days_per_station
        for day in range(days)
        for p in rng.uniform(260, 990, 8)
    ]
    levels = create_df(spark, [*rows, ("S6", NEW_YEAR, 500.0, None, 99.0)])
    station_rows = [(f"S{n}", 40.0, float(n)) for n in (0, 1, 2, 3, 5, 6)]
    stations = create_df(spark, station_rows, "station string, lat double, lon double")
    [(station, day, shift, *_)] = collect_rows(
        detect_instrument_change_points(levels, stations)
    )
    assert (station, (day - NEW_YEAR.date()).days) == ("S1", pytest.approx(60, abs=1))
    assert shift == pytest.approx(2.0, abs=0.5)
    assert collect_sorted(find_untestable_stations(levels, stations)) == [
        ("S4", "no position"),
        ("S5", "too short a record"),
        ("S6", "no possible temperature"),
    ]


def test_anomaly_at_nonstandard_pressure_ranks_first_and_all_launches_are_ranked(spark):
    rng = np.random.default_rng(9)
    levels = [
        (
            "A",
            NEW_YEAR + timedelta(hours=12 * n),
            p,
            None,
            (p - 850) / 14 + rng.normal(),
        )
        for n in range(60)
        for p in (850.0, 700.0, 500.0, round(rng.uniform(500, 850), 1))
    ]
    levels.append(("A", NEW_YEAR, 612.3, None, 12.0))
    levels += [("new", NEW_YEAR, 700.0, None, -11.0), ("blank", NEW_YEAR, 700.0)]
    levels.append(("wind only", NEW_YEAR, None, 3000.0, None, None, 9.0, 270.0))
    ranked = collect_sorted(rank_suspect_launches(create_df(spark, levels)))
    assert len(ranked) == 63 and all(row[3] is not None for row in ranked[:-1])
    assert ranked[0][:3] + ranked[0][5:7] == (1, "A", NEW_YEAR, "t", 612.3)
    assert ranked[-1] == (63, "blank", NEW_YEAR, None, 0, None, None, None)


def test_scores_ignore_row_order_and_duplicates(spark, awkward_data):
    levels = Dataset(spark, awkward_data).soundings()
    scores = collect_sorted(rank_suspect_launches(levels))
    assert scores == collect_sorted(
        rank_suspect_launches(levels.union(levels.where("t > 0")).repartition(7))
    )
    assert len(scores) == levels.select("station", "obs_time").distinct().count()


def test_injected_anomalies_rank_first_with_correct_worst_measure(spark):
    rng = np.random.default_rng(8)
    anomalies = {("A", 5): [0, 15, 0, 0, 0], ("B", 9): [0, 0, 0, 0, 180]}
    levels = []
    for station, mean_t in {"A": -20, "B": 10}.items():
        for n in range(50):
            for pressure in (850.0, 700.0, 500.0):
                baseline = rng.normal(
                    [3000, mean_t, mean_t - 9, 20, 0], [20, 1, 2, 2, 5]
                )
                *other_measures, wdir = baseline + anomalies.get((station, n), 0)
                time = NEW_YEAR + timedelta(hours=12 * n)
                levels.append((station, time, pressure, *other_measures, wdir % 360))
    levels.append(("A", NEW_YEAR, 500.0, None, math.nan, math.inf))
    ranked = collect_sorted(
        rank_suspect_launches(create_df(spark, levels)),
        "rank_no",
        "station",
        "worst_measure",
    )
    assert [row[0] for row in ranked] == list(range(1, 101))
    assert {row[1:] for row in ranked[:2]} == {("A", "t"), ("B", "wind_north")}


def test_sample_is_uniform_reproducible_and_contains_complete_launches(
    spark, sample_data, tmp_path
):
    levels = Dataset(spark, sample_data).soundings()
    sampled = write_sample(levels, str(tmp_path), seed=1)
    assert collect_sorted(sampled) == collect_sorted(
        sample_launches(levels.repartition(7), seed=1)
    )
    assert collect_sorted(sampled) != collect_sorted(sample_launches(levels, seed=2))
    launches_sql = """
        SELECT station, obs_time, count(*) AS level_rows,
               count(*) OVER (PARTITION BY station) AS station_launches,
               percent_rank() OVER (PARTITION BY station ORDER BY obs_time) AS lateness
        FROM soundings GROUP BY station, obs_time"""
    all_launches = run_sql(launches_sql, sample_data).to_pandas()
    rows = sampled.toArrow().to_pandas().merge(all_launches, validate="one_to_one")
    for station, total in all_launches.station.value_counts().items():
        assert sorted(rows.draw_no[rows.station == station]) == list(
            range(1, min(total, 20) + 1)
        )
    assert (rows.lateness < 0.5).mean() == pytest.approx(
        0.5, abs=2 / math.sqrt(len(rows))
    )
    assert LevelTable(spark, str(tmp_path)).read().count() == rows.level_rows.sum()
