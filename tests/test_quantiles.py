import math

import numpy as np
import pytest

from ascentry.operators.lookback import build_lookback_windows
from ascentry.operators.quantiles import exact_quantiles
from ascentry.operators.sketches import count_summaries, estimate_window_counts
from ascentry.plans.ingest import ingest_pulls
from ascentry.plans.summaries import COUNT_SKETCHES
from ascentry.queries import monitoring
from ascentry.queries.shared_sql import WINDOWED_LEVELS
from ascentry.session import overridden
from ascentry.sources.levels import LevelTable
from tests.installation import make_raw_level
from tests.support import INF, NAN, create_df, collect_rows, run_sql, utc

FRACTIONS = {"min": 0.0, "med": 0.5, "p95": 0.95, "max": 1.0}


def quantiles_by_group(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_df(spark, rows, "name string, x double").repartition(5)
    return {
        r[0]: r[1:]
        for r in collect_rows(exact_quantiles(df, ["name"], {"x": "x"}, FRACTIONS))
    }


def test_quantiles_are_exact_at_any_resolution(spark):
    rng = np.random.default_rng(1)
    groups = {
        "tenths": rng.normal(0, 20, 2001).round(1),
        "continuous": rng.normal(0, 20, 2000),
        "within one cell": rng.uniform(0, 1e-4, 500),
        "beyond the grid": rng.normal(0, 1e6, 500),
        "far apart": [-3.14159, 271.828],
        "astride a cell edge": [0.0049, 0.0051],
        "mostly one value": [1 / 3] * 300 + [5.0] * 10,
        None: [math.e],
    }
    groups |= {f"few {n}": rng.normal(0, 0.02, n) for n in range(1, 25)}
    # Disable partition coalescing so the values in one grid cell are spread across several tasks.
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = quantiles_by_group(spark, groups)
    for name, values in groups.items():
        expected = (len(values), *np.quantile(values, list(FRACTIONS.values())))
        assert actual[name] == pytest.approx(expected, rel=1e-12, abs=1e-15), name


def test_quantiles_ignore_null_and_nan_but_include_infinity(spark):
    groups = {
        "some": [1.0, 2.0, NAN, None],
        "none": [NAN, None],
        "infinite": [-INF, 4.0, INF],
    }
    assert quantiles_by_group(spark, groups) == {
        "some": (4, 1, 1.5, 1.95, 2),
        "none": (2, None, None, None, None),
        "infinite": (3, -INF, 4, INF, INF),
    }


def assert_rank_error(estimate, sorted_values, quantile, tolerance):
    if not sorted_values:
        assert estimate is None
        return
    last_index = len(sorted_values) - 1
    min_rank = (quantile - tolerance) * last_index
    max_rank = (quantile + tolerance) * last_index
    assert (
        sorted_values[math.floor(min_rank)]
        <= estimate
        <= sorted_values[math.ceil(max_rank)]
    )


def get_sorted_values_by_group(data_dir, keys):
    agg_exprs = [
        f"list({m} ORDER BY {m}) FILTER ({m} IS NOT NULL) AS {m}"
        for m in ("t", "td", "wspd")
    ]
    statement = f"SELECT {', '.join([*keys, *agg_exprs])} FROM {WINDOWED_LEVELS} WHERE band IS NOT NULL"
    groups = run_sql(f"{statement} GROUP BY ALL", data_dir).to_pylist()
    return {tuple(group.pop(key) for key in keys): group for group in groups}


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_daily_estimates_are_within_one_percent_rank_error(spark, data_dir):
    expected = get_sorted_values_by_group(data_dir, ["window_label", "date", "band"])
    estimates = collect_rows(monitoring.approx_band_stats_daily(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(expected)
    for row in estimates:
        for values, median, p95 in zip(
            expected[row[:3]].values(), row[3::2], row[4::2]
        ):
            assert_rank_error(median, values, 0.5, 0.01)
            assert_rank_error(p95, values, 0.95, 0.01)


def test_window_estimates_are_within_two_percent_rank_error(spark, data_dir):
    groups = get_sorted_values_by_group(data_dir, ["window_label", "band"])
    expected = {
        (*key, m): v for key, group in groups.items() for m, v in group.items() if v
    }
    estimates = collect_rows(monitoring.approx_window_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(expected)
    for *key, reading_count, median, p95 in estimates:
        values = expected[tuple(key)]
        assert reading_count == len(values)
        assert_rank_error(median, values, 0.5, 0.02)
        assert_rank_error(p95, values, 0.95, 0.02)


def test_network_estimates_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        f"""SELECT window_label, count(*) AS n, count(DISTINCT station) AS stations,
                   count(DISTINCT (station, obs_time)) AS launches FROM {WINDOWED_LEVELS} GROUP BY ALL""",
        data_dir,
    )
    estimates = collect_rows(monitoring.approx_network_size(spark, data_dir))
    assert {row[0]: row[1:] for row in estimates} == {
        label: (
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for label, row_count, *distinct_counts in map(dict.values, exact.to_pylist())
    }


def test_stored_sketches_update_incrementally_after_ingest(spark, site):
    path = site.home.path("sketches")
    site.store((850.0, 1.0), (500.0, 1.0))
    COUNT_SKETCHES.rebuild(LevelTable(spark, site.table).read(), path)
    new_rows = [
        make_raw_level(n, station=name, time="2025-10-03 00:00:00")
        for n, name in enumerate("AB")
    ]
    report = ingest_pulls(site.raw(*new_rows), site.roster, site.table, site.rejects)
    COUNT_SKETCHES.update(LevelTable(spark, site.table), path, report.days)
    counts = estimate_window_counts(
        COUNT_SKETCHES.read(spark, path), build_lookback_windows("2025100300", ["7d"])
    )
    assert collect_rows(counts) == [("7d", 4, 2, 3)]


def test_rejects_window_not_aligned_to_summary_boundaries(spark):
    with pytest.raises(ValueError, match="00:00 or 12:00"):
        estimate_window_counts(
            count_summaries(create_df(spark, [])),
            build_lookback_windows(utc("2025-10-14 13:00")),
        )
