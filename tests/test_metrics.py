from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ascentry.operators import metrics, reports
from ascentry.operators.history import headline_history
from ascentry.operators.lookback import (
    LookbackWindow,
    build_lookback_windows,
    assign_window_masks,
    explode_window_mask,
)
from ascentry.sources.dataset import Dataset
from tests.support import (
    assert_tables_equal,
    collect_sorted,
    create_df,
    collect_rows,
    utc,
)

END = utc("2024-01-08 12:00")
WEEK = build_lookback_windows(END, ["7d"])
# Synthetic levels with hand-calculated expected metrics: station, time, pressure, t, td, wspd.
LEVELS = [
    ("A", "2024-01-01 12:00", 1000, 20, 15, 2),
    ("A", "2024-01-01 12:00", 850, 10, 5, 6),
    ("A", "2024-01-01 12:00", 500, -10, None, 20),
    ("A", "2024-01-01 12:00", 200, -50, -60, 40),
    ("A", "2024-01-08 00:00", 925, 12, 8, 4),
    ("A", "2024-01-08 12:00", 925, 16, 10, 8),
    ("A", "2024-01-08 12:01", 925, 99, 99, 99),
    ("B", "2024-01-08 00:30", 199.9, None, None, None),
    ("B", "2024-01-08 12:00", 1013, 25, 20, 1),
    ("C", "2024-01-08 06:00", 900, 20, None, 12),
    ("D", "2024-01-05 12:00", None, None, None, 5),
    ("E", "2023-12-31 12:00", 700, 0, -5, 10),
]
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 1, 8)


@pytest.fixture(scope="module")
def levels(spark):
    return create_df(
        spark, [(s, utc(time), p, None, *measures) for s, time, p, *measures in LEVELS]
    )


def launches(levels, windows):
    return metrics.launches_by_cycle(metrics.station_days(levels, windows), windows)


def test_lookback_windows_span_whole_days():
    days = {
        w.label: (w.end - w.start).days
        for w in build_lookback_windows("2025101412", days=14)
    }
    assert days == {
        "7d": 7,
        "30d": 30,
        "3mo": 90,
        "6mo": 180,
        "ytd": 287,
        "1yr": 365,
        "14d": 14,
    }


def test_lookback_windows_are_deduplicated():
    assert [w.label for w in build_lookback_windows(END, ["30d", "30d"], days=30)] == [
        "30d"
    ]


@pytest.mark.parametrize(
    "options", [{"labels": ["7D"]}, {"labels": [None]}, {"days": 0}]
)
def test_invalid_lookback_windows_are_rejected(options):
    with pytest.raises(ValueError):
        build_lookback_windows(END, **options)


timestamps_strategy = st.integers(0, 16).map(
    lambda quarter_days: END + timedelta(hours=6 * quarter_days)
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    bounds=st.lists(
        st.tuples(timestamps_strategy, timestamps_strategy).map(sorted),
        min_size=1,
        max_size=5,
    )
)
def test_rows_are_assigned_to_matching_windows_with_one_mask_per_window_and_date(
    spark, bounds
):
    windows = [LookbackWindow(f"w{index}", *pair) for index, pair in enumerate(bounds)]
    times = [
        END + timedelta(hours=6 * n, microseconds=m)
        for n in range(17)
        for m in (-1, 0, 1)
    ]
    with_masks = assign_window_masks(
        create_df(spark, [("A", time) for time in times]), windows
    )
    labelled = explode_window_mask(
        with_masks.selectExpr("*", "windows as mask"), windows
    )
    rows = collect_rows(labelled, "window_label", "obs_time", "date", "mask")
    expected = [
        (w.label, time) for w in windows for time in times if w.start <= time <= w.end
    ]
    assert sorted(row[:2] for row in rows) == expected
    assert len({(r[0], r[2], r[3]) for r in rows}) == len({(r[0], r[2]) for r in rows})


def test_launches_by_cycle(levels):
    assert collect_sorted(
        launches(levels, WEEK), "cycle", "stations_reporting", "pct_reporting"
    ) == [
        (utc("2024-01-01 12:00"), 1, 25),
        (utc("2024-01-05 12:00"), 1, 25),
        (utc("2024-01-08 00:00"), 2, 50),
        (utc("2024-01-08 12:00"), 2, 50),
    ]


def test_ytd_window_starts_on_december_31_and_has_own_network_size(levels):
    headline = reports.headline_figures(
        launches(levels, build_lookback_windows(END, ["7d", "ytd"]))
    )
    figures = collect_sorted(
        headline, "window_label", "network_size", "pct_reporting", "cycles_in_window"
    )
    assert figures == [("7d", 4, 50, 4), ("ytd", 5, 40, 5)]


def test_missingness_by_band(levels):
    presence = metrics.missingness_by_band(metrics.station_days(levels, WEEK), WEEK)
    assert collect_sorted(presence, "date", "band", "pct_present") == [
        (FIRST_DAY, "1000_850", 12.5),
        (FIRST_DAY, "500_200", 12.5),
        (FIRST_DAY, "850_500", 12.5),
        (LAST_DAY, "1000_850", 25),
        (LAST_DAY, "lt_200", 12.5),
    ]
    available_bands = collect_rows(reports.available_bands(presence), "band")
    assert available_bands == [("1000_850",), ("500_200",), ("850_500",), ("lt_200",)]
    assert collect_sorted(reports.pivot_presence(presence, ["lt_200"])) == [
        ("7d", LAST_DAY, 12.5)
    ]
    assert reports.pivot_presence(presence, []).isEmpty()


def test_band_stats_daily(levels):
    stats = collect_sorted(metrics.band_stats_daily(levels, WEEK).drop("window_label"))
    assert {row[:2]: row[2:] for row in stats} == {
        (FIRST_DAY, "1000_850"): pytest.approx((15, 19.5, 10, 14.5, 4, 5.8)),
        (FIRST_DAY, "500_200"): (-50, -50, -60, -60, 40, 40),
        (FIRST_DAY, "850_500"): (-10, -10, None, None, 20, 20),
        (LAST_DAY, "1000_850"): pytest.approx((16, 19.6, 9, 9.9, 8, 11.6)),
        (LAST_DAY, "lt_200"): (None,) * 6,
    }


def test_uptime_is_sorted_by_last_seen_date_descending(levels):
    uptime = metrics.station_uptime(levels, WEEK, utc("2024-01-10 00:00"))
    listing = reports.list_station_uptime(uptime)
    assert collect_sorted(
        listing, "row_no", "station", "last_seen", "days_since_last"
    ) == [
        (1, "A", END, 2),
        (2, "B", END, 2),
        (3, "C", utc("2024-01-08 06:00"), 2),
        (4, "D", utc("2024-01-05 12:00"), 5),
    ]
    assert reports.filter_station_prefix(uptime, "_").isEmpty()


def test_history_matches_refreshes_ending_mid_cycle(spark, awkward_data):
    stored = Dataset(spark, awkward_data).soundings()
    last_end = utc("2025-10-13 12:15")
    history = headline_history(stored, last_end, 3)
    for end in (last_end, last_end - timedelta(days=2)):
        refreshed = reports.headline_figures(
            launches(stored, build_lookback_windows(end))
        )
        snapshot = history.filter(history.window_end == end).select(*refreshed.columns)
        assert_tables_equal(snapshot.toArrow(), refreshed.toArrow())
