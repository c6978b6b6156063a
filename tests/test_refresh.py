from pathlib import Path
from unittest.mock import patch

import pytest

from ascentry.operators.reports import ReportFilters
from ascentry.plans.refresh import refresh_metrics
from ascentry.plans.report import read_report
from ascentry.plans.requests import get_rejected_requests, process_requests
from ascentry.queries.monitoring import selected_band_series
from ascentry.schemas import REFRESH_REQUESTS_SCHEMA
from ascentry.sources.metric_tables import MetricTables
from tests.support import collect_sorted, create_df, collect_rows, utc

NOW = utc("2025-10-03 00:00")


@pytest.fixture
def metrics(site):
    site.store((850.0, 10.0), (300.0, -40.0))
    return site.home.path("metrics")


def test_refresh_overwrites_only_requested_labels_even_with_empty_results(
    spark, site, metrics
):
    def refresh_and_collect(end, *labels):
        refresh_metrics(spark, site.table, metrics, end, labels, now=NOW)
        return collect_sorted(MetricTables(spark, metrics).read_stacked())

    initial_rows = refresh_and_collect(None, "7d", "30d")
    assert len(initial_rows) == 12
    assert refresh_and_collect(None, "7d") == refresh_and_collect(None) == initial_rows
    assert refresh_and_collect("2020010100", "7d") == [
        row for row in initial_rows if row[1] == "30d"
    ]


@pytest.mark.parametrize("failing", ["band_stats_daily", "station_uptime"])
def test_metric_failure_leaves_all_four_tables_unchanged(spark, site, metrics, failing):
    refresh_metrics(spark, site.table, metrics, labels=["7d"], now=NOW)
    before = collect_sorted(MetricTables(spark, metrics).read_stacked())
    with patch(
        f"ascentry.operators.metrics.{failing}",
        side_effect=RuntimeError("for the test"),
    ):
        with pytest.raises(RuntimeError, match="for the test"):
            refresh_metrics(spark, site.table, metrics, "2020010100", ["7d"], now=NOW)
    assert (
        len(before) == 6
        and collect_sorted(MetricTables(spark, metrics).read_stacked()) == before
    )


def test_unknown_label_is_rejected_before_any_write(spark, site, metrics):
    with pytest.raises(ValueError, match="2wk"):
        refresh_metrics(spark, site.table, metrics, labels=["7d", "2wk"])
    assert not Path(metrics).exists()


def test_requests_use_their_own_timestamps_and_are_processed_once(spark, site, metrics):
    requests = [
        (1, NOW, None, ["7d"]),
        (2, NOW, "soon"),
        (3, utc("2025-10-06 01:00"), None, [], 9),
    ]
    for _ in range(2):
        process_requests(
            create_df(spark, requests, REFRESH_REQUESTS_SCHEMA), site.table, metrics
        )
    uptime = MetricTables(spark, metrics).tables["station_uptime"]
    assert collect_sorted(uptime.read(), "window_label", "days_since_last") == [
        ("7d", 2),
        ("9d", 5),
    ]
    assert uptime.version.number == 1
    rejected_requests = collect_rows(get_rejected_requests(spark, metrics))
    assert rejected_requests == [(2, "stamp 'soon' is not ten digits, yyyyMMddHH")]


def test_report_applies_filters(spark, site, metrics):
    refresh_metrics(spark, site.table, metrics, labels=["30d"], now=NOW)
    filters = ReportFilters(window="30d", bands=["500_200"], measure="wind", prefix="B")
    report_df = read_report(spark, metrics, filters).filter(
        "section not in ('headline', 'launches')"
    )
    assert collect_sorted(report_df) == [
        ("median", "2025-10-01", "500_200", 1, None),
        ("p95", "2025-10-01", "500_200", 1, None),
        ("presence", "2025-10-01", "500_200", 1, 50),
    ]
    assert read_report(spark, metrics, ReportFilters(window="7d")).isEmpty()


def test_empty_band_filter_returns_no_series(spark, sample_data):
    assert selected_band_series(spark, sample_data, ReportFilters(bands=[])).isEmpty()


@pytest.mark.parametrize("choice", [{"measure": "height"}, {"bands": ["surface"]}])
def test_unknown_filter_values_are_rejected(choice):
    with pytest.raises(ValueError):
        ReportFilters(**choice)
