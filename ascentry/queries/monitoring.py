"""Queries for monitoring metrics, persisted metric tables and the monitoring dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ascentry.operators import history, metrics, reports, sketches
from ascentry.operators.lookback import build_lookback_window, build_lookback_windows
from ascentry.operators.reports import ReportFilters
from ascentry.plans import exports, refresh, requests
from ascentry.plans.report import read_report, read_metric_tables
from ascentry.plans.summaries import COUNT_SKETCHES, QUANTILE_SKETCHES
from ascentry.queries.dates import NOW, REPORT_END
from ascentry.sources.dataset import Dataset
from ascentry.sources.metric_tables import MetricTables
from ascentry.sources.scratch import new_scratch_path

UPPER_WIND_FILTERS = ReportFilters(
    window="3mo", measure="wind", bands=("850_500", "500_200")
)


def launches_by_cycle(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Return the count and percentage of stations reporting in each cycle, per window."""
    return _compute_launches_by_cycle(spark, data_dir, end).drop("network_size")


def missingness_by_band(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Return the daily percentage of expected launches with a level in each band, per window."""
    windows = build_lookback_windows(end)
    station_days_df = metrics.station_days(
        Dataset(spark, data_dir).soundings(), windows
    )
    return metrics.missingness_by_band(station_days_df, windows)


def band_stats_daily(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Compute the exact daily median and 95th percentile of each measure by band and window."""
    return metrics.band_stats_daily(
        Dataset(spark, data_dir).soundings(), build_lookback_windows(end)
    )


def station_uptime(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END, now: datetime = NOW
) -> DataFrame:
    """Return each station's latest observation time and its age in days, per window."""
    return metrics.station_uptime(
        Dataset(spark, data_dir).soundings(), build_lookback_windows(end), now
    )


def headline_figures(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Return each window's latest-cycle reporting metrics, network size and cycle count."""
    return reports.headline_figures(
        _compute_launches_by_cycle(spark, data_dir, end)
    ).select(
        "window_label",
        "latest_cycle",
        "stations_reporting",
        "network_size",
        "pct_reporting",
        "cycles_in_window",
    )


def headline_history(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END, days: int = 365
) -> DataFrame:
    """Backfill the headline metrics as if refreshed daily for the last ``days`` days."""
    return history.headline_history(Dataset(spark, data_dir).soundings(), end, days)


def presence_chart(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Pivot band presence for charting: one row per window and date, one column per band."""
    return reports.pivot_presence(missingness_by_band(spark, data_dir, end))


def band_stats_chart(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Pivot daily statistics into chart series by measure and statistic, one column per band."""
    return reports.pivot_band_stats(band_stats_daily(spark, data_dir, end))


def selected_band_series(
    spark: SparkSession,
    data_dir: str,
    filters: ReportFilters = UPPER_WIND_FILTERS,
    end: datetime = REPORT_END,
) -> DataFrame:
    """Return daily statistics for the selected window, measure and bands, in display order."""
    levels_df = build_lookback_window(end, filters.window).select(
        Dataset(spark, data_dir).soundings()
    )
    return reports.band_series_from_levels(levels_df, filters)


def uptime_by_prefix(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "USM000",
    end: datetime = REPORT_END,
    now: datetime = NOW,
) -> DataFrame:
    """Return uptime per window for station IDs starting with ``prefix``, most recent first."""
    return reports.list_station_uptime(
        station_uptime(spark, data_dir, end, now), prefix
    )


def window_band_totals(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Return the first date, row count and station count for each window and band."""
    return metrics.window_band_totals(
        Dataset(spark, data_dir).soundings(), build_lookback_windows(end)
    )


def station_band_stats(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Compute exact band statistics over the last year, per station and network-wide."""
    last_year_df = build_lookback_window(end, "1yr").select(
        Dataset(spark, data_dir).soundings()
    )
    return metrics.station_band_stats(last_year_df)


def refresh_metrics(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END, now: datetime = NOW
) -> DataFrame:
    """Refresh metrics for all six windows and return the union of the four output tables."""
    levels_path = Dataset(spark, data_dir).path("soundings")
    metrics_path = new_scratch_path(spark, "metrics")
    refresh.refresh_metrics(spark, levels_path, metrics_path, end, now=now)
    return MetricTables(spark, metrics_path).read_stacked()


def replay_refresh_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all refresh requests and return each window's latest refresh and row counts."""
    dataset = Dataset(spark, data_dir)
    metrics_path = new_scratch_path(spark, "metrics")
    requests.process_requests(
        dataset.refresh_requests(), dataset.path("soundings"), metrics_path
    )
    return requests.get_window_status(spark, metrics_path)


def publish_report(
    spark: SparkSession,
    data_dir: str,
    filters: ReportFilters = ReportFilters(),
    end: datetime = REPORT_END,
    now: datetime = NOW,
) -> DataFrame:
    """Write the selected window's metrics and build the full dashboard report from them."""
    levels_path = Dataset(spark, data_dir).path("soundings")
    metrics_path = new_scratch_path(spark, "metrics")
    refresh.refresh_metrics(
        spark, levels_path, metrics_path, end, [filters.window], now=now
    )
    return read_report(spark, metrics_path, filters)


def export_metric_tables(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END, now: datetime = NOW
) -> DataFrame:
    """Initialize and populate the metric tables, then export them in display order.

    A refresh with no windows initializes the tables so that the dashboard can read them.
    Initialization is idempotent: rerunning it leaves populated tables unchanged.
    """
    levels_path = Dataset(spark, data_dir).path("soundings")
    metrics_path = new_scratch_path(spark, "metrics")
    refresh.refresh_metrics(spark, levels_path, metrics_path, end, labels=[], now=now)
    initial_metrics = read_metric_tables(spark, metrics_path)
    if not all(
        initial_metrics.read_for_display(name, ReportFilters.window).isEmpty()
        for name in initial_metrics.tables
    ):
        raise RuntimeError(f"the new metric tables in {metrics_path} already hold rows")
    refresh.refresh_metrics(spark, levels_path, metrics_path, end, now=now)
    refresh.refresh_metrics(spark, levels_path, metrics_path, end, labels=[], now=now)
    return exports.export_tables(spark, metrics_path, new_scratch_path(spark, "export"))


def export_chart_series(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END, now: datetime = NOW
) -> DataFrame:
    """Write the metrics and export all chart series for every window, sorted by date."""
    levels_path = Dataset(spark, data_dir).path("soundings")
    metrics_path = new_scratch_path(spark, "metrics")
    refresh.refresh_metrics(spark, levels_path, metrics_path, end, now=now)
    return exports.export_charts(spark, metrics_path, new_scratch_path(spark, "charts"))


def approx_band_stats_daily(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Estimate daily band statistics using bounded memory."""
    return sketches.approx_band_stats_daily(
        Dataset(spark, data_dir).soundings(), build_lookback_windows(end)
    )


def approx_window_quantiles(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Write half-day quantile sketches and use them to estimate window-level quantiles."""
    sketch_path = new_scratch_path(spark, "quantile-sketches")
    QUANTILE_SKETCHES.rebuild(Dataset(spark, data_dir).soundings(), sketch_path)
    return sketches.estimate_window_quantiles(
        QUANTILE_SKETCHES.read(spark, sketch_path), build_lookback_windows(end)
    )


def approx_network_size(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Write half-day count sketches and estimate distinct stations and launches per window."""
    sketch_path = new_scratch_path(spark, "count-sketches")
    COUNT_SKETCHES.rebuild(Dataset(spark, data_dir).soundings(), sketch_path)
    return sketches.estimate_window_counts(
        COUNT_SKETCHES.read(spark, sketch_path), build_lookback_windows(end)
    )


def _compute_launches_by_cycle(
    spark: SparkSession, data_dir: str, end: datetime
) -> DataFrame:
    windows = build_lookback_windows(end)
    station_days_df = metrics.station_days(
        Dataset(spark, data_dir).soundings(), windows
    )
    return metrics.launches_by_cycle(station_days_df, windows)
