"""Read the monitoring page's summary figures from the stored metric tables."""

from pyspark.sql import DataFrame, SparkSession

from ascentry.operators.reports import ReportFilters, build_report_figures
from ascentry.sources.metric_tables import MetricTables


def read_metric_tables(spark: SparkSession, metrics_path: str) -> MetricTables:
    """Return the metric tables at ``metrics_path``. Raises if no refresh has created them."""
    metric_tables = MetricTables(spark, metrics_path)
    if not metric_tables.exist():
        raise ValueError(f"no metrics have been stored in {metrics_path}")
    return metric_tables


def read_report(
    spark: SparkSession, metrics_path: str, filters: ReportFilters = ReportFilters()
) -> DataFrame:
    """Return one row per figure, reading only the selected window. An empty window has no rows."""
    return build_report_figures(
        read_metric_tables(spark, metrics_path).read(filters.window), filters
    )
