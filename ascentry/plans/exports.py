"""Export the stored metrics as plain files, sorted in the monitoring page's display order.

Each export has its own folder, and reading its files in name order yields rows in display order.
``row_no`` records that order for readers that load files in arbitrary order. The metric tables are
not modified, and the output folder must not already exist.
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from ascentry.functions.bands import BANDS
from ascentry.operators import reports
from ascentry.plans.report import read_metric_tables
from ascentry.plans.together import run_concurrently
from ascentry.sources.metric_tables import union_metric_tables
from ascentry.sources.scratch import create_writer
from ascentry.sources.sorted_files import add_row_numbers

FORMATS = {
    "parquet": {"format": "parquet"},
    "csv": {"format": "csv", "header": "true", "timeZone": "UTC"},
}


def export_tables(
    spark: SparkSession,
    metrics_path: str,
    output: str,
    labels: Sequence[str] | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``<output>/<table>/window_label=<label>/``, and return all rows as read back."""
    metric_tables = read_metric_tables(spark, metrics_path)
    dfs = {name: table.read(labels) for name, table in metric_tables.tables.items()}

    def export_table(name: str) -> DataFrame:
        numbered = add_row_numbers(
            dfs[name], reports.DISPLAY_ORDER[name], within=["window_label"]
        )
        return _write_in_order(
            numbered, ["window_label"], f"{output}/{name}", file_format
        )

    exported = run_concurrently(spark, *[partial(export_table, name) for name in dfs])
    return union_metric_tables(dict(zip(dfs, exported)))


def export_charts(
    spark: SparkSession,
    metrics_path: str,
    output: str,
    labels: Sequence[str] | None = None,
    measures: Iterable[str] = tuple(reports.MEASURE_PREFIXES),
    bands: Sequence[str] = BANDS,
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``<output>/window_label=<label>/chart=<column>/``, and return all rows as read back.

    Charts cover the presence, median and 95th percentile of each measure, with one row per date and
    one column per band. An empty window or band selection produces no rows.
    """
    tables = read_metric_tables(spark, metrics_path).tables
    presence, stats = (
        tables[n].read(labels) for n in ("missingness_by_band", "band_stats_daily")
    )
    series = reports.chart_series(presence, stats, measures, bands)
    chart_key = ["window_label", "chart"]
    row_no = (
        row_number()
        .over(Window.partitionBy(*chart_key).orderBy("date"))
        .alias("row_no")
    )
    numbered = series.select(*chart_key, row_no, *series.columns[len(chart_key) :])
    return _write_in_order(numbered, chart_key, output, file_format)


def _write_in_order(
    df: DataFrame, partition_cols: list[str], path: str, file_format: str
) -> DataFrame:
    options = FORMATS[file_format]
    create_writer(df.orderBy(*partition_cols, "row_no")).save(
        path, partitionBy=partition_cols, **options
    )
    return (
        df.sparkSession.read.schema(df.schema).load(path, **options).select(*df.columns)
    )
