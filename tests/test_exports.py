from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from ascentry.plans.exports import export_charts, export_tables
from ascentry.plans.refresh import refresh_metrics
from ascentry.plans.report import read_report
from ascentry.schemas import METRIC_TABLE_SCHEMAS
from ascentry.session import overridden
from ascentry.sources.metric_tables import MetricTables
from tests.support import collect_sorted, create_df, collect_rows, utc

FIRST = date(2025, 10, 1)
SECOND = date(2025, 10, 2)
# Rows of each metric table for a single window, in display order.
DISPLAYED_ROWS = {
    "launches_by_cycle": [
        (utc(f"2025-10-0{n + 1} {n % 2 * 12:02}:00"), 9 - n) for n in range(4)
    ],
    "missingness_by_band": [
        (FIRST, "1000_850", 40.0),
        (FIRST, "500_200", 30.0),
        (FIRST, "850_500", 20.0),
        (SECOND, "1000_850", 10.0),
    ],
    "band_stats_daily": [
        (FIRST, "850_500", 1.5),
        (FIRST, "lt_200", 0.5),
        (SECOND, "500_200", None),
    ],
    "station_uptime": [
        ("B", utc("2025-10-02 00:00"), 1.0),
        ("a", utc("2025-10-02 12:00"), 1.0),
        ("A", utc("2025-10-01 12:00"), 2.0),
    ],
}


@pytest.fixture(scope="module")
def metrics(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("metrics"))
    for name, table in MetricTables(spark, path).tables.items():
        rows = [
            (label, *row)
            for row in reversed(DISPLAYED_ROWS[name])
            for label in ("7d", "30d")
        ]
        table.replace(create_df(spark, rows, METRIC_TABLE_SCHEMAS[name]).repartition(3))
    return path


def test_refresh_without_windows_creates_empty_tables_with_schemas(spark, tmp_path):
    path = str(tmp_path / "metrics")
    refresh_metrics(spark, str(tmp_path / "no levels yet"), path, labels=[])
    metric_tables = MetricTables(spark, path)
    for name, schema in METRIC_TABLE_SCHEMAS.items():
        display_df = metric_tables.read_for_display(name, "7d")
        assert (
            display_df.isEmpty()
            and display_df.columns == StructType.fromDDL(schema).names[1:]
        )
    assert metric_tables.exist() and read_report(spark, path).isEmpty()


@pytest.mark.parametrize("name", DISPLAYED_ROWS)
def test_tables_are_read_in_display_order(spark, metrics, name):
    rows = collect_rows(MetricTables(spark, metrics).read_for_display(name, "7d"))
    assert [row[: len(DISPLAYED_ROWS[name][0])] for row in rows] == DISPLAYED_ROWS[name]


def test_exports_each_window_in_display_order(spark, metrics, tmp_path):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert export_tables(spark, metrics, str(tmp_path)).count() == 28
    for name, expected in DISPLAYED_ROWS.items():
        part_files = sorted((tmp_path / name / "window_label=7d").glob("part-*"))
        tables = [pq.ParquetFile(file).read() for file in part_files]
        rows = [tuple(row.values()) for table in tables for row in table.to_pylist()]
        numbered = [(row_no, *row) for row_no, row in enumerate(expected, start=1)]
        assert [(row[-1], *row[: len(expected[0])]) for row in rows] == numbered


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_charts_are_filtered_by_window_measure_and_band(
    spark, metrics, tmp_path, file_format
):
    output = str(tmp_path / "charts")
    bands = ["850_500", "500_200"]
    charts_df = export_charts(
        spark, metrics, output, ["7d"], ["temperature"], bands, file_format
    )
    assert charts_df.columns[3:] == ["date", "band_500_200", "band_850_500"]
    assert collect_sorted(charts_df) == [
        ("7d", "pct_present", 1, FIRST, 30, 20),
        ("7d", "t_med", 1, FIRST, None, 1.5),
        ("7d", "t_med", 2, SECOND, None, None),
        ("7d", "t_p95", 1, FIRST, None, None),
        ("7d", "t_p95", 2, SECOND, None, None),
    ]


@pytest.mark.parametrize("choice", [{"labels": ["1yr"]}, {"labels": []}, {"bands": []}])
def test_empty_selection_returns_no_series(spark, metrics, tmp_path, choice):
    assert export_charts(spark, metrics, str(tmp_path / "charts"), **choice).isEmpty()
