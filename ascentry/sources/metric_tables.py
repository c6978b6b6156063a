"""The four stored metric tables, each partitioned by window label."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ascentry.operators.reports import DISPLAY_ORDER, filter_window
from ascentry.schemas import METRIC_TABLE_SCHEMAS
from ascentry.sources.tables import Table

KEY_COLUMNS = (
    "metric_table",
    "window_label",
    "row_no",
    "cycle",
    "date",
    "band",
    "station",
)


class MetricTables:
    """The metric tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = {
            name: Table(spark, f"{folder}/{name}", schema, partition_by="window_label")
            for name, schema in METRIC_TABLE_SCHEMAS.items()
        }

    def exist(self) -> bool:
        """Return whether a refresh has created all four tables."""
        return all(table.exists() for table in self.tables.values())

    def create_missing(self) -> None:
        """Create each missing table as an empty table with its declared schema."""
        for table in self.tables.values():
            if not table.exists():
                table.replace(table.read())

    def read(self, label: str | None = None) -> dict[str, DataFrame]:
        """Return DataFrames keyed by table name, optionally filtered to one window."""
        labels = None if label is None else [label]
        return {name: table.read(labels) for name, table in self.tables.items()}

    def read_for_display(self, name: str, label: str) -> DataFrame:
        """Read one window of a table in display order, without the label column."""
        return filter_window(self.tables[name].read([label]), label).orderBy(
            *DISPLAY_ORDER[name]
        )

    def read_stacked(self) -> DataFrame:
        """Union all tables, with the source name in ``metric_table`` and missing columns null."""
        return union_metric_tables(self.read())


def union_metric_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union metric tables by column name, with the key columns first."""
    tagged_dfs = [
        df.withColumn("metric_table", lit(name)) for name, df in tables.items()
    ]
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
    )
    keys = [name for name in KEY_COLUMNS if name in combined.columns]
    return combined.select(
        *keys, *[name for name in combined.columns if name not in keys]
    )
