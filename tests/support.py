"""Helpers for building small test inputs and comparing results."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ascentry import schemas

NAN = float("nan")
INF = float("inf")
TABLE_SCHEMAS = {
    "soundings": schemas.LEVELS_SCHEMA,
    "raw_levels": schemas.RAW_LEVELS_SCHEMA,
    "archive_files": schemas.ARCHIVE_FILES_SCHEMA,
    "inventory_lines": schemas.TEXT_LINES_SCHEMA,
    "roster_lines": schemas.TEXT_LINES_SCHEMA,
    "refresh_requests": schemas.REFRESH_REQUESTS_SCHEMA,
}
# Disable broadcast joins and scale Spark's skew thresholds down to test-sized data.
SKEW_JOIN_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow(rows: Iterable[Sequence | Mapping], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling omitted values with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence | Mapping],
    schema: str = schemas.LEVELS_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(arrow(rows, schema), schema)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted(result: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return rows sorted with nulls last, for order-independent comparison."""
    rows = collect_rows(result, *columns) if isinstance(result, DataFrame) else result
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def write_dataset(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write every source table as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a dataset."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types, null counts and values match, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    assert [c.null_count for c in actual.columns] == [
        c.null_count for c in expected.columns
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    exact = [column for column in table.columns if column.type != pa.float64()]
    rounded = [
        pc.round(column, 6) for column in table.columns if column.type == pa.float64()
    ]
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(exact + rounded)}
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return table.take(order).to_pandas()
