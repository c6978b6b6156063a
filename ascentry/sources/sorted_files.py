"""Assign consecutive row numbers using globally sorted files.

``row_number`` over an unpartitioned window sends every row through one task. Instead, rows are
range-partitioned into sorted files, and each row is numbered by its position in its file plus the
row count of all preceding files. The order is persisted, so numbers are stable across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id

from ascentry.sources.scratch import materialize, new_scratch_path, create_writer

# Spark pads part numbers to five digits, so more files than this would not sort by name.
MAX_FILES = 100_000


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    path: str | None = None,
) -> DataFrame:
    """Add a 1-based ``row_no`` column in the given sort order.

    Numbering restarts for each ``within`` group. These columns must have low cardinality, like a
    window label. The sorted Parquet files go to ``path``, which must not exist, or by default to
    scratch storage.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "sorted")
    _write_sorted(df, [*within, *order_by], path)

    sorted_df = spark.read.schema(df.schema).parquet(path)
    indexed = sorted_df.selectExpr(
        "*", "_metadata.file_name as _file", "_metadata.row_index as _index"
    )
    file_stats = indexed.groupBy(*within, "_file").agg(
        count("*").alias("rows"), F.min("_index").alias("first_index")
    )
    rows_before = F.sum("rows").over(
        Window.partitionBy(*within).orderBy("_file")
    ) - col("rows")
    offsets = file_stats.select(
        *within, "_file", (rows_before - col("first_index") + 1).alias("_offset")
    )
    # One offset per file, so MAX_FILES bounds the broadcast size.
    return indexed.join(broadcast(offsets), [*within, "_file"]).select(
        *df.columns, (col("_offset") + col("_index")).alias("row_no")
    )


def add_group_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, each row's 0-based sort position in its group. ``keys`` must be non-null.

    Unlike a window function, this distributes a group of any size across many tasks.
    """
    numbered = add_row_numbers(df, [*keys, *order_by])
    group_starts = materialize(
        numbered.groupBy(*keys).agg(F.min("row_no").alias("_first"))
    )
    position = (col("row_no") - col("_first")).alias("place")
    return numbered.join(group_starts, list(keys)).select(*df.columns, position)


def _write_sorted(df: DataFrame, order_by: Sequence[Column | str], path: str) -> None:
    # Break ties by source partition ID so that equal keys can span range partitions.
    tagged = df.withColumn("_origin", spark_partition_id())
    sort_keys = [*order_by, "_origin"]
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MAX_FILES:
        sorted_df = tagged.repartitionByRange(
            MAX_FILES, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    else:
        sorted_df = tagged.orderBy(*sort_keys)
    create_writer(sorted_df.drop("_origin")).option("maxRecordsPerFile", 0).parquet(
        path
    )
