"""Partitioning and data skew handling for per-group transformations."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ascentry.schemas import LAUNCH_KEY
from ascentry.sources.scratch import materialize

MAX_GROUP_ROWS = 200_000
# Target rows per task. Each aggregate and sort after the shuffle buffers its own copy of them.
TASK_ROWS = 250_000

Transformation = Callable[[DataFrame], DataFrame]


def route_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    local_transform: Transformation,
    distributed_transform: Transformation,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply one of two equivalent transformations to each group, depending on its row count.

    Groups of up to ``max_rows`` go to ``local_transform``, which may collect each into a list or a
    window partition and so needs a single shuffle. Larger groups go to ``distributed_transform``,
    which must use only aggregates and joins that Spark can distribute across tasks.
    """
    keys = list(keys)
    skewed_keys = materialize(
        rows.groupBy(*keys).count().filter(col("count") > max_rows)
    )
    if skewed_keys.isEmpty():
        return local_transform(rows)
    local_result = local_transform(rows.join(skewed_keys, keys, "left_anti"))
    return local_result.unionByName(
        distributed_transform(rows.join(skewed_keys, keys, "left_semi"))
    )


def apply_per_launch(
    rows: DataFrame, transform: Transformation, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Apply per-launch aggregations, using a single shuffle for launches of up to ``max_rows``."""
    return route_by_group_size(
        rows,
        LAUNCH_KEY,
        lambda df: transform(repartition_by_keys(df, *LAUNCH_KEY)),
        transform,
        max_rows,
    )


def repartition_by_keys(
    rows: DataFrame, *keys: str, size: int | None = None
) -> DataFrame:
    """Hash-partition by ``keys``, scaling the number of partitions with the row count.

    By default, Spark starts from a fixed number of partitions and coalesces them by byte size,
    which puts millions of levels in one task. Triggers a count unless ``size`` (in rows) is given.
    """
    partition_args = _num_partitions_args(
        rows.sparkSession, rows.count() if size is None else size
    )
    return rows.repartition(*partition_args, *keys)


def repartition_by_range(
    rows: DataFrame, *sort_cols: Column | str, size: int | None = None
) -> DataFrame:
    """Range-partition by ``sort_cols``, sizing partitions as ``repartition_by_keys`` does."""
    partition_args = _num_partitions_args(
        rows.sparkSession, rows.count() if size is None else size
    )
    return rows.repartitionByRange(*partition_args, *sort_cols)


def fits_one_task(size: int) -> bool:
    """Return whether ``size`` rows fit in one task, so that any partitioning is safe."""
    return size <= TASK_ROWS


def _num_partitions_args(spark: SparkSession, size: int) -> list[int]:
    """Return ``[num_partitions]`` as a multiple of the core count, or ``[]`` to let Spark choose."""
    num_cores = spark.sparkContext.defaultParallelism
    return (
        []
        if fits_one_task(size)
        else [num_cores * math.ceil(size / (num_cores * TASK_ROWS))]
    )
