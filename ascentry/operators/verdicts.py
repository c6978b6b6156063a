"""Combine the quality checks into a single verdict for each stored row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from ascentry.operators import quality
from ascentry.operators.groups import (
    MAX_GROUP_ROWS,
    route_by_group_size,
    repartition_by_range,
)
from ascentry.operators.merge import SORT_KEY, replace_nan_with_null
from ascentry.schemas import LAUNCH_KEY, LEVEL_COLUMNS, LEVEL_KEY, MEASURES
from ascentry.sources.scratch import materialize

RELEASED = "released"


def classify_levels(
    levels: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return each distinct row (NaN as null) with its ``copies`` and first matching ``verdict``.

    - 'impossible': it violates a range rule.
    - 'copied': its launch duplicates the profile of an earlier launch.
    - 'outlier': its temperature is a statistical outlier for that location.
    - 'height': the layers both below and above it fail the hydrostatic check.
    - 'duplicate': another valid row with the same key has fewer nulls or, on a tie, lower values.
    - 'released': none of the above. At most one row per key is released.

    Every check runs on the full input, so none depends on what another rejects. The result is
    materialized in files that are range-partitioned by time, except for oversized launches.
    """
    copied = quality.find_duplicate_profiles(levels).filter(
        "station != first_station or obs_time != first_time"
    )
    failures = {
        "copied": copied.select(*LAUNCH_KEY),
        "outlier": quality.temperature_outliers(levels).select(*LEVEL_KEY, "t"),
        "height": _find_levels_between_failed_layers(quality.hydrostatic_check(levels)),
    }
    failures = {
        name: materialize(failed_keys) for name, failed_keys in failures.items()
    }
    # Union the failed keys with the levels so that a single shuffle co-locates them all.
    df = replace_nan_with_null(levels.select(*LEVEL_COLUMNS))
    for name, failed_keys in failures.items():
        df = df.unionByName(
            failed_keys.withColumn("finding", lit(name)), allowMissingColumns=True
        )
    classified = route_by_group_size(
        df,
        LAUNCH_KEY,
        lambda small_df: _classify_local(
            repartition_by_range(small_df, "obs_time", "station"), failures
        ),
        lambda large_df: _classify_distributed(
            large_df.filter("finding is null"), failures
        ),
        max_group_rows,
    )
    return materialize(classified)


def _classify_local(df: DataFrame, failures: Mapping[str, DataFrame]) -> DataFrame:
    df = df.groupBy(*LEVEL_COLUMNS, "finding").agg(count("*").alias("copies"))
    # Each check's key is a prefix of this sort order, so their windows share a single sort.
    sort_cols = [*SORT_KEY, "t"]
    df = df.sortWithinPartitions(*sort_cols)
    for name, failed_keys in failures.items():
        key_window = Window.partitionBy(
            *sorted(failed_keys.columns, key=sort_cols.index)
        )
        has_failed = bool_or(col("finding") == name).over(key_window)
        df = df.withColumn(name, when(has_failed, name))
    df = df.filter("finding is null").select(
        *LEVEL_COLUMNS, "copies", _failure_reason(failures)
    )
    dedup_window = Window.partitionBy(*SORT_KEY).orderBy(
        isnotnull("fault"), _dedup_sort_key()
    )
    dedup_verdict = when(row_number().over(dedup_window) > 1, "duplicate").otherwise(
        RELEASED
    )
    return df.select(
        *LEVEL_COLUMNS, "copies", coalesce("fault", dedup_verdict).alias("verdict")
    )


def _classify_distributed(
    levels: DataFrame, failures: Mapping[str, DataFrame]
) -> DataFrame:
    df = levels.groupBy(*LEVEL_COLUMNS).agg(count("*").alias("copies"))
    for name, failed_keys in failures.items():
        df = df.join(
            failed_keys.withColumn(name, lit(name)), failed_keys.columns, "left"
        )
    df = materialize(df.select(*LEVEL_COLUMNS, "copies", _failure_reason(failures)))

    # Wrap the join key in a struct so that null pressures compare equal.
    keyed = df.withColumn("key", struct(*LEVEL_KEY))
    valid_by_key = keyed.filter("fault is null").groupBy("key")
    key_stats = valid_by_key.agg(
        F.min(_dedup_sort_key()).alias("best"), count("*").alias("rivals")
    )
    dedup_verdict = when(_dedup_sort_key() != col("best"), "duplicate").otherwise(
        RELEASED
    )
    return keyed.join(
        materialize(key_stats.filter("rivals > 1")), "key", "left"
    ).select(
        *LEVEL_COLUMNS, "copies", coalesce("fault", dedup_verdict).alias("verdict")
    )


def _failure_reason(failures: Mapping[str, DataFrame]) -> Column:
    return coalesce(when(quality.is_out_of_range(), "impossible"), *failures).alias(
        "fault"
    )


def _find_levels_between_failed_layers(layers: DataFrame) -> DataFrame:
    bounds = explode(array("bottom_pressure", "top_pressure")).alias("pressure")
    shared_bounds = (
        layers.select(*LAUNCH_KEY, bounds)
        .groupBy(*LEVEL_KEY)
        .count()
        .filter("count = 2")
    )
    return shared_bounds.drop("count")


def _dedup_sort_key() -> Column:
    null_count = sum(isnull(name).cast("int") for name in MEASURES)
    nulls_last = [coalesce(name, lit(float("nan"))).alias(name) for name in MEASURES]
    return struct(null_count.alias("missing"), *nulls_last)
