"""Exact interpolated quantiles for groups of any size.

Spark's ``percentile`` counts each distinct value of a group in memory, starting on the map side.
That is only safe for bounded cardinality, so values are first rounded to a fixed grid.
Instruments report in tenths, so rounding is usually lossless and a single scan is enough.
Groups that contain an off-grid value are corrected by a second scan, which sorts only the
distinct values in the grid cell containing the estimated quantile.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    percentile,
    rint,
    signum,
    spark_partition_id,
    struct,
    when,
)

from ascentry.functions.values import all_of, any_of, nan_to_null
from ascentry.sources.scratch import materialize

# A 0.01 grid from -500 to 500 needs at most 100,001 counters per group and measure.
CELLS_PER_UNIT = 100
GRID_LIMIT = 500.0


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with a ``rows`` count and ``<measure>_<quantile>`` columns.

    ``measures`` maps names to columns, and ``quantiles`` maps names to fractions. Quantile q is at
    zero-based position ``q * (n - 1)`` among the non-null, non-NaN values, and is null if there
    are none. The first scan runs eagerly when this function is called.
    """
    # Alias the grouping keys so they cannot collide with intermediate columns.
    key_aliases = {f"_key_{i}": key for i, key in enumerate(keys)}
    values_df = df.select(
        *[col(key).alias(name) for name, key in key_aliases.items()],
        *[nan_to_null(column).alias(name) for name, column in measures.items()],
    )
    estimates_df = materialize(
        _compute_grid_quantiles(values_df, list(key_aliases), list(measures), quantiles)
    )
    exact_df = estimates_df.filter("not off_grid").drop("off_grid")
    approx_df = estimates_df.filter("off_grid").drop("off_grid")
    if not approx_df.isEmpty():
        exact_df = exact_df.unionByName(
            _refine_quantiles(
                values_df, approx_df, list(key_aliases), list(measures), quantiles
            )
        )
    return exact_df.withColumnsRenamed(key_aliases)


def _cell_index(value: Column) -> Column:
    clamped = when(F.abs(value) > GRID_LIMIT, signum(value) * GRID_LIMIT).otherwise(
        value
    )
    return rint(clamped * CELLS_PER_UNIT).cast("int")


def _compute_grid_quantiles(
    values_df: DataFrame,
    keys: Sequence[str],
    measures: list[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute quantiles of the grid-rounded values and flag groups with any off-grid value."""
    cells = {name: _cell_index(col(name)) for name in measures}
    is_off_grid = any_of(
        cell / CELLS_PER_UNIT != col(name) for name, cell in cells.items()
    )
    rounded_df = values_df.select(
        *keys,
        is_off_grid.eqNullSafe(True).alias("moved"),
        *[c.alias(n) for n, c in cells.items()],
    )
    grouped_df = rounded_df.groupBy(*keys).agg(
        count("*").alias("rows"),
        bool_or("moved").alias("off_grid"),
        *[percentile(name, list(quantiles.values())).alias(name) for name in measures],
    )
    quantile_cols = [
        (col(name)[i] / CELLS_PER_UNIT).alias(f"{name}_{quantile}")
        for name in measures
        for i, quantile in enumerate(quantiles)
    ]
    return grouped_df.select(*keys, "rows", "off_grid", *quantile_cols)


def _refine_quantiles(
    values_df: DataFrame,
    approx_df: DataFrame,
    keys: Sequence[str],
    measures: list[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles for the groups in ``approx_df``.

    Rounding preserves order, so the two values bracketing a quantile are either in the grid cell
    of its estimate, or are the largest value below that cell and the smallest above it. The values
    on each side of the cell can therefore be reduced to a count and that one boundary value.
    """
    measure_by_output = {
        f"{measure}_{name}": measure for measure in measures for name in quantiles
    }
    fraction = get(lit(list(quantiles.values()) * len(measures)), "target")
    bounds_df = (
        _with_cumulative_counts(
            _value_counts(values_df, approx_df, keys, measure_by_output)
        )
        .withColumn("position", fraction * (col("total") - 1))
        .groupBy("group", "target", "position")
        .agg(
            expr("min(value) filter (where through > floor(position)) as below"),
            expr("min(value) filter (where through > ceil(position)) as above"),
        )
    )
    lower = col("below")
    upper = col("above")
    weight = col("position") % 1
    quantile = when(lower == upper, lower).otherwise(
        (1 - weight) * lower + weight * upper
    )
    quantile_cols = [
        F.max(when(col("target") == i, quantile)).alias(name)
        for i, name in enumerate(measure_by_output)
    ]
    return (
        bounds_df.groupBy("group")
        .agg(*quantile_cols)
        .select("group.*", *measure_by_output)
    )


def _value_counts(
    values_df: DataFrame,
    approx_df: DataFrame,
    keys: Sequence[str],
    measure_by_output: Mapping[str, str],
) -> DataFrame:
    """Count the rows (``n``) represented by each ``value``, per ``group`` and ``target`` quantile."""
    join_condition = all_of(col(f"v.{key}").eqNullSafe(col(f"r.{key}")) for key in keys)
    targets = [
        struct(
            lit(i).alias("target"),
            col(f"v.{measure}").alias("value"),
            signum(
                _cell_index(col(f"v.{measure}")) - _cell_index(col(f"r.{name}"))
            ).alias("side"),
        )
        for i, (name, measure) in enumerate(measure_by_output.items())
    ]
    side, value = col("side"), col("value")
    return (
        values_df.alias("v")
        .join(approx_df.alias("r"), join_condition)
        .select(*[f"r.{key}" for key in keys], "rows", inline(array(*targets)))
        .filter(value.isNotNull())
        .groupBy(
            *keys, "rows", "target", "side", when(side == 0, value).alias("in_cell")
        )
        .agg(
            count("*").alias("n"),
            when(side < 0, F.max(value)).otherwise(F.min(value)).alias("value"),
        )
        .select(struct(*keys, "rows").alias("group"), "target", "value", "n")
    )


def _with_cumulative_counts(counts_df: DataFrame) -> DataFrame:
    """Add the cumulative row count (``through``) and the ``total`` for each group and target.

    Values are range-partitioned, and each partition's running sum is offset by the total of the
    preceding partitions. This spreads even a high-cardinality grid cell across tasks.
    """
    repartitioned_df = counts_df.repartitionByRange("group", "target", "value")
    partitioned_df = materialize(
        repartitioned_df.withColumn("range", spark_partition_id())
    )
    range_keys = ["group", "target", "range"]
    target_window = Window.partitionBy("group", "target")
    sizes_df = partitioned_df.groupBy(*range_keys).agg(F.sum("n").alias("size"))
    offsets_df = sizes_df.withColumns(
        {
            "before": F.sum("size").over(target_window.orderBy("range")) - col("size"),
            "total": F.sum("size").over(target_window),
        }
    )
    running_count = F.sum("n").over(Window.partitionBy(*range_keys).orderBy("value"))
    return partitioned_df.join(offsets_df, range_keys).withColumn(
        "through", col("before") + running_count
    )
