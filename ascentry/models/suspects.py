"""Rank launches for review by their deviation from the station's normal profile.

Each level is assigned to the *layer* around a standard pressure, by pressure or, failing that, by
height. Heights and temperatures are expressed relative to the standard atmosphere so that all
levels in a layer are comparable. Normals use exact quartiles of the deduplicated rows, and sums use
integer arithmetic, so scores do not depend on row order or duplicates.
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    month,
    rint,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ascentry.functions.air import (
    ZERO_CELSIUS,
    standard_height,
    standard_temperature_k,
    wind_components,
)
from ascentry.functions.bands import STANDARD_PRESSURES
from ascentry.functions.times import utc_date
from ascentry.functions.values import finite_or_null
from ascentry.operators.groups import (
    route_by_group_size,
    repartition_by_keys,
    repartition_by_range,
)
from ascentry.operators.merge import replace_nan_with_null
from ascentry.operators.quality import range_rule_violations, null_if_out_of_range
from ascentry.operators.quantiles import GRID_LIMIT, exact_quantiles
from ascentry.schemas import LAUNCH_KEY, LEVEL_COLUMNS, LEVEL_KEY
from ascentry.sources.scratch import materialize
from ascentry.sources.sorted_files import add_row_numbers

# Minimum spread per scored measure (height in tens of m, temperatures in degrees Celsius, wind in
# m/s). Wind is split into components because direction is circular and has no median.
MIN_SPREADS = {"gph": 1.0, "t": 0.5, "td": 1.0, "wind_east": 1.0, "wind_north": 1.0}
QUARTILES = {"low": 0.25, "mid": 0.5, "high": 0.75}
# The interquartile range of a normal distribution, in standard deviations.
IQR_IN_SIGMAS = 1.349
# Cap on a reading's deviation, also assigned to range rule violations.
MAX_DEVIATION = 10.0
# Sentinel month for a station's year-round normals.
ALL_MONTHS = 0
MILLION = 1_000_000


def rank_suspect_launches(levels: DataFrame, min_readings: int = 20) -> DataFrame:
    """Add ``rank_no`` to ``launch_scores``: 1 is the most anomalous, and null scores rank last."""
    scores = launch_scores(levels, min_readings)
    ranked = add_row_numbers(scores, [desc("score"), *LAUNCH_KEY])
    return ranked.select(col("row_no").alias("rank_no"), *scores.columns)


def launch_scores(levels: DataFrame, min_readings: int = 20) -> DataFrame:
    """Return one row per launch with its anomaly score.

    A measure's normal is its median and spread for the station, calendar month and layer. With
    fewer than ``min_readings`` readings, it falls back to the station's year-round normal, and then
    to the network-wide normal.

    Deviations are robust z-scores. ``score`` is the mean of a launch's root mean square and maximum
    deviations: about 2 for a typical launch, over 5 with one gross error and 10 if every reading is
    wrong. The ``worst_`` columns identify the reading with the largest deviation. A launch with no
    readings has a null score.
    """
    readings = materialize(_prepare_readings(levels))
    deviations = [
        struct(
            F.abs((value - normal.median) / normal.spread).alias("size"),
            lit(name).alias("measure"),
        )
        for name, value in _measure_columns().items()
        for normal in [col("normal")[name]]
    ]
    range_penalty = when(isnotnull("broken"), MAX_DEVIATION).alias("size")
    deviations.append(struct(range_penalty, col("broken").alias("measure")))
    deviation_columns = {
        f"deviation_{i}": deviation for i, deviation in enumerate(deviations)
    }
    z_scores = [col(name)["size"] for name in deviation_columns]
    capped_z_scores = [
        when(z > MAX_DEVIATION, MAX_DEVIATION).otherwise(z) for z in z_scores
    ]
    # Sum each level's deviations within its row. The join key keeps a launch's levels together.
    level_scores = (
        readings.join(_compute_normals(readings, min_readings), ["station", "month"])
        .withColumn("normal", col("normals")[col("layer")])
        .withColumns(deviation_columns)
        .select(
            *LEVEL_KEY,
            sum(zeroifnull(floor(MILLION * z**2)) for z in capped_z_scores).alias(
                "squares"
            ),
            sum(z.isNotNull().cast("int") for z in z_scores).alias("readings"),
            greatest(*deviation_columns).alias("worst"),
        )
    )
    rms_deviation = sqrt(try_divide(F.sum("squares"), F.sum("readings")) / MILLION)
    reading = struct("worst.size", "worst.measure", "pressure")
    worst = F.max(when(col("readings") > 0, reading))
    return level_scores.groupBy(*LAUNCH_KEY).agg(
        ((rms_deviation + least(worst["size"], lit(MAX_DEVIATION))) / 2).alias("score"),
        F.sum("readings").alias("readings"),
        worst.measure.alias("worst_measure"),
        worst.pressure.alias("worst_pressure"),
        worst["size"].alias("worst_deviation"),
    )


def _prepare_readings(levels: DataFrame) -> DataFrame:
    """Deduplicate levels and derive their layer, measures and first violated rule (``broken``)."""
    pressure = null_if_out_of_range("pressure")
    # Co-locate each station's rows so that later partial aggregation reduces the data shuffled.
    distinct_levels = route_by_group_size(
        replace_nan_with_null(levels.select(*LEVEL_COLUMNS)),
        LAUNCH_KEY,
        lambda regular_df: repartition_by_range(regular_df, *LAUNCH_KEY).distinct(),
        lambda oversized_df: oversized_df.distinct(),
    )
    distinct_levels = distinct_levels.withColumns(
        {
            "usual_gph": standard_height(pressure),
            "usual_t": standard_temperature_k(pressure) - ZERO_CELSIUS,
        }
    )
    measures = (
        (finite_or_null("gph") - col("usual_gph")) / 10,
        finite_or_null("t") - col("usual_t"),
        finite_or_null("td") - col("usual_t"),
        *wind_components(finite_or_null("wspd"), finite_or_null("wdir")),
    )
    height = coalesce("usual_gph", null_if_out_of_range("gph"))
    layer_edges = [
        standard_height(lit(math.sqrt(a * b))) for a, b in pairwise(STANDARD_PRESSURES)
    ]
    return distinct_levels.select(
        *LEVEL_KEY,
        month(utc_date()).alias("month"),
        coalesce(
            sum((height > edge).cast("int") for edge in layer_edges), lit(-1)
        ).alias("layer"),
        array(*map(_to_tenths, measures)).alias("tenths"),
        coalesce(
            *[
                when(violated, rule)
                for rule, violated in range_rule_violations().items()
            ]
        ).alias("broken"),
    )


def _to_tenths(value: Column) -> Column:
    """Quantize to integer tenths (instrument resolution), clamping far outside realistic values."""
    clamped = when(F.abs(value) > GRID_LIMIT, signum(value) * GRID_LIMIT).otherwise(
        value
    )
    return rint(10 * clamped).cast("short")


def _measure_columns() -> dict[str, Column]:
    """Return the measures by name, decoded from the two-byte integers in ``tenths``."""
    return {name: col("tenths")[i] / 10 for i, name in enumerate(MIN_SPREADS)}


def _compute_normals(readings: DataFrame, min_readings: int) -> DataFrame:
    """Compute ``normals`` per station and month: a map from layer to each measure's normal."""
    measures = {name: name for name in MIN_SPREADS}

    def compute_quartiles(df: DataFrame, keys: list[str]) -> DataFrame:
        return exact_quantiles(
            df.withColumns(_measure_columns()), keys, measures, QUARTILES
        )

    def build_normals(
        quartiles: DataFrame, df: DataFrame, keys: list[str], min_count: int
    ) -> DataFrame:
        counts = df.groupBy(*keys).agg(
            *[count(v).alias(name) for name, v in _measure_columns().items()]
        )
        normals = []
        for name, min_spread in MIN_SPREADS.items():
            spread = greatest(
                expr(f"{name}_high - {name}_low") / IQR_IN_SIGMAS, lit(min_spread)
            )
            normal = struct(col(f"{name}_mid").alias("median"), spread.alias("spread"))
            normals.append(when(col(name) >= min_count, normal).alias(name))
        return materialize(
            quartiles.join(counts, keys).select(*keys, struct(*normals).alias("own"))
        )

    def add_yearly_rows(df: DataFrame) -> DataFrame:
        return df.withColumn("month", explode(array("month", lit(ALL_MONTHS))))

    # A single shuffle by station and layer serves both the monthly and the yearly quartiles.
    layer_key = ["station", "layer"]
    monthly_key = ["layer", "month", "station"]
    station_quartiles = route_by_group_size(
        readings.select(*monthly_key, "tenths"),
        layer_key,
        lambda df: compute_quartiles(
            add_yearly_rows(repartition_by_keys(df, *layer_key)), monthly_key
        ),
        lambda df: compute_quartiles(add_yearly_rows(df), monthly_key),
    )
    station_normals = build_normals(
        station_quartiles, add_yearly_rows(readings), monthly_key, min_readings
    )
    network_normals = build_normals(
        compute_quartiles(readings, ["layer"]), readings, ["layer"], 1
    )
    yearly_normals = station_normals.filter(col("month") == ALL_MONTHS).selectExpr(
        *layer_key, "own as yearly"
    )
    resolved_normals = [
        expr(f"coalesce(own.{n}, yearly.{n}, network.{n}) as {n}") for n in measures
    ]
    normals_by_layer = map_from_entries(
        collect_list(struct("layer", struct(*resolved_normals)))
    )
    return materialize(
        station_normals.filter(col("month") != ALL_MONTHS)
        .join(yearly_normals, layer_key)
        .join(network_normals.withColumnRenamed("own", "network"), "layer")
        .groupBy("station", "month")
        .agg(normals_by_layer.alias("normals"))
    )
