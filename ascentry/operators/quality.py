"""Data quality checks for missing, out-of-range, duplicated and implausible readings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    bool_and,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log,
    median,
    rint,
    sequence,
    signum,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from ascentry.clock import HOUR, MICROSECOND
from ascentry.functions.air import (
    POISSON_EXPONENT,
    SCALE_HEIGHT_PER_KELVIN,
    ZERO_CELSIUS,
)
from ascentry.functions.bands import BAND_EDGES, STANDARD_PRESSURES, assign_band
from ascentry.functions.times import (
    cycle_number,
    floor_time,
    is_synoptic,
    format_month,
    period_number,
    utc_date,
    utc_month,
)
from ascentry.functions.values import any_of, is_finite, nan_to_null, percent
from ascentry.operators.groups import (
    MAX_GROUP_ROWS,
    route_by_group_size,
    apply_per_launch,
    repartition_by_keys,
)
from ascentry.operators.merge import replace_nan_with_null
from ascentry.operators.metrics import assign_bands
from ascentry.operators.neighbours import find_neighbours_among
from ascentry.operators.quantiles import exact_quantiles
from ascentry.schemas import LAUNCH_KEY, LEVEL_COLUMNS, LEVEL_KEY, MEASURES
from ascentry.sources import archive
from ascentry.sources.scratch import materialize

# Physically valid ranges, keyed by the column that each rule validates.
RANGE_RULES = {
    "pressure": "pressure > 0 and pressure <= 1100",
    "gph": "gph between -500 and 50000",
    "t": "t between -100 and 60",
    "td": "td <= t",
    "wspd": "wspd between 0 and 150",
    "wdir": "wdir between 0 and 360",
}
# Scales a median absolute deviation to the standard deviation of normally distributed data.
MAD_TO_SIGMA = 1.4826
# Fraction of a layer's maximum possible thickness departure that the hydrostatic check allows.
STABLE_FRACTION = 0.75
# Resolution of each measure in station files (steps per unit), and the tolerance for equality.
FILE_RESOLUTION = {"gph": 1, "t": 10, "td": 10, "wspd": 10, "wdir": 1}
AGREEMENT_TOLERANCE = 0.001


def null_if_out_of_range(name: str) -> Column:
    """Return the column with values that fail its range rule replaced by null."""
    return when(expr(RANGE_RULES[name]), col(name))


def range_rule_violations() -> dict[str, Column]:
    """Return a violation flag per range rule. Expects no NaN; nulls are not violations."""
    return {name: expr(f"({rule}) is false") for name, rule in RANGE_RULES.items()}


def is_out_of_range() -> Column:
    """Return whether a level violates any range rule. Expects no NaN."""
    return any_of(range_rule_violations().values())


def check_ranges(levels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split levels into valid and invalid rows, adding ``failed_rules`` to the invalid ones."""
    is_invalid = is_out_of_range()
    cleaned = replace_nan_with_null(levels)
    failed_rules = concat_ws(
        ",",
        *[when(violated, name) for name, violated in range_rule_violations().items()],
    )
    return cleaned.filter(~is_invalid), cleaned.filter(is_invalid).withColumn(
        "failed_rules", failed_rules
    )


def measure_missingness(levels: DataFrame) -> DataFrame:
    """Compute the percentage of levels missing each measure, by date and band.

    A measure counts as missing only if it is null or NaN in every row with that level's key.
    """
    missing_flags = (
        assign_bands(levels)
        .groupBy(*LEVEL_KEY)
        .agg(*[bool_and(nan_to_null(name).isNull()).alias(name) for name in MEASURES])
    )
    return (
        missing_flags.groupBy(utc_date().alias("date"), assign_band().alias("band"))
        .agg(
            count("*").alias("levels"),
            *[count_if(name).alias(name) for name in MEASURES],
        )
        .unpivot(["date", "band", "levels"], list(MEASURES), "measure", "lacking")
        .select("date", "band", "measure", "levels", "lacking")
        .withColumn("pct_missing", percent(col("lacking"), col("levels")))
    )


def find_duplicate_profiles(levels: DataFrame, min_pairs: int = 5) -> DataFrame:
    """Find launches that have the same set of ``(pressure, t)`` pairs as another launch.

    Each set is identified by its size and an order-independent 192-bit digest, so profiles are
    never collected or compared pairwise. For a trillion launches, the probability of any false
    match is below 1e-33.
    """
    digests = {
        f"digest_{seed}": bit_xor(xxhash64(lit(seed), "pressure", "t"))
        for seed in range(3)
    }

    def hash_profiles(df: DataFrame) -> DataFrame:
        by_launch = df.distinct().groupBy(*LAUNCH_KEY)
        return by_launch.agg(
            count("*").alias("pairs"), *[d.alias(n) for n, d in digests.items()]
        )

    pairs = levels.select(*LEVEL_KEY, "t").dropna(subset=["pressure", "t"])
    profiles = materialize(
        apply_per_launch(pairs, hash_profiles).filter(col("pairs") >= min_pairs)
    )
    first_launch = F.min(struct("obs_time", "station"))
    duplicate_groups = materialize(
        profiles.groupBy(*digests, "pairs")
        .agg(
            count("*").alias("group_size"),
            first_launch.station.alias("first_station"),
            first_launch.obs_time.alias("first_time"),
        )
        .filter("group_size > 1")
    )
    return profiles.join(duplicate_groups, [*digests, "pairs"]).select(
        *LAUNCH_KEY, "pairs", "group_size", "first_station", "first_time"
    )


def hydrostatic_check(levels: DataFrame, min_tolerance: float = 50.0) -> DataFrame:
    """Find layers between standard pressures whose heights and temperatures are inconsistent.

    ``residual`` is the reported thickness minus the thickness expected from the layer's
    temperature, in metres. A height error gives residuals of opposite sign in the layers below
    and above it; a temperature error gives residuals of the same sign.

    Each pair of consecutive standard pressures in a launch forms a layer, using the means of their
    distinct readings. Only the boundary values are known, but in stable air the temperature lies
    between the dry adiabats through the bottom and the top. ``tolerance`` scales with that range,
    which is wide for thick layers and near the tropopause.
    """
    profile_window = Window.partitionBy("obs_time", "station").orderBy(desc("pressure"))
    top = col("top")
    bottom_kelvin = col("t") + ZERO_CELSIUS
    top_kelvin = top.t + ZERO_CELSIUS
    metres_per_kelvin = SCALE_HEIGHT_PER_KELVIN * log(col("pressure") / top.pressure)
    adiabatic_ratio = (col("pressure") / top.pressure) ** POISSON_EXPONENT
    max_departure = (
        metres_per_kelvin
        * (
            top_kelvin * (1 + adiabatic_ratio)
            - bottom_kelvin * (1 + 1 / adiabatic_ratio)
        )
        / 4
    )

    def build_layers(df: DataFrame) -> DataFrame:
        by_level = df.distinct().groupBy(*LEVEL_KEY)
        means = by_level.agg(avg("gph").alias("gph"), avg("t").alias("t"))
        return means.withColumn(
            "top", lead(struct("pressure", "gph", "t")).over(profile_window)
        )

    is_usable = (
        col("pressure").isin(*STANDARD_PRESSURES) & is_finite("gph") & is_finite("t")
    )
    return (
        apply_per_launch(
            levels.filter(is_usable).select(*LEVEL_KEY, "gph", "t"), build_layers
        )
        .select(
            *LAUNCH_KEY,
            col("pressure").alias("bottom_pressure"),
            top.pressure.alias("top_pressure"),
            (top.gph - col("gph")).alias("thickness"),
            (metres_per_kelvin * (bottom_kelvin + top_kelvin) / 2).alias("expected"),
            greatest(STABLE_FRACTION * max_departure, lit(min_tolerance)).alias(
                "tolerance"
            ),
        )
        .withColumn("residual", col("thickness") - col("expected"))
        .filter("abs(residual) > tolerance")
    )


def select_edge_temperatures(
    levels: DataFrame, pressures: Sequence[float] = BAND_EDGES
) -> DataFrame:
    """Select the key and ``t`` of rows with a finite temperature and a pressure in ``pressures``."""
    condition = col("pressure").isin(list(pressures)) & is_finite("t")
    return levels.filter(condition).select(*LEVEL_KEY, "t")


def temperature_outliers(
    levels: DataFrame,
    max_score: float = 5.0,
    min_readings: int = 10,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Find band-edge temperatures far from the median for their station, pressure and month.

    ``score`` is a robust z-score based on the median absolute deviation (MAD).
    """
    group_cols = ["station", "pressure", "month"]
    deviation = col("t") - col("t_med")

    def add_small_group_stats(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*group_cols)
        # Omit pressure here: Spark normalizes floating-point keys, which would add another shuffle.
        return (
            repartition_by_keys(df, "station", "month")
            .distinct()
            .withColumns(
                {"rows": count("*").over(window), "t_med": median("t").over(window)}
            )
            .withColumn("t_mad", median(F.abs(deviation)).over(window))
        )

    def add_large_group_stats(df: DataFrame) -> DataFrame:
        deduped = materialize(df.distinct())
        with_median = deduped.join(
            exact_quantiles(deduped, group_cols, {"t": "t"}, {"med": 0.5}), group_cols
        )
        abs_deviations = with_median.withColumn("distance", F.abs(deviation))
        mad_stats = exact_quantiles(
            abs_deviations, group_cols, {"t": "distance"}, {"mad": 0.5}
        )
        return with_median.join(mad_stats.drop("rows"), group_cols)

    readings = select_edge_temperatures(levels).withColumn("month", utc_month())
    return (
        route_by_group_size(
            readings,
            group_cols,
            add_small_group_stats,
            add_large_group_stats,
            max_group_rows,
        )
        .withColumn("score", try_divide(deviation, MAD_TO_SIGMA * col("t_mad")))
        .filter((col("rows") >= min_readings) & (F.abs("score") > max_score))
        .select(*LEVEL_KEY, "t", "t_med", "t_mad", "score")
    )


def launch_to_launch_change(
    levels: DataFrame, max_gap: timedelta = timedelta(hours=36)
) -> DataFrame:
    """Compute each band-edge temperature's change from the previous reading within ``max_gap``.

    Each station's series is split into time buckets to spread skewed stations over many tasks.
    Readings near the end of a bucket are replicated into the next so that ``lag`` can see them.
    """
    bucket_size = 5 * max_gap
    lookahead_end = timestamp_micros(unix_micros("obs_time") + max_gap // MICROSECOND)
    own_bucket = period_number("obs_time", bucket_size)
    series_window = Window.partitionBy("stretch", "station", "pressure").orderBy(
        "obs_time"
    )
    within_max_gap = col("obs_time") <= lag(lookahead_end).over(series_window)
    return (
        select_edge_temperatures(levels)
        .groupBy(*LEVEL_KEY)
        .agg(avg("t").alias("t"))
        .withColumn(
            "stretch",
            explode(sequence(own_bucket, period_number(lookahead_end, bucket_size))),
        )
        .withColumns(
            {
                "previous_time": when(
                    within_max_gap, lag("obs_time").over(series_window)
                ),
                "t_change": when(
                    within_max_gap, col("t") - lag("t").over(series_window)
                ),
            }
        )
        .filter(col("stretch") == own_bucket)
        .drop("stretch")
    )


def compute_neighbour_departures(
    values: DataFrame, neighbour_pairs: DataFrame, min_neighbours: int = 2
) -> DataFrame:
    """Compute ``departure``: each station's ``value`` minus the median of its neighbours' values.

    All columns of ``values`` other than ``station`` and ``value`` are used as join keys, and there
    must be one row per station and key.
    """
    key_cols = [name for name in values.columns if name not in ("station", "value")]
    neighbour_values = values.withColumnsRenamed(
        {"station": "neighbour", "value": "their_value"}
    )
    return (
        values.join(neighbour_pairs, "station")
        .join(neighbour_values, ["neighbour", *key_cols])
        .groupBy("station", *key_cols, "value")
        .agg(count("*").alias("others"), median("their_value").alias("expected"))
        .filter(col("others") >= min_neighbours)
        .selectExpr("station", *key_cols, "value - expected as departure")
    )


def neighbour_temperature_check(
    levels: DataFrame,
    locations: DataFrame,
    pressure: float = 500.0,
    num_neighbours: int = 5,
) -> DataFrame:
    """Compute each station's mean and RMS temperature departure from same-cycle neighbours."""
    cycle_means = materialize(
        select_edge_temperatures(levels, [pressure])
        .filter(is_synoptic())
        .groupBy("station", cycle_number().alias("cycle_no"))
        .agg(avg("t").alias("value"))
    )
    return (
        compute_neighbour_departures(
            cycle_means, find_neighbours_among(locations, cycle_means, num_neighbours)
        )
        .groupBy("station")
        .agg(
            count("*").cast("int").alias("cycles"),
            avg("departure").alias("mean_departure"),
            sqrt(avg(col("departure") ** 2)).alias("rms_departure"),
        )
    )


def reconcile_files(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Count agreeing, differing, file-only and store-only keys per station and month.

    A key agrees if any of its file rows matches any of its stored rows. To avoid a pairwise join,
    stored values are rounded to the file resolution when within the tolerance. Matching rows are
    then exactly equal and can be found with a group-by.
    """
    stations = materialize(
        archive.add_station_column(files).select("station").distinct()
    )
    file_levels = archive.scan_levels(files).select(
        *LEVEL_COLUMNS, lit(True).alias("filed")
    )
    combined = file_levels.unionByName(
        replace_nan_with_null(stored.join(stations, "station", "left_semi")).withColumn(
            "filed", lit(False)
        )
    )
    # Files record times in whole hours and pressures in whole pascals.
    pascals = signum("pressure") * floor(F.abs("pressure") * 100 + 0.5)
    key_cols = [
        "station",
        floor_time("obs_time", HOUR).alias("hour"),
        pascals.alias("pascals"),
    ]
    in_files = col("in_files")
    in_store = col("in_store")
    key_status = (
        combined.groupBy(
            *key_cols, *[_snap_to_file_resolution(name) for name in MEASURES]
        )
        .agg(
            bool_or("filed").alias("in_files"), bool_or(~col("filed")).alias("in_store")
        )
        .groupBy("station", "hour", "pascals")
        .agg(
            bool_or(in_files).alias("in_files"),
            bool_or(in_store).alias("in_store"),
            bool_or(in_files & in_store).alias("agrees"),
        )
    )
    monthly_counts = key_status.groupBy(
        "station", utc_month("hour").alias("obs_month")
    ).agg(
        count_if("agrees").alias("agreeing"),
        count_if(in_files & in_store & ~col("agrees")).alias("differing"),
        count_if(~in_store).alias("file_only"),
        count_if(~in_files).alias("store_only"),
    )
    # Exclude stations whose files contain no levels, since there is nothing to compare.
    file_key_count = F.sum(expr("agreeing + differing + file_only"))
    return (
        monthly_counts.withColumn(
            "compared", file_key_count.over(Window.partitionBy("station")) > 0
        )
        .filter("compared")
        .withColumn("obs_month", format_month("obs_month"))
        .drop("compared")
    )


def _snap_to_file_resolution(measure: str) -> Column:
    value = col(measure)
    steps_per_unit = FILE_RESOLUTION[measure]
    rounded = rint(value * steps_per_unit) / steps_per_unit
    within_tolerance = F.abs(value - rounded) <= AGREEMENT_TOLERANCE
    return when(within_tolerance, rounded).otherwise(value).alias(measure)
