"""Deduplicate and merge levels on their key, ``(station, obs_time, pressure)``.

Missing pressures compare as equal, so a launch keeps one wind-only level and merges are
idempotent. Duplicates are ranked by highest ``revision`` (the source run or download), then by
lowest ``position`` within that revision. The top-ranked row is kept in full, including nulls.

Runs and downloads are numbered independently, so ranks are only compared within one ``feed``.
Across feeds, the row merged last takes precedence.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    isnull,
    lag,
    last,
    lead,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ascentry.functions.times import day_number
from ascentry.functions.values import all_of, nan_to_null, normalize_zero
from ascentry.operators.groups import (
    fits_one_task,
    repartition_by_keys,
    repartition_by_range,
)
from ascentry.schemas import LAUNCH_KEY, LEVEL_COLUMNS, LEVEL_KEY, MEASURES
from ascentry.sources.scratch import materialize

RANK_COLUMNS = ("feed", "revision", "position")
OUTCOME_COLUMNS = ("rows_replaced", "outcome")
# obs_time comes first because sorts compare a prefix of the first key column, and station ids
# share a common prefix.
SORT_KEY = ("obs_time", "station", "pressure")
# Maximum size, in 64-bit words, of the batch's launch bitmap, which is broadcast to all executors.
BITMAP_WORDS = 2**20


def replace_nan_with_null(levels: DataFrame) -> DataFrame:
    """Replace NaN with null in the pressure and all measure columns."""
    return levels.withColumns(
        {name: nan_to_null(name) for name in ("pressure", *MEASURES)}
    )


def dedup_levels(levels: DataFrame, *group_cols: str) -> DataFrame:
    """Keep the top-ranked row per key within each group defined by ``group_cols``."""
    rank_window = Window.partitionBy(*SORT_KEY, *group_cols).orderBy(
        desc("revision"), "position"
    )
    deduped = levels.withColumn("_place", row_number().over(rank_window)).filter(
        "_place = 1"
    )
    return deduped.select(*group_cols, *LEVEL_COLUMNS, *RANK_COLUMNS)


def upsert(stored: DataFrame, batch: DataFrame, only_newer: bool = False) -> DataFrame:
    """Return the top-ranked batch row per key, plus the stored rows of all other keys.

    With ``only_newer``, a stored row is kept if it outranks the batch row. Rows from the batch
    have ``rows_replaced`` and ``outcome`` set. The outcome is 'inserted' if the key is new,
    'unchanged' if the row equals the key's only stored row, and 'updated' otherwise.

    Uses a single shuffle, range-partitioned by key. Tasks stay balanced despite station skew,
    and each covers a contiguous time range, so it writes to few table partitions.
    """
    key_cols = ["obs_time", "station", "_pressure"]
    is_new = col("_new")
    combined = _prepare_merge_input(batch, new=True).union(
        _prepare_merge_input(stored, new=False)
    )
    rank_window = Window.partitionBy(*key_cols).orderBy(
        is_new.desc(), desc("revision"), "position"
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    measures = [nan_to_null(name) for name in MEASURES]
    ranked = repartition_by_range(combined, *key_cols).withColumns(
        {
            "_place": row_number().over(rank_window),
            "_replaced": first(is_new).over(full_window),
            "rows_replaced": count_if(~is_new).over(full_window),
            "_equal": all_of(m.eqNullSafe(last(m).over(full_window)) for m in measures),
            "_outranked": (
                _last_outranks_first(full_window) if only_newer else lit(False)
            ),
        }
    )
    rows_replaced = col("rows_replaced")
    is_unchanged = (rows_replaced == 1) & col("_equal")
    outcome = (
        when(rows_replaced == 0, "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return ranked.filter(
        "if(_replaced and not _outranked, _place = 1, not _new)"
    ).select(
        *LEVEL_COLUMNS,
        *RANK_COLUMNS,
        when(is_new, rows_replaced).alias("rows_replaced"),
        when(is_new, outcome).alias("outcome"),
    )


def split_by_batch_overlap(
    stored: DataFrame, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into those that may share a launch with the batch and those that do not.

    Launches are looked up in a broadcast hash bitmap to avoid shuffling stored rows. The first
    DataFrame may therefore contain false positives. It contains all rows if they fit in one task.
    """
    if fits_one_task(stored.count()):
        return stored, stored.limit(0)
    launch_hash = xxhash64(*LAUNCH_KEY)
    word_index = pmod(shiftright(launch_hash, 6), BITMAP_WORDS).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(launch_hash, 64).cast("int")
    )
    bitmap = materialize(batch.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits")))
    joined = stored.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    may_overlap = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined.filter(may_overlap).select(stored.columns), joined.filter(
        ~may_overlap
    ).select(stored.columns)


def find_new_keys(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the keys that are not yet stored, each with the first ``revision`` containing it."""
    stored, _ = split_by_batch_overlap(stored, batches)
    combined = batches.select(*LEVEL_KEY, "revision").unionByName(
        replace_nan_with_null(stored).select(*LEVEL_KEY), allowMissingColumns=True
    )
    keys = combined.groupBy(*LEVEL_KEY).agg(
        F.min("revision").alias("revision"), bool_or(isnull("revision")).alias("stored")
    )
    return keys.filter("not stored").drop("stored")


def find_days_with_duplicates(levels: DataFrame) -> list[int]:
    """Return the UTC day numbers that contain duplicate keys.

    Only key hashes are shuffled. A hash collision may cause a false positive, but never a false
    negative.
    """
    key_hash = xxhash64(*LAUNCH_KEY, _pressure_key()).alias("key")
    hashed_keys = repartition_by_keys(
        levels.select(day_number().alias("day"), key_hash), "key"
    )
    duplicates = hashed_keys.groupBy("day", "key").count().filter("count > 1")
    return [day for (day,) in duplicates.select("day").distinct().collect()]


def compact(stored: DataFrame) -> DataFrame:
    """Deduplicate stored rows, keeping one row per key.

    The row with the fewest missing measures, then the lowest values, is kept, so the result does
    not depend on row order. If the key had duplicates, the row's rank columns are set to null and
    ``rows_replaced`` is set. Like ``upsert``, this uses a single range-partitioned shuffle.
    """
    key_cols = ["obs_time", "station", "_pressure"]
    has_duplicates = col("_copies") > 1
    measures = {name: nan_to_null(name) for name in MEASURES}
    null_count = sum(value.isNull().cast("int") for value in measures.values())
    sort_cols = {"_missing": null_count} | {
        f"_{name}": value for name, value in measures.items()
    }
    rank_window = Window.partitionBy(*key_cols).orderBy(*sort_cols)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partitioned = repartition_by_range(
        stored.select(*LEVEL_COLUMNS, *RANK_COLUMNS, _pressure_key()), *key_cols
    )
    ranked = partitioned.withColumns(sort_cols).withColumns(
        {
            "_place": row_number().over(rank_window),
            "_copies": count("*").over(full_window),
        }
    )
    normalized = {"pressure": nan_to_null(normalize_zero("pressure"))} | measures
    return ranked.filter("_place = 1").select(
        *LAUNCH_KEY,
        *[
            when(has_duplicates, value).otherwise(col(n)).alias(n)
            for n, value in normalized.items()
        ],
        *[when(~has_duplicates, col(name)).alias(name) for name in RANK_COLUMNS],
        when(has_duplicates, col("_copies")).alias("rows_replaced"),
        when(has_duplicates, "updated").alias("outcome"),
    )


def find_duplicate_conflicts(levels: DataFrame) -> DataFrame:
    """Return keys duplicated within a run, with row count, version count and the kept row's id."""
    versions = levels.groupBy("run_end", *LEVEL_COLUMNS).agg(
        count("*").alias("copies"), F.min("level_id").alias("level_id")
    )
    return (
        versions.groupBy("run_end", *LEVEL_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("level_id").alias("kept_level_id"),
        )
        .filter("copies > 1")
    )


def revision_history(levels: DataFrame) -> DataFrame:
    """Return each version of a level with its ``valid_from`` and ``valid_to`` runs (SCD Type 2).

    ``levels`` has one row per run and key, so the number of runs bounds each window partition.
    """
    history_window = Window.partitionBy(*SORT_KEY).orderBy("run_end")
    reading = struct(*MEASURES)
    flagged = levels.withColumn(
        "same", reading.eqNullSafe(lag(reading).over(history_window))
    )
    return flagged.filter("not same").select(
        *LEVEL_KEY,
        row_number().over(history_window).alias("version_no"),
        col("run_end").alias("valid_from"),
        lead("run_end").over(history_window).alias("valid_to"),
        *MEASURES,
    )


def _pressure_key() -> Column:
    """Hash pressure to an integer key, treating null and NaN as equal.

    XXH64 is collision-free on eight-byte inputs. An integer key is needed because Spark normalizes
    floating-point keys and would then fail to recognize the existing partitioning.
    """
    return xxhash64(coalesce("pressure", lit(float("nan")))).alias("_pressure")


def _prepare_merge_input(levels: DataFrame, new: bool) -> DataFrame:
    rank_cols = [
        name if name in levels.columns else lit(None).alias(name)
        for name in RANK_COLUMNS
    ]
    return levels.select(
        *LEVEL_COLUMNS, *rank_cols, _pressure_key(), lit(new).alias("_new")
    )


def _last_outranks_first(window: WindowSpec) -> Column:
    rank = struct(bitwise_not("revision"), "position")
    same_feed = last("feed").over(window) == first("feed").over(window)
    return (
        same_feed & (last(rank).over(window) < first(rank).over(window))
    ).eqNullSafe(True)
