"""Detect changes between two mostly identical sets of levels.

A rolling ingest re-delivers nearly all stored rows, and a table copy should match its source.
Joining such datasets would shuffle both in full. Instead, each launch is first reduced to a
checksum made of sums of its row hashes. The sums are order-independent, count duplicates and are
partially aggregated before the shuffle, regardless of launch size. The collision probability for
two different launches is below 1e-19.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    shiftright,
    when,
    xxhash64,
)

from ascentry.functions.values import any_of
from ascentry.operators import merge
from ascentry.schemas import LAUNCH_KEY, MEASURES
from ascentry.sources.scratch import materialize

# Sum each hash in four 16-bit lanes, which allows 10^14 levels per launch without overflow.
LANE_BITS = 16
LANES = {f"lane_{shift}": shift for shift in range(0, 64, LANE_BITS)}


def diff_launches(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return launches whose rows differ, with ``levels_before``, ``levels_after`` and ``change``.

    ``change`` is 'added', 'removed' or 'revised'. Duplicate rows count, and NaN is treated as null.
    """
    totals = (
        _signed_hashes(before, -1)
        .union(_signed_hashes(after, 1))
        .groupBy(*LAUNCH_KEY)
        .agg(
            count_if(col("sign") < 0).alias("levels_before"),
            count_if(col("sign") > 0).alias("levels_after"),
            *[F.sum(lane).alias(lane) for lane in LANES],
        )
    )
    old_count = col("levels_before")
    new_count = col("levels_after")
    change_type = (
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("revised")
    )
    changed_launches = totals.filter(
        (old_count != new_count) | any_of(col(lane) != 0 for lane in LANES)
    )
    return changed_launches.select(
        *LAUNCH_KEY, old_count, new_count, change_type.alias("change")
    )


def find_changed_launches_in_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the keys of new or changed launches in ``batch``, which must have one row per key."""
    return diff_launches(stored, batch).filter("levels_after > 0").select(*LAUNCH_KEY)


def find_changed_levels(
    stored: DataFrame, batch: DataFrame, launches: DataFrame
) -> DataFrame:
    """Return the levels of ``launches`` that an upsert would insert or update, with ``outcome``.

    Levels are compared row by row, so a batch that only repeats part of a stored launch yields
    no rows.
    """
    stored_levels, batch_levels = (
        levels.join(launches, list(LAUNCH_KEY), "left_semi")
        for levels in (stored, batch)
    )
    # The upsert samples its input first, so materialize to avoid scanning the whole batch twice.
    return merge.upsert(stored_levels, materialize(batch_levels)).filter(
        "outcome != 'unchanged'"
    )


def _signed_hashes(levels: DataFrame, sign: int) -> DataFrame:
    # Replace nulls with NaN: Spark's hash skips nulls, so it would miss a value moving to an
    # adjacent null column.
    readings = (coalesce(name, lit(float("nan"))) for name in ("pressure", *MEASURES))
    lanes = (
        (sign * shiftright("hash", shift).bitwiseAND(2**LANE_BITS - 1)).alias(lane)
        for lane, shift in LANES.items()
    )
    hashed = levels.select(*LAUNCH_KEY, xxhash64(*readings).alias("hash"))
    return hashed.select(*LAUNCH_KEY, lit(sign).alias("sign"), *lanes)
