"""Validate and normalize raw pulls into clean levels.

A pull is one station's rows from one run, and is loaded atomically: a single unparseable date
indicates a corrupt response and fails the whole pull. Rows with no date are dropped individually.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    unix_micros,
    when,
)

from ascentry.clock import DAY, MICROSECOND, as_utc, validate_lookback_days
from ascentry.functions.times import instant, is_synoptic, parse_time
from ascentry.functions.values import evaluate_once, nan_to_null
from ascentry.operators.merge import dedup_levels
from ascentry.sources.scratch import materialize

# Raw source columns for each stored column, in order of precedence.
RAW_NAMES = {
    "pressure": (),
    "gph": ("geopotential_height", "height"),
    "t": ("temperature",),
    "td": ("dewpoint",),
    "wspd": ("speed",),
    "wdir": ("direction",),
}
RAW_TIME_NAMES = ("date_text", "date", "obs_time")
PULL_KEY = ("run_end", "station")
# Look back over a year so that runs overlap and pick up late-arriving and corrected levels.
ROLLING_DAYS = 400


@dataclass(frozen=True)
class IngestRange:
    """The time range to ingest: ``days`` days up to ``end``, with both bounds inclusive.

    ``end`` is a UTC datetime or a ``yyyyMMddHH`` string, and defaults to each pull's ``run_end``.
    Only the 00 and 12 UTC hours are kept unless ``all_hours`` is set.
    """

    end: datetime | str | None = None
    days: int = ROLLING_DAYS
    all_hours: bool = False

    def __post_init__(self):
        validate_lookback_days(self.days)
        if self.end is not None:
            as_utc(self.end)

    def keeps(self) -> Column:
        """Return a predicate that is true for levels whose ``obs_time`` should be ingested."""
        end = unix_micros("run_end" if self.end is None else instant(as_utc(self.end)))
        in_range = unix_micros("obs_time").between(
            end - self.days * DAY // MICROSECOND, end
        )
        return in_range if self.all_hours else in_range & is_synoptic()


def normalize_levels(raw: DataFrame) -> DataFrame:
    """Map raw rows to the stored schema, with UTC times and NaN as null. No rows are dropped.

    Columns are matched by name: missing measures become null, and unknown columns are dropped.
    ``level_id`` and ``run_end`` pass through if present. ``unreadable`` flags rows whose time is
    present but cannot be parsed.
    """
    has_time, parsed_time = _parse_raw_time(raw)
    readings = []
    for name, raw_names in RAW_NAMES.items():
        sources = [
            col(n).try_cast("double") for n in (*raw_names, name) if n in raw.columns
        ]
        value = coalesce(*map(nan_to_null, sources), lit(None).cast("double"))
        readings.append(value.alias(name))
    passthrough_columns = [
        name for name in ("level_id", *PULL_KEY) if name in raw.columns
    ]
    levels = raw.select(
        *passthrough_columns,
        evaluate_once(parsed_time).alias("obs_time"),
        *readings,
        has_time.alias("unreadable"),
    )
    return levels.withColumn("unreadable", col("unreadable") & col("obs_time").isNull())


def find_skipped_pulls(raw: DataFrame, roster: DataFrame | None = None) -> DataFrame:
    """Return the pulls to skip: those with ``unreadable_rows`` or not ``listed`` in the roster.

    Both checks run per pull and are materialized together, so filtering the levels takes one join.
    """
    # A launch's levels share one time string, so aggregating first avoids most of the parsing.
    distinct_times = raw.groupBy(
        *PULL_KEY, *[n for n in RAW_TIME_NAMES if n in raw.columns]
    ).agg(count("*").alias("rows"), F.min("level_id").alias("level_id"))
    has_time, parsed_time = _parse_raw_time(distinct_times)
    pulls = (
        distinct_times.withColumn("unreadable", has_time & parsed_time.isNull())
        .groupBy(*PULL_KEY)
        .agg(
            expr("sum(if(unreadable, rows, 0)) as unreadable_rows"),
            expr("min(level_id) filter (where unreadable) as first_level_id"),
        )
    )
    if roster is None:
        pulls = pulls.withColumn("listed", lit(True))
    else:
        listed_stations = roster.select("station", lit(True).alias("listed")).distinct()
        pulls = pulls.join(listed_stations, "station", "left").fillna({"listed": False})
    return materialize(pulls.filter("unreadable_rows > 0 or not listed"))


def find_failed_pulls(skipped: DataFrame) -> DataFrame:
    """Filter ``find_skipped_pulls`` output to listed stations, with the first unparseable row."""
    return skipped.filter("listed").select(
        *PULL_KEY, "unreadable_rows", "first_level_id"
    )


def filter_usable_levels(raw: DataFrame, skipped: DataFrame | None = None) -> DataFrame:
    """Return timestamped levels from pulls not in ``skipped``, ranked by run and source order.

    ``skipped`` is the output of ``find_skipped_pulls``. By default only failed pulls are skipped,
    and no roster filter is applied.
    """
    skipped = find_skipped_pulls(raw) if skipped is None else skipped
    valid_rows = raw.join(skipped, list(PULL_KEY), "left_anti")
    return rank_by_run(normalize_levels(valid_rows).filter("obs_time is not null"))


def rank_by_run(levels: DataFrame) -> DataFrame:
    """Add deduplication precedence columns: prefer the latest run, then its first row."""
    return levels.selectExpr(
        "*",
        "'pulls' as feed",
        "unix_micros(run_end) as revision",
        "level_id as position",
    )


def rank_by_file(levels: DataFrame) -> DataFrame:
    """Add deduplication precedence columns: prefer the latest download, then its first line."""
    return levels.selectExpr(
        "*", "'files' as feed", "file_id as revision", "line_no as position"
    )


def prepare_soundings(
    raw: DataFrame,
    ingest_range: IngestRange = IngestRange(),
    skipped: DataFrame | None = None,
) -> DataFrame:
    """Return the clean levels within ``ingest_range``, deduplicated by ``run_end`` and key."""
    return dedup_levels(
        filter_usable_levels(raw, skipped).filter(ingest_range.keeps()), "run_end"
    )


def summarize_pull_outcomes(
    raw: DataFrame, roster: DataFrame, ingest_range: IngestRange = IngestRange()
) -> DataFrame:
    """Return the outcome and row counts for every run and roster station.

    The outcome is 'loaded', 'empty', 'failed' or 'missing'.
    """
    in_range = ingest_range.keeps()
    key_counts = (
        normalize_levels(raw)
        .groupBy(
            *PULL_KEY,
            when(in_range, col("obs_time")).alias("kept_time"),
            when(in_range, col("pressure")).alias("kept_pressure"),
        )
        .agg(count("*").alias("rows"), count_if("unreadable").alias("unreadable"))
    )
    pulls = key_counts.groupBy(*PULL_KEY).agg(
        F.sum("rows").alias("raw_rows"),
        F.sum("unreadable").alias("unreadable_rows"),
        when(F.sum("unreadable") == 0, count("kept_time")).alias("kept_levels"),
    )
    # There is only one run per scheduled start, so the collected list stays small.
    runs = raw.select("run_end").distinct().agg(collect_list("run_end")).scalar()
    stations = roster.select("station").distinct().withColumn("runs", runs)
    expected_pulls = stations.select(explode("runs").alias("run_end"), "station")
    count_columns = ["raw_rows", "unreadable_rows", "kept_levels"]
    outcome = (
        when(col("raw_rows") == 0, "missing")
        .when(col("unreadable_rows") > 0, "failed")
        .when(col("kept_levels") > 0, "loaded")
        .otherwise("empty")
    )
    return (
        expected_pulls.join(pulls, list(PULL_KEY), "left")
        .fillna(0, count_columns)
        .select(*PULL_KEY, outcome.alias("outcome"), *count_columns)
    )


def union_batches(**batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates. ``origin`` holds each row's batch name."""
    tagged = [df.select(lit(name).alias("origin"), "*") for name, df in batches.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def _parse_raw_time(raw: DataFrame) -> tuple[Column, Column]:
    """Return a has-time flag and the parsed timestamp. Times without a zone are treated as UTC."""
    dtypes = dict(raw.dtypes)
    column_name = next((name for name in RAW_TIME_NAMES if name in dtypes), None)
    if column_name is None:
        return lit(False), lit(None).cast("timestamp")
    raw_time = col(column_name)
    if dtypes[column_name] == "timestamp":
        return raw_time.isNotNull(), raw_time
    if dtypes[column_name] == "timestamp_ntz":
        return raw_time.isNotNull(), concat(raw_time.cast("string"), lit("Z")).cast(
            "timestamp"
        )
    return raw_time.isNotNull(), parse_time(raw_time.cast("string"))
