"""Incrementally update monitoring metrics from a stream of levels, including late and duplicate rows.

Spark's state store tracks what has been counted. Each micro-batch emits only new records, which
are merged into the output table, so a batch never rereads the levels of earlier batches.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ascentry.functions.bands import assign_band
from ascentry.functions.times import cycle_number, cycle_start, days_between, utc_date
from ascentry.functions.values import all_of, percent
from ascentry.operators.lookback import DAY_MICROS
from ascentry.operators.metrics import CYCLES_PER_DAY
from ascentry.operators.outages import reporting_spells
from ascentry.sources.roster import read_roster
from ascentry.sources.scratch import materialize
from ascentry.sources.tables import Table
from ascentry.streaming.feeds import Schedule, deduplicate_stream, kept_levels

# Each counts table has an extra row with null keys, whose total is the distinct station count.
CYCLE_COUNTS_SCHEMA = "cycle timestamp, total bigint, pct double"
PRESENCE_COUNTS_SCHEMA = "date date, band string, total bigint, pct double"
SPELLS_SCHEMA = (
    "station string, spell_start timestamp, spell_end timestamp, launches bigint"
)
UPTIME_SCHEMA = (
    "station string, last_seen timestamp, days_since_last double, overdue boolean"
)


def maintain_launches_by_cycle(
    raw: DataFrame, path: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain the distinct station count per cycle and its percentage of all stations seen."""
    observations = _deduplicate_observations(
        raw, {"cycle": cycle_start(cycle_number())}
    )
    table = Table(raw.sparkSession, path, CYCLE_COUNTS_SCHEMA)
    return _merge_stream_into_table(
        observations,
        table,
        lambda batch_df, existing_df: _update_counts(
            batch_df, existing_df, ["cycle"], 1
        ),
        schedule,
    )


def read_launches_by_cycle(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``maintain_launches_by_cycle`` as of the latest batch."""
    cycle_counts = (
        Table(spark, path, CYCLE_COUNTS_SCHEMA).read().filter("cycle is not null")
    )
    return cycle_counts.selectExpr(
        "cycle", "int(total) as stations_reporting", "pct as pct_reporting"
    )


def maintain_band_presence(
    raw: DataFrame, path: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain daily counts of station-cycles with a level in each band, and percent of expected."""
    observations = _deduplicate_observations(
        raw, {"cycle": cycle_start(cycle_number()), "band": assign_band()}
    )

    def update_daily_counts(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        dated_df = batch_df.withColumn("date", utc_date("cycle"))
        return _update_counts(dated_df, existing_df, ["date", "band"], CYCLES_PER_DAY)

    return _merge_stream_into_table(
        observations,
        Table(raw.sparkSession, path, PRESENCE_COUNTS_SCHEMA),
        update_daily_counts,
        schedule,
    )


def read_band_presence(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``maintain_band_presence`` as of the latest batch."""
    daily_counts = (
        Table(spark, path, PRESENCE_COUNTS_SCHEMA).read().filter("date is not null")
    )
    return daily_counts.selectExpr(
        "date", "band", "total as present_pairs", "pct as pct_present"
    )


def maintain_reporting_spells(
    raw: DataFrame, path: str, schedule: Schedule
) -> StreamingQuery:
    """Sessionize each station's launches into spells. A late launch may merge two spells."""
    launches = deduplicate_stream(kept_levels(raw), "station", "obs_time")
    return _merge_stream_into_table(
        launches,
        Table(raw.sparkSession, path, SPELLS_SCHEMA),
        reporting_spells,
        schedule,
    )


def read_reporting_spells(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``maintain_reporting_spells`` as of the latest batch."""
    return Table(spark, path, SPELLS_SCHEMA).read()


def maintain_station_uptime(
    raw: DataFrame, roster_path: str, path: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain each roster station's latest launch time and whether it is over 24 hours old.

    Age is measured against the latest run seen. Advancing that reference time affects every
    station's row, so each batch overwrites the whole table.
    """
    spark = raw.sparkSession
    table = Table(spark, path, UPTIME_SCHEMA)
    last_seen = col("last_seen")
    reference_time = col("clock")
    is_overdue = unix_micros(reference_time) - unix_micros(last_seen) > DAY_MICROS

    def write_uptime(latest_df: DataFrame) -> None:
        table.replace(
            read_roster(spark, roster_path)
            .distinct()
            .join(latest_df, "station", "left")
            .withColumn("clock", latest_df.agg(F.max("last_run")).scalar())
            .withColumn("days_since_last", days_between(last_seen, reference_time))
            .withColumn("overdue", last_seen.isNull() | is_overdue)
        )

    if not table.exists():
        write_uptime(
            table.read().select("station", last_seen, last_seen.alias("last_run"))
        )
    latest_by_station = (
        kept_levels(raw)
        .groupBy("station")
        .agg(F.max("obs_time").alias("last_seen"), F.max("run_end").alias("last_run"))
    )
    return schedule.start(
        latest_by_station,
        lambda batch_df, _: write_uptime(materialize(batch_df)),
        "complete",
    )


def read_station_uptime(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``maintain_station_uptime`` as of the latest batch."""
    return Table(spark, path, UPTIME_SCHEMA).read()


def _deduplicate_observations(raw: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Emit one row per station and key, plus a null-key row when a station is first seen."""
    keys_not_null = all_of(isnotnull(name) for name in keys)
    grouping_keys = array(when(keys_not_null, struct(*keys)), lit(None))
    observations = (
        kept_levels(raw).withColumns(keys).select("station", inline(grouping_keys))
    )
    return deduplicate_stream(observations, "station", *keys)


def _update_counts(
    batch_df: DataFrame,
    existing_df: DataFrame,
    keys: list[str],
    expected_per_station: int,
) -> DataFrame:
    """Add new observations to the existing counts and recompute all percentages.

    The table has only a few rows per date, so the unpartitioned window stays small.
    """
    station_count = F.max(when(isnull(keys[0]), col("total"))).over(
        Window.partitionBy()
    )
    return (
        batch_df.select(*keys, lit(1).alias("total"))
        .unionByName(existing_df.drop("pct"))
        .groupBy(*keys)
        .agg(F.sum("total").alias("total"))
        .withColumn("pct", percent(col("total"), expected_per_station * station_count))
    )


def _merge_stream_into_table(
    stream_df: DataFrame,
    table: Table,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    schedule: Schedule,
) -> StreamingQuery:
    """Overwrite the table with ``merge_fn(batch_df, existing_df)``, exactly once per batch.

    The batch id is committed with the rows so that replayed batches can be detected. A stream
    without a checkpoint reprocesses all input, so its first batch ignores existing rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and table.version.notes.get("batch_id") == batch_id:
            # Consume the replayed batch: the state store only commits once it is fully read.
            batch_df.write.format("noop").mode("append").save()
            return
        existing_df = table.read() if batch_id > 0 else table.read().limit(0)
        table.replace(merge_fn(batch_df, existing_df), notes={"batch_id": batch_id})

    return schedule.start(stream_df, process_batch, "update")
