"""Apply a backlog of ingest runs one at a time, with a crash-safe run log.

A run's statistics depend on the state of the table before the run and cannot be recomputed later,
so they are committed in the table version's notes together with the merged rows. If the job fails
between the merge and the log append, a restart recovers them and only writes the log entry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct, struct, unix_micros

from ascentry.clock import from_micros
from ascentry.functions.times import day_number, instant
from ascentry.operators.cleaning import (
    IngestRange,
    find_failed_pulls,
    prepare_soundings,
    find_skipped_pulls,
)
from ascentry.operators.merge import find_new_keys
from ascentry.sources.levels import Batch, Grain, LevelTable
from ascentry.sources.roster import read_roster
from ascentry.sources.scratch import job_scratch, materialize
from ascentry.sources.tables import LogTable

RUN_LOG_SCHEMA = (
    "run_end timestamp, stations_loaded bigint, stations_failed bigint, rows_ingested bigint, "
    "rows_inserted bigint, rows_matched bigint, table_rows bigint"
)


def catch_up(
    raw: DataFrame,
    roster_path: str,
    table_path: str,
    log_path: str,
    ingest_range: IngestRange = IngestRange(),
    max_runs: int | None = None,
    grain: Grain | None = None,
    only_changes: bool = False,
) -> int:
    """Apply the oldest ``max_runs`` unlogged runs (default: all) and return how many remain.

    ``only_changes`` skips unchanged partitions, as in ``plans.ingest``, without affecting the log.
    """
    if max_runs is not None and max_runs < 1:
        raise ValueError("max_runs must be at least 1")
    spark = raw.sparkSession
    level_table = LevelTable(spark, table_path, grain)
    run_log = LogTable(spark, log_path, RUN_LOG_SCHEMA)
    unlogged = (
        raw.select("run_end").distinct().join(run_log.read(), "run_end", "left_anti")
    )
    pending = sorted(
        run for (run,) in unlogged.select(unix_micros("run_end")).collect()
    )
    runs = pending[:max_runs]
    if not runs:
        return 0

    with job_scratch(spark):
        backlog = raw.filter(
            col("run_end").isin([instant(from_micros(run)) for run in runs])
        )
        skipped = find_skipped_pulls(backlog, read_roster(spark, roster_path))
        prepared = materialize(
            prepare_soundings(backlog, ingest_range, skipped), partition_by="revision"
        )
        run_plans = _plan_runs(runs, prepared, find_failed_pulls(skipped), level_table)
        for run, (batch, stats) in run_plans.items():
            if level_table.table.version.notes.get("run") == run:
                stats = level_table.table.version.notes["run_figures"]
            else:
                updates = level_table.changes_in(batch) if only_changes else batch
                level_table.upsert(updates, notes={"run": run, "run_figures": stats})
            table_rows = level_table.read().count()
            run_log.append(
                [{"run_end": from_micros(run), **stats, "table_rows": table_rows}]
            )
    return len(pending) - len(runs)


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Return the run log, with one row per completed run."""
    return LogTable(spark, log_path, RUN_LOG_SCHEMA).read()


def _plan_runs(
    runs: list[int],
    prepared: DataFrame,
    failed_pulls: DataFrame,
    level_table: LevelTable,
) -> dict[int, tuple[Batch, dict[str, int]]]:
    """Return each run's batch and statistics, assuming the runs are applied in order.

    A new key is inserted by the first run that contains it, so one table scan covers all runs.
    """
    station_days = prepared.groupBy(
        "revision", "station", day_number().alias("day")
    ).count()
    totals = station_days.groupBy("revision").agg(
        struct(count_distinct("station"), F.sum("count"), collect_set("day"))
    )
    totals_by_run = dict(totals.collect())
    existing = level_table.read_days(
        {day for _, _, days in totals_by_run.values() for day in days}
    )
    insert_counts = dict(
        find_new_keys(existing, prepared).groupBy("revision").count().collect()
    )
    failure_counts = dict(
        failed_pulls.groupBy(unix_micros("run_end")).count().collect()
    )

    run_plans = {}
    for run in runs:
        station_count, row_count, days = totals_by_run.get(run, (0, 0, []))
        stats = {
            "stations_loaded": station_count,
            "stations_failed": failure_counts.get(run, 0),
            "rows_ingested": row_count,
            "rows_inserted": insert_counts.get(run, 0),
            "rows_matched": row_count - insert_counts.get(run, 0),
        }
        run_plans[run] = (
            Batch(prepared.filter(col("revision") == run), row_count, tuple(days)),
            stats,
        )
    return run_plans
