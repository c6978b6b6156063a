"""Queries that run the roster and level table write jobs on a copy of the landed data."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ascentry.operators.changes import diff_launches
from ascentry.operators.cleaning import IngestRange, filter_usable_levels
from ascentry.plans import (
    archives,
    catch_up,
    daily,
    ingest,
    maintenance,
    refresh,
    roster,
)
from ascentry.plans.summaries import BAND_STATISTICS
from ascentry.plans.together import run_concurrently
from ascentry.queries.dates import LATEST_RUN_END, NOW, REPORT_END
from ascentry.queries.workspace import Workspace
from ascentry.sources.levels import Batch, LevelTable
from ascentry.sources.metric_tables import MetricTables
from ascentry.sources.roster import read_roster_lines


def build_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the roster of active stations from the inventory file and return its lines."""
    workspace = Workspace(spark, data_dir)
    roster.build_roster(spark, workspace.restore_inventory(), workspace.path("roster"))
    return read_roster_lines(spark, workspace.path("roster")).toDF("station")


def store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all levels into a new level table and read them back."""
    return LevelTable(spark, Workspace(spark, data_dir).restore_levels()).read()


def ingest_soundings(
    spark: SparkSession, data_dir: str, ingest_range: IngestRange = IngestRange()
) -> DataFrame:
    """Ingest the roster stations' pulls into the level table and return the full table."""
    workspace = Workspace(spark, data_dir)
    roster_path, levels_path = run_concurrently(
        spark, workspace.restore_roster, workspace.restore_levels
    )
    ingest.ingest_pulls(
        workspace.data.raw_levels(),
        roster_path,
        levels_path,
        workspace.path("rejects"),
        ingest_range,
    )
    return workspace.stored_levels()


def ingest_changes(
    spark: SparkSession, data_dir: str, ingest_range: IngestRange = IngestRange()
) -> DataFrame:
    """Ingest only the new or updated levels from the pulls and return them as stored."""
    workspace = Workspace(spark, data_dir)
    roster_path, levels_path = run_concurrently(
        spark, workspace.restore_roster, workspace.restore_levels
    )
    raw_df = workspace.data.raw_levels()
    rejects_path = workspace.path("rejects")
    report = ingest.ingest_pulls(
        raw_df, roster_path, levels_path, rejects_path, ingest_range, only_changes=True
    )
    return LevelTable(spark, levels_path).read_outcomes(report.days)


def launch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import and verify the levels, ingest the pulls, and return the launches that changed."""
    workspace = Workspace(spark, data_dir)
    import_and_verify = partial(workspace.restore_levels, verify=True)
    roster_path, levels_path = run_concurrently(
        spark, workspace.restore_roster, import_and_verify
    )
    ingest.ingest_pulls(
        workspace.data.raw_levels(), roster_path, levels_path, workspace.path("rejects")
    )
    return diff_launches(workspace.data.soundings(), workspace.stored_levels())


def backfill_all_hours(
    spark: SparkSession,
    data_dir: str,
    end: str = f"{REPORT_END:%Y%m%d%H}",
    days: int = 365,
) -> DataFrame:
    """Backfill a new level table with all launch hours of a past period and return it."""
    ingest_range = IngestRange(end, days, all_hours=True)
    workspace = Workspace(spark, data_dir)
    raw_df = workspace.data.raw_levels()
    roster_path = workspace.restore_roster()
    grain = workspace.grain_for("raw_levels")
    ingest.ingest_pulls(
        raw_df,
        roster_path,
        workspace.path("levels"),
        workspace.path("rejects"),
        ingest_range,
        grain,
    )
    return workspace.stored_levels()


def ingest_archive_files(
    spark: SparkSession,
    data_dir: str,
    ingest_range: IngestRange = IngestRange(REPORT_END),
) -> DataFrame:
    """Ingest a directory of station files into the level table and return the full table."""
    workspace = Workspace(spark, data_dir)
    downloads_path, roster_path, levels_path = run_concurrently(
        spark,
        workspace.restore_downloads,
        workspace.restore_roster,
        workspace.restore_levels,
    )
    ingest.ingest_station_files(
        spark,
        downloads_path,
        roster_path,
        levels_path,
        workspace.path("rejects"),
        ingest_range,
    )
    return workspace.stored_levels()


def ingest_resume_runs(
    spark: SparkSession, data_dir: str, runs_per_start: int = 4
) -> DataFrame:
    """Ingest all runs, resuming from disk every ``runs_per_start`` runs, and return the run log."""
    workspace = Workspace(spark, data_dir)
    roster_path, levels_path = run_concurrently(
        spark, workspace.restore_roster, workspace.restore_levels
    )
    raw_df = workspace.data.raw_levels()
    run_log_path = workspace.path("run_log")
    pending = True
    while pending:
        pending = catch_up.catch_up(
            raw_df, roster_path, levels_path, run_log_path, max_runs=runs_per_start
        )
    return catch_up.read_run_log(spark, run_log_path)


def upsert_soundings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all usable pulls into the level table and return the outcome for each key."""
    workspace = Workspace(spark, data_dir)
    raw_df = workspace.data.raw_levels()
    batch, levels_path = run_concurrently(
        spark,
        lambda: Batch.stage(filter_usable_levels(raw_df)),
        workspace.restore_levels,
    )
    return maintenance.upsert_levels(batch, levels_path)


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the level table by key and return its rows with each key's original row count."""
    return maintenance.compact_levels(
        spark, Workspace(spark, data_dir).restore_levels()
    )


def export_sorted_soundings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all levels sorted by station, time and pressure, and return them with row numbers."""
    workspace = Workspace(spark, data_dir)
    return maintenance.export_sorted(
        workspace.data.soundings(), workspace.path("export")
    )


def export_station_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all levels as zipped station files and return the levels read back from them."""
    workspace = Workspace(spark, data_dir)
    levels = workspace.data.soundings()
    return archives.publish_archives(
        levels, workspace.path("archives"), workspace.path("rejects")
    ).levels


def incremental_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily band statistics, ingest the pulls, and recompute only the affected dates."""
    workspace = Workspace(spark, data_dir)
    stats_path = workspace.path("band_stats")
    roster_path, levels_path, initial_version = run_concurrently(
        spark,
        workspace.restore_roster,
        workspace.restore_levels,
        lambda: BAND_STATISTICS.rebuild(workspace.data.soundings(), stats_path),
    )
    report = ingest.ingest_pulls(
        workspace.data.raw_levels(), roster_path, levels_path, workspace.path("rejects")
    )
    BAND_STATISTICS.update(LevelTable(spark, levels_path), stats_path, report.days)
    stats_df = BAND_STATISTICS.read(spark, stats_path)
    return stats_df.withColumn("recomputed", col("edition") > initial_version).drop(
        "edition"
    )


def daily_update(
    spark: SparkSession,
    data_dir: str,
    end: datetime = LATEST_RUN_END,
    now: datetime = NOW,
) -> DataFrame:
    """Run the daily pipeline, stopping and resuming after ingest, and return the metric tables."""
    workspace = Workspace(spark, data_dir)
    inventory_path, _ = run_concurrently(
        spark, workspace.restore_inventory, workspace.restore_levels
    )
    raw_df = workspace.data.raw_levels()
    daily.run_daily_update(
        raw_df, inventory_path, workspace.home, end, now, last_stage="ingest"
    )
    daily.run_daily_update(raw_df, inventory_path, workspace.home, end, now)
    return MetricTables(spark, workspace.path("metrics")).read_stacked()


def incremental_metrics(
    spark: SparkSession,
    data_dir: str,
    end: datetime = LATEST_RUN_END,
    now: datetime = NOW,
) -> DataFrame:
    """Refresh the metrics, ingest changed levels, then refresh again from the stored rollups."""
    workspace = Workspace(spark, data_dir)
    roster_path, levels_path = run_concurrently(
        spark, workspace.restore_roster, workspace.restore_levels
    )
    metrics_path, rollups_path, rejects_path = map(
        workspace.path, ("metrics", "rollups", "rejects")
    )
    refresh.refresh_metrics(
        spark, levels_path, metrics_path, REPORT_END, now=now, rollups_path=rollups_path
    )
    ingest.ingest_pulls(
        workspace.data.raw_levels(),
        roster_path,
        levels_path,
        rejects_path,
        only_changes=True,
    )
    refresh.refresh_metrics(
        spark, levels_path, metrics_path, end, now=now, rollups_path=rollups_path
    )
    return MetricTables(spark, metrics_path).read_stacked()
