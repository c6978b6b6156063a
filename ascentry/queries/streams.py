"""Queries that replay the input dataset through the streaming jobs.

The data is replayed in several batches. After each batch, the job starts, resumes from its
checkpoint, processes the new data and stops, as it would under a scheduler.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ascentry.plans.summaries import BAND_STATISTICS
from ascentry.plans.together import run_concurrently
from ascentry.queries.workspace import Workspace
from ascentry.sources.downloads import watch_station_files
from ascentry.streaming import loading, monitoring
from ascentry.streaming.feeds import (
    Schedule,
    replay_raw_levels,
    replay_station_files,
    watch_raw_levels,
)

# Jobs that only count launches receive just these columns; the remaining columns read as null.
OBSERVATION_COLUMNS = ("level_id", "run_end", "station", "date_text")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed levels for roster stations and return the updated level table."""
    workspace = Workspace(spark, data_dir)
    roster_path, table_path = run_concurrently(
        spark, workspace.restore_roster, workspace.restore_levels
    )
    _run_with_replayed_levels(
        workspace,
        ["*"],
        loading.ingest_levels,
        roster_path,
        table_path,
        workspace.path("quarantine"),
    )
    return workspace.stored_levels()


def stream_archive_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream station files from a download directory into a new level table and return it."""
    workspace = Workspace(spark, data_dir)
    source_dir = workspace.path("downloads")
    schedule = Schedule(workspace.path("progress"))
    table_path = workspace.path("levels")
    quarantine_path = workspace.path("quarantine")
    grain = workspace.grain_for("archive_files")
    for _ in replay_station_files(workspace.data.archive_files(), source_dir):
        files_df = watch_station_files(spark, source_dir)
        loading.ingest_station_files(
            files_df, table_path, quarantine_path, schedule, grain
        ).awaitTermination()
    return workspace.stored_levels()


def stream_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily band statistics from a stream; corrections overwrite earlier readings."""
    workspace = Workspace(spark, data_dir)
    job = partial(loading.maintain_band_stats, grain=workspace.grain_for("raw_levels"))
    _run_with_replayed_levels(
        workspace, ["*"], job, workspace.path("levels"), workspace.path("result")
    )
    return BAND_STATISTICS.read(spark, workspace.path("result")).drop("edition")


def stream_launches_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the count and percentage of stations reporting in each cycle."""
    workspace = Workspace(spark, data_dir)
    _run_with_replayed_levels(
        workspace,
        OBSERVATION_COLUMNS,
        monitoring.maintain_launches_by_cycle,
        workspace.path("result"),
    )
    return monitoring.read_launches_by_cycle(spark, workspace.path("result"))


def stream_band_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily data presence by pressure band."""
    workspace = Workspace(spark, data_dir)
    columns = [*OBSERVATION_COLUMNS, "pressure"]
    _run_with_replayed_levels(
        workspace, columns, monitoring.maintain_band_presence, workspace.path("result")
    )
    return monitoring.read_band_presence(spark, workspace.path("result"))


def stream_station_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster station's latest observation time and whether it is overdue."""
    workspace = Workspace(spark, data_dir)
    roster_path = workspace.restore_roster()
    _run_with_replayed_levels(
        workspace,
        OBSERVATION_COLUMNS,
        monitoring.maintain_station_uptime,
        roster_path,
        workspace.path("result"),
    )
    return monitoring.read_station_uptime(spark, workspace.path("result"))


def stream_reporting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's launches, merging sessions when late data closes a gap."""
    workspace = Workspace(spark, data_dir)
    _run_with_replayed_levels(
        workspace,
        OBSERVATION_COLUMNS,
        monitoring.maintain_reporting_spells,
        workspace.path("result"),
    )
    return monitoring.read_reporting_spells(spark, workspace.path("result"))


def _run_with_replayed_levels(
    workspace: Workspace,
    columns: Sequence[str],
    job: Callable[..., StreamingQuery],
    *paths: str
) -> None:
    source_dir = workspace.path("inbox")
    schedule = Schedule(workspace.path("progress"))
    for _ in replay_raw_levels(
        workspace.data.raw_levels().select(*columns), source_dir
    ):
        job(
            watch_raw_levels(workspace.spark, source_dir), *paths, schedule
        ).awaitTermination()
