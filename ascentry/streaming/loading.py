"""Upsert streaming levels and station files into a level table.

Stored levels record their source run or download and are replaced only by a higher-ranked
record, so corrections may arrive out of order and replaying a batch is idempotent.
A missing table is created with the given ``grain``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from ascentry.functions.times import parse_time
from ascentry.operators.cleaning import IngestRange, rank_by_file
from ascentry.operators.merge import dedup_levels
from ascentry.operators.stations import restrict_to_roster
from ascentry.plans.ingest import CORRUPT_FILES_SCHEMA
from ascentry.plans.summaries import BAND_STATISTICS
from ascentry.plans.together import run_concurrently
from ascentry.schemas import RAW_LEVELS_SCHEMA
from ascentry.sources import archive
from ascentry.sources.downloads import read_listed_files
from ascentry.sources.levels import Batch, Grain, LevelTable
from ascentry.sources.pieces import CHUNK_BYTES
from ascentry.sources.roster import read_roster
from ascentry.sources.tables import Table
from ascentry.streaming.feeds import Schedule, kept_levels


class Quarantine(Table):
    """Rejected stream records, partitioned by batch ID so that replays are idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(
            spark, path, f"{schema}, batch_id bigint", partition_by="batch_id"
        )

    def record(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the batch's partition with ``df`` and read it back."""
        self.replace(df.withColumn("batch_id", lit(batch_id)), [str(batch_id)])
        return self.read([str(batch_id)])


def ingest_levels(
    raw: DataFrame,
    roster_path: str,
    table_path: str,
    quarantine_path: str,
    schedule: Schedule,
    wanted: IngestRange = IngestRange(),
    grain: Grain | None = None,
) -> StreamingQuery:
    """Upsert incoming levels for roster stations and quarantine rows with unparseable timestamps.

    The roster is reloaded for each micro-batch, so edits take effect without a restart.
    """
    spark = raw.sparkSession
    date_text = col("date_text")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        invalid_rows = batch.filter(
            date_text.isNotNull() & parse_time(date_text).isNull()
        )
        roster_levels = restrict_to_roster(batch, read_roster(spark, roster_path))
        run_concurrently(
            spark,
            lambda: Quarantine(spark, quarantine_path, RAW_LEVELS_SCHEMA).record(
                invalid_rows, batch_id
            ),
            lambda: _merge_batch(
                kept_levels(roster_levels, wanted), LevelTable(spark, table_path, grain)
            ),
        )

    return schedule.start(raw, process_batch)


def ingest_station_files(
    files: DataFrame,
    table_path: str,
    quarantine_path: str,
    schedule: Schedule,
    grain: Grain | None = None,
    piece_bytes: int = CHUNK_BYTES,
) -> StreamingQuery:
    """Upsert all levels from each file in the stream, quarantining corrupt files individually.

    Files of any size are validated and decoded in a single pass, in chunks of ``piece_bytes``, so
    the text that is loaded is exactly the text that was validated.
    """
    spark = files.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        chunks = read_listed_files(batch, piece_bytes)
        levels, corrupt_files = archive.validate_and_decode(chunks, wanted=lit(True))
        corrupt_files = Quarantine(spark, quarantine_path, CORRUPT_FILES_SCHEMA).record(
            corrupt_files, batch_id
        )
        valid_levels = archive.exclude_files(levels, corrupt_files)
        _merge_batch(rank_by_file(valid_levels), LevelTable(spark, table_path, grain))

    return schedule.start(files, process_batch)


def maintain_band_stats(
    raw: DataFrame,
    table_path: str,
    stats_path: str,
    schedule: Schedule,
    grain: Grain | None = None,
) -> StreamingQuery:
    """Maintain exact daily band statistics for incoming levels.

    A correction retracts an earlier reading, which a running aggregate cannot handle. The levels
    are therefore stored in a table, and each micro-batch recomputes the affected dates.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table = LevelTable(raw.sparkSession, table_path, grain)
        BAND_STATISTICS.update(
            table, stats_path, _merge_batch(kept_levels(batch), table).days
        )

    return schedule.start(raw, process_batch)


def _merge_batch(levels: DataFrame, table: LevelTable) -> Batch:
    batch = Batch.stage(dedup_levels(levels))
    table.upsert(batch, only_newer=True)
    return batch
