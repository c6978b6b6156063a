"""Streaming sources, query scheduling and replay helpers."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from ascentry.operators.cleaning import IngestRange, normalize_levels, rank_by_run
from ascentry.schemas import RAW_LEVELS_SCHEMA
from ascentry.session import overridden
from ascentry.sources import folders
from ascentry.sources.downloads import write_station_files
from ascentry.sources.scratch import job_scratch, new_scratch_path, create_writer

ALL_HOURS = IngestRange(all_hours=True)
DEFAULT_REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Schedule:
    """Checkpoint and trigger settings for a streaming query.

    Without an ``interval`` such as ``"10 minutes"``, the query processes available data and stops.
    Restarting it with the same ``progress_path`` resumes from the checkpoint.

    ``state_partitions`` defaults to one per core and cannot change after the first start. Every
    micro-batch commits each state partition, so allow for growth without overprovisioning.
    """

    progress_path: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch(batch, batch_id)`` per micro-batch. A failure may cause a replay."""

        def process_with_scratch(batch: DataFrame, batch_id: int) -> None:
            with job_scratch(batch.sparkSession):
                process_batch(batch, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_with_scratch).trigger(
            **trigger
        )
        spark = stream.sparkSession
        num_partitions = self.state_partitions or spark.sparkContext.defaultParallelism
        state_conf = (
            {}
            if mode == "append"
            else {"spark.sql.shuffle.partitions": str(num_partitions)}
        )
        with overridden(spark, state_conf):
            return writer.start(outputMode=mode, checkpointLocation=self.progress_path)


def watch_raw_levels(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw levels from the Parquet files that arrive under ``inbox``."""
    reader = spark.readStream.schema(RAW_LEVELS_SCHEMA).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)


def kept_levels(raw: DataFrame, ingest_range: IngestRange = ALL_HOURS) -> DataFrame:
    """Normalize, filter and rank levels. Streams never see a full pull, so rejection is per row."""
    return rank_by_run(normalize_levels(raw).filter(ingest_range.keeps()))


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Emit each distinct key once, in the first micro-batch that contains it.

    Streaming ``dropDuplicates`` shuffles every row by key, so each Arrow batch is deduplicated
    locally first. There is no watermark, because launches must count however late they arrive.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(keys, use_threads=False).aggregate(
                []
            ).to_batches()

    keys_df = stream.select(*keys)
    return keys_df.mapInArrow(
        deduplicate_batches, keys_df.schema.toNullable()
    ).dropDuplicates()


def replay_raw_levels(
    raw: DataFrame, inbox: str, num_batches: int = DEFAULT_REPLAY_BATCHES
) -> Iterator[str]:
    """Replay landed raw levels as a stream, moving one batch into ``inbox`` per iteration."""
    staging_path = new_scratch_path(raw.sparkSession, "deliveries")
    create_writer(_assign_replay_batches(raw, "level_id", num_batches)).parquet(
        staging_path, partitionBy="delivery"
    )
    return _move_batches_to_inbox(raw.sparkSession, staging_path, inbox)


def replay_station_files(
    files: DataFrame, inbox: str, num_batches: int = DEFAULT_REPLAY_BATCHES
) -> Iterator[str]:
    """Replay landed station files as a stream, moving one batch into ``inbox`` per iteration."""
    staging_path = new_scratch_path(files.sparkSession, "deliveries")
    write_station_files(
        _assign_replay_batches(files, "file_id", num_batches), staging_path, "delivery"
    )
    return _move_batches_to_inbox(files.sparkSession, staging_path, inbox)


def _assign_replay_batches(
    df: DataFrame, id_column: str, num_batches: int
) -> DataFrame:
    """Hash rows into batches of roughly equal size. The jobs tolerate out-of-order arrival."""
    return df.withColumn("delivery", pmod(xxhash64(id_column), lit(num_batches)))


def _move_batches_to_inbox(
    spark: SparkSession, staging_path: str, inbox: str
) -> Iterator[str]:
    replay_id = staging_path.rsplit("/", 1)[-1]
    for name in folders.list_names(spark, staging_path):
        if not name.startswith(("_", ".")):
            folders.move(spark, f"{staging_path}/{name}", f"{inbox}/{replay_id}/{name}")
            yield f"{inbox}/{replay_id}/{name}"
