"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ascentry.session import get_broadcast_threshold, apply_default_settings
from ascentry.sources import folders

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    Only a local session may leave it unset, in which case a temp folder is used until Python exits.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="ascentry-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{_job_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a new folder that is deleted on exit.

    DataFrames built inside the block must not be used after it.
    """
    job_path = new_scratch_path(spark, "job")
    token = _job_folder.set(job_path)
    try:
        yield
    finally:
        _job_folder.reset(token)
        file_system, hadoop_path = folders.resolve_hadoop_path(spark, job_path)
        file_system.delete(hadoop_path, True)


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Apply the library's Parquet settings and return a writer that fails if the path exists."""
    apply_default_settings(df.sparkSession)
    return df.write.mode("errorifexists")


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics: a join broadcasts the result only if it is under
    ``autoBroadcastJoinThreshold``, and otherwise shuffles it, splitting skewed partitions at runtime.
    """
    path = new_scratch_path(df.sparkSession, "step")
    create_writer(df).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize and hint the small side of a join whose other side is too large to sort.

    Uses a broadcast join if the table fits the broadcast threshold, and a shuffle hash join
    otherwise. Either way, the large side is streamed rather than held in memory.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "lookup")
    create_writer(df).parquet(path)
    can_broadcast = folders.get_size_bytes(spark, path) <= get_broadcast_threshold(
        spark
    )
    lookup_df = spark.read.schema(df.schema).parquet(path)
    return lookup_df.hint("broadcast" if can_broadcast else "shuffle_hash")
