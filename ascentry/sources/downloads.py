"""Read and write a download folder of plain, gzipped or zipped station files.

Files are read as rows of ``(file_id, file_name, file_text)``. A small plain file is one row, and
all others are split into ``pieces`` of bounded size. A large plain file is read in parallel by byte
range. A compressed file is not splittable, so one task streams it and, if it is large, its pieces
are repartitioned. Spark does not list zero-byte files, so they produce no rows.

``file_id`` orders files by download recency. It is the numeric prefix of a name like
``12_USM00000001-data.txt``, or the file's modification time if there is no prefix. A folder should
not mix the two forms, since a file without a prefix is treated as newer than all numbered ones.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    unix_micros,
    url_decode,
    when,
)

from ascentry.session import apply_default_settings
from ascentry.sources import folders
from ascentry.sources.pieces import (
    CHUNK_BYTES,
    read_by_ranges,
    read_sequentially,
    spread,
)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
NUMBERED_NAME_PATTERN = r"\A(-?\d+)_(.*)"


def read_station_files(
    spark: SparkSession,
    folder: str,
    piece_bytes: int = CHUNK_BYTES,
    choose: Callable[[DataFrame], DataFrame] = lambda listing_df: listing_df,
) -> DataFrame:
    """Read the text of the files under ``folder``.

    ``choose`` filters them by ``file_id`` and ``file_name`` before any is decompressed or split.
    """
    listing_df = spark.read.load(
        folder, "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup="true"
    )
    return read_listed_files(choose(_add_file_identifiers(listing_df)), piece_bytes)


def watch_station_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming listing of new files under ``folder``, for ``read_listed_files``.

    Each path is listed once, so files must be moved in atomically and new downloads need new names.
    """
    # Spark re-lists every file in a micro-batch and would otherwise launch one task per file.
    listing_parallelism = str(4 * spark.sparkContext.defaultParallelism)
    apply_default_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
        },
    )
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _add_file_identifiers(
        reader.load(folder, "binaryFile", BINARY_FILE_SCHEMA)
    ).drop("content")


def read_listed_files(
    listing_df: DataFrame, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the text of the listed files, choosing a read strategy by size and compression."""
    is_small = col("length") <= piece_bytes
    is_compressed = col("uri").rlike(r"\.(gz|zip)\z")
    # Spark pushes down simple length filters and fetches ``content`` only for matching files.
    use_content = is_small & ~is_compressed & lit("content" in listing_df.columns)
    strategies = [
        (use_content, lambda df, _: _decode_whole_files(df)),
        (is_small & ~use_content, lambda df, _: read_sequentially(df, piece_bytes)),
        (
            ~is_small & is_compressed,
            lambda df, _: spread(read_sequentially(df, piece_bytes)),
        ),
        (
            ~is_small & ~is_compressed,
            lambda df, size: read_by_ranges(df, piece_bytes, size),
        ),
    ]
    sizes = listing_df.agg(
        *[F.sum(when(condition, col("length"))) for condition, _ in strategies]
    ).first()
    text_dfs = [
        read(listing_df.filter(condition), size)
        for (condition, read), size in zip(strategies, sizes)
        if size
    ]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_by_name, text_dfs or [read_sequentially(listing_df.limit(0), piece_bytes)]
    )


def write_station_files(
    files_df: DataFrame, folder: str, partition_column: str | None = None
) -> None:
    """Write rows as numbered files in a new folder, in subfolders by ``partition_column`` if given.

    Spark's writers choose their own file names, so the tasks write through Arrow's file systems.
    Each file is written to a temporary path and renamed once complete, and retries are idempotent.
    """
    uri = folders.create_folder(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for subfolder, file_id, name, text in zip(*batch.columns):
                parent = f"{root}/{subfolder}".rstrip("/")
                safe_name = quote(name.as_py(), safe="")
                if not safe_name.endswith(".txt"):
                    # The text is uncompressed, so escape suffixes like .gz that imply a codec.
                    safe_name = safe_name.replace(".", "%2E")
                temp_path = f"{parent}/.{uuid4().hex}"
                file_system.create_dir(parent)
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer() or b"")
                file_system.move(temp_path, f"{parent}/{file_id}_{safe_name}")
            yield batch.select(["file_id"])

    subfolder = col(partition_column) if partition_column else lit("")
    output_df = files_df.select(
        subfolder.cast("string").alias("below"), "file_id", "file_name", "file_text"
    )
    output_df.mapInArrow(write_partition, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()


def _add_file_identifiers(listing_df: DataFrame) -> DataFrame:
    # Spark reports the file name URL-encoded.
    name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    id_prefix = regexp_extract(name, NUMBERED_NAME_PATTERN, 1).try_cast("bigint")
    original_name = try_url_decode(regexp_extract(name, NUMBERED_NAME_PATTERN, 2))
    return listing_df.select(
        coalesce(id_prefix, unix_micros("modificationTime")).alias("file_id"),
        coalesce(when(id_prefix.isNotNull(), original_name), name).alias("file_name"),
        regexp_replace("_metadata.file_path", "^s3a:", "s3:").alias("uri"),
        "length",
        "content",
    )


def _decode_whole_files(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr("file_id", "file_name", "string(content) as file_text")
