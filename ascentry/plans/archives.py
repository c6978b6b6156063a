"""Publish levels as zipped station files, for tools that read only that format.

Each run writes the archives to a new folder and verifies them before publishing it::

    <path>/write=v3-5be0c1d2/USM00000001-data.txt.zip
    <path>/_versions/0000000003.json

A rerun therefore replaces all files atomically, including those of stations no longer present.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from ascentry.clock import HOUR
from ascentry.functions.times import floor_time
from ascentry.plans.together import run_concurrently
from ascentry.schemas import LEVEL_COLUMNS, LEVELS_SCHEMA
from ascentry.sources import archive, archive_writer
from ascentry.sources.downloads import BINARY_FILE_SCHEMA, read_station_files
from ascentry.sources.scratch import materialize
from ascentry.sources.tables import UNPARTITIONED_KEY, Table, TableVersion

REJECTED_LEVELS_SCHEMA = f"{LEVELS_SCHEMA}, reason string"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ArchiveReport:
    """The archive folder, the levels read back from it, and the rejected rows."""

    folder: str
    levels: DataFrame
    rejects: DataFrame


def publish_archives(levels: DataFrame, path: str, rejects_path: str) -> ArchiveReport:
    """Publish one archive per station, with levels rounded to the precision of the format.

    Levels are deduplicated after rounding. Those that the format cannot represent are written,
    unchanged and with a reason, to the table at ``rejects_path``. Raises ``OSError`` and publishes
    nothing if the levels read back from the archives do not exactly match those written.
    """
    spark = levels.sparkSession
    table = _archive_table(spark, path)
    rejects = Table(spark, rejects_path, REJECTED_LEVELS_SCHEMA)
    writable, unwritable = archive_writer.split_writable(levels)
    writable, staged_rejects = run_concurrently(
        spark, lambda: materialize(writable), lambda: rejects.prepare(unwritable)
    )
    folder_name = table.new_folder()
    folder = f"{table.path}/{folder_name}"
    archive_writer.write_zips(writable, folder)

    read_back, corrupt = archive.validate_and_decode(
        read_station_files(spark, folder), lit(True)
    )
    expected = writable.withColumn("obs_time", floor_time("obs_time", HOUR))
    if not corrupt.isEmpty() or _compute_checksum(
        archive_writer.quantize_levels(read_back)
    ) != _compute_checksum(expected):
        raise OSError(
            f"the archives in {folder} do not hold the levels that were written"
        )
    rejects.publish(staged_rejects)
    table.publish(
        TableVersion(table.version.number + 1, {UNPARTITIONED_KEY: folder_name})
    )
    log.info("published %s; rejects in %s", folder, rejects.path)
    numbered = read_back.select("station", "line_no", *LEVEL_COLUMNS[1:])
    return ArchiveReport(folder, numbered, rejects.read())


def get_published_folder(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the current archives, or None if nothing has been published."""
    table = _archive_table(spark, path)
    folder_name = table.version.partitions.get(UNPARTITIONED_KEY)
    return folder_name and f"{table.path}/{folder_name}"


def _archive_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, BINARY_FILE_SCHEMA, file_format="binaryFile")


def _compute_checksum(levels: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum of the rows."""
    # Fill nulls first: xxhash64 skips them and would miss a value shifted to another column.
    hashes = levels.fillna(float("inf")).select(xxhash64(*LEVEL_COLUMNS).alias("hash"))
    return tuple(hashes.agg(count("*"), F.sum(col("hash").cast("decimal(20)"))).first())
