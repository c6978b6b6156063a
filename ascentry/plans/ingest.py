"""Load pulls or station files into the level table.

Both jobs quarantine corrupt input, deduplicate the rest by level key and merge it in a single
upsert. They create the table with the given ``grain`` if it does not exist, write nothing for an
empty batch, and are idempotent.

A rolling ingest consists mostly of rows that are already stored, yet rewrites every partition in
its range. With ``only_changes``, the batch is first diffed against the table, and only new and
changed levels are merged and reported. This costs one extra scan but skips unchanged partitions. An
unchanged level then keeps the rank of the run that first loaded it, so leave the option off if a
stream may still deliver older runs to the table.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ascentry.operators.cleaning import (
    IngestRange,
    find_failed_pulls,
    rank_by_file,
    find_skipped_pulls,
    filter_usable_levels,
)
from ascentry.operators.merge import dedup_levels
from ascentry.operators.stations import restrict_to_roster
from ascentry.sources import archive, damage
from ascentry.sources.downloads import read_station_files
from ascentry.sources.levels import Batch, Grain, LevelTable
from ascentry.sources.pieces import CHUNK_BYTES
from ascentry.sources.roster import read_roster
from ascentry.sources.scratch import job_scratch
from ascentry.sources.tables import Table

FAILED_PULLS_SCHEMA = (
    "run_end timestamp, station string, unreadable_rows bigint, first_level_id bigint"
)
CORRUPT_FILES_SCHEMA = "station string, file_id bigint, file_name string, reason string"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """The number of upserted levels, their day numbers, and the rejected input."""

    rows_ingested: int
    days: tuple[int, ...]
    rejects: DataFrame


def ingest_pulls(
    raw: DataFrame,
    roster_path: str,
    table_path: str,
    rejects_path: str,
    wanted: IngestRange = IngestRange(),
    grain: Grain | None = None,
    only_changes: bool = False,
) -> IngestReport:
    """Upsert the roster stations' pulls, writing failed pulls to the table at ``rejects_path``."""
    spark = raw.sparkSession
    table = LevelTable(spark, table_path, grain)
    rejects = Table(spark, rejects_path, FAILED_PULLS_SCHEMA)
    with job_scratch(spark):
        skipped = find_skipped_pulls(raw, read_roster(spark, roster_path))
        rejects.replace(find_failed_pulls(skipped))
        return _ingest_levels(
            filter_usable_levels(raw, skipped), wanted, table, rejects, only_changes
        )


def ingest_station_files(
    spark: SparkSession,
    files_path: str,
    roster_path: str,
    table_path: str,
    rejects_path: str,
    wanted: IngestRange,
    grain: Grain | None = None,
    piece_bytes: int = CHUNK_BYTES,
    salvage: bool = False,
    only_changes: bool = False,
) -> IngestReport:
    """Upsert the roster stations' files. One corrupt file rejects all files of its station.

    Corrupt files are listed in the table at ``rejects_path`` with their station and the reason.
    Files of any size are validated and decoded in a single pass, in chunks of ``piece_bytes``, so
    the loaded data is exactly what was validated.

    With ``salvage``, a malformed line rejects only its own launch. The files are then read twice
    and must not be replaced while the job is running.
    """
    if wanted.end is None:
        raise ValueError("station files belong to no run, so the range needs an end")

    def filter_by_roster(listing: DataFrame) -> DataFrame:
        return restrict_to_roster(
            archive.add_station_column(listing), read_roster(spark, roster_path)
        )

    files = read_station_files(spark, files_path, piece_bytes, choose=filter_by_roster)
    table = LevelTable(spark, table_path, grain)
    rejects = Table(spark, rejects_path, CORRUPT_FILES_SCHEMA)
    with job_scratch(spark):
        if salvage:
            levels, corrupt = damage.salvage(files)
            rejects.replace(corrupt)
        else:
            levels, corrupt = archive.validate_and_decode(files, wanted.keeps())
            rejects.replace(corrupt)
            levels = levels.join(rejects.read(), "station", "left_anti")
        return _ingest_levels(
            rank_by_file(levels), wanted, table, rejects, only_changes
        )


def _ingest_levels(
    levels: DataFrame,
    wanted: IngestRange,
    target: LevelTable,
    rejects: Table,
    only_changes: bool,
) -> IngestReport:
    batch = Batch.stage(dedup_levels(levels.filter(wanted.keeps())))
    if only_changes:
        batch = target.changes_in(batch)
    target.upsert(batch)
    log.info(
        "%d levels ingested into %s; rejects in %s",
        batch.rows,
        target.table.path,
        rejects.path,
    )
    return IngestReport(batch.rows, batch.days, rejects.read())
