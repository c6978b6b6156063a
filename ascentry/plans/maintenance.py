"""Level table maintenance: import, upsert, compact, validate, sample and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from ascentry.operators import launches, merge, quality
from ascentry.plans.together import run_concurrently
from ascentry.schemas import LAUNCH_KEY, LEVEL_COLUMNS, LEVELS_SCHEMA
from ascentry.sources import folders
from ascentry.sources.levels import Batch, Grain, LevelTable, read_levels
from ascentry.sources.scratch import materialize
from ascentry.sources.sorted_files import add_row_numbers
from ascentry.sources.tables import Table

QUARANTINE_SCHEMA = f"{LEVELS_SCHEMA}, failed_rules string"


def import_levels(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    grain: Grain | None = None,
    verify: bool = False,
) -> None:
    """Overwrite the table with the source levels, choosing ``grain`` from their size by default.

    With ``verify``, the data is read back and published only if it matches the source.
    """
    levels = read_levels(spark, source_path)
    size_bytes = folders.get_size_bytes(spark, source_path)
    grain = grain or Grain.for_size(size_bytes)
    LevelTable(spark, table_path).load(levels, grain, verify, source_bytes=size_bytes)


def upsert_levels(
    batch: Batch, table_path: str, grain: Grain | None = None
) -> DataFrame:
    """Upsert the top-ranked level of each key, and return the merge outcome for each key."""
    table = LevelTable(batch.levels.sparkSession, table_path, grain)
    table.upsert(batch)
    return table.read_outcomes(batch.days)


def compact_levels(spark: SparkSession, table_path: str) -> DataFrame:
    """Deduplicate the table by key, and return it with each key's original number of ``copies``.

    Partitions without duplicates are not rewritten, and the others are replaced atomically.
    """
    return LevelTable(spark, table_path).compact()


def quarantine_invalid_levels(
    levels: DataFrame,
    passed_path: str,
    quarantine_path: str,
    grain: Grain | None = None,
) -> DataFrame:
    """Write in-range levels to a level table, and quarantine and return the rest."""
    spark = levels.sparkSession
    passed, failed = quality.check_ranges(levels)
    table = LevelTable(spark, passed_path)
    quarantine = Table(spark, quarantine_path, QUARANTINE_SCHEMA)
    run_concurrently(
        spark, lambda: table.load(passed, grain), lambda: quarantine.replace(failed)
    )
    return quarantine.read()


def write_sample(
    levels: DataFrame,
    path: str,
    per_station: int = 20,
    seed: int = 0,
    grain: Grain | None = None,
) -> DataFrame:
    """Sample launches per station, write all their rows as a level table, and return the sample."""
    sampled_launches = materialize(launches.sample_launches(levels, per_station, seed))
    sampled_levels = levels.join(sampled_launches, list(LAUNCH_KEY), "left_semi")
    LevelTable(levels.sparkSession, path).load(sampled_levels, grain)
    return sampled_launches


def export_sorted(levels: DataFrame, path: str) -> DataFrame:
    """Write the levels to a new Parquet folder, globally sorted by key across files in name order.

    Measures break ties, and nulls sort last. Returns the rows with their ``row_no``.
    """
    sort_cols = [asc_nulls_last(name) for name in LEVEL_COLUMNS]
    numbered = add_row_numbers(
        merge.replace_nan_with_null(levels.select(*LEVEL_COLUMNS)), sort_cols, path=path
    )
    return numbered.select("row_no", *LEVEL_COLUMNS)
