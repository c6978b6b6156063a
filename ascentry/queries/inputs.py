"""Queries that parse, clean and audit the inventory, roster, station files and pulls."""

from pyspark.sql import DataFrame, SparkSession

from ascentry.functions.times import is_synoptic
from ascentry.operators import cleaning, merge
from ascentry.queries.workspace import Workspace
from ascentry.schemas import LEVEL_COLUMNS
from ascentry.sources import archive, damage
from ascentry.sources.dataset import Dataset
from ascentry.sources.downloads import read_station_files
from ascentry.sources.roster import parse_roster_entries


def scan_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fixed-width station inventory into a typed DataFrame."""
    return Dataset(spark, data_dir).inventory()


def scan_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster station with its first line number and occurrence count."""
    return parse_roster_entries(Dataset(spark, data_dir).roster_lines())


def scan_archive_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the levels of the valid station files in a download directory."""
    downloads_path = Workspace(spark, data_dir).restore_downloads()
    return archive.scan_levels(read_station_files(spark, downloads_path))


def scan_archive_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the launch headers of valid station files, with declared and actual level counts."""
    return archive.scan_launches(Dataset(spark, data_dir).archive_texts())


def archive_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's malformed line count and whether a load must reject its station."""
    return archive.audit_files(Dataset(spark, data_dir).archive_texts())


def archive_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every malformed line in the station files, with its launch and parse error."""
    return damage.bad_lines(Dataset(spark, data_dir).archive_texts()).drop("file_name")


def salvaged_archive_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the levels of intact launches from corrupt station files."""
    levels, _ = damage.salvage(
        Dataset(spark, data_dir).archive_texts(), only_corrupt=True
    )
    return levels


def normalize_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw levels with level table column names, UTC timestamps and NaN set to null."""
    levels = cleaning.normalize_levels(Dataset(spark, data_dir).raw_levels())
    synoptic = is_synoptic().eqNullSafe(True)
    return levels.select("level_id", *LEVEL_COLUMNS, synoptic.alias("synoptic"))


def prepare_soundings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's clean 00/12 UTC levels in the rolling range, keeping the first duplicate."""
    prepared_df = cleaning.prepare_soundings(Dataset(spark, data_dir).raw_levels())
    return prepared_df.select("run_end", *LEVEL_COLUMNS)


def pull_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pull outcome (loaded, empty, failed or missing) per run and roster station."""
    dataset = Dataset(spark, data_dir)
    return cleaning.summarize_pull_outcomes(dataset.raw_levels(), dataset.roster())


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the levels from pulls and station files, tagging each row with its origin."""
    dataset = Dataset(spark, data_dir)
    combined_df = cleaning.union_batches(
        pull=cleaning.normalize_levels(dataset.raw_levels()),
        file=archive.scan_levels(dataset.archive_texts()),
    )
    return combined_df.select(
        "origin", "level_id", "file_id", "line_no", *LEVEL_COLUMNS
    )


def duplicate_level_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys within each pull and whether their readings conflict."""
    return merge.find_duplicate_conflicts(
        cleaning.filter_usable_levels(Dataset(spark, data_dir).raw_levels())
    )


def level_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each level with the range of runs for which it was valid."""
    return merge.revision_history(prepare_soundings(spark, data_dir))
