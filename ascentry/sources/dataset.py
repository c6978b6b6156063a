"""Read a folder of landed Parquet tables with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ascentry import schemas
from ascentry.session import apply_default_settings
from ascentry.sources.inventory import parse_inventory
from ascentry.sources.pieces import split_large_texts
from ascentry.sources.roster import parse_roster_stations


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables at ``<folder>/<name>.parquet``, each a file or a folder of files."""

    spark: SparkSession
    folder: str

    def __post_init__(self):
        apply_default_settings(self.spark)

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def soundings(self) -> DataFrame:
        """Read the stored levels, which may contain duplicate keys."""
        return self._read("soundings", schemas.LEVELS_SCHEMA)

    def raw_levels(self) -> DataFrame:
        """Read the decoded levels as received by the ingest runs."""
        return self._read("raw_levels", schemas.RAW_LEVELS_SCHEMA)

    def archive_files(self) -> DataFrame:
        """Read the downloaded station files, one per row."""
        files_df = self._read("archive_files", schemas.ARCHIVE_FILES_SCHEMA)
        # Text compresses well and is slow to decode, so a small table would leave cores idle.
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            files_df.repartition(num_cores)
            if files_df.rdd.getNumPartitions() < num_cores
            else files_df
        )

    def archive_texts(self) -> DataFrame:
        """Read the station files, splitting large ones for parallel validation and decoding."""
        return split_large_texts(self.archive_files())

    def inventory_lines(self) -> DataFrame:
        """Read the numbered lines of the station inventory."""
        return self._read("inventory_lines", schemas.TEXT_LINES_SCHEMA)

    def roster_lines(self) -> DataFrame:
        """Read the numbered lines of the roster."""
        return self._read("roster_lines", schemas.TEXT_LINES_SCHEMA)

    def refresh_requests(self) -> DataFrame:
        """Read the metric job's refresh requests and their options."""
        return self._read("refresh_requests", schemas.REFRESH_REQUESTS_SCHEMA)

    def inventory(self) -> DataFrame:
        """Return the inventory parsed into typed rows."""
        return parse_inventory(self.inventory_lines())

    def roster(self) -> DataFrame:
        """Return the stations on the roster, including duplicates."""
        return parse_roster_stations(self.roster_lines())

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))
