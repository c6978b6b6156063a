"""An isolated scratch workspace for running jobs without modifying the input dataset."""

from pyspark.sql import DataFrame, SparkSession

from ascentry.plans.daily import TablePaths
from ascentry.plans.maintenance import import_levels
from ascentry.sources import folders
from ascentry.sources.dataset import Dataset
from ascentry.sources.downloads import write_station_files
from ascentry.sources.levels import Grain, LevelTable
from ascentry.sources.lines import write_lines
from ascentry.sources.scratch import new_scratch_path


class Workspace:
    """Stages input tables as the files and stored tables that jobs read, and exposes the paths."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self.home = TablePaths(new_scratch_path(spark, "home"))
        self.path = self.home.path

    def grain_for(self, table_name: str) -> Grain:
        """Choose the partition granularity for a new level table from the input table's size."""
        return Grain.for_size(
            folders.get_size_bytes(self.spark, self.data.path(table_name))
        )

    def restore_levels(self, verify: bool = False) -> str:
        """Import the input soundings into the level table and return its path."""
        import_levels(
            self.spark, self.data.path("soundings"), self.path("levels"), verify=verify
        )
        return self.path("levels")

    def restore_roster(self) -> str:
        """Write the roster lines as text and return the output path."""
        write_lines(self.data.roster_lines(), self.path("roster"))
        return self.path("roster")

    def restore_inventory(self) -> str:
        """Write the inventory lines as text and return the output path."""
        write_lines(self.data.inventory_lines(), self.path("inventory"))
        return self.path("inventory")

    def restore_downloads(self) -> str:
        """Write the station files to a download directory and return its path."""
        write_station_files(self.data.archive_files(), self.path("downloads"))
        return self.path("downloads")

    def stored_levels(self) -> DataFrame:
        """Read the current contents of the level table."""
        return LevelTable(self.spark, self.path("levels")).read()
