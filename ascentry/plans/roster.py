"""Build the roster from the station inventory."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from ascentry.operators.stations import ACTIVE_PREFIXES, ACTIVE_YEAR, active_stations
from ascentry.sources.inventory import HEADING_LINES, read_inventory
from ascentry.sources.roster import write_roster
from ascentry.sources.scratch import job_scratch


def build_roster(
    spark: SparkSession,
    inventory_path: str,
    roster_path: str,
    prefixes: Sequence[str] = ACTIVE_PREFIXES,
    year: int = ACTIVE_YEAR,
    skip_lines: int = HEADING_LINES,
) -> None:
    """Overwrite the roster with stations that match ``prefixes`` and last reported in ``year``."""
    with job_scratch(spark):
        inventory = read_inventory(spark, inventory_path, skip_lines)
        write_roster(active_stations(inventory, prefixes, year), roster_path)
