"""Select stations and look up their metadata from the inventory and the roster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, min_by

from ascentry.functions.values import all_of, any_of
from ascentry.operators.cleaning import union_batches

# ID prefixes for the United States, Puerto Rico and Guam, and the end year of active stations.
ACTIVE_PREFIXES = ("US", "RQM", "GQM")
ACTIVE_YEAR = 2025


def active_stations(
    inventory_df: DataFrame,
    prefixes: Sequence[str] = ACTIVE_PREFIXES,
    year: int = ACTIVE_YEAR,
) -> DataFrame:
    """Return the ``station`` of each inventory row that matches a prefix and ends in ``year``."""
    has_prefix = any_of(col("stnid").startswith(prefix) for prefix in prefixes)
    return inventory_df.filter(has_prefix & (col("end_year") == year)).selectExpr(
        "stnid as station"
    )


def restrict_to_roster(rows: DataFrame, roster: DataFrame) -> DataFrame:
    """Filter to stations on the roster. Duplicate roster entries do not duplicate rows."""
    return rows.join(roster, "station", "left_semi")


def deduplicate_inventory(inventory_df: DataFrame, *fields: str) -> DataFrame:
    """Return one row per ``station``, with the given fields from its first inventory line."""
    return (
        inventory_df.filter("stnid is not null")
        .groupBy(col("stnid").alias("station"))
        .agg(*[min_by(name, "line_no").alias(name) for name in fields])
    )


def get_located_stations(inventory_df: DataFrame) -> DataFrame:
    """Return ``station``, ``lat`` and ``lon`` for valid coordinates, which mobile stations lack."""
    return deduplicate_inventory(inventory_df, "lat", "lon").filter(
        "lat between -90 and 90 and lon between -180 and 180"
    )


def roster_drift(
    inventory_df: DataFrame, roster: DataFrame, recent_levels: DataFrame
) -> DataFrame:
    """Return stations that are active, on the roster or in ``recent_levels``, but not all three."""
    sources = {
        "active_in_inventory": active_stations(inventory_df),
        "on_roster": roster,
        "reporting": recent_levels.select("station"),
    }
    return (
        union_batches(**sources)
        .groupBy("station")
        .agg(*[bool_or(col("origin") == name).alias(name) for name in sources])
        .filter(~all_of(map(col, sources)))
    )
