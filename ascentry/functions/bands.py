"""Expressions for bucketing pressures into bands."""

from pyspark.sql import Column
from pyspark.sql.functions import col, get, lit, when

# Band names from the ground up, and the maximum pressure (hPa) of each band.
BANDS = ("1000_850", "850_500", "500_200", "lt_200")
BAND_EDGES = (1000.0, 850.0, 500.0, 200.0)
# Standard pressure levels (hPa) that every launch is expected to report.
STANDARD_PRESSURES = (
    1000,
    925,
    850,
    700,
    500,
    400,
    300,
    250,
    200,
    150,
    100,
    70,
    50,
    30,
    20,
    10,
)


def band_index(pressure_col: str = "pressure") -> Column:
    """Return the index of a pressure's band in ``BANDS``; null if missing or above 1000 hPa.

    A pressure on the boundary between two bands belongs to the band nearer the ground.
    """
    pressure = col(pressure_col)
    edges_crossed = sum((pressure < edge).cast("int") for edge in BAND_EDGES[1:])
    return when(pressure <= BAND_EDGES[0], edges_crossed)


def band_name(index: Column | str) -> Column:
    """Return the band name at ``index`` in ``BANDS``."""
    return get(lit(list(BANDS)), index)


def assign_band(pressure_col: str = "pressure") -> Column:
    """Return the name of a pressure's band, or null if it is in no band."""
    return band_name(band_index(pressure_col))
