"""Physical constants of air and expressions for humidity, wind and the standard atmosphere."""

from pyspark.sql import Column
from pyspark.sql.functions import cos, exp, greatest, lit, log, radians, sin, when

GRAVITY = 9.80665
ZERO_CELSIUS = 273.15
# Gas constant of dry air divided by gravity (m/K).
SCALE_HEIGHT_PER_KELVIN = 287.05 / GRAVITY
# In dry adiabatic ascent, temperature is proportional to pressure raised to this power.
POISSON_EXPONENT = 0.2857
# Ratio of the molar mass of water to that of dry air.
MOLAR_MASS_RATIO = 0.622
# Bolton's saturation vapour pressure (hPa) at t Celsius is SCALE * exp(SLOPE * t / (t + OFFSET)).
VAPOUR_SCALE = 6.112
VAPOUR_SLOPE = 17.67
VAPOUR_OFFSET = 243.5
# Standard atmosphere: sea-level values (hPa, K), lapse rate (K/m) and tropopause pressure (hPa).
SEA_LEVEL_PRESSURE = 1013.25
SEA_LEVEL_KELVINS = 288.15
STANDARD_LAPSE = 0.0065
STANDARD_TROPOPAUSE = 226.32


def specific_humidity(dewpoint: Column, pressure: Column) -> Column:
    """Return specific humidity (kg/kg) from dewpoint (Celsius) and pressure (hPa)."""
    vapour_pressure = VAPOUR_SCALE * exp(
        VAPOUR_SLOPE * dewpoint / (dewpoint + VAPOUR_OFFSET)
    )
    return MOLAR_MASS_RATIO * vapour_pressure / pressure


def standard_temperature_k(pressure: Column) -> Column:
    """Return the standard-atmosphere temperature (K) at a positive pressure."""
    clamped = when(pressure < STANDARD_TROPOPAUSE, STANDARD_TROPOPAUSE).otherwise(
        pressure
    )
    return SEA_LEVEL_KELVINS * (clamped / SEA_LEVEL_PRESSURE) ** (
        STANDARD_LAPSE * SCALE_HEIGHT_PER_KELVIN
    )


def standard_height(pressure: Column) -> Column:
    """Return the standard-atmosphere height (m) at a positive pressure."""
    temp_k = standard_temperature_k(pressure)
    log_ratio = greatest(log(lit(STANDARD_TROPOPAUSE)) - log(pressure), lit(0.0))
    return (
        SEA_LEVEL_KELVINS - temp_k
    ) / STANDARD_LAPSE + SCALE_HEIGHT_PER_KELVIN * temp_k * log_ratio


def wind_components(speed: Column, direction: Column) -> tuple[Column, Column]:
    """Return the eastward and northward components of a wind blowing from ``direction`` degrees."""
    return -speed * sin(radians(direction)), -speed * cos(radians(direction))
