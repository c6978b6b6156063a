"""Meteorological queries: stability, wind shear, tropopause, balloon drift and gridded maps."""

from pyspark.sql import DataFrame, SparkSession

from ascentry.operators import drift, inversions, shear, thermodynamics, tropopause
from ascentry.operators.stations import get_located_stations
from ascentry.plans.products import publish_maps
from ascentry.sources.dataset import Dataset
from ascentry.sources.scratch import new_scratch_path


def derived_launch_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precipitable water, freezing height and K index (storm potential) per launch."""
    return thermodynamics.launch_parameters(Dataset(spark, data_dir).soundings())


def convective_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute convective available potential energy (CAPE) and lifted index per launch."""
    return thermodynamics.convective_energy(Dataset(spark, data_dir).soundings())


def storm_wind_shear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute storm rotation indicators per launch: deep-layer shear, storm motion and helicity."""
    return shear.storm_wind_shear(Dataset(spark, data_dir).soundings())


def tropopause_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each launch's tropopause, the level above which the air stops cooling with height."""
    return tropopause.tropopause_heights(Dataset(spark, data_dir).soundings())


def temperature_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base, top and strength of each layer where temperature increases with height."""
    return inversions.temperature_inversions(Dataset(spark, data_dir).soundings())


def balloon_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each balloon's position and time since release at every height with wind data."""
    dataset = Dataset(spark, data_dir)
    return drift.balloon_drift(
        dataset.soundings(), get_located_stations(dataset.inventory())
    )


def gridded_cycle_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return gridded maps of 500 hPa height and temperature for each cycle."""
    dataset = Dataset(spark, data_dir)
    located_stations_df = get_located_stations(dataset.inventory())
    return publish_maps(
        dataset.soundings(), located_stations_df, new_scratch_path(spark, "maps")
    )
