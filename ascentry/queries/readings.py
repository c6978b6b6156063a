"""Sounding measurement queries: launch profiles, data quality checks and climate statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ascentry.operators import climate, launches, quality
from ascentry.operators.lookback import build_lookback_window, build_lookback_windows
from ascentry.operators.stations import get_located_stations
from ascentry.plans import maintenance, products
from ascentry.queries.dates import NOW, REPORT_END
from ascentry.queries.workspace import Workspace
from ascentry.sources.dataset import Dataset
from ascentry.sources.levels import Grain


def launch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per launch with its vertical extent, band coverage and maximum wind speed."""
    return launches.launch_summary(Dataset(spark, data_dir).soundings())


def lowest_ascent_stations(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Return the 20 stations per window whose launches most often fail to reach the top band."""
    return launches.lowest_ascent_stations(
        Dataset(spark, data_dir).soundings(), build_lookback_windows(end)
    )


def band_edge_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each launch's measures to the four band edges so stations are comparable."""
    return launches.interpolate_levels(Dataset(spark, data_dir).soundings())


def significant_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the levels needed to reconstruct each profile and return all levels with a keep flag."""
    workspace = Workspace(spark, data_dir)
    return products.publish_significant_levels(
        workspace.data.soundings(), workspace.path("thinned")
    )


def sample_launches(
    spark: SparkSession, data_dir: str, seed: int = 0, grain: Grain | None = None
) -> DataFrame:
    """Sample 20 launches per station, write all their levels to a table and return the sample."""
    workspace = Workspace(spark, data_dir)
    levels_df = workspace.data.soundings()
    grain = grain or workspace.grain_for("soundings")
    return maintenance.write_sample(
        levels_df, workspace.path("sample"), seed=seed, grain=grain
    )


def measure_missingness(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Return the daily missing-value rate of each measure by band over the last year."""
    last_year_df = build_lookback_window(end, "1yr").select(
        Dataset(spark, data_dir).soundings()
    )
    return quality.measure_missingness(last_year_df)


def range_check_quarantine(
    spark: SparkSession, data_dir: str, grain: Grain | None = None
) -> DataFrame:
    """Write levels that pass the range checks to a table and return the quarantined rows."""
    workspace = Workspace(spark, data_dir)
    levels_df = workspace.data.soundings()
    grain = grain or workspace.grain_for("soundings")
    return maintenance.quarantine_invalid_levels(
        levels_df, workspace.path("levels"), workspace.path("quarantine"), grain
    )


def repeated_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find launches with duplicate temperature profiles, caused by a stale feed or a wrong ID."""
    return quality.find_duplicate_profiles(Dataset(spark, data_dir).soundings())


def hydrostatic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find layers whose thickness and temperature are inconsistent, indicating a bad reading."""
    return quality.hydrostatic_check(Dataset(spark, data_dir).soundings())


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers within each station, month and pressure level."""
    return quality.temperature_outliers(Dataset(spark, data_dir).soundings())


def quality_controlled_release(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END, now: datetime = NOW
) -> DataFrame:
    """Publish levels that pass all checks, with their metrics, and return each row's QC status."""
    workspace = Workspace(spark, data_dir)
    levels_df = workspace.data.soundings()
    grain = workspace.grain_for("soundings")
    return products.publish_release(levels_df, workspace.home, end, now, grain)


def launch_to_launch_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute band-edge temperature changes between consecutive launches to detect sudden jumps."""
    return quality.launch_to_launch_change(Dataset(spark, data_dir).soundings())


def neighbour_temperature_check(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Detect station bias by comparing the last 30 days of 500 hPa temperatures with neighbours."""
    dataset = Dataset(spark, data_dir)
    recent_df = build_lookback_window(end, "30d").select(dataset.soundings())
    return quality.neighbour_temperature_check(
        recent_df, get_located_stations(dataset.inventory())
    )


def reconcile_archive_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile levels in the archive files with the soundings table, by station and month."""
    dataset = Dataset(spark, data_dir)
    return quality.reconcile_files(dataset.archive_texts(), dataset.soundings())


def station_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean height, temperature and resultant wind per station and band edge."""
    return climate.station_monthly_means(Dataset(spark, data_dir).soundings())


def clipped_level_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature per station and band edge after clipping gross outliers."""
    return climate.clipped_level_means(Dataset(spark, data_dir).soundings())


def seasonal_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual temperature curve per station and band edge as a baseline for new readings."""
    return climate.seasonal_temperature_fit(Dataset(spark, data_dir).soundings())


def adjusted_network_temperature(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Compute the last year's daily 500 hPa network temperature, adjusted for station mix."""
    last_year_df = build_lookback_window(end, "1yr").select(
        Dataset(spark, data_dir).soundings()
    )
    return climate.adjusted_network_temperature(last_year_df)
