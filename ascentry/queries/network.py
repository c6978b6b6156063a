"""Station network queries: reporting coverage, late data, outages and geospatial analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ascentry.operators import coverage, lateness, outages, releases, stations
from ascentry.operators.cleaning import (
    IngestRange,
    find_skipped_pulls,
    filter_usable_levels,
)
from ascentry.operators.lookback import build_lookback_window
from ascentry.operators.neighbours import find_nearest_reporting
from ascentry.operators.sites import group_stations_by_site
from ascentry.queries.dates import NOW, REPORT_END
from ascentry.sources.archive import scan_releases
from ascentry.sources.dataset import Dataset


def roster_reporting_by_cycle(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Return roster coverage per cycle over the last year, zero-filling cycles with no reports."""
    dataset = Dataset(spark, data_dir)
    year_window = build_lookback_window(end, "1yr")
    return coverage.roster_reporting_by_cycle(
        dataset.soundings(), dataset.roster(), year_window
    )


def silent_stations(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END, now: datetime = NOW
) -> DataFrame:
    """Find roster stations with no reports in the last 7 days, which the uptime table omits."""
    dataset = Dataset(spark, data_dir)
    return coverage.find_silent_stations(
        dataset.soundings(), dataset.roster(), build_lookback_window(end, "7d"), now
    )


def roster_drift(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Find station mismatches between the inventory, the roster and the last 30 days of data."""
    dataset = Dataset(spark, data_dir)
    recent_df = build_lookback_window(end, "30d").select(dataset.soundings())
    return stations.roster_drift(dataset.inventory(), dataset.roster(), recent_df)


def reporting_by_region(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Roll up the last 30 days of reporting by state and country, with a network total."""
    dataset = Dataset(spark, data_dir)
    return coverage.reporting_by_region(
        dataset.soundings(), dataset.inventory(), build_lookback_window(end, "30d")
    )


def reporting_drop_alerts(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Return the last year's cycles, flagging station counts far below the prior week's median."""
    levels_df = Dataset(spark, data_dir).soundings()
    return coverage.reporting_drop_alerts(levels_df, build_lookback_window(end, "1yr"))


def launches_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count launches by month and hour of day to show what the 00/12 UTC filter excludes."""
    return coverage.launches_by_hour(Dataset(spark, data_dir).soundings())


def station_monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reported cycles and cycles with full band coverage per station and month."""
    return coverage.station_monthly_completeness(Dataset(spark, data_dir).soundings())


def launch_schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect switches between once- and twice-daily launch schedules, as distinct from outages."""
    return coverage.launch_schedule_changes(Dataset(spark, data_dir).soundings())


def release_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize balloon release time offsets from the nominal hour by station and month."""
    return releases.release_punctuality(
        scan_releases(Dataset(spark, data_dir).archive_texts())
    )


def station_position_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare launch header coordinates with the inventory to detect relocations and wrong IDs."""
    dataset = Dataset(spark, data_dir)
    located_stations_df = stations.get_located_stations(dataset.inventory())
    return releases.station_position_check(
        scan_releases(dataset.archive_texts()), located_stations_df
    )


def arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of new launches' arrival delay in days, to size the ingest lookback."""
    dataset = Dataset(spark, data_dir)
    return lateness.arrival_delay(dataset.raw_levels(), dataset.soundings())


def late_data_impact(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Compare the last year's per-cycle reporting metrics before and after ingesting the pulls."""
    dataset = Dataset(spark, data_dir)
    raw_df = dataset.raw_levels()
    incoming_df = filter_usable_levels(
        raw_df, find_skipped_pulls(raw_df, dataset.roster())
    ).filter(IngestRange().keeps())
    return lateness.late_data_impact(
        dataset.soundings(), incoming_df, build_lookback_window(end, "1yr")
    )


def station_outages(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Find runs of consecutive missed cycles per station, including ongoing outages."""
    return outages.station_outages(Dataset(spark, data_dir).soundings(), end)


def outage_clusters(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Cluster the last 30 days of missed cycles into outage events across neighbouring stations."""
    dataset = Dataset(spark, data_dir)
    recent_df = build_lookback_window(end, "30d").select(dataset.soundings())
    return outages.outage_clusters(
        recent_df, stations.get_located_stations(dataset.inventory())
    )


def nearest_reporting_stations(
    spark: SparkSession, data_dir: str, end: datetime = REPORT_END
) -> DataFrame:
    """Find the three nearest reporting stations for each inventory station silent for 7 days."""
    dataset = Dataset(spark, data_dir)
    last_week_df = build_lookback_window(end, "7d").select(dataset.soundings())
    return find_nearest_reporting(
        stations.get_located_stations(dataset.inventory()), last_week_df
    )


def station_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-located inventory station IDs into sites so their records can be read together."""
    return group_stations_by_site(
        stations.get_located_stations(Dataset(spark, data_dir).inventory())
    )
