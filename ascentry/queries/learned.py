"""Queries that train models on the stored levels and apply them to those levels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ascentry.models import (
    air_masses,
    analogs,
    change_points,
    dewpoint,
    forecast,
    suspects,
)
from ascentry.operators.stations import get_located_stations
from ascentry.plans.products import publish_filled_series
from ascentry.queries.dates import DEWPOINT_CUTOFF, FORECAST_START, REPORT_END
from ascentry.queries.workspace import Workspace
from ascentry.sources.dataset import Dataset


def dewpoint_imputation(
    spark: SparkSession, data_dir: str, learn_before: datetime = DEWPOINT_CUTOFF
) -> DataFrame:
    """Return imputed and any measured dewpoints for the levels after the training cutoff."""
    return dewpoint.impute_dewpoint(Dataset(spark, data_dir).soundings(), learn_before)


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gap-filled twice-daily temperatures and their scores; return readings and estimates."""
    workspace = Workspace(spark, data_dir)
    return publish_filled_series(
        workspace.data.soundings(), workspace.path("series"), workspace.path("scores")
    )


def next_cycle_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FORECAST_START,
    end: datetime = REPORT_END,
) -> DataFrame:
    """Return each station's reporting probability and actual outcome for each cycle of a week."""
    return forecast.forecast_next_cycle(
        Dataset(spark, data_dir).soundings(), start, end
    )


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster launches into eight air-mass types by temperature profile."""
    return air_masses.cluster_profiles(Dataset(spark, data_dir).soundings())


def analog_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each launch's five nearest neighbours by profile among those at least ten days older."""
    return analogs.find_analog_launches(Dataset(spark, data_dir).soundings())


def instrument_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dates on which a station's temperatures shifted relative to its neighbours."""
    dataset = Dataset(spark, data_dir)
    located_stations = get_located_stations(dataset.inventory())
    return change_points.detect_instrument_change_points(
        dataset.soundings(), located_stations
    )


def suspect_launch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank launches for review by how anomalous they are for their station."""
    return suspects.rank_suspect_launches(Dataset(spark, data_dir).soundings())
