"""Scalability tests for operators on large, skewed tables."""

import re

import pytest
from pyspark.sql.functions import col, format_string, lit

from ascentry.models.dewpoint import DewpointModel
from ascentry.models.suspects import launch_scores
from ascentry.operators import (
    cleaning,
    climate,
    drift,
    launches,
    quality,
    thermodynamics,
)
from ascentry.operators.groups import route_by_group_size
from ascentry.operators.stations import restrict_to_roster
from ascentry.queries import inputs, monitoring, network, readings
from ascentry.session import overridden
from ascentry.sources import archive
from ascentry.sources.dataset import Dataset
from ascentry.sources.scratch import materialize
from tests.support import SKEW_JOIN_SETTINGS, assert_tables_equal, get_physical_plan
from tests.texts import header_line, level_line


@pytest.mark.parametrize(
    "operator, max_group_rows",
    [
        (launches.launch_summary, 7),
        (launches.interpolate_levels, 7),
        (quality.temperature_outliers, 15),
        (climate.clipped_level_means, 50),
        (thermodynamics.launch_parameters, 7),
        (thermodynamics.convective_energy, 7),
    ],
)
def test_splitting_oversized_groups_preserves_results(
    spark, awkward_data, operator, max_group_rows
):
    levels = Dataset(spark, awkward_data).soundings()
    split_df = operator(levels, max_group_rows=max_group_rows)
    assert "Union" in get_physical_plan(split_df)
    assert_tables_equal(split_df.toArrow(), operator(levels).toArrow())


@pytest.mark.parametrize(
    "query, columns",
    [
        (monitoring.launches_by_cycle, "station:string,obs_time:timestamp"),
        (monitoring.station_uptime, "station:string,obs_time:timestamp"),
        (
            monitoring.missingness_by_band,
            "station:string,obs_time:timestamp,pressure:double",
        ),
        (
            monitoring.window_band_totals,
            "station:string,obs_time:timestamp,pressure:double",
        ),
    ],
)
def test_windows_share_one_scan_with_column_pruning_and_filter_pushdown(
    spark, sample_data, query, columns
):
    plan = get_physical_plan(query(spark, sample_data))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [columns]
    assert "GreaterThanOrEqual(obs_time" in plan and "Join" not in plan


@pytest.mark.parametrize(
    "query",
    [
        monitoring.headline_history,
        monitoring.uptime_by_prefix,
        inputs.prepare_soundings,
        inputs.union_sources,
        network.nearest_reporting_stations,
        network.reporting_by_region,
        network.station_outages,
        readings.lowest_ascent_stations,
        readings.reconcile_archive_store,
    ],
)
def test_plans_avoid_single_partitions_cross_joins_and_python_udfs(
    spark, sample_data, query
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(query(spark, sample_data))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)


def test_decoding_station_files_needs_no_shuffle(spark, sample_data):
    files = spark.read.parquet(Dataset(spark, sample_data).path("archive_files"))
    assert "Exchange" not in get_physical_plan(archive.scan_levels(files))


def large_groups_apart(rows, stations):
    return route_by_group_size(
        rows, ["station"], lambda df: df, lambda df: df, max_rows=1000
    )


def sound_pulls(rows, stations):
    return cleaning.filter_usable_levels(
        rows, cleaning.find_skipped_pulls(rows, stations)
    )


def paths(rows, stations):
    return drift.balloon_drift(
        rows, stations.withColumns({"lat": lit(1.0), "lon": lit(2.0)})
    )


def dewpoints(rows, stations):
    levels = rows.selectExpr(
        "*", "500D as pressure", "wspd as t", "wspd - wdir / 50 as td"
    )
    return DewpointModel.fit(levels).estimate(levels)


@pytest.mark.parametrize(
    "operator", [restrict_to_roster, sound_pulls, large_groups_apart, paths, dewpoints]
)
def test_operators_use_skew_join_for_hot_station_key(spark, operator):
    skewed_df = spark.range(0, 90_000, 1, 12).selectExpr(
        "id as level_id",
        "if(id % 3 = 0, '0', string(id % 1000)) as station",
        "timestamp_seconds(0) as run_end",
        "timestamp_seconds(id % 70) as obs_time",
        *[
            f"double(id % {cardinality}) as {name}"
            for name, cardinality in {"gph": 9973, "wspd": 97}.items()
        ],
        "double(id % 359) as wdir",
    )
    stations = materialize(spark.range(900).selectExpr("string(id) as station"))
    with overridden(spark, SKEW_JOIN_SETTINGS):
        result = operator(skewed_df, stations)
        assert result.toArrow().num_rows > 80_000
    assert re.search(r"Join\(skew=true\)", get_physical_plan(result))


def reconciled(levels):
    files = levels.sparkSession.range(1000).select(
        col("id").alias("file_id"),
        format_string("%d-data.txt", "id").alias("file_name"),
        lit(f"{header_line()}\n{level_line()}").alias("file_text"),
    )
    return quality.reconcile_files(files, levels)


@pytest.mark.parametrize(
    "operator, counted, per_level",
    [(reconciled, "store_only", 1), (launch_scores, "readings", 5)],
)
def test_quality_checks_use_skew_join_for_hot_station_key(
    spark, operator, counted, per_level
):
    skewed_df = spark.range(0, 90_000, 1, 12).selectExpr(
        "if(id % 3 = 0, '0', string(id % 1000)) as station",
        "timestamp_seconds(id div 200 * 3600) as obs_time",
        "500 + id % 200 / 100D as pressure",
        "5500D + id % 211 as gph",
        "-id % 307 / 10D as t",
        "-40 - id % 101 / 10D as td",
        "double(id % 47) as wspd",
        "double(id % 359) as wdir",
    )
    with overridden(spark, SKEW_JOIN_SETTINGS):
        result = operator(skewed_df)
        assert sum(result.toArrow()[counted].to_pylist()) == 90_000 * per_level
    assert re.search(r"Join\(skew=true\)", get_physical_plan(result))
