"""Cluster launches into air-mass types using k-means on their temperature profiles."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    max_by,
    percentile_approx,
    struct,
    transform,
    when,
    width_bucket,
)

from ascentry.operators.quality import RANGE_RULES, select_edge_temperatures
from ascentry.schemas import LAUNCH_KEY
from ascentry.sources.scratch import materialize

# Maps each profile column to the pressure (hPa) at which its temperature is taken.
PROFILE_PRESSURES = {
    "t_850": 850.0,
    "t_700": 700.0,
    "t_500": 500.0,
    "t_300": 300.0,
    "t_200": 200.0,
}
# K-means has converged once at most this fraction of launches is closer to another cluster's mean.
MAX_REASSIGNED_FRACTION = 0.02
# Profiles closer than this differ only by floating-point error.
DISTANCE_TOLERANCE = 1e-9

Centroids = Sequence[Sequence[float]]


def temperature_profiles(levels: DataFrame) -> DataFrame:
    """The launches with a possible temperature at all five pressures, and those temperatures."""
    means = [
        avg(when(col("pressure") == p, col("t"))).alias(n)
        for n, p in PROFILE_PRESSURES.items()
    ]
    readings = select_edge_temperatures(
        levels, list(PROFILE_PRESSURES.values())
    ).filter(RANGE_RULES["t"])
    return readings.groupBy(*LAUNCH_KEY).agg(*means).dropna()


def cluster_profiles(levels: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Return ``cluster_no`` and ``distance`` to the cluster mean for each launch with a profile.

    Each iteration runs one aggregation over the materialized profiles and collects only the
    per-cluster results to the driver. Clusters are numbered roughly from coldest to warmest.
    """
    profiles = materialize(temperature_profiles(levels))
    centroids = _init_centroids(profiles, num_clusters)
    if not centroids:
        return profiles.selectExpr(*LAUNCH_KEY, "0 as cluster_no", "0D as distance")
    means, _ = _update_centroids(profiles, _nearest_centroid(centroids))
    while True:
        if len(means) < num_clusters and (
            farthest := _farthest_profile(profiles, means)
        ):
            centroids = [*means, farthest]
            means, _ = _update_centroids(profiles, _nearest_centroid(centroids))
            continue
        next_means, reassigned_fraction = _update_centroids(
            profiles, _nearest_centroid(means), _nearest_centroid(centroids)
        )
        if reassigned_fraction <= MAX_REASSIGNED_FRACTION and len(means) == len(
            centroids
        ):
            assigned = profiles.withColumn("cluster_no", _nearest_centroid(centroids))
            distance = get(_centroid_distances(means), "cluster_no")
            return assigned.select(
                *LAUNCH_KEY, "cluster_no", distance.alias("distance")
            )
        centroids, means = means, next_means


def _init_centroids(profiles: DataFrame, num_clusters: int) -> Centroids:
    """Initialize centroids as the means of equal-width buckets of summed temperature.

    Air masses differ most in overall temperature. Seeding with far-apart profiles, as k-means++
    does, would waste clusters on faulty readings.
    """
    temp_sum = sum(map(col, PROFILE_PRESSURES))
    bounds = profiles.agg(percentile_approx(temp_sum, [0.01, 0.99])).first()[0]
    if bounds is None:
        return []
    bucket = width_bucket(temp_sum, *map(lit, bounds), num_clusters)
    return _update_centroids(
        profiles, least(greatest(bucket, lit(1)), lit(num_clusters))
    )[0]


def _update_centroids(
    profiles: DataFrame, cluster: Column, prev_cluster: Column | None = None
) -> tuple[Centroids, float]:
    """Return the means of the non-empty clusters and the fraction of profiles reassigned."""
    cluster_cols = {
        "cluster_no": cluster,
        "former": cluster if prev_cluster is None else prev_cluster,
    }
    assigned = profiles.withColumns(cluster_cols)
    cluster_stats = assigned.groupBy("cluster_no").agg(
        array(*map(avg, PROFILE_PRESSURES)).alias("mean"),
        count("*").alias("size"),
        count_if(col("cluster_no") != col("former")).alias("moved"),
    )
    rows = sorted(cluster_stats.collect())
    return [r.mean for r in rows], sum(r.moved for r in rows) / sum(
        r.size for r in rows
    )


def _centroid_distances(centroids: Centroids) -> Column:
    """Return an array column of a profile's Euclidean distance to each centroid.

    The centroids are passed as a single literal, so Spark reuses generated code across iterations.
    """
    squared_distance = " + ".join(
        f"pow({name} - centre[{i}], 2)" for i, name in enumerate(PROFILE_PRESSURES)
    )
    centroids_sql = f"from_json('{json.dumps(centroids)}', 'array<array<double>>')"
    return expr(f"transform({centroids_sql}, centre -> sqrt({squared_distance}))")


def _nearest_centroid(centroids: Centroids) -> Column:
    indexed = transform(
        _centroid_distances(centroids), lambda dist, i: struct(dist, i.alias("number"))
    )
    return array_min(indexed).number


def _farthest_profile(profiles: DataFrame, centroids: Centroids) -> list[float] | None:
    """Return the profile farthest from its nearest centroid, to reseed an empty cluster.

    Returns None if every profile coincides with a centroid.
    """
    distance = array_min(_centroid_distances(centroids))
    return (
        profiles.filter(distance > DISTANCE_TOLERANCE)
        .agg(max_by(array(*PROFILE_PRESSURES), distance))
        .first()[0]
    )
