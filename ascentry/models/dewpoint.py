"""Impute missing dewpoints.

The dewpoint *depression* (temperature minus dewpoint) increases with height, and some stations are
drier than others at every height. The model multiplies the two effects: a baseline depression per
pressure layer and a dryness factor per station. It is fitted on medians, so it is robust to
outliers.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    rint,
)

from ascentry.functions.times import instant
from ascentry.functions.values import finite_or_null, is_finite
from ascentry.schemas import LEVEL_KEY
from ascentry.sources.scratch import materialize

# Pressure range (hPa) in which humidity sensors are reliable.
PRESSURE_RANGE = (200, 1000)
LAYER_HPA = 50
MAX_DEPRESSION = 100.0
# Strength of the prior that shrinks each station's factor towards 1, in degrees of depression.
PRIOR_DEGREES = 100.0


@dataclass(frozen=True)
class DewpointModel:
    """Baseline depression (``usual``) per ``layer`` and ``dryness`` factor per ``station``."""

    layers: DataFrame
    stations: DataFrame

    @classmethod
    def fit(cls, levels: DataFrame) -> "DewpointModel":
        """Fit the model on rows that have both a temperature and a dewpoint."""
        depression = least(greatest(expr("t - td"), lit(0.0)), lit(MAX_DEPRESSION))
        station_medians = materialize(
            _filter_valid_levels(levels)
            .filter(is_finite("td"))
            .groupBy("station", _pressure_layer().alias("layer"))
            .agg(
                count("*").alias("n"),
                percentile_approx(depression, 0.5, 100).alias("own"),
            )
        )
        # Weight stations equally within a layer, regardless of row count. There are only 17 layers,
        # so the result is small enough to broadcast.
        baseline_depression = percentile_approx("own", 0.5).alias("usual")
        layers = broadcast(station_medians.groupBy("layer").agg(baseline_depression))
        observed, expected = (
            F.sum(col("n") * col(name)) + PRIOR_DEGREES for name in ("own", "usual")
        )
        by_station = station_medians.join(layers, "layer").groupBy("station")
        return cls(
            layers, materialize(by_station.agg((observed / expected).alias("dryness")))
        )

    def estimate(self, levels: DataFrame) -> DataFrame:
        """Add ``td_estimate``, which never exceeds ``t``.

        Unseen layers use the mean baseline depression, and unseen stations use a factor of 1.
        """
        mean_depression = self.layers.agg(avg("usual")).scalar()
        depression = coalesce("usual", mean_depression, lit(0.0)) * coalesce(
            "dryness", lit(1.0)
        )
        return (
            levels.withColumn("layer", _pressure_layer())
            .join(self.layers, "layer", "left")
            .join(self.stations, "station", "left")
            .select(*levels.columns, (col("t") - depression).alias("td_estimate"))
        )


def impute_dewpoint(levels: DataFrame, train_end: datetime) -> DataFrame:
    """Train on levels before ``train_end`` and estimate the dewpoint from that time onward.

    The measured ``td`` is kept alongside the estimate so that the error can be evaluated.
    """
    is_held_out = col("obs_time") >= instant(train_end)
    held_out = (
        _filter_valid_levels(levels.filter(is_held_out))
        .groupBy(*LEVEL_KEY)
        .agg(avg("t").alias("t"), avg(finite_or_null("td")).alias("td"))
    )
    return DewpointModel.fit(levels.filter(~is_held_out)).estimate(held_out)


def _filter_valid_levels(levels: DataFrame) -> DataFrame:
    return levels.filter(col("pressure").between(*PRESSURE_RANGE) & is_finite("t"))


def _pressure_layer() -> Column:
    return rint(col("pressure") / LAYER_HPA)
