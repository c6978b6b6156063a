"""Compute running aggregates over each launch in height order, with handling for data skew."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest

from ascentry.operators.groups import route_by_group_size, repartition_by_keys
from ascentry.schemas import LAUNCH_KEY
from ascentry.sources.scratch import materialize


@dataclass(frozen=True)
class AscentWindow:
    """Running aggregates over the points below each point of a launch.

    Points must have a ``height`` column, in any unit that increases upward. Without
    ``slice_height``, each launch is a single window partition. With it, launches are split into
    height slices, and each slice's running aggregate is combined with the totals of lower slices.
    """

    slice_height: float | None = None

    def greatest_below(self, points: DataFrame, **values: Column) -> DataFrame:
        """Add each value's maximum over the lower points, or null if they have no values."""
        return self._below(points, values, F.max, greatest)

    def sum_below(self, points: DataFrame, **values: Column) -> DataFrame:
        """Add each value's sum over the lower points, or 0 if they have no values."""
        summed = self._below(points, values, F.sum, lambda a, b: coalesce(a + b, a, b))
        return summed.fillna(0.0, list(values))

    def _below(
        self,
        points: DataFrame,
        values: Mapping[str, Column],
        agg_fn: Callable,
        combine_fn: Callable,
    ) -> DataFrame:
        def running_aggs(
            columns: Mapping[str, Column | str], order_by: str, *extra_keys: str
        ) -> list[Column]:
            window = Window.partitionBy(*LAUNCH_KEY, *extra_keys).orderBy(order_by)
            window = window.rowsBetween(Window.unboundedPreceding, -1)
            return [
                agg_fn(value).over(window).alias(name)
                for name, value in columns.items()
            ]

        if self.slice_height is None:
            return points.select("*", *running_aggs(values, "height"))
        slice_key = [*LAUNCH_KEY, "_slice"]
        carry_columns = {f"_under_{name}": name for name in values}
        slice_no = floor(points.height / self.slice_height)
        points = materialize(points.withColumn("_slice", slice_no))
        slice_totals = points.groupBy(*slice_key).agg(
            *[agg_fn(v).alias(name) for name, v in values.items()]
        )
        return (
            points.join(
                slice_totals.select(*slice_key, *running_aggs(carry_columns, "_slice")),
                slice_key,
            )
            .select("*", *running_aggs(values, "height", "_slice"))
            .withColumns(
                {
                    name: combine_fn(col(name), col(carry))
                    for carry, name in carry_columns.items()
                }
            )
            .drop("_slice", *carry_columns)
        )


def apply_along_ascents(
    levels: DataFrame,
    transform: Callable[[DataFrame, AscentWindow], DataFrame],
    slice_height: float,
    max_group_rows: int,
) -> DataFrame:
    """Apply ``transform`` to regular launches in one shuffle, and to oversized ones in slices."""
    return route_by_group_size(
        levels,
        LAUNCH_KEY,
        lambda regular_df: transform(
            repartition_by_keys(regular_df, *LAUNCH_KEY), AscentWindow()
        ),
        lambda oversized_df: transform(oversized_df, AscentWindow(slice_height)),
        max_group_rows,
    )
