"""Materialized daily summaries, updated incrementally for the dates affected by an ingest."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_date

from ascentry.operators import metrics, sketches
from ascentry.schemas import BAND_STATS_SCHEMA
from ascentry.sources.levels import LevelTable
from ascentry.sources.scratch import job_scratch
from ascentry.sources.tables import Table


@dataclass(frozen=True)
class DailySummary:
    """A summary with a few rows per ``date``, computed only from that date's levels.

    The ``edition`` column holds the table version in which each row was last computed.
    """

    schema: str
    summarize: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the summary table."""
        return self._table(spark, path).read()

    def rebuild(self, levels: DataFrame, path: str) -> int:
        """Recompute the summary from all levels, overwrite the table and return its new version."""
        table = self._table(levels.sparkSession, path)
        return self._publish(table, levels, table.read().limit(0))

    def update(self, levels: LevelTable, path: str, epoch_days: Sequence[int]) -> None:
        """Recompute the summary for ``epoch_days``, leaving all other rows unchanged."""
        if epoch_days:
            table = self._table(levels.table.spark, path)
            unchanged_df = table.read().filter(
                ~unix_date("date").isin(list(epoch_days))
            )
            self._publish(table, levels.read_days(epoch_days), unchanged_df)

    def _table(self, spark: SparkSession, path: str) -> Table:
        return Table(spark, path, f"{self.schema}, edition int")

    def _publish(self, table: Table, levels: DataFrame, unchanged_df: DataFrame) -> int:
        new_version = table.version.number + 1
        with job_scratch(table.spark):
            recomputed_df = self.summarize(levels).withColumn(
                "edition", lit(new_version)
            )
            table.replace(unchanged_df.unionByName(recomputed_df))
        return new_version


BAND_STATISTICS = DailySummary(BAND_STATS_SCHEMA, metrics.band_stats_by_date)
QUANTILE_SKETCHES = DailySummary(
    sketches.QUANTILE_SUMMARY_SCHEMA, sketches.quantile_summaries
)
COUNT_SKETCHES = DailySummary(sketches.COUNT_SUMMARY_SCHEMA, sketches.count_summaries)
