"""Daily rollups of a level table, used to compute the four metrics without scanning a full year.

Only the first and last day of a window can be partial. Full days are read from two materialized
rollups, station-days and band statistics, and only partial days are read from the levels: seven
days for the six standard windows. The results are identical to those of a full scan.

Along with its rows, a rollup records the directory of each level table partition at the time it was
aggregated. Every write gives a partition a new directory, so jobs do not need to report what they
changed, and an interruption at any point only leaves work for the next update.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index

from ascentry.operators import metrics
from ascentry.operators.lookback import (
    LookbackWindow,
    get_partial_days,
    filter_full_days,
    explode_window_mask,
)
from ascentry.schemas import BAND_STATS_SCHEMA, LEVEL_COLUMNS
from ascentry.sources.levels import LevelTable
from ascentry.sources.scratch import job_scratch
from ascentry.sources.tables import Table

STATION_DAYS_SCHEMA = (
    "station string, date date, last_seen timestamp, cycles int, band_cycles int"
)
ORIGIN_SCHEMA = "source string, month string"

log = logging.getLogger(__name__)


class Rollup:
    """A materialized aggregate in which each row depends only on the levels for its ``date``.

    ``source`` holds each row's source partition. Rows are partitioned by month to avoid small files.
    """

    def __init__(
        self,
        levels: LevelTable,
        path: str,
        schema: str,
        summarize: Callable[[DataFrame], DataFrame],
    ):
        self.levels, self.summarize = levels, summarize
        self.table = Table(
            levels.table.spark, path, f"{schema}, {ORIGIN_SCHEMA}", partition_by="month"
        )

    def stale_partitions(self) -> set[str]:
        """Return the level table partitions added, rewritten or deleted since the last update."""
        current = self.levels.table.version.partitions
        summarized = self.table.version.notes.get("sources", {})
        return {name for name, _ in current.items() ^ summarized.items()}

    def up_to_date(self) -> DataFrame:
        """Recompute any stale partitions and return all rows."""
        if stale := self.stale_partitions():
            with job_scratch(self.table.spark):
                self._replace(stale)
            log.info("%d partition(s) summarized in %s", len(stale), self.table.path)
        return self.table.read().drop("source", "month")

    def _replace(self, stale: set[str]) -> None:
        source_table = self.levels.table
        months = {"-".join(name.split("-")[:2]) for name in stale}
        recomputed_df = (
            self.summarize(source_table.read(stale).select(*LEVEL_COLUMNS))
            .withColumn("source", self.levels.grain.period(col("date")).cast("string"))
            .withColumn("month", substring_index("source", "-", 2))
        )
        unchanged_df = self.table.read(months).filter(
            ~col("source").isin(sorted(stale))
        )
        merged_df = unchanged_df.unionByName(recomputed_df).hint("rebalance", "month")
        self.table.replace(
            merged_df, months, {"sources": source_table.version.partitions}
        )


class MetricRollups:
    """The two rollups of a level table, stored under one directory and refreshed on read."""

    def __init__(self, levels: LevelTable, base_path: str):
        if not levels.table.exists():
            raise ValueError(
                f"roll-ups need a level table, and {levels.table.path} is none"
            )
        self.levels = levels
        self.days = Rollup(
            levels,
            f"{base_path}/station_days",
            STATION_DAYS_SCHEMA,
            metrics.station_dates,
        )
        self.stats = Rollup(
            levels,
            f"{base_path}/band_stats",
            BAND_STATS_SCHEMA,
            metrics.band_stats_by_date,
        )

    def station_days(self, windows: Sequence[LookbackWindow]) -> DataFrame:
        """Return the same result as ``metrics.station_days`` on the full level table."""
        partial_days_df = metrics.station_days(
            self.levels.read_days(get_partial_days(windows)), windows
        )
        return partial_days_df.unionByName(
            filter_full_days(self.days.up_to_date(), windows)
        )

    def band_stats_daily(self, windows: Sequence[LookbackWindow]) -> DataFrame:
        """Return the same result as ``metrics.band_stats_daily`` on the full level table."""
        partial_days_df = metrics.band_stats_daily(
            self.levels.read_days(get_partial_days(windows)), windows
        )
        return partial_days_df.unionByName(
            explode_window_mask(
                filter_full_days(self.stats.up_to_date(), windows), windows
            )
        )
