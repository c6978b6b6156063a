"""The stored level table: Parquet, partitioned by UTC month, week or day."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_from_unix_date, lit, trunc, when

from ascentry.functions.times import day_number, instant, utc_date
from ascentry.operators import changes, merge
from ascentry.operators.lookback import filter_days, filter_time_range
from ascentry.schemas import LEVEL_COLUMNS, LEVELS_SCHEMA
from ascentry.session import apply_default_settings
from ascentry.sources.scratch import materialize
from ascentry.sources.tables import Table, is_table

STORED_LEVELS = (
    f"{LEVELS_SCHEMA}, feed string, revision bigint, position bigint, "
    "rows_replaced bigint, outcome string, period date"
)
GIGABYTE = 2**30
# Approximate output size of one merge task. A load shuffles rather than write smaller files.
FILE_BYTES = 2 * 2**20


class Grain(StrEnum):
    """Partition granularity. A finer grain rewrites less data per merge but creates more files."""

    MONTH = "month"
    WEEK = "week"
    DAY = "day"

    @classmethod
    def for_size(cls, size_bytes: int) -> "Grain":
        """Return the finest grain that avoids small files, assuming about a year of levels."""
        if size_bytes > 64 * GIGABYTE:
            return cls.DAY
        return cls.WEEK if size_bytes > 8 * GIGABYTE else cls.MONTH

    def period(self, day: Column) -> Column:
        """Truncate a date to the start of its partition."""
        return day if self is Grain.DAY else trunc(day, self.value)


@dataclass(frozen=True)
class Batch:
    """Levels staged for a merge, with their row count and UTC day numbers."""

    levels: DataFrame
    rows: int
    days: tuple[int, ...]

    @classmethod
    def stage(cls, levels: DataFrame) -> "Batch":
        """Materialize the levels, since a merge reads them several times."""
        staged = materialize(levels)
        counts_by_day = dict(staged.groupBy(day_number()).count().collect())
        return cls(staged, sum(counts_by_day.values()), tuple(sorted(counts_by_day)))


class LevelTable:
    """A level table that prunes partitions on read and rewrites only affected ones on merge.

    ``grain`` sets the granularity of a new table. It defaults to daily, so corrections stay cheap
    as the table grows. Only ``load`` can change it later.
    """

    def __init__(self, spark: SparkSession, path: str, grain: Grain | None = None):
        self.table = Table(spark, path, STORED_LEVELS, partition_by="period")
        self._first_grain = grain or Grain.DAY
        if grain not in (None, self.grain):
            raise ValueError(
                f"{path} is partitioned by {self.grain}; import it to change that"
            )

    @property
    def grain(self) -> Grain:
        """The partition granularity. An existing table with no recorded grain is monthly."""
        if not self.table.exists():
            return self._first_grain
        return Grain(self.table.version.notes.get("grain", Grain.MONTH))

    def read(self) -> DataFrame:
        """Read all stored levels."""
        return self.table.read().select(*LEVEL_COLUMNS)

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the levels from ``start`` to ``end``, both inclusive."""
        first, last = (
            self.grain.period(utc_date(instant(bound))) for bound in (start, end)
        )
        pruned = self.table.read().filter(col("period").between(first, last))
        return filter_time_range(pruned, start, end).select(*LEVEL_COLUMNS)

    def read_days(self, days: Collection[int]) -> DataFrame:
        """Read the levels for the given UTC day numbers."""
        return filter_days(self.table.read(self._partitions(days)), days).select(
            *LEVEL_COLUMNS
        )

    def load(
        self,
        levels: DataFrame,
        grain: Grain | None = None,
        verify: bool = False,
        in_time_order: bool = False,
        source_bytes: int = 0,
    ) -> None:
        """Overwrite the table with ``levels``, unmodified, optionally changing its grain.

        Rows are rebalanced by period before writing, and Spark splits any period too large for
        one task, so the file count depends on data volume rather than task count.
        The shuffle is skipped if the input is ``in_time_order``, with one time range per file.
        It is also skipped if the total input size, ``source_bytes``, is large enough for every
        core to write a full file in each of a small number of periods.

        With ``verify``, the new files are compared with a second read of ``levels``. On a mismatch,
        e.g. if the source changed mid-load, ``ValueError`` is raised and the table is unchanged.
        """
        grain = grain or self.grain
        null_columns = dict.fromkeys(
            [*merge.RANK_COLUMNS, *merge.OUTCOME_COLUMNS], lit(None)
        )
        rows = levels.select(*LEVEL_COLUMNS, grain.period(utc_date()).alias("period"))
        partitioned = (
            rows if in_time_order else _partition_for_write(rows, source_bytes)
        )
        prepared = self.table.prepare(
            partitioned.withColumns(null_columns), notes={"grain": grain}
        )
        if verify:
            mismatch_count = changes.diff_launches(
                levels, self.table.read(prepared=prepared)
            ).count()
            if mismatch_count:
                raise ValueError(
                    f"{mismatch_count} launch(es) differ from their source; nothing was loaded"
                )
        self.table.publish(prepared)

    def changes_in(self, batch: Batch) -> Batch:
        """Return the new or changed levels of a batch that has one row per key."""
        existing_partitions = (
            self._partitions(batch.days) & self.table.version.partitions.keys()
        )
        if not existing_partitions:
            return batch
        changed_launches = Batch.stage(
            changes.find_changed_launches_in_batch(
                self.table.read(existing_partitions), batch.levels
            )
        )
        if not changed_launches.rows:
            return Batch(batch.levels.limit(0), 0, ())
        existing_levels = self.table.read(self._partitions(changed_launches.days))
        return Batch.stage(
            changes.find_changed_levels(
                existing_levels, batch.levels, changed_launches.levels
            )
        )

    def upsert(
        self,
        batch: Batch,
        notes: Mapping[str, Any] | None = None,
        only_newer: bool = False,
    ) -> None:
        """Upsert the batch, leaving only its top-ranked level per key. An empty batch is a no-op.

        With ``only_newer``, a stored level is kept if it outranks the incoming one. This makes
        merging a feed's batches idempotent and order-independent.

        Only the batch's launches are shuffled. Other rows in the affected partitions are copied.
        """
        if partitions := self._partitions(batch.days):
            matched, unmatched = merge.split_by_batch_overlap(
                self.table.read(partitions), batch.levels
            )
            merged = merge.upsert(matched, batch.levels, only_newer).unionByName(
                unmatched.select(*LEVEL_COLUMNS, *merge.RANK_COLUMNS),
                allowMissingColumns=True,
            )
            self._replace(merged, partitions, notes or {})

    def compact(self) -> DataFrame:
        """Deduplicate the table and return all levels, with each key's old count in ``copies``."""
        if partitions := self._partitions(merge.find_days_with_duplicates(self.read())):
            self._replace(merge.compact(self.table.read(partitions)), partitions, {})
        # In partitions that were not rewritten, ``rows_replaced`` is stale from earlier merges.
        is_rewritten = col("period").cast("string").isin(sorted(partitions))
        copies = coalesce(when(is_rewritten, col("rows_replaced")), lit(1))
        return merge.replace_nan_with_null(self.table.read()).select(
            *LEVEL_COLUMNS, copies.alias("copies")
        )

    def read_outcomes(self, days: Collection[int]) -> DataFrame:
        """Read the levels and outcomes applied by the latest upsert, given its batch's ``days``."""
        upserted = self.table.read(self._partitions(days)).filter("outcome is not null")
        return upserted.select(*LEVEL_COLUMNS, *merge.OUTCOME_COLUMNS)

    def _replace(
        self, levels: DataFrame, partitions: set[str], notes: Mapping[str, Any]
    ) -> None:
        rows = levels.withColumn("period", self.grain.period(utc_date()))
        self.table.replace(rows, partitions, {"grain": self.grain, **notes})

    def _partitions(self, days: Collection[int]) -> set[str]:
        """Return the partition values for the given days, as Spark formats them."""
        if not days:
            return set()
        days_df = self.table.spark.sql(
            f"values {', '.join(map(str, days))} as listed(day)"
        )
        periods = days_df.select(
            self.grain.period(date_from_unix_date("day")).cast("string")
        )
        return {period for (period,) in periods.collect()}


def read_levels(
    spark: SparkSession, path: str, between: tuple[datetime, datetime] | None = None
) -> DataFrame:
    """Read levels from a level table or plain Parquet files, optionally within a time range."""
    if is_table(spark, path):
        table = LevelTable(spark, path)
        return table.read_between(*between) if between else table.read()
    levels = spark.read.schema(LEVELS_SCHEMA).parquet(path).select(*LEVEL_COLUMNS)
    return filter_time_range(levels, *between) if between else levels


def _partition_for_write(rows: DataFrame, source_bytes: int) -> DataFrame:
    """Coalesce rows if that is enough to avoid small files; otherwise rebalance by period.

    A task with more periods than concurrent file writers would sort and spill all its rows.
    """
    spark = rows.sparkSession
    apply_default_settings(spark)
    cores = spark.sparkContext.defaultParallelism
    files_per_core = source_bytes // (cores * FILE_BYTES)
    max_writers = int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
    if max_periods := min(files_per_core, max_writers):
        num_periods = rows.select("period").distinct().count()
        if 0 < num_periods <= max_periods:
            return rows.coalesce(cores * (files_per_core // num_periods))
    return rows.hint("rebalance", "period")
