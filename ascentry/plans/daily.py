"""The daily pipeline: build the roster, ingest pulls and refresh the metric tables."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from ascentry.clock import as_utc, validate_utc
from ascentry.operators.cleaning import IngestRange
from ascentry.operators.stations import ACTIVE_YEAR
from ascentry.plans.ingest import ingest_pulls
from ascentry.plans.refresh import refresh_metrics
from ascentry.plans.roster import build_roster
from ascentry.sources import folders
from ascentry.sources.levels import Grain
from ascentry.sources.tables import is_table

STAGES = ("roster", "ingest", "metrics")


@dataclass(frozen=True)
class TablePaths:
    """Table locations under one deployment's root folder."""

    folder: str

    def path(self, name: str) -> str:
        """Return the path of ``roster``, ``levels``, ``rejects``, ``metrics`` or another entry."""
        return f"{self.folder}/{name}"


def run_daily_update(
    raw: DataFrame,
    inventory_path: str,
    home: TablePaths,
    end: datetime | str,
    now: datetime | None = None,
    wanted: IngestRange = IngestRange(),
    active_year: int = ACTIVE_YEAR,
    last_stage: str = STAGES[-1],
    grain: Grain | None = None,
    only_changes: bool = False,
) -> list[str]:
    """Run the stages through ``last_stage`` for the update that ends at ``end``.

    Each completed stage writes a marker file for that ``end`` and is skipped on restart. An
    interrupted stage has no marker and is safely rerun. Returns the stages that were run.

    With ``only_changes``, the ingest rewrites only partitions whose levels have changed, and the
    metrics are computed from rollups in which only those partitions are re-aggregated.
    """
    spark, end, now = (
        raw.sparkSession,
        as_utc(end),
        validate_utc(now or datetime.now(UTC)),
    )
    roster_path = home.path("roster")
    levels_path = home.path("levels")
    rollups_path = home.path("rollups") if only_changes else None

    def run_ingest() -> None:
        ingest_pulls(
            raw,
            roster_path,
            levels_path,
            home.path("rejects"),
            wanted,
            grain,
            only_changes,
        )

    def run_refresh() -> None:
        # A new deployment has no level table until a pull yields rows.
        if is_table(spark, levels_path):
            refresh_metrics(
                spark,
                levels_path,
                home.path("metrics"),
                end,
                now=now,
                rollups_path=rollups_path,
            )

    actions = {
        "roster": lambda: build_roster(
            spark, inventory_path, roster_path, year=active_year
        ),
        "ingest": run_ingest,
        "metrics": run_refresh,
    }
    executed_stages = []
    for stage in STAGES[: STAGES.index(last_stage) + 1]:
        marker_path = home.path(f"progress/{end:%Y%m%dT%H%M%S}/{stage}")
        if not folders.exists(spark, marker_path):
            actions[stage]()
            folders.write_small_file(spark, marker_path, now.isoformat())
            executed_stages.append(stage)
    return executed_stages
