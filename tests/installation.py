"""Test harness for running pipeline jobs. All stations and readings are synthetic."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from ascentry.plans.daily import TablePaths
from ascentry.schemas import RAW_LEVELS_SCHEMA
from ascentry.sources import folders
from ascentry.sources.levels import Grain, LevelTable
from tests.support import collect_sorted, create_df, utc

NOON = "2025-10-01 12:00:00"
RUN_END = utc("2025-10-15 12:00")
NEXT_RUN_END = utc("2025-10-16 12:00")


def make_raw_level(
    level_id, pressure=850.0, t=None, station="A", time=NOON, run=RUN_END
):
    """Build a single raw level record."""
    row = {"level_id": level_id, "run_end": run, "station": station, "date_text": time}
    return {**row, "pressure": pressure, "temperature": t}


class PipelineHarness:
    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.home = TablePaths(str(base_dir))
        self.roster = self.home.path("roster.txt")
        self.table, self.rejects = self.home.path("levels"), self.home.path("rejects")
        Path(self.roster).write_text("A\nB\nA\n")

    def store(self, *levels):
        """Load levels of station A's noon launch, each given as ``(pressure, t)``."""
        rows = [("A", utc(NOON), pressure, None, t) for pressure, t in levels]
        LevelTable(self.spark, self.table).load(
            create_df(self.spark, rows), Grain.MONTH
        )

    def raw(self, *rows):
        return create_df(self.spark, rows, RAW_LEVELS_SCHEMA)

    def stored(self, *columns):
        return collect_sorted(
            LevelTable(self.spark, self.table).read(), *(columns or ("pressure", "t"))
        )

    def version(self):
        return LevelTable(self.spark, self.table).table.version


@contextmanager
def stopped_when_publishing(path: str, afterwards: bool = False):
    """Inject a failure just before a commit under ``path``, or just after if ``afterwards`` is set."""
    original_write = folders.write_small_file

    def write_with_failure(spark, target_path, text):
        if afterwards or not target_path.startswith(path):
            original_write(spark, target_path, text)
        if target_path.startswith(path):
            raise RuntimeError("stopped for the test")

    with patch.object(folders, "write_small_file", write_with_failure):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
