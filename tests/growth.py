"""Synthetic station data and a helper for collecting per-task shuffle read metrics."""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from itertools import product

from pyspark.sql import SparkSession

from tests.support import utc

FEW_PARTITIONS = {"spark.sql.shuffle.partitions": "1"}
HEIGHTS_BY_PRESSURE = {
    1000: 110,
    925: 760,
    850: 1460,
    700: 3010,
    500: 5570,
    300: 9160,
    200: 11780,
    100: 16180,
}
STATIONS = [f"USM{number:08}" for number in range(100)]


def soundings() -> list[tuple]:
    """Generate 4,000 levels: five launches of eight levels per station."""
    rng = random.Random(0)
    start = utc("2025-10-01 00:00")
    rows = []
    for station, cycle, (pressure, gph) in product(
        STATIONS, range(5), HEIGHTS_BY_PRESSURE.items()
    ):
        temperature = round(max(15 - 0.0065 * gph, -56) + rng.uniform(-3, 3), 1)
        measures = (
            pressure,
            gph,
            temperature,
            temperature - 4,
            rng.randrange(40),
            rng.randrange(360),
        )
        rows.append(
            (station, start + timedelta(hours=12 * cycle), *map(float, measures))
        )
    return rows


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the shuffle read row count of each task in the block."""
    spark_context = spark.sparkContext._jsc.sc()
    records_per_task = []

    def get_latest_job_id() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        jobs = spark_context.statusStore().jobsList(None)
        return -1 if jobs.isEmpty() else jobs.head().jobId()

    previous_job_id = get_latest_job_id()
    tracker = spark.sparkContext.statusTracker()
    yield records_per_task
    jobs = map(tracker.getJobInfo, range(previous_job_id + 1, get_latest_job_id() + 1))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        task_iterator = (
            spark_context.statusStore().taskList(stage_id, 0, 2**20).iterator()
        )
        while task_iterator.hasNext():
            metrics = task_iterator.next().taskMetrics()
            if metrics.isDefined():
                records_per_task.append(
                    metrics.get().shuffleReadMetrics().recordsRead()
                )
