import gzip
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ascentry.plans.ingest import CORRUPT_FILES_SCHEMA
from ascentry.plans.summaries import BAND_STATISTICS
from ascentry.schemas import RAW_LEVELS_SCHEMA
from ascentry.sources.downloads import watch_station_files
from ascentry.streaming import loading, monitoring
from ascentry.streaming.feeds import Schedule, watch_raw_levels
from tests.installation import (
    NEXT_RUN_END,
    NOON,
    make_raw_level,
    stopped_when_publishing,
)
from tests.support import arrow, collect_sorted, utc
from tests.texts import header_line, level_line


@pytest.fixture
def deliver(spark, site):
    """Write any given rows to the input directory, then run a job from its checkpoint until it ends."""
    input_dir = Path(site.home.path("inbox"))
    file_ids = count()
    input_dir.mkdir()

    def run_job(job, paths, *rows):
        if rows:
            pq.write_table(
                arrow(rows, RAW_LEVELS_SCHEMA), input_dir / f"{next(file_ids)}.parquet"
            )
        stream = watch_raw_levels(spark, str(input_dir), files_per_batch=1)
        job(stream, *paths, Schedule(site.home.path("progress"))).awaitTermination()

    return run_job


def test_late_arriving_older_run_does_not_overwrite_correction(spark, site, deliver):
    site.store((850.0, 0.0), (850.0, 0.0))
    job = (loading.ingest_levels, [site.roster, site.table, site.rejects])
    deliver(*job, make_raw_level(5, 850.0, 2.0, run=NEXT_RUN_END))
    with stopped_when_publishing(site.table, afterwards=True):
        deliver(
            *job,
            make_raw_level(1, 850.0, 1.0),
            make_raw_level(2, 700.0, 1.0),
            make_raw_level(3, time="garbled"),
        )
    deliver(*job)
    assert site.stored() == [(700, 1), (850, 2)]
    assert collect_sorted(
        loading.Quarantine(spark, site.rejects, RAW_LEVELS_SCHEMA).read(), "level_id"
    ) == [(3,)]


@pytest.mark.parametrize("afterwards", [False, True])
def test_counts_are_exact_despite_duplicates_and_batch_replay(
    spark, site, deliver, afterwards
):
    output_path = site.home.path("result")
    job = (monitoring.maintain_launches_by_cycle, [output_path])
    deliver(*job, make_raw_level(1), make_raw_level(2))
    assert collect_sorted(monitoring.read_launches_by_cycle(spark, output_path)) == [
        (utc(NOON), 1, 100)
    ]
    with stopped_when_publishing(output_path, afterwards):
        deliver(*job, make_raw_level(3), make_raw_level(4, station="B"))
    deliver(
        *job,
        *[
            make_raw_level(5, station=name, time="2025-10-01 06:00:00")
            for name in "BCD"
        ],
    )
    assert collect_sorted(monitoring.read_launches_by_cycle(spark, output_path)) == [
        (utc(NOON), 2, 50)
    ]


def test_late_arriving_launch_merges_two_reporting_spells(spark, site, deliver):
    output_path = site.home.path("result")
    job = (monitoring.maintain_reporting_spells, [output_path])
    deliver(*job, make_raw_level(1), make_raw_level(2, time="2025-10-03 12:00:00"))
    assert monitoring.read_reporting_spells(spark, output_path).count() == 2
    deliver(*job, make_raw_level(3), make_raw_level(4, time="2025-10-02 12:00:00"))
    spells = collect_sorted(monitoring.read_reporting_spells(spark, output_path))
    assert spells == [("A", utc(NOON), utc("2025-10-03 12:00"), 3)]


def test_correction_retracts_reading_and_recomputes_only_affected_date(
    spark, site, deliver
):
    output_path = site.home.path("result")
    job = (loading.maintain_band_stats, [site.table, output_path])
    deliver(
        *job,
        make_raw_level(1, t=5.0),
        make_raw_level(2, t=7.0, time="2025-10-02 12:00:00"),
    )
    deliver(*job, make_raw_level(3, t=None, run=NEXT_RUN_END))
    assert collect_sorted(
        BAND_STATISTICS.read(spark, output_path), "t_med", "edition"
    ) == [(7, 1), (None, 2)]


def test_processed_files_are_not_reingested(spark, site, tmp_path):
    downloads = tmp_path / "downloads"
    valid_text = f"{header_line()}\n{level_line()}\n"
    downloads.mkdir()
    (downloads / "1_A-data.txt.gz").write_bytes(gzip.compress(valid_text.encode()))
    # Simulate a download that returned an HTML error page.
    (downloads / "2_A-data.txt").write_text("<html>busy</html>")
    schedule = Schedule(site.home.path("progress"))
    for _ in range(2):
        stream = watch_station_files(spark, str(downloads))
        loading.ingest_station_files(
            stream, site.table, site.rejects, schedule
        ).awaitTermination()
    assert site.stored() == [(850, 10.5)] and site.version().number == 1
    assert collect_sorted(
        loading.Quarantine(spark, site.rejects, CORRUPT_FILES_SCHEMA).read(), "file_id"
    ) == [(2,)]
