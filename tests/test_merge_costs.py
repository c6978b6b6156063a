"""Tests for the shuffle volume of jobs that modify the level table. All levels are synthetic."""

import pytest

from ascentry.operators import groups
from ascentry.plans.maintenance import import_levels
from ascentry.queries import loading, loading_sql, streams, streams_sql
from ascentry.schemas import LEVELS_SCHEMA
from ascentry.session import overridden
from ascentry.sources import levels
from tests.growth import STATIONS, shuffled_rows, soundings
from tests.support import arrow, assert_tables_equal, run_sql, utc, write_dataset

STORED_LEVELS = soundings() + soundings()[::100]


@pytest.fixture
def shuffles_of(spark, tmp_path, monkeypatch):
    """Provide a function that checks a job against its reference SQL and returns rows shuffled per stored row."""
    monkeypatch.setattr(groups, "TASK_ROWS", 600)
    raw_levels = [
        {
            "level_id": level_id,
            "run_end": utc(f"2025-10-1{5 + level_id % 3} 12:00"),
            "station": STATIONS[level_id % 4],
            "date_text": "2025-10-01 00:00:00",
            "pressure": 1000.0 - 75 * (level_id % 5),
            "temperature": float(level_id),
        }
        for level_id in range(30)
    ]
    roster = enumerate(STATIONS, 1)
    data_dir = write_dataset(
        tmp_path, soundings=STORED_LEVELS, raw_levels=raw_levels, roster_lines=roster
    )

    def measure_shuffle_ratio(query, reference_sql):
        with shuffled_rows(spark) as rows_per_task:
            actual = query(spark, data_dir).toArrow()
        assert_tables_equal(actual, run_sql(reference_sql, data_dir))
        return sum(rows_per_task) / len(STORED_LEVELS)

    return measure_shuffle_ratio


def test_catch_up_shuffles_table_only_on_initial_load(shuffles_of):
    assert shuffles_of(loading.ingest_resume_runs, loading_sql.INGEST_RESUME_RUNS) < 1.5


def test_compaction_counts_duplicates_without_join(spark, shuffles_of):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert shuffles_of(loading.compact_store, loading_sql.COMPACT_STORE) < 3.5


def test_stream_shuffles_table_only_on_initial_load(shuffles_of):
    assert shuffles_of(streams.stream_ingest, streams_sql.STREAM_INGEST) < 1.5


def test_stream_skips_table_shuffle_when_files_reach_target_size(
    shuffles_of, monkeypatch
):
    monkeypatch.setattr(levels, "FILE_BYTES", 16, raising=False)
    assert shuffles_of(streams.stream_ingest, streams_sql.STREAM_INGEST) < 0.5


@pytest.mark.parametrize("days, gathered", [(16, False), (17, True)])
def test_large_import_shuffles_only_when_partitions_exceed_open_file_limit(
    spark, tmp_path, monkeypatch, days, gathered
):
    monkeypatch.setattr(levels, "FILE_BYTES", 1, raising=False)
    rows = [
        (station, utc(f"2025-10-{1 + index % days:02} 00:00"), *measures)
        for index, (station, _, *measures) in enumerate(STORED_LEVELS)
    ]
    data_dir = write_dataset(tmp_path / "landed", soundings=rows)
    table_path = str(tmp_path / "levels")
    with shuffled_rows(spark) as rows_per_task:
        import_levels(
            spark, f"{data_dir}/soundings.parquet", table_path, levels.Grain.DAY
        )
    assert (sum(rows_per_task) >= len(rows)) == gathered
    assert_tables_equal(
        levels.read_levels(spark, table_path).toArrow(), arrow(rows, LEVELS_SCHEMA)
    )
