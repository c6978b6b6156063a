from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, expr

from ascentry.plans.maintenance import (
    export_sorted,
    quarantine_invalid_levels,
    write_sample,
)
from ascentry.schemas import MEASURES
from ascentry.session import overridden
from ascentry.sources.levels import Batch, Grain, LevelTable
from ascentry.sources.scratch import job_scratch, materialize, get_shared_folder
from ascentry.sources.sorted_files import add_row_numbers
from ascentry.sources.tables import LogTable, Table, superseded
from tests.support import (
    collect_sorted,
    create_df,
    get_physical_plan,
    collect_rows,
    utc,
)

SCHEMA = "label string, n int"
MANY_FILES_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path / "table"), SCHEMA, partition_by="label")


@pytest.fixture
def filled(spark, open_table):
    table = open_table()
    table.replace(create_df(spark, [("7d", 1), ("30d", 2), ("ytd", 3)], SCHEMA))
    return table


def test_unwritten_table_reads_as_empty_with_schema(open_table, tmp_path):
    df = open_table().read()
    assert df.dtypes == [("label", "string"), ("n", "int")] and df.isEmpty()
    assert not list(tmp_path.iterdir())


def test_replace_overwrites_or_clears_only_target_partitions(spark, filled, open_table):
    filled.replace(create_df(spark, [("7d", 10)], SCHEMA), ["7d", "ytd"])
    assert collect_sorted(open_table().read()) == [("30d", 2), ("7d", 10)]
    superseded_dirs = superseded(spark, filled.path)
    assert [Path(directory).name for directory in superseded_dirs] == [
        "label=7d",
        "label=ytd",
    ]
    assert not any(
        directory in file
        for directory in superseded_dirs
        for file in filled.read().inputFiles()
    )


def test_rows_outside_target_partitions_are_rejected(spark, filled, open_table):
    with pytest.raises(ValueError, match="outside"):
        filled.replace(create_df(spark, [("30d", 10)], SCHEMA), ["7d"])
    assert open_table().version.number == 1


def test_failed_write_preserves_data_and_can_be_retried(filled, open_table):
    before = collect_sorted(filled.read())
    failing_df = filled.read().withColumn(
        "n", expr("if(n = 2, raise_error('task lost'), n)")
    )
    with pytest.raises(Exception, match="task lost"):
        filled.replace(failing_df)
    assert collect_sorted(open_table().read()) == before
    open_table().replace(filled.read().withColumn("n", col("n") + 1))
    assert collect_sorted(open_table().read(), "n") == [(2,), (3,), (4,)]


def test_stale_writer_fails_on_commit_conflict(spark, filled, open_table):
    open_table().replace(create_df(spark, [("7d", 10)], SCHEMA))
    with pytest.raises(FileExistsError):
        filled.replace(create_df(spark, [("7d", 20)], SCHEMA))
    assert collect_sorted(open_table().read()) == [("7d", 10)]


def test_reads_latest_of_many_versions(spark, filled, open_table):
    for n in range(11):
        filled.replace(create_df(spark, [("7d", n)], SCHEMA))
    assert collect_sorted(open_table().read()) == [("7d", 10)]


def test_directory_of_unrelated_files_is_rejected(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="not a table"):
        LevelTable(spark, str(tmp_path))


@pytest.mark.parametrize("grain", Grain)
def test_time_range_prunes_partitions_and_can_use_parquet_statistics(
    spark, tmp_path, grain
):
    times = [
        utc("2025-08-31 23:59:59.999999"),
        utc("2025-09-01 00:00"),
        utc("2025-10-01 00:00"),
    ]
    LevelTable(spark, str(tmp_path)).load(
        create_df(spark, [("A", time) for time in times]), grain
    )
    table = LevelTable(spark, str(tmp_path))
    table.upsert(Batch.stage(create_df(spark, [("A", times[2], None, 5.0)])))
    recent_df = table.read_between(times[1], times[2])
    assert collect_sorted(recent_df, "obs_time", "gph") == [
        (times[1], None),
        (times[2], 5),
    ]
    assert "PartitionFilters: [isnotnull(period" in get_physical_plan(recent_df)
    obs_time_metadata = (
        pq.read_metadata(next(tmp_path.rglob("*.parquet"))).row_group(0).column(1)
    )
    assert obs_time_metadata.statistics.has_min_max


def make_multi_partition_levels(spark, day_expr="id % 62"):
    """Build levels in 32 partitions, each containing rows from every day."""
    return spark.range(0, 60_000, 1, 32).selectExpr(
        "string(id % 31) as station",
        f"timestamp_seconds(86400 * ({day_expr})) as obs_time",
        "1 + id / 60 as pressure",
        *[f"id % 53 / 1D as {name}" for name in MEASURES],
    )


def count_files_by_period(table):
    return Counter(Path(file).parent.name for file in table.read().inputFiles())


@pytest.mark.parametrize(
    "grain, periods", [(Grain.MONTH, 3), (Grain.WEEK, 10), (Grain.DAY, 62)]
)
@pytest.mark.parametrize("job", ["load", "screen", "sample"])
def test_writes_one_file_per_small_period_from_many_input_partitions(
    spark, tmp_path, job, grain, periods
):
    levels = make_multi_partition_levels(spark)
    path = str(tmp_path / "levels")
    if job == "load":
        LevelTable(spark, path, grain).load(levels)
    elif job == "screen":
        quarantine_invalid_levels(levels, path, str(tmp_path / "quarantine"), grain)
    else:
        write_sample(levels, path, grain=grain)
    table = LevelTable(spark, path)
    assert (table.grain, table.read().count()) == (grain, 60_000)
    assert list(count_files_by_period(table).values()) == [1] * periods


def test_large_period_is_split_across_tasks_and_reload_preserves_grain(spark, tmp_path):
    LevelTable(spark, str(tmp_path)).load(create_df(spark, []), Grain.WEEK)
    table = LevelTable(spark, str(tmp_path))
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k"}):
        table.load(make_multi_partition_levels(spark, "if(id % 100 = 0, 7, 0)"))
    file_counts = count_files_by_period(table)
    assert (
        3 < file_counts["period=1969-12-29"] < 32
        and file_counts["period=1970-01-05"] == 1
    )


def test_rows_are_numbered_without_gaps_across_files(spark):
    df = spark.range(0, 3000, 1, 6).selectExpr(
        "string(id % 2) as side", "id % 701 as n"
    )
    with overridden(spark, MANY_FILES_SETTINGS):
        numbered_df = add_row_numbers(df, [desc("n")], within=["side"])
    assert len(numbered_df.inputFiles()) > 4
    for side in (0, 1):
        expected = sorted((n % 701 for n in range(side, 3000, 2)), reverse=True)
        assert collect_sorted(
            numbered_df.filter(f"side = {side}"), "row_no", "n"
        ) == list(enumerate(expected, 1))


def test_export_is_sorted_in_file_name_order_and_spreads_duplicates_across_files(
    spark, tmp_path
):
    obs_time = utc("2025-01-01 00:00")
    levels = [("B", obs_time, 500.0)] * 900 + [
        (s, obs_time, float(p)) for s in "CA" for p in range(50)
    ]
    with overridden(spark, MANY_FILES_SETTINGS):
        exported_df = export_sorted(
            create_df(spark, levels).repartition(6), str(tmp_path / "out")
        )
    part_tables = [
        pq.read_table(path) for path in sorted((tmp_path / "out").glob("part-*"))
    ]
    file_rows = [
        tuple(row.values()) for table in part_tables for row in table.to_pylist()
    ]
    assert (
        file_rows
        == collect_rows(exported_df.orderBy("row_no").drop("row_no"))
        == collect_sorted(file_rows)
    )
    assert max(map(len, part_tables)) < 450


def test_job_cleans_up_only_its_own_scratch_files(spark):
    existing_df = materialize(spark.range(3))
    with job_scratch(spark):
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists() and existing_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_log_append_rewrites_only_last_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ascentry.sources.tables.APPENDS_PER_PAGE", 2)
    path = str(tmp_path / "log")
    first_partition_versions = []
    for run in range(5):
        log = LogTable(spark, path, "run int")
        log.append([{"run": run}])
        first_partition_versions.append(log.version.partitions["0"])
    assert sorted(row.run for row in log.read().collect()) == [0, 1, 2, 3, 4]
    assert (
        len(set(first_partition_versions[1:])) == 1
        and len(log.read().inputFiles()) == 3
    )
    assert len(superseded(spark, path)) == 2
