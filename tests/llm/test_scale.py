"""Skew tests: a third of the documents share one text and source and must be split across tasks."""

import pickletools
from importlib import import_module

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import spark_partition_id

from ascentry.llm import bpe, fingerprints, mixing, near_dedup, queries, sharding
from ascentry.llm.vocabulary import resolve_tokenizer_path
from ascentry.session import overridden
from ascentry.sources.scratch import materialize
from tests.support import SKEW_JOIN_SETTINGS, get_physical_plan

ROW_COUNT = 30_000


@pytest.fixture
def docs(spark):
    skewed_df = spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        "id as doc_id",
        "if(id % 3 = 0, 'the same three', concat('text number ', id)) as text",
        "if(id % 3 = 0, 'hot', string(id % 50)) as source",
    )
    # Spark compares compressed sizes and duplicates compress well, so use many partitions to expose the skew.
    with overridden(
        spark, SKEW_JOIN_SETTINGS | {"spark.sql.shuffle.partitions": "200"}
    ):
        yield materialize(skewed_df)


def counted_copies(docs):
    return fingerprints.count_near_duplicates(
        docs.withColumn("fingerprint", fingerprints.fingerprint())
    )


def encoded(docs):
    return bpe.encode(docs, resolve_tokenizer_path(queries.BYTE_BPE_FILE))


@pytest.mark.parametrize(
    "operator", [near_dedup.near_duplicate_groups, counted_copies, encoded]
)
def test_joins_split_skewed_partitions(docs, operator):
    result = operator(docs)
    assert result.toArrow().num_rows == ROW_COUNT
    assert "Join(skew=true)" in get_physical_plan(result)


def test_sampling_and_shard_positions_distribute_duplicates_across_tasks(
    docs, tmp_path
):
    records = sharding.measure(docs)
    single_shard_df = sharding.assign_shards(
        records, sharding.rebalance(records, str(tmp_path), 1)
    )
    for result in (
        mixing.plan_mix(docs, [1]),
        sharding.assign_shard_positions(single_shard_df),
    ):
        partition_ids = result.withColumn("task", spark_partition_id()).toArrow()[
            "task"
        ]
        assert (
            max(partition_ids.value_counts().field("counts").to_pylist())
            < ROW_COUNT / 10
        )


@pytest.mark.parametrize(
    "name",
    [
        "bpe._assemble",
        "token_files._pack_part",
        "language._count_grams",
        "fingerprints._fingerprint_texts",
        "near_dedup._fingerprint_texts",
        "mixing.fit_budget",
        "top_k._search_tile",
        "pivotal_grams._sketch_words",
        "line_dedup._hash_lines",
        "periodic_runs._search_texts",
    ],
)
def test_task_code_does_not_require_package_on_executors(name):
    module_name, function_name = name.split(".")
    pickled = cloudpickle.dumps(
        getattr(import_module(f"ascentry.llm.{module_name}"), function_name)
    )
    string_args = {
        arg for _, arg, _ in pickletools.genops(pickled) if isinstance(arg, str)
    }
    assert all(
        arg.startswith("ascentry.llm")
        for arg in string_args
        if arg.startswith("ascentry.")
    )
