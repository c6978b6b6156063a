"""Test that query results are unaffected by executor loss or input row order."""

from uuid import uuid4

import pytest
from pyspark.sql.functions import udf

from ascentry.llm import queries
from ascentry.session import overridden
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    write_table,
)
from tests.support import collect_sorted

TEXTS = [
    *EDGE_CASE_TEXTS,
    *[generate_text(0, 400) + generate_text(i % 25, i % 25) for i in range(60)],
]
# The documents, vectors and chat turns are synthetic test data.
TABLES = {
    "documents": (
        DOCUMENTS_SCHEMA,
        [
            (i, text, ["en", "de", None][i % 3], "ab"[i % 2])
            for i, text in enumerate(TEXTS)
        ],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(i, [i % 3 - 1.0, i % 5 / 4, i % 2]) for i in range(90)],
    ),
    "conversations": (
        "conv_id long, turn int, role string, text string",
        [
            (i % 4, i // 8, ["ann", "bo", "system"][i % 3], generate_text(i, 5))
            for i in range(40)
        ],
    ),
}


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks to simulate executor loss."""
    java_context = spark.sparkContext._jsc
    java_context.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        java_context.env().executorId()
    )
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.fixture(scope="module")
def layouts(tmp_path_factory):
    """Write each table as a single file and as three files in reverse row order; return both directories."""
    single_file_dir = tmp_path_factory.mktemp("whole")
    multi_file_dir = tmp_path_factory.mktemp("scattered")
    for name, (schema, rows) in TABLES.items():
        write_table(single_file_dir, rows, name, schema)
        (multi_file_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            write_table(
                multi_file_dir / f"{name}.parquet",
                rows[::-1][part::3],
                f"part-{part}",
                schema,
            )
    return str(single_file_dir), str(multi_file_dir)


def test_simulated_executor_loss_triggers_recomputation(spark):
    uuid_udf = udf(lambda: uuid4().hex).asNondeterministic()
    shuffled_df = (
        spark.range(0, 4, 1, 2).select(uuid_udf().alias("value")).repartition("value")
    )
    initial_rows = collect_sorted(shuffled_df)
    assert collect_sorted(shuffled_df) == initial_rows
    simulate_executor_loss(spark)
    assert collect_sorted(shuffled_df) != initial_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.packed_token_index,
        queries.predicted_languages,
        queries.document_fingerprints,
        queries.source_mix,
        queries.balanced_shards,
        queries.chat_perspectives,
        queries.secret_findings,
        queries.nearest_vectors,
        queries.near_duplicate_components,
        queries.spelling_groups,
        queries.deduplicated_lines,
        queries.document_runs,
    ],
)
def test_results_are_unaffected_by_executor_loss_and_row_order(spark, layouts, query):
    single_file_dir, multi_file_dir = layouts
    expected = collect_sorted(query(spark, single_file_dir))
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        result = query(spark, multi_file_dir)
        for _ in range(2):
            simulate_executor_loss(spark)
            assert collect_sorted(result) == expected != []
