import random
from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from ascentry.llm import line_dedup, queries, queries_sql
from ascentry.llm.line_dedup import LineDedupRule
from ascentry.session import overridden
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_sample_documents,
    add_conflicting_columns,
)
from tests.support import SKEW_JOIN_SETTINGS, collect_sorted

FOOTER = "All rights reserved."


def reference_dedup(rows, rule=LineDedupRule()):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: (max if rule.keep_largest else min)(ids - {None}, default=None)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= rule.min_chars and len(ids) >= rule.min_documents
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return collect_sorted(results)


def run_dedup(spark, rows, rule=LineDedupRule()):
    result = line_dedup.drop_repeated_lines(
        add_conflicting_columns(documents(spark, rows)), rule
    )
    return collect_sorted(result, "doc_id", "text", "n_lines", "n_dropped")


def test_keeps_duplicate_line_only_in_document_with_largest_id(spark):
    short_line = "é" * 19
    two_doc_line = "In two documents only, but often"
    rows = [
        (
            1,
            f" {FOOTER.upper()}\r\n{short_line}\n{two_doc_line}\n{two_doc_line}\n{FOOTER}",
        ),
        (2, FOOTER),
        (3, f"{short_line}\n\n{FOOTER}\n"),
        (4, f"{FOOTER}\n{short_line}\n{two_doc_line}\n\t{FOOTER}"),
    ]
    assert run_dedup(spark, rows) == [
        (1, f"{short_line}\n{two_doc_line}\n{two_doc_line}", 5, 2),
        (2, "", 1, 1),
        (3, f"{short_line}\n\n", 4, 1),
        (4, rows[3][1], 4, 0),
    ]


def test_bitmaps_are_run_length_encoded_and_apply_only_to_unchanged_text(spark):
    lines = [FOOTER, FOOTER, *"abcde", FOOTER, *["f"] * 100_000]
    rows = [(1, "\n".join(lines)), (2, f"own\n{FOOTER}"), (3, FOOTER)]
    bitmaps = line_dedup.build_keep_bitmaps(documents(spark, rows))
    assert collect_sorted(bitmaps, "doc_id", "keep") == [(1, [0, 2, 5, 1]), (2, [1, 1])]
    edited_df = documents(spark, [rows[0], (2, "now\nanother")])
    result = line_dedup.apply_bitmaps(edited_df, bitmaps)
    assert collect_sorted(result, "doc_id", "n_lines", "n_dropped") == [
        (1, 100_008, 3),
        (2, 2, 0),
    ]


@pytest.mark.parametrize("batch_rows", ["1", "7", "10000"])
@pytest.mark.parametrize(
    "rule", [LineDedupRule(), LineDedupRule(0, 2, keep_largest=False)]
)
def test_deduplicates_across_batch_and_task_boundaries(spark, rule, batch_rows):
    rng = random.Random(1)

    def generate_line():
        number = int(rng.paretovariate(0.4))
        return (
            rng.choice(["", " ", "\x0b", "\xa0"]) + rng.choice("LlÉé") + f"{number:019}"
        )

    ids = [None, 7, *range(-50, 50)]
    rows = [
        (rng.choice(ids), "\n".join(generate_line() for _ in range(i % 9)))
        for i in range(150)
    ]
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        assert run_dedup(spark, [*rows, (99, None)], rule) == reference_dedup(
            [*rows, (99, None)], rule
        )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"{i:020}" if i % 3 else FOOTER for i in range(200_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 3),
        (50, long_text),
        *[(None, FOOTER)] * 2,
        (51, FOOTER),
    ]
    rows += [(60, "One document, however often it comes")] * 3
    rows += [(70 + i, "é" * 1_000_000) for i in range(3)]
    assert run_dedup(spark, rows) == reference_dedup(rows)
    assert run_dedup(spark, []) == [] and run_dedup(spark, [(None, None)]) == [
        (None, None, 1, 0)
    ]

    docs = add_conflicting_columns(documents(spark, rows[:3]))
    result = line_dedup.drop_repeated_lines(docs)
    assert set(result.columns) == set(docs.columns)
    assert set(collect_sorted(result, "key", "keep", "row", "position")) == {
        ("mine",) * 4
    }


def test_skewed_line_is_distributed_across_tasks(spark, monkeypatch):
    original_stream = line_dedup._stream_occurrences
    sum_squared_counts = spark.sparkContext.accumulator(0)

    def stream_spy(min_documents, batches):
        batches = list(batches)
        sum_squared_counts.add(sum(map(len, batches)) ** 2)
        return original_stream(min_documents, batches)

    monkeypatch.setattr(line_dedup, "_stream_occurrences", stream_spy)
    docs = spark.range(0, 40_000, 1, 8).select(col("id").alias("doc_id"), lit(FOOTER))
    with overridden(spark, SKEW_JOIN_SETTINGS):
        result = line_dedup.drop_repeated_lines(docs.toDF("doc_id", "text"))
        assert collect_sorted(result.filter("n_dropped = 0"), "doc_id") == [(39_999,)]
    # The sum of squared per-task row counts must not exceed that of an even ten-way split.
    assert 0 < sum_squared_counts.value <= 40_000**2 / 10


def test_spark_and_duckdb_match_reference_on_sample_corpus(spark, sample_data):
    rows = [(row["doc_id"], row["text"]) for row in load_sample_documents(sample_data)]
    expected = [
        (doc_id, *counts, sha256((text or "").encode()).hexdigest())
        for doc_id, text, *counts in reference_dedup(rows)
    ]
    assert collect_sorted(queries.deduplicated_lines(spark, sample_data)) == expected
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_data}/documents.parquet").create_view(
            "documents"
        )
        assert (
            sorted(connection.sql(queries_sql.DEDUPLICATED_LINES_SQL).fetchall())
            == expected
        )
