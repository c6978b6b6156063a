import struct
from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ascentry.llm import queries
from ascentry.llm.vocabulary import resolve_tokenizer_path
from ascentry.session import overridden
from ascentry.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    write_table,
)
from tests.support import collect_sorted, get_physical_plan

CLEAN_DOCUMENTS = [(i, generate_text(i, 100), "en", "ab"[i % 2]) for i in range(40)]
LONG_TEXT = generate_text(99, 200_000)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The password is a fake test value.
    secret_row = (
        50,
        f"{generate_text(50, 97)} password = 'made-up-0123456789'",
        "en",
        "a",
    )
    dropped_rows = [
        (60, CLEAN_DOCUMENTS[0][1].upper(), "en", "b"),
        (61, "1 2 3", "en", "a"),
        (62, None, "en", "a"),
    ]
    dropped_rows += [(63, generate_text(63, 100, "el"), None, "a")]
    corpus_dir = write_table(
        tmp_path,
        [
            *CLEAN_DOCUMENTS,
            secret_row,
            (51, generate_text(51, 100), None, "b"),
            *dropped_rows,
        ],
    )
    tokens = collect_sorted(corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids")

    # Both sources have 2,100 words. Source a is capped at two epochs, leaving one epoch for b.
    assert Counter(doc_id for doc_id, _ in tokens) == {
        i: 2 - i % 2 for i in [*range(40), 50, 51]
    }
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_BPE_FILE))
    texts = {doc_id: tokenizer.decode(ids) for doc_id, ids in tokens}
    assert texts[50] == f"{generate_text(50, 97)} password = '[SECRET]'"
    assert [texts[doc_id] for doc_id, *_ in CLEAN_DOCUMENTS] == [
        text for _, text, *_ in CLEAN_DOCUMENTS
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, name, stage):
    rows = [
        *CLEAN_DOCUMENTS,
        CLEAN_DOCUMENTS[0],
        (None, generate_text(77, 50)),
        *enumerate(EDGE_CASE_TEXTS, start=100),
    ]
    docs = documents(spark, rows)
    result = materialize(stage(spark, add_conflicting_columns(docs), ""))
    assert result.count() >= len(CLEAN_DOCUMENTS) / 2
    if name != "bpe_encode":
        assert result.dtypes == docs.dtypes
    assert stage(spark, documents(spark, []), "").collect() == []


def run_stage(spark, name, rows):
    return collect_sorted(
        dict(corpus_pipeline.STAGES)[name](
            spark, add_conflicting_columns(documents(spark, rows)), ""
        )
    )


def test_language_id_stage_filters_and_labels_rows(spark):
    retained_rows = [
        (1, LONG_TEXT, "en", "a", 7),
        *[(None, generate_text(2, 30), "en", None, None)] * 2,
    ]
    dropped_rows = [
        (3, None, "en"),
        (4, "", "en"),
        (5, "12 !", "en"),
        (6, generate_text(6, 50, "el")),
    ]
    result = run_stage(
        spark, "language_id", [*retained_rows, *dropped_rows, (7, generate_text(7, 30))]
    )
    assert result == collect_sorted(
        [*retained_rows, (7, generate_text(7, 30), "en", None, None)]
    )
    unlabelled_rows = [(1, "é"), (2, "42"), (3, None)]
    assert run_stage(spark, "language_id", unlabelled_rows) == [
        (1, "é", None, None, None)
    ]


def test_near_dedup_stage_removes_near_duplicates(spark):
    texts = {1: None, 3: LONG_TEXT, 5: "one two", None: "a text without id"}
    retained_rows = [(doc_id, text, None, "a", 9) for doc_id, text in texts.items()]
    dropped_rows = [
        (2, ""),
        (4, f"{LONG_TEXT} and more"),
        retained_rows[2],
        (None, "ONE\ttwo "),
        (9, " \n"),
    ]
    assert run_stage(spark, "near_dedup", dropped_rows + retained_rows) == retained_rows


def test_secret_scan_stage_redacts_secrets(spark):
    # The token is a fake test value.
    rows = [
        (1, None),
        (2, ""),
        (3, f"{LONG_TEXT} token=made-up-0123456789"),
        *[(None, "é" * 3)] * 2,
    ]
    assert run_stage(spark, "secret_scan", rows) == [
        (1, None, None, None, None),
        (2, "", None, None, 0),
        (3, f"{LONG_TEXT} token=[SECRET]", None, None, len(LONG_TEXT) + 15),
        *[(None, "ééé", None, None, 3)] * 2,
    ]


def test_source_mix_stage_upsamples_to_source_targets(spark):
    # Source a is capped at twice its 200,000 words. The null source has 200,002 and a target of 200,003.
    source_a_rows = [(1, LONG_TEXT, None, "a", None), (2, None, None, "a", None)]
    null_source_rows = [
        (3, LONG_TEXT, "en", None, 5),
        (4, "", None, None, 0),
        *[(None, "x", None, None, 1)] * 2,
    ]
    assert run_stage(
        spark, "source_mix", source_a_rows + null_source_rows
    ) == collect_sorted(source_a_rows * 2 + null_source_rows + null_source_rows[-1:])


def test_bpe_encode_stage_matches_tokenizer_on_edge_case_rows(spark):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_BPE_FILE))
    rows = [(1, None), (2, ""), (3, LONG_TEXT), (3, "other"), *[(None, "né 😀")] * 2]
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(data).hexdigest() for data in hash_inputs), ids)
        )
    assert run_stage(spark, "bpe_encode", rows) == collect_sorted(expected)


def test_unlabelled_corpus_requires_labelled_training_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    corpus_dir = write_table(
        tmp_path, [(1, generate_text(50, 40)), (2, generate_text(51, 40, "el"))]
    )
    (labelled_dir := tmp_path / "labelled").mkdir()
    with pytest.raises(ValueError, match="no text has a lang"):
        corpus_pipeline.resume(spark, corpus_dir, f"{corpus_dir}/work")
    result = corpus_pipeline.resume(
        spark,
        corpus_dir,
        f"{corpus_dir}/work",
        write_table(labelled_dir, CLEAN_DOCUMENTS),
    )
    assert collect_sorted(result, "doc_id", "lang") == [(1, "en")]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_filter_stage(condition):
        def stage(spark, docs, sf_dir):
            calls.append(condition)
            return materialize(docs).filter(condition)

        return stage

    def resume(corpus_dir, *conditions):
        stages = [
            (f"stage_{i}", make_filter_stage(condition))
            for i, condition in enumerate(conditions)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.resume(spark, corpus_dir, str(tmp_path / "work"))

    corpus_dir = write_table(tmp_path, CLEAN_DOCUMENTS)
    failing_condition = "raise_error('cut off') is null"
    with pytest.raises(Exception, match="cut off"):
        resume(corpus_dir, "doc_id < 4", failing_condition)
    for _ in range(2):
        assert collect_sorted(
            resume(corpus_dir, "doc_id < 4", "doc_id > 1"), "doc_id"
        ) == [(2,), (3,)]
    assert calls == ["doc_id < 4", failing_condition, "doc_id > 1"]

    empty_df = resume(corpus_dir, "doc_id < 4", "doc_id > 1", "false", "true")
    assert empty_df.isEmpty() and tuple(empty_df.columns) == corpus_pipeline.COLUMNS

    (other_dir := tmp_path / "other").mkdir()
    with pytest.raises(ValueError, match="was computed from"):
        resume(write_table(other_dir, CLEAN_DOCUMENTS), "doc_id < 4")


def test_texts_are_classified_once_and_shuffled_once(spark, tmp_path):
    docs = queries.read_table(spark, write_table(tmp_path, CLEAN_DOCUMENTS))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        language_plan = get_physical_plan(
            corpus_pipeline.keep_known_languages(spark, docs, "")
        )
        dedup_plan = get_physical_plan(
            corpus_pipeline.drop_near_duplicates(spark, docs, "")
        )
    assert language_plan.count("ArrowEvalPython") == 1
    # One exchange for the texts, and one for the join keys of the retained rows.
    assert dedup_plan.count("Exchange") == 2
