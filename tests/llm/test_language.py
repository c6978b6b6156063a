import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ascentry.llm import language, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    load_sample_documents,
    add_conflicting_columns,
    write_table,
)
from tests.support import collect_sorted

LABELLED_DOCUMENTS = [
    (i, generate_text(i, 200, lang), lang)
    for i, lang in enumerate(list(SYLLABLES) * 20)
]


@pytest.fixture(scope="module")
def filters(spark):
    invalid_rows = [
        (None, None, "xx"),
        (100, "no label", None),
        (101, "123", "yy"),
        (102, "a", "und"),
    ]
    return language.fit_language_filters(
        add_conflicting_columns(documents(spark, LABELLED_DOCUMENTS + invalid_rows))
    )


def reference_ngrams(text):
    normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    return [
        normalized[i : i + n]
        for n in language.NGRAM_BYTES
        for i in range(len(normalized) - n + 1)
    ]


def test_bloom_filters_match_exact_ngram_sets(spark):
    counts = {lang: Counter() for lang in sorted(SYLLABLES)}
    training_rows = [*LABELLED_DOCUMENTS, (None, generate_text(0, 100, "en"), "de")]
    for _, text, lang in training_rows:
        counts[lang].update(reference_ngrams(text))
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}
    rates = [
        Counter({g: n / totals[lang] for g, n in counts[lang].items()})
        for lang in counts
    ]
    ngram_sets = [
        {
            ngram
            for ngram, rate in lang_rates.items()
            if rate >= max(1e-4, *(0.2 * r[ngram] for r in rates))
        }
        for lang_rates in rates
    ]
    texts = [
        generate_text(-i, 40, a) + generate_text(i, i, b)
        for i in range(1, 9)
        for a in counts
        for b in counts
    ]
    expected_rates = [
        [
            np.mean([g in ngram_set for g in reference_ngrams(text)])
            for ngram_set in ngram_sets
        ]
        for text in texts
    ]

    bloom_filters = language.fit_language_filters(
        documents(spark, training_rows), cell_bits=24, min_rate=1e-4
    )
    false_positive_rates = bloom_filters.false_positive_rates()
    estimates = language.estimate_match_rates(
        pa.array(texts), bloom_filters.cells, false_positive_rates
    )
    assert estimates == pytest.approx(np.array(expected_rates), abs=1e-6)
    predictions = language.identify_language(
        documents(spark, enumerate(texts)), bloom_filters
    )
    expected_langs = [
        list(counts)[index] for index in np.argmax(expected_rates, axis=1)
    ]
    assert collect_sorted(predictions, "doc_id", "lang_pred") == list(
        enumerate(expected_langs)
    )


def test_identifies_language_of_unseen_texts(spark, filters):
    assert filters.languages == ["de", "el", "en"]
    langs = list(SYLLABLES) * 9
    rows = [
        (i, generate_text(-i - 99, 5, lang).title(), lang)
        for i, lang in enumerate(langs)
    ]
    for row in language.identify_language(documents(spark, rows), filters).collect():
        assert row.lang_pred == row.lang
        assert 0.6 < row.score <= 1


def test_long_text_is_scored_without_truncation(spark, filters):
    text = generate_text(1, 150_000, "en") + generate_text(2, 300_000, "de")
    assert (
        language.identify_language(documents(spark, [(1, text)]), filters)
        .first()
        .lang_pred
        == "de"
    )


def test_handles_edge_case_rows(spark, filters):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "a"), (None, "€ — …")]
    predictions = language.identify_language(
        add_conflicting_columns(documents(spark, rows)), filters
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (filters.languages if has_letters else ["und"])
        assert 0 <= row.score <= has_letters
        assert row.verdict == row["dotted.name"] == "mine"


def test_match_rates_are_corrected_for_false_positives(spark):
    undersized_filters = language.fit_language_filters(
        documents(spark, LABELLED_DOCUMENTS), cell_bits=12
    )
    false_positive_rates = undersized_filters.false_positive_rates()
    unknown_lang_texts = pa.array(
        ["".join(random.Random(1).choices("bjmqxбгджзлпфцчшщыэюя", k=50_000))]
    )
    uncorrected_rates = language.estimate_match_rates(
        unknown_lang_texts, undersized_filters.cells, np.zeros(3)
    )
    assert false_positive_rates.min() > 0.05
    assert uncorrected_rates[0] == pytest.approx(false_positive_rates, abs=0.05)
    assert (
        language.estimate_match_rates(
            unknown_lang_texts, undersized_filters.cells, false_positive_rates
        ).max()
        < 0.06
    )


def test_supports_more_than_eight_languages(spark):
    rows = [
        (i, f"{letter * 6} " * 5, f"lang-{letter}")
        for i, letter in enumerate("abcdefghijk")
    ]
    docs = documents(spark, rows)
    predictions = language.identify_language(docs, language.fit_language_filters(docs))
    assert collect_sorted(predictions, "lang_pred", "score") == [
        (lang, 1.0) for _, _, lang in rows
    ]


def test_ties_resolve_to_first_language(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert (
        collect_sorted(
            language.identify_language(docs, language.fit_language_filters(docs)),
            "lang_pred",
        )
        == [("a",)] * 2
    )


def test_handles_empty_training_set_and_empty_input(spark, filters):
    empty_filters = language.fit_language_filters(documents(spark, []))
    predictions = language.identify_language(
        documents(spark, [(1, "words")]), empty_filters
    )
    assert collect_sorted(predictions, "lang_pred", "score") == [("und", 0.0)]
    assert language.identify_language(documents(spark, []), filters).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {
        doc_id
        for doc_id, _, _ in LABELLED_DOCUMENTS
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    rows = [
        (i, text, "leak" if i in held_out_ids else lang)
        for i, text, lang in LABELLED_DOCUMENTS
    ]
    result = queries.predicted_languages(spark, write_table(tmp_path, rows))
    expected = [(i, i in held_out_ids, lang) for i, _, lang in LABELLED_DOCUMENTS]
    assert collect_sorted(result, "doc_id", "held_out", "lang_pred") == expected


def test_held_out_accuracy(spark, sample_data):
    true_labels = {
        row["doc_id"]: row["lang"] for row in load_sample_documents(sample_data)
    }
    held_out_rows = (
        queries.predicted_languages(spark, sample_data).filter("held_out").collect()
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out_rows])
        > 0.97
    )
