"""Tests for grouping spelling variants. All misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit, sequence

from ascentry.llm import pivotal_grams, spelling
from ascentry.llm.pivotal_grams import CROWDED
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted, create_df


def reference_near_words(words):
    """Map each word to the words one edit away by trying every deletion and substitution."""
    neighbours = {word: set() for word in words}
    letters = ["", *set("".join(words))]
    for word in words:
        for position in range(len(word)):
            head, tail = word[:position], word[position + 1 :]
            for other in neighbours.keys() & {
                head + letter + tail for letter in letters
            } - {word}:
                neighbours[word].add(other)
                neighbours[other].add(word)
    return neighbours


def reference_groups(occurrences, min_length=7, min_count=2, ratio=10):
    counts = Counter(word for word in occurrences if len(word) >= min_length)
    counts = {word: n for word, n in counts.items() if n >= min_count}
    neighbours = reference_near_words(counts)
    parents = {}
    for word, n in counts.items():
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=word
        )
        parents[word] = best if counts[best] >= ratio * n else None

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return sorted(
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    )


def reference_words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    ]


def find_near_words(spark, words, split_threshold=CROWDED):
    df = add_conflicting_columns(
        create_df(spark, [(word,) for word in words], "word string")
    )
    pairs_df = pivotal_grams.find_one_edit_pairs(
        df.repartition(3), split_threshold
    ).select("a.word", "b.word")
    return {tuple(sorted(pair)) for pair in pairs_df.collect()}


def group(spark, counts, **options):
    counts_df = create_df(spark, counts.items(), "word string, times int")
    occurrences_df = counts_df.select("word", explode(sequence(lit(1), "times")))
    return collect_sorted(
        spelling.group_variants(add_conflicting_columns(occurrences_df), **options)
    )


@given(st.data(), st.integers(2, 4))
def test_pivots_are_minimum_weight_non_overlapping_grams(data, num_pivots):
    size = 2 * num_pivots - 1
    grams = st.dictionaries(
        st.integers(0, 9), st.integers(1, 9), min_size=size, max_size=size
    )
    weights = dict(sorted(data.draw(grams).items()))
    arrays = np.array([list(weights)]), np.array([list(weights.values())])
    chosen = tuple(pivotal_grams.choose_pivots(*arrays, num_pivots)[0])
    totals = {
        choice: sum(weights[position] for position in choice)
        for choice in combinations(weights, num_pivots)
        if all(right - left >= 2 for left, right in pairwise(choice))
    }
    assert totals[chosen] == min(totals.values())


@pytest.mark.parametrize("crowded", [CROWDED, 3, 0])
def test_finds_all_pairs_regardless_of_split_threshold(spark, crowded):
    rng = random.Random(1)
    words = [
        "".join(letters) for n in range(4, 10) for letters in product("ab", repeat=n)
    ]
    words += [
        "".join(rng.choices("abcé😀ĀȀ", k=rng.randint(5, 40))) for _ in range(200)
    ]
    for _ in range(3000):
        word = rng.choice(words[-400:])
        position = rng.randint(0, len(word))
        words.append(
            word[:position]
            + rng.choice(["", *"abé😀"])
            + word[position + rng.randint(0, 1) :]
        )
    neighbours = reference_near_words({word for word in words if len(word) >= 4})
    expected = {
        (word, other)
        for word in neighbours
        for other in neighbours[word]
        if word < other
    }
    assert find_near_words(spark, {*words, "aba", "", None}, crowded) == expected


def test_splitting_skewed_posting_list_avoids_quadratic_self_join(spark, monkeypatch):
    original_split = pivotal_grams._split
    join_inputs = []

    def spy_split(entries, skewed_lists):
        join_inputs.append(original_split(entries, skewed_lists))
        return join_inputs[-1]

    def count_pairs(split_threshold):
        pairs = find_near_words(spark, words, split_threshold)
        return len(pairs), join_inputs.pop().join(join_inputs.pop(), "list").count()

    # Every word starts with its rarest grams, so all first pivots share one posting list.
    rng = random.Random(2)
    words = {"wxyz" + "".join(rng.choices("ab", k=16)) for _ in range(3000)}
    monkeypatch.setattr(pivotal_grams, "_split", spy_split)
    (matches, candidates), (unsplit_matches, unsplit_candidates) = count_pairs(
        CROWDED
    ), count_pairs(10**9)
    assert matches == unsplit_matches > 0
    assert unsplit_candidates >= len(words) ** 2 and candidates < 100 * len(words)


def test_parent_form_requires_ten_times_the_count_and_resolves_to_root(spark):
    counts = {
        "necessary": 20_000,
        "neccessary": 2000,
        "neccesary": 200,
        "neccesery": 20,
    }
    counts |= {
        "necceseri": 2,
        "necessarx": 2001,
        "necessari": 1,
        "cessar": 50,
        "cessary": 2,
    }
    assert group(spark, counts) == [
        ("cessary", None, "cessary", 2, 0, None),
        ("neccesary", "neccessary", "necessary", 200, 2, 2000),
        ("necceseri", "neccesery", "necessary", 2, 1, 20),
        ("neccesery", "neccesary", "necessary", 20, 2, 200),
        ("neccessary", "necessary", "necessary", 2000, 2, 20_000),
        ("necessarx", None, "necessarx", 2001, 1, None),
        ("necessary", None, "necessary", 20_000, 2, None),
    ]


def test_ties_are_broken_by_code_point_order(spark):
    counts = {"word😀": 4, "word￿": 4, "worda": 2, None: 9}
    assert group(spark, counts, min_length=4, ratio=2)[0][:3] == (
        "worda",
        *["word￿"] * 2,
    )
    with pytest.raises(ValueError, match="ratio"):
        group(spark, counts, ratio=1)


def test_very_long_words_are_compared_without_truncation(spark):
    words = [
        "ab" * 100_000,
        "ab" * 50_000 + "c" + "ab" * 50_000,
        "ba" * 100_000,
        "x" * 300_000,
    ]
    assert (
        find_near_words(spark, words)
        == find_near_words(spark, words, 0)
        == {tuple(words[:2])}
    )


def test_variant_groups_match_reference_for_edge_case_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-2],
        "ÉCLAIRÉS éclairés Éclairés×2 seven77letters Āabcdefg" * 2,
    ]
    rows = [
        *enumerate([*texts, generate_text(1, 30_000)]),
        *[(None, "Repeated repeatet")] * 2,
    ]
    occurrences_df = spelling.extract_word_occurrences(
        add_conflicting_columns(documents(spark, rows))
    )
    expected = reference_groups(
        word for _, text in rows for word in reference_words(text)
    )
    assert collect_sorted(spelling.group_variants(occurrences_df)) == expected
    assert (
        collect_sorted(
            spelling.group_variants(
                spelling.extract_word_occurrences(documents(spark, []))
            )
        )
        == []
    )
