import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from ascentry.llm import fingerprints, near_dedup, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_documents,
    add_conflicting_columns,
)
from tests.support import collect_sorted, create_df


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def weighted_bit_majority(weighted_hashes):
    votes = [
        sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) for bit in range(64)
    ]
    return to_signed_int64(sum(1 << bit for bit in range(64) if votes[bit] > 0))


def term_fingerprint(text):
    lowercase_text = "".join(char.lower()[0] for char in text or "")
    term_counts = Counter(re.findall(rb"[0-9a-z\x80-\xff]+", lowercase_text.encode()))
    weights = {
        t: round(16 * (1 + math.log(n))) * min(len(t), 12)
        for t, n in term_counts.items()
    }
    return weighted_bit_majority(
        [(xxhash.xxh64_intdigest(term), w) for term, w in weights.items()]
    )


def shingle_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    ]
    return weighted_bit_majority(
        [(xxhash.xxh64_intdigest(s, 42), w) for s, w in Counter(shingles).items()]
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(values, radius):
    return [
        (a, b)
        for a, b in combinations(sorted(set(values)), 2)
        if distance(a, b) <= radius
    ]


def make_clustered_fingerprints():
    """Generate fingerprints from random walks of up to five bit flips per step, plus one dense cluster."""
    rng, values = random.Random(7), [0, 2**64 - 1, 2**63]
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
            values.append(value)
    values += [
        sum(1 << bit for bit in rng.sample(range(50, 64), 3)) for _ in range(120)
    ]
    return [to_signed_int64(value) for value in values]


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A b C d",
        "a b a b a b",
        generate_text(1, 300),
        generate_text(2, 50) * 9000,
    ]
    result = documents(spark, enumerate(texts)).select(
        "doc_id",
        fingerprints.fingerprint().alias("terms"),
        near_dedup.shingle_fingerprint().alias("three"),
        near_dedup.shingle_fingerprint("text", 5).alias("five"),
    )
    assert collect_sorted(result) == [
        (
            i,
            term_fingerprint(text),
            shingle_fingerprint(text),
            shingle_fingerprint(text, 5),
        )
        for i, text in enumerate(texts)
    ]


def test_similarity_decreases_as_more_text_is_edited(spark):
    text_pairs = [
        (generate_text(i, 400), generate_text(-i - 1, 400)) for i in range(20)
    ]
    rows = [
        (prefix_len, a, a[:prefix_len] + b[prefix_len:])
        for a, b in text_pairs
        for prefix_len in (0, 1200, 2200, 9999)
    ]
    similarity = fingerprints.likeness(
        fingerprints.fingerprint("a"), fingerprints.fingerprint("b")
    )
    pairs_df = create_df(spark, rows, "kept int, a string, b string").withColumn(
        "likeness", similarity
    )
    no_overlap, half_overlap, high_overlap, full_overlap = (
        mean for _, mean in collect_sorted(pairs_df.groupBy("kept").avg("likeness"))
    )
    assert no_overlap + 0.05 < half_overlap < high_overlap - 0.05
    assert full_overlap > 0.95


def test_key_prefix_grows_with_corpus_size_to_limit_collisions():
    blocks_by_exponent = {
        n: fingerprints.choose_key_blocks(10**n, radius=3) for n in (0, 5, 8, 11, 13)
    }
    assert blocks_by_exponent == {0: 1, 5: 1, 8: 2, 11: 3, 13: 5}
    assert all(
        10**n < 32 * 2 ** (64 * blocks // (blocks + 3))
        for n, blocks in blocks_by_exponent.items()
    )


@pytest.mark.parametrize(
    "radius, key_blocks, tile_rows",
    [(3, 2, 8192), (5, 1, 40), (0, 2, 99), (3, None, 8192)],
)
def test_block_tables_find_each_pair_within_radius_exactly_once(
    spark, radius, key_blocks, tile_rows
):
    values = make_clustered_fingerprints()
    fingerprints_df = add_conflicting_columns(
        create_df(spark, [(v,) for v in [*values, None]], "fingerprint long")
    )
    pairs_df = fingerprints.find_near_pairs(
        fingerprints_df, radius, key_blocks, tile_rows
    )
    assert collect_sorted(pairs_df) == [
        (a, b, distance(a, b)) for a, b in find_pairs_within_radius(values, radius)
    ]

    counts_df = fingerprints.count_near_duplicates(
        fingerprints_df, radius, key_blocks, tile_rows
    )
    expected = [
        (v, sum(distance(v, w) <= radius for w in values) - 1, "mine") for v in values
    ]
    assert collect_sorted(counts_df, "fingerprint", "n_near", "n") == collect_sorted(
        [*expected, (None, None, "mine")]
    )


def test_pivot_distances_lower_bound_hamming_distance_and_prune_distant_pairs():
    values = np.array(make_clustered_fingerprints()[:200])
    pivot_distances = near_dedup.pivot_distances(values, near_dedup.choose_pivots(6))
    lower_bounds = np.abs(pivot_distances[:, None] - pivot_distances).max(axis=2)
    hamming_distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    assert (lower_bounds <= hamming_distances).all()
    assert (lower_bounds[hamming_distances > 16] > 3).mean() > 0.99


@pytest.mark.parametrize(
    ("radius", "tile_rows"), [(3, 8192), (3, 60), (1, 8192), (4, 8192)]
)
def test_similarity_edges_give_same_components_as_brute_force(spark, radius, tile_rows):
    values = set(make_clustered_fingerprints())
    distinct_df = create_df(spark, [(value,) for value in values], "fingerprint long")
    edges = collect_sorted(
        near_dedup.build_similarity_edges(distinct_df, radius, tile_rows)
    )
    assert reference_components(values, edges) == reference_components(
        values, find_pairs_within_radius(values, radius)
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 3000)
    rows = [
        (9, text),
        (3, text.upper()),
        (7, text + " tail"),
        (None, text),
        (5, None),
        (4, " "),
    ]
    rows += [
        (8, other_text),
        (8, other_text),
        (8, "same id, other text"),
        (None, "only this one"),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    assert collect_sorted(
        near_dedup.near_duplicate_groups(docs), "doc_id", "component_id"
    ) == collect_sorted(
        [(9, 3), (3, 3), (7, 3), (None, 3), (5, 4), (4, 4), *[(8, 8)] * 3, (None, None)]
    )
    deduplicated_df = near_dedup.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == collect_sorted(
        [rows[1], rows[5], *rows[7:]]
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert near_dedup.near_duplicate_groups(docs).collect() == []
    assert near_dedup.drop_near_duplicates(docs).collect() == []
    fingerprints_df = docs.withColumn(
        "fingerprint", fingerprints.fingerprint(col("text"))
    )
    assert (
        fingerprints.count_near_duplicates(fingerprints_df).collect()
        == fingerprints.find_near_pairs(fingerprints_df).collect()
        == []
    )


def test_components_match_reference_on_sample_corpus(spark, sample_data):
    simhash_by_id = {
        r["doc_id"]: shingle_fingerprint(r["text"])
        for r in load_sample_documents(sample_data)
    }
    components = reference_components(
        simhash_by_id.values(), find_pairs_within_radius(simhash_by_id.values(), 3)
    )
    assert collect_sorted(queries.near_duplicate_components(spark, sample_data)) == [
        (
            doc_id,
            f"{value % 2**64:016x}",
            min(i for i, v in simhash_by_id.items() if v in components[value]),
        )
        for doc_id, value in simhash_by_id.items()
    ]
