"""Near-duplicate document clustering with SimHash fingerprints and pivot distance tables.

Each distinct fingerprint gets a vector of Hamming distances to fixed reference fingerprints, the
*pivots*. By the triangle inequality, the largest difference between two vectors is a lower bound on
the distance between their fingerprints. Candidates are pruned on that bound before verification.

The same table provides blocking keys, which avoid a quadratic all-pairs comparison. Pivots come in
families whose members differ only within the family's bit block. If two fingerprints agree in that
block, their distances to the whole family differ by a constant, so they have the same *signature*
for it. Near duplicates differ in at most ``max_distance`` blocks, so grouping rows by the
signatures of every combination of ``KEY_FAMILIES`` families produces no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, to_json, xxhash64

from ascentry.llm.batches import RaggedArray, map_texts, sizes_to_offsets
from ascentry.llm.columns import pack_passthrough_columns
from ascentry.llm.simhash import (
    FINGERPRINT_BITS,
    TILE_ROWS,
    Pairs,
    block_masks,
    compare_in_tiles,
    split_words,
    compute_simhash,
)
from ascentry.operators.components import connected_components
from ascentry.sources.scratch import materialize

SHINGLE_SEED = 42
PIVOTS_PER_FAMILY = 10
KEY_FAMILIES = 3
# Lowercases A-Z and maps ASCII whitespace to a space.
BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(b"\t\n\v\f\r", b"     ").lower(), np.uint8
)


def shingle_fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Repeated shingles count every time. A text shorter than ``shingle_words`` forms one shingle,
    and one that is null or has no words has fingerprint 0.
    """
    return map_texts(text, partial(_fingerprint_texts, shingle_words), "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts therefore form one cluster.
    Duplicate rows are preserved, ``component_id`` is null only if all ids in the cluster are, and
    other columns are ignored. Long texts are not truncated, tied SimHash bits are 0, and empty
    input gives empty output.
    """
    members, labels = _cluster_documents(docs, shingle_words, max_distance, tile_rows)
    # Both sides are materialized, so Spark can split the skewed partition of a hot fingerprint.
    labeled = members.join(labels, "fingerprint")
    return labeled.selectExpr(
        "member.doc_id", "fingerprint", "head.doc_id as component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per cluster, unchanged: the one with the smallest ``doc_id``.

    Ties are broken by text hash and then by the other columns, so exact duplicates are kept once.
    Null ids sort last. Null and empty texts form one cluster, and long texts are not truncated.
    Other columns pass through regardless of their names, and empty input gives empty output.
    """
    _, labels = _cluster_documents(docs, shingle_words, max_distance, TILE_ROWS)
    # A plain string key lets the join and the window share a single shuffle of the texts.
    canonical_keys = labels.select(to_json("head").alias("member")).distinct()
    keyed_docs = docs.select(
        to_json(_member_key()).alias("member"), pack_passthrough_columns(docs)
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("member").orderBy(tiebreaker))
    canonical_docs = keyed_docs.join(canonical_keys, "member", "left_semi")
    return (
        canonical_docs.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def build_similarity_edges(
    distinct_fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full similarity graph."""
    pivots = choose_pivots(max_distance + KEY_FAMILIES)
    entries = distinct_fingerprints.select("fingerprint").mapInArrow(
        partial(_key_by_pivot_signature, pivots),
        "table int, key long, fingerprint long",
    )
    find_edges = partial(_tile_spanning_forest, pivots, max_distance)
    edges = compare_in_tiles(
        entries, distinct_fingerprints.count(), find_edges, "a long, b long", tile_rows
    )
    return edges.distinct()


def choose_pivots(n_families: int) -> np.ndarray:
    """Return deterministic pseudo-random pivots, one row per family."""
    if not KEY_FAMILIES <= n_families <= FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must lie between 0 and {FINGERPRINT_BITS - KEY_FAMILIES}"
        )
    masks = np.array(block_masks(n_families), np.uint64)[:, None]
    random_bits = _pseudo_random_matrix("pivot", n_families, PIVOTS_PER_FAMILY)
    return random_bits[:, :1] & ~masks | random_bits & masks


def pivot_distances(fingerprints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each fingerprint (row) to each pivot (column)."""
    return np.bitwise_count(
        fingerprints.view(np.uint64)[:, None] ^ pivots.ravel()
    ).view(np.int8)


def _member_key() -> Column:
    """Build a key that identifies and orders documents, even with null or duplicate ids."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    ).alias("member")


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Map each ``member`` to its fingerprint, and each fingerprint to its cluster's ``head``.

    The ``head`` is the smallest member key in the cluster.
    """
    members = materialize(
        docs.select(
            _member_key(),
            shingle_fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    # Deduplicate fingerprints so that exact copies enter the search only once.
    distinct_fingerprints = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    components = connected_components(
        build_similarity_edges(distinct_fingerprints, max_distance, tile_rows)
    )
    components = components.withColumnRenamed("node", "fingerprint")
    canonical = components.join(distinct_fingerprints, "fingerprint").groupBy(
        "component"
    )
    canonical = components.join(
        materialize(canonical.agg(F.min("first").alias("head"))), "component"
    )
    labels = distinct_fingerprints.join(canonical, "fingerprint", "left")
    labels = labels.select("fingerprint", coalesce("head", "first").alias("head"))
    return members, materialize(labels)


def _fingerprint_texts(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, doc_offsets = split_words(
        RaggedArray.from_bytes(texts), BYTE_NORMALIZATION_TABLE
    )
    n_words = np.diff(doc_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    doc_indices = np.repeat(np.arange(len(texts)), n_shingles)
    first_word = (
        np.arange(len(doc_indices))
        + (doc_offsets - sizes_to_offsets(n_shingles))[doc_indices]
    )
    starts = words.offsets[first_word]
    ends = (
        words.offsets[
            np.minimum(first_word + shingle_words, doc_offsets[doc_indices + 1])
        ]
        - 1
    )
    data = words.values.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(data[start:end], SHINGLE_SEED)
        for start, end in zip(starts.data, ends.data)
    )
    return compute_simhash(
        np.fromiter(hashes, np.uint64, len(doc_indices)), doc_indices, len(texts)
    )


def _pseudo_random_matrix(label: str, n_rows: int, n_columns: int) -> np.ndarray:
    values = [
        xxhash.xxh64_intdigest(label.encode(), seed)
        for seed in range(n_rows * n_columns)
    ]
    return np.array(values, np.uint64).reshape(n_rows, n_columns)


def _key_by_pivot_signature(
    pivots: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    multipliers = _pseudo_random_matrix("shape", *pivots.shape).view(np.int64)
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        distances = pivot_distances(fingerprints, pivots).reshape(-1, *pivots.shape)
        signatures = ((distances - distances[:, :, :1]) * multipliers).sum(axis=2)
        for table_id, families in enumerate(
            combinations(range(len(pivots)), KEY_FAMILIES)
        ):
            keys = signatures[:, families].sum(axis=1)
            table_ids = np.full(len(fingerprints), table_id, np.int32)
            yield pa.record_batch(
                {"table": table_ids, "key": keys, "fingerprint": fingerprints}
            )


def _tile_spanning_forest(
    pivots: np.ndarray, max_distance: int, tile: pa.Table, pairs: Pairs
) -> pa.Table:
    """Reduce a tile's matches to a spanning forest, so dense clusters emit fewer edges than rows."""
    fingerprints = tile["fingerprint"].to_numpy()
    # Recomputing the tile's pivot distances is cheaper than shuffling them.
    distances = pivot_distances(fingerprints, pivots)
    root = np.arange(len(fingerprints))
    for a, b in pairs:
        is_disconnected = root[a] != root[b]
        a, b = a[is_disconnected], b[is_disconnected]
        is_candidate = np.abs(distances[a] - distances[b]).max(axis=1) <= max_distance
        a, b = a[is_candidate], b[is_candidate]
        is_match = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= max_distance
        )
        a, b = a[is_match], b[is_match]
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
    return pa.table({"a": fingerprints[root], "b": fingerprints}).filter(
        fingerprints[root] != fingerprints
    )
