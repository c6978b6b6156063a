"""Weighted SimHash fingerprints and near-duplicate search by Hamming distance.

The search uses permuted block tables (Manku, Jain and Das Sarma, 2007). Fingerprints that differ
in at most ``radius`` bits match in all but ``radius`` of their blocks. Each combination of that
many matching blocks gets a table that permutes them to the front, so near-duplicate fingerprints
share a prefix in at least one table.
"""

from collections.abc import Callable
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    when,
)

from ascentry.llm.batches import RaggedArray, as_list, map_texts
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
from ascentry.sources.scratch import materialize

FULL_WEIGHT_BYTES = 12
# Shuffling one table entry costs about as much as this many comparisons.
COMPARISONS_PER_ENTRY = 32
# Non-alphanumeric ASCII characters are term delimiters.
BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8
)


def fingerprint(text: Column | str = "text") -> Column:
    """Compute the 64-bit SimHash of the full text, independently of any other row.

    Terms are lowercased words without ASCII punctuation. A term's weight is ``1 + ln(count)`` times
    its length, capped at ``FULL_WEIGHT_BYTES``. Length is a proxy for rarity, which keeps
    fingerprints comparable across corpora. Tied bits resolve to 0, and text that is null or has no
    terms gets fingerprint 0.
    """
    return map_texts(text, _fingerprint_texts, "long")


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching bits in two fingerprints, about 0.5 for unrelated texts."""
    left, right = (col(c) if isinstance(c, str) else c for c in (left, right))
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def find_near_pairs(
    df: DataFrame,
    radius: int = 3,
    key_blocks: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``a < b`` within ``radius``, with their Hamming ``distance``.

    Null fingerprints are ignored, duplicates count once, and empty input returns no pairs. Raising
    ``key_blocks`` creates more tables with longer prefixes; like ``tile_rows``, it affects the cost
    but not the result. By default it is chosen from the number of distinct fingerprints.
    """

    def collect_pairs(masks: list[int], tile: pa.Table, candidates: Pairs) -> pa.Table:
        values = tile["fingerprint"].to_numpy()
        matches = [
            values[np.c_[a, b]]
            for a, b in _filter_near_pairs(masks, radius, tile, candidates)
        ]
        sorted_pairs = np.sort(
            np.vstack([np.empty((0, 2), np.int64), *matches]), axis=1
        )
        return pa.table({"a": sorted_pairs[:, 0], "b": sorted_pairs[:, 1]})

    pairs_df = _search_prefix_tables(
        _count_by_fingerprint(df),
        radius,
        key_blocks,
        tile_rows,
        collect_pairs,
        "a long, b long",
    )
    return pairs_df.withColumn("distance", bit_count(col("a").bitwiseXOR(col("b"))))


def count_near_duplicates(
    df: DataFrame,
    radius: int = 3,
    key_blocks: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add ``n_near``, the number of other rows whose ``fingerprint`` is within ``radius``.

    Exact duplicates are included, and the count is null for a null fingerprint. An existing
    ``n_near`` column is overwritten. All rows are preserved. ``df`` is scanned twice.
    """

    def count_neighbors(
        masks: list[int], tile: pa.Table, candidates: Pairs
    ) -> pa.Table:
        row_counts = tile["n"].to_numpy()
        neighbor_counts = np.zeros(len(tile), np.int64)
        for a, b in _filter_near_pairs(masks, radius, tile, candidates):
            neighbor_counts[a] += row_counts[b]
            neighbor_counts[b] += row_counts[a]
        return pa.table(
            {"fingerprint": tile["fingerprint"], "n": neighbor_counts}
        ).filter(neighbor_counts > 0)

    counts_df = _count_by_fingerprint(df)
    neighbors_df = _search_prefix_tables(
        counts_df,
        radius,
        key_blocks,
        tile_rows,
        count_neighbors,
        "fingerprint long, n long",
    )
    totals_df = (
        counts_df.union(neighbors_df)
        .groupBy("fingerprint")
        .agg((F.sum("n") - 1).alias("n"))
    )
    n_near = when(col("fingerprint").isNotNull(), coalesce("n", lit(0)))
    return (
        df.select(pack_passthrough_columns(df, ["n_near"]), "fingerprint")
        .join(materialize(totals_df.filter("n > 0")), "fingerprint", "left")
        .select("row.*", n_near.alias("n_near"))
    )


def choose_key_blocks(n_fingerprints: int, radius: int) -> int:
    """Return the cheapest number of prefix blocks, trading table count against key collisions."""

    def estimate_cost(key_blocks: int) -> float:
        collisions_per_key = n_fingerprints / 2 ** (
            FINGERPRINT_BITS * key_blocks // (radius + key_blocks)
        )
        return comb(radius + key_blocks, radius) * (
            COMPARISONS_PER_ENTRY + collisions_per_key
        )

    return min(range(1, FINGERPRINT_BITS - radius + 1), key=estimate_cost)


def _fingerprint_texts(texts: pa.Array) -> pa.Array:
    words, text_offsets = split_words(
        RaggedArray.from_bytes(pc.utf8_lower(texts)), BYTE_NORMALIZATION_TABLE
    )
    encoded = words.to_bytes().dictionary_encode()
    terms = pc.binary_slice(encoded.dictionary, 0, -1)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, as_list(terms)), np.uint64, len(terms)
    )
    term_lengths = np.minimum(pc.binary_length(terms).to_numpy(), FULL_WEIGHT_BYTES)
    occurrences = RaggedArray(encoded.indices.to_numpy(), text_offsets)
    row_term_keys, counts = np.unique(
        occurrences.owners() << 32 | occurrences.values, return_counts=True
    )
    row_indices = row_term_keys >> 32
    term_ids = row_term_keys & 0xFFFFFFFF
    # Integer weights sum exactly, so the result does not depend on term order within a batch.
    weights = np.rint(16 * (1 + np.log(counts))) * term_lengths[term_ids]
    return compute_simhash(hashes[term_ids], row_indices, len(texts), weights)


def _count_by_fingerprint(df: DataFrame) -> DataFrame:
    non_null_df = df.select("fingerprint").dropna()
    return materialize(non_null_df.groupBy("fingerprint").agg(count("*").alias("n")))


def _search_prefix_tables(
    counts_df: DataFrame,
    radius: int,
    key_blocks: int | None,
    tile_rows: int,
    compare: Callable[[list[int], pa.Table, Pairs], pa.Table],
    schema: str,
) -> DataFrame:
    if (
        radius < 0
        or not 1
        <= (1 if key_blocks is None else key_blocks)
        <= FINGERPRINT_BITS - radius
    ):
        raise ValueError(
            f"radius and key_blocks must make between 1 and {FINGERPRINT_BITS} blocks"
        )
    n_fingerprints = counts_df.count()
    key_blocks = key_blocks or choose_key_blocks(n_fingerprints, radius)
    tables = list(combinations(block_masks(radius + key_blocks), key_blocks))
    prefixes = array(
        *[_permuted_prefix(col("fingerprint"), blocks) for blocks in tables]
    )
    entries_df = counts_df.select("*", posexplode(prefixes).alias("table", "key"))
    compare = partial(compare, [sum(blocks) for blocks in tables])
    return compare_in_tiles(entries_df, n_fingerprints, compare, schema, tile_rows)


def _permuted_prefix(value: Column, blocks: tuple[int, ...]) -> Column:
    """Return the leading bits of a fingerprint after permuting the given blocks to the front."""
    prefix = lit(0).cast("long")
    for mask in blocks:
        left_aligned = shiftleft(value, FINGERPRINT_BITS - mask.bit_length())
        block = shiftrightunsigned(left_aligned, FINGERPRINT_BITS - mask.bit_count())
        prefix = shiftleft(prefix, mask.bit_count()).bitwiseOR(block)
    return prefix


def _filter_near_pairs(
    masks: list[int], radius: int, tile: pa.Table, candidates: Pairs
) -> Pairs:
    """Yield the candidate pairs within ``radius``, skipping those matched by an earlier table."""
    values = tile["fingerprint"].to_numpy().view(np.uint64)
    earlier_masks = np.array(masks[: tile["table"][0].as_py()], np.uint64)
    for a, b in candidates:
        diff_bits = values[a] ^ values[b]
        matches = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        new_matches = matches[(diff_bits[matches, None] & earlier_masks).all(axis=1)]
        yield a[new_matches], b[new_matches]
