"""Word splitting, SimHash and tiled comparison, shared by fingerprinting and near-deduplication."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from ascentry.llm.batches import RaggedArray, sum_bits_by_group
from ascentry.sources.scratch import materialize

FINGERPRINT_BITS = 64
TILE_ROWS = 8192

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), 16, "0")


def block_masks(num_blocks: int) -> list[int]:
    """Return bitmasks that split a fingerprint into contiguous blocks of nearly equal width."""
    return [
        (1 << FINGERPRINT_BITS * (i + 1) // num_blocks)
        - (1 << FINGERPRINT_BITS * i // num_blocks)
        for i in range(num_blocks)
    ]


def split_words(
    texts: RaggedArray, translation_table: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return all words, each with one trailing space, and each text's offsets into those words.

    ``translation_table`` maps every byte to its replacement. Bytes mapped to a space are delimiters.
    """
    data = np.insert(translation_table[texts.values], texts.offsets[1:], 0x20)
    keep_mask = data != 0x20
    keep_mask[1:] |= data[:-1] != 0x20
    text_offsets = texts.offsets + np.arange(len(texts) + 1)
    text_offsets -= np.searchsorted(np.flatnonzero(~keep_mask), text_offsets)
    data = data[keep_mask]
    word_offsets = np.append(0, np.flatnonzero(data == 0x20) + 1)
    return RaggedArray(data, word_offsets), np.searchsorted(word_offsets, text_offsets)


def compute_simhash(
    hashes: np.ndarray,
    row_indices: np.ndarray,
    num_rows: int,
    weights: np.ndarray | None = None,
) -> pa.Array:
    """Compute each row's SimHash, setting the bits that are 1 in a weighted majority of its hashes."""
    hash_bytes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    one_counts = sum_bits_by_group(hash_bytes, row_indices, num_rows, weights)
    zero_counts = np.bincount(row_indices, weights, num_rows)[:, None] - one_counts
    return pa.array(
        np.packbits(one_counts > zero_counts, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def compare_in_tiles(
    entries: DataFrame,
    num_fingerprints: int,
    compare_fn: Callable[[pa.Table, Pairs], pa.Table],
    schema: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Pass each pair of entries with the same ``table`` and ``key`` to ``compare_fn`` exactly once.

    Each table contains ``num_fingerprints`` distinct ``fingerprint`` values. Keys are hashed into
    bins that average half a tile. A bin larger than ``tile_rows`` is salted into strips, and each
    pair of strips forms its own tile, so no task has to load all rows of a hot key. Pairs are never
    materialized as Spark rows: ``compare_fn`` receives a tile and batches of row index pairs, each
    batch smaller than the tile's row count.
    """
    binned = entries.withColumn(
        "bin", pmod(xxhash64("key"), 2 * num_fingerprints // tile_rows + 1)
    )
    strip_counts = binned.groupBy("table", "bin").agg(
        ceil(count("*") / tile_rows).alias("strips")
    )
    num_strips = coalesce("strips", lit(1))
    tiled = (
        binned.join(
            materialize(strip_counts.filter("strips > 1")), ["table", "bin"], "left"
        )
        .withColumn("strip", pmod(xxhash64("fingerprint", "table"), num_strips))
        .withColumn("other", explode(sequence(lit(0), num_strips - 1)))
        .withColumn(
            "tile", least("strip", "other") * num_strips + greatest("strip", "other")
        )
        .withColumn("side", signum(col("strip") - col("other")).cast("byte"))
        .drop("strips", "strip", "other")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare_fn(
            tile, _candidate_pairs(tile["key"].to_numpy(), tile["side"].to_numpy())
        )

    return tiled.groupBy("table", "bin", "tile").applyInArrow(compare_tile, schema)


def _candidate_pairs(keys: np.ndarray, sides: np.ndarray) -> Pairs:
    """Yield index pairs with equal keys: across the two strips, or within a single-strip tile."""
    order = np.argsort(keys)
    keys, left = keys[order], np.arange(len(keys))
    for offset in range(1, len(keys)):
        left = left[left + offset < len(keys)]
        left = left[keys[left] == keys[left + offset]]
        if not len(left):
            return
        a, b = order[left], order[left + offset]
        is_candidate = sides[a] + sides[b] == 0
        yield a[is_candidate], b[is_candidate]
