"""Deduplicate boilerplate lines, such as menus and footers, keeping each in only one document.

Lines are compared by hash rather than by text. Each is reduced to a 128-bit hash, its document and
its position, then range-partitioned and sorted on all three, so even a heavily skewed line is
spread over many tasks. Tasks stream through the sorted rows, keeping a line in the first document
for its hash and dropping it from the rest. The result is joined back to each document as a
run-length encoded *keep bitmap*.

A task processes one bounded batch at a time, and only a batch's first and last hash can span other
batches. For those two it emits the leading documents, and a small aggregation resolves them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    desc_nulls_last,
    flatten,
    get,
    isnull,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ascentry.llm.batches import as_list, split_text_batches
from ascentry.llm.columns import pack_passthrough_columns, let, text_or_empty
from ascentry.sources.scratch import materialize

HASH = ["high", "low"]
PLACE = ["doc_id", "text_hash", "position"]
OCCURRENCES = "high long, low long, doc_id long, text_hash long, position int"


@dataclass(frozen=True)
class LineDedupRule:
    """Defines which lines are boilerplate and which document keeps them.

    A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. A key of at
    least ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept only
    in the document with the largest id, or the smallest if ``keep_largest`` is false. That document
    keeps all of its occurrences.
    """

    min_chars: int = 20
    min_documents: int = 3
    keep_largest: bool = True


def drop_repeated_lines(
    docs_df: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Remove the lines matching ``rule`` from ``text``, and add ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds. Null or empty text counts as one empty line and is unchanged,
    text with all lines removed becomes empty, and long text is processed in full. Rows with the
    same id count as one document, whether or not they are duplicates. Rows with a null id also
    count as one, with the lowest priority. All rows are preserved, existing ``n_lines`` and
    ``n_dropped`` columns are overwritten, and empty input returns an empty DataFrame.
    """
    return apply_bitmaps(docs_df, materialize(build_keep_bitmaps(docs_df, rule)))


def build_keep_bitmaps(
    docs_df: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the ``keep`` bitmap for each text with lines to drop.

    ``keep`` alternates run lengths of kept and dropped lines, and any remaining lines are kept:
    ``[0, 2, 5, 1]`` drops lines 0, 1 and 7. Duplicate rows share one bitmap, and texts with nothing
    to drop have none. See ``drop_repeated_lines`` for edge cases.
    """
    texts_df = docs_df.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    # Materialize first: range partitioning samples its input, which would hash every line twice.
    lines_df = materialize(
        texts_df.mapInArrow(partial(_hash_lines, rule.min_chars), OCCURRENCES)
    )
    doc_order = desc_nulls_last if rule.keep_largest else asc_nulls_last
    sort_columns = [*HASH, doc_order("doc_id"), "position", "text_hash"]
    sorted_df = lines_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    flag_duplicates = partial(_stream_occurrences, rule.min_documents)
    flagged_df = materialize(
        sorted_df.mapInArrow(
            flag_duplicates, f"{OCCURRENCES}, open boolean, leads boolean"
        )
    )

    resolved_df = flagged_df.filter("not open").select(PLACE)
    dropped_by_doc = resolved_df.union(
        _resolve_cross_batch_duplicates(flagged_df.filter("open"), rule)
    ).groupBy("doc_id", "text_hash")
    positions_df = dropped_by_doc.agg(
        sort_array(collect_set("position")).alias("dropped")
    )
    return positions_df.select(
        "doc_id", "text_hash", _run_lengths(col("dropped")).alias("keep")
    )


def apply_bitmaps(docs_df: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Filter the lines of each ``text`` by its bitmap, and add ``n_lines`` and ``n_dropped``.

    Text is left as is if it has no bitmap or has changed since its bitmap was built. The texts are
    shuffled once, unless the bitmaps are small enough for a broadcast join. See
    ``drop_repeated_lines`` for edge cases.
    """

    def build_join_key(text_hash: Column) -> Column:
        # Wrapping the id in a struct makes the join null-safe.
        key = struct(
            col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
        )
        return key.alias("key")

    keyed_df = docs_df.select(
        pack_passthrough_columns(docs_df, ["n_lines", "n_dropped"]),
        build_join_key(xxhash64("text")),
    )
    joined_df = keyed_df.join(
        bitmaps_df.select(build_join_key(col("text_hash")), "keep"), "key", "left"
    )
    text = col("row.text")
    lines = split(text_or_empty("row.text"), "\n")
    keep_mask = flatten(
        transform("keep", lambda count, i: array_repeat(i % 2 == 0, count))
    )
    kept_lines = let(
        keep_mask,
        lambda mask: F.filter(lines, lambda _, i: ~get(mask, i).eqNullSafe(False)),
    )
    deduped_text = when(isnull("keep") | text.isNull(), text).otherwise(
        array_join(kept_lines, "\n")
    )
    result_df = joined_df.select(
        col("row").withField("text", deduped_text).alias("row"),
        size(lines).cast("long").alias("n_lines"),
        zeroifnull(array_size(array_remove(keep_mask, True)))
        .cast("long")
        .alias("n_dropped"),
    )
    return result_df.select("row.*", "n_lines", "n_dropped")


def _hash_lines(
    min_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"].fill_null("")), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        digests = map(
            xxhash.xxh3_128_digest,
            as_list(keys.take(eligible_indices).cast(pa.binary())),
        )
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        row_indices = lines.value_parent_indices().to_numpy()[eligible_indices]
        doc_columns = {
            name: batch[name].take(row_indices) for name in ("doc_id", "text_hash")
        }
        positions = (eligible_indices - lines.offsets.to_numpy()[row_indices]).astype(
            np.int32
        )
        yield pa.record_batch(
            {"high": high, "low": low, **doc_columns, "position": positions}
        )


def _stream_occurrences(
    min_documents: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the sorted lines to drop, plus those whose hash is at a batch boundary (``open``).

    ``leads`` flags the first occurrence in each of a hash's first ``min_documents`` documents
    within the batch.
    """
    for batch in filter(len, batches):
        doc_ids = batch["doc_id"]
        is_new_hash = _run_start_mask(batch["high"]) | _run_start_mask(batch["low"])
        is_new_doc = (
            is_new_hash
            | _run_start_mask(doc_ids.fill_null(0))
            | _run_start_mask(doc_ids.is_null())
        )
        hash_starts = np.flatnonzero(is_new_hash)
        hash_index = np.cumsum(is_new_hash) - 1
        doc_rank = np.cumsum(is_new_doc)
        doc_rank -= doc_rank[hash_starts][hash_index]
        is_frequent = (
            np.add.reduceat(is_new_doc, hash_starts)[hash_index] >= min_documents
        )
        is_boundary = (hash_index == 0) | (hash_index == hash_index[-1])
        is_leading = is_new_doc & (doc_rank < min_documents)
        flagged = batch.append_column("open", pa.array(is_boundary))
        flagged = flagged.append_column("leads", pa.array(is_leading))
        yield flagged.filter(is_boundary | is_frequent & (doc_rank > 0))


def _run_start_mask(column: pa.Array) -> np.ndarray:
    values = column.to_numpy(zero_copy_only=False)
    return np.append(True, values[1:] != values[:-1])


def _resolve_cross_batch_duplicates(
    boundary_df: DataFrame, rule: LineDedupRule
) -> DataFrame:
    """Return the locations of the lines to drop, for hashes that may span batches."""
    leading_docs_df = boundary_df.filter("leads").select(*HASH, "doc_id").distinct()
    canonical_doc_id = (F.max if rule.keep_largest else F.min)("doc_id").alias("keeper")
    hash_stats_df = leading_docs_df.groupBy(HASH).agg(
        F.count("*").alias("documents"), canonical_doc_id
    )
    frequent_df = materialize(
        hash_stats_df.filter(col("documents") >= rule.min_documents)
    )
    return (
        boundary_df.join(frequent_df, HASH)
        .filter("not doc_id <=> keeper")
        .select(PLACE)
    )


def _run_lengths(dropped_positions: Column) -> Column:
    """Convert sorted positions of dropped lines to alternating kept and dropped run lengths."""

    def find_run_boundaries(positions: Column) -> Column:
        def get_boundaries_at(position: Column, i: Column) -> Column:
            is_run_start = ~get(positions, i - 1).eqNullSafe(position - 1)
            is_run_end = ~get(positions, i + 1).eqNullSafe(position + 1)
            return array(when(is_run_start, position), when(is_run_end, position + 1))

        return array_compact(flatten(transform(positions, get_boundaries_at)))

    def delta_encode(boundaries: Column) -> Column:
        return transform(
            boundaries, lambda x, i: x - coalesce(get(boundaries, i - 1), lit(0))
        )

    return let(let(dropped_positions, find_run_boundaries), delta_encode)
