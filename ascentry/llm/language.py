"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its characteristic byte n-grams. The filters share their hash
functions and are interleaved, one bit per language in each cell, so ANDing an n-gram's cells gives
a bitmask of all languages that contain it. Hits are counted per text and language and corrected
for expected false positives, and the language with the highest count is predicted.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col

from ascentry.functions.values import evaluate_once
from ascentry.llm.batches import (
    RaggedArray,
    sum_bits_by_group,
    map_texts,
    split_text_batches,
)
from ascentry.llm.columns import pack_passthrough_columns
from ascentry.sources.scratch import materialize

UNDETERMINED_LANGUAGE = "und"
NGRAM_BYTES = (3, 5)
# Odd multipliers, one for each multiply-shift hash function of the filters.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
MAX_MODEL_BYTES = 256 << 20
STEP_BYTES = 1 << 19
# Maps every ASCII byte except lowercase letters to a space.
BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 0x7F or chr(b).islower() else 0x20 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Per-language Bloom filters. Bit ``i`` of the packed mask ``cells[c]`` is ``languages[i]``."""

    languages: list[str]
    cells: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter."""
        fill_ratios = [
            np.mean(self.cells[:, i // 8] >> i % 8 & 1)
            for i in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** len(HASH_MULTIPLIERS)


def fit_language_filters(
    labelled_df: DataFrame,
    cell_bits: int = 20,
    min_rate: float = 5e-6,
    min_ratio: float = 0.2,
) -> LanguageBloomFilters:
    """Fit filters of ``2 ** cell_bits`` cells on all rows with non-null ``text`` and ``lang``.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    ``min_rate``, so a filter holds at most ``1 / min_rate`` n-grams. That frequency must also reach
    ``min_ratio`` of its maximum across languages, which excludes quotations and mislabelled rows.

    Long texts are not truncated and rows are not deduplicated. ``und`` labels and other columns are
    ignored. If there are no labelled rows, the result has no languages.
    """
    training_df = (
        labelled_df.select("lang", "text")
        .dropna()
        .filter(col("lang") != UNDETERMINED_LANGUAGE)
    )
    counts_df = training_df.mapInArrow(_count_grams, "lang string, gram long, n long")
    counts_df = materialize(
        counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals_df = materialize(counts_df.groupBy("lang").agg(F.sum("n").alias("total")))
    mask_bytes = max(1, -(-totals_df.count() // 8))
    if mask_bytes << cell_bits > MAX_MODEL_BYTES:
        raise ValueError("too many languages for filters of this size; lower cell_bits")
    languages = sorted(row.lang for row in totals_df.collect())

    rate = col("n") / col("total")
    frequent_ngrams_df = (
        counts_df.join(broadcast(totals_df), "lang")
        .filter(rate >= min_rate)
        .withColumn("highest", F.max(rate).over(Window.partitionBy("gram")))
        .filter(rate >= min_ratio * col("highest"))
    )
    # Set the bits on the executors, 64 cells per row, so the driver collects only the filters.
    bitmap_words = (
        frequent_ngrams_df.select("lang", "gram")
        .mapInArrow(
            partial(_set_bits, languages, cell_bits),
            "language int, word long, bits long",
        )
        .groupBy("language", "word")
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    cells = np.zeros((1 << cell_bits, mask_bytes), np.uint8)
    for lang_index in range(len(languages)):
        lang_words = bitmap_words.filter(pc.field("language") == lang_index)
        bitmap = np.zeros(len(cells) // 64, "<i8")
        bitmap[lang_words["word"].to_numpy()] = lang_words["bits"].to_numpy()
        cells[:, lang_index // 8] |= (
            np.unpackbits(bitmap.view(np.uint8), bitorder="little") << lang_index % 8
        )
    return LanguageBloomFilters(languages, cells)


def identify_language(docs_df: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, predicted from the full ``text`` column alone.

    The score is the fraction of the text's n-grams found in the language's filter, from 0 to 1.
    Ties go to the first language in code point order. The result is ``und`` with score 0 if the
    text is null or has no letters, or if the filters have no languages. All rows are preserved,
    including duplicates and rows with nulls in other columns. Existing output columns are
    overwritten, and empty input returns an empty DataFrame.
    """
    labels = pa.array([*filters.languages, UNDETERMINED_LANGUAGE])
    false_positive_rates = filters.false_positive_rates()
    broadcast_cells = docs_df.sparkSession.sparkContext.broadcast(filters.cells)

    def predict(texts: pa.Array) -> pa.Array:
        match_rates = np.zeros((len(texts), len(labels)))
        match_rates[:, :-1] = estimate_match_rates(
            texts, broadcast_cells.value, false_positive_rates
        )
        has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        label_indices = np.where(
            has_letters.to_numpy(zero_copy_only=False),
            match_rates.argmax(1),
            len(labels) - 1,
        )
        scores = match_rates[np.arange(len(texts)), label_indices]
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), scores], ["lang_pred", "score"]
        )

    prediction = evaluate_once(
        map_texts("text", predict, "lang_pred string, score double")
    )
    predictions_df = docs_df.select(
        pack_passthrough_columns(docs_df, ["lang_pred", "score"]),
        prediction.alias("verdict"),
    )
    return predictions_df.select("row.*", "verdict.*")


def estimate_match_rates(
    texts: pa.Array, cells: np.ndarray, false_positive_rates: np.ndarray
) -> np.ndarray:
    """Estimate the n-gram match rate per text and language, corrected for false positives."""
    hits = np.zeros((len(texts), 8 * cells.shape[1]))
    ngram_counts = np.zeros(len(texts))
    for ngrams, row_indices in _extract_ngrams(texts):
        masks = np.full((len(ngrams), cells.shape[1]), 0xFF, np.uint8)
        for cell_indices in _hash_to_cells(ngrams, len(cells).bit_length() - 1):
            masks &= cells.take(cell_indices, axis=0)
        hits += sum_bits_by_group(masks, row_indices, len(texts))
        ngram_counts += np.diff(np.searchsorted(row_indices, np.arange(len(texts) + 1)))
    hit_rates = (
        hits[:, : len(false_positive_rates)] / np.maximum(ngram_counts, 1)[:, None]
    )
    return np.clip(
        (hit_rates - false_positive_rates) / np.maximum(1 - false_positive_rates, 1e-9),
        0,
        1,
    )


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of integer-encoded n-grams with their row indices.

    Words are lowercased and delimited by single spaces first.
    """
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    raw = RaggedArray.from_bytes(padded.fill_null(space))
    normalized = BYTE_NORMALIZATION_TABLE[raw.values]
    keep_mask = normalized != 0x20
    keep_mask[1:] |= normalized[:-1] != 0x20
    keep_mask[raw.offsets[:-1]] = True
    offsets = raw.offsets - np.searchsorted(np.flatnonzero(~keep_mask), raw.offsets)
    buffer = np.append(normalized[keep_mask], np.zeros(8, np.uint8))
    windows = np.ndarray(offsets[-1], "<u8", buffer, strides=1)
    for start in range(0, len(windows), STEP_BYTES):
        chunk = windows[start : start + STEP_BYTES]
        row_indices = RaggedArray(
            chunk, np.clip(offsets - start, 0, len(chunk))
        ).owners()
        for size in NGRAM_BYTES:
            cross_row_starts = (offsets[1:, None] - start - np.arange(1, size)).ravel()
            is_valid = np.ones(len(chunk), bool)
            is_valid[
                cross_row_starts[
                    (cross_row_starts >= 0) & (cross_row_starts < len(chunk))
                ]
            ] = False
            yield (chunk & np.uint64((1 << 8 * size) - 1))[is_valid], row_indices[
                is_valid
            ]


def _hash_to_cells(ngrams: np.ndarray, cell_bits: int) -> Iterator[np.ndarray]:
    return (
        (ngrams * np.uint64(m) >> np.uint64(64 - cell_bits)).view(np.int64)
        for m in HASH_MULTIPLIERS
    )


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        for lang in batch["lang"].unique():
            for ngrams, _ in _extract_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                unique_ngrams, counts = np.unique(
                    ngrams.view(np.int64), return_counts=True
                )
                langs = pa.repeat(lang, len(unique_ngrams))
                yield pa.record_batch(
                    {"lang": langs, "gram": unique_ngrams, "n": counts}
                )


def _set_bits(
    languages: list[str], cell_bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang_indices = pc.index_in(
            batch["lang"], pa.array(languages, batch["lang"].type)
        )
        for cell_indices in _hash_to_cells(
            batch["gram"].to_numpy().view(np.uint64), cell_bits
        ):
            word_indices, bit_offsets = np.divmod(cell_indices, 64)
            yield pa.record_batch(
                {
                    "language": lang_indices,
                    "word": word_indices,
                    "bits": 1 << bit_offsets,
                }
            )
