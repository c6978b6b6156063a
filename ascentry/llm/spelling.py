"""Group spelling variants by mapping rare words to much more frequent words at edit distance 1.

The result distinguishes typos and OCR errors from valid words and suggests corrections. Occurrences
are aggregated before any shuffle, and all later steps operate on the vocabulary.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    regexp_extract_all,
    size,
    translate,
    when,
)

from ascentry.llm.pivotal_grams import CROWDED, MIN_LENGTH, find_one_edit_pairs
from ascentry.sources.scratch import materialize

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
# Shorter words have too many coincidental one-edit neighbors to identify misspellings reliably.
MIN_WORD_LENGTH = 7


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``min_length`` Latin-1 letters.

    Only A-Z are lowercased. Long text is not truncated, null or empty text yields no words, and
    duplicate rows yield duplicate occurrences. Other columns are ignored.
    """
    matches = regexp_extract_all(
        "text", lit(f"{LETTER_PATTERN}{{{max(min_length, 1)},}}"), 0
    )
    occurrences = docs.select("doc_id", explode(matches).alias("word"))
    return occurrences.withColumn(
        "word", translate("word", ascii_uppercase, ascii_lowercase)
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = 2,
    ratio: float = 10,
    skew_threshold: int = CROWDED,
) -> DataFrame:
    """Return one row per distinct ``word`` with its suggested correction, if any.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included.
    ``n`` is the word's frequency, and ``n_near`` is its number of neighbors: included words that
    differ by one inserted, deleted or substituted code point. ``form`` is the most frequent
    neighbor, with ties broken by code point order, provided that its frequency ``form_n`` is at
    least ``ratio`` times ``n``; otherwise both are null. ``root`` is the last word in the chain of
    ``form`` links, or the word itself if ``form`` is null.

    Every input row counts as an occurrence, including duplicates. Null words and other columns are
    ignored, long words are compared in full, and empty input returns an empty DataFrame.
    ``skew_threshold`` affects only performance.
    """
    if min_length < MIN_LENGTH or ratio <= 1:
        raise ValueError(
            f"min_length must be at least {MIN_LENGTH}, and ratio more than 1"
        )
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    words = materialize(
        counts.filter((length("word") >= min_length) & (col("n") >= min_count))
    )

    symmetric_pairs = find_one_edit_pairs(words, skew_threshold).selectExpr(
        "stack(2, a, b, b, a) as (own, other)"
    )
    edges = symmetric_pairs.selectExpr(
        "own.*", "struct(-other.n as rarity, other.word) as near"
    )
    # Each possible edit gives at most one neighbor, so word length and alphabet size bound the set.
    neighbors = edges.unionByName(words, allowMissingColumns=True).groupBy("word", "n")
    neighbors = neighbors.agg(collect_set("near").alias("near"))
    top_neighbor = array_min("near")
    correction = when(-top_neighbor.rarity >= ratio * col("n"), top_neighbor)
    corrections_df = neighbors.select(
        "word",
        correction.word.alias("form"),
        "n",
        size("near").cast("long").alias("n_near"),
        (-correction.rarity).alias("form_n"),
    )
    return _with_roots(materialize(corrections_df)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _with_roots(words: DataFrame) -> DataFrame:
    """Add ``root`` by pointer jumping, which doubles the number of links followed per iteration.

    Frequency strictly increases along each link, so there are no cycles.
    """
    variants = words.filter("form is not null")
    forms = variants.select(col("form").alias("word")).distinct()
    # Only forms that are themselves variants extend a chain, so iterate over that small subset.
    pointers = variants.join(forms, "word", "left_semi").selectExpr(
        "word as form", "form as root"
    )
    pointers = materialize(pointers)
    while True:
        next_hops = pointers.join(pointers.toDF("root", "beyond"), "root", "left")
        if next_hops.filter("beyond is not null").isEmpty():
            break
        pointers = materialize(
            next_hops.select("form", coalesce("beyond", "root").alias("root"))
        )
    resolved = variants.join(pointers, "form", "left").withColumn(
        "root", coalesce("root", "form")
    )
    return resolved.unionByName(
        words.filter("form is null").withColumn("root", col("word"))
    )
