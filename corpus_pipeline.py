"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes only ``docs``. All but the last return the
``documents`` schema and drop any extra columns. Empty input produces empty output.

Run as a job that resumes on restart: ``spark-submit corpus_pipeline.py CORPUS WORK_DIR``.
"""

import argparse
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from ascentry.llm import bpe, language, mixing, near_dedup, queries, secret_scan
from ascentry.llm.steps import run_once
from ascentry.llm.vocabulary import resolve_tokenizer_path
from ascentry.session import build_session, apply_default_settings
from ascentry.sources.scratch import new_scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.2

log = logging.getLogger("ascentry.corpus_pipeline")


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    filters: language.LanguageBloomFilters | None = None,
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no known language.

    Known languages come from ``filters``, or are learned from the labelled documents. If there
    are none, all documents containing a letter are kept and a warning is logged.
    A null ``lang`` is filled with the prediction. Texts are scored without truncation, ties go to
    the first language, and duplicate rows are either all kept or all dropped.
    """
    docs = _select_document_columns(spark, docs)
    filters = filters or language.fit_language_filters(docs)
    if not filters.languages:
        log.warning(
            "no language was learned, so only texts without a letter are dropped"
        )
        return docs.filter(col("text").rlike(r"\pL"))
    filtered_docs = language.identify_language(docs, filters).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return filtered_docs.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Texts are compared without truncation. Null and empty texts form one group, null ids sort last,
    and identical rows are deduplicated.
    """
    return near_dedup.drop_near_duplicates(
        _select_document_columns(spark, docs), shingle_words=3, max_distance=3
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept and null texts remain null.

    Texts are scanned in full, overlapping secrets share one marker, and duplicates are preserved.
    """
    redacted_docs = secret_scan.redact_secrets(_select_document_columns(spark, docs))
    return redacted_docs.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard mix: drop, keep or duplicate each document, preserving ``doc_id``.

    Null is treated as its own source, and null or empty texts count as zero words. Texts are never
    truncated, duplicate rows count separately, and ties on length are broken in seeded random order.
    """
    return mixing.apply_mix_plan(
        mixing.plan_mix(_select_document_columns(spark, docs), **queries.STANDARD_MIX)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` (empty for null text) and round-trip digests.

    Texts are encoded in full. Each input row yields one output row, even with a null or duplicate id.
    """
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_BPE_FILE)
    tokens = bpe.encode(
        _select_document_columns(spark, docs), tokenizer_path, round_trip=True
    )
    return tokens.select("doc_id", *queries.round_trip_digests(), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each one in the shared scratch directory."""
    return resume(spark, sf_dir, new_scratch_path(spark, "corpus"))


def resume(
    spark: SparkSession, sf_dir: str, work_dir: str, labelled_dir: str | None = None
) -> DataFrame:
    """Like ``run``, but write stage outputs to ``work_dir`` and skip stages already completed there.

    Languages are learned from the documents in ``labelled_dir``, by default the corpus itself.
    Raises ``ValueError``, before any stage is committed, if there are texts but none is labelled.
    """

    def run_stage(stage: Callable[..., DataFrame], docs: DataFrame) -> DataFrame:
        if stage is not keep_known_languages:
            return stage(spark, docs, sf_dir)
        filters = language.fit_language_filters(
            queries.read_table(spark, labelled_dir or sf_dir)
        )
        filtered_docs = stage(spark, docs, sf_dir, filters)
        if not filters.languages and not filtered_docs.isEmpty():
            raise ValueError(
                "no text has a lang to learn from; name a labelled corpus as well"
            )
        return filtered_docs

    docs, input_path = queries.read_table(spark, sf_dir), sf_dir.rstrip("/")
    for name, stage in STAGES:
        step = run_once(
            spark, f"{work_dir}/{name}", input_path, partial(run_stage, stage, docs)
        )
        docs, input_path = spark.read.parquet(step.output), step.output
    return docs


def main() -> None:
    """Run the remaining stages and log each stage's output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized mix."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument(
        "work_dir", help="a shared folder for the result of every stage"
    )
    parser.add_argument(
        "--labelled", help="a corpus to learn the languages from instead"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ascentry").setLevel(logging.INFO)
    resume(build_session(), args.corpus, args.work_dir, args.labelled)


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    apply_default_settings(spark, queries.TEXT_SPARK_CONF)
    return docs.select(*COLUMNS)


if __name__ == "__main__":
    main()
