"""Predefined queries over the corpus operators, each a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``embeddings`` and ``conversations`` as ``<name>.parquet``.
Large outputs are returned as digests, so results are cheap to compare across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    get,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from ascentry.llm import (
    bpe,
    chat,
    fingerprints,
    language,
    line_dedup,
    mixing,
    near_dedup,
    periodic_runs,
    secret_scan,
    sharding,
    spelling,
    token_files,
    top_k,
)
from ascentry.llm.columns import normalize_whitespace, text_or_empty, word_count
from ascentry.llm.simhash import as_hex
from ascentry.llm.vocabulary import resolve_tokenizer_path
from ascentry.session import TUNING_SETTINGS, apply_default_settings
from ascentry.sources.scratch import materialize, new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"
STANDARD_MIX = {"weights": (3, 1, 2), "budget_ratio": 1.5, "max_repeats": 2}
TEXT_SPARK_CONF = {
    # Each row is a whole document, so default-sized Arrow batches would take tens of megabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Apply the default session settings and read a corpus table."""
    apply_default_settings(spark, TUNING_SETTINGS | TEXT_SPARK_CONF)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokens = bpe.encode(
        read_table(spark, data_dir),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        round_trip=True,
    )
    return tokens.select("doc_id", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    """Return ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for a round-trip encoding."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    ]


def packed_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Simple-8b token files, then read them back and summarize each document."""
    path = new_scratch_path(spark, "tokens")
    token_files.write_tokens(
        read_table(spark, data_dir),
        path,
        resolve_tokenizer_path(WORD_BPE_FILE),
        end_id=1,
    )
    return token_files.read_tokens(spark, path, as_bytes=True).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir).withColumn("held_out", is_held_out)
    filters = language.fit_language_filters(docs.filter(~col("held_out")))
    return language.identify_language(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the number of others within Hamming distance 3."""
    fingerprinted = read_table(spark, data_dir).select(
        "doc_id", fingerprints.fingerprint()
    )
    counts = fingerprints.count_near_duplicates(
        materialize(fingerprinted.toDF("doc_id", "fingerprint")), radius=3
    )
    return counts.withColumn("fingerprint", as_hex("fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    docs = read_table(spark, data_dir)
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    mix_plan = mixing.plan_mix(doc_sizes, size=col("size"), **STANDARD_MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight byte-balanced shards and a position (``slot``) in it."""
    sized_docs = sharding.measure(read_table(spark, data_dir))
    checksum = crc32(text_or_empty()).alias("text_crc32")
    records = materialize(sized_docs.select("doc_id", "size", "group", checksum))
    slot_map = sharding.rebalance(
        records, new_scratch_path(spark, "slot-map"), shards=8
    )
    return sharding.assign_shard_positions(
        sharding.assign_shards(records, slot_map)
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with loss masks."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the rule-based matches."""
    kinds = [rule.kind for rule in secret_scan.SECRET_RULES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", formatted)

    return secret_scan.find_secrets(
        read_table(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *[size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for every twentieth vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize("embedding", 64).alias("vector")
    )
    return top_k.top_k_search(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    docs = read_table(spark, data_dir)
    clusters = near_dedup.near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return clusters.withColumn("fingerprint", as_hex("fingerprint"))


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the corpus to a much more frequent spelling variant, if it has one."""
    return spelling.group_variants(
        spelling.extract_word_occurrences(read_table(spark, data_dir))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts, and a digest of the kept text."""
    deduplicated = line_dedup.drop_repeated_lines(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``summarize_periodic_runs`` to every document."""
    return summarize_periodic_runs(read_table(spark, data_dir))


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each row's run count, most repetitive run, and digests of its runs and collapsed text.

    The most repetitive run has the highest length-to-period ratio, with ties broken by start and
    then period. Its four columns are null for a text without runs. Null text is treated as empty.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return when(run.length * best.period > best.length * run.period, run).otherwise(
            best
        )

    def format_run(run: Column) -> Column:
        return concat(concat_ws(",", run.start, run.length, run.period), lit("\n"))

    with_runs = periodic_runs.find_runs(docs.select("doc_id", "text"))
    return with_runs.withColumn(
        "top", aggregate("runs", get("runs", 0), pick_more_repetitive)
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "top.*",
        expr("1000 * top.length div top.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2(normalize_whitespace("collapsed"), 256).alias("collapsed_sha256"),
    )
