"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import arrow, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th the ing er an wh ou ly ed st sh ea".split(),
    "de": "sch ung ein keit ü ß pf ge ver ach zu ö".split(),
    "el": "κα το πο λη μεν ος ει να θε".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "Two words",
    "12345 67890 !!!",
    "It's  they'll\n\n\nwe've   <|endoftext|>  x<|endoftext|><|startoftext|> 'S",
    "no\u00a0 break\u0085 \u2003 em\u3000 wide \u1680 \u2028\n end  ",
    "e\u0301 \u0301 İstanbul ΟΔΟΣ ſ K \x00 \x1c \ufffd",
    "😀😀 𝔘𝔫𝔦 漢字かな交じり文" * 40,
    "x" * 5000,
    " " * 3000 + "late",
]
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row key size ids digest packed score lang_pred verdict fingerprint member head place lane draw"
    " origin copies target n n_near group shard position secrets part speaker message vector_x"
    " runs found top collapsed keep text_hash n_lines n_dropped list sketch open form root a b"
).split() + ["dotted.name"]


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice([" "] * 9 + [". ", ",\n"]) for word in words)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame with ``DOCUMENTS_SCHEMA``."""
    return create_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit("mine").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def write_table(
    output_dir: Path, rows, name: str = "documents", schema: str = DOCUMENTS_SCHEMA
) -> str:
    pq.write_table(arrow(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def load_sample_documents(data_dir: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return sorted(rows, key=lambda row: row["doc_id"])
