"""Read and write a corpus as one stream of token ids in ``doc_id`` order, in Simple-8b segments.

::

    <path>/segments/   part, offset, n_tokens, doc_ids, lengths, segment
    <path>/index/      part, part_start

A *part* is the range partition of documents written by one task, and ``offset`` is a segment's
token offset within its part. Each segment contains whole documents, covering about 2 MB of text.
Segments are stored as uncompressed Parquet rows, so Spark's commit protocol discards the output of
failed tasks and any storage backend works. The index is written last and marks the corpus complete.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from ascentry.llm.batches import RaggedArray, split_text_batches
from ascentry.llm.simple8b import pack, unpack
from ascentry.llm.vocabulary import WordEncoder, load_tokenizer
from ascentry.sources.scratch import create_writer

SEGMENTS_SCHEMA = (
    "part long, offset long, n_tokens long, doc_ids array<long>, lengths array<long>,"
    " segment binary"
)
INDEX_SCHEMA = "part long, part_start long"
# Segments are large, so Parquet must check the buffered size after every row to keep row groups small.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to a new ``path``.

    Null or empty text is encoded as just ``end_id``, and long text is not truncated. All rows are
    written: null ``doc_id`` values sort last, and ties are broken by a hash of the text. Other
    columns are ignored. Empty input produces a readable, empty corpus.
    """
    spark = docs.sparkSession
    encoder = WordEncoder(spark, load_tokenizer(tokenizer_path))
    # Also sort by source partition so that duplicate rows can be split across range partitions.
    sorted_docs = docs.select(
        col("doc_id").cast("long"), "text", spark_partition_id().alias("origin")
    ).orderBy(asc_nulls_last("doc_id"), xxhash64("text"), "origin")
    segments = sorted_docs.mapInArrow(
        partial(_pack_part, encoder, end_id), SEGMENTS_SCHEMA
    )
    create_writer(segments).options(**PARQUET_OPTIONS).parquet(f"{path}/segments")

    # There is only one row per write task, so the unpartitioned window is cheap.
    part_sizes = (
        _read_segments(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("n"))
    )
    part_start = F.sum("n").over(Window.orderBy("part")) - col("n")
    create_writer(part_sizes.select("part", part_start.alias("part_start"))).parquet(
        f"{path}/index"
    )


def read_tokens(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, and token ``ids``.

    ``ids`` is an array or, with ``as_bytes``, a little-endian uint32 buffer that a data loader can
    map directly.
    """
    schema = f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}"
    return _read_segments_with_starts(spark, path).mapInArrow(
        partial(_unpack_documents, as_bytes), schema
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read stream positions ``[start, stop)`` as one ``(start, ids)`` row per segment.

    The range may begin and end anywhere, including inside a long document or among empty or
    duplicate documents. It is clipped to the stream bounds, so an empty corpus returns no rows.
    """

    def unpack_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            slice_start = max(start, row["start"])
            ids = unpack(
                row["segment"], slice_start - row["start"], stop - row["start"]
            )
            yield pa.record_batch(
                {"start": [slice_start], "ids": [ids.astype(np.int32)]}
            )

    # Look up the part range first so that predicate pushdown skips the row groups of other parts.
    part_bound_exprs = [
        f"max(part) filter (where part_start <= {max(n, 0)})" for n in (start, stop - 1)
    ]
    first_part, last_part = _index(spark, path).selectExpr(*part_bound_exprs).first()
    candidates = _read_segments_with_starts(spark, path).filter(
        col("part").between(first_part, last_part)
    )
    overlapping = candidates.filter(f"start < {stop} and start + n_tokens > {start}")
    return overlapping.select("start", "segment").mapInArrow(
        unpack_range, "start long, ids array<int>"
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def _index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def _read_segments_with_starts(spark: SparkSession, path: str) -> DataFrame:
    indexed_segments = _read_segments(spark, path).join(_index(spark, path), "part")
    return indexed_segments.withColumn("start", col("part_start") + col("offset"))


def _pack_part(
    encoder: WordEncoder, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in split_text_batches(batches):
        ids = encoder.encode(RaggedArray.from_bytes(batch["text"]))
        stream = np.insert(ids.values.astype(np.int32), ids.offsets[1:], end_id)
        segment = {
            "part": [TaskContext.get().partitionId()],
            "offset": [offset],
            "n_tokens": [len(stream)],
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "lengths": [ids.sizes() + 1],
            "segment": [pack(stream)],
        }
        yield pa.record_batch(segment)
        offset += len(stream)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def _unpack_documents(
    as_bytes: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        ids = RaggedArray.from_sizes(
            unpack(row["segment"]).astype(np.int32), row["lengths"]
        )
        documents = {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "start": row["start"] + ids.offsets[:-1],
            "ids": ids.to_bytes().cast("binary") if as_bytes else ids.to_lists(),
        }
        yield pa.record_batch(documents)
