"""Byte-level BPE tokenization that encodes text shared between documents only once.

Content-defined chunking with a rolling hash splits a passage the same way wherever it appears.
Spark counts the chunk digests across the corpus. Each duplicated chunk is encoded by one owner
document and joined to the others; the remaining chunks are encoded with their own document.
A chunk boundary may fall inside a token, so the text around each boundary is then re-encoded until
the tokens stop changing. The resulting ids are identical to those from encoding each text whole.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    collect_set,
    count,
    explode,
    octet_length,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer, decoders

from ascentry.llm.batches import (
    RaggedArray,
    as_list,
    compress_texts,
    map_texts,
    sizes_to_offsets,
    slice_by_size,
)
from ascentry.llm.columns import text_or_empty
from ascentry.llm.vocabulary import WordEncoder, load_tokenizer, find_word_boundaries
from ascentry.sources.scratch import materialize

CHUNK_BYTES = 512
HASH_WINDOW = 16
# Lookup table for the Gear rolling hash: one fixed pseudo-random value per byte.
GEAR = np.frombuffer(
    b"".join(blake2b(bytes([byte]), digest_size=2).digest() for byte in range(256)),
    "<u2",
)


def encode(
    docs_df: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize ``text``, returning ``doc_id`` and the token ``ids`` for each row of ``docs_df``.

    Null or empty texts produce no ids, and long texts are not truncated. Special tokens are
    recognised in the text but never added. Null or duplicate ``doc_id`` values and duplicate rows
    are preserved, other columns are ignored, and empty input gives empty output. ``chunk_bytes``,
    the mean chunk size, never affects the ids.

    ``round_trip`` adds audit columns in the same pass: ``id_bytes``, the ids as little-endian
    uint32, and ``text``, the result of applying ``decode`` to them.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    vocabulary = token_bytes(tokenizer)
    encoder = WordEncoder(docs_df.sparkSession, tokenizer)
    # Join key collisions are harmless: the key only routes chunks, and documents match by digest.
    keyed_df = docs_df.select(
        xxhash64("doc_id", "text").alias("key"), "doc_id", text_or_empty().alias("text")
    )
    digests = map_texts(
        "text", partial(_chunk_digest_lists, chunk_bytes), "array<binary>"
    )
    occurrences_df = materialize(
        keyed_df.select("key", explode(digests).alias("digest"))
    )

    # Both joins below reuse this shuffle. Pre-compress it; Spark's codec leaves it much larger.
    compressed_df = keyed_df.select(
        "key",
        "doc_id",
        octet_length("text").alias("size"),
        map_texts("text", compress_texts, "binary").alias("packed"),
    )
    shared_chunks_df = (
        compressed_df.join(_assign_chunk_owners(occurrences_df), "key")
        .dropDuplicates(["key", "doc_id", "size", "packed"])
        .mapInArrow(
            partial(_encode_owned_chunks, encoder, chunk_bytes),
            "digest binary, ids binary",
        )
    )
    reused_chunks = occurrences_df.join(shared_chunks_df, "digest").groupBy("key")
    reused_chunks = reused_chunks.agg(
        collect_set(struct("digest", "ids")).alias("reused")
    )
    schema = (
        f"doc_id {keyed_df.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    )
    return compressed_df.join(reused_chunks, "key", "left").mapInArrow(
        partial(_assemble, encoder, vocabulary, chunk_bytes, round_trip),
        f"{schema}, id_bytes binary, text string" if round_trip else schema,
    )


def decode(tokens_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace the ``text`` column by decoding ``ids``, keeping special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    vocabulary = token_bytes(load_tokenizer(tokenizer_path))

    def decode_in_slices(id_lists: pa.Array) -> pa.Array:
        slices = slice_by_size(4 * RaggedArray.from_lists(id_lists).sizes())
        return pa.concat_arrays(
            [_decode(vocabulary, RaggedArray.from_lists(id_lists[s])) for s in slices]
        )

    return tokens_df.withColumn("text", arrow_udf(decode_in_slices, "string")("ids"))


def token_bytes(tokenizer: Tokenizer) -> RaggedArray:
    """Return the bytes of each token id. Raises unless the tokenizer is byte-level and lossless."""
    if tokenizer.normalizer is not None or not isinstance(
        tokenizer.decoder, decoders.ByteLevel
    ):
        raise ValueError("a byte-level tokenizer without a normalizer is needed")
    # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=0x100)
    )
    bytes_by_id = {
        token_id: token.translate(codepoint_to_byte).encode("latin-1")
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        bytes_by_id[token_id] = token.content.encode()
    return RaggedArray.from_bytes(
        pa.array([bytes_by_id.get(i) for i in range(max(bytes_by_id) + 1)])
    )


def split_into_chunks(texts: RaggedArray, chunk_bytes: int) -> RaggedArray:
    """Split texts into content-defined chunks wherever the rolling hash is at most a threshold.

    Split points fall between UTF-8 characters and at least ``HASH_WINDOW`` bytes apart. They
    depend only on nearby bytes of the same text.
    """
    hashes = GEAR[texts.values]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    splits = np.flatnonzero(hashes[:-1] <= 0xFFFF // chunk_bytes) + 1
    text_starts = texts.offsets[np.searchsorted(texts.offsets, splits, "right") - 1]
    splits = splits[
        (splits - text_starts >= HASH_WINDOW) & (texts.values[splits] & 0xC0 != 0x80)
    ]
    splits = splits[np.diff(splits, prepend=0) >= HASH_WINDOW]
    return RaggedArray(texts.values, np.union1d(splits, texts.offsets))


def repair_chunk_boundaries(
    texts: RaggedArray,
    boundaries: np.ndarray,
    ids: np.ndarray,
    encoder: WordEncoder,
    token_sizes: np.ndarray,
) -> RaggedArray:
    """Return each text's token ids, given the ids of chunks split at byte offsets ``boundaries``.

    The words on both sides of each boundary are re-encoded. Where the result differs from the
    chunk tokens, it replaces them and the adjacent words are checked next, until nothing changes.
    """
    words = RaggedArray(texts.values, find_word_boundaries(texts))
    tokens = RaggedArray(
        ids, np.searchsorted(sizes_to_offsets(token_sizes[ids]), words.offsets)
    )
    pending = (
        np.searchsorted(words.offsets, np.r_[boundaries - 1, boundaries], "right") - 1
    )
    while len(pending := np.unique(pending[(pending >= 0) & (pending < len(words))])):
        reencoded = encoder.encode(words.take(pending))
        is_changed = pc.not_equal(reencoded.to_bytes(), tokens.take(pending).to_bytes())
        changed = pending[is_changed.to_numpy(zero_copy_only=False)]
        if len(changed):
            tokens = tokens.replace(pending, reencoded)
        pending = np.r_[changed - 1, changed + 1]
    return RaggedArray(
        tokens.values, tokens.offsets[np.searchsorted(words.offsets, texts.offsets)]
    )


def _assign_chunk_owners(occurrences_df: DataFrame) -> DataFrame:
    """Assign each duplicated chunk to its lowest document ``key`` and list the digests per key."""
    counts_df = occurrences_df.groupBy("digest").agg(
        count("*").alias("n"), F.min("key").alias("key")
    )
    return (
        counts_df.filter("n > 1")
        .groupBy("key")
        .agg(collect_list("digest").alias("owned"))
    )


def _hash_chunks(chunks: RaggedArray) -> pa.Array:
    digests = [
        blake2b(chunk, digest_size=16).digest() for chunk in as_list(chunks.to_bytes())
    ]
    return pa.array(digests, pa.binary())


def _chunk_digest_lists(chunk_bytes: int, column: pa.Array) -> pa.Array:
    texts = RaggedArray.from_bytes(column)
    chunks = split_into_chunks(texts, chunk_bytes)
    list_offsets = pa.array(np.searchsorted(chunks.offsets, texts.offsets), pa.int32())
    return pa.ListArray.from_arrays(list_offsets, _hash_chunks(chunks))


def _decompress_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for rows in slice_by_size(batch["size"].to_numpy()):
            texts = map(decompressor.decompress, as_list(batch["packed"][rows]))
            yield batch[rows], RaggedArray.from_bytes(
                pa.array(texts, pa.large_binary())
            )


def _encode_owned_chunks(
    encoder: WordEncoder, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in _decompress_batches(batches):
        chunks = split_into_chunks(texts, chunk_bytes)
        owned_digests = batch["owned"].flatten()
        chunk_indices = pc.index_in(owned_digests, _hash_chunks(chunks))
        ids = (
            encoder.encode(chunks.take(chunk_indices.drop_null()))
            .to_bytes()
            .cast(pa.binary())
        )
        yield pa.record_batch(
            {"digest": owned_digests.filter(chunk_indices.is_valid()), "ids": ids}
        )


def _assemble(
    encoder: WordEncoder,
    vocabulary: RaggedArray,
    chunk_bytes: int,
    round_trip: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    token_sizes = vocabulary.sizes().astype(np.int32)
    for batch, texts in _decompress_batches(batches):
        chunks = split_into_chunks(texts, chunk_bytes)
        reused_chunks = batch["reused"].flatten()
        match_indices = pc.index_in(_hash_chunks(chunks), reused_chunks.field("digest"))
        unmatched = np.flatnonzero(
            match_indices.is_null().to_numpy(zero_copy_only=False)
        )
        chunk_tokens = RaggedArray.from_bytes(
            reused_chunks.field("ids").take(match_indices), encoder.dtype
        )
        chunk_tokens = chunk_tokens.replace(
            unmatched, encoder.encode(chunks.take(unmatched))
        )
        boundaries = np.setdiff1d(chunks.offsets, texts.offsets)
        ids = repair_chunk_boundaries(
            texts, boundaries, chunk_tokens.values, encoder, token_sizes
        )
        ids = RaggedArray(ids.values.astype("<i4"), ids.offsets)
        columns = {"doc_id": batch["doc_id"], "ids": ids.to_lists()}
        if round_trip:
            columns |= {
                "id_bytes": ids.to_bytes().cast("binary"),
                "text": _decode(vocabulary, ids),
            }
        yield pa.record_batch(columns)


def _decode(vocabulary: RaggedArray, ids: RaggedArray) -> pa.Array:
    in_vocab = (ids.values >= 0) & (ids.values < len(vocabulary))
    tokens = vocabulary.take(
        pa.array(np.where(in_vocab, ids.values, 0).astype(np.int32), mask=~in_vocab)
    )
    texts = as_list(RaggedArray(tokens.values, tokens.offsets[ids.offsets]).to_bytes())
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())
