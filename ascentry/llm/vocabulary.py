"""Load a tokenizer, broadcast it to executors and encode each distinct word once."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ascentry.llm.batches import RaggedArray, as_list

CACHE_MAX_WORDS = 300_000
CACHE_MAX_WORD_BYTES = 48
# Uncached words are encoded in batches of this size, each followed by a single-token delimiter.
WORDS_PER_CALL = 64
END_MARKER = " ~"
PROBE_TEXT = "It's  12 o'clock,\n\nnaïve \t ΟΔΟΣ x\u00a0 y \n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file with truncation and padding disabled.

    Raises ``ValueError`` if encoding a probe text word by word differs from encoding it whole.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    text = " ".join([*added_tokens, PROBE_TEXT])
    probe = RaggedArray.from_bytes(pa.array([text]))
    words = as_list(RaggedArray(probe.values, find_word_boundaries(probe)).to_bytes())
    ids_by_word = _encode_words(tokenizer, words)
    if (
        b"".join(ids_by_word[word] for word in words)
        != _encode(tokenizer, [text]).tobytes()
    ):
        raise ValueError(f"{path} does not encode words independently of each other")
    return tokenizer


def find_word_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets of text and word boundaries, which no token spans.

    BPE pre-tokenizer patterns never merge whitespace with the preceding text, or a comma or full
    stop with a letter. Offsets after a character that might be Unicode whitespace are skipped;
    omitting a boundary is always safe.
    """
    data = texts.values
    is_boundary = np.append((data == 0x20) | (data == 0x0A), False)
    is_boundary[1:] &= data > 0x20
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_boundary[1:-1] |= after_letter & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class WordEncoder:
    """Encodes word by word, matching the tokenizer's whole-text ids without special tokens added.

    The tokenizer is broadcast, so its file need not exist on the executors; the broadcast size is
    bounded by the vocabulary. The broadcast also holds an initially empty cache, in which each
    worker stores up to ``CACHE_MAX_WORDS`` words.
    """

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer):
        self.dtype = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids for each row of UTF-8 bytes."""
        boundaries = find_word_boundaries(texts)
        words = RaggedArray(texts.values, boundaries).to_bytes().dictionary_encode()
        ids = self._look_up(as_list(words.dictionary)).take(words.indices)
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _look_up(self, words: list[bytes]) -> RaggedArray:
        tokenizer, cache = self._shared.value
        cached = list(map(cache.get, words))
        encoded = _encode_words(
            tokenizer, [word for word, ids in zip(words, cached) if ids is None]
        )
        packed_ids = [
            encoded[word] if ids is None else ids for word, ids in zip(words, cached)
        ]
        cache.update(
            item for item in encoded.items() if len(item[0]) <= CACHE_MAX_WORD_BYTES
        )
        if len(cache) > CACHE_MAX_WORDS:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(len(cache) - CACHE_MAX_WORDS * 3 // 4):
                cache.popitem()
        ids = RaggedArray.from_bytes(pa.array(packed_ids, pa.large_binary()), np.uint32)
        return RaggedArray(ids.values.astype(self.dtype), ids.offsets)


def _encode(tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
    """Return the concatenated token ids of all texts."""
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False) for text in texts
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for (encoding,) in encodings), np.uint32
    )


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> dict[bytes, bytes]:
    """Map each word to its packed token ids, batching most words to amortize per-call overhead."""
    # Disable tokenizer threads, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoded = {}
    batchable = {}
    marker_ids = _encode(tokenizer, [END_MARKER])
    for word in words:
        text = word.decode()
        if (
            text[0] in " \n"
            and not text[-1].isspace()
            and "~" not in text
            and len(marker_ids) == 1
        ):
            batchable[word] = text + END_MARKER
        else:
            encoded[word] = _encode(tokenizer, [text]).tobytes()
    if delimited := list(batchable.values()):
        starts = range(0, len(delimited), WORDS_PER_CALL)
        ids = _encode(
            tokenizer, ["".join(delimited[i : i + WORDS_PER_CALL]) for i in starts]
        )
        sizes = np.diff(np.flatnonzero(ids == marker_ids), prepend=-1) - 1
        packed = RaggedArray.from_sizes(ids[ids != marker_ids], sizes).to_bytes()
        encoded.update(zip(batchable, as_list(packed), strict=True))
    return encoded
