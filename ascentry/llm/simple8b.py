"""Simple-8b encoding of token ids (Anh and Moffat, 2010), with escapes and block offsets.

The top 4 bits of each 64-bit word select how many codes are packed into the other 60, least
significant bits first. A code is the id plus one. Code 0 is an escape: the id is
``ESCAPE_THRESHOLD`` plus the next entry in a separate escape list, so a rare large id does not
increase the bit width of adjacent codes. Words never cross the boundary between blocks of
``IDS_PER_BLOCK`` ids, so packing is vectorized across blocks and each block decodes independently.

Segment layout (little-endian)::

    header    "S8B1", then id, word and escape counts, bytes per escape and ids per block as uint32
    offsets   the first word and first escape of each block, then the totals, as uint32 pairs
    words     uint64
    escapes   the smallest unsigned integer type that fits all values
"""

import struct

import numpy as np

from ascentry.llm.batches import sizes_to_offsets

# Codes per word for each selector; each code has 60 // count bits.
CODES_PER_SELECTOR = np.array(
    [240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
)
ESCAPE_THRESHOLD = (1 << 15) - 1
IDS_PER_BLOCK = 480
MAGIC = b"S8B1"
HEADER_FORMAT = "<4s5I"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)


def pack(ids: np.ndarray) -> bytes:
    """Encode non-negative ids as a single segment."""
    if len(ids) and ids.min() < 0:
        raise ValueError("token ids cannot be negative")
    ids = ids.astype(np.uint64)
    escape_indices = np.flatnonzero(ids >= ESCAPE_THRESHOLD)
    escapes = ids[escape_indices] - np.uint64(ESCAPE_THRESHOLD)
    escapes = escapes.astype(
        np.min_scalar_type(escapes.max(initial=0)).newbyteorder("<")
    )
    codes = ids + np.uint64(1)
    codes[escape_indices] = 0

    starts, selectors = _choose_selectors(codes)
    words = selectors.astype("<u8") << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        count = int(CODES_PER_SELECTOR[selector])
        fields = codes[starts[word_indices] + np.arange(count)[:, None]] << _bit_shifts(
            count
        )
        words[word_indices] |= np.bitwise_or.reduce(fields, axis=0)

    block_bounds = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    offsets = np.c_[
        np.searchsorted(starts, block_bounds),
        np.searchsorted(escape_indices, block_bounds),
    ].astype("<u4")
    header_fields = len(ids), len(words), len(escapes), escapes.itemsize, IDS_PER_BLOCK
    header = struct.pack(HEADER_FORMAT, MAGIC, *header_fields)
    return header + offsets.tobytes() + words.tobytes() + escapes.tobytes()


def unpack(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``, decoding only the blocks that contain them."""
    magic, n_ids, n_words, n_escapes, escape_bytes, ids_per_block = struct.unpack_from(
        HEADER_FORMAT, segment
    )
    if magic != MAGIC:
        raise ValueError("not a Simple-8b segment")
    n_blocks = -(-n_ids // ids_per_block)
    offsets = np.frombuffer(segment, "<u4", 2 * n_blocks + 2, HEADER_BYTES).reshape(
        -1, 2
    )
    words_offset = HEADER_BYTES + offsets.nbytes
    words = np.frombuffer(segment, "<u8", n_words, words_offset)
    escapes = np.frombuffer(
        segment, f"<u{escape_bytes}", n_escapes, words_offset + words.nbytes
    )

    stop = n_ids if stop is None else min(stop, n_ids)
    first_block = min(start, stop) // ids_per_block
    first_word, first_escape = offsets[first_block]
    end_word, end_escape = offsets[-(-stop // ids_per_block)]
    codes = _decode_words(words[first_word:end_word])
    ids = codes - np.uint64(1)
    ids[codes == 0] = escapes[first_escape:end_escape] + np.uint64(ESCAPE_THRESHOLD)
    return ids[start - first_block * ids_per_block : stop - first_block * ids_per_block]


def _bit_shifts(count: int) -> np.ndarray:
    return (np.arange(count) * (60 // count)).astype(np.uint64)[:, None]


def _choose_selectors(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index and selector, greedily packing as many codes as fit."""
    n_blocks = -(-len(codes) // IDS_PER_BLOCK)
    bit_widths = np.full(n_blocks * IDS_PER_BLOCK, 64, np.uint8)
    bit_widths[: len(codes)] = np.frexp(codes.astype(np.float32))[1]
    max_widths = bit_widths.reshape(n_blocks, IDS_PER_BLOCK)
    window_size = 1
    best_selectors = np.full(max_widths.shape, len(CODES_PER_SELECTOR) - 1, np.uint8)
    for count in CODES_PER_SELECTOR[-2::-1].tolist():
        max_widths = np.maximum(
            max_widths[:, : window_size - count], max_widths[:, count - window_size :]
        )
        best_selectors[:, : max_widths.shape[1]] -= max_widths <= 60 // count
        window_size = count

    best_selectors = best_selectors.ravel()
    is_start = np.zeros(len(codes), bool)
    cursors = np.arange(0, len(codes), IDS_PER_BLOCK)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + CODES_PER_SELECTOR[best_selectors[cursors]]
        cursors = cursors[(cursors % IDS_PER_BLOCK != 0) & (cursors < len(codes))]
    starts = np.flatnonzero(is_start)
    return starts, best_selectors[starts]


def _decode_words(words: np.ndarray) -> np.ndarray:
    selectors = (words >> 60).astype(np.uint8)
    starts = sizes_to_offsets(CODES_PER_SELECTOR[selectors])
    codes = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        count = int(CODES_PER_SELECTOR[selector])
        fields = words[word_indices] >> _bit_shifts(count) & np.uint64(
            (1 << 60 // count) - 1
        )
        codes[starts[word_indices] + np.arange(count)[:, None]] = fields
    return codes
