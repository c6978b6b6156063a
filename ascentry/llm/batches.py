"""Executor-side helpers for processing Arrow batches as NumPy views."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20
# Overhead added to each row's size, so the byte limit also caps the row count of a slice.
ROW_BYTES = 256
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def from_bytes(cls, array: pa.Array, dtype=np.uint8) -> Self:
        """Read a string or binary array as packed ``dtype`` values. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.Array) -> Self:
        """Read an array of numeric lists. Null lists become empty rows."""
        sizes = pc.list_value_length(array).fill_null(0).to_numpy()
        return cls.from_sizes(array.flatten().to_numpy(zero_copy_only=False), sizes)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def to_bytes(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def take(self, indices: np.ndarray | pa.Array) -> Self:
        return self.from_bytes(self.to_bytes().take(indices), self.values.dtype)

    def replace(self, indices: np.ndarray, new_rows: Self) -> Self:
        """Return a copy with the rows at ``indices`` replaced by ``new_rows``."""
        combined = self.from_sizes(
            np.r_[self.values, new_rows.values], np.r_[self.sizes(), new_rows.sizes()]
        )
        source_indices = np.arange(len(self))
        source_indices[indices] = len(self) + np.arange(len(new_rows))
        return combined.take(source_indices)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def as_list(array: pa.Array) -> list:
    """Convert a string or binary array to a list; several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def slice_by_size(
    sizes: np.ndarray, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield contiguous row slices of about ``target_bytes`` each. Larger rows are never split."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes + ROW_BYTES)[:-1] // target_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the size of the ``text`` column in each."""
    for batch in batches:
        yield from (batch[rows] for rows in slice_by_size(_byte_sizes(batch["text"])))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one size-bounded slice at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in slice_by_size(_byte_sizes(texts))]
        )

    return arrow_udf(apply_in_slices, return_type)(text)


def compress_texts(texts: pa.Array) -> pa.Array:
    """Compress each text with Zstandard, halving shuffle size for prose. Texts must not be null."""
    compressor = zstandard.ZstdCompressor()
    return pa.array(
        map(compressor.compress, as_list(texts.cast(pa.binary()))), pa.binary()
    )


def sum_bits_by_group(
    masks: np.ndarray,
    group_ids: np.ndarray,
    num_groups: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Return, per group and bit, the count or total weight of the masks with that bit set.

    ``masks`` holds one bitmask per row, as little-endian bytes.
    """
    bin_offsets = group_ids * 256
    histograms = (
        np.bincount(bin_offsets + octets, weights, num_groups * 256)
        for octets in masks.T
    )
    return np.hstack(
        [counts.reshape(num_groups, 256) @ BYTE_TO_BITS for counts in histograms]
    )


def _byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()
