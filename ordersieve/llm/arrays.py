"""Vectorized operations on text batches stored as flat arrays, avoiding per-word Python loops."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier for polynomial hashes, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)

# Byte class lookup tables: 0 for whitespace, 2 for punctuation (second table only), otherwise 1.
_BYTE_CLASSES = bytes(chr(byte) not in string.whitespace for byte in range(256))
_BYTE_CLASSES_WITH_PUNCTUATION = bytes(
    k + (chr(b) in string.punctuation) for b, k in enumerate(_BYTE_CLASSES)
)


@dataclass(frozen=True)
class Ragged:
    """A ragged array with one row per document: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, prefix_sums(np.asarray(lengths, np.int64)))

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype: type) -> "Ragged":
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), list(map(len, rows))
        )

    @classmethod
    def of_bytes(cls, rows: pa.Array, dtype: type) -> "Ragged":
        """Reinterpret string or binary rows as ``dtype`` values; rows must not be null."""
        _, offsets_buffer, data_buffer = (
            rows := rows.cast(pa.large_binary())
        ).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            rows.offset : rows.offset + len(rows) + 1
        ]
        values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def sums(self) -> np.ndarray:
        return np.diff(
            prefix_sums(self.values.astype(np.int64, copy=False))[self.offsets]
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values of every row by a flat boolean ``mask``."""
        return Ragged(
            self.values[mask], prefix_sums(mask.astype(np.int64))[self.offsets]
        )

    def window_starts(self, width: int, whole_if_shorter: bool = False) -> "Ragged":
        """Return the start index in ``values`` of each row's sliding windows of size ``width``."""
        min_windows = np.minimum(self.lengths, 1) if whole_if_shorter else 0
        window_counts = np.maximum(self.lengths - width + 1, min_windows)
        offsets = prefix_sums(window_counts)
        index_shifts = np.repeat((self.offsets - offsets)[:-1], window_counts)
        return Ragged(np.arange(offsets[-1]) + index_shifts, offsets)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_arrow_bytes(self) -> pa.BinaryArray:
        """Return an Arrow binary array holding the raw bytes of each row."""
        byte_offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums with a leading zero, preserving the input dtype."""
    sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def word_hashes(texts: pa.Array, split_punctuation: bool = False) -> Ragged:
    """Split each text on ASCII whitespace and return the 64-bit hash of each word.

    With ``split_punctuation``, every run of ASCII punctuation is treated as a separate word.
    """
    # Space padding terminates each text's last word and keeps eight-byte reads in bounds.
    padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b" " * 8, b"")
    data = Ragged.of_bytes(padded, np.uint8)
    class_table = _BYTE_CLASSES_WITH_PUNCTUATION if split_punctuation else _BYTE_CLASSES
    byte_classes = np.frombuffer(
        b"\0" + data.values.tobytes().translate(class_table), np.uint8
    )
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1])
    start_indices = np.flatnonzero(byte_classes[1:][boundaries])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]
    return Ragged(
        _span_hashes(data.values, starts, ends), starts.searchsorted(data.offsets)
    )


def rolling_hashes(words: Ragged, width: int, whole_if_shorter: bool = False) -> Ragged:
    """Compute a rolling hash of each n-gram of ``width`` words, in time independent of width."""
    starts = words.window_starts(width, whole_if_shorter)
    ends = np.minimum(
        starts.values + width, np.repeat(words.offsets[1:], starts.lengths)
    )
    powers = np.cumprod(np.full(len(words.values), _BASE, np.uint64))
    inverse_powers = np.cumprod(np.full(len(words.values), _INVERSE_BASE, np.uint64))
    sums = prefix_sums(words.values * powers)
    hashes = (sums[ends] - sums[starts.values]) * inverse_powers[starts.values]
    return Ragged(splitmix64(hashes), starts.offsets)


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum the hashes of each span's eight-byte chunks, salted by distance from the span's end."""
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    offsets = prefix_sums(chunk_counts)
    chunk_starts = np.repeat(starts - 8 * offsets[:-1], chunk_counts) + np.arange(
        0, 8 * offsets[-1], 8
    )
    remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_starts).view(np.uint64)
    chunks = uint64_view[chunk_starts] << 8 * (8 - np.minimum(remaining_bytes, 8))
    return np.diff(
        prefix_sums(splitmix64(chunks + remaining_bytes * np.uint64(_BASE)))[offsets]
    )
