"""Static range asymmetric numeral system (rANS) codec (Duda, 2013), interleaved (Giesen, 2014).

Token i of a block is assigned to lane i mod ``n_lanes``. Each lane has a 64-bit state and all lanes
share one stream of 32-bit words, so one vectorized operation advances every lane. Block layout
(little-endian):

    header       "rANS", frequency table checksum, token count, lane count, tokens per segment (u32)
    checkpoints  per segment: word offset, CRC-32 of its token ids (u32), lane states (u64)
    words        u32 each

A checkpoint holds the full decoder state at the start of a segment, so each segment can be decoded
and verified independently.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

from ordersieve.llm.arrays import prefix_sums

SCALE_BITS = 20

_MAGIC = b"rANS"
_HEADER = struct.Struct("<4sIIII")
_STATE_LOWER_BOUND = 1 << 31

# Each lane costs 8 bytes per checkpoint, so add one only if it has enough tokens to fill a segment.
_MAX_LANES = 4096
_STEPS_PER_SEGMENT = 256


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Token frequencies normalized to ``2**SCALE_BITS`` slots, shared by all blocks in a store."""

    def __init__(self, frequencies):
        self.frequencies = np.asarray(frequencies, np.uint64)
        if self.frequencies.sum() != 1 << SCALE_BITS:
            raise ValueError(f"The frequencies must add up to 2**{SCALE_BITS}")
        self.starts = prefix_sums(self.frequencies)[:-1]
        self.checksum = checksum(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Reserve one slot per observed id and allocate the rest in proportion to ``counts``."""
        is_present = counts > 0
        remaining_slots = (1 << SCALE_BITS) - int(is_present.sum())
        if remaining_slots < 0:
            raise ValueError(f"More than 2**{SCALE_BITS} distinct ids")
        frequencies = is_present + (
            counts / max(counts.sum(), 1) * remaining_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))


def checksum(values: np.ndarray) -> int:
    """Return the CRC-32 of ``values`` serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(values.astype("<u4", copy=False))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Compress token ids into a block, encoding in reverse so they decode in the original order."""
    n_lanes = min(max(len(ids) // _STEPS_PER_SEGMENT, 1), _MAX_LANES)
    segment_size = n_lanes * _STEPS_PER_SEGMENT
    checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(n_lanes))
    states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
    words = []
    for index in reversed(range(len(checkpoints))):
        segment = ids[index * segment_size : (index + 1) * segment_size]
        words.append(_encode_segment(segment, states, table))
        checkpoints[index] = (0, checksum(segment), states)
    words.reverse()
    checkpoints["offset"] = prefix_sums(
        np.array([len(chunk) for chunk in words], np.int64)
    )[:-1]
    header = _HEADER.pack(_MAGIC, table.checksum, len(ids), n_lanes, segment_size)
    return b"".join([header, checkpoints.tobytes(), *words])


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the token ids in ``[start, stop)``, decoding only the segments that contain them."""
    try:
        magic, table_checksum, n_tokens, n_lanes, segment_size = _HEADER.unpack_from(
            block
        )
        n_segments = -(-n_tokens // segment_size)
        checkpoints = np.frombuffer(
            block, _checkpoint_dtype(n_lanes), n_segments, _HEADER.size
        )
        words = np.frombuffer(block, "<u4", offset=_HEADER.size + checkpoints.nbytes)
    except (struct.error, ValueError, ZeroDivisionError) as error:
        raise CorruptBlockError(
            "The block does not have the size that its header states"
        ) from error
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise CorruptBlockError("The block does not belong to this frequency table")
    stop = n_tokens if stop is None else stop
    if stop > n_tokens:
        raise CorruptBlockError(
            f"The block has {n_tokens} tokens, where {stop} are expected"
        )

    first_index = start // segment_size
    segments = [np.empty(0, "<u4")]
    for index in range(first_index, -(-stop // segment_size)):
        offset, expected_checksum, states = checkpoints[index]
        count = min(segment_size, n_tokens - index * segment_size)
        segments.append(_decode_segment(count, states.copy(), words[offset:], table))
        if checksum(segments[-1]) != expected_checksum:
            raise CorruptBlockError(f"Segment {index} does not match its checksum")
    return np.concatenate(segments)[
        start - first_index * segment_size : stop - first_index * segment_size
    ]


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("offset", "<u4"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )


def _encode_segment(
    ids: np.ndarray, states: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Encode ``ids`` into ``states`` in place and return the emitted words in decoding order."""
    frequencies = table.frequencies[ids]
    starts = table.starts[ids]
    if not frequencies.all():
        raise ValueError("An id has no slot in the frequency table")
    emitted_words = []
    for pos in reversed(range(0, len(ids), len(states))):
        frequency = frequencies[pos : pos + len(states)]
        active = states[: len(frequency)]
        overflow_lanes = np.flatnonzero(active >= frequency << (63 - SCALE_BITS))
        emitted_words.append(active[overflow_lanes].astype("<u4"))
        active[overflow_lanes] >>= 32
        quotient, remainder = np.divmod(active, frequency)
        active[:] = (
            (quotient << SCALE_BITS) + remainder + starts[pos : pos + len(states)]
        )
    return np.concatenate(emitted_words[::-1])


def _decode_segment(
    n_tokens: int, states: np.ndarray, words: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    ids = np.empty(n_tokens, "<u4")
    offset = 0
    for pos in range(0, n_tokens, len(states)):
        active = states[: n_tokens - pos]
        slots = active & ((1 << SCALE_BITS) - 1)
        symbols = table.id_of_slot[slots.view(np.int64)].astype(np.int64)
        ids[pos : pos + len(symbols)] = symbols
        active[:] = (
            table.frequencies[symbols] * (active >> SCALE_BITS)
            + slots
            - table.starts[symbols]
        )
        underflow_lanes = np.flatnonzero(active < _STATE_LOWER_BOUND)
        if offset + len(underflow_lanes) > len(words):
            raise CorruptBlockError("The block ends too early")
        active[underflow_lanes] = (
            active[underflow_lanes] << 32
            | words[offset : offset + len(underflow_lanes)]
        )
        offset += len(underflow_lanes)
    return ids
