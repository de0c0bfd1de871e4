"""Flat-array representation of a batch of texts, for vectorised word splitting and hashing.

A word is a run of bytes other than ASCII whitespace, matching ``bytes.split``.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Spans(NamedTuple):
    """Ordered byte ranges. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the text index of each span."""
        return owners(self.counts())

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and first span indices of each ``width``-span window within a text."""
        counts = np.maximum(self.counts() - width + 1, 0)
        return owners(counts), ranges(self.offsets[:-1], counts)


class Texts(NamedTuple):
    """Texts in one contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | Sequence[bytes]) -> "Texts":
        """Create a view over non-null binary values."""
        array = (
            values
            if isinstance(values, pa.Array)
            else pa.array(values, pa.large_binary())
        )
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array without copying the data buffer."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes within an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data + self.between("A", "Z") * np.uint8(32), self.offsets)

    def blanks(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == ord(" ")) | self.between("\t", "\r")

    def words(self) -> Spans:
        """Return the word spans of every text."""
        return self.runs(~self.blanks())

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true, split at text boundaries."""
        is_continuation = np.zeros(len(mask) + 1, bool)
        is_continuation[1:-1] = mask[1:] & mask[:-1]
        is_continuation[self.offsets] = False
        starts = np.flatnonzero(mask & ~is_continuation[:-1])
        ends = np.flatnonzero(mask & ~is_continuation[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each span."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(positions: np.ndarray, ends: np.ndarray) -> np.ndarray:
            n_remaining = ends - positions
            return mix64(
                chunks[positions] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
            ) + make_salts(n_remaining)

        hashes = hash_chunks(spans.starts, spans.ends)
        long_spans = np.flatnonzero(spans.ends - spans.starts > 8)
        starts = spans.starts[long_spans]
        ends = spans.ends[long_spans]
        tail_counts = (ends - starts - 1) // 8
        span_idx = owners(tail_counts)
        tail_hashes = hash_chunks(
            starts[span_idx] + 8 * ranges(np.ones_like(tail_counts), tail_counts),
            ends[span_idx],
        )
        np.add.at(hashes, long_spans[span_idx], mix64(tail_hashes))
        return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def make_salts(values: np.ndarray) -> np.ndarray:
    """Spread small integers over 64 bits for use as additive hash salts."""
    return values.astype(np.uint64) * GOLDEN_RATIO_64


def hash_windows(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Return a hash of each sliding window of ``width`` hashes, indexed by the window's start."""
    multiplier = mix64(make_salts(np.array([seed + 1])))[0] | np.uint64(3)
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        combined *= multiplier
        combined += hashes[offset : offset + len(combined)]
    return mix64(combined)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def count_true_per_group(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each group delimited by ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_frequent_keys(
    keys: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices (grouped by key) and counts of keys seen at least ``min_count`` times."""
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    counts = np.diff(offsets)
    is_frequent = counts >= min_count
    return (
        order[ranges(offsets[:-1][is_frequent], counts[is_frequent])],
        counts[is_frequent],
    )
