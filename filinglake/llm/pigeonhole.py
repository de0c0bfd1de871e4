"""Pigeonhole signatures for generating candidate pairs in an exact set similarity join.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (2015). Each band of set sizes hash-partitions the shingle universe into segments. Two
similar sets differ in at most ``H`` shingles. A mismatched segment accounts for at least one
difference, or two if it does not match within one deletion either. Any probes totalling ``H + 1``
such *units* therefore find all of a set's smaller matches. More units are generated than needed,
so the join can skip the most expensive ones.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from filinglake.llm.texts import (
    GOLDEN_RATIO_64,
    Texts,
    mix64,
    counts_to_offsets,
    owners,
    ranges,
    run_offsets,
    make_salts,
)

# ``slot`` stores these flags in its low bits and the segment index in the higher bits.
IN_LOWER_BAND = 1
ONE_DELETED = 2
HAS_TWO_UNITS = 4
FLAG_BITS = 3

# ``spare`` is the number of the set's units in this band that can be skipped when probing.
ENTRY_DTYPE = np.dtype(
    [("signature", "<u8"), ("slot", "<i4"), ("spare", "<i4"), ("text_id", "<i8")]
)

# One-deletion neighbourhoods cost one entry per shingle, so only this many segments get them: all
# segments of a small set, where boilerplate leaves the fewest usable probes, and a few of a large one.
DEEP_SEGMENTS = 32

# Segments per band: the number its largest set needs, times SEGMENT_SURPLUS, plus EXTRA_SEGMENTS.
SEGMENT_SURPLUS = Fraction(6, 5)
EXTRA_SEGMENTS = 12

BAND_GROWTH = Fraction(3, 2)
MAX_SET_SIZE = 2**31


@dataclass(frozen=True)
class PigeonholeScheme:
    """Size bands and segments for a given shingle width and minimum Jaccard similarity."""

    width: int
    threshold: Fraction

    def band_tops(self) -> list[int]:
        """Return each band's maximum set size. Similar sets fall in the same or adjacent bands."""
        growth = max(BAND_GROWTH, 1 / self.threshold)
        upper_bounds = [8]
        while upper_bounds[-1] < MAX_SET_SIZE:
            upper_bounds.append(math.ceil(upper_bounds[-1] * growth))
        return upper_bounds

    def shingles(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the count per text."""
        texts = Texts.of(text).lower()
        words = texts.words()
        columns, counts = build_shingle_columns(
            texts.hashes(words), words.counts(), self.width
        )
        hashes = np.zeros(counts.sum(), np.uint64)
        for column in columns:
            hashes *= GOLDEN_RATIO_64
            hashes += column
        return deduplicate_per_text(mix64(hashes), counts)

    def entries(self, text: pa.Array, text_id: pa.Array) -> np.ndarray:
        """Build each text's signatures for its own band, and the band below if it may match there."""
        hashes, sizes = self.shingles(text)
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        upper_bounds = np.array(self.band_tops())
        own_band = np.searchsorted(upper_bounds, sizes)
        lower_band_rows = np.flatnonzero(
            (own_band > 0)
            & (sizes * numerator <= upper_bounds[own_band - 1] * denominator)
        )

        # From here on, a set that probes two bands is treated as two sets.
        row = np.concatenate([np.arange(len(sizes)), lower_band_rows])
        band = np.concatenate([own_band, own_band[lower_band_rows] - 1])
        size, upper_bound = sizes[row], upper_bounds[band]
        required_units = (size + np.minimum(size, upper_bound)) * (
            denominator - numerator
        ) // (denominator + numerator) + 1
        segments_per_shingle = float(SEGMENT_SURPLUS * (1 / self.threshold - 1))
        n_segments = (
            np.ceil(upper_bound * segments_per_shingle).astype(np.int64)
            + EXTRA_SEGMENTS
        )

        hashes = hashes[ranges(counts_to_offsets(sizes)[row], size)]
        segment = (hashes >> np.uint64(33)).astype(np.int64) * np.repeat(
            n_segments, size
        ) >> 31
        bucket = np.repeat(counts_to_offsets(n_segments)[:-1], size) + segment
        bucket_set = owners(n_segments)
        bucket_segment = ranges(np.zeros_like(size), n_segments)
        signatures = mix64(
            make_salts(bucket_segment * len(upper_bounds) + band[bucket_set] + 1)
        )
        np.add.at(signatures, bucket, hashes)

        # Emit no signature for empty segments, which would match a fraction of the entire band.
        bucket_sizes = np.bincount(bucket, minlength=len(signatures))
        has_deletions = (bucket_sizes > 1) & (bucket_segment < DEEP_SEGMENTS)
        nonempty = np.flatnonzero(bucket_sizes)
        deleted = np.flatnonzero(has_deletions[bucket])
        units = np.bincount(
            np.append(bucket_set[nonempty], bucket_set[has_deletions]),
            minlength=len(row),
        )

        entry_bucket = np.concatenate([nonempty, bucket[deleted]])
        entry_set = bucket_set[entry_bucket]
        entries = np.empty(len(entry_bucket), ENTRY_DTYPE)
        entries["signature"] = signatures[entry_bucket]
        entries["signature"][len(nonempty) :] -= hashes[deleted]
        flags = (
            IN_LOWER_BAND * (entry_set >= len(sizes))
            + HAS_TWO_UNITS * has_deletions[entry_bucket]
        )
        entries["slot"] = bucket_segment[entry_bucket] << FLAG_BITS | flags
        entries["slot"][len(nonempty) :] += ONE_DELETED
        entries["spare"] = (units - required_units)[entry_set]
        entries["text_id"] = text_id.to_numpy()[row][entry_set]
        return entries


def build_shingle_columns(
    words: np.ndarray, n_words: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return all shingles as one array per word position, and the shingle count per text.

    Words are non-zero integers. A non-empty text shorter than ``width`` is one zero-padded shingle.
    """
    padded_counts = np.where(n_words > 0, np.maximum(n_words, width), 0)
    offsets = counts_to_offsets(padded_counts)
    padded = np.zeros(offsets[-1], words.dtype)
    padded[ranges(offsets[:-1], n_words)] = words
    counts = np.maximum(padded_counts - width + 1, 0)
    shingle_starts = ranges(offsets[:-1], counts)
    return [padded[shift:][shingle_starts] for shift in range(width)], counts


def deduplicate_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct values and their count. Sorts ``values`` in place per text."""
    offsets = counts_to_offsets(counts)
    for text_values in np.split(values, offsets[1:-1]):
        text_values.sort()
    is_first = np.zeros(len(values) + 1, bool)
    is_first[run_offsets(values)] = is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return values[unique_idx], np.diff(np.searchsorted(unique_idx, offsets))
