"""The gap-weighted subsequence kernel between words, evaluated against a set of landmarks.

Based on Lodhi et al., "Text Classification using String Kernels" (2002). Word similarity is measured
by shared three-byte subsequences, each discounted by the number of bytes it skips. Inserting a letter
therefore weakens a match without breaking it. Words are padded with a boundary byte at each end.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np

from filinglake.llm.texts import Texts, run_offsets

MAX_SKIPPED_BYTES = 3
GAP_DECAY = 0.95

# The normalised kernel is raised to this power, so that unrelated words have near-zero similarity.
KERNEL_EXPONENT = 6

_WORDS_PER_BATCH = 256
_BOUNDARY_BYTE = ord(" ")


class NystromLandmarks:
    """Landmark words for the Nystrom kernel approximation (Williams and Seeger, 2001)."""

    def __init__(self, words: Texts):
        self._words = words
        batches = list(_iter_subsequences(words))
        self._codes = np.unique(
            np.concatenate([codes.ravel() for _, codes, _, _ in batches])
        )
        # The last row is all zeros, for subsequences that do not occur in any landmark.
        self._table = np.zeros(
            (len(self._codes) + 1, len(words.offsets) - 1), np.float32
        )
        for word_idx, codes, gaps, norms in batches:
            table_idx = self._codes.searchsorted(codes), word_idx[:, None]
            np.add.at(self._table, table_idx, GAP_DECAY**gaps / norms[:, None])

    def __len__(self) -> int:
        return self._table.shape[1]

    def project(self, words: Texts, weights: np.ndarray) -> np.ndarray:
        """Multiply the word-by-landmark kernel matrix by a weight vector or matrix."""
        weights = weights.astype(np.float32)
        result = np.zeros((len(words.offsets) - 1, *weights.shape[1:]), np.float32)
        for word_idx, codes, gaps, norms in _iter_subsequences(words):
            rows = self._codes.searchsorted(codes)
            rows[self._codes.take(rows, mode="clip") != codes] = len(self._codes)
            kernel = np.zeros((len(word_idx), len(self)), np.float32)
            for gap in range(MAX_SKIPPED_BYTES, -1, -1):
                kernel *= GAP_DECAY
                for column in np.flatnonzero(gaps == gap):
                    kernel += self._table.take(rows[:, column], axis=0)
            kernel /= norms[:, None].astype(np.float32)
            kernel = reduce(np.multiply, [kernel] * KERNEL_EXPONENT)
            # Unlike a matrix product, a row-wise sum rounds the same way regardless of batching.
            result[word_idx] = (
                kernel @ weights if weights.ndim > 1 else (kernel * weights).sum(axis=1)
            )
        return result

    def whitening(self) -> np.ndarray:
        """Return the projection to Nystrom features, whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.project(self._words, np.eye(len(self))).astype(float)
        )
        is_significant = eigenvalues > 1e-4
        return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


def _iter_subsequences(words: Texts) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (word indices, subsequence codes, gap sizes, norms) per batch of equal-length words."""
    lengths = np.diff(words.offsets)
    for length in np.unique(lengths).tolist():
        steps = list(combinations(range(1, MAX_SKIPPED_BYTES + 3), 2))
        positions = [
            (i, i + j, i + k)
            for i in range(length)
            for j, k in steps
            if i + k < length + 2
        ]
        first, second, third = np.array(positions).T
        gaps = third - first - 2
        same_length = np.flatnonzero(lengths == length)
        for word_idx in np.split(
            same_length, range(_WORDS_PER_BATCH, len(same_length), _WORDS_PER_BATCH)
        ):
            padded = np.full((len(word_idx), length + 2), _BOUNDARY_BYTE, np.int32)
            padded[:, 1:-1] = words.data[
                words.offsets[word_idx, None] + np.arange(length)
            ]
            codes = padded[:, first] << 16 | padded[:, second] << 8 | padded[:, third]
            yield word_idx, codes, gaps, _compute_kernel_norms(codes, gaps)


def _compute_kernel_norms(codes: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Return sqrt(K(w, w)) for each word, summing the weights of identical subsequences first."""
    packed = np.sort(codes << 4 | gaps.astype(np.int32), axis=1)
    keys = (packed >> 4) + (np.arange(len(codes))[:, None] << 24)
    run_starts = run_offsets(keys.ravel())[:-1]
    sums = np.add.reduceat(
        (GAP_DECAY ** np.arange(MAX_SKIPPED_BYTES + 1))[packed.ravel() & 15], run_starts
    )
    return np.sqrt(np.bincount(keys.ravel()[run_starts] >> 24, sums**2))
