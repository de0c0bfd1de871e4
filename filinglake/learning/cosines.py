"""The closest tags by cosine within one tile. This is the work of a single task.

Both sides have a row per tag, with its ``kind``, its sparse ``vector`` and that one's ``length``.
Weights are positive, so a cosine is zero only between tags that share no feature.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

CANDIDATE_SCHEMA = "tag string, version string, standard_tag string, similarity double"

# The closest standard tag and the runner-up.
N_CANDIDATES = 2

# Similarities that agree in so many decimals are a tie, which the first name wins.
DECIMALS = 9

MAX_PRODUCTS_PER_BATCH = 250_000

# Tasks carry their code with them, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def closest_tags(custom: pa.Table, standard: pa.Table) -> pa.Table:
    """For each custom tag, the closest standard tags whose kind does not contradict its own."""
    standard = standard.sort_by("tag")
    chosen = np.zeros((len(custom), N_CANDIDATES), int)
    scores = np.zeros(chosen.shape)
    for first, cosines in _iter_cosine_batches(custom, standard):
        rows = np.arange(len(cosines))
        cosines[_kind_conflict_mask(custom.slice(first, len(rows)), standard)] = 0
        ranked = np.where(cosines > 0, cosines.round(DECIMALS), -1)
        for rank in range(N_CANDIDATES):
            best = ranked.argmax(axis=1)
            chosen[first + rows, rank], scores[first + rows, rank] = (
                best,
                cosines[rows, best],
            )
            ranked[rows, best], cosines[rows, best] = -1, 0
    found = scores.nonzero()
    pairs = custom.select(["tag", "version"]).take(found[0])
    pairs = pairs.append_column("standard_tag", standard["tag"].take(chosen[found]))
    return pairs.append_column("similarity", pa.array(scores[found]))


def _iter_cosine_batches(
    custom: pa.Table, standard: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    """The matrix of all cosines, a few custom tags at a time, with the row of their first."""
    if not (len(custom) and len(standard)):
        return
    holders, features, held = _to_sparse_entries(standard)
    vocabulary = features.dictionary_encode()
    words = vocabulary.indices.to_numpy()
    unknown = len(vocabulary.dictionary)
    by_word = np.argsort(words, kind="stable")
    holders, held = holders[by_word], held[by_word]
    n_holders = np.bincount(words, minlength=unknown + 1)
    ends = n_holders.cumsum()

    rows, features, weights = _to_sparse_entries(custom)
    words = pc.index_in(features, vocabulary.dictionary).fill_null(unknown).to_numpy()
    costs = np.bincount(rows, n_holders[words]) + len(standard)
    firsts = np.unique(costs.cumsum() // MAX_PRODUCTS_PER_BATCH, return_index=True)[1]
    for first, end in pairwise([*firsts, len(custom)]):
        batch = slice(*np.searchsorted(rows, [first, end]))
        n_met = n_holders[words[batch]]
        met = np.repeat(ends[words[batch]] - n_met.cumsum(), n_met) + np.arange(
            n_met.sum()
        )
        cells = np.repeat((rows[batch] - first) * len(standard), n_met) + holders[met]
        products = np.repeat(weights[batch], n_met) * held[met]
        sums = np.bincount(cells, products, (end - first) * len(standard))
        yield first, sums.reshape(end - first, len(standard))


def _to_sparse_entries(tags: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """For each feature of each tag: the tag's row, the feature, and its weight at length 1."""
    vectors = tags["vector"].combine_chunks()
    rows = pc.list_parent_indices(vectors).to_numpy()
    features, weights = vectors.flatten().flatten()
    return rows, features, weights.to_numpy() / tags["length"].to_numpy()[rows]


def _kind_conflict_mask(custom: pa.Table, standard: pa.Table) -> np.ndarray:
    """Which pairs differ in a part of their kind that both state."""
    parts = [tags["kind"].combine_chunks().flatten() for tags in (custom, standard)]
    codes = pa.concat_arrays(parts).dictionary_encode().indices.fill_null(-1).to_numpy()
    found = np.zeros((len(custom), len(standard)), bool)
    for part in codes.reshape(len(custom) + len(standard), -1).T:
        own = part[: len(custom), None]
        other = part[len(custom) :]
        found |= (own != other) & (own >= 0) & (other >= 0)
    return found
