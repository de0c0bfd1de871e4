"""Exact Jaccard verification of candidates in a tile: two blocks of texts, or one with itself."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from filinglake.llm.pigeonhole import deduplicate_per_text, build_shingle_columns
from filinglake.llm.texts import Texts, counts_to_offsets, owners, run_offsets

EDGE_SCHEMA = "text_id bigint, root bigint, n_links bigint"

# The text-by-shingle incidence matrix is multiplied in chunks of at most this many cells.
MAX_MATRIX_CELLS = 4_000_000

TILES_PER_BATCH = 1_000


def verify_tiles(
    batches: Iterable[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield each linked text's root (smallest reachable text id) and link count within each tile.

    Rows must be sorted by ``tile`` and include ``text_id``, ``text``, ``n_copies`` and ``block``.
    """
    results = []
    for _, parts in groupby(_split_batches_by_tile(batches), itemgetter(0)):
        results.append(
            _verify_tile(
                pa.concat_batches([part for _, part in parts]), width, threshold
            )
        )
        if len(results) == TILES_PER_BATCH:
            yield pa.concat_batches(results)
            results = []
    if results:
        yield pa.concat_batches(results)


def _split_batches_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    for batch in batches:
        low_offsets, high_offsets = (
            run_offsets(block.to_numpy()) for block in batch["tile"].flatten()
        )
        for start, end in pairwise(np.union1d(low_offsets, high_offsets).tolist()):
            yield batch["tile"][start].as_py(), batch.slice(start, end - start)


def _verify_tile(
    tile: pa.RecordBatch, width: int, threshold: Fraction
) -> pa.RecordBatch:
    ids, n_copies, block_ids = (
        tile[name].to_numpy() for name in ("text_id", "n_copies", "block")
    )
    side_masks = [
        block_ids == block_id for block_id in tile["tile"][0].as_py().values()
    ]
    left, right = map(np.flatnonzero, side_masks)
    shingles, sizes = _encode_shingles(tile["text"], width)
    intersection = _count_intersections(shingles, owners(sizes), *side_masks)
    union = sizes[left, None] + sizes[right] - intersection
    src, dst = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    src, dst = left[src], right[dst]
    is_canonical = (block_ids[src] != block_ids[dst]) | (src < dst)
    src, dst = np.append(src[is_canonical], dst[is_canonical]), np.append(
        dst[is_canonical], src[is_canonical]
    )

    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, src, n_copies[dst])
    root = ids.copy()
    while (root[src] != root[dst]).any():
        np.minimum.at(root, src, root[dst])
    return pa.record_batch({"text_id": ids, "root": root, "n_links": n_links}).filter(
        n_links > 0
    )


def _encode_shingles(text: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as collision-free ids, and the count per text."""
    texts = Texts.of(text).lower()
    spans = texts.words()
    words = Texts(
        texts.data[~texts.blanks()], counts_to_offsets(spans.ends - spans.starts)
    )
    columns, counts = build_shingle_columns(
        _dictionary_encode(words) + 1, spans.counts(), width
    )
    rows = np.stack(columns, axis=1)
    shingles = Texts(
        rows.ravel().view(np.uint8), np.arange(len(rows) + 1) * width * rows.itemsize
    )
    return deduplicate_per_text(_dictionary_encode(shingles).copy(), counts)


def _dictionary_encode(values: Texts) -> np.ndarray:
    return values.to_arrow().dictionary_encode().indices.to_numpy()


def _count_intersections(
    shingles: np.ndarray,
    text_indices: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
) -> np.ndarray:
    """Count the shingles shared by each left and right text. Self-pair counts are not exact."""
    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    columns = (np.cumsum(is_shared) - 1)[shingles[shared_mask]]
    text_indices = text_indices[shared_mask]
    n_columns = int(is_shared.sum())
    chunk_size = MAX_MATRIX_CELLS // len(is_left)
    counts = np.zeros((is_left.sum(), is_right.sum()), np.int64)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (start <= columns) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(is_left), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[text_indices[in_chunk], columns[in_chunk] - start] = 1
        counts += (incidence[is_left] @ incidence[is_right].T).astype(np.int64)
    return counts
