"""Cross-document substring deduplication using de Bruijn graph compaction.

1. Each word n-gram is a de Bruijn graph edge connecting two (n-1)-grams. The first document that
   contains it is its source, and later steps identify the edge by its source id and position.
2. Consecutive repeated edges that follow the same source are compacted into a path by a self-join
   on their shared nodes, which keeps only the path's two endpoints.
3. Each path's words are fetched from the source, and only exactly matching words are removed.

Edges are matched on two 64-bit hashes. Step 3 ensures that a hash collision never removes a word.
"""

from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    lead,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from filinglake.llm.buckets import HOT_BUCKET_FACTOR, map_reduce_buckets
from filinglake.llm.tasks import (
    with_arrow_columns,
    named,
    scaled_shuffle_partitions,
    store,
    estimate_shuffle_partitions,
    unique_column_name,
    to_utf8_bytes,
)
from filinglake.llm.texts import (
    Texts,
    find_frequent_keys,
    mix64,
    counts_to_offsets,
    owners,
    ranges,
    run_offsets,
    make_salts,
    hash_windows,
)
from filinglake.operators.skew import salted_join

WINDOW_SIZE = 13

BYTES_PER_WORD = 6

# Maximum passage lookups per row, which bounds the row size for heavily duplicated sources.
REQUESTS_PER_ROW = 1_000

_OCCURRENCE_DTYPE = np.dtype([("edge", "<u8"), ("position", "<i4"), ("doc_id", "<i8")])
_PASSAGE_KEY = ["source_id", "source_start", "n_words"]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_SIZE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every ``window``-word n-gram that also occurs in a document with a smaller id.

    Replaces the text column and adds ``n_words`` (the count before removal) and ``n_removed``.
    N-grams are matched against the original input. Each word is removed with its trailing
    whitespace; all other bytes are preserved.

    Null, empty and short texts are unchanged, as are repeats within a single document. Rows that
    share an id are not deduplicated against each other. Rows with a null id are neither modified
    nor used as a source. Empty input gives empty output, and long texts are never truncated. Other
    columns pass through unless their names collide with the added ones. Ids must be integers.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    spark = docs.sparkSession
    texts_df = docs.select(
        to_utf8_bytes(text).alias("text"), named(doc_id).cast("bigint").alias("doc_id")
    )
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    texts_df = texts_df.filter(col("doc_id").isNotNull())
    with scaled_shuffle_partitions(spark, n_bytes):
        repeats_df = store(repeated_edges(texts_df, window, n_bytes), "repeated-edges")
        paths_df = store(compact_paths(repeats_df, window), "paths")
        candidates_df = store(_collect_candidate_matches(paths_df, texts_df), "claims")

    join_key, candidates_col, deduped_col = (
        unique_column_name(docs, name) for name in ("key", "found", "kept")
    )
    candidates_df = candidates_df.select(
        col("doc_id").alias(join_key), col("claims").alias(candidates_col)
    )
    # Partition rows with a null id by their text hash to avoid skewing a single task.
    keyed_df = docs.withColumn(
        join_key, coalesce(named(doc_id).cast("bigint"), xxhash64(to_utf8_bytes(text)))
    )
    deduped_df = with_arrow_columns(
        keyed_df.repartition(
            estimate_shuffle_partitions(spark, n_bytes), join_key
        ).join(candidates_df, join_key, "left"),
        f"{deduped_col} binary, n_words bigint, n_removed bigint",
        lambda *arrays: dict(
            zip(
                (deduped_col, "n_words", "n_removed"),
                _remove_duplicate_spans(*arrays, window),
            )
        ),
        to_utf8_bytes(text),
        when(named(doc_id).isNotNull(), col(candidates_col)),
    )
    output_text = coalesce(col(deduped_col).cast("string"), named(text).cast("string"))
    return deduped_df.withColumn(text, output_text).drop(
        join_key, candidates_col, deduped_col
    )


def repeated_edges(texts_df: DataFrame, window: int, n_bytes: int) -> DataFrame:
    """Return each edge occurrence that an earlier document contains at ``position + shift``."""
    return map_reduce_buckets(
        texts_df,
        partial(_emit_occurrences, window=window),
        _OCCURRENCE_DTYPE,
        n_bytes // BYTES_PER_WORD,
        _map_repeats_to_sources,
        "doc_id bigint, position int, source_id bigint, shift int",
    )


def compact_paths(repeats_df: DataFrame, window: int) -> DataFrame:
    """Return the maximal paths each document shares with a source, with their positions in both.

    A node with both an incoming and an outgoing edge for the same source and shift is an interior
    node, and is dropped after the join. The remaining nodes alternate between path starts and ends.
    """
    alignment_keys = ["doc_id", "source_id", "shift"]
    position = col("position")
    outgoing_df = repeats_df.select(
        *alignment_keys, position.alias("node"), lit(True).alias("leaves")
    )
    incoming_df = repeats_df.select(
        *alignment_keys, (position + 1).alias("node"), lit(True).alias("enters")
    )
    return (
        outgoing_df.join(incoming_df, [*alignment_keys, "node"], "full")
        .filter(col("leaves").isNull() | col("enters").isNull())
        .distinct()
        .withColumn(
            "end",
            lead("node").over(Window.partitionBy(*alignment_keys).orderBy("node")),
        )
        .filter("leaves")
        .select(
            "doc_id",
            col("node").alias("start"),
            "source_id",
            (col("node") + col("shift")).alias("source_start"),
            (col("end") - col("node") + window - 1).alias("n_words"),
        )
    )


def _collect_candidate_matches(paths_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Collect the start position and source passage of every path, grouped by document."""
    row_number = F.row_number().over(
        Window.partitionBy("source_id").orderBy("source_start", "n_words")
    )
    requests_df = (
        paths_df.select(*_PASSAGE_KEY)
        .distinct()
        .withColumn("part", floor(row_number / REQUESTS_PER_ROW))
        .groupBy("source_id", "part")
        .agg(collect_list(struct("source_start", "n_words")).alias("request"))
        .join(texts_df.withColumnRenamed("doc_id", "source_id"), "source_id")
    )
    passages_df = (
        with_arrow_columns(
            requests_df,
            "passage array<binary>",
            _extract_passages,
            col("text"),
            col("request"),
        )
        .select("source_id", inline(arrays_zip("request", "passage")))
        .select("source_id", "request.*", "passage")
    )
    return (
        salted_join(paths_df, store(passages_df, "passages"), _PASSAGE_KEY)
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "passage")).alias("claims"))
    )


def _emit_occurrences(
    text: pa.Array, doc_id: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray]:
    texts = Texts.of(text)
    words = texts.words()
    word_hashes = texts.hashes(words)
    text_idx, window_starts = words.windows(window)
    edge_hashes, bucket_keys = (
        hash_windows(word_hashes, window, seed)[window_starts] for seed in (0, 1)
    )
    records = np.empty(len(window_starts), _OCCURRENCE_DTYPE)
    records["edge"] = edge_hashes
    records["position"] = window_starts - words.offsets[text_idx]
    records["doc_id"] = doc_id.to_numpy()[text_idx]

    # Salt hot edges to avoid skew. Occurrences outside the edge's first document in this block
    # already have a local source, so route them to a salted bucket with a replica of that source.
    repeat_idx, source_idx = _pair_with_first_occurrences(
        records, edge_hashes, HOT_BUCKET_FACTOR
    )
    replica_idx, inverse = np.unique(source_idx, return_inverse=True)
    salted_keys = mix64(
        bucket_keys[replica_idx] + make_salts(records["doc_id"][replica_idx])
    )
    bucket_keys[repeat_idx] = salted_keys[inverse]
    return np.concatenate([records, records[replica_idx]]), np.concatenate(
        [bucket_keys, salted_keys]
    )


def _map_repeats_to_sources(records: np.ndarray) -> dict[str, np.ndarray]:
    repeats, sources = (
        records[idx]
        for idx in _pair_with_first_occurrences(records, records["edge"].copy(), 2)
    )
    order = np.lexsort((repeats["position"], repeats["doc_id"]))
    return {
        "doc_id": repeats["doc_id"][order],
        "position": repeats["position"][order],
        "source_id": sources["doc_id"][order],
        "shift": (sources["position"] - repeats["position"])[order],
    }


def _pair_with_first_occurrences(
    records: np.ndarray, edge_hashes: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (repeat, source) record indices for edges that occur at least ``min_count`` times.

    A repeat is any occurrence outside the edge's first document. A document's n-th occurrence is
    paired with the source's n-th (or its last, if it has fewer), so a cycle stays a single path.
    """
    indices, counts = find_frequent_keys(edge_hashes, min_count)
    edge_idx = owners(counts)
    indices = indices[
        np.lexsort((records["position"][indices], records["doc_id"][indices], edge_idx))
    ]
    doc_ids = records["doc_id"][indices]
    group_starts = counts_to_offsets(counts)[edge_idx]
    counts_per_doc = np.diff(np.union1d(run_offsets(edge_idx), run_offsets(doc_ids)))
    rank_in_doc = ranges(np.zeros_like(counts_per_doc), counts_per_doc)
    source_idx = group_starts + np.minimum(
        rank_in_doc, np.repeat(counts_per_doc, counts_per_doc)[group_starts] - 1
    )
    is_repeat = doc_ids > doc_ids[group_starts]
    return indices[is_repeat], indices[source_idx[is_repeat]]


def _extract_passages(text: pa.Array, requests: pa.Array) -> dict[str, list]:
    source_words = map(bytes.split, text.to_pylist())
    get_span = itemgetter("source_start", "n_words")
    return {
        "passage": [
            [
                b" ".join(words[start : start + n])
                for start, n in map(get_span, row_requests)
            ]
            for words, row_requests in zip(source_words, requests.to_pylist())
        ]
    }


def _remove_duplicate_spans(
    text: pa.Array, candidates: pa.Array, window: int
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the deduplicated texts (``None`` if unchanged), word counts and removal counts."""
    texts = Texts.of(text)
    spans = texts.words()
    deduped_texts = [None] * len(text)
    n_removed = np.zeros(len(text), np.int64)
    for row in np.flatnonzero(candidates.is_valid()):
        words = text[row].as_py().split()
        is_removed = np.zeros(len(words), bool)
        for start, passage in map(
            itemgetter("start", "passage"), candidates[row].as_py()
        ):
            source_words = passage.split()
            for run_start, run_end in _find_matching_runs(
                words[start : start + len(source_words)], source_words
            ):
                is_removed[start + run_start : start + run_end] |= (
                    run_end - run_start >= window
                )
        if is_removed.any():
            data = texts.data[texts.offsets[row] : texts.offsets[row + 1]]
            word_starts = (
                spans.starts[spans.offsets[row] : spans.offsets[row + 1]]
                - texts.offsets[row]
            )
            segment_sizes = np.diff(word_starts, prepend=0, append=len(data))
            deduped_texts[row] = data[
                np.repeat(np.append(True, ~is_removed), segment_sizes)
            ].tobytes()
            n_removed[row] = is_removed.sum()
    return deduped_texts, spans.counts(), n_removed


def _find_matching_runs(
    words: list[bytes], source_words: list[bytes]
) -> list[tuple[int, int]]:
    if words == source_words:
        return [(0, len(words))]
    mismatches = [
        i
        for i, (word, source_word) in enumerate(zip(words, source_words))
        if word != source_word
    ]
    return list(zip([0, *(i + 1 for i in mismatches)], [*mismatches, len(words)]))
