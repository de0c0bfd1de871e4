"""Test that substring deduplication removes the same words as a brute-force index of all windows."""

import pyarrow as pa
import pytest

from filinglake.llm import substrings
from filinglake.llm.substrings import (
    compact_paths,
    remove_repeated_passages,
    repeated_edges,
)
from filinglake.llm.tasks import to_utf8_bytes
from tests.comparing import assert_same_rows, rows_of
from tests.llm import brute_force as plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    make_docs_df,
)


def assert_dedup_matches_brute_force(spark, rows: list[tuple], window: int) -> None:
    actual = rows_of(remove_repeated_passages(make_docs_df(spark, rows), window))
    normalised = [
        (doc_id, *counts, " ".join(plain.split_words(text)))
        for doc_id, text, *counts in actual
    ]
    assert_same_rows(normalised, plain.remove_duplicate_spans(rows, window))


@pytest.mark.parametrize("window", [1, 7])
def test_matches_brute_force_on_highly_branching_graph(spark, chance, window):
    texts = [" ".join(chance.choices("abc", k=chance.randrange(60))) for _ in range(80)]
    assert_dedup_matches_brute_force(spark, list(enumerate(texts, start=-40)), window)


def test_matches_brute_force_with_duplicates_skew_and_edge_cases(
    spark, chance, as_if_large
):
    passage = prose(chance, 60)
    original = prose(chance, 200)
    long_text = prose(chance, 100_000)
    texts = [f"{prose(chance, 20)} {passage}\n{prose(chance, 20)}" for _ in range(100)]
    texts += [
        apply_random_edits(chance, original, chance.randint(0, 5)) for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(chance, long_text, 1_500),
        passage.upper(),
    ]
    chance.shuffle(texts)
    duplicate_id_rows = [
        (2**62, original),
        (2**62, original),
        (2**62, apply_random_edits(chance, original, 3)),
    ]
    assert_dedup_matches_brute_force(
        spark, [*enumerate(texts), *duplicate_id_rows, (None, original)], 13
    )


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c a b c", " x\n\na  b\tc\ny  z ", "a b c", "x  y", None]
    deduplicated_df = remove_repeated_passages(documents(spark, texts), window=3)
    assert [row[1] for row in rows_of(deduplicated_df)] == [
        texts[0],
        " x\n\ny  z ",
        "",
        "x  y",
        None,
    ]


def test_compacted_paths_end_where_source_document_changes(spark):
    texts = ["a b c d e", "d e f g", "z a b c d e f g", "u u u u u u", "u u u u u u"]
    edges_df = repeated_edges(
        documents(spark, texts).select(to_utf8_bytes("text"), "doc_id"), 3, n_bytes=0
    )
    assert rows_of(compact_paths(edges_df, 3)) == [
        (2, 1, 0, 0, 5),
        (2, 4, 1, 0, 4),
        (4, 0, 3, 0, 6),
    ]


def test_keeps_words_that_fail_verification_against_source_passage():
    candidate_spans = pa.array([[{"start": 0, "passage": b"a b c X e f"}]])
    remaining, _, n_removed = substrings._remove_duplicate_spans(
        pa.array([b"a b c d e f"]), candidate_spans, window=3
    )
    assert (remaining, list(n_removed)) == ([b"d e f"], [3])


def test_hot_edge_sends_only_one_document_to_its_primary_bucket():
    single_doc_buckets = substrings._emit_occurrences(
        pa.array([b"a b c"]), pa.array([0]), 3
    )[1]
    hot_edge_buckets = substrings._emit_occurrences(
        pa.array([b"a b c"] * 500), pa.array(range(1, 501)), 3
    )[1]
    assert (hot_edge_buckets == single_doc_buckets[0]).sum() == 1
