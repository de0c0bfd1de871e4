"""Test that fingerprints estimate the Jaccard similarity of two texts' Lempel-Ziv phrase sets."""

import pytest
from pyspark.sql.functions import col

from filinglake.llm.fingerprints import (
    SIGNATURE_SIZE,
    estimate_jaccard,
    extract_lz78_phrases,
    with_fingerprint,
)
from filinglake.session import create_local_df
from tests.comparing import rows_of
from tests.llm.brute_force import extract_lz_phrases
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, prose


def estimate_similarities(spark, pairs: list[tuple]) -> list[float]:
    indexed_pairs = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = create_local_df(spark, indexed_pairs, "n int, a string, b string")
    fingerprints_df = with_fingerprint(with_fingerprint(pairs_df, "a", "a"), "b", "b")
    return [
        value
        for _, value in rows_of(
            fingerprints_df.select("n", estimate_jaccard(col("a"), col("b")))
        )
    ]


def exact_jaccard(left: str, right: str) -> float:
    left_phrases = extract_lz_phrases(left.encode())
    right_phrases = extract_lz_phrases(right.encode())
    return len(left_phrases & right_phrases) / len(left_phrases | right_phrases)


def test_each_phrase_gets_a_unique_code(chance):
    assert extract_lz_phrases(b"aababcabcd a") == {b"a", b"ab", b"abc", b"abcd", b" "}
    for text in [*filter(None, EDGE_CASE_TEXTS), "\0" * 9_000, prose(chance, 20_000)]:
        assert len(extract_lz78_phrases(text.encode())) == len(
            extract_lz_phrases(text.encode())
        )


def test_estimate_is_exact_for_short_texts(spark, chance):
    pairs = [
        (text, apply_random_edits(chance, text, 3))
        for text in (prose(chance, 30) for _ in range(20))
    ]
    assert estimate_similarities(spark, pairs) == pytest.approx(
        [exact_jaccard(*pair) for pair in pairs]
    )


def test_long_texts_are_compared_without_truncation(spark, chance):
    prefix = prose(chance, 20_000)
    pairs = [
        (prefix + prose(chance, n), prefix + prose(chance, n))
        for n in (100, 20_000, 200_000)
    ]
    expected = [exact_jaccard(*pair) for pair in pairs]
    assert estimate_similarities(spark, pairs) == pytest.approx(
        expected, abs=1.5 / SIGNATURE_SIZE**0.5
    )


def test_identical_texts_have_similarity_one_and_null_is_treated_as_empty(spark):
    pairs = [*zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), (None, ""), (None, "text")]
    assert estimate_similarities(spark, pairs) == [1] * (len(pairs) - 1) + [0]
