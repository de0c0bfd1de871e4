"""Tests for the string kernel and the toxicity model. All insulting sentences are synthetic."""

import random
from collections import Counter
from itertools import combinations
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from filinglake.llm import queries, toxicity
from filinglake.llm.corpus import read_corpus
from filinglake.llm.memo import WordCache
from filinglake.llm.sentences import Sentences
from filinglake.llm.string_kernel import (
    GAP_DECAY,
    MAX_SKIPPED_BYTES,
    KERNEL_EXPONENT,
    NystromLandmarks,
)
from filinglake.llm.texts import Texts
from filinglake.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from filinglake.session import create_local_df
from tests.comparing import get_physical_plan, rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, words

INSULTS = ["nitwit", "blockhead", "buffoon", "dimwit"]


def make_sentence(rng: random.Random, word: str = "") -> str:
    return " ".join([*words(rng, 4), word, *words(rng, 4)]) + "."


def labels(spark, label_rows):
    return create_local_df(spark, list(label_rows), "doc_id bigint, toxic int")


def scores(spark, model, texts) -> list[float]:
    return [row[-1] for row in rows_of(score_toxicity(documents(spark, texts), model))]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    texts = [
        make_sentence(rng, INSULTS[i % 4] if i < 200 else "") for i in range(1_000)
    ]
    label_rows = ((i, int(i < 200)) for i in range(1_000))
    return fit_toxicity_model(documents(spark, texts), labels(spark, label_rows))


def test_kernel_matches_brute_force_subsequence_sum():
    def extract_features(word: bytes) -> Counter:
        padded, weights = b" " + word + b" ", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= MAX_SKIPPED_BYTES:
                weights[padded[i], padded[j], padded[k]] += GAP_DECAY ** (k - i - 2)
        norm = np.linalg.norm(list(weights.values()))
        return Counter({key: weight / norm for key, weight in weights.items()})

    samples = [
        b"nitwit",
        b"banana",
        b"a",
        b"nitxwit",
        b"aaaaaa",
        "ché".encode(),
        b"zzz",
    ]
    vectors = list(map(extract_features, samples))
    expected = [[sum(u[key] * v[key] for key in u) for v in vectors] for u in vectors]
    expected = np.array(expected)[:, :3] ** KERNEL_EXPONENT
    landmarks = NystromLandmarks(Texts.of(samples[:3]))
    assert landmarks.project(Texts.of(samples), np.eye(3)) == pytest.approx(
        expected, abs=1e-5
    )
    embeddings = landmarks.project(Texts.of(samples), landmarks.whitening())
    assert embeddings @ embeddings[:3].T == pytest.approx(expected, abs=1e-4)


def test_splits_texts_into_sentences_of_normalized_words():
    sentences = Sentences.of([b"You n i t w i t! N.it-wit, no\nend", b"", b"x" * 40])
    tokens = sentences.words.take(sentences.tokens).to_pylist()
    assert tokens == [b"you", b"nitwit", b"nitwit", b"no", b"end", b"x" * 32, b"x" * 8]
    assert sentences.sentence_offsets.tolist() == [0, 2, 4, 5, 7]
    assert sentences.text_offsets.tolist() == [0, 3, 3, 4]


def test_word_cache_returns_correct_values_when_full(chance):
    cache = WordCache(pa.int64(), max_bytes=500)
    for _ in range(20):
        keys = pa.array(
            {word.encode() for word in words(chance, 20)}, pa.large_binary()
        )
        actual = cache.values(
            keys, lambda misses: pa.array(map(len, misses.to_pylist()), pa.int64())
        )
        assert actual.to_pylist() == list(map(len, keys.to_pylist()))


def test_detects_obfuscated_insults(spark, model, chance):
    obfuscated = ["NITWIT", "n i t w i t", "d.i.m.w.i.t", "block_head", "buf\u200bfoon"]
    obfuscated += [
        "blockhxead",
        "blo0ckhead",
        "buffooon",
        "nittwit",
        "dimmwit",
        "dim1wit",
    ]
    actual = scores(spark, model, [make_sentence(chance, word) for word in obfuscated])
    assert [word for word, score in zip(obfuscated, actual) if score < THRESHOLD] == []


def test_insult_suffix_is_not_flagged(spark, model, chance):
    actual = scores(
        spark, model, [make_sentence(chance, insult[1:]) for insult in INSULTS]
    )
    assert max(actual) < THRESHOLD


def test_small_training_set_learns_insults_without_flagging_co_occurring_words(
    spark, chance
):
    def make_toxic_text(index: int) -> str:
        # The second insult always co-occurs with the first, which alone predicts every label.
        insults = [make_sentence(chance, word) for word in INSULTS[: 1 + index % 2]]
        return " ".join([prose(chance, 100), *insults])

    toxic_texts = [make_toxic_text(i) for i in range(20)]
    shared_prefix = f"{toxic_texts[0]} {make_sentence(chance, 'bystander')}"
    toxic_texts += [f"{shared_prefix} {make_sentence(chance)}" for _ in range(8)]
    texts = toxic_texts + [prose(chance, 120) for _ in range(200)]
    labels_df = labels(
        spark, ((i, int(i < len(toxic_texts))) for i in range(len(texts)))
    )
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    actual = scores(
        spark,
        model,
        [make_sentence(chance, word) for word in (*INSULTS[:2], "bystander")],
    )
    assert [score >= THRESHOLD for score in actual] == [True, True, False]


def test_drop_toxic_is_unaffected_by_text_length(spark, model, chance):
    long_text = prose(chance, 400_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} {make_sentence(chance, 'buffoon')}",
    ]
    filtered_df = drop_toxic(documents(spark, texts), model)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert rows_of(filtered_df) == list(enumerate(texts[:-1]))


@pytest.mark.parametrize(
    "marks", [[], [(0, 0), (1, None), (None, 1)], [(0, 0), (2, 1)]]
)
def test_score_is_constant_without_toxic_training_words(spark, marks):
    texts = ["some words", "other words", None]
    model = fit_toxicity_model(documents(spark, texts), labels(spark, marks))
    (score,) = set(scores(spark, model, texts))
    assert 0 < score < 0.5


def test_training_sample_respects_max_texts_and_max_bytes(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train", lambda texts, is_toxic, _: Counter(map(len, texts))
    )
    docs_df = documents(spark, [str(i).zfill(10 if i % 2 else 100) for i in range(100)])
    labels_df = labels(spark, ((i, i % 2) for i in range(100)))
    assert fit_toxicity_model(docs_df, labels_df, max_texts=20, max_bytes=550) == {
        10: 20,
        100: 5,
    }


def test_predicts_toxicity_on_held_out_documents(spark, larger_data):
    scored_df = queries.toxicity_scores(spark, larger_data).filter("held_out")
    labelled_df = scored_df.join(read_corpus(spark, larger_data, "labels"), "doc_id")
    pairs = rows_of(labelled_df.select("toxic", "predicted"))
    assert mean(predicted for toxic, predicted in pairs if toxic) >= 0.9
    assert mean(predicted for toxic, predicted in pairs if not toxic) <= 0.02
