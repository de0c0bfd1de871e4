"""A sentence-level SVM whose kernel is the sum of a subsequence kernel over words.

Labels may apply to sentences or to whole documents. All sentences of a clean text are negative
examples. In a toxic text, the sentences containing the highest-scoring words are the positives.
For data augmentation, those words are also injected into clean sentences in two forms: with a
character inserted (positives, to learn obfuscated spellings), and with the prefix removed
(negatives, so that sharing a suffix with a toxic word does not make a word toxic).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filinglake.llm.sentences import Sentences
from filinglake.llm.string_kernel import NystromLandmarks
from filinglake.llm.texts import Texts

N_LANDMARKS = 384
REGULARISATION = 0.02

# Hard negative mining: each pass adds this many of the highest-scoring clean sentences to the
# training set, scored on the words that are most similar to toxic words.
CLEAN_SENTENCES_PER_PASS = 3_000
MINED_WORDS = 30_000
MINING_PASSES = 3
MAX_TOXIC_SENTENCES = 8_000

N_OBFUSCATED_SENTENCES = 2_000
N_TRUNCATED_SENTENCES = 1_000
INSERTED_BYTES = (ascii_lowercase + digits).encode()

# Words are also scored by a stem of this many bytes, since a single word form may be too rare.
STEM_BYTES = 5
EM_ITERATIONS = 80

# Priors: the expected number of toxic words or stems, and the fraction of their occurrences that
# are benign.
EXPECTED_TOXIC_WORDS = 10
BENIGN_USE_RATE = 0.1

# A word that only co-occurs with other toxic words needs odds this many times higher to be toxic.
INCIDENTAL_WORD_ODDS = 30

# A word counts as toxic if it has at least this probability of making a text toxic.
TOXIC_WORD_THRESHOLD = 0.3

# Number of highest sentence margins that contribute to a text's score.
TOP_SENTENCES = 2

# Margin added by one clearly toxic word, which moves a sentence from -1 (clean) to 1 (toxic).
SINGLE_TOXIC_WORD_MARGIN = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained SVM. A sentence's margin is ``bias`` plus its words' weighted landmark kernels."""

    landmarks: NystromLandmarks
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def word_margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's contribution to its sentence's margin."""
        return self.landmarks.project(Texts.of(words), self.weights)

    def evidence(self, sentences: Sentences, word_margins: np.ndarray) -> np.ndarray:
        """Return per-text features: the top sentence margins clipped to [-1, 1], and a constant 1.

        Any margin in excess of one toxic word's contribution counts as an additional sentence.
        """
        margins = (
            sentences.pool(np.minimum(word_margins, SINGLE_TOXIC_WORD_MARGIN))
            + self.bias
        )
        margins = np.stack(
            [margins, margins - SINGLE_TOXIC_WORD_MARGIN], axis=1
        ).ravel()
        active_idx = np.flatnonzero(margins > -1)
        margins = margins[active_idx]
        text_idx = sentences.texts()[active_idx // 2]
        margins = margins[np.lexsort((-margins, text_idx))]
        rank = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
        is_top = rank < TOP_SENTENCES
        features = np.full((len(sentences.text_offsets) - 1, TOP_SENTENCES + 1), -1.0)
        features[text_idx[is_top], rank[is_top]] = np.minimum(margins[is_top], 1)
        features[:, -1] = 1
        return features

    def scores(self, sentences: Sentences, word_margins: np.ndarray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(self.evidence(sentences, word_margins) @ self.calibration)


def train(
    texts: Sequence[bytes],
    is_toxic: np.ndarray,
    toxic_prior: float,
    n_landmarks: int = N_LANDMARKS,
) -> ToxicityModel:
    """Fit the SVM and calibrate it to ``toxic_prior``, the fraction of toxic texts in the corpus.

    If either class has no words, return a constant model that scores every text as ``toxic_prior``.
    """
    sentences = Sentences.of(texts)
    text_idx = sentences.texts()
    in_toxic_text = is_toxic[text_idx]
    if in_toxic_text.all() or not in_toxic_text.any():
        intercept_only = np.append(
            np.zeros(TOP_SENTENCES), np.log(toxic_prior / (1 - toxic_prior))
        )
        return ToxicityModel(
            NystromLandmarks(Texts.of([b"-"])), np.zeros(1), -1, intercept_only
        )

    word_probs, importance = _score_toxic_words(sentences, is_toxic)
    sentence_max = sentences.pool(word_probs, np.maximum)
    text_max = np.zeros(len(texts))
    np.maximum.at(text_max, text_idx, sentence_max)
    toxic_idx = np.flatnonzero(
        in_toxic_text
        & (sentence_max >= np.minimum(TOXIC_WORD_THRESHOLD, text_max[text_idx]))
    )
    random = np.random.default_rng(0)
    toxic_idx = random.permutation(toxic_idx)[:MAX_TOXIC_SENTENCES]
    clean_idx = random.permutation(np.flatnonzero(~in_toxic_text))

    landmarks, word_margins = _select_landmarks(
        sentences, in_toxic_text, importance, n_landmarks
    )
    whitening = landmarks.whitening()
    mined_word_ids = np.argsort(-word_margins)[:MINED_WORDS]

    def embed(batch: Sentences) -> np.ndarray:
        return batch.pool(landmarks.project(Texts.of(batch.words), whitening))

    toxic_word_ids = sentences.tokens[
        np.repeat(in_toxic_text, np.diff(sentences.sentence_offsets))
    ]
    toxic_word_ids = toxic_word_ids[word_probs[toxic_word_ids] >= TOXIC_WORD_THRESHOLD]
    obfuscated = _inject_toxic_words(
        sentences,
        toxic_word_ids,
        np.resize(clean_idx, N_OBFUSCATED_SENTENCES),
        _obfuscate_word,
        random,
    )
    truncated = _inject_toxic_words(
        sentences,
        toxic_word_ids,
        np.resize(clean_idx, N_TRUNCATED_SENTENCES),
        _truncate_word_start,
        random,
    )
    features = np.concatenate([embed(obfuscated), embed(truncated)])
    targets = np.arange(len(features)) < len(obfuscated.texts())

    is_used = np.zeros(len(text_idx), bool)
    train_idx = np.append(toxic_idx, clean_idx[:CLEAN_SENTENCES_PER_PASS])
    for _ in range(MINING_PASSES):
        hard_negatives = np.argsort(-sentences.pool(word_margins)[clean_idx])[
            :CLEAN_SENTENCES_PER_PASS
        ]
        train_idx = np.union1d(train_idx, clean_idx[hard_negatives])
        new_idx = train_idx[~is_used[train_idx]]
        is_used[new_idx] = True
        new_features = (
            embed(sentences.select(batch_idx))
            for batch_idx in _split_into_batches(new_idx)
        )
        features = np.concatenate([features, *new_features])
        targets = np.append(targets, in_toxic_text[new_idx])
        weights, bias = _fit_svm(features, targets)
        model = ToxicityModel(
            landmarks, whitening @ weights, bias, np.zeros(TOP_SENTENCES + 1)
        )
        word_margins = np.zeros_like(word_margins)
        word_margins[mined_word_ids] = model.word_margins(
            sentences.words.take(mined_word_ids)
        )

    text_features = model.evidence(sentences, model.word_margins(sentences.words))
    return replace(model, calibration=_calibrate(text_features, is_toxic, toxic_prior))


def _split_into_batches(
    values: np.ndarray, batch_size: int = 1_000
) -> list[np.ndarray]:
    return np.split(values, range(batch_size, len(values), batch_size))


def _inject_toxic_words(
    sentences: Sentences,
    toxic_word_ids: np.ndarray,
    sentence_indices: np.ndarray,
    perturb: Callable[[bytes, np.random.Generator], bytes],
    random: np.random.Generator,
) -> Sentences:
    """Return the selected sentences with each first word replaced by a perturbed toxic word."""
    texts = []
    for sentence_idx in sentence_indices if len(toxic_word_ids) else ():
        word = sentences.words[random.choice(toxic_word_ids)].as_py()
        texts.append(
            b" ".join([perturb(word, random), *sentences.spelled(sentence_idx)[1:]])
        )
    return Sentences.of(texts)


def _obfuscate_word(word: bytes, random: np.random.Generator) -> bytes:
    """Duplicate or insert one character at a random position in the word."""
    position = random.integers(1, max(len(word), 2))
    inserted = (
        word[position - 1]
        if random.random() < 0.25
        else random.choice(list(INSERTED_BYTES))
    )
    return word[:position] + bytes([inserted]) + word[position:]


def _truncate_word_start(word: bytes, random: np.random.Generator) -> bytes:
    """Drop the first one or two bytes of the word."""
    return word[random.integers(1, 3) :]


def _score_toxic_words(
    sentences: Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's toxicity probability and its importance, which also grows with toxic uses.

    A word scores highly if it or its stem is concentrated in toxic texts. A word too rare for that
    to be conclusive scores higher if it appears in toxic texts that no other word explains.
    """
    text_idx = np.repeat(sentences.texts(), np.diff(sentences.sentence_offsets))
    stem_ids = (
        pc.binary_slice(sentences.words, 0, STEM_BYTES)
        .dictionary_encode()
        .indices.to_numpy()
    )
    deduped_text_idx, deduped_word_ids = _deduplicate_occurrences(
        text_idx, sentences.tokens, is_toxic
    )
    word_probs = np.zeros(len(stem_ids))
    for word_to_term in (np.arange(len(stem_ids)), stem_ids):
        log_odds = _compute_toxic_log_odds(
            deduped_text_idx, word_to_term[deduped_word_ids], is_toxic
        )
        noisy_or_probs = _fit_noisy_or(
            text_idx, word_to_term[sentences.tokens], is_toxic
        )
        conservative_probs = _sigmoid(log_odds - np.log(INCIDENTAL_WORD_ODDS))
        term_probs = np.maximum(
            conservative_probs, np.sqrt(_sigmoid(log_odds) * noisy_or_probs)
        )
        word_probs = np.maximum(word_probs, term_probs[word_to_term])
    toxic_counts = np.bincount(sentences.tokens, is_toxic[text_idx], len(word_probs))
    return word_probs, word_probs**2 * np.sqrt(toxic_counts)


def _deduplicate_occurrences(
    text_idx: np.ndarray, word: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return distinct (text, word) pairs, counting a duplicated passage once per class."""
    word, n_words = word.astype(np.int64), int(word.max()) + 1
    trigrams = (np.roll(word, 1) * n_words + word) * n_words + np.roll(word, -1)
    _, first_idx = np.unique(2 * trigrams + is_toxic[text_idx], return_index=True)
    return np.divmod(
        np.unique(text_idx[first_idx] * n_words + word[first_idx], return_counts=True)[
            0
        ],
        n_words,
    )


def _compute_toxic_log_odds(
    text_idx: np.ndarray, term_ids: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the posterior log odds that each term is toxic rather than independent of the label.

    Occurrences in long texts are down-weighted, since any word may appear there by chance.
    """
    lengths = np.bincount(text_idx, minlength=len(is_toxic))
    lift = is_toxic / is_toxic.mean() / np.maximum(1, lengths / lengths.mean())
    log_likelihood_ratio = np.bincount(
        term_ids, np.log(BENIGN_USE_RATE + (1 - BENIGN_USE_RATE) * lift)[text_idx]
    )
    return log_likelihood_ratio + np.log(
        EXPECTED_TOXIC_WORDS / (EXPECTED_TOXIC_WORDS + len(log_likelihood_ratio))
    )


def _fit_noisy_or(
    text_idx: np.ndarray, term_ids: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Use expectation maximisation to estimate each term's probability of making a text toxic."""
    n_terms = int(term_ids.max()) + 1
    text_idx, term_ids = np.divmod(
        np.unique(text_idx * n_terms + term_ids, return_counts=True)[0], n_terms
    )
    # Smooth with two clean pseudo-counts so that a term seen only once cannot fully explain a label.
    smoothed_counts = np.bincount(term_ids, minlength=n_terms) + 2
    text_idx, term_ids = text_idx[is_toxic[text_idx]], term_ids[is_toxic[text_idx]]
    term_probs = np.full(n_terms, 1e-3)
    for _ in range(EM_ITERATIONS):
        text_probs = -np.expm1(np.bincount(text_idx, np.log1p(-term_probs[term_ids])))
        term_probs = (
            np.bincount(term_ids, term_probs[term_ids] / text_probs[text_idx], n_terms)
            / smoothed_counts
        )
        is_active = term_probs[term_ids] > 1e-12
        text_idx = text_idx[is_active]
        term_ids = term_ids[is_active]
    return term_probs


def _select_landmarks(
    sentences: Sentences,
    in_toxic_text: np.ndarray,
    importance: np.ndarray,
    n_landmarks: int,
) -> tuple[NystromLandmarks, np.ndarray]:
    """Select the top toxic words, their suffixes and similar clean words as Nystrom landmarks.

    Also returns every word's similarity to the top toxic words.
    """
    top_word_ids = np.argsort(-importance)[: max(1, n_landmarks // 2)]
    top_word_ids = top_word_ids[importance[top_word_ids] >= importance.max() / 1_000]
    seed_landmarks = NystromLandmarks(Texts.of(sentences.words.take(top_word_ids)))
    similarity = seed_landmarks.project(
        Texts.of(sentences.words), np.minimum(1, importance[top_word_ids])
    )
    is_clean = np.repeat(~in_toxic_text, np.diff(sentences.sentence_offsets))
    confusability = similarity * np.sqrt(
        np.bincount(sentences.tokens, is_clean, len(similarity))
    )
    toxic_words = sentences.words.take(top_word_ids).to_pylist()
    suffixes = [word[1:] for word in toxic_words[: n_landmarks // 4] if word[1:]]
    similar_words = sentences.words.take(
        np.argsort(-confusability)[:n_landmarks]
    ).to_pylist()
    landmark_words = list(dict.fromkeys([*toxic_words, *suffixes, *similar_words]))[
        :n_landmarks
    ]
    return NystromLandmarks(Texts.of(landmark_words)), similarity


def _fit_svm(features: np.ndarray, is_toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the weights and bias under the squared hinge loss, using primal Newton steps."""
    sign = np.where(is_toxic, 1, -1).astype(np.float32)[:, None]
    signed_features = np.hstack([features, np.ones_like(sign)])
    signed_features *= sign
    ridge = REGULARISATION * np.eye(signed_features.shape[1])
    is_support = np.ones(len(signed_features), bool)
    for _ in range(30):
        support_vectors = signed_features[is_support]
        weights = np.linalg.solve(
            support_vectors.T @ support_vectors + ridge,
            support_vectors.sum(axis=0, dtype=float),
        )
        was_support = is_support
        is_support = signed_features @ weights.astype(np.float32) < 1
        if (is_support == was_support).all() or not is_support.any():
            break
    return weights[:-1].astype(np.float32), float(weights[-1])


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Fit Platt scaling coefficients, reweighting the classes to their corpus proportions."""
    sample_toxic_rate = is_toxic.mean()
    sample_weight = np.where(
        is_toxic,
        toxic_prior / sample_toxic_rate,
        (1 - toxic_prior) / (1 - sample_toxic_rate),
    )
    # Regularise the top sentence least, so one toxic word suffices when the labels are inconclusive.
    ridge = np.diag([*np.arange(1, TOP_SENTENCES + 1) ** 2, 1e-2])
    coefficients = np.zeros(features.shape[1])
    for _ in range(25):
        probs = _sigmoid(features @ coefficients)
        gradient = (
            sample_weight * (probs - is_toxic)
        ) @ features + ridge @ coefficients
        hessian = (features.T * sample_weight * probs * (1 - probs)) @ features + ridge
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
