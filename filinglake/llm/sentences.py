"""Split texts into sentences of normalised words, undoing common word obfuscations."""

import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from filinglake.llm.texts import Texts, counts_to_offsets, owners, ranges

# Longer words and sentences are split, so that content inside a long one is not missed.
MAX_WORD_BYTES = 32
MAX_SENTENCE_WORDS = 24

_PUNCTUATION_PATTERN = re.compile(r"[^\w\s]")
_SPACED_LETTERS_PATTERN = re.compile(r" \w(?: \w){2,}\b")


class Sentences(NamedTuple):
    """``tokens`` index into the distinct ``words``; offsets group them into sentences and texts."""

    words: pa.Array
    tokens: np.ndarray
    sentence_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, raw_texts: Iterable[bytes]) -> "Sentences":
        """Split UTF-8 texts at newlines, and at ``.``, ``!`` or ``?`` followed by a space."""
        texts = Texts.of([_normalize_text(text) for text in raw_texts])
        spans = texts.words()
        lengths = spans.ends - spans.starts
        tokens_per_word = -(-lengths // MAX_WORD_BYTES)
        byte_offsets = _split_oversized_groups(
            counts_to_offsets(lengths), MAX_WORD_BYTES
        )
        encoded = (
            Texts(texts.data[~texts.blanks()], byte_offsets)
            .to_arrow()
            .dictionary_encode()
        )

        line_starts = np.searchsorted(
            spans.starts, np.flatnonzero(texts.data == ord("\n"))
        )
        first_token = counts_to_offsets(tokens_per_word)
        starts = first_token[np.union1d(line_starts, spans.offsets)]
        sentence_offsets = _split_oversized_groups(starts, MAX_SENTENCE_WORDS)
        text_offsets = np.searchsorted(sentence_offsets, first_token[spans.offsets])
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sentence_offsets,
            text_offsets,
        )

    def texts(self) -> np.ndarray:
        """Return the index of the text that each sentence belongs to."""
        return owners(np.diff(self.text_offsets))

    def spelled(self, sentence_idx: int) -> list[bytes]:
        """Return the words of one sentence."""
        start, end = self.sentence_offsets[sentence_idx : sentence_idx + 2]
        return self.words.take(self.tokens[start:end]).to_pylist()

    def pool(self, word_values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate per-word values over each sentence."""
        return reducer.reduceat(word_values[self.tokens], self.sentence_offsets[:-1])

    def select(self, indices: np.ndarray) -> "Sentences":
        """Return the given sentences as one text each, dropping unused words from the vocabulary."""
        starts = self.sentence_offsets[indices]
        ends = self.sentence_offsets[indices + 1]
        tokens = self.tokens[ranges(starts, ends - starts)]
        used_word_ids, tokens = np.unique(tokens, return_inverse=True)
        text_offsets = np.arange(len(indices) + 1)
        return Sentences(
            self.words.take(used_word_ids),
            tokens,
            counts_to_offsets(ends - starts),
            text_offsets,
        )


def _normalize_text(raw: bytes) -> bytes:
    """Lowercase, put each sentence on its own line, strip punctuation and join spaced-out letters."""
    text = raw.decode(errors="replace").lower().replace("\n", "\n ").replace("_", "")
    for terminator in (". ", "! ", "? "):
        text = text.replace(terminator, "\n ")
    text = _PUNCTUATION_PATTERN.sub("", " " + text)
    return _SPACED_LETTERS_PATTERN.sub(
        lambda match: " " + match[0].replace(" ", ""), text
    ).encode()


def _split_oversized_groups(offsets: np.ndarray, max_size: int) -> np.ndarray:
    """Return the offsets of consecutive groups after splitting any larger than ``max_size``."""
    n_parts = -(-np.diff(offsets) // max_size)
    part_idx = ranges(np.zeros_like(n_parts), n_parts)
    return np.append(
        np.repeat(offsets[:-1], n_parts) + max_size * part_idx, offsets[-1]
    )
