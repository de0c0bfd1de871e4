"""Brute-force reference implementations of the corpus operators in pure Python."""

import re
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words: Sequence[str], width: int) -> list[tuple]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return set(windows(words, min(width, len(words)))) if words else set()


def cluster_similar_texts(
    texts: Sequence[str | None], width: int, threshold: Fraction
) -> list[tuple]:
    """Return each text's index, shingle count, connected component and similarity-graph degree."""
    shingle_sets = [shingles(text, width) for text in texts]
    components, degrees = list(range(len(texts))), Counter()
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            degrees.update([i, j])
            low, high = sorted([components[i], components[j]])
            components = [low if label == high else label for label in components]
    return [
        (i, len(shingle_sets[i]), components[i], degrees[i]) for i in range(len(texts))
    ]


def remove_duplicate_spans(rows: Sequence[tuple], width: int) -> list[tuple]:
    """Return (doc_id, word count, removed word count, remaining text) for each (doc_id, text)."""
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for window in windows(split_words(text), width):
            first_doc_by_window.setdefault(window, doc_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        removed_positions = {
            start + offset
            for start, window in enumerate(windows(words, width))
            if doc_id is not None and first_doc_by_window[window] < doc_id
            for offset in range(width)
        }
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), remaining_text))
    return results


def measurements(text: str | None) -> dict[str, int]:
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = windows(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
        "n_exclamations": text.count("!"),
        "n_stutters": sum(left == right for left, right in windows(words, 2)),
    }


def extract_lz_phrases(data: bytes) -> set[bytes]:
    phrases, start = set(), 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in phrases:
            phrases.add(data[start:end])
            start = end
    return phrases
