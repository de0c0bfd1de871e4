"""Word, line, character and repetition counts for each text, computed in a single pass."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from filinglake.llm.tasks import with_arrow_columns, to_utf8_bytes
from filinglake.llm.texts import (
    Spans,
    Texts,
    count_true_per_group,
    find_frequent_keys,
    make_salts,
    hash_windows,
)

TEXT_METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that the text has twice or more",
    "n_lines": "lines with a word",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_exclamations": "exclamation marks",
    "n_stutters": "words that equal the word before",
}

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


def with_text_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``TEXT_METRICS`` columns for each full text. All are 0 for null or empty text."""
    schema = ", ".join(f"{name} bigint" for name in TEXT_METRICS)
    return with_arrow_columns(docs, schema, _compute_text_metrics, to_utf8_bytes(text))


def share(numerator: str, denominator: str) -> Column:
    """Return the ratio of two metrics, clamping the denominator to at least 1."""
    return col(numerator) / greatest(denominator, lit(1))


def _compute_text_metrics(text: pa.Array) -> dict[str, np.ndarray]:
    texts = Texts.of(text)
    data, words = texts.data, texts.words()
    text_indices = words.owners()
    hashes = texts.hashes(words) + make_salts(text_indices)
    repeat_text_indices = text_indices[1:][hashes[1:] == hashes[:-1]]
    word_bytes = np.bincount(text_indices, words.ends - words.starts, len(text)).astype(
        np.int64
    )
    byte_masks = {
        "n_symbols": np.logical_or.reduce([data == symbol for symbol in SYMBOLS]),
        "n_capitals": texts.between("A", "Z"),
        "n_digits": texts.between("0", "9"),
        "n_exclamations": data == ord("!"),
    }
    return {
        "n_words": words.counts(),
        "word_chars": word_bytes
        - count_true_per_group(data & 0xC0 == 0x80, texts.offsets),
        "n_repeat_words": _count_repeated_words(words, hashes),
        "n_stutters": np.bincount(repeat_text_indices, minlength=len(text)),
        **{
            name: count_true_per_group(mask, texts.offsets)
            for name, mask in byte_masks.items()
        },
        **_compute_line_metrics(texts, words),
    }


def _count_repeated_words(words: Spans, hashes: np.ndarray) -> np.ndarray:
    _, window_starts = words.windows(REPEAT_WINDOW)
    repeated_windows, _ = find_frequent_keys(
        hash_windows(hashes, REPEAT_WINDOW)[window_starts], 2
    )
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[window_starts[repeated_windows, None] + np.arange(REPEAT_WINDOW)] = True
    return count_true_per_group(is_repeated, words.offsets)


def _compute_line_metrics(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    lines = texts.runs(texts.data != ord("\n"))
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    _, first_indices = np.unique(
        texts.hashes(lines) + make_salts(lines.owners()), return_index=True
    )
    is_duplicate = has_word.copy()
    is_duplicate[first_indices] = False
    return {
        "n_lines": count_true_per_group(has_word, lines.offsets),
        "n_dup_lines": count_true_per_group(is_duplicate, lines.offsets),
    }
