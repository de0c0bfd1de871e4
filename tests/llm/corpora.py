"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filinglake.session import create_local_df

SYLLABLES = "ba ker lin mo sut der na vil po rem ché fa gur ni zo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "  Two\twords\n",
    "no\u00a0break\u2003here \u0085 \x1c \x00",
    "Ünï İstanbul ΣΊΣΥΦΟΣ 漢字 📎📎 e\u0301",
    "it's they'll 'S 12,345.6 <|endoftext|>  \n\n  end \u3000 x ",
    "a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a",
    "x" * 5_000,
]


def words(chance: random.Random, n: int) -> list[str]:
    return [
        "".join(chance.choices(SYLLABLES, k=chance.randint(1, 3))) for _ in range(n)
    ]


def prose(chance: random.Random, n_words: int) -> str:
    """Generate random text with 12 words per sentence and three sentences per line."""
    tokens = words(chance, n_words)
    sentences = [
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def apply_random_edits(chance: random.Random, text: str, n_edits: int) -> str:
    """Return the text with up to `n_edits` random word substitutions, deletions or insertions."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        position = chance.randrange(len(tokens) + 1)
        tokens[position : position + chance.randint(0, 1)] = words(
            chance, chance.randint(0, 1)
        )
    return " ".join(tokens)


def junk(chance: random.Random, n_words: int) -> str:
    tokens = words(chance, n_words)
    variants = [
        " | ".join(tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(f"{word}$$$" for word in tokens),
        " ".join([tokens[0]] * n_words),
    ]
    return chance.choice(variants)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_docs_df(spark, list(enumerate(texts)))


def make_docs_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string").coalesce(3)
