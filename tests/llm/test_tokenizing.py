"""Tests that encoding matches tiktoken and that decoding is independent of chunk boundaries."""

import struct
from hashlib import sha256
from unicodedata import category

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from filinglake.llm import queries
from filinglake.llm.corpus import read_corpus, get_tokenizer_path
from filinglake.llm.texts import Texts
from filinglake.llm.tokenizing import (
    SPLIT_PATTERN,
    Tokenizer,
    decode,
    encode,
    unpack_ids,
)
from filinglake.llm.transducer import Transducer
from filinglake.llm.utf8 import Utf8Stream
from filinglake.llm.vocabulary import Vocabulary
from filinglake.session import create_local_df
from tests.comparing import get_physical_plan, rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
EDGE_TEXT_FRAGMENTS = st.sampled_from(
    [*" \n\t\u00a0\u2003\u3000\x1c\x85'sdtlmvre1٣.é漢📎\u0301", "'ll", "  "]
)
EDGE_BYTES = st.sampled_from(b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xed\xf0\xf4\xff")
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def make_tiktoken_encoding(
    vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=vocabulary.ids, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer(vocabulary)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoding(vocabulary).encode_ordinary


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(st.lists(EDGE_TEXT_FRAGMENTS).map("".join), max_size=4))
def test_encode_matches_tiktoken_on_arbitrary_text(tokenizer, expected_ids, texts):
    actual = (
        tokenizer.encode(Texts.of([text.encode() for text in texts]))
        .to_arrow()
        .to_pylist()
    )
    assert actual == [packed(expected_ids(text)) for text in texts]


def test_encode_matches_tiktoken_on_recent_unicode_letters_and_numbers(
    tokenizer, expected_ids
):
    unassigned = "".join(
        filter(lambda char: category(char) == "Cn", map(chr, range(0x110000)))
    )
    texts = [
        f"{char}'s {char}1 -{char}'ll"
        for char in regex.findall(r"[\p{L}\p{N}]", unassigned)
    ]
    actual = (
        tokenizer.encode(Texts.of([text.encode() for text in texts]))
        .to_arrow()
        .to_pylist()
    )
    assert [
        text for text, ids in zip(texts, actual) if ids != packed(expected_ids(text))
    ] == []


def test_random_merges_match_tiktoken_across_transition_table_resets(chance):
    for _ in range(40):
        tokens = list(BYTE_TOKENS)
        for _ in range(30):
            merged = b"".join(chance.choices([b"a", b"b", *tokens[256:]], k=2))
            if (
                len(
                    make_tiktoken_encoding(Vocabulary(tokens), ".+").encode(
                        merged.decode()
                    )
                )
                == 2
            ):
                tokens.append(merged)
        text = "".join(chance.choices("ab", [3, 1], k=400))
        output = bytearray()
        Transducer(Vocabulary(tokens), max_moves=25).encode(text.encode(), output)
        assert output == packed(
            make_tiktoken_encoding(Vocabulary(tokens), ".+").encode(text)
        )


def test_lookahead_is_bounded_on_long_input(vocabulary, chance):
    transducer = Transducer(vocabulary)
    for piece in (
        b"a" * 50_000,
        b"-" * 50_000,
        bytes(chance.choices(b"etaoin", k=50_000)),
    ):
        transducer.encode(piece, bytearray())
    assert transducer.longest_lookahead() <= 2 * max(map(len, vocabulary.tokens))


def test_encode_matches_tiktoken_with_multilingual_vocabulary():
    vocabulary = Vocabulary.from_ranks(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    text = " ".join(filter(None, EDGE_CASE_TEXTS)) + " Привет, こんにちは世界 مرحبا"
    actual = Tokenizer(vocabulary).encode(Texts.of([text.encode()])).data.tobytes()
    assert actual == packed(make_tiktoken_encoding(vocabulary).encode_ordinary(text))


def test_json_and_rank_files_load_same_vocabulary(vocabulary):
    assert (
        Vocabulary.from_json(get_tokenizer_path(queries.MODEL_FILE)).tokens
        == vocabulary.tokens
    )


@pytest.mark.parametrize("tokens", [BYTE_TOKENS[1:], [*BYTE_TOKENS, b"abc"]])
def test_rejects_invalid_bpe_vocabulary(tokens):
    with pytest.raises(ValueError):
        Vocabulary(tokens)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(EDGE_BYTES)))
def test_utf8_stream_replaces_invalid_bytes_like_python(chunks):
    stream = Utf8Stream()
    output = b"".join(
        [*(stream.feed(bytes(chunk)) for chunk in chunks), stream.finish()]
    )
    assert output.decode() == b"".join(map(bytes, chunks)).decode(errors="replace")


@HYPOTHESIS_SETTINGS
@given(chunks=st.lists(st.lists(st.integers(0, 600))))
def test_decode_stream_yields_only_complete_characters(tokenizer, vocabulary, chunks):
    parts = [part.decode() for part in tokenizer.decode_stream(map(np.array, chunks))]
    token_bytes = b"".join(
        vocabulary.tokens[token_id] for chunk in chunks for token_id in chunk
    )
    assert "".join(parts) == token_bytes.decode(errors="replace")


def test_round_trip_preserves_edge_case_and_long_texts(
    spark, vocabulary, expected_ids, chance
):
    texts = [*EDGE_CASE_TEXTS, prose(chance, 1_000) * 900]
    encoded_df = encode(documents(spark, texts), vocabulary)
    result_df = decode(encoded_df, vocabulary).select("doc_id", "token_ids", "decoded")
    assert "Exchange" not in get_physical_plan(result_df)
    assert rows_of(result_df) == [
        (doc_id, packed(expected_ids(text or "")), text or "")
        for doc_id, text in enumerate(texts)
    ]


def test_decode_handles_null_unknown_and_truncated_ids(spark, vocabulary):
    letter_id = vocabulary.ids[b"a"]
    lead_byte_id = vocabulary.ids[b"\xc3"]
    values = [
        None,
        packed([letter_id, 4_000_000_000]),
        packed([lead_byte_id]),
        packed([letter_id]) + b"\x01",
    ]
    df = create_local_df(
        spark, list(enumerate(values)), "n int, token_ids binary"
    ).coalesce(1)
    assert rows_of(
        decode(df, vocabulary).select("n", "decoded", unpack_ids(df.token_ids))
    ) == [
        (0, "", None),
        (1, "a\ufffd", [letter_id, 4_000_000_000]),
        (2, "\ufffd", [lead_byte_id]),
        (3, "a", [letter_id]),
    ]


def test_token_round_trip_digests_match_tiktoken(spark, given_data, expected_ids):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, *_ in rows_of(read_corpus(spark, given_data))
        for ids in [expected_ids(text)]
    ]
    assert rows_of(queries.token_round_trip(spark, given_data)) == expected
