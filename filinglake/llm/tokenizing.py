"""Byte-level BPE encoding and decoding of a text column. Neither operation requires a shuffle.

Token ids are packed as training jobs expect: one binary value of little-endian uint32s per row.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    conv,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from filinglake.llm.memo import WordCache
from filinglake.llm.tasks import (
    WorkerCachedObject,
    with_arrow_columns,
    named,
    to_utf8_bytes,
)
from filinglake.llm.texts import Texts
from filinglake.llm.transducer import ID_BYTES, Transducer
from filinglake.llm.utf8 import REPLACEMENT_BYTES, Utf8Stream
from filinglake.llm.vocabulary import Vocabulary
from filinglake.sizing import MIB

# Pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The regex module recognises them, but the tiktoken and
# tokenizers libraries do not, and split them as symbols.
_RECENT_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Lookup table for the UTF-8 lead bytes of all whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b" \t\n\v\f\r\xc2\xe1\xe2\xe3"))

# Cached words are looked up once per block, so larger blocks amortise the cost.
_ENCODED_BLOCK_BYTES = 4 * MIB


class Tokenizer:
    """BPE encoder and decoder for one vocabulary. Special token names are treated as plain text."""

    def __init__(self, vocabulary: Vocabulary):
        self._transducer = Transducer(vocabulary)
        self._pattern = _compile_split_pattern()
        self._memo = WordCache(pa.large_binary())
        self._spellings = [*vocabulary.tokens, REPLACEMENT_BYTES]
        self._spelling_array = pa.array(self._spellings, pa.large_binary())
        self._is_whole = np.array(
            [Utf8Stream().feed(token) == token for token in self._spellings]
        )

    def encode(self, texts: Texts) -> Texts:
        """Return the packed token ids of each text."""
        offsets = _find_safe_split_points(texts)
        words = Texts(texts.data, offsets).to_arrow().dictionary_encode()
        ids = Texts.of(
            self._memo.values(words.dictionary, self._encode_words).take(words.indices)
        )
        return Texts(ids.data, ids.offsets[np.searchsorted(offsets, texts.offsets)])

    def decode_stream(self, chunks: Iterable[np.ndarray]) -> Iterator[bytes]:
        """Yield the characters completed by each chunk of token ids, then flush the remainder."""
        stream = Utf8Stream()
        for chunk in chunks:
            ids = np.minimum(np.asarray(chunk, np.uint32), len(self._spellings) - 1)
            tokens = Texts.of(self._spelling_array.take(ids))
            data, parts, cursor = tokens.data.tobytes(), [], 0

            # Tokens made of complete characters reset the UTF-8 decoder, so copy them directly.
            partial_idx = np.flatnonzero(~self._is_whole[ids])
            starts = tokens.offsets[partial_idx].tolist()
            ends = tokens.offsets[partial_idx + 1].tolist()
            for start, end in zip([*starts, len(data)], [*ends, len(data)]):
                if cursor < start:
                    parts += stream.finish(), data[cursor:start]
                parts.append(stream.feed(data[start:end]))
                cursor = end
            yield b"".join(parts)
        yield stream.finish()

    def decode(self, packed_ids: pa.Array) -> list[bytes]:
        """Decode each value of packed token ids to UTF-8 text."""
        values = packed_ids.to_numpy(zero_copy_only=False)
        ids = (np.frombuffer(value, "<u4", len(value) // ID_BYTES) for value in values)
        return [b"".join(self.decode_stream([chunk])) for chunk in ids]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # Sort for cache locality: adjacent words share most of their transducer transitions.
        order = pc.sort_indices(words)
        output = bytearray()
        offsets = [0]
        pretokenize = self._pattern.findall
        encode_piece = self._transducer.encode
        for word in words.take(order).to_numpy(zero_copy_only=False):
            text = word.decode(errors="replace")
            if text.removeprefix(" ").isalpha():
                encode_piece(word, output)
            else:
                for piece in pretokenize(text):
                    encode_piece(piece.encode(), output)
            offsets.append(len(output))
        ids = Texts(np.frombuffer(output, np.uint8), np.array(offsets)).to_arrow()
        return ids.take(pc.sort_indices(order))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each text without truncation, adding ``token_ids`` and ``n_tokens`` columns.

    If ``decode_again`` is set, the same pass adds a ``decoded`` column for round-trip validation.
    Null or empty texts produce no tokens, and invalid UTF-8 is read as U+FFFD. Rows are encoded
    independently, so duplicates are preserved and empty input gives empty output.
    """
    tokenizer = WorkerCachedObject(docs.sparkSession, Tokenizer(vocabulary))

    def encode_block(texts: pa.Array) -> dict:
        ids = tokenizer.get().encode(Texts.of(texts))
        columns = {
            "token_ids": ids.to_arrow(),
            "n_tokens": np.diff(ids.offsets) // ID_BYTES,
        }
        if decode_again:
            columns["decoded"] = tokenizer.get().decode(columns["token_ids"])
        return columns

    schema = "token_ids binary, n_tokens bigint" + (
        ", decoded string" if decode_again else ""
    )
    return with_arrow_columns(
        docs,
        schema,
        encode_block,
        to_utf8_bytes(text),
        block_bytes=_ENCODED_BLOCK_BYTES,
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed token ids into a ``decoded`` text column.

    Null decodes to an empty string. Unknown ids and malformed characters become U+FFFD, and
    trailing bytes that do not form a complete id are ignored.
    """
    tokenizer = WorkerCachedObject(df.sparkSession, Tokenizer(vocabulary))
    return with_arrow_columns(
        df,
        "decoded string",
        lambda packed_ids: {"decoded": tokenizer.get().decode(packed_ids)},
        coalesce(named(ids_col), lit(b"")),
    )


def unpack_ids(packed_ids: Column) -> Column:
    """Unpack token ids into an integer array for inspection, preserving nulls."""
    hex_ids = regexp_extract_all(F.hex(packed_ids), lit(".{8}"), 0)
    return transform(
        hex_ids,
        lambda hex_id: conv(
            regexp_replace(hex_id, "(..)" * 4, "$4$3$2$1"), 16, 10
        ).cast("bigint"),
    )


def _compile_split_pattern() -> "regex.Pattern":
    """Compile the split pattern, treating code points added after Unicode 16 as symbols."""
    recent_chars = regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS
    )
    symbol_class = r"[^\s\p{L}\p{N}]"
    pattern = SPLIT_PATTERN.replace(symbol_class, f"[{symbol_class}{recent_chars}]")
    for category in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(f"{category}+", f"[{category}--[{recent_chars}]]+")
    return regex.compile(pattern, regex.VERSION1)


def _find_safe_split_points(texts: Texts) -> np.ndarray:
    """Find offsets where the split pattern always starts a new match, without running the regex.

    Besides text boundaries, these are the last whitespace byte before a non-whitespace character,
    and any ASCII non-letter that follows an ASCII letter.
    """
    is_letter = texts.lower().between("a", "z")
    is_split = np.zeros(len(texts.data) + 1, bool)
    is_split[1:-1] = is_letter[:-1] & ~is_letter[1:] & (texts.data[1:] < 0x80)
    space_idx = np.flatnonzero(texts.blanks()[:-1])
    is_split[space_idx[~_IS_WHITESPACE_LEAD_BYTE[texts.data[space_idx + 1]]]] = (
        is_split[texts.offsets]
    ) = True
    return np.flatnonzero(is_split)
