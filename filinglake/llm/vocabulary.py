"""Load byte-level BPE vocabularies and derive the merge pair for each token."""

import base64
import json
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

# Tokenizer JSON files store these bytes as is; the rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary:
    """BPE tokens ordered by rank. A token's rank is its id, and lower ranks merge first."""

    def __init__(self, tokens: Sequence[bytes]):
        self.tokens = list(tokens)
        self.ids = {token: rank for rank, token in enumerate(self.tokens)}
        if any(bytes([byte]) not in self.ids for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.halves = [self._last_merge(token) for token in self.tokens]

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a rank file, in which each line holds a Base64-encoded token and its rank."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        tokens_by_rank = {
            int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
        }
        return cls([tokens_by_rank[rank] for rank in range(len(tokens_by_rank))])

    @classmethod
    def from_json(cls, path: str) -> "Vocabulary":
        """Load the non-special tokens of a byte-level model saved by the ``tokenizers`` library."""
        model = json.loads(Path(path).read_bytes())["model"]
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {chr(0x100 + n): byte for n, byte in enumerate(non_printable)}
        merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
        vocab_tokens = sorted(model["vocab"], key=model["vocab"].get)[
            : 256 + len(merged_tokens)
        ]
        if vocab_tokens[256:] != merged_tokens:
            raise ValueError(
                f"The ids in {path} are not the bytes and then the merges in order"
            )
        return cls(
            [bytes(char_to_byte[char] for char in token) for token in vocab_tokens]
        )

    def can_follow(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode back to the same two tokens.

        Merges on both sides of the token boundary are undone in reverse rank order. The pair is
        incompatible if, at any step, the parts adjacent to the boundary would have merged before
        the merge that was just undone.
        """
        tokens, merge_pairs = self.tokens, self.halves
        rank_limit = len(tokens)
        while self.ids.get(tokens[left] + tokens[right], rank_limit) >= rank_limit:
            if merge_pairs[right] and (right >= left or not merge_pairs[left]):
                # Equal ranks merge leftmost first, so a cross-boundary merge also wins a tie here.
                rank_limit = right + 1
                right = merge_pairs[right][0]
            elif merge_pairs[left]:
                rank_limit, left = left, merge_pairs[left][1]
            else:
                return True
        return False

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        """Return the pair of token ids that merge into ``token``, or ``None`` for a single byte."""
        if len(token) < 2:
            return None
        rank = self.ids[token]
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [
                self.ids.get(left + right, rank) for left, right in pairwise(parts)
            ]
            if min(ranks) >= rank:
                raise ValueError(f"No merges of lower rank lead to the token {token!r}")
            i = ranks.index(min(ranks))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return self.ids[parts[0]], self.ids[parts[1]]
