"""BPE as a lazily determinised finite-state transducer from bytes to token ids.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). This defines a nondeterministic
transducer: a path matches a token byte by byte, and may accept it if it is compatible with the
path's previous token. Subset construction with delayed output (Mohri, 1997) makes it
deterministic. A state is the set of active paths, and a token is emitted as soon as it is in their
common output prefix. Lookahead is therefore bounded by the vocabulary, regardless of input length.
"""

from filinglake.llm.vocabulary import Vocabulary

# Token ids are packed as little-endian unsigned integers of this size.
ID_BYTES = 4

# The transition cache is cleared at this size, which bounds memory without affecting the output.
MAX_TRANSITIONS = 700_000


class Transducer:
    """BPE encoder that does one table lookup per byte, computing and caching transitions on demand.

    A state is identified by its pending bytes: those read but not yet emitted. It has one path for
    each suffix of them that is a token prefix, and that path's output is the encoding of the
    preceding bytes. State ids are multiples of 256, so ``state + byte`` is the transition key.
    """

    def __init__(self, vocabulary: Vocabulary, max_moves: int = MAX_TRANSITIONS):
        self._vocabulary = vocabulary
        self._max_moves = max_moves
        self._unfinished = {
            token[:n] for token in vocabulary.tokens for n in range(1, len(token))
        }
        self._moves: dict[int, tuple[int, bytes]] = {}
        self._restart()

    def encode(self, pretoken: bytes, output: bytearray) -> None:
        """Encode one pre-token and append its packed token ids to ``output``."""
        state, get_transition = 0, self._moves.get
        for byte in pretoken:
            state, emitted = get_transition(state + byte) or self._add_move(state, byte)
            if emitted:
                output += emitted
        output += self._final_outputs[state >> 8]

    def longest_lookahead(self) -> int:
        """Return the maximum number of pending bytes across the cached states."""
        return max(map(len, self._held_bytes))

    def _restart(self) -> None:
        self._moves.clear()
        self._outputs: dict[bytes, bytes] = {}
        self._states = {b"": 0}
        self._held_bytes = [b""]
        self._final_outputs = [b""]

    def _add_move(self, state: int, byte: int) -> tuple[int, bytes]:
        pending = self._held_bytes[state >> 8]
        if len(self._moves) >= self._max_moves:
            self._restart()
            state = self._state(pending)
        pending += bytes([byte])

        prefix = encoded = self._close(pending)
        for n in range(len(pending)):
            if prefix and pending[n:] in self._unfinished:
                path_output = self._closed(pending[:n])
                while not path_output.startswith(prefix):
                    prefix = prefix[:-ID_BYTES]
        for offset in range(0, len(prefix), ID_BYTES):
            token_id = int.from_bytes(prefix[offset : offset + ID_BYTES], "little")
            pending = pending[len(self._vocabulary.tokens[token_id]) :]

        transition = self._state(
            pending, encoded[len(prefix) :]
        ), self._outputs.setdefault(prefix, prefix)
        self._moves[state + byte] = transition
        return transition

    def _state(self, pending: bytes, final_output: bytes = b"") -> int:
        state = self._states.get(pending)
        if state is None:
            final_output = final_output or self._close(pending)
            state = self._states[pending] = len(self._held_bytes) << 8
            self._held_bytes.append(pending)
            self._final_outputs.append(final_output)
        return state

    def _closed(self, pending: bytes) -> bytes:
        return self._final_outputs[self._state(pending) >> 8]

    def _close(self, pending: bytes) -> bytes:
        """Return the delayed output of the only path accepting a token at the end of the bytes."""
        vocabulary = self._vocabulary
        for n in range(len(pending)):
            token_id = vocabulary.ids.get(pending[n:])
            if token_id is not None:
                prefix_output = self._closed(pending[:n])
                previous_id = int.from_bytes(prefix_output[-ID_BYTES:], "little")
                if not prefix_output or vocabulary.can_follow(previous_id, token_id):
                    return prefix_output + token_id.to_bytes(ID_BYTES, "little")
        raise ValueError(f"The vocabulary cannot spell {pending!r}")
