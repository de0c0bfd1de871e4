"""Incremental UTF-8 validation for byte streams whose chunk boundaries may split characters."""

REPLACEMENT_BYTES = "�".encode()

_CONTINUATION_RANGE = (0x80, 0xBF)

# Well-formed sequences per the Unicode Standard: lead byte range -> continuation byte ranges.
_VALID_SEQUENCES = {
    (0x00, 0x7F): (),
    (0xC2, 0xDF): (_CONTINUATION_RANGE,),
    (0xE0, 0xE0): ((0xA0, 0xBF), _CONTINUATION_RANGE),
    (0xE1, 0xEC): (_CONTINUATION_RANGE, _CONTINUATION_RANGE),
    (0xED, 0xED): ((0x80, 0x9F), _CONTINUATION_RANGE),
    (0xEE, 0xEF): (_CONTINUATION_RANGE, _CONTINUATION_RANGE),
    (0xF0, 0xF0): ((0x90, 0xBF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    (0xF1, 0xF3): (_CONTINUATION_RANGE, _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    (0xF4, 0xF4): ((0x80, 0x8F), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
}
_CONTINUATIONS_BY_LEAD_BYTE = {
    byte: ranges
    for (low, high), ranges in _VALID_SEQUENCES.items()
    for byte in range(low, high + 1)
}


class Utf8Stream:
    """Emits complete characters and buffers at most three bytes of an incomplete one.

    The state is the expected ranges of the remaining continuation bytes. Each ill-formed sequence
    is replaced with one U+FFFD, so the output is valid UTF-8 and independent of chunk boundaries.
    """

    def __init__(self) -> None:
        self._held = bytearray()
        self._expected: tuple[tuple[int, int], ...] = ()

    def feed(self, data: bytes) -> bytes:
        """Consume a chunk of bytes and return the characters it completes."""
        output = bytearray()
        for byte in data:
            if self._expected and self._expected[0][0] <= byte <= self._expected[0][1]:
                self._expected = self._expected[1:]
            else:
                output += self.finish()
                if byte not in _CONTINUATIONS_BY_LEAD_BYTE:
                    output += REPLACEMENT_BYTES
                    continue
                self._expected = _CONTINUATIONS_BY_LEAD_BYTE[byte]
            self._held.append(byte)
            if not self._expected:
                output += self._held
                self._held.clear()
        return bytes(output)

    def finish(self) -> bytes:
        """Reset to the initial state, returning U+FFFD if an incomplete character was buffered."""
        if not self._expected:
            return b""
        self._held.clear()
        self._expected = ()
        return REPLACEMENT_BYTES
