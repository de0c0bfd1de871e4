"""Splits JSON files into one string per document, on the executors.

Spark limits the size of a single parsed value, so a large array must be parsed element by
element. This module only finds the element boundaries; their contents are parsed in the JVM.
"""

import json
import re
import sys
from collections.abc import Iterable, Iterator
from decimal import Decimal, InvalidOperation
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle

from filinglake.schemas import QUARTER_COLUMN

SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        (QUARTER_COLUMN, pa.string()),
        ("doc_index", pa.int32()),
        ("content", pa.string()),
        ("problem", pa.string()),
    ]
)

DOCUMENTS_PER_BATCH = 256

# Spark parses a number without precision loss if it has no exponent and at most this many digits.
MAX_DIGITS = 38

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_STRING_OR_NUMBER = re.compile(r'"(?:[^"\\]++|\\.)*+"|-?[0-9][-+.0-9eE]*')

# Pickle this module by value, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split files into one row per document.

    A malformed file produces a single row with its full text and the error in ``problem``.
    """
    files = (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )
    rows = (
        {**file, **row}
        for file in files
        for row in _parse_document_rows(file.pop("content"))
    )
    while chunk := list(islice(rows, DOCUMENTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, SCHEMA)


def split_json_documents(text: str) -> list[str]:
    """Split a JSON object or array of objects into one string per object.

    Raises ``ValueError`` for any other input.
    """
    inexact_numbers = []

    def track_inexact_number(number: str) -> None:
        if len(number) > MAX_DIGITS or "e" in number or "E" in number:
            inexact_numbers.append(number)

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def skip_whitespace(pos: int) -> int:
        return _WHITESPACE.match(text, pos).end()

    decoder = json.JSONDecoder(
        object_pairs_hook=len,
        parse_int=len,
        parse_float=track_inexact_number,
        parse_constant=reject_constant,
    )
    documents, pos = [], skip_whitespace(0)
    is_array = text.startswith("[", pos)
    pos = skip_whitespace(pos + is_array)
    has_more = not (is_array and text.startswith("]", pos))
    while has_more:
        if not text.startswith("{", pos):
            raise ValueError(f"No document starts at character {pos}")
        _, end = decoder.raw_decode(text, pos)
        documents.append(
            _STRING_OR_NUMBER.sub(_normalize_number, text[pos:end])
            if inexact_numbers
            else text[pos:end]
        )
        inexact_numbers.clear()
        pos = skip_whitespace(end)
        has_more = is_array and text.startswith(",", pos)
        pos = skip_whitespace(pos + has_more)
    if text[pos:].rstrip(" \t\n\r") != ("]" if is_array else ""):
        raise ValueError(f"The file does not end properly at character {pos}")
    return documents


def _parse_document_rows(content: bytes | None) -> Iterator[dict]:
    text = (content or b"").decode(errors="replace")
    try:
        documents = split_json_documents(text)
    except (ValueError, RecursionError) as error:
        yield {"content": text, "problem": str(error)}
    else:
        yield from (
            {"doc_index": index, "content": document}
            for index, document in enumerate(documents)
        )


def _normalize_number(token: re.Match) -> str:
    """Rewrite a number without an exponent or trailing zeros, if short enough to stay exact."""
    if token[0].startswith('"') or token[0].lstrip("-").isdigit():
        return token[0]
    try:
        number = Decimal(token[0]) or Decimal(0)
    except InvalidOperation:
        return token[0]
    if abs(number.adjusted()) > MAX_DIGITS:
        return token[0]
    integer_part, _, fractional_part = f"{number:f}".partition(".")
    return f"{integer_part}.{fractional_part.rstrip('0') or 0}"
