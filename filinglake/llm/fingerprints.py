"""Lempel-Ziv phrase fingerprints, whose similarity indicates how well one text compresses another.

Based on Raff and Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard Distance"
(2017). They require no tokenization, so they work on code and any writing system as well as prose.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    arrow_udf,
    sort_array,
    when,
)

from filinglake.llm.tasks import to_utf8_bytes
from filinglake.llm.texts import mix64

SIGNATURE_SIZE = 256

# A phrase is hashed as a base-257 number (a leading 1, then its bytes) modulo this prime.
_PRIME = 2**61 - 1


def extract_lz78_phrases(data: bytes) -> set[int]:
    """Return the LZ78 dictionary as phrase codes. Each phrase is the shortest one not yet seen."""
    dictionary: set[int] = set()
    add, code = dictionary.add, 1
    for byte in data:
        code = code * 257 + byte
        if code >= _PRIME:
            code %= _PRIME
        if code not in dictionary:
            add(code)
            code = 1
    return dictionary


def signature(data: bytes, size: int = SIGNATURE_SIZE) -> np.ndarray:
    """Return a bottom-k sketch: the ``size`` smallest distinct 32-bit phrase hashes, ascending."""
    dictionary = extract_lz78_phrases(data)
    hashes = mix64(np.fromiter(dictionary, np.uint64, len(dictionary))).astype(np.int32)
    hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    return hashes[is_first][:size].copy()


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add the :func:`signature` of each full text as an array column, without a shuffle.

    Identical texts get identical fingerprints, and null or empty text gets an empty one. Rows are
    processed independently, so duplicates are preserved and empty input gives empty output. The
    dictionary size is unbounded, regardless of text length. An existing column called ``name`` is
    replaced, and all other columns pass through.
    """

    @arrow_udf("array<int>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [signature(text.as_py(), size) for text in texts], pa.list_(pa.int32())
        )

    return docs.withColumn(name, fingerprint(to_utf8_bytes(text)))


def estimate_jaccard(left: Column, right: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from fingerprints of ``size``.

    The estimate is the fraction of the union's smallest hashes that appear in both fingerprints.
    Returns 1 if both are empty, and null if either is null.
    """
    sample = F.slice(sort_array(array_union(left, right)), 1, size)
    intersection = array_intersect(array_intersect(left, right), sample)
    both_empty = array_size(left) + array_size(right) == 0
    return when(both_empty, 1.0).otherwise(
        array_size(intersection) / array_size(sample)
    )
