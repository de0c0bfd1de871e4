"""Test that packing places every token exactly once in a near-minimal number of sequences."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from filinglake.llm import queries
from filinglake.llm.corpus import read_corpus, get_tokenizer_path
from filinglake.llm.packing import (
    SEQUENCE_CAPACITY,
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
)
from filinglake.llm.packing_plan import plan_sequences, solve_lp_relaxation
from filinglake.session import create_local_df
from tests.comparing import rows_of


def packed(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def get_validated_sequence_lengths(placements: list[tuple]) -> list[int]:
    """Assert that the placements have no gaps or overlaps and return each sequence's length."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def test_plan_covers_random_histograms_exactly(chance):
    for _ in range(200):
        capacity, scale = chance.randint(1, 60), chance.choice([1, 5, 10**12])
        lengths = chance.sample(range(1, capacity + 1), chance.randint(0, capacity))
        histogram = {length: chance.randint(1, scale) for length in lengths}
        planned_counts = Counter()
        for configuration, count in plan_sequences(histogram, capacity).items():
            assert 0 < sum(configuration) <= capacity and count > 0
            for length in configuration:
                planned_counts[length] += count
        assert planned_counts == histogram


def test_lp_relaxation_beats_greedy_longest_first_packing():
    demand = {51: 600, 27: 600, 26: 600, 23: 1_200}
    solution = solve_lp_relaxation(
        np.bincount(list(demand), list(demand.values()), 101).astype(int)
    )
    assert sum(solution.values()) == pytest.approx(900, rel=0.03)
    assert plan_sequences(demand, 100).total() <= 927


def test_splits_only_long_documents_with_remainder_in_first_chunk(spark):
    rows = [
        (0, None),
        (1, packed([7] * 3)),
        (2, packed(range(1, 10))),
        (None, packed([5] * 7)),
    ]
    chunks_df = split_into_chunks(
        create_local_df(spark, rows, "doc_id bigint, token_ids binary"), capacity=4
    )
    assert rows_of(chunks_df) == [
        (None, 0, 0, 4, packed([5, 5, 5, 5])),
        (None, 1, 4, 4, packed([5, 5, 5, 0])),
        (0, 0, 0, 1, packed([0])),
        (1, 0, 0, 4, packed([7, 7, 7, 0])),
        (2, 0, 0, 2, packed([1, 2])),
        (2, 1, 2, 4, packed([3, 4, 5, 6])),
        (2, 2, 6, 4, packed([7, 8, 9, 0])),
    ]


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark, chance):
    rows = [
        (doc_id, packed([doc_id + 1] * chance.randrange(100))) for doc_id in range(300)
    ]
    rows += [(300, packed([9] * 20))] * 150 + [(301, packed(range(50_000)))]
    encoded_df = create_local_df(spark, rows, "doc_id bigint, token_ids binary")
    packed_df = pack_chunks(split_into_chunks(encoded_df, 64), 64)
    lengths = get_validated_sequence_lengths(
        rows_of(packed_df.select("sequence_id", "offset", "length"))
    )
    assert sum(lengths) == sum(len(ids) // 4 + 1 for _, ids in rows)
    assert max(lengths) == 64 and len(lengths) <= sum(lengths) / 64 + 5
    sequences = dict(rows_of(assemble_sequences(packed_df).drop("lengths")))
    for chunk in packed_df.collect():
        assert sequences[chunk.sequence_id][4 * chunk.offset :].startswith(
            chunk.token_ids
        )


def test_chunks_with_invalid_lengths_get_null_placement(spark):
    chunks_df = create_local_df(spark, [(None,), (0,), (3,), (9,)], "length int")
    assert rows_of(pack_chunks(chunks_df, 8, ties=())) == [
        (None, None, None),
        (0, None, None),
        (3, 0, 0),
        (9, None, None),
    ]


def test_query_matches_reference_tokenizer_and_packs_near_optimally(spark, given_data):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.MODEL_FILE))
    ids_by_doc = {
        doc_id: [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text, *_ in rows_of(read_corpus(spark, given_data))
    }
    chunks = queries.packed_pieces(spark, given_data).collect()
    for chunk in chunks:
        expected_ids = ids_by_doc[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(packed(expected_ids))
    lengths = get_validated_sequence_lengths(
        [(chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks]
    )
    assert sum(lengths) == sum(map(len, ids_by_doc.values()))
    assert (
        max(lengths) == SEQUENCE_CAPACITY
        and len(lengths) <= math.ceil(sum(lengths) / SEQUENCE_CAPACITY) + 1
    )
