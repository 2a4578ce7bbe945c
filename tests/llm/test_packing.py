from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimhistory.llm.packing import (
    Piece,
    assemble_sequences,
    fill_sequences,
    solve_subset_sum,
    pack_documents,
)
from dimhistory.llm.tokens import ID_TYPE, DocumentEncoder, vocabulary_path
from tests.llm.corpus import generate_edge_case_documents, documents
from tests.llm.test_tokens import reference_token_ids
from tests.support import to_multiset, make_session

VOCABULARY = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, vocabulary_path(VOCABULARY), end_id=1)


def packed_lengths(
    lengths: list[int], capacity: int, max_slack: int
) -> list[list[int]]:
    pieces = (
        Piece(doc_id, 0, size, size, bytes(4 * size))
        for doc_id, size in enumerate(lengths)
    )
    return [
        [piece.length for piece in sequence]
        for sequence in fill_sequences(pieces, capacity, max_slack)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_matches_brute_force(lengths, capacity):
    selected_lengths = solve_subset_sum(
        [lengths.count(length) for length in range(61)], capacity
    )
    subset_sums = [
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    ]
    assert sum(selected_lengths) == max(
        total for total in subset_sums if total <= capacity
    )
    assert Counter(selected_lengths) <= Counter(lengths)


def test_subset_sum_fills_gaps_left_by_greedy_packing():
    assert packed_lengths([5, 4, 4, 3, 2, 2], 10, max_slack=10) == [
        [5, 2, 3],
        [4, 2, 4],
    ]


def test_splits_documents_instead_of_padding_when_no_subset_fits():
    sequences = packed_lengths([1100] * 5000, 2048, max_slack=8)
    assert all(2040 <= sum(sequence) <= 2048 for sequence in sequences[:-1])
    assert sum(map(sum, sequences)) == 1100 * 5000


def test_packs_each_token_exactly_once_into_contiguous_sequences(spark, encoder):
    rows = generate_edge_case_documents()
    pieces = pack_documents(
        documents(spark, rows), encoder, 256, 2, shard_documents=20
    ).collect()
    expected_ids = reference_token_ids(
        vocabulary_path(VOCABULARY), [text for _, text in rows], end_id=1
    )
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, ID_TYPE).tolist(), piece.start)
    ) == Counter(
        (doc_id, len(token_ids), *token)
        for (doc_id, _), token_ids in zip(rows, expected_ids)
        for token in enumerate(token_ids)
    )
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and len(piece.ids) == 4 * piece.length > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 256
    assert sum(size < 254 for size in sequence_lengths.values()) <= len(rows) // 20 + 1


def test_packing_is_independent_of_partitioning(spark, encoder):
    other_spark = make_session(spark, {"spark.sql.shuffle.partitions": "19"})
    rows = generate_edge_case_documents()
    baseline_df = pack_documents(documents(spark, rows, 1), encoder, shard_documents=4)
    repartitioned_df = pack_documents(
        documents(other_spark, rows[::-1], 5), encoder, shard_documents=4
    )
    assert to_multiset(baseline_df) == to_multiset(repartitioned_df)


def test_assembled_sequences_are_padded_and_record_document_offsets(spark, encoder):
    pieces_df = pack_documents(documents(spark, [(1, "a b c"), (2, None)]), encoder, 8)
    (sequence,) = assemble_sequences(pieces_df, 8, pad_id=9).collect()
    (first_doc_tokens,) = reference_token_ids(
        vocabulary_path(VOCABULARY), ["a b c"], end_id=1
    )
    assert np.frombuffer(sequence.ids, ID_TYPE).tolist() == [
        *first_doc_tokens,
        1,
        9,
        9,
        9,
    ]
    assert list(map(tuple, sequence.pieces)) == [(0, 4, 1, 0), (4, 1, 2, 0)]


def test_packing_handles_empty_input(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).isEmpty()


@pytest.mark.parametrize("end_id", [2**16 - 1, 2**16])
def test_shuffle_preserves_token_ids_at_16_bit_boundary(spark, end_id):
    encoder = DocumentEncoder(spark, vocabulary_path(VOCABULARY), end_id)
    (piece,) = pack_documents(documents(spark, [(1, "two words")]), encoder).collect()
    assert piece.length == 3 and piece.ids[8:] == end_id.to_bytes(4, "little")
