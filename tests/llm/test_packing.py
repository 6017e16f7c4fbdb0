import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gablemark.llm import tokens
from gablemark.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from gablemark.llm.packing_plan import (
    PieceInventory,
    greedy_patterns,
    nonnegative_least_squares,
    plan_patterns,
)
from gablemark.llm.tokens import pack_ids
from tests.llm.corpus import table, with_clashing_columns
from tests.support import values


def sequence_lengths(pieces: list, window: int) -> list[int]:
    """Return sequence lengths, asserting that IDs are consecutive and pieces fit the window without gaps or overlaps."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths))) and max(lengths.values()) <= window
    )
    return list(lengths.values())


@settings(deadline=None, max_examples=60)
@given(st.sampled_from([1, 7, 64, 1001]), st.data())
def test_plan_assigns_every_piece_exactly_once(window, data):
    histogram = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 10**12), max_size=40)
    )
    planned_counts = Counter()
    for pattern in plan_patterns(histogram, window):
        assert (
            pattern.repeats > 0
            and sum(length * count for length, count in pattern.pieces.items())
            <= window
        )
        planned_counts.update(
            {
                length: count * pattern.repeats
                for length, count in pattern.pieces.items()
            }
        )
    assert planned_counts == histogram


def test_least_squares_finds_optimal_packing_missed_by_greedy_algorithm():
    histogram = {4: 600, 3: 1200}
    assert sum(pattern.repeats for pattern in plan_patterns(histogram, 10)) == 600
    assert (
        sum(
            pattern.repeats
            for pattern in greedy_patterns(PieceInventory(histogram), 10)
        )
        == 700
    )


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    combinations = rng.integers(0, 30, (80, 3))
    demand = rng.random(30) ** 3 * 100
    weights = rng.random(30) + 0.1
    repeats = nonnegative_least_squares(combinations, demand, weights)
    pattern_matrix = np.stack([np.bincount(row, minlength=30) for row in combinations])
    gradient = pattern_matrix @ (weights**2 * (repeats @ pattern_matrix - demand))
    assert (
        repeats.min() >= 0
        and gradient.min() > -1e-3
        and np.abs(gradient[repeats > 0]).max() < 1e-3
    )


def test_handles_skewed_lengths_duplicate_rows_and_null_ids(spark):
    rows = (
        [(7, 0, 3)] * 500
        + [(None, 0, 5)] * 20
        + [(doc_id, 0, doc_id % 16 + 1) for doc_id in range(200)]
    )
    pieces_df = with_clashing_columns(
        table(spark, rows, "doc_id long, start long, length long")
    )
    assigned_pieces = assign_pieces_to_sequences(pieces_df, 16).collect()
    assert Counter(
        (piece.doc_id, piece.start, piece.length) for piece in assigned_pieces
    ) == Counter(rows)
    assert {piece.rank for piece in assigned_pieces} == {"rank"}
    lengths = sequence_lengths(assigned_pieces, 16)
    assert sum(lengths) > 0.95 * 16 * len(lengths)


def test_documents_round_trip_through_packed_sequences(spark):
    tokens_by_doc = {
        doc_id: list(range(100 * doc_id, 100 * doc_id + size))
        for doc_id, size in enumerate([25, 10, 3, 6, 7], 1)
    }
    tokenized_df = table(
        spark,
        [
            *(
                (doc_id, pack_ids(token_ids))
                for doc_id, token_ids in tokens_by_doc.items()
            ),
            (9, None),
        ],
        "doc_id long, token_ids binary",
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(
        assign_pieces_to_sequences(split_into_pieces(tokenized_df, 10), 10),
        10,
        pad_id=7,
    ).collect():
        tokens = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert tokens[sequence.length :] == (
            [] if sequence.length in (1, 2, 4, 8) else [7] * (10 - sequence.length)
        )
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.start] = tokens[
                piece.offset : piece.offset + piece.length
            ]
    assert {
        doc_id: sum(map(pieces.get, sorted(pieces)), [])
        for doc_id, pieces in pieces_by_doc.items()
    } == tokens_by_doc
