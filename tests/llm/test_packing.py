"""Tests that sequence packing includes every token exactly once with little padding."""

from collections import Counter

import numpy as np
import pytest

from termhouse.llm.packing import pack_documents, unpack_sequences
from termhouse.llm.packing_plan import (
    non_negative_least_squares,
    plan_packing,
    solve_repeats,
)
from termhouse.llm.queries import PACKING_TOKENIZER, load_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_reference_token_ids, prose
from tests.support import to_multiset


def test_non_negative_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(1)
    for shape in [(30, 10), (10, 30), (20, 20)]:
        matrix = rng.normal(size=shape)
        target = rng.normal(size=shape[0])
        solution = non_negative_least_squares(matrix, target)
        neg_gradient = (target - matrix @ solution) @ matrix
        assert (
            solution.min() >= 0
            and neg_gradient.max() < 1e-6
            and abs(neg_gradient * solution).max() < 1e-6
        )


def test_solve_repeats_finds_exact_histogram_fit():
    histogram = np.array([0, 7, 12, 0, 7, 0, 5, 0, 0, 0])
    assert dict(solve_repeats(histogram, depth=3)) == {(5, 3, 2): 7, (7, 3): 5}


@pytest.mark.parametrize(
    ("window", "classes"), [(1, 8), (50, 64), (100, 16), (512, 64)]
)
def test_plan_assigns_each_piece_once_without_exceeding_window(window, classes):
    lengths = np.sort(np.random.default_rng(window).integers(1, window + 1, 3000))
    assigned_pieces, sequence_lengths = [], Counter()
    for run in plan_packing(np.bincount(lengths, minlength=window + 1), 3, classes):
        for offset in range(run.pieces):
            assigned_pieces.append((run.first_piece + offset, run.length))
            sequence_lengths[
                run.first_sequence + offset // run.per_sequence
            ] += run.length
    assert sorted(assigned_pieces) == list(enumerate(lengths))
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    assert lengths.sum() / window / len(sequence_lengths) > 1 - 2 / classes


def test_plan_size_stays_bounded_for_a_trillion_pieces():
    histogram = np.array([0, *[4 * 10**9] * 256])
    runs = plan_packing(histogram, 3, 64)
    assert sum(run.pieces for run in runs) == histogram.sum() and len(runs) < 2000


def test_packing_preserves_all_tokens_regardless_of_partitioning(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (-1, prose(0, 20_000)),
        *[(n, prose(n, 1 + n % 70)) for n in range(300)],
    ]
    docs_df = documents(spark, rows)
    vocabulary = load_vocabulary(spark, PACKING_TOKENIZER)
    packed_df = pack_documents(docs_df, vocabulary, window=128, pad_id=9)
    sequences = sorted(packed_df.collect())
    for sequence in sequences:
        end_offsets = np.cumsum([piece.length for piece in sequence.pieces])
        assert [piece.offset for piece in sequence.pieces] == [0, *end_offsets[:-1]]
        assert sequence.n_tokens == end_offsets[-1]
        assert np.frombuffer(sequence.ids, "<u4")[end_offsets[-1] :].tolist() == [9] * (
            128 - end_offsets[-1]
        )
    assert np.mean([sequence.n_tokens for sequence in sequences]) > 0.99 * 128

    expected_token_ids = get_reference_token_ids(
        PACKING_TOKENIZER, [text for _, text in rows]
    )
    pieces = unpack_sequences(packed_df).collect()
    assert to_multiset(
        (p.doc_id, p.start, p.doc_tokens, *np.frombuffer(p.ids, "<u4")) for p in pieces
    ) == (
        to_multiset(
            (doc_id, start, len(ids), *ids[start : start + 128])
            for (doc_id, _), ids in zip(rows, expected_token_ids)
            for start in range(0, len(ids), 128)
        )
    )
    assert (
        sorted(pack_documents(docs_df.coalesce(1), vocabulary, 128, 9).collect())
        == sequences
    )
