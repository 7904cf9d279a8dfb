from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement
from math import ceil
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import Row
from tokenizers import Tokenizer

from starmart.errors import InvalidRequest
from starmart.llm.jobs import packed_documents
from starmart.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from starmart.llm.patterns import enumerate_patterns, fit_repeats, plan_slots
from starmart.llm.tokens import read_tokenizer
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCS, read_texts, with_conflicting_columns


def count_sequences(pieces: list[Row], capacity: int) -> int:
    """Count the sequences, asserting that ids and offsets are contiguous and that none exceeds `capacity`."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert (
            offsets == [piece.offset for piece in sequence_pieces]
            and total_length <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_enumerates_each_pattern_once():
    expected = [
        lengths
        for lengths in combinations_with_replacement(range(12, -1, -1), 4)
        if sum(lengths) == 12
    ]
    assert list(enumerate_patterns(12, 4, 12)) == expected


def test_fit_repeats_finds_non_negative_least_squares_optimum():
    patterns = np.array(list(enumerate_patterns(40, 3, 40)))
    demand = np.append(0.0, np.random.default_rng(0).integers(0, 1000, 40))
    length_counts = np.array(
        [np.bincount(pattern, minlength=41)[1:] for pattern in patterns]
    )
    repeats = fit_repeats(patterns, demand)
    neg_gradient = length_counts @ (
        demand[1:]
        - sum(length_counts[index] * count for index, count in repeats.items())
    )
    assert (
        min(repeats.values()) >= 0
        and neg_gradient.max() < 0.01
        and np.allclose(neg_gradient[list(repeats)], 0, atol=1e-6)
    )


def test_pattern_packing_finds_optimum_missed_by_best_fit():
    slots = plan_slots({51: 600, 27: 600, 26: 600, 23: 1200}, capacity=100, depth=4)
    assert (
        max(slot.first_sequence + slot.pieces // slot.per_sequence for slot in slots)
        == 900
    )


def test_plan_for_billions_of_pieces_is_compact_with_little_padding():
    lengths = np.random.default_rng(1).lognormal(6.3, 1, 200_000).astype(int) % 2048 + 1
    histogram = {
        length: count * 100_003 for length, count in Counter(lengths.tolist()).items()
    }
    slots = plan_slots(histogram, 2048)
    assigned_counts = Counter()
    for slot in slots:
        assert slot.first_rank == assigned_counts[slot.length]
        assigned_counts[slot.length] += slot.pieces
    num_sequences = max(
        slot.first_sequence + slot.pieces // slot.per_sequence for slot in slots
    )
    assert assigned_counts == histogram and len(slots) < 20_000
    assert (
        num_sequences
        < 1.005 * sum(length * count for length, count in histogram.items()) / 2048
    )


def test_sample_corpus_is_packed_losslessly_with_little_padding(spark, medium):
    pieces = packed_documents(spark, medium).collect()
    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = []
    for doc_id, text in read_texts(medium).items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, stop in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(stop - 2048, 0)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    crc32(token_ids[start:stop].tobytes()),
                )
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert count_sequences(pieces, 2048) <= 1.01 * ceil(
        sum(piece.length for piece in pieces) / 2048
    )


def test_edge_case_rows_round_trip_through_sequences(odd_docs):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    packed = pack_pieces(tokenize_into_pieces(odd_docs, 100, end_id=50256), 100)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    pieces = packed.collect()
    restored = defaultdict(dict)
    for piece in pieces:
        restored[piece.doc_id][piece.piece] = sequences[piece.sequence_id][
            piece.offset :
        ][: piece.length]
    count_sequences(pieces, 100)
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        row[0] for row in EDGE_CASE_DOCS
    )
    for doc_id, text, *_ in EDGE_CASE_DOCS:
        *token_ids, eos_id = np.concatenate(
            [part for _, part in sorted(restored[doc_id].items())]
        ).tolist()
        assert (tokenizer.decode(token_ids), eos_id) == (text or "", 50256)


@pytest.mark.parametrize("capacity", [7, 1030])
def test_packing_skewed_duplicate_rows_preserves_columns_and_is_deterministic(
    spark, capacity
):
    length_expr = f"if(id % 2 = 0, 3, id % {capacity} + 1) as length"
    pieces = with_conflicting_columns(
        spark.range(3000).selectExpr(length_expr, "'old' as offset")
    )
    packed = pack_pieces(pieces, capacity)
    assert packed.columns == [*pieces.columns, "sequence_id"] and packed.count() == 3000
    count_sequences(packed.collect(), capacity)
    assert_same_rows(pack_pieces(pieces.repartition(5), capacity), packed.collect())


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(InvalidRequest):
        pack_pieces(spark.createDataFrame([(length,), (4,)], "length int"), capacity=10)


def test_empty_input(no_docs):
    assert assemble_sequences(pack_pieces(tokenize_into_pieces(no_docs))).count() == 0
