"""Test sequence packing against a naive best-two-fit implementation and with pack/unpack round trips."""

import struct
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from math import ceil
from random import Random
from zlib import crc32

import pytest

from casecurve.llm.packing import assemble_sequences, best_two_fit, pack_documents
from casecurve.llm.queries import packed_pieces, read_table
from casecurve.llm.tokenizing import Vocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_token_counts import BYTE_LEVEL, library_encoder
from tests.support import assert_rows_equal


def naive_pack(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= capacity - sum(sequence[:-1])
        ]
        if pairs and len(sequence) > 1:
            best_pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (Counter([*remaining, sequence.pop()]) - Counter(best_pair)).elements(),
                reverse=True,
            )
            sequence += best_pair
        yield sequence


def expand_packing_plan(lengths, capacity):
    return [
        sequence
        for sequence, repeats in best_two_fit(Counter(lengths), capacity)
        for _ in range(repeats)
    ]


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*library_encoder(BYTE_LEVEL)(text or ""), 0]
        for piece_index, end in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            piece_tokens = token_ids[max(end - capacity, 0) : end]
            yield doc_id, piece_index, end - len(piece_tokens), len(
                piece_tokens
            ), crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))


def assert_packed(pieces_df, rows, capacity):
    """Assert that the expected pieces are packed contiguously within capacity, and return the sequence count."""
    assert_rows_equal(
        pieces_df.select("doc_id", "piece", "start", "length", "ids_crc32"),
        expected_pieces(rows, capacity),
    )
    sequences = defaultdict(list)
    for sequence_id, offset, length in pieces_df.select(
        "sequence_id", "offset", "length"
    ).collect():
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert expand_packing_plan([4, 4, 3, 3, 3, 3], 10) == [[4, 3, 3], [4, 3, 3]]


@pytest.mark.parametrize("seed", range(40))
def test_histogram_based_plan_matches_naive_packing(seed):
    rng = Random(seed)
    capacity = rng.choice([1, 7, 20, 50])
    lengths = rng.choices(
        [rng.randint(1, capacity) // rng.randint(1, 3) or 1 for _ in range(9)], k=90
    )
    assert expand_packing_plan(lengths, capacity) == list(naive_pack(lengths, capacity))


def test_plan_is_compact_and_near_optimal_for_billions_of_pieces():
    length_counts = {
        length: 10**12 // (300 + abs(length - 400)) ** 2 for length in range(1, 2049)
    }
    plan = list(best_two_fit(length_counts, 2048))
    assert len(plan) < 3 * 2048
    assert (
        sum(repeats for _, repeats in plan)
        < 1.001 * sum(length * count for length, count in length_counts.items()) / 2048
    )


def test_edge_case_rows_and_capacity_boundaries(many_small_tasks):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, " a" * n) for n in (62, 63, 64, 127, 128)),
        *((300 + n, "tie") for n in range(200)),
    ]
    pieces_df = pack_documents(
        with_clashing_columns(make_documents_df(rows)),
        Vocabulary.load(BYTE_LEVEL),
        end_id=0,
        capacity=64,
    )
    assert_packed(pieces_df, rows, 64)


def test_pack_unpack_round_trip():
    rows = [(doc_id, generate_text(doc_id, doc_id * 3)) for doc_id in range(30)]
    pieces_df = pack_documents(
        make_documents_df(rows),
        Vocabulary.load(BYTE_LEVEL),
        end_id=50256,
        capacity=100,
        with_ids=True,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    }
    unpacked = defaultdict(list)
    for row in pieces_df.orderBy("piece").collect():
        unpacked[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert unpacked == {
        doc_id: [*library_encoder(BYTE_LEVEL)(text), 50256] for doc_id, text in rows
    }


def test_empty_table():
    assert (
        pack_documents(
            make_documents_df([]), Vocabulary.load(BYTE_LEVEL), end_id=0
        ).collect()
        == []
    )


def test_query_sequence_count_is_within_one_percent_of_lower_bound(
    spark, larger_sample
):
    rows = (
        read_table(spark, larger_sample.location, "documents")
        .select("doc_id", "text")
        .collect()
    )
    pieces_df = packed_pieces(spark, larger_sample.location)
    (n_tokens,) = pieces_df.groupBy().sum("length").first()
    assert assert_packed(pieces_df, rows, 2048) <= 1.01 * ceil(n_tokens / 2048)
