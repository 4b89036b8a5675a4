"""Tests for Wu-Manber decontamination, checked against a brute-force n-gram search."""

import re
from itertools import groupby
from random import Random

import numpy as np
import pytest

from casecurve.llm.decontamination import drop_contaminated, find_contamination
from casecurve.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from casecurve.llm.words import WordBatch
from casecurve.llm.wu_manber import ShiftTable, WindowMatcher
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    get_physical_plan,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, window=13):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add("" if item_id is None else str(item_id))
    for doc_id, text in rows:
        words, matched_positions, matched_ids = split_words(text), set(), set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        runs = [
            [position for _, position in run]
            for _, run in groupby(
                enumerate(sorted(matched_positions)), lambda pair: pair[1] - pair[0]
            )
        ]
        spans = [(run[0], run[-1] + 1) for run in runs]
        yield doc_id, len(words), len(matched_positions), spans, sorted(
            matched_ids
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


def make_benchmark_df(items):
    return make_df("item_id bigint, text string", items)


def normalize_rows(rows):
    return sorted(
        ((*row[:3], [tuple(span) for span in row[3]], *row[4:]) for row in rows),
        key=repr,
    )


@pytest.mark.parametrize("window", [1, 2, 3, 5, 13])
def test_finds_all_matches_with_small_vocabulary(window):
    rng = Random(window)

    def generate_small_vocab_text(n_words):
        return " ".join(rng.choices(["a", "B", "é"], [6, 3, 1], k=n_words))

    items = [
        (item_id, generate_small_vocab_text(rng.randrange(20))) for item_id in range(25)
    ]
    rows = [
        (doc_id, generate_small_vocab_text(rng.choice([0, 1, 12, 13, 14, 700])))
        for doc_id in range(40)
    ]
    matcher = WindowMatcher(
        [str(item_id) for item_id, _ in items],
        [text.encode() for _, text in items],
        window,
    )
    results = matcher.search([text.encode() for _, text in rows])
    assert [(n_words, len(hits), item_ids) for n_words, hits, item_ids in results] == [
        (n_words, n_matched, item_ids)
        for _, n_words, n_matched, _, item_ids, _ in brute_force_contamination(
            rows, items, window
        )
    ]


def test_shift_table_skips_most_of_unrelated_text():
    patterns = WordBatch([generate_text(1, 500).encode()])
    text = WordBatch([LONG_TEXT.encode()])
    shift_table = ShiftTable(patterns.hashes(), np.arange(len(patterns) - 12), 13)
    assert len(shift_table.stops(text.hashes())) < len(text) / 500


def test_hash_collisions_do_not_cause_false_matches():
    benchmark_word = b"beginning-a-the-ending".replace(b"-", b"")
    colliding_word = b"beginning-b-the-ending".replace(b"-", b"")
    assert WordBatch([benchmark_word]).hashes() == WordBatch([colliding_word]).hashes()
    assert [
        item_ids
        for _, _, item_ids in WindowMatcher(["x"], [benchmark_word], 13).search(
            [colliding_word, benchmark_word]
        )
    ] == [[], ["x"]]


def test_window_does_not_cross_document_boundaries():
    assert [
        item_ids
        for _, _, item_ids in WindowMatcher(["x"], [b"red fox"], 13).search(
            [b"red", b"fox"]
        )
    ] == [[], []]


def test_prefix_shared_by_all_items_is_compared_only_once(monkeypatch):
    shared_prefix = generate_text(1, 15).encode()
    item_ids = sorted(map(str, range(500)))
    matcher = WindowMatcher(
        item_ids, [shared_prefix + item_id.encode() for item_id in item_ids], 13
    )
    matcher.search([shared_prefix])
    calls, original_phrase = [], WordBatch.phrase
    monkeypatch.setattr(
        WordBatch, "phrase", lambda *args: calls.append(args) or original_phrase(*args)
    )
    assert [
        matched_ids
        for _, _, matched_ids in matcher.search([shared_prefix * 4, b"other"])
    ] == [item_ids, []]
    assert len(calls) == 4 * 3


def test_contamination_threshold_is_five_percent_of_words():
    item = generate_text(1, 13)
    rows = [
        (1, item.upper().replace("É", "é") + " x" * 247),
        (2, item + " x" * 248),
        (3, item[4:]),
    ]
    clean_df = drop_contaminated(
        make_documents_df(rows), make_benchmark_df([(1, item)])
    )
    assert "Exchange" not in get_physical_plan(clean_df)
    assert_rows_equal(clean_df, rows[1:])


@pytest.mark.parametrize("block_bytes", [2**20, 5_000])
def test_edge_cases_match_brute_force_across_block_sizes(block_bytes):
    items = [
        (10, generate_text(5)),
        (9, generate_text(5)),
        (9, generate_text(5)),
        (9, "ONE!"),
        (None, generate_text(9)),
        (3, None),
        (4, "?!"),
    ]
    items.append((5, LONG_TEXT[-12_000:]))
    docs_df = with_clashing_columns(make_documents_df(EDGE_CASE_ROWS))
    benchmark_df = with_clashing_columns(make_benchmark_df(items))
    result_df = find_contamination(docs_df, benchmark_df, block_bytes=block_bytes)
    assert normalize_rows(result_df.collect()) == normalize_rows(
        brute_force_contamination(EDGE_CASE_ROWS, items)
    )


def test_empty_tables():
    assert (
        find_contamination(
            make_documents_df([]), make_benchmark_df([(1, "a b")])
        ).collect()
        == []
    )
    assert_rows_equal(
        find_contamination(make_documents_df([(1, "a b")]), make_benchmark_df([])),
        [(1, 2, 0, [], [], False)],
    )


def test_query_matches_reference_sql(spark, larger_sample):
    result_df = benchmark_contamination(spark, larger_sample.location)
    assert not result_df.filter("contaminated").isEmpty()
    assert_matches_sql(result_df, BENCHMARK_CONTAMINATION_SQL, larger_sample)
