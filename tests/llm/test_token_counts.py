"""Test word-by-word encoding and the token count cache against the reference tokenizer libraries."""

import json
from dataclasses import replace
from functools import cache
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from casecurve.folders import HadoopFolder
from casecurve.llm import tokenizing
from casecurve.llm.queries import TOKEN_CACHE_SETTING, document_token_counts, read_table
from casecurve.llm.token_counts import TokenCountCache, count_tokens
from casecurve.llm.tokenizing import Vocabulary
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns
from tests.support import Outage, assert_rows_equal, fail, settings

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [" "] * 8 + [
    *"\n\t\r\x0b\x1c\x1f\x85\xa0 ᠎ ​ 　﻿́",
    *"word Word 's 'll ' ! ?! 12 é İ ΟΔΟΣ 漢字 😀 <|endoftext|> <|ENDOFTEXT|> <|startoftext|> <s>".split(),
    *". , 。 か 한 ﬁ × \x00 abcdefghijk abcdefghijklmnopqrstuv".split(),
]


@cache
def library_encoder(name):
    content = Vocabulary.load(name).content
    if name == PIECES:
        return SentencePieceProcessor(model_proto=content).encode
    tokenizer = Tokenizer.from_buffer(content)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def expected_counts(rows, name=WORD_LEVEL):
    return [
        (doc_id, len((text or "").encode()), len(library_encoder(name)(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, PIECES])
def test_token_ids_match_library_on_edge_cases_with_word_cache_eviction(
    monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "MEMORY_BITS", 9)
    monkeypatch.setattr(tokenizing, "STRETCH_BYTES", 64)
    tokenizing._get_encoder.cache_clear()
    rng, vocabulary = Random(1), Vocabulary.load(name)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(8_000)]
    assert vocabulary.works_word_by_word == (name != PIECES)
    batches = (
        [text.encode() for text in texts[start : start + 4]]
        for start in range(0, len(texts), 4)
    )
    encoded = [ids for batch in batches for ids in vocabulary.encode(batch)]
    assert [ids.tolist() for ids in encoded] == list(map(library_encoder(name), texts))


def test_falls_back_to_full_text_encoding_when_normalizer_spans_words():
    config = json.loads(Vocabulary.load(BYTE_LEVEL).content)
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "New York"},
        "content": "city",
    }
    vocabulary = Vocabulary("tokenizers", json.dumps(config).encode())
    assert vocabulary.encode([b"in New York"])[0].tolist() == library_encoder(
        BYTE_LEVEL
    )("in city")


def test_edge_case_rows_with_cold_and_partially_warm_cache(tmp_path, either_join):
    vocabulary = Vocabulary.load(WORD_LEVEL)
    for rows in (EDGE_CASE_ROWS[:6], EDGE_CASE_ROWS):
        counts_df = count_tokens(
            with_clashing_columns(make_documents_df(rows)), vocabulary, str(tmp_path)
        )
        assert_rows_equal(counts_df.drop("cached"), expected_counts(rows))


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    vocabulary = Vocabulary.load(WORD_LEVEL)
    cache_path = str(tmp_path)
    count_cache = TokenCountCache(spark, cache_path, vocabulary)
    count_tokens(
        make_documents_df([(1, "red fox"), (2, "red \n fox"), (3, "red fox")]),
        vocabulary,
        cache_path,
    )
    assert count_cache.entries().count() == 1
    new_docs_df = make_documents_df(
        [(4, "red\tfox"), (5, "a blue fox"), (6, "a blue fox")]
    )
    assert_rows_equal(
        count_tokens(new_docs_df, vocabulary, cache_path),
        [(4, 7, 2, True), (5, 10, 3, False), (6, 10, 3, False)],
    )
    assert_rows_equal(
        count_tokens(new_docs_df, vocabulary, cache_path),
        [(4, 7, 2, True), (5, 10, 3, True), (6, 10, 3, True)],
    )
    assert count_cache.entries().count() == 2


def test_cache_entries_are_isolated_per_tokenizer(tmp_path):
    rows = [(1, "red fox"), (2, "red \n\n   fox")]
    for name in (WORD_LEVEL, BYTE_LEVEL, PIECES):
        counts_df = count_tokens(
            make_documents_df(rows), Vocabulary.load(name), str(tmp_path)
        )
        assert_rows_equal(
            counts_df, [(*row, False) for row in expected_counts(rows, name)]
        )
    vocabulary = Vocabulary.load(WORD_LEVEL)
    assert (
        replace(vocabulary, content=vocabulary.content + b" ").digest
        != vocabulary.digest
    )


def test_cache_tolerates_uncommitted_and_duplicate_batches(
    spark, tmp_path, monkeypatch
):
    docs_df = make_documents_df([(1, "red fox")])
    vocabulary = Vocabulary.load(WORD_LEVEL)
    cache_path = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(HadoopFolder, "create_text", fail)
        count_tokens(docs_df, vocabulary, cache_path)
    assert_rows_equal(count_tokens(docs_df, vocabulary, cache_path), [(1, 7, 2, False)])
    count_cache = TokenCountCache(spark, cache_path, vocabulary)
    count_cache.append(count_cache.entries())
    assert_rows_equal(count_tokens(docs_df, vocabulary, cache_path), [(1, 7, 2, True)])


def test_empty_table_does_not_write_to_cache(tmp_path):
    assert (
        count_tokens(
            make_documents_df([]), Vocabulary.load(WORD_LEVEL), str(tmp_path)
        ).collect()
        == []
    )
    assert not list(tmp_path.iterdir())


def test_query_matches_library_and_populates_configured_cache(spark, sample, tmp_path):
    rows = (
        read_table(spark, sample.location, "documents")
        .select("doc_id", "text")
        .collect()
    )
    with settings({TOKEN_CACHE_SETTING: str(tmp_path)}):
        counts_df = document_token_counts(spark, sample.location)
    assert_rows_equal(
        counts_df, [(*row, row[-1] > 2048) for row in expected_counts(rows)]
    )
    assert list(tmp_path.glob("tokenizer=*/batch=*/*.parquet"))
