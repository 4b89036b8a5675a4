"""Tests for chunk-based exact deduplication, checked against brute-force full-text comparison."""

import re
from hashlib import sha256
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from casecurve.llm.exact_dedup import (
    ChunkingConfig,
    build_chunk_recipes,
    chunk_documents,
    find_exact_duplicates,
)
from casecurve.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    id_order,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    get_physical_plan,
)


def normalize_text(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()


def brute_force_duplicates(rows):
    groups = {}
    for row in rows:
        groups.setdefault(normalize_text(row[1]), []).append(row)
    for normalized_text, group in groups.items():
        keep_id, _ = min(group, key=lambda row: (-len(row[1] or ""), id_order(row[0])))
        yield from (
            (
                doc_id,
                keep_id,
                len(group),
                doc_id == keep_id,
                sha256(normalized_text).hexdigest(),
            )
            for doc_id, _ in group
        )


def run_exact_dedup(docs_df, config=ChunkingConfig()):
    return find_exact_duplicates(docs_df, config).drop("recipe", "text_hash")


def get_chunks(text):
    return [
        row.chunk
        for row in chunk_documents(make_documents_df([(1, text)]))
        .orderBy("place")
        .collect()
    ]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id():
    rows = [(1, "ab"), (3, "a b"), (2, "a\nb"), (4, "a b"), (5, "Ab")]
    assert_rows_equal(
        run_exact_dedup(make_documents_df(rows)).drop("text_sha256"),
        [
            (1, 2, 3, False),
            (3, 2, 3, False),
            (2, 2, 3, True),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ],
    )


def test_edge_cases_match_brute_force(either_join):
    rows = [
        *EDGE_CASE_ROWS,
        (20, LONG_TEXT + " "),
        (21, LONG_TEXT + "x"),
        *((100 + n, "hot copy") for n in range(60)),
    ]
    assert_rows_equal(
        run_exact_dedup(with_clashing_columns(make_documents_df(rows))),
        brute_force_duplicates(rows),
    )


def test_digest_collisions_do_not_merge_different_texts(either_join):
    rng = Random(1)
    rows = [
        (doc_id, "".join(rng.choices(["aaaa", "bbbb", "cccc", "éé", " "], k=4)))
        for doc_id in range(300)
    ]
    assert_rows_equal(
        run_exact_dedup(make_documents_df(rows), ChunkingConfig(4, 4, digest_bits=1)),
        brute_force_duplicates(rows),
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        ascii_lowercase,
        "абвгдежзиклмнопрстуфхцчшщыэюя",
        "的一是不了人我在有他这中大来上国",
    ],
)
def test_chunking_is_lossless_and_stable_under_insertion(alphabet):
    text = "".join(Random(2).choices(alphabet, k=60_000))
    chunks_before = get_chunks(text)
    chunks_after = get_chunks("inserted" + text)
    assert b"".join(chunks_before) == text.encode()
    assert all(512 <= len(chunk) <= 4096 for chunk in chunks_before[:-1])
    assert len(set(chunks_before) & set(chunks_after)) >= 0.8 * len(chunks_before)


def test_texts_differing_only_in_invalid_utf8_are_not_duplicates():
    # The bytes are synthetic and deliberately invalid UTF-8.
    binary_df = make_df(
        "doc_id bigint, text binary", [(1, b"a\xff"), (2, b"a\xfe"), (3, b"a \xff")]
    )
    assert_rows_equal(
        run_exact_dedup(binary_df).select("doc_id", "keep_id"), [(1, 3), (2, 2), (3, 3)]
    )


def test_recipes_use_no_python_udfs_and_contain_no_text():
    recipes_df = build_chunk_recipes(make_documents_df([(1, generate_text(1, 2_000))]))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(recipes_df))
    assert (
        dict(recipes_df.dtypes)["recipe"] == "array<struct<digest:bigint,variant:int>>"
    )
    assert recipes_df.select(F.size("recipe")).first()[0] > 5


def test_empty_table():
    assert run_exact_dedup(make_documents_df([])).collect() == []


def test_query_matches_reference_sql(spark, larger_sample):
    assert_matches_sql(
        exact_duplicates(spark, larger_sample.location),
        EXACT_DUPLICATES_SQL,
        larger_sample,
    )
