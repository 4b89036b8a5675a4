"""Test the shard lookup table's balance and stability, and the write/read round trip for shard files."""

import re
from collections import Counter

import pytest
from xxhash import xxh64_digest

from casecurve.llm.queries import read_table, sharded_documents
from casecurve.llm.sharding import ShardTable, assign_shards, write_shards
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_ROWS,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan


def expected_slot(key, n_slots):
    return (
        42
        if key is None
        else int.from_bytes(xxh64_digest(str(key).encode(), seed=42), signed=True)
    ) % n_slots


def test_slots_are_assigned_round_robin_in_preference_order(monkeypatch):
    preferences = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        ShardTable, "_preferences", lambda _, shard: iter(preferences[shard])
    )
    assert ShardTable(["c", "a", "b"], 7).owners() == [
        "b",
        "a",
        "b",
        "a",
        "c",
        "c",
        "a",
    ]


def test_slot_counts_differ_by_at_most_one():
    assert set(Counter(ShardTable.numbered(64).owners()).values()) == {1024, 1025}


def test_adding_a_shard_moves_few_slots_between_existing_shards():
    owner_pairs = zip(
        ShardTable.numbered(64).owners(), ShardTable.numbered(65).owners(), strict=True
    )
    assert (
        sum(after not in (before, "00064") for before, after in owner_pairs)
        < 0.01 * 65_537
    )


@pytest.mark.parametrize(
    ("shards", "n_slots"),
    [([], 7), (["a", "a"], 7), ([""], 7), (["a"], 9), (list("abc"), 2)],
)
def test_rejects_invalid_shard_table_config(shards, n_slots):
    with pytest.raises(ValueError):
        ShardTable(shards, n_slots)


def test_assigns_edge_case_rows_without_shuffle_or_python_udf():
    shard_table = ShardTable.numbered(5, 101)
    sharded_df = assign_shards(
        with_clashing_columns(make_documents_df(EDGE_CASE_ROWS)), shard_table
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange hash", get_physical_plan(sharded_df)
    )
    assert sharded_df.columns == ["doc_id", "text", *CLASHING_NAMES, "shard"]
    assert_rows_equal(
        sharded_df,
        [
            (*row, *CLASHING_NAMES, shard_table.owners()[expected_slot(row[0], 101)])
            for row in EDGE_CASE_ROWS
        ],
    )


def test_resharding_replaces_shard_column(tmp_path):
    sharded_df = write_shards(
        make_documents_df(EDGE_CASE_ROWS),
        ShardTable.numbered(3, 101),
        str(tmp_path / "first"),
    )
    resharded_df = write_shards(
        sharded_df, ShardTable(["all"], 2), str(tmp_path / "second"), key="text"
    )
    assert_rows_equal(resharded_df, [(*row, "all") for row in EDGE_CASE_ROWS])
    assert [
        len(list(shard_dir.glob("*.parquet")))
        for shard_dir in (tmp_path / "first").glob("shard=*")
    ] == [1, 1, 1]


def test_empty_table(tmp_path):
    assert (
        write_shards(
            make_documents_df([]), ShardTable.numbered(3, 101), str(tmp_path / "none")
        ).collect()
        == []
    )


def test_query_writes_every_document_to_expected_shard(spark, sample):
    owners = ShardTable.numbered(64).owners()
    rows = read_table(spark, sample.location, "documents").collect()
    expected = [(*row, owners[expected_slot(row.doc_id, len(owners))]) for row in rows]
    assert_rows_equal(sharded_documents(spark, sample.location), expected)
