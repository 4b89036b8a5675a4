"""Tests for joins and order statistics against brute-force results, on skewed, high-fanout and null keys."""

from bisect import bisect_left, bisect_right
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from casecurve.operators import joins
from casecurve.operators.joins import (
    SALT_COLUMN,
    Lookup,
    salted_join,
    join_hot_keys,
    filter_raw_rows_by_keys,
    find_new_distinct_rows,
    anti_join_null_safe,
)
from casecurve.operators.ranking import (
    BAND_BITS,
    max_row_per_key,
    add_row_numbers,
    rank_distinct_values,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan, settings


def test_salted_join_splits_high_fanout_key_without_losing_matches():
    left_rows = list(product(["crowded", "plain", "lonely"], range(3)))
    right_rows = [*(("crowded", n) for n in range(50)), ("plain", 1), ("absent", 2)]
    joined_df = salted_join(
        make_df("key string, day int", left_rows),
        make_df("key string, partner int", right_rows),
        ["key"],
        partners_per_salt=10,
    )
    expected = [
        (key, day, partner)
        for (key, day), (right_key, partner) in product(left_rows, right_rows)
        if key == right_key
    ]
    assert_rows_equal(joined_df.drop(SALT_COLUMN), expected)
    assert_rows_equal(
        joined_df.groupBy("key").agg(F.count_distinct(SALT_COLUMN)),
        [("crowded", 5), ("plain", 1)],
    )


def test_hot_key_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    df = spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key", "xxhash64(id) AS load"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with settings(skew_join_conf):
        joined_df = join_hot_keys(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_anti_join_matches_null_keys_and_keeps_duplicates():
    df = make_df(
        "a string, b string, n int",
        [("x", None, 1), ("x", "", 2), ("x", "", 2), (None, None, 3)],
    )
    excluded_keys_df = make_df("a string, b string", [("x", None), ("x", None)])
    assert_rows_equal(
        anti_join_null_safe(df, excluded_keys_df, ["a", "b"]),
        [("x", "", 2), ("x", "", 2), (None, None, 3)],
    )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(1_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_filter_by_keys_returns_same_rows_above_and_below_broadcast_threshold(
    monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    matched_rows = [("x", None)] * 40
    unmatched_rows = [("x", ""), ("x", ""), (None, None)]
    df = make_df("a string, b string", matched_rows + unmatched_rows)
    keys_df = make_df("a string, b string", [("x", None), ("y", "")])
    for how, expected in (("semi", matched_rows), ("anti", unmatched_rows)):
        filtered_df = filter_raw_rows_by_keys(df, keys_df, ["a", "b"], how)
        assert strategy in get_physical_plan(filtered_df)
        assert_rows_equal(filtered_df, expected)


def test_duplicate_rows_spread_across_partitions_when_keys_are_too_large_to_broadcast(
    monkeypatch,
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    filtered_df = filter_raw_rows_by_keys(
        make_df("key int", [(1,)] * 1_600), make_df("key int", [(1,)]), ["key"], "semi"
    )
    with settings(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        partition_sizes = filtered_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) <= 400


@pytest.mark.parametrize("n_tasks", [16, 64, 256])
def test_largest_partition_shrinks_with_task_count_despite_skewed_key(
    spark, monkeypatch, n_tasks
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = spark.range(90_000, numPartitions=4).selectExpr("if(id % 3 = 0, 0, id) AS key")
    with settings(
        {
            "spark.sql.shuffle.partitions": str(n_tasks),
            "spark.sql.adaptive.enabled": "false",
        }
    ):
        filtered_df = filter_raw_rows_by_keys(
            df, spark.range(90_000).selectExpr("int(id) AS key"), ["key"], "semi"
        )
        partition_sizes = [
            size
            for _, size in filtered_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) <= 3.5 * 90_000 / n_tasks


@pytest.mark.parametrize("limit", [0, 10_000])
def test_lookup_join_handles_hot_null_and_unmatched_keys(monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    rows = list(enumerate(["hot"] * 50 + [None] * 30 + ["cold", "unknown"]))
    values = {"hot": 1, None: 2, "cold": 3, "unused": 4}
    lookup = Lookup.store(make_df("key string, value int", values.items()))
    joined_df = lookup.join(
        make_df("id int, key string", rows), ["key"], spread_by=["id"]
    )
    assert (lookup.count, lookup.is_small) == (4, limit > 0)
    assert_rows_equal(
        joined_df, [(row_id, key, values.get(key)) for row_id, key in rows]
    )


def test_find_new_distinct_rows_matches_set_difference():
    rows = [(1, None), (1, None), (2, None), (None, None), (3, 3), (3, 3)]
    existing_rows = [(2, None), (None, None), (9, 9)]
    assert_rows_equal(
        find_new_distinct_rows(
            make_df("a int, b int", rows), make_df("a int, b int", existing_rows)
        ),
        set(rows) - set(existing_rows),
    )


def test_max_row_per_key_takes_all_values_from_same_row():
    df = make_df(
        "key string, a int, b int",
        [("x", 1, 9), ("x", 2, None), ("x", None, 99), (None, 1, 1), (None, 1, 2)],
    )
    assert_rows_equal(
        max_row_per_key(df, ["key"], ["a", "b"], F.count("*").alias("n")),
        [("x", 2, None, 3), (None, 1, 2, 2)],
    )


def test_rank_distinct_values_across_band_boundaries():
    rng, band_width = Random(1), 2**BAND_BITS
    values = [
        None,
        0,
        -1,
        band_width - 1,
        band_width,
        -band_width,
        -band_width - 1,
        2**62,
        *range(-5 * band_width, 5 * band_width, 7_001),
    ]
    rows = [(rng.choice("aab"), rng.choice(values)) for _ in range(400)]
    expected = []
    for group in "ab":
        sorted_values = sorted(
            value for key, value in rows if key == group and value is not None
        )
        for value in set(sorted_values):
            start = bisect_left(sorted_values, value)
            end = bisect_right(sorted_values, value)
            expected.append(
                (group, value, start, end - start, len(sorted_values) - end)
            )
    assert_rows_equal(
        rank_distinct_values(
            make_df("key string, value bigint", rows), ["key"], "value"
        ),
        expected,
    )


def test_row_numbers_are_consecutive_when_group_spans_partitions():
    groups = {
        "large": [f"name {n}" for n in range(300)],
        "small": ["X city", "X County", "É", ""],
    }
    df = make_df(
        "key string, name string",
        [(key, name) for key, names in groups.items() for name in names],
    )
    with settings(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        numbered_df = add_row_numbers(df, ["key"], ["name"], "number")
    expected = [
        (key, name, number)
        for key, names in groups.items()
        for number, name in enumerate(sorted(names), 1)
    ]
    assert_rows_equal(numbered_df, expected)
