"""Test SimHash fingerprints, bit-sliced Hamming distances and clustering against brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from casecurve.llm.bit_planes import find_close_pairs
from casecurve.llm.queries import near_duplicates, read_table
from casecurve.llm.simhash import SimHash, find_near_duplicates, build_spanning_edges
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    id_order,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def cluster_by_hamming_distance(fingerprints, radius):
    return find_components(
        fingerprints,
        (
            pair
            for pair in combinations(set(fingerprints), 2)
            if (pair[0] ^ pair[1]).bit_count() <= radius
        ),
    )


def brute_force_near_duplicates(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = cluster_by_hamming_distance([fp for _, fp in doc_fingerprints], 2)
    for doc_id, fp in doc_fingerprints:
        yield doc_id, fp, min(
            (
                other_id
                for other_id, other_fp in doc_fingerprints
                if other_fp in components[fp]
            ),
            key=id_order,
        )


def generate_clustered_fingerprints(rng, count):
    """Generate fingerprints clustered around three centres by flipping up to five random bits."""
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(count)
    )
    return [rng.choice(centres) ^ mask for mask in flip_masks]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_search_matches_brute_force_within_each_bucket(radius):
    bucket_sizes = [1, 63, 64, 1, 2, 150, 65]
    fingerprints = generate_clustered_fingerprints(Random(radius), sum(bucket_sizes))
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    left, right = find_close_pairs(
        np.array(fingerprints, np.uint64), bucket_ends, radius
    )
    candidate_pairs = [
        (i, j) for i in range(len(fingerprints)) for j in range(i + 1, bucket_ends[i])
    ]
    expected = [
        (i, j)
        for i, j in candidate_pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert list(zip(left, right, strict=True)) == expected


@pytest.mark.parametrize(
    "settings", [SimHash(max_bucket=12), SimHash(max_distance=3, max_bucket=60)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    many_small_tasks, settings
):
    fingerprints = generate_clustered_fingerprints(Random(1), 900)
    edges = build_spanning_edges(
        make_df("fingerprint bigint", [(to_signed_int64(fp),) for fp in fingerprints]),
        settings,
    ).collect()
    components = find_components(
        fingerprints, [(src % 2**64, dst % 2**64) for src, dst in edges]
    )
    assert components == cluster_by_hamming_distance(
        fingerprints, settings.max_distance
    )


def test_edge_case_rows_and_near_duplicates(either_join):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + n, generate_text(1, 900) + generate_text(n, n // 3))
            for n in range(50)
        ),
        (200, generate_text(5).title()),
    ]
    actual_df = find_near_duplicates(
        with_clashing_columns(make_documents_df(rows))
    ).select("doc_id", "fingerprint", "component_id")
    expected = [
        (doc_id, to_signed_int64(fp), component_id)
        for doc_id, fp, component_id in brute_force_near_duplicates(rows)
    ]
    assert len({fp for _, fp, component_id in expected if component_id == 100}) > 5
    assert_rows_equal(actual_df, expected)


def test_empty_table():
    assert find_near_duplicates(make_documents_df([])).collect() == []


def test_rejects_max_bucket_too_small_for_max_distance():
    with pytest.raises(ValueError, match="max_bucket"):
        SimHash(max_distance=5, max_bucket=16)


def test_query_matches_brute_force(spark, larger_sample):
    rows = (
        read_table(spark, larger_sample.location, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual_df = near_duplicates(spark, larger_sample.location).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_rows_equal(
        actual_df,
        [
            (doc_id, f"{fp:016x}", component_id)
            for doc_id, fp, component_id in brute_force_near_duplicates(rows)
        ],
    )
