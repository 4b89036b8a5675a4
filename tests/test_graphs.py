"""Tests for the graph algorithms against plain Python graph traversals."""

from collections import defaultdict, deque
from itertools import pairwise
from random import Random

import pytest

from casecurve.operators import graphs, joins
from casecurve.operators.graphs import (
    connected_components,
    compute_hop_distances,
    resolve_chains,
    to_undirected,
)
from tests.support import assert_rows_equal, make_df, measured_work, settings


def distances_from(sources, edges):
    neighbors = defaultdict(set)
    for node, neighbor in edges:
        neighbors[node].add(neighbor)
        neighbors[neighbor].add(node)
    hops = dict.fromkeys(sources, 0)
    queue = deque(sources)
    while queue:
        node = queue.popleft()
        for neighbor in neighbors[node] - hops.keys():
            hops[neighbor] = hops[node] + 1
            queue.append(neighbor)
    return hops


def make_edges_df(edges):
    return to_undirected(make_df("node int, neighbor int", edges))


def test_to_undirected_drops_duplicates_and_self_loops():
    assert_rows_equal(
        make_edges_df([(1, 2), (1, 2), (2, 1), (3, 3), (2, 4)]),
        [(1, 2), (2, 1), (2, 4), (4, 2)],
    )


def test_resolve_chains_finds_roots_at_any_depth_and_returns_null_for_cycles():
    links = dict(pairwise(range(1_000)))
    links |= {node: 999 for node in range(2_000, 2_500)}
    links |= {3_000: 3_000, 3_001: 3_000, 4_000: 4_001, 4_001: 4_000}
    links |= dict(pairwise([*range(5_000, 5_080), 5_016]))

    def find_root(node):
        for hops in range(len(links) + 1):
            if links.get(node, node) == node:
                return node, hops
            node = links[node]
        return None, None

    resolved_df = resolve_chains(make_df("node int, target int", links.items()))
    assert_rows_equal(resolved_df, [(node, *find_root(node)) for node in links])


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 20_000])
def test_connected_components_on_long_path_star_and_random_edges(
    monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(5)
    nodes = rng.sample(range(1_000), 1_000)
    edges = [*pairwise(nodes[:400]), *((nodes[400], leaf) for leaf in nodes[401:750])]
    edges += [(rng.choice(nodes[750:]), rng.choice(nodes[750:])) for _ in range(120)]
    expected = {}
    for node in nodes:
        if node not in expected:
            members = distances_from([node], edges)
            expected |= {
                member: (member, min(members), len(members)) for member in members
            }
    assert_rows_equal(
        connected_components(make_df("node int", zip(nodes)), make_edges_df(edges)),
        expected.values(),
    )


def test_hop_distances_use_nearest_source_and_traverse_salted_hub(monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_SALT", 10)
    edges = [
        *pairwise(range(30)),
        (3, 9),
        (12, 10),
        (40, 41),
        *((20, leaf) for leaf in range(100, 200)),
    ]
    sources = [0, 0, 14, 77]
    with settings({"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}):
        distances_df = compute_hop_distances(
            make_df("node int", zip(sources)), make_edges_df(edges)
        )
    assert_rows_equal(distances_df, distances_from(sources, edges).items())


def test_hop_distances_on_long_path_limit_writes_and_shuffle_edges_once(tmp_path):
    unreachable_edges = [
        (src, dst)
        for src in range(1_000, 1_200)
        for dst in range(1_000, 1_200)
        if src != dst
    ]
    path_edges = [*pairwise(range(301)), *pairwise(range(300, -1, -1))]
    with measured_work(tmp_path) as task_metrics:
        distances_df = compute_hop_distances(
            make_df("node int", [(0,)]),
            make_df("node int, neighbor int", path_edges + unreachable_edges),
        )
    assert_rows_equal(distances_df, [(node, node) for node in range(301)])
    assert len({file.rsplit("/", 1)[0] for file in distances_df.inputFiles()}) <= 40
    assert (
        len(unreachable_edges)
        <= task_metrics["shuffled_rows"]
        < 1.5 * len(unreachable_edges)
    )
