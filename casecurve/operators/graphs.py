"""Iterative graph algorithms on DataFrames.

A node is a single orderable column of any type, such as a struct of state and county. Each algorithm runs to
convergence with no iteration limit. Every pass is materialized to shared scratch storage, which truncates the
lineage and means that a lost executor costs only the current pass.
"""

from functools import reduce
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecurve.operators.joins import SALT_COLUMN, Lookup
from casecurve.scratch import materialize, materialize_with_count, new_scratch_path
from casecurve.session import get_shuffle_partitions

# Extra joins against a materialized table are cheaper than extra passes.
JUMPS_PER_PASS = 3
HOPS_PER_PASS = 8

EDGES_PER_SALT = 100_000


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return distinct edges (``node``, ``neighbor``) in both directions, excluding self-loops."""
    forward = F.struct("node", "neighbor")
    backward = F.struct(
        F.col("neighbor").alias("node"), F.col("node").alias("neighbor")
    )
    return (
        edges.filter(F.col("node") != F.col("neighbor"))
        .select(F.inline(F.array(forward, backward)))
        .distinct()
    )


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve ``links`` (``node``, ``target``; one row per node) to their roots by pointer jumping.

    Returns ``node``, ``root`` and ``hops``. A root has no link or links to itself. ``root`` and ``hops`` are null
    for a node whose path leads into a cycle. Each pass concatenates paths from the previous pass, so the
    number of passes is logarithmic in the length of the longest chain.
    """
    initial_paths = links.selectExpr(
        "node", "target", "bigint(node <> target) AS hops", "node = target AS done"
    )
    paths, n_unresolved = materialize_with_count(initial_paths, "NOT done")
    prev_n_unresolved = None
    # Each pass resolves at least the pending path closest to its root, so no progress means only cycles remain.
    while n_unresolved not in (0, prev_n_unresolved):
        path_lookup = Lookup.measure(paths).renamed(
            "target", "next_target", "next_hops", "next_done"
        )
        extended = paths.filter("NOT done")
        for _ in range(JUMPS_PER_PASS):
            extended = path_lookup.join(
                extended, ["target"], spread_by=["node"]
            ).selectExpr(
                "node",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_done, true) AS done",
            )
        prev_n_unresolved = n_unresolved
        paths, n_unresolved = materialize_with_count(
            extended.union(paths.filter("done")), "NOT done"
        )
    return paths.selectExpr(
        "node", "if(done, target, NULL) AS root", "if(done, hops, NULL) AS hops"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` (the smallest ``node`` in the component) and ``component_size`` to ``nodes``.

    ``edges`` must be undirected (see ``to_undirected``) and reference only the given nodes.
    """
    members = materialize(
        relabel(
            nodes.withColumn("leader", F.col("node")),
            "leader",
            find_component_leaders(edges),
        )
    )
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return (
        Lookup.store(components)
        .join(members, ["leader"], spread_by=["node"])
        .drop("leader")
    )


def find_component_leaders(edges: DataFrame) -> Lookup:
    """Map each ``node`` of the undirected ``edges`` to a ``leader``, an arbitrary representative of its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass shrinks the graph by a constant
    fraction regardless of topology, so the number of passes is logarithmic in the node count and does not
    depend on the diameter.
    """
    levels = []
    edges, n_edges = materialize_with_count(edges)
    while n_edges:
        leaders = _choose_leaders(edges, seed=len(levels))
        levels.append(leaders)
        contracted = relabel(relabel(edges, "node", leaders), "neighbor", leaders)
        edges, n_edges = materialize_with_count(
            contracted.filter("node <> neighbor").distinct()
        )
    if not levels:
        return Lookup(edges.toDF("node", "leader"), 0, 0)
    # Compose the mappings from the smallest graph to the largest so that each level is processed once.
    return reduce(
        lambda coarse, fine: Lookup.store(relabel(fine.rows, "leader", coarse)),
        reversed(levels),
    )


def relabel(rows: DataFrame, column: str, leaders: Lookup) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one. ``rows`` must be distinct."""
    joined = leaders.renamed(column, "_replacement").join(
        rows, [column], spread_by=rows.columns
    )
    return joined.withColumn(column, F.coalesce("_replacement", column)).select(
        *rows.columns
    )


def _choose_leaders(edges: DataFrame, seed: int) -> Lookup:
    """Assign each node a nearby ``leader`` by taking a few steps to the lowest seeded hash in its neighbourhood."""
    node, neighbor = (
        F.struct(F.xxhash64(F.lit(seed), col), F.col(col).alias("node"))
        for col in ("node", "neighbor")
    )
    parents = Lookup.store(
        edges.groupBy("node").agg(
            F.min(F.least(node, neighbor))["node"].alias("leader")
        )
    )
    leaders = parents.rows
    for _ in range(JUMPS_PER_PASS):
        leaders = relabel(leaders, "leader", parents)
    return Lookup.store(leaders)


def compute_hop_distances(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node`` and minimum ``hops`` for every node reachable from ``sources`` over the undirected ``edges``.

    Runs a breadth-first search that advances several hops per write. The edges are shuffled and sorted once, then
    persisted on executor disks; lost partitions are recomputed from the materialized copy. In an undirected graph a
    pass can only revisit nodes from the previous two passes, so earlier ones are not read again until the end.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    salt_counts = edges.groupBy("node").agg(
        F.ceil(F.count("*") / EDGES_PER_SALT).alias("_salts")
    )
    hubs = Lookup.store(salt_counts.filter("_salts > 1"))
    salted_edges = (
        _with_salt(edges, hubs, F.pmod(F.xxhash64("neighbor"), "_salts"))
        .repartition(get_shuffle_partitions(spark), "node", SALT_COLUMN)
        .sortWithinPartitions("node", SALT_COLUMN)
        .persist(StorageLevel.DISK_ONLY)
    )
    levels_dir = new_scratch_path(spark, "levels")
    visited = sources.select("node", F.lit(0).alias("hops")).distinct()
    recent_passes = []
    try:
        for depth in count(0, HOPS_PER_PASS):
            visited, frontier_size = materialize_with_count(
                visited, f"hops = {depth}", path=f"{levels_dir}/{depth}"
            )
            if not frontier_size:
                return spark.read.parquet(f"{levels_dir}/*")
            recent_passes = [*recent_passes[-1:], visited]
            visited = visited.filter(F.col("hops") == depth)
            for hops in range(depth + 1, depth + HOPS_PER_PASS + 1):
                visited = _expand_frontier(visited, hops, salted_edges, hubs)
            visited = _min_hops_per_node(
                reduce(DataFrame.union, recent_passes, visited)
            ).filter(F.col("hops") > depth)
    finally:
        salted_edges.unpersist()


def _expand_frontier(
    visited: DataFrame, hops: int, salted_edges: DataFrame, hubs: Lookup
) -> DataFrame:
    """Add the frontier's unvisited neighbours at distance ``hops``.

    ``visited`` is referenced only once, so the query plan grows linearly with the number of hops.
    """
    probes = _with_salt(
        visited, hubs, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    next_hop = F.struct(
        F.when(F.col("hops") == hops - 1, F.col("neighbor")).alias("node"),
        F.lit(hops).alias("hops"),
    )
    joined = probes.join(salted_edges.hint("merge"), ["node", SALT_COLUMN], "left")
    return _min_hops_per_node(
        joined.select(F.inline(F.array(F.struct("node", "hops"), next_hop))).filter(
            "node IS NOT NULL"
        )
    )


def _min_hops_per_node(visited: DataFrame) -> DataFrame:
    return visited.groupBy("node").agg(F.min("hops").alias("hops"))


def _with_salt(rows: DataFrame, hubs: Lookup, salt: Column) -> DataFrame:
    """Add the salt column. The ``salt`` expression can reference ``_salts``, the salt count for the row's node."""
    if hubs.count:
        rows = hubs.join(rows, ["node"], spread_by=rows.columns).fillna({"_salts": 1})
    else:
        rows = rows.withColumn("_salts", F.lit(1).cast("bigint"))
    return rows.withColumn(SALT_COLUMN, salt).drop("_salts")
