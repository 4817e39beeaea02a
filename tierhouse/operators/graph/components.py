"""Weakly and strongly connected components.

Both kinds of component are identified by their smallest node.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tierhouse.operators.graph.edges import (
    NumberedGraph,
    explode_rows,
    join_endpoint_values,
)
from tierhouse.operators.graph.ordering import compute_topological_levels
from tierhouse.operators.joins import prepare_lookup, union_all
from tierhouse.sources.scratch import pinned

_HOPS_PER_PASS = 4
# XORing node IDs with a seed gives a random ordering. XORing again recovers the original IDs.
_ORDERING_SEEDS = {f"first_{n}": random.Random(n).getrandbits(63) for n in range(4)}


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` and ``component_size``, ignoring direction.

    Each iteration assigns every node a leader, the lowest-ranked of itself and its neighbours,
    and contracts the graph to those leaders. Ranks are randomized between iterations, so the
    graph shrinks by a roughly constant fraction regardless of its topology.
    """
    edges = pinned(edges.select("src", "dst"))
    pairs = [(node, other) for node in ("src", "dst") for other in ("src", "dst")]
    leader_maps: list[DataFrame] = []
    while not leader_maps or not edges.isEmpty():
        # Rank by name first, so a star centred on its smallest node contracts in one iteration.
        rank = xxhash64(lit(len(leader_maps)), "other") if leader_maps else lit(0)
        leader = F.min(struct(rank, "other"))["other"].alias("leader")
        neighbours = explode_rows(edges, ("node", "other"), *pairs)
        leader_maps.append(prepare_lookup(neighbours.groupBy("node").agg(leader)))
        contracted = (
            join_endpoint_values(edges, leader_maps[-1])
            .select("at_src", "at_dst")
            .toDF("src", "dst")
        )
        edges = pinned(contracted.filter(col("src") != col("dst")).distinct())

    members = leader_maps[0]
    for leader_map in leader_maps[1:]:
        members = members.join(
            leader_map.toDF("leader", "next"), "leader", "left"
        ).select("node", coalesce("next", "leader").alias("leader"))
    return _label_components(pinned(members), "node")


def cycle_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges on a cycle, with their ``component`` and ``component_size``.

    Only nodes both upstream and downstream of a cycle can be on one. These candidates are
    coloured by their lowest-ranked ancestor and descendant under several random orderings. A cycle
    never spans colours, and a colour whose ancestor and descendant are the same node is that
    node's strongly connected component. The few edges within other colours are recoloured.
    """
    graph = NumberedGraph.of(edges)
    _, blocked = compute_topological_levels(_add_reversed_graph(graph.edges))
    candidates = (
        blocked.groupBy(_original_node_id(col("id"))).count().filter(col("count") == 2)
    )
    remaining = join_endpoint_values(graph.edges, prepare_lookup(candidates)).select(
        "src", "dst"
    )
    members: list[DataFrame] = []
    while not members or not remaining.isEmpty():
        colours = prepare_lookup(_assign_colours(remaining))
        members.append(colours.select("id", "colour.leader").dropna())
        unresolved = join_endpoint_values(
            remaining, colours.filter(col("colour.leader").isNull())
        )
        remaining = pinned(unresolved.filter("at_src = at_dst").select("src", "dst"))

    leaders = prepare_lookup(
        graph.nodes.join(union_all(members), "id").select("node", "leader")
    )
    scc_edges = join_endpoint_values(graph.named_edges, leaders).filter(
        "at_src = at_dst"
    )
    return _label_components(
        scc_edges.selectExpr("src", "dst", "at_src AS leader").distinct(), "src"
    )


def _add_reversed_graph(edges: DataFrame) -> DataFrame:
    """Add a reversed copy of the graph, using bitwise-complemented (negative) node IDs."""
    reversed_edge = (bitwise_not("dst"), bitwise_not("src"))
    return explode_rows(edges, ("src", "dst"), ("src", "dst"), reversed_edge)


def _original_node_id(node: Column) -> Column:
    return greatest(node, bitwise_not(node))


def _assign_colours(edges: DataFrame) -> DataFrame:
    """Assign each ``id`` a ``colour``, whose ``leader`` is set if it is a complete component."""
    node = col("node")
    upstream, downstream = (
        F.max(when(direction, struct(*_ORDERING_SEEDS)))
        for direction in (node >= 0, node < 0)
    )
    leaders = (
        when(
            upstream[rank_col] == downstream[rank_col],
            upstream[rank_col].bitwiseXOR(seed),
        )
        for rank_col, seed in _ORDERING_SEEDS.items()
    )
    leader = coalesce(*leaders).alias("leader")
    colour = struct(upstream.alias("above"), downstream.alias("below"), leader)
    min_ranks = _min_ancestor_ranks(_add_reversed_graph(edges))
    return min_ranks.groupBy(_original_node_id(node).alias("id")).agg(
        colour.alias("colour")
    )


def _min_ancestor_ranks(edges: DataFrame) -> DataFrame:
    """Return the minimum rank among each ``node`` and its ancestors, for every ordering.

    Each iteration also sends a node the ranks held by its current lowest-ranked ancestors
    (pointer jumping), so updates propagate over increasing distances.
    """
    with_self_loops = explode_rows(
        edges, ("node", "dst"), ("src", "dst"), ("src", "src"), ("dst", "dst")
    )
    adjacency = pinned(with_self_loops.distinct())
    node = col("node")
    sign_mask = shiftright("node", 63)
    ranks = [
        _original_node_id(node).bitwiseXOR(seed).alias(c)
        for c, seed in _ORDERING_SEEDS.items()
    ]
    shortcuts = [
        (col(c).bitwiseXOR(seed).bitwiseXOR(sign_mask), node)
        for c, seed in _ORDERING_SEEDS.items()
    ]
    min_ranks = [F.min(c).alias(c) for c in _ORDERING_SEEDS]
    previous_ranks = array(
        *(F.min(when(node == col("dst"), col(c))) for c in _ORDERING_SEEDS)
    )
    has_changed = (array(*map(F.min, _ORDERING_SEEDS)) != previous_ranks).alias(
        "has_news"
    )
    # Grouping by more than the next join key lets AQE split that join's skewed partitions.
    group_keys = [col("dst").alias("node"), (col("dst") < 0).alias("is_reversed")]

    messages = adjacency.select("*", *ranks)
    while True:
        for _ in range(_HOPS_PER_PASS - 1):
            messages = (
                messages.groupBy(*group_keys).agg(*min_ranks).join(adjacency, "node")
            )
        node_ranks = pinned(messages.groupBy(*group_keys).agg(*min_ranks, has_changed))
        if node_ranks.filter("has_news").isEmpty():
            return node_ranks
        messages = adjacency.union(
            explode_rows(node_ranks, adjacency.columns, *shortcuts)
        ).join(node_ranks, "node")


def _label_components(df: DataFrame, node_col: str) -> DataFrame:
    """Replace ``leader`` with its component's smallest node and distinct node count."""
    components = df.groupBy("leader").agg(
        F.min(node_col).alias("component"),
        count_distinct(node_col).alias("component_size"),
    )
    return df.join(prepare_lookup(components), "leader").drop("leader")
