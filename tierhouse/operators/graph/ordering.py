"""Topological build levels: the length of the longest path to each node.

A node's level is the maximum of a known lower bound (``floor``) and, for each dependency (a row in
``waits``), the upstream node's level plus its distance (``hops``). Each iteration resolves the
nodes with no dependencies and lets the others bypass any node with exactly one. This path
compression halves every chain without adding edges, so a chain of a thousand tables takes about a
dozen iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_except,
    array_union,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tierhouse.functions.columns import let
from tierhouse.operators.graph.edges import NumberedGraph
from tierhouse.operators.joins import prepare_lookup, pack_group_key, union_all
from tierhouse.sources.scratch import pinned

# Groups with at most this many edges are collected into a single row to compute their levels.
SMALL_GROUP_EDGES = 500

# One row per node and one per distinct dependency. A null upstream sets the node's lower bound.
_NODE_STATE_SQL = """
    SELECT node, upstream, grouping(upstream) = 1 AS is_node,
           min(upstream) AS first_upstream, max(upstream) AS last_upstream,
           max(hops) FILTER (WHERE upstream IS NOT NULL) AS hops,
           max(hops) FILTER (WHERE upstream IS NULL) AS floor
    FROM waits
    WHERE node IS NOT NULL
    GROUP BY GROUPING SETS ((node), (node, upstream))
"""

_INITIAL_DEPENDENCIES_SQL = """
    WITH waits (node, upstream, hops) AS (SELECT stack(2, dst, src, 1, src, NULL, 0) FROM {edges})
"""

# Hop counts on a cycle double until they overflow to null, but no level depends on them.
_NEXT_DEPENDENCIES_SQL = """
    WITH waits (node, upstream, hops) AS (
        SELECT stack(3,
            -- The wait itself, moved on if its node can be skipped.
            w.node,
            if(via.is_node, via.first_upstream, w.upstream),
            if(via.is_node, try_add(w.hops, via.hops), w.hops),
            -- The skipped node's floor, handed down.
            w.node, NULL, try_add(w.hops, via.floor),
            -- A settled node stays while it is waited for: others may just have skipped to it.
            if(via.first_upstream IS NULL, via.node, NULL), NULL, via.floor)
        FROM {state} w
        LEFT JOIN {state} via
            ON via.node = w.upstream AND via.is_node AND via.first_upstream <=> via.last_upstream
        WHERE w.upstream IS NOT NULL
        UNION ALL
        SELECT node, NULL, floor FROM {state} WHERE is_node AND first_upstream IS NOT NULL
    )
"""


def levels(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``level``: 0 for a root, null on or downstream of a cycle."""
    graph = NumberedGraph.of(edges)
    node_levels, _ = compute_topological_levels(graph.edges)
    return graph.nodes.join(node_levels, "id", "left").select("node", "level")


def levels_by_group(
    edges: DataFrame, group_col: str, limit: int = SMALL_GROUP_EDGES
) -> DataFrame:
    """Return ``group_col``, ``node`` and ``level``, treating each group as a separate graph.

    Most groups are small and need one shuffle instead of a loop. Groups are counted first, and
    those with more than ``limit`` edges fall back to ``levels``. ``edges`` is read twice.
    """
    edges = edges.select(group_col, "src", "dst")
    large_groups = prepare_lookup(
        edges.groupBy(group_col).count().filter(col("count") > limit)
    )
    small_group_levels = (
        edges.join(large_groups, group_col, "anti")
        .groupBy(pack_group_key(group_col))
        .agg(collect_list(struct("src", "dst")).alias("edges"))
        .select("key.*", inline(levels_within(col("edges"))))
    )
    if large_groups.isEmpty():
        return small_group_levels
    endpoints = (
        struct(group_col, col(c).alias("node")).alias(c) for c in ("src", "dst")
    )
    large_group_levels = levels(
        edges.join(large_groups, group_col, "semi").select(*endpoints)
    )
    return small_group_levels.unionByName(large_group_levels.select("node.*", "level"))


def compute_topological_levels(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the resolved nodes (``id``, ``level``) and the nodes blocked by a cycle (``id``)."""
    state = pinned(
        edges.sparkSession.sql(_INITIAL_DEPENDENCIES_SQL + _NODE_STATE_SQL, edges=edges)
    )
    resolved = []
    while True:
        resolved.append(state.filter("is_node AND first_upstream IS NULL"))
        if resolved[-1].isEmpty():
            node_levels = (
                union_all(resolved).groupBy("node").max("floor").toDF("id", "level")
            )
            return node_levels, state.filter("is_node").select("node").toDF("id")
        state = pinned(
            edges.sparkSession.sql(
                _NEXT_DEPENDENCIES_SQL + _NODE_STATE_SQL, state=state
            )
        )


def levels_within(edges: Column) -> Column:
    """Compute node levels for an array of edges by repeatedly removing roots (Kahn's algorithm)."""

    def with_level(nodes: Column, level: Column) -> Column:
        return transform(
            nodes, lambda node: struct(node.alias("node"), level.alias("level"))
        )

    def get_outgoing_edges(nodes: Column, edges: Column) -> Column:
        return F.filter(edges, lambda edge: array_contains(nodes, edge["src"]))

    def build_state(nodes: Column, edges: Column, resolved: Column) -> Column:
        return struct(
            nodes.alias("nodes"), edges.alias("edges"), resolved.alias("found")
        )

    def remove_roots(state: Column, level: Column) -> Column:
        pending = array_distinct(state["edges"]["dst"])
        roots = array_except(state["nodes"], pending)
        remaining_edges = let(
            pending, lambda nodes: get_outgoing_edges(nodes, state["edges"])
        )
        resolved = concat(state["found"], with_level(roots, level))
        return when(
            size(roots) > 0, build_state(pending, remaining_edges, resolved)
        ).otherwise(state)

    nodes = array_union(edges["src"], edges["dst"])
    null_level = lit(None).cast("int")
    return aggregate(
        sequence(lit(0), size(edges)),
        build_state(nodes, edges, with_level(F.slice(nodes, 1, 0), null_level)),
        remove_roots,
        lambda state: concat(state["found"], with_level(state["nodes"], null_level)),
    )
