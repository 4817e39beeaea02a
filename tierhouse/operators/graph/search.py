"""Graph reachability: exact distances and approximate counts of reachable nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tierhouse.operators.graph.edges import explode_rows
from tierhouse.operators.joins import prepare_lookup, union_all
from tierhouse.sources.scratch import pinned

# Propagate sketches several hops per plan to amortize the cost of storing and comparing them.
_HOPS_PER_PASS = 6
# Periodically compact the results of earlier iterations into one table to keep the plan small.
_MAX_PARTS = 8
# Sketches are exact up to 2^11 members and have a standard error of 2.2% beyond that.
_SKETCH_BITS = 11


def distances(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search from all ``seeds`` (``origin``, ``node``) at once.

    Returns the nodes reachable from each origin, with the shortest path length as ``distance``
    (0 for a seed). Visited pairs are dropped at every hop, so no cycle or hub is expanded twice.
    """
    edge_lookup = _build_edge_lookup(edges).toDF("node", "dst")
    key_cols = ["origin", "node"]
    frontier = pinned(seeds.select(*key_cols).distinct())
    visited = [frontier.withColumn("distance", lit(0))]
    distance = 0
    while not frontier.isEmpty():
        distance += 1
        neighbours = frontier.join(edge_lookup, "node").select(
            "origin", col("dst").alias("node")
        )
        frontier = pinned(
            neighbours.distinct().join(union_all(visited), key_cols, "anti")
        )
        visited.append(frontier.withColumn("distance", lit(distance)))
        if len(visited) > _MAX_PARTS:
            visited = [pinned(union_all(visited))]
    return union_all(visited)


def reach_estimates(edges: DataFrame) -> DataFrame:
    """Estimate how many other nodes each ``node`` with an outgoing edge reaches, as ``reach``.

    The transitive closure can be quadratic in size. Instead, each node keeps a fixed-size theta
    sketch of its reachable nodes, which is propagated upstream until it converges.
    """
    edge_lookup = _build_edge_lookup(edges).toDF("src", "node")
    members = explode_rows(
        edge_lookup, ("node", "member"), ("src", "src"), ("src", "node")
    )
    sketch = theta_sketch_agg(xxhash64("member"), _SKETCH_BITS).alias("sketch")
    merged = theta_union_agg("sketch", _SKETCH_BITS).alias("sketch")
    node_sketches = frontier = pinned(members.groupBy("node").agg(sketch))
    while not frontier.isEmpty():
        sketches_by_hop = [node_sketches.select("node", "sketch", lit(0).alias("hop"))]
        for hop in range(1, _HOPS_PER_PASS + 1):
            frontier = (
                frontier.join(edge_lookup, "node")
                .groupBy(col("src").alias("node"))
                .agg(merged)
            )
            sketches_by_hop.append(frontier.withColumn("hop", lit(hop)))
        previous_hash = F.max(when(col("hop") == 0, xxhash64("sketch"))).alias("before")
        # Updates received before the last hop have already been propagated.
        needs_propagation = (col("hop") == _HOPS_PER_PASS) & (
            xxhash64("sketch") != col("before")
        )
        node_sketches = pinned(
            union_all(sketches_by_hop)
            .groupBy("node")
            .agg(merged, previous_hash, F.max("hop").alias("hop"))
            .select("node", "sketch", needs_propagation.alias("has_news"))
        )
        frontier = node_sketches.filter("has_news")
    return node_sketches.select(
        "node", (theta_sketch_estimate("sketch") - 1).alias("reach")
    )


def _build_edge_lookup(edges: DataFrame) -> DataFrame:
    # Each frontier feeds both the result and the next hop. Spark reuses it only if both branches
    # have the same filters, and the hop's join would otherwise add these null checks to just one.
    return prepare_lookup(edges.select("src", "dst")).filter(
        "src IS NOT NULL AND dst IS NOT NULL"
    )
