"""A Hamming-distance self-join of 64-bit values using a binary trie.

The trie is traversed in node pairs, and a pair is pruned as soon as the Hamming distance between
its prefixes exceeds the threshold. Spark joins traverse the top levels. Once a node pair covers few
enough values, a single task traverses its subtrees. Oversized pairs are split further, so task size
stays bounded as the data grows.

Values within distance d differ by at most d // 2 bits in one of their halves. Two tries are
therefore used, each starting with a different half and applying a threshold of d // 2 to it. This
misses no edges and prunes much earlier than a single trie using the full threshold from the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    explode,
    lit,
    shiftleft,
    shiftrightunsigned,
    when,
)

from tierhouse.llm.workers import prepare_workers
from tierhouse.operators.graph.edges import explode_rows
from tierhouse.operators.joins import prepare_lookup, union_all
from tierhouse.sources.scratch import pinned

BITS, HALF = 64, 32
_LEVELS_PER_JOIN = 4
_PAIRS_PER_BATCH = 50_000


def build_spanning_edges(
    values: DataFrame, max_distance: int, values_per_task: int
) -> DataFrame:
    """Connect the ``node`` of each distinct ``value`` to those within ``max_distance`` bits.

    The edges (``src``, ``dst``) form the same connected components as the full set of matching
    pairs. Each task reduces its edges to a spanning forest, so dense clusters produce few edges.
    """
    prepare_workers(values.sparkSession)
    value = col("value")
    swapped = shiftleft(value, HALF).bitwiseOR(shiftrightunsigned(value, HALF))
    leaves = explode_rows(
        values, ("trie", "path", "node"), (0, value, "node"), (1, swapped, "node")
    )
    frontier = values.sparkSession.sql("VALUES (0, 0L, 0L), (1, 0L, 0L)").toDF(
        "trie", "a", "b"
    )

    task_inputs = []
    for depth in range(_LEVELS_PER_JOIN, BITS + 1, _LEVELS_PER_JOIN):
        leaves = leaves.withColumn("prefix", shiftrightunsigned("path", BITS - depth))
        pairs = pinned(
            _expand_frontier(
                frontier, leaves, max_distance_at_depth(depth, max_distance)
            )
        )
        is_oversized = col("held") > max(values_per_task, 2)
        task_leaves = leaves.join(
            prepare_lookup(_explode_pair_prefixes(pairs.filter(~is_oversized))),
            ["trie", "prefix"],
        )
        task_inputs.append(task_leaves.drop("prefix").withColumn("depth", lit(depth)))
        frontier = pairs.filter(is_oversized).drop("held")
        if frontier.isEmpty():
            break
        frontier_prefixes = prepare_lookup(
            _explode_pair_prefixes(frontier).select("trie", "prefix").distinct()
        )
        leaves = pinned(leaves.join(frontier_prefixes, ["trie", "prefix"]))

    def build_group_edges(
        group_key: tuple[pa.Scalar, ...], group: pa.Table
    ) -> pa.Table:
        return _build_spanning_forest(group, group_key[0].as_py(), max_distance)

    node_pairs = union_all(task_inputs).groupBy("depth", "trie", "a", "b")
    return node_pairs.applyInArrow(build_group_edges, "src long, dst long")


def max_distance_at_depth(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed between prefixes of length ``depth``."""
    return max_distance // 2 if depth <= HALF else max_distance


def find_close_pairs(
    paths: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of values within ``max_distance`` under one or two nodes at ``depth``.

    ``paths`` holds the sorted, distinct, unsigned values under those nodes, so each node is an
    index range. Node pairs are expanded one level at a time, in batches of bounded size.
    """

    @cache
    def compute_zero_prefix_sums(level: int) -> np.ndarray:
        is_zero = (paths >> np.uint64(BITS - 1 - level)) & np.uint64(1) == 0
        return np.concatenate([[0], np.cumsum(is_zero)]).astype(np.int32)

    prefixes = paths >> np.uint64(BITS - depth)
    split_idx = np.searchsorted(prefixes, prefixes[-1])
    distance = int(prefixes[0] ^ prefixes[-1]).bit_count()
    root = [0, split_idx or len(paths), split_idx, len(paths), distance]
    stack = [(depth, np.array(root, np.int32)[:, None])]
    while stack:
        level, pairs = stack.pop()
        a, a_end, b, b_end, _ = pairs
        # Single-value nodes cannot branch further, so compare their full paths directly.
        is_leaf_pair = (a_end - a == 1) & (b_end - b == 1)
        a, b = a[is_leaf_pair], b[is_leaf_pair]
        is_match = (a != b) & (np.bitwise_count(paths[a] ^ paths[b]) <= max_distance)
        yield a[is_match], b[is_match]
        if is_leaf_pair.all():
            continue
        children = _split_node_pairs(
            pairs[:, ~is_leaf_pair], compute_zero_prefix_sums(level)
        )
        a, a_end, b, b_end, distance = children
        is_valid = (a < a_end) & (b < b_end) & (a <= b)
        candidates = children[
            :, is_valid & (distance <= max_distance_at_depth(level + 1, max_distance))
        ]
        for start in range(0, candidates.shape[1], _PAIRS_PER_BATCH):
            stack.append((level + 1, candidates[:, start : start + _PAIRS_PER_BATCH]))


def _split_node_pairs(pairs: np.ndarray, zero_prefix_sums: np.ndarray) -> np.ndarray:
    """Expand each node pair into its four child pairs."""
    a, a_end, b, b_end, distance = pairs
    a_split = a + zero_prefix_sums[a_end] - zero_prefix_sums[a]
    b_split = b + zero_prefix_sums[b_end] - zero_prefix_sums[b]
    return np.hstack(
        [
            (a, a_split, b, b_split, distance),
            (a, a_split, b_split, b_end, distance + 1),
            (a_split, a_end, b, b_split, distance + 1),
            (a_split, a_end, b_split, b_end, distance),
        ]
    )


def _build_spanning_forest(leaves: pa.Table, depth: int, max_distance: int) -> pa.Table:
    """Link each value under a node pair to the root of its component, using union-find."""
    paths = leaves["path"].to_numpy().view(np.uint64)
    order = np.argsort(paths)
    nodes = leaves["node"].to_numpy()[order]
    roots = np.arange(len(order))
    for a, b in find_close_pairs(paths[order], depth, max_distance):
        while (needs_merge := roots[a] != roots[b]).any():
            a = roots[a[needs_merge]]
            b = roots[b[needs_merge]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(roots[roots], roots):
                roots = roots[roots]
    is_non_root = nodes != nodes[roots]
    return pa.table({"src": nodes[is_non_root], "dst": nodes[roots][is_non_root]})


def _expand_frontier(
    frontier: DataFrame, leaves: DataFrame, max_distance: int
) -> DataFrame:
    """Expand node pairs to the leaves' ``prefix`` depth, pruning those beyond ``max_distance``."""
    parent = shiftrightunsigned("prefix", _LEVELS_PER_JOIN)
    nodes = leaves.groupBy("trie", "prefix").count()
    nodes = prepare_lookup(
        nodes.select("trie", parent.alias("parent"), "prefix", "count")
    )
    a, b = col("child_a"), col("child_b")
    leaf_count = col("held_a") + when(a == b, 0).otherwise(col("held_b"))
    return (
        frontier.join(nodes.toDF("trie", "a", "child_a", "held_a"), ["trie", "a"])
        .join(nodes.toDF("trie", "b", "child_b", "held_b"), ["trie", "b"])
        .filter(
            ((col("a") != col("b")) | (a <= b))
            & (bit_count(a.bitwiseXOR(b)) <= max_distance)
        )
        .select("trie", a.alias("a"), b.alias("b"), leaf_count.alias("held"))
    )


def _explode_pair_prefixes(pairs: DataFrame) -> DataFrame:
    prefix = explode(array_distinct(array("a", "b"))).alias("prefix")
    return pairs.select("trie", "a", "b", prefix)
