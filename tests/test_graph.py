"""Compare graph, similarity and ranking operators with brute-force results on edge cases."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col

from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.parallel import submit_cases
from tierhouse.operators import graph
from tierhouse.operators.graph.edges import NumberedGraph
from tierhouse.operators.ranking import with_row_number
from tierhouse.operators.similarity import find_similar_pairs
from tierhouse.sources.scratch import pinned

rng = random.Random(3)
GRAPHS = {
    "empty": [],
    "diamond above a cycle": [
        (0, 1),
        (0, 2),
        (1, 2),
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 3),
        (4, 5),
        (6, 6),
    ],
    "chain": list(pairwise(rng.sample(range(70), 70))),
    "ladder": [(n, n + step) for n in range(14) for step in (1, 2)],
    "ring": [((n + 1) % 40, n) for n in range(40)],
    "linked cycles": [
        e
        for n in range(0, 30, 3)
        for e in [(n, n + 1), (n + 1, n), (n + 1, n + 2), (n + 2, n + 3)]
    ],
    "hub": [(0, n) for n in range(1, 60)] + [(n, 0) for n in range(55, 90)],
    "random": [(rng.randrange(120), rng.randrange(120)) for _ in range(150)],
}


def check_levels(table, edges):
    assert_rows_equal(graph.levels(table), brute_force.levels(edges).items())


def check_cycles(table, edges):
    assert_rows_equal(graph.cycle_edges(table), brute_force.cycle_edges(edges))


def check_components(table, edges):
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    components = {
        node: brute_force.shortest_distances(undirected_edges, [node])
        for node, _ in undirected_edges
    }
    assert_rows_equal(
        graph.connected_components(table),
        [(n, min(c), len(c)) for n, c in components.items()],
    )


def check_distances(table, edges):
    distances_by_origin = {
        src: brute_force.shortest_distances(edges, [src]) for src, _ in edges
    }
    assert_rows_equal(
        graph.distances(table.select("src", "src").toDF("origin", "node"), table),
        [
            (origin, *entry)
            for origin, distances in distances_by_origin.items()
            for entry in distances.items()
        ],
    )


def check_reach(table, edges):
    reachable_counts = {
        src: len(brute_force.shortest_distances(edges, [src])) - 1 for src, _ in edges
    }
    assert_rows_equal(graph.reach_estimates(table), reachable_counts.items())


CHECKS = (check_levels, check_cycles, check_components, check_distances, check_reach)
CASES = {
    f"{check.__name__}-{name}": (check, GRAPHS[name])
    for name in GRAPHS
    for check in CHECKS
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    def run_case(case):
        check, edges = CASES[case]
        check(
            pinned(spark.createDataFrame(edges, "src long, dst long").coalesce(1)),
            edges,
        )

    yield from submit_cases(request, run_case)


@pytest.mark.parametrize("case", CASES)
def test_algorithm_matches_brute_force(comparisons, case):
    comparisons[case].result()


@pytest.mark.parametrize("limit", [50, 500])
def test_levels_by_group_matches_brute_force_for_small_and_large_groups(spark, limit):
    rows = [(name, *edge) for name, edges in GRAPHS.items() for edge in edges]
    edges_df = spark.createDataFrame(rows, "shape string, src long, dst long")
    assert_rows_equal(
        graph.levels_by_group(edges_df, "shape", limit),
        [
            (name, *entry)
            for name in GRAPHS
            for entry in brute_force.levels(GRAPHS[name]).items()
        ],
    )


def test_levels_converges_in_few_iterations_on_long_chain(spark, monkeypatch):
    checkpoints = []
    monkeypatch.setattr(
        graph.ordering, "pinned", lambda df: checkpoints.append(df) or pinned(df)
    )
    chain_df = spark.range(2_000).select(
        col("id").alias("src"), (col("id") + 1).alias("dst")
    )
    assert_rows_equal(graph.levels(chain_df), [(n, n) for n in range(2_001)])
    assert len(checkpoints) < 16


def test_reindexes_nodes_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(
        NumberedGraph, "number", lambda self, node_col: col(node_col) % (2 + self.seed)
    )
    edges = spark.createDataFrame([(0, 1), (1, 2)], "src long, dst long")
    assert_rows_equal(graph.levels(edges), [(0, 0), (1, 1), (2, 2)])


def test_reach_estimates_are_within_tolerance_when_sketches_saturate(spark):
    fan_out_df = spark.range(10, 60_010).select(
        (col("id") % 3).alias("src"), col("id").alias("dst")
    )
    edges = fan_out_df.union(
        spark.createDataFrame([(0, 1), (1, 0), (5, 0), (5, 2)], fan_out_df.schema)
    )
    estimates = dict(graph.reach_estimates(edges).collect())
    assert estimates == pytest.approx(
        {0: 40_001, 1: 40_001, 2: 20_000, 5: 60_003}, rel=0.1
    )


@pytest.mark.parametrize(("threshold", "sets_per_slice"), [(0.7, 1_000), (0.5, 3)])
def test_similarity_join_finds_all_pairs_meeting_threshold(
    spark, threshold, sets_per_slice
):
    local_rng = random.Random(5)
    sets = [local_rng.sample(range(14), local_rng.randint(1, 12)) for _ in range(120)]
    jaccard_scores = [
        (a, b, len({*sets[a]} & {*sets[b]}) / len({*sets[a], *sets[b]}))
        for a, b in combinations(range(len(sets)), 2)
    ]
    sets_df = spark.createDataFrame(list(enumerate(sets)), "id long, items array<long>")
    pairs_df = find_similar_pairs(sets_df, threshold, sets_per_slice)
    assert_rows_equal(
        pairs_df, [pair for pair in jaccard_scores if pair[2] >= threshold]
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    group_sizes = {"hot": 300, "small": 2, None: 3}
    expected = [
        (group, -n, size - n)
        for group, size in group_sizes.items()
        for n in range(size)
    ]
    df = spark.createDataFrame([row[:2] for row in expected], "g string, n long")
    assert_rows_equal(with_row_number(df, "g", ["n"], "position"), expected)
