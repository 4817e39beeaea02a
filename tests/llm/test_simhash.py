"""Test SimHash fingerprints and connected components against brute-force references."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import documents, random_text, table
from tests.support.compare import assert_rows_equal
from tierhouse.llm import jobs
from tierhouse.llm.hamming_trie import build_spanning_edges
from tierhouse.llm.simhash import drop_near_duplicates, fingerprint


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_close_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()


def reference_components(num_nodes, edges):
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


@pytest.mark.parametrize(
    "text", ["", " \x0b", "Éa", "A b", "a\xa0b\x1cc\fD e", "a b c " * 9]
)
def test_fingerprint_matches_reference_for_short_and_edge_case_texts(text):
    assert fingerprint(text) % 2**64 == reference_fingerprint(text)


def test_fingerprint_does_not_truncate_long_text():
    text = f"{random_text(20, 0)} {'same ' * 70_000}"
    assert fingerprint(text) == fingerprint("same same same")


@pytest.mark.parametrize(
    ("distance", "per_task"), [(3, 100_000), (3, 150), (0, 999), (6, 999)]
)
def test_trie_components_match_brute_force(spark, distance, per_task):
    rng = random.Random(distance)
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for chain in range(150):
        # Start half of the chains with the same prefix to create a skewed trie node.
        value = rng.getrandbits(64 if chain % 2 else 52)
        for _ in range(8):
            fingerprints.add(value)
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
    fingerprints = sorted(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes_df = spark.createDataFrame(enumerate(signed), "node long, value long")
    edges = build_spanning_edges(nodes_df, distance, per_task).collect()
    expected = reference_components(
        len(fingerprints), brute_force_close_pairs(fingerprints, distance)
    )
    assert reference_components(len(fingerprints), edges) == expected


def test_sample_components_match_brute_force(spark, corpus_dir):
    rows = sorted(table(corpus_dir, "documents"), key=lambda row: row["doc_id"])
    ids = [row["doc_id"] for row in rows]
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    roots = reference_components(len(rows), brute_force_close_pairs(fingerprints, 3))
    expected = [
        (n, f"{value:016x}", ids[root])
        for n, value, root in zip(ids, fingerprints, roots)
    ]
    assert_rows_equal(jobs.near_copies(spark, corpus_dir), expected)


def test_keeps_one_row_per_near_duplicate_group(spark, odd_documents, no_documents):
    expected_df = odd_documents.filter(
        "doc_id IS NULL OR doc_id NOT IN (2, 3)"
    ).distinct()
    assert_rows_equal(drop_near_duplicates(odd_documents), expected_df)
    text = random_text(5000, "original")
    near_duplicates_df = documents(
        spark, [(None, text), (9, text.upper().replace("É", "é")), (8, f"{text} x")]
    )
    assert_rows_equal(drop_near_duplicates(near_duplicates_df).select("doc_id"), [(8,)])
    assert drop_near_duplicates(no_documents).isEmpty()
