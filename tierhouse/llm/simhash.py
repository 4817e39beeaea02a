"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from tierhouse.llm.corpus import document_key, select_kept_documents
from tierhouse.llm.hamming_trie import BITS, build_spanning_edges
from tierhouse.llm.workers import apply_text_udf
from tierhouse.operators.graph import connected_components
from tierhouse.operators.joins import prepare_lookup
from tierhouse.sources.scratch import pinned

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
# Small enough that per-batch bit counts cannot overflow uint16.
_SHINGLES_PER_BATCH = 50_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed int: the bitwise majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts. Text shorter than ``shingle_words`` forms one shingle, and text with no words returns 0.
    """
    words = text.encode().lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    values_per_task: int = 100_000,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint``, ``component_id`` and ``kept`` flag.

    Full-text fingerprints within a Hamming distance of ``max_distance`` are grouped into connected
    components. Each component is identified by its smallest ``doc_id``, and that document is kept.
    Fingerprints are deduplicated first, so exact duplicates add no search cost.
    ``values_per_task`` only affects task size.

    Null and empty texts have fingerprint 0 and are matched normally. Duplicate rows get the same
    result, ties on ID are broken by text hash, and a null ``doc_id`` sorts last. Extra columns are
    ignored, and empty input returns no rows.
    """
    fingerprint_col = apply_text_udf(
        lambda text: fingerprint(text, shingle_words), "long", "text"
    )
    fingerprints_df = pinned(
        documents.select(document_key(), fingerprint_col.alias("fingerprint"))
    )

    sort_key = struct(col("key.doc_id").isNull().alias("has_no_id"), "key")
    agg_exprs = [F.min(sort_key).alias("rank"), count("*").alias("rows")]
    distinct_df = pinned(fingerprints_df.groupBy("fingerprint").agg(*agg_exprs))
    nodes_df = distinct_df.selectExpr("fingerprint AS value", "fingerprint AS node")
    components_df = connected_components(
        build_spanning_edges(nodes_df, max_distance, values_per_task)
    )

    members_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    # Most documents are singletons and can be left out of the lookup tables.
    members_df = members_df.filter("rows > 1 OR component IS NOT NULL")
    members_df = pinned(
        members_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_df = prepare_lookup(
        members_df.groupBy("component").agg(F.min("rank")["key"].alias("keeper"))
    )
    lookup_df = prepare_lookup(
        members_df.join(canonical_df, "component").select("fingerprint", "keeper")
    )
    canonical_key = coalesce("keeper", "key")
    return fingerprints_df.join(lookup_df, "fingerprint", "left").select(
        "key",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (col("key") == canonical_key).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all columns."""
    return select_kept_documents(
        documents, group_near_duplicates(documents, shingle_words, max_distance)
    )
