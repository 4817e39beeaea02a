"""An exact self-join of sets on their Jaccard similarity.

Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for
Near Duplicate Detection", 2008). With every set sorted by ascending item frequency, two similar
sets must share an item in their prefixes. Only prefix items are joined, so boilerplate shared by
many sets generates no candidates, and no similar pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tierhouse.functions.columns import evaluate_once
from tierhouse.operators.joins import prepare_lookup
from tierhouse.sources.scratch import pinned

# Items that occur in more sets than this are salted to spread their join across several tasks.
SETS_PER_SLICE = 1_000

_ROUNDING_TOLERANCE = 1e-9


def find_similar_pairs(
    sets: DataFrame, threshold: float, sets_per_slice: int = SETS_PER_SLICE
) -> DataFrame:
    """Return all pairs ``id_a < id_b`` with a ``similarity`` of at least ``threshold``.

    ``sets`` must have a unique ``id`` and an array of distinct ``items``. It is read several times.
    """
    overlap = size(array_intersect("items_a", "items_b"))
    similarity = col("overlap") / (col("sizes") - col("overlap"))
    items_by_id = sets.select("id", "items")
    return (
        _find_candidate_pairs(
            _get_prefix_items(sets, threshold), threshold, sets_per_slice
        )
        .join(items_by_id.toDF("id_a", "items_a"), "id_a")
        .join(items_by_id.toDF("id_b", "items_b"), "id_b")
        .select(
            "id_a",
            "id_b",
            (size("items_a") + size("items_b")).alias("sizes"),
            evaluate_once(overlap).alias("overlap"),
        )
        .select("id_a", "id_b", similarity.alias("similarity"))
        .filter(_meets_threshold(col("similarity"), lit(threshold)))
    )


def _meets_threshold(value: Column, threshold: Column) -> Column:
    return value >= threshold - _ROUNDING_TOLERANCE


def _get_prefix_items(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix items, with the item count from that position on as ``remaining``.

    Items that occur in only one set sort first and can never match, so they are dropped without
    affecting ``remaining``.
    """
    items = sets.select(
        "id", size("items").alias("size"), explode("items").alias("item")
    )
    shared_items = (
        items.groupBy("item")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    by_frequency_desc = sort_array(collect_list(struct("holders", "item")), asc=False)
    return pinned(
        items.join(prepare_lookup(shared_items), "item")
        .groupBy("id", "size")
        .agg(by_frequency_desc.alias("ordered"))
        .select("id", "size", posexplode("ordered").alias("index", "entry"))
        .select("id", "size", (col("index") + 1).alias("remaining"), "entry.*")
        .filter(_meets_threshold(col("remaining"), threshold * col("size")))
    )


def _find_candidate_pairs(
    prefix_items: DataFrame, threshold: float, sets_per_slice: int
) -> DataFrame:
    """Return the pairs of sets that share a prefix item and pass the positional filter."""
    overlap_ratio = threshold / (1 + threshold)
    num_slices = ceil(col("holders") / sets_per_slice)
    smaller = prefix_items.filter(
        _meets_threshold(col("remaining"), 2 * overlap_ratio * col("size"))
    ).withColumn("slice", pmod(xxhash64("id"), num_slices))
    larger = prefix_items.withColumn("slice", explode(sequence(lit(0), num_slices - 1)))
    max_overlap = least("smaller.remaining", "larger.remaining")
    return (
        smaller.alias("smaller")
        .join(larger.alias("larger"), ["item", "slice"])
        .filter(
            struct("smaller.size", "smaller.id") < struct("larger.size", "larger.id")
        )
        .filter(
            _meets_threshold(
                max_overlap, overlap_ratio * (col("smaller.size") + col("larger.size"))
            )
        )
        .select(
            least("smaller.id", "larger.id").alias("id_a"),
            greatest("smaller.id", "larger.id").alias("id_b"),
        )
        .distinct()
    )
