"""A Bernoulli naive Bayes classifier whose model is a table of counts.

Training is one aggregation and prediction is one join, so neither the examples nor the vocabulary
need to fit on a single machine, and predictions can be explained by inspecting the stored table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    explode,
    lit,
    log,
    log1p,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tierhouse.operators.joins import prepare_lookup
from tierhouse.sources.stored import StoredTable

# Every example has this feature, so its counts are the number of examples per label.
_BIAS_FEATURE = ""
# Prefix of the synthetic feature that represents an example's entire feature set.
_FEATURE_SET_PREFIX = "<all features> "
# Weights are fixed-point integers (millionths), so sums do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class NaiveBayes:
    """Predicts ``label`` from ``features``, an array of non-empty strings; duplicates count once.

    Naive Bayes alone is overconfident and confuses a short message with a longer one containing
    it. Its posterior therefore counts as one vote, and each training example with an identical
    feature set adds another.
    """

    counts: StoredTable

    def fit(self, examples: DataFrame) -> None:
        """Count features and entire feature sets per label, overwriting the stored counts."""
        label_features = examples.select("label", _explode_features())
        self.counts.replace(label_features.groupBy("label", "feature").count())

    def predict(self, examples: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the most likely ``label`` per ``key``, with its vote share as ``confidence``.

        Both are null if the training set was empty. Unseen features are ignored.
        """
        weights = prepare_lookup(_compute_feature_weights(self.counts.read()))
        sums = (F.sum(name).alias(name) for name in weights.columns[2:])
        scores = examples.select(*key, _explode_features()).join(
            weights, "feature", "left"
        )
        scores = scores.groupBy(*key, "label").agg(*sums).fillna(0, weights.columns[2:])

        window = Window.partitionBy(*key)
        known_feature_count = F.sum("is_known").over(window)
        score = when(
            col("label").isNotNull(),
            col("weight") + known_feature_count * col("per_feature"),
        )
        odds = exp((col("score") - F.max("score").over(window)) / _FIXED_POINT_SCALE)
        votes = col("odds") / F.sum("odds").over(window) + col("twins")
        top_prediction = F.min(
            when(col("votes").isNotNull(), struct(-col("votes"), "label"))
        )
        confidence = (F.max("votes") / F.sum("votes")).alias("confidence")
        return (
            scores.withColumn("score", score)
            .withColumn("odds", _to_fixed_point(odds))
            .withColumn("votes", _to_fixed_point(votes))
            .groupBy(*key)
            .agg(top_prediction["label"].alias("label"), confidence)
        )


def _explode_features() -> Column:
    distinct_features = array_union("features", array(lit(_BIAS_FEATURE)))
    feature_set_id = concat(
        lit(_FEATURE_SET_PREFIX), xxhash64(sort_array(distinct_features)).cast("string")
    )
    return explode(array_append(distinct_features, feature_set_id)).alias("feature")


def _compute_feature_weights(counts: DataFrame) -> DataFrame:
    """Compute the score contribution of each observed (``feature``, ``label``) pair.

    Smoothing with one pseudo-example at the feature's overall rate keeps rates strictly between 0
    and 1. For an unobserved pair, the rate is the overall rate divided by the smoothed label size,
    so it varies across labels only by that size. The table can therefore stay sparse: each label
    incurs a ``per_feature`` penalty for every feature marked ``is_known``, and the ``weight`` of an
    observed pair offsets that penalty.
    """
    feature = col("feature")
    count = col("count")
    size = col("size")
    label_sizes = counts.filter(feature == _BIAS_FEATURE).select(
        "label", count.alias("size")
    )
    feature_counts = counts.filter(
        (feature != _BIAS_FEATURE) & ~feature.startswith(_FEATURE_SET_PREFIX)
    )
    overall_rate = (F.sum(count) / (label_sizes.agg(F.sum(size)).scalar() + 1)).alias(
        "overall"
    )
    feature_rates = feature_counts.groupBy("feature").agg(overall_rate)
    observed_pairs = feature_counts.join(feature_rates, "feature").join(
        label_sizes, "label"
    )

    unseen_rate = col("overall") / (size + 1)
    rate = count / (size + 1) + unseen_rate
    presence_weight = _to_fixed_point(log(rate / (1 - rate) / unseen_rate))
    absence_weight = _to_fixed_point(log1p(-rate) + unseen_rate)
    total_rate = feature_rates.agg(coalesce(F.sum("overall"), lit(0))).scalar()
    base_weight = _to_fixed_point(log(size) - total_rate / (size + 1)).alias("weight")
    feature_set_counts = counts.filter(feature.startswith(_FEATURE_SET_PREFIX))
    bias_feature = lit(_BIAS_FEATURE).alias("feature")
    weight_dfs = [
        observed_pairs.select("feature", "label", presence_weight.alias("weight")),
        observed_pairs.groupBy(bias_feature, "label").agg(
            F.sum(absence_weight).alias("weight")
        ),
        label_sizes.select(
            bias_feature,
            "label",
            base_weight,
            _to_fixed_point(-log1p(size)).alias("per_feature"),
        ),
        feature_rates.select("feature", lit(1).alias("is_known")),
        feature_set_counts.select("feature", "label", count.alias("twins")),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), weight_dfs)


def _to_fixed_point(value: Column) -> Column:
    return F.round(value * _FIXED_POINT_SCALE).cast("bigint")
