"""Train the label model and toxicity classifier on a corpus, and score documents."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tierhouse.llm.corpus import text_or_empty
from tierhouse.llm.toxicity.label_model import LabelModel, sigmoid
from tierhouse.llm.toxicity.mining import mine_terms
from tierhouse.llm.toxicity.voters import VOTERS, WEAK_VOTERS, Evidence, VoterEnsemble
from tierhouse.llm.workers import apply_text_udf
from tierhouse.operators.joins import prepare_lookup
from tierhouse.sources.scratch import pinned

THRESHOLD = 0.5

_EVIDENCE_TYPE = "struct<votes: int, terms: array<string>, hits: int, words: int>"
_STRONG_VOTER_MASK = sum(
    1 << bit for bit, name in enumerate(VOTERS) if name not in WEAK_VOTERS
)
# Weight of the initial vote-based estimate with no labels, and the label count that halves it.
_TRUST_IN_VOTERS, _HALVING_LABELS = 0.6, 100
_L2_PENALTY = 0.3
_GRADIENT_STEPS = 400
# The negative bias encodes the prior that most texts are clean.
_INITIAL_WEIGHTS = {"bias": -2.0}


@dataclass(frozen=True)
class ToxicityModel:
    """The voter ensemble, fitted label model and classifier weights."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: Mapping[str, float]

    def score_of(self, text: str) -> float:
        """Return the toxicity probability of a string, based only on its content."""
        features = _extract_features(self.panel.examine(text))
        return float(
            sigmoid(sum(self.weights.get(f, 0.0) * x for f, x in features.items()))
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return a column scoring each full text from 0 to 1. Null text is treated as empty."""
        return apply_text_udf(self.score_of, "double", text)

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Keep rows that score below ``threshold``, preserving all columns and duplicates."""
        return documents.filter(self.score() < threshold)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    max_training_rows: int = 100_000,
) -> ToxicityModel:
    """Train a toxicity model on a corpus and optional ``labels`` (``doc_id``, ``toxic``).

    The label model is fitted on the votes for all distinct texts. The classifier is trained on a
    uniform sample of at most ``max_training_rows`` texts, using the known label as the target where
    available and the posterior otherwise. Lexicons are mined from all distinct labelled texts.

    Null text is treated as empty. A null ID or label leaves a document unlabelled, and conflicting
    labels resolve to toxic. Extra columns are ignored. An empty corpus produces a model that
    classifies nothing as toxic.
    """
    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    mined_terms = []
    texts_df = texts_df.withColumn("text_hash", xxhash64("text"))
    if labels is not None:
        label_lookup_df = labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("boolean")).alias("toxic")
        )
        label_lookup_df = prepare_lookup(label_lookup_df.dropna())
        labelled_df = texts_df.join(label_lookup_df, "doc_id").select(
            "text", "text_hash", "toxic"
        )
        mined_terms = mine_terms(labelled_df, max_training_rows)

    ensemble = VoterEnsemble(mined_terms)
    evidence_col = apply_text_udf(ensemble.examine, _EVIDENCE_TYPE, "text").alias(
        "evidence"
    )
    evidence_df = texts_df.select("doc_id", "text_hash", evidence_col)
    if labels is None:
        evidence_df = evidence_df.withColumn("toxic", lit(None).cast("boolean"))
    else:
        # If the labels are too large to broadcast, this shuffles only the evidence, not the text.
        evidence_df = evidence_df.join(label_lookup_df, "doc_id", "left")
    evidence_df = pinned(
        evidence_df.select("text_hash", "toxic", "evidence.*").distinct()
    )

    # Safe to collect: at most three rows per vote combination, regardless of corpus size.
    vote_counts = evidence_df.groupBy("votes", "toxic").count().collect()
    vote_counts.sort(key=str)
    label_model = _fit_label_model(vote_counts)

    sample_fraction = max_training_rows / max(
        sum(row["count"] for row in vote_counts), 1
    )
    sample = evidence_df.filter(pmod("text_hash", lit(2**32)) < sample_fraction * 2**32)
    sample = (
        sample.orderBy("text_hash", "toxic")
        .limit(max_training_rows)
        .toArrow()
        .to_pydict()
    )
    targets = np.array(sample["toxic"], float)
    targets = np.where(
        np.isnan(targets),
        label_model.posterior(_unpack_votes(sample["votes"])),
        targets,
    )
    examples = map(Evidence, *(sample[name] for name in Evidence._fields))
    return ToxicityModel(
        ensemble, label_model, _fit_classifier(list(examples), targets)
    )


def _unpack_votes(votes: Sequence[int]) -> np.ndarray:
    return (np.array(votes, np.int64)[:, None] >> np.arange(len(VOTERS))) & 1


def _fit_label_model(vote_counts: Sequence[tuple[int, bool | None, int]]) -> LabelModel:
    """Fit the label model on vote counts plus pseudo-counts for each voter's expected label."""
    voter_masks = [1 << bit for bit in range(len(VOTERS))]
    pseudo_counts = [
        (0, False, len(VOTERS)),
        *((v, bool(v & _STRONG_VOTER_MASK), 1) for v in voter_masks),
    ]
    votes, labels, counts = zip(*vote_counts, *pseudo_counts)
    initial_probs = np.where(np.array(votes) & _STRONG_VOTER_MASK, 0.9, 0.02)
    n_labelled = sum(count for _, label, count in vote_counts if label is not None)
    shrinkage = _TRUST_IN_VOTERS / (1 + n_labelled / _HALVING_LABELS)
    labels = np.array(labels, float)
    return LabelModel.fit(
        _unpack_votes(votes), np.array(counts), labels, initial_probs, shrinkage
    )


def _extract_features(evidence: Evidence) -> dict[str, float]:
    """Build a text's features. Terms and length let the classifier outperform the voters."""
    return {
        "bias": 1.0,
        "length": evidence.words.bit_length() / 4 - 2,
        "hits": math.log1p(evidence.hits),
        **{
            f"voter {name}": 1.0
            for bit, name in enumerate(VOTERS)
            if evidence.votes >> bit & 1
        },
        **{f"term {term}": 1.0 for term in evidence.terms},
    }


def _fit_classifier(
    examples: Sequence[Evidence], targets: np.ndarray
) -> dict[str, float]:
    """Fit an L2-regularised logistic regression to soft targets using Rprop."""
    groups: dict[tuple, int] = {}
    group_ids = [
        groups.setdefault(tuple(_extract_features(e).items()), len(groups))
        for e in examples
    ]
    if not group_ids:
        return dict(_INITIAL_WEIGHTS)
    group_sizes = np.bincount(group_ids)
    target_sums = np.bincount(group_ids, targets)
    entries = [
        (row, name, value) for row, group in enumerate(groups) for name, value in group
    ]
    rows, names, values = map(np.array, zip(*entries))
    names, columns = np.unique(names, return_inverse=True)

    initial_weights = np.array([_INITIAL_WEIGHTS.get(name, 0.0) for name in names])
    weights = initial_weights.copy()
    step_sizes = np.full(len(names), 0.1)
    prev_gradient = np.zeros(len(names))
    for _ in range(_GRADIENT_STEPS):
        errors = (
            group_sizes * sigmoid(np.bincount(rows, weights[columns] * values))
            - target_sums
        )
        gradient = np.bincount(columns, errors[rows] * values) + _L2_PENALTY * (
            weights - initial_weights
        )
        # Each weight's step size grows while its gradient keeps its sign and shrinks when it flips.
        sign_changed = gradient * prev_gradient < 0
        step_sizes = np.clip(step_sizes * np.where(sign_changed, 0.5, 1.2), 1e-9, 1.0)
        prev_gradient = np.where(sign_changed, 0.0, gradient)
        weights -= step_sizes * np.sign(prev_gradient)
    return dict(zip(names.tolist(), weights.tolist()))
