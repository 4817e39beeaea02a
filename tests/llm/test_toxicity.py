"""Tests for the label model, lexicon mining and held-out accuracy. Abusive texts are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import documents, edge_case_rows, random_text, table
from tests.support.compare import assert_rows_equal
from tests.support.fixtures import sample_dir
from tierhouse.llm import jobs, stages
from tierhouse.llm.toxicity import fit_toxicity, scoring
from tierhouse.llm.toxicity.label_model import LabelModel
from tierhouse.llm.toxicity.mining import mine_terms, compute_document_frequencies
from tierhouse.llm.toxicity.voters import (
    STEM_LENGTHS,
    VOTERS,
    VoterEnsemble,
    normalise_separators,
    extract_terms,
)
from tierhouse.operators.joins import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from tierhouse.sources.scratch import pinned


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(100_000) < 0.2
    rates = np.where(y_true[:, None], [0.9, 0.7, 0.8, 0.5], [0.02, 0.05, 0.1, 0.2])
    votes = (rng.random(rates.shape) < rates).astype(int)
    votes = np.column_stack([votes, votes[:, 3], votes[:, 3]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    unlabelled = np.full(len(counts), np.nan)
    model = LabelModel.fit(
        patterns, counts, unlabelled, (patterns[:, :3].sum(axis=1) > 1) * 0.9
    )

    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [y_true[v == 1].mean() for v in votes.T], abs=0.02
    )
    assert model.correlations[3, 4] > 0.95 and abs(model.correlations[0, 1]) < 0.05
    assert model.posterior(np.array([[0, 0, 0, 1, 1, 1]])) < 0.05
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > 0.96


@pytest.mark.parametrize(
    ("text", "voters"),
    [
        ("A fine day. Thank you.", set()),
        ("idiotic clowning in Scunthorpe, grum", set()),
        ("“Idiot”—really", {"insult", "dense_abuse"}),
        ("You're such a liar, I'll hurt you", {"personal_attack", "threat"}),
        ("grumba, grumbo", {"mined_stems", "repeated_abuse", "dense_abuse"}),
        ("SHUT UP, WHAT THE F**K!!", {"dismissal", "masked_profanity", "shouting"}),
    ],
)
def test_voters_match_whole_words_stems_and_patterns(text, voters):
    votes = VoterEnsemble(["grum*"]).examine(text).votes
    assert {name for bit, name in enumerate(VOTERS) if votes >> bit & 1} == voters


def test_mining_finds_toxic_stem_and_ignores_cooccurring_words(spark):
    clean = [(random_text(30, n), False) for n in range(300)]
    toxic = [
        (f"{random_text(30, -n)} xorq{random_text(1, n)}", True) for n in range(1, 30)
    ]
    labelled_df = spark.createDataFrame(
        clean + toxic + toxic[:1] * 15, "text string, toxic boolean"
    )
    assert mine_terms(labelled_df, max_training_rows=1000) == ["xorq*"]


def test_extract_terms_emits_stems_only_for_shared_prefixes():
    terms = extract_terms("Grumbo, grumba, GRUMBA! grum wonderful")
    assert sorted(terms) == sorted(
        "grum grumba grumbo wonderful gru* gru* grum* grumb*".split()
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "gru grum grumb grumba grumbazzle grumbazzles g*u",
    "İİİİx 𝒶𝒷𝒸𝒹 𝒶𝒷𝒸é",
]


def reference_term_counts(rows):
    counts = {True: Counter(), False: Counter()}
    for text, is_toxic in set(rows):
        words = set(normalise_separators((text or "").lower()).split())
        stems = {
            f"{word[:n]}*" for word in words for n in STEM_LENGTHS if len(word) > n
        }
        counts[bool(is_toxic)].update({"", *words, *stems})
    return [
        (term, n, counts[False][term]) for term, n in counts[True].items() if n >= 3
    ]


@pytest.mark.parametrize("limit", [DEFAULT_BROADCAST_LIMIT, 0])
def test_document_frequencies_count_each_distinct_text_once_per_term(
    spark, configure, limit
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{EDGE_CASE_TEXTS[n % 5]} {random_text(200, n)}" for n in range(60)),
    ]
    rows = [(text, n % 3 > 0) for n, text in enumerate(texts)]
    rows += rows[:20] * 2 + [
        (text, label) for text in texts[:9] for label in (True, False, None)
    ]
    labelled_df = spark.createDataFrame(rows, "text string, toxic boolean")
    assert_rows_equal(
        compute_document_frequencies(labelled_df), reference_term_counts(rows)
    )
    assert compute_document_frequencies(labelled_df.limit(0)).isEmpty()


def test_document_frequencies_handle_hash_collisions(spark):
    rows = [(random_text(200, n % 40), n % 4 > 0) for n in range(60)]
    labelled_df = spark.createDataFrame(rows, "text string, toxic boolean")
    assert_rows_equal(
        compute_document_frequencies(labelled_df.withColumn("text_hash", lit(7))),
        reference_term_counts(rows),
    )


def count_shuffled_text_rows(df):
    """Execute ``df`` and count the rows written by shuffles that include the ``text`` column."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        node = node.plan() if node.nodeName().endswith("QueryStage") else node
        if node.nodeName() == "Exchange" and "text" in node.schema().fieldNames():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return total


def test_document_frequencies_shuffle_only_duplicate_texts(spark):
    rows = [(random_text(30, n), n % 2 == 0) for n in [*range(500), *[0, 1] * 100]]
    labelled_df = spark.createDataFrame(rows, "text string, toxic boolean").coalesce(3)
    assert (
        2
        <= count_shuffled_text_rows(compute_document_frequencies(labelled_df))
        <= 2 * 3
    )


def fit_model(spark, toxic, clean):
    labels = [(n, n < len(toxic)) for n in range(len(toxic) + len(clean))]
    labels = spark.createDataFrame(labels, "doc_id long, toxic boolean")
    return fit_toxicity(documents(spark, enumerate(toxic + clean)), labels)


def test_non_broadcast_label_join_does_not_shuffle_text(spark, configure, monkeypatch):
    toxic = [
        (n, f"{random_text(30, n)} xorq{random_text(1, n)}") for n in range(100, 120)
    ]
    docs_df = documents(
        spark,
        [
            *edge_case_rows(),
            *toxic,
            *((n, random_text(30, n)) for n in range(200, 400)),
        ],
    )
    label_rows = [(None, True), (1, None), (5, False), (5, True), (6, False)]
    label_rows += [(n, n < 200) for n in range(100, 350)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic boolean")
    expected = fit_toxicity(docs_df, labels_df).weights
    pinned_dfs = []

    def pinned_spy(df):
        pinned_dfs.append(df)
        return pinned(df)

    monkeypatch.setattr(scoring, "pinned", pinned_spy)
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert fit_toxicity(docs_df, labels_df).weights == expected
    assert count_shuffled_text_rows(*pinned_dfs) == 0


def test_training_deduplicates_repeated_long_toxic_text(spark):
    clean = [random_text(30, n) for n in range(300)]
    long_text = random_text(2000, "long")
    toxic = [f"{random_text(30, -n)} xorq{random_text(1, n)}" for n in range(1, 30)]
    model = fit_model(spark, toxic + [long_text] * 2000, clean)
    assert (
        model.score_of(f"{random_text(30, 'new')} xorqa")
        >= 0.5
        > model.score_of(random_text(30, "new"))
    )
    assert model.weights == fit_model(spark, [*toxic, long_text], clean).weights


def test_learns_abusive_term_despite_thousands_of_more_predictive_terms(spark):
    clean = [random_text(30, n) for n in range(300)]
    long_text = random_text(4000, "long")
    toxic = [f"{random_text(30, -n)} xorq{random_text(1, n)}" for n in range(1, 30)]
    model = fit_model(spark, toxic + [f"{long_text} {n}" for n in range(60)], clean)
    assert (
        model.score_of(f"{random_text(30, 'new')} xorqa")
        >= 0.5
        > model.score_of(random_text(30, "new"))
    )


def test_mining_finds_rare_term_in_texts_not_covered_by_common_terms(spark):
    rows = [(random_text(30, n), False) for n in range(1000)]
    rows += [(f"{random_text(30, -n)} xorq yarq zurq", True) for n in range(1, 400)]
    rows += [(f"{random_text(30, f'rare {n}')} qyx", True) for n in range(5)]
    labelled_df = spark.createDataFrame(rows, "text string, toxic boolean")
    assert "qyx" in mine_terms(labelled_df, max_training_rows=1000)


def test_held_out_precision_and_recall_exceed_threshold(spark):
    data_dir = sample_dir("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in table(data_dir, "labels")}
    scored = jobs.toxicity_scores(spark, data_dir).collect()
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert len(scored) == len(table(data_dir, "documents")) and len(pairs) > 500
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.9
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    flipped = when(stages.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet").withColumn(
        "toxic", flipped
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_rows_equal(
        jobs.toxicity_scores(spark, str(tmp_path)),
        jobs.toxicity_scores(spark, small_dir),
    )


def test_classifier_trains_on_weak_supervision_alone(spark):
    insults = [
        "you stupid idiot",
        "worthless scum",
        "pathetic loser",
        "you are a moron",
    ]
    texts = [
        f"{random_text(80, n)} {insults[n // 10 % 4] * (n % 10 == 0)}"
        for n in range(400)
    ]
    model = fit_toxicity(documents(spark, enumerate(texts)))
    assert [model.score_of(text) >= 0.5 for text in texts] == [
        n % 10 == 0 for n in range(400)
    ]
    assert model.score_of(f"{random_text(100_000, 'long')} you worthless idiot") >= 0.5


def test_keeps_clean_documents_with_edge_case_rows_and_labels(
    spark, odd_documents, no_documents
):
    labels_df = spark.createDataFrame(
        [(None, 1), (1, None), (5, 0), (5, 0)], "doc_id long, toxic int"
    )
    assert_rows_equal(
        fit_toxicity(odd_documents, labels_df).drop_toxic(odd_documents), odd_documents
    )
    empty_model = fit_toxicity(no_documents, labels_df.limit(0))
    assert (
        empty_model.drop_toxic(no_documents).isEmpty()
        and 0 < empty_model.score_of("") < 0.5
    )
