"""Lexicon expansion from labelled documents, for languages and slang the seed lexicons miss."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from tierhouse.llm.toxicity.voters import (
    SEED_LEXICONS,
    STEM_LENGTHS,
    Lexicon,
    normalise_separators,
    extract_terms,
)
from tierhouse.llm.workers import decode_texts, map_slices, apply_text_udf
from tierhouse.operators.joins import prepare_lookup, is_broadcast
from tierhouse.sources.scratch import pinned

_MIN_DOCUMENT_FREQUENCY = 3
_COVERED_WEIGHT_DECAY = 0.25
_MAX_TERMS_PER_TASK = 250_000


def mine_terms(labelled_df: DataFrame, max_training_rows: int) -> list[str]:
    """Find the words and stems in ``text`` that predict the ``toxic`` label.

    Document frequencies are computed over all distinct labelled texts. Terms that occur mostly in
    toxic texts and could reach the significance threshold become candidates. Candidates are then
    selected greedily to cover a sample of at most ``max_training_rows`` toxic documents, which
    filters out words that only co-occur with abusive ones.
    """
    counts_df = pinned(compute_document_frequencies(labelled_df))
    if not (totals := counts_df.filter(col("term") == "").first()) or not totals.clean:
        return []
    sample_fraction = min(1.0, max_training_rows / totals.toxic)
    total_clean = totals.clean * sample_fraction
    min_score = math.log(counts_df.count()) + 1
    upper_bound = _max_log_likelihood_ratio(
        col("toxic"), col("clean") * sample_fraction, total_clean
    )
    is_mostly_toxic = (col("toxic") > col("clean")) & (col("term") != "")
    candidates = counts_df.filter(
        is_mostly_toxic & (upper_bound >= min_score)
    ).toArrow()
    clean_counts = dict(
        zip(
            candidates["term"].to_pylist(),
            candidates["clean"].to_numpy() * sample_fraction,
        )
    )

    seed_terms = frozenset(" ".join(SEED_LEXICONS.values()).split())
    lexicon = Lexicon(seed_terms.union(clean_counts))

    def find_terms(text: str) -> list[str]:
        return sorted(
            {term for _, term in lexicon.found_in(normalise_separators(text.lower()))}
        )

    is_sampled = pmod(xxhash64("text"), lit(2**32)) < sample_fraction * 2**32
    toxic_df = labelled_df.filter(col("toxic") & is_sampled)
    sample_df = toxic_df.select(
        apply_text_udf(find_terms, "array<string>", "text"), xxhash64("text")
    ).distinct()
    doc_terms = sample_df.limit(max_training_rows).toArrow().column(0)
    postings = defaultdict(list)
    for doc_index, terms in enumerate(doc_terms):
        for term in terms.as_py():
            postings[term].append(doc_index)
    weights = np.ones(len(doc_terms))
    for term in sorted(seed_terms & postings.keys()):
        _downweight_covered_documents(term, weights, postings)
    return _greedy_cover(weights, postings, clean_counts, total_clean, min_score)


def compute_document_frequencies(labelled_df: DataFrame) -> DataFrame:
    """Count the distinct ``toxic`` and ``clean`` texts that contain each ``term``.

    Terms below the minimum toxic document frequency are dropped, and the empty term holds the
    overall totals. Stems are derived after aggregating words, so tasks do not shuffle the stems of
    every word they read.
    """
    agg_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    is_frequent = col("toxic") >= _MIN_DOCUMENT_FREQUENCY
    counts_df = map_slices(
        _deduplicate(labelled_df), _count_terms, "term string, toxic long, clean long"
    )
    counts_df = counts_df.groupBy("term").agg(*agg_exprs)

    # Word rows count towards the word and its stems; stem rows are subtracted to fix double counts.
    term = col("term")
    is_word = ~col("term").endswith("*")
    original_term = when(is_frequent | ~is_word, term)
    sign = when(is_word, 1).otherwise(-1)
    stems = [
        when(is_word & (length(term) > n), concat(term.substr(1, n), lit("*")))
        for n in STEM_LENGTHS
    ]
    exploded_df = counts_df.select(
        explode(array(original_term, *stems)).alias("counted_for"),
        *((sign * col(name)).alias(name) for name in ("toxic", "clean")),
    )
    return (
        exploded_df.dropna()
        .groupBy(col("counted_for").alias("term"))
        .agg(*agg_exprs)
        .filter(is_frequent)
    )


def _deduplicate(labelled_df: DataFrame) -> DataFrame:
    """Drop duplicate rows, shuffling and comparing only texts with a duplicate ``text_hash``.

    If the input comes from a join, compute that column before the join so that finding duplicate
    hashes does not shuffle any text.
    """
    if "text_hash" not in labelled_df.columns:
        labelled_df = labelled_df.withColumn("text_hash", xxhash64("text"))
    duplicate_hashes_df = prepare_lookup(
        labelled_df.groupBy("text_hash").count().filter("count > 1").drop("count")
    )
    if not is_broadcast(duplicate_hashes_df):
        # Without a broadcast, the joins below would shuffle every text twice instead of once.
        return labelled_df.drop("text_hash").distinct()
    unique_df = labelled_df.join(duplicate_hashes_df, "text_hash", "anti").drop(
        "text_hash"
    )
    candidates_df = labelled_df.join(duplicate_hashes_df, "text_hash", "semi").drop(
        "text_hash"
    )
    return unique_df.unionByName(candidates_df.distinct())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a task's ``extract_terms`` output by label, plus the empty term once per document."""
    toxic_counts, clean_counts = Counter(), Counter()

    def flush() -> Iterator[pa.RecordBatch]:
        for counts in (toxic_counts, clean_counts):
            terms = pa.array(counts, pa.string())
            values = pa.array(counts.values(), pa.int64())
            zeros = pa.repeat(0, len(counts))
            columns = (
                [terms, values, zeros]
                if counts is toxic_counts
                else [terms, zeros, values]
            )
            yield pa.record_batch(columns, ["term", "toxic", "clean"])
            counts.clear()

    for batch in batches:
        for text, is_toxic in zip(
            decode_texts(batch["text"]), batch["toxic"].to_pylist()
        ):
            counts = toxic_counts if is_toxic else clean_counts
            counts.update(extract_terms(text))
            counts[""] += 1
        if len(toxic_counts) + len(clean_counts) > _MAX_TERMS_PER_TASK:
            yield from flush()
    yield from flush()


def _greedy_cover(
    weights: np.ndarray,
    postings: dict[str, list[int]],
    clean_counts: dict[str, float],
    total_clean: float,
    min_score: float,
) -> list[str]:
    """Greedily select terms that cover the toxic documents until none reaches ``min_score``.

    Each selected term downweights its documents instead of removing them, because abusive words
    often co-occur.
    """
    selected, candidates = [], sorted(term for term in clean_counts if postings[term])
    while candidates:
        base_rate = weights.sum() / (weights.sum() + total_clean)
        gains = {term: weights[postings[term]].sum() for term in candidates}
        scores = {
            term: _log_likelihood_ratio(gains[term], clean_counts[term], base_rate)
            for term in candidates
        }
        # Break ties with the longest stem, which is least likely to match unrelated words.
        best_term = max(
            scores, key=lambda term: (round(scores[term], 9), len(term.rstrip("*")))
        )
        if scores[best_term] < min_score:
            break
        selected.append(best_term)
        _downweight_covered_documents(best_term, weights, postings)
        candidates = [term for term in candidates if postings[term]]
    return selected


def _downweight_covered_documents(
    term: str, weights: np.ndarray, postings: dict[str, list[int]]
) -> None:
    """Downweight a term's documents and drop them from the postings of its longer/shorter forms."""
    covered = set(postings[term])
    weights[postings[term]] *= _COVERED_WEIGHT_DECAY
    for other, doc_indices in postings.items():
        if _matches_term(term, other) or _matches_term(other, term):
            postings[other] = [
                doc_index for doc_index in doc_indices if doc_index not in covered
            ]


def _matches_term(term: str, other: str) -> bool:
    return other.startswith(term[:-1]) if term.endswith("*") else other == term


def _max_log_likelihood_ratio(
    n_toxic: Column, n_clean: Column, total_clean: float
) -> Column:
    """Return an upper bound on a term's ``_log_likelihood_ratio``.

    The base rate falls as documents are covered, so a term may only become significant in a later
    iteration. The bound assumes that the term's own toxic documents are the only ones uncovered.
    """
    lift = (n_toxic + total_clean) / (n_toxic + n_clean)
    clean_llr = when(
        n_clean > 0, n_clean * log(lift * n_clean / total_clean)
    ).otherwise(0.0)
    return n_toxic * log(lift) + clean_llr


def _log_likelihood_ratio(n_toxic: float, n_clean: float, base_rate: float) -> float:
    """Return the log-likelihood ratio of a term's toxic rate vs. ``base_rate``; 0 if not higher."""
    term_rate = n_toxic / (n_toxic + n_clean)
    if term_rate <= base_rate:
        return 0.0
    return n_toxic * math.log(term_rate / base_rate) + (
        n_clean and n_clean * math.log((1 - term_rate) / (1 - base_rate))
    )
