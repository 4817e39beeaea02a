"""Latent semantic analysis of TF-IDF passages by randomised SVD (Halko, Martinsson and Tropp, 2011).

The TF-IDF matrix has one row per corpus or benchmark passage and is never materialised. The first
pass over the corpus counts document frequencies and computes a random sketch that approximates the
range of the matrix. The second pass projects the passages onto that range and accumulates their
Gram matrix, whose eigenvectors rotate the range basis into singular vectors. Tasks emit only
partial sums, whose size depends on the benchmark vocabulary and the rank, not on the corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tierhouse.llm.decontamination.passages import (
    OOV_WORD_ID,
    PASSAGE_WORDS,
    Vocabulary,
)
from tierhouse.llm.workers import decode_texts, map_slices

_OVERSAMPLING = 8
# Small enough for a batch to stay in the CPU cache while its word vectors are summed.
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class LatentSpace:
    """A truncated SVD: the top singular values and right singular vectors (one row per word).

    ``passage_length`` is the median norm of the projected benchmark passages.
    """

    idf: np.ndarray
    singular_values: np.ndarray
    basis: np.ndarray
    passage_length: float

    @classmethod
    def fit(
        cls, texts: DataFrame, vocabulary: Vocabulary, benchmark: np.ndarray, rank: int
    ) -> LatentSpace:
        """Fit the SVD on the passages of the ``text`` column and the ``benchmark`` passages.

        The corpus is downweighted to the total weight of the benchmark. Otherwise the benchmark's
        contribution would become negligible as the corpus grows.
        """
        sketch_size = rank + _OVERSAMPLING
        rng = np.random.default_rng(0)
        num_passages, doc_freqs, sketch = _compute_sketch(
            texts, vocabulary, sketch_size, rng
        )
        idf = np.log((1 + num_passages) / (1 + doc_freqs)) + 1
        idf[OOV_WORD_ID] = 0
        corpus_weight = len(benchmark) / max(num_passages, len(benchmark))

        sketch = sketch * np.sqrt(corpus_weight)
        random_matrix = rng.standard_normal((len(benchmark), sketch_size)) / np.sqrt(
            sketch_size
        )
        for word_ids in benchmark.T:
            np.add.at(sketch, word_ids, random_matrix)
        q, _ = np.linalg.qr(idf[:, None] * sketch)
        word_vectors = (idf[:, None] * q).astype(np.float32)

        def update_gram(gram: np.ndarray, word_ids: np.ndarray) -> None:
            projected = project(word_ids, word_vectors)
            gram += projected.T @ projected

        gram = corpus_weight * _aggregate_matrix(
            texts, vocabulary, (q.shape[1],) * 2, update_gram
        )
        update_gram(gram, benchmark)
        eigenvectors, eigenvalues, _ = np.linalg.svd(gram, hermitian=True)
        median_norm = np.median(
            np.linalg.norm(project(benchmark, word_vectors), axis=1)
        )
        return cls(
            idf, np.sqrt(eigenvalues[:rank]), q @ eigenvectors[:, :rank], median_norm
        )

    @property
    def word_vectors(self) -> np.ndarray:
        """The vector that each occurrence of a word contributes to a passage embedding.

        The top components only separate languages and would make all passages in one language look
        similar. Each component is therefore divided by its singular value, floored at
        ``passage_length`` to avoid amplifying weak components.
        """
        scales = np.maximum(self.singular_values, self.passage_length)
        return (self.idf[:, None] * self.basis / scales).astype(np.float32)


def project(passages: np.ndarray, word_vectors: np.ndarray) -> np.ndarray:
    """Embed each passage as the sum of its word vectors."""
    embeddings = np.zeros((len(passages), word_vectors.shape[1]), np.float32)
    for start in range(0, len(passages), _ROWS_PER_BATCH):
        batch_slice = slice(start, start + _ROWS_PER_BATCH)
        acc = embeddings[batch_slice]
        buffer = np.empty_like(embeddings[batch_slice])
        for word_ids in passages[batch_slice].T.copy():
            acc += word_vectors.take(word_ids, axis=0, out=buffer, mode="clip")
    return embeddings


def _compute_sketch(
    texts: DataFrame, vocabulary: Vocabulary, sketch_size: int, rng: np.random.Generator
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the passage count, the number of passages containing each word, and the sketch.

    The projection is sparse (CountSketch): each passage is hashed to one bucket and a sign.
    """
    multipliers = rng.integers(0, 2**64, PASSAGE_WORDS, np.uint64)

    def update_sketch(acc: np.ndarray, word_ids: np.ndarray) -> None:
        hashes = (word_ids.astype(np.uint64) @ multipliers >> np.uint64(32)).astype(
            np.intp
        )
        buckets = hashes // 2 % sketch_size
        signs = hashes % 2 * 2.0 - 1
        flat_indices = word_ids * acc.shape[1] + buckets[:, None]
        np.add.at(acc.ravel(), flat_indices.ravel(), np.repeat(signs, PASSAGE_WORDS))
        sorted_ids = np.sort(word_ids.astype(np.int32), axis=1)
        distinct_ids = sorted_ids[np.diff(sorted_ids, axis=1, prepend=OOV_WORD_ID) != 0]
        acc[:, sketch_size] += np.bincount(distinct_ids, minlength=len(acc))
        acc[OOV_WORD_ID, sketch_size] += len(word_ids)

    sums = _aggregate_matrix(
        texts, vocabulary, (len(vocabulary), sketch_size + 1), update_sketch
    )
    return sums[OOV_WORD_ID, sketch_size], sums[:, sketch_size], sums[:, :sketch_size]


def _aggregate_matrix(
    texts: DataFrame,
    vocabulary: Vocabulary,
    shape: tuple[int, int],
    update_fn: Callable[[np.ndarray, np.ndarray], None],
) -> np.ndarray:
    """Accumulate a partial matrix per task with ``update_fn``, then sum the partials by row."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape)
        for batch in batches:
            update_fn(acc, vocabulary.passages(decode_texts(batch["text"])).words)
        nonzero_rows = np.flatnonzero(acc.any(axis=1))
        offsets = np.arange(len(nonzero_rows) + 1, dtype=np.int32) * shape[1]
        cells = pa.ListArray.from_arrays(offsets, acc[nonzero_rows].ravel())
        yield pa.record_batch([nonzero_rows, cells], ["row", "cells"])

    partials = map_slices(
        texts.select("text"), compute_partial_sums, "row long, cells array<double>"
    )
    sum_exprs = ", ".join(f"sum(cells[{column}])" for column in range(shape[1]))
    totals = (
        partials.groupBy("row")
        .agg(expr(f"array({sum_exprs})").alias("cells"))
        .toArrow()
    )
    matrix = np.zeros(shape)
    cells = totals["cells"].combine_chunks().flatten().to_numpy()
    matrix[totals["row"].to_numpy()] = cells.reshape(-1, shape[1])
    return matrix
