"""Incrementally maintained token totals by source, language and tokenizer version.

Totals are additive, so corpus changes are applied as signed deltas without a full recompute:
inserts add, deletes subtract, and updates do both. A batch's cost scales with its own documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, inline_outer, least, lit, octet_length

from tierhouse.errors import ConfigurationError, TierhouseError
from tierhouse.llm.corpus import text_or_empty
from tierhouse.llm.tokenizing import ID_BYTES, Tokenizer
from tierhouse.llm.workers import apply_text_udf
from tierhouse.sources.scratch import pinned, short_lived_intermediates
from tierhouse.sources.stored import StoredTable

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURES = ("n_documents", "n_tokens", "n_bytes")

_COUNTS_TYPE = "array<struct<tokenizer: string, n_tokens: long>>"


class NegativeTotalsError(TierhouseError):
    """Raised when a batch subtracts more than was previously added."""


def count_tokens(documents: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Count the tokens and bytes in each full text, returning one row per document and tokenizer.

    Null or empty text counts as a document with zero tokens. Null IDs, sources and languages are
    preserved, and duplicate rows are counted separately. Extra columns are ignored, and empty
    input returns no rows.
    """

    def count_per_tokenizer(text: str) -> list[tuple[str, int]]:
        return [
            (tokenizer.version, len(tokenizer.encode(text)) // ID_BYTES)
            for tokenizer in tokenizers
        ]

    counts_df = documents.select(
        "doc_id",
        "source",
        "lang",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        apply_text_udf(count_per_tokenizer, _COUNTS_TYPE, "text").alias("counts"),
    )
    return counts_df.select(
        "doc_id", "source", "lang", "n_bytes", inline_outer("counts")
    )


def inserted(counts_df: DataFrame) -> DataFrame:
    """Return positive deltas from the counts of inserted documents."""
    return _apply_sign(counts_df, 1)


def build_deletion_deltas(counts_df: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents. Counts must match those originally added."""
    return _apply_sign(counts_df, -1)


def build_update_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return deltas that replace old counts after a text, source, language or tokenizer change."""
    return build_deletion_deltas(before_df).unionByName(inserted(after_df))


@dataclass(frozen=True)
class TokenTotals:
    """The stored token totals. A null source or language is a valid grouping key."""

    table: StoredTable

    def commit(self, deltas_df: DataFrame, batch_id: int) -> bool:
        """Apply a batch of deltas idempotently. Return True if applied, False if already committed.

        Batch IDs must be consecutive from 0, as in Structured Streaming's ``foreachBatch``. The
        totals and batch ID are written atomically, so an interrupted or replayed batch is counted
        exactly once. Groups with no remaining documents are removed.
        """
        last_batch_id = self.table.last_commit().batch_id
        expected_id = 0 if last_batch_id is None else last_batch_id + 1
        if batch_id < expected_id:
            return False
        if batch_id > expected_id:
            raise ConfigurationError(
                f"batch {expected_id} must be committed before {batch_id}"
            )

        combined_df = deltas_df.select(*GROUP_COLUMNS, *MEASURES)
        if (existing_df := self.table.read_if_exists()) is not None:
            combined_df = combined_df.unionByName(existing_df)
        with short_lived_intermediates(self.table.spark):
            totals_df = pinned(
                combined_df.groupBy(*GROUP_COLUMNS).agg(
                    *(F.sum(m).alias(m) for m in MEASURES)
                )
            )
            is_empty = col("n_documents") == 0
            is_invalid = (least(*MEASURES) < 0) | (is_empty & (greatest(*MEASURES) > 0))
            if invalid_row := totals_df.filter(is_invalid).first():
                raise NegativeTotalsError(
                    f"batch {batch_id} would leave {invalid_row.asDict()}"
                )
            self.table.replace(totals_df.filter(~is_empty), batch_id)
        return True

    def read(self) -> DataFrame:
        """Return the totals as of the last committed batch."""
        return self.table.read()


def _apply_sign(counts_df: DataFrame, sign: int) -> DataFrame:
    counts_df = counts_df.withColumn("n_documents", lit(1).cast("long"))
    return counts_df.select(
        *GROUP_COLUMNS, *((col(name) * sign).alias(name) for name in MEASURES)
    )
