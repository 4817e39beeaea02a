"""Helpers for reading corpus tables and joining per-document results back to their rows.

A document is keyed by its ID and a hash of its text. Rows with different texts are therefore
distinct documents even if their IDs are null or equal, while duplicate rows share the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from tierhouse.operators.joins import prepare_lookup
from tierhouse.sources.extracts import repartition_small_input
from tierhouse.sources.scratch import pinned


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning small inputs to spread expensive per-row work over all cores."""
    return repartition_small_input(
        read_table(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build the ``key`` struct that identifies a document. Struct fields compare null-safely."""
    text_hash = xxhash64(text_or_empty(text_column)).alias("text_hash")
    return struct(col(id_column).cast("long").alias("doc_id"), text_hash).alias("key")


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join per-document results to the documents on ``key``.

    The original columns are nested in the ``row`` struct to avoid name collisions.
    """
    keyed_documents = documents.select(struct("*").alias("row"), document_key())
    return keyed_documents.join(prepare_lookup(results), "key", "left")


def select_kept_documents(documents: DataFrame, flags: DataFrame) -> DataFrame:
    """Filter and deduplicate documents, given a ``key`` and ``kept`` flag for every input row."""
    key_stats = flags.groupBy("key").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    rejected_or_duplicate = pinned(key_stats.filter(~col("kept") | (col("rows") > 1)))
    joined = join_document_results(documents, rejected_or_duplicate)
    retained = joined.filter(col("kept").isNull())
    if not rejected_or_duplicate.filter("kept").isEmpty():
        retained = retained.unionByName(joined.filter("kept").dropDuplicates(["key"]))
    return retained.select("row.*")
