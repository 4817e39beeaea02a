"""Exact deduplication using a 128-bit content hash, verified by byte-for-byte comparison."""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, md5, sha2, translate, unhex

from tierhouse.llm.corpus import document_key, select_kept_documents, text_or_empty
from tierhouse.operators.joins import prepare_lookup
from tierhouse.sources.scratch import pinned

KeepStrategy = Literal["smallest", "largest"]
TextNormaliser = Callable[[Column], Column]


def unchanged(text: Column) -> Column:
    """Return the text without normalisation."""
    return text


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def md5_digest(text: Column) -> Column:
    """Return the 16-byte MD5 digest of the text."""
    return unhex(md5(text))


def group_exact_duplicates(
    documents: DataFrame,
    normalise: TextNormaliser = unchanged,
    keep: KeepStrategy = "smallest",
    content_hash: TextNormaliser = md5_digest,
) -> DataFrame:
    """Return each row's ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are byte-identical after ``normalise``. Only texts that share a
    hash are re-read for comparison. Map-side aggregation collapses duplicates before the shuffle,
    so a large group costs no more than a small one.

    Null and empty texts form one group. Duplicate rows are all counted and get the same result. A
    null ``doc_id`` is kept only if its group has no non-null ID. Extra columns are ignored, and
    empty input produces an empty result.
    """
    keep_id_agg = {"smallest": F.min, "largest": F.max}[keep]("key.doc_id").alias(
        "keep_id"
    )
    content = normalise(text_or_empty()).alias("content")
    hash_cols = {
        "digest": content_hash(col("content")),
        "text_sha256": sha2("content", 256),
    }
    hashed = pinned(
        documents.select(document_key(), content).withColumns(hash_cols).drop("content")
    )

    # Deduplicating on the key alone lets Spark split a skewed digest in the preceding join.
    candidate_keys = hashed.join(_find_duplicate_digests(hashed), "digest")
    candidate_keys = prepare_lookup(
        candidate_keys.select("key", "digest").dropDuplicates(["key"])
    )
    candidates = documents.select(document_key(), "text").join(candidate_keys, "key")
    candidates = candidates.select("key", "digest", content)
    group_size = count("*").alias("group_size")
    groups = pinned(
        candidates.groupBy("digest", "content").agg(keep_id_agg, group_size)
    )

    # The digest identifies a group unless there is a hash collision. Then join on content too.
    collisions = _find_duplicate_digests(groups)
    by_hash = prepare_lookup(groups.drop("content").join(collisions, "digest", "anti"))
    assigned = hashed.join(by_hash, "digest", "left")
    if not collisions.isEmpty():
        by_content = candidates.join(collisions, "digest").join(
            groups, ["digest", "content"]
        )
        by_content = by_content.drop("digest", "content").distinct()
        assigned = assigned.join(collisions, "digest", "anti").unionByName(
            hashed.join(by_content, "key")
        )

    keep_id = coalesce("keep_id", "key.doc_id")
    return assigned.select(
        "key",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("key.doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    normalise: TextNormaliser = unchanged,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Keep exactly one row per group of identical texts, preserving all columns."""
    return select_kept_documents(
        documents, group_exact_duplicates(documents, normalise, keep)
    )


def _find_duplicate_digests(df: DataFrame) -> DataFrame:
    return prepare_lookup(
        df.groupBy("digest").count().filter("count > 1").select("digest")
    )
