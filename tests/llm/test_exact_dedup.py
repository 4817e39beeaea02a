"""Test that exact deduplication matches the reference SQL and is safe against hash collisions."""

from importlib import resources

import duckdb
from pyspark.sql.functions import col, length, when

from tests.llm.support import documents
from tests.support.compare import assert_rows_equal
from tierhouse.llm import jobs
from tierhouse.llm.exact_dedup import (
    ascii_lower,
    drop_exact_duplicates,
    group_exact_duplicates,
)


def select_dedup_decisions(groups_df):
    return groups_df.select("key.doc_id", "keep_id", "group_size", "kept")


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    sql = resources.files("tierhouse.llm").joinpath("sql/exact_copies.sql").read_text()
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        result_df = jobs.exact_copies(spark, corpus_dir)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def test_lowercases_only_ascii_and_treats_null_as_empty(spark):
    docs_df = documents(spark, enumerate(["Abé", "aBé", "abÉ", None, "", " "]))
    assert_rows_equal(
        select_dedup_decisions(
            group_exact_duplicates(docs_df, ascii_lower, keep="largest")
        ).drop("kept"),
        [(0, 1, 2), (1, 1, 2), (2, 2, 1), (3, 4, 2), (4, 4, 2), (5, 5, 1)],
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs_df = documents(
        spark, [*enumerate(["aa", "bb", "aa", "cc", "xyz", "xyz", "z"]), (1, "bb")]
    )
    colliding_df = group_exact_duplicates(docs_df, content_hash=length)
    assert_rows_equal(colliding_df, group_exact_duplicates(docs_df))
    assert {row.keep_id for row in colliding_df.collect()} == {0, 1, 3, 4, 6}


def test_handles_skewed_duplicate_group(spark):
    text_col = when(col("id") % 3 == 1, "common").otherwise(col("id").cast("string"))
    docs_df = spark.range(30_000).select(
        col("id").alias("doc_id"), text_col.alias("text")
    )
    duplicates_df = group_exact_duplicates(docs_df).filter("group_size > 1")
    assert_rows_equal(
        duplicates_df.groupBy("keep_id", "group_size").count(), [(1, 10_000, 10_000)]
    )


def test_deduplicates_edge_case_rows(spark, odd_documents, no_documents):
    expected_df = odd_documents.filter("doc_id IS DISTINCT FROM 2").distinct()
    assert_rows_equal(drop_exact_duplicates(odd_documents), expected_df)
    null_ids_df = documents(spark, [(None, "a"), (3, "a"), (None, "b"), (None, "b")])
    assert_rows_equal(drop_exact_duplicates(null_ids_df), [(3, "a"), (None, "b")])
    assert drop_exact_duplicates(no_documents).isEmpty()
