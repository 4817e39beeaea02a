"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tests.support.compare import assert_rows_equal, row_multiset, get_physical_plan
from tests.support.made_up import write_rows
from tierhouse.jobs import definitions, incremental, labels, lineage, quality
from tierhouse.migration.history import flag_exhausted_retries
from tierhouse.operators.joins import BROADCAST_LIMIT_SETTING, prepare_lookup, semi_join
from tierhouse.operators.modelling import join_dimension
from tierhouse.sources import scratch
from tierhouse.sources.extracts import Extracts


def test_enum_decode_does_not_shuffle_large_table(spark, small_dir):
    plan = get_physical_plan(labels.enum_decode_postings(spark, small_dir))
    assert (
        "BroadcastHashJoin" in plan
        and "Exchange hashpartitioning" not in plan
        and "memo" not in plan
    )


def test_sql_lookup_uses_broadcast_joins(spark, small_dir):
    job_plan = get_physical_plan(labels.enum_label_by_row_language(spark, small_dir))
    sql_plan = get_physical_plan(
        spark.sql("SELECT enum_label(id, id % 5) FROM range(100)")
    )
    assert re.findall(r"\w+Join", job_plan) == ["BroadcastHashJoin"]
    assert re.findall(r"\w+Join", sql_plan) == ["BroadcastHashJoin"] * 2


def test_skewed_code_uses_skew_join_when_labels_exceed_broadcast_limit(
    spark, tmp_path, configure
):
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    for name in ("enum_codes", "enum_strings", "enum_languages"):
        write_rows(
            tmp_path / f"{name}.parquet",
            name,
            [(7, None, "hot")] * (name == "enum_codes"),
        )
    columns = (
        "id AS row_id",
        "if(id % 4 > 0, 7, id) AS segment_id",
        "4L AS language_id",
    )
    spark.range(100_000).selectExpr(*columns).write.parquet(
        f"{tmp_path}/customer_extracts.parquet"
    )
    labelled_df = labels.enum_label_by_row_language(spark, str(tmp_path))
    totals_df = labelled_df.agg(count("segment"), F.max("row_id"))
    assert_rows_equal(totals_df.collect(), [(75_000, 99_999)])
    assert "skew=true" in get_physical_plan(totals_df)


def test_lookup_over_limit_is_not_broadcast(spark, small_dir, configure):
    expected = row_multiset(labels.amount_by_translated_label(spark, small_dir))
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = labels.amount_by_translated_label(spark, small_dir)
    assert row_multiset(result_df) == expected and "Broadcast" not in get_physical_plan(
        result_df
    )


def test_skewed_key_uses_skew_join_when_dimension_exceeds_broadcast_limit(
    spark, configure
):
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    fact_df = spark.range(100_000).withColumn(
        "key", when(col("id") % 4 > 0, 7).otherwise(col("id"))
    )
    dim_df = fact_df.groupBy("key").agg(F.max("id").alias("last"))
    joined_df = join_dimension(fact_df, dim_df, "key", last="last").agg(
        count("last"), F.max("id")
    )
    assert_rows_equal(joined_df.collect(), [(100_000, 99_999)])
    assert "skew=true" in get_physical_plan(joined_df)


def test_stored_table_over_broadcast_limit_is_not_copied(spark, small_dir, configure):
    configure(BROADCAST_LIMIT_SETTING, "100")
    keys_df = Extracts(spark, small_dir).read("posting_extracts").select("posting_id")
    assert prepare_lookup(keys_df).inputFiles() == keys_df.inputFiles()
    assert prepare_lookup(keys_df.distinct()).inputFiles() != keys_df.inputFiles()


def test_delta_filters_are_pushed_down(spark, small_dir):
    delta_df = incremental.delta_by_id(spark, small_dir)
    delta_df.collect()
    pushed_filters = re.findall(
        r"PushedFilters: (.*)", get_physical_plan(delta_df, "formatted")
    )
    assert any(
        "GreaterThan(posting_id,ScalarSubquery" in filters for filters in pushed_filters
    )
    assert any(
        "LessThanOrEqual(process_date,2024-06-30)" in filters
        for filters in pushed_filters
    )


def test_semi_join_pushes_down_key_range_filter(spark, small_dir):
    postings_df = Extracts(spark, small_dir).read("posting_extracts")
    matched_df = semi_join(
        postings_df, spark.range(500, 900).toDF("posting_id"), ["posting_id"]
    )
    assert "GreaterThanOrEqual(posting_id,500)" in get_physical_plan(
        matched_df, "formatted"
    )


def test_approximate_profile_shuffles_only_sketches(spark, small_dir):
    assert "hashpartitioning" not in get_physical_plan(
        quality.column_profile_approx(spark, small_dir)
    )


def test_retry_window_applies_group_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(
        flag_exhausted_retries(Extracts(spark, small_dir).read("migration_events"))
    )
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        definitions.etl_node_extract,
        definitions.etl_table_references,
        definitions.enum_call_rewrite,
        definitions.function_inventory,
        definitions.missing_columns,
        definitions.sql_variable_substitution,
        lineage.lineage_edges,
        lineage.shared_models,
    ],
)
def test_xml_is_parsed_once_in_jvm(spark, small_dir, monkeypatch, job):
    plans = []
    original_write = scratch.write_intermediate

    def write_spy(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(scratch, "write_intermediate", write_spy)
    plan = get_physical_plan(job(spark, small_dir)) + "".join(plans)
    assert plan.count("from_xml(") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)
