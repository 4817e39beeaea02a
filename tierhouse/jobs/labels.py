"""Jobs that map source system codes to translated labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tierhouse.functions.dates import moment
from tierhouse.lease.rules import (
    CONTRACT_VERSIONING,
    CUSTOMER_VERSIONING,
    POSTING_VERSIONING,
    read_code_tables,
)
from tierhouse.operators.joins import prepare_lookup, pack_group_key
from tierhouse.operators.lookups import (
    FILTER_LANGUAGE,
    LABEL_LANGUAGE,
    decode,
    filter_by_language,
)
from tierhouse.operators.modelling import join_dimension
from tierhouse.plans.context import RunContext
from tierhouse.plans.sql_model import sql_model
from tierhouse.sources.extracts import CONTRACT_CODE_COLUMNS, Extracts

_SEGMENT_LABEL_SQL = """
    SELECT struct(segment_id, language_id) AS key, enum_label(segment_id, language_id) AS segment
    FROM (SELECT DISTINCT segment_id, language_id FROM {{ source('bronze', 'customer_extracts') }})
"""


def language_filter(
    spark: SparkSession, data_dir: str, language: int = FILTER_LANGUAGE
) -> DataFrame:
    """Filter the translated strings to one language."""
    return filter_by_language(Extracts(spark, data_dir).read("enum_strings"), language)


def direct_translation(
    spark: SparkSession, data_dir: str, language: int = LABEL_LANGUAGE
) -> DataFrame:
    """Left join codes to their translations in the given language."""
    return read_code_tables(Extracts(spark, data_dir)).direct_translations(language)


def parent_translation(
    spark: SparkSession, data_dir: str, language: int = LABEL_LANGUAGE
) -> DataFrame:
    """Left join codes to their translations in the parent of the given language."""
    return read_code_tables(Extracts(spark, data_dir)).parent_translations(language)


def enum_translations(
    spark: SparkSession, data_dir: str, language: int = LABEL_LANGUAGE
) -> DataFrame:
    """Build the shared lookup, falling back to the parent language, then the code's description."""
    return read_code_tables(Extracts(spark, data_dir)).translations(language)


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source of each language's labels, and the codes that would cause join fan-out."""
    return read_code_tables(Extracts(spark, data_dir)).coverage()


def enum_decode_postings(
    spark: SparkSession, data_dir: str, language: int = LABEL_LANGUAGE
) -> DataFrame:
    """Label each posting row using the shared lookup, keeping duplicates to match migrated SQL."""
    extracts = Extracts(spark, data_dir)
    postings = extracts.read("posting_extracts").select(
        "posting_id", "process_date", "type_id", "amount"
    )
    lookup = read_code_tables(extracts).translations(language)
    return decode(postings, lookup, {"type_id": "posting_type"})


def enum_decode_wide(
    spark: SparkSession, data_dir: str, language: int = LABEL_LANGUAGE
) -> DataFrame:
    """Decode all 25 code columns of each contract into labels."""
    extracts = Extracts(spark, data_dir)
    contracts = CONTRACT_VERSIONING.latest(
        extracts.read("contract_extracts"), *CONTRACT_CODE_COLUMNS
    )
    label_columns = {
        column: column.removesuffix("_id") for column in CONTRACT_CODE_COLUMNS
    }
    decoded_df = decode(
        contracts, read_code_tables(extracts).labels(language), label_columns
    )
    return decoded_df.select("contract_id", *label_columns.values())


def enum_label_by_row_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer's segment in their own language using the ``enum_label`` SQL function.

    The function is called once per distinct (code, language) pair to avoid skew. Customers are then
    joined to those pairs with a broadcast join, or a shuffle join whose skewed keys Spark can split.
    """
    extracts = Extracts(spark, data_dir)
    read_code_tables(extracts).deploy_label_function()
    model = sql_model("stg_customer_segments", _SEGMENT_LABEL_SQL)
    labels = prepare_lookup(model.evaluate(extracts.read, RunContext()))
    key_columns = ("segment_id", "language_id")
    customers = extracts.read("customer_extracts").select(
        "row_id", *key_columns, pack_group_key(*key_columns)
    )
    return customers.join(labels, "key", "left").drop("key")


def amount_by_translated_label(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2024, 1, 1),
    language: int = LABEL_LANGUAGE,
) -> DataFrame:
    """Report the amounts posted since a date by translated product and customer segment.

    Postings are pre-aggregated by contract before the first join, and labels are joined only after
    aggregating by code. This shuffles the large table once and avoids join skew from hot contracts.
    """
    extracts = Extracts(spark, data_dir)
    postings = POSTING_VERSIONING.latest(
        extracts.read("posting_extracts"), "contract_id", "value_date", "amount"
    )
    contracts = CONTRACT_VERSIONING.latest(
        extracts.read("contract_extracts"), "customer_id", "product_id"
    )
    customers = CUSTOMER_VERSIONING.latest(
        extracts.read("customer_extracts"), "segment_id"
    )
    agg_exprs = (
        F.sum("posting_count").alias("posting_count"),
        F.sum("amount_total").cast("decimal(28,2)").alias("amount_total"),
    )
    contract_totals = (
        postings.filter(col("value_date") >= moment(since))
        .groupBy("contract_id")
        .agg(count("*").alias("posting_count"), F.sum("amount").alias("amount_total"))
        .join(contracts, "contract_id", "left")
    )
    code_totals = (
        join_dimension(
            contract_totals, customers, "customer_id", segment_id="segment_id"
        )
        .groupBy("product_id", "segment_id")
        .agg(*agg_exprs)
    )
    label_columns = {"product_id": "product", "segment_id": "segment"}
    decoded_df = decode(
        code_totals, read_code_tables(extracts).labels(language), label_columns
    )
    return decoded_df.groupBy(*label_columns.values()).agg(*agg_exprs)
