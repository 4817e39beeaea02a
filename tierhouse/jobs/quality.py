"""Data quality jobs that profile, validate and reconcile the extracts."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, upper

from tierhouse.functions.columns import map_lookup
from tierhouse.lease.rules import (
    DAILY_EXTRACTS,
    VALID_STATUS_CHECK,
    VALID_TERM_CHECK,
    PERIOD_CLOSE,
    POSTING_VERSIONING,
    SOURCE_SYSTEMS,
)
from tierhouse.operators import profile
from tierhouse.operators.checks import (
    NotNull,
    Relationship,
    Suite,
    Unique,
    find_incomplete_rows,
    parent_tables,
    run_suite,
    suite_from_config,
)
from tierhouse.operators.deltas import filter_up_to_cutoff
from tierhouse.operators.diff import unkeyed_diff
from tierhouse.operators.joins import union_all
from tierhouse.plans.runner import write_validation
from tierhouse.plans.warehouse import Warehouse
from tierhouse.sources import files, row_counts
from tierhouse.sources.extracts import Extracts

REQUIRED_POSTING_COLUMNS = ("amount", "contract_id", "status", "type_id", "value_date")

BUSINESS_KEYS = {
    "posting_extracts": Unique("posting_id"),
    "contract_extracts": Unique("contract_id"),
    "customer_extracts": Unique("customer_id"),
    "enum_strings": Unique("text_id, language_id"),
}

DOMAINS = {
    "posting_extracts": VALID_STATUS_CHECK,
    "contract_extracts": VALID_TERM_CHECK,
}

FOREIGN_KEYS = (
    ("posting_extracts", Relationship("contract_id", "contract_extracts")),
    ("posting_extracts", Relationship("type_id", "enum_codes", "enum_id")),
    ("contract_extracts", Relationship("customer_id", "customer_extracts")),
    ("customer_extracts", Relationship("language_id", "enum_languages")),
    ("enum_strings", Relationship("text_id", "enum_codes")),
)

EXTRACT_SUITE: Suite = {
    "posting_extracts": [
        NotNull("amount"),
        Unique("posting_id"),
        VALID_STATUS_CHECK,
        Relationship("contract_id", "contract_extracts"),
    ],
    "contract_extracts": [
        NotNull("contract_id"),
        Relationship("customer_id", "customer_extracts"),
        Relationship("status_id", "enum_codes", "enum_id"),
    ],
    "customer_extracts": [Unique("row_id"), NotNull("customer_id")],
    "enum_codes": [Unique("enum_id")],
    "enum_strings": [NotNull("translated_text")],
    "enum_languages": [],
}


def table_row_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write source table row counts to the CSV file that is otherwise maintained manually."""
    tables = Extracts(spark, data_dir).read_all(*SOURCE_SYSTEMS)
    counts = profile.profile_tables(tables, profile.row_count).select(
        map_lookup(col("table_name"), SOURCE_SYSTEMS), upper("table_name"), "row_count"
    )
    report = Warehouse(spark, output_dir).report("table_counts", "csv")
    saved_counts = report.replace(
        counts.toDF(*row_counts.HEADER).hint("rebalance")
    ).read()
    return saved_counts.toDF("source_schema", "source_table", "row_count")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the daily extracts: position, type, null and distinct counts."""
    tables = Extracts(spark, data_dir).read_all(*DAILY_EXTRACTS)
    return profile.profile_tables(tables, profile.exact_profile)


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the daily extracts, using approximate distinct counts to avoid shuffling them."""
    tables = Extracts(spark, data_dir).read_all(*DAILY_EXTRACTS)
    return profile.profile_tables(tables, profile.approximate_profile)


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = REQUIRED_POSTING_COLUMNS,
) -> DataFrame:
    """List the posting rows with a missing value in a required column."""
    incomplete = find_incomplete_rows(
        Extracts(spark, data_dir).read("posting_extracts"), required
    )
    return incomplete.select("posting_id", "process_date", "missing_columns")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate business keys, distinguishing exact duplicates from conflicting rows."""
    extracts = Extracts(spark, data_dir)
    return union_all(
        check.violations(extracts.read(table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table, check in BUSINESS_KEYS.items()
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statuses and terms that are not accepted values, with their counts."""
    extracts = Extracts(spark, data_dir)
    return union_all(
        _with_location(check.violations(extracts.read(table)), table, check.column)
        for table, check in DOMAINS.items()
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity and list orphaned foreign keys with their counts."""
    tables = Extracts(spark, data_dir).read_all(*SOURCE_SYSTEMS)
    return union_all(
        _with_location(check.violations(tables[table], tables), table, check.column)
        for table, check in FOREIGN_KEYS
    )


def validation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    suite_file: str | None = None,
) -> DataFrame:
    """Run a data test suite on the extracts and write the results and overall status as JSON.

    ``suite_file`` is a JSON file of checks by table that overrides ``EXTRACT_SUITE``.
    """
    suite = EXTRACT_SUITE
    if suite_file:
        suite = suite_from_config(json.loads(files.read_text(spark, suite_file)))
    tables = Extracts(spark, data_dir).read_all(*suite, *parent_tables(suite))
    report = write_validation(Warehouse(spark, output_dir), run_suite(tables, suite))
    check_name = coalesce(concat("test_type", lit(":"), "column_name"), lit("none"))
    return report.select(
        "model", check_name.alias("check_name"), "row_count", "failures", "status"
    )


def table_diff_unkeyed(
    spark: SparkSession, data_dir: str, baseline_as_of: date = PERIOD_CLOSE
) -> DataFrame:
    """Diff postings extracted up to ``baseline_as_of`` against the latest state, without a key."""
    postings = Extracts(spark, data_dir).read("posting_extracts")
    columns = ("contract_id", "type_id", "value_date", "amount")
    baseline = filter_up_to_cutoff(postings, baseline_as_of).select(*columns)
    return unkeyed_diff(
        baseline, POSTING_VERSIONING.latest(postings, *columns).select(*columns)
    )


def _with_location(violations: DataFrame, table: str, column: str) -> DataFrame:
    location_columns = (
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
    )
    return violations.select(*location_columns, "*")
