"""Staging jobs that clean and enrich individual sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import LongType, StringType

from tierhouse.functions.dates import safe_add_months
from tierhouse.lease.custom_functions import PRESERVED_FUNCTIONS
from tierhouse.lease.rules import (
    CONTRACT_VERSIONING,
    CUSTOMER_VERSIONING,
    POSTING_VERSIONING,
)
from tierhouse.operators.modelling import join_dimension
from tierhouse.operators.staging import StagingColumn, stage
from tierhouse.plans.context import RunContext
from tierhouse.plans.sql_model import sql_model
from tierhouse.plans.warehouse import Warehouse
from tierhouse.sources.extracts import Extracts
from tierhouse.sources.feeds import json_member, json_records, json_value

_INSTALMENTS_SQL = """
    SELECT contract_id,
           process_date,
           MONTHLY_SHARE(financed_amount, term_months) AS monthly_share,
           FISCAL_PERIOD(start_date) AS fiscal_period
    FROM {{ source('bronze', 'contract_extracts') }}
"""


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast the customer string columns, listing the failed casts for each row."""
    columns = [
        StagingColumn("row_id"),
        StagingColumn("customer_id"),
        StagingColumn("full_name", "customer_name"),
        StagingColumn("customer_since", "since_date", "date"),
        StagingColumn("credit_limit", "credit_amount", "decimal(18,2)"),
    ]
    return stage(
        Extracts(spark, data_dir).read("customer_extracts"), columns, "failed_casts"
    )


def stage_exact_case_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish approvals with unambiguous aliases for the JSON keys ``STATUS`` and ``status``."""
    lines = Extracts(spark, data_dir).read_for_parsing("landed_lines")
    fields = {"approval_id": LongType(), "STATUS": StringType(), "status": StringType()}
    values = (
        json_value(json_member(col("record"), key), dtype)
        for key, dtype in fields.items()
    )
    source = (
        json_records(lines.filter(col("feed") == "approvals"))
        .select(*values)
        .toDF(*fields)
    )
    columns = [
        StagingColumn("approval_id"),
        StagingColumn("STATUS", "decision"),
        StagingColumn("status", "workflow_state"),
    ]
    staged = stage(source, columns).dropna(subset="approval_id")
    return Warehouse(spark, output_dir).publish("stg_approvals", lambda: staged, "view")


def preserved_function_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the custom functions that migrated SQL still calls, and apply them to contracts."""
    for function in PRESERVED_FUNCTIONS:
        function.deploy(spark)
    model = sql_model("stg_instalments", _INSTALMENTS_SQL)
    return model.evaluate(Extracts(spark, data_dir).read, RunContext())


def master_contracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish contracts enriched with customer segment, end date and ledger totals.

    Postings are aggregated before the join to avoid skew from fleet contracts with many postings.
    """
    extracts = Extracts(spark, data_dir)
    contracts = CONTRACT_VERSIONING.latest(
        extracts.read("contract_extracts"), "customer_id", "start_date", "term_months"
    )
    customers = CUSTOMER_VERSIONING.latest(
        extracts.read("customer_extracts"), "segment_id"
    )
    postings = POSTING_VERSIONING.latest(
        extracts.read("posting_extracts"),
        "contract_id",
        "status",
        "amount",
        "value_date",
    )
    totals = postings.groupBy("contract_id").agg(
        count("*").alias("postings"),
        F.sum(when(col("status") == "BOOKED", col("amount"))).alias("booked"),
        F.max("value_date").alias("last_value_date"),
    )
    with_totals = contracts.join(totals, "contract_id", "left")
    master = join_dimension(
        with_totals, customers, "customer_id", segment_id="segment_id"
    ).select(
        "contract_id",
        "customer_id",
        "segment_id",
        safe_add_months("start_date", col("term_months")).alias("end_date"),
        coalesce("postings", lit(0)).alias("posting_count"),
        coalesce("booked", lit(0)).alias("booked_amount"),
        "last_value_date",
    )
    return Warehouse(spark, output_dir).publish(
        "mas_contract_ledger", lambda: master, "table"
    )
