"""The ledger mart: the current state of customers, contracts and postings, linked by keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tierhouse.functions.dates import month_start
from tierhouse.lease.silver import PARTY_MODELS, mas_postings, stg_postings
from tierhouse.operators.checks import primary_key
from tierhouse.operators.deltas import ID_BLOCK, id_block, find_new_records
from tierhouse.operators.modelling import join_dimension
from tierhouse.plans.model import Project, model


@model(tags=["dim_customer"])
def d_customer(mas_customers: DataFrame) -> DataFrame:
    """Customer dimension referenced by contracts."""
    return mas_customers


@model(tags=["dim_contract"])
def d_contract(mas_contracts: DataFrame, d_customer: DataFrame) -> DataFrame:
    """Contract dimension, with ``customer_key`` set when a matching customer exists."""
    return join_dimension(
        mas_contracts, d_customer, "customer_id", customer_key="customer_id"
    )


@model(
    tags=["fact_posting"], unique_key=["posting_id", ID_BLOCK], partition_by=ID_BLOCK
)
def f_posting(
    mas_postings: DataFrame, d_contract: DataFrame, this: DataFrame | None
) -> DataFrame:
    """Posting fact table, with ``contract_key`` set when a matching contract exists.

    Incremental runs upsert only postings that are new, corrected or matched to a late-arriving
    contract, and rewrite only the affected ID block partitions.
    """
    postings = join_dimension(
        mas_postings, d_contract, "contract_id", contract_key="contract_id"
    )
    key_cols = ["posting_id", "process_date", "contract_key"]
    return find_new_records(
        postings.select("*", id_block("posting_id")), this, key_cols, ID_BLOCK
    )


@model(tags=["fact_contract_month"], materialized="table")
def f_contract_month(mas_postings: DataFrame) -> DataFrame:
    """Monthly totals per contract. Fully refreshed because corrections can affect any month."""
    return mas_postings.groupBy(
        "contract_id", month_start("value_date").alias("value_month")
    ).agg(count("*").alias("posting_count"), F.sum("amount").alias("amount_total"))


LEDGER_PROJECT = Project(
    [*PARTY_MODELS, stg_postings, mas_postings, d_customer, d_contract, f_posting],
    checks={
        "mas_customers": primary_key("customer_id"),
        "mas_contracts": primary_key("contract_id"),
        "mas_postings": primary_key("posting_id"),
        "d_customer": primary_key("customer_id"),
        "d_contract": primary_key("contract_id"),
        "f_posting": primary_key("posting_id"),
    },
)

LEDGER_WITH_TOTALS_PROJECT = Project(
    [*LEDGER_PROJECT.models, f_contract_month], LEDGER_PROJECT.checks
)
