"""The audit mart: an append-only history of all extracted posting versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tierhouse.functions.dates import date_key, month_start
from tierhouse.lease.ledger import d_contract, d_customer
from tierhouse.lease.silver import PARTY_MODELS
from tierhouse.operators.checks import Relationship, primary_key
from tierhouse.operators.deltas import find_new_records, filter_up_to_cutoff
from tierhouse.operators.modelling import join_dimension, build_date_dimension
from tierhouse.plans.context import RunContext
from tierhouse.plans.model import Project, model

PROCESS_MONTH = "process_month"


@model()
def stg_posting_amounts(posting_extracts: DataFrame) -> DataFrame:
    """Deduplicated amounts per posting version. Prunes columns first to avoid shuffling memos."""
    columns = ("posting_id", "process_date", "contract_id", "value_date", "amount")
    return posting_extracts.select(*columns).distinct()


@model(tags=["dim_date", "fact_posting"])
def d_date(stg_posting_amounts: DataFrame) -> DataFrame:
    """Date dimension covering every year that contains a posting value date."""
    return build_date_dimension(stg_posting_amounts, "value_date")


@model(tags=["fact_posting"], partition_by=PROCESS_MONTH)
def f_posting(
    stg_posting_amounts: DataFrame,
    d_contract: DataFrame,
    run: RunContext,
    this: DataFrame | None,
) -> DataFrame:
    """New and late-arriving posting versions, with dimension keys and the run's audit columns."""
    extracted = filter_up_to_cutoff(stg_posting_amounts, run.process_until)
    extracted = extracted.withColumn(PROCESS_MONTH, month_start("process_date"))
    new_rows = find_new_records(
        extracted, this, ["posting_id", "process_date"], PROCESS_MONTH
    )
    with_dimension_keys = join_dimension(
        new_rows,
        d_contract,
        "contract_id",
        contract_key="contract_id",
        customer_key="customer_key",
    )
    fact = with_dimension_keys.select(
        "posting_id",
        "process_date",
        date_key("value_date").alias("date_key"),
        "contract_key",
        "customer_key",
        "amount",
        PROCESS_MONTH,
    )
    return run.stamped(fact).withColumn("run_stamp", lit(run.stamp))


AUDIT_TRAIL_PROJECT = Project(
    [*PARTY_MODELS, stg_posting_amounts, d_customer, d_contract, d_date, f_posting],
    checks={
        "d_date": primary_key("date_key"),
        "f_posting": [
            *primary_key("posting_id", "process_date"),
            Relationship("date_key", "d_date"),
            Relationship("contract_key", "d_contract", "contract_id"),
            Relationship("customer_key", "d_customer", "customer_id"),
        ],
    },
)
