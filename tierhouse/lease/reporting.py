"""The reporting mart: dimensions with cleaned names and translated labels, one per entity tag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tierhouse.lease.silver import PARTY_MODELS
from tierhouse.operators.checks import Relationship, primary_key
from tierhouse.operators.lookups import CodeTables, decode, filter_by_language
from tierhouse.operators.modelling import join_dimension, add_child_count
from tierhouse.operators.staging import StagingColumn, stage
from tierhouse.plans.context import RunContext
from tierhouse.plans.model import Project, model


@model()
def stg_code_labels(
    enum_codes: DataFrame,
    enum_strings: DataFrame,
    enum_languages: DataFrame,
    run: RunContext,
) -> DataFrame:
    """Lookup table with one label per code in the run's label language."""
    return CodeTables(enum_codes, enum_strings, enum_languages).labels(
        run.label_language
    )


@model(tags=["dim_approval_level"])
def mas_approval_levels(
    stg_code_labels: DataFrame, enum_strings: DataFrame, run: RunContext
) -> DataFrame:
    """Approval levels with their label and local label. The local label has no fallback."""
    local_labels = (
        filter_by_language(enum_strings, run.filter_language)
        .groupBy("text_id")
        .agg(F.min("translated_text").alias("local_label"))
    )
    return (
        stg_code_labels.filter(col("enum_group") == "approval_level")
        .join(local_labels, "text_id", "left")
        .select(col("enum_id").alias("approval_level_id"), "label", "local_label")
    )


@model(tags=["dim_approval_level"])
def d_approval_level(
    mas_approval_levels: DataFrame, mas_contracts: DataFrame, run: RunContext
) -> DataFrame:
    """Approval level dimension with the current contract count per level."""
    levels = add_child_count(
        mas_approval_levels, mas_contracts, "approval_level_id", "contract_count"
    )
    return run.stamped(levels)


@model(tags=["dim_customer"])
def d_customer(
    mas_customers: DataFrame,
    mas_contracts: DataFrame,
    stg_code_labels: DataFrame,
    run: RunContext,
) -> DataFrame:
    """Customer dimension with typed columns, the segment label and a contract count."""
    columns = [
        StagingColumn("customer_id"),
        StagingColumn("full_name"),
        StagingColumn("customer_since", data_type="date"),
        StagingColumn("segment_id"),
    ]
    customers = decode(
        stage(mas_customers, columns), stg_code_labels, {"segment_id": "segment"}
    )
    customers = add_child_count(
        customers, mas_contracts, "customer_id", "contract_count"
    )
    return run.stamped(customers.drop("segment_id"))


@model(tags=["dim_contract"])
def d_contract(
    mas_contracts: DataFrame,
    mas_customers: DataFrame,
    stg_code_labels: DataFrame,
    run: RunContext,
) -> DataFrame:
    """Contract dimension with the customer name and status, product and approval level labels."""
    labels = {
        "status_id": "status",
        "product_id": "product",
        "approval_level_id": "approval_level",
    }
    names = stage(
        mas_customers, [StagingColumn("customer_id"), StagingColumn("full_name")]
    )
    contracts = join_dimension(
        mas_contracts, names, "customer_id", customer_name="full_name"
    )
    return run.stamped(
        decode(contracts, stg_code_labels, labels).select(
            "contract_id",
            "customer_id",
            "customer_name",
            *labels.values(),
            "start_date",
            "term_months",
            "financed_amount",
        )
    )


REPORTING_PROJECT = Project(
    [
        *PARTY_MODELS,
        stg_code_labels,
        mas_approval_levels,
        d_approval_level,
        d_customer,
        d_contract,
    ],
    checks={
        "d_approval_level": primary_key("approval_level_id"),
        "d_customer": primary_key("customer_id"),
        "d_contract": [
            *primary_key("contract_id"),
            Relationship("customer_id", "mas_customers"),
        ],
    },
)
