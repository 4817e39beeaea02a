"""The silver layer: staging models drop unusable rows, and masters hold each key's latest row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierhouse.lease.rules import (
    CONTRACT_VERSIONING,
    CUSTOMER_VERSIONING,
    VALID_TERM_CHECK,
    POSTING_VERSIONING,
)
from tierhouse.operators.checks import NotNull, Relationship, Unique
from tierhouse.plans.model import Project, model


@model()
def stg_customers(customer_extracts: DataFrame) -> DataFrame:
    """Customer extract rows with a non-null ``customer_id``."""
    return customer_extracts.dropna(subset="customer_id")


@model()
def stg_contracts(contract_extracts: DataFrame) -> DataFrame:
    """All contract versions, with exact duplicates removed."""
    return contract_extracts.distinct()


@model()
def stg_postings(posting_extracts: DataFrame) -> DataFrame:
    """All posting versions, with exact duplicates removed."""
    return posting_extracts.distinct()


@model(tags=["dim_customer", "dim_contract"])
def mas_customers(stg_customers: DataFrame) -> DataFrame:
    """Latest version of each customer."""
    return CUSTOMER_VERSIONING.latest(stg_customers)


@model(tags=["dim_contract"])
def mas_contracts(stg_contracts: DataFrame) -> DataFrame:
    """Latest version of each contract."""
    return CONTRACT_VERSIONING.latest(stg_contracts)


@model()
def mas_postings(stg_postings: DataFrame) -> DataFrame:
    """Latest version of each posting, reflecting any corrections."""
    return POSTING_VERSIONING.latest(stg_postings)


PARTY_MODELS = (stg_customers, stg_contracts, mas_customers, mas_contracts)

# A branch must pass the full test suite for the customer and contract master models.
BRANCH_VALIDATION_PROJECT = Project(
    PARTY_MODELS,
    checks={
        "mas_contracts": [
            Unique("contract_id"),
            NotNull("customer_id"),
            NotNull("financed_amount"),
            VALID_TERM_CHECK,
            Relationship("customer_id", "mas_customers"),
            Relationship("status_id", "enum_codes", "enum_id"),
        ],
        "mas_customers": [Unique("customer_id"), NotNull("segment_id")],
    },
)
