"""Business rules for the lease tables: source systems, keys and accepted values."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from tierhouse.operators.checks import AcceptedValues
from tierhouse.operators.lookups import CodeTables
from tierhouse.operators.versions import Versioning
from tierhouse.plans.runner import Sources

# Default reporting date for jobs, and the inclusive lower bound for subsequent loads.
PERIOD_CLOSE = date(2024, 6, 30)
RELOAD_FROM = datetime(2024, 6, 30)

# Source system of each typed extract.
SOURCE_SYSTEMS = {
    "posting_extracts": "SRC_A",
    "contract_extracts": "SRC_A",
    "enum_codes": "SRC_B",
    "enum_strings": "SRC_B",
    "enum_languages": "SRC_B",
    "customer_extracts": "SRC_C",
}

CODE_TABLES = ("enum_codes", "enum_strings", "enum_languages")

# Maps each declared bronze table to its schema variable.
BRONZE_SOURCES = {
    **{table: f"{system}_SCHEMA" for table, system in SOURCE_SYSTEMS.items()},
    "customers": "SRC_C_SCHEMA",
    "approvals": "SRC_D_SCHEMA",
    "calls": "9B_SCHEMA",
}

POSTING_VERSIONING = Versioning(
    key=["posting_id"], order_by=["changed_at", "process_date"]
)
CONTRACT_VERSIONING = Versioning(
    key=["contract_id"], order_by=["changed_at", "process_date"]
)
CUSTOMER_VERSIONING = Versioning(key=["customer_id"], order_by=["changed_at", "row_id"])

DAILY_EXTRACTS = {
    "posting_extracts": POSTING_VERSIONING,
    "contract_extracts": CONTRACT_VERSIONING,
    "customer_extracts": CUSTOMER_VERSIONING,
}

# Core contract columns, excluding the sparse attribute codes.
CONTRACT_TERMS = (
    "customer_id",
    "status_id",
    "product_id",
    "approval_level_id",
    "start_date",
    "term_months",
    "financed_amount",
)
CONTRACT_COLUMNS = ("contract_id", *CONTRACT_TERMS, "changed_at", "process_date")
START_QUARTER = "start_quarter"

VALID_STATUS_CHECK = AcceptedValues("status", ("BOOKED", "PENDING", "REVERSED"))
VALID_TERM_CHECK = AcceptedValues("term_months", (12, 24, 36, 48, 60))


def by_start_quarter(contracts: DataFrame) -> DataFrame:
    """Add the start quarter partition column, as merges mostly affect only recent contracts."""
    quarter = trunc("start_date", "quarter")
    return contracts.select(*CONTRACT_COLUMNS, quarter.alias(START_QUARTER))


def read_code_tables(sources: Sources) -> CodeTables:
    """Read the three lookup tables used to resolve code labels."""
    return CodeTables(*map(sources.read, CODE_TABLES))
