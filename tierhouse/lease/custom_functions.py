"""Custom SQL functions that the migrated SQL still depends on."""

from __future__ import annotations

from tierhouse.lease.rules import CODE_TABLES, SOURCE_SYSTEMS
from tierhouse.migration.legacy_functions import deploy_built_ins
from tierhouse.operators.lookups import CodeTables
from tierhouse.operators.sql_functions import SqlFunction
from tierhouse.plans.warehouse import Warehouse

PRESERVED_FUNCTIONS = (
    SqlFunction(
        name="MONTHLY_SHARE",
        parameters="amount DECIMAL(18,2), months INT",
        returns="DECIMAL(18,2)",
        body="CASE WHEN months > 0 THEN round(amount / months, 2) END",
    ),
    SqlFunction(
        name="FISCAL_PERIOD",
        parameters="day DATE",
        returns="STRING",
        body="concat(lpad(year(day), 4, '0'), '-Q', quarter(day))",
    ),
)


def deploy_functions(warehouse: Warehouse) -> None:
    """Deploy the functions used by migrated SQL, and the code lookup if its bronze tables exist."""
    deploy_built_ins(warehouse.spark)
    for function in PRESERVED_FUNCTIONS:
        function.deploy(warehouse.spark)
    table_names = [f"{SOURCE_SYSTEMS[table]}_{table.upper()}" for table in CODE_TABLES]
    tables = [warehouse.bronze_table(name) for name in table_names]
    if all(table.exists() for table in tables):
        CodeTables(*(table.read() for table in tables)).deploy_label_function()
