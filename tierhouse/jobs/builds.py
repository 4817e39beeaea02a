"""Jobs that build and test the warehouse's models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from tierhouse.functions.columns import string_array
from tierhouse.functions.naming import VIEW_ROW_LIMIT, get_model_role
from tierhouse.lease.audit_trail import AUDIT_TRAIL_PROJECT, PROCESS_MONTH
from tierhouse.lease.custom_functions import deploy_functions
from tierhouse.lease.ledger import LEDGER_PROJECT, LEDGER_WITH_TOTALS_PROJECT
from tierhouse.lease.reporting import REPORTING_PROJECT
from tierhouse.lease.rules import CONTRACT_TERMS, CONTRACT_VERSIONING, PERIOD_CLOSE
from tierhouse.lease.silver import BRANCH_VALIDATION_PROJECT
from tierhouse.operators.deltas import filter_up_to_cutoff
from tierhouse.operators.diff import keyed_diff
from tierhouse.operators.joins import prepare_lookup, union_all
from tierhouse.plans.branch import validate_branch
from tierhouse.plans.context import FIRST_RUN, RunContext
from tierhouse.plans.model import Model, Project
from tierhouse.plans.runner import Runner
from tierhouse.plans.sql_project import StoredInputs, load_project
from tierhouse.plans.warehouse import Warehouse
from tierhouse.sources.extracts import Extracts

FACT_RUNS = (
    RunContext("run-0001", datetime(2024, 7, 1, 4, 5, 6), process_until=PERIOD_CLOSE),
    RunContext("run-0002", datetime(2025, 1, 1, 16, 5, 6)),
)

# The marts share the silver layer, but each has its own gold schema.
_GOLD_SCHEMAS = {REPORTING_PROJECT: "reporting", AUDIT_TRAIL_PROJECT: "audit"}


def refresh_customer_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: RunContext = FIRST_RUN,
) -> DataFrame:
    """Rebuild and test the customer dimension, from the extracts through silver to gold."""
    runner = _create_runner(
        spark, data_dir, output_dir, REPORTING_PROJECT, "dim_customer", run
    )
    return runner.build().published["d_customer"]


def refresh_contract_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: RunContext = FIRST_RUN,
) -> DataFrame:
    """Rebuild and test the contract dimension, with labels and customer names."""
    runner = _create_runner(
        spark, data_dir, output_dir, REPORTING_PROJECT, "dim_contract", run
    )
    return runner.build().published["d_contract"]


def refresh_approval_level_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: RunContext = FIRST_RUN,
) -> DataFrame:
    """Rebuild and test the approval level dimension from the multilingual code tables."""
    runner = _create_runner(
        spark, data_dir, output_dir, REPORTING_PROJECT, "dim_approval_level", run
    )
    return runner.build().published["d_approval_level"]


def refresh_date_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and test the date dimension for all years covered by the postings."""
    runner = _create_runner(
        spark, data_dir, output_dir, AUDIT_TRAIL_PROJECT, "dim_date"
    )
    return runner.build().published["d_date"]


def refresh_posting_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[RunContext] = FACT_RUNS,
) -> DataFrame:
    """Append each run's new posting versions to the fact table, then test its key and foreign keys.

    The first run also builds the dimensions, which subsequent runs reuse.
    """
    first_run, *later_runs = runs
    runner = _create_runner(
        spark, data_dir, output_dir, AUDIT_TRAIL_PROJECT, "fact_posting", first_run
    )
    result = runner.run()
    dimensions = [name for name in result.published if name != "f_posting"]
    for run in later_runs:
        result = replace(runner, context=run).run(keep=dimensions)
    runner.test(result)
    return result.published["f_posting"].drop(PROCESS_MONTH)


def warehouse_run_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tag: str | None = None,
    environment: str = "dev",
    silver_schema: str = "silver",
    gold_schema: str = "gold",
) -> DataFrame:
    """Build and test the ledger mart, optionally filtered by tag, and return per-model metrics."""
    schemas = {"silver": silver_schema, "gold": gold_schema}
    warehouse = Warehouse(spark, output_dir, environment, schemas)
    runner = Runner(
        LEDGER_PROJECT.tagged(tag) if tag else LEDGER_PROJECT,
        Extracts(spark, data_dir),
        warehouse,
    )
    published = runner.build().published

    def compute_metrics(model: Model) -> DataFrame:
        df = published[model.name]
        amount_columns = [
            name for name in ("amount", "financed_amount") if name in df.columns
        ]
        null_key_checks = [
            col(name).isNull() for name in df.columns if name.endswith("_key")
        ]
        return df.agg(
            lit(model.name).alias("model"),
            lit(get_model_role(model.name).layer).alias("layer"),
            lit(runner.materialization(model)).alias("materialization"),
            count("*").alias("row_count"),
            lit(F.sum(*amount_columns) if amount_columns else None)
            .cast("decimal(28,2)")
            .alias("amount_total"),
            lit(count_if(*null_key_checks) if null_key_checks else 0)
            .cast("bigint")
            .alias("unmatched_rows"),
        )

    return union_all(map(compute_metrics, runner.project.models))


def warehouse_run_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_after: str = "mas_postings",
    run_id: str | None = None,
) -> DataFrame:
    """Build the monthly totals in two attempts: stop after ``pause_after``, then resume.

    The attempts share only the warehouse directory and the run ID.
    """
    warehouse_root = Warehouse(spark, output_dir).root
    run = RunContext(run_id) if run_id else RunContext()
    for stop_after in (pause_after, None):
        runner = _create_runner(
            spark,
            data_dir,
            warehouse_root,
            LEDGER_WITH_TOTALS_PROJECT,
            "fact_contract_month",
            run,
        )
        result = runner.run(keep=runner.finished_models(), stop_after=stop_after)
    return result.published["f_contract_month"]


def warehouse_run_skip_missing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    not_landed: Sequence[str] = ("customer_extracts",),
    skip_missing: bool = True,
) -> DataFrame:
    """Build the models whose sources are available, and report which were built or skipped.

    ``not_landed`` lists extracts to treat as missing even if their files exist.
    If ``skip_missing`` is false, a missing source fails the run before anything is built.
    """
    extracts = Extracts(spark, data_dir, withheld=not_landed)
    result = Runner(
        LEDGER_WITH_TOTALS_PROJECT, extracts, Warehouse(spark, output_dir)
    ).run(skip_missing)
    null_int = lit(None).cast("int")
    single_row_df = spark.range(1, numPartitions=1)
    status_dfs = [
        df.agg(lit(name), lit("built"), null_int, count("*"))
        for name, df in result.published.items()
    ] + [
        single_row_df.select(lit(name), lit("skipped"), lit(distance), null_int)
        for name, distance in result.skipped.items()
    ]
    return union_all(
        status_df.toDF("model", "status", "distance", "row_count")
        for status_df in status_dfs
    )


def run_sql_project(
    spark: SparkSession,
    models_dir: str,
    output_dir: str,
    tag: str | None = None,
    environment: str = "dev",
    variables: Sequence[str] = (),
    skip_missing: bool = False,
) -> DataFrame:
    """Build and test a directory of SQL models against a warehouse's bronze tables.

    ``variables`` are ``name=value`` strings. Returns the data test results.
    """
    project = load_project(models_dir)
    warehouse = Warehouse(spark, output_dir, environment)
    runner = Runner(
        project.tagged(tag) if tag else project,
        StoredInputs(warehouse),
        warehouse,
        RunContext(variables=dict(variable.split("=", 1) for variable in variables)),
    )
    deploy_functions(warehouse)
    return runner.test(runner.run(skip_missing))


def register_tables(
    spark: SparkSession,
    output_dir: str,
    environment: str = "dev",
    gold_schema: str = "gold",
) -> DataFrame:
    """Register the current snapshot of each stored table as a view in the Spark catalog."""
    view_names = Warehouse(
        spark, output_dir, environment, {"gold": gold_schema}
    ).register_in_catalog()
    return spark.range(1).select(explode(string_array(view_names)).alias("view"))


def materialize_auto(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    view_row_limit: int = VIEW_ROW_LIMIT,
) -> DataFrame:
    """Publish the ledger mart, materializing staging models only if source row counts are large."""
    extracts = Extracts(spark, data_dir)
    row_counts = {
        name: extracts.read(name).count() for name in LEDGER_WITH_TOTALS_PROJECT.sources
    }
    runner = Runner(
        LEDGER_WITH_TOTALS_PROJECT,
        extracts,
        Warehouse(spark, output_dir),
        row_counts=row_counts,
        view_row_limit=view_row_limit,
    )
    published = runner.run().published
    return union_all(
        published[model.name].agg(
            lit(model.name).alias("model"),
            lit(runner.materialization(model)).alias("materialization"),
            count("*").alias("row_count"),
        )
        for model in runner.project.models
    )


def ci_validation_run(
    spark: SparkSession, data_dir: str, branch: str = "migrate/dim_contract"
) -> DataFrame:
    """Build a branch's entity in a temporary schema and return its data test results."""
    report = validate_branch(
        spark, BRANCH_VALIDATION_PROJECT, Extracts(spark, data_dir), branch
    )
    return report.filter(col("status") != "untested").drop("row_count")


def trial_build_compare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    production_as_of: date = PERIOD_CLOSE,
) -> DataFrame:
    """Build a trial contract dimension limited to known customers and diff it against production.

    The trial is written to a separate schema. The production table is built, as of
    ``production_as_of``, only if it does not already exist.
    """
    extracts = Extracts(spark, data_dir)
    table_name = "d_contract_terms"
    contracts = extracts.read("contract_extracts")
    warehouse = Warehouse(spark, output_dir, "prod")
    prod_table = warehouse.table(table_name)
    trial_table = warehouse.beside("trial").table(table_name)
    if not prod_table.exists():
        snapshot = filter_up_to_cutoff(contracts, production_as_of)
        prod_table.replace(CONTRACT_VERSIONING.latest(snapshot, *CONTRACT_TERMS))
    customers = prepare_lookup(
        extracts.read("customer_extracts").select("customer_id").distinct()
    )
    latest_contracts = CONTRACT_VERSIONING.latest(contracts, *CONTRACT_TERMS)
    trial_table.replace(latest_contracts.join(customers, "customer_id", "semi"))
    return keyed_diff(
        prod_table.read(), trial_table.read(), CONTRACT_VERSIONING.key
    ).drop("before", "after")


def _create_runner(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    project: Project,
    tag: str,
    run: RunContext | None = None,
) -> Runner:
    schemas = {"gold": _GOLD_SCHEMAS.get(project, "gold")}
    warehouse = Warehouse(spark, output_dir, schemas=schemas)
    return Runner(
        project.tagged(tag), Extracts(spark, data_dir), warehouse, run or RunContext()
    )
