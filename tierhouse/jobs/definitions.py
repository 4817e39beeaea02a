"""Jobs that analyse the steps, variables, functions and tables in legacy ETL definitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierhouse.functions.dates import moment
from tierhouse.migration import analysis, calls, tables, variables
from tierhouse.migration.estate import Estate
from tierhouse.operators.classifier import NaiveBayes
from tierhouse.plans.warehouse import Warehouse
from tierhouse.sources.definitions import DEFAULT_LAYOUT, XmlLayout, parse_step_links
from tierhouse.sources.extracts import Extracts
from tierhouse.sources.scratch import pinned


def etl_file_scan(
    spark: SparkSession, data_dir: str, definitions_dir: str | None = None
) -> DataFrame:
    """List the files to migrate with their role and model name, from the extract or a directory."""
    return Estate.load(spark, data_dir, definitions_dir).listing()


def exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exclusions for nonexistent files, and active files that use a retired system."""
    return Estate.load(spark, data_dir).exclusion_findings()


def migration_parse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    definitions_dir: str | None = None,
    layout: XmlLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Parse each active file into steps and save them as JSON, flagging malformed files."""
    steps = Estate.load(spark, data_dir, definitions_dir, layout).steps()
    return Warehouse(spark, output_dir).write_report("parsed_steps", steps)


def etl_node_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields and upstream steps of each transformation step."""
    return parse_step_links(Estate.load(spark, data_dir).active_files())


def migration_analyze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON report with the complexity and manual review flag of each well-formed file."""
    estate = Estate.load(spark, data_dir)
    analysed_files = analysis.analyse_files(
        estate.active_files(), estate.steps(), estate.registry
    )
    valid_files = analysed_files.filter(~col("malformed")).drop(
        "entity", "malformed", "tables"
    )
    return Warehouse(spark, output_dir).write_report("file_analysis", valid_files)


def incremental_strategy_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files that load incrementally and infer a replacement load strategy for each."""
    estate = Estate.load(spark, data_dir)
    return analysis.infer_load_strategies(estate.steps(), estate.registry)


def similar_transformations(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find pairs of files with near-duplicate SQL, so that translations can be reused."""
    return analysis.find_similar_files(Estate.load(spark, data_dir).steps(), threshold)


def etl_table_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that each file reads and writes, with physical name, layer and origin."""
    estate = Estate.load(spark, data_dir)
    return tables.get_table_references(estate.steps(), estate.registry).drop("entity")


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source columns required by legacy SQL that are missing from bronze or differ in case."""
    estate = Estate.load(spark, data_dir)
    required_columns = tables.get_required_columns(estate.steps(), estate.registry)
    return tables.missing_columns(
        required_columns, Extracts(spark, data_dir).read("catalog_columns")
    )


def function_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count function calls in legacy SQL, classified as standard, preserved, expanded or unknown."""
    estate = Estate.load(spark, data_dir)
    return calls.build_function_inventory(estate.steps(), estate.registry)


def function_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the functions to deploy, expand or classify before each entity's models can run."""
    estate = Estate.load(spark, data_dir)
    return calls.list_function_prerequisites(estate.steps(), estate.registry)


def enum_call_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the code lookup's call sites and flag those too complex to replace with a join."""
    return calls.find_lookup_call_sites(Estate.load(spark, data_dir).steps())


def enum_call_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite calls to the faulty lookup function to use the shared lookup, and list the joins."""
    return calls.rewrite_lookup_calls(Estate.load(spark, data_dir).steps())


def variable_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files use each variable, and how often."""
    usage_counts = variables.count_uses_per_file(
        Estate.load(spark, data_dir).active_files()
    )
    return variables.add_file_counts(pinned(usage_counts))


def variable_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve variables against the registry, flagging unresolved and unused ones."""
    estate = Estate.load(spark, data_dir)
    return variables.resolve_variables(
        variables.count_uses_per_file(estate.active_files()), estate.registry
    )


def variable_suggestions(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Suggest the closest registered names for each unknown variable, with a similarity score."""
    estate = Estate.load(spark, data_dir)
    return variables.suggest_variable_names(
        estate.active_files(), estate.registry, count
    )


def sql_variable_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substitute physical names and parameter values in legacy SQL and list unresolved variables."""
    estate = Estate.load(spark, data_dir)
    return variables.substitute_in_steps(estate.steps(), estate.registry)


def variable_kind_from_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predict_from: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Train a classifier on variable usage in older files and predict variable kinds in newer ones."""
    estate = Estate.load(spark, data_dir)
    files = estate.active_files()
    is_new = col("modified_at") >= moment(predict_from)
    labels = estate.registry.entries("variable").select("entry_name", "kind")
    labels = labels.toDF("variable", "label")
    classifier = NaiveBayes(
        Warehouse(spark, output_dir).report("variable_kind_model", "parquet")
    )
    training_df = variables.extract_usage_features(files.filter(~is_new)).join(
        labels, "variable"
    )
    classifier.fit(training_df.dropna(subset="label"))
    inference_df = variables.extract_usage_features(files.filter(is_new))
    predictions = classifier.predict(inference_df, ["file_path", "variable"])
    return predictions.withColumnRenamed("label", "predicted_kind")
