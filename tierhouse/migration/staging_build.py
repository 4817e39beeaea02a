"""Build the staging layer by running the migration's generated models on landed data."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tierhouse.errors import ConfigurationError
from tierhouse.functions.columns import (
    map_lookup,
    matching_condition_names,
    string_array,
)
from tierhouse.functions.naming import STAGING
from tierhouse.functions.sql_text import extract_variables
from tierhouse.migration.estate import Estate
from tierhouse.migration.generate import find_defining_files, generate_models
from tierhouse.migration.legacy_functions import (
    deploy_built_ins,
    deploy_custom_functions,
)
from tierhouse.migration.tables import get_bronze_columns
from tierhouse.migration.translate import RUN_TIME_KINDS
from tierhouse.operators.joins import prepare_lookup, union_all
from tierhouse.plans.context import RunContext
from tierhouse.plans.runner import write_validation
from tierhouse.plans.sql_model import sql_model
from tierhouse.plans.warehouse import Warehouse
from tierhouse.sources.extracts import Extracts
from tierhouse.sources.landed_rows import LandedRows, spark_type
from tierhouse.sources.scratch import pinned

log = logging.getLogger(__name__)

KEY_COLUMN = "ROW_KEY"

_CELL_SCHEMA = (
    "model_name string, row_key bigint, column_name string, "
    "number_value decimal(38,6), time_value timestamp_ntz, text_value string"
)


@dataclass(frozen=True)
class StagingBuild:
    """Migrates each staging file that needs no manual work and runs it on the landed tables.

    The code lookup and any tables read by custom functions must be registered in the session.
    """

    estate: Estate
    extracts: Extracts
    warehouse: Warehouse
    run: RunContext
    threads: int = 8

    def build(self) -> dict[str, DataFrame]:
        """Publish and test the models, write a build report, and return published models by name.

        Models are materialized as tables, since only that verifies that every row can be computed.
        A failed model does not stop the others.
        """
        spark = self.warehouse.spark
        landed_rows = LandedRows(
            self.warehouse.bronze_table("LANDED_ROWS", partition_by="table_name")
        )
        landed_rows.land(self.extracts.read("bronze_rows"))
        deploy_built_ins(spark)
        function_names = deploy_custom_functions(
            self.extracts.read("function_bodies"), self.run
        )
        models = pinned(self._models(landed_rows, function_names))

        # Collect to the driver, which needs the SQL bodies and column lists to build query plans.
        runnable_models = models.filter(size("obstacles") == 0).collect()
        publish = inheritable_thread_target(spark)(
            lambda model: self._publish(model, landed_rows)
        )
        with ThreadPoolExecutor(self.threads) as pool:
            model_names = [model.model_name for model in runnable_models]
            errors = dict(zip(model_names, pool.map(publish, runnable_models)))

        error = map_lookup(
            col("model_name"),
            {name: message for name, message in errors.items() if message},
        )
        status = when(size("obstacles") > 0, "skipped").when(
            error.isNotNull(), "failed"
        )
        status_columns = {"status": status.otherwise("built"), "error": error}
        report = models.drop("body", "tables").withColumns(status_columns)
        self.warehouse.write_report("staging_build", report)
        published = {
            name: self.warehouse.ref(name)
            for name, message in errors.items()
            if not message
        }
        write_validation(self.warehouse, run_key_tests(spark, published))
        return published

    def _models(
        self, landed_rows: LandedRows, function_names: Collection[str]
    ) -> DataFrame:
        """Return each staging model's blockers (``obstacles``), SQL body and input ``tables``."""
        steps = pinned(self.estate.steps())
        registry = self.estate.registry
        planned = find_defining_files(steps).filter(
            col("model_name").startswith(STAGING.model_prefix)
        )
        models = generate_models(steps, planned, registry, self.extracts)
        models = pinned(
            models.drop("description", "columns", "tests", "properties_yaml")
        )

        column_struct = struct("ordinal", "column_name", "data_type", "stored_as")
        catalog = self.extracts.read("catalog_columns").join(
            landed_rows.table_names(), "table_name"
        )
        schemas = get_bronze_columns(catalog).groupBy("table_name")
        schemas = prepare_lookup(
            schemas.agg(sort_array(collect_list(column_struct)).alias("columns"))
        )
        source_tables = (
            models.select("model_name", explode("sources").alias("table_name"))
            .join(schemas, "table_name")
            .groupBy("model_name")
            .agg(collect_list(struct("table_name", "columns")).alias("tables"))
        )
        required_types_df = models.select(explode("column_types_needed")).distinct()
        required_types = [data_type for (data_type,) in required_types_df.collect()]
        input_count = size("sources") + size("refs")
        supported_types = string_array(filter(spark_type, required_types))
        blockers = {
            "not_one_select": ~col("is_plain_select"),
            "not_translated": array_contains(
                "review_reasons", "translation_needs_review"
            ),
            "table_not_landed": ~array_size("tables").eqNullSafe(input_count),
            "missing_column": size("lacking_columns") > 0,
            "untyped_column": size(array_except("column_types_needed", supported_types))
            > 0,
            "manual_step": size("manual_steps") > 0,
            "undefined_call": size(
                array_except("custom_functions", string_array(function_names))
            )
            > 0,
            "unbound_variable": col("unbound").isNotNull(),
        }
        return (
            models.join(source_tables, "model_name", "left")
            .join(self._unbound_variables(steps), "file_path", "left")
            .withColumn("obstacles", matching_condition_names(blockers))
            .select("model_name", "file_path", "obstacles", "body", "tables")
        )

    def _unbound_variables(self, steps: DataFrame) -> DataFrame:
        """Count each file's variables that are unregistered, or used in SQL without a value."""
        registered = self.estate.registry.entries("variable")
        has_value = col("mapped_value").isNotNull() | col("kind").isin(*RUN_TIME_KINDS)
        checks = [
            (self.estate.active_files(), "content", registered),
            (steps, "sql_text", registered.filter(has_value)),
        ]
        unbound = union_all(
            df.select(
                "file_path", explode(extract_variables(text_column)).alias("entry_name")
            ).join(known_variables, "entry_name", "anti")
            for df, text_column, known_variables in checks
        )
        return unbound.groupBy("file_path").agg(count("*").alias("unbound"))

    def _publish(self, model_row: Row, landed_rows: LandedRows) -> str | None:
        """Publish one model as a table. Return the error message on failure, otherwise ``None``."""
        model = sql_model(model_row.model_name, model_row.body)
        schemas = dict(model_row.tables)
        try:
            df = model.evaluate(
                lambda name: landed_rows.read(name, schemas[name]), self.run
            )
            self.warehouse.publish(model.name, lambda: df, "table")
        except (PySparkException, Py4JJavaError, ConfigurationError) as error:
            message = str(error).partition("\n")[0]
            log.warning("%s cannot be built: %s", model.name, message)
            return message
        return None


def run_key_tests(spark: SparkSession, models: Mapping[str, DataFrame]) -> DataFrame:
    """Test that each model's key is unique and not null, sharing one shuffle across all models."""
    # Add a placeholder row per model so that empty models are also reported.
    null_key = lit(None).cast("string")
    keys = [spark.range(1).select(explode(string_array(models)), null_key, lit(0))]
    for name, rows in models.items():
        keys.append(
            rows.select(lit(name), expr(f"string({_key_column_sql(rows)})"), lit(1))
        )
    keys = union_all(df.toDF("model", "key", "rows") for df in keys)
    is_null = col("key").isNull()
    rows = col("rows")
    failures = create_map(
        lit("not_null"),
        F.sum(when(is_null, rows)),
        lit("unique"),
        count_if(~is_null & (rows > 1)),
    )
    return (
        keys.groupBy("model", "key")
        .agg(F.sum(rows).alias("rows"))
        .groupBy("model")
        .agg(F.sum(rows).alias("row_count"), failures.alias("by_test"))
        .select("model", "row_count", explode("by_test").alias("test_type", "failures"))
        .withColumn("column_name", lit(KEY_COLUMN))
        .withColumn("status", when(col("failures") == 0, "pass").otherwise("fail"))
    )


def unpivot_models(spark: SparkSession, models: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot models to a common schema: one row per cell, with a value column for each type."""
    unpivoted_dfs = [spark.createDataFrame([], _CELL_SCHEMA).limit(0)]
    for name, df in models.items():
        stack_args = ", ".join(map(_cell_sql, df.schema))
        key = expr(f"try_cast({_key_column_sql(df)} AS BIGINT)")
        stacked = expr(f"stack({len(df.columns)}, {stack_args})")
        unpivoted_dfs.append(
            df.select(lit(name), key, stacked).toDF(*unpivoted_dfs[0].columns)
        )
    return union_all(unpivoted_dfs)


def _key_column_sql(df: DataFrame) -> str:
    return KEY_COLUMN if KEY_COLUMN in map(str.upper, df.columns) else "NULL"


def _cell_sql(field: StructField) -> str:
    is_number = isinstance(field.dataType, NumericType)
    is_time = isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType))
    is_text = not (is_number or is_time)
    type_matches = {
        "DECIMAL(38,6)": is_number,
        "TIMESTAMP_NTZ": is_time,
        "STRING": is_text,
    }
    quoted_name = f"`{field.name.replace('`', '``')}`"
    casts = (
        f"try_cast({quoted_name if type_matches[sql_type] else 'NULL'} AS {sql_type})"
        for sql_type in type_matches
    )
    return ", ".join([f"string(X'{field.name.upper().encode().hex()}')", *casts])
