"""Parquet extracts used as job inputs, each read with an explicit schema."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierhouse.errors import UndeclaredSourceError
from tierhouse.sources import files

CONTRACT_CODE_COLUMNS = (
    "status_id",
    "product_id",
    "approval_level_id",
    *(f"attr{number:02d}_id" for number in range(1, 23)),
)

SCHEMAS = {
    "posting_extracts": (
        "posting_id bigint, contract_id bigint, type_id bigint, status string, "
        "amount decimal(18,2), value_date date, memo string, changed_at timestamp_ntz, "
        "process_date date"
    ),
    "contract_extracts": (
        "contract_id bigint, customer_id bigint, "
        + "".join(f"{column} bigint, " for column in CONTRACT_CODE_COLUMNS)
        + "start_date date, term_months int, financed_amount decimal(18,2), "
        "changed_at timestamp_ntz, process_date date"
    ),
    "customer_extracts": (
        "row_id bigint, customer_id bigint, full_name string, segment_id bigint, "
        "language_id bigint, customer_since string, credit_limit string, "
        "changed_at timestamp_ntz, process_date date"
    ),
    "enum_codes": "enum_id bigint, enum_group string, description string, text_id bigint",
    "enum_strings": "text_id bigint, language_id bigint, translated_text string",
    "enum_languages": "language_id bigint, parent_language_id bigint, language_name string",
    "landed_lines": (
        "file_name string, line_no bigint, feed string, landed_at timestamp_ntz, line_text string"
    ),
    "etl_files": "file_path string, entity string, modified_at timestamp_ntz, content string",
    "registry_entries": (
        "entry_name string, entry_type string, kind string, mapped_value string, layer string, "
        "table_prefixes array<string>, needs_deployment boolean, excluded_date date, remark string"
    ),
    "repo_nodes": (
        "node_name string, tree string, node_type string, tags array<string>, "
        "materialized_as string, description string, "
        "tests array<struct<test_type: string, column_name: string>>, body string"
    ),
    "catalog_columns": (
        "table_name string, layer string, column_name string, ordinal int, data_type string"
    ),
    "migration_events": (
        "event_id bigint, entity string, run_id bigint, stage string, status string, "
        "logged_at timestamp_ntz, duration_s double, message string, cause string"
    ),
    "bronze_rows": (
        "row_id bigint, table_name string, "
        "cells array<struct<column_name: string, cell_text: string>>"
    ),
    "step_settings": (
        "file_path string, step_no int, operation string, field_a string, field_b string, "
        "threshold int, result_field string"
    ),
    "function_bodies": (
        "function_name string, parameters array<struct<name: string, data_type: string>>, "
        "return_type string, body string"
    ),
    "exchange_rates": "currency string, rate decimal(18,6)",
}

# Spark's minimum split size for file scans (spark.sql.files.openCostInBytes).
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across all cores if its input at ``path`` is too small to split."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        files.size_in_bytes(df.sparkSession, path)
        >= parallelism * _SMALLEST_SPLIT_BYTES
    ):
        return df
    return df.repartition(parallelism)


@dataclass(frozen=True)
class Extracts:
    """Reader for a folder containing one ``<name>.parquet`` file or folder per extract.

    Extracts in ``withheld`` are reported as missing, e.g. while their delivery is in progress.
    """

    spark: SparkSession
    folder: str
    withheld: Collection[str] = ()

    def exists(self, name: str) -> bool:
        """Return whether a declared extract exists and is not withheld."""
        return files.exists(self.spark, self._path(name)) and name not in self.withheld

    def read(self, name: str) -> DataFrame:
        """Read an extract with its declared schema."""
        path = self._path(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def read_optional(self, name: str) -> DataFrame:
        """Read an optional extract, returning an empty DataFrame if it is missing."""
        if self.exists(name):
            return self.read(name)
        return self.spark.createDataFrame([], SCHEMAS[name]).limit(0)

    def read_all(self, *names: str) -> dict[str, DataFrame]:
        """Read several extracts into a dict keyed by name."""
        return {name: self.read(name) for name in dict.fromkeys(names)}

    def read_for_parsing(self, name: str) -> DataFrame:
        """Read an extract, repartitioning small inputs to parallelize expensive parsing."""
        return repartition_small_input(self.read(name), self._path(name))

    def _path(self, name: str) -> str:
        if name not in SCHEMAS:
            raise UndeclaredSourceError(f"{name} is not a declared extract")
        return f"{self.folder}/{name}.parquet"
