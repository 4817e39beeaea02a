"""Readers for the manually maintained CSV files of source table row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, from_csv, lit, trim, upper

from tierhouse.functions.columns import evaluate_once
from tierhouse.sources.extracts import Extracts
from tierhouse.sources.feeds import read_lines

HEADER = ("schema", "table", "row_count")

_SCHEMA = ", ".join(f"`{name}` string" for name in HEADER)
_VALID_LINE_PATTERN = r"\A[^,]*+,[^,]*+, *+[0-9]{1,18} *+\z"


def parse_row_counts(lines_df: DataFrame) -> DataFrame:
    """Parse lines with three unquoted fields, the last of which is a non-negative integer.

    Manual edits introduce padding, mixed case and comments, so names are trimmed and upper-cased,
    and header and comment lines are skipped.
    """
    record = from_csv("line_text", _SCHEMA, {"quote": ""})
    parsed_df = lines_df.filter(col("line_text").rlike(_VALID_LINE_PATTERN)).select(
        evaluate_once(record).alias("record")
    )
    schema, table, count = (
        trim(coalesce(f"record.{name}", lit(""))) for name in HEADER
    )
    return parsed_df.select(
        upper(schema).alias("source_schema"),
        upper(table).alias("source_table"),
        upper(concat_ws("_", schema, table)).alias("bronze_table"),
        count.cast("bigint").alias("row_count"),
    )


def get_source_row_counts(extracts: Extracts) -> DataFrame:
    """Return the maximum count per ``table_name`` in the landed count files as ``source_rows``."""
    lines_df = extracts.read_optional("landed_lines").filter(
        col("feed") == "table_counts"
    )
    by_table = parse_row_counts(lines_df).groupBy(
        col("bronze_table").alias("table_name")
    )
    return by_table.agg(F.max("row_count").alias("source_rows"))


def scan_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum count per table from a folder of count files. The files are optional."""
    return (
        parse_row_counts(read_lines(spark, folder))
        .filter((col("source_schema") != "") & (col("source_table") != ""))
        .groupBy("source_schema", "source_table", "bronze_table")
        .agg(F.max("row_count").alias("row_count"), F.count("*").alias("line_count"))
    )
