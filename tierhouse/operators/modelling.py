"""Helpers for building master, dimension and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    dayofmonth,
    dayofyear,
    explode,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    weekday,
    year,
)

from tierhouse.functions.dates import date_key
from tierhouse.operators.joins import prepare_lookup


def join_dimension(
    df: DataFrame, dimension: DataFrame, join_key: str, **columns: str
) -> DataFrame:
    """Add columns from a dimension unique on ``join_key``, given as ``new_name="source_column"``.

    The grain of ``df`` is preserved: null or unmatched keys get nulls. The key may be skewed.
    """
    attributes = (col(column).alias(name) for name, column in columns.items())
    joined = df.join(
        prepare_lookup(dimension.select(join_key, *attributes)), join_key, "left"
    )
    return joined.select(*df.columns, *columns)


def add_child_count(
    df: DataFrame, children: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Add the number of ``children`` that reference each row's key, or 0 if there are none."""
    counts = children.groupBy(join_key).agg(count("*").alias(output_col))
    return df.join(counts, join_key, "left").withColumn(
        output_col, coalesce(output_col, lit(0))
    )


def build_date_dimension(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day for every year from the earliest to the latest in ``date_col``."""
    years = df.agg(sequence(year(F.min(date_col)), year(F.max(date_col))).alias("all"))
    year_start = make_date("year", lit(1), lit(1))
    days_in_year = dayofyear(make_date("year", lit(12), lit(31)))
    day = date_add(year_start, col("offset"))
    return (
        years.select(explode("all").alias("year"))
        .select("year", explode(sequence(lit(0), days_in_year - 1)).alias("offset"))
        .select(
            date_key(day).alias("date_key"),
            day.alias("calendar_date"),
            col("year").alias("year_no"),
            quarter(day).alias("quarter_no"),
            month(day).alias("month_no"),
            dayofmonth(day).alias("day_no"),
            weekday(day).alias("weekday_no"),
        )
    )
