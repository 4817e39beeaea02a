"""Data quality checks that list violations individually or run as a suite with a single report."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    inline,
    isnan,
    lit,
    map_from_entries,
    struct,
    when,
    xxhash64,
)

from tierhouse.errors import ConfigurationError, MissingTableError
from tierhouse.functions.columns import matching_condition_names
from tierhouse.operators.joins import union_all

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on one column. Nulls pass every check except ``NotNull``."""

    test_type: ClassVar[str]
    column: str

    @abstractmethod
    def failures(self, df: DataFrame, tables: Tables) -> Column | DataFrame:
        """Count the failures.

        Row-level checks return an aggregate expression so they can share a single scan. Other
        checks return a DataFrame with a single value.
        """


@dataclass(frozen=True)
class NotNull(Check):
    """Check that the column contains no nulls."""

    test_type = "not_null"

    def failures(self, df: DataFrame, tables: Tables) -> Column:
        return count_if(col(self.column).isNull())


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that every value exactly matches one of ``values``."""

    test_type = "accepted_values"
    values: Sequence[object]

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each invalid value, cast to string, with its row count."""
        counts = df.filter(self.offends()).groupBy(self.column).count()
        return counts.select(
            col(self.column).cast("string").alias("bad_value"),
            col("count").alias("row_count"),
        )

    def offends(self) -> Column:
        """Return a predicate that matches rows violating the check."""
        return ~col(self.column).isin(*self.values)

    def failures(self, df: DataFrame, tables: Tables) -> Column:
        return count_if(self.offends())


@dataclass(frozen=True)
class Unique(Check):
    """Check that a key has no duplicates. Specify a composite key as ``"first, second"``."""

    test_type = "unique"

    @property
    def key(self) -> list[str]:
        """The key column names."""
        return [name.strip() for name in self.column.split(",")]

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each duplicate key with its total and distinct row counts.

        A distinct count of 1 means the rows are exact duplicates. Rows are compared by a 128-bit
        fingerprint to avoid shuffling their contents.
        """
        hash_inputs = [
            expr for name in df.columns for expr in (df[name].isNull(), df[name])
        ]
        fingerprint = [
            xxhash64(lit(seed), *hash_inputs).alias(f"_hash_{seed}") for seed in (1, 2)
        ]
        hashed = df.dropna(subset=self.key).select(*self.key, *fingerprint)
        fingerprint_counts = hashed.groupBy(*hashed.columns).agg(
            F.count("*").alias("_n")
        )
        return (
            fingerprint_counts.groupBy(*self.key)
            .agg(F.sum("_n").alias("row_count"), F.count("*").alias("distinct_rows"))
            .filter(col("row_count") > 1)
            .select(
                concat_ws("|", *self.key).alias("key_value"),
                "row_count",
                "distinct_rows",
            )
        )

    def tally(self, df: DataFrame) -> DataFrame:
        """Return the row count per key as ``_n``, including null keys."""
        return df.groupBy(*self.key).agg(F.count("*").alias("_n"))

    def failures(self, df: DataFrame, tables: Tables) -> DataFrame:
        return self.tally(df.select(*self.key).dropna()).agg(count_if(col("_n") > 1))


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity against ``parent``, by default on the column of the same name."""

    test_type = "relationships"
    parent: str
    parent_column: str | None = None

    def violations(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Return each orphaned foreign key with its row count."""
        if self.parent not in tables:
            raise MissingTableError(f"parent table {self.parent} is not available")
        parent_key = col(self.parent_column or self.column).alias("missing_key")
        # Aggregate to one row per key before joining to avoid skew from hot keys.
        return (
            df.filter(col(self.column).isNotNull())
            .groupBy(col(self.column).alias("missing_key"))
            .agg(F.count("*").alias("row_count"))
            .join(
                tables[self.parent].select(parent_key).distinct(), "missing_key", "anti"
            )
        )

    def failures(self, df: DataFrame, tables: Tables) -> DataFrame:
        return self.violations(df, tables).agg(coalesce(F.sum("row_count"), lit(0)))


Suite = Mapping[str, Sequence[Check]]

_CHECK_TYPES = {
    cls.test_type: cls for cls in (NotNull, AcceptedValues, Unique, Relationship)
}


def primary_key(*columns: str) -> list[Check]:
    """Return primary key checks: ``columns`` must be unique together and each non-null."""
    return [Unique(", ".join(columns)), *map(NotNull, columns)]


def suite_from_config(config: Mapping[str, Sequence[Mapping[str, object]]]) -> Suite:
    """Build a suite from a config such as ``{"t": [{"test": "unique", "column": "id"}]}``."""

    def build_check(test: str, **options: object) -> Check:
        if test not in _CHECK_TYPES:
            raise ConfigurationError(
                f"unknown test {test}; known are {sorted(_CHECK_TYPES)}"
            )
        return _CHECK_TYPES[test](**options)

    return {
        model: [build_check(**entry) for entry in entries]
        for model, entries in config.items()
    }


def parent_tables(suite: Suite) -> set[str]:
    """Return the names of the tables referenced by a suite's relationship checks."""
    checks = (check for model_checks in suite.values() for check in model_checks)
    return {check.parent for check in checks if isinstance(check, Relationship)}


def find_incomplete_rows(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns in ``missing_columns``."""
    null_conditions = {name: col(name).isNull() for name in required_columns}
    return df.filter(reduce(or_, null_conditions.values())).withColumn(
        "missing_columns", matching_condition_names(null_conditions)
    )


def validate_suite(tables: Tables, suite: Suite) -> None:
    """Raise if a check references a missing table or column. No data is read."""
    for model, checks in suite.items():
        for check in checks:
            _resolve_check(check, tables[model], tables)


def run_suite(tables: Tables, suite: Suite) -> DataFrame:
    """Run a suite and return one row per model and check, with row and failure counts.

    ``status`` is ``pass``, ``fail``, ``error`` if the check cannot run (other checks still do), or
    ``untested`` on the single row of a model without checks. An untested model may be omitted from
    ``tables``, in which case its rows are not counted.
    """
    counts = [SparkSession.active().range(0).select(_named_count("", col("id")))]
    for model in suite.keys() & tables.keys():
        counts += _count_rows_and_failures(model, suite[model], tables)
    counts_by_name = union_all(counts).agg(
        map_from_entries(collect_list("count")).alias("counts")
    )

    def build_report_row(model: str, check: Check | None) -> Column:
        return struct(
            lit(model).alias("model"),
            lit(check and check.test_type).cast("string").alias("test_type"),
            lit(check and check.column).cast("string").alias("column_name"),
            col("counts")[model].alias("row_count"),
            col("counts")[f"{model} {check}"].alias("failures"),
        )

    report_rows = [
        build_report_row(model, check)
        for model, checks in suite.items()
        for check in checks or [None]
    ]
    status = (
        when(col("test_type").isNull(), "untested")
        .when(col("failures").isNull(), "error")
        .when(col("failures") == 0, "pass")
        .otherwise("fail")
    )
    return counts_by_name.select(inline(array(*report_rows))).withColumn(
        "status", status
    )


def verdict(report: DataFrame) -> DataFrame:
    """Summarize a report in one row. The verdict is ``passed`` unless a check failed or errored."""
    counts = [
        count_if(col("status") == status).alias(f"{status}_count")
        for status in ("pass", "fail", "error", "untested")
    ]
    has_passed = col("fail_count") + col("error_count") == 0
    outcome = when(has_passed, "passed").otherwise("failed")
    return report.agg(*counts).withColumn("verdict", outcome)


def _resolve_check(check: Check, df: DataFrame, tables: Tables) -> Column | DataFrame:
    """Return a check's failure count after Spark analysis, which raises for an unknown column."""
    failures = check.failures(df, tables)
    if isinstance(failures, Column):
        df.agg(failures)
    return failures


def _count_rows_and_failures(
    model: str, checks: Sequence[Check], tables: Tables
) -> Iterator[DataFrame]:
    """Yield a model's row and failure counts as name/value structs in the ``count`` column."""
    df = tables[model]
    row_checks = []
    separate_queries = {}
    shared_aggs = [_named_count(model, F.count("*"))]
    for check in {repr(check): check for check in checks}.values():
        try:
            failures = _resolve_check(check, df, tables)
        except (AnalysisException, MissingTableError) as error:
            log.error("%s cannot run on %s: %s", check, model, error)
            continue
        if isinstance(failures, DataFrame):
            separate_queries[f"{model} {check}"] = failures
        else:
            row_checks.append(check)
            shared_aggs.append(_named_count(f"{model} {check}", failures))

    # If the shared scan would only check a primary key for nulls, reuse the per-key counts instead.
    unique_check, *not_null_checks = primary_key(
        *(check.column for check in row_checks)
    )
    if row_checks == not_null_checks and f"{model} {unique_check}" in separate_queries:
        del separate_queries[f"{model} {unique_check}"]
        df = unique_check.tally(df)
        shared_aggs = _primary_key_counts(model, unique_check, df)

    for name, failures in separate_queries.items():
        yield failures.toDF("n").select(_named_count(name, col("n")))
    aggregated = df.agg(array(*shared_aggs).alias("counts"))
    yield aggregated.select(explode("counts").alias("count"))


def _primary_key_counts(
    model: str, unique_check: Unique, key_counts: DataFrame
) -> list[Column]:
    """Build aggregates over per-key counts for total rows, duplicate keys and nulls per column."""

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("_n"))), lit(0))

    # Treat NaN as missing, consistent with ``dropna`` in ``Unique``.
    not_missing_conditions = (
        col(name).isNotNull() & (~isnan(name) if dtype in ("float", "double") else True)
        for name, (_, dtype) in zip(unique_check.key, key_counts.dtypes)
    )
    is_duplicate = reduce(and_, not_missing_conditions) & (col("_n") > 1)
    return [
        _named_count(model, count_rows_where(lit(True))),
        _named_count(f"{model} {unique_check}", count_if(is_duplicate)),
        *(
            _named_count(f"{model} {NotNull(c)}", count_rows_where(col(c).isNull()))
            for c in unique_check.key
        ),
    ]


def _named_count(name: str, count: Column) -> Column:
    return struct(lit(name).alias("name"), count.cast("bigint").alias("value")).alias(
        "count"
    )
