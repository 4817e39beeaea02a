"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tierhouse.sources.extracts import SCHEMAS


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value


def row_multiset(rows) -> Counter:
    """Count the occurrences of each row in a DataFrame or an iterable of tuples."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(map(_normalize_value, rows))


def assert_rows_equal(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    actual = row_multiset(actual)
    expected = row_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing, such as {list(missing)[:3]}"
    )


def load_expected_schemas(directory: Path = Path(__file__).parent) -> dict[str, str]:
    """Load the expected output column names and types for each job."""
    lines = (directory / "result_columns.txt").read_text().splitlines()
    return dict(line.split(": ", 1) for line in lines)


def format_schema(df: DataFrame) -> str:
    """Return a DataFrame's schema in the format used by ``load_expected_schemas``."""
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each extract in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual_df`` has the same columns and rows as DuckDB returns for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())


def read_records(data_dir: str, table: str) -> list[dict]:
    """Read an extract as a list of dicts, without Spark."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.table(table)
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
