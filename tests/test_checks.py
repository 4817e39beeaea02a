"""Tests for data quality checks, column profiling and table diffs."""

import json

import pytest
from pyspark.sql.functions import lit

from tests.support.compare import assert_rows_equal, get_physical_plan
from tierhouse.errors import ConfigurationError
from tierhouse.jobs import quality
from tierhouse.operators import checks
from tierhouse.operators.diff import keyed_diff, unkeyed_diff
from tierhouse.operators.profile import approximate_profile
from tierhouse.plans.warehouse import Warehouse


def test_suite_continues_after_check_error(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "id long")
    suite = {
        "t": [
            *checks.primary_key("id"),
            checks.AcceptedValues("id", [1, 2]),
            checks.NotNull("no_such_column"),
            checks.Relationship("id", "no_such_table"),
        ],
        "uncounted": [],
    }
    report = checks.run_suite({"t": df}, suite)
    assert_rows_equal(
        report,
        [
            ("t", "unique", "id", 5, 1, "fail"),
            ("t", "not_null", "id", 5, 2, "fail"),
            ("t", "accepted_values", "id", 5, 0, "pass"),
            ("t", "not_null", "no_such_column", 5, None, "error"),
            ("t", "relationships", "id", 5, None, "error"),
            ("uncounted", None, None, None, None, "untested"),
        ],
    )
    assert_rows_equal(checks.verdict(report), [(1, 2, 2, 1, "failed")])


@pytest.mark.parametrize("key", [["id"], ["id", "part"]])
def test_primary_key_checks_use_single_scan(spark, tmp_path, key):
    spark.range(10).selectExpr("id", "id % 2 AS part").write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t")
    report = checks.run_suite({"t": df}, {"t": checks.primary_key(*key)})
    assert get_physical_plan(report).count("FileScan") == 1
    assert_rows_equal(
        report.select("row_count", "status"), [(10, "pass")] * (1 + len(key))
    )


NAN = float("nan")
EDGE_CASE_KEYS = [
    (1, 1.0),
    (1, 2.0),
    *[(2, 1.0)] * 3,
    *[(None, 1.0), (3, None), (4, NAN)] * 2,
]


@pytest.mark.parametrize(
    ("rows", "key", "failures"),
    [
        (EDGE_CASE_KEYS, ["id"], [4, 2]),
        (EDGE_CASE_KEYS, ["part"], [1, 2]),
        (EDGE_CASE_KEYS, ["id", "part"], [1, 2, 2]),
        ([(None, None)] * 2, ["id", "part"], [0, 2, 2]),
        ([], ["id"], [0, 0]),
    ],
)
def test_primary_key_duplicate_and_null_counts_match_individual_checks(
    spark, rows, key, failures
):
    tables = {"t": spark.createDataFrame(rows, "id long, part double")}
    suite = checks.primary_key(*key)
    report = checks.run_suite(tables, {"t": suite}).collect()
    assert [row.failures for row in report] == failures
    assert {row.row_count for row in report} == {len(rows)}
    assert report == [
        checks.run_suite(tables, {"t": [check]}).first() for check in suite
    ]


def test_loads_suite_from_config_file(spark, small_dir, tmp_path):
    suite_file = tmp_path / "suite.json"
    suite_file.write_text(
        json.dumps({"enum_codes": [{"test": "unique", "column": "enum_id"}]})
    )
    report = quality.validation_report(spark, small_dir, str(tmp_path), str(suite_file))
    assert_rows_equal(
        report.select("check_name", "status"), [("unique:enum_id", "pass")]
    )
    verdict = Warehouse(spark, str(tmp_path)).report("validation_verdict").read()
    assert verdict.first().verdict == "passed"
    with pytest.raises(ConfigurationError):
        checks.suite_from_config({"t": [{"test": "plausible", "column": "id"}]})


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    join_keys = ["table_name", "column_name", "row_count", "null_count"]
    exact_df = quality.column_profile(spark, data_dir)
    for row in exact_df.join(
        quality.column_profile_approx(spark, data_dir), join_keys, "full"
    ).collect():
        assert row.distinct_estimate == pytest.approx(
            row.distinct_count, rel=0.05, abs=2
        )


def test_approx_profile_handles_high_cardinality_and_all_null_columns(spark):
    df = spark.range(3_000_000).withColumn("nothing", lit(None).cast("date"))
    id_estimate, null_estimate = (
        row.distinct_estimate for row in approximate_profile(df).collect()
    )
    assert id_estimate == pytest.approx(3_000_000, rel=0.05) and null_estimate == 0


def test_diffs_use_null_safe_equality(spark):
    schema = "id long, b string, a string"
    before = spark.createDataFrame(
        [(None, "x", None), (1, None, None), (2, None, None)], schema
    )
    after = spark.createDataFrame(
        [(None, None, "y"), (1, None, None), (3, None, None)], schema
    )
    assert_rows_equal(
        keyed_diff(before, after, ["id"]).drop("before", "after"),
        [(None, "changed", ["a", "b"]), (2, "removed", []), (3, "added", [])],
    )
    assert (
        keyed_diff(before, before, ["id"]).isEmpty()
        and unkeyed_diff(before, before).isEmpty()
    )
