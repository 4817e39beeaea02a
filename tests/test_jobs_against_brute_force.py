"""Compare jobs that have no SQL equivalent with pure-Python reference implementations."""

import pytest

from tests.support.brute_force import BruteForce
from tests.support.compare import (
    assert_rows_equal,
    format_schema,
    load_expected_schemas,
)
from tests.support.parallel import submit_cases
from tierhouse.cli import discover_jobs
from tierhouse.migration.estate import Estate
from tierhouse.migration.lineage import compute_execution_order, extract_file_tables

JOBS = [name for name in vars(BruteForce) if not name.startswith("_")]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    brute_force = BruteForce(data_dir)

    def run_case(job_name):
        result_df = discover_jobs()[job_name](spark, data_dir)
        assert format_schema(result_df) == load_expected_schemas()[job_name]
        assert_rows_equal(result_df, getattr(brute_force, job_name)())

    yield from submit_cases(request, run_case)


@pytest.mark.parametrize("case", JOBS)
def test_job_matches_brute_force(comparisons, case):
    comparisons[case].result()


def test_execution_order_matches_brute_force_for_large_entities(spark, small_dir):
    estate = Estate.load(spark, small_dir)
    order_df = compute_execution_order(
        extract_file_tables(estate.steps(), estate.registry), limit=6
    )
    assert_rows_equal(order_df, BruteForce(small_dir).migration_execution_order())
