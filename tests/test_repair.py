"""Tests for persisted migration outputs: fixed model trees, verdicts and stage checkpoints."""

import pytest

from tests.support.compare import assert_rows_equal, row_multiset
from tests.support.failures import SimulatedCrash, stop_before_commit
from tests.support.made_up import write_extracts
from tierhouse.jobs import conversion, repository
from tierhouse.migration.repository import ModelTree
from tierhouse.migration.validation import find_fixes
from tierhouse.plans.warehouse import Warehouse


def model(name, body, tree="prod"):
    return {"node_name": name, "tree": tree, "node_type": "model", "body": body}


@pytest.fixture
def broken_tree(spark, tmp_path):
    # The SQL typos are intentional.
    nodes = [
        model("stg_a", "slect t.form FORM {{ source('bronze', 'T') }} t -- form"),
        model("mas_a", "select * from {{ ref('gone') }}, {{ source('bronze', 'T') }}"),
        model("stg_a", "select 1", tree="trial"),
    ]
    return write_extracts(tmp_path / "data", repo_nodes=nodes)


def test_autofixed_tree_needs_no_further_autofixes(spark, tmp_path, broken_tree):
    repository.model_autofix(spark, broken_tree, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    fixed_tree = ModelTree(warehouse.report("fixed_tree", "parquet").read())
    assert_rows_equal(fixed_tree.names("source"), [("T",)])
    assert find_fixes(fixed_tree).isEmpty()
    assert_rows_equal(
        warehouse.report("manual_fixes").read(),
        [("prod", "mas_a", "invalid_ref", "gone")],
    )


def test_static_validation_reports_one_verdict_per_tree(spark, tmp_path, broken_tree):
    repository.migration_static_validation(spark, broken_tree, str(tmp_path))
    verdicts_df = Warehouse(spark, str(tmp_path)).report("model_verdicts").read()
    assert_rows_equal(verdicts_df, [("prod", 5, "failed"), ("trial", 0, "passed")])


def test_interrupted_readiness_run_resumes_after_last_completed_stage(
    spark, small_dir, tmp_path
):
    with stop_before_commit("dependencies/_commits"), pytest.raises(SimulatedCrash):
        conversion.migration_readiness(spark, small_dir, str(tmp_path), run_id="r")
    stage_paths = sorted(
        [*tmp_path.rglob("parsed/**/*"), *tmp_path.rglob("analysed/**/*")]
    )
    verdicts_df = conversion.migration_readiness(
        spark, small_dir, str(tmp_path), run_id="r"
    )
    assert stage_paths == sorted(
        [*tmp_path.rglob("parsed/**/*"), *tmp_path.rglob("analysed/**/*")]
    )

    cyclic_row = verdicts_df.filter("has_cycle").first()
    assert row_multiset(
        conversion.migration_readiness(spark, small_dir, entity=cyclic_row.entity)
    ) == row_multiset([cyclic_row])
