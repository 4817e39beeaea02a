"""Tests for projects, runs, branch validation and trial builds."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error

from tests.support.compare import assert_rows_equal, row_multiset
from tests.support.failures import SimulatedCrash, stop_before_commit
from tierhouse.errors import ConfigurationError, MissingTableError
from tierhouse.jobs import builds
from tierhouse.lease.reporting import REPORTING_PROJECT
from tierhouse.operators.checks import NotNull
from tierhouse.plans.branch import validate_branch
from tierhouse.plans.model import Model, Project
from tierhouse.plans.runner import Runner
from tierhouse.plans.warehouse import Warehouse
from tierhouse.sources.extracts import Extracts


def make_passthrough_model(name, source, built=None, **model_kwargs):
    def build(inputs, run, this):
        if built is not None:
            built[name] += 1
        return inputs[source]

    return Model(name, [source], build, **model_kwargs)


@pytest.fixture
def built():
    return Counter()


@pytest.fixture
def new_runner(spark, small_dir, tmp_path, built):
    """Return a factory for runners with the same run ID and directory but a fresh Warehouse."""
    dependencies = [("d_a", "mas_a"), ("mas_a", "stg_a"), ("stg_a", "enum_languages")]
    project = Project(
        make_passthrough_model(name, source, built) for name, source in dependencies
    )
    runner = Runner(
        project, Extracts(spark, small_dir), Warehouse(spark, str(tmp_path))
    )
    return lambda: replace(runner, warehouse=Warehouse(spark, str(tmp_path)))


@pytest.mark.parametrize(
    ("name", "rows", "override", "expected"),
    [
        ("stg_a", 10_000_000, None, "view"),
        ("stg_a", 10_000_001, None, "table"),
        ("stg_a", 10_000_001, "ephemeral", "ephemeral"),
        ("mas_a", 1, None, "table"),
        ("d_a", 1, None, "table"),
        ("f_a", 10_000_001, None, "incremental"),
    ],
)
def test_materialization_depends_on_override_role_and_size(
    name, rows, override, expected
):
    assert (
        make_passthrough_model(name, "t", materialized=override).materialization(
            {"t": rows}
        )
        == expected
    )


def test_project_rejects_cycles_duplicate_names_and_unknown_tags():
    cyclic_models = [
        make_passthrough_model("stg_a", "mas_a"),
        make_passthrough_model("mas_a", "stg_a", tags=["a"]),
    ]
    project = Project(
        [*cyclic_models, make_passthrough_model("stg_b", "t", tags=["b"])]
    )
    assert [model.name for model in project.tagged("b").models] == ["stg_b"]
    with pytest.raises(ConfigurationError, match="cycle"):
        list(project.tagged("a").models)
    with pytest.raises(ConfigurationError, match="two models"):
        Project(
            [make_passthrough_model("stg_a", "t"), make_passthrough_model("stg_a", "u")]
        )
    with pytest.raises(ConfigurationError, match="tag"):
        REPORTING_PROJECT.tagged("dim_nothing")


def test_each_materialization_creates_expected_outputs(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "qa", {"silver": "cleaned"})
    for build_df in (lambda: spark.range(5), lambda: spark.range(2)):
        for mode in ("view", "table", "ephemeral", "incremental"):
            warehouse.publish(f"stg_{mode}", build_df, mode)
    counts = {
        mode: spark.table(f"qa_cleaned_stg_{mode}").count()
        for mode in ("view", "table", "incremental")
    }
    assert counts == {"view": 2, "table": 2, "incremental": 7}
    assert warehouse.ref("stg_ephemeral").count() == 2
    assert not spark.catalog.tableExists("qa_cleaned_stg_ephemeral")
    assert {path.name for path in tmp_path.glob("qa_cleaned/*")} == {
        "stg_table",
        "stg_incremental",
    }


def test_view_reflects_source_changes_but_table_does_not(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    source = warehouse.table("mas_source").replace(spark.range(2))
    for mode in ("view", "table"):
        warehouse.publish(f"d_{mode}", source.read, mode)
    source.append(spark.range(3))
    assert (warehouse.ref("d_view").count(), warehouse.ref("d_table").count()) == (5, 2)
    assert [
        spark.table(f"dev_gold_d_{mode}").count() for mode in ("view", "table")
    ] == [5, 2]


def test_nested_view_reflects_source_changes_until_dropped(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    source = warehouse.table("mas_source").replace(spark.range(2))
    warehouse.publish("d_inner", source.read, "view")
    warehouse.publish(
        "d_outer", lambda: warehouse.ref("d_inner").filter("id > 0"), "view"
    )
    warehouse.table("mas_source").replace(spark.range(9))
    assert spark.table("dev_gold_d_outer").count() == 8
    warehouse.withdraw()
    source.append(spark.range(1))
    assert not spark.catalog.tableExists("dev_gold_d_outer")


def test_other_sessions_read_registered_tables_through_catalog(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "shared")
    df = spark.createDataFrame([(1, "007"), (2, None)], "id long, part string")
    warehouse.table("f_a", "part").append(df).append(df)
    warehouse.table("mas_a", "part").replace(df.limit(0))
    warehouse.table("mas_b").replace(df).replace(df)
    assert builds.register_tables(spark, str(tmp_path), "shared").count() == 3
    other_session = spark.newSession()
    assert_rows_equal(other_session.table("shared_gold.f_a"), df.union(df))
    assert_rows_equal(other_session.table("shared_silver.mas_a"), [])
    assert_rows_equal(other_session.table("shared_silver.mas_b"), df)


def test_paused_run_resumes_without_rebuilding_finished_tables(new_runner, built):
    assert list(new_runner().run(stop_after="mas_a").published) == ["stg_a", "mas_a"]
    resumed_runner = new_runner()
    assert (
        resumed_runner.run(keep=resumed_runner.finished_models())
        .published["d_a"]
        .count()
        == 9
    )
    assert (built["mas_a"], built["d_a"]) == (1, 1)


def test_uncommitted_table_is_rebuilt_on_resume(new_runner, built):
    with stop_before_commit("mas_a/_commits"), pytest.raises(SimulatedCrash):
        new_runner().run()
    resumed_runner = new_runner()
    assert resumed_runner.finished_models() == ["stg_a"]
    assert (
        resumed_runner.run(keep=resumed_runner.finished_models())
        .published["d_a"]
        .count()
        == 9
    )
    assert (built["mas_a"], built["d_a"]) == (2, 1)


def test_missing_source_fails_run_or_skips_dependent_models(spark, small_dir, tmp_path):
    with pytest.raises(MissingTableError, match="customer_extracts"):
        builds.warehouse_run_skip_missing(
            spark, small_dir, str(tmp_path), skip_missing=False
        )
    assert not any(tmp_path.iterdir())
    builds.warehouse_run_skip_missing(spark, small_dir, str(tmp_path))
    stored_tables = {path.parent.name for path in tmp_path.rglob("_commits")}
    assert stored_tables == {"mas_contracts", "mas_postings", "f_contract_month"}
    assert not Extracts(spark, str(tmp_path)).exists("customer_extracts")


@pytest.mark.parametrize("job", [builds.warehouse_run_all, builds.refresh_posting_fact])
def test_fact_load_is_idempotent(spark, small_dir, tmp_path, job):
    def run():
        return (
            row_multiset(job(spark, small_dir, str(tmp_path))),
            sorted(tmp_path.glob("*/f_posting/_commits/*")),
        )

    assert run() == run()
    assert (
        Warehouse(spark, str(tmp_path))
        .report("validation_verdict")
        .read()
        .first()
        .verdict
        == "passed"
    )


def test_staging_model_with_large_source_is_materialized_as_table(spark, small_dir):
    published_df = builds.materialize_auto(spark, small_dir, view_row_limit=1_000)
    assert_rows_equal(
        published_df.filter("model LIKE 'stg%'").drop("row_count"),
        [
            ("stg_postings", "table"),
            ("stg_contracts", "view"),
            ("stg_customers", "view"),
        ],
    )


@pytest.mark.parametrize(
    ("value", "tested", "error"),
    [
        (lambda: lit(1), "value", None),
        (lambda: col("no_such_column"), "value", AnalysisException),
        (lambda: lit(1), "no_such_column", AnalysisException),
        (lambda: raise_error("task failed").cast("int"), "value", Exception),
    ],
)
def test_branch_validation_always_cleans_up(spark, small_dir, value, tested, error):
    def build(inputs, run, this):
        return inputs["enum_languages"].withColumn("value", value())

    def validate():
        project = Project(
            [Model("d_a", ["enum_languages"], build, ["a"])], {"d_a": [NotNull(tested)]}
        )
        return validate_branch(spark, project, Extracts(spark, small_dir), "migrate/a")

    if error:
        pytest.raises(error, validate)
    else:
        assert validate().first().status == "pass"
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("ci_migrate_a*"))
    assert not spark.catalog.tableExists("ci_migrate_a_gold_d_a")


def test_only_migration_branches_are_validated(spark, small_dir):
    with pytest.raises(ConfigurationError):
        builds.ci_validation_run(spark, small_dir, "main")


def test_trial_build_leaves_production_unchanged(spark, small_dir, tmp_path):
    def run():
        differences = row_multiset(
            builds.trial_build_compare(spark, small_dir, str(tmp_path))
        )
        return differences, sorted(tmp_path.glob("prod_gold/**/*"))

    assert run() == run()
    assert (tmp_path / "trial_gold" / "d_contract_terms").exists()
