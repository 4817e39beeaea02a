"""Test that generated models preserve legacy logic or report omissions. All data is synthetic."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support.compare import assert_rows_equal, read_records
from tests.support.fixtures import sample_dir
from tests.support.legacy_run import LegacyRun
from tests.support.made_up import (
    REGISTRY,
    etl_files,
    job,
    step,
    transformation,
    write_extracts,
)
from tierhouse.jobs import conversion, definitions, labels
from tierhouse.plans.context import RunContext
from tierhouse.plans.sql_model import sql_model
from tierhouse.plans.warehouse import Warehouse


def insert_statement(table, value):
    return (
        f"INSERT INTO ${{SILVER_SCHEMA}}.{table} SELECT {value} AS id FROM DUAL -- note"
    )


STATEMENTS = {
    "mas_two": (
        [
            "DELETE FROM MAS_TWO",
            insert_statement("MAS_TWO", 1),
            insert_statement("MAS_TWO", 2),
        ],
        [1, 2],
        [],
    ),
    "mas_after": (
        [
            insert_statement("MAS_AFTER", 1),
            "DELETE FROM MAS_AFTER WHERE id=1",
            "UPDATE MAS_AFTER SET id=2",
        ],
        [1],
        [2, 3],
    ),
    "mas_own": (
        [
            insert_statement("MAS_LOG", 1),
            insert_statement("MAS_OWN", 2),
            "SELECT 3 FROM DUAL",
        ],
        [2],
        [1, 3],
    ),
    "mas_new": (
        [
            insert_statement("MAS_NEW", 1),
            "TRUNCATE TABLE MAS_NEW",
            insert_statement("MAS_NEW", 2),
        ],
        [2],
        [1],
    ),
    "mas_foreign": ([insert_statement("MAS_LOG", 1)], None, [1]),
}


def test_every_statement_is_migrated_or_reported_as_skipped(spark, tmp_path):
    files = {
        f"e/{name}.kjb": job(*statements)
        for name, (statements, *_) in STATEMENTS.items()
    }
    extracts_dir = write_extracts(
        tmp_path, etl_files=etl_files(files), registry_entries=REGISTRY
    )
    models = conversion.migration_generate_models(spark, extracts_dir).collect()
    assert len(models) == len(STATEMENTS)
    for model in models:
        _, expected_ids, expected_skipped = STATEMENTS[model.model_name]
        rows = (
            model.body
            and sql_model("mas_a", model.body).build({}, RunContext(), None).collect()
        )
        assert (rows and sorted(row.id for row in rows), model.skipped_steps) == (
            expected_ids,
            expected_skipped,
        )
        assert ("skipped_statement" in model.review_reasons) == bool(expected_skipped)


COLUMNS = {
    "ROW_KEY": "NUMBER(38,0)",
    "AMT": "NUMBER(5,2)",
    "amt": "VARCHAR(9)",
    "SOLD_DT": "DATE",
    "PAID": "BOOLEAN",
    "CODE": "NUMBER(38,0)",
    "BLOB": None,
}
LANDED_ROWS = [
    ("1", "1.50", "small", "2024-01-31 10:00:00", "true", "7"),
    ("1", "1.50", "", "2024-02-30 10:00:00", "false", "8"),
    ("2", "1.505", "a_b", None, "TRUE", "n/a"),
    (None, "-3", None, "2024-03-01 00:00:00", None, "9"),
]


def select_transformation(select_list, *step_kinds, where=""):
    query = f"SELECT t.ROW_KEY, {select_list} FROM ${{SRC_A_SCHEMA}}.T t {where}"
    return transformation(step(query), *(step(kind=kind) for kind in step_kinds))


STAGING_FILES = {
    "typed": select_transformation('t.amt AS upper_amt, t."amt", t.sold_dt, t.paid'),
    "labels": select_transformation(
        "ENUM_LABEL(t.code, 4) AS a, UPPER(DWH.SILVER.ENUM_LABEL(t.code + 1, 4)) AS b"
    ),
    "custom": select_transformation(
        "TWICE(t.amt) AS v", where="WHERE TRUNC(t.sold_dt) <= ${LOAD_UNTIL_DATE}"
    ),
    "steps": select_transformation(
        "t.amt, 0 AS amt, t.paid, t.code",
        *"Calculator SelectValues Unique SelectValues SelectValues".split(),
    ),
    "filtered": select_transformation(
        "t.amt, t.sold_dt", "FilterRows", "FilterRows", "SelectValues"
    ),
    "overflow": select_transformation(f"t.code * {'9' * 38} AS v"),
    "dropped": select_transformation("t.amt", "SelectValues", "FilterRows"),
    "unset": select_transformation("t.amt", "FilterRows"),
    "untyped": select_transformation("t.blob"),
    "lacking": select_transformation("t.gone"),
    "lost": select_transformation("LOST(t.amt) AS v, BROKEN(t.amt) AS w"),
    "unbound": select_transformation("t.amt") + "<!-- ${NOBODY} -->",
    "elsewhere": select_transformation("t.amt", where="JOIN STG_OTHER o ON 1 = 1"),
}
STEP_SETTINGS = {
    "steps": [
        ("multiply", "AMT", "code", None, "total"),
        ("rename", "paid", None, None, "settled"),
        ("unique", "row_key"),
        ("drop", "code"),
        ("copy", "row_key", None, None, "amt"),
    ],
    "filtered": [
        ("at_least", "amt", None, -3),
        ("not_null", "row_key"),
        ("drop", "sold_dt"),
    ],
    "dropped": [("drop", "amt"), ("not_null", "amt")],
    "unset": [("not_null", "nowhere")],
}


@pytest.fixture(scope="module")
def staging(spark, tmp_path_factory):
    """Build the staging layer and return (extracts directory, warehouse, cells DataFrame)."""
    base_dir = tmp_path_factory.mktemp("staging")
    numeric_params = [("p", "NUMBER(18,2)")]
    extracts_dir = write_extracts(
        base_dir / "extracts",
        etl_files=etl_files(
            {f"e/adq_{name}.ktr": xml for name, xml in STAGING_FILES.items()}
        ),
        registry_entries=REGISTRY,
        catalog_columns=[
            ("SRC_A_T", "bronze", name, 1, data_type)
            for name, data_type in COLUMNS.items()
        ],
        bronze_rows=[
            (n, "SRC_A_T", [*zip(COLUMNS, row), ("AMT", "9"), (None, "9")])
            for n, row in enumerate(LANDED_ROWS)
        ],
        step_settings=[
            (f"e/adq_{name}.ktr", step_no, *setting)
            for name, settings in STEP_SETTINGS.items()
            for step_no, setting in enumerate(settings, start=2)
        ],
        function_bodies=[
            ("TWICE", numeric_params, "NUMBER(18,2)", "RATED(GREATEST(p, 0))"),
            (
                "RATED",
                numeric_params,
                "NUMBER(18,2)",
                "p * (SELECT MAX(x.rate) FROM exchange_rates x)",
            ),
            ("LOST", numeric_params, "NUMBER(18,2)", None),
            ("BROKEN", numeric_params, "NUMBER(18,2)", "p +"),
        ],
        exchange_rates=[("EUR", Decimal(2))],
        enum_codes=[
            (7, None, "seven", 1),
            (8, None, "eight", 2),
            (9, None, "nine", None),
        ],
        enum_strings=[(1, 4, "direct"), (2, 4, None), (2, 1, "parent")],
        enum_languages=[(4, 1)],
    )
    cells_df = conversion.migrated_staging_build(
        spark, extracts_dir, str(base_dir / "warehouse")
    )
    return extracts_dir, Warehouse(spark, str(base_dir / "warehouse")), cells_df


def test_staging_casts_bronze_values_and_resolves_columns_case_sensitively(staging):
    assert_rows_equal(
        staging[1].ref("stg_typed"),
        [
            (1, Decimal("1.5"), "small", datetime(2024, 1, 31, 10), True),
            (1, Decimal("1.5"), None, None, False),
            (2, None, "a_b", None, None),
            (None, -3, None, datetime(2024, 3, 1), None),
        ],
    )
    cells_df = staging[2].filter("model_name = 'stg_typed' AND row_key = 1")
    cells_df = cells_df.drop("model_name", "row_key")
    assert_rows_equal(
        cells_df.dropna(thresh=2).distinct(),
        [
            ("ROW_KEY", 1, None, None),
            ("UPPER_AMT", Decimal("1.5"), None, None),
            ("AMT", None, None, "small"),
            ("SOLD_DT", None, datetime(2024, 1, 31, 10), None),
            ("PAID", None, None, "true"),
            ("PAID", None, None, "false"),
        ],
    )


def test_date_columns_are_identified_by_catalog_type_not_name(spark, tmp_path):
    columns = {
        "ROW_KEY": "FLOAT",
        "OPENED": "DATE",
        "closed": "DATE",
        "SOLD_AT": "NUMBER(5,2)",
    }
    raw_values = ("1", "2024-01-31 06:00:00", "2024-02-02 18:00:00", "9.50")
    xml = select_transformation(
        't."closed" - t.opened AS days, NVL(T.CLOSED, t.opened) + 0.25 AS due, '
        "TRUNC(t.opened) AS midnight, t.sold_at + 1 AS price, t.opened, 't.opened' AS spelt"
    )
    extracts_dir = write_extracts(
        tmp_path / "extracts",
        etl_files=etl_files({"e/adq_terms.ktr": xml}),
        registry_entries=REGISTRY,
        catalog_columns=[
            ("SRC_A_T", "bronze", name, 1, data_type)
            for name, data_type in columns.items()
        ],
        bronze_rows=[(1, "SRC_A_T", list(zip(columns, raw_values)))],
    )
    conversion.migrated_staging_build(spark, extracts_dir, f"{tmp_path}/warehouse")
    due = datetime(2024, 2, 3)
    midnight = datetime(2024, 1, 31)
    opened = datetime(2024, 1, 31, 6)
    assert_rows_equal(
        Warehouse(spark, f"{tmp_path}/warehouse").ref("stg_terms"),
        [(1, Decimal("2.5"), due, midnight, Decimal("10.5"), opened, "t.opened")],
    )


def test_lookup_calls_are_rewritten_as_joins_matching_shared_lookup(spark, staging):
    extracts_dir, warehouse, _ = staging
    models_df = conversion.migration_generate_models(spark, extracts_dir)
    body = models_df.filter("model_name = 'stg_labels'").first().body
    assert body.count("LEFT JOIN enum_labels") == 2 and "ENUM_LABEL(" not in body
    labels_by_code = dict(labels.enum_translations(spark, extracts_dir).collect())
    expected = [
        (
            key,
            labels_by_code.get(code),
            labels_by_code.get(code + 1, "").upper() or None,
        )
        for key, code in [(1, 7), (1, 8), (2, 0), (None, 9)]
    ]
    assert_rows_equal(warehouse.ref("stg_labels"), expected)


def test_custom_functions_and_row_steps_are_applied(staging):
    warehouse, amount = staging[1], Decimal("1.5")
    assert_rows_equal(
        warehouse.ref("stg_custom"), [(1, 3), (1, 3), (2, None), (None, 0)]
    )
    assert_rows_equal(warehouse.ref("stg_filtered"), [(1, amount)] * 2)
    assert warehouse.ref("stg_steps").columns == ["row_key", "amt", "settled", "total"]
    assert_rows_equal(
        warehouse.ref("stg_steps"),
        [(1, amount, True, amount * 7), (2, None, None, None), (None, -3, None, -27)],
    )


def test_build_reports_skipped_and_failed_models_and_validates_keys(staging):
    report_df = staging[1].report("staging_build").read().filter("status <> 'built'")
    assert_rows_equal(
        report_df.select("model_name", "status", "obstacles"),
        [
            ("stg_overflow", "failed", []),
            ("stg_dropped", "failed", []),
            ("stg_unset", "skipped", ["manual_step"]),
            ("stg_untyped", "skipped", ["untyped_column"]),
            ("stg_lacking", "skipped", ["missing_column"]),
            ("stg_lost", "skipped", ["undefined_call"]),
            ("stg_unbound", "skipped", ["unbound_variable"]),
            ("stg_elsewhere", "skipped", ["table_not_landed"]),
        ],
    )
    validation_df = staging[1].report("validation").read().filter("model = 'stg_steps'")
    assert_rows_equal(
        validation_df.select("test_type", "status"),
        [("not_null", "fail"), ("unique", "pass")],
    )


@pytest.mark.parametrize("sample", ["sf0.1", "odd"])
def test_staging_layer_matches_legacy_output_on_sample_data(spark, sample):
    expected = list(LegacyRun(sample_dir(sample)).cells())
    assert expected
    assert_rows_equal(
        conversion.migrated_staging_build(spark, sample_dir(sample)), expected
    )


def test_trial_run_reports_changes_and_selects_materialization_by_source_size(
    spark, tmp_path
):
    def make_transformation(table):
        return transformation(step(f"SELECT t.id\nFROM ${{SRC_A_SCHEMA}}.{table} t"))

    old_body = "SELECT t.id\nFROM {{ source('bronze', 'SRC_A_EDGE') }} t\n\nWHERE 1 = 1"
    files = {
        f"a/adq_{name}.ktr": make_transformation("HUGE") for name in ("grown", "fixed")
    }
    unchanged_xml = make_transformation("EDGE")
    overrides = {"grown": None, "fixed": "ephemeral", "same": None, "other": None}
    extracts_dir = write_extracts(
        tmp_path / "extracts",
        etl_files=etl_files(
            files | dict.fromkeys(["b/adq_same.ktr", "b/f_new.ktr"], unchanged_xml)
        ),
        registry_entries=REGISTRY,
        repo_nodes=[
            (f"stg_{name}", "prod", "model", None, override, None, None, old_body)
            for name, override in overrides.items()
        ],
        landed_lines=[
            ("f", n, "table_counts", datetime(2024, 1, 1), line)
            for n, line in enumerate(["src_a, huge ,10000001", "SRC_A,EDGE,10000000"])
        ],
    )
    changes_df = conversion.migration_trial_run(
        spark, extracts_dir, str(tmp_path / "out")
    )
    assert_rows_equal(
        changes_df.drop("trial_body"),
        [
            (
                "stg_grown",
                "rewired",
                ["SRC_A_HUGE"],
                ["SRC_A_EDGE"],
                "view",
                "table",
                2,
                2,
            ),
            (
                "stg_fixed",
                "rewired",
                ["SRC_A_HUGE"],
                ["SRC_A_EDGE"],
                *["ephemeral"] * 2,
                2,
                2,
            ),
            ("stg_same", "same_inputs", [], [], "view", "view", 1, 1),
            ("f_new", "added", ["SRC_A_EDGE"], [], None, "incremental", 3, 0),
        ],
    )
    assert (
        "materialized='table'"
        in changes_df.filter("model_name = 'stg_grown'").first().trial_body
    )
    tree_df = (
        Warehouse(spark, str(tmp_path / "out"), "trial")
        .report("tree", "parquet")
        .read()
    )
    assert Counter(row.node_type for row in tree_df.collect()) == {
        "model": 5,
        "source": 2,
    }
    assert conversion.migration_trial_run(spark, extracts_dir, entity="b").count() == 2


def test_trial_run_covers_all_models_and_counts_changed_lines(spark, data_dir):
    def count_lines(body):
        return Counter(filter(None, (body or "").split("\n")))

    nodes = read_records(data_dir, "repo_nodes")
    prod_models = (
        node for node in nodes if (node["tree"], node["node_type"]) == ("prod", "model")
    )
    prod_bodies = {node["node_name"]: node["body"] for node in prod_models}
    changes = conversion.migration_trial_run(spark, data_dir).collect()
    planned_df = (
        conversion.migration_generation_plan(spark, data_dir)
        .select("model_name")
        .distinct()
    )
    assert_rows_equal([(row.model_name,) for row in changes], planned_df)
    for row in changes:
        old = count_lines(prod_bodies.get(row.model_name))
        new = count_lines(row.trial_body)
        assert (row.lines_added, row.lines_removed) == (
            (new - old).total(),
            (old - new).total(),
        )
        assert (row.change == "added") == (row.model_name not in prod_bodies)


def test_registry_join_supports_large_registries(spark, tmp_path):
    registry = REGISTRY + [
        (f"P{n}", "variable", "parameter", str(n)) for n in range(10_001)
    ]
    files = etl_files(
        {"e/d_a.kjb": job("SELECT ${P10000} FROM DUAL", "SELECT ${P10000X}")}
    )
    extracts_dir = write_extracts(tmp_path, etl_files=files, registry_entries=registry)
    translated_df = conversion.migration_translate_sql(spark, extracts_dir)
    assert_rows_equal(
        translated_df.select("translated_sql"),
        [("SELECT 10000",), ("SELECT ${P10000X}",)],
    )
    top_suggestions_df = definitions.variable_suggestions(spark, extracts_dir).filter(
        "suggestion_rank = 1"
    )
    assert_rows_equal(
        top_suggestions_df.select("suggestion", "mapped_value"), [("P10000", "10000")]
    )
