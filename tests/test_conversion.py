"""Tests that translated SQL and generated models reproduce the legacy results on Spark."""

from datetime import date, datetime
from decimal import Decimal

import pytest
import yaml

from tests.support.compare import assert_rows_equal
from tests.support.fixtures import sample_dir
from tests.support.made_up import (
    REGISTRY,
    etl_files,
    job,
    step,
    transformation,
    write_extracts,
)
from tierhouse.errors import ConfigurationError
from tierhouse.jobs import conversion, definitions
from tierhouse.jobs.builds import run_sql_project
from tierhouse.lease.custom_functions import PRESERVED_FUNCTIONS
from tierhouse.migration.legacy_functions import deploy_built_ins
from tierhouse.plans.context import RunContext
from tierhouse.plans.sql_model import sql_model
from tierhouse.plans.warehouse import Warehouse
from tierhouse.sources.text_files import write_text_files

RUN_STARTED_AT = datetime(2023, 2, 28, 18, 30)
EXPECTED_RESULTS = {
    "SELECT NVL(NULL, nvl(NULL, 2)) FROM DUAL": [(2,)],
    "SELECT 'NVL(a, SYSDATE) it''s \\n' /* NVL( */ FROM DUAL -- it's": [
        ("NVL(a, SYSDATE) it's \\n",)
    ],
    "SELECT 1 FROM DUAL WHERE SYSDATE > TO_DATE('2020', 'YYYY') MINUS SELECT 2 FROM DUAL": [
        (1,)
    ],
    "SELECT TO_NUMBER(TO_CHAR(TO_NUMBER('1.5'))), CAST(7 AS VARCHAR2(9)) FROM DUAL": [
        (Decimal("1.5"), "7")
    ],
    "SELECT TO_CHAR(TO_DATE('28.02.23 18:30', 'DD.MM.YY HH24:MI'), 'yyyy-mm mi') FROM DUAL": [
        ("2023-02 30",)
    ],
    'SELECT TRUNC(t.at_dt), TRUNC(t."at_dt") FROM times t': [
        (datetime(2023, 2, 28),) * 2
    ],
    "SELECT ADD_MONTHS(t.at_dt, 1), ADD_MONTHS(DATE '2023-02-27', 1) FROM times t": [
        (datetime(2023, 3, 31, 18, 30), datetime(2023, 3, 27))
    ],
    "SELECT 'a' || NULL || UPPER('b,' || NULL) AS x, 1 || 2 FROM DUAL": [("aB,", "12")],
    "SELECT ${FILTER_LANGUAGE}, '${RUN_ID}', MONTHLY_SHARE(1, 8) FROM DUAL": [
        (10, "run-7", Decimal("0.13"))
    ],
    "SELECT a.id, b.id FROM three a, two b WHERE a.id = b.id(+)": [
        (0, 0),
        (1, 1),
        (2, None),
    ],
    "select a.id, b.id from two b, three a, three c -- note\nwhere b.id (+) = a.id and b.id(+) > 0"
    " and a.id = c.id and (c.id = 0 or c.id between 1 and 1) order by 1": [
        (0, None),
        (1, 1),
    ],
    "SELECT * FROM (SELECT a.id, c.id AS n FROM three a, two b, three c WHERE a.id = b.id(+) -- x\n"
    "AND b.id = c.id(+)) WHERE id > 0": [(1, 1), (2, None)],
}
EXPECTED_WARNINGS = {
    "SELECT 1 FROM a a, b b WHERE a.x = b.x(+) OR a.y = 1": "outer_join_mark",
    "SELECT 1 FROM a a, b b, c c WHERE c.x = b.x(+) AND a.x = c.x(+)": "outer_join_mark",
    "SELECT 1 FROM a a, b b WHERE a.x BETWEEN b.x(+) AND b.y(+)": "outer_join_mark",
    "SELECT 1 FROM a WHERE ROWNUM < 5": "pseudo_column",
    "SELECT 1 FROM a CONNECT BY PRIOR x = y": "hierarchical_query",
    "SELECT 2 * x || y FROM a": "null_in_concatenation",
    "SELECT TRUNC(amount) FROM a": "trunc_of_unknown_type",
    "SELECT TO_CHAR(x, 'IW') FROM a": "unknown_format",
    "SELECT INSTR(x, 'a', -1) FROM a": "instr_with_position",
    "SELECT TO_CHAR(x, 'MONTH'), TO_CHAR(x, '999.9') FROM a": "unknown_format",
    "SELECT TO_CHAR(a.sold_dt) FROM a": "unknown_format",
    "SELECT TO_DATE(x) FROM a": "unknown_format",
    "SELECT TRUNC(sold_dt, 'WW') FROM a": "trunc_of_unknown_type",
    "SELECT ROUND(sold_dt) FROM a": "rounded_date",
    "SELECT sold_dt + paid_dt FROM a": "date_arithmetic",
    "SELECT sold_dt - CASE WHEN x THEN paid_dt END FROM a": "date_arithmetic",
    "SELECT 1 FROM a ORDER BY SUBSTR(x, 2)": "function_in_order_by",
    "SELECT UPPER(x FROM a": "unbalanced",
}


def nest_calls(template, expr, depth):
    for _ in range(depth):
        expr = template.format(expr)
    return expr


# Hand-computed results in the legacy dialect, with at_dt equal to RUN_STARTED_AT.
VALUES = {
    "ABS(-1.5)": Decimal("1.5"),
    "ADD_MONTHS(ADD_MONTHS(at_dt, 1), 1)": datetime(2023, 4, 30, 18, 30),
    "ADD_MONTHS(DATE '2024-01-30', 1)": datetime(2024, 2, 29),
    "ADD_MONTHS(at_dt, -1)": datetime(2023, 1, 31, 18, 30),
    f"ADD_MONTHS({nest_calls('NVL({}, NULL)', 'at_dt', 40)}, 1)": datetime(
        2023, 3, 31, 18, 30
    ),
    nest_calls("ADD_MONTHS({}, 1)", "at_dt", 20): datetime(2024, 10, 31, 18, 30),
    nest_calls("GREATEST({}, 1)", "NULL", 20): None,
    nest_calls("('a' || {})", "NULL", 20): "a" * 20,
    nest_calls("TO_NUMBER({})", "'1.5'", 20): Decimal("1.5"),
    "(SELECT ROUND(AVG(id * id), 6) FROM three)": Decimal("1.666667"),
    "(SELECT COUNT(*) + MAX(id) + MIN(id) + SUM(NULLIF(id, 1)) FROM three)": 7,
    "CAST(at_dt AS DATE)": RUN_STARTED_AT,
    "CAST(2.5 AS INTEGER)": 3,
    "COALESCE('', 'b')": "b",
    "DECODE(NULL, 1, 'one', NULL, 'none', 'other')": "none",
    "DECODE(2, 1, 'one')": None,
    "EXTRACT(YEAR FROM at_dt + 365)": 2024,
    "GREATEST(NULLIF(1, 1), 0)": None,
    "GREATEST(2.5, 10, -1)": 10,
    "GREATEST((SELECT MAX(id) FROM three), 1)": 2,
    "LEAST(100, NULLIF(1, 1))": None,
    "LEAST(at_dt, SYSDATE) + 1": datetime(2023, 3, 1, 18, 30),
    "INITCAP('o''neil-ÉTÉ 3rd_x')": "O'Neil-Été 3rd_X",
    "INSTR('😀ab', 'b')": 3,
    "INSTR('a', '')": None,
    "LAST_DAY(at_dt - 30)": datetime(2023, 1, 31, 18, 30),
    "LENGTH(TRIM('  '))": None,
    "LENGTH(TRIM(' \ta '))": 2,
    "LOWER(UPPER('É'))": "é",
    "LPAD('7', 3, '0')": "007",
    "LPAD('7', 0, '0')": None,
    "MONTHS_BETWEEN(DATE '2023-03-31', at_dt)": 1,
    "NVL(SUBSTR('abc', 4), 'none')": "none",
    "SUBSTR('abc', -2, 1) || SUBSTR('abc', 0, 1) || SUBSTR('abc', -4)": "ba",
    "NVL2('', 1, 0)": 0,
    "REPLACE('aa', 'a', '')": None,
    "REPLACE('ab', NULL, 'x') || REPLACE('ab', 'a')": "abb",
    "ROUND(-2.5)": -3,
    "(SELECT MAX(NVL2(n, 0, place)) FROM (SELECT NULLIF(id, 0) AS n,"
    " ROW_NUMBER() OVER (ORDER BY NULLIF(id, 0)) AS place FROM three))": 3,
    "TO_CHAR(at_dt, 'DD-MON-YYYY Q')": "28-FEB-2023 1",
    "TO_CHAR(at_dt, 'Mon')": "Feb",
    "TO_CHAR(TO_NUMBER('10.50')) || TO_CHAR('.50') || TO_CHAR(100.0)": "10.5.50100",
    "TO_DATE('01-FEB-2023', 'DD-MON-YYYY') - TO_DATE('2023013012', 'YYYYMMDDHH24')": Decimal(
        "1.5"
    ),
    "TRUNC(at_dt, 'DD')": datetime(2023, 2, 28),
    "TRUNC(at_dt, 'mm')": datetime(2023, 2, 1),
    "TRUNC(at_dt + 60, 'Q')": datetime(2023, 4, 1),
    "TRUNC(NVL(NULL, at_dt), 'YYYY')": datetime(2023, 1, 1),
    "TRUNC(SYSDATE) - TRUNC(at_dt) + 1": 341,
    "(SELECT MAX(u.at_dt) FROM times u) - 7": datetime(2023, 2, 21, 18, 30),
    "(SELECT COUNT(*) FROM times u WHERE SYSDATE > u.at_dt) + 1": 2,
    "(CASE WHEN 1 = 1 THEN at_dt END) + 1": datetime(2023, 3, 1, 18, 30),
    "MAX(at_dt) OVER () - NVL2(1, at_dt - 2, at_dt) + NVL2(at_dt, 1, 0)": 3,
    "SYSDATE - 1": datetime(2024, 2, 2, 4, 5, 6),
    "1 / 24 + at_dt - -2": datetime(2023, 3, 2, 19, 30),
    "(at_dt - TRUNC(at_dt)) * 48 BETWEEN 36.999999 AND 37.000001": True,
    "at_dt + INTERVAL '1' DAY": datetime(2023, 3, 1, 18, 30),
    "2 - -1 * 3 + 1e-1": 5.1,
    "NULL || NULL": None,
    "'by ${RUN_ID}/${FILTER_LANGUAGE}'": "by run-7/10",
}
EXPECTED_RESULTS |= {
    f"SELECT {expr} AS v FROM times": [(result,)] for expr, result in VALUES.items()
}
RUN = RunContext("run-7", datetime(2024, 2, 3, 4, 5, 6))
COMMA_JOIN = (
    "SELECT 1 FROM a a, b b, c c WHERE a.x = b.x(+) AND c.y = a.y AND b.z = c.z"
)
SQL_WITH_UNKNOWN_NAMES = (
    "SELECT util.calc(MONTHLY_SHARE(a, 1)), ENUM_LABEL(b, 4) FROM ${NOBODY}.t -- ${OLD}"
)


@pytest.fixture(scope="module")
def translations(spark, tmp_path_factory):
    statements = [
        *EXPECTED_RESULTS,
        *EXPECTED_WARNINGS,
        SQL_WITH_UNKNOWN_NAMES,
        COMMA_JOIN,
    ]
    files = etl_files({"e/all.kjb": job(*statements)})
    extracts_dir = write_extracts(
        tmp_path_factory.mktemp("sql"), etl_files=files, registry_entries=REGISTRY
    )
    spark.range(2).createOrReplaceTempView("two")
    spark.range(3).createOrReplaceTempView("three")
    spark.createDataFrame(
        [(RUN_STARTED_AT,)], "at_dt timestamp_ntz"
    ).createOrReplaceTempView("times")
    deploy_built_ins(spark)
    for function in PRESERVED_FUNCTIONS:
        function.deploy(spark)
    return {
        statements[row.step_no - 1]: row
        for row in conversion.migration_translate_sql(spark, extracts_dir).collect()
    }


@pytest.mark.parametrize("legacy", EXPECTED_RESULTS, ids=lambda sql: sql[:70])
def test_translation_preserves_semantics(spark, translations, legacy):
    assert translations[legacy].status == "translated"
    result = spark.sql(translations[legacy].translated_sql, RUN.parameters)
    assert_rows_equal(result.collect(), EXPECTED_RESULTS[legacy])


@pytest.mark.parametrize("legacy", EXPECTED_WARNINGS)
def test_unsupported_sql_is_flagged_for_review(translations, legacy):
    translation = translations[legacy]
    assert (translation.status, translation.review_reasons) == (
        "needs_review",
        [EXPECTED_WARNINGS[legacy]],
    )


def test_join_conditions_move_to_on_clauses(translations):
    assert translations[COMMA_JOIN].translated_sql.splitlines() == [
        "SELECT 1 FROM a a",
        "JOIN c c ON c.y = a.y",
        "LEFT JOIN b b ON a.x = b.x",
        "WHERE b.z = c.z",
    ]


def test_custom_and_unknown_functions_are_preserved_and_reported(translations):
    translation = translations[SQL_WITH_UNKNOWN_NAMES]
    assert "util.calc(MONTHLY_SHARE(a, 1))" in translation.translated_sql
    assert translation.preserved_functions == ["MONTHLY_SHARE"]
    assert translation.functions_to_deploy == ["ENUM_LABEL", "MONTHLY_SHARE"]
    assert translation.unknown_functions == ["CALC"]
    assert (translation.status, translation.open_variables) == ("blocked", ["NOBODY"])


def test_spark_parses_all_unblocked_sample_translations(spark):
    parser = spark._jsparkSession.sessionState().sqlParser()
    rows = conversion.migration_translate_sql(spark, sample_dir("sf0.01")).collect()
    unblocked_statements = [
        row.translated_sql for row in rows if row.status != "blocked"
    ]
    assert len(unblocked_statements) > 0.9 * len(rows)
    for sql in unblocked_statements:
        parser.parsePlan(sql)


def test_every_planned_model_is_generated_with_valid_documentation(spark, data_dir):
    plan = conversion.migration_generation_plan(spark, data_dir)
    models = conversion.migration_generate_models(spark, data_dir)
    assert_rows_equal(
        models.select(*plan.columns[:3]),
        plan.filter("action = 'create'").drop("action"),
    )
    for model in models.collect():
        (properties,) = yaml.safe_load(model.properties_yaml)["models"]
        tests = [
            test
            for column in properties["columns"] or ()
            for test in column.get("tests", ())
        ]
        assert (properties["description"], len(tests)) == (
            model.description,
            len(model.tests),
        )
        assert (model.body and model.tests) or model.review_reasons


LEGACY_ENTITY = {
    "sales/adq_sales.ktr": transformation(
        step(
            "SELECT s.sale_id, s.shop_id, NVL(s.amount, 0) AS amount, s.sold_dt\n"
            "FROM ${SRC_A_SCHEMA}.sales s WHERE s.language = ${FILTER_LANGUAGE}"
            " AND s.sold_dt <= ${LOAD_UNTIL_DATE} -- ${GOLD_SCHEMA}.D_OLD"
        ),
        step(kind="FilterRows"),
        step(table="STG_SALES", kind="TableOutput"),
    ),
    "sales/mas_shops.kjb": job(
        "TRUNCATE TABLE ${SILVER_SCHEMA}.MAS_SHOPS",
        "INSERT INTO ${SILVER_SCHEMA}.MAS_SHOPS (shop_key, title)\n"
        "WITH stg_own AS (SELECT DISTINCT shop_id FROM STG_SALES)\n"
        "SELECT shop_id, 'shop: {' || shop_id FROM stg_own WHERE shop_id > 0;",
    ),
    "sales/d_shop.kjb": job(
        "MERGE INTO ${GOLD_SCHEMA}.D_SHOP d USING (SELECT m.title, m.shop_key FROM MAS_SHOPS m) s\n"
        "ON (d.shop_key = s.shop_key) WHEN MATCHED THEN UPDATE SET d.title = s.title"
    ),
    "sales/f_sales.ktr": transformation(
        step(
            "SELECT s.sale_id, s.shop_id, d.title, s.amount, '${RUN_ID}' AS run_id\n"
            "FROM ${SILVER_SCHEMA}.STG_SALES s, ${GOLD_SCHEMA}.D_SHOP d\n"
            "WHERE s.shop_id = d.shop_key(+) AND s.sold_dt >= ${LOAD_FROM_DATE} AND ${DELTA_FILTER}"
        ),
    ),
    "sales/d_existing.ktr": transformation(step("SELECT 1 AS id FROM DUAL")),
    "sales/d_idle.ktr": transformation(),
    "shops/d_shop.ktr": transformation(step("SELECT 1 AS id FROM DUAL")),
}


@pytest.fixture(scope="module")
def generated(spark, tmp_path_factory):
    """Return the models generated from LEGACY_ENTITY, keyed by name, and their output directory."""
    base_dir = tmp_path_factory.mktemp("entity")
    extracts_dir = write_extracts(
        base_dir / "estate",
        etl_files=etl_files(LEGACY_ENTITY),
        registry_entries=REGISTRY,
        repo_nodes=[("d_existing", "prod", "model")],
        catalog_columns=[("D_SHOP", "gold", "TITLE", 1, "VARCHAR(20)")],
    )
    models = conversion.migration_generate_models(
        spark, extracts_dir, models_dir=str(base_dir / "models")
    )
    return {model.model_name: model for model in models.collect()}, str(
        base_dir / "models"
    )


def test_generated_models_have_expected_metadata(generated):
    models, _ = generated
    configs = [(name, m.materialization, m.unique_key) for name, m in models.items()]
    assert sorted(configs) == [
        ("d_idle", "table", None),
        ("d_shop", "table", "shop_key"),
        ("f_sales", "incremental", "sale_id"),
        ("mas_shops", "table", "shop_key"),
        ("stg_sales", "view", "sale_id"),
    ]
    review_reasons = {
        name: m.review_reasons for name, m in models.items() if m.review_reasons
    }
    assert review_reasons == {"d_idle": ["no_key", "no_query"]}
    assert models["stg_sales"].manual_steps == ["FilterRows"]
    assert models["d_shop"].columns == [("title", "VARCHAR(20)"), ("shop_key", None)]


def test_generated_models_run_full_then_incremental_load(spark, tmp_path, generated):
    warehouse, (_, models_dir) = Warehouse(spark, str(tmp_path)), generated
    schema = "sale_id int, shop_id int, amount int, sold_dt date, language int"
    old_date = date(2024, 1, 1)
    new_date = date(2024, 2, 1)
    first_batch = [
        (1, 5, None, old_date, 10),
        (2, 0, 3, new_date, 10),
        (3, 5, 9, new_date, 4),
    ]
    second_batch = [(4, 5, 1, old_date, 10), (5, 5, 2, new_date, 10)]
    for run_id, rows in {"first": first_batch, "second": second_batch}.items():
        warehouse.bronze_table("SRC_A_SALES").append(
            spark.createDataFrame(rows, schema)
        )
        variables = [f"run_id={run_id}", f"load_from_date={new_date}"]
        report = run_sql_project(
            spark, models_dir, warehouse.root, "sales", variables=variables
        )
    assert_rows_equal(
        warehouse.ref("f_sales"),
        [
            (1, 5, "shop: {5", 0, "first"),
            (2, 0, None, 3, "first"),
            (5, 5, "shop: {5", 2, "second"),
        ],
    )
    assert report.filter("status = 'pass'").count() == 8
    assert_rows_equal(
        report.filter("status <> 'pass'"),
        [("f_sales", "relationships", "shop_id", 3, 1, "fail")],
    )


def test_migration_run_reports_outcome_per_entity(spark, tmp_path):
    def make_transformation(table, *extra_steps):
        return transformation(step(f"SELECT t.id FROM {table} t"), *extra_steps)

    files = {
        "clean/adq_a.ktr": make_transformation("${SRC_A_SCHEMA}.T"),
        "manual/adq_b.ktr": make_transformation(
            "${SRC_A_SCHEMA}.T", step(kind="Calculator")
        ),
        "dangling/mas_c.ktr": make_transformation("STG_NOWHERE"),
        "broken/adq_d.ktr": "<transformation>",
        "done/d_e.ktr": make_transformation("STG_A"),
        "undeclared/adq_f.ktr": make_transformation("${SRC_A_SCHEMA}.U"),
        "column/adq_g.ktr": transformation(
            step("SELECT t.id, t.gone FROM ${SRC_A_SCHEMA}.T t")
        ),
        "function/adq_h.ktr": transformation(
            step("SELECT 1 AS id, MONTHLY_SHARE(1, 2) AS share")
        ),
    }
    extracts_dir = write_extracts(
        tmp_path,
        etl_files=etl_files(files),
        registry_entries=REGISTRY,
        repo_nodes=[("SRC_A_T", "prod", "source"), ("d_e", "prod", "model")],
        catalog_columns=[
            ("SRC_A_T", "bronze", "ID", 1),
            ("SRC_A_U", "bronze", "ID", 1),
        ],
    )
    assert_rows_equal(
        conversion.migration_run(spark, extracts_dir),
        [
            ("clean", 1, 0, 0, "ready_to_merge"),
            ("manual", 1, 1, 0, "needs_review"),
            ("dangling", 1, 0, 1, "failed_validation"),
            ("broken", 0, 0, 0, "blocked"),
            ("done", 0, 0, 0, "nothing_to_create"),
            ("undeclared", 1, 0, 0, "ready_to_merge"),
            ("column", 1, 0, 1, "failed_validation"),
            ("function", 1, 0, 1, "failed_validation"),
        ],
    )


def test_sample_migration_declares_sources_and_rejects_invalid_models(spark, tmp_path):
    extracts_dir = sample_dir("sf0.1")
    outcomes = conversion.migration_run(spark, extracts_dir, str(tmp_path), run_id="r")
    warehouse = Warehouse(spark, str(tmp_path))
    models, problems = (
        warehouse.report(f"migrations/r/all-entities/{stage}", "parquet").read()
        for stage in ("models", "model_problems")
    )
    problem_types = {row.problem for row in problems.collect()}
    assert {
        "missing_column",
        "undefined_function",
    } <= problem_types and "undeclared_source" not in problem_types
    ready_entities = outcomes.filter("outcome = 'ready_to_merge'")
    missing_columns = definitions.missing_columns(spark, extracts_dir).filter(
        "problem = 'missing'"
    )
    assert not ready_entities.isEmpty()
    assert (
        models.join(missing_columns, "file_path", "semi")
        .join(ready_entities, "entity")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "tag", ["{{ var('unset') }}", "${OPEN}", "{{ this }}", "{% for %}"]
)
def test_sql_model_rejects_unresolved_placeholders(spark, tag):
    with pytest.raises(ConfigurationError, match="nothing to put"):
        sql_model("d_a", f"SELECT {tag}").build({}, RunContext(), None)


def test_variables_are_bound_as_parameters_and_fall_back_to_defaults(spark):
    model = sql_model(
        "d_a", "SELECT {{ var('a', 1) }} AS a, {{ var('b', 2) }} AS b, '{x}' AS c"
    )
    df = model.build({}, RunContext(variables={"a": "' OR 1"}), None)
    assert_rows_equal(df, [("' OR 1", 2, "{x}")])


def test_file_export_rejects_path_traversal(spark, tmp_path):
    files = spark.createDataFrame([("gold/../../outside.sql", "x")], ["path", "text"])
    with pytest.raises(Exception, match="would leave"):
        write_text_files(files, str(tmp_path / "models"))
    assert not (tmp_path / "outside.sql").exists()
