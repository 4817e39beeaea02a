"""Unit tests for column expressions."""

import time
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat_ws, lit, repeat

from tierhouse.functions import naming, sql_text, templates
from tierhouse.functions.casts import strict_cast
from tierhouse.functions.dates import moment, safe_add_months
from tierhouse.functions.masking import (
    extract_masked_tokens,
    fold_constant,
    rewrite_bottom_up,
    mask_sql,
    unmask_sql,
)
from tierhouse.functions.text import replace_all, replace_known


@pytest.fixture
def value_of(spark):
    return lambda column: spark.range(1, numPartitions=1).select(column).first()[0]


@pytest.mark.parametrize(
    ("text", "data_type", "expected"),
    [
        ("-1.005", "decimal(18,2)", Decimal("-1.01")),
        ("1e3", "decimal(18,2)", None),
        ("9999999999999999.995", "decimal(18,2)", None),
        ("12\n", "int", None),
        ("2024-02-29", "date", date(2024, 2, 29)),
        ("2023-02-29", "date", None),
        ("2024", "date", None),
    ],
)
def test_strict_cast_accepts_only_canonical_format(value_of, text, data_type, expected):
    assert value_of(strict_cast(lit(text), data_type)) == expected


@pytest.mark.parametrize(
    ("months", "expected"), [(1, date(2024, 2, 29)), (2**31 - 1, None)]
)
def test_safe_add_months_clamps_to_month_end_and_returns_null_on_overflow(
    value_of, months, expected
):
    assert value_of(safe_add_months(moment(date(2024, 1, 31)), lit(months))) == expected


def test_strip_comments_and_literals_gives_precedence_to_first_delimiter(value_of):
    assert (
        value_of(sql_text.strip_comments_and_literals(lit("a'--'b--'\nc/*'*/d'open")))
        == "a b \nc d "
    )


def test_distinguishes_tables_from_ctes_and_function_calls(value_of):
    sql = lit(
        "WITH stg_own AS (SELECT f(x) FROM stg_a) INSERT INTO ${V}.t (a) "
        "SELECT util.g (b(+)) FROM stg_own JOIN stg_schema.t JOIN other; DELETE FROM stg_b"
    )
    assert value_of(sql_text.extract_tables(sql, ["STG_"])) == [
        ("read", None, "STG_A"),
        ("write", "V", "T"),
        ("write", None, "STG_B"),
    ]
    assert value_of(sql_text.extract_function_calls(sql, ["STG_"])) == ["F", "G"]


@pytest.mark.parametrize(
    "sql", ["a 'it''s' \"0\" /*1*/ '2' -- end", "'open", "/* open", "plain"]
)
def test_mask_and_unmask_round_trip(value_of, sql):
    assert (
        value_of(unmask_sql(mask_sql(lit(sql)), extract_masked_tokens(lit(sql)))) == sql
    )


def test_replace_known_inserts_literal_text_without_rescanning(value_of):
    assert (
        value_of(replace_known(lit("a b c"), "[a-c]", {"a": "$1 b", "b": ""}))
        == "$1 b  c"
    )


def test_extract_inputs_skips_template_comments_but_not_sql_comments(value_of):
    body = "{# {{ ref('a') }} #} -- {{ref(\"b\")}}\n{# {{ source('s', 'C') }} {{ ref('b') }}"
    assert value_of(templates.extract_inputs(lit(body))) == ["b", "C"]


@pytest.mark.parametrize(
    ("file_path", "model_path"),
    [
        ("e/ADQ_adq_a.b.KTR", "silver/silver_adq/stg_adq_a.b.sql"),
        ("d_e/mas_a.kjb", "silver/silver_mas/mas_a.sql"),
        ("e/f_a.ktr", "gold/f_a.sql"),
        ("d_e/stg_a.ktr", None),
    ],
)
def test_derives_model_name_and_path_from_file_name(value_of, file_path, model_path):
    model_name = naming.model_name(naming.file_stem(lit(file_path)))
    assert value_of(naming.model_path(model_name)) == model_path


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("ab-a", "a0b1-a2"),
        ("\x1fa\x1f$1b", "\x1fa0\x1f$1b1"),
        ("-", "-"),
        ("", ""),
        (None, None),
    ],
)
def test_replace_all_replaces_every_match_regardless_of_surrounding_text(
    value_of, text, expected
):
    numbered = replace_all(
        lit(text).cast("string"), "[ab]", lambda match, i: concat_ws("", match, i)
    )
    assert value_of(numbered) == expected


@pytest.mark.parametrize(
    "code", ["((a)(b))((c(d)))", "(a)((((((b))))))((((((c))))))(d)"]
)
def test_rewrite_bottom_up_folds_all_nesting_levels(value_of, code):
    assert value_of(rewrite_bottom_up(lit(code))) == fold_constant(code)


def test_rewrite_bottom_up_runs_one_pass_per_level_not_per_call(spark):
    num_calls = 200_000
    sql = repeat(lit("f(x), "), col("id").cast("int"))
    rewritten_df = spark.range(num_calls, num_calls + 1, numPartitions=1).select(
        rewrite_bottom_up(sql)
    )
    start_time = time.monotonic()
    is_folded = rewritten_df.first()[0] == f"f{fold_constant('(x)')}, " * num_calls
    assert is_folded and time.monotonic() - start_time < 30
