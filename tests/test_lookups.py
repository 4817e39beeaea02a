"""Tests for language fallback in code label lookups."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from tests.support.compare import assert_rows_equal
from tierhouse.operators.lookups import CodeTables, decode

EXPECTED_LABELS = {
    4: ["en1", "root2", "d3", "root4", "", None],
    10: ["es1", "d2", "d3", "d4", "", None],
    99: ["d1", "d2", "x3", "d4", "d5", None],
}


@pytest.fixture(scope="module")
def tables(spark):
    codes = [(key, "g", f"d{key}", 100 + key) for key in range(1, 6)] + [
        (6, "g", None, None)
    ]
    strings = [
        *[
            (101, 4, "en1"),
            (101, 1, "root1"),
            (101, 10, "es1"),
            (102, 1, "root2"),
            (103, 99, "x3"),
        ],
        *[(104, 4, None), (104, 1, "root4"), (105, 4, "")],
    ]
    return CodeTables(
        spark.createDataFrame(
            codes, "enum_id long, enum_group string, description string, text_id long"
        ),
        spark.createDataFrame(
            strings, "text_id long, language_id long, translated_text string"
        ),
        spark.createDataFrame(
            [(1, None), (4, 1), (10, 4)], "language_id long, parent_language_id long"
        ),
    )


@pytest.mark.parametrize("language", EXPECTED_LABELS)
def test_fallback_uses_only_direct_parent_and_preserves_empty_strings(tables, language):
    expected = list(enumerate(EXPECTED_LABELS[language], start=1))
    assert_rows_equal(tables.translations(language), expected)
    assert_rows_equal(tables.labels(language).select("enum_id", "label"), expected)


def test_sql_function_matches_lookup(spark, tables):
    expected = [
        (code, language, label)
        for language, labels in EXPECTED_LABELS.items()
        for code, label in enumerate([*labels, None], start=1)
    ] + [(1, None, "d1"), (None, 4, None)]
    input_df = spark.createDataFrame(expected, "code long, language long, label string")
    tables.deploy_label_function()
    assert_rows_equal(
        input_df.selectExpr("code", "language", "enum_label(code, language)"), expected
    )


def test_duplicate_lookup_key_fans_out_translations_but_not_labels(spark, tables):
    duplicate_df = spark.createDataFrame([(101, 4, "again")], tables.strings.schema)
    tables_with_duplicate = replace(tables, strings=tables.strings.union(duplicate_df))
    input_df = spark.createDataFrame([(1,), (7,), (None,)], "code long")
    unmatched_rows = [(7, None), (None, None)]
    decoded_df = decode(
        input_df, tables_with_duplicate.translations(), {"code": "label"}
    )
    assert_rows_equal(decoded_df, [(1, "en1"), (1, "again"), *unmatched_rows])
    assert_rows_equal(
        decode(input_df, tables_with_duplicate.labels(), {"code": "label"}),
        [(1, "again"), *unmatched_rows],
    )


def test_undeployed_function_raises_analysis_exception(spark):
    with pytest.raises(AnalysisException, match="UNRESOLVED_ROUTINE"):
        spark.newSession().sql("SELECT MONTHLY_SHARE(1, 2)")
