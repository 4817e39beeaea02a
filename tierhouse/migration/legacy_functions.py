"""SQL UDFs called by translated code: legacy built-ins and the estate's custom functions."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    forall,
    format_string,
    lit,
    regexp_replace,
    when,
)

from tierhouse.functions import dialect
from tierhouse.functions.masking import unmask_sql
from tierhouse.migration.translate import with_translation
from tierhouse.operators.sql_functions import SqlFunction
from tierhouse.plans.context import RunContext
from tierhouse.sources.landed_rows import spark_type

log = logging.getLogger(__name__)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_EXACT_DECIMAL_SCALE = 6

BUILT_INS = (
    SqlFunction(
        "LEGACY_DAYS",
        "moment TIMESTAMP_NTZ",
        "DECIMAL(20, 12)",
        f"CAST(TIMESTAMPDIFF(SECOND, {_EPOCH}, moment) AS DECIMAL(20, 7)) / 86400",
    ),
    SqlFunction(
        "LEGACY_DATE",
        "day_number DECIMAL(20, 12)",
        "TIMESTAMP_NTZ",
        f"{_EPOCH} + MAKE_DT_INTERVAL(0, 0, 0, ROUND(day_number * 86400))",
    ),
    SqlFunction(
        "LEGACY_LAST_DAY",
        "moment TIMESTAMP_NTZ",
        "TIMESTAMP_NTZ",
        "moment + (LAST_DAY(DATE(moment)) - DATE(moment))",
    ),
    SqlFunction(
        "LEGACY_ADD_MONTHS",
        "moment TIMESTAMP_NTZ, month_count INT",
        "TIMESTAMP_NTZ",
        """IF(DATE(moment) = LAST_DAY(DATE(moment)),
              moment + INTERVAL 1 DAY + MAKE_YM_INTERVAL(0, month_count) - INTERVAL 1 DAY,
              moment + MAKE_YM_INTERVAL(0, month_count))""",
    ),
    SqlFunction(
        "LEGACY_TRUNC",
        "moment TIMESTAMP_NTZ, unit STRING DEFAULT 'DD'",
        "TIMESTAMP_NTZ",
        """CASE UPPER(unit)
             WHEN 'MI' THEN moment - MAKE_DT_INTERVAL(0, 0, 0, EXTRACT(SECOND FROM moment))
             WHEN 'HH' THEN TO_TIMESTAMP_NTZ(DATE(moment)) + MAKE_DT_INTERVAL(0, HOUR(moment))
             WHEN 'HH24' THEN TO_TIMESTAMP_NTZ(DATE(moment)) + MAKE_DT_INTERVAL(0, HOUR(moment))
             WHEN 'DD' THEN DATE(moment)
             WHEN 'IW' THEN TRUNC(DATE(moment), 'WEEK')
             WHEN 'Q' THEN TRUNC(DATE(moment), 'QUARTER')
             ELSE TRUNC(DATE(moment), unit)
           END""",
    ),
    SqlFunction(
        "LEGACY_SUBSTR",
        "whole STRING, place INT, width INT DEFAULT 2147483647",
        "STRING",
        "CASE WHEN place >= -LENGTH(whole) THEN NULLIF(SUBSTR(whole, place, width), '') END",
    ),
    SqlFunction(
        "LEGACY_INITCAP",
        "whole STRING",
        "STRING",
        r"""ARRAY_JOIN(TRANSFORM(SPLIT(whole, '(?<=[^\\p{L}\\p{N}])'),
                                 word -> UPPER(LEFT(word, 1)) || LOWER(SUBSTR(word, 2))), '')""",
    ),
    SqlFunction(
        "LEGACY_TO_CHAR",
        "written STRING, type_name STRING",
        "STRING",
        r"""IF(type_name LIKE 'decimal%',
               REGEXP_REPLACE(written, '\\.0+$|(\\.[0-9]*[1-9])0+$', '$1'), written)""",
    ),
)


def deploy_built_ins(spark: SparkSession) -> None:
    """Register the ``LEGACY_`` functions in this session."""
    for function in BUILT_INS:
        function.deploy(spark)


def filter_complete_functions(definitions: DataFrame) -> DataFrame:
    """Drop custom function definitions that have a null column, parameter name or type."""
    params_complete = forall(
        "parameters", lambda p: p["name"].isNotNull() & p["data_type"].isNotNull()
    )
    return definitions.dropna().filter(params_complete)


def deploy_custom_functions(definitions: DataFrame, run: RunContext) -> list[str]:
    """Translate and deploy the estate's functions, returning the names of those deployed.

    The tables they read must already be registered in the session. Functions may call each other,
    so failed deployments are retried until a pass makes no progress.
    """
    pending = list(_translate_functions(filter_complete_functions(definitions), run))
    deployed = []
    while pending:
        errors = {}
        for function in pending:
            try:
                function.deploy(definitions.sparkSession)
                deployed.append(function.name)
            except AnalysisException as error:
                errors[function] = error
        if len(errors) == len(pending):
            for function, error in errors.items():
                log.warning(
                    "%s cannot be deployed: %s", function.name, error.getCondition()
                )
            break
        pending = list(errors)
    return deployed


def _translate_functions(
    definitions: DataFrame, run: RunContext
) -> Iterator[SqlFunction]:
    """Translate each function to Spark SQL. Arguments are not rounded to their declared scale."""

    def cast_date_parameter(body: Column, parameter: Column) -> Column:
        pattern = format_string(r"(?i)(?<![\w.'])\Q%s\E(?![\w'])", parameter["name"])
        body_with_casts = regexp_replace(body, pattern, lit("CAST($0 AS DATE)"))
        return when(parameter["data_type"] == "DATE", body_with_casts).otherwise(body)

    def to_spark_type(legacy_type: str) -> str:
        return spark_type(legacy_type, _EXACT_DECIMAL_SCALE) or legacy_type

    legacy_sql = aggregate("parameters", col("body"), cast_date_parameter)
    sql = unmask_sql("code", "pieces", dialect.converted)
    functions = with_translation(definitions, legacy_sql).select(
        *definitions.drop("body").columns, sql
    )
    for name, parameters, return_type, body in functions.toLocalIterator():
        signature = ", ".join(
            f"{param} {to_spark_type(dtype)}" for param, dtype in parameters
        )
        body = body.replace(f":{dialect.RUN_START_PARAM}", f"'{run.started_at}'")
        yield SqlFunction(name, signature, to_spark_type(return_type), body)
