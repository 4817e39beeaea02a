"""Models written as templated SQL, such as those generated by the migration.

Only a subset of template tags is supported: ``ref``, ``source``, ``this``, ``var``, a ``config``
line and ``is_incremental`` blocks. Spark parses the surrounding SQL.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tierhouse.errors import ConfigurationError
from tierhouse.functions.templates import REF, SOURCE, TEMPLATE_COMMENT
from tierhouse.plans.context import RunContext
from tierhouse.plans.model import Model

_CONFIG_PATTERN = r"(?s)\{\{\s*(config\s*\(.*?\))\s*\}\}"
_CONFIG_KEYS = ("materialized", "unique_key", "partition_by", "tags")
_THIS_PATTERN = r"\{\{\s*this\s*\}\}"
_VAR_PATTERN = r"""\{\{\s*var\s*\(\s*(['"])(\w+)\1\s*(?:,(.+))?\)\s*\}\}"""
_IF_INCREMENTAL_PATTERN = r"(?s)\{%\s*if\s+is_incremental\(\)\s*%\}(.*?)(?:\{%\s*else\s*%\}(.*?))?\{%\s*endif\s*%\}"
_TAG_PATTERN = r"(?s)(\{\{.*?\}\}|\{%.*?%\}|\$\{[\w.]+\})"


def sql_model(name: str, template: str, **settings: object) -> Model:
    """Create a model from a SQL template. ``settings`` override its ``config`` values."""
    template = re.sub(TEMPLATE_COMMENT, r" \1", template)
    settings = {**_parse_config(template), **settings}
    template = re.sub(_CONFIG_PATTERN, "", template)
    inputs = [
        table for pattern in (REF, SOURCE) for _, table in re.findall(pattern, template)
    ]

    def build(tables: Mapping[str, DataFrame], run: RunContext, this: DataFrame | None):
        sql = re.sub(
            _IF_INCREMENTAL_PATTERN, r"\2" if this is None else r"\1", template
        )
        query, dfs, sql_args = _bind_parameters(
            name, sql, {**tables, "this": this}, run.parameters
        )
        spark = next(iter(dfs.values())).sparkSession if dfs else SparkSession.active()
        return spark.sql(query if dfs else query.format(), sql_args, **dfs)

    return Model(name, list(dict.fromkeys(inputs)), build, **settings)


def _parse_config(template: str) -> dict[str, object]:
    match = re.search(_CONFIG_PATTERN, template)
    keywords = ast.parse(match[1], mode="eval").body.keywords if match else []
    config = {keyword.arg: ast.literal_eval(keyword.value) for keyword in keywords}
    for key in ("tags", "unique_key"):
        if isinstance(config.get(key), str):
            config[key] = [config[key]]
    return {key: config[key] for key in _CONFIG_KEYS if key in config}


def _bind_parameters(
    model: str,
    template: str,
    tables: Mapping[str, DataFrame | None],
    variables: Mapping[str, object],
) -> tuple[str, dict[str, DataFrame], dict[str, object]]:
    """Replace tags with ``spark.sql`` placeholders, so values are bound instead of interpolated."""
    parts = re.split(_TAG_PATTERN, template)
    dfs = {}
    sql_args = {}
    parts[::2] = [sql.replace("{", "{{").replace("}", "}}") for sql in parts[::2]]
    for position in range(1, len(parts), 2):
        tag = parts[position]
        table, (name, default) = _parse_table_tag(tag), _parse_var_tag(tag)
        if tables.get(table) is not None:
            dfs[f"table_{table}"] = tables[table]
            parts[position] = f"{{table_{table}}}"
        elif name in variables or default:
            sql_args[name] = (
                variables[name] if name in variables else ast.literal_eval(default)
            )
            parts[position] = f":{name}"
        else:
            raise ConfigurationError(f"{model}: nothing to put in place of {tag}")
    return "".join(parts), dfs, sql_args


def _parse_table_tag(tag: str) -> str | None:
    if re.fullmatch(_THIS_PATTERN, tag):
        return "this"
    match = re.fullmatch(REF, tag) or re.fullmatch(SOURCE, tag)
    return match[2] if match else None


def _parse_var_tag(tag: str) -> tuple[str | None, str | None]:
    """Return the variable name and unparsed default value from a ``var`` tag."""
    match = re.fullmatch(_VAR_PATTERN, tag)
    return (match[2], match[3]) if match else (None, None)
