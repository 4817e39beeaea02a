"""Compute the expected output of the sample staging files without Spark or the translator.

DuckDB runs each file's original SQL, with the legacy functions used by the samples defined as
macros. Row steps are then applied to Python lists using exact decimal arithmetic.
"""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa

from tests.support.brute_force import VARIABLE, WORD, BruteForce
from tests.support.compare import connect_duckdb, read_records

DECIMAL_CONTEXT = Context(prec=80, rounding=ROUND_HALF_UP)
ROW_STEPS = {"FilterRows", "Calculator", "SelectValues", "Unique"}
OTHER_STEPS = set(
    "SortRows TableInput TableOutput InsertUpdate SPECIAL TRANS SQL SUCCESS".split()
)
REQUIRED_STEP_FIELDS = {
    **dict.fromkeys(["not_null", "drop", "unique"], ("field_a",)),
    **dict.fromkeys(["copy", "rename"], ("field_a", "result_field")),
    **dict.fromkeys(["add", "multiply"], ("field_a", "field_b", "result_field")),
    "at_least": ("field_a", "threshold"),
}
OUTER_JOIN = r"(?i), (\w+ \w+)\s+WHERE (\S+ = \S+)\(\+\)"
TRANSLATION_SUBQUERY = (
    "(SELECT min(translated_text) FROM enum_strings JOIN enum_codes USING (text_id)"
)
MACROS = {
    "nvl(a, b)": "coalesce(a, b)",
    "nvl2(a, b, c)": "if(a IS NULL, c, b)",
    "greatest(a, b)": "CASE WHEN a >= b THEN a WHEN a < b THEN b END",
    "least(a, b)": "CASE WHEN a <= b THEN a WHEN a > b THEN b END",
    "decode(x, a, b, c, d, e)": "CASE x WHEN a THEN b WHEN c THEN d ELSE e END",
    "to_number(x)": "x",
    "trunc(d)": "date_trunc('day', d)::TIMESTAMP",
    "last_day(d)": "last_day(d) + d::TIME",
    "add_months(d, n)": "if(d::DATE = last_day(d), my_last_day(d+to_months(n)), d+to_months(n))",
    "to_char(d, f)": "strftime(d, '%Y%m%d')",
    "to_date(t, f)": "strptime(t, '%Y%m%d_%H%M%S')",
    "trim(t)": "nullif(trim(t, ' '), '')",
    "tidy_text(t)": "my_trim(replace(replace(t, '_', ' '), '*', ' '))",
    "fiscal_period(d)": "strftime(d, '%Y') || '-Q' || quarter(d)",
    "net_of_fee(a, f)": "my_greatest(a - coalesce(f, 0), 0)",
    "monthly_share(a, m)": "sign(a) * (((abs(a) * 200)::DECIMAL(30,6) * 1000000 + m * 1000000)"
    "::HUGEINT // (2000000 * m))::DECIMAL(30,0) * 0.01",
    "fx_convert(a, c)": "round(a::DECIMAL(30,6) * "
    "(SELECT max(rate) FROM exchange_rates WHERE currency = upper(c)), 2)",
    "enum_label(c, l)": f"""coalesce(
        {TRANSLATION_SUBQUERY} WHERE enum_id = c AND language_id = l),
        {TRANSLATION_SUBQUERY} WHERE enum_id = c AND language_id =
            (SELECT parent_language_id FROM enum_languages p WHERE p.language_id = l)),
        (SELECT description FROM enum_codes WHERE enum_id = c))""",
}
PYTHON_UDFS = {
    "upper": lambda text: text.upper(),
    "initcap": lambda text: re.sub(
        r"[^\W_]+", lambda m: m[0][0].upper() + m[0][1:].lower(), text
    ),
}


def to_duckdb_type(data_type):
    if (data_type or "").startswith(("NUMBER", "VARCHAR", "BOOLEAN")):
        return data_type.replace("NUMBER", "DECIMAL")
    return {"FLOAT": "DECIMAL(24,6)", "DATE": "TIMESTAMP"}.get(data_type)


class LegacyRun:
    """Reference implementation that executes the runnable staging files in a dataset."""

    def __init__(self, data_dir):
        self.estate = BruteForce(data_dir)
        self.db = connect_duckdb(data_dir)
        self.entries = {
            e["entry_name"]: e for e in read_records(data_dir, "registry_entries")
        }
        settings = read_records(data_dir, "step_settings")
        self.settings = {(s["file_path"], s["step_no"]): s for s in settings}
        bodies = read_records(data_dir, "function_bodies")
        self.defined = {f["function_name"] for f in bodies if None not in f.values()}
        self.defined |= {
            n for n in self.entries if self._kind(n) in ("standard", "expanded")
        }
        self.rows = defaultdict(list)
        self.types = defaultdict(dict)
        for row in read_records(data_dir, "bronze_rows"):
            cells = {
                c["column_name"]: c["cell_text"] or None
                for c in reversed(row["cells"] or [])
            }
            self.rows[row["table_name"]].append(cells)
        for table, column, data_type in self.db.sql(
            "SELECT table_name, column_name, min(data_type) FROM catalog_columns "
            "WHERE layer = 'bronze' GROUP BY ALL ORDER BY ALL"
        ).fetchall():
            self.types[table][column] = to_duckdb_type(data_type)
        for name, function in PYTHON_UDFS.items():
            self.db.create_function(f"my_{name}", function, ["VARCHAR"], "VARCHAR")
        for signature, body in MACROS.items():
            self.db.execute(f"CREATE MACRO my_{signature} AS {body}")

    def cells(self):
        """Yield the output of each runnable file in long format, one record per cell."""
        files_by_model = {}
        for file in sorted(self.estate.files, key=lambda file: file.file_path):
            stem = file.file_path.rpartition("/")[2].rpartition(".")[0].lower()
            if file.is_sound and stem.startswith("adq_"):
                files_by_model.setdefault("stg_" + stem[4:], file)
        for model, file in files_by_model.items():
            if self._needs_no_person(model, file) and (sql := self._query(file)):
                for row in self._loaded(file, sql):
                    for name, value in row.items():
                        yield model, row.get("ROW_KEY"), name, *_split_by_type(value)

    def _kind(self, name):
        return self.entries.get(name, {}).get("kind")

    def _needs_no_person(self, model, file):
        tokens = {
            token for step in file.steps for token in WORD.findall(step.code.upper())
        }
        for step in file.steps:
            config = self.settings.get((file.file_path, step.number), {})
            required = REQUIRED_STEP_FIELDS.get(config.get("operation"), ())
            fields = {
                str(config[name]).upper()
                for name in required
                if name.startswith("field")
            }
            is_configured = (
                required and None not in map(config.get, required) and fields <= tokens
            )
            kind = step.values[1]
            calls = set(map(step.text, step.calls(self.estate.prefixes)))
            if not (kind in OTHER_STEPS or (kind in ROW_STEPS and is_configured)):
                return False
            if (step.table or model).lower() != model or calls - self.defined:
                return False
        return set(file.variables) <= self.entries.keys()

    def _query(self, file):
        """Create a view of each source table's referenced columns and return the DuckDB query."""
        sql_steps = [step for step in file.steps if step.sql]
        if len(sql_steps) != 1:
            return None
        step, sql = sql_steps[0], sql_steps[0].sql
        for position, (_, variable, name) in step.mentions(
            self.estate.prefixes
        ).items():
            table = f"{self.entries.get(variable, {}).get('mapped_value')}_{name}"
            if table not in self.rows or table not in self.types:
                return None
            alias, types = step.text(position + 1), self.types[table]
            column_data = {"n": range(len(self.rows[table]))}
            casts = ["n"]
            for identifier in set(
                re.findall(rf'(?i)\b{alias}\.("\w+"|\w+)', step.code)
            ):
                col_name = (
                    identifier.strip('"') if '"' in identifier else identifier.upper()
                )
                candidates = [
                    column for column in types if column.upper() == col_name.upper()
                ]
                source_col = (
                    col_name if col_name in types else min(candidates, default=None)
                )
                if not types.get(source_col):
                    return None
                if col_name.upper() not in column_data:
                    column_data[col_name.upper()] = [
                        row.get(source_col) for row in self.rows[table]
                    ]
                    casts.append(
                        f'TRY_CAST("{col_name}"::VARCHAR AS {types[source_col]}) AS "{col_name}"'
                    )
            self.db.from_arrow(pa.table(column_data)).select(
                ", ".join(casts)
            ).create_view(name)
        sql = re.sub(r"(\S+ [<>]= )?\$\{(LOAD_\w+|DELTA_FILTER)\}", "TRUE", sql)
        values = {"RUN_ID": "run-0001", "RUN_STAMP": "20240203_040506"}
        values = {
            name: entry["mapped_value"] for name, entry in self.entries.items()
        } | values
        if None in map(values.get, VARIABLE.findall(sql)):
            return None
        sql = VARIABLE.sub(
            lambda match: values[match[1]], re.sub(r"\$\{\w+\}\.", "", sql)
        )
        sql = re.sub(OUTER_JOIN, r" LEFT JOIN \1 ON \2 WHERE 1", sql)
        sql = re.sub(r"(?i)\bSYSDATE\b", "TIMESTAMP '2024-02-03 04:05:06'", sql)
        sql = re.sub(r"(\S+) \|\| ('.*') \|\| (\S+)", r"concat(\1, \2, \3)", sql)
        name_pattern = "|".join(
            signature.partition("(")[0] for signature in (*MACROS, *PYTHON_UDFS)
        )
        sql = re.sub(rf"(?i)\b(?:DWH\.SILVER\.)?({name_pattern})\(", r"my_\1(", sql)
        return sql.replace(" / 100", " * 0.01")

    def _loaded(self, file, sql):
        result = self.db.execute(sql)
        column_names = [column[0].upper() for column in result.description]
        rows = [
            _deduplicate_fields(zip(column_names, row)) for row in result.fetchall()
        ]
        for step in file.steps:
            if step.values[1] in ROW_STEPS:
                rows = _apply_step(rows, self.settings[file.file_path, step.number])
        return rows


def _deduplicate_fields(fields):
    row = {}
    for name, value in fields:
        row.setdefault(name, value)
    return row


def _apply_step(rows, config):
    a, b, target = (
        str(config[name]).upper() for name in ("field_a", "field_b", "result_field")
    )
    match config["operation"]:
        case "not_null":
            return [row for row in rows if row[a] is not None]
        case "at_least":
            return [
                row
                for row in rows
                if row[a] is not None and row[a] >= config["threshold"]
            ]
        case "drop":
            return [{name: row[name] for name in row if name != a} for row in rows]
        case "rename":
            return [
                _deduplicate_fields((target if n == a else n, r[n]) for n in r)
                for r in rows
            ]
        case "unique":
            sorted_rows = sorted(
                rows, key=lambda row: [(v is not None, v) for v in row.values()]
            )
            return list({row[a]: row for row in sorted_rows}.values())
        case "copy":
            results = [row[a] for row in rows]
        case operation:
            pairs = [(row[a], row[b]) for row in rows]
            results = [
                None if None in pair else getattr(DECIMAL_CONTEXT, operation)(*pair)
                for pair in pairs
            ]
    return [
        _deduplicate_fields([*row.items(), (target, result)])
        for row, result in zip(rows, results)
    ]


def _split_by_type(value):
    if isinstance(value, bool):
        return None, None, str(value).lower()
    if isinstance(value, (int, Decimal)):
        return DECIMAL_CONTEXT.quantize(Decimal(value), Decimal("1e-6")), None, None
    return (None, value, None) if isinstance(value, datetime) else (None, None, value)
