"""Small synthetic extracts covering edge cases. Some files are intentionally malformed."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.sources.extracts import CONTRACT_CODE_COLUMNS, SCHEMAS

MODIFIED = datetime(2024, 1, 1)


def write_extracts(output_dir: Path, **tables: list) -> str:
    """Write all extracts from dicts or tuples of leading columns. Omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_rows(path: Path, table: str, rows: list) -> None:
    """Write one Parquet file with an extract's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def step(
    sql=None, table=None, schema="${SILVER_SCHEMA}", kind="TableInput", tag="step"
) -> str:
    output = f"<schema>{schema}</schema><table>{table}</table>" if table else ""
    return f"<{tag}><name>s</name><type>{kind}</type><sql>{escape(sql or '')}</sql>{output}</{tag}>"


def transformation(*steps: str) -> str:
    return f"<transformation>{''.join(steps)}</transformation>"


def job(*statements: str) -> str:
    entries = "".join(step(sql, kind="SQL", tag="entry") for sql in statements)
    return f"<job><entries>{entries}</entries></job>"


def etl_files(contents: dict[str, str | None]) -> list[tuple]:
    return [
        (path, path.split("/")[0], MODIFIED, content)
        for path, content in contents.items()
    ]


_STANDARD_FUNCTIONS = """
    ABS ADD_MONTHS AVG CAST COALESCE COUNT DECODE EXTRACT GREATEST INITCAP INSTR LAST_DAY LEAST
    LENGTH LOWER LPAD MAX MIN MONTHS_BETWEEN NULLIF NVL NVL2 REPLACE ROUND ROW_NUMBER SUBSTR SUM
    TO_CHAR TO_DATE TO_NUMBER TRIM TRUNC UPPER
"""

REGISTRY = [
    ("SRC_A_SCHEMA", "variable", "external", "SRC_A", "bronze"),
    ("9B_SCHEMA", "variable", "external", "B9", "bronze"),
    ("BARE_SCHEMA", "variable", "external", None, None),
    (
        "SILVER_SCHEMA",
        "variable",
        "internal",
        "SILVER",
        "silver",
        ["STG_", "MAS_", None, "d_both"],
    ),
    ("GOLD_SCHEMA", "variable", "internal", "GOLD", "gold", ["D_", "F_", "dim_"]),
    ("KINDLESS", "variable", None, "K", None, ["TMP_"]),
    ("FILTER_LANGUAGE", "variable", "parameter", "10"),
    ("JOB.DIR", "variable", "parameter", "$1\\${FILTER_LANGUAGE}"),
    ("RUN_ID", "variable", "process_metadata", "model_run"),
    ("RUN_STAMP", "variable", "process_metadata"),
    ("LOAD_FROM_DATE", "variable", "incremental"),
    ("LOAD_UNTIL_DATE", "variable", "incremental"),
    ("DELTA_FILTER", "variable", "incremental"),
    *((name, "function", "standard") for name in _STANDARD_FUNCTIONS.split()),
    ("NO_KIND", "function"),
    ("ENUM_LABEL", "function", "expanded", None, None, None, False),
    ("MONTHLY_SHARE", "function", "preserved", None, None, None, True),
    ("gone/adq_old.ktr", "exclusion"),
]

_SQL_WORDS = """
    select FROM from JOIN join INTO UPDATE TABLE DELETE WITH AS as IN on OVER XFROM JOINED
    stg_a STG_A mas_b D_C f_d dim_e d_both TMP_F other t0 T0 t1 4 10 1234567890 é
    ( ( ) ) (+) , , . ' '' -- /* */ || " $ { }
    t0.ID t0.amount T0."amount" t1."ID" t1.GONE a.t0.x NVL( no_kind( util.calc(
    ${SRC_A_SCHEMA}.t ${9B_SCHEMA}.u ${BARE_SCHEMA}.stg_v ${src_a_schema}.t ${KINDLESS}.f_d
    ${SILVER_SCHEMA}.stg_a ${GOLD_SCHEMA}.mas_b ${NOBODY}.d_c ${SRC_A_SCHEMA} ${JOB.DIR}.
    ${LOAD_FROM_DATE} ${LOAD_UNTIL_DATE} ${DELTA_FILTER} ENUM_LABEL( x.enum_label
"""
_SQL_PARTS = [
    *_SQL_WORDS.split(),
    *[
        "${SRC_A_SCHEMA}.t t0",
        "${9B_SCHEMA}.u t1",
        "DELETE FROM",
        "stg_a AS (",
        "FROM stg_a",
    ],
    *[
        "DWH.SILVER.ENUM_LABEL(t0.cd, 4)",
        "dwh.silver.enum_label( CD ,4 )",
        "ENUM_LABEL (cd, 007)",
    ],
]

_XML_EDGE_CASES = [
    None,
    "",
    "plain text",
    "<transformation/>",
    "<job><entries/></job>",
    "<Transformation><step/></Transformation>",
    "<other><transformation><step/></transformation></other>",
    "<transformation><step/></transformation>trailing",
    "<transformation><step/></transformation><transformation/>",
    "<transformation/><job/>",
    "<transformation/><x><transformation/></x>",
    "<transformation/>text<transformation/>",
    "<transformation><step><name>cut",
    "<transformation><step><name>a & b</name></step></transformation>",
    "<transformation><step/><x>&unknown;</x></transformation>",
    "<transformation><step><a></b></step></transformation>",
    "<transformation><step/><x a='1' a='2'/></transformation>",
    " <?xml version='1.0'?><transformation/>",
    "\ufeff<?xml version='1.0'?><transformation><step/></transformation>",
    "<?xml version='1.0'?>\n<!-- <job> -->\n<!DOCTYPE job>\n<job a='>'/>\n<!-- end --><?pi?>\n",
    """<!DOCTYPE job [<!ENTITY a "&b;'s"><!ENTITY b 'x &amp; y'><!ENTITY b "z">]><job><entries>"""
    "<entry k='&a;'><name>&a;</name><sql><![CDATA[&a;]]></sql></entry></entries></job>",
    '<!DOCTYPE job [<!ENTITY e "<entry><sql>n</sql></entry>">]><job><entries>&e;</entries></job>',
    '<!DOCTYPE job [<!ENTITY a "&b;"><!ENTITY b "&a;">]><job>&a;</job>',
    '<!DOCTYPE job [<!ENTITY a SYSTEM "file:///made/up">]><job>&a;</job>',
    "<job><step><name>no step</name></step><entries><entry/></entries><entries/>"
    "<entries><entry><name>2</name></entry></entries></job >",
    "<transformation><step/><step>text</step><Step><name>no step</name></Step>"
    "<step><NAME>no</NAME><name/><name>second</name></step></transformation>",
    "<transformation><step id='1'><fields><field><name>deep</name></field></fields>"
    "<type k='v'> T&#233;st<!-- c -->\t</type><sql><![CDATA[a < <Step>\r\nb]]> &amp; c</sql>"
    "<schema>x${GOLD_SCHEMA}</schema><table> stg_out</table></step></transformation>",
    "<transformation><order><hop><from>b</from><to>c</to></hop><hop><from>a</from><to>c</to></hop>"
    "<hop><from/><to>c</to></hop></order><order><hop><from>a</from><to> c </to></hop>"
    "<hop><from>z</from></hop></order><step><name>c</name><fields><field><name>f</name></field>"
    "<field/></fields><fields/><fields><field><name>f</name></field></fields></step><step/>"
    "</transformation>",
]

_BODY_PARTS = [
    *"select FORM form Slect t.form FORMAL _form éform ' \" -- /* */ {# #} {{ }} {% %} \n".split(
        " "
    ),
    *(
        f"{{{{ ref('{name}') }}}}"
        for name in ("stg_0", "mas_1", "d_2", "f_3", "nobody", "SRC_A_T")
    ),
    *[
        '{{ref( "stg_4" )}}',
        "{{ source('bronze', 'SRC_A_T') }}",
        '{{source("b","GONE")}}',
    ],
]


def _random_text(rng: random.Random, parts: list[str], length: int) -> str:
    return "".join(
        rng.choice(parts) + rng.choice(["", " ", " ", "\n"]) for _ in range(length)
    )


def generate_edge_case_estate(seed: int = 7) -> dict[str, list]:
    """Generate ETL definitions, models and a catalog from random fragments and XML edge cases."""
    rng = random.Random(seed)
    contents = {
        f"xml/d_odd_{n}.ktr": content for n, content in enumerate(_XML_EDGE_CASES)
    }
    for index in range(400):
        statements = [
            _random_text(rng, _SQL_PARTS, rng.randint(1, 25)) for _ in range(2)
        ]
        base_path = (
            f"e{index % 90}/{rng.choice(['adq', 'MAS', 'd', 'f', 'x'])}_{index % 150}"
        )
        if index % 2:
            contents[f"{base_path}.KJB"] = job(*statements)
        else:
            output = step(
                table=rng.choice(["stg_a", "d_c", f"mas_{index}"]), schema="${NOBODY}"
            )
            contents[f"{base_path}.ktr"] = transformation(
                *map(step, statements), output
            )
    # A large file with references at the very end, to catch truncated parsing.
    long_sql = "SELECT f('it''s') /* c */ FROM stg_a JOIN x ON 1 > 0\n" * 3_000
    contents["long/f_long.kjb"] = job(
        long_sql + "INTO ${SILVER_SCHEMA}.last last_call(${LAST})"
    )
    contents |= dict.fromkeys(
        ["gone/adq_old.ktr", "e1/adq_old.ktr", "e1/d_x.ktr.bak"], job("a b c")
    )

    def make_node(index: int, tree: str) -> tuple:
        return (
            f"{['stg', 'mas', 'd', 'f'][index % 4]}_{index}",
            tree,
            "model",
            rng.choice([None, [], [None], ["e1", "e1"], ["e2", None, "e3"], [""]]),
            rng.choice([None, None, "table"]),
            rng.choice([None, " \t\n", "words"]),
            rng.choice(
                [None, [], [None], [(None, "a")], [("unique", None), ("unique", None)]]
            ),
            rng.choice(
                [None, " \n", *(_random_text(rng, _BODY_PARTS, 12) for _ in range(8))]
            ),
        )

    nodes = [
        make_node(n, tree)
        for n in range(120)
        for tree in ("prod", "trial")
        if rng.random() < 0.9
    ]
    catalog = [
        ("SRC_A_T", "bronze", name, 1) for name in ("ID", "amount", "Amount", "amount")
    ]
    return {
        "registry_entries": REGISTRY,
        "etl_files": etl_files(contents),
        "repo_nodes": [
            *nodes,
            ("SRC_A_T", "prod", "source"),
            ("B9_U", "trial", "source"),
        ],
        "catalog_columns": [
            *catalog,
            ("B9_U", "bronze", "id", 1),
            ("GONE", "silver", "ID", 1),
        ],
    }


_CODES = range(7)
_LANGUAGES = [1, 4, 10, 20, 99]
_DAYS = [
    date(2024, 3, 31),
    date(2024, 4, 1),
    date(2024, 6, 30),
    date(2024, 7, 1),
    date(2024, 9, 9),
]
_TIMES = [
    datetime(2024, 6, 29, 23, 59, 59),
    datetime(2024, 6, 30),
    datetime(2024, 3, 10, 2, 30),
]
_DATES = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 31), date(2024, 2, 29)]
_AMOUNTS = [
    Decimal(text) for text in ("0", "-0.05", "0.25", "100", "9999999999999999.99")
]

# Candidate non-null values for each column.
_COLUMN_VALUES = {
    **dict.fromkeys(
        [*CONTRACT_CODE_COLUMNS, "type_id", "segment_id", "text_id"], _CODES
    ),
    "contract_id": range(12),
    "customer_id": range(8),
    "language_id": _LANGUAGES,
    "status": ["BOOKED", "booked", "", "PENDING"],
    "amount": _AMOUNTS,
    "financed_amount": _AMOUNTS,
    "value_date": _DATES,
    "start_date": [*_DATES, date(9999, 12, 1)],
    "changed_at": _TIMES,
    "term_months": [0, -1, 1, 2, 12, 2**31 - 1],
    "memo": ["", 'a,"b"\n'],
    "full_name": ["", "  ", " Añ  B\t", "\u00a0c "],
    "customer_since": [
        " 2024-02-29 ",
        "2023-02-29",
        "2024-2-1",
        "0000-01-01",
        "2024",
        "",
    ],
    "credit_limit": ["+1.005", "-1.005", "1e3", ".5", "5.", "1" * 17, "٣", "7\n", ""],
    "enum_group": ["approval_level"],
    "description": ["", "first", "second"],
    "translated_text": ["", "a", "B", "é"],
    "duration_s": [1.5, 9.0, float("inf"), float("nan")],
    "message": ["", " No  'x1' in 42\nmore", "it's 7"],
}


def generate_edge_case_ledger(seed: int = 11) -> dict[str, list]:
    """Generate extracts with many nulls, ties, duplicates, extreme values and boundary dates."""
    rng = random.Random(seed)

    def make_row(**overrides: object) -> dict:
        """Sample a value for every column. Columns not in a table's schema are dropped on write."""
        return {
            name: rng.choice([None, *values]) for name, values in _COLUMN_VALUES.items()
        } | overrides

    postings = [
        make_row(posting_id=key, process_date=day)
        for key in range(-2, 60)
        for day in rng.sample(_DAYS[max(key, 0) // 15 :], rng.randint(1, 2))
    ]
    contracts = [
        make_row(contract_id=key, process_date=day)
        for key in range(10)
        for day in rng.sample(_DAYS, rng.randint(1, 3))
    ]
    customers = [
        make_row(row_id=n, customer_id=n % 7 or None, process_date=rng.choice(_DAYS))
        for n in range(60)
    ]
    strings = [
        make_row(text_id=n % 5, language_id=rng.choice(_LANGUAGES)) for n in range(30)
    ]
    events = [
        make_row(
            event_id=key,
            entity=f"e{rng.randrange(5)}",
            run_id=rng.randrange(3),
            stage=rng.choice(["parse", "analyze", "validate"]),
            status=rng.choice(["completed", "failed", "failed", "paused"]),
            logged_at=rng.choice(_TIMES),
        )
        for key in range(90)
    ]
    return {
        "posting_extracts": postings + postings[::5],
        "contract_extracts": contracts + contracts[::3],
        "customer_extracts": customers,
        "enum_codes": [make_row(enum_id=key) for key in range(6)],
        "enum_strings": strings + strings[:3],
        "enum_languages": [(1, None), (4, 1), (10, 4), (20, 20), (15, 99)],
        "migration_events": events + events[::4],
    }
