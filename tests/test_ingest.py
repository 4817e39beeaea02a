"""Tests for ingesting feeds, databases and directories. Malformed records are synthetic."""

import uuid
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from tests.support.brute_force import BruteForce, File
from tests.support.compare import assert_rows_equal
from tests.support.made_up import step, transformation
from tierhouse.errors import ConfigurationError, MissingColumnError
from tierhouse.jobs import definitions, quality
from tierhouse.operators.staging import StagingColumn, stage
from tierhouse.sources.definitions import XmlLayout, parse_steps
from tierhouse.sources.row_counts import scan_row_counts

NOON = datetime(2024, 2, 29, 12)
VALID_CALLS = {
    '1,2,2024-02-29 12:00:00,3, Añb ,"said ""hi"", left"': (
        1,
        2,
        NOON,
        3,
        " Añb ",
        'said "hi", left',
    ),
    '"-2",,,,"",a\\b\\': (-2, None, None, None, None, "a\\b\\"),
    '3,,,,#,""""': (3, None, None, None, "#", '"'),
    "4,,,,null," + "x" * 50_000: (4, None, None, None, "null", "x" * 50_000),
}
INVALID_CALLS = {
    "5,,,,": "not 6 fields",
    "5,,,,,,": "not 6 fields",
    "5" + "," * 30_000: "not 6 fields",
    " ": "not 6 fields",
    '5,,,,,"cut': "not 6 fields",
    ",2,,,,": "no call_id",
    "9223372036854775808,,,,,": "bad call_id",
    "5,,2023-02-29 12:00:00,,,": "bad started_at",
    "5,,2024-02-29,,,": "bad started_at",
    "5,,,2147483648,,": "bad seconds",
    "5,,,1.0,,": "bad seconds",
}
VALID_APPROVALS = {
    '{"approval_id":1,"contract_id":2,"level_id":3,"decided_at":"2024-02-29T12:00:00",'
    '"terms":{"amount":-1.005,"months":6},"conditions":["b","a"]}': (
        *(1, 2, 3, NOON, Decimal("-1.01"), 6, ["b", "a"]),
    ),
    ' {"approval_id":2,"LEVEL_ID":"x","terms":null,"conditions":[]} ': (
        2,
        *[None] * 5,
        [],
    ),
    '{"approval_id":3,"terms":{"amount":1e3}}': (
        3,
        None,
        None,
        None,
        Decimal(1000),
        None,
        None,
    ),
    '{"approval_id":6,"meta":{"k":1,"k":2}}': (6, None, None, None, None, None, None),
}
INVALID_APPROVALS = {
    '{"approval_id":4': "not one JSON object",
    '{"approval_id":4} x': "not one JSON object",
    '{"approval_id":4},{"approval_id":5}': "not one JSON object",
    '{"approval_id":5},"end of line"': "not one JSON object",
    '{"approval_id":5},"end of line"]': "not one JSON object",
    '[{"approval_id":4}]': "not one JSON object",
    "{'approval_id':4}": "not one JSON object",
    '{"APPROVAL_ID":4}': "no approval_id",
    '{"approval_id":"4"}': "bad approval_id",
    '{"approval_id":4.5}': "bad approval_id",
    '{"approval_id":4,"decided_at":1700000000}': "bad decided_at",
    '{"approval_id":4,"terms":"none"}': "bad terms",
    '{"approval_id":4,"terms":{"amount":"1"}}': "bad amount",
    '{"approval_id":4,"terms":{"amount":1e17}}': "bad amount",
    '{"approval_id":4,"terms":{"months":2147483648}}': "bad months",
    '{"approval_id":4,"conditions":["a",1]}': "bad conditions",
}


def land(base_dir, **files):
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(content, encoding="utf-8")
    return str(base_dir)


FEEDS = pytest.mark.parametrize(
    ("feed", "header", "good", "bad"),
    [
        (
            "calls",
            "call_id,customer_id,started_at,seconds,queue,note",
            VALID_CALLS,
            INVALID_CALLS,
        ),
        ("approvals", "", VALID_APPROVALS, INVALID_APPROVALS),
    ],
    ids=["csv", "json"],
)


@pytest.fixture
def database_url(spark, tmp_path):
    """Return the JDBC URL of an empty Derby database embedded in the JVM (no server needed)."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "database.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_scan_row_counts_tolerates_missing_files_and_malformed_lines(spark, tmp_path):
    assert scan_row_counts(spark, str(tmp_path / "absent")).isEmpty()
    assert scan_row_counts(spark, str(tmp_path)).isEmpty()
    lines = [
        "schema,table,row_count",
        "a , t , 7",
        "A,T,005",
        '"a",t,1',
        "a,t,1,000",
        ",t,9",
        "a,t,-1",
    ]
    counts_df = scan_row_counts(spark, land(tmp_path, counts="\n".join(lines)))
    assert_rows_equal(counts_df, [("A", "T", "A_T", 7, 2), ('"A"', "T", '"A"_T', 1, 1)])


def test_row_counts_round_trip_through_report_file(spark, small_dir, tmp_path):
    counts_df = quality.table_row_counts(spark, small_dir, str(tmp_path))
    scanned_df = scan_row_counts(spark, str(tmp_path / "dev_reports" / "table_counts"))
    assert_rows_equal(scanned_df.select(*counts_df.columns), counts_df)


def test_loads_definitions_from_directory_tree(spark, small_dir, tmp_path):
    files = {
        "e 1/ADQ_a%.KTR": transformation(step("SELECT 'é'")),
        "e 1/d_empty.kjb": "",
        "e 1/notes.txt": "notes",
        "stray.ktr": transformation(),
    }
    root_dir = land(tmp_path / "my tree", **files)
    assert_rows_equal(
        definitions.etl_file_scan(spark, small_dir, root_dir),
        [
            ("e 1/ADQ_a%.KTR", "e 1", "transformation", "staging", "stg_a%"),
            ("e 1/d_empty.kjb", "e 1", "job", "dimension", "d_empty"),
        ],
    )
    parsed_df = definitions.migration_parse(spark, small_dir, definitions_dir=root_dir)
    assert_rows_equal(
        parsed_df.select("sql_text", "malformed"), [("SELECT 'é'", False), (None, True)]
    )


def test_directory_scan_includes_hidden_and_special_character_paths(
    spark, small_dir, tmp_path
):
    paths = ["a b/_x.ktr", "a b/.y%20.ktr", "_c/deep/z.ktr", ".d/w.kjb"]
    root_dir = land(
        tmp_path / "a tree", **dict.fromkeys([*paths, "outside.ktr"], "<job/>")
    )
    scanned_df = definitions.etl_file_scan(spark, small_dir, definitions_dir=root_dir)
    assert_rows_equal(
        scanned_df.select("file_path", "entity"), [(p, p.split("/")[0]) for p in paths]
    )


def test_malformed_xml_handling_matches_stdlib_parser(spark):
    valid_xml = (
        "<?xml version='1.0'?>\r\n<job><!-- c --><x><x/><name>no</name></x><entries>"
        "<entry k='v'><name>a &amp; b</name><sql><![CDATA[1 < 2]]></sql><y><sql/></y></entry>"
        "<entry><table>t</table></entry></entries></job>\n"
    )
    offsets = range(valid_xml.index("<job>"), len(valid_xml))
    variants = [valid_xml[:n] for n in range(len(valid_xml) + 1)]
    variants += [
        valid_xml[:n] + valid_xml[n + width :] for n in offsets for width in (1, 4, 7)
    ]
    variants += [
        valid_xml[:n] + char + valid_xml[n:] for n in offsets for char in "<>&/' \x01"
    ]
    files = [File(str(n), "e", None, content) for n, content in enumerate(variants)]
    rows = [(file.file_path, file.entity, file.content) for file in files]
    expected = BruteForce.migration_parse(SimpleNamespace(files=files))
    assert_rows_equal(
        parse_steps(spark.createDataFrame(rows, ["file_path", "entity", "content"])),
        expected,
    )


def test_xml_layout_is_configurable(spark):
    content = "<flow><nodes><node><query>SELECT 1</query></node></nodes></flow>"
    files_df = spark.createDataFrame(
        [("e/a.ktr", "e", content)], ["file_path", "entity", "content"]
    )
    layout = XmlLayout(transformation_steps="flow/nodes/node", sql_text="query")
    assert_rows_equal(
        parse_steps(files_df, layout).select("sql_text", "malformed"),
        [("SELECT 1", False)],
    )
    assert_rows_equal(
        parse_steps(files_df).select("sql_text", "malformed"), [(None, True)]
    )


def test_staging_column_resolution_is_case_sensitive(spark):
    source_df = spark.createDataFrame([(" up ", "down")], ["CODE", "code"])
    assert_rows_equal(
        stage(source_df, [StagingColumn("code", "a"), StagingColumn("CODE", "b")]),
        [("down", "up")],
    )
    with pytest.raises(MissingColumnError, match="Code"):
        stage(source_df, [StagingColumn("Code")])
    with pytest.raises(ConfigurationError):
        stage(source_df, [StagingColumn("code"), StagingColumn("CODE")])
