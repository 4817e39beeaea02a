"""Read and parse legacy ETL definitions, stored as XML files in one folder per entity."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    from_xml,
    get,
    greatest,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tierhouse.functions.columns import evaluate_once, first_match, let, string_array
from tierhouse.functions.text import find_all, replace_all, stripped
from tierhouse.sources.text_files import read_text_files

# Maps each file extension to its definition type.
FILE_KINDS = {".ktr": "transformation", ".kjb": "job"}

_XML_COMMENT = r"<!--(?>.*?-->)"
_CDATA = r"<!\[CDATA\[(?>.*?\]\]>)"
# Content allowed around the root element: whitespace, comments and processing instructions.
_XML_MISC = rf"(?:[ \t\r\n]++|{_XML_COMMENT}|<\?(?>.*?\?>))*+"
_PROLOG = rf"{_XML_MISC}(?:<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*+)?>{_XML_MISC})?"
# The start of a file, including an optional byte order mark.
_DOCUMENT_START = r"\A\x{FEFF}?"
_REST_OF_TAG = r"""(?=[\s/>])(?:[^<>'"]++|'[^']*+'|"[^"]*+")*+>"""
# Captures the root element's name if the file starts and ends with a tag of that name.
_OUTER_ELEMENT = (
    rf"(?s){_DOCUMENT_START}{_PROLOG}(?=<([^\s/>]++)).*</?\1{_REST_OF_TAG}{_XML_MISC}\z"
)
_ENTITY_DECLARATION = r"""<!ENTITY\s++([\w.:-]++)\s++(?:"([^"]*+)"|'([^']*+)')\s*+>"""
_ENTITY_REFERENCE = rf"(?s){_CDATA}|{_XML_COMMENT}|&[\w.:-]++;"
# Guard against entity expansion attacks: entities are not expanded if both limits are exceeded.
_MOST_ENTITY_GROWTH = 100
_HARMLESS_LENGTH = 8_000_000
_WRAPPER_TAG = "whole-definition-file"
_CORRUPT_RECORD_COLUMN = "_corrupt_record"


@dataclass(frozen=True)
class XmlLayout:
    """XML element paths within a definition file. Step and hop paths start at the root element."""

    transformation_steps: str = "transformation/step"
    job_steps: str = "job/entries/entry"
    step_name: str = "name"
    step_type: str = "type"
    sql_text: str = "sql"
    output_schema: str = "schema"
    output_table: str = "table"
    step_fields: str = "fields/field"
    field_name: str = "name"
    hops: str = "transformation/order/hop"
    hop_from: str = "from"
    hop_to: str = "to"

    @property
    def step_paths(self) -> dict[str, str]:
        """The path to the step elements for each supported root element."""
        return {
            path.split("/")[0]: path
            for path in (self.transformation_steps, self.job_steps)
        }

    @property
    def step_values(self) -> dict[str, str]:
        """A mapping from each output column to the step's child element that holds its value."""
        columns = (
            "step_name",
            "step_type",
            "sql_text",
            "output_schema",
            "output_table",
        )
        return {column: getattr(self, column) for column in columns}


DEFAULT_LAYOUT = XmlLayout()


def read_definition_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read the UTF-8 files at ``<root>/<entity>/<file>``, one row per file.

    The columns match the ``etl_files`` extract, so jobs accept either as input.
    """
    files_df = read_text_files(spark, root).toDF("file_path", "modified_at", "content")
    entity = substring_index("file_path", "/", 1).alias("entity")
    return files_df.select("file_path", entity, "modified_at", "content")


def file_kind(file_path: Column) -> Column:
    """Return the definition type for a file's extension (case-insensitive), or null if unknown."""
    path = lower(file_path)
    return first_match(
        (path.endswith(extension), kind) for extension, kind in FILE_KINDS.items()
    )


def parse_steps(
    definitions_df: DataFrame, layout: XmlLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per step, numbered from 1 in document order.

    A file that is malformed or has no steps produces a single row with ``step_no`` 0, so every
    file appears in the result.
    """
    tags = layout.step_values
    paths = [
        f"{path}/{child}"
        for path in layout.step_paths.values()
        for child in tags.values()
    ]
    steps = first_match(
        (col("root") == root, _elements_at_path(col("document"), path))
        for root, path in layout.step_paths.items()
    )
    return (
        _parse_xml(definitions_df, paths, layout)
        .select(
            "file_path",
            "entity",
            "root",
            posexplode_outer(steps).alias("index", "step"),
        )
        .select(
            "file_path",
            "entity",
            coalesce(col("index") + 1, lit(0)).alias("step_no"),
            *(
                _child_value(col("step"), child).alias(column)
                for column, child in tags.items()
            ),
            col("root").isNull().alias("malformed"),
        )
    )


def parse_step_links(
    definitions_df: DataFrame, layout: XmlLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the field names and direct upstream steps of each transformation step."""
    steps_path = layout.transformation_steps
    paths = [
        f"{steps_path}/{layout.step_name}",
        f"{steps_path}/{layout.step_fields}/{layout.field_name}",
        f"{layout.hops}/{layout.hop_from}",
        f"{layout.hops}/{layout.hop_to}",
    ]
    valid_document = when(col("root").isNotNull(), col("document"))
    fields = _elements_at_path(col("step"), layout.step_fields)
    hops = _elements_at_path(valid_document, layout.hops)
    upstream_steps = F.filter(
        "hop_starts", lambda _, i: col("hop_ends")[i] == col("step_name")
    )
    return (
        _parse_xml(definitions_df, paths, layout)
        .select(
            "file_path",
            _child_values(hops, layout.hop_from).alias("hop_starts"),
            _child_values(hops, layout.hop_to).alias("hop_ends"),
            _elements_at_path(valid_document, steps_path).alias("steps"),
        )
        .select("*", posexplode_outer("steps").alias("index", "step"))
        .filter(col("index").isNotNull())
        .withColumn("step_name", _child_value(col("step"), layout.step_name))
        .select(
            "file_path",
            (col("index") + 1).alias("step_no"),
            "step_name",
            _drop_nulls(_child_values(fields, layout.field_name)).alias("field_names"),
            sort_array(array_distinct(_drop_nulls(upstream_steps))).alias("fed_by"),
        )
    )


def _parse_xml(
    definitions_df: DataFrame, paths: Sequence[str], layout: XmlLayout
) -> DataFrame:
    """Parse the elements at ``paths`` into ``document``; ``root`` is null for a malformed file.

    ``from_xml`` omits the root element's name and ignores anything after its closing tag. Wrapping
    the file in an extra element works around both limitations.
    """
    content = let(
        _expand_internal_entities(col("content")),
        lambda x: _rename_case_conflicts(x, layout),
    )
    prefixed = regexp_replace(
        content, rf"(?s){_DOCUMENT_START}({_PROLOG})", f"$1<{_WRAPPER_TAG}>"
    )
    wrapped = concat(prefixed, lit(f"</{_WRAPPER_TAG}>"))
    xml_schema = _build_xml_schema([path.split("/") for path in paths])
    schema = StructType(
        [*xml_schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    parsed_df = definitions_df.select(
        "file_path",
        "entity",
        regexp_extract("content", _OUTER_ELEMENT, 1).alias("outer_element"),
        evaluate_once(from_xml(wrapped, schema)).alias("document"),
    )
    document = col("document")
    root = first_match(
        ((col("outer_element") == name) & (size(document[name]) == 1), name)
        for name in xml_schema.names
    )
    valid_root = when(document[_CORRUPT_RECORD_COLUMN].isNull(), root)
    return parsed_df.select("file_path", "entity", "document", valid_root.alias("root"))


def _expand_internal_entities(xml: Column) -> Column:
    """Expand internally declared XML entities. External entities are never fetched.

    Undeclared or circular references remain unresolved, which makes the file malformed.
    """
    prolog = regexp_extract(xml, rf"(?s){_DOCUMENT_START}{_PROLOG}", 0)
    limit = greatest(
        length(xml).cast("long") * _MOST_ENTITY_GROWTH, lit(_HARMLESS_LENGTH)
    )

    def parse_declaration(declaration: Column) -> Column:
        name, *quoted = (
            regexp_extract(declaration, _ENTITY_DECLARATION, group)
            for group in (1, 2, 3)
        )
        text = concat(*quoted)
        escaped_text = text
        for quote in "'\"":
            escaped_text = replace(escaped_text, lit(quote), lit(f"&#{ord(quote)};"))
        text = when(text.contains("<"), text).otherwise(escaped_text)
        return struct(
            format_string("&%s;", name).alias("reference"), text.alias("text")
        )

    def expand(entities: Column) -> Column:
        def resolve(reference: Column) -> Column:
            position = array_position(entities["reference"], reference).cast("int")
            return coalesce(get(entities["text"], position - 1), reference)

        def expand_once(body: Column, _: Column) -> Column:
            references = find_all(body, _ENTITY_REFERENCE)
            growth = aggregate(
                references, lit(0.0), lambda acc, x: acc + length(resolve(x))
            )
            within_limit = length(body) + growth <= limit
            return when(
                within_limit, replace_all(body, _ENTITY_REFERENCE, resolve)
            ).otherwise(body)

        after_prolog = substr(xml, length(prolog) + 1)
        return concat(prolog, aggregate(entities, after_prolog, expand_once))

    declarations = find_all(
        regexp_replace(prolog, f"(?s){_XML_COMMENT}", ""), _ENTITY_DECLARATION
    )
    expanded = let(transform(declarations, parse_declaration), expand)
    return when(xml.contains("<!ENTITY"), expanded).otherwise(xml)


def _rename_case_conflicts(xml: Column, layout: XmlLayout) -> Column:
    """Rename tags like ``<Step>`` that clash with ``<step>``: unlike XML, Spark ignores case."""
    names = "|".join(
        sorted({re.escape(n) for path in astuple(layout) for n in path.split("/")})
    )
    conflict_pattern = rf"(?!(?:{names})[\s/>])(?=(?i:{names})[\s/>])"
    # Leave CDATA unchanged and double the first letter of each conflicting tag name.
    renamed = regexp_replace(
        xml, rf"(?s)({_CDATA})|(</?+){conflict_pattern}(.)", "$1$2$3$3"
    )
    # Renaming is slow, so use a cheap check to skip files with no uppercase letters in tag names.
    has_uppercase = xml.rlike(r"<[a-z0-9_.-]*+[A-Z]") | lit(not names.islower())
    return when(has_uppercase, renamed).otherwise(xml)


def _build_xml_schema(paths: Sequence[Sequence[str]]) -> StructType:
    """Build a schema that types every element as an array, since any element may repeat."""
    children: dict[str, list] = {path[0]: [] for path in paths}
    for name, *rest in paths:
        if rest:
            children[name].append(rest)
    return StructType(
        [
            StructField(
                name,
                ArrayType(_build_xml_schema(subpaths) if subpaths else StringType()),
            )
            for name, subpaths in children.items()
        ]
    )


def _elements_at_path(parent: Column, path: str) -> Column:
    def get_children(elements: Column, name: str) -> Column:
        return flatten(F.filter(elements[name], lambda x: x.isNotNull()))

    first, *rest = path.split("/")
    elements = parent[first]
    for name in rest:
        elements = get_children(elements, name)
    return elements


def _child_value(element: Column, child: str) -> Column:
    return stripped(get(element[child], 0))


def _child_values(elements: Column, child: str) -> Column:
    return transform(elements, lambda element: _child_value(element, child))


def _drop_nulls(values: Column) -> Column:
    return coalesce(array_compact(values), string_array())
