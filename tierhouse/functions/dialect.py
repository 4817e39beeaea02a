"""Rules that translate the legacy SQL dialect to Spark SQL, on masked code at any nesting depth.

Three dialect differences affect many functions: legacy dates include a time of day and use
day-based arithmetic, empty strings are null, and GREATEST and LEAST do not skip nulls. A call is
either rewritten to built-in functions or renamed to one of the ``LEGACY_`` functions deployed
alongside the models. Custom functions are never modified.

A value is inferred to be a date from the function that returns it or from its name, unless
``annotate_column_types`` overrides that. Constructs that no rule can translate are left unchanged
and reported by ``find_unsupported_constructs`` for manual review.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_union,
    coalesce,
    concat,
    concat_ws,
    element_at,
    exists,
    format_string,
    get,
    isnotnull,
    lit,
    lower,
    printf,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    translate,
    try_element_at,
    upper,
    when,
)

from tierhouse.functions import lookup_joins
from tierhouse.functions.columns import (
    first_match,
    let,
    map_lookup,
    matching_condition_names,
)
from tierhouse.functions.masking import (
    FOLDED_GROUP,
    MASKED_COMMENT,
    MARKERS,
    SPACE,
    folded,
    fold_constant,
    rewrite_bottom_up,
    kept_call,
    unfold,
    rewrite_if_matches,
)
from tierhouse.functions.outer_joins import OUTER_JOIN_MARKER, with_explicit_joins
from tierhouse.functions.sql_text import extract_qualified_columns
from tierhouse.functions.text import any_of, find_all, replace_all, stripped

# Legacy date format elements mapped to Spark patterns. Longer elements must precede their prefixes.
DATE_FORMAT_ELEMENTS = {
    "YYYY": "yyyy",
    "YY": "yy",
    "Q": "Q",
    "MON": "MMM",
    "MM": "MM",
    "DDD": "DDD",
    "DD": "dd",
    "DY": "EEE",
    "HH24": "HH",
    "HH12": "hh",
    "HH": "hh",
    "MI": "mm",
    "SS": "ss",
    "FF3": "SSS",
    "FF6": "SSSSSS",
    "AM": "a",
    "PM": "a",
}

# Types whose length or precision looks like a function call.
SIZED_TYPES = ("CHAR", "DECIMAL", "NUMBER", "NVARCHAR2", "VARCHAR", "VARCHAR2")

RUN_START_PARAM = "run_started_at"

_DEFAULT_NUMBER_TYPE = "DECIMAL(38, 10)"


def _null_if_empty(expr: str) -> str:
    """Emulate NULLIF, whose argument Spark duplicates, doubling the plan at each nesting level."""
    return f"GET(ARRAY_REMOVE(ARRAY({expr}), ''), 0)"


# Rewrite templates keyed by function name and argument kinds: ``date``, ``literal`` or ``any``, or
# ``subquery`` if the arguments contain one. A bare name matches any arguments. %1$s is the full
# argument list, and %2$s to %4$s are the first three arguments.
CALL_TEMPLATES = {
    "NVL": "COALESCE(%1$s)",
    # ARRAY_SORT puts nulls last and SORT_ARRAY puts them first.
    "GREATEST": "GET(REVERSE(ARRAY_SORT(ARRAY(%1$s))), 0)",
    "LEAST": "GET(SORT_ARRAY(ARRAY(%1$s)), 0)",
    "GREATEST subquery": "NVL2(GET(SORT_ARRAY(ARRAY(%1$s)), 0), GREATEST(%1$s), NULL)",
    "AVG": "AVG(%1$s + 0.000000)",
    "TO_NUMBER any": f"CAST(%1$s AS {_DEFAULT_NUMBER_TYPE})",
    "TRIM": _null_if_empty("TRIM(%1$s)"),
    "LTRIM any": _null_if_empty("LTRIM(%1$s)"),
    "RTRIM any": _null_if_empty("RTRIM(%1$s)"),
    "LTRIM any any": _null_if_empty("TRIM(LEADING %3$s FROM %2$s)"),
    "RTRIM any any": _null_if_empty("TRIM(TRAILING %3$s FROM %2$s)"),
    "LPAD": _null_if_empty("LPAD(%1$s)"),
    "RPAD": _null_if_empty("RPAD(%1$s)"),
    "CONCAT": _null_if_empty("CONCAT_WS('', %1$s)"),
    "REPLACE any any": _null_if_empty("REPLACE(%2$s, COALESCE(%3$s, ''))"),
    "REPLACE any any any": _null_if_empty(
        "REPLACE(%2$s, COALESCE(%3$s, ''), COALESCE(%4$s, ''))"
    ),
    "SUBSTR": "LEGACY_SUBSTR(%1$s)",
    "INITCAP": "LEGACY_INITCAP(%1$s)",
    "TO_CHAR any": "LEGACY_TO_CHAR(CAST(%1$s AS STRING), TYPEOF(%1$s))",
    "TO_DATE any literal": "TO_TIMESTAMP_NTZ(%1$s)",
    "TO_TIMESTAMP any literal": "TO_TIMESTAMP_NTZ(%1$s)",
    "ADD_MONTHS": "LEGACY_ADD_MONTHS(%1$s)",
    "LAST_DAY": "LEGACY_LAST_DAY(%1$s)",
    "MONTHS_BETWEEN": "MONTHS_BETWEEN(%1$s, FALSE)",
    "TRUNC date": "LEGACY_TRUNC(%1$s)",
    "TRUNC any literal": "LEGACY_TRUNC(%1$s)",
}

# Calls flagged for manual review unless a template above matches, mapped to the reason.
CALL_WARNINGS = {
    "TRUNC": "trunc_of_unknown_type",
    "ROUND date": "rounded_date",
    "ROUND any literal": "rounded_date",
    "INSTR any any any": "instr_with_position",
    "INSTR any any any any": "instr_with_position",
    "TO_CHAR date": "unknown_format",
    "TO_CHAR": "unknown_format",
    "TO_DATE": "unknown_format",
    "TO_NUMBER": "unknown_format",
    "TO_TIMESTAMP": "unknown_format",
}

_TEMPLATES = {
    **{
        key: f"{key.split()[0]}(<?{reason}?>%1$s)"
        for key, reason in CALL_WARNINGS.items()
    },
    **CALL_TEMPLATES,
    "TO_CHAR any literal": "DATE_FORMAT(%1$s)",
}

# Functions that return a date always, if any argument is one, or if the last is. "" is a bare (...).
_DATE_RETURNING_FUNCTIONS = ("ADD_MONTHS", "LAST_DAY", "TO_DATE", "TO_TIMESTAMP")
_DATE_PRESERVING_FUNCTIONS = (
    "",
    *"COALESCE GREATEST LAG LEAD LEAST MAX MIN NULLIF NVL TRUNC".split(),
)
_LAST_ARG_DATE_FUNCTIONS = ("DECODE", "NVL2")

_DATE_FORMAT_ELEMENT = f"(?i)(?:{'|'.join(DATE_FORMAT_ELEMENTS)})"
_DATE_FORMAT = rf"\A'(?:{_DATE_FORMAT_ELEMENT}|[-/.,:_ ])++'\z"
_DATE_UNIT = r"(?i)\A'(?:DD|MM|MON|MONTH|Q|YY|YYYY|YEAR|IW|HH|HH24|MI)'\z"
_LITERAL = rf"\A{SPACE}'(\d++)'{SPACE}\z"

_DATE_NOTE, _NO_DATE_NOTE = MARKERS[0], MARKERS[4]
_QUALIFIED_COLUMN = r'(?<![\w."])\w++\.(?:\w++|"\w++")(?!\s*+[(.])'
_OPERAND = (
    r"(?!\s)(?!(?:CASE|END|INTERVAL|SELECT|WHERE|AND|OR|ON|BY|WHEN|THEN|ELSE)\b)"
    rf"""(?:(?:(?:DATE|TIMESTAMP)\s*+)?'\w++'|[\w.:"]++(?:\s*+{FOLDED_GROUP})?+|{FOLDED_GROUP})"""
    rf"(?:\s*+OVER\s*+{FOLDED_GROUP})?+"
)
_DATE_NAME = r"(?:_DT|_AT|_TS|(?<![A-Z])DATE|(?<![A-Z])TIMESTAMP)"
_DATE = rf"""(?:{_DATE_NOTE}(?:\s*+OVER\s*+{FOLDED_GROUP})?|{_DATE_NAME}(?:"|\s*+'\d++')?){SPACE}"""
_IS_DATE = rf"(?i){_DATE}\z"
_NON_SCALAR = r"(?i)[=<>]|\b(?:BETWEEN|SELECT)\b"
_YIELDS_DATE = rf"(?i)\ASELECT\s++\S*{_DATE}FROM\b|{_DATE}(?:ELSE\s++NULL\s++)?END\z"
_ARITHMETIC_CHAIN = rf"(?i)(?<![^\s,=<>|/]){_OPERAND}(?:\s*+[-+*/]\s*+-?{_OPERAND})++"
_TERM = r"(?:[-+]\s*+-?)?(?:[*/]\s*+-|[^-+])++"
_BEFORE_EXPRESSION = (
    r"\A|[,=<>]|\b(?:SELECT|DISTINCT|WHERE|AND|OR|ON|BY|WHEN|THEN|ELSE|LIKE)\s"
)
# Captures the text before a || chain and the chain itself, unless arithmetic adjoins either end.
_CONCAT_CHAIN = (
    rf"(?i)((?:{_BEFORE_EXPRESSION}){SPACE})({_OPERAND}(?:{SPACE}\|\|{SPACE}{_OPERAND})++)"
    r"(?=\s*+(?:[\w,;=<>!]|/\*|\z))"
)
# Spark accepts deployed functions everywhere except in a query-level ORDER BY.
_FUNCTION_IN_ORDER_BY = (
    rf"(?is)\A(?>.*?\bSELECT\b).*?\bORDER\s++BY\b(?=.*{fold_constant('LEGACY_')})"
)
_WARNING_MARKER = r"<\?(\w++)\?>"
# Pre-filter for the operator and clause rules. Most parenthesized groups do not match it.
_OPERATOR_OR_CLAUSE = "(?i)" + any_of(
    OUTER_JOIN_MARKER, "-", r"\+", r"\|\|", "ORDER", lookup_joins.CALL_NOTE
)


@dataclass(frozen=True)
class Rule:
    """A case-insensitive regex rule starting at ``keyword``, which may be a prefix of a word."""

    name: str
    keyword: str
    rest: str
    replacement: str = ""

    @property
    def pattern(self) -> str:
        """Return the regex. The keyword precedes its lookbehind, as the JVM finds literals faster."""
        return rf"(?i){self.keyword}(?<![\w.:]{self.keyword}){self.rest}"


_CAST_END = r"(?=\s*+\))"

RULES = (
    Rule(
        "sysdate",
        "SYS",
        r"(?:DATE|TIMESTAMP)\b",
        f"CAST(:{RUN_START_PARAM} AS TIMESTAMP_NTZ)",
    ),
    Rule("minus", "MINUS", r"\b", "EXCEPT"),
    Rule("dual", "FROM", r"\s++DUAL\b", ""),
    Rule("text_type", "VARCHAR2", r"\s*+\([\w ]++\)", "STRING"),
    Rule("number_type", "NUMBER", r"(?=\s*+\()", "DECIMAL"),
    Rule(
        "open_number_type",
        "AS",
        rf"\s++NUMBER{_CAST_END}",
        f"AS {_DEFAULT_NUMBER_TYPE}",
    ),
    Rule(
        "rounding_integer_type",
        "AS",
        rf"\s++INT(?:EGER)?{_CAST_END}",
        "AS DECIMAL(38, 0)",
    ),
    Rule("date_type", "AS", rf"\s++DATE{_CAST_END}", "AS TIMESTAMP_NTZ"),
)

UNSUPPORTED_RULES = (
    Rule("pseudo_column", "ROW", r"(?:NUM|ID)\b"),
    Rule("hierarchical_query", "CONNECT", r"\s++BY\b"),
)

# Tokens that are unsupported wherever they appear in rewritten code.
_UNSUPPORTED_TOKENS = {
    "outer_join_mark": "(+)",
    "null_in_concatenation": "||",
    "sequence": ".NEXTVAL",
}


def is_date_column_name(name: Column) -> Column:
    """Return whether the rules infer a date type from this column name."""
    return name.rlike(rf"(?i){_DATE_NAME}\z")


def annotate_column_types(code: Column, is_date_by_column: Column) -> Column:
    """Mark columns in masked code as date or non-date, using a map keyed by ``ALIAS.column``."""

    def annotate(column_ref: Column) -> Column:
        parsed = get(
            extract_qualified_columns(regexp_replace(column_ref, r'"\d++_', '"')), 0
        )
        is_date = try_element_at(
            is_date_by_column, concat_ws(".", parsed["alias"], parsed["column"])
        )
        return concat_ws(
            "", column_ref, when(is_date, _DATE_NOTE).when(~is_date, _NO_DATE_NOTE)
        )

    return when(is_date_by_column.isNull(), code).otherwise(
        replace_all(code, _QUALIFIED_COLUMN, annotate)
    )


def apply_rewrite_rules(code: Column, tokens: Column) -> Column:
    """Apply all rules to masked code, embedding ``<?reason?>`` warnings that ``settled`` removes."""
    for rule in RULES:
        code = regexp_replace(code, rule.pattern, rule.replacement)

    def null_if_empty(literal: Column) -> Column:
        return when(_extract_literal(literal, tokens) == "''", "NULL").otherwise(
            literal
        )

    def nullify_empty_literals(sql: Column) -> Column:
        replaced = replace_all(sql, r"'\d++'", null_if_empty)
        return when(array_contains(tokens, "''"), replaced).otherwise(sql)

    rewritten = rewrite_bottom_up(
        let(code, nullify_empty_literals),
        lambda flat: when(
            flat.rlike(_OPERATOR_OR_CLAUSE), _rewrite_flat(flat)
        ).otherwise(flat),
        lambda head, inside: _rewrite_call(head, inside, tokens),
    )
    flagged = regexp_replace(rewritten, "[()]", "<?unbalanced?>$0")
    return unfold(lookup_joins.unmark_lookup_calls(flagged))


def settled(code: Column) -> Column:
    """Remove the warning markers from rewritten code."""
    return regexp_replace(code, _WARNING_MARKER, "")


def converted(stand_in: Column, piece: Column) -> Column:
    """Convert a masked literal or quoted identifier to Spark SQL syntax."""
    date_format = replace_all(
        piece,
        _DATE_FORMAT_ELEMENT,
        lambda e: map_lookup(upper(e), DATE_FORMAT_ELEMENTS),
    )
    return (
        when(stand_in.startswith("'format"), date_format)
        .when(stand_in.startswith("'"), replace(piece, lit("\\"), lit("\\\\")))
        .when(stand_in.startswith('"'), translate(piece, '"', "`"))
        .otherwise(piece)
    )


def rules_applied(code: Column, calls: Column) -> Column:
    """Return the sorted names of the rules that match masked code or its function ``calls``."""
    matches = {rule.name: code.rlike(rule.pattern) for rule in RULES}
    matches |= {
        "concatenation": code.contains("||"),
        "outer_join": code.contains("(+)"),
    }
    rewritable = {
        signature.split()[0]
        for signature in (*CALL_TEMPLATES, lookup_joins.LOOKUP_FUNCTION)
    }
    call_rules = transform(
        F.filter(calls, lambda name: name.isin(*sorted(rewritable))), lower
    )
    return sort_array(array_union(matching_condition_names(matches), call_rules))


def find_unsupported_constructs(code: Column) -> Column:
    """List the constructs in rewritten code that Spark would reject or interpret differently."""
    matches = {rule.name: code.rlike(rule.pattern) for rule in UNSUPPORTED_RULES}
    matches |= {
        name: upper(code).contains(token) for name, token in _UNSUPPORTED_TOKENS.items()
    }
    return sort_array(
        array_union(
            matching_condition_names(matches), find_all(code, _WARNING_MARKER, 1)
        )
    )


def _rewrite_flat(flat: Column) -> Column:
    """Apply the operator and clause rules to the contents of one pair of parentheses."""
    flat = rewrite_if_matches(flat, OUTER_JOIN_MARKER, with_explicit_joins)
    flat = rewrite_if_matches(flat, "[-+]", _rewrite_date_arithmetic)
    flat = rewrite_if_matches(flat, r"\|\|", _rewrite_concatenation)
    flat = rewrite_if_matches(flat, "(?i)ORDER", _flag_order_by_functions)
    return rewrite_if_matches(
        flat, lookup_joins.CALL_NOTE, lookup_joins.with_lookup_joins
    )


def _flag_order_by_functions(flat: Column) -> Column:
    return regexp_replace(flat, _FUNCTION_IN_ORDER_BY, "$0<?function_in_order_by?>")


def _extract_literal(argument: Column, tokens: Column) -> Column:
    """Return an argument's original literal, including quotes, or null if it is not a literal."""
    # A failed cast incurs the cost of an exception, so only cast the index of an actual literal.
    index = when(argument.rlike(_LITERAL), regexp_extract(argument, _LITERAL, 1))
    return get(tokens, index.try_cast("int"))


def _rewrite_call(head: Column, inside: Column, tokens: Column) -> Column:
    """Rewrite and fold one call, appending a marker if it returns a date."""
    name = upper(
        regexp_replace(head, r"(?i)\A(?:SELECT|WHERE|AND|OR|WHEN|THEN|ELSE)\b|\s", "")
    )
    arguments = transform(split(inside, ","), stripped)

    def rewrite(name: Column, arguments: Column) -> Column:
        is_lookup = substring_index(name, ".", -1) == lookup_joins.LOOKUP_FUNCTION
        special_cases = [
            (
                is_lookup & (size(arguments) == 2),
                lookup_joins.mark_lookup_call(*_first_arguments(arguments, 2)),
            ),
            (name == "OVER", kept_call(head, _add_null_ordering(inside))),
        ]
        default_call = coalesce(
            _apply_call_template(name, arguments, tokens), kept_call(head, inside)
        )
        date_marker = when(_returns_date(name, arguments), _DATE_NOTE)
        return concat_ws("", first_match(special_cases, default_call), date_marker)

    def rewrite_if_known(name: Column) -> Column:
        date_functions = (
            *_DATE_RETURNING_FUNCTIONS,
            *_DATE_PRESERVING_FUNCTIONS,
            *_LAST_ARG_DATE_FUNCTIONS,
            "CAST",
        )
        is_known = name.isin(*_functions_accepting(""), *date_functions, "OVER")
        is_known |= name.endswith(lookup_joins.LOOKUP_FUNCTION)
        rewritten = let(arguments, lambda args: rewrite(name, args))
        return when(is_known, rewritten).otherwise(kept_call(head, inside))

    return let(name, rewrite_if_known)


def _returns_date(name: Column, arguments: Column) -> Column:
    def is_date(value: Column) -> Column:
        return (value.rlike(_IS_DATE) & ~value.rlike(_NON_SCALAR)) | value.rlike(
            _YIELDS_DATE
        )

    last_arg = element_at(arguments, -1)
    return (
        name.isin(*_DATE_RETURNING_FUNCTIONS)
        | (name.isin(*_DATE_PRESERVING_FUNCTIONS) & exists(arguments, is_date))
        | (name.isin(*_LAST_ARG_DATE_FUNCTIONS) & is_date(last_arg))
        | ((name == "CAST") & last_arg.endswith("TIMESTAMP_NTZ"))
    )


def _first_arguments(arguments: Column, count: int) -> list[Column]:
    return [get(arguments, index) for index in range(count)]


def _apply_call_template(name: Column, arguments: Column, tokens: Column) -> Column:
    """Apply the most specific ``CALL_TEMPLATES`` or ``CALL_WARNINGS`` entry, or return null."""
    first, second, third = _first_arguments(arguments, 3)
    literal = _extract_literal(second, tokens)
    arg_count = size(arguments)
    is_format = name.startswith("TO_") & literal.rlike(_DATE_FORMAT)
    is_unit = ~name.startswith("TO_") & literal.rlike(_DATE_UNIT)
    kind_checks = {
        " date": (arg_count == 1) & first.rlike(_IS_DATE),
        " any literal": (arg_count == 2) & (is_format | is_unit),
        " subquery": unfold(array_join(arguments, "")).rlike(r"(?i)\bSELECT\b"),
    }
    kinds = [
        *(
            when(name.isin(_functions_accepting(kind)) & check, kind)
            for kind, check in kind_checks.items()
        ),
        when(name.isin(_functions_accepting(" any")), repeat(lit(" any"), arg_count)),
        lit(""),
    ]
    candidates = transform(
        array(*kinds), lambda kind: map_lookup(concat(name, kind), _TEMPLATES)
    )

    def render(template: Column) -> Column:
        tagged_args = array(first, regexp_replace(second, r"'(?=\d)", "'format"))
        args_sql = array_join(
            when(is_format & (arg_count == 2), tagged_args).otherwise(arguments), ", "
        )
        # Month and day names follow the letter case of their format element.
        case_wrappers = {"MON|DY": "UPPER(%s)", "mon|dy": "LOWER(%s)"}
        case_wrapper = first_match(
            (literal.rlike(pattern), call) for pattern, call in case_wrappers.items()
        )
        wrapper = coalesce(
            when(is_format & (name == "TO_CHAR"), case_wrapper), lit("%s")
        )
        call_sql = printf(wrapper, printf(template, args_sql, first, second, third))
        return when(template.isNotNull(), folded(call_sql))

    most_specific = get(F.filter(candidates, isnotnull), 0)
    return when(name.isin(_functions_accepting("")), let(most_specific, render))


def _functions_accepting(kinds: str) -> list[str]:
    """List the functions with a template signature that ends in these argument kinds."""
    return sorted(
        {signature.split()[0] for signature in _TEMPLATES if signature.endswith(kinds)}
    )


def _rewrite_date_arithmetic(flat: Column) -> Column:
    """Rewrite date arithmetic in days. Adding one more date than is subtracted yields a date."""

    def is_date(term: Column) -> Column:
        return term.rlike(_IS_DATE) & ~term.rlike("[*/]")

    def rewrite(terms: Column) -> Column:
        dates = F.filter(terms, is_date)
        net_date_count = size(dates) - 2 * size(
            F.filter(dates, lambda term: term.startswith("-"))
        )

        def to_days(term: Column) -> Column:
            days = regexp_replace(term, r"(?s)\A([-+]?\s*+)(.*\S)", "$1LEGACY_DAYS($2)")
            return when(is_date(term), days).otherwise(term)

        sum_expr = array_join(transform(terms, to_days), "")
        date_expr = concat(
            folded(format_string("LEGACY_DATE(%s)", sum_expr)), lit(_DATE_NOTE)
        )
        cases = [
            (size(dates) == 0, sum_expr),
            (net_date_count == 0, folded(sum_expr)),
            (net_date_count == 1, date_expr),
        ]
        return first_match(cases, folded(concat(lit("<?date_arithmetic?>"), sum_expr)))

    rewritten = replace_all(
        flat, _ARITHMETIC_CHAIN, lambda match: let(find_all(match, _TERM), rewrite)
    )
    case_arithmetic_pattern = (
        rf"""(?i)(?:{_DATE_NOTE}|{_DATE_NAME}"?)(?=\s*+[-+]\s*+CASE\b|\s++END\s*+[-+])"""
        rf"|\bEND(?=\s*+-\s*+[^\s,]*(?:{_DATE_NOTE}|{_DATE_NAME}\b))"
    )
    return regexp_replace(rewritten, case_arithmetic_pattern, "$0<?date_arithmetic?>")


def _rewrite_concatenation(flat: Column) -> Column:
    """Rewrite ``a || b`` to treat null operands as empty strings and an empty result as null."""

    def rewrite(match: Column) -> Column:
        prefix, chain = (
            regexp_extract(match, _CONCAT_CHAIN, group) for group in (1, 2)
        )
        operands = regexp_replace(chain, r"\s*\|\|\s*", ", ")
        return concat(prefix, folded(format_string(CALL_TEMPLATES["CONCAT"], operands)))

    return replace_all(flat, _CONCAT_CHAIN, rewrite)


def _add_null_ordering(window: Column) -> Column:
    """Make a window's null ordering explicit: the legacy dialect sorts nulls as the highest value."""

    def add_nulls_clause(sort_key: Column) -> Column:
        uncommented = regexp_replace(sort_key, MASKED_COMMENT, " ")
        null_orderings = [
            (uncommented.rlike(r"(?i)\bNULLS\b"), ""),
            (uncommented.rlike(r"(?i)\bDESC\b"), " NULLS FIRST "),
        ]
        return concat(sort_key, first_match(null_orderings, " NULLS LAST "))

    order_by_pattern = r"(?is)\bORDER\s++BY\b(?:(?!\b(?:ROWS|RANGE)\b).)++"
    return replace_all(
        window,
        order_by_pattern,
        lambda keys: replace_all(keys, "[^,]++", add_nulls_clause),
    )
