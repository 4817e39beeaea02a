"""Detect and redact PII and secrets in text using anchor-based matching.

A single Aho-Corasick scan finds anchors: substrings that a match must contain or follow, such as
an at-sign, a digit, a URL scheme or the keyword "password". A parser for each PII kind then expands
the anchor in both directions and validates the candidate. Text without anchors costs only the scan.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable
from functools import cache
from itertools import product
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from tierhouse.llm.workers import apply_text_udf

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# Keywords that precede each kind of value, and street name suffixes.
SECRET_KEYWORDS = (
    "api_key",
    "apikey",
    "access_key",
    "passwd",
    "password",
    "secret",
    "token",
)
ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "compte",
    "cuenta",
    "konto",
    "passport",
    "routing",
)
NATIONAL_ID_KEYWORDS = ("social security", "ssn")
PHONE_KEYWORDS = ("call", "fax", "mobile", "phone", "tel")
STREET_SUFFIXES = (
    "Ave",
    "Avenue",
    "Blvd",
    "Boulevard",
    "Drive",
    "Lane",
    "Rd",
    "Road",
    "Street",
)

_DIGITS = frozenset(string.digits)
_UPPERCASE_CHARS = frozenset(string.ascii_uppercase)
_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")

# Patterns that expand an anchor to the right. Each is only tried at a single position.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]++")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
_USER_AND_PASSWORD = re.compile(r"([^\s/:@]++:[^\s/@]++)@")
_ASSIGNED_VALUE = re.compile(
    r"""(?:_\w{1,20})?["']? {0,3}[:=] {0,3}["']?([\w+/=.~@#$%^&*!-]{6,})"""
)
_LABEL = r"(?i: ?(?:number|nummer|no|nr|id))?[ .:#=]{1,4}(?:is )?"
_ACCOUNT_NUMBER = re.compile(_LABEL + r"([A-Z]{0,2}[0-9](?:[ -]?[0-9]){5,19})\b")
_NATIONAL_ID = re.compile(
    _LABEL + r"((?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?[0-9]{4})\b"
)
_LOCAL_PHONE = re.compile(_LABEL + r"(\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14})\b")
_STREET_ADDRESS_PREFIX = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]? (?:[A-Z0-9][\w.'-]{0,20} ){1,3}\Z"
)
_MAX_ADDRESS_PREFIX_LENGTH = 75


class Span(NamedTuple):
    """A span of text as code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


class _ParseResult(NamedTuple):
    """The range a parser consumed. It is not parsed again for the same kind, even if invalid."""

    start: int
    end: int
    is_valid: bool = True


# A parser takes the text, the anchor's start and end offsets, and the minimum start offset.
_Parser = Callable[[str, int, int, int], _ParseResult | None]


def find_personal_data(documents: DataFrame, output: str = "spans") -> DataFrame:
    """Add an ``output`` column with the kind, start and end of each PII span in the full ``text``.

    Spans are sorted by start offset, then by ``PII_KINDS`` order. Spans of the same kind never
    overlap, and null or empty text has none. Rows are processed independently with no shuffle, so
    duplicates are preserved and empty input returns no rows. Other columns pass through, including
    nulls, and an existing ``output`` column is overwritten.
    """
    return documents.withColumn(output, apply_text_udf(spans_in, SPANS_TYPE, "text"))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[email]``. Null text becomes empty."""
    return documents.withColumn("text", apply_text_udf(redacted, "string", "text"))


def spans_in(text: str) -> list[Span]:
    """Return the PII spans in a string."""
    # Unlike ``str.lower``, this preserves character offsets.
    lowercase_text = text.encode("ascii", "replace").lower().decode()
    spans = []
    last_end_by_kind = dict.fromkeys(PII_KINDS, 0)
    for end_index, (length, kinds) in _automaton().iter(lowercase_text):
        anchor = end_index + 1 - length
        for kind in kinds:
            floor = last_end_by_kind[kind]
            if anchor >= floor and (
                result := _RULES[kind][1](text, anchor, end_index + 1, floor)
            ):
                last_end_by_kind[kind] = result.end
                if result.is_valid:
                    spans.append(Span(kind, result.start, result.end))
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def redacted(text: str) -> str:
    """Redact the PII in a string. Overlapping spans merge into the first span's placeholder."""
    parts, position = [], 0
    for kind, start, end in spans_in(text):
        if start >= position:
            parts += [text[position:start], f"[{kind}]"]
        position = max(position, end)
    return "".join(parts) + text[position:]


def _find_run_start(
    text: str, position: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while position > floor and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in _DIGITS]


def _parse_email(text: str, anchor: int, after: int, floor: int) -> _ParseResult | None:
    start = _find_run_start(text, anchor, floor, _EMAIL_LOCAL_CHARS)
    domain = _DOMAIN.match(text, after)
    return _ParseResult(start, domain.end()) if domain and start < anchor else None


def _parse_ipv4(text: str, anchor: int, after: int, floor: int) -> _ParseResult | None:
    if not (
        match := _DOTTED_QUAD.match(text, _find_run_start(text, anchor, floor, _DIGITS))
    ):
        return None
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return _ParseResult(
        *match.span(), all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    )


def _parse_card(text: str, anchor: int, after: int, floor: int) -> _ParseResult:
    match = _DIGIT_GROUPS.match(text, anchor)
    digits = _extract_digits(match[0])
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return _ParseResult(*match.span(), 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)


def _parse_phone(text: str, anchor: int, after: int, floor: int) -> _ParseResult | None:
    match = _INTERNATIONAL_PHONE.match(text, anchor)
    return match and _ParseResult(
        *match.span(), 10 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_ipv6(text: str, anchor: int, after: int, floor: int) -> _ParseResult:
    match = _HEX_GROUPS.match(text, _find_run_start(text, anchor, floor, _IPV6_CHARS))
    start, end = match.span()
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return _ParseResult(start, end, False)
    is_inside_word = (
        text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()
    )
    is_likely_address = end - start >= 7 and any(_extract_digits(match[0]))
    return _ParseResult(start, end, is_likely_address and not is_inside_word)


def _parse_iban(text: str, anchor: int, after: int, floor: int) -> _ParseResult | None:
    start = _find_run_start(text, anchor, floor, _UPPERCASE_CHARS)
    if anchor - start != 2 or not (match := _IBAN.match(text, start)):
        return None
    # The match may include a trailing uppercase word, so trim groups until the checksum passes.
    candidate = match[0]
    while len(compact := candidate.replace(" ", "")) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        ):
            return _ParseResult(start, start + len(candidate))
        candidate = candidate.rpartition(" ")[0]
    return None


def _parse_street_address(
    text: str, anchor: int, after: int, floor: int
) -> _ParseResult | None:
    if (
        text[anchor + 1 : after] not in STREET_SUFFIXES
        or text[after : after + 1].isalnum()
    ):
        return None
    match = _STREET_ADDRESS_PREFIX.search(
        text, max(floor, anchor - _MAX_ADDRESS_PREFIX_LENGTH), anchor + 1
    )
    return match and _ParseResult(match.start(), after)


def _parse_secret(
    text: str, anchor: int, after: int, floor: int
) -> _ParseResult | None:
    if not (match := _ASSIGNED_VALUE.match(text, after)):
        return None
    is_quoted = text[match.start(1) - 1] in "\"'"
    return _ParseResult(*match.span(1), is_quoted or bool(_extract_digits(match[1])))


def _make_value_parser(pattern: re.Pattern[str]) -> _Parser:
    def parse(text: str, anchor: int, after: int, floor: int) -> _ParseResult | None:
        match = pattern.match(text, after)
        return match and _ParseResult(*match.span(1))

    return parse


# Maps each PII kind to its lowercase anchors and its parser.
_RULES: dict[str, tuple[tuple[str, ...], _Parser]] = {
    "email": (("@",), _parse_email),
    "ip": (tuple(map(".".join, product(string.digits, repeat=2))), _parse_ipv4),
    "card": (tuple(string.digits), _parse_card),
    "phone": (tuple(f"+{digit}" for digit in string.digits), _parse_phone),
    "local_phone": (PHONE_KEYWORDS, _make_value_parser(_LOCAL_PHONE)),
    "ipv6": ((":",), _parse_ipv6),
    "iban": (tuple(string.digits), _parse_iban),
    "account": (ACCOUNT_KEYWORDS, _make_value_parser(_ACCOUNT_NUMBER)),
    "national_id": (NATIONAL_ID_KEYWORDS, _make_value_parser(_NATIONAL_ID)),
    "street": (
        tuple(f" {suffix.lower()}" for suffix in STREET_SUFFIXES),
        _parse_street_address,
    ),
    "login": (("://",), _make_value_parser(_USER_AND_PASSWORD)),
    "secret": (SECRET_KEYWORDS, _parse_secret),
}
PII_KINDS = tuple(_RULES)


@cache
def _automaton() -> ahocorasick.Automaton:
    kinds_by_anchor = defaultdict(list)
    for kind, (anchors, _) in _RULES.items():
        for anchor in anchors:
            kinds_by_anchor[anchor].append(kind)
    automaton = ahocorasick.Automaton()
    for anchor, kinds in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    return automaton
