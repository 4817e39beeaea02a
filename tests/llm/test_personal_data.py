"""Test anchor-based PII detection against reference regexes. All PII and secrets are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, random_text, table
from tests.support.compare import assert_rows_equal
from tierhouse.llm import jobs
from tierhouse.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    spans_in,
)


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    reversed_digits = enumerate(extract_digits(text)[::-1])
    luhn_terms = (
        2 * digit - 9 * (digit > 4) if pos % 2 else digit
        for pos, digit in reversed_digits
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"@.+- ()a0İ😀\n",
    "1.2",
    "255.",
    "256",
    "x.io",
    "4111 1111",
    "1111",
    "+1 555",
    "0100",
]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_anchor_expansion_matches_leftmost_regex_search(text):
    assert [
        span for span in spans_in(text) if span.kind in REFERENCE_DETECTORS
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("İ😀 a@b.io@c.io", "email", "a@b.io"),
        ("999.1.1.1.2.3.4.5", "ip", "2.3.4.5"),
        ("pay 4111-1111-1111-1111.", "card", "4111-1111-1111-1111"),
        ("Tel: (555) 010-0199, ok", "local_phone", "(555) 010-0199"),
        ("from 2001:db8::7 on", "ipv6", "2001:db8::7"),
        ("to GB82 WEST 1234 5698 7654 32 NOW", "iban", "GB82 WEST 1234 5698 7654 32"),
        ("Account no. 00123456 is", "account", "00123456"),
        ("SSN: 078-05-1120", "national_id", "078-05-1120"),
        ("at 12 Made Up Street, here", "street", "12 Made Up Street"),
        ("ftp://ann:pw@host/", "login", "ann:pw"),
        ('API_KEY = "madeup0123456789"', "secret", "madeup0123456789"),
    ],
)
def test_detects_exact_span_for_each_pii_type(text, kind, value):
    assert [(span.kind, text[span.start : span.end]) for span in spans_in(text)] == [
        (kind, value)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "version 1.2.3 at 10:30:15, see std::vector and @someone",
        "GB00 WEST 1234 5698 and 4111 1111 1111 1112",
        "the secret: nothing. An account of 3 long roads, https://example.org/a@",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert spans_in(text) == []


def test_report_matches_reference_detectors(spark, corpus_dir):
    def build_expected_row(document):
        spans = reference_pii_spans(document["text"] or "")
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        return (
            document["doc_id"],
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    report_df = jobs.personal_data_report(spark, corpus_dir)
    assert_rows_equal(
        report_df.drop("spans"), map(build_expected_row, table(corpus_dir, "documents"))
    )
    assert not report_df.filter("spans LIKE '%secret:%'").isEmpty()


def test_redacts_pii_at_end_of_very_long_text(spark):
    long_text = random_text(200_000, "long")
    docs_df = documents(
        spark, [(1, f"{long_text} 10.0.0.1@x.io or +1 555 010 0199"), (None, None)]
    )
    assert_rows_equal(
        redact_personal_data(docs_df),
        [(1, f"{long_text} [email] or [phone]"), (None, "")],
    )


def test_edge_case_rows_pass_through(odd_documents, no_documents):
    result_df = find_personal_data(odd_documents, output="key")
    assert_rows_equal(result_df.drop("key"), odd_documents.drop("key"))
    assert result_df.filter("size(key) > 0").isEmpty()
    assert find_personal_data(no_documents).isEmpty()
