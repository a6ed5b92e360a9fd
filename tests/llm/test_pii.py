"""Tests for PII detection. All addresses, numbers and accounts are synthetic."""

import re

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from kilocast.llm.pii import RECOGNIZERS, detect_pii
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

CASES = {
    "😀 a.b@x.example.org.": [("email", "a.b@x.example.org")],
    "a@b.c_d@e.f and a@b@c.d": [
        ("email", "a@b.c"),
        ("email", "_d@e.f"),
        ("email", "b@c.d"),
    ],
    "10.0.0.255 not 10.0.0.256 nor 300.1.2.3.4": [("ip", "10.0.0.255")],
    "4111 1111-1111 1111, not 4111111111111112": [("card", "4111 1111-1111 1111")],
    "no retry within 4111111111111111 2222": [],
    "+1 (555) 555-0100. Too short: +1 555": [("phone", "+1 (555) 555-0100")],
    "+30569309025904": [("phone", "+30569309025904"), ("card", "30569309025904")],
    "1.2.3.4@x.org": [("email", "1.2.3.4@x.org"), ("ip", "1.2.3.4")],
    "GB82 WEST 1234 5698 7654 32, not GB83WEST12345698765432": [
        ("iban", "GB82 WEST 1234 5698 7654 32")
    ],
    "SSN: 123-45-6789": [("ssn", "123-45-6789")],
    "part 123-45-6789": [],
    "routing 123456780 or 123456789": [("routing", "123456780")],
    "call 555-555-0100": [("local_phone", "555-555-0100")],
    "call +1 (555) 555-0100": [("phone", "+1 (555) 555-0100")],
    "1" * 200_000 + ".1.1.1 " + "a" * 200_000 + " @ z@y.org": [("email", "z@y.org")],
}


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.sampled_from([*"a1.@-_+ (é", "1.2", "a@b.c"])).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    for recognizer in RECOGNIZERS[: len(REFERENCE_PATTERNS)]:
        expected = [
            match.span()
            for match in re.finditer(REFERENCE_PATTERNS[recognizer.kind], text)
        ]
        assert [
            match.span() for match in regex.finditer(recognizer.pattern, text)
        ] == expected


def test_spans_are_filtered_by_validators_and_context(spark):
    actual = collect_column(detect_pii(make_documents_df(spark, list(CASES))), "spans")
    for (text, expected), spans in zip(CASES.items(), actual, strict=True):
        assert [(span.kind, text[span.start : span.end]) for span in spans] == expected


def test_context_adjusts_score_without_dropping_base_spans(spark):
    texts = [f"{word} 4111111111111111" for word in ("Visa", "see", "invoice")]
    scores = collect_column(detect_pii(make_documents_df(spark, texts)), "spans.score")
    assert [score for (score,) in scores] == pytest.approx([1.0, 0.7, 0.4])


def test_handles_edge_case_texts_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_TEXTS), "SPANS")
    rows = detect_pii(docs).collect()
    assert [(row.spans, row["_result"], row["a.b"]) for row in rows] == [
        ([], "_result", "a.b")
    ] * len(EDGE_CASE_TEXTS)
    assert detect_pii(docs.limit(0)).collect() == []


def test_invalid_utf8_byte_counts_as_one_character(spark):
    (span,) = (
        detect_pii(spark.sql("SELECT string(X'FF') || 'a@b.c' AS text"))
        .select("spans")
        .first()
        .spans
    )
    assert (span.start, span.end) == (1, 6)


def test_detects_numbers_adjacent_to_words_and_digits(spark):
    # All numbers and addresses are synthetic or published examples.
    belgian_iban = "BE68 5390 0754 7034"
    austrian_iban = "AT61 1904 3002 3457 3201"
    card = "4111 1111 1111 1111"
    cases = {
        f"{belgian_iban} BIC ABCDBEBB": [("iban", belgian_iban)],
        f"{belgian_iban} {austrian_iban} EUR": [
            ("iban", belgian_iban),
            ("iban", austrian_iban),
        ],
        "ES9121000418450200051332 EUR": [("iban", "ES9121000418450200051332")],
        "BE68 5390 0754 7035 BIC": [],
        f"card {card} 11/27": [("embedded_card", card)],
        "amex 378282246310005 1234": [("embedded_card", "378282246310005")],
        "+1 (555) 555-0100 192.0.2.17": [
            ("local_phone", "(555) 555-0100"),
            ("ip", "192.0.2.17"),
        ],
        f"card {card}": [("card", card)],
        f"readings {card} 11": [],
        "card 4111 1111 1111 1112 11/27": [],
        "from 2001:db8::8a2e:370:7334.": [("ipv6", "2001:db8::8a2e:370:7334")],
        "[2001:db8:0:0:0:0:2:1]:80": [("ipv6", "2001:db8:0:0:0:0:2:1")],
        "2020:12:31 dead::beef:add 2001::db8::1 std::vector": [],
    }
    actual = collect_column(detect_pii(make_documents_df(spark, list(cases))), "spans")
    assert {
        text: [(s.kind, text[s.start : s.end]) for s in spans]
        for text, spans in zip(cases, actual)
    } == cases
