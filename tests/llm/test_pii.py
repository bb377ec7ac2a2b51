"""Test PII detection and redaction. All addresses, numbers, names and keys are synthetic."""

import random
import re

import numpy as np
import pytest

from sagwatch.llm.pii import estimate_reliabilities, detect_pii, fit_span_classifier
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_df,
    uses_python_udf,
    create_df_with_extra_columns,
)


def digits(value):
    return [int(c) for c in value if c.isdigit()]


def is_card(value):
    weighted_digits = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(value)))
    ]
    return (
        13 <= len(weighted_digits) <= 19
        and sum(n // 10 + n % 10 for n in weighted_digits) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}

REDACTIONS = {
    "😀 mail jo.doe@mail.example.com.": "😀 mail [EMAIL].",
    "pay 4111 1111 1111 1111 from 10.0.0.256 or 10.0.0.255": "pay [CARD] from 10.0.0.256 or [IP]",
    "ring +1 (415) 555-0100 or call 415-555-0199.": "ring [PHONE] or call [LOCAL_PHONE].",
    "write to jo [at] gmail [dot] com": "write to [SPELLED_EMAIL]",
    'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
    "Dear Maria Lopez, ship to 12 Elm Tree Road.": "Dear [NAME], ship to [ADDRESS].",
    "IBAN GB82 WEST 1234 5698 7654 32, SSN 123-45-6789": "IBAN [IBAN], SSN [NATIONAL_ID]",
    "born 01.02.1980, client 2001:db8:0:1::7": "born [BIRTH_DATE], client [IPV6]",
    "my account 123456789 is empty": "my account [ACCOUNT] is empty",
    "1.2.3.4@host.example is both": "[EMAIL] is both",
}
NON_PII_TEXTS = [
    "Released under the Apache License on 2020-01-31.",
    "See commit 0123456789abcdef0123456789abcdef01234567 and order 12345678.",
    "A parcel numbered 4111111111111112 was lost.",
    "The rain fell on Green Hills for 12 days.",
]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(
        create_df(spark, enumerate([*REDACTIONS, *NON_PII_TEXTS] * 20))
    )


def test_base_spans_match_reference_rules(spark, classifier):
    rng = random.Random(7)
    fragments = [
        *"ab@@....--  +()_é😀\n",
        "1",
        "25",
        "256",
        "007",
        "a@b.c",
        "4111111111111111",
        "+49 30",
        "1.2.3",
        "5555 ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(600)
    ] + EDGE_CASE_ROWS
    result_rows = detect_pii(create_df(spark, rows), classifier).collect()
    assert len(result_rows) == len(rows) and {
        span.kind for row in result_rows for span in row.spans
    } >= set(REFERENCE_RULES)
    for row in result_rows:
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, row.text or "")
            if is_valid(match[0])
        ]
        assert sorted(
            (span.kind, span.start, span.end) for span in row.spans if span.base
        ) == sorted(expected)


def test_classifier_adds_spans_and_preserves_non_pii_text(spark, classifier):
    result_df = detect_pii(
        create_df(spark, enumerate([*REDACTIONS, *NON_PII_TEXTS, None, ""])), classifier
    )
    assert {row.text: row.redacted for row in result_df.collect()} == REDACTIONS | {
        t: t for t in [*NON_PII_TEXTS, None, ""]
    }
    assert not uses_python_udf(result_df)


def test_handles_long_character_runs_and_many_spans(spark, classifier):
    long_texts = [
        "a" * 300_000 + " x@y.zz",
        "7" * 300_000,
        "1 " * 100_000,
        "a@" + "b." * 100_000 + "c",
    ]
    result_df = detect_pii(
        create_df(spark, enumerate([*long_texts, "é a@b.cc " * 20_000])), classifier
    )
    _, span_counts, redacted = zip(
        *sorted(result_df.selectExpr("doc_id", "size(spans)", "redacted").collect())
    )
    assert span_counts == (1, 0, 0, 1, 20_000) and redacted[-1] == "é [EMAIL] " * 20_000


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((50_000, 4)) < 0.7
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True), 0.3
    ) == pytest.approx(true_reliabilities, abs=0.02)


def test_handles_empty_input_and_column_name_collisions(spark):
    untrained_classifier = fit_span_classifier(create_df(spark, []))
    assert detect_pii(create_df(spark, []), untrained_classifier).collect() == []
    row = detect_pii(
        create_df_with_extra_columns(spark, [(1, "a@b.cc")], "value", "body", "spans"),
        untrained_classifier,
    ).first()
    assert (row.value, row.body, row.redacted) == ("value", "body", "[EMAIL]")
