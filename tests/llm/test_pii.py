"""Tests for PII detection against reference regular expressions. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from caskbook.llm.jobs import personal_data
from caskbook.llm.pii import find_personal_data
from tests.llm.support import (
    ODD_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    write_corpus,
)


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def is_card(match: str) -> bool:
    luhn = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(match)))
    )
    return 13 <= len(extract_digits(match)) <= 19 and luhn % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def test_pii_counts_and_spans_equal_valid_leftmost_matches(spark, tmp_path):
    parts = [
        *"@@..-_+ ()\n",
        "a",
        "b.c",
        "x@y.z",
        "0",
        "25",
        "256",
        "0001",
        "1.2",
        "\U0001f377",
        "4111 1111",
        "1" * 8,
    ]
    parts += ["+1 555", "test "]
    rng = random.Random(0)
    texts = [
        *ODD_TEXTS,
        "a@b.c_d@e.f",
        "a@b.c " * 200,
        *("".join(rng.choices(parts, k=150)) for _ in range(300)),
    ]

    expected = []
    for text in texts:
        spans = {
            kind: [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        }
        serialized_spans = ",".join(
            span for kind_spans in spans.values() for span in kind_spans
        )
        expected.append(
            (
                *map(len, spans.values()),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )

    pii_df = personal_data(spark, write_corpus(tmp_path, texts))
    assert (
        collect_by_doc_id(pii_df, "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
        == expected
    )
    assert all(any(row[kind] for row in expected) for kind in range(4))


def test_masking_depends_on_checksums_and_context(spark):
    key = "0123456789abcdef" * 2
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay <IBAN> now",
        "\U0001f377 DE89370400440532013000.": "\U0001f377 <IBAN>.",
        "SSN: 123-45-6789": "SSN: <SSN>",
        "123456780 is the routing number": "<ROUTING> is the routing number",
        f"api_key={key}": "api_key=<SECRET>",
        "\ufeffme@10.0.0.1 or +1 (555) 555-0100": "\ufeff<EMAIL> or <PHONE>",
        "4111-1111-1111-1111, 4111-1111-1111-1112": "<CARD>, 4111-1111-1111-1112",
        **{
            text: text
            for text in [
                "GB83WEST12345698765432",
                "123-45-6789",
                "SSN 666-45-6789",
                f"commit {key}",
            ]
        },
        **{text: text for text in ["routing 123456789", "example SSN: 123-45-6789"]},
    }
    assert collect_by_doc_id(
        find_personal_data(make_documents_df(spark, expected)), "masked_text"
    ) == [*expected.values()]


def test_context_words_adjust_score(spark):
    texts = [
        "10.0.0.1",
        "client 10.0.0.1",
        "version 10.0.0.1",
        "client" + " " * 40 + "10.0.0.1",
        "ship 10.0.0.1",
    ]
    spans = collect_by_doc_id(
        find_personal_data(make_documents_df(spark, texts)), "spans"
    )
    assert [span["score"] for (span,) in spans] == [0.7, 1.0, 0.5, 0.7, 0.7]


def test_long_repetitive_input_does_not_cause_stack_overflow(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000,
        "+1" + "(" * 300_000,
        "a@" + "b." * 150_000,
    ]
    spans_per_doc = collect_by_doc_id(
        find_personal_data(make_documents_df(spark, [*texts, "a@b.c " * 20_000])),
        "spans",
    )
    assert [len(spans) for spans in spans_per_doc] == [0, 0, 0, 0, 1, 20_000]
