"""Test the secret scanner against reference regexes. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs
from shelfcast.llm.secret_scan import (
    BASE58,
    BASE62,
    SHAPE_RULES,
    Rule,
    Scanner,
    with_secrets,
)
from tests.llm.corpus import LONG_TEXT, documents
from tests.support import run_sql

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]

TEXT_FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "secretoken",
        "api_key",
        "APIKEY",
        "to\u212aen",
        "AKIA",
        "akia",
    ),
    *(
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "x",
        "1234567",
        "ABCDEF012345",
        "0123456789abcdef",
    ),
]


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** p % len(alphabet)]
        for p in reversed(range(width))
    )


def service_token():
    body = "MadeUpForATest" + "x" * 16
    return f"ghp_{body}{encode_base_n(zlib.crc32(body.encode()), BASE62, 6)}"


def wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload + checksum), BASE58, 111)


@settings(max_examples=2000, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=25).map("".join))
def test_prefilter_does_not_change_matches(text):
    assert Scanner(SHAPE_RULES).find(text) == reference_secret_spans(text)


def test_match_below_min_length_suppresses_overlapping_match():
    assert Scanner().find("token=secret: 123456789") == []


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("service_token", service_token()),
        ("wallet_key", wallet_key()),
        ("card", "4111111111111111"),
        ("card", "4111 1111 1111 1111"),
    ],
)
def test_match_requires_valid_checksum(kind, secret):
    assert Scanner().find(f"see {secret}.") == [(kind, 4, 4 + len(secret))]
    assert Scanner().find(f"see {secret[:-2]}2{secret[-1]}.") == []


def test_rejects_keyword_containing_another_keyword():
    with pytest.raises(ValueError, match="contains another"):
        Scanner([Rule("pin", ("pin", "spin"), r"s?pin \d+")])


def test_reports_spans_and_redacts_secrets(spark):
    texts = [f"😀 token={'a1' * 16}!", f"{LONG_TEXT} AKIA{'Z' * 12}", None, ""]
    result_df = (
        with_secrets(documents(spark, texts))
        .orderBy("doc_id")
        .select("secrets", "redacted_text")
    )
    assert result_df.collect() == [
        ([("assign", 2, 40), ("hex", 8, 40)], "😀 <SECRET>!"),
        (
            [("access", len(LONG_TEXT) + 1, len(LONG_TEXT) + 17)],
            f"{LONG_TEXT} <SECRET>",
        ),
        ([], None),
        ([], ""),
    ]


def test_secret_findings_match_reference_regexes(spark, medium_dir):
    expected = []
    for document in run_sql("FROM documents ORDER BY doc_id", medium_dir).to_pylist():
        spans = reference_secret_spans(document["text"])
        counts = (
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                document["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert (
        sorted(jobs.secret_findings(spark, medium_dir).drop("spans").collect())
        == expected
    )
