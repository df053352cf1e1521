"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import math
import random
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockflow.llm.queries import document_secrets
from stockflow.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    with_conflicting_columns,
)

HEX_TOKEN = "9f3b7c1e5a0d8e2f46b1c7a3"
RANDOM_TOKEN = "q7Zk2VxP9mWb4RtY1cLh8NgD"
UUID = "7c9E6679-7425-40de-944B-e07fc1f90ae7"


def scan(text):
    return [
        (kind, text[start:end])
        for kind, start, end in SecretScanner().scan_all(pa.array([text]))[0]
    ]


@settings(database=None, deadline=None)
@given(st.text("abcdef", min_size=8, max_size=60), st.integers(1, 8))
def test_incremental_entropy_matches_full_recomputation(text, window):
    distributions = [
        [n / window for n in Counter(text[i : i + window]).values()]
        for i in range(len(text) - window + 1)
    ]
    expected = [
        -sum(p * math.log2(p) for p in distribution) for distribution in distributions
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('é "API_Key" : "hunter22"', [("assign", "hunter22")]),
        ("password=short", []),
        ("token: token : abcdefg", []),
        ("to\N{KELVIN SIGN}en=abcdefg", []),
        (
            f"secret={HEX_TOKEN}",
            [("assign", HEX_TOKEN), ("hex", HEX_TOKEN), ("entropy", HEX_TOKEN)],
        ),
        ("AKIA" + "A" * 16 + " AKIA" + "A" * 15, [("access", "AKIA" + "A" * 16)]),
        ("password=example_value", [("assign", "example_value")]),
        (f"use {RANDOM_TOKEN}.", [("entropy", RANDOM_TOKEN)]),
        (f"use {HEX_TOKEN.upper()}", [("entropy", HEX_TOKEN.upper())]),
        (
            "a" * 500 + RANDOM_TOKEN + "a" * 9,
            [("hex", "a" * 500), ("entropy", "a" * 500 + RANDOM_TOKEN + "a" * 9)],
        ),
    ],
)
def test_scan_returns_expected_findings(text, expected):
    assert scan(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        f"id {UUID}",
        f"integrity sha384-{RANDOM_TOKEN}",
        f"data:image/png;base64,{RANDOM_TOKEN}",
        f"{RANDOM_TOKEN}EXAMPLE",
        f"{RANDOM_TOKEN}/x8EXAMPLEKEY",
        "YOUR_API_KEY_goes_here_2",
        "XMLHttpRequestUploadProgress2Event getElementsByTagNameNS AbstractJDBCConnectionFactoryV2Impl",
        "AbstractSingletonProxyFactoryBean /Users/jack/Library/Python3/my_work",
        string.ascii_letters + string.digits,
        generate_text(1).replace(" ", "").capitalize(),
    ],
)
def test_benign_strings_are_not_flagged(text):
    assert scan(text) == []


@pytest.mark.parametrize(
    "layout",
    [
        "https://a.example/sample/{}",
        "YOUR_KEY={}",
        "dummy_user_key={}",
        "/12345678/{}",
        "{}/" + UUID,
        UUID + "/{}",
    ],
)
def test_allowlisted_string_does_not_suppress_adjacent_key(layout):
    [(kind, matched_text)] = scan(layout.format(RANDOM_TOKEN))
    assert (
        kind == "entropy" and RANDOM_TOKEN in matched_text and UUID not in matched_text
    )


def test_keys_with_different_charsets_in_one_candidate_are_each_reported_once():
    upper_hex = hashlib.sha1(b"made up").hexdigest().upper()
    assert scan(f"{RANDOM_TOKEN}/{UUID}/{upper_hex}") == [
        ("entropy", f"{RANDOM_TOKEN}/"),
        ("entropy", upper_hex),
    ]
    assert scan(f"{upper_hex}/{UUID}/{RANDOM_TOKEN}") == [
        ("entropy", upper_hex),
        ("entropy", f"/{RANDOM_TOKEN}"),
    ]


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_letters + string.digits + "+/", string.ascii_uppercase + "234567"],
)
def test_detects_random_keys(alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(1000)]
    assert sum(map(bool, SecretScanner().scan_all(pa.array(keys)))) > 985


def test_handles_edge_case_rows(spark):
    padding = "long road " * 40_000
    docs = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_TEXTS[:-1], f"{padding}token={HEX_TOKEN} and {RANDOM_TOKEN}"],
        ),
        "secrets",
    )
    assert [len(findings) for findings in column(find_secrets(docs), "secrets")] == [
        0
    ] * (len(EDGE_CASE_TEXTS) - 1) + [4]
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert column(redacted, "text") == [
        *EDGE_CASE_TEXTS[:-1],
        f"{padding}token=[SECRET] and [SECRET]",
    ]
    assert find_secrets(documents(spark, [])).isEmpty()


def test_report_hashes_pattern_matches_and_lists_all_spans(spark, tmp_path):
    documents(spark, [None, f"😀 token={HEX_TOKEN} {RANDOM_TOKEN}"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "assign:2:32,hex:8:32"
    assert sorted(map(tuple, document_secrets(spark, str(tmp_path)).collect())) == [
        (0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},entropy:8:32,entropy:33:57",
        ),
    ]


def test_report_starts_assignment_span_at_keyword_but_filters_on_value(spark, tmp_path):
    expected = {
        'é "API_Key" : "hunter22"': "assign:3:23",
        "password=short": "",
        "passwd=sixsix": "assign:0:13",
        "0" * 24 + "apikey=AKIA" + "A" * 16: "hex:0:25,assign:24:51,access:31:51",
    }
    documents(spark, list(expected)).write.parquet(str(tmp_path / "documents.parquet"))
    digests = column(document_secrets(spark, str(tmp_path)), "base_sha256")
    assert digests == [
        hashlib.sha256(base_spans.encode()).hexdigest()
        for base_spans in expected.values()
    ]
