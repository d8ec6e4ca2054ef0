"""Tests for the secret scanner, using a regex reference implementation and checksummed tokens.

All credentials in this file are fake.
"""

import hashlib
import random
import re
import string
import zlib

import pytest

from hoopmart.llm.secret_scan import SHAPE_RULES, find_secrets, redact_secrets
from tests.llm.corpus import assert_conflicting_columns_preserved, make_docs_df
from tests.support.compare import sorted_values

FRAGMENTS = [
    *"password PassWD secret secretoken TOKEN api_key ApiKey api__key AKIA akia".split(),
    *("=", ":", " ", "  ", "'", '"', "\n", "é", "🙂", "K", "abc", "Zz9+/_.-"),
    *("0123456789ab", "deadbeefcafe", "ABCDEFGH", "23456789"),
]


def by_regular_expressions(text):
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**place % base] for place in reversed(range(width))
    )


def make_crc_token(prefix):
    body = "MadeUpForTheTest" + "x" * 14
    base62 = string.digits + string.ascii_letters.swapcase()
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), base62, 6)


def wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    base58 = re.sub("[0OIl]", "", string.digits + string.ascii_letters.swapcase())
    return encode_base_n(int.from_bytes(payload + checksum), base58, 111)


def find_secret_spans(spark, texts, **options):
    scanned = find_secrets(make_docs_df(spark, enumerate(texts)), **options)
    return [
        list(map(tuple, spans))
        for _, spans in sorted_values(scanned, "doc_id", "secrets")
    ]


def test_shape_rules_match_regex_reference(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(1_500)]
    expected = list(map(by_regular_expressions, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert find_secret_spans(spark, texts, rules=SHAPE_RULES) == expected


@pytest.mark.parametrize(
    ("kind", "token"),
    [
        ("github_token", make_crc_token("ghp_")),
        ("npm_token", make_crc_token("npm_")),
        ("wallet_key", wallet_key()),
        ("age_key", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
        ("card_number", "card no. 4111 1111 1111 1111"),
    ],
)
def test_detects_token_only_with_valid_checksum(spark, kind, token):
    invalid_token = token[:-1] + ("2" if token[-1] != "2" else "3")
    spans = find_secret_spans(spark, [f"é {token}.", f"é {invalid_token}."])
    assert spans == [[(kind, 2, 2 + len(token))], []]


def test_handles_edge_cases_and_scans_to_end_of_long_text(spark):
    long_text = "token -----BEGIN PRIVATE KEY----- " * 30_000 + "AKIA" + "Q" * 16
    rows = [
        (None, None),
        (1, ""),
        (2, "passwd=abcdef"),
        (2, "passwd=abcdef"),
        (3, long_text),
    ]
    scanned = find_secrets(make_docs_df(spark, rows).selectExpr("*", "1 AS secrets"))
    assert sorted_values(scanned, "doc_id", "secrets.end") == [
        (None, []),
        (1, []),
        (2, [13]),
        (2, [13]),
        (3, [len(long_text)]),
    ]
    assert_conflicting_columns_preserved(scanned)
    assert find_secrets(make_docs_df(spark, [])).isEmpty()


def test_redaction_merges_overlapping_secrets(spark):
    key = "-----BEGIN EC PRIVATE KEY-----\nbWFkZS11cA==\n-----END EC PRIVATE KEY-----"
    rows = [(1, f"é token={'a' * 30} and {key}!"), (2, None), (3, "clean")]
    redacted = sorted_values(
        redact_secrets(make_docs_df(spark, rows)), "doc_id", "text"
    )
    assert redacted == [(1, "é [SECRET] and [SECRET]!"), (2, None), (3, "clean")]
