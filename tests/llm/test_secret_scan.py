"""Tests for regex-based and structural secret detection. All keys, tokens and passwords are synthetic."""

import base64
import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricebook.llm.queries import document_secrets
from pricebook.llm.secret_scan import PLAIN_KINDS, find_secrets, scan_secrets
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset

random_bytes = random.Random(1).randbytes


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2, "big")
    )
    return bytes([tag]) + length + content


def encode_length_prefixed(*parts):
    return b"".join(len(part).to_bytes(4, "big") + part for part in parts)


def encode_jwt(*parts):
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_confirmed_secrets(text):
    return [
        (kind, text[start:end])
        for kind, start, end in find_secrets(text.encode())
        if kind not in PLAIN_KINDS
    ]


RSA = encode_der(
    0x30, encode_der(2, b"\0"), *[encode_der(2, random_bytes(64)) for _ in range(8)]
)
KEYS = {
    "PKCS #1": RSA,
    "PKCS #8": encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_der(0x30, encode_der(6, random_bytes(9)), encode_der(5)),
        encode_der(4, RSA),
    ),
    "PKCS #8 of a curve": encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_der(0x30, encode_der(6, random_bytes(3))),
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted": encode_der(
        0x30,
        encode_der(
            0x30, encode_der(6, random_bytes(9)), encode_der(0x30, random_bytes(20))
        ),
        encode_der(4, random_bytes(160)),
    ),
    "SEC 1": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "OpenSSH": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(random_bytes(51), random_bytes(136)),
}


@pytest.mark.parametrize("name", KEYS)
def test_detects_key_in_each_encoding_and_rejects_invalid_lengths(name):
    key = KEYS[name]
    wrapped = base64.encodebytes(key).decode().strip()
    for encoded in (
        wrapped,
        wrapped.replace("\n", "\r\n  "),
        encode_jwt(key),
        key.hex(),
        key.hex().upper(),
    ):
        assert find_confirmed_secrets(
            f"é😀 -----BEGIN KEY-----\n{encoded}\n-----END KEY-----"
        ) == [("private_key", encoded)]
    json_escaped = wrapped.replace("\n", "\\n")
    assert find_confirmed_secrets(
        f'"-----BEGIN KEY-----\\n{json_escaped}\\n-----END KEY-----"'
    ) == [("private_key", json_escaped)]
    for malformed in (key[:-1], key + b"\0", key[:9] + key[10:]):
        assert (
            find_confirmed_secrets(encode_jwt(malformed))
            == find_confirmed_secrets(malformed.hex())
            == []
        )


@pytest.mark.parametrize(
    "gap", ["\n", " ", "\t", "\r\n\n  ", "\u00a0", "\\n", "\\r\\n"]
)
def test_detects_pem_key_with_any_line_width_and_whitespace(gap):
    def wrap_base64(data, width):
        return gap.join(re.findall(f".{{1,{width}}}", base64.b64encode(data).decode()))

    # Both the complete and the truncated keys are synthetic test data.
    for key in KEYS.values():
        for width in (1, 7, 32, 59, 63, 64):
            for label, header in (
                ("PRIVATE KEY", ""),
                ("DATA", "\nComment: made up\n"),
            ):
                pem_template = f"é -----BEGIN {label}-----{header}{gap}{{}}{gap}-----END {label}----- and "
                assert (
                    find_confirmed_secrets(
                        pem_template.format(wrap_base64(key, width)) * 2
                    )
                    == [("private_key", wrap_base64(key, width))] * 2
                )
                assert (
                    find_confirmed_secrets(
                        pem_template.format(wrap_base64(key[:-1], width))
                    )
                    == []
                )


def test_detects_each_unwrapped_key_on_consecutive_lines():
    lines = [encode_jwt(key) for key in KEYS.values()]
    assert find_confirmed_secrets("\n".join(lines)) == [
        ("private_key", line) for line in lines
    ]


def test_random_bytes_public_keys_and_malformed_keys_are_not_confirmed():
    public_key = encode_der(
        0x30,
        encode_der(0x30, encode_der(6, random_bytes(9))),
        encode_der(3, random_bytes(64)),
    )
    malformed_key = encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_der(0x30, encode_der(6, random_bytes(9))),
        encode_der(4, RSA[:-1]),
    )
    for data in (
        public_key,
        malformed_key,
        *[random_bytes(size) for size in range(15, 400)],
    ):
        assert find_confirmed_secrets(f"{encode_jwt(data)} {data.hex()}") == []


def test_jwt_requires_algorithm_and_signature():
    signed_token = encode_jwt(b'{"alg":"HS256"}', b'{"sub":"1"}', random_bytes(32))
    assert find_confirmed_secrets(f"Bearer {signed_token}.") == [
        ("signed_token", signed_token)
    ]
    for header in (
        b'{"alg":"none"}',
        b'{"typ":"JWT"}',
        b'{"alg":"HS256"',
        b'{"alg":12345}',
    ):
        assert find_confirmed_secrets(encode_jwt(header, b"{}", random_bytes(32))) == []
    assert find_confirmed_secrets(encode_jwt(b'{"alg":"HS256"}', b"{}", b"short")) == []


def test_reports_encoded_text_only_if_it_contains_a_secret():
    for encoded in (
        encode_jwt(b"password=made-up-1"),
        encode_jwt(base64.encodebytes(RSA)),
        b"secret: made-up-2".hex(),
    ):
        assert find_confirmed_secrets(f"data: {encoded}") == [("encoded", encoded)]
    assert find_confirmed_secrets(encode_jwt(b"nothing worth hiding in here")) == []


_PARTS = [
    "toKen",
    "api_key",
    "passwd",
    "ſecret",
    "=",
    ":",
    " ",
    "'",
    "AKIA",
    "A1" * 4,
    "0f" * 6,
    "x",
    "é",
    "😀",
    "\n",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(_PARTS), max_size=30).map("".join))
def test_plain_kinds_match_reference_regexes_with_minimum_lengths(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    expected = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.A | re.I)
        if len(match[2]) >= 6
    ]
    expected += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    expected += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    plain_spans = [
        span for span in find_secrets(text.encode()) if span[0] in PLAIN_KINDS
    ]
    assert plain_spans == sorted(expected, key=lambda span: span[1])


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "token=abcdef"),
        (None, "token=abcdef"),
        (3, "Z" * 2_000_000 + " token=abcdef"),
    ]
    actual = scan_secrets(
        with_conflicting_columns(documents(spark, rows)).selectExpr("*", "0 AS secrets")
    ).collect()
    assert to_multiset((row.doc_id, row.secrets) for row in actual) == to_multiset(
        [
            (1, []),
            (2, []),
            *[(None, [("assign", 0, 12)])] * 2,
            (3, [("assign", 2_000_001, 2_000_013)]),
        ]
    )
    assert_conflicting_columns_preserved(actual)
    assert scan_secrets(documents(spark, [])).collect() == []


def test_report_counts_and_checksum_cover_only_plain_kinds(spark, tmp_path):
    key = KEYS["PKCS #8 of a curve"].hex()
    documents(spark, [(1, f"é secret={key}"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    plain_spans = "assign:2:105,hex:9:105"
    assert to_multiset(document_secrets(spark, str(tmp_path))) == to_multiset(
        [
            (
                1,
                1,
                0,
                1,
                hashlib.sha256(plain_spans.encode()).hexdigest(),
                f"{plain_spans},private_key:9:105",
            ),
            (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        ]
    )
