"""Secrets are detected by regex and confirmed by structural validation.

Every key, token and password in this file is fake test data and grants no access.
"""

import base64
import hashlib
import json
import re
import struct
import sys
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cubeloom.llm import secret_scan
from cubeloom.llm.key_formats import is_pgp_secret_key, detect_private_key
from cubeloom.llm.queries import secret_spans
from cubeloom.llm.secret_scan import find_secrets, scan_secrets
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_dataframe, with_conflicting_columns

FAKE_KEY_BYTES = hashlib.sha512(b"made up").digest()


def encode_der(tag, *parts):
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def integers(*numbers):
    return [
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    ]


def encode_length_prefixed(*fields):
    return b"".join(struct.pack(">I", len(field)) + field for field in fields)


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(label, data):
    lines = textwrap.wrap(b64(data), 64)
    return "\n".join([f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"])


def token(header, *segments):
    parts = [json.dumps(header).encode(), *segments]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**127 - 1, 2**521 - 1
RSA = encode_der(0x30, *integers(0, P * Q, 65537, Q + 2, P, Q, 5, 7, 11))
ALGORITHM = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
PKCS8 = encode_der(
    0x30, *integers(0), ALGORITHM, encode_der(4, encode_der(4, FAKE_KEY_BYTES[:32]))
)
EC = encode_der(
    0x30,
    *integers(1),
    encode_der(4, FAKE_KEY_BYTES[:32]),
    encode_der(0xA0, encode_der(6, b"\x2b\x81\x04\x00\x0a")),
)
SSH = (
    b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(FAKE_KEY_BYTES, FAKE_KEY_BYTES)
)
PGP = bytes([0xC5, 70, 4, 0, 0, 0, 0, 22]) + FAKE_KEY_BYTES
SIGNED_JWT = token(
    {"alg": "HS256", "typ": "JWT"}, b'{"sub":"nobody"}', FAKE_KEY_BYTES[:32]
)
ENCRYPTED_JWT = token(
    {"alg": "dir", "enc": "A128GCM"},
    b"",
    FAKE_KEY_BYTES[:12],
    FAKE_KEY_BYTES,
    FAKE_KEY_BYTES[:16],
)

CONFIRMED_SECRETS = [
    ("rsa_private_key", encode_pem("RSA PRIVATE KEY", RSA)),
    ("rsa_private_key", encode_pem("RSA PRIVATE KEY", RSA).replace("\n", "\\n")),
    ("rsa_private_key", "\r\n  ".join(textwrap.wrap(b64(RSA), 76))),
    ("pkcs8_private_key", b64(PKCS8)),
    ("pkcs8_private_key", PKCS8.hex().upper()),
    ("ec_private_key", EC.hex()),
    ("openssh_private_key", encode_pem("OPENSSH PRIVATE KEY", SSH)),
    ("pgp_private_key", encode_pem("PGP PRIVATE KEY BLOCK", PGP)),
    ("keyid", "ASIA" + base64.b32encode(FAKE_KEY_BYTES[:10]).decode()),
    ("signed_token", SIGNED_JWT),
    ("encrypted_token", ENCRYPTED_JWT),
    ("encoded_secret", b64(b'{"password": "made-up-value"}')),
    (
        "encoded_secret",
        b64(b64(encode_pem("PRIVATE KEY", PKCS8).encode()).encode().hex().encode()),
    ),
]


def confirmed(text):
    return [(x.kind, text[x.start : x.end]) for x in find_secrets(text) if x.confirmed]


def find_regex_matches(text):
    keyword_regex = "(password|passwd|secret|token|api_?key)"
    assignment_regex = (
        keyword_regex + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", re.compile(assignment_regex, re.IGNORECASE | re.ASCII), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    "kind, secret", CONFIRMED_SECRETS, ids=[kind for kind, _ in CONFIRMED_SECRETS]
)
@pytest.mark.parametrize("after", [". So", "\nSo it", "\nI"])
def test_confirms_structurally_valid_secrets(kind, secret, after):
    assert confirmed(f"é🙂 {secret}{after} ends") == [(kind, secret)]


@pytest.mark.parametrize(
    "candidate",
    [
        b64(FAKE_KEY_BYTES),
        b64(RSA[:-1]),
        b64(encode_der(0x30, *integers(0, P * Q + 2, 65537, 3, P, Q, 5, 7, 11))),
        b64(PKCS8.replace(b"\x06\x03", b"\x06\x04")),
        encode_pem(
            "PUBLIC KEY",
            encode_der(0x30, ALGORITHM, encode_der(3, FAKE_KEY_BYTES[:33])),
        ),
        encode_pem("OPENSSH PRIVATE KEY", SSH[:-9]),
        encode_pem("RSA PRIVATE KEY", b"your key goes here"),
        token({"alg": "HS256"}, b"{}", FAKE_KEY_BYTES[:20]),
        token({"typ": "nothing"}, b"{}", FAKE_KEY_BYTES[:32]),
        b64(b"just a harmless sentence"),
        "Basic understanding",
        "AKIA" + "0189" * 4,
    ],
    ids=range(12),
)
def test_false_positives_are_not_confirmed(candidate):
    assert confirmed(f"see {candidate} here") == []


def test_confirms_basic_auth_credentials():
    credentials = b64(b"nobody:made-up")
    assert confirmed(f"Authorization: Basic {credentials}") == [
        ("basic_login", credentials)
    ]


SECRET_KEYWORDS = ["ToKeN", "to\N{KELVIN SIGN}en", "api_key"]
TEXT_FRAGMENTS = [
    *SECRET_KEYWORDS,
    "=",
    ": ",
    '"',
    "AKIA",
    "A7" * 5,
    "0f" * 8,
    "\n",
    "é",
    SIGNED_JWT,
]


@settings(max_examples=300)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_findings_are_leftmost_and_do_not_overlap(text):
    spans = [(x.kind, x.start, x.end) for x in find_secrets(text) if not x.confirmed]
    assert spans == find_regex_matches(text)


SEPARATORS = [
    "",
    " ",
    "\n",
    "\r\n\t",
    "\\n",
    "\\",
    ".",
    "=",
    "-",
    "+",
    "é",
    "🙂",
    "word",
    "x" * 15,
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(SEPARATORS + [x for _, x in CONFIRMED_SECRETS]), max_size=8
    ).map("".join)
)
def test_candidate_span_scan_matches_full_text_scan(text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            secret_scan, "_stretches", lambda full_text: [(0, len(full_text))]
        )
        expected = find_secrets(text)
    assert find_secrets(text) == expected


class CountingPattern:
    """Wrap a compiled regex and count the positions it is asked to scan."""

    def __init__(self, pattern):
        self.pattern, self.positions = pattern, 0

    def __getattr__(self, method):
        def wrapper(text, start=0, end=sys.maxsize):
            self.positions += 1 if method == "match" else len(text[start:end])
            return getattr(self.pattern, method)(text, start, end)

        return wrapper


def test_expensive_patterns_skip_plain_text(monkeypatch):
    spies = {
        kind: CountingPattern(pattern)
        for kind, pattern in secret_scan._PATTERNS.items()
    }
    monkeypatch.setattr(secret_scan, "_PATTERNS", dict(spies))
    for name in ("_ENCODED", "_TOKEN", "_KEY_ID"):
        spies[name] = CountingPattern(getattr(secret_scan, name))
        monkeypatch.setattr(secret_scan, name, spies[name])
    prose = "Nothing to see: just a café and plain words. " * 1000
    findings = find_secrets(f"{prose}Token = {SIGNED_JWT} {prose}{EC.hex()} {prose}")
    assert [x.kind for x in findings] == [
        "assign",
        "signed_token",
        "hex",
        "ec_private_key",
    ]
    assert max(spy.positions for spy in spies.values()) < 1000


@given(
    st.sampled_from([RSA, PKCS8, EC, SSH, PGP]),
    st.integers(0, 60),
    st.binary(max_size=4),
)
def test_parsers_handle_corrupted_keys(key, offset, replacement):
    data = key[:offset] + replacement + key[offset + 1 :]
    assert (detect_private_key(data) or (None, 0))[1] <= len(data)
    assert is_pgp_secret_key(data) in (True, False)


def test_scan_does_not_skip_documents_with_secrets(spark):
    rows = list(enumerate(secret for _, secret in CONFIRMED_SECRETS))
    findings_by_doc = {
        row.doc_id: row.findings
        for row in scan_secrets(make_dataframe(spark, rows)).collect()
    }
    assert findings_by_doc == {doc_id: find_secrets(text) for doc_id, text in rows}


def test_edge_case_rows_and_redaction(spark):
    filler = "A" * 300_000 + " -----BEGIN X-----" * 5000 + " eyJ." * 5000
    rows = [
        (1, None),
        (2, ""),
        (None, f"token={SIGNED_JWT}!"),
        (3, f"{filler} passwd: 12345678"),
    ]
    scanned = scan_secrets(
        with_conflicting_columns(make_dataframe(spark, rows * 2), "findings"), mask="#"
    )
    expected = [(1, ""), (2, ""), (None, "token=#!"), (3, f"{filler} passwd: #")]
    assert collect_sorted_rows(scanned.drop("findings")) == collect_sorted_rows(
        expected * 2
    )
    assert scan_secrets(make_dataframe(spark, [])).count() == 0


def test_secret_spans_uses_code_point_offsets(spark, tmp_path):
    rows = [(1, f"🙂 token = '{'0a' * 16}' {SIGNED_JWT}"), (2, None)]
    make_dataframe(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pattern_spans = "assign:2:43,hex:11:43"
    empty_digest = hashlib.sha256().hexdigest()
    spans = f"{pattern_spans},signed_token:45:{45 + len(SIGNED_JWT)}"
    assert collect_sorted_rows(secret_spans(spark, str(tmp_path))) == [
        (1, 1, 0, 1, hashlib.sha256(pattern_spans.encode()).hexdigest(), spans, 1),
        (2, 0, 0, 0, empty_digest, "", 0),
    ]


def test_secret_spans_covers_full_assignment_when_value_meets_min_length(
    spark, tmp_path
):
    cases = [
        ("password=1234567", 0, 0, 0, ""),
        ("password=12345678", 1, 0, 0, "assign:0:17"),
        (f'{{"Api_Key" : "AKIA{"A7" * 6}"}}', 1, 1, 0, "assign:2:30,access:14:30"),
        (f"{'0' * 31}apikey:made-up-value", 1, 0, 1, "hex:0:32,assign:31:51"),
    ]
    make_dataframe(spark, enumerate(x[0] for x in cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(secret_spans(spark, str(tmp_path))) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans, 0)
        for doc_id, (_, *counts, spans) in enumerate(cases)
    ]


def test_secret_spans_handles_edge_case_rows_and_overlapping_keywords(spark, tmp_path):
    cases = [
        (1, None, ""),
        (1, "", ""),
        (None, "İ\0 secretoken=12345678", "assign:8:22"),
        (2, "PASSWD=apikey=12345678", "assign:0:22"),
        (3, "ſecret: 12345678 " + "\1" * 40, ""),
    ] * 2
    make_dataframe(spark, [case[:2] for case in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = secret_spans(spark, str(tmp_path)).select("doc_id", "spans")
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        (doc_id, spans) for doc_id, _, spans in cases
    )
