"""Detect credentials in text by regex and by decoding candidates to validate their structure.

Three patterns report unconfirmed matches that only look like secrets. Every other finding is
confirmed: it was decoded and validated as a private key, a signed token, a cloud access key id,
Basic auth credentials, or text that itself contains a secret.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cubeloom.llm.batches import map_slices, text_or_empty
from cubeloom.llm.key_formats import (
    from_base32,
    from_base64,
    is_pgp_secret_key,
    detect_private_key,
    detect_jwt,
)

PATTERN_KINDS = ("assign", "access", "hex")

_NAME_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_NAMES = f"(?i:{'|'.join(_NAME_WORDS)})"
_PATTERNS = {
    "assign": re.compile(
        _NAMES + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{12,})"),
    "hex": re.compile(r"([0-9a-f]{32,})"),
}
_SHORTEST_VALUE = 8

_DIGIT = "[A-Za-z0-9+/_-]"
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*+"
_ENCODED = re.compile(rf"{_DIGIT}{{16,}}+(?:{_LINE_BREAK}[A-Za-z0-9+/]++)*+={{0,2}}")
_ENCODED_LINE = re.compile(rf"(?:{_LINE_BREAK})?({_DIGIT}+=*)")
_ARMOUR = re.compile(
    r"-----BEGIN ([A-Z0-9 ]++)-----((?:[^-]++|-(?!----))*+)-----END \1-----"
)
_TOKEN = re.compile(r"(?<![\w-])e[wy][\w-]{14,}+(?:\.[\w-]*+){2,4}", re.ASCII)
_KEY_ID = re.compile(r"(?<![A-Za-z0-9+/])A[KS]IA([A-Z0-9]{16})(?![A-Za-z0-9+/])")
_LOGIN = re.compile(r"Basic ([A-Za-z0-9+/]{8,}+={0,2})")

# Prefilter: every finding contains a match of this pattern, so texts without one can be skipped.
_ANY_CANDIDATE = f"{_NAMES}|Basic |-----BEGIN |{_DIGIT}{{16}}"

# A candidate span starts with 16 base64 characters and extends as far as a token or line-wrapped
# value could. Access keys, hex strings, tokens and encoded values each lie within a single span.
_STRETCH = re.compile(rf"(?:{_DIGIT}++|[.=]|{_LINE_BREAK})++")
_DIGITS_TO_ONES = bytes(bool(re.match(_DIGIT, chr(code))) for code in range(256))
_SIXTEEN_ONES = bytes([1] * 16)
_SHORTEST_SKIP = 64

_Span = tuple[int, int]

_SCHEMA = """doc_id long,
    findings array<struct<start: long, end: long, kind: string, confirmed: boolean>>"""


class Finding(NamedTuple):
    """A detected secret spanning code points ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    kind: str
    confirmed: bool = True


def scan_secrets(
    docs: DataFrame, mask: str | None = None, with_names: bool = False
) -> DataFrame:
    """Scan the full text of each row of ``docs`` (doc_id, text) and return its ``findings``.

    Findings may overlap. They are sorted by start offset, then by kind: ``PATTERN_KINDS`` in that
    order, followed by the confirmed kinds alphabetically. An ``assign`` finding covers the value,
    or the whole match including the name if ``with_names`` is set. If ``mask`` is given, a
    ``redacted`` column holds the text with every finding replaced by it.

    Null text is treated as empty and has no findings. Rows are scanned independently, so duplicate
    rows and null ids are preserved. Other columns are ignored, and empty input produces empty
    output.
    """

    def scan_batch(batch: pa.RecordBatch) -> list:
        findings = [[] for _ in range(batch.num_rows)]
        has_candidate = pc.match_substring_regex(batch["text"], _ANY_CANDIDATE)
        for row in np.flatnonzero(has_candidate.to_numpy(zero_copy_only=False)):
            findings[row] = find_secrets(batch["text"][row].as_py(), with_names)
        if mask is None:
            return [batch["doc_id"], findings]
        scanned = zip(batch["text"].to_pylist(), findings)
        return [
            batch["doc_id"],
            findings,
            [_redact(text, spans, mask) for text, spans in scanned],
        ]

    schema = _SCHEMA if mask is None else f"{_SCHEMA}, redacted string"
    return map_slices(docs.select("doc_id", text_or_empty()), scan_batch, schema)


def find_secrets(text: str, with_names: bool = False) -> list[Finding]:
    """Return all findings in one text, sorted as described in ``scan_secrets``."""
    candidate_spans = _stretches(text)
    matches = {
        "assign": _find_assignments(text),
        "access": _find_matches_in_spans(_PATTERNS["access"], text, candidate_spans),
        "hex": _find_matches_in_spans(_PATTERNS["hex"], text, candidate_spans),
    }
    findings = [
        Finding(*match.span(0 if with_names else 1), kind, confirmed=False)
        for kind in PATTERN_KINDS
        for match in matches[kind]
        if len(match[1]) >= _SHORTEST_VALUE
    ]
    jwts = [x for span in candidate_spans for x in _find_jwts(text, *span)]
    structured = sorted(
        [
            *_find_armoured_keys(text),
            *jwts,
            *_find_key_ids(text, candidate_spans),
            *_find_basic_auth(text),
        ]
    )
    skip_spans = sorted([*structured, *_iter_gaps(candidate_spans, len(text))])
    encoded = [
        x
        for gap in _iter_gaps(skip_spans, len(text))
        for x in _find_encoded_secrets(text, *gap)
    ]
    findings += sorted(structured + encoded, key=lambda x: x.kind)
    return sorted(findings, key=lambda x: x.start)


def _as_ascii(text: str) -> bytes:
    """Encode as ASCII, replacing each non-ASCII code point with ``?`` to preserve offsets."""
    return text.encode("ascii", "replace")


def _stretches(text: str) -> list[_Span]:
    """Find candidate spans by substring search, as ``re`` would try to match at every letter.

    Nearby spans are merged, because skipping a few characters costs more than scanning them.
    """
    base64_flags = _as_ascii(text).translate(_DIGITS_TO_ONES)
    spans = []
    end = 0
    while (start := base64_flags.find(_SIXTEEN_ONES, end)) >= 0:
        should_merge = spans and start - end < _SHORTEST_SKIP
        end = _STRETCH.match(text, start).end()
        spans.append((spans.pop()[0] if should_merge else start, end))
    return spans


def _find_matches_in_spans(
    pattern: re.Pattern, text: str, spans: list[_Span]
) -> Iterator[re.Match]:
    for start, end in spans:
        yield from pattern.finditer(text, start, end)


def _find_assignments(text: str) -> Iterator[re.Match]:
    """Yield the leftmost non-overlapping ``assign`` matches, trying only keyword offsets."""
    if ":" not in text and "=" not in text:
        return
    last_end = 0
    for start in sorted(_find_keyword_offsets(text)):
        if start >= last_end and (match := _PATTERNS["assign"].match(text, start)):
            last_end = match.end()
            yield match


def _find_keyword_offsets(text: str) -> Iterator[int]:
    lowered = _as_ascii(text).lower()
    for keyword in map(str.encode, _NAME_WORDS):
        start = -1
        while (start := lowered.find(keyword, start + 1)) >= 0:
            yield start


def _find_armoured_keys(text: str) -> Iterator[Finding]:
    for match in _ARMOUR.finditer(text):
        lines = re.split(_LINE_BREAK, match[2])
        body = "".join(
            line for line in lines if ":" not in line and not line.startswith("=")
        )
        data = from_base64("".join(body.split()))
        if key := detect_private_key(data):
            yield Finding(*match.span(), key[0])
        elif match[1].startswith("PGP") and is_pgp_secret_key(data):
            yield Finding(*match.span(), "pgp_private_key")


def _find_jwts(text: str, position: int, end: int) -> Iterator[Finding]:
    while match := _TOKEN.search(text, position, end):
        segments = match[0].split(".")
        kind, num_segments = detect_jwt(segments) or (None, 1)
        position = match.start() + len(".".join(segments[:num_segments]))
        if kind:
            yield Finding(match.start(), position, kind)


def _find_key_ids(text: str, candidate_spans: list[_Span]) -> Iterator[Finding]:
    for match in _find_matches_in_spans(_KEY_ID, text, candidate_spans):
        if len(from_base32(match[1])) == 10:
            yield Finding(*match.span(), "keyid")


def _find_basic_auth(text: str) -> Iterator[Finding]:
    for match in _LOGIN.finditer(text):
        if re.fullmatch(rb"[!-9;-~]+:[ -~]+", from_base64(match[1])):
            yield Finding(*match.span(1), "basic_login")


def _find_encoded_secrets(text: str, start: int, end: int) -> Iterator[Finding]:
    """Scan each base64 or hex block as one line-wrapped value, then each remaining line alone."""
    for block in _ENCODED.finditer(text, start, end):
        lines = list(_ENCODED_LINE.finditer(text, *block.span()))
        wrapped = _decode_secret(_take_wrapped_lines(lines)) if len(lines) > 1 else None
        if wrapped:
            yield wrapped
        remaining = [
            line for line in lines if not wrapped or line.start(1) >= wrapped.end
        ]
        yield from filter(None, (_decode_secret([line]) for line in remaining))


def _take_wrapped_lines(lines: list[re.Match]) -> list[re.Match]:
    """Return the leading equal-width lines, plus a shorter one if it can complete the value."""
    width = len(lines[0][1])
    for index, line in enumerate(lines):
        if len(line[1]) != width:
            return lines[: index + (len(line[1]) < width and len(line[1]) % 4 != 1)]
    return lines


def _decode_secret(lines: list[re.Match]) -> Finding | None:
    encoded = "".join(line[1] for line in lines)
    hex_digits = re.match("(?:0x)?((?:[0-9a-fA-F]{2})*+)", encoded)[1]
    for data, bits_per_char in (
        (bytes.fromhex(hex_digits), 4),
        (from_base64(encoded), 6),
    ):
        if secret := detect_private_key(data) or _scan_decoded_text(data):
            kind, length = secret
            last = np.searchsorted(
                np.cumsum([len(line[1]) for line in lines]), length * 8 / bits_per_char
            )
            return Finding(lines[0].start(1), lines[last].end(1), kind)
    return None


def _scan_decoded_text(data: bytes) -> tuple[str, int] | None:
    """Scan decoded text recursively. Decoding shortens the text, so the recursion terminates."""
    printable = re.match(rb"[\t\n\r -~\x80-\xf4]*+", data)[0]
    if len(printable) < _SHORTEST_VALUE:
        return None
    findings = find_secrets(printable.decode(errors="replace"))
    return (
        ("encoded_secret", len(printable))
        if any(x.kind != "hex" for x in findings)
        else None
    )


def _iter_gaps(spans: Iterable[Finding | _Span], text_length: int) -> Iterator[_Span]:
    """Yield the gaps before, between and after ``spans``, which must be sorted by start."""
    max_end = 0
    for start, end, *_ in spans:
        if start >= max_end:
            yield max_end, start
        max_end = max(max_end, end)
    yield max_end, text_length


def _redact(text: str, findings: list[Finding], mask: str) -> str:
    return mask.join(text[start:end] for start, end in _iter_gaps(findings, len(text)))
