"""Decoders and parsers that distinguish real key material from random strings."""

import base64
import json
import struct

# DER tags (X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_IDENTIFIER = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP (RFC 9580) secret-key packet tag, versions and public-key algorithms.
_PGP_SECRET_KEY = 5
_PGP_VERSIONS = (4, 5, 6)
_PGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)

# Signature lengths in bytes for the JSON Web Algorithms (RFC 7518, 8037 and 8812).
_RSA_BYTES = range(128, 2049, 64)
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "RS256": _RSA_BYTES,
    "RS384": _RSA_BYTES,
    "RS512": _RSA_BYTES,
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "PS256": _RSA_BYTES,
    "PS384": _RSA_BYTES,
    "PS512": _RSA_BYTES,
    "EdDSA": (64, 114),
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes if invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def from_base32(text: str) -> bytes:
    """Decode base32. Return empty bytes if invalid."""
    try:
        return base64.b32decode(text)
    except ValueError:
        return b""


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the format and length of the private key at the start of ``data``, or None.

    Public keys and certificates return None because they are not secrets.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_key(data)
        return _detect_der_key(memoryview(data)) if data[0] == _SEQUENCE else None
    except (IndexError, ValueError, struct.error):
        return None


def is_pgp_secret_key(data: bytes) -> bool:
    """Return whether ``data`` starts with a complete OpenPGP secret-key packet."""
    if len(data) < 16 or data[0] < 0x80:
        return False
    if not data[0] & 0x40:
        tag = data[0] >> 2 & 0x0F
        start = 1 + (1 << (data[0] & 3))
        length = int.from_bytes(data[1:start])
    elif data[1] < 192:
        tag, start, length = data[0] & 0x3F, 2, data[1]
    elif data[1] < 255:
        tag = data[0] & 0x3F
        start = 3
        length = (data[1] - 192 << 8) + data[2] + 192
    else:
        tag = data[0] & 0x3F
        start = 6
        length = int.from_bytes(data[2:6])
    is_key = data[start] in _PGP_VERSIONS and data[start + 5] in _PGP_ALGORITHMS
    return tag == _PGP_SECRET_KEY and is_key and start + length <= len(data)


def detect_jwt(segments: list[str]) -> tuple[str, int] | None:
    """Return the type and segment count of a JWT in the leading dot-separated segments, or None."""
    try:
        header = json.loads(from_base64(segments[0]))
    except (ValueError, RecursionError):
        return None
    if not isinstance(header, dict) or not isinstance(header.get("alg"), str):
        return None
    if "enc" in header:
        is_complete = len(segments) >= 5 and len(from_base64(segments[4])) in (
            16,
            24,
            32,
        )
        return ("encrypted_token", 5) if is_complete else None
    is_signed = len(from_base64(segments[2])) in _SIGNATURE_BYTES.get(header["alg"], ())
    return ("signed_token", 3) if is_signed and from_base64(segments[1]) else None


def _parse_der_element(data: memoryview) -> tuple[int, memoryview, int]:
    """Return the tag, content and total encoded length of the first DER element."""
    tag, length, start = data[0], data[1], 2
    if length & 0x80:
        start += length & 0x7F
        length = int.from_bytes(data[2:start])
    if data[1] == 0x80 or start + length > len(data):
        raise ValueError("an element is longer than its container")
    return tag, data[start : start + length], start + length


def _parse_der_children(content: memoryview) -> list[tuple[int, memoryview]]:
    children = []
    while content:
        tag, value, length = _parse_der_element(content)
        children.append((tag, value))
        content = content[length:]
    return children


def _detect_der_key(data: memoryview) -> tuple[str, int] | None:
    """Validate lengths at every nesting level, then identify the key format by field layout."""
    _, content, length = _parse_der_element(data)
    fields = _parse_der_children(content)
    stack = list(fields)
    while stack:
        tag, value = stack.pop()
        if tag & _DER_CONSTRUCTED_BIT:
            stack.extend(_parse_der_children(value))
    key_format = _classify_der_layout(
        [tag for tag, _ in fields], [value for _, value in fields]
    )
    return (key_format, length) if key_format else None


def _classify_der_layout(tags: list[int], values: list[memoryview]) -> str | None:
    numbers = [int.from_bytes(value) for value in values]
    if (
        tags == [_INTEGER] * 9
        and numbers[0] == 0
        and numbers[1] == numbers[4] * numbers[5] > 1
    ):
        return "rsa_private_key"
    if (
        tags == [_INTEGER] * 6
        and numbers[0] == 0
        and numbers[2]
        and numbers[1] % numbers[2] == 1
    ):
        return "dsa_private_key"
    if (
        tags[:2] == [_INTEGER, _OCTETS]
        and numbers[0] == 1
        and 20 <= len(values[1]) <= 72
    ):
        return "ec_private_key"
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and values[1][0] == _IDENTIFIER:
        return "pkcs8_private_key" if numbers[0] < 2 and len(values[2]) >= 20 else None
    if tags == [_SEQUENCE, _OCTETS] and len(values[1]) >= 32:
        scheme_tags = [tag for tag, _ in _parse_der_children(values[0])]
        return (
            "encrypted_private_key" if scheme_tags == [_IDENTIFIER, _SEQUENCE] else None
        )
    if (
        tags[:2] == [_INTEGER, _SEQUENCE]
        and numbers[0] == 3
        and values[1][0] == _IDENTIFIER
    ):
        return "pkcs12_bundle"
    return None


def _detect_openssh_key(data: bytes) -> tuple[str, int] | None:
    """Scan the length-prefixed cipher, KDF, KDF options, public keys and private section."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + struct.unpack_from(">I", data, offset)[0]
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    (num_keys,) = struct.unpack_from(">I", data, offset)
    end = skip_strings(offset + 4, num_keys + 1)
    return ("openssh_private_key", end) if num_keys and end <= len(data) else None
