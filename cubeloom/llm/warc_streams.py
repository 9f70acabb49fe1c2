"""Streaming reader and writer for WARC files (ISO 28500), using bounded buffers."""

import base64
import gzip
import hashlib
import io
import itertools
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem

_MAX_HEADER_BYTES = 1 << 24
_BUFFER_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_END_OF_RECORD = b"\r\n\r\n"
_HEADER_FIELD = re.compile(
    r"\n(content-length|content-type|warc-record-id|warc-type|warc-payload-digest):[ \t]*(\S*)",
    re.IGNORECASE | re.ASCII,
)


class Chunk(NamedTuple):
    """A slice of a record's payload. Only the first chunk includes the record's headers.

    ``end_offset`` and ``digest`` cover the payload up to and including this chunk.
    """

    record_id: str
    chunk_number: int
    is_last: bool
    warc_header: str | None
    http_header: bytes | None
    data: bytes
    end_offset: int | None = None
    digest: str | None = None


def write_archive(uri: str, chunks: Iterable[Chunk], level: int) -> tuple[int, int]:
    """Write each record as a gzip member and return the number of records and bytes written.

    Output goes to a temporary file that is renamed on completion, so failed or retried attempts
    leave no partial archive. Raises ValueError for missing chunks or a payload/header mismatch.
    """
    fs, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    fs.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    chunks = iter(chunks)
    num_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for first_chunk in chunks:
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            for data in _serialize_record(first_chunk, chunks):
                file.write(compressor.compress(data))
            file.write(compressor.flush())
            num_records += 1
        num_bytes = file.tell()
    fs.move(temp_path, path)
    return num_records, num_bytes


def read_archive(uri: str, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield chunks from a plain or gzipped archive, raising if it is truncated or malformed."""
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(path, compression=None) as file:
        stream = io.BufferedReader(file, _BUFFER_BYTES)
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), _BUFFER_BYTES)
        while next_byte := stream.read(1):
            if next_byte not in b"\r\n":
                header = next_byte + _read_header(stream, _MAX_HEADER_BYTES)
                yield from _read_record(
                    stream, header.decode(errors="replace"), chunk_bytes, uri
                )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI for pyarrow, escaping non-ASCII characters and mapping s3a to s3."""
    return FileSystem.from_uri(
        re.sub("^s3a:", "s3:", quote(uri, safe=string.punctuation))
    )


def _fields(header: str) -> dict[str, str]:
    return {name.lower(): value for name, value in _HEADER_FIELD.findall(header)}


def _base32_digest(hasher) -> str:
    return base64.b32encode(hasher.digest()).decode()


def _serialize_record(
    first_chunk: Chunk, remaining_chunks: Iterator[Chunk]
) -> Iterator[bytes]:
    header = first_chunk.warc_header or ""
    http_header = first_chunk.http_header or b""
    yield header.encode() + http_header
    hasher, length = hashlib.sha1(), len(http_header)
    for chunk_number, chunk in enumerate(
        itertools.chain([first_chunk], remaining_chunks)
    ):
        if (chunk.record_id, chunk.chunk_number) != (
            first_chunk.record_id,
            chunk_number,
        ):
            raise ValueError(
                f"chunk {chunk_number} of {first_chunk.record_id} is missing"
            )
        hasher.update(chunk.data)
        length += len(chunk.data)
        yield chunk.data
        if chunk.is_last:
            break
    fields = _fields(header)
    expected_digest = fields.get("warc-payload-digest", "")
    can_verify = fields.get("warc-type") != "revisit" and re.match(
        "sha1:[A-Z2-7]{32}$", expected_digest
    )
    digest_mismatch = can_verify and expected_digest != f"sha1:{_base32_digest(hasher)}"
    if digest_mismatch or length != int(fields.get("content-length", -1)):
        raise ValueError(
            f"the chunks of {first_chunk.record_id} do not match its header"
        )
    yield _END_OF_RECORD


def _read_header(stream: io.BufferedReader, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while limit > 0 and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _read_record(
    stream: io.BufferedReader, header: str, chunk_bytes: int, uri: str
) -> Iterator[Chunk]:
    fields = _fields(header)
    if (
        not header.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"{uri} has a malformed record header")
    length = int(fields["content-length"])
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header = _read_header(stream, min(length, _MAX_HEADER_BYTES))
    length -= len(http_header)
    record_id = fields.get("warc-record-id", "").strip("<>")
    hasher = hashlib.sha1()
    for chunk_number, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, length)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError(f"{uri} ends inside the record {record_id}")
        hasher.update(data)
        headers = (None, None) if chunk_number else (header, http_header)
        yield Chunk(
            record_id,
            chunk_number,
            end == length,
            *headers,
            data,
            end,
            _base32_digest(hasher),
        )
