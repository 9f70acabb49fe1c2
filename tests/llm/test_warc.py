"""Round-trip tests for writing and reading pages as chunked WARC records."""

import base64
import gzip
import hashlib
import tracemalloc
from datetime import UTC, datetime

import pytest

from cubeloom.errors import StorageError
from cubeloom.llm import warc
from cubeloom.llm.queries import archived_pages
from cubeloom.llm.warc_streams import Chunk, read_archive, write_archive
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_dataframe, generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def header(length: int, extra_headers: str = "") -> str:
    return f"WARC/1.0\r\nwarc-record-id: <urn:a>\r\n{extra_headers}Content-Length: {length}\r\n\r\n"


def test_written_record_conforms_to_warc_spec(spark, tmp_path):
    pages_df = make_dataframe(
        spark, [(7, "http://example.org/a b\r\n", "é")], PAGE_SCHEMA
    )
    chunks_df = warc.pages_to_chunks(
        pages_df, fetched_at=datetime(2024, 1, 2, tzinfo=UTC), chunk_bytes=1
    )
    warc.write_archives(chunks_df, f"{tmp_path}/out")
    (archive,) = tmp_path.glob("out/*.warc.gz")
    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += "Content-Length: 2\r\n\r\né"
    assert gzip.decompress(archive.read_bytes()).decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:pages:7>\r\n"
        "WARC-Date: 2024-01-02T00:00:00Z\r\nWARC-Target-URI: http://example.org/a%20b%20%20\r\n"
        f"WARC-Payload-Digest: sha1:{digest('é'.encode())}\r\n"
        "Content-Type: application/http; msgtype=response\r\n"
        f"Content-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r\n"
    )
    with pytest.raises(StorageError):
        warc.write_archives(chunks_df, f"{tmp_path}/out")


def test_chunks_have_running_digests_after_two_round_trips(spark, tmp_path):
    payloads = {
        1: generate_text(1, 900),
        2: "x" * 1024,
        3: "",
        4: f"\r\n\r\n{header(5)}",
    }
    pages_df = make_dataframe(
        spark, [(page_id, "u", text) for page_id, text in payloads.items()], PAGE_SCHEMA
    )
    first_path = f"{tmp_path}/first 100%é"
    second_path = f"{tmp_path}/second"
    warc.write_archives(warc.pages_to_chunks(pages_df, chunk_bytes=256), first_path)
    warc.write_archives(
        warc.regroup_chunks(warc.read_chunks(spark, first_path, 77).repartition(5)),
        second_path,
    )
    buffers = dict.fromkeys(payloads, b"")
    for chunk in (
        warc.read_chunks(spark, second_path, 512).orderBy("chunk_number").collect()
    ):
        page_id = int(chunk.record_id.rpartition(":")[2])
        buffers[page_id] += chunk.data
        assert (chunk.end_offset, chunk.digest) == (
            len(buffers[page_id]),
            digest(buffers[page_id]),
        )
        assert len(chunk.data) <= 512
        assert chunk.is_last == (buffers[page_id] == payloads[page_id].encode())
    assert {page_id: data.decode() for page_id, data in buffers.items()} == payloads


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    uri = (tmp_path / "huge.warc.gz").as_uri()
    chunk_data = bytes(1 << 16)
    num_chunks = 2048
    chunks = (
        Chunk("a", n, n == num_chunks - 1, header(num_chunks << 16), None, chunk_data)
        for n in range(num_chunks)
    )
    tracemalloc.start()
    write_archive(uri, chunks, 1)
    bytes_read = sum(len(chunk.data) for chunk in read_archive(uri, 1 << 16))
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == num_chunks << 16 and peak_memory < bytes_read / 16


@pytest.mark.parametrize(
    "numbers, data", [([0, 2], b"ab"), ([0], b"ab"), ([0, 1], b"ax")]
)
def test_missing_or_corrupt_chunks_leave_no_archive(tmp_path, numbers, data):
    record_header = header(4, f"WARC-Payload-Digest: sha1:{digest(b'abab')}\r\n")
    chunks = [
        Chunk("a", number, number > 0, record_header, None, data) for number in numbers
    ]
    with pytest.raises(ValueError):
        write_archive((tmp_path / "a.warc.gz").as_uri(), chunks, 1)
    assert not (tmp_path / "a.warc.gz").exists()


def test_reads_uncompressed_archives_and_rejects_truncated_ones(tmp_path):
    archive = tmp_path / "plain.warc"
    archive.write_bytes(f"{header(5)}hello\r\n\r\n".encode() * 2)
    assert [chunk.data for chunk in read_archive(archive.as_uri(), 3)] == [
        b"hel",
        b"lo",
    ] * 2
    archive.write_bytes(f"{header(5)}hel".encode())
    with pytest.raises(ValueError):
        list(read_archive(archive.as_uri(), 3))


@pytest.mark.parametrize("is_huge", [False, True])
def test_duplicates_become_revisit_records_of_max_page_id(
    spark, tmp_path, request, is_huge
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    long_text = generate_text("long", 200_000)
    cases = [
        (1, None, 2),
        (2, "", None),
        (-3, long_text, 9),
        (9, long_text, None),
        (None, long_text, 9),
    ]
    cases += [(5, "twice", None)] * 2
    cases += [(n, "hot", 99) for n in range(10, 99)] + [(99, "hot", None)]
    pages_df = make_dataframe(
        spark, [(page_id, None, text) for page_id, text, _ in cases], PAGE_SCHEMA
    )
    with_conflicting_columns(pages_df, "sha payload response").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = [
        (
            page_id,
            len(data),
            digest(data),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, data, refers_to in [
            (case_id, (text or "").encode(), ref_id) for case_id, text, ref_id in cases
        ]
    ]
    assert collect_sorted_rows(
        archived_pages(spark, str(tmp_path))
    ) == collect_sorted_rows(expected)


def test_duplicates_below_min_revisit_bytes_remain_responses(spark):
    pages_df = make_dataframe(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGE_SCHEMA,
    )
    chunks = (
        warc.pages_to_chunks(pages_df, min_revisit_bytes=3)
        .orderBy("record_id")
        .collect()
    )
    assert [chunk.data for chunk in chunks] == [b"ab", b"ab", b"", b"abc"]


def test_handles_empty_input(spark, tmp_path):
    make_dataframe(spark, [], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).count() == 0
