"""Read and write WARC files as a table of chunks, without loading whole records into memory.

Each record has one row per ``chunk_bytes`` of payload, keyed by record_id and chunk_number. The
reader keeps a running SHA-1, so the last chunk has the digest of the full payload. The writer
streams chunks into gzip members and verifies the same digest as it writes.

Tasks access the archives through pyarrow, which supports shared mounts, HDFS, S3 and GCS.
"""

import itertools
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    sha1,
    struct,
    substring,
    substring_index,
    translate,
    when,
)

from cubeloom.errors import StorageError
from cubeloom.llm.batches import (
    SLICE_BYTES,
    arrow_schema,
    to_record_batch,
    map_batches,
    slice_batches,
)
from cubeloom.llm.warc_streams import Chunk, read_archive, write_archive
from cubeloom.operators.joins import skew_aware_join
from cubeloom.sources.files import HadoopFileSystem
from cubeloom.workspace import checkpoint

CHUNK_BYTES = 64 << 10
CHUNK_SCHEMA = """archive string, record_id string, chunk_number long, is_last boolean,
    warc_header string, http_header binary, data binary, end_offset long, digest string"""

# The base32 alphabet (RFC 4648) and the WARC 1.1 revisit profile for identical payloads.
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PAYLOAD_LENGTH_HEADER = "Payload-Length"


def pages_to_chunks(
    pages: DataFrame,
    collection: str = "pages",
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert ``pages`` (page_id, url, html) to chunked records ``urn:<collection>:<page_id>``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page_id
    becomes the response and the rest become revisits with no payload. ``fetched_at`` defaults to
    the current time.

    Null html becomes an empty payload. A null or empty url falls back to the record id, and spaces
    and control characters in a url become ``%20``. A null page_id is written as ``none`` and ranks
    lowest. Duplicate rows produce duplicate records. Other columns are ignored, and empty input
    produces an empty result.
    """
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("sha")
    )
    records = records.withColumn("bytes", length("payload"))
    groups = records.where(col("bytes") >= min_revisit_bytes).groupBy("sha")
    groups = groups.agg(F.max("page_id").alias("response"), count("*").alias("copies"))
    responses = checkpoint(groups.where("copies > 1").drop("copies"))
    records = skew_aware_join(
        records, responses, ["sha"], spread_by=["page_id"], how="left"
    )

    is_revisit = isnotnull("response") & ~col("response").eqNullSafe(col("page_id"))
    stored_bytes = when(is_revisit, 0).otherwise(col("bytes"))
    prefix = lit(f"urn:{quote(collection)}:")
    record_id = concat(prefix, coalesce(col("page_id").cast("string"), lit("none")))
    url = regexp_replace(nullif("url", lit("")), r"[\x00-\x20\x7F]", "%20")
    http_header = _header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("bytes"),
        },
    )
    date = (fetched_at or datetime.now(UTC)).astimezone(UTC)
    warc_header = _header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": concat(lit("<"), record_id, lit(">")),
            "WARC-Date": lit(f"{date:%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": coalesce(url, record_id),
            "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha"))),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(
                is_revisit, concat(lit("<"), prefix, "response", lit(">"))
            ),
            _PAYLOAD_LENGTH_HEADER: when(is_revisit, col("bytes")),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": length(http_header).cast("long") + stored_bytes,
        },
    )

    chunk_number = col("chunk_number")
    last_chunk = greatest(ceil(stored_bytes / chunk_bytes) - 1, lit(0))
    size = least(stored_bytes, lit(chunk_bytes))
    return records.withColumn(
        "chunk_number", explode(sequence(lit(0), last_chunk))
    ).select(
        record_id.alias("record_id"),
        chunk_number,
        (chunk_number == last_chunk).alias("is_last"),
        when(chunk_number == 0, warc_header).alias("warc_header"),
        when(chunk_number == 0, http_header.cast("binary")).alias("http_header"),
        substring("payload", (chunk_number * chunk_bytes + 1).cast("int"), size).alias(
            "data"
        ),
    )


def regroup_chunks(chunks: DataFrame) -> DataFrame:
    """Repartition by record and restore chunk order after a join or shuffle."""
    return chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_number"
    )


def write_archives(chunks: DataFrame, folder: str, level: int = 1) -> None:
    """Write one ``.warc.gz`` per partition to a new folder, then a ``_manifest`` listing them.

    Each record's chunks must be contiguous and in order, as returned by ``pages_to_chunks``,
    ``read_chunks`` and ``regroup_chunks``. ``level`` is the gzip compression level.
    """
    fs = HadoopFileSystem(chunks.sparkSession, folder)
    if fs.exists(folder):
        raise StorageError(f"{folder} already exists")
    uri = fs.uri(folder)
    schema = "archive string, records long, bytes long"
    output_schema = arrow_schema(schema)
    columns = Chunk._fields[: Chunk._fields.index("data") + 1]

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, "data")
        rows = (
            Chunk(*row) for batch in slices for row in zip(*batch.to_pydict().values())
        )
        if first := next(rows, None):
            name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            counts = write_archive(
                f"{uri}/{name}", itertools.chain([first], rows), level
            )
            yield to_record_batch([(name, *counts)], output_schema)

    map_batches(chunks.select(*columns), write_partition, schema).write.parquet(
        f"{folder}/_manifest"
    )


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into a chunk table (``CHUNK_SCHEMA``).

    Every record has at least one chunk. HTTP headers are split off, so ``data`` is payload only.
    """
    output_schema = arrow_schema(CHUNK_SCHEMA)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            for chunk in read_archive(uri, chunk_bytes):
                rows.append((uri, *chunk))
                buffered_bytes += len(chunk.data) + len(chunk.warc_header or "")
                if buffered_bytes >= SLICE_BYTES:
                    yield to_record_batch(rows, output_schema)
                    rows, buffered_bytes = [], 0
        yield to_record_batch(rows, output_schema)

    listing = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    uris = listing.select(col("_metadata.file_path").alias("uri"))
    return map_batches(uris, read_partition, CHUNK_SCHEMA)


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return record_id, record_type, url, refers_to, payload_bytes and payload_digest per record.

    Size and digest describe the bytes read or, for a revisit, the referenced payload. Payloads are
    not shuffled, and records with the same id within an archive are assumed to be duplicates.
    """

    def extract_field(name: str) -> Column:
        pattern = rf"(?i)\n{name}:[ \t]*<?([^\r\n]*[^\r\n>])"
        return nullif(regexp_extract("warc_header", pattern, 1), lit(""))

    boundary_chunks = chunks.where("chunk_number = 0 OR is_last").groupBy(
        "archive", "record_id"
    )
    records = boundary_chunks.agg(
        F.max("warc_header").alias("warc_header"),
        F.max(struct("end_offset", "digest")).alias("whole"),
        count("warc_header").cast("int").alias("copies"),
    ).withColumn(
        "record_type", explode(array_repeat(extract_field("WARC-Type"), "copies"))
    )
    is_revisit = col("record_type") == "revisit"
    revisit_bytes = when(
        is_revisit, extract_field(_PAYLOAD_LENGTH_HEADER).try_cast("long")
    )
    revisit_digest = when(
        is_revisit, substring_index(extract_field("WARC-Payload-Digest"), ":", -1)
    )
    return records.select(
        "record_id",
        "record_type",
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Refers-To").alias("refers_to"),
        revisit_bytes.otherwise(col("whole.end_offset")).alias("payload_bytes"),
        revisit_digest.otherwise(col("whole.digest")).alias("payload_digest"),
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``pages_to_chunks``."""
    return substring_index(record_id, ":", -1).try_cast("long")


def _header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block, omitting fields with null values."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _hex_to_base32(digest: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every ten hex digits to eight base32 digits."""
    groups = [conv(substring(digest, start, 10), 16, 32) for start in range(1, 41, 10)]
    digits = concat(*[lpad(group, 8, "0") for group in groups])
    return translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_ALPHABET)
