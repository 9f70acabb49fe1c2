"""Pack tokenised documents into fixed-length rows using best-fit decreasing (Ding et al., 2024).

Only documents longer than a row are split, into full rows and a remainder, and no token is lost.
Documents are hash-partitioned into pools of thousands, each packed by one task. That is enough for
nearly full rows, shuffles the corpus, and makes the result independent of the input partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from cubeloom.llm.batches import (
    arrow_schema,
    map_batches,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    run_offsets,
    slice_batches,
    text_or_empty,
    unpack_binary,
)
from cubeloom.llm.byte_pairs import BytePairEncoder
from cubeloom.llm.frames import repartition_by_key

PACK_SCHEMA = """pool long, row long, n_tokens int, token_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"""

_POOL_OVERFLOW_FACTOR = 4
_OUTPUT_BATCH_BYTES = 1 << 20


class PackedBatch(NamedTuple):
    """Packed rows in model input format; ``cu_seqlens`` indexes the flattened matrices.

    Each row's padding is a separate segment in ``cu_seqlens``, so no document attends to it.
    """

    token_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: np.ndarray


class CapacityTree:
    """A segment tree over the free space of open rows, for best-fit lookup in logarithmic time."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_free = [0] * (2 * self._leaves)
        self._rows = defaultdict(list)

    def add(self, row: int, free_space: int) -> None:
        """Register a row with the given free space."""
        self._rows[free_space].append(row)
        self._refresh(free_space)

    def take(self, required_space: int) -> tuple[int, int] | None:
        """Remove and return the best-fitting row with its free space, or None if no row fits."""
        if self._most_free[1] < required_space:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_free[2 * node] < required_space)
        free_space = node - self._leaves
        row = self._rows[free_space].pop()
        self._refresh(free_space)
        return row, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        tree = self._most_free
        max_free = free_space if self._rows[free_space] else 0
        while node and tree[node] != max_free:
            tree[node] = max_free
            max_free = max(max_free, tree[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's row and start column, placing equal lengths in input order."""
    tree, num_rows = CapacityTree(capacity), 0
    rows, columns = np.empty((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for segment, length in zip(order.tolist(), lengths[order].tolist()):
        row, free_space = tree.take(length) or (num_rows, capacity)
        num_rows = max(num_rows, row + 1)
        rows[segment], columns[segment] = row, capacity - free_space
        tree.add(row, free_space - length)
    return rows, columns


def pack_documents(
    docs: DataFrame,
    rank_file: str | Path,
    row_length: int = 2048,
    pool_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into rows of ``PACK_SCHEMA``.

    Every document ends with an EOS token, the first id past the vocabulary, which also pads rows.
    ``token_ids`` and ``position_ids`` hold ``row_length`` little-endian integers of 16 bits, or 32
    when needed; positions restart with each segment. ``cu_seqlens`` holds the cumulative segment
    lengths from 0 to ``n_tokens``, and ``doc_ids`` and ``doc_offsets`` give each segment's source
    document and starting token offset.

    Null or empty text yields only the EOS token. Duplicate rows and rows with a null id are packed
    like any other, and ties in length are broken by id. Other columns are ignored, and empty input
    produces empty output.
    """
    if row_length < 1:
        raise ValueError("row_length must be positive")
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())
    output_schema = arrow_schema(PACK_SCHEMA)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row_counts = None, defaultdict(int)
        for pool, pool_docs in _iter_pools(batches, _POOL_OVERFLOW_FACTOR * pool_bytes):
            encoder = encoder or BytePairEncoder(ranks.value)
            columns = _pack_pool(pool_docs, encoder, row_length)
            rows = row_counts[pool] + np.arange(len(columns[0]))
            row_counts[pool] += len(rows)
            packed = pa.record_batch(
                [np.full(len(rows), pool), rows, *columns], schema=output_schema
            )
            yield from slice_batches([packed], "token_ids", _OUTPUT_BATCH_BYTES)

    doc_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    total_bytes = docs.agg(F.sum(doc_bytes)).first()[0] or 1
    num_pools = math.ceil(total_bytes / pool_bytes)
    doc_hash = xxhash64(coalesce("doc_id", xxhash64("text")), lit(seed))
    pooled = docs.select(
        pmod(doc_hash, lit(num_pools)).alias("pool"), "doc_id", text_or_empty()
    )
    ordered = repartition_by_key(pooled, "pool", total_bytes).sortWithinPartitions(
        "pool", "doc_id", "text"
    )
    return map_batches(ordered, pack_partition, PACK_SCHEMA)


def write_packs(packs: DataFrame, output_dir: str) -> DataFrame:
    """Write packed rows as Parquet to a new directory and return a DataFrame that reads them."""
    packs.write.parquet(output_dir, compression="zstd")
    return packs.sparkSession.read.schema(PACK_SCHEMA).parquet(output_dir)


def to_matrices(rows: pa.Table | pa.RecordBatch, row_length: int) -> PackedBatch:
    """Convert one or more stored rows to NumPy matrices for a PyArrow-based data loader."""

    def decode_matrix(column: str) -> np.ndarray:
        data = unpack_binary(rows[column], np.uint8)[0]
        return data.view(f"<u{len(data) // (len(rows) * row_length)}").reshape(
            -1, row_length
        )

    row_bounds = enumerate(rows["cu_seqlens"].to_pylist())
    offsets = [
        i * row_length + bound
        for i, bounds in row_bounds
        for bound in (*bounds, row_length)
    ]
    return PackedBatch(
        decode_matrix("token_ids"), decode_matrix("position_ids"), np.unique(offsets)
    )


def _iter_pools(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.Table]]:
    """Yield each pool's rows, in chunks if a heavily duplicated id pushes it over ``max_bytes``."""
    buffer, current_pool, buffered_bytes = [], None, 0
    for batch in batches:
        pools = batch["pool"].to_numpy()
        sizes = np.diff(unpack_binary(batch["text"], np.uint8)[1]) + 1
        start = 0
        for row, (pool, doc_bytes) in enumerate(zip(pools.tolist(), sizes.tolist())):
            if buffered_bytes and (
                pool != current_pool or buffered_bytes + doc_bytes > max_bytes
            ):
                yield current_pool, pa.Table.from_batches(
                    [*buffer, batch.slice(start, row - start)]
                )
                buffer, start, buffered_bytes = [], row, 0
            current_pool = pool
            buffered_bytes = buffered_bytes + doc_bytes
        buffer.append(batch.slice(start))
    if buffered_bytes:
        yield current_pool, pa.Table.from_batches(buffer)


def _pack_pool(pool_docs: pa.Table, encoder: BytePairEncoder, row_length: int) -> list:
    """Tokenise and pack one pool, returning the ``PACK_SCHEMA`` columns from ``n_tokens`` on."""
    encoded = encoder.encode(pool_docs["text"])
    tokens = np.insert(encoded.values, encoded.offsets[1:], encoder.end_id)
    doc_lengths = encoded.lengths() + 1

    segment_counts = -(-doc_lengths // row_length)
    doc_idx = np.repeat(np.arange(len(pool_docs)), segment_counts)
    doc_offsets = (
        concat_ranges(np.zeros_like(segment_counts), segment_counts) * row_length
    )
    lengths = np.minimum(doc_lengths[doc_idx] - doc_offsets, row_length)
    rows, columns = best_fit_decreasing(lengths, row_length)

    dst_offsets = rows * row_length + columns
    row_offsets = np.arange(rows.max() + 2) * row_length
    token_ids = np.full(row_offsets[-1], encoder.end_id, encoder.dtype)
    position_ids = np.zeros(row_offsets[-1], "<u2" if row_length <= 1 << 16 else "<u4")
    positions = np.arange(row_length, dtype=position_ids.dtype)
    src_offsets = lengths_to_offsets(doc_lengths)[doc_idx] + doc_offsets
    for dst, src, length in zip(
        dst_offsets.tolist(), src_offsets.tolist(), lengths.tolist()
    ):
        token_ids[dst : dst + length] = tokens[src : src + length]
        position_ids[dst : dst + length] = positions[:length]

    order = np.argsort(dst_offsets)
    list_offsets = run_offsets(rows[order])
    ends = (columns + lengths)[order].astype(np.int32)
    cu_seqlens = np.insert(ends, list_offsets[:-1], 0)
    return [
        ends[list_offsets[1:] - 1],
        pack_binary(token_ids, row_offsets),
        pack_binary(position_ids, row_offsets),
        pa.ListArray.from_arrays(
            list_offsets + np.arange(len(list_offsets)), cu_seqlens
        ),
        pa.ListArray.from_arrays(
            list_offsets, pool_docs["doc_id"].take(doc_idx[order]).combine_chunks()
        ),
        pa.ListArray.from_arrays(list_offsets, doc_offsets[order]),
    ]
