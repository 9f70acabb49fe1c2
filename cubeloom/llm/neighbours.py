"""Nearest-neighbour search by inner product, using multiprobe LSH and exact reranking.

The index is sharded by id hash rather than by bucket, so that identical vectors do not cause skew.
Each block of queries is replicated to every shard. A task hashes its shard into all tables, probes
them, merges the candidates and scores them using the original vectors.

Inputs have the columns vec_id and embedding. Rows are excluded if the id or vector is null, or if
the vector is zero or has a null or non-finite component. Shorter vectors are zero-padded.
Duplicate rows are returned once, and a query never matches its own id. Other columns are ignored,
and empty input produces empty output.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    col,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from cubeloom.llm.stable_hashing import HashFamily, HashTables
from cubeloom.workspace import checkpoint

_HASHES_PER_TABLE = (16, 14, 12, 10, 8, 6, 4, 3, 2, 1)
_SLOT_WIDTHS_PER_DISTANCE = 3
_MIN_BLOCK_SIZE = 256
_MAX_TASKS = 1 << 17
_CACHED_COMPONENTS = 1 << 16
_SEARCH_RESULT_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"


@dataclass(frozen=True)
class VectorStore:
    """A table's valid vectors, with approximate per-task limits on rows and queries."""

    rows: DataFrame
    count: int
    dimensions: int
    longest: float
    shard_rows: int
    block_queries: int

    @classmethod
    def of(
        cls, vectors: DataFrame, shard_rows: int = 16_384, block_queries: int = 65_536
    ) -> "VectorStore":
        """Checkpoint the valid vectors and compute their count, dimensions and maximum norm."""
        valid_vectors = checkpoint(_filter_valid_vectors(vectors))
        stats = valid_vectors.agg(
            F.count("*"), F.max(size("embedding")), F.max("norm")
        ).first()
        count, dimensions, max_norm = stats
        return cls(
            valid_vectors,
            count,
            dimensions or 1,
            max_norm or 1.0,
            shard_rows,
            block_queries,
        )

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Run the blockwise brute-force search that ``HashIndex.search`` approximates."""
        return _search(self, checkpoint(_filter_valid_vectors(queries)), k, None)


@dataclass(frozen=True)
class HashIndex:
    """An LSH index over a vector store, with the recall measured during tuning."""

    store: VectorStore
    family: HashFamily
    k: int
    sample_recall: float

    @classmethod
    def tune(
        cls,
        store: VectorStore,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        num_tables: int = 16,
        max_probes: int = 128,
        sample_size: int = 256,
        seed: int = 0,
    ) -> "HashIndex":
        """Build an index with the most selective hash family that achieves ``recall`` at ``k``.

        Ground truth comes from an exact search on up to ``sample_size`` queries. It determines the
        slot width, the hashes per table, and the probes per table (at most ``max_probes``).
        """
        sample = (
            _filter_valid_vectors(queries)
            .orderBy(xxhash64("vec_id", lit(seed)))
            .limit(sample_size)
        )
        query_vectors, neighbours = _ground_truth_pairs(store, checkpoint(sample), k)
        cosines = (
            (query_vectors * neighbours).sum(axis=1)
            / np.linalg.norm(query_vectors, axis=1)
            / store.longest
        )
        p90_distance = (
            math.sqrt(max(2 - 2 * np.quantile(cosines, 0.1), 1e-6))
            if len(cosines)
            else 1
        )
        slot_width = _SLOT_WIDTHS_PER_DISTANCE * p90_distance
        for num_hashes in _HASHES_PER_TABLE:
            shape = (store.dimensions, num_tables, num_hashes)
            family = HashFamily.draw(store.longest, shape, slot_width, max_probes, seed)
            recall_curve = _recall_by_probes(family, query_vectors, neighbours)
            if recall_curve[-1] >= recall:
                break
        num_probes = min(np.searchsorted(recall_curve, recall) + 1, len(recall_curve))
        family = family._replace(steps=family.steps[:num_probes])
        return cls(store, family, k, float(recall_curve[num_probes - 1]))

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's approximate top ``k`` as query_id, rank (1-based), vec_id and score.

        Scores are exact double-precision inner products, with ties broken by ascending vec_id.
        If probing finds too few candidates in the first shard, the query falls back to a full scan
        of that shard, which guarantees ``k`` results whenever the shard has enough rows.
        """
        return _search(
            self.store, checkpoint(_filter_valid_vectors(queries)), self.k, self.family
        )


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours present in ``results``, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.select(*join_keys).join(
        results.select(*join_keys, "rank"), join_keys, "left"
    )
    hits, total = joined.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    components = col("embedding").cast("array<double>")
    norm = sqrt(aggregate(components, lit(0.0), lambda acc, x: acc + x * x))
    df = vectors.select(col("vec_id").cast("long"), "embedding", norm.alias("norm"))
    return df.where(isnotnull("vec_id") & (col("norm") > 0) & (col("norm") < math.inf))


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to float64 matrix rows, zero-padded or truncated to ``dimensions``.

    Truncation is safe because every stored vector is zero beyond ``dimensions``.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def _ground_truth_pairs(
    store: VectorStore, sample: DataFrame, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row-aligned matrices of sampled query vectors and their true neighbours."""
    ground_truth = checkpoint(_search(store, sample, k, None))
    queries = sample.select(
        col("vec_id").alias("query_id"), col("embedding").alias("asked")
    )
    pairs = store.rows.join(broadcast(ground_truth), "vec_id").join(
        broadcast(queries), "query_id"
    )
    table = (
        pairs.dropDuplicates(["query_id", "vec_id"])
        .select("asked", "embedding")
        .toArrow()
    )
    query_vectors, neighbours = (
        _to_matrix(column, store.dimensions) for column in table.columns
    )
    return (
        query_vectors[query_vectors.any(axis=1)],
        neighbours[query_vectors.any(axis=1)],
    )


def _recall_by_probes(
    family: HashFamily, query_vectors: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Return the fraction of query-neighbour pairs found with 1, 2, ... probes per table."""
    hits = np.zeros(len(family.steps))
    for start in range(0, len(query_vectors), 256):
        batch = slice(start, start + 256)
        collisions = (
            family.probes(query_vectors[batch])
            == family.buckets(neighbours[batch])[:, :, None]
        )
        hits += np.logical_or.accumulate(collisions.any(axis=1), axis=1).sum(axis=0)
    return hits / len(query_vectors) if len(query_vectors) else hits + 1


def _search(
    store: VectorStore, queries: DataFrame, k: int, family: HashFamily | None
) -> DataFrame:
    """Search every (shard, query block) tile and merge the top ``k`` results for each query.

    Shards are replicated once per block, so this uses the fewest blocks that keep all cores busy.
    """
    num_queries = queries.count()
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    num_shards = max(1, math.ceil(store.count / max(store.shard_rows, 8 * k)))
    min_blocks = min(
        math.ceil(2 * num_cores / num_shards), num_queries // _MIN_BLOCK_SIZE
    )
    num_blocks = max(1, min_blocks, math.ceil(num_queries / store.block_queries))
    dimensions = store.dimensions

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        df = df.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")
        )
        df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return df.withColumn("is_query", lit(bucket_col == "block")).drop("norm")

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, dimensions, k, family)

    store_tiles = assign_tiles(store.rows, "shard", num_shards, "block", num_blocks)
    tiles = store_tiles.unionByName(
        assign_tiles(queries, "block", num_blocks, "shard", num_shards)
    )
    tiles = tiles.repartition(
        min(num_shards * num_blocks, _MAX_TASKS), "shard", "block"
    )
    candidates = tiles.groupBy("shard", "block").applyInArrow(
        search_tile, _SEARCH_RESULT_SCHEMA
    )
    candidates = candidates.select("query_id", inline(arrays_zip("vec_ids", "scores")))
    candidates = candidates.toDF("query_id", "vec_id", "score")
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_tile(
    tile: pa.Table, dimensions: int, k: int, family: HashFamily | None
) -> pa.Table:
    """Return the top ``k`` matches in one shard for each query in one block."""

    def extract_unique_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
        return ids, _to_matrix(table["embedding"], dimensions)[first_indices]

    ids, vectors = extract_unique_vectors(tile.filter(pc.invert(tile["is_query"])))
    query_ids, queries = extract_unique_vectors(tile.filter(tile["is_query"]))
    tables = HashTables(family, vectors) if family and len(ids) else None
    min_candidates = k + 1 if tile["shard"][0].as_py() == 0 else 0
    coarse_vectors = (vectors / np.linalg.norm(vectors, axis=1).max(initial=0)).astype(
        np.float32
    )
    result_ids, result_scores = [], []
    for query_id, query in zip(query_ids, queries):
        candidates = (
            tables.candidates(family.probes(query[None]))
            if tables and query.any()
            else None
        )
        if candidates is None or len(candidates) < min_candidates:
            candidates = np.arange(len(ids))
        top_k, scores = _rerank(
            vectors, coarse_vectors, candidates[ids[candidates] != query_id], query, k
        )
        result_ids.append(ids[top_k])
        result_scores.append(scores)
    return pa.table(
        {
            "query_id": query_ids,
            "vec_ids": pa.array(result_ids, pa.list_(pa.int64())),
            "scores": pa.array(result_scores, pa.list_(pa.float64())),
        }
    )


def _rerank(
    vectors: np.ndarray,
    coarse_vectors: np.ndarray,
    candidates: np.ndarray,
    query: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` of ``candidates`` (row indices in ascending order) and their scores.

    A first pass over ``coarse_vectors`` (float32, scaled into the unit ball) prunes candidates
    that miss the top ``k`` by more than the rounding error. The rest are scored by left-to-right
    summation, so identical vectors get identical scores.
    """
    if len(candidates) > k:
        unit_query = (query / (np.linalg.norm(query) or 1)).astype(np.float32)
        chunks = np.array_split(
            candidates, 1 + len(candidates) * len(query) // _CACHED_COMPONENTS
        )
        coarse_scores = np.concatenate(
            [coarse_vectors.take(chunk, axis=0) @ unit_query for chunk in chunks]
        )
        tolerance = 2 * (len(query) + 2) * np.finfo(np.float32).eps
        candidates = candidates[
            coarse_scores >= np.partition(coarse_scores, -k)[-k] - tolerance
        ]
    scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1] + 0.0
    top_k = np.argsort(-scores, kind="stable")[:k]
    return candidates[top_k], scores[top_k]
