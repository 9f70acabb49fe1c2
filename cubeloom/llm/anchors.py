"""Assign the initial regions of the Jaccard join by prefix filtering, without computing distances.

Unrelated documents are all at distance 1 from each other and from any pivot, so the triangle
inequality cannot separate them: pivots help only among documents that share text. Instead, each
shingle's *anchor* is the first document that contains it, and a document is initially assigned to
the anchor regions of its rarest shingles.

No matching pair is missed. Every shingle that two matching documents share is at least as frequent
as their rarest shared shingle. A document is assigned to a shingle's anchor whenever its shingles
of that frequency or higher could still meet the threshold, so both documents reach the anchor of
that rarest shared shingle.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, inline, log2

from cubeloom.llm.batches import (
    map_slices,
    lengths_to_offsets,
    pack_binary,
    lookup_indices,
    run_offsets,
    unpack_binary,
)
from cubeloom.llm.frames import repartition_by_key
from cubeloom.llm.words import Runs, shingle_sets
from cubeloom.workspace import checkpoint

COMMON_SHINGLES_TYPE = "array<struct<shingle: long, holders: long>>"

_COMMON_SHINGLE_MIN_DOCS = 8
_MAX_COMMON_SHINGLES = 1 << 18
_POSTINGS_PER_BUCKET = 1 << 20
_MIN_BUCKETS = 512
_POSTING_BYTES = 12


def find_common_shingles(sets: Runs) -> pa.Array:
    """Return frequent shingles and their counts, each listed under the first set containing it."""
    sorted_shingles = np.sort(sets.values)
    offsets = run_offsets(sorted_shingles)
    is_common = np.diff(offsets) >= _COMMON_SHINGLE_MIN_DOCS
    shingles = sorted_shingles[offsets[:-1][is_common]]
    doc_freqs = np.diff(offsets)[is_common]
    indices = lookup_indices(sets.values, shingles)
    matches = np.flatnonzero(indices >= 0)
    first_matches = np.sort(matches[np.unique(indices[matches], return_index=True)[1]])
    columns = [shingles[indices[first_matches]], doc_freqs[indices[first_matches]]]
    entries = pa.StructArray.from_arrays(columns, ["shingle", "holders"])
    return pa.ListArray.from_arrays(
        np.searchsorted(first_matches, sets.offsets), entries
    )


def assign_anchor_regions(
    texts: DataFrame,
    sizes: DataFrame,
    common_df: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return (region, doc_id, size, home, remoteness) rows where matching documents share a region.

    The smaller of two matching documents must share the larger fraction of its shingles, and
    ``home`` is true only for documents that could meet this stricter bound. ``remoteness`` is the
    fraction of a document's shingles that are rarer than those that assigned it to the region.
    ``common_df`` holds the output of ``find_common_shingles``; it affects how the work is
    distributed, never the result.
    """
    num_postings = sizes.agg(F.sum("size")).first()[0] or 0
    shared = _count_shared_shingles(
        texts, _collect_top_shingles(common_df), width, num_postings
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("region")
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    overlap, size = col("overlap"), col("size")
    return (
        shared.groupBy("doc_id", "holders", "region")
        .agg(F.sum("shingles").alias("shingles"))
        .withColumn("overlap", F.sum("shingles").over(frequency_window))
        .join(sizes, "doc_id")
        .where(overlap * denominator >= size * numerator)
        .groupBy("region", "doc_id")
        .agg(
            F.max(size).alias("size"),
            F.max(overlap * (denominator + numerator) >= size * 2 * numerator).alias(
                "home"
            ),
            F.min(1 - overlap / size).alias("remoteness"),
        )
    )


def _collect_top_shingles(common_df: DataFrame) -> dict[str, np.ndarray]:
    """Collect up to ``_MAX_COMMON_SHINGLES`` shingles with their document frequencies and anchors.

    Shingles are selected in whole tiers, most frequent first. Frequencies within a tier differ by
    less than a factor of two.
    """
    grouped = common_df.select("doc_id", inline("common")).groupBy("shingle")
    stats = grouped.agg(
        F.sum("holders").alias("holders"), F.min("doc_id").alias("anchor")
    )
    stats = checkpoint(stats)
    tier = floor(log2("holders"))
    min_tier, running_count = 0, 0
    for tier_id, count in sorted(stats.groupBy(tier).count().collect(), reverse=True):
        if (running_count := running_count + count) > _MAX_COMMON_SHINGLES:
            min_tier = tier_id + 1
            break
    table = stats.where(tier >= min_tier).toArrow()
    return {name: table[name].to_numpy() for name in table.column_names}


def _count_shared_shingles(
    texts: DataFrame, top_shingles: dict[str, np.ndarray], width: int, num_postings: int
) -> DataFrame:
    """Count each document's shared ``shingles`` by frequency (``holders``) and anchor (``region``).

    Postings are packed as binary and shuffled to buckets by shingle hash. Within a bucket, shingles
    are identified by 32 bits; a collision only makes two shingles look more frequent, consistently
    for all documents. The most frequent shingles would skew a bucket, but their anchors are already
    known, so their postings are salted across a second range of buckets.
    """
    top_shingles_bc = texts.sparkSession.sparkContext.broadcast(top_shingles)
    num_buckets = max(_MIN_BUCKETS, math.ceil(num_postings / _POSTINGS_PER_BUCKET))

    def build_postings(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch["text"], width)
        ids = np.repeat(batch["doc_id"].to_numpy(), sets.lengths())
        keys = sets.values.astype(np.int32)
        bucket = (sets.values >> 32) % num_buckets
        indices = lookup_indices(sets.values, top_shingles_bc.value["shingle"])
        salted = np.flatnonzero(indices >= 0)
        keys[salted] = indices[salted]
        bucket[salted] = (
            num_buckets + (ids[salted] * 0x2545F4914F6CDD1D >> 32) % num_buckets
        )
        order = np.argsort(
            bucket.astype(np.min_scalar_type(2 * num_buckets)), kind="stable"
        )
        offsets = run_offsets(bucket[order])
        return [
            bucket[order[offsets[:-1]]],
            pack_binary(keys[order], offsets),
            pack_binary(ids[order], offsets),
        ]

    def count_postings(bucket: pa.Table) -> pa.Table:
        keys = unpack_binary(bucket["keys"], np.int32)[0]
        ids = unpack_binary(bucket["ids"], np.int64)[0]
        if bucket["bucket"][0].as_py() >= num_buckets:
            doc_freqs = top_shingles_bc.value["holders"][keys]
            anchors = top_shingles_bc.value["anchor"][keys]
        else:
            ids, doc_freqs, anchors = _find_repeated_postings(keys, ids)
        postings = pa.table({"doc_id": ids, "holders": doc_freqs, "region": anchors})
        groups = postings.group_by(postings.column_names, use_threads=False)
        return groups.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "shingles"}
        )

    postings_df = map_slices(
        texts, build_postings, "bucket long, keys binary, ids binary"
    )
    postings_df = repartition_by_key(
        postings_df, "bucket", num_postings * _POSTING_BYTES
    )
    schema = "doc_id long, holders long, region long, shingles long"
    return postings_df.groupBy("bucket").applyInArrow(count_postings, schema)


def _find_repeated_postings(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the document IDs of repeated keys, with each key's count and minimum document ID."""
    order = np.argsort(keys)
    counts = np.diff(run_offsets(keys[order]))
    ids = ids[order[np.repeat(counts > 1, counts)]]
    counts = counts[counts > 1]
    anchors = np.minimum.reduceat(ids, lengths_to_offsets(counts)[:-1])
    return ids, np.repeat(counts, counts), np.repeat(anchors, counts)
