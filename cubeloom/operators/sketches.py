"""Approximate cubes built from mergeable sketches of bounded size."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    when,
    xxhash64,
)

from cubeloom.functions.predicates import all_of
from cubeloom.operators.cube import cube, roll_up
from cubeloom.operators.cuboid import cuboid
from cubeloom.plans.lattice import ROLLED_UP
from cubeloom.plans.measures import Measure, row_count
from cubeloom.workspace import checkpoint

Batches = Iterator[pa.RecordBatch]

# HyperLogLog with 2^13 registers has a standard error of about 1.1% and takes at most 8 KiB.
HLL_PRECISION = 13
# A KLL sketch of this size has a rank error below 0.15% with 99% confidence.
KLL_SIZE = 2048
# The standard error of a cuboid's estimated size is 1 / sqrt(slots), here 1.6%.
SIZE_SLOTS = 4096

_BUCKETS_PER_HEAVY_CELL = 64


def build_distinct_sketches(
    df: DataFrame,
    dimensions: Sequence[str],
    id_cols: Sequence[str],
    precision: int = HLL_PRECISION,
) -> DataFrame:
    """Build base cells with ``row_count`` and an HLL ``summary`` of fully non-null ``id_cols``."""
    has_id = all_of(*[col(name).isNotNull() for name in id_cols])
    sketch = hll_sketch_agg(when(has_id, xxhash64(*id_cols)), precision)
    return cuboid(df, dimensions, _sketch_measures(sketch))


def estimate_distinct_counts(
    sketches: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Roll up sketches into the full cube of ``row_count`` and estimated ``distinct_count``."""
    cells = roll_up(sketches, dimensions, _sketch_measures(col("summary")))
    return cells.withColumn("distinct_count", hll_sketch_estimate("summary")).drop(
        "summary"
    )


def approximate_quantile_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    fact: str,
    quantiles: Mapping[str, float],
    sketch_size: int = KLL_SIZE,
) -> DataFrame:
    """Estimate quantiles of an integer fact per cell; each estimate is a value from that cell."""
    sketch = Measure(
        "_sketch",
        kll_sketch_agg_bigint(fact, sketch_size),
        call_function("kll_merge_agg_bigint", col("_sketch"), lit(sketch_size)),
    )
    values = df.where(col(fact).isNotNull())
    cells = cube(values, dimensions, [row_count("value_count"), sketch])
    estimates = kll_sketch_get_quantile_bigint(
        "_sketch", lit([*map(float, quantiles.values())])
    )
    columns = [
        col("_found")[position].alias(name) for position, name in enumerate(quantiles)
    ]
    return cells.withColumn("_found", estimates).select(
        ROLLED_UP, *dimensions, "value_count", *columns
    )


def estimate_cuboid_sizes(
    df: DataFrame, dimensions: Sequence[str], num_slots: int = SIZE_SLOTS
) -> DataFrame:
    """Estimate the number of ``cells`` in each cuboid in one pass, with bounded state per cuboid.

    Each of a cuboid's ``num_slots`` slots tracks the minimum hash of the cells assigned to it;
    these minima shrink as cardinality grows. Every row updates every cuboid, which numpy does many
    times faster than one sketch aggregate per cuboid.
    """
    hashes = [
        _cell_hash([name], seed).alias(name) for seed, name in enumerate(dimensions)
    ]
    partial_minima = df.select(
        lit(0).cast("bigint").alias("_apex"), *hashes
    ).mapInArrow(
        _make_min_hash_mapper(num_slots), f"{ROLLED_UP} int, slot int, least double"
    )
    minima = partial_minima.groupBy(ROLLED_UP, "slot").agg(
        F.min("least").alias("least")
    )
    # Maximum-likelihood estimate, treating an empty slot as having a minimum hash of 1.
    num_used = count("*")
    size = F.round(num_slots * num_used / (num_slots - num_used + F.sum("least"))).cast(
        "bigint"
    )
    num_dims = (len(dimensions) - bit_count(ROLLED_UP)).alias("dimension_count")
    return (
        minima.groupBy(ROLLED_UP)
        .agg(size.alias("cells"))
        .select(ROLLED_UP, num_dims, "cells")
    )


def find_heavy_hitters(
    df: DataFrame, dimensions: Sequence[str], share: float
) -> DataFrame:
    """Find the cells with at least ``share`` of all rows, with ``row_count`` and ``table_rows``.

    The result is exact, but the full cuboid is never built. A first pass counts rows per hash
    bucket; at most 1 / share buckets can be heavy, and a second pass counts only the cells in
    those buckets (Fang et al., 1998).
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    bucket = pmod(_cell_hash(dimensions, 0), lit(int(_BUCKETS_PER_HEAVY_CELL / share)))
    buckets = checkpoint(
        cuboid(df, [bucket.alias("_bucket")], [row_count("row_count")])
    )
    table_rows = buckets.agg(F.sum("row_count")).first()[0] or 0
    is_heavy = col("row_count") / max(table_rows, 1) >= share
    heavy_buckets = broadcast(buckets.where(is_heavy).select("_bucket"))
    candidates = df.join(heavy_buckets, bucket == col("_bucket"), "semi")
    cells = cuboid(candidates, dimensions, [row_count("row_count")]).where(is_heavy)
    return cells.withColumn("table_rows", lit(table_rows).cast("bigint"))


def _make_min_hash_mapper(num_slots: int) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that computes a partition's minimum hash per cuboid and slot.

    Its input is a column of zeros followed by one hash column per dimension. The function is
    nested so that it is pickled by value and executors do not need this package installed.
    """

    def compute_min_hashes(batches: Batches) -> Batches:
        minima = defaultdict(lambda: np.ones(num_slots))
        for batch in batches:
            apex, *hashes = [
                column.to_numpy().view(np.uint64) for column in batch.columns
            ]
            # In Gray code order consecutive cuboids differ by one dimension, so a single XOR
            # adds that dimension's hash to the cell hash or removes it.
            cell_hash = apex.copy()
            cuboid_id = 2 ** len(hashes) - 1
            for step in range(2 ** len(hashes)):
                if bit := step & -step:
                    cell_hash ^= hashes[-bit.bit_length()]
                    cuboid_id ^= bit
                # Multiply by an odd constant to mix the bits and break the linearity of XOR.
                scaled = (
                    cell_hash * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(12)
                ) * (num_slots / 2**52)
                slot = scaled.astype(np.intp)
                np.minimum.at(minima[cuboid_id], slot, scaled - slot)
        for cuboid_id, min_hashes in minima.items():
            used_slots = np.flatnonzero(min_hashes < 1).astype(np.int32)
            columns = [
                np.full_like(used_slots, cuboid_id),
                used_slots,
                min_hashes[used_slots],
            ]
            yield pa.record_batch(columns, names=[ROLLED_UP, "slot", "least"])

    return compute_min_hashes


def _sketch_measures(sketch: Column) -> list[Measure]:
    return [
        row_count("row_count"),
        Measure("summary", sketch, hll_union_agg("summary")),
    ]


def _cell_hash(dimensions: Sequence[str], seed: int) -> Column:
    """Hash the dimension values along with their null flags, since Spark's hash skips nulls."""
    parts = [part for name in dimensions for part in (col(name).isNull(), col(name))]
    return xxhash64(lit(seed), *parts)
