"""Exact Jaccard self-join on word shingles, implemented as a recursive metric-space join.

Based on Jacox and Samet (2008) and Das Sarma et al. (2014). Identical shingle sets are
deduplicated, then assigned to initial regions by ``anchors``. Each region is recursively split
around pivots into Voronoi cells with windows of boundary documents (``voronoi``). While a region
is too large for one task, each split runs as a Spark step over bounded blocks; after that the
recursion continues within the task. Large regions that pivots fail to shrink are tiled into
task-sized joins.

Each text is represented by its set of distinct shingles. Words are split on ASCII whitespace, A-Z
is lowercased, and a text shorter than the shingle width yields one shingle. Shingles are compared
by 64-bit hash. Null or blank texts have an empty set and never match; neither do rows with a null
id. Duplicate rows are preserved, and different texts with the same id share their links. Other
columns are ignored, and empty input produces empty output.
"""

import itertools
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from cubeloom.llm.anchors import (
    COMMON_SHINGLES_TYPE,
    assign_anchor_regions,
    find_common_shingles,
)
from cubeloom.llm.batches import (
    arrow_schema,
    to_record_batch,
    map_slices,
    pack_binary,
    slice_batches,
    text_or_empty,
)
from cubeloom.llm.frames import join_doc_results, drop_rejected
from cubeloom.llm.voronoi import PIVOTS, LinkCriteria, join_region, split, to_star_edges
from cubeloom.llm.words import shingle_sets
from cubeloom.operators.components import connected_components
from cubeloom.operators.joins import skew_aware_join
from cubeloom.workspace import checkpoint, snapshot

BLOCK_SHINGLES = 1 << 18

_ROW_WEIGHT = 64
_SMALLEST_SHARE = 4 * PIVOTS
_SHRUNK = 0.75
_PIVOT, _OPEN, _PARTNER = range(3)
_ROWS_PER_BATCH = 1 << 16

# Each row is either a link (doc_id, other, similarity) or a cell assignment within a region.
_STEP_SCHEMA = """doc_id long, other long, similarity double, region long, cell int, size long,
    remoteness double, before double, distance double, home boolean, loose boolean"""


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Label each row of ``docs`` (doc_id, text) with the minimum id in its connected component.

    Returns doc_id, n_shingles, component_id and class_id (the minimum id with an identical set).
    Two documents are linked if their similarity is at least ``threshold``. Documents already known
    to be connected are not compared, which avoids quadratic cost on large near-duplicate groups.
    """
    members, links = _similarity_join(
        docs, _build_metric(threshold, every_link=False), width, block_shingles
    )
    roots = connected_components(links.select("doc_id", "other"))
    roots = roots.withColumnRenamed("node", "class_id")
    joined = skew_aware_join(
        members, roots, ["class_id"], spread_by=["doc_id"], how="left"
    )
    component_id = coalesce("root", "class_id").alias("component_id")
    return joined.select("doc_id", "n_shingles", component_id, "class_id")


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Find all links between classes of identical shingle sets, and the class of each row.

    Returns (class_id, other_id, similarity), with the smaller id first, and (doc_id, n_shingles,
    class_id). A group of n distinct near-duplicates produces up to n * n / 2 links.
    """
    members, links = _similarity_join(
        docs, _build_metric(threshold, every_link=True), width, block_shingles
    )
    pair_cols = {
        "class_id": least("doc_id", "other"),
        "other_id": greatest("doc_id", "other"),
    }
    return (
        links.withColumns(pair_cols).select(*pair_cols, "similarity").distinct(),
        members,
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep one row with the minimum id from each near-duplicate group, preserving all columns.

    Rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(docs, threshold, width).where(
        isnotnull("doc_id")
    )
    is_canonical = F.min(col("doc_id") == col("component_id")).alias("leads")
    doc_results = groups.groupBy("doc_id").agg(is_canonical, count("*").alias("rows"))
    doc_results = checkpoint(doc_results.where("rows > 1 OR NOT leads"))
    unique_docs = drop_rejected(docs, doc_results)
    repeated_ids = doc_results.where("leads")
    if repeated_ids.isEmpty():
        return unique_docs
    deduplicated = join_doc_results(docs, repeated_ids, "semi").groupBy("doc_id")
    deduplicated = deduplicated.agg(min_by("row", xxhash64("row.text")).alias("row"))
    return unique_docs.union(deduplicated.select("row.*"))


def _build_metric(threshold: float, every_link: bool) -> LinkCriteria:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return LinkCriteria(Fraction(threshold).limit_denominator(1_000_000), every_link)


def _similarity_join(
    docs: DataFrame, metric: LinkCriteria, width: int, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the class of each row and the links (doc_id, other, similarity) between classes."""
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    texts = texts.withColumn("text_hash", xxhash64("text"))
    profiles = checkpoint(_compute_shingle_profiles(texts, width))
    members = checkpoint(_with_class_ids(profiles.drop("common")))

    has_id = isnotnull("doc_id")
    duplicates = members.where("doc_id != class_id").select("doc_id", "text_hash")
    texts = skew_aware_join(
        texts.where(has_id), duplicates, duplicates.columns, None, "anti"
    ).drop("text_hash")
    sizes = members.where("doc_id = class_id").select("doc_id", "size")
    initial_regions = assign_anchor_regions(
        texts, sizes, profiles.where(has_id), width, metric.threshold
    )
    initial_regions = initial_regions.withColumns(
        {"loose": lit(True), "before": lit(float("inf"))}
    )
    task_plan = _plan_region_tasks(checkpoint(initial_regions), block_shingles)

    def shingle_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], pack_binary(*shingle_sets(batch["text"], width))]

    candidate_texts = skew_aware_join(
        texts, task_plan.select("doc_id"), ["doc_id"], None, "semi"
    )
    doc_shingles = checkpoint(
        map_slices(candidate_texts, shingle_batch, "doc_id long, shingles binary")
    )
    steps = [checkpoint(_step(task_plan, doc_shingles, metric))]
    while not task_plan.where("is_cut").isEmpty():
        task_plan = _plan_region_tasks(
            _cells_to_regions(steps[-1], metric), block_shingles
        )
        if not task_plan.isEmpty():
            steps.append(snapshot(_step(task_plan, doc_shingles, metric)))
    links = reduce(DataFrame.union, steps).where(isnotnull("other"))
    members = members.select("doc_id", col("size").alias("n_shingles"), "class_id")
    return members, links.select("doc_id", "other", "similarity")


def _compute_shingle_profiles(texts: DataFrame, width: int) -> DataFrame:
    def profile_batch(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch["text"], width)
        digests = [
            xxhash.xxh3_128_digest(sets.of(row)) for row in range(batch.num_rows)
        ]
        return [
            batch["doc_id"],
            batch["text_hash"],
            sets.lengths(),
            digests,
            find_common_shingles(sets),
        ]

    schema = f"doc_id long, text_hash long, size long, digest binary, common {COMMON_SHINGLES_TYPE}"
    return map_slices(texts, profile_batch, schema)


def _with_class_ids(profiles: DataFrame) -> DataFrame:
    classes = profiles.where("size > 0").groupBy("digest")
    classes = classes.agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    canonical_ids = checkpoint(classes.where("first < last").drop("last"))
    joined = skew_aware_join(
        profiles, canonical_ids, ["digest"], spread_by=["doc_id"], how="left"
    )
    class_id = when(isnotnull("doc_id"), coalesce("first", "doc_id"))
    return joined.select("doc_id", "text_hash", "size", class_id.alias("class_id"))


def _plan_region_tasks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Drop regions with no pairs left to check and plan how to partition the rest into tasks.

    A region's open members are its ``home`` or ``loose`` members, whichever have the lower total
    weight. Members are weighted by shingle count, with a minimum weight that limits each block to
    one partition's share of the rows.
    """
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_block_rows = max(members.count() // num_partitions, _SMALLEST_SHARE)
    weight = greatest(col("size") + _ROW_WEIGHT, lit(block_shingles // max_block_rows))
    home_weight, loose_weight = (
        F.sum(when(col(flag), weight).otherwise(0)) for flag in ("home", "loose")
    )
    load = least(home_weight, loose_weight)
    regions = members.groupBy("region").agg(
        ((count("*") > 1) & (load > 0)).alias("owes"),
        (home_weight <= loose_weight).alias("by_home"),
        load.alias("load"),
        ceil(F.sum(weight) / block_shingles).alias("blocks"),
        ceil(load / block_shingles).alias("open_blocks"),
        ((load > block_shingles) & (load <= _SHRUNK * F.min("before"))).alias("is_cut"),
    )
    regions = checkpoint(regions.where("owes").drop("owes"))
    is_open = when(col("by_home"), col("home")).otherwise(col("loose")).alias("is_open")
    joined = skew_aware_join(members, regions, ["region"], spread_by=["doc_id"])
    output_cols = [
        "region",
        "doc_id",
        "remoteness",
        "load",
        "blocks",
        "open_blocks",
        "is_cut",
    ]
    return checkpoint(joined.select(*output_cols, is_open))


def _placements(task_plan: DataFrame) -> DataFrame:
    """Assign each member to its tiles (region, band, block), with a role in each.

    A region being split has one band, and its pivots are replicated to every block. Otherwise each
    band of open members is paired with each block of all members; most regions need only one tile.
    """

    def make_tile(band: Column, block: Column) -> Column:
        return struct(band.cast("long").alias("band"), block.alias("block"))

    def index_range(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    member_hash = xxhash64("doc_id", "region")
    own_block = pmod(member_hash, "blocks")
    own_band = pmod(xxhash64(member_hash), "open_blocks")
    partner_tiles = transform(
        index_range("open_blocks"), lambda band: make_tile(band, own_block)
    )
    open_tiles = transform(
        index_range("blocks"), lambda block: make_tile(own_band, block)
    )
    tiles = (
        when(col("is_cut"), array(make_tile(lit(0), own_block)))
        .when(col("is_open"), array_union(open_tiles, partner_tiles))
        .otherwise(partner_tiles)
    )
    is_open_in_tile = col("is_open") & (col("is_cut") | (col("band") == own_band))
    members = task_plan.select("*", inline(tiles))
    members = members.withColumn(
        "role", when(is_open_in_tile, _OPEN).otherwise(_PARTNER)
    )

    # Half of the pivots are central (e.g. the original of many edited copies) and half are random.
    pivot_slot = pmod(member_hash, lit(PIVOTS))
    sort_key = struct(
        when(pivot_slot % 2 == 0, col("remoteness")).otherwise(0), member_hash
    )
    by_slot = task_plan.where("is_cut AND is_open").groupBy(
        "region", "blocks", pivot_slot.alias("seat")
    )
    pivots = by_slot.agg(
        min_by("doc_id", sort_key).alias("chosen"),
        F.min(struct("remoteness", "doc_id")).alias("central"),
    )
    pivots = pivots.groupBy("region", "blocks").agg(
        array_union(collect_list("chosen"), array(F.min("central")["doc_id"])).alias(
            "ids"
        )
    )
    pivots = pivots.select("region", "blocks", explode("ids").alias("doc_id"))
    pivots = pivots.withColumn("block", explode(index_range("blocks")))
    pivots = pivots.withColumns({"band": lit(0), "role": lit(_PIVOT)})
    placements = members.unionByName(pivots, allowMissingColumns=True)
    return placements.select(
        "region", "band", "block", "role", "remoteness", "doc_id", "load"
    )


def _step(
    task_plan: DataFrame, doc_shingles: DataFrame, metric: LinkCriteria
) -> DataFrame:
    """Shuffle the shingle sets to their tiles, then join or split each tile."""
    placements = checkpoint(_placements(task_plan))
    tiles = skew_aware_join(doc_shingles, placements, ["doc_id"], None).select(
        *placements.columns, "shingles"
    )
    tiles = tiles.repartition("region", "band", "block").sortWithinPartitions(
        *tiles.columns
    )
    schema = arrow_schema(_STEP_SCHEMA)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, "shingles")
        rows = (row for batch in slices for row in zip(*batch.to_pydict().values()))
        by_tile = itertools.groupby(rows, key=lambda row: row[:3])
        results = (
            row
            for _, tile in by_tile
            for row in _process_tile(dict.fromkeys(tile), metric)
        )
        while chunk := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield to_record_batch(
                [row + (None,) * (len(schema) - len(row)) for row in chunk], schema
            )

    return tiles.mapInArrow(process_partition, _STEP_SCHEMA)


def _process_tile(tile: Iterable[tuple], metric: LinkCriteria) -> Iterator[tuple]:
    """Yield ``_STEP_SCHEMA`` rows for one tile. Any pivot rows must come first in the input."""
    regions, _, _, roles, remoteness, ids, loads, shingles = zip(*tile)
    ids = np.array(ids)
    is_open = np.array(roles) == _OPEN
    num_pivots = roles.count(_PIVOT)
    sets = [np.frombuffer(packed, np.int64) for packed in shingles]
    if num_pivots:
        is_pivot = np.isin(ids, ids[:num_pivots])
        links, cells = split(
            ids, sets, is_open, is_pivot, ids[:num_pivots], sets[:num_pivots], metric
        )
    else:
        links = join_region(ids, sets, is_open, metric)
        cells = []
    yield from links if metric.every_link else to_star_edges(links)
    for cell_id, cell in enumerate(cells):
        for member, *cell_fields in zip(*(values.tolist() for values in cell)):
            member_stats = (len(sets[member]), remoteness[member], loads[member])
            yield (
                ids[member],
                None,
                None,
                regions[0],
                cell_id,
                *member_stats,
                *cell_fields,
            )


def _cells_to_regions(step_output: DataFrame, metric: LinkCriteria) -> DataFrame:
    """Convert a step's cells to regions, pruning members that cannot be in any remaining link.

    A remaining link needs a ``home`` member within range and a ``loose`` member. The more rare
    shingles the loose member has, the smaller its partner must be. This size bound separates a
    dense cluster from its heavily edited outliers.
    """
    members = step_output.where(isnotnull("cell")).withColumn(
        "region", xxhash64("region", "cell")
    )
    size = col("size")
    overlap = col("size") * (1 - col("remoteness"))
    max_partner_size = overlap * float(1 + 1 / metric.threshold) * (1 + 1e-9) - size
    bounds = members.groupBy("region").agg(
        F.max(when(col("home"), col("distance"))).alias("radius"),
        F.max(when(col("loose"), max_partner_size)).alias("largest"),
    )
    joined = skew_aware_join(
        members, checkpoint(bounds), ["region"], spread_by=["doc_id"]
    )
    in_range = col("distance") <= col("radius") + metric.reach
    return joined.where(in_range & (col("loose") | (size <= col("largest"))))
