"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom (2013). Linked documents start evenly distributed, each placed with
its lowest-id neighbour. In each iteration a join finds the shard holding most of each document's
neighbours, and as many documents move there as shard capacities allow. Unlinked documents do not
affect the edge cut, so they fill the remaining capacity.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    floor,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log2,
    max_by,
    md5,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from cubeloom.llm.frames import with_exclusive_prefix_sum
from cubeloom.operators.joins import skew_aware_join
from cubeloom.sources.literal import create_local_dataframe
from cubeloom.workspace import checkpoint, snapshot

_MOVE_GROUP_COLUMNS = ["shard", "wanted", "worth", "part", "has_turn"]
_MOVE_GROUPS_PER_TIER = 8192
_NUM_GAIN_TIERS = 4


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    tolerance: float = 0.01,
    max_iterations: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Assign each row of ``docs`` (doc_id, text) a ``shard`` and a consecutive ``slot`` within it.

    Also returns ``size``, the text's UTF-8 bytes plus one for a separator, and ``text_crc32``.
    ``links`` is an edge list with two id columns; by default each duplicate text is linked to its
    lowest-id copy. Shard sizes stay within about ``tolerance`` of their mean, unless individual
    documents are too large for that. Balance takes priority: a linked group too large for any
    shard is split.

    Null text counts as zero bytes. Duplicate rows and rows with a null id each get a slot.
    Self-links, links to unknown or null ids, and other columns are ignored. Empty input produces
    empty output. The result depends only on the rows and the seed, which also breaks ties.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    content = coalesce("text", lit("")).cast("binary")
    nodes = docs.select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        unhex(md5(content)).alias("digest"),
        xxhash64("doc_id", lit(seed)).alias("draw"),
        monotonically_increasing_id().alias("row"),
    )
    nodes = checkpoint(nodes)
    edges = checkpoint(
        _symmetrize_edges(_duplicate_text_edges(nodes) if links is None else links)
    )
    nodes = nodes.drop("digest")
    # Co-locate each star subgraph up front: once its hub's shard is full, single moves may never do so.
    star_key = xxhash64(least("doc_id", F.min("neighbour")), lit(seed)).alias("star")
    star_keys = edges.groupBy("doc_id").agg(star_key)
    linked = nodes.join(star_keys, "doc_id").groupBy("doc_id", "draw", "star")
    linked = checkpoint(linked.agg(F.sum("size").alias("size")))
    total_bytes = _total_size(nodes)
    linked_bytes = _total_size(linked)

    slack = tolerance * total_bytes / num_shards
    labels = _assign_balanced_shards(
        linked, np.zeros(num_shards), linked_bytes, slack, ["star", "draw", "doc_id"]
    )
    max_deviation = (total_bytes - linked_bytes) / num_shards + slack
    limits = (
        linked_bytes / num_shards - max_deviation,
        linked_bytes / num_shards + max_deviation,
    )
    labels = checkpoint(labels.drop("star"))
    labels, loads = _propagate_labels(labels, edges, num_shards, limits, max_iterations)

    labelled = skew_aware_join(
        nodes, labels.select("doc_id", "shard"), ["doc_id"], None, "left"
    )
    sort_keys = ["draw", "doc_id", "text_crc32", "row"]
    unlinked = labelled.where(isnull("shard")).drop("shard")
    unlinked_sharded = _assign_balanced_shards(
        unlinked, loads, total_bytes - linked_bytes, slack, sort_keys
    )
    sharded = checkpoint(
        labelled.where(isnotnull("shard")).unionByName(unlinked_sharded)
    )
    return _with_slots(sharded, sort_keys).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def _total_size(nodes: DataFrame) -> int:
    return nodes.agg(F.sum("size")).first()[0] or 0


def _duplicate_text_edges(nodes: DataFrame) -> DataFrame:
    """Link duplicate texts to their lowest id, so the edge count is linear, not quadratic."""
    groups = nodes.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    canonical_ids = checkpoint(groups.where("n > 1").drop("n"))
    return skew_aware_join(nodes, canonical_ids, ["digest"], spread_by=["row"]).select(
        "doc_id", "first"
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    edges = links.toDF("doc_id", "neighbour").where("doc_id != neighbour")
    return edges.union(edges.select("neighbour", "doc_id")).distinct()


def _propagate_labels(
    labels: DataFrame,
    edges: DataFrame,
    num_shards: int,
    limits: tuple[float, float],
    max_iterations: int,
) -> tuple[DataFrame, np.ndarray]:
    """Run label propagation and return the labels and shard loads with the smallest edge cut seen.

    Moves are accepted in groups: hash buckets of the documents that share a source shard, a target
    shard and a gain tier. The group count depends on the number of shards, not of documents.

    The loop stops early only when no improving move is feasible, regardless of ``has_turn``. The
    edge cut cannot signal convergence, as it includes edges of components too large for any shard.
    """
    best, min_cut = None, math.inf
    for iteration in range(max_iterations + 1):
        proposals = snapshot(_propose_moves(labels, edges, num_shards, iteration))
        sums = [F.sum(name).alias(name) for name in ("size", "gain", "cut")]
        move_groups = (
            proposals.groupBy(*_MOVE_GROUP_COLUMNS).agg(*sums).coalesce(1).collect()
        )
        loads = np.zeros(num_shards)
        edge_cut = sum(group.cut for group in move_groups)
        for group in move_groups:
            loads[group.shard] += group.size
        if edge_cut < min_cut:
            best = (proposals.select(*labels.columns), loads)
            min_cut = edge_cut
        candidates = [x for x in move_groups if x.wanted != x.shard]
        accepted = select_feasible_moves(
            [x for x in candidates if x.has_turn], loads, *limits
        )
        if not accepted and not select_feasible_moves(candidates, loads, *limits):
            break
        schema = "shard int, wanted int, worth long, part long, has_turn boolean, moved_to int"
        moves = create_local_dataframe(
            labels.sparkSession, [(*x[:5], x.wanted) for x in accepted], schema
        )
        joined = proposals.join(broadcast(moves), _MOVE_GROUP_COLUMNS, "left")
        labels = joined.withColumn("shard", coalesce("moved_to", "shard")).select(
            *labels.columns
        )
    return best


def _propose_moves(
    labels: DataFrame, edges: DataFrame, num_shards: int, iteration: int
) -> DataFrame:
    """Compute each document's cut edge count, target shard and gain in co-located neighbours.

    Neighbours that move simultaneously could oscillate forever. So in the first iteration only
    documents with a lower-id neighbour are eligible (``has_turn``), which co-locates a star in one
    step. In later iterations a random half is eligible.
    """
    neighbour_labels = labels.select(
        col("doc_id").alias("neighbour"), col("shard").alias("there")
    )
    votes = skew_aware_join(
        edges, neighbour_labels, ["neighbour"], spread_by=["doc_id"]
    ).groupBy("doc_id", "there")
    votes = votes.agg(count("*").alias("votes"), F.min("neighbour").alias("least"))
    local_votes = F.max(when(col("there") == col("shard"), col("votes")).otherwise(0))
    iteration_hash = xxhash64("draw", lit(iteration))
    vote_stats = (
        labels.join(votes, "doc_id", "left")
        .fillna({"votes": 0})
        .groupBy(*labels.columns)
        .agg(
            max_by("there", struct("votes", xxhash64(iteration_hash, "there"))).alias(
                "favourite"
            ),
            (F.max("votes") - local_votes).alias("gain"),
            (F.sum("votes") - local_votes).alias("cut"),
            F.min("least").alias("least"),
        )
    )
    is_eligible = col("least") < col("doc_id") if iteration == 0 else iteration_hash < 0
    target_shard = when(col("gain") > 0, col("favourite")).otherwise(col("shard"))
    gain_tier = least(floor(log2("gain")), lit(_NUM_GAIN_TIERS - 1))
    bucket = pmod(iteration_hash, lit(max(1, _MOVE_GROUPS_PER_TIER // num_shards**2)))
    proposals = vote_stats.withColumns(
        {"wanted": target_shard, "worth": gain_tier, "part": bucket}
    )
    return proposals.withColumn("has_turn", is_eligible).drop("favourite", "least")


def select_feasible_moves(
    move_groups: Sequence[Row], loads: np.ndarray, min_load: float, max_load: float
) -> list[Row]:
    """Return the move groups (shard, wanted, size, gain) that the load limits allow.

    All are accepted initially, so that moves in opposite directions offset each other. Any shard
    outside its limits then has its moves reverted, lowest gain per byte first. No shard ends
    further outside its limits than it started.
    """
    accepted = dict(enumerate(sorted(move_groups, key=lambda x: (-x.gain / x.size, x))))
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    new_loads = loads.copy()
    for index, group in accepted.items():
        incoming[group.wanted].append(index)
        outgoing[group.shard].append(index)
        new_loads[group.wanted] += group.size
        new_loads[group.shard] -= group.size
    lower_bounds = np.minimum(loads, min_load)
    upper_bounds = np.maximum(loads, max_load)
    while (
        violations := np.maximum(new_loads - upper_bounds, lower_bounds - new_loads)
    ).max() > 0:
        shard = int(violations.argmax())
        revertible = (
            incoming[shard]
            if new_loads[shard] > upper_bounds[shard]
            else outgoing[shard]
        )
        if group := accepted.pop(revertible.pop(), None):
            new_loads[group.wanted] -= group.size
            new_loads[group.shard] += group.size
    return list(accepted.values())


def _assign_balanced_shards(
    nodes: DataFrame,
    loads: np.ndarray,
    total_bytes: int,
    slack: float,
    sort_keys: Sequence[str],
) -> DataFrame:
    """Assign a ``shard`` to nodes whose sizes sum to ``total_bytes``, balancing the given loads.

    Nodes larger than ``slack``, of which there are fewer than num_shards / tolerance, are greedily
    assigned to the least loaded shard. The rest are sorted and split by cumulative size to fill
    the remaining capacity.
    """
    loads = loads.copy()
    is_large = col("size") > slack
    shard_by_hash = {}
    large_nodes = nodes.where(is_large).select("size", "draw").collect()
    for size, doc_hash in sorted(large_nodes, reverse=True):
        loads[shard_by_hash.setdefault(doc_hash, int(loads.argmin()))] += size
        total_bytes -= size
    target_load = (
        (total_bytes + np.sort(loads).cumsum()) / np.arange(1, len(loads) + 1)
    ).min()
    bounds = lit(
        [*np.maximum(target_load - loads, 0).cumsum()[:-1].tolist(), float("inf")]
    )

    small_nodes = with_exclusive_prefix_sum(
        nodes.where(~is_large), "before", col("size"), sort_keys
    )
    midpoint = col("before") + col("size") / 2
    small_sharded = small_nodes.withColumn(
        "shard", F.size(F.filter(bounds, lambda x: x <= midpoint))
    )
    shard_lookup = create_local_dataframe(
        nodes.sparkSession, list(shard_by_hash.items()), "draw long, shard int"
    )
    large_sharded = nodes.where(is_large).join(broadcast(shard_lookup), "draw")
    return small_sharded.drop("before").unionByName(large_sharded)


def _with_slots(sharded: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Number each shard's rows from 0 in ``sort_keys`` order, shuffling them only once.

    A range sort leaves each shard's rows in one consecutively numbered run per partition. Only one
    offset per run is broadcast, and there are fewer runs than partitions plus shards.
    """
    run_keys = ["range", "shard"]
    ordered = sharded.repartitionByRange("shard", *sort_keys).sortWithinPartitions(
        "shard", *sort_keys
    )
    position_columns = {
        "range": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    ordered = checkpoint(ordered.withColumns(position_columns))
    runs = ordered.groupBy(*run_keys).agg(
        count("*").alias("rows"), F.max("place").alias("last")
    )
    last_slot = F.sum("rows").over(Window.partitionBy("shard").orderBy("range")) - 1
    offsets = runs.coalesce(1).select(
        *run_keys, (last_slot - col("last")).alias("shift")
    )
    return ordered.join(broadcast(offsets), run_keys).withColumn(
        "slot", col("place") + col("shift")
    )
