"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its queue's cumulative word count up to and including that document, divided by the source's
target. Sorting by finish time interleaves the queues so that every prefix of the stream follows
the target proportions. The stream is then truncated at the word budget.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from cubeloom.llm.frames import with_exclusive_prefix_sum, join_doc_results
from cubeloom.operators.joins import skew_aware_join
from cubeloom.workspace import checkpoint

WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixResult:
    """All queued (document, epoch) entries, each flagged with whether it was selected."""

    turns: DataFrame

    def schedule(self) -> DataFrame:
        """Return one row per document occurrence in the stream, with its starting word offset."""
        selected = self.turns.where("is_taken")
        return selected.select(
            "doc_id", "source", "epoch", "size", "finish_time", "start"
        )

    def usage(self) -> DataFrame:
        """Return each input row's source size, source target, and selected word and copy counts."""
        detail_cols = ["doc_id", "size", "source_size", "target"]
        copy_counts = self.turns.groupBy("row", "source", *detail_cols).agg(
            count_if("is_taken").alias("copies")
        )
        selected_words = (col("copies") * col("size")).alias("taken")
        return copy_counts.select(*detail_cols, selected_words, "source", "copies")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each document once per occurrence in the mix.

        Rows that share a ``doc_id`` all use their rounded mean copy count.
        """
        num_copies = F.round(count_if("is_taken") / count_if(col("epoch") == 0)).cast(
            "int"
        )
        copy_counts = (
            self.turns.groupBy("doc_id")
            .agg(num_copies.alias("copies"))
            .where("copies != 1")
        )
        exploded_copies = explode(array_repeat(lit(0), coalesce("copies", lit(1))))
        return (
            join_doc_results(docs, copy_counts, "left")
            .select("row", exploded_copies)
            .select("row.*")
        )


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Build a weight function that looks up each source by name."""
    _validate_weights([*weights.values(), default_weight])

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = when(isnull("source"), float(weights.get(None, default_weight)))
        for name in weights.keys() - {None}:
            weight = weight.when(col("source") == name, float(weights[name]))
        return sources.withColumn("weight", weight.otherwise(float(default_weight)))

    return assign_weights


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", isnull("source"))
        ranked = with_exclusive_prefix_sum(
            flagged, "rank", lit(1), ["unnamed", "source"]
        )
        weight = lit([float(w) for w in weights])[col("rank") % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Mix ``docs`` (doc_id, source, text) into a stream of at most ``budget`` words.

    The budget defaults to the total word count and is allocated to sources by weight. No source is
    read more than ``max_epochs`` times; any shortfall is redistributed among the other sources.
    Each source ends within about one document of its target. The result is deterministic for the
    same rows and seed.

    Null text counts as zero words, a null source is treated as a separate source, and sources with
    no words or zero weight are never selected. Duplicate rows and rows with a null id are treated
    as ordinary documents. Ties are broken by ascending ``doc_id``. Other columns are ignored, and
    empty input produces an empty mix.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "max_epochs must be positive and the budget must not be negative"
        )
    word_count = (
        coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    row_id = monotonically_increasing_id().alias("row")
    doc_sizes = checkpoint(docs.select("doc_id", "source", word_count, row_id))
    sources = checkpoint(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = _allocate_budget(checkpoint(weight_fn(sources)), budget, max_epochs)

    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    epochs = sequence(lit(0), least(full_epochs, lit(max_epochs - 1)).cast("int"))
    doc_epochs = (
        skew_aware_join(doc_sizes, targets, ["source"], spread_by=["row"])
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", xxhash64("doc_id", "epoch", lit(seed)))
    )
    queue_order = ["epoch", "draw", "doc_id", "size", "row"]
    queued = with_exclusive_prefix_sum(
        doc_epochs, "sent", col("size"), queue_order, groups=["source"]
    )

    finish_time = try_divide(col("sent") + col("size"), "target")
    infinity = lit(float("inf"))
    scheduled = checkpoint(
        queued.withColumn("finish_time", coalesce(finish_time, infinity))
    )
    stream_order = ["finish_time", "doc_id", "epoch", "source", "row"]
    stream = with_exclusive_prefix_sum(
        scheduled.drop("sent", "draw"), "start", col("size"), stream_order
    )
    is_taken = (col("target") > 0) & (col("start") + col("size") <= budget)
    return MixResult(stream.withColumn("is_taken", is_taken))


def _allocate_budget(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weighted water-filling, capping sources at ``max_epochs``."""
    capacity = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            target = least(capacity, weight * words_per_weight).alias("target")
            return sources.select("source", "source_size", target)
        words_per_weight = next_words_per_weight


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError("weights must be finite and not negative")
