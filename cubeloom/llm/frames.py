"""DataFrame transformations shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from cubeloom.operators.joins import join_cells, skew_aware_join
from cubeloom.workspace import checkpoint

ID_KEYS = ("doc_id",)
ID_AND_TEXT_KEYS = ("doc_id", "text_hash")

_PARTITION_BYTES = 128 << 20


def text_hash() -> Column:
    """Hash the text column to distinguish documents with duplicate or null ids."""
    return xxhash64("text").alias("text_hash")


def repartition_by_key(df: DataFrame, key: str, total_bytes: int) -> DataFrame:
    """Repartition by ``key``, raising the partition count if default partitions would be too big."""
    num_partitions = total_bytes // _PARTITION_BYTES
    if num_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(num_partitions, key)
    return df.repartition(key)


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a column summing ``value`` over the preceding rows in each group, sorted by ``order_by``.

    Range partitioning spreads even a single large group across all partitions, and each partition's
    local sum is then offset by the total from earlier partitions. Only a partition's first group
    can start in an earlier one, so at most one row per partition is broadcast. Range partitioning
    samples ``df`` first, so it should be cheap to compute.
    """
    partitioned = df.repartitionByRange(*groups, *order_by)
    partitioned = checkpoint(
        partitioned.withColumns({"_range": spark_partition_id(), "_value": value})
    )
    keys = ["_range", *groups]

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum("_value").over(window.rowsBetween(Window.unboundedPreceding, -1))

    totals = partitioned.groupBy(*keys).agg(F.sum("_value").alias("_value"))
    if not groups:
        totals = totals.coalesce(1)
    offsets = totals.select(*keys, sum_preceding(groups, ["_range"]).alias("_carried"))
    joined = join_cells(
        partitioned, broadcast(offsets.dropna(subset="_carried")), keys, "left"
    )
    prefix_sum = coalesce("_carried", lit(0)) + coalesce(
        sum_preceding(keys, order_by), lit(0)
    )
    return joined.withColumn(output_col, prefix_sum).drop(
        "_range", "_value", "_carried"
    )


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str, keys: Sequence[str] = ID_KEYS
) -> DataFrame:
    """Join ``docs`` to ``results`` on ``keys``, nesting the document columns in a ``row`` struct.

    Nesting avoids column name collisions. The document text is shuffled only if the measured size
    of ``results`` is too large to broadcast.
    """
    nested = docs.select("doc_id", text_hash(), struct("*").alias("row"))
    return skew_aware_join(
        nested.select(*keys, "row"), checkpoint(results), keys, None, how
    )


def drop_rejected(
    docs: DataFrame, rejected: DataFrame, keys: Sequence[str] = ID_KEYS
) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``keys``, preserving all document columns."""
    return join_doc_results(docs, rejected.select(*keys), "anti", keys).select("row.*")
