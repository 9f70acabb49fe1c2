"""Null-safe, skew-aware joins on dimension values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import NumericType

from cubeloom import settings
from cubeloom.functions.numbers import zero_if_null
from cubeloom.workspace import checkpoint

_BUCKETS_PER_PARTITION = 64
_SPLITS_PER_SHARE = 4


def join_cells(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key column."""
    if not keys:
        raise ValueError("a join needs at least one key")
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def skew_aware_join(
    df: DataFrame,
    cells: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str] | None,
    how: str = "inner",
) -> DataFrame:
    """Join a large DataFrame to its cells without sending all rows of a hot key to one task.

    The size of ``cells`` is computed first, so it should be checkpointed. If small enough, it is
    broadcast and ``df`` is not shuffled. Otherwise rows with hot keys are salted by a hash of
    ``spread_by``, such as a row id, and their cells are replicated. Pass ``None`` to skip salting
    when no key can be hot. ``how`` is inner, left, semi or anti.
    """
    if estimate_size_bytes(cells) <= settings.broadcast_bytes(df.sparkSession):
        return join_cells(df, broadcast(cells), keys, how)
    if spread_by is None:
        return join_cells(df, cells, keys, how)
    return _salted_join(df, cells, keys, spread_by, how)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate in-memory size as 8 bytes per value plus the string length of non-numeric values."""
    lengths = [
        zero_if_null(octet_length(col(field.name).cast("string")))
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    fixed_bytes = lit(8 * (len(df.columns) + 1)).cast("bigint")
    return df.agg(zero_if_null(F.sum(sum(lengths, fixed_bytes)))).first()[0]


def _salted_join(
    df: DataFrame,
    cells: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str,
) -> DataFrame:
    """Join after salting each hash bucket of keys that exceeds the average shuffle partition size.

    Counting buckets instead of keys needs little memory, and there are fewer hot buckets than
    partitions, which bounds the broadcast size.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    typed_keys = [col(key).try_cast(df.schema[key].dataType) for key in keys]
    bucket = pmod(xxhash64(*typed_keys), lit(_BUCKETS_PER_PARTITION * num_partitions))
    counts = checkpoint(df.groupBy(bucket.alias("_bucket")).count())
    partition_size = (
        counts.agg(zero_if_null(F.sum("count"))).first()[0] // num_partitions + 1
    )
    splits = ceil(_SPLITS_PER_SHARE * col("count") / partition_size).alias("_splits")
    hot_buckets = broadcast(
        counts.where(col("count") > partition_size).select("_bucket", splits)
    )

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_buckets, bucket == col("_bucket"), "left")
        return joined.select(*side.columns, salt.alias("_salt"))

    num_salts = coalesce("_splits", lit(1))
    salted = with_salt(df, pmod(xxhash64(lit("salt"), *spread_by), num_salts))
    replicated = with_salt(cells, explode(sequence(lit(0), num_salts - 1)))
    return join_cells(salted, replicated, [*keys, "_salt"], how).drop("_salt")
