"""Merge-on-read tables whose write cost scales with the update size, not the table size."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from cubeloom import settings
from cubeloom.functions.predicates import any_of
from cubeloom.operators.joins import join_cells
from cubeloom.sources.versioned import VersionedTable

MergeFunction = Callable[[list[DataFrame]], DataFrame]

_MAX_RANGES = 64


class LayeredTable:
    """A versioned table that stores each update as a layer and merges the layers on read.

    ``merge`` combines layers, ordered oldest first, into one row per key. A layer is compacted only
    once the newer layers total half its size, so both the layer count and write amplification are
    roughly logarithmic in the number of updates. The newest layers, up to ``merged_bytes`` in
    total, are compacted on every update.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: MergeFunction,
        merged_bytes: int = 0,
    ):
        self.table = VersionedTable(spark, path)
        self._merge = merge
        self._merged_bytes = merged_bytes

    @classmethod
    def keyed(
        cls, spark: SparkSession, path: str, keys: Sequence[str]
    ) -> "LayeredTable":
        """Return a table that upserts rows by ``keys``."""

        def get_latest_records(layers: list[DataFrame]) -> DataFrame:
            latest_dfs = [layers[-1]]
            for next_index, layer in enumerate(layers[:-1], 1):
                newer_keys = reduce(
                    DataFrame.union, [df.select(*keys) for df in layers[next_index:]]
                )
                latest_dfs.append(join_cells(layer, newer_keys, keys, "anti"))
            return reduce(DataFrame.unionByName, latest_dfs)

        return cls(spark, path, get_latest_records)

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a predicate on the key columns."""
        layers = [
            self.table.read([label]) for label in self.table.partitions() or [None]
        ]
        return self._merged(
            [df if key_filter is None else df.where(key_filter) for df in layers]
        )

    def add(self, rows: DataFrame, sort_by: str | None = None, **notes) -> None:
        """Atomically commit ``rows``, which must have unique keys, with ``notes`` as metadata."""
        labels, newer_bytes = self.table.partitions(), 0
        compact_from = len(labels)
        for i in reversed(range(len(labels))):
            layer_bytes = self.table.size([labels[i]])
            if (
                layer_bytes <= 2 * newer_bytes
                or layer_bytes + newer_bytes <= self._merged_bytes
            ):
                compact_from = i
            newer_bytes += layer_bytes
        merged_df = self._merged(
            [*[self.table.read([label]) for label in labels[compact_from:]], rows]
        )
        output_df = merged_df.sortWithinPartitions(sort_by) if sort_by else merged_df
        self.table.put_partition(
            f"{self.table.version:010d}", output_df, labels[compact_from:], **notes
        )

    def compact(self) -> None:
        """Merge all layers into one, for tools that read the files directly."""
        if len(labels := self.table.partitions()) > 1:
            self.table.put_partition(labels[-1], self.read(), labels)

    def is_small(self) -> bool:
        """Return whether the table is small enough that a full scan is cheaper than pruning."""
        return self.table.size() <= settings.small_table_bytes(self.table.spark)

    def read_around(self, lookup_df: DataFrame, key_col: str) -> DataFrame:
        """Read a superset of the current rows whose ``key_col`` value appears in ``lookup_df``.

        The lookup keys are covered by a few range predicates, so Parquet statistics can skip pages
        and files when the layers are sorted by that column. Small tables are read in full.
        """
        if self.is_small():
            return self.read()
        key = col(key_col)
        key_type = lookup_df.schema[key_col].dataType
        partitioned_keys = (
            lookup_df.select(key_col)
            .distinct()
            .repartitionByRange(_MAX_RANGES, key_col)
        )
        bounds = partitioned_keys.groupBy(spark_partition_id(), key.isNull()).agg(
            F.min(key).cast("string"), F.max(key).cast("string")
        )
        range_predicates = [
            (
                key.between(lit(low).cast(key_type), lit(high).cast(key_type))
                if not is_null
                else key.isNull()
            )
            for _, is_null, low, high in bounds.collect()
        ]
        return self.read(any_of(*range_predicates))

    def _merged(self, layers: list[DataFrame]) -> DataFrame:
        return layers[0] if len(layers) == 1 else self._merge(layers)
