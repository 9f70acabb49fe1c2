"""An incrementally updated stored cuboid with one current row per cell."""

from collections.abc import Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession

from cubeloom import settings
from cubeloom.operators.cuboid import cuboid, merge_cells
from cubeloom.plans.measures import Measure
from cubeloom.sources.layers import LayeredTable
from cubeloom.sources.versioned import VersionedTable


class IncrementalStore(Protocol):
    """Sink for incremental refreshes and streams: a ``CellStore`` or a ``StoredCube``."""

    table: VersionedTable

    def add_rows(self, df: DataFrame, **notes) -> None:
        """Merge in new rows and record ``notes`` in a single commit."""


class CellStore:
    """Cell storage that aggregates each batch incrementally, regardless of the store's size.

    By default a batch's cells are appended as a layer, and ``read`` merges the layers. With a
    ``partition`` expression, which must depend only on the dimensions, the affected partitions are
    rewritten instead. This works best when partitions follow arrival order, such as event month.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dimensions: Sequence[str],
        measures: Sequence[Measure],
        partition: Column | None = None,
    ):
        self.dimensions = list(dimensions)
        self.measures = list(measures)
        if partition is None:
            threshold_bytes = settings.small_table_bytes(spark)
            self._layers = LayeredTable(
                spark, path, self._merged, merged_bytes=threshold_bytes
            )
            self.table = self._layers.table
        else:
            self._layers = None
            self.table = VersionedTable(spark, path, partition=partition)

    def read(self) -> DataFrame:
        """Return the current cells."""
        return (self._layers or self.table).read()

    def cells_of(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` into cells without reading or modifying the store."""
        return cuboid(df, self.dimensions, self.measures)

    def add_rows(self, df: DataFrame, **notes) -> None:
        """Merge in new rows and record ``notes`` in one commit, without rereading earlier rows."""
        self.add_cells(self.cells_of(df), **notes)

    def add_cells(self, cells: DataFrame, **notes) -> None:
        """Like ``add_rows``, but for input already aggregated to one row per cell."""
        if self._layers:
            self._layers.add(cells, **notes)
        elif self.table.partitions():
            self.table.merge(cells, lambda *dfs: self._merged(dfs), **notes)
        else:
            self.table.replace(cells, **notes)

    def compact(self) -> None:
        """Compact the table to one row per cell, for tools that read its files directly."""
        if self._layers:
            self._layers.compact()

    def _merged(self, dfs: Sequence[DataFrame]) -> DataFrame:
        merged = merge_cells(
            reduce(DataFrame.unionByName, dfs), self.dimensions, self.measures
        )
        return merged.to(dfs[0].schema.toNullable())
