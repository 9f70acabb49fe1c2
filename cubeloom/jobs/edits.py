"""Apply change data capture (CDC) inserts, updates and deletes to fact tables and cuboids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when, xxhash64

from cubeloom.functions.numbers import finite_or_null
from cubeloom.functions.predicates import any_of, negate
from cubeloom.operators.cuboid import cuboid, merge_cells
from cubeloom.operators.edits import ChangeFeed, get_active_records
from cubeloom.operators.joins import join_cells, skew_aware_join
from cubeloom.plans.measures import Measure, row_count
from cubeloom.sources.layers import LayeredTable
from cubeloom.sources.versioned import VersionedTable
from cubeloom.workspace import checkpoint

_CELL_HASH, _RECORDS = "cell_hash", "cell_records"
# A sum of doubles that falls below this fraction of the subtracted value is mostly rounding error.
_CANCELLATION_THRESHOLD = 1e-6


def merge_change_feed(
    path: str,
    records: DataFrame,
    edits: DataFrame,
    feed: ChangeFeed,
    set_aside: VersionedTable,
) -> DataFrame:
    """Merge ``edits`` into the fact table at ``path`` and return its active records.

    The first merge range-partitions ``records`` by key. Later merges read the affected ranges and
    write only changed records. Edits with an unknown operation are deduplicated and quarantined
    in ``set_aside``.
    """
    invalid_edits = feed.unusable(edits).distinct()
    if set_aside.exists():
        invalid_edits = invalid_edits.join(
            set_aside.read(), feed.edit_id, "anti"
        ).select(*edits.columns)
    set_aside.append(invalid_edits)
    facts = LayeredTable.keyed(records.sparkSession, path, [feed.key])
    if facts.table.exists():
        resolved_edits = checkpoint(feed.decided(edits))
        states = feed.transitions(
            facts.read_around(resolved_edits, feed.key), resolved_edits
        ).select("after.*")
    else:
        states = feed.edited(records, edits).repartitionByRange(feed.key)
    facts.add(states, sort_by=feed.key)
    return get_active_records(facts.read())


class ChangeFeedCuboid:
    """A stored cuboid updated incrementally from a change feed, at a cost that scales with the feed.

    Alongside the cells, it stores the records' key and fields, sorted by key, and a log of their
    edited states. Together these identify the state an edit replaces and whether the edit is stale
    or a duplicate, so edits may be replayed or arrive out of order. The cells record the log
    version they reflect, so a failure between the two writes is recoverable.

    Measures must be additive, minima or maxima. If any measure cannot always be updated by
    subtraction, large tables get a second copy, sorted by cell, for recomputing individual cells.
    """

    def __init__(
        self,
        path: str,
        dimensions: Sequence[str],
        measures: Sequence[Measure],
        records: DataFrame,
        feed: ChangeFeed,
    ):
        spark = records.sparkSession
        self._feed = feed
        self._unedited = feed.unedited(records)
        self._hash = xxhash64(lit(0), *dimensions)
        self._cell = [_CELL_HASH, *dimensions]
        self._measures = [*measures, row_count(_RECORDS)]
        self.cells = LayeredTable.keyed(spark, f"{path}/cells", self._cell)
        self._by_key, self._by_cell, self._log = [
            LayeredTable.keyed(spark, f"{path}/{name}", [feed.key])
            for name in ("records_by_key", "records_by_cell", "edit_log")
        ]
        types = dict(self._cells_of(self._unedited).dtypes)
        self._fragile = [
            m for m in measures if not m.additive or types[m.name] == "double"
        ]

    def read(self) -> DataFrame:
        """Return the current non-empty cells."""
        return self.cells.read().where(col(_RECORDS) > 0).drop(_CELL_HASH, _RECORDS)

    def start(self) -> None:
        """Write the initial records and their cuboid, unless already initialized."""
        if self.cells.table.exists():
            return
        self._lay_out(self._by_key, self._hashed(self._unedited), self._feed.key)
        if self._fragile and not self._by_key.is_small():
            self._lay_out(self._by_cell, self._by_key.read(), _CELL_HASH)
        self.cells.add(
            self._cells_of(self._by_key.read()), sort_by=_CELL_HASH, log_version=0
        )

    def apply(self, edits: DataFrame) -> None:
        """Upsert or delete the cells affected by ``edits`` without rewriting other cells."""
        self.start()
        self._log.table.revert(self.cells.table.notes["log_version"])
        transitions = checkpoint(
            self._transitions(checkpoint(self._feed.decided(edits)))
        )
        if transitions.isEmpty():
            return
        self._log.add(
            self._hashed(transitions.select("after.*")), sort_by=self._feed.key
        )
        removed, added = [
            self._cells_of(
                get_active_records(transitions.select(f"{side}.*"))
            ).withColumn("_left", lit(is_removed))
            for side, is_removed in (("before", True), ("after", False))
        ]
        updated = self._updated_cells(checkpoint(removed.unionByName(added)))
        self.cells.add(updated, sort_by=_CELL_HASH, log_version=self._log.table.version)

    @staticmethod
    def _lay_out(target: LayeredTable, states: DataFrame, sort_col: str) -> None:
        target.table.revert(0)
        target.add(states.repartitionByRange(sort_col), sort_by=sort_col)

    def _hashed(self, states: DataFrame) -> DataFrame:
        return states.withColumn(_CELL_HASH, self._hash)

    def _cells_of(self, records: DataFrame) -> DataFrame:
        return cuboid(self._hashed(records), self._cell, self._measures)

    def _transitions(self, resolved_edits: DataFrame) -> DataFrame:
        key = self._feed.key
        states = self._by_key.read_around(resolved_edits, key)
        if self._log.table.partitions():
            states = states.unionByName(self._log.read_around(resolved_edits, key))
        affected = skew_aware_join(
            states, resolved_edits.select(key), [key], spread_by=None, how="semi"
        )
        return self._feed.transitions(self._feed.newest(affected), resolved_edits)

    def _updated_cells(self, deltas: DataFrame) -> DataFrame:
        """Apply ``deltas`` to stored cells, recomputing any that cannot be updated incrementally."""
        cell_keys, is_removed = self._cell, col("_left")
        stored = join_cells(
            self.cells.read_around(deltas, _CELL_HASH), deltas, cell_keys, "semi"
        )
        stored = stored.where(col(_RECORDS) > 0)
        signed = deltas.select(
            *cell_keys, *[_signed_measure(m, is_removed) for m in self._measures]
        )
        cells = merge_cells(stored.unionByName(signed), cell_keys, self._measures).to(
            stored.schema
        )
        if not self._fragile:
            return cells

        removed = deltas.where(is_removed).select(
            *cell_keys, struct("*").alias("_lost")
        )
        needs_recompute = isnotnull("_lost") & any_of(
            *map(_needs_recompute, self._fragile)
        )
        is_valid = negate(needs_recompute & (col(_RECORDS) > 0)).alias("_sound")
        flagged = checkpoint(
            join_cells(cells, removed, cell_keys, "left").select(
                *cells.columns, is_valid
            )
        )
        valid_cells = flagged.where("_sound").drop("_sound")
        invalid_cells = flagged.where("NOT _sound")
        if invalid_cells.isEmpty():
            return valid_cells
        return valid_cells.unionByName(self._rebuilt(invalid_cells.select(*cell_keys)))

    def _rebuilt(self, cells: DataFrame) -> DataFrame:
        """Recompute the given cells from the records with the edit log applied."""
        key, edited = [self._feed.key], self._log.read()
        source = self._by_cell if self._by_cell.table.exists() else self._by_key
        unedited = source.read_around(cells, _CELL_HASH).join(edited, key, "anti")
        records = get_active_records(unedited.unionByName(edited))
        return self._cells_of(
            skew_aware_join(records, cells, self._cell, spread_by=key, how="semi")
        )


def _signed_measure(measure: Measure, is_removed: Column) -> Column:
    value = col(measure.name)
    return (
        when(is_removed, -value if measure.additive else None)
        .otherwise(value)
        .alias(measure.name)
    )


def _needs_recompute(measure: Measure) -> Column:
    """Return whether an incrementally updated value must be recomputed.

    This happens when its min or max was removed, or when the subtracted value is non-finite or
    large enough to cause catastrophic cancellation.
    """
    updated = col(measure.name)
    removed = col("_lost")[measure.name]
    if not measure.additive:
        return removed == updated
    return finite_or_null(removed).isNull() | (
        F.abs(updated) < F.abs(removed) * _CANCELLATION_THRESHOLD
    )
