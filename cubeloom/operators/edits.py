"""Change data capture (CDC) feeds with at-least-once, out-of-order delivery."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from cubeloom.functions.predicates import is_in, not_in
from cubeloom.operators.last_facts import get_latest_rows

LAST_EDIT, DELETED = "last_edit_id", "deleted"

_OPERATIONS = ("insert", "update", "delete")


@dataclass(frozen=True)
class ChangeFeed:
    """Column mapping for a change feed in which each edit contains the full record.

    The edit with the highest ``edit_id`` per ``key`` takes precedence. A record's *state* consists
    of its key, its ``fields``, ``last_edit_id`` and ``deleted``. Deleted records are kept as
    tombstones, so a late-arriving older edit cannot restore them.
    """

    key: str
    fields: Sequence[str]
    edit_id: str = "edit_id"
    operation: str = "op"

    def unedited(self, records: DataFrame) -> DataFrame:
        """Return the initial state of each record, before any edits."""
        null_edit_id = lit(None).cast("bigint").alias(LAST_EDIT)
        return records.select(
            self.key, *self.fields, null_edit_id, lit(False).alias(DELETED)
        )

    def decided(self, edits: DataFrame) -> DataFrame:
        """Reduce ``edits`` to the final state for each key."""
        return self.newest(self._states(edits))

    def edited(self, records: DataFrame, edits: DataFrame) -> DataFrame:
        """Apply ``edits`` to unedited ``records`` and return the resulting states.

        If the feed is small, ``records`` is not shuffled.
        """
        edited_keys = self._states(edits).select(self.key).distinct()
        return (
            self.unedited(records)
            .join(edited_keys, self.key, "anti")
            .union(self.decided(edits))
        )

    def newest(self, states: DataFrame) -> DataFrame:
        """Deduplicate ``states``, keeping the latest for each key."""
        return get_latest_rows(states, [self.key], LAST_EDIT).drop("recency")

    def unusable(self, edits: DataFrame) -> DataFrame:
        """Return the edits whose operation is not insert, update or delete."""
        return edits.where(not_in(col(self.operation), _OPERATIONS))

    def transitions(self, states: DataFrame, updates: DataFrame) -> DataFrame:
        """Pair each newer state in ``updates`` (``after``) with the one it replaces (``before``)."""
        state = struct(self.key, *self.fields, LAST_EDIT, DELETED)
        before = states.select(self.key, state.alias("before"))
        joined = before.join(
            updates.select(self.key, state.alias("after")), self.key, "right"
        )
        current_id = col("before")[LAST_EDIT]
        incoming_id = col("after")[LAST_EDIT]
        is_newer = incoming_id.isNotNull() & (
            current_id.isNull() | (incoming_id > current_id)
        )
        return joined.where(is_newer).drop(self.key)

    def _states(self, edits: DataFrame) -> DataFrame:
        return edits.where(is_in(col(self.operation), _OPERATIONS)).select(
            self.key,
            *self.fields,
            col(self.edit_id).cast("bigint").alias(LAST_EDIT),
            (col(self.operation) == "delete").alias(DELETED),
        )


def get_active_records(states: DataFrame) -> DataFrame:
    """Return the records that are not marked as deleted."""
    return states.where(~col(DELETED)).drop(DELETED)
