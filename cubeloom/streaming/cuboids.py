"""Streaming jobs. Each takes a streaming DataFrame and returns the started query.

Cells never expire, so keeping them in Spark's state store would only duplicate the target. Instead,
each micro-batch is aggregated independently and its cells are merged into the target.
"""

import datetime
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cubeloom.functions.dates import hour_start
from cubeloom.jobs.cell_store import CellStore, IncrementalStore
from cubeloom.jobs.edits import ChangeFeedCuboid
from cubeloom.operators.cube import DEPTH, hierarchy
from cubeloom.operators.cuboid import grand_total
from cubeloom.plans.conditions import Condition, as_condition
from cubeloom.plans.definition import FACT_VALUE, CubeDefinition
from cubeloom.sources.csv_lines import validate_csv_lines
from cubeloom.sources.folder import Folder
from cubeloom.sources.json_lines import validate_cube_documents
from cubeloom.sources.lines import bad_lines, get_valid_records
from cubeloom.sources.versioned import VersionedTable
from cubeloom.streaming.batches import MicroBatch, StreamConfig

HOUR_START, IS_LATE = "hour_start", "is_late"


def maintain_cuboid(
    stream_df: DataFrame, store: IncrementalStore, config: StreamConfig
) -> StreamingQuery:
    """Incrementally update ``store`` to hold the cuboid of all rows received so far."""
    return config.start(
        stream_df,
        lambda batch: batch.write_once(store.table, store.add_rows, batch.rows),
    )


def maintain_cuboid_and_total(
    stream_df: DataFrame,
    store: CellStore,
    total_table: VersionedTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Like ``maintain_cuboid``, but also write the grand total of ``fact_value`` after each batch.

    With the ``last_fact`` measure, this is the streaming equivalent of the totals job.
    """

    def process_batch(batch: MicroBatch) -> None:
        batch.write_once(store.table, store.add_rows, batch.rows)
        batch.write_once(
            total_table, total_table.replace, grand_total(store.read(), FACT_VALUE)
        )

    return config.start(stream_df, process_batch)


def maintain_csv_rollup(
    lines_df: DataFrame,
    schema: StructType,
    store: CellStore,
    quarantine: Folder,
    config: StreamConfig,
) -> StreamingQuery:
    """Validate incoming CSV lines, quarantine invalid ones and roll up the rest along a hierarchy.

    The store's dimensions are ``depth`` followed by the levels of the hierarchy.
    """
    levels = [name for name in store.dimensions if name != DEPTH]
    aggregate_fn = partial(hierarchy, levels=levels, measures=store.measures)
    return _maintain_with_quarantine(
        validate_csv_lines(lines_df, schema), aggregate_fn, store, quarantine, config
    )


def maintain_json_cuboid(
    lines_df: DataFrame,
    definition: CubeDefinition,
    store: CellStore,
    quarantine: Folder,
    config: StreamConfig,
    where: Condition | str | None = None,
) -> StreamingQuery:
    """Run the cuboid job on incoming JSON lines, into a store with the definition's ``columns``."""
    validated_df = validate_cube_documents(lines_df, definition, as_condition(where))
    return _maintain_with_quarantine(
        validated_df, store.cells_of, store, quarantine, config
    )


def maintain_hourly_cuboid(
    stream_df: DataFrame,
    event_time_col: str,
    arrival_time_col: str,
    allowed_lateness: datetime.timedelta,
    store: CellStore,
    side_output: Folder,
    config: StreamConfig,
) -> StreamingQuery:
    """Maintain an event-time cuboid. Dimensions may use ``hour_start`` and measures ``is_late``.

    Lateness depends only on a row's event and arrival times. A watermark would make it depend on
    batch boundaries and would drop late rows without counting them. Late rows are aggregated and
    also written to ``side_output``; rows with a null event time go only to ``side_output``.
    """
    event_time = col(event_time_col)
    is_late = col(arrival_time_col) > event_time + lit(allowed_lateness)
    reason = when(event_time.isNull(), "no event time").when(is_late, "late")

    def process_batch(batch: MicroBatch) -> None:
        side_output_df = batch.rows.where(reason.isNotNull()).withColumn(
            "reason", reason
        )
        batch.append_once(side_output, side_output_df)
        events_df = batch.rows.where(event_time.isNotNull())
        events_df = events_df.withColumns(
            {HOUR_START: hour_start(event_time), IS_LATE: is_late.eqNullSafe(True)}
        )
        batch.write_once(store.table, store.add_rows, events_df)

    return config.start(stream_df, process_batch)


def maintain_cuboid_from_change_feed(
    edits_df: DataFrame, cuboid: ChangeFeedCuboid, config: StreamConfig
) -> StreamingQuery:
    """Apply a streaming change feed. A retried batch contains no newer edits, so it is a no-op."""
    cuboid.start()
    return config.start(edits_df, lambda batch: cuboid.apply(batch.rows))


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``key_cols`` only in the batch where it first appears.

    Duplicates can arrive arbitrarily late, so the state never expires. ``dropDuplicates`` would
    shuffle all duplicates of a key to one task, whereas an aggregation combines them map-side. A
    key is new if it has been seen at only one batch timestamp, which is stable across retries.
    """
    grouped = stream_df.withColumn("_batch_time", current_timestamp()).groupBy(
        *key_cols
    )
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return grouped.agg(is_new).where("_is_new").drop("_is_new")


def _maintain_with_quarantine(
    validated_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    store: CellStore,
    quarantine: Folder,
    config: StreamConfig,
) -> StreamingQuery:
    """Quarantine each batch's invalid lines and aggregate the valid ones into ``store``.

    The batch is cached so that its lines are parsed only once.
    """

    def process_batch(batch: MicroBatch) -> None:
        lines_df = batch.rows.persist()
        try:
            batch.append_once(quarantine, bad_lines(lines_df))
            batch.write_once(
                store.table, store.add_cells, aggregate_fn(get_valid_records(lines_df))
            )
        finally:
            lines_df.unpersist()

    return config.start(validated_df, process_batch)
