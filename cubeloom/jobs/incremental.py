"""Build cuboids incrementally by load time to avoid reaggregating rows."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    date_format,
    expr,
    greatest,
    lit,
    when,
)
from pyspark.sql.types import DataType, TimestampType

from cubeloom.errors import DefinitionError, StorageError
from cubeloom.functions.dates import month_start
from cubeloom.jobs.cell_store import IncrementalStore
from cubeloom.operators.cuboid import cuboid
from cubeloom.operators.joins import join_cells
from cubeloom.plans.measures import Measure
from cubeloom.sources.versioned import VersionedTable

LOAD_MONTH = "load_month"


def build_by_load_month(
    df: DataFrame,
    loaded_at: str,
    dimensions: Sequence[str],
    measures: Sequence[Measure],
    path: str,
    before: datetime.date | None = None,
    months_per_step: int = 12,
) -> VersionedTable:
    """Write a cuboid for each pending load month, optionally only those starting ``before`` a date.

    Each batch of months commits its cells and progress metadata atomically, so an interrupted run
    can be resumed. Each batch takes one scan; smaller batches lose less work on failure and suit
    sources partitioned by load time. The metadata holds each month's row count, and a month is
    rebuilt only if that count has grown. ``loaded_at`` must not be null.
    """
    table = VersionedTable(df.sparkSession, path, partition=col(LOAD_MONTH))
    with_month = df.withColumn(LOAD_MONTH, month_start(col(loaded_at)))
    cell_keys = [LOAD_MONTH, *dimensions]
    processed = table.notes.get("rows_by_month", {})
    eligible_df = (
        with_month if before is None else with_month.where(col(LOAD_MONTH) < before)
    )
    counts = dict(eligible_df.groupBy(col(LOAD_MONTH).cast("string")).count().collect())
    if None in counts:
        raise DefinitionError(f"{counts[None]} rows have no {loaded_at}")
    if shrunk_months := [
        month for month, count in counts.items() if count < processed.get(month, 0)
    ]:
        raise StorageError(
            f"{path} covers rows of {min(shrunk_months)} that the source no longer has"
        )
    pending = sorted(
        month for month, count in counts.items() if count > processed.get(month, 0)
    )

    for start in range(0, len(pending), months_per_step):
        batch_months = pending[start : start + months_per_step]
        month_starts = [lit(month).cast("date") for month in batch_months]
        in_range = _loaded_between(
            df, loaded_at, month_starts[0], add_months(month_starts[-1], 1)
        )
        batch_df = with_month.where(in_range & col(LOAD_MONTH).isin(month_starts))
        processed = processed | {month: counts[month] for month in batch_months}
        table.replace_partitions(
            cuboid(batch_df, cell_keys, measures), batch_months, rows_by_month=processed
        )
    if not table.exists():
        table.append(cuboid(with_month.limit(0), cell_keys, measures))
    return table


def refresh(
    store: IncrementalStore,
    df: DataFrame,
    loaded_at: str,
    before: str | None = None,
    row_id: str | None = None,
) -> None:
    """Merge in the rows loaded since the last refresh, optionally only those ``before`` a time.

    The store commits its watermark and processed row count together with its cells, so a refresh
    is idempotent and a failed one leaves the previous cuboid intact. Late-arriving rows behind the
    watermark, such as another row with the latest load time, are added if their integer ``row_id``
    exceeds all processed IDs. Otherwise the refresh fails rather than dropping them.
    """
    metadata = store.table.notes
    watermark, prev_count, prev_max_id = map(
        metadata.get, ("loaded_before", "covered_rows", "highest_id")
    )
    if watermark is None and store.table.exists() and not store.table.read().isEmpty():
        raise StorageError(
            f"{store.table.path} does not record which loads its cells cover"
        )
    load_time = col(loaded_at)
    time_type = df.schema[loaded_at].dataType
    since, until = (lit(bound).cast(time_type) for bound in (watermark, before))
    id_col = col(row_id) if row_id else lit(None).cast("bigint")
    is_new = lit(True) if watermark is None else load_time >= since
    if row_id and prev_max_id is not None:
        is_new |= id_col > prev_max_id

    if before is None:
        is_eligible = load_time.isNotNull()
        until = F.max(load_time) + expr("INTERVAL 1 MICROSECOND")
    else:
        is_eligible = load_time < greatest(since, until)
    new_watermark, eligible_count, new_count, max_id, null_time_count = df.agg(
        _format_timestamp(greatest(since, until), time_type),
        count_if(is_eligible),
        count_if(is_eligible & is_new),
        F.max(when(is_eligible, id_col)),
        count_if(load_time.isNull()),
    ).first()
    if null_time_count:
        raise DefinitionError(f"{null_time_count} rows have no {loaded_at}")
    if (missed_count := eligible_count - new_count - (prev_count or 0)) > 0:
        raise StorageError(
            f"{missed_count} rows came in behind {watermark}, where {store.table.path} stands"
        )
    if new_count or watermark is None:
        new_df = df.where(is_new & (load_time < lit(new_watermark).cast(time_type)))
        store.add_rows(
            new_df,
            loaded_before=new_watermark,
            covered_rows=eligible_count,
            highest_id=max_id,
        )


def classify_refreshed_cells(
    before: DataFrame,
    after: DataFrame,
    dimensions: Sequence[str],
    count_col: str,
    amount_col: str,
) -> DataFrame:
    """Add ``<amount_col>_before`` and an ``outcome`` (added, updated or kept) to refreshed cells."""
    previous = before.select(
        *dimensions,
        col(count_col).alias("_count"),
        col(amount_col).alias(f"{amount_col}_before"),
    )
    outcome = (
        when(col("_count").isNull(), "added")
        .when(col("_count") < col(count_col), "updated")
        .otherwise("kept")
    )
    joined = join_cells(after, previous, dimensions, "left")
    return joined.withColumn("outcome", outcome).drop("_count")


def _format_timestamp(timestamp: Column, time_type: DataType) -> Column:
    """Format a timestamp as a string that round-trips in any session time zone."""
    if isinstance(time_type, TimestampType):
        return date_format(timestamp, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    return timestamp.cast("string")


def _loaded_between(
    df: DataFrame, loaded_at: str, since: Column, before: Column
) -> Column:
    """Build a half-open range filter, leaving the column uncast to allow predicate pushdown."""
    load_time = col(loaded_at)
    time_type = df.schema[loaded_at].dataType
    return (load_time >= since.cast(time_type)) & (load_time < before.cast(time_type))
