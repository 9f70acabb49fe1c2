"""Running totals over groups of any size.

A window function processes a whole group in one task. To avoid that, the ordering column is split
into blocks of bounded width: a window runs within each block, and the block totals are
accumulated recursively.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, first, shiftright
from pyspark.sql.types import IntegralType

from cubeloom import settings
from cubeloom.errors import DefinitionError
from cubeloom.functions.numbers import zero_if_null


def value_span(df: DataFrame, column: str) -> int:
    """Return ``max - min + 1`` for an integer column, or 0 if it has no non-null values."""
    if not isinstance(df.schema[column].dataType, IntegralType):
        raise DefinitionError(
            "only integers can be ranked; scale other numbers to integers first"
        )
    low, high = df.agg(F.min(column), F.max(column)).first()
    return 0 if low is None else high - low + 1


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    value_cols: Sequence[str],
    span: int,
) -> DataFrame:
    """Add ``<value>_before`` and ``<value>_overall`` for each of ``value_cols``.

    These are the sum over the group's preceding rows and the group total. ``order_by`` must be a
    non-null integer column that is unique within a group. ``span`` bounds its range (see
    ``value_span``) and affects only the recursion depth, not the result. No subtraction is used,
    so NaN and infinities propagate only to the totals that include them.
    """
    block_bits = max(2, settings.window_rows(df.sparkSession).bit_length() - 1)
    total_names = {c: f"{c}_overall" for c in value_cols}
    if span <= 1 << block_bits:
        group_window = Window.partitionBy(*group_cols)
        sums = {name: F.sum(c).over(group_window) for c, name in total_names.items()}
        return df.withColumns(
            _exclusive_prefix_sums(
                value_cols, _preceding_rows_window(group_cols, order_by)
            )
            | sums
        )

    block_col = f"{order_by}_block"
    df = df.withColumn(block_col, shiftright(order_by, block_bits))
    blocks = df.groupBy(*group_cols, block_col).agg(
        *[F.sum(c).alias(c) for c in value_cols]
    )
    blocks = with_running_totals(
        blocks, group_cols, block_col, value_cols, (span >> block_bits) + 2
    )

    # Prepend a sentinel row (null sort key) to each block to carry the sum of all preceding blocks.
    offsets = [col(f"{c}_before").alias(c) for c in value_cols]
    sentinels = blocks.select(*group_cols, block_col, *offsets, *total_names.values())
    block_window = _preceding_rows_window([*group_cols, block_col], order_by)
    group_totals = {
        name: first(name).over(block_window) for name in total_names.values()
    }
    return (
        df.unionByName(sentinels, allowMissingColumns=True)
        .withColumns(_exclusive_prefix_sums(value_cols, block_window) | group_totals)
        .where(col(order_by).isNotNull())
        .drop(block_col)
    )


def _preceding_rows_window(partition_cols: Sequence[str], order_by: str) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(asc_nulls_first(order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _exclusive_prefix_sums(
    value_cols: Sequence[str], window: WindowSpec
) -> dict[str, Column]:
    return {f"{c}_before": zero_if_null(F.sum(c).over(window)) for c in value_cols}
