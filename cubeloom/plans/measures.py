"""Measures that support partial aggregation and merging.

Merging allows rolling up fine cuboids into coarser ones, answering new queries from materialized
cuboids and updating streaming aggregates per batch. An average is stored as a sum and a count.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, try_divide, when

from cubeloom.functions.numbers import zero_if_null


@dataclass(frozen=True, eq=False)
class Measure:
    """A named aggregate, with one expression for raw rows and one for merging aggregated cells.

    Rows can be retracted from an ``additive`` measure by subtracting their contribution.
    """

    name: str
    over_rows: Column
    over_cells: Column
    additive: bool = False


def row_count(name: str) -> Measure:
    """Count all rows."""
    return Measure(name, count(lit(1)), F.sum(name), additive=True)


def value_count(name: str, fact: Column | str) -> Measure:
    """Count the rows where ``fact`` is not null."""
    return Measure(name, count(fact), F.sum(name), additive=True)


def total(name: str, fact: Column | str) -> Measure:
    """Sum ``fact``, treating null as 0, so a cell with only nulls sums to 0."""
    return Measure(name, F.sum(zero_if_null(fact)), F.sum(name), additive=True)


def total_where(name: str, fact: Column | str, where: Column) -> Measure:
    """Compute ``total`` over the rows matching ``where``; null if none match."""
    return Measure(name, F.sum(when(where, zero_if_null(fact))), F.sum(name))


def minimum(name: str, fact: Column | str) -> Measure:
    """Compute the minimum of ``fact``; null if there are no non-null values."""
    return Measure(name, F.min(fact), F.min(name))


def maximum(name: str, fact: Column | str) -> Measure:
    """Compute the maximum of ``fact``; null if there are no non-null values."""
    return Measure(name, F.max(fact), F.max(name))


def last_fact(name: str, fact: Column | str, order_by: Column | str) -> list[Measure]:
    """Return measures for the last row's sort key (``last_id``) and its fact (0 if null).

    The last row is the one with the highest ``order_by``, which must be unique.
    """
    return [
        maximum("last_id", order_by),
        Measure(name, max_by(zero_if_null(fact), order_by), max_by(name, "last_id")),
    ]


def mean(name: str, fact: Column | str) -> list[Measure]:
    """Return the sum and count needed for merging, then the mean (null if the count is 0)."""
    partials = [total(f"{name}_total", fact), value_count(f"{name}_count", fact)]
    over_rows = try_divide(partials[0].over_rows.cast("double"), partials[1].over_rows)
    over_cells = try_divide(
        partials[0].over_cells.cast("double"), partials[1].over_cells
    )
    return [*partials, Measure(name, over_rows, over_cells)]


def average(total_col: str, count_col: str) -> Column:
    """Compute a cell's mean from its ``total`` and ``value_count``; null if the count is 0."""
    return try_divide(col(total_col).cast("double"), col(count_col))
