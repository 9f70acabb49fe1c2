"""Compute a single cuboid with one scan, map-side partial aggregation and one shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from cubeloom.plans.conditions import Condition, build_row_predicate
from cubeloom.plans.definition import CubeDefinition
from cubeloom.plans.measures import Measure, total

TOTAL_LABEL = "total_sum"


def cuboid(
    rows: DataFrame, dimensions: Sequence[Column | str], measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate ``rows`` into one cell per combination of dimension values, including null.

    With no dimensions, the result is a single cell. Empty input produces no cells.
    """
    return _aggregate(rows, dimensions, [m.over_rows.alias(m.name) for m in measures])


def merge_cells(
    cells: DataFrame, dimensions: Sequence[Column | str], measures: Sequence[Measure]
) -> DataFrame:
    """Merge cells with pre-aggregated ``measures`` into one per combination of ``dimensions``."""
    return _aggregate(cells, dimensions, [m.over_cells.alias(m.name) for m in measures])


def build_cuboid_from_definition(
    rows: DataFrame,
    definition: CubeDefinition,
    where: Condition | Column | str | None = None,
) -> DataFrame:
    """Build the cuboid for ``definition`` from rows matching ``where``, which may use any field."""
    filtered = (
        rows if where is None else rows.where(build_row_predicate(where, rows.schema))
    )
    return cuboid(
        definition.project(filtered), definition.columns, [definition.fact_measure()]
    )


def grand_total(rows: DataFrame, fact: Column | str, *measures: Measure) -> DataFrame:
    """Sum ``fact`` into one row of ``label``, ``total`` and any additional ``measures``.

    Empty input produces no rows.
    """
    return cuboid(
        rows, [lit(TOTAL_LABEL).alias("label")], [total("total", fact), *measures]
    )


def _aggregate(
    rows: DataFrame, dimensions: Sequence[Column | str], aggregates: Sequence[Column]
) -> DataFrame:
    if dimensions:
        return rows.groupBy(*dimensions).agg(*aggregates)
    return rows.groupBy(lit("").alias("_all")).agg(*aggregates).drop("_all")
