"""Cube reports: crosstabs, rankings, shares and drill-through to source records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from cubeloom.functions.predicates import not_in
from cubeloom.operators.cube import DEPTH, cube, hierarchy
from cubeloom.operators.cuboid import cuboid, merge_cells
from cubeloom.operators.joins import skew_aware_join
from cubeloom.operators.running import with_running_totals, value_span
from cubeloom.plans.lattice import ROLLED_UP, Lattice
from cubeloom.plans.measures import Measure, average, total, total_where, value_count
from cubeloom.workspace import checkpoint


def build_crosstab(
    df: DataFrame,
    row_dim: str,
    pivot_dim: str,
    pivot_values: Mapping[str, object],
    fact: str,
) -> DataFrame:
    """Sum a fact into a pivot table with one row per value of ``row_dim``.

    ``pivot_values`` maps column names to values of ``pivot_dim``; other values go to ``other``.
    Entries with no matching rows are null. ``total`` and the ``is_total`` row are the margins.
    """
    pivot_col = col(pivot_dim)
    measures: list[Measure] = [
        *[
            total_where(name, fact, pivot_col.eqNullSafe(x))
            for name, x in pivot_values.items()
        ],
        total_where("other", fact, not_in(pivot_col, pivot_values.values())),
        total("total", fact),
    ]
    is_total = (col(ROLLED_UP) == 1).alias("is_total")
    return cube(df, [row_dim], measures).select(is_total, "*").drop(ROLLED_UP)


def top_cells_with_rest(
    df: DataFrame,
    group_cols: Sequence[str],
    dimensions: Sequence[str],
    fact: str,
    count: int,
) -> DataFrame:
    """Return each group's top ``count`` cells, ranked in ``place``, plus a row for the remainder.

    Spark applies the per-group limit in every task before ranking, and the remainder is the group
    total minus the top cells, so no group is ever fully sorted. That subtraction is exact for
    integer and decimal facts.
    """
    cells = checkpoint(cuboid(df, [*group_cols, *dimensions], [total("total", fact)]))
    cells = cells.withColumn("cells", lit(1).cast("bigint"))
    window = Window.partitionBy(*group_cols).orderBy(
        *_descending_order("total", dimensions)
    )
    top_cells = cells.withColumn("place", row_number().over(window))
    top_cells = top_cells.where(col("place") <= count)

    sums = [total("cells", "cells"), total("total", "total")]
    negated = top_cells.drop("place").withColumns({m.name: -col(m.name) for m in sums})
    remainder = merge_cells(cells.unionByName(negated), group_cols, sums).where(
        col("cells") > 0
    )
    report = top_cells.unionByName(remainder.withColumn("place", lit(count + 1)), True)
    return report.select(*group_cols, "place", *dimensions, "cells", "total")


def drill_through(
    df: DataFrame, dimensions: Sequence[str], fact: str, count: int
) -> DataFrame:
    """Return all rows in the top ``count`` cells, with each cell's ``place`` and ``cell_total``."""
    order = _descending_order("cell_total", dimensions)
    top_cells = (
        cuboid(df, dimensions, [total("cell_total", fact)]).orderBy(*order).limit(count)
    )
    ranked = top_cells.withColumn("place", row_number().over(Window.orderBy(*order)))
    return skew_aware_join(df, checkpoint(ranked), dimensions, spread_by=df.columns)


def compute_hierarchy_shares(
    df: DataFrame, levels: Sequence[str], fact: str
) -> DataFrame:
    """Return every non-root cell of a hierarchy with its ``total`` of an integer fact.

    Adds ``parent_share`` and ``overall_share``, null where the divisor is 0, and ``sibling_rank``,
    which is equal for ties. Ranks use running counts, so they scale to any number of siblings.
    """
    cells = checkpoint(hierarchy(df, levels, [total("total", fact)]))
    depth, amount = col(DEPTH), col("total")
    grand_total = cells.where(depth == 0).select(amount).scalar()

    parent_keys = {
        f"_parent{i}": when(depth > i + 1, col(x)) for i, x in enumerate(levels[:-1])
    }
    sibling_keys = [DEPTH, *parent_keys]
    children = cells.where(depth > 0).withColumns(parent_keys)
    ties = children.groupBy(*sibling_keys, "total").agg(
        F.count("*").alias("_cells"), F.sum(amount).alias("_sum")
    )
    span = value_span(cells, "total")
    num_greater = col("_cells_overall") - col("_cells_before") - col("_cells")
    ranks = with_running_totals(
        ties, sibling_keys, "total", ["_cells", "_sum"], span
    ).select(
        *sibling_keys,
        "total",
        try_divide(amount, col("_sum_overall")).alias("parent_share"),
        try_divide(amount, grand_total).alias("overall_share"),
        (num_greater + 1).alias("sibling_rank"),
    )
    ranked = skew_aware_join(
        children, checkpoint(ranks), [*sibling_keys, "total"], spread_by=levels
    )
    return ranked.drop(*parent_keys)


def with_peer_averages(
    df: DataFrame,
    row_id: str,
    fact: str,
    fallbacks: Sequence[Sequence[str]],
    minimum_peers: int,
) -> DataFrame:
    """Add ``peer_count`` and ``peer_avg`` from each row's finest cell meeting ``minimum_peers``.

    ``fallbacks`` lists cuboids from fine to coarse, each a subset of the previous one; the last
    fallback is the whole table. ``depth`` counts down from ``len(fallbacks)`` to 0. The peer group
    is resolved once per finest cell, so the input rows are joined only once.
    """
    base_dims = fallbacks[0]
    measures = [total("_sum", fact), value_count("_count", fact)]
    lattice = Lattice(base_dims)
    cells = checkpoint(cube(df, base_dims, measures, [*fallbacks, []]))

    def get_peer_stats(dims: Sequence[str], depth: int) -> DataFrame:
        stats = struct(
            lit(depth).alias(DEPTH),
            col("_count").alias("peer_count"),
            average("_sum", "_count").alias("peer_avg"),
        )
        cuboid_cells = cells.where(col(ROLLED_UP) == lattice.number(dims))
        meets_minimum = col("_count") >= (minimum_peers if dims else 0)
        return cuboid_cells.select(
            *dims, when(meets_minimum, stats).alias(f"_peers{depth}")
        )

    depths = range(len(fallbacks), 0, -1)
    joined = get_peer_stats(base_dims, depths[0])
    for dims, depth in zip(fallbacks[1:], depths[1:]):
        joined = skew_aware_join(
            joined, get_peer_stats(dims, depth), dims, spread_by=base_dims
        )
    first_valid = coalesce(
        *[f"_peers{depth}" for depth in depths], get_peer_stats([], 0).scalar()
    )
    resolved = joined.select(*base_dims, first_valid.alias("_peers")).select(
        *base_dims, "_peers.*"
    )
    return skew_aware_join(df, checkpoint(resolved), base_dims, spread_by=[row_id])


def _descending_order(value_col: str, dimensions: Sequence[str]) -> list[Column]:
    return [desc(value_col), *map(asc_nulls_first, dimensions)]
