"""Exploratory cube analysis: anomaly detection, fitting to margins and change attribution."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    inline,
    least,
    length,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from cubeloom import settings
from cubeloom.functions.evaluation import with_column_no_inline
from cubeloom.functions.numbers import zero_if_null
from cubeloom.operators.cube import cube
from cubeloom.operators.cuboid import cuboid, merge_cells
from cubeloom.operators.joins import join_cells, skew_aware_join
from cubeloom.plans.lattice import ROLLED_UP, Lattice
from cubeloom.plans.measures import row_count, total
from cubeloom.sources.literal import create_local_dataframe
from cubeloom.workspace import checkpoint

_SWEEPS_PER_CHECKPOINT = 3


def surprising_cells(
    rows: DataFrame,
    row_dim: str,
    col_dim: str,
    minimum_expected: float,
    minimum_residual: float,
) -> DataFrame:
    """Find cells of a two-way contingency table, including empty ones, with anomalous row counts.

    Returns ``observed``, ``expected`` under independence and the Pearson ``residual``, without
    cross joining the margins. To reach ``minimum_expected``, one of a cell's values must be a
    heavy hitter, and the number of those is only about the square root of the row count. Each is
    joined only to the sufficiently large log2 count buckets of the other dimension.
    """
    if minimum_expected <= 0:
        raise ValueError("minimum_expected must be positive")
    counts = _CuboidCounts(rows, [row_dim, col_dim])
    total_rows = counts.of([], "_rows").agg(coalesce(F.max("_rows"), lit(1))).first()[0]
    min_product = float(minimum_expected) * total_rows
    heavy_threshold = math.floor(math.sqrt(min_product))

    def join_heavy_hitters(left: DataFrame, right: DataFrame) -> DataFrame:
        (left_dim, left_count), (_, right_count) = left.columns, right.columns
        min_count = least(floor(min_product / col(right_count)), lit(total_rows))
        buckets = explode(
            sequence(_bit_length(min_count), _bit_length(lit(total_rows)))
        )
        heavy_hitters = right.where(col(right_count) >= heavy_threshold).withColumn(
            "_size", buckets
        )
        bucketed = left.withColumn("_size", _bit_length(col(left_count)))
        return skew_aware_join(bucketed, heavy_hitters, ["_size"], spread_by=[left_dim])

    row_margin = counts.of([row_dim], "_first")
    col_margin = counts.of([col_dim], "_second")
    infrequent = col_margin.where(col("_second") < heavy_threshold)
    pairs = join_heavy_hitters(row_margin, col_margin).unionByName(
        join_heavy_hitters(infrequent, row_margin)
    )

    expected = col("_first").cast("double") * col("_second") / total_rows
    candidates = pairs.where(expected >= minimum_expected)
    cells = join_cells(
        candidates, counts.of([row_dim, col_dim], "_rows"), [row_dim, col_dim], "left"
    )
    observed = zero_if_null("_rows")
    return cells.select(
        row_dim,
        col_dim,
        observed.alias("observed"),
        expected.alias("expected"),
        ((observed - expected) / sqrt(expected)).alias("residual"),
    ).where(F.abs("residual") >= minimum_residual)


def fit_to_margins(
    rows: DataFrame, dimensions: Sequence[str], sweeps: int
) -> DataFrame:
    """Estimate the row counts of three dimensions from their three two-dimensional margins.

    Runs iterative proportional fitting (Deming and Stephan, 1940) over the cells present in all
    three margins, and returns ``estimate`` and ``observed``. For best performance, list the
    highest-cardinality dimension first.
    """
    if len(dimensions) != 3:
        raise ValueError("fitting needs exactly three dimensions")
    pairs = {
        f"_margin{i}": list(pair) for i, pair in enumerate(combinations(dimensions, 2))
    }
    counts = _CuboidCounts(rows, dimensions, [dimensions, *pairs.values()])
    margins = [counts.of(pair, name) for name, pair in pairs.items()]
    cells = checkpoint(
        _find_candidate_cells(margins, dimensions).withColumn("estimate", lit(1.0))
    )

    skewed_groupings = _find_skewed_groupings(
        cells, dimensions, [*pairs.values(), dimensions[:1]]
    )
    for sweep in range(sweeps):
        if sweep and sweep % _SWEEPS_PER_CHECKPOINT == 0:
            cells = checkpoint(cells)
        if [dimensions[0]] not in skewed_groupings:
            # Share one shuffle between the two margins that include the first dimension.
            cells = cells.repartition(dimensions[0])
        for margin, pair in pairs.items():
            summed = _with_fitted_sum(cells, dimensions, pair, pair in skewed_groupings)
            scaled = col("estimate") * (col(margin) / col("_fitted"))
            cells = summed.select(*dimensions, *pairs, scaled.alias("estimate"))

    fitted = join_cells(cells, counts.of(dimensions, "_rows"), dimensions, "left")
    return fitted.select(
        *dimensions, "estimate", zero_if_null("_rows").alias("observed")
    )


def explain_change(
    rows: DataFrame,
    dimensions: Sequence[str],
    fact: str,
    period: Column,
    compared: Mapping[str, object],
) -> DataFrame:
    """Drill down, one dimension per ``step``, to the slice whose sum changes most between periods.

    ``compared`` maps two output columns to values of ``period``. Ties go to the earlier
    ``dimension``, then to the lower ``member`` in string order. The input is scanned once; each
    step evaluates all remaining dimensions in one pass over the base cells and collects only the
    top slice.
    """
    before, after = compared
    with_period = with_column_no_inline(rows, "_period", period)
    sums = [
        total(name, when(col("_period") == x, col(fact)))
        for name, x in compared.items()
    ]
    in_periods = with_period.where(col("_period").isin(*compared.values()))
    cells = checkpoint(cuboid(in_periods, dimensions, sums))
    members = {
        position: col(name).cast("string") for position, name in enumerate(dimensions)
    }
    abs_change = F.abs(col(after) - col(before))

    steps = []
    while members:
        candidates = [
            struct(lit(i).alias("_at"), x.alias("_member")) for i, x in members.items()
        ]
        slices = cells.select(inline(array(*candidates)), before, after)
        top_slice = (
            merge_cells(slices, ["_at", "_member"], sums)
            .orderBy(abs_change.desc(), "_at", asc_nulls_first("_member"))
            .first()
        )
        if top_slice is None:
            break
        position, member, *totals = top_slice
        steps.append((len(steps) + 1, dimensions[position], member, *totals))
        cells = cells.where(members.pop(position).eqNullSafe(member))

    sum_type = cells.schema[before].dataType.simpleString()
    schema = f"step int, dimension string, member string, {before} {sum_type}, {after} {sum_type}"
    return create_local_dataframe(rows.sparkSession, steps, schema)


class _CuboidCounts:
    """Row counts for multiple cuboids, computed in a single scan."""

    def __init__(self, rows: DataFrame, dimensions: Sequence[str], cuboids=None):
        self._lattice = Lattice(dimensions)
        self._cells = checkpoint(cube(rows, dimensions, [row_count("_count")], cuboids))

    def of(self, group_by: Sequence[str], count_col: str) -> DataFrame:
        cuboid_cells = self._cells.where(
            col(ROLLED_UP) == self._lattice.number(group_by)
        )
        return cuboid_cells.select(*group_by, col("_count").alias(count_col))


def _bit_length(count: Column) -> Column:
    """Return the number of binary digits in ``count``."""
    return length(F.bin(count))


def _find_candidate_cells(
    margins: Sequence[DataFrame], dimensions: Sequence[str]
) -> DataFrame:
    """Return the cells that occur in all three margins.

    Two margins are joined on their shared dimension, then filtered by a join with the third. A hot
    key can make the first join far larger than the result, so its size is computed up front for
    each of the three possible join keys and the smallest is chosen.
    """

    def order_margins(name: str) -> list[DataFrame]:
        return sorted(margins, key=lambda margin: name not in margin.columns)

    def compute_join_size(name: str) -> DataFrame:
        sides = enumerate(order_margins(name)[:2])
        left_keys, right_keys = [
            margin.select(name, lit(i).alias("_i")) for i, margin in sides
        ]
        product = F.sum("_i").cast("double") * F.sum(1 - col("_i"))
        sizes = left_keys.union(right_keys).groupBy(name).agg(product.alias("_size"))
        return sizes.agg(lit(name).alias("_name"), F.sum("_size").alias("_size"))

    join_key = (
        reduce(DataFrame.union, map(compute_join_size, dimensions))
        .orderBy("_size")
        .first()["_name"]
    )
    left, right, third = order_margins(join_key)
    joined = skew_aware_join(left, right, [join_key], spread_by=left.columns)
    return skew_aware_join(
        joined, third, [x for x in dimensions if x != join_key], spread_by=dimensions
    )


def _with_fitted_sum(
    cells: DataFrame, dimensions: Sequence[str], pair: Sequence[str], is_skewed: bool
) -> DataFrame:
    """Add the sum of estimates per ``pair`` as ``_fitted``, using a window, or a join if skewed."""
    if not is_skewed:
        return cells.withColumn(
            "_fitted", F.sum("estimate").over(Window.partitionBy(*pair))
        )
    cells = checkpoint(cells)
    sums = checkpoint(cuboid(cells, pair, [total("_fitted", "estimate")]))
    return skew_aware_join(cells, sums, pair, spread_by=dimensions)


def _find_skewed_groupings(
    cells: DataFrame, dimensions: Sequence[str], groupings: list[Sequence[str]]
) -> list[list[str]]:
    """Return the groupings in which any group exceeds the row limit for a window partition."""
    group_sizes = cube(cells, dimensions, [row_count("_cells")], groupings)
    oversized = group_sizes.where(
        col("_cells") > settings.window_rows(cells.sparkSession)
    )
    return [
        *map(Lattice(dimensions).kept, oversized.agg(collect_set(ROLLED_UP)).first()[0])
    ]
