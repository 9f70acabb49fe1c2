"""Exact cubes of holistic measures, which cannot be computed by summing subtotals."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    covar_samp,
    grouping_id,
    lag,
    lit,
    row_number,
    shiftright,
    sqrt,
    var_samp,
    when,
    xxhash64,
)

from cubeloom import settings
from cubeloom.functions.predicates import all_of, any_of
from cubeloom.operators.anchored import (
    Anchor,
    expand_cells_by_anchor,
    build_unanchored_cells,
    count_values,
    find_anchors,
)
from cubeloom.operators.cube import cube, expand_to_cuboids
from cubeloom.operators.cuboid import cuboid, merge_cells
from cubeloom.operators.joins import skew_aware_join
from cubeloom.operators.running import with_running_totals, value_span
from cubeloom.plans.lattice import ROLLED_UP, Lattice
from cubeloom.plans.measures import row_count, total
from cubeloom.workspace import checkpoint

_BLOCK_VALUES = 4096


def distinct_count_cube(
    df: DataFrame, dimensions: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Compute each cell's ``row_count`` and ``distinct_count`` of fully non-null ``id_cols``.

    Rows are deduplicated per entity and base cell before being expanded to the cuboids. They are
    then partitioned by entity and sorted to flag the entity's first occurrence in every coarser
    cell. Only flagged rows are counted, so no task holds state for every (entity, cuboid) pair.
    Rows with a null id need not be co-located and stay distributed to avoid skew.
    """
    has_id = all_of(*[col(name).isNotNull() for name in id_cols])
    entity = {f"_entity{i}": when(has_id, col(name)) for i, name in enumerate(id_cols)}
    entity["_loose"] = when(~has_id, xxhash64(lit(0), *dimensions))
    lattice, is_first = Lattice(dimensions), {}

    deduped = (
        df.withColumns(entity)
        .groupBy(*dimensions, *entity)
        .count()
        .repartition(*entity)
    )
    for i, chain in enumerate(_build_prefix_chains(dimensions)):
        deduped = deduped.withColumn(
            f"_change{i}", _first_changed_position(list(entity), chain[-1])
        )
        is_first |= {
            lattice.number(dims): col(f"_change{i}") <= len(dims) for dims in chain
        }
    flagged = deduped.withColumn(
        "_is_first", array(*[is_first[mask] for mask in lattice.cuboids])
    )
    is_distinct = col("_entity0").isNotNull() & col("_is_first")[col(ROLLED_UP)]
    return (
        expand_to_cuboids(flagged, dimensions)
        .groupBy(ROLLED_UP, *dimensions)
        .agg(
            F.sum("count").alias("row_count"),
            count_if(is_distinct).alias("distinct_count"),
        )
    )


def build_quantile_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    fact: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact quantiles of an integer fact and its ``value_count`` for every cell.

    Quantile q is the value at position ceil(q * n). Rows are pre-aggregated to counts per value.
    Most cells are then ranked within a single partition (see ``anchored``). Unanchored cells are
    ranked in blocks, so not even the grand total is sorted or held by a single task.
    """
    lattice = Lattice(dimensions)
    cell_keys = [ROLLED_UP, *dimensions]
    values = df.where(col(fact).isNotNull()).withColumn("_value", col(fact))
    counts = checkpoint(cuboid(values, ["_value", *dimensions], [row_count("_rows")]))
    span = value_span(counts, "_value")
    anchors = find_anchors(count_values(counts, lattice), lattice)

    preceding = col("_rows_before")
    cell_size = col("_rows_overall")
    cumulative = preceding + col("_rows")

    def reaches(count: Column, q: Fraction) -> Column:
        return count * q.denominator >= cell_size * q.numerator

    has_quantile = [
        reaches(cumulative, q) & ~reaches(preceding, q) for q in quantiles.values()
    ]
    # Always keep the minimum (quantile 0), so each cell appears whichever quantiles are requested.
    quantile_filter = any_of(preceding == 0, *has_quantile)
    parts = [
        _rank_values(expanded, [*dimensions, ROLLED_UP])
        for expanded in expand_cells_by_anchor(counts, lattice, anchors)
    ]
    parts.append(_rank_values_by_block(counts, lattice, anchors, span, quantile_filter))
    ranked = reduce(DataFrame.unionByName, parts).where(quantile_filter)
    quantile_aggs = [
        F.min(when(reaches(cumulative, q), col("_value"))).alias(name)
        for name, q in quantiles.items()
    ]
    return ranked.groupBy(*cell_keys).agg(
        F.max(cell_size).alias("value_count"), *quantile_aggs
    )


def regression_cube(
    df: DataFrame, dimensions: Sequence[str], x: str, y: str
) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x`` per cell, skipping rows with either null.

    Returns ``row_count``, ``y_stddev``, ``slope``, ``intercept`` and ``correlation``. Spark's
    central moments avoid the catastrophic cancellation of sums of squares, and are partially
    aggregated before the single shuffle. Constant columns are detected exactly from min and max.
    """
    cells = (
        df.where(col(x).isNotNull() & col(y).isNotNull())
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias(ROLLED_UP),
            F.count("*").alias("row_count"),
            avg(x).alias("_x_mean"),
            avg(y).alias("_y_mean"),
            when(F.min(x) < F.max(x), var_samp(x)).alias("_x_variance"),
            when(F.min(y) < F.max(y), var_samp(y)).alias("_y_variance"),
            covar_samp(x, y).alias("_covariance"),
        )
    )
    x_variance = col("_x_variance")
    y_variance = col("_y_variance")
    covariance = when(y_variance.isNull(), 0.0).otherwise(col("_covariance"))
    slope = covariance / x_variance
    y_stddev = when(col("row_count") > 1, sqrt(coalesce(y_variance, lit(0.0))))
    return cells.select(
        ROLLED_UP,
        *dimensions,
        "row_count",
        y_stddev.alias("y_stddev"),
        slope.alias("slope"),
        (col("_y_mean") - slope * col("_x_mean")).alias("intercept"),
        (covariance / sqrt(x_variance * y_variance)).alias("correlation"),
    )


def _rank_values(counts: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
    """Add ``_rows_before`` and ``_rows_overall`` to counts whose cells each fit in a partition."""
    cell_size = F.sum("_rows").over(_value_window(cell_keys, Window.unboundedFollowing))
    preceding = F.sum("_rows").over(_value_window(cell_keys, Window.currentRow)) - col(
        "_rows"
    )
    return counts.withColumns({"_rows_before": preceding, "_rows_overall": cell_size})


def _rank_values_by_block(
    counts: DataFrame,
    lattice: Lattice,
    anchors: Sequence[Anchor],
    span: int,
    block_filter: Column,
) -> DataFrame:
    """Rank like ``_rank_values``, for unanchored cells' values in blocks matching ``block_filter``.

    Blocks of adjacent values are counted and ranked first to find those containing a quantile,
    so values in the other blocks need not be shuffled. Only a few blocks per unanchored cell are
    selected, so the lookup side of the join is bounded regardless of the row count.
    """
    block_bits = (
        min(_BLOCK_VALUES, settings.window_rows(counts.sparkSession)).bit_length() - 1
    )
    binned = counts.withColumn("_block", shiftright("_value", block_bits))
    dims = lattice.dimensions
    sums = [total("_rows", "_rows")]
    cell_keys = [ROLLED_UP, *dims]
    block_keys = [ROLLED_UP, *dims, "_block"]
    grouping_sets = [
        ["_block", *lattice.kept(cuboid_id)] for cuboid_id in lattice.cuboids
    ]

    def count_by_block(cells: DataFrame) -> DataFrame:
        return cube(cells, ["_block", *dims], sums, grouping_sets)

    blocks = checkpoint(
        build_unanchored_cells(binned, lattice, anchors, count_by_block)
    )
    ranked = with_running_totals(
        blocks, cell_keys, "_block", ["_rows"], (span >> block_bits) + 2
    )
    selected = checkpoint(ranked.where(block_filter).drop("_rows"))
    matched = skew_aware_join(
        expand_to_cuboids(binned, dims), selected, block_keys, spread_by=["_value"]
    )
    merged = merge_cells(matched, [*selected.columns, "_value"], sums)
    preceding = F.sum("_rows").over(_value_window(block_keys, Window.currentRow)) - col(
        "_rows"
    )
    return merged.withColumn("_rows_before", col("_rows_before") + preceding).drop(
        "_block"
    )


def _value_window(partition_cols: Sequence[str], frame_end: int) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy("_value")
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _build_prefix_chains(dimensions: Sequence[str]) -> list[list[list[str]]]:
    """Split all cuboids into the fewest disjoint chains in which each is a prefix of the next.

    Sorting by a chain's last cuboid therefore groups the cells of every cuboid in the chain.
    """
    chains = [[[]]]
    for name in dimensions:
        longer = [[*chain, [*chain[-1], name]] for chain in chains]
        shorter = [
            [[name, *dims] for dims in chain[:-1]] for chain in chains if len(chain) > 1
        ]
        chains = longer + shorter
    return chains


def _first_changed_position(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    """Return the 1-based position of the first of ``order_cols`` to differ from the previous row.

    The result is 0 for the first row of a window partition, and null if no column differs.
    """
    window = Window.partitionBy(*partition_cols).orderBy(
        *(order_cols or partition_cols)
    )
    change = when(row_number().over(window) == 1, 0)
    for position, name in enumerate(order_cols, 1):
        change = change.when(~col(name).eqNullSafe(lag(name).over(window)), position)
    return change
