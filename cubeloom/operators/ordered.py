"""Cuboids over ordered dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    call_function,
    col,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import DataType

from cubeloom import settings
from cubeloom.operators.cuboid import cuboid, merge_cells
from cubeloom.operators.joins import join_cells, skew_aware_join
from cubeloom.operators.running import with_running_totals, value_span
from cubeloom.plans.measures import Measure, row_count
from cubeloom.workspace import checkpoint


def build_equal_depth_cuboid(
    df: DataFrame,
    column: str,
    num_bands: int,
    dimensions: Sequence[str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Build a cuboid with the integer ``column`` binned into equal-frequency bands.

    ``band`` is 1-based and is null for null values. Equal values share a band, so some bands may
    be empty. ``band_low`` and ``band_high`` are the band's minimum and maximum values.
    """
    cells = checkpoint(
        cuboid(df, [column, *dimensions], [*measures, row_count("_rows")])
    )
    counts = merge_cells(
        cells.where(col(column).isNotNull()), [column], [row_count("_rows")]
    )
    ranked = with_running_totals(
        counts, [], column, ["_rows"], value_span(cells, column)
    )
    band = expr(f"1 + ({int(num_bands)} * _rows_before) div _rows_overall").cast("int")
    bounds = ranked.groupBy(band.alias("band")).agg(F.min(column), F.max(column))

    value_type = cells.schema[column].dataType
    band_struct = when(col(column).isNull(), _band(None, None, None, value_type))
    for band_id, low, high in sorted(bounds.take(num_bands)):
        band_struct = band_struct.when(
            col(column) <= high, _band(band_id, low, high, value_type)
        )
    binned = cells.withColumn("_band", band_struct).select("*", "_band.*")
    return merge_cells(binned, ["band", *dimensions, "band_low", "band_high"], measures)


def compute_cumulative_sums(
    cells: DataFrame,
    group_cols: Sequence[str],
    x_dim: str,
    y_dim: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute inclusive 2D prefix sums of ``value_cols`` per group over two integer dimensions.

    Avoids both a self-join and a dense grid. The ranks of ``y_dim`` are bisected recursively; at
    each level, cells in the lower half contribute to those in the upper half through a running
    total along ``x_dim``. With n cells and m ranks this produces n log m rows, so ``y_dim``
    should be the lower-cardinality dimension. Neither dimension may be null.
    """
    cells = checkpoint(cells)
    y_values = cells.select(y_dim).distinct().withColumn("_step", lit(1))
    ranks = checkpoint(
        with_running_totals(y_values, [], y_dim, ["_step"], value_span(cells, y_dim))
    )
    rank_count = ranks.count()
    max_level = max(rank_count - 1, 0).bit_length()
    ranked = skew_aware_join(cells, ranks, [y_dim], spread_by=[*group_cols, x_dim])

    # At level 0 a node is a single rank, whose cells both contribute to and read its running total.
    rank = col("_step_before")
    level = col("_level")
    is_upper_half = when(level > 0, bit_get(rank, level - 1) == 1)
    expanded = ranked.withColumn("_level", explode(sequence(lit(0), lit(max_level))))
    expanded = expanded.withColumns(
        {
            "_node": call_function("shiftright", rank, level),
            "_gives": ~is_upper_half.eqNullSafe(True),
            "_takes": ~is_upper_half.eqNullSafe(False),
        }
    )
    node_keys = [*group_cols, "_level", "_node"]
    node_sums = expanded.groupBy(*node_keys, x_dim).agg(
        *[F.sum(when(col("_gives"), col(c)).otherwise(0)).alias(c) for c in value_cols]
    )
    running = with_running_totals(
        node_sums, node_keys, x_dim, value_cols, value_span(cells, x_dim)
    )
    targets = expanded.where("_takes").select(*node_keys, x_dim, y_dim)
    # Each running total matches at most one target per rank, so skew requires very many ranks.
    if rank_count <= settings.window_rows(cells.sparkSession):
        joined = join_cells(targets, running, [*node_keys, x_dim])
    else:
        joined = skew_aware_join(
            targets, checkpoint(running), [*node_keys, x_dim], spread_by=[y_dim]
        )
    totals = [
        F.sum(col(f"{name}_before") + col(name)).alias(name) for name in value_cols
    ]
    return joined.groupBy(*group_cols, x_dim, y_dim).agg(*totals)


def _band(
    band_id: int | None, low: int | None, high: int | None, value_type: DataType
) -> Column:
    return struct(
        lit(band_id).cast("int").alias("band"),
        lit(low).cast(value_type).alias("band_low"),
        lit(high).cast(value_type).alias("band_high"),
    )
