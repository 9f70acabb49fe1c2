"""Spatial aggregation over a 2D grid of square tiles."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from cubeloom.operators.components import connected_components
from cubeloom.operators.cuboid import cuboid, merge_cells
from cubeloom.operators.joins import join_cells
from cubeloom.plans.measures import Measure
from cubeloom.workspace import checkpoint

TILE = ["tile_x", "tile_y"]

# Side length, in tiles, of the square blocks used for local connected-component labeling.
BLOCK_SIDE = 64


def build_tile_cuboid(
    df: DataFrame,
    group_cols: Sequence[str],
    x: str,
    y: str,
    tile_size: int,
    measures: Sequence[Measure],
    extent: float = 1e9,
) -> DataFrame:
    """Aggregate by group and tile (``tile_x``, ``tile_y``), dropping points beyond ``extent``."""
    in_bounds_df = df.where(
        col(x).between(-extent, extent) & col(y).between(-extent, extent)
    )
    tile_cols = [
        floor(col(axis) / tile_size).alias(name) for axis, name in zip((x, y), TILE)
    ]
    return cuboid(in_bounds_df, [*group_cols, *tile_cols], measures)


def tile_pyramid(
    df: DataFrame,
    group_cols: Sequence[str],
    x: str,
    y: str,
    tile_sizes: Sequence[int],
    measures: Sequence[Measure],
) -> DataFrame:
    """Roll up the smallest tiles to each ``tile_size``, which must be a multiple of theirs."""
    min_size = min(tile_sizes)
    if any(size % min_size for size in tile_sizes):
        raise ValueError("every tile size must be a multiple of the smallest")
    tiles_df = build_tile_cuboid(df, group_cols, x, y, min_size, measures)
    exploded_df = tiles_df.withColumn(
        "tile_size", explode(lit(sorted(set(tile_sizes))))
    )
    tile_cols = [
        floor(col(name) * min_size / col("tile_size")).alias(name) for name in TILE
    ]
    return merge_cells(exploded_df, [*group_cols, "tile_size", *tile_cols], measures)


def merge_tiles_into_regions(
    tiles_df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[Measure],
    block_side: int = BLOCK_SIDE,
) -> DataFrame:
    """Merge each group's edge-adjacent tiles into regions, each identified by its first tile.

    A single shuffle labels the components within each block, whose size is bounded. Only local
    components that touch across block boundaries enter the distributed connected-components step.
    """
    labeled_df = checkpoint(_label_local_components(tiles_df, group_cols, block_side))
    roots_df = connected_components(
        _find_cross_block_edges(labeled_df, group_cols, block_side)
    )
    components_df = merge_cells(labeled_df, ["node"], measures).join(
        roots_df, "node", "left"
    )
    regions_df = merge_cells(
        components_df, [coalesce("root", "node").alias("_first")], measures
    )
    return regions_df.select("_first.*", *[measure.name for measure in measures])


def _label_local_components(
    df: DataFrame, group_cols: Sequence[str], block_side: int
) -> DataFrame:
    """Add a ``node`` column with the group and first tile of each tile's block-local component."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    @arrow_udf("array<int>")
    def label_tiles(positions: pa.Array) -> pa.Array:
        """Map each block's sorted tile positions to the index of their component's first tile."""
        offsets = positions.offsets.to_numpy() - positions.offsets[0].as_py()
        block_ids = np.repeat(np.arange(len(positions)), np.diff(offsets))
        keys = block_ids * stride**2 + positions.flatten().to_numpy()
        neighbor_keys = np.concatenate([keys + 1, keys + stride])
        indices = np.minimum(np.searchsorted(keys, neighbor_keys), len(keys) - 1)
        matched = np.flatnonzero(keys[indices] == neighbor_keys)
        edges = np.stack([matched % len(keys), indices[matched]])
        parents = np.arange(len(keys))
        while edges.size:
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
            edges = parents[edges]
            edges = edges[:, edges[0] != edges[1]]
        return pa.ListArray.from_arrays(
            offsets, (parents - offsets[block_ids]).astype(np.int32)
        )

    def get_local_position(tile: Column) -> Column:
        x, y = (pmod(tile[name], lit(block_side)) for name in TILE)
        return x * stride + y

    def with_node(tile: Column, root_index: Column) -> Column:
        root_coords = [get("_tiles", root_index)[name].alias(name) for name in TILE]
        return tile.withField("node", struct(*group_cols, *root_coords))

    # Pad by one row and column so neighbor lookups cannot wrap around a block's boundary.
    stride = block_side + 1
    block_cols = [floor(col(name) / block_side) for name in TILE]
    tiles = sort_array(
        collect_list(struct(*TILE, *df.drop(*group_cols, *TILE).columns))
    )
    blocks_df = df.groupBy(*group_cols, *block_cols).agg(tiles.alias("_tiles"))
    single_df = blocks_df.where(F.size("_tiles") == 1).withColumn("_firsts", lit([0]))
    multi_df = blocks_df.where(F.size("_tiles") > 1)
    multi_df = multi_df.withColumn(
        "_firsts", label_tiles(transform("_tiles", get_local_position))
    )
    return single_df.union(multi_df).select(
        *group_cols, inline(zip_with("_tiles", "_firsts", with_node))
    )


def _find_cross_block_edges(
    df: DataFrame, group_cols: Sequence[str], block_side: int
) -> DataFrame:
    """Return pairs of local components that are adjacent across a block boundary."""

    def build_edge_key(axis: str, x: Column, y: Column, axis_coord: Column) -> Column:
        edge_key = struct(lit(axis).alias("axis"), x.alias("x"), y.alias("y"))
        return when(pmod(axis_coord, lit(block_side)) == 0, edge_key)

    def explode_edges(*edges: Column) -> DataFrame:
        exploded_df = df.select(
            *group_cols, "node", explode(array(*edges)).alias("_edge")
        )
        return exploded_df.where(col("_edge").isNotNull())

    x, y = map(col, TILE)
    lower_df = explode_edges(build_edge_key("x", x, y, x), build_edge_key("y", x, y, y))
    upper_df = explode_edges(
        build_edge_key("x", x + 1, y, x + 1), build_edge_key("y", x, y + 1, y + 1)
    )
    joined_df = join_cells(
        lower_df, upper_df.withColumnRenamed("node", "_beyond"), [*group_cols, "_edge"]
    )
    return joined_df.select("node", "_beyond")
