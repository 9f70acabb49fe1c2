"""Queries that use sketches and sampling for cubes too large to compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from cubeloom.operators import sampling, sketches
from cubeloom.queries.tables import read_sales, read_shapes
from cubeloom.sources.folder import Folder
from cubeloom.workspace import new_scratch_path


def approx_distinct_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of homes sold by state, city and type from stored sketches."""
    dimensions = ["state", "city", "type"]
    sales = read_sales(spark, data_dir)
    sketch_folder = Folder(spark, new_scratch_path(spark, "summaries"))
    sketch_folder.create(
        sketches.build_distinct_sketches(sales, dimensions, ["street", "zip"])
    )
    cells = sketches.estimate_distinct_counts(sketch_folder.read(), dimensions)
    return cells.withColumnsRenamed(
        {"row_count": "sale_count", "distinct_count": "homes"}
    )


def approx_quantile_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of area by image and color."""
    shapes = read_shapes(spark, data_dir)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    cells = sketches.approximate_quantile_cube(
        shapes, ["image_id", "color"], "area", quantiles
    )
    return cells.withColumnRenamed("value_count", "shape_count")


def sampled_cuboid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sum of y by color and height from a stored stratified sample of at least 5%."""
    shapes = read_shapes(spark, data_dir).select(
        "result_id", "image_id", "area", "color", "h", "y"
    )
    sampled_shapes = sampling.stratified_sample(
        shapes, "result_id", ["color", "h"], base_rate=0.05, rows_per_cell=50
    )
    sample_folder = Folder(spark, new_scratch_path(spark, "sample"))
    sample_folder.create(sampled_shapes)
    cells = sampling.estimate_cuboid(
        sample_folder.read(), ["color", "h", "cell_rows", "rate"], "y"
    )
    return cells.withColumnRenamed("cell_rows", "shape_count")


def estimate_cuboid_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cell count of each of the 64 cuboids in a six-dimensional shape cube."""
    dimensions = ["image_id", "area", "color", "h", "w", "method"]
    return sketches.estimate_cuboid_sizes(read_shapes(spark, data_dir), dimensions)


def heavy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: (image, color, height) cells with at least 0.2% of all shapes."""
    cells = sketches.find_heavy_hitters(
        read_shapes(spark, data_dir), ["image_id", "color", "h"], 0.002
    )
    return cells.withColumnRenamed("row_count", "shape_count")


HEAVY_CELLS_SQL = """
SELECT image_id, color, h, count(*) AS shape_count, sum(count(*)) OVER ()::BIGINT AS table_rows
FROM shape_results GROUP BY image_id, color, h QUALIFY 500 * shape_count >= table_rows"""
