"""Queries for cubes, hierarchical rollups and cuboids over derived dimensions."""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, month, quarter, year

from cubeloom.functions.dates import parse_date_text
from cubeloom.jobs.star_schema import Lookup, build_star_cube
from cubeloom.jobs.stored_cubes import StoredCube
from cubeloom.operators import closed, holistic, iceberg, ordered, spatial
from cubeloom.operators.cube import hierarchy, build_multi_valued_cube
from cubeloom.operators.cuboid import cuboid
from cubeloom.plans.lattice import Lattice
from cubeloom.plans.measures import Measure, row_count, total
from cubeloom.queries.shared_sql import (
    DATED_SALES_SQL,
    FLAT_SHAPES_SQL,
    SALE_MEASURES_SQL,
    SHAPE_MEASURES_SQL,
)
from cubeloom.queries.tables import (
    SHAPE_CUBE,
    WIDE_SALE_DIMENSIONS,
    read_sales,
    read_shapes,
    read_table,
    sale_measures,
    shape_measures,
)
from cubeloom.sources.folder import Folder
from cubeloom.workspace import new_scratch_path

_CLOSED_DIMENSIONS = ["state", "city", "zip", "type", "beds"]


def full_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all eight cuboids over area, color and height, and read them back."""
    measures = [row_count("shape_count"), SHAPE_CUBE.fact_measure()]
    stored_cube = StoredCube(
        spark, new_scratch_path(spark, "cube"), SHAPE_CUBE.columns, measures
    )
    stored_cube.build(SHAPE_CUBE.project(read_shapes(spark, data_dir)))
    return stored_cube.read()


FULL_CUBE_SQL = f"""
SELECT grouping(area, color, h)::INT AS rolled_up, area, color, h, {SHAPE_MEASURES_SQL}
FROM {FLAT_SHAPES_SQL} GROUP BY CUBE (area, color, h) HAVING count(*) > 0"""


def rollup_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by state, city and zip, including the grand total."""
    return hierarchy(
        read_sales(spark, data_dir), ["state", "city", "zip"], sale_measures()
    )


ROLLUP_GEOGRAPHY_SQL = f"""
SELECT (3 - bit_count(grouping(state, city, zip)))::INT AS depth, state, city, zip,
    {SALE_MEASURES_SQL}
FROM home_sales GROUP BY ROLLUP (state, city, zip) HAVING count(*) > 0"""


def rollup_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales per type by year, quarter and month; all three are null for undated sales."""
    levels = {
        "sale_year": year("day"),
        "sale_quarter": quarter("day"),
        "sale_month": month("day"),
    }
    sales = read_sales(spark, data_dir).withColumn(
        "day", parse_date_text(col("sale_date"))
    )
    return hierarchy(
        sales.withColumns(levels), list(levels), sale_measures(), within=["type"]
    )


ROLLUP_CALENDAR_SQL = f"""
SELECT (3 - bit_count(grouping(sale_year, sale_quarter, sale_month)))::INT AS depth, type,
    sale_year, sale_quarter, sale_month, {SALE_MEASURES_SQL}
FROM (
    SELECT *, year(sale_day)::INT AS sale_year, quarter(sale_day)::INT AS sale_quarter,
        month(sale_day)::INT AS sale_month
    FROM {DATED_SALES_SQL})
GROUP BY type, ROLLUP (sale_year, sale_quarter, sale_month)"""

WIDE_SALES_CUBE_SQL = f"""(
SELECT grouping(state, city, zip, type, beds, baths)::INT AS rolled_up,
    state, city, zip, type, beds, baths, {SALE_MEASURES_SQL}
FROM home_sales GROUP BY CUBE (state, city, zip, type, beds, baths) HAVING count(*) > 0)"""


def chosen_cuboids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the 22 cuboids of the wide sales cube that have at most two dimensions."""
    stored_cube = StoredCube(
        spark, new_scratch_path(spark, "cube"), WIDE_SALE_DIMENSIONS, sale_measures()
    )
    stored_cube.build(
        read_sales(spark, data_dir), Lattice(WIDE_SALE_DIMENSIONS).up_to(2)
    )
    return stored_cube.read()


CHOSEN_CUBOIDS_SQL = (
    f"SELECT * FROM {WIDE_SALES_CUBE_SQL} WHERE bit_count(rolled_up) >= 4"
)


def iceberg_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of the wide sales cube with a minimum support of 20 sales."""
    sales = read_sales(spark, data_dir)
    return iceberg.iceberg_cube(
        sales, WIDE_SALE_DIMENSIONS, sale_measures(), minimum_support=20
    )


ICEBERG_CUBE_SQL = f"SELECT * FROM {WIDE_SALES_CUBE_SQL} WHERE sale_count >= 20"


def closed_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a five-dimensional sales cube, omitting cells with the same rows as a finer cell."""
    return closed.closed_cube(
        read_sales(spark, data_dir), _CLOSED_DIMENSIONS, sale_measures()
    )


CLOSED_CUBE_SQL = f"""
SELECT grouping(state, city, zip, type, beds)::INT AS rolled_up, state, city, zip, type, beds,
    {SALE_MEASURES_SQL}
FROM home_sales GROUP BY CUBE (state, city, zip, type, beds)
HAVING count(DISTINCT [state]) > grouping(state) AND count(DISTINCT [city]) > grouping(city)
    AND count(DISTINCT [zip]) > grouping(zip) AND count(DISTINCT [type]) > grouping(type)
    AND count(DISTINCT [beds]) > grouping(beds)"""


def answer_from_closed_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover sales by zip and type from the stored closed cube, which omits most such cells."""
    cube_folder = Folder(spark, new_scratch_path(spark, "closed-cube"))
    cube_folder.create(closed_cube(spark, data_dir))
    cells = cube_folder.read()
    return closed.recover_cuboid_from_closed_cube(
        cells, _CLOSED_DIMENSIONS, ["zip", "type"], "sale_count"
    )


ANSWER_FROM_CLOSED_CUBE_SQL = (
    f"SELECT zip, type, {SALE_MEASURES_SQL} FROM home_sales GROUP BY ALL"
)


def tag_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube by tag and color, counting shapes with multiple tags only once per cell."""
    shapes = read_shapes(spark, data_dir)
    return build_multi_valued_cube(shapes, "tags", "tag", ["color"], shape_measures())


TAG_CUBE_SQL = f"""
SELECT grouping(tag, color)::INT AS rolled_up, tag, color, {SHAPE_MEASURES_SQL}
FROM (
    SELECT *, unnest(if(len(list_distinct(tags)) > 0, list_distinct(tags), [NULL])) AS tag
    FROM shape_results)
GROUP BY tag, ROLLUP (color)
UNION ALL
SELECT 2 + grouping(color)::INT, NULL, color, {SHAPE_MEASURES_SQL}
FROM shape_results GROUP BY ROLLUP (color) HAVING count(*) > 0"""


def equal_depth_band_cuboid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shapes by color and ten equal-depth bins of area."""
    shapes = read_shapes(spark, data_dir)
    return ordered.build_equal_depth_cuboid(
        shapes, "area", 10, ["color"], shape_measures()
    )


EQUAL_DEPTH_BAND_CUBOID_SQL = f"""
WITH banded AS (
    SELECT *, CASE WHEN area IS NOT NULL THEN
        1 + 10 * (rank() OVER (ORDER BY area NULLS LAST) - 1) // count(area) OVER () END AS band
    FROM {FLAT_SHAPES_SQL})
SELECT band::INT AS band, color, min(min(area)) OVER (PARTITION BY band) AS band_low,
    max(max(area)) OVER (PARTITION BY band) AS band_high, {SHAPE_MEASURES_SQL}
FROM banded GROUP BY band, color"""


def cumulative_cuboid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inclusive cumulative shape counts and sums of y over area and height, per color."""
    shapes = read_shapes(spark, data_dir).where(
        col("area").isNotNull() & col("h").isNotNull()
    )
    measures = [row_count("count_up_to"), total("total_up_to", "y")]
    cells = cuboid(shapes, ["color", "area", "h"], measures)
    return ordered.compute_cumulative_sums(
        cells, ["color"], "area", "h", [m.name for m in measures]
    )


CUMULATIVE_CUBOID_SQL = f"""
WITH cells AS (
    SELECT color, area, h, {SHAPE_MEASURES_SQL} FROM {FLAT_SHAPES_SQL}
    WHERE area IS NOT NULL AND h IS NOT NULL GROUP BY ALL)
SELECT cell.color, cell.area, cell.h, sum(below.shape_count)::BIGINT AS count_up_to,
    sum(below.fact_value) AS total_up_to
FROM cells AS cell JOIN cells AS below
    ON below.color IS NOT DISTINCT FROM cell.color AND below.area <= cell.area AND below.h <= cell.h
GROUP BY ALL"""


def tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each image's shapes into nested tiles at four resolutions."""
    shapes = read_shapes(spark, data_dir)
    tile_sizes = [256, 1024, 4096, 16384]
    return spatial.tile_pyramid(
        shapes, ["image_id"], "x", "y", tile_sizes, _tile_measures()
    )


TILE_PYRAMID_SQL = """
SELECT image_id, tile_size, floor(x / tile_size)::BIGINT AS tile_x,
    floor(y / tile_size)::BIGINT AS tile_y, count(*) AS shape_count,
    sum(coalesce(features.area, 0))::DOUBLE AS total_area
FROM (SELECT *, unnest([256, 1024, 4096, 16384]) AS tile_size FROM shape_results)
WHERE abs(x) <= 1e9 AND abs(y) <= 1e9 GROUP BY ALL"""


def dense_cell_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of dense tiles (at least three shapes per tile) in each image."""
    shapes = read_shapes(spark, data_dir).where(col("image_id").isNotNull())
    tiles = spatial.build_tile_cuboid(
        shapes, ["image_id"], "x", "y", 256, _tile_measures()
    )
    dense_tiles = tiles.where(col("shape_count") >= 3).withColumn("tiles", lit(1))
    return spatial.merge_tiles_into_regions(
        dense_tiles, ["image_id"], [row_count("tiles"), *_tile_measures()]
    )


DENSE_CELL_REGIONS_SQL = f"""
WITH RECURSIVE dense AS (
    SELECT * FROM ({TILE_PYRAMID_SQL})
    WHERE tile_size = 256 AND shape_count >= 3 AND image_id IS NOT NULL),
reached AS (
    SELECT image_id, tile_x, tile_y, [tile_x, tile_y] AS origin FROM dense
    UNION
    SELECT dense.image_id, dense.tile_x, dense.tile_y, origin
    FROM reached JOIN dense ON dense.image_id = reached.image_id
        AND abs(dense.tile_x - reached.tile_x) + abs(dense.tile_y - reached.tile_y) = 1)
SELECT image_id, origin[1] AS tile_x, origin[2] AS tile_y, count(*) AS tiles,
    sum(shape_count)::BIGINT AS shape_count, sum(total_area) AS total_area
FROM dense JOIN (SELECT image_id, tile_x, tile_y, min(origin) AS origin FROM reached GROUP BY ALL)
    USING (image_id, tile_x, tile_y)
GROUP BY image_id, origin"""


def distinct_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of homes sold by state, type and beds."""
    sales = read_sales(spark, data_dir)
    cells = holistic.distinct_count_cube(
        sales, ["state", "type", "beds"], ["street", "zip"]
    )
    return cells.withColumnsRenamed(
        {"row_count": "sale_count", "distinct_count": "homes"}
    )


DISTINCT_COUNT_CUBE_SQL = """
SELECT grouping(state, type, beds)::INT AS rolled_up, state, type, beds, count(*) AS sale_count,
    count(DISTINCT [street, zip]) FILTER (street IS NOT NULL AND zip IS NOT NULL) AS homes
FROM home_sales GROUP BY CUBE (state, type, beds) HAVING count(*) > 0"""


def median_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles by city and type."""
    quartiles = {"p25": Fraction(1, 4), "p50": Fraction(1, 2), "p75": Fraction(3, 4)}
    sales = read_sales(spark, data_dir)
    cells = holistic.build_quantile_cube(sales, ["city", "type"], "price", quartiles)
    return cells.withColumnRenamed("value_count", "price_count")


MEDIAN_CUBE_SQL = """
SELECT rolled_up, city, type, n AS price_count, prices[(n + 3) // 4] AS p25,
    prices[(n + 1) // 2] AS p50, prices[(3 * n + 3) // 4] AS p75
FROM (
    SELECT grouping(city, type)::INT AS rolled_up, city, type, count(*) AS n,
        list_sort(list(price)) AS prices
    FROM home_sales WHERE price IS NOT NULL GROUP BY CUBE (city, type) HAVING n > 0)"""


def regression_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on floor area by city and type, for cells with at least ten valid sales."""
    valid_sales = read_sales(spark, data_dir).where(
        (col("price") > 0) & (col("sq__ft") > 0)
    )
    cells = holistic.regression_cube(
        valid_sales, ["city", "type"], x="sq__ft", y="price"
    )
    column_renames = {"row_count": "sale_count", "y_stddev": "price_stddev"}
    return cells.where(col("row_count") >= 10).withColumnsRenamed(column_renames)


REGRESSION_CUBE_SQL = """
SELECT grouping(city, type)::INT AS rolled_up, city, type, count(*) AS sale_count,
    stddev_samp(price) AS price_stddev,
    if(min(sq__ft) < max(sq__ft), regr_slope(price, sq__ft), NULL) AS slope,
    if(min(sq__ft) < max(sq__ft), regr_intercept(price, sq__ft), NULL) AS intercept,
    if(min(sq__ft) < max(sq__ft) AND min(price) < max(price), corr(price, sq__ft), NULL)
        AS correlation
FROM home_sales WHERE price > 0 AND sq__ft > 0 GROUP BY CUBE (city, type) HAVING count(*) >= 10"""


def _tile_measures() -> list[Measure]:
    return [row_count("shape_count"), total("total_area", col("area").cast("double"))]


def star_schema_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the cube of order lines by customer region and nation, order year and brand."""
    load_table = partial(read_table, spark, data_dir)
    region = Lookup(
        load_table("region"), "n_regionkey", "r_regionkey", {"region": col("r_name")}
    )
    nation = Lookup(
        load_table("nation"),
        "c_nationkey",
        "n_nationkey",
        {"nation": col("n_name")},
        [region],
    )
    customer = Lookup(
        load_table("customer"), "o_custkey", "c_custkey", further=[nation]
    )
    order_columns = {"order_year": year("o_orderdate")}
    lookups = [
        Lookup(load_table("part"), "l_partkey", "p_partkey", {"brand": col("p_brand")}),
        Lookup(
            load_table("orders"), "l_orderkey", "o_orderkey", order_columns, [customer]
        ),
    ]
    dimensions = ["region", "nation", "order_year", "brand"]
    cuboids = [
        x for x in Lattice(dimensions).up_to(4) if "region" in x or "nation" not in x
    ]
    measures = [row_count("line_count"), total("fact_value", "l_extendedprice")]
    stored_cube = StoredCube(
        spark, new_scratch_path(spark, "cube"), dimensions, measures
    )
    return build_star_cube(load_table("lineitem"), lookups, stored_cube, cuboids)


STAR_SCHEMA_CUBE_SQL = """
SELECT grouping(region, nation, order_year, brand)::INT AS rolled_up,
    region, nation, order_year, brand, count(*) AS line_count, sum(price) AS fact_value
FROM (
    SELECT r_name AS region, n_name AS nation, year(o_orderdate)::INT AS order_year,
        p_brand AS brand, coalesce(l_extendedprice, 0) AS price
    FROM lineitem
    LEFT JOIN part ON l_partkey = p_partkey
    LEFT JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey)
GROUP BY ROLLUP (region, nation), CUBE (order_year, brand) HAVING count(*) > 0"""
