"""Row-level queries that project fields and build cell keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cubeloom.functions.keys import build_pair_key, build_cell_key, nested_to_json
from cubeloom.operators.cells import KEY
from cubeloom.plans.definition import CubeDefinition
from cubeloom.queries.shared_sql import SALE_KEY_SQL
from cubeloom.queries.tables import SALES_CUBE, read_sales, read_table


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the dimension and fact columns of each sale."""
    return SALES_CUBE.project(read_sales(spark, data_dir))


PROJECT_FIELDS_SQL = "SELECT city, type, price AS fact_value FROM home_sales"


def project_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select dimension and fact columns from nested struct fields."""
    definition = CubeDefinition.of(
        ["features.area", "origin.method"], "features.perimeter"
    )
    return definition.project(
        read_table(spark, data_dir, "shape_results"), col("result_id")
    )


PROJECT_NESTED_SQL = """
SELECT features.area AS area, origin.method AS method, features.perimeter AS fact_value, result_id
FROM shape_results"""


def cell_key_dollar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dollar-delimited storage key of each sale's cell."""
    return read_sales(spark, data_dir).select(
        "sale_id", build_cell_key("city", "type").alias(KEY)
    )


CELL_KEY_DOLLAR_SQL = f"SELECT sale_id, {SALE_KEY_SQL} AS dimensions FROM home_sales"


def cell_key_dash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dash-delimited staging key of each sale's cell."""
    return read_sales(spark, data_dir).select(
        "sale_id", build_pair_key("type", "city").alias(KEY)
    )


CELL_KEY_DASH_SQL = (
    "SELECT sale_id, concat(type, '-', city) AS dimensions FROM home_sales"
)


def subdocument_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each shape's origin and reviews to the JSON used in cell keys."""
    json_columns = [
        nested_to_json(name).alias(f"{name}_text") for name in ("origin", "reviews")
    ]
    return read_table(spark, data_dir, "shape_results").select(
        "result_id", *json_columns
    )


SUBDOCUMENT_TO_TEXT_SQL = """
SELECT result_id, to_json(origin)::VARCHAR AS origin_text, to_json(reviews)::VARCHAR AS reviews_text
FROM shape_results"""
