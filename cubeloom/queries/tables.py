"""Table schemas, readers and cube definitions shared by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cubeloom.plans.definition import FACT_VALUE, CubeDefinition
from cubeloom.plans.measures import Measure, row_count, total
from cubeloom.sources.folder import Folder

SALE_FIELDS = {
    "street": "string",
    "city": "string",
    "zip": "string",
    "state": "string",
    "beds": "int",
    "baths": "int",
    "sq__ft": "int",
    "type": "string",
    "sale_date": "string",
    "price": "int",
    "latitude": "double",
    "longitude": "double",
}

_SALE_DDL = ", ".join(f"{name} {data_type}" for name, data_type in SALE_FIELDS.items())
_LINES_DDL = "line_id bigint, file_id bigint, line string"
_DEFINITIONS_DDL = "cube_id bigint, source_table string, definition_xml string"
_CONDITIONS_DDL = "condition_id bigint, condition_text string"

SCHEMAS = {
    "shape_results": """
        result_id bigint, image_id bigint, color string, x double, y double, w bigint, h bigint,
        features struct<area: bigint, perimeter: double, elongation: double, intensity: double>,
        origin struct<method: string, revision: bigint>, flags bigint, tags array<string>,
        reviews array<struct<kind: string, score: bigint>>, note string,
        measured_at timestamp_ntz, loaded_at timestamp_ntz""",
    "shape_json_lines": _LINES_DDL,
    "home_sales": f"sale_id bigint, {_SALE_DDL}, loaded_at timestamp_ntz",
    "home_csv_lines": _LINES_DDL,
    "home_sale_edits": f"""
        edit_id bigint, sale_id bigint, op string, {_SALE_DDL},
        edited_at timestamp_ntz, sent_at timestamp_ntz""",
    "staged_pair_lines": _LINES_DDL,
    "stored_cells": "cell_id bigint, dimensions string, fact_value double, stored_at timestamp_ntz",
    "shape_dump_lines": _LINES_DDL,
    "cube_definitions": _DEFINITIONS_DDL,
    "measure_definitions": _DEFINITIONS_DDL,
    "saved_conditions": _CONDITIONS_DDL,
    "document_conditions": _CONDITIONS_DDL,
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_extendedprice double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
    "part": "p_partkey bigint, p_brand string",
}

SHAPE_CUBE = CubeDefinition.of(["features.area", "color", "h"], "y")
SHAPE_DOCUMENT_CUBE = CubeDefinition.from_names(
    {"features.Area": "area", "color": "color", "h": "h"}, "y"
)
SALES_CUBE = CubeDefinition.of(["city", "type"], "price")
SALES_PAIRS = CubeDefinition.of(["type", "city"], "price")
WIDE_SALE_DIMENSIONS = ("state", "city", "zip", "type", "beds", "baths")


def table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the Parquet source for a table, with its declared schema."""
    return Folder(spark, f"{data_dir}/{name}.parquet", schema=SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table into a DataFrame."""
    return table_folder(spark, data_dir, name).read()


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the imported property sales."""
    return read_table(spark, data_dir, "home_sales")


def read_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shape measurements, adding the nested ``area`` and ``method`` as top-level columns."""
    nested_fields = {"area": col("features.area"), "method": col("origin.method")}
    return read_table(spark, data_dir, "shape_results").withColumns(nested_fields)


def sale_schema() -> StructType:
    """Return the schema of a sale record, in CSV column order."""
    return StructType.fromDDL(_SALE_DDL)


def sale_measures() -> list[Measure]:
    """Return the standard sales measures: row count and sum of ``price``."""
    return [row_count("sale_count"), total("total", "price")]


def shape_measures() -> list[Measure]:
    """Return the standard shape measures: row count and sum of ``y``."""
    return [row_count("shape_count"), total(FACT_VALUE, "y")]
