"""Queries that filter cuboids and records with Column predicates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    exists,
    explode,
    is_variant_null,
    when,
)

from cubeloom.functions import documents, predicates
from cubeloom.operators.cuboid import cuboid
from cubeloom.queries.shared_sql import (
    JSON_DOCUMENTS_SQL,
    SALE_MEASURES_SQL,
    SHAPE_MEASURES_SQL,
)
from cubeloom.queries.tables import (
    read_sales,
    read_shapes,
    read_table,
    sale_measures,
    shape_measures,
)
from cubeloom.sources.json_lines import DOCUMENT, read_documents


def dice_by_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales within a bounding box that have two to four beds and positive floor area."""
    latitude = col("latitude")
    longitude = col("longitude")
    in_bounds = (
        (latitude >= 33) & (latitude < 40) & (longitude > -110) & (longitude <= -92)
    )
    size_filter = col("beds").between(2, 4) & (col("sq__ft") > 0)
    filtered_df = read_sales(spark, data_dir).where(in_bounds & size_filter)
    return cuboid(filtered_df, ["city", "type"], sale_measures())


DICE_BY_RANGES_SQL = f"""
SELECT city, type, {SALE_MEASURES_SQL} FROM home_sales
WHERE latitude >= 33 AND latitude < 40 AND longitude > -110 AND longitude <= -92
    AND beds BETWEEN 2 AND 4 AND sq__ft > 0
GROUP BY ALL"""


def cuboid_not_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shapes by color and height, excluding blue but keeping null colors."""
    filtered_df = read_shapes(spark, data_dir).where(
        predicates.not_equals(col("color"), "blue")
    )
    return cuboid(filtered_df, ["color", "h"], shape_measures())


CUBOID_NOT_EQUALS_SQL = f"""
SELECT color, h, {SHAPE_MEASURES_SQL} FROM shape_results
WHERE color IS DISTINCT FROM 'blue' GROUP BY ALL"""


def cuboid_in_and_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales whose type is House, Apartment or null, excluding states QV and XA."""
    type_filter = predicates.is_in(col("type"), ["House", "Apartment", None])
    state_filter = predicates.not_in(col("state"), ["QV", "XA"])
    filtered_df = read_sales(spark, data_dir).where(type_filter & state_filter)
    return cuboid(filtered_df, ["state", "city", "type"], sale_measures())


CUBOID_IN_AND_NOT_IN_SQL = f"""
SELECT state, city, type, {SALE_MEASURES_SQL} FROM home_sales
WHERE (type IN ('House', 'Apartment') OR type IS NULL) AND (state IN ('QV', 'XA')) IS NOT TRUE
GROUP BY ALL"""


def cuboid_or_nor_not(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate red or large shapes that are not short, contour-detected or wide (null-safe)."""
    condition = predicates.all_of(
        predicates.any_of(col("color") == "red", col("area") >= 300),
        predicates.none_of(col("h") < 10, col("method") == "contour"),
        predicates.negate(col("w") > 30),
    )
    return cuboid(
        read_shapes(spark, data_dir).where(condition), ["color", "h"], shape_measures()
    )


CUBOID_OR_NOR_NOT_SQL = f"""
SELECT color, h, {SHAPE_MEASURES_SQL} FROM shape_results
WHERE (color = 'red' OR features.area >= 300)
    AND (h < 10 OR origin.method = 'contour') IS NOT TRUE AND (w > 30) IS NOT TRUE
GROUP BY ALL"""


def filter_presence_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON documents with a missing or null color, a string area or a non-numeric fact."""
    color, area, fact = [
        documents.get_field(col(DOCUMENT), path)
        for path in ("color", "features.Area", "y")
    ]
    conditions = {
        "color_missing": color.isNull(),
        "color_null": is_variant_null(color),
        "area_is_text": documents.json_type_of(area) == "string",
        "fact_not_number": documents.json_type_of(fact) != "number",
    }
    lines = read_table(spark, data_dir, "shape_json_lines")
    return _match_conditions(read_documents(lines), "line_id", conditions)


FILTER_PRESENCE_AND_TYPE_SQL = f"""
SELECT * FROM (
    SELECT line_id, unnest([
        if(json_type(doc, '$.color') IS NULL, 'color_missing', NULL),
        if(json_type(doc, '$.color') = 'NULL', 'color_null', NULL),
        if(json_type(doc, '$.features.Area') = 'VARCHAR', 'area_is_text', NULL),
        if(json_type(doc, '$.y') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), 'fact_not_number', NULL)
    ]) AS test
    FROM {JSON_DOCUMENTS_SQL} WHERE doc IS NOT NULL)
WHERE test IS NOT NULL"""


def filter_text_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales at a numbered address on a court or circle."""
    street_filter = col("street").rlike(r"(?i)\A[0-9]+ [^,]* (?:CT|CIR)(?:,|\z)")
    return (
        read_sales(spark, data_dir)
        .where(street_filter)
        .select("sale_id", "city", "type", "price")
    )


FILTER_TEXT_PATTERN_SQL = """
SELECT sale_id, city, type, price FROM home_sales
WHERE regexp_matches(street, '^[0-9]+ [^,]* ([Cc][Tt]|[Cc][Ii][Rr])(,|$)')"""


def filter_remainder_and_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shapes where ``h % 4 == 1`` and bits 0 and 2 of ``flags`` are set."""
    height_filter = predicates.has_remainder(col("h"), 4, 1)
    flags_filter = predicates.all_bits_set(col("flags"), 0b101)
    filtered_df = read_shapes(spark, data_dir).where(height_filter & flags_filter)
    return filtered_df.select("result_id", "area", "color", "h", "y")


FILTER_REMAINDER_AND_BITS_SQL = """
SELECT result_id, features.area AS area, color, h, y FROM shape_results
WHERE h % 4 = 1 AND flags & 5 = 5"""


def filter_array_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four array predicates on shape tags and reviews, returning one row per match."""
    conditions = {
        "all": predicates.contains_all(col("tags"), ["round", "dense"]),
        "element": exists(
            "reviews", lambda x: (x["kind"] == "manual") & (x["score"] >= 80)
        ),
        "size": array_size("tags") == 3,
        "empty": array_size("tags") == 0,
    }
    return _match_conditions(read_shapes(spark, data_dir), "result_id", conditions)


FILTER_ARRAY_CONTENTS_SQL = """
SELECT result_id, 'all' AS test FROM shape_results WHERE list_has_all(tags, ['round', 'dense'])
UNION ALL SELECT result_id, 'element' FROM shape_results
    WHERE len(list_filter(reviews, lambda r: r.kind = 'manual' AND r.score >= 80)) > 0
UNION ALL SELECT result_id, 'size' FROM shape_results WHERE len(tags) = 3
UNION ALL SELECT result_id, 'empty' FROM shape_results WHERE len(tags) = 0"""


def _match_conditions(
    df: DataFrame, id_column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per record and matching condition (named in ``test``) in a single scan."""
    names = explode(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    return df.select(id_column, names.alias("test")).where(col("test").isNotNull())
