"""Queries that filter shapes by condition strings, one for each operator family."""

from pyspark.sql import DataFrame, SparkSession

from cubeloom.plans.conditions import Condition
from cubeloom.queries.tables import read_table

SELECT_SHAPES_SQL = (
    "SELECT result_id, features.area AS area, color, h, y FROM shape_results"
)


def filter_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the empty condition, which matches every shape."""
    return _filter_shapes(spark, data_dir, "{}")


FILTER_ALL_SQL = SELECT_SHAPES_SQL


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice on color to select the green shapes."""
    return _filter_shapes(spark, data_dir, "{color: 'green'}")


FILTER_EQUALS_SQL = f"{SELECT_SHAPES_SQL} WHERE color = 'green'"


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a range filter to a nested field."""
    return _filter_shapes(spark, data_dir, "{'features.area': {$gte: 40, $lt: 100}}")


FILTER_RANGE_SQL = (
    f"{SELECT_SHAPES_SQL} WHERE features.area >= 40 AND features.area < 100"
)


def filter_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dice on three fields, one of which is not part of the cube."""
    condition = "{color: 'blue', 'features.area': {$lte: 80}, w: {$gt: 8}}"
    return _filter_shapes(spark, data_dir, condition)


FILTER_AND_SQL = (
    f"{SELECT_SHAPES_SQL} WHERE color = 'blue' AND features.area <= 80 AND w > 8"
)


def filter_not_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select shapes whose origin method is not ``contour``, including those with no origin."""
    return _filter_shapes(spark, data_dir, "{'origin.method': {$ne: 'contour'}}")


FILTER_NOT_EQUALS_SQL = (
    f"{SELECT_SHAPES_SQL} WHERE origin.method IS DISTINCT FROM 'contour'"
)


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter colors with an ``$in`` list that includes null, and heights with ``$nin``."""
    condition = "{color: {$in: ['red', 'teal', null]}, h: {$nin: [12, 13]}}"
    return _filter_shapes(spark, data_dir, condition)


FILTER_IN_SQL = f"""{SELECT_SHAPES_SQL}
WHERE (color IN ('red', 'teal') OR color IS NULL) AND (h IN (12, 13)) IS NOT TRUE"""


def filter_or_not(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine ``$or``, ``$not`` and ``$nor``; an inner predicate on a missing field is false."""
    condition = "{$or: [{color: 'grey'}, {h: {$not: {$lt: 25}}}], $nor: [{'origin.revision': 1}]}"
    return _filter_shapes(spark, data_dir, condition)


FILTER_OR_NOT_SQL = f"""{SELECT_SHAPES_SQL}
WHERE (color = 'grey' OR (h < 25) IS NOT TRUE) AND origin.revision IS DISTINCT FROM 1"""


def filter_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select shapes that have a numeric y but no origin."""
    return _filter_shapes(
        spark, data_dir, "{origin: {$exists: false}, y: {$type: 'number'}}"
    )


FILTER_EXISTS_SQL = f"{SELECT_SHAPES_SQL} WHERE origin IS NULL AND y IS NOT NULL"


def filter_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine regex, modulo and bitmask predicates."""
    condition = """{
        color: {$regex: '^(bl|gr)', $options: 'i'}, w: {$mod: [2, 0]}, flags: {$bitsAnySet: [1, 3]}
    }"""
    return _filter_shapes(spark, data_dir, condition)


FILTER_PATTERN_SQL = f"""{SELECT_SHAPES_SQL}
WHERE regexp_matches(color, '^(bl|gr)', 'i') AND w % 2 = 0 AND flags & 10 <> 0"""


def filter_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select shapes with exactly two tags including ``dense``, or with an audit score below 50."""
    condition = """{$or: [
        {tags: {$all: ['dense'], $size: 2}},
        {reviews: {$elemMatch: {kind: 'audit', score: {$lt: 50}}}}
    ]}"""
    return _filter_shapes(spark, data_dir, condition)


FILTER_ARRAY_SQL = f"""{SELECT_SHAPES_SQL}
WHERE (list_contains(tags, 'dense') AND len(tags) = 2)
    OR len(list_filter(reviews, lambda r: r.kind = 'audit' AND r.score < 50)) > 0"""


def _filter_shapes(spark: SparkSession, data_dir: str, condition: str) -> DataFrame:
    shapes = read_table(spark, data_dir, "shape_results")
    filtered_df = shapes.where(Condition.parse(condition).on_rows(shapes.schema))
    return filtered_df.select("result_id", "features.area", "color", "h", "y")
