"""Queries that parse and validate raw text lines into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cubeloom.functions.delimited import parse_pair_value
from cubeloom.functions.numbers import zero_if_null
from cubeloom.operators.profile import profile_fields
from cubeloom.plans.definition import FACT_VALUE
from cubeloom.queries.shared_sql import (
    CSV_LEDGER_SQL,
    JSON_DOCUMENTS_SQL,
    PAIR_VALUES_SQL,
    RECORD_FIELDS_SQL,
)
from cubeloom.queries.tables import read_table, sale_schema
from cubeloom.sources.csv_lines import validate_csv_lines
from cubeloom.sources.json_lines import (
    DocumentField,
    validate_documents,
    parse_json_lines,
    read_documents,
)
from cubeloom.sources.lines import LOADED, Import, get_validation_results
from cubeloom.sources.pairs import validate_pair_lines
from cubeloom.workspace import new_scratch_path

_FACT = DocumentField(FACT_VALUE, "y", "number")
_SHAPE_FIELDS = (
    DocumentField("color", "color", "string"),
    DocumentField("area", "features.Area", "integer"),
    DocumentField("h", "h", "integer"),
    _FACT,
)


def import_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales CSV files into a typed table and return each line's load status."""
    validated = validate_csv_lines(
        read_table(spark, data_dir, "home_csv_lines"), sale_schema()
    )
    return Import.store(validated, new_scratch_path(spark, "import")).ledger()


IMPORT_SALES_CSV_SQL = f"SELECT * FROM {CSV_LEDGER_SQL}"


def import_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed dimensions and facts from the JSON export and return each line's load status."""
    parsed = parse_json_lines(read_table(spark, data_dir, "shape_json_lines"))
    imported = Import.store(
        validate_documents(parsed, _SHAPE_FIELDS), new_scratch_path(spark, "import")
    )
    fact = when(col("status") == LOADED, zero_if_null(FACT_VALUE))
    return imported.ledger().withColumn(FACT_VALUE, fact)


IMPORT_JSON_DOCUMENTS_SQL = f"""
WITH texts AS (
    SELECT *, doc ->> '$.color' AS color, doc ->> '$.features.Area' AS area, doc ->> '$.h' AS h
    FROM {JSON_DOCUMENTS_SQL}),
judged AS (
    SELECT *, fact IS NOT NULL AND (color IS NULL OR json_type(doc, '$.color') = 'VARCHAR')
        AND list_bool_and(list_transform([area, h], lambda x: x IS NULL
            OR (regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL))) AS good
    FROM texts)
SELECT line_id,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN good THEN 'loaded' ELSE 'mistyped' END AS status,
    if(good, color, NULL) AS color, if(good, area, NULL)::BIGINT AS area,
    if(good, h, NULL)::BIGINT AS h, if(good, fact, NULL) AS fact_value
FROM judged"""


def profile_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON export, reporting each field's value types and their frequencies."""
    return profile_fields(
        read_documents(read_table(spark, data_dir, "shape_json_lines"))
    )


PROFILE_DOCUMENT_FIELDS_SQL = f"""
WITH RECURSIVE docs AS (SELECT line_id, doc FROM {JSON_DOCUMENTS_SQL} WHERE doc IS NOT NULL),
nodes AS (
    SELECT line_id, NULL::VARCHAR AS path, doc AS node, 'OBJECT' AS json_kind FROM docs
    UNION ALL
    SELECT line_id, concat_ws('.', nodes.path, member.key), member.value, member.type
    FROM nodes, json_each(node) AS member WHERE json_kind = 'OBJECT')
SELECT path,
    CASE WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_kind = 'VARCHAR' THEN 'string' ELSE lower(json_kind) END AS kind,
    count(DISTINCT line_id) AS documents,
    count(DISTINCT line_id) / (SELECT count(*) FROM docs) AS share
FROM nodes WHERE path IS NOT NULL GROUP BY 1, 2"""


def fact_to_double(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast each line's y to a double, or report the rejection reason.

    Numbers and numeric strings are accepted; missing values default to zero.
    """
    parsed = parse_json_lines(
        read_table(spark, data_dir, "shape_json_lines").drop("file_id")
    )
    fact = when(col("status") == LOADED, zero_if_null(FACT_VALUE))
    return get_validation_results(
        validate_documents(parsed, [_FACT]), strict
    ).withColumn(FACT_VALUE, fact)


FACT_TO_DOUBLE_SQL = f"""
SELECT line_id,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN fact IS NULL THEN 'mistyped' ELSE 'loaded' END
        AS status,
    CASE WHEN doc IS NULL THEN 'not one JSON object' WHEN fact IS NULL THEN 'y is no number' END
        AS reason,
    fact AS fact_value
FROM {JSON_DOCUMENTS_SQL}"""


def pair_value_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged line's value as an integer, returning null if it is missing or invalid."""
    lines = read_table(spark, data_dir, "staged_pair_lines")
    return lines.select("line_id", parse_pair_value(col("line")).alias(FACT_VALUE))


PAIR_VALUE_TO_INT_SQL = f"SELECT line_id, fact_value FROM {PAIR_VALUES_SQL}"


def scan_pairs(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse each staged line's key (optionally quoted) and value, or report why it was rejected."""
    lines = read_table(spark, data_dir, "staged_pair_lines").drop("file_id")
    return get_validation_results(validate_pair_lines(lines, quoted=True), strict)


SCAN_PAIRS_SQL = f"""
WITH split AS (
    SELECT line_id, line,
        coalesce(if(line LIKE '"%', {RECORD_FIELDS_SQL}, NULL), string_split(line, ',')) AS f,
        line LIKE '"%' AND {RECORD_FIELDS_SQL} IS NOT NULL AS is_quoted
    FROM staged_pair_lines),
parsed AS (
    SELECT *, if(regexp_full_match(f[2], '[+-]?[0-9]+'), try_cast(f[2] AS INT), NULL) AS n
    FROM split)
SELECT line_id, if(n IS NULL, 'rejected', 'loaded') AS status,
    CASE WHEN n IS NULL THEN if(',' IN line, 'value is no 32-bit integer', 'no value') END
        AS reason,
    CASE WHEN n IS NOT NULL THEN if(is_quoted, replace(f[1][2:-2], '""', '"'), f[1]) END
        AS dimensions,
    n AS fact_value
FROM parsed"""
