"""Text file I/O for the totals job: staged ``key,value`` pairs and the ``label<TAB>total`` line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    nvl2,
    raise_error,
    struct,
    substring_index,
    when,
)

from cubeloom.functions.delimited import (
    field_text,
    parse_pair_value,
    quote_if_needed,
    split_csv_record,
)
from cubeloom.functions.numbers import parse_integer
from cubeloom.plans.definition import FACT_VALUE
from cubeloom.sources.csv_lines import REJECTED
from cubeloom.sources.folder import CSV_QUOTE_OPTIONS, Folder
from cubeloom.sources.lines import LOADED, build_validated_lines, get_locator_columns

PAIR_SCHEMA = "dimensions string, fact_value bigint"
TOTAL_SCHEMA = "label string, total bigint"

# Keys may contain newlines, so files are not splittable. Cap records per file to keep reads parallel.
_PAIR_CSV_OPTIONS = {**CSV_QUOTE_OPTIONS, "multiLine": "true", "lineSep": "\n"}
_LINE_OPTIONS = {"lineSep": "\n", "maxRecordsPerFile": "1000000"}


def get_total_folder(
    spark: SparkSession, path: str, value_type: str = "bigint"
) -> Folder:
    """Return the output folder, which holds a single tab-separated label and total."""
    return Folder(
        spark, path, "csv", {"sep": "\t"}, TOTAL_SCHEMA.replace("bigint", value_type)
    )


def get_staging_folder(spark: SparkSession, path: str) -> Folder:
    """Return the staging folder, configured to read and write raw text lines."""
    return Folder(spark, path, "text", _LINE_OPTIONS, "line string")


def write_pairs(pairs: DataFrame, staging_path: str) -> None:
    """Overwrite the staged pairs as headerless CSV; a failed write preserves the previous data."""
    key = quote_if_needed(col("dimensions"))
    value = col(FACT_VALUE).cast("string")
    lines = pairs.select(concat_ws(",", key, value).alias("line"))
    get_staging_folder(pairs.sparkSession, staging_path).overwrite(lines)


def read_pairs(
    spark: SparkSession, staging_path: str, value_type: str = "bigint"
) -> DataFrame:
    """Read headerless pair files with quoted keys; a missing folder or invalid value fails the job."""
    schema = PAIR_SCHEMA.replace("bigint", value_type)
    staging_folder = Folder(spark, staging_path, "csv", _PAIR_CSV_OPTIONS, schema)
    staging_folder.require_complete()
    value = coalesce(FACT_VALUE, raise_error("a staged pair has no value"))
    key = coalesce("dimensions", lit(""))
    return staging_folder.read().select(
        key.alias("dimensions"), value.alias(FACT_VALUE)
    )


def validate_pair_lines(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Validate a line table of key-value pairs, whose second field must be a 32-bit integer.

    Extra fields are ignored. Every comma is treated as a delimiter, unless ``quoted`` is set and
    the line is a well-formed CSV record with a quoted key.
    """
    line, value = col("line"), col("_value")
    key = substring_index(line, ",", 1)
    parsed_value = parse_pair_value(line)
    if quoted:
        fields = when(line.startswith('"'), split_csv_record(line))
        key = nvl2(fields, coalesce(field_text(get(fields, 0)), lit("")), key)
        parsed_value = nvl2(fields, parse_integer(get(fields, 1)), parsed_value)
    reason = (
        when(value.isNotNull(), None)
        .when(line.contains(","), "value is no 32-bit integer")
        .otherwise("no value")
    )
    status = when(value.isNull(), REJECTED).otherwise(LOADED)
    record = struct(key.alias("dimensions"), value.alias(FACT_VALUE))
    parsed_df = lines.withColumn("_value", parsed_value)
    return build_validated_lines(
        parsed_df, get_locator_columns(lines), status, reason, record
    )
