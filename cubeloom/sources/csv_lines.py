"""Validation of CSV lines against a declared schema or their own file's header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    format_string,
    get,
    map_from_arrays,
    min_by,
    size,
    struct,
    to_variant_object,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from cubeloom.functions.delimited import field_text, split_csv_record
from cubeloom.functions.numbers import finite_or_null, parse_decimal, parse_integer
from cubeloom.operators.joins import skew_aware_join
from cubeloom.sources.lines import LOADED, build_validated_lines, get_locator_columns
from cubeloom.workspace import checkpoint

SKIPPED, REJECTED = "skipped", "rejected"


def validate_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate each line of a batch or streaming line table as one record of ``schema``.

    Empty lines and header lines are skipped at any position. A line is rejected for malformed
    quoting, a field count mismatch or a value that cannot be cast to its type. Empty fields become
    null and strings are left unchanged.
    """
    line, fields = col("line"), col("_fields")
    text_exprs = {f"_text{i}": field_text(get(fields, i)) for i in range(len(schema))}
    value_exprs = {
        f"_value{i}": _cast_field(col(f"_text{i}"), field)
        for i, field in enumerate(schema)
    }
    parsed_df = (
        lines.withColumn("_fields", split_csv_record(line))
        .withColumns(text_exprs)
        .withColumns(value_exprs)
    )

    is_skipped = line.isin("", ",".join(schema.fieldNames()))
    field_count_error = format_string(
        f"%d fields instead of {len(schema)}", size(fields)
    )
    reason = (
        when(is_skipped, None)
        .when(fields.isNull(), "broken quoting")
        .when(size(fields) != len(schema), field_count_error)
    )
    for text_col, value_col, field in zip(text_exprs, value_exprs, schema):
        if not isinstance(field.dataType, StringType):
            is_type_mismatch = col(text_col).isNotNull() & col(value_col).isNull()
            reason = reason.when(
                is_type_mismatch, f"{field.name} is no {field.dataType.simpleString()}"
            )

    status = (
        when(is_skipped, SKIPPED)
        .when(col("_reason").isNull(), LOADED)
        .otherwise(REJECTED)
    )
    record = struct(
        *[
            col(value_col).alias(field.name)
            for value_col, field in zip(value_exprs, schema)
        ]
    )
    validated_df = parsed_df.withColumn("_reason", reason)
    return build_validated_lines(
        validated_df, get_locator_columns(lines), status, col("_reason"), record
    )


def validate_lines_against_header(
    lines: DataFrame, file_col: str, fact: str
) -> DataFrame:
    """Validate each line against its header, the line with the lowest ``line_id`` per ``file_col``.

    Each record holds the header's ``names`` and the line's ``values`` as strings, with empty fields
    as null. Empty lines and repeated headers are skipped. A line is rejected if it or its header
    has malformed quoting, if their field counts differ, or if its ``fact`` is non-numeric.
    """
    line = col("line")
    fields = col("_fields")
    names = col("names")
    headers = lines.groupBy(file_col).agg(min_by("line", "line_id").alias("_header"))
    headers = headers.withColumn(
        "names", transform(split_csv_record(col("_header")), field_text)
    )
    parsed_df = (
        skew_aware_join(lines, checkpoint(headers), [file_col], spread_by=["line_id"])
        .withColumn("_fields", split_csv_record(line))
        .withColumn("values", transform(fields, field_text))
    )
    is_skipped = (line == "") | (line == col("_header"))
    field_count_error = format_string(
        "%d fields instead of %d", size(fields), size(names)
    )
    reason = (
        when(is_skipped, None)
        .when(names.isNull(), "broken quoting in the header")
        .when(fields.isNull(), "broken quoting")
        .when(size(fields) != size(names), field_count_error)
        .when(
            named_text(fact).isNotNull() & named_number(fact).isNull(),
            f"{fact} is no number",
        )
    )
    status = (
        when(is_skipped, SKIPPED)
        .when(col("_reason").isNull(), LOADED)
        .otherwise(REJECTED)
    )
    validated_df = parsed_df.withColumn("_reason", reason)
    record = struct("names", "values")
    return build_validated_lines(
        validated_df, get_locator_columns(lines), status, col("_reason"), record
    )


def named_text(name: Column | str) -> Column:
    """Look up a field by name in a record from ``validate_lines_against_header``.

    Return the value of the first exact match, or null if there is none.
    """
    return get("values", (array_position("names", name) - 1).cast("int"))


def named_number(name: Column | str) -> Column:
    """Trim ``named_text`` and parse it as a double; return null if it is not a decimal number."""
    return parse_decimal(trim(named_text(name)))


def record_as_document() -> Column:
    """Convert a header-validated record to a variant for filtering, parsing numeric strings."""

    def to_variant(name: Column) -> Column:
        return coalesce(
            named_number(name).cast("variant"), named_text(name).cast("variant")
        )

    names = array_distinct(array_compact("names"))
    return to_variant_object(map_from_arrays(names, transform(names, to_variant)))


def _cast_field(text: Column, field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return parse_integer(text, field.dataType)
    if isinstance(field.dataType, FractionalType):
        return finite_or_null(parse_decimal(text, field.dataType))
    return text.try_cast(field.dataType)
