"""Parsing and validation of JSON Lines as schemaless documents."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    ltrim,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from cubeloom.errors import DefinitionError
from cubeloom.functions import documents
from cubeloom.functions.evaluation import with_column_no_inline
from cubeloom.plans.conditions import Condition
from cubeloom.plans.definition import FACT_VALUE, CubeDefinition
from cubeloom.sources.lines import LOADED, build_validated_lines, get_locator_columns

DOCUMENT = "document"
MALFORMED, MISTYPED = "malformed", "mistyped"

_STRICT_READERS = {
    "string": documents.as_string,
    "integer": documents.as_integer,
    "number": documents.as_double,
}


@dataclass(frozen=True)
class DocumentField:
    """A column to extract from a document.

    ``kind`` is ``string``, ``integer`` or ``number``, which are type-checked, or
    ``dimension``, which converts any value to a string.
    """

    name: str
    path: str
    kind: str

    def __post_init__(self):
        if self.kind not in (*_STRICT_READERS, "dimension"):
            raise DefinitionError(f"unknown kind of field {self.kind!r}")

    def value(self) -> Column:
        """Extract the field from parsed lines; return null if it is missing or has the wrong type."""
        if self.kind == "dimension":
            return documents.dimension_text(col(DOCUMENT), col("line"), self.path)
        return _STRICT_READERS[self.kind](documents.get_field(col(DOCUMENT), self.path))


def cube_fields(definition: CubeDefinition) -> list[DocumentField]:
    """Return the fields a cube requires: its dimensions as strings and its fact as a number."""
    dimensions = zip(definition.columns, definition.paths)
    return [
        *[DocumentField(name, path, "dimension") for name, path in dimensions],
        DocumentField(FACT_VALUE, definition.fact, "number"),
    ]


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Add a ``document`` variant column, null unless the line is exactly one strict JSON object.

    Duplicate keys keep their last value. Spark supports that only through a session config, which
    this function enables. Spark's parser also ignores trailing content, so each line is parsed as
    the array ``[line, checksum]``, whose second element matches only if there is no such content.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line, checksum = col("line"), xxhash64("line")
    pair = try_parse_json(
        concat(lit("["), line, lit(","), checksum.cast("string"), lit("]"))
    )
    is_object = ltrim(line, lit(" \t\r\n")).startswith("{")
    is_single_value = try_variant_get("_pair", "$[1]", "bigint") == checksum
    document = when(
        is_object & is_single_value, try_variant_get("_pair", "$[0]", "variant")
    )
    return with_column_no_inline(
        lines.withColumn("_pair", pair), DOCUMENT, document
    ).drop("_pair")


def read_documents(lines: DataFrame) -> DataFrame:
    """Add the parsed ``document`` column and drop malformed lines."""
    return parse_json_lines(lines).where(col(DOCUMENT).isNotNull())


def validate_documents(
    parsed_df: DataFrame, fields: Sequence[DocumentField]
) -> DataFrame:
    """Validate the output of ``parse_json_lines`` and extract only ``fields``.

    A line is malformed if it is not a single JSON object, and mistyped if a field has the wrong
    type. A field that is missing, null or nested under a non-object is read as null.
    """
    document = col(DOCUMENT)
    value_exprs = {f"_value{i}": field.value() for i, field in enumerate(fields)}
    reason = when(document.isNull(), "not one JSON object")
    for value_col, field in zip(value_exprs, fields):
        if field.kind in _STRICT_READERS:
            is_present = ~documents.is_absent(documents.get_field(document, field.path))
            is_type_mismatch = col(value_col).isNull() & is_present
            reason = reason.when(is_type_mismatch, f"{field.path} is no {field.kind}")

    validated_df = parsed_df.withColumns(value_exprs).withColumn("_reason", reason)
    status = (
        when(document.isNull(), MALFORMED)
        .when(col("_reason").isNull(), LOADED)
        .otherwise(MISTYPED)
    )
    record = struct(
        *[
            col(value_col).alias(field.name)
            for value_col, field in zip(value_exprs, fields)
        ]
    )
    locator_cols = get_locator_columns(parsed_df.drop(DOCUMENT))
    return build_validated_lines(
        validated_df, locator_cols, status, col("_reason"), record
    )


def validate_cube_documents(
    lines: DataFrame, definition: CubeDefinition, condition: Condition
) -> DataFrame:
    """Validate a cube's fields in a line table, dropping documents that do not match ``condition``."""
    document = col(DOCUMENT)
    filtered_df = parse_json_lines(lines).where(
        document.isNull() | condition.on_documents(document)
    )
    return validate_documents(filtered_df, cube_fields(definition))
