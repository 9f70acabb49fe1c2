"""Dotted paths to nested fields. Schema lookups are case-sensitive regardless of session config."""

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, IntegralType, StringType, StructType


def field_type(schema: StructType, path: str) -> DataType | None:
    """Return the data type at ``path``, or ``None`` if the schema has no such field."""
    current: DataType = schema
    for name in path.split("."):
        if not isinstance(current, StructType) or name not in current.fieldNames():
            return None
        current = current[name].dataType
    return current


def is_text_or_integer(schema: StructType, path: str) -> bool:
    """Check if ``path`` is a string or integer field, whose string form is unambiguous."""
    return isinstance(field_type(schema, path), (StringType, IntegralType))


def field_column(path: str) -> Column:
    """Return the column at ``path``, which is null if any parent struct is null."""
    return col(
        ".".join("`" + name.replace("`", "``") + "`" for name in path.split("."))
    )
