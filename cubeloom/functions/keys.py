"""Expressions for building and parsing string keys of cell dimension values.

Cells are always grouped on their typed columns and keys are rendered afterwards. Delimiters are
not escaped, so keys of different cells can collide; ``cell_id`` distinguishes them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    nullif,
    sha2,
    split_part,
    to_json,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

# Cell keys have a terminator after every segment; staged pair keys have a separator between them.
CELL_KEY_TERMINATOR = "$"
PAIR_KEY_SEPARATOR = "-"


def nested_to_json(value: Column | str) -> Column:
    """Serialise a struct, array or map as compact JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def value_to_string(value: Column, data_type: DataType) -> Column:
    """Convert a dimension value to a string, using JSON for nested types."""
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return nested_to_json(value)
    return value.cast("string")


def build_cell_key(*values: Column | str) -> Column:
    """Build a stored cell's key, such as ``OAKFORD$House$``. Nulls become empty segments."""
    return concat_ws(CELL_KEY_TERMINATOR, *map(_to_key_segment, values), lit(""))


def build_pair_key(*values: Column | str) -> Column:
    """Build a staged pair's key, such as ``House-OAKFORD``. Nulls become empty segments."""
    return concat_ws(PAIR_KEY_SEPARATOR, *map(_to_key_segment, values))


def is_valid_cell_key(key: Column, num_segments: int) -> Column:
    """Check whether ``key`` has exactly ``num_segments`` terminated segments."""
    terminator = CELL_KEY_TERMINATOR
    return key.isNotNull() & key.rlike(
        rf"\A(?:[^{terminator}]*+[{terminator}]){{{num_segments}}}\z"
    )


def cell_key_segment(key: Column, position: int) -> Column:
    """Return the cell key segment at zero-based ``position``, or null if it is empty."""
    segment = split_part(key, lit(CELL_KEY_TERMINATOR), lit(position + 1))
    return nullif(segment, lit(""))


def cell_id(*values: Column | str) -> Column:
    """Hash the dimension values into a unique cell id, distinguishing nulls from empty strings."""
    strings = array(*[_column(value).cast("string") for value in values]).cast(
        "array<string>"
    )
    return sha2(to_json(strings), 256)


def _to_key_segment(value: Column | str) -> Column:
    return coalesce(_column(value).cast("string"), lit(""))


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
