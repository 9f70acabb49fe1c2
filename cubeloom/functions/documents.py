"""Expressions for reading schemaless documents stored as Spark variants.

A missing field is SQL null; an explicit JSON null is a variant null.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    substring,
    to_json,
    trim,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from cubeloom.functions.numbers import parse_decimal, parse_integer

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER_TAIL = r"[-+.0-9eE]*+"


def member(value: Column, name: str) -> Column:
    """Return an object's field ``name``, or null if it is missing or ``value`` is not an object."""
    if re.fullmatch(r"[\w :-]+", name):
        return try_variant_get(value, f"$['{name}']", "variant")
    return try_element_at(members(value), lit(name))


def members(value: Column) -> Column:
    """Return an object as a map of field names to variants, or null for other types."""
    return try_variant_get(value, "$", "map<string,variant>")


def array_elements(value: Column) -> Column:
    """Return an array's elements as variants, or null for other types."""
    return try_variant_get(value, "$", "array<variant>")


def get_field(document: Column, path: str) -> Column:
    """Return the nested value at a case-sensitive, dot-separated path."""
    return _get_nested_value(document, path.split("."))


def json_type_of(value: Column) -> Column:
    """Return the JSON type (string, number, boolean, null, array, object); SQL null if missing."""
    json_types = {
        "STR": "string",
        "BIG": "number",
        "DEC": "number",
        "DOU": "number",
        "BOO": "boolean",
        "VOI": "null",
        "ARR": "array",
        "OBJ": "object",
    }
    type_by_prefix = create_map(
        *[lit(text) for entry in json_types.items() for text in entry]
    )
    return try_element_at(type_by_prefix, substring(schema_of_variant(value), 1, 3))


def is_absent(value: Column) -> Column:
    """Check whether a value is missing or null."""
    return value.isNull() | is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the content of a string variant, or null for other types."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Convert a number or string matching ``-?[0-9]+`` to bigint; null if invalid or too large."""
    type_name = schema_of_variant(value)
    text = value.try_cast("string")
    return when(type_name == "BIGINT", value.try_cast("bigint")).when(
        (type_name == "STRING") & ~text.startswith("+"), parse_integer(text, "bigint")
    )


def as_double(value: Column) -> Column:
    """Convert a number or numeric string (trimming spaces) to double; null for other values."""
    json_type = json_type_of(value)
    return when(json_type == "number", value.try_cast("double")).when(
        json_type == "string", parse_decimal(trim(value.try_cast("string")))
    )


def dimension_text(document: Column, line: Column, path: str) -> Column:
    """Return the dimension value at ``path`` as a string, so 12 and "12" group into the same cell.

    Strings yield their content, numbers and booleans their literal text in ``line``, and arrays and
    objects compact JSON with sorted keys. The line is only reparsed for values whose formatting a
    variant can lose (fractional numbers, -0 and anything that may contain them).
    """
    value = get_field(document, path)
    type_name = schema_of_variant(value)
    text = value.try_cast("string")
    is_lossless = type_name.isin("STRING", "BOOLEAN") | (
        (type_name == "BIGINT") & (text != "0")
    )
    return (
        when(is_absent(value), None)
        .when(is_lossless, text)
        .otherwise(_extract_raw_json(line, path))
    )


def json_skeleton(line: Column) -> Column:
    """Replace string values with empty strings and numbers with 0 in a valid JSON line.

    Documents with the same field names and types usually share a skeleton, so cardinality is low.
    """
    key_pattern = rf'"{_STRING_BODY}"(?=\s*+:)'
    masked = regexp_replace(
        line, rf'({key_pattern})|("){_STRING_BODY}(")|\s++', "$1$2$3"
    )
    next_number_pattern = rf'\G((?:"{_STRING_BODY}"|[^"0-9-]++)*+)[-0-9]{_NUMBER_TAIL}'
    return regexp_replace(masked, next_number_pattern, r"$1\0")


def _extract_raw_json(line: Column, path: str) -> Column:
    """Extract compact, key-sorted JSON at ``path`` from a valid line, preserving number literals.

    Numbers are encoded as strings to survive parsing: 1.50 becomes "1.50:" and "a" becomes ":a".
    """
    encoded = regexp_replace(
        line, rf'"({_STRING_BODY})"|([-0-9]{_NUMBER_TAIL})', '"$2:$1"'
    )
    value = _get_nested_value(
        try_parse_json(encoded), [f":{name}" for name in path.split(".")]
    )
    return regexp_replace(
        to_json(value), rf'"([^":]++):"|("):({_STRING_BODY}")', "$1$2$3"
    )


def _get_nested_value(value: Column, field_names: Sequence[str]) -> Column:
    for name in field_names:
        value = member(value, name)
    return value
