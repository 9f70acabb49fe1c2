"""Expressions for parsing and quoting CSV fields.

Spark's CSV parser silently repairs stray and unclosed quotes. Imports must detect them to account
for every line, so records are validated against RFC 4180 here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    split_part,
    substring,
    when,
)

from cubeloom.functions.numbers import parse_integer

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_csv_record(line: Column) -> Column:
    """Split an RFC 4180 record into fields, preserving quotes; return null if it is malformed."""
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(is_plain, split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def field_text(field: Column) -> Column:
    """Unquote a field from ``split_csv_record``; return null if it is empty, quoted or not."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def quote_if_needed(text: Column) -> Column:
    """Quote and escape ``text`` where needed for it to round-trip as a CSV field.

    In addition to the RFC 4180 rules, text with a leading byte order mark or NUL is quoted, as
    readers would otherwise drop that character.
    """
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike(r'[",\r\n]|\A[\uFEFF\x00]'), quoted).otherwise(text)


def parse_pair_value(line: Column) -> Column:
    """Parse the second field of an unquoted ``key,value`` line as a 32-bit int; null if invalid."""
    return parse_integer(split_part(line, lit(","), lit(2)))
