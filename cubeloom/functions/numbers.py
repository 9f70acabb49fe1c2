"""Strict parsing of numeric strings.

Spark's casts also accept padding, ``NaN``, ``1d`` and hexadecimal floats, so text is matched
against a pattern before it is cast. Results do not depend on the session's ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, trim, when
from pyspark.sql.types import DataType, StringType

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse optionally signed ASCII digits as an integer; null if malformed or out of range."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: DataType | str = "double") -> Column:
    """Parse a decimal number with optional sign and exponent; null if malformed."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value.cast("double")) < float("inf"), value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def fact_to_double(fact: Column, data_type: DataType) -> Column:
    """Cast a numeric or string fact to double. Nulls become 0; non-numeric strings raise."""
    if not isinstance(data_type, StringType):
        return zero_if_null(fact.cast("double"))
    error = raise_error(concat(lit("fact is not a number: "), fact))
    return when(fact.isNull(), 0.0).otherwise(
        coalesce(parse_decimal(trim(fact)), error)
    )
