"""A common interface for evaluating conditions on typed columns and variant values.

Type checks on a typed column are constants, which Catalyst removes by constant folding. The
remaining plain comparisons are pushed down to the scan.
"""

import datetime
import math
import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    flatten,
    get,
    isnan,
    lit,
    map_keys,
    schema_of_variant,
    size,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cubeloom.errors import ConditionError
from cubeloom.functions import documents
from cubeloom.functions.predicates import any_of
from cubeloom.plans.fields import field_column

Comparison = Callable[[object, object], Column]
Test = Callable[["Value"], Column]

DATE_KEY = "$date"

_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


class Value(ABC):
    """A possibly missing value. Predicates that do not apply to it evaluate to false or null."""

    @abstractmethod
    def exists(self) -> Column:
        """Check if the value is present."""

    @abstractmethod
    def is_absent(self) -> Column:
        """Check if the value is missing or null."""

    @abstractmethod
    def ties_with_null(self) -> Column:
        """Check if the value matches ``$lte`` or ``$gte`` null; always false for typed columns."""

    @abstractmethod
    def has_kind(self, kind: str) -> Column:
        """Check the value's kind: string, number, integer, boolean, date, null, array or object."""

    @abstractmethod
    def scalar(self, kind: str) -> Column:
        """Return the value if of ``kind`` (string, number, integer, boolean or date), else null."""

    @abstractmethod
    def member(self, name: str) -> "Value":
        """Return the named field of an object."""

    @abstractmethod
    def member_count(self) -> Column:
        """Return the number of fields in an object."""

    @abstractmethod
    def element(self, index: int) -> "Value":
        """Return the array element at a zero-based index."""

    @abstractmethod
    def element_count(self) -> Column:
        """Return the length of an array."""

    @abstractmethod
    def any_element(self, predicate: Test) -> Column:
        """Check if any array element satisfies ``predicate``."""

    @abstractmethod
    def itself_or_any_element(self, predicate: Test) -> Column:
        """Check if the value or, for an array, any of its elements satisfies ``predicate``."""

    @abstractmethod
    def any_at(self, path: Sequence[str], predicate: Test) -> Column:
        """Check if any value at ``path`` within this object satisfies ``predicate``.

        On an array, a path segment applies to each object element. A numeric segment is also
        treated as an index.
        """

    def date_literal(self, timestamp: datetime.datetime) -> Column:
        """Convert a UTC timestamp to a literal of the same type as ``scalar("date")``."""
        return lit(timestamp)

    def compare_number(self, compare: Comparison, number: Decimal) -> Column:
        """Compare the value to a number. Integers stay exact, even beyond a double's 53 bits."""
        integer = self.scalar("integer")
        if _LONG_MIN <= number <= _LONG_MAX:
            round_up = compare in (operator.lt, operator.ge)
            integer_match = compare(
                integer, math.ceil(number) if round_up else math.floor(number)
            )
        else:
            integer_match = integer.isNotNull() & lit(compare(0, number))
        double_value = self._fraction()
        return integer_match | (
            compare(double_value, float(number)) & ~isnan(double_value)
        )

    def is_one_of_numbers(self, numbers: Sequence[Decimal]) -> Column:
        """Check if the value equals one of ``numbers``."""
        integers = [
            int(n) for n in numbers if _LONG_MIN <= n <= _LONG_MAX and n == int(n)
        ]
        return self.scalar("integer").isin(integers) | self._fraction().isin(
            *map(float, numbers)
        )

    def truncated(self) -> Column:
        """Truncate a number to a 64-bit integer."""
        double_value = self._fraction()
        return coalesce(self.scalar("integer"), double_value.try_cast("bigint"))

    def whole(self) -> Column:
        """Return a number as a 64-bit integer if it has no fractional part, else null."""
        return when(self.truncated() == self.scalar("number"), self.truncated())

    @abstractmethod
    def _fraction(self) -> Column:
        """Return the value as a double if it has a non-integer numeric type, else null."""


_SCALAR_TYPES = {
    "string": "string",
    "number": "double",
    "integer": "bigint",
    "boolean": "boolean",
}
_TYPES_OF_KIND = {
    "string": StringType,
    "number": NumericType,
    "integer": IntegralType,
    "boolean": BooleanType,
    "date": (DateType, TimestampNTZType, TimestampType),
    "array": ArrayType,
    "object": (StructType, MapType),
}


class TypedValue(Value):
    """A column with a known data type.

    Tables do not distinguish missing from null, so null represents both. Dates and timestamps
    without a time zone are interpreted as UTC.
    """

    def __init__(self, column: Column, data_type: DataType):
        self._column, self._type = column, data_type

    def exists(self):
        return self._column.isNotNull()

    def is_absent(self):
        return self._column.isNull()

    def ties_with_null(self):
        return lit(False)

    def has_kind(self, kind):
        if kind == "null":
            return self.is_absent()
        return self.exists() if self._is(kind) else lit(False)

    def scalar(self, kind):
        target_type = self._date_type() if kind == "date" else _SCALAR_TYPES[kind]
        return (self._column if self._is(kind) else lit(None)).cast(target_type)

    def date_literal(self, timestamp):
        return lit(timestamp.isoformat()).cast(self._date_type())

    def member(self, name):
        if isinstance(self._type, StructType) and name in self._type.fieldNames():
            return TypedValue(self._field(name), self._type[name].dataType)
        if isinstance(self._type, MapType) and isinstance(
            self._type.keyType, StringType
        ):
            return TypedValue(
                try_element_at(self._column, lit(name)), self._type.valueType
            )
        return TypedValue(lit(None), NullType())

    def member_count(self):
        if isinstance(self._type, StructType):
            return when(self.exists(), len(self._type))
        return size(self._column) if self._is("object") else lit(None)

    def element(self, index):
        if not self._is("array"):
            return TypedValue(lit(None), NullType())
        return TypedValue(get(self._column, index), self._type.elementType)

    def element_count(self):
        return array_size(self._column) if self._is("array") else lit(None)

    def any_element(self, predicate):
        if not self._is("array"):
            # Build the predicate anyway so that a malformed one still raises an error.
            return lit(False) & predicate(self.element(0))
        return F.exists(
            self._column, lambda x: predicate(TypedValue(x, self._type.elementType))
        )

    def itself_or_any_element(self, predicate):
        return (
            predicate(self) | self.any_element(predicate)
            if self._is("array")
            else predicate(self)
        )

    def any_at(self, path, predicate):
        if not path:
            return predicate(self)
        name, rest = path[0], path[1:]
        if self._is("array") and _is_array_index(name):
            return (self.element_count() > int(name)) & self.element(int(name)).any_at(
                rest, predicate
            )
        if self._is("array"):
            return self.any_element(
                lambda x: x.has_kind("object") & x.any_at(path, predicate)
            )
        member = self.member(name)
        if isinstance(member._type, NullType):
            raise ConditionError(f"unknown field {name!r}")
        return member.any_at(rest, predicate)

    def _date_type(self) -> str:
        return (
            "timestamp_ltz"
            if isinstance(self._type, TimestampType)
            else "timestamp_ntz"
        )

    def _fraction(self):
        return (
            lit(None).cast("double") if self._is("integer") else self.scalar("number")
        )

    def _field(self, name: str) -> Column:
        return self._column.getField(name)

    def _is(self, kind: str) -> bool:
        return isinstance(self._type, _TYPES_OF_KIND[kind])


class RowValue(TypedValue):
    """A table row, represented as an object with one field per column."""

    def __init__(self, schema: StructType):
        super().__init__(struct("*"), schema)

    def _field(self, name):
        return field_column(name)


class VariantValue(Value):
    """A value in a schemaless document, whose type is resolved per row.

    Dates are encoded as objects like ``{"$date": "2024-07-01T00:00:00Z"}``.
    """

    def __init__(self, column: Column):
        self._column = column

    def exists(self):
        return self._column.isNotNull()

    def is_absent(self):
        return documents.is_absent(self._column)

    def ties_with_null(self):
        return self.is_absent()

    def has_kind(self, kind):
        if kind == "array":
            return documents.array_elements(self._column).isNotNull()
        if kind == "object":
            return documents.members(self._column).isNotNull()
        if kind == "date":
            return self.scalar(kind).isNotNull()
        if kind == "number":
            return self.has_kind("integer") | self._has_fraction_type()
        return self._type_name == (
            "VOID" if kind == "null" else _SCALAR_TYPES[kind].upper()
        )

    def scalar(self, kind):
        if kind == "date":
            return self.member(DATE_KEY).scalar("string").try_cast("timestamp_ltz")
        return when(self.has_kind(kind), self._column.try_cast(_SCALAR_TYPES[kind]))

    def member(self, name):
        return VariantValue(documents.member(self._column, name))

    def member_count(self):
        return array_size(map_keys(documents.members(self._column)))

    def element(self, index):
        return VariantValue(try_variant_get(self._column, f"$[{index}]", "variant"))

    def element_count(self):
        return array_size(documents.array_elements(self._column))

    def any_element(self, predicate):
        return F.exists(
            documents.array_elements(self._column), lambda x: predicate(VariantValue(x))
        )

    def itself_or_any_element(self, predicate):
        return predicate(self) | (self.has_kind("array") & self.any_element(predicate))

    def any_at(self, path, predicate):
        value = self.member(path[0])
        if len(path) == 1:
            return predicate(value)
        candidates = array(value._column)
        array_checks = []
        for name in path[1:]:
            array_checks.append(value.has_kind("array"))
            value = value.member(name)
            candidates = flatten(transform(candidates, _make_path_accessor(name)))
        # Spark interprets lambdas (no codegen), so only use them for rows with an array in the path.
        path_has_array = any_of(*array_checks)
        array_match = F.exists(candidates, lambda x: predicate(VariantValue(x)))
        return (predicate(value) & ~path_has_array) | (path_has_array & array_match)

    def _fraction(self):
        return when(self._has_fraction_type(), self._column.try_cast("double"))

    def _has_fraction_type(self) -> Column:
        """Check for DECIMAL or DOUBLE, the only types parsed from JSON that start with a D."""
        return self._type_name.startswith("D")

    @cached_property
    def _type_name(self) -> Column:
        return schema_of_variant(self._column)


def _make_path_accessor(name: str) -> Callable[[Column], Column]:
    """Return a function that maps a variant to the array of values at one path segment."""

    def resolve_segment(value: Column) -> Column:
        objects = F.filter(
            documents.array_elements(value), lambda x: documents.members(x).isNotNull()
        )
        children = transform(objects, lambda x: documents.member(x, name))
        if _is_array_index(name):
            children = concat(
                children, F.slice(documents.array_elements(value), int(name) + 1, 1)
            )
        return coalesce(children, array(documents.member(value, name)))

    return resolve_segment


def _is_array_index(name: str) -> bool:
    return name.isascii() and name.isdigit() and len(name) < 10
