"""Predicates with a document store's two-valued logic.

A predicate on a missing value is false rather than null, so its negation is true. Spark already
filters out null results under AND and OR; only negation and membership need special handling.
Positive predicates are left unwrapped so that they can be pushed down to the scan.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, lit


def all_of(*predicates: Column) -> Column:
    """Combine predicates with AND; true if none are given."""
    return _combine_balanced(operator.and_, predicates) if predicates else lit(True)


def any_of(*predicates: Column) -> Column:
    """Combine predicates with OR; false if none are given."""
    return _combine_balanced(operator.or_, predicates) if predicates else lit(False)


def negate(predicate: Column) -> Column:
    """Return the null-safe negation of ``predicate``: true where it is false or null."""
    return ~predicate.eqNullSafe(True)


def none_of(*predicates: Column) -> Column:
    """Check that none of the predicates is true."""
    return negate(any_of(*predicates))


def not_equals(value: Column, other: object) -> Column:
    """Check whether ``value`` differs from ``other``, using null-safe comparison."""
    return ~value.eqNullSafe(other)


def is_in(value: Column, items: Iterable[object]) -> Column:
    """Check whether ``value`` is in ``items``; null matches only if they include ``None``."""
    items = list(items)
    is_match = value.isin([item for item in items if item is not None])
    return is_match | value.isNull() if None in items else is_match


def not_in(value: Column, items: Iterable[object]) -> Column:
    """Return the null-safe negation of ``is_in``."""
    return negate(is_in(value, items))


def has_remainder(value: Column, divisor: int, remainder: int) -> Column:
    """Check whether ``value % divisor``, which has the sign of ``value``, equals ``remainder``."""
    return value % divisor == remainder


def all_bits_set(value: Column, mask: int) -> Column:
    """Check whether every bit of ``mask`` is set in ``value``, in two's complement form."""
    return value.bitwiseAND(mask) == mask


def contains_all(values: Column, items: Iterable[object]) -> Column:
    """Check whether the array contains all of ``items``, in any order."""
    return all_of(*[array_contains(values, item) for item in items])


def _combine_balanced(op, predicates: tuple[Column, ...]) -> Column:
    """Combine predicates as a balanced tree; a chain of thousands would overflow Spark's stack."""
    if len(predicates) <= 2:
        return reduce(op, predicates)
    mid = len(predicates) // 2
    return op(
        _combine_balanced(op, predicates[:mid]), _combine_balanced(op, predicates[mid:])
    )
