"""Compile MongoDB-style filter conditions to Spark predicates.

Values of different kinds are never equal or comparable, and null matches a missing field. A
predicate matches an array if it matches the array itself or any element. Paths traverse arrays.
"""

import operator
from collections.abc import Iterator
from datetime import datetime
from decimal import Decimal

from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, when

from cubeloom.errors import ConditionError
from cubeloom.functions.predicates import (
    all_bits_set,
    all_of,
    any_of,
    has_remainder,
    negate,
    none_of,
)
from cubeloom.plans.values import Comparison, Test, Value

LOGICAL_OPERATORS = {"$and": all_of, "$or": any_of, "$nor": none_of}

_MAX_RECURSIVE_DEPTH = 8
_COMPARISON_OPERATORS = {
    "$lt": operator.lt,
    "$lte": operator.le,
    "$gt": operator.gt,
    "$gte": operator.ge,
}
_NEGATED_OPERATORS = {"$ne": "$eq", "$nin": "$in"}
_BITWISE_OPERATORS = {
    "$bitsAllSet": all_bits_set,
    "$bitsAnyClear": lambda bits, mask: bits.bitwiseAND(mask) != mask,
    "$bitsAllClear": lambda bits, mask: bits.bitwiseAND(mask) == 0,
    "$bitsAnySet": lambda bits, mask: bits.bitwiseAND(mask) != 0,
}
# Map $type aliases to value kinds, and numeric BSON type codes to those aliases.
_TYPE_NAMES = {
    "double": "fraction",
    "string": "string",
    "object": "object",
    "array": "array",
    "bool": "boolean",
    "date": "date",
    "null": "null",
    "int": "integer",
    "long": "integer",
    "number": "number",
}
_TYPE_NUMBERS = {
    1: "double",
    2: "string",
    3: "object",
    4: "array",
    8: "bool",
    9: "date",
    10: "null",
    16: "int",
    18: "long",
}


def matches(root: Value, entries: object) -> Column:
    """Build a predicate that checks the object ``root`` against every entry of a condition."""
    depths = {}
    for condition in reversed(flatten_conditions(entries)):
        depths[id(condition)] = 1 + max(
            (depths[id(x)] for _, x in _iter_branches(condition)), default=0
        )
    return _matches(root, entries, depths)


def flatten_conditions(entries: object) -> list[dict]:
    """Return a condition and all those nested under its logical operators, breadth first."""
    conditions = [_require_type(entries, dict, "a condition")]
    for condition in conditions:
        conditions.extend(
            _require_type(x, dict, "a condition") for _, x in _iter_branches(condition)
        )
    return conditions


def _iter_branches(condition: dict) -> Iterator[tuple[str, dict]]:
    for key in filter(condition.__contains__, LOGICAL_OPERATORS):
        if not _require_type(condition[key], list, key):
            raise ConditionError(f"{key} needs at least one condition")
        yield from ((key, branch) for branch in condition[key])


def _matches(root: Value, condition: dict, depths: dict[int, int]) -> Column:
    """Compile the deepest branch iteratively to avoid a stack overflow in Python or Spark.

    At each level, sibling predicates either short-circuit the result or defer to that branch,
    producing one flat CASE. A shallow condition stays a plain predicate that can be pushed down.
    """

    def iter_predicates(entries: dict, skip_key: str | None = None) -> Iterator[Column]:
        for key, operand in entries.items():
            if not key.startswith("$"):
                field = _Field(root, key.split("."))
                yield field.passes(
                    operand if _is_operator_expression(operand) else {"$eq": operand}
                )
            elif key in LOGICAL_OPERATORS and key != skip_key:
                yield LOGICAL_OPERATORS[key](
                    *[_matches(root, x, depths) for x in operand]
                )
            elif key not in ("$comment", skip_key):
                raise ConditionError(f"unknown test {key!r}")

    if depths[id(condition)] <= _MAX_RECURSIVE_DEPTH:
        return all_of(*iter_predicates(condition))
    case_expr = when(lit(False), False)
    polarity = True
    while depths[id(condition)] > _MAX_RECURSIVE_DEPTH:
        key, deepest = max(
            _iter_branches(condition), key=lambda branch: depths[id(branch[1])]
        )
        if conjuncts := list(iter_predicates(condition, skip_key=key)):
            case_expr = case_expr.when(negate(all_of(*conjuncts)), not polarity)
        if siblings := [
            _matches(root, x, depths) for x in condition[key] if x is not deepest
        ]:
            short_circuits = (
                negate(all_of(*siblings)) if key == "$and" else any_of(*siblings)
            )
            case_expr = case_expr.when(short_circuits, polarity == (key == "$or"))
        condition, polarity = deepest, polarity != (key == "$nor")
    innermost = all_of(*iter_predicates(condition))
    return case_expr.otherwise(innermost if polarity else negate(innermost))


class _Field:
    """The values at a path within an object, or a single array element if the path is empty."""

    def __init__(self, root: Value, names: list[str]):
        self._root, self._names = root, names

    def passes(self, ops: dict) -> Column:
        """Check that the field satisfies every operator in an object like ``{$gt: 1, $lt: 5}``."""
        if "$regex" in ops:
            ops = dict(ops)
            ops["$regex"] = _build_java_regex(ops["$regex"], ops.pop("$options", ""))
        return all_of(*[self._passes(op, operand) for op, operand in ops.items()])

    def _passes(self, op: str, operand: object) -> Column:
        if op in _NEGATED_OPERATORS:
            return negate(self._passes(_NEGATED_OPERATORS[op], operand))
        if op == "$not" and _is_operator_expression(operand):
            return negate(self.passes(operand))
        if op == "$exists":
            exists = self._some(lambda value: value.exists())
            return negate(exists) if operand in (False, None) else exists
        if op == "$size":
            length = _parse_integer(operand, op)
            return self._some(lambda value: value.element_count() == length)
        if op == "$elemMatch":
            predicate = _build_element_predicate(_require_type(operand, dict, op))
            return self._some(lambda value: value.any_element(predicate))
        if op == "$all":
            exprs = [
                x if _is_operator_expression(x) else {"$eq": x}
                for x in _require_type(operand, list, op)
            ]
            return all_of(*map(self.passes, exprs)) if exprs else lit(False)
        predicate = _build_value_predicate(op, operand)
        if not self._names:
            return predicate(self._root)
        return self._some(lambda value: value.itself_or_any_element(predicate))

    def _some(self, predicate: Test) -> Column:
        return (
            self._root.any_at(self._names, predicate)
            if self._names
            else predicate(self._root)
        )


def _build_value_predicate(op: str, operand: object) -> Test:
    """Build the predicate for an operator that applies to individual values."""
    if op == "$eq":
        return lambda value: _is_one_of(value, [operand])
    if op == "$in":
        return lambda value: _is_one_of(value, _require_type(operand, list, op))
    if op in _COMPARISON_OPERATORS:
        return lambda value: _compare_to_bound(
            value, _COMPARISON_OPERATORS[op], operand
        )
    if op == "$regex":
        return lambda value: value.scalar("string").rlike(operand)
    if op == "$type":
        return lambda value: any_of(*[_has_type(value, x) for x in _as_list(operand)])
    if op == "$mod":
        numbers = [_parse_integer(x, op) for x in _require_type(operand, list, op)]
        if len(numbers) != 2 or numbers[0] == 0:
            raise ConditionError("$mod needs a divisor other than 0 and a remainder")
        return lambda value: has_remainder(value.truncated(), *numbers)
    if op in _BITWISE_OPERATORS:
        return lambda value: _BITWISE_OPERATORS[op](
            value.whole(), _parse_bit_mask(operand, op)
        )
    raise ConditionError(f"unknown or malformed test {op!r}")


def _build_element_predicate(operand: dict) -> Test:
    if (
        _is_operator_expression(operand)
        and not operand.keys() & LOGICAL_OPERATORS.keys()
    ):
        return lambda element: _Field(element, []).passes(operand)
    return lambda element: element.has_kind("object") & matches(element, operand)


def _is_one_of(value: Value, operands: list) -> Column:
    """Check equality with any operand. Scalars of the same kind share a single set lookup."""
    predicates = [
        _equals_nested(value, x) for x in operands if isinstance(x, (list, dict))
    ]
    for kind, python_type in (("string", str), ("boolean", bool)):
        if scalars := [x for x in operands if isinstance(x, python_type)]:
            predicates.append(value.scalar(kind).isin(scalars))
    if numbers := [x for x in operands if isinstance(x, Decimal)]:
        predicates.append(value.is_one_of_numbers(numbers))
    if dates := [value.date_literal(x) for x in operands if isinstance(x, datetime)]:
        predicates.append(value.scalar("date").isin(dates))
    if None in operands:
        predicates.append(value.is_absent())
    return any_of(*predicates)


def _equals_nested(value: Value, operand: list | dict) -> Column:
    if isinstance(operand, list):
        size = value.element_count()
        pairs = [
            (value.element(index), expected) for index, expected in enumerate(operand)
        ]
    else:
        size = value.member_count()
        pairs = [(value.member(name), expected) for name, expected in operand.items()]
    checks = [
        child.has_kind("null") if x is None else _is_one_of(child, [x])
        for child, x in pairs
    ]
    return all_of(size == len(operand), *checks)


def _compare_to_bound(value: Value, compare: Comparison, bound: object) -> Column:
    if bound is None:
        return (
            value.ties_with_null()
            if compare in (operator.le, operator.ge)
            else lit(False)
        )
    if isinstance(bound, Decimal):
        return value.compare_number(compare, bound)
    if isinstance(bound, datetime):
        return compare(value.scalar("date"), value.date_literal(bound))
    if isinstance(bound, (str, bool)):
        return compare(
            value.scalar("string" if isinstance(bound, str) else "boolean"), bound
        )
    raise ConditionError("arrays and objects cannot be bounds")


def _has_type(value: Value, type_name: object) -> Column:
    if isinstance(type_name, Decimal):
        type_name = _TYPE_NUMBERS.get(type_name, type_name)
    if not isinstance(type_name, str) or type_name not in _TYPE_NAMES:
        raise ConditionError(f"unknown type {type_name!r}")
    if _TYPE_NAMES[type_name] == "fraction":
        return value.has_kind("number") & ~value.has_kind("integer")
    if _TYPE_NAMES[type_name] == "integer":
        return value.scalar("integer").between(-(2**31), 2**31 - 1) == (
            type_name == "int"
        )
    return value.has_kind(_TYPE_NAMES[type_name])


def _build_java_regex(expression: object, options: object) -> str:
    """Build a Java regex and validate it eagerly so a bad pattern fails before any job starts."""
    if set(_require_type(options, str, "$options")) - set("imsx"):
        raise ConditionError(f"unknown pattern options {options!r}")
    pattern = f"(?du{options}){_require_type(expression, str, '$regex')}"
    try:
        SparkSession.active().sql(
            "SELECT '' RLIKE :pattern", {"pattern": pattern}
        ).first()
    except PySparkException as error:
        raise ConditionError(f"not a valid pattern: {expression!r}") from error
    return pattern


def _parse_bit_mask(operand: object, op: str) -> int:
    """Parse a bitmask from a number or bit positions. Positions 63 and up map to the sign bit."""
    numbers = [_parse_integer(x, op) for x in _as_list(operand)]
    if any(number < 0 for number in numbers):
        raise ConditionError(f"{op} takes no negative numbers")
    if not isinstance(operand, list):
        return numbers[0]
    return sum({1 << position if position < 63 else -(1 << 63) for position in numbers})


def _parse_integer(operand: object, op: str) -> int:
    in_range = isinstance(operand, Decimal) and -(2**63) < operand < 2**63
    if not in_range or operand != int(operand):
        raise ConditionError(f"{op} needs 64-bit integers")
    return int(operand)


def _as_list(operand: object) -> list:
    return operand if isinstance(operand, list) else [operand]


def _is_operator_expression(operand: object) -> bool:
    """Check if an operand has operator keys. An ObjectId, ``{$oid: ...}``, is a literal value."""
    keys = operand.keys() - {"$oid"} if isinstance(operand, dict) else ()
    return any(key.startswith("$") for key in keys)


def _require_type(operand, python_type: type, label: str):
    if not isinstance(operand, python_type):
        expected = {dict: "an object", list: "a list", str: "text"}[python_type]
        raise ConditionError(f"{label} must be {expected}")
    return operand
