"""Pure-Python reference for schemaless documents and conditions, used to verify Spark results."""

import json
import operator
import re
from decimal import Decimal

MISSING = object()

_MISSING = object()
_COMPARISON_OPERATORS = {
    "$lt": operator.lt,
    "$lte": operator.le,
    "$gt": operator.gt,
    "$gte": operator.ge,
}


class Number(Decimal):
    """A Decimal that preserves its original JSON literal."""

    def __init__(self, literal):
        self.spelling = literal


def document_of(line):
    """Parse a line as a JSON object, returning ``None`` if it is malformed or not an object."""
    try:
        value = json.loads(
            line, parse_int=Number, parse_float=Number, parse_constant=int
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def kind(value):
    type_names = {
        str: "string",
        Decimal: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    return next(
        (name for py_type, name in type_names.items() if isinstance(value, py_type)),
        "null",
    )


def at(value, path, default=None):
    for name in path.split("."):
        if not isinstance(value, dict) or name not in value:
            return default
        value = value[name]
    return value


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(k)}:{compact(value[k])}" for k in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value.spelling
        if isinstance(value, Number)
        else json.dumps(value, ensure_ascii=False)
    )


def text(value):
    return value if value is None or isinstance(value, str) else compact(value)


def fact(document):
    """Return the ``y`` field as a float: 0.0 if missing or null, ``None`` if non-numeric."""
    raw_value = text(at(document, "y"))
    if raw_value is None:
        return 0.0
    is_number = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", raw_value, re.ASCII
    )
    return float(raw_value) if is_number else None


def cell(document):
    return tuple(text(at(document, path)) for path in ("features.Area", "color", "h"))


def matches_condition(document, condition):
    """Return whether a document matches a condition, also matching against array elements."""
    logical_operators = {
        "$or": any,
        "$and": all,
        "$nor": lambda results: not any(results),
    }
    return all(
        (
            logical_operators[path](
                matches_condition(document, clause) for clause in operand
            )
            if path in logical_operators
            else _matches_operand(_resolve_path(document, path.split(".")), operand)
        )
        for path, operand in condition.items()
    )


def _resolve_path(value, segments):
    if not segments:
        return [value]
    if isinstance(value, list) and segments[0].isdigit():
        return (
            _resolve_path(value[int(segments[0])], segments[1:])
            if int(segments[0]) < len(value)
            else []
        )
    if isinstance(value, list):
        return [
            x
            for element in value
            if isinstance(element, dict)
            for x in _resolve_path(element, segments)
        ]
    return _resolve_path(
        value.get(segments[0], _MISSING) if isinstance(value, dict) else _MISSING,
        segments[1:],
    )


def _is_operator_expression(operand):
    return isinstance(operand, dict) and all(name.startswith("$") for name in operand)


def _matches_operand(path_values, operand, into_arrays=True):
    predicates = dict(operand) if _is_operator_expression(operand) else {"$eq": operand}
    if predicates.pop("$options", ""):
        predicates["$regex"] = f"(?i){predicates['$regex']}"
    arrays = [value for value in path_values if isinstance(value, list)]
    candidates = path_values + [x for array in arrays for x in array] * into_arrays
    return all(
        _passes(path_values, arrays, candidates, *predicate)
        for predicate in predicates.items()
    )


def _passes(path_values, arrays, candidates, op, operand):
    present = [
        Decimal(x) if type(x) is int else x for x in candidates if x is not _MISSING
    ]
    numbers = [x for x in present if kind(x) == "number"]
    match op:
        case "$not":
            return not _matches_operand(path_values, operand)
        case "$ne" | "$nin":
            return not _passes(
                path_values,
                arrays,
                candidates,
                {"$ne": "$eq", "$nin": "$in"}[op],
                operand,
            )
        case "$in" | "$all":
            matches = (
                _passes(path_values, arrays, candidates, "$eq", item)
                for item in operand
            )
            return any(matches) if op == "$in" else all(matches)
        case "$eq":
            is_missing = operand is None and _MISSING in candidates
            return is_missing or any(
                kind(x) == kind(operand) and x == operand for x in present
            )
        case "$exists":
            return bool(present) == operand
        case "$type":
            return any(kind(x).startswith(operand) for x in present)
        case "$regex":
            return any(kind(x) == "string" and re.search(operand, x) for x in present)
        case "$mod":
            return any(Decimal(int(x)) % operand[0] == operand[1] for x in numbers)
        case "$bitsAllSet":
            return any(
                x == int(x) and int(x) & int(operand) == operand for x in numbers
            )
        case "$size":
            return any(len(array) == operand for array in arrays)
        case "$elemMatch" if _is_operator_expression(operand):
            return any(
                _matches_operand([x], operand, into_arrays=False)
                for array in arrays
                for x in array
            )
        case "$elemMatch":
            return any(
                isinstance(x, dict) and matches_condition(x, operand)
                for array in arrays
                for x in array
            )
    comparable = [x for x in present if x is not None and kind(x) == kind(operand)]
    return any(_COMPARISON_OPERATORS[op](x, operand) for x in comparable)
