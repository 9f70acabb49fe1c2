"""Conditions as users type them, like ``{color: 'blue', 'features.area': {$lt: 100}}``."""

import json
import re
from dataclasses import dataclass
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.types import StructType

from cubeloom.errors import ConditionError
from cubeloom.plans.fields import is_text_or_integer
from cubeloom.plans.matching import LOGICAL_OPERATORS, matches, flatten_conditions
from cubeloom.plans.values import DATE_KEY, RowValue, VariantValue

# Values and operator expressions share the document depth limit; logical operators have no limit.
_MAX_VALUE_DEPTH = 100
_SIMPLE_SCALAR_OPERATORS = ("$lt", "$lte", "$gt", "$gte", "$ne")
_SIMPLE_LIST_OPERATORS = ("$in", "$nin")

_SURROGATE_PATTERN = re.compile(r"[\ud800-\udfff]")
_QUOTED_OR_BARE_NAME = re.compile(
    r""" "(?:[^"\\]|\\.)*" | '(?P<single>(?:[^'\\]|\\.)*)' | (?P<bare>[\w$.]+)(?=\s*:) """,
    re.VERBOSE,
)


@dataclass(frozen=True)
class Condition:
    """A JSON object of predicates combined with AND. An empty condition matches every row."""

    entries: dict

    @classmethod
    def parse(cls, text: str | None) -> "Condition":
        """Parse relaxed JSON that allows single-quoted strings and unquoted keys."""
        strict_json = _QUOTED_OR_BARE_NAME.sub(_normalize_quotes, text or "")
        try:
            entries = json.loads(
                strict_json,
                parse_int=Decimal,
                parse_float=Decimal,
                parse_constant=_reject_json_constant,
                object_hook=_decode_object_or_date,
            )
        except (ValueError, ArithmeticError, RecursionError) as error:
            raise ConditionError(f"cannot be read: {error}") from error
        if not isinstance(entries, dict):
            raise ConditionError("a condition must be an object")
        for condition in flatten_conditions(entries):
            _validate_json_value(
                {key: x for key, x in condition.items() if key not in LOGICAL_OPERATORS}
            )
        return cls(entries)

    def on_rows(self, schema: StructType) -> Column:
        """Build a predicate on typed rows, rejecting fields that are not in ``schema``."""
        return matches(RowValue(schema), self.entries)

    def on_documents(self, document: Column) -> Column:
        """Build a predicate on a variant column."""
        return matches(VariantValue(document), self.entries)

    def require_simple(self, schema: StructType) -> None:
        """Allow only ``$or`` and comparisons of string or integer fields with scalars."""
        for condition in flatten_conditions(self.entries):
            _validate_simple_condition(condition, schema)


def build_row_predicate(
    where: Condition | Column | str | None, schema: StructType
) -> Column:
    """Convert a job's ``where`` argument to a predicate, parsing a string as a ``Condition``."""
    if isinstance(where, Column):
        return where
    return as_condition(where).on_rows(schema)


def as_condition(where: Condition | str | None) -> Condition:
    """Coerce ``where`` to a ``Condition``; ``None`` becomes the empty condition."""
    if where is None:
        return Condition({})
    return Condition.parse(where) if isinstance(where, str) else where


def _normalize_quotes(token: re.Match) -> str:
    if token["bare"]:
        return f'"{token["bare"]}"'
    if token["single"] is None:
        return token[0]
    replacements = {"\\'": "'", '"': '\\"'}
    return (
        '"'
        + re.sub(r'\\.|"', lambda m: replacements.get(m[0], m[0]), token["single"])
        + '"'
    )


def _decode_object_or_date(entries: dict) -> dict | datetime:
    if list(entries) != [DATE_KEY]:
        return entries
    timestamp = datetime.fromisoformat(str(entries[DATE_KEY]))
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _reject_json_constant(name: str):
    raise ValueError(f"{name} is not a JSON number")


def _validate_json_value(value: object, levels: int = _MAX_VALUE_DEPTH) -> None:
    """Reject valid JSON that Spark cannot accept: unpaired surrogates and excessive nesting."""
    if isinstance(value, str) and _SURROGATE_PATTERN.search(value):
        raise ConditionError("text holds half of a surrogate pair")
    if isinstance(value, (dict, list)):
        if not levels:
            raise ConditionError(f"a value may nest at most {_MAX_VALUE_DEPTH} levels")
        for item in [*value, *value.values()] if isinstance(value, dict) else value:
            _validate_json_value(item, levels - 1)


def _validate_simple_condition(entries: dict, schema: StructType) -> None:
    for key, operand in entries.items():
        if key == "$or":
            continue
        if not is_text_or_integer(schema, key):
            raise ConditionError(f"{key!r} is not a text or integer field")
        if isinstance(operand, dict) and operand:
            for op, argument in operand.items():
                _validate_simple_operator(op, argument)
        else:
            _validate_scalar_operands([operand])


def _validate_simple_operator(op: str, argument: object) -> None:
    if op in _SIMPLE_SCALAR_OPERATORS:
        _validate_scalar_operands([argument])
    elif op in _SIMPLE_LIST_OPERATORS and isinstance(argument, list):
        _validate_scalar_operands(argument)
    else:
        raise ConditionError(f"unknown or malformed test {op!r}")


def _validate_scalar_operands(operands: list) -> None:
    if any(isinstance(operand, (dict, list, datetime)) for operand in operands):
        raise ConditionError("only text, numbers, booleans and null can be compared")
