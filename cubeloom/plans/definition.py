"""Cube definitions: the dimension fields, the fact field and the measure that aggregates it."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from cubeloom.errors import DefinitionError
from cubeloom.functions.numbers import fact_to_double
from cubeloom.plans.fields import field_column, field_type
from cubeloom.plans.measures import Measure, maximum, mean, minimum, total, value_count

FACT_VALUE = "fact_value"
MEASURES = ("sum", "count", "min", "max", "avg")

_SINGLE_MEASURES = {"sum": total, "count": value_count, "min": minimum, "max": maximum}
_OUTPUT_COLUMNS = (
    FACT_VALUE,
    "dimensions",
    "rolled_up",
    "last_id",
    "row_count",
    "condition_id",
)


@dataclass(frozen=True)
class Dimension:
    """The dotted path and display name of a field to group by."""

    path: str
    name: str


@dataclass(frozen=True)
class CubeDefinition:
    """A cube's ordered dimensions, fact field and measure (one of ``MEASURES``)."""

    dimensions: tuple[Dimension, ...]
    fact: str
    measure: str = "sum"

    def __post_init__(self):
        if self.measure not in MEASURES:
            raise DefinitionError(f"unknown measure {self.measure!r}")

    @classmethod
    def of(
        cls, paths: Iterable[str], fact: str, measure: str = "sum"
    ) -> "CubeDefinition":
        """Create a definition that uses the last segment of each path as its display name."""
        return cls.from_names(
            {path: path.rpartition(".")[2] for path in paths}, fact, measure
        )

    @classmethod
    def from_names(
        cls, names: Mapping[str, str], fact: str, measure: str = "sum"
    ) -> "CubeDefinition":
        """Create a definition from a mapping of dimension paths to display names."""
        return cls(
            tuple(Dimension(path, name) for path, name in names.items()), fact, measure
        )

    @classmethod
    def from_xml(cls, text: str | bytes | None) -> "CubeDefinition":
        """Parse ``dimension`` (``name``, ``columnname``), ``fact`` and ``measure`` elements.

        Only the first fact and measure are used. A duplicate column keeps the position of its
        first occurrence and the display name of its last.
        """
        try:
            root = ElementTree.fromstring(text or "")
        except (ElementTree.ParseError, LookupError, ValueError) as error:
            raise DefinitionError(f"not well-formed XML: {error}") from error
        names = {
            _first_text(element, "columnname"): _first_text(element, "name")
            for element in root.iterfind(".//{*}dimension")
        }
        return cls.from_names(
            names, _first_text(root, "fact"), _first_text(root, "measure")
        )

    @property
    def paths(self) -> list[str]:
        """The dimension paths, in order."""
        return [dimension.path for dimension in self.dimensions]

    @property
    def columns(self) -> list[str]:
        """The display names sanitized as column names, with ``_`` appended on collision."""
        columns, used_names = [], set(_OUTPUT_COLUMNS)
        for dimension in self.dimensions:
            name = re.sub(r"[.`*]", "_", dimension.name) or "_"
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            columns.append(name)
        return columns

    def fact_measure(self) -> Measure:
        """Return the measure that aggregates the output of ``project``."""
        return self.fact_measures()[-1]

    def fact_measures(self) -> list[Measure]:
        """Return any partial aggregates needed to merge cells, followed by ``fact_measure``."""
        if self.measure == "avg":
            return mean(FACT_VALUE, FACT_VALUE)
        return [_SINGLE_MEASURES[self.measure](FACT_VALUE, FACT_VALUE)]

    def validate(self, schema: StructType) -> None:
        """Raise ``DefinitionError`` if ``schema`` is incompatible with this definition."""
        for path in [*self.paths, self.fact]:
            if field_type(schema, path) is None:
                raise DefinitionError(f"unknown field {path!r}")
        for path in self.paths:
            if isinstance(field_type(schema, path), (MapType, VariantType)):
                raise DefinitionError(f"cannot group by the open-ended field {path!r}")
        if not isinstance(field_type(schema, self.fact), (NumericType, StringType)):
            raise DefinitionError(f"the fact {self.fact!r} is not numeric")

    def project(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Select the dimensions as ``columns``, the fact as ``fact_value``, and ``extra_cols``.

        Integers and decimals stay exact; 64-bit integers are summed as decimals to avoid
        overflow. Other facts are cast to double, and a non-numeric string fails the job.
        """
        self.validate(df.schema)
        fact = field_column(self.fact)
        fact_type = field_type(df.schema, self.fact)
        if isinstance(fact_type, LongType) and self.measure in ("sum", "avg"):
            fact = fact.cast("decimal(38,0)")
        elif not isinstance(fact_type, (IntegralType, DecimalType)):
            fact = when(fact.isNotNull(), fact_to_double(fact, fact_type))
        dim_cols = [
            field_column(path).alias(name)
            for path, name in zip(self.paths, self.columns)
        ]
        return df.select(*dim_cols, fact.alias(FACT_VALUE), *extra_cols)


def _first_text(parent: ElementTree.Element, tag: str) -> str:
    element = parent.find(f".//{{*}}{tag}")
    if element is None:
        raise DefinitionError(f"missing <{tag}> element")
    return "".join(element.itertext())
