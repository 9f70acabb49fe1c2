"""Build cubes from a fact table and its lookup tables in a star or snowflake schema."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cubeloom.jobs.stored_cubes import StoredCube


@dataclass(frozen=True)
class Lookup:
    """A dimension table joined on ``foreign_key == key``. Non-null ``key`` values must be unique.

    ``dimensions`` maps names to column expressions, and ``further`` lists the nested lookups of a
    snowflake schema.
    """

    table: DataFrame
    foreign_key: str
    key: str
    dimensions: Mapping[str, Column] = field(default_factory=dict)
    further: Sequence["Lookup"] = ()

    def names(self) -> list[str]:
        """Return the dimension names of this table and all nested lookups."""
        return [
            *self.dimensions,
            *[name for child in self.further for name in child.names()],
        ]


def join_dimensions(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left join the lookups' dimensions onto ``df``; null or unmatched keys give null dimensions.

    Each snowflake branch is denormalized first, so ``df`` is joined once per branch, to only its
    join key and dimensions. Spark broadcasts a branch that it measures as small, and otherwise
    splits skewed partitions.
    """
    for lookup in lookups:
        dim_df = join_dimensions(lookup.table, lookup.further).withColumns(
            dict(lookup.dimensions)
        )
        dim_df = dim_df.select(col(lookup.key).alias("_key"), *lookup.names())
        df = df.join(dim_df, col(lookup.foreign_key) == col("_key"), "left").drop(
            "_key"
        )
    return df


def build_star_cube(
    facts: DataFrame,
    lookups: Sequence[Lookup],
    target: StoredCube,
    cuboids: Iterable[Sequence[str]] | None = None,
) -> DataFrame:
    """Materialize ``cuboids`` (all by default) over every fact row and return their cells."""
    target.build(join_dimensions(facts, lookups), cuboids)
    return target.read()
