"""The cuboid lattice, with each cuboid identified by a bitmask of its rolled-up dimensions.

A cuboid ID has one bit per dimension, set if that dimension is rolled up. The first dimension is
the most significant bit. The ID equals Spark's ``grouping_id`` and is stored in the ``rolled_up``
column, which distinguishes a subtotal from a cell whose dimension value is null.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import col

from cubeloom.errors import DefinitionError

ROLLED_UP = "rolled_up"

_MAX_DIMENSIONS = 31


class Lattice:
    """All subsets of a list of dimensions."""

    def __init__(self, dimensions: Sequence[str]):
        if len(dimensions) > _MAX_DIMENSIONS:
            raise DefinitionError(f"a cube has at most {_MAX_DIMENSIONS} dimensions")
        self.dimensions = list(dimensions)
        self.cuboids = range(1 << len(self.dimensions))
        self.apex = self.cuboids[-1]

    def bit(self, dimension: str) -> int:
        """Return the bit that is set in a cuboid ID when ``dimension`` is rolled up."""
        if dimension not in self.dimensions:
            raise DefinitionError(
                f"{dimension!r} is not among the dimensions {self.dimensions}"
            )
        return 1 << (len(self.dimensions) - 1 - self.dimensions.index(dimension))

    def bits(self, dimensions: Iterable[str]) -> int:
        """Return the ID of the cuboid that rolls up exactly ``dimensions``."""
        return sum(map(self.bit, set(dimensions)))

    def number(self, grouping_set: Iterable[str]) -> int:
        """Return the ID of the cuboid that groups by exactly ``grouping_set``."""
        return self.apex - self.bits(grouping_set)

    def kept(self, cuboid_id: int) -> list[str]:
        """Return the dimensions that a cuboid groups by, in order."""
        return [name for name in self.dimensions if not cuboid_id & self.bit(name)]

    def keeps(self, dimension: str) -> Column:
        """Build a predicate on ``rolled_up`` that matches cells grouped by ``dimension``."""
        return col(ROLLED_UP).bitwiseAND(self.bit(dimension)) == 0

    def up_to(self, max_dimensions: int) -> list[list[str]]:
        """Return every grouping set with at most ``max_dimensions`` dimensions."""
        sizes = range(max_dimensions, -1, -1)
        return [
            list(subset)
            for size in sizes
            for subset in combinations(self.dimensions, size)
        ]

    def answered_by(self, cuboid_id: int) -> list[int]:
        """Return the IDs of the cuboids that can be computed from this one, including itself."""
        return [
            other_id for other_id in self.cuboids if other_id & cuboid_id == cuboid_id
        ]
