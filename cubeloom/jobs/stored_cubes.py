"""Build stored cubes, select which cuboids to materialize and answer queries from them."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cubeloom.errors import ConditionError, DefinitionError
from cubeloom.operators.cube import roll_up
from cubeloom.operators.cuboid import cuboid, merge_cells
from cubeloom.plans.conditions import Condition, build_row_predicate
from cubeloom.plans.lattice import ROLLED_UP, Lattice
from cubeloom.plans.measures import Measure
from cubeloom.sources.literal import create_local_dataframe, create_empty_dataframe
from cubeloom.sources.versioned import VersionedTable
from cubeloom.workspace import checkpoint


class CuboidSelection(NamedTuple):
    """One step in the greedy selection of cuboids to materialize."""

    step: int
    rolled_up: int
    cells: int
    benefit: int
    total_cost: int


class StoredCube:
    """A fully or partially materialized cube, with one partition per cuboid."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dimensions: Sequence[str],
        measures: Sequence[Measure],
    ):
        self.dimensions = list(dimensions)
        self.measures = list(measures)
        self.table = VersionedTable(spark, path, partition=col(ROLLED_UP))
        self._lattice = Lattice(dimensions)
        if self.table.notes.get("dimensions", self.dimensions) != self.dimensions:
            raise DefinitionError(
                f"{path} is a cube of {self.table.notes['dimensions']}"
            )

    @property
    def cuboids(self) -> list[list[str]]:
        """The dimensions of each stored cuboid."""
        return [*map(self._lattice.kept, self.table.notes.get("cuboids", ()))]

    def build(
        self, df: DataFrame, cuboids: Iterable[Sequence[str]] | None = None
    ) -> None:
        """Materialize ``cuboids`` (all by default) from ``df``, overwriting any existing ones."""
        self._store(cuboid(df, self.dimensions, self.measures), cuboids)

    def add_rows(self, df: DataFrame, **notes) -> None:
        """Merge new rows into all stored cuboids in one commit; a new cube gets every cuboid."""
        base = cuboid(df, self.dimensions, self.measures)
        if not self.table.exists():
            self._store(base, None, **notes)
            return
        new_cells = roll_up(base, self.dimensions, self.measures, self.cuboids)
        combined = self.read().unionByName(new_cells)
        self.table.replace(
            merge_cells(combined, [ROLLED_UP, *self.dimensions], self.measures), **notes
        )

    def build_most_useful(self, df: DataFrame, count: int) -> DataFrame:
        """Materialize the base cuboid and up to ``count`` more; return the selection steps."""
        base = checkpoint(cuboid(df, self.dimensions, self.measures))
        sizes = roll_up(base, self.dimensions, self.measures).groupBy(ROLLED_UP).count()
        steps = choose_cuboids(
            self._lattice, dict(sizes.take(len(self._lattice.cuboids))), count
        )
        self._store(
            base, [self.dimensions, *[self._lattice.kept(x.rolled_up) for x in steps]]
        )
        schema = (
            "step int, rolled_up int, cells bigint, benefit bigint, total_cost bigint"
        )
        return create_local_dataframe(df.sparkSession, steps, schema)

    def read(self, cuboid_dims: Sequence[str] | None = None) -> DataFrame:
        """Read all stored cells, or only the partition of the cuboid grouped by ``cuboid_dims``."""
        if cuboid_dims is None:
            return self.table.read()
        if set(cuboid_dims) not in map(set, self.cuboids):
            raise DefinitionError(f"the cuboid of {list(cuboid_dims)} is not stored")
        cells = self.table.read(self._partition(cuboid_dims))
        return cells.select(*cuboid_dims, *[m.name for m in self.measures])

    def answer(
        self, group_by: Sequence[str], where: Condition | Column | str | None = None
    ) -> DataFrame:
        """Answer a query from the smallest stored cuboid that has every field it references.

        Raises an error if no stored cuboid covers the query.
        """
        predicate = build_row_predicate(where, self.table.schema)
        candidates = []
        for dims in sorted(self.cuboids, key=len):
            has_coarser = any(set(other) <= set(dims) for other in candidates)
            if (
                not has_coarser
                and set(group_by) <= set(dims)
                and self._resolves(where, dims)
            ):
                candidates.append(dims)
        if not candidates:
            raise DefinitionError(
                "no stored cuboid has all the fields that the question uses"
            )
        smallest = min(
            candidates, key=lambda dims: self.table.size(self._partition(dims))
        )
        return merge_cells(
            self.read(smallest).where(predicate), group_by, self.measures
        )

    def _store(
        self, base: DataFrame, cuboids: Iterable[Sequence[str]] | None, **notes
    ) -> None:
        cuboids = None if cuboids is None else list(cuboids)
        cuboid_ids = (
            self._lattice.cuboids
            if cuboids is None
            else map(self._lattice.number, cuboids)
        )
        cells = roll_up(base, self.dimensions, self.measures, cuboids)
        layout = {"dimensions": self.dimensions, "cuboids": sorted(set(cuboid_ids))}
        self.table.start_over(cells, **layout, **notes)

    def _partition(self, cuboid_dims: Sequence[str]) -> list[str]:
        return [str(self._lattice.number(cuboid_dims))]

    def _resolves(
        self, where: Condition | Column | str | None, cuboid_dims: Sequence[str]
    ) -> bool:
        cells = create_empty_dataframe(self.table.spark, self.table.schema).select(
            *cuboid_dims
        )
        try:
            cells.select(build_row_predicate(where, cells.schema))
        except (AnalysisException, ConditionError):
            return False
        return True


def choose_cuboids(
    lattice: Lattice, sizes: Mapping[int, int], count: int
) -> list[CuboidSelection]:
    """Select the base cuboid, then up to ``count`` more that most reduce the total query cost.

    A cuboid's query cost is the cell count of the smallest stored cuboid it can be derived from.
    This is the greedy algorithm of Harinarayan et al. (1996); ties go to the lowest cuboid ID.
    """
    if not sizes:
        return []
    costs = dict.fromkeys(lattice.cuboids, sizes[0])

    def compute_benefit(candidate: int) -> int:
        return sum(
            max(0, costs[x] - sizes[candidate]) for x in lattice.answered_by(candidate)
        )

    steps = [CuboidSelection(0, 0, sizes[0], 0, sum(costs.values()))]
    while len(steps) <= count:
        best = max(lattice.cuboids, key=compute_benefit)
        if not (benefit := compute_benefit(best)):
            break
        costs.update({x: min(costs[x], sizes[best]) for x in lattice.answered_by(best)})
        steps.append(
            CuboidSelection(len(steps), best, sizes[best], benefit, sum(costs.values()))
        )
    return steps
