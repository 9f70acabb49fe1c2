"""Partition a cube so that most cells are aggregated within a task and never shuffled.

Nearly all cells of a sparse cube group by a high-cardinality dimension, called an *anchor*. Once
the base cells are partitioned by an anchor, each coarser cell that groups by it can be computed
in one task. Skewed values are excluded from this repartitioning. The remaining *unanchored* cells
group by no anchor, or have only skewed anchor values. They can be large, but there are few of them.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from cubeloom.functions.predicates import all_of
from cubeloom.operators.cube import roll_up
from cubeloom.plans.lattice import ROLLED_UP, Lattice
from cubeloom.plans.measures import row_count
from cubeloom.workspace import checkpoint

_MIN_ANCHOR_CARDINALITY = 100
_TASKS_PER_PARTITION = 2
_MIN_COPIES_PER_TASK = 1 << 15
_MAX_COPIES_PER_TASK = 1 << 20


class Anchor(NamedTuple):
    """A dimension, a predicate for its skewed values, and the partition count for the rest."""

    name: str
    is_crowded: Column
    tasks: int


def count_values(cells: DataFrame, lattice: Lattice) -> DataFrame:
    """Count base cells, as ``_cells``, for every cuboid with at most one dimension."""
    unit_counts = cells.withColumn("_cells", lit(1))
    return checkpoint(
        roll_up(
            unit_counts, lattice.dimensions, [row_count("_cells")], lattice.up_to(1)
        )
    )


def find_anchors(value_counts: DataFrame, lattice: Lattice) -> list[Anchor]:
    """Select anchors from the output of ``count_values``, by descending non-skewed cardinality.

    A value is skewed if it would fill more than half a task, so a dimension has at most four per
    shuffle partition regardless of input size. Skewed values are identified by hash; a collision
    only causes an extra value to be treated as skewed.
    """
    shuffle_partitions = int(
        value_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    target_tasks = _TASKS_PER_PARTITION * shuffle_partitions
    total_cells = value_counts.agg(F.max("_cells")).first()[0] or 0
    is_skewed = col("_cells") > total_cells // (2 * target_tasks)
    summary = value_counts.groupBy(ROLLED_UP).agg(
        count_if(~is_skewed),
        F.sum(when(~is_skewed, col("_cells"))),
        collect_list(when(is_skewed, _value_hash(*lattice.dimensions))),
    )
    by_cardinality = sorted(summary.collect(), key=lambda row: (-row[1], row[0]))
    fan_out = len(lattice.cuboids) // 2
    return [
        Anchor(
            name,
            _value_hash(name).isin(hashes),
            _estimate_partition_count(num_cells * fan_out, target_tasks),
        )
        for cuboid_id, cardinality, num_cells, hashes in by_cardinality
        for name in lattice.kept(cuboid_id)
        if cardinality >= _MIN_ANCHOR_CARDINALITY
    ]


def expand_cells_by_anchor(
    cells: DataFrame,
    lattice: Lattice,
    anchors: Sequence[Anchor],
    derived: Mapping[str, Column] | None = None,
) -> Iterator[DataFrame]:
    """For each anchor, yield the base ``cells`` replicated into the cube cells assigned to it.

    A cell is assigned to the first anchor it groups by with a non-skewed value. All its input rows
    are in one partition, so aggregating them needs no shuffle. ``derived`` columns are computed
    from the base cells after repartitioning.
    """
    is_unassigned = lit(True)
    derived_cols = [column.alias(name) for name, column in (derived or {}).items()]
    for anchor in anchors:
        cuboid_ids = [
            cuboid_id
            for cuboid_id in lattice.cuboids
            if anchor.name in lattice.kept(cuboid_id)
        ]
        other_dims = [name for name in lattice.dimensions if name != anchor.name]
        yield (
            cells.where(~anchor.is_crowded)
            .repartition(anchor.tasks, anchor.name)
            .select("*", *derived_cols)
            .withColumn(ROLLED_UP, explode(lit(cuboid_ids)))
            .where(is_unassigned)
            .withColumns(
                {name: when(lattice.keeps(name), col(name)) for name in other_dims}
            )
        )
        is_unassigned &= ~lattice.keeps(anchor.name) | anchor.is_crowded


def build_unanchored_cells(
    cells: DataFrame,
    lattice: Lattice,
    anchors: Sequence[Anchor],
    build_cube: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the cells of ``build_cube(cells)`` that are not assigned to any anchor.

    Each anchor's non-skewed values are first replaced with null to keep that cube small. Skewed
    values are temporarily wrapped in a struct, so a skewed null stays distinct from those nulls.
    """
    masked = {
        anchor.name: when(anchor.is_crowded, struct(anchor.name)) for anchor in anchors
    }
    is_unanchored = all_of(
        *[~lattice.keeps(name) | col(name).isNotNull() for name in masked]
    )
    unanchored = build_cube(cells.withColumns(masked)).where(is_unanchored)
    return unanchored.withColumns({name: col(name)[name] for name in masked})


def _value_hash(*names: str) -> Column:
    """Hash the given columns. Nulls are skipped, so rolled-up dimensions do not affect the hash."""
    return xxhash64(lit(0), *names)


def _estimate_partition_count(num_rows: int, target_tasks: int) -> int:
    """Estimate partitions from the exploded row count, which Spark cannot infer from input size."""
    per_task = min(
        max(num_rows // target_tasks + 1, _MIN_COPIES_PER_TASK), _MAX_COPIES_PER_TASK
    )
    return math.ceil(num_rows / per_task)
