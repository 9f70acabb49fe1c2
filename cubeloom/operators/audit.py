"""Data quality checks for cuboids: duplicate imports and stale stored cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, try_divide, when

from cubeloom.functions.predicates import any_of
from cubeloom.operators.cuboid import cuboid
from cubeloom.operators.joins import join_cells
from cubeloom.plans.measures import row_count, total


def build_deduplicated_cuboid(
    rows: DataFrame, key_cols: Sequence[str], dimensions: Sequence[str], fact: str
) -> DataFrame:
    """Build a cuboid from rows deduplicated on ``key_cols``, the dimensions and the fact.

    Returns ``row_count`` and ``total``, with the amounts that duplicates would have added as
    ``extra_rows`` and ``extra_total``. Rows are compared by value, not by hash.
    """
    dedup_cols = list(dict.fromkeys([*key_cols, *dimensions, fact]))
    deduplicated = cuboid(rows, dedup_cols, [row_count("_copies")])
    duplicate_count = col("_copies") - 1
    measures = [
        row_count("row_count"),
        total("total", fact),
        total("extra_rows", duplicate_count),
        total("extra_total", duplicate_count * col(fact)),
    ]
    return cuboid(deduplicated, dimensions, measures)


def find_mismatched_cells(
    stored: DataFrame,
    source: DataFrame,
    dimensions: Sequence[str],
    tolerance: float = 0.0,
) -> DataFrame:
    """Return cells that differ between two cuboids, with ``stored_*`` and ``source_*`` measures.

    ``problem`` is ``missing`` if the cell is only in ``source``, ``orphan`` if it is only in
    ``stored``, and ``differs`` otherwise. Use a relative ``tolerance`` for floating-point sums.
    """
    measure_cols = stored.drop(*dimensions).columns

    def pack_measures(cells: DataFrame, side: str) -> DataFrame:
        return cells.select(*dimensions, struct(*measure_cols).alias(f"_{side}"))

    def differs(measure: str) -> Column:
        actual = col("_stored")[measure]
        expected = col("_source")[measure]
        unequal = ~actual.eqNullSafe(expected)
        if not tolerance:
            return unequal
        rel_diff = try_divide(
            F.abs(actual - expected), greatest(F.abs(actual), F.abs(expected))
        )
        return unequal & (rel_diff.isNull() | (rel_diff > tolerance))

    problem = (
        when(col("_stored").isNull(), "missing")
        .when(col("_source").isNull(), "orphan")
        .when(any_of(*map(differs, measure_cols)), "differs")
    )
    report_cols = [
        col(f"_{side}")[measure].alias(f"{side}_{measure}")
        for side in ("stored", "source")
        for measure in measure_cols
    ]
    joined = join_cells(
        pack_measures(stored, "stored"),
        pack_measures(source, "source"),
        dimensions,
        "full",
    )
    report = joined.select(*dimensions, problem.alias("problem"), *report_cols)
    return report.where(col("problem").isNotNull())
