"""Stratified sampling that retains all rows of small cells, and cuboid estimation from samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from cubeloom.functions.numbers import finite_or_null
from cubeloom.operators.cuboid import cuboid
from cubeloom.operators.joins import skew_aware_join
from cubeloom.plans.measures import row_count, total
from cubeloom.workspace import checkpoint


def stratified_sample(
    df: DataFrame,
    row_id: str,
    dimensions: Sequence[str],
    base_rate: float,
    rows_per_cell: int,
    seed: int = 0,
) -> DataFrame:
    """Sample each cell at ``base_rate``, or higher if needed to yield about ``rows_per_cell`` rows.

    Adds ``cell_rows`` and ``rate``. Rows are selected by a hash of ``row_id``, so the sample is
    deterministic regardless of row order or task retries.
    """
    target_rate = greatest(
        lit(float(base_rate)), lit(float(rows_per_cell)) / col("cell_rows")
    )
    cells = cuboid(df, dimensions, [row_count("cell_rows")])
    rates = checkpoint(cells.withColumn("rate", least(target_rate, lit(1.0))))
    joined = skew_aware_join(df, rates, dimensions, spread_by=[row_id])
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), row_id), 11) / float(2**53)
    return joined.where(uniform_draw < col("rate"))


def estimate_cuboid(
    sample: DataFrame, dimensions: Sequence[Column | str], fact: str
) -> DataFrame:
    """Return each cell's ``sample_count`` and unbiased ``estimate`` of the sum of finite facts."""
    weighted = finite_or_null(col(fact)) / col("rate")
    return cuboid(
        sample, dimensions, [row_count("sample_count"), total("estimate", weighted)]
    )
