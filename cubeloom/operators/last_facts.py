"""Last-value aggregations, where a unique ordering column determines each cell's last fact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lag,
    lead,
    max_by,
    row_number,
    when,
)

from cubeloom.functions.dates import month_start
from cubeloom.functions.numbers import zero_if_null
from cubeloom.operators.cuboid import cuboid
from cubeloom.operators.joins import join_cells, skew_aware_join
from cubeloom.plans.definition import FACT_VALUE
from cubeloom.plans.measures import last_fact, maximum, total, value_count
from cubeloom.workspace import checkpoint


def get_last_facts(
    df: DataFrame, dimensions: Sequence[str], fact: Column | str, order_by: Column | str
) -> DataFrame:
    """Return each cell's ``last_id`` and that row's ``fact_value``, or 0 if the fact is null."""
    return cuboid(df, dimensions, last_fact(FACT_VALUE, fact, order_by))


def summarize_overwritten_facts(
    df: DataFrame, dimensions: Sequence[str], fact: str, order_by: str
) -> DataFrame:
    """Return the ``get_last_facts`` result with the count and sum of the overwritten facts.

    Overwritten facts are summed in a second pass. Subtracting the last fact from the cell's sum
    would lose them whenever it is NaN, infinite or much larger than they are.
    """
    latest = checkpoint(cuboid(df, dimensions, [maximum("_newest", order_by)]))
    joined = skew_aware_join(df, latest, dimensions, spread_by=[order_by])
    is_overwritten = col(order_by) < col("_newest")
    measures = [
        *last_fact(FACT_VALUE, fact, order_by),
        value_count("overwritten", when(is_overwritten, True)),
        total("overwritten_total", when(is_overwritten, col(fact))),
    ]
    return cuboid(joined, dimensions, measures)


def sum_last_facts_by_month(
    df: DataFrame, dimensions: Sequence[str], fact: str, order_by: str, arrival_col: str
) -> DataFrame:
    """Return the number of ``cells`` and the ``total`` of their last facts at each ``month`` end.

    Monthly deltas are computed per cell and then summed cumulatively. Both windows hold at most
    one row per calendar month.
    """
    month = month_start(col(arrival_col)).alias("month")
    monthly = get_last_facts(df, [*dimensions, month], fact, order_by)
    cell_window = Window.partitionBy(*dimensions).orderBy("month")
    snapshots = monthly.withColumn(
        "_held", max_by(FACT_VALUE, "last_id").over(cell_window)
    )
    deltas = (
        snapshots.withColumn("_before", lag("_held").over(cell_window))
        .groupBy("month")
        .agg(
            count_if(col("_before").isNull()).alias("cells"),
            (F.sum("_held") - F.sum(zero_if_null("_before"))).alias("total"),
        )
    )
    month_window = Window.orderBy("month")
    return deltas.withColumns(
        {name: F.sum(name).over(month_window) for name in ("cells", "total")}
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, count: int = 1
) -> DataFrame:
    """Return the latest ``count`` rows per key by ``order_by``, with a 1-based ``recency`` rank.

    Spark applies the limit in every task before the shuffle, so hot keys do not cause skew.
    """
    recency = row_number().over(Window.partitionBy(*keys).orderBy(desc(order_by)))
    return df.withColumn("recency", recency).where(col("recency") <= count)


def get_latest_with_previous_value(
    df: DataFrame, keys: Sequence[str], value_col: str, order_by: str
) -> DataFrame:
    """Return each key's latest row, with the count of ``older`` rows and the ``previous_value``."""
    window = Window.partitionBy(*keys).orderBy(desc(order_by))
    latest = (
        get_latest_rows(df, keys, order_by, count=2)
        .withColumn("previous_value", lead(value_col).over(window))
        .where(col("recency") == 1)
    )
    older_counts = df.groupBy(*keys).agg((F.count("*") - 1).alias("older"))
    return join_cells(latest, older_counts, keys).select(
        *df.columns, "older", "previous_value"
    )
