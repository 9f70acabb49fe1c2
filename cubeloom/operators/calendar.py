"""Monthly time series and period-over-period comparisons for cube cells."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from cubeloom.functions.dates import months_since
from cubeloom.functions.evaluation import with_column_no_inline
from cubeloom.functions.numbers import zero_if_null
from cubeloom.operators.cuboid import cuboid
from cubeloom.plans.measures import Measure


@dataclass(frozen=True)
class MonthRange:
    """A range of ``count`` calendar months, indexed from 0 at the month containing ``first``."""

    first: datetime.date
    count: int

    def start_of(self, month_index: Column) -> Column:
        """Return the first day of the month at ``month_index``."""
        return add_months(lit(self.first.replace(day=1)), month_index)


def build_monthly_series(
    rows: DataFrame,
    dimensions: Sequence[str],
    day: Column,
    months: MonthRange,
    measure: Measure,
) -> DataFrame:
    """Build a zero-filled monthly ``series`` of the measure per cell with rows in ``months``."""
    with_month = with_column_no_inline(rows, "_month", months_since(months.first, day))
    in_range = with_month.where(col("_month").between(0, months.count - 1))
    monthly = cuboid(in_range, [*dimensions, "_month"], [measure])
    by_month = map_from_entries(collect_list(struct("_month", measure.name)))
    series = transform(
        sequence(lit(0), lit(months.count - 1)),
        lambda month: zero_if_null(try_element_at("_by_month", month)),
    )
    month_maps = monthly.groupBy(*dimensions).agg(by_month.alias("_by_month"))
    return month_maps.select(*dimensions, series.alias("series"))


def compare_periods(
    rows: DataFrame,
    dimensions: Sequence[str],
    day: Column,
    months: MonthRange,
    measure: Measure,
) -> DataFrame:
    """Return an additive measure per cell and ``month``, gap-filled and with period comparisons.

    ``previous_month`` and ``previous_year`` are null if they fall before the start of the series.
    ``year_to_date`` accumulates from January, or from the first month of the series if later.
    """
    cells = build_monthly_series(rows, dimensions, day, months, measure)
    month = col("_month")
    since_january = (month + (months.first.month - 1)) % 12
    ytd_values = [
        when(since_january >= lag, get("series", month - lag)) for lag in range(12)
    ]
    return cells.select("*", posexplode("series").alias("_month", measure.name)).select(
        *dimensions,
        months.start_of(month).alias("month"),
        measure.name,
        get("series", month - 1).alias("previous_month"),
        get("series", month - 12).alias("previous_year"),
        sum(map(zero_if_null, ytd_values)).alias("year_to_date"),
    )
