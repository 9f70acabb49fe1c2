"""Top-down forecasting of monthly row counts per cell."""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count_if, get, lit, posexplode

from cubeloom.operators.calendar import MonthRange, build_monthly_series
from cubeloom.plans.measures import row_count
from cubeloom.workspace import checkpoint


def forecast_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    day: Column,
    history: MonthRange,
    horizon: int,
) -> DataFrame:
    """Forecast the ``horizon`` months after ``history`` for each cell with rows in that period.

    Most cells are too sparse to show seasonality or trend, so both are estimated from the overall
    totals and allocated by each cell's historical share. Returns ``month`` and ``forecast``, plus
    ``actual`` and ``year_before`` for comparison.
    """
    months = MonthRange(history.first, history.count + horizon)
    history_len = history.count
    series = build_monthly_series(df, dimensions, day, months, row_count("_rows"))
    history_total = aggregate(
        F.slice("series", 1, history_len), lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    cells = checkpoint(
        series.withColumn("_past", history_total).where(col("_past") > 0)
    )
    num_singletons, *totals = cells.agg(
        count_if(col("_past") == 1),
        *[F.sum(get("series", i)) for i in range(history_len)],
    ).first()
    totals = [value or 0 for value in totals]

    # Good-Turing estimate: reserve about the singletons' share for unseen cells (Good, 1953).
    total_rows = max(sum(totals), 1)
    share_per_row = (1 - num_singletons / (total_rows + 1)) / total_rows
    rates = [value * share_per_row for value in forecast_seasonal(totals, horizon)]
    month = col("_ahead") + history_len
    return cells.select("*", posexplode(lit(rates)).alias("_ahead", "_rate")).select(
        *dimensions,
        months.start_of(month).alias("month"),
        (col("_past") * col("_rate")).alias("forecast"),
        get("series", month).alias("actual"),
        get("series", month - 12).alias("year_before"),
    )


def forecast_seasonal(totals: Sequence[float], horizon: int) -> list[float]:
    """Forecast each month as the growth-adjusted mean of the same month in previous years."""
    totals = totals[next((i for i, value in enumerate(totals) if value), 0) :]
    earlier_total = sum(totals[:-12])
    later_total = sum(totals[12:])
    yoy_growth = later_total / earlier_total if earlier_total else 1.0
    forecasts = []
    for month in range(len(totals), len(totals) + horizon):
        same_months = range(month % 12, len(totals), 12)
        adjusted = [totals[i] * yoy_growth ** ((month - i) // 12) for i in same_months]
        forecasts.append(fmean(adjusted or totals))
    return forecasts
