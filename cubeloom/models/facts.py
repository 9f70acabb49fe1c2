"""Impute a positive fact from other columns using a multiplicative model of per-cell effects."""

from collections.abc import Sequence
from dataclasses import dataclass
from sys import float_info

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
    when,
)

from cubeloom.functions.numbers import finite_or_null, zero_if_null
from cubeloom.operators.joins import skew_aware_join
from cubeloom.workspace import checkpoint

# A row whose log residual is this far from its cell's median gets a weight of 0.25.
HALF_WIDTH = 1.5
# With fewer rows than this, a cell's median may itself be a placeholder value.
MIN_ROWS_FOR_MEDIAN = 3
# Shrinkage: each cell is fitted as if it had this many extra rows with no effect.
DAMPING = 1.0


@dataclass(frozen=True)
class Effect:
    """A multiplier per cell of ``dimensions``, optionally log-linear in a ``covariate``."""

    dimensions: Sequence[str]
    covariate: str | None = None


def with_predicted_fact(
    df: DataFrame,
    output_col: str,
    row_id: str,
    fact: str,
    effects: Sequence[Effect],
    held_out: Column,
) -> DataFrame:
    """Add a finite, positive prediction of ``fact``, trained on the rows not ``held_out``.

    Starting from the global median, each effect is fitted to the residuals of the previous ones.
    An effect is one cuboid of residuals and stays distributed regardless of its cardinality. All
    positive facts are used for training; nominal and placeholder values are downweighted because
    they are far from their cell's median.
    """
    target = when(~held_out & (col(fact) > 0), finite_or_null(log(fact)))
    median = df.agg(_rounded_median(target)).first()[0]
    fitted = df.withColumns({"_target": target, "_fit": lit(median or 0.0)})
    for effect in effects:
        x = lit(0.0) if effect.covariate is None else zero_if_null(effect.covariate)
        coefficients = _fit_effect(
            fitted.where(isnotnull("_target")), effect, x, row_id
        )
        joined = skew_aware_join(
            fitted, checkpoint(coefficients), effect.dimensions, [row_id], how="left"
        )
        adjustment = zero_if_null(col("_level") + col("_slope") * (x - col("_centre")))
        fitted = joined.withColumn("_fit", col("_fit") + adjustment).select(
            *fitted.columns
        )
        fitted = checkpoint(fitted)
    clamped = least(greatest(exp("_fit"), lit(float_info.min)), lit(float_info.max))
    return fitted.select(*df.columns, clamped.alias(output_col))


def relative_error(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return the count (``rows``) and ``median_relative_error`` of rows with a positive fact."""
    error = F.abs(col(predicted) - col(actual)) / col(actual)
    return df.where(col(actual) > 0).agg(
        count("*").alias("rows"),
        percentile_approx(error, 0.5).alias("median_relative_error"),
    )


def _rounded_median(value: Column) -> Column:
    """Return the approximate median, rounded to suppress noise from the sketch merge order."""
    return F.round(percentile_approx(value, 0.5, 1000), 1)


def _fit_effect(
    train_df: DataFrame, effect: Effect, x: Column, row_id: str
) -> DataFrame:
    """Fit each cell's residuals by linear least squares, weighted by closeness to their median."""
    residual = col("_target") - col("_fit")
    median = when(
        count("*") >= MIN_ROWS_FOR_MEDIAN, _rounded_median(residual)
    ).otherwise(0.0)
    medians = checkpoint(
        train_df.groupBy(*effect.dimensions).agg(median.alias("_median"))
    )
    weight = F.pow(1 + F.pow((residual - col("_median")) / HALF_WIDTH, 2), -2)
    weighted = skew_aware_join(
        train_df, medians, effect.dimensions, [row_id]
    ).withColumn("_weight", weight)

    def weighted_sum(value: Column) -> Column:
        return F.sum(col("_weight") * value)

    x_mean = weighted_sum(x) / F.sum("_weight")
    sum_squares = weighted_sum(x * x) - x_mean * weighted_sum(x)
    return weighted.groupBy(*effect.dimensions).agg(
        (weighted_sum(residual) / (F.sum("_weight") + DAMPING)).alias("_level"),
        (
            (weighted_sum(x * residual) - x_mean * weighted_sum(residual))
            / (sum_squares + DAMPING)
        ).alias("_slope"),
        x_mean.alias("_centre"),
    )
