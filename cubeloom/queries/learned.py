"""Queries that use models to derive dimensions, impute missing values and forecast cells."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, log, pi, struct, trunc, when

from cubeloom.functions.dates import parse_date_text
from cubeloom.models import classes, facts, members
from cubeloom.models.forecast import forecast_counts
from cubeloom.models.holdout import held_out
from cubeloom.operators.calendar import MonthRange
from cubeloom.operators.cuboid import cuboid
from cubeloom.plans.measures import row_count, total
from cubeloom.queries.tables import read_sales, read_shapes, shape_measures
from cubeloom.sources.folder import Folder
from cubeloom.workspace import checkpoint, new_scratch_path

_PRICE_INPUTS = ("state", "city", "type", "beds", "baths", "sq__ft", "sale_date")
_PRICE_EFFECTS = (
    facts.Effect(["type", "beds_if_no_size"], covariate="log_size"),
    facts.Effect(["sale_quarter"]),
    facts.Effect(["state", "city"]),
)


def learn_shape_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shapes into five classes and write the model and the resulting cuboid."""
    features = {
        "log_area": log("area"),
        "log_elongation": log("features.elongation"),
        "intensity": col("features.intensity"),
    }
    shapes = read_shapes(spark, data_dir).withColumns(features)
    model = classes.Classes.learn(shapes, list(features), count=5)
    model.store(_create_scratch_folder(spark, "classes"))
    clustered = shapes.withColumn("shape_class", model.nearest())
    _create_scratch_folder(spark, "cells").create(
        cuboid(clustered, ["shape_class", "color"], shape_measures())
    )
    is_usable = classes.has_finite_features(list(features)).alias("usable")
    return clustered.select("result_id", is_usable, "shape_class")


def impute_missing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices and write the holdout error and the resulting price cuboid."""
    log_size = log("sq__ft")
    model_inputs = {
        "log_size": log_size,
        "beds_if_no_size": when(log_size.isNull(), struct("beds")),
        "sale_quarter": trunc(parse_date_text(col("sale_date")), "quarter"),
        "held_out": held_out(_PRICE_INPUTS),
    }
    sales = read_sales(spark, data_dir).withColumns(model_inputs)
    sales = sales.select("sale_id", "state", "city", "type", "price", *model_inputs)
    predictions = facts.with_predicted_fact(
        sales, "predicted_price", "sale_id", "price", _PRICE_EFFECTS, col("held_out")
    )
    imputed = predictions.select(
        "sale_id", "city", "type", "held_out", *_imputation_columns("price")
    )

    error = facts.relative_error(imputed.where("held_out"), "price", "predicted_price")
    _create_scratch_folder(spark, "held-out-error").create(error)
    measures = [
        row_count("sale_count"),
        total("total", "filled_price"),
        total("imputed_total", when(col("imputed"), col("filled_price"))),
    ]
    _create_scratch_folder(spark, "cells").create(
        cuboid(imputed, ["city", "type"], measures)
    )
    return imputed.select("sale_id", "imputed", "predicted_price", "filled_price")


def predict_missing_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing colors and write the holdout accuracy and the resulting cuboid."""
    ellipse_area = col("w").cast("double") * col("h") * pi() / 4
    features = {
        "log_area": coalesce(log("area"), log(F.abs(ellipse_area))),
        "log_stretch": log(col("features.elongation") - 1),
        "intensity": col("features.intensity"),
    }
    shapes = read_shapes(spark, data_dir).withColumns(features)
    shapes = shapes.withColumn("held_out", held_out(list(features)))
    profiles = members.fit_member_profiles(
        shapes, "color", list(features), col("held_out")
    )
    predictions = members.with_predicted_member(
        shapes, "predicted_color", profiles, list(features)
    )
    imputed = checkpoint(
        predictions.select(
            "result_id", "h", "y", "held_out", *_imputation_columns("color")
        )
    )

    accuracy = members.accuracy(imputed.where("held_out"), "color", "predicted_color")
    _create_scratch_folder(spark, "held-out-accuracy").create(accuracy)
    _create_scratch_folder(spark, "cells").create(
        cuboid(imputed, ["filled_color", "h"], shape_measures())
    )
    return imputed.select("result_id", "imputed", "predicted_color", "filled_color")


def forecast_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly sale counts by city and type for July-December 2024."""
    forecasts = forecast_counts(
        read_sales(spark, data_dir),
        dimensions=["city", "type"],
        day=parse_date_text(col("sale_date")),
        history=MonthRange(datetime.date(2022, 1, 1), 30),
        horizon=6,
    )
    return forecasts.withColumnRenamed("month", "sale_month")


def _imputation_columns(column_name: str) -> list[Column]:
    """Return columns for the observed value, prediction, imputed flag and coalesced value."""
    observed = col(column_name)
    predicted = col(f"predicted_{column_name}")
    filled = coalesce(observed, predicted).alias(f"filled_{column_name}")
    return [observed, predicted, observed.isNull().alias("imputed"), filled]


def _create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    return Folder(spark, new_scratch_path(spark, purpose))
