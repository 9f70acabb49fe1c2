"""Test that the models outperform simple baselines and handle unusable input rows."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, date_add, lit, log, rand, when, year

from cubeloom.models import facts, members
from cubeloom.models.classes import Classes
from cubeloom.models.forecast import forecast_seasonal, forecast_counts
from cubeloom.models.holdout import held_out
from cubeloom.operators.calendar import MonthRange
from cubeloom.queries import learned
from cubeloom.queries.shared_sql import DATED_SALES_SQL
from cubeloom.sources.folder import Folder
from cubeloom.sources.literal import create_local_dataframe
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql


def join_with_source(result_df, sql, data_dir, join_key) -> pd.DataFrame:
    """Join a per-row result to its source, asserting that each source row appears exactly once."""
    source_pdf = run_sql(sql, data_dir).to_arrow_table().to_pandas()
    result_pdf = result_df.toArrow().to_pandas()
    assert sorted(result_pdf[join_key]) == sorted(source_pdf[join_key])
    return source_pdf.merge(result_pdf, on=join_key)


def classed_shapes(spark, data_dir):
    sql = """
        SELECT result_id, features.*, (features.area > 0 AND features.elongation > 0
            AND isfinite(features.elongation) AND isfinite(features.intensity)) IS TRUE AS complete
        FROM shape_results"""
    shapes = join_with_source(
        learned.learn_shape_dimension(spark, data_dir), sql, data_dir, "result_id"
    )
    assert (shapes.usable == shapes.complete).all()
    assert (shapes.usable == shapes.shape_class.isin(range(5))).all()
    return shapes[shapes.usable].sort_values(["area", "result_id"])


def filled_sales(spark, data_dir):
    sql = "SELECT * FROM home_sales"
    sales = join_with_source(
        learned.impute_missing_facts(spark, data_dir), sql, data_dir, "sale_id"
    )
    assert (np.isfinite(sales.predicted_price) & (sales.predicted_price > 0)).all()
    assert (sales.imputed == sales.price.isna()).all()
    assert (sales.filled_price == sales.price.fillna(sales.predicted_price)).all()
    feature_cols = ["state", "city", "type", "beds", "baths", "sq__ft", "sale_date"]
    assert (
        sales.groupby(feature_cols, dropna=False).predicted_price.nunique() == 1
    ).all()
    return sales[sales.price > 0]


def filled_shapes(spark, data_dir):
    sql = "SELECT result_id, color FROM shape_results"
    shapes = join_with_source(
        learned.predict_missing_dimension(spark, data_dir), sql, data_dir, "result_id"
    )
    assert shapes.predicted_color.isin(shapes.color.dropna()).all()
    assert (shapes.imputed == shapes.color.isna()).all()
    expected_colors = shapes.color.where(~shapes.imputed, shapes.predicted_color)
    assert (shapes.filled_color == expected_colors).all()
    return shapes[~shapes.imputed]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("check", [classed_shapes, filled_sales, filled_shapes])
def test_model_output_is_valid_for_edge_case_and_empty_tables(
    spark, check, tables, request
):
    check(spark, request.getfixturevalue(tables))


def test_clusters_have_lower_inertia_than_area_quantile_bins(spark, sample_dir):
    shapes = classed_shapes(spark, sample_dir)
    points = np.column_stack(
        [np.log(shapes.area), np.log(shapes.elongation), shapes.intensity]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def squared_distances(assignments):
        centroids = np.array(
            [points[assignments == cluster_id].mean(axis=0) for cluster_id in range(5)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    indices = np.arange(len(points))
    labels = shapes.shape_class.to_numpy(int)
    bins = indices * 5 // len(points)
    assert (
        squared_distances(labels)[indices, labels].sum()
        <= 0.6 * squared_distances(bins)[indices, bins].sum()
    )
    assert (squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.95


def test_reloaded_model_assigns_new_rows_to_nearest_cluster(spark, tmp_path):
    train_df = spark.createDataFrame(
        [(0.0, 7.0), (0.1, 7.0), (9.0, 7.0)], "a double, b double"
    )
    Classes.learn(train_df, ["a", "b"], 2).store(
        Folder(spark, str(tmp_path / "classes"))
    )
    model = Classes.load(Folder(spark, str(tmp_path / "classes")))
    test_df = spark.createDataFrame(
        [(-1.0, 0.0), (20.0, 7.0), (math.nan, 7.0)], train_df.schema
    )
    assert [row[0] for row in test_df.select(model.nearest()).collect()] == [0, 1, None]


def test_price_predictions_beat_median_by_type_baseline(spark, sample_dir):
    sales = filled_sales(spark, sample_dir)
    baseline = sales.groupby("type", dropna=False).price.transform("median")
    errors = [
        abs(x / sales.price - 1).median() for x in (sales.predicted_price, baseline)
    ]
    assert errors[0] <= 0.8 * errors[1]


def test_holdout_facts_are_predicted_without_leakage(spark):
    size = (col("id") % 50 + 50).cast("double")
    town = col("id") % 3
    df = spark.range(3000).withColumns({"town": town, "log_size": log(size)})
    df = df.withColumns({"true": size * (town + 1) * 1000, "aside": held_out(["id"])})
    sentinel = when(col("id") % 101 == 0, 999_999_999.0)
    observed_price = when(col("aside"), col("true") * 3).otherwise(
        coalesce(sentinel, "true")
    )
    effects = [facts.Effect(["town"], covariate="log_size")]
    predictions_df = facts.with_predicted_fact(
        df.withColumn("price", observed_price),
        "guess",
        "id",
        "price",
        effects,
        col("aside"),
    )
    count, error = facts.relative_error(
        predictions_df.where("aside"), "true", "guess"
    ).first()
    assert 200 < count < 400 and error < 0.02


def test_color_predictions_beat_majority_class_baseline(spark, sample_dir):
    shapes = filled_shapes(spark, sample_dir)
    baseline_accuracy = shapes.color.value_counts(normalize=True).max()
    assert (shapes.predicted_color == shapes.color).mean() >= baseline_accuracy + 0.2


def test_holdout_members_are_predicted_without_leakage(spark):
    true_label = when(col("id") < 500, "low").otherwise("high")
    df = spark.range(1000).withColumns({"true": true_label, "aside": held_out(["id"])})
    df = df.withColumn("given", when(col("aside"), "decoy").otherwise(true_label))
    profiles = members.fit_member_profiles(df, "given", ["id"], col("aside"))
    predictions_df = members.with_predicted_member(df, "guess", profiles, ["id"])
    assert (
        members.accuracy(predictions_df.where("aside"), "true", "guess")
        .first()
        .accuracy
        > 0.95
    )


def test_forecast_reports_actual_counts(spark, data_dir):
    sql = f"""
        WITH sales AS (SELECT *, date_trunc('month', sale_day) AS sold FROM {DATED_SALES_SQL})
        SELECT city, type, month::DATE, count(*) FILTER (sold = month),
            count(*) FILTER (sold + INTERVAL 1 YEAR = month)
        FROM (
            SELECT *, unnest(range(DATE '2024-07-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS month
            FROM sales)
        GROUP BY city, type, month HAVING bool_or(sold BETWEEN '2022-01-01' AND '2024-06-01')"""
    rows = learned.forecast_cells(spark, data_dir).collect()
    assert all(0 <= row.forecast < math.inf for row in rows)
    assert_same_rows(
        [(*row[:3], *row[4:]) for row in rows], run_sql(sql, data_dir).fetchall()
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    cells = learned.forecast_cells(spark, sample_dir).toPandas()
    errors = [
        ((x - cells.actual) ** 2).sum() for x in (cells.forecast, cells.year_before)
    ]
    assert errors[0] <= 0.9 * errors[1]
    assert cells.forecast.sum() == pytest.approx(cells.actual.sum(), rel=0.15)


def test_forecast_ignores_rows_after_training_window(spark):
    start = datetime.date(2022, 1, 1)
    day = date_add(lit(start), col("id").cast("int"))
    df = spark.range(800).withColumns({"cell": col("id") % 2, "day": day})

    def run_forecast(input_df):
        forecast_df = forecast_counts(
            input_df, ["cell"], col("day"), MonthRange(start, 24), 2
        )
        return collect_sorted_rows(forecast_df.select("cell", "month", "forecast"))

    assert run_forecast(df) == run_forecast(df.where(year("day") < 2024))


def test_forecast_extrapolates_seasonality_and_trend():
    first_year = list(range(10, 22))
    assert forecast_seasonal(first_year + [2 * x for x in first_year], 2) == [40, 44]
    assert forecast_seasonal([0, 0, 4, 6], 1) == [5]
    assert forecast_seasonal([0] * 30, 1) == [0]


@pytest.mark.parametrize("is_huge", [False, True])
def test_hundreds_of_separable_members_are_predicted_correctly(spark, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    member = col("id") % 250
    df = spark.range(50_000).select(
        member.alias("member"), (member + rand(1) / 10).alias("x")
    )
    profiles = members.fit_member_profiles(df, "member", ["x"], lit(False))
    predictions_df = members.with_predicted_member(df, "guess", profiles, ["x"])
    assert profiles.count() == 250
    assert members.accuracy(predictions_df, "member", "guess").first().accuracy == 1


def test_predictions_stay_aligned_when_small_arrow_batches_are_combined(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    member = col("id") % 30
    df = spark.range(3001).select(
        member.alias("member"), (member + rand(1) / 10).alias("x")
    )
    profiles = members.fit_member_profiles(df, "member", ["x"], lit(False))
    predictions_df = members.with_predicted_member(df, "guess", profiles, ["x"])
    assert tuple(members.accuracy(predictions_df, "member", "guess").first()) == (
        3001,
        1,
    )


def random_gaussians(rng, row_counts, spread):
    shape = (3, len(row_counts))
    means = rng.normal(0, spread, shape)
    variances = rng.uniform(0.5, 1, shape)
    return members._Gaussians(np.log1p(row_counts), means, variances)


@pytest.mark.parametrize("spread", [0, 1, 50])
def test_member_search_matches_brute_force_scoring(spread):
    rng = np.random.default_rng(spread)
    gaussians = random_gaussians(rng, rng.choice([0, 1, 1, 2, 900], 300), spread)
    gaussians.variances[0, :2] = 0, np.inf
    duplicated_gaussians = members._Gaussians(
        *[np.tile(param, 2) for param in gaussians]
    )
    points = rng.standard_t(2, (5000, 3)) * (spread + 1)
    points[rng.random(points.shape) < 0.01] = 1e300
    points[rng.random(points.shape) < 0.2] = np.nan
    with np.errstate(all="ignore"):
        best_scores, best_indices = members._find_best_members(
            duplicated_gaussians, points
        )
        scores = duplicated_gaussians.scores(points.T[:, :, None], np.arange(600))
    assert (best_scores == scores.max(axis=1)).all() and (
        best_indices == scores.argmax(axis=1)
    ).all()


@pytest.mark.parametrize("commonest, spread", [(100_000, 1), (1, 50)])
def test_member_search_prunes_most_candidates(monkeypatch, commonest, spread):
    rng = np.random.default_rng(1)
    score_counts = []
    original_scores = members._Gaussians.scores

    def scores_spy(*args):
        scores = original_scores(*args)
        score_counts.append(scores.size)
        return scores

    monkeypatch.setattr(members._Gaussians, "scores", scores_spy)
    gaussians = random_gaussians(rng, [commonest] * 10 + [1] * 9990, spread)
    members._find_best_members(gaussians, rng.normal(0, spread, (10_000, 3)))
    assert sum(score_counts) < 0.05 * 10_000 * 10_000


def test_model_fits_low_priced_minority_group_and_ignores_sentinel_values(spark):
    base_prices = {"House": 350_000, "Lot": 20_000}
    categories = ["Lot" if n % 5 == 0 else "House" for n in range(1000)]
    prices = [
        base_prices[category] * (1 + (n % 7 - 3) / 100)
        for n, category in enumerate(categories)
    ]
    prices[:40] = [1.0, 999_999_999.0] * 20
    df = create_local_dataframe(
        spark, list(zip(range(1000), categories, prices)), "id int, k string, v double"
    )
    effects = [facts.Effect(["k"])]
    predictions_df = facts.with_predicted_fact(
        df, "guess", "id", "v", effects, lit(False)
    )
    predicted_prices = dict(predictions_df.select("k", "guess").distinct().collect())
    assert predicted_prices == pytest.approx(base_prices, rel=0.03)
