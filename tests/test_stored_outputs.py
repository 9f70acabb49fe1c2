"""Tests for the outputs that built-in queries write in addition to the rows they return."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from cubeloom import StoredCube, VersionedTable
from cubeloom.plans.measures import row_count
from cubeloom.queries import cubes, imports, learned, maintenance, streams
from cubeloom.queries.tables import read_sales, read_shapes, read_table
from cubeloom.workspace import get_application_folder
from tests.compare import assert_same_rows


@pytest.fixture
def stored(spark):
    """Return a function that finds the single folder with a given prefix created during the test."""
    app_folder = Path(get_application_folder(spark))
    existing_paths = set(app_folder.glob("*"))

    def find_output_path(prefix: str) -> str:
        (path,) = set(app_folder.glob(f"{prefix}-*")) - existing_paths
        return str(path)

    return find_output_path


def test_imputation_reports_error_and_stores_imputed_cuboid(spark, sample_dir, stored):
    filled_df = learned.impute_missing_facts(spark, sample_dir)
    metrics = spark.read.parquet(stored("held-out-error")).first()
    assert (
        0.05 < metrics.rows / filled_df.count() < 0.15
        and 0 < metrics.median_relative_error < 0.3
    )
    imputed_price = when(col("imputed"), col("filled_price")).otherwise(0)
    grouped = filled_df.join(read_sales(spark, sample_dir), "sale_id").groupBy(
        "city", "type"
    )
    expected = grouped.agg(count("*"), F.sum("filled_price"), F.sum(imputed_price))
    assert_same_rows(spark.read.parquet(stored("cells")), expected)


def test_prediction_reports_accuracy_and_stores_imputed_cuboid(
    spark, sample_dir, stored
):
    filled_df = learned.predict_missing_dimension(spark, sample_dir)
    metrics = spark.read.parquet(stored("held-out-accuracy")).first()
    assert 0.05 < metrics.rows / filled_df.count() < 0.15 and metrics.accuracy > 0.5
    grouped = filled_df.join(read_shapes(spark, sample_dir), "result_id").groupBy(
        "filled_color", "h"
    )
    expected = grouped.agg(count("*"), F.sum(coalesce("y", lit(0))))
    assert_same_rows(spark.read.parquet(stored("cells")), expected)


def test_learned_classes_are_stored_with_their_cuboid(spark, small_dir, stored):
    labeled_df = learned.learn_shape_dimension(spark, small_dir)
    grouped = labeled_df.join(read_shapes(spark, small_dir), "result_id").groupBy(
        "shape_class", "color"
    )
    expected = grouped.agg(count("*"), F.sum(coalesce("y", lit(0))))
    assert_same_rows(spark.read.parquet(stored("cells")), expected)
    assert not spark.read.parquet(stored("classes")).isEmpty()


def test_materialized_cuboids_match_selection(spark, small_dir, stored):
    selected_df = maintenance.select_cuboids_to_store(spark, small_dir)
    sizes_df = VersionedTable(spark, stored("cube")).read().groupBy("rolled_up").count()
    assert_same_rows(sizes_df, selected_df.select("rolled_up", "cells"))


def test_json_stream_quarantines_each_bad_line_once(spark, small_dir, stored):
    streams.stream_json_cuboid(spark, small_dir)
    lines_df = read_table(spark, small_dir, "shape_json_lines")
    rejected_df = imports.fact_to_double(spark, small_dir).where("status != 'loaded'")
    rejected_df = rejected_df.join(lines_df, "line_id")
    quarantine_df = spark.read.parquet(stored("quarantine"))
    assert not rejected_df.isEmpty()
    assert_same_rows(
        quarantine_df.select("line", "reason"), rejected_df.select("line", "reason")
    )


def test_star_schema_cuboid_reads_one_file_and_counts_all_line_items(
    spark, awkward_dir, stored
):
    cubes.star_schema_cube(spark, awkward_dir)
    dimensions = ["region", "nation", "order_year", "brand"]
    cube = StoredCube(spark, stored("cube"), dimensions, [row_count("line_count")])
    brands_df = cube.read(["brand"])
    assert len(cube.cuboids) == 12 and len(brands_df.inputFiles()) == 1
    line_item_count = read_table(spark, awkward_dir, "lineitem").count()
    assert sum(row.line_count for row in brands_df.collect()) == line_item_count
