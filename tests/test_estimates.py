"""Test that approximate aggregates stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, desc, greatest, lit

from cubeloom.operators.sampling import stratified_sample
from cubeloom.queries import estimates
from cubeloom.queries.shared_sql import FLAT_SHAPES_SQL
from tests.compare import collect_sorted_rows, run_sql


def index_by_cell(rows, num_key_cols):
    cells = {tuple(row[:num_key_cols]): tuple(row[num_key_cols:]) for row in rows}
    assert len(cells) == len(rows)
    return cells


def pair_estimates_with_exact(result_df, sql, data_dir, num_key_cols):
    """Return (estimated, exact) values per cell, asserting that both results have the same cells."""
    estimated = index_by_cell(result_df.collect(), num_key_cols)
    exact = index_by_cell(run_sql(sql, data_dir).fetchall(), num_key_cols)
    assert estimated.keys() == exact.keys()
    return [(estimated[cell], exact[cell]) for cell in exact]


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT grouping(state, city, type), state, city, type, count(*),
            count(DISTINCT [street, zip]) FILTER (street IS NOT NULL AND zip IS NOT NULL)
        FROM home_sales GROUP BY CUBE (state, city, type) HAVING count(*) > 0"""
    result_df = estimates.approx_distinct_cube(spark, data_dir)
    for (rows, homes), (exact_rows, exact_homes) in pair_estimates_with_exact(
        result_df, sql, data_dir, 4
    ):
        assert rows == exact_rows
        assert abs(homes - exact_homes) <= 0.05 * exact_homes


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    sql = f"""
        SELECT grouping(image_id, color), image_id, color, list_sort(list(area))
        FROM {FLAT_SHAPES_SQL} WHERE area IS NOT NULL
        GROUP BY CUBE (image_id, color) HAVING count(*) > 0"""
    result_df = estimates.approx_quantile_cube(spark, data_dir)
    for (count, *quantiles), (areas,) in pair_estimates_with_exact(
        result_df, sql, data_dir, 3
    ):
        assert count == len(areas) and quantiles == sorted(quantiles)
        for probability, area in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(areas, area) + 1
            max_rank = bisect_right(areas, area)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_sampled_sums_are_within_sampling_error(spark, data_dir):
    sql = """
        SELECT color, h, count(*), sum(v), sum(v * v), max(abs(v))
        FROM (SELECT *, if(isfinite(y), y, 0) AS v FROM shape_results) GROUP BY ALL"""
    result_df = estimates.sampled_cuboid(spark, data_dir)
    for (count, rate, sample_size, estimate), exact in pair_estimates_with_exact(
        result_df, sql, data_dir, 2
    ):
        n, total, sum_squares, max_abs = exact
        assert count == n and rate == min(1, max(0.05, 50 / n))
        assert abs(sample_size - n * rate) <= 6 * math.sqrt(n * rate * (1 - rate))
        assert (
            abs(estimate - total)
            <= 6 * math.sqrt(sum_squares * (1 - rate) / rate) + 1e-9 * max_abs * n
        )


def test_stratified_sample_is_independent_of_row_order_and_join_plan(spark, request):
    df = spark.range(3000).withColumn("cell", greatest(col("id") % 30, lit(20)))
    expected = collect_sorted_rows(stratified_sample(df, "id", ["cell"], 0.05, 20))
    request.getfixturevalue("as_if_huge")
    shuffled_df = df.repartition(3).sortWithinPartitions(desc("id"))
    assert (
        collect_sorted_rows(stratified_sample(shuffled_df, "id", ["cell"], 0.05, 20))
        == expected
    )


def test_estimated_cuboid_sizes_are_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT number, 6 - bit_count(number), count(*)
        FROM (
            SELECT grouping(image_id, area, color, h, w, method) AS number FROM {FLAT_SHAPES_SQL}
            GROUP BY CUBE (image_id, area, color, h, w, method) HAVING count(*) > 0)
        GROUP BY number"""
    result_df = estimates.estimate_cuboid_sizes(spark, data_dir)
    for (estimated_size,), (exact_size,) in pair_estimates_with_exact(
        result_df, sql, data_dir, 2
    ):
        assert abs(estimated_size - exact_size) <= 0.05 * exact_size
