"""Tests for the scalable operators on skewed and edge-case data."""

import datetime
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    length,
    lit,
    month,
    nullif,
    spark_partition_id,
    when,
)

from cubeloom import settings
from cubeloom.operators.audit import find_mismatched_cells
from cubeloom.operators.calendar import MonthRange, compare_periods
from cubeloom.operators.closed import closed_cube
from cubeloom.operators.components import connected_components
from cubeloom.operators.cube import cube
from cubeloom.operators.holistic import distinct_count_cube
from cubeloom.operators.iceberg import iceberg_cube
from cubeloom.operators.joins import join_cells, skew_aware_join
from cubeloom.operators.ordered import compute_cumulative_sums
from cubeloom.operators.running import with_running_totals, value_span
from cubeloom.operators.spatial import merge_tiles_into_regions
from cubeloom.plans.measures import row_count, total
from cubeloom.sources.literal import create_local_dataframe
from tests.compare import assert_same_rows

LOWEST, HIGHEST = -(2**63), 2**63 - 1


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    df = spark.range(600).withColumn("k", when(col("id") % 3 > 0, col("id") % 50))
    lookup_df = create_local_dataframe(
        spark, [(None, "hot"), (1, "a"), (1, "b"), (99, "c")], "k int, v string"
    )
    assert_same_rows(
        skew_aware_join(df, lookup_df, ["k"], ["id"], how),
        join_cells(df, lookup_df, ["k"], how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_huge, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(9000).withColumn("k", when(col("id") % 3 > 0, col("id")))
    joined_df = skew_aware_join(df, df.select("k").distinct(), ["k"], ["id"])
    key_partitions = joined_df.select("k", spark_partition_id()).collect()
    hot_key_counts = Counter(
        partition for key, partition in key_partitions if key is None
    )
    assert hot_key_counts.total() == 3000 and max(hot_key_counts.values()) < 1200


def test_running_totals_over_full_int64_range(spark):
    positions = [LOWEST, -65537, -65536, -1, 0, 65535, 65536, 2**40, HIGHEST]
    records = [(None, position, i) for i, position in enumerate(positions)]
    df = create_local_dataframe(spark, records, "g int, at long, v int")
    actual = with_running_totals(df, ["g"], "at", ["v"], value_span(df, "at"))
    expected = [
        (x, prefix_sum, 36)
        for x, prefix_sum in zip(positions, accumulate(range(9), initial=0))
    ]
    assert_same_rows(actual.select("at", "v_before", "v_overall"), expected)


@pytest.mark.parametrize("window_rows", ["65536", "32"])
def test_cumulative_sums_over_sparse_cells(spark, configure, window_rows):
    configure({settings.WINDOW_ROWS: window_rows})
    rng = random.Random(5)
    points = {(rng.randrange(30), rng.randrange(-20, 20)) for _ in range(120)}
    cells = [(*point, rng.random()) for point in points]
    cells += [(LOWEST, HIGHEST, 1e300), (HIGHEST, LOWEST, 2.0), (15, 20, float("nan"))]
    expected = [
        (a, b, sum(v for x, y, v in cells if x <= a and y <= b)) for a, b, _ in cells
    ]
    df = create_local_dataframe(spark, cells, "a long, b long, v double")
    assert_same_rows(compute_cumulative_sums(df, [], "a", "b", ["v"]), expected)


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(7).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(200, leaf) for leaf in range(100, 130)],
        (300, 300),
    ]
    expected = [(x, 0) for x in range(1, 60)] + [
        (x, 100) for x in [*range(101, 130), 200]
    ]
    assert_same_rows(
        connected_components(create_local_dataframe(spark, edges, "a int, b int")),
        expected,
    )


def test_tiles_merge_across_blocks_but_not_diagonals_or_groups(spark):
    grid = ["#####.#", "....#.#", "###.#..", "#...#.#", "#####.#", ".....#."]
    tiles = [
        (group, x - 3, y - 3, 1)
        for group in (None, 1)
        for y, line in enumerate(grid)
        for x, char in enumerate(line)
        if char == "#"
    ]
    df = create_local_dataframe(
        spark, tiles, "g int, tile_x long, tile_y long, tiles long"
    )
    regions = [(-3, -3, 17), (3, -3, 2), (3, 0, 2), (2, 2, 1)]
    expected = [(group, *region) for group in (None, 1) for region in regions]
    assert_same_rows(
        merge_tiles_into_regions(df, ["g"], [row_count("tiles")], block_side=3),
        expected,
    )


@pytest.mark.parametrize("width, support", [(1, 3), (4, 1), (4, 4), (7, 6), (4, 1000)])
def test_full_and_iceberg_cubes_match_builtin_cube(spark, width, support):
    dimensions = list("abcdefg")[:width]
    exprs = [
        nullif(F.hash("id", lit(x)) % (9 - i), lit(0)) for i, x in enumerate(dimensions)
    ]
    df = spark.range(60).withColumns(dict(zip(dimensions, exprs)))
    expected = df.cube(*dimensions).agg(
        F.grouping_id().alias("rolled_up"), count("*").alias("n")
    )
    expected = expected.select("rolled_up", *dimensions, "n").collect()
    assert_same_rows(cube(df, dimensions, [row_count("n")]), expected)
    expected_iceberg = [cell for cell in expected if cell.n >= support]
    assert_same_rows(
        iceberg_cube(df, dimensions, [row_count("n")], support, many_values=2),
        expected_iceberg,
    )


def test_iceberg_cube_with_skewed_anchor_values(spark, as_if_huge):
    id_col = col("id")
    dimensions = {
        "a": when(id_col % 3 > 0, id_col % 40),
        "b": id_col % 7,
        "c": id_col % 5,
    }
    df = spark.range(900).withColumns(dimensions)
    measures = [row_count("n")]
    expected = cube(df, list(dimensions), measures).where("n >= 4")
    assert_same_rows(
        iceberg_cube(df, list(dimensions), measures, 4, many_values=7), expected
    )


def test_closed_cube_is_exact_despite_hash_collisions(spark):
    df = create_local_dataframe(
        spark, [("a", "x"), ("b", "x"), (None, "yy")], "k string, m string"
    )
    base_cells = [(0, "a", "x", 1), (0, "b", "x", 1), (0, None, "yy", 1)]
    subtotals = [(2, None, "x", 2), (3, None, None, 3)]
    actual = closed_cube(
        df, ["k", "m"], [row_count("n")], code=lambda x: F.hash(length(x))
    )
    assert_same_rows(actual, base_cells + subtotals)


def test_year_to_date_for_series_starting_in_november(spark):
    dates = [
        datetime.date(2023, 11, 30),
        datetime.date(2024, 1, 1),
        datetime.date(2024, 2, 29),
    ]
    df = create_local_dataframe(
        spark, list(zip(dates, (1, 10, 100))), "day date, v int"
    )
    actual = compare_periods(
        df, [], col("day"), MonthRange(dates[0], 4), total("total", "v")
    )
    expected = [(11, None, 1), (12, 1, 1), (1, 0, 10), (2, 10, 110)]
    assert_same_rows(
        actual.select(month("month"), "previous_month", "year_to_date"), expected
    )


def test_find_mismatched_cells_respects_tolerance(spark):
    def make_cells(*values):
        return create_local_dataframe(spark, list(enumerate(values)), "k int, v double")

    nan = float("nan")
    stored_df = make_cells(1.0, 1.0, nan, nan, 0.0)
    source_df = make_cells(1 + 1e-12, 1.1, nan, 1.0, None)
    mismatched_df = find_mismatched_cells(stored_df, source_df, ["k"], tolerance=1e-9)
    assert_same_rows(mismatched_df.select("k"), [(1,), (3,), (4,)])


@pytest.mark.parametrize("dimensions", ["", "a", "abc", "abcd"])
def test_distinct_count_cube_counts_each_entity_once_per_cell(spark, dimensions):
    rng, values = random.Random(1), [None, 0, 1, 2]
    records = [
        (*rng.choices(values, k=5), rng.choice([None, 0, n % 40])) for n in range(600)
    ]
    df = create_local_dataframe(
        spark, records, "a int, b int, c int, d int, x int, y int"
    )
    grouping_id = F.grouping_id() if dimensions else lit(0)
    expected = df.cube(*dimensions).agg(
        grouping_id.alias("rolled_up"),
        count("*").alias("row_count"),
        count_distinct("x", "y").alias("distinct_count"),
    )
    actual = distinct_count_cube(df, list(dimensions), ["x", "y"])
    assert_same_rows(actual, expected.select(actual.columns))
