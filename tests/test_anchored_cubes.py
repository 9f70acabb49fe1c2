"""Tests that cubes built locally within tasks produce exact cells with low shuffle volume."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, spark_partition_id, when, xxhash64

from cubeloom.errors import DefinitionError
from cubeloom.operators.anchored import (
    expand_cells_by_anchor,
    count_values,
    find_anchors,
)
from cubeloom.operators.closed import closed_cube
from cubeloom.operators.holistic import build_quantile_cube
from cubeloom.plans.lattice import Lattice
from cubeloom.plans.measures import row_count, total
from tests.compare import assert_same_rows

SCHEMA = "city string, zip int, type string, beds int, price long"
DIMENSIONS = ["city", "zip", "type", "beds"]
QUANTILES = {f"p{percent}": Fraction(percent, 100) for percent in (0, 25, 50, 75, 100)}


def generate_sales(count):
    """Generate sales with nulls in every column, duplicates, and null and non-null hot keys."""
    rng, sales = random.Random(3), []
    for _ in range(count):
        town_id = rng.randrange(300)
        sale = {
            "city": rng.choices([f"town {town_id}", None, "hot", ""], [60, 20, 19, 1])[
                0
            ],
            "zip": rng.choices(
                [2 * town_id, 2 * town_id + 1, -1, None], [60, 19, 20, 1]
            )[0],
            "type": rng.choice(["house", "House", None]),
            "beds": rng.choice([1, 2, None]),
            "price": rng.choices(
                [rng.randrange(-9000, 400_000), 4096, None], [8, 1, 1]
            )[0],
        }
        sales.append(sale)
    return sales + sales[::5]


def cells_of(sales, dimensions):
    """Group sales by cell across every cuboid of the full cube."""
    lattice = Lattice(dimensions)
    cells = defaultdict(list)
    for cuboid_id in lattice.cuboids:
        group_columns = lattice.kept(cuboid_id)
        for sale in sales:
            cells[
                cuboid_id,
                *[sale[x] if x in group_columns else None for x in dimensions],
            ].append(sale)
    return cells


def compute_expected_quantiles(sales, dimensions):
    """Yield the count and ``QUANTILES`` of non-null prices for each cell that has any."""
    priced_sales = [sale for sale in sales if sale["price"] is not None]
    for cell, cell_sales in cells_of(priced_sales, dimensions).items():
        prices = sorted(sale["price"] for sale in cell_sales)
        ranks = [max(1, math.ceil(q * len(prices))) for q in QUANTILES.values()]
        yield *cell, len(prices), *[prices[rank - 1] for rank in ranks]


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total shuffle records written by its plan."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(
    "count, dimensions, code",
    [
        (3000, DIMENSIONS, xxhash64),
        (3000, DIMENSIONS, lambda x: F.hash(length(x))),
        (3000, ["zip"], xxhash64),
        (3000, [], xxhash64),
        (1, DIMENSIONS, xxhash64),
        (0, DIMENSIONS, xxhash64),
    ],
)
def test_closed_cube_handles_nulls_duplicates_and_skew(spark, count, dimensions, code):
    sales = generate_sales(count)
    lattice = Lattice(dimensions)
    expected = [
        (*cell, len(cell_sales), sum(sale["price"] or 0 for sale in cell_sales))
        for cell, cell_sales in cells_of(sales, dimensions).items()
        if all(
            x in lattice.kept(cell[0]) or len({s[x] for s in cell_sales}) > 1
            for x in dimensions
        )
    ]
    sales_df = spark.createDataFrame(sales, SCHEMA)
    measures = [row_count("n"), total("sum", "price")]
    assert_same_rows(closed_cube(sales_df, dimensions, measures, code), expected)


def test_closed_cube_does_not_shuffle_full_cube(spark):
    sales = generate_sales(3000)
    closed_df = closed_cube(
        spark.createDataFrame(sales, SCHEMA), DIMENSIONS, [row_count("n")]
    )
    assert 0 < count_shuffled_rows(closed_df) < len(cells_of(sales, DIMENSIONS)) / 2


@pytest.mark.parametrize(
    "count, dimensions",
    [
        (3000, ["city", "type"]),
        (3000, ["type", "zip", "city"]),
        (3000, ["type"]),
        (3000, []),
        (1, ["city", "type"]),
        (0, ["city", "type"]),
    ],
)
def test_quantiles_handle_nulls_duplicates_and_skew(spark, count, dimensions):
    sales = generate_sales(count)
    result_df = build_quantile_cube(
        spark.createDataFrame(sales, SCHEMA), dimensions, "price", QUANTILES
    )
    assert_same_rows(result_df, compute_expected_quantiles(sales, dimensions))


def test_quantiles_without_broadcast(spark, as_if_huge):
    sales = generate_sales(1000)
    dimensions = ["city", "type"]
    result_df = build_quantile_cube(
        spark.createDataFrame(sales, SCHEMA), dimensions, "price", QUANTILES
    )
    assert_same_rows(result_df, compute_expected_quantiles(sales, dimensions))


def test_quantiles_at_block_boundaries_and_int64_limits(spark):
    prices = [-(2**63), -4097, -4096, -1, 0, 4095, 4096, 2**63 - 1, None]
    sales = [
        {"beds": beds, "price": price} for beds in range(9) for price in prices[beds:]
    ]
    result_df = build_quantile_cube(
        spark.createDataFrame(sales, SCHEMA), ["beds"], "price", QUANTILES
    )
    assert_same_rows(result_df, compute_expected_quantiles(sales, ["beds"]))


def test_quantiles_require_integer_fact_column(spark):
    with pytest.raises(DefinitionError):
        build_quantile_cube(
            spark.range(3).withColumn("half", col("id") / 2), ["id"], "half", QUANTILES
        )


def test_ranking_does_not_shuffle_each_value_per_cuboid(spark):
    id_col = col("id")
    city = when(id_col % 5 > 0, id_col % 499)
    columns = {"city": city, "type": id_col % 3, "price": id_col * 37}
    sales_df = spark.range(50_000).withColumns(columns)
    assert (
        0
        < count_shuffled_rows(
            build_quantile_cube(sales_df, ["city", "type"], "price", QUANTILES)
        )
        < 50_000
    )


def test_hot_key_is_spread_across_partitions(spark):
    id_col = col("id")
    lattice = Lattice(["k", "id"])
    cells_df = spark.range(9000).withColumn("k", when(id_col % 3 > 0, id_col % 1000))
    anchors = find_anchors(count_values(cells_df, lattice), lattice)
    assert [anchor.name for anchor in anchors] == ["id", "k"]
    for expanded_df in expand_cells_by_anchor(
        cells_df, lattice, [x._replace(tasks=8) for x in anchors]
    ):
        partition_sizes = Counter(expanded_df.select(spark_partition_id()).collect())
        assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_task_count_scales_with_cell_count(spark):
    lattice = Lattice(["id"])
    value_counts_df = count_values(spark.range(1000), lattice)

    def get_task_count(scale):
        return find_anchors(
            value_counts_df.withColumn("_cells", col("_cells") * scale), lattice
        )[0].tasks

    assert (
        1
        == get_task_count(1)
        < get_task_count(10**3)
        < get_task_count(10**6)
        < get_task_count(10**7)
    )
