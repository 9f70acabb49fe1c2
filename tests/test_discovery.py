"""Compare iterative analyses with pure Python reference implementations."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from cubeloom.operators.discovery import fit_to_margins, surprising_cells
from cubeloom.queries import maintenance, reports
from cubeloom.queries.shared_sql import DATED_SALES_SQL
from cubeloom.queries.tables import WIDE_SALE_DIMENSIONS
from tests.compare import assert_same_rows, fetch_records


def fit_reference_model(triples, iterations):
    pairs = [(0, 1), (0, 2), (1, 2)]
    margins = [Counter((row[i], row[j]) for row in triples) for i, j in pairs]
    estimates = {
        (a, b, c): 1.0
        for a, b in margins[0]
        for c in {row[2] for row in triples}
        if (a, c) in margins[1] and (b, c) in margins[2]
    }
    for (i, j), margin in list(zip(pairs, margins)) * iterations:
        sums = Counter()
        for cell, estimate in estimates.items():
            sums[cell[i], cell[j]] += estimate
        for cell in estimates:
            estimates[cell] *= margin[cell[i], cell[j]] / sums[cell[i], cell[j]]
    observed = Counter(triples)
    return [(*cell, estimate, observed[cell]) for cell, estimate in estimates.items()]


def test_fit_to_margins_matches_reference(spark, data_dir):
    sales = fetch_records("SELECT city, type, beds FROM home_sales", data_dir)
    expected = fit_reference_model([tuple(sale.values()) for sale in sales], 10)
    assert_same_rows(reports.fit_cuboid_to_margins(spark, data_dir), expected)


def test_fit_to_margins_handles_margins_too_large_for_a_window(spark, as_if_huge):
    triples = [(i % 40 or None, i % 3, i % 7 // 4) for i in range(300)]
    triples += [(1, i, 0) for i in range(30)]
    df = spark.createDataFrame(triples, "a int, b int, c int")
    assert_same_rows(
        fit_to_margins(df, ["a", "b", "c"], 2), fit_reference_model(triples, 2)
    )


def test_fit_to_margins_avoids_join_explosion_on_hot_key(spark):
    df = spark.range(200_000).select(lit("hot").alias("a"), "id", col("id").alias("c"))
    fitted_df = fit_to_margins(df, ["a", "id", "c"], 1)
    assert_same_rows(
        fitted_df.groupBy("estimate", "observed").count(), [(1.0, 1, 200_000)]
    )


def test_empty_cell_can_be_flagged_as_anomalous(spark):
    df = spark.createDataFrame(
        [("a", "x"), (None, None)] * 8, "city string, type string"
    )
    anomalies_df = surprising_cells(df, "city", "type", 3, 2).where("observed = 0")
    assert_same_rows(
        anomalies_df, [("a", None, 0, 4.0, -2.0), (None, "x", 0, 4.0, -2.0)]
    )
    with pytest.raises(ValueError):
        surprising_cells(df, "city", "type", 0, 2)


def test_anomaly_detection_handles_skew_in_both_dimensions(spark):
    pairs = [(0, i % 40) for i in range(600)] + [(i % 50, 0) for i in range(600)]
    a_counts, b_counts, observed = *map(Counter, zip(*pairs)), Counter(pairs)
    expected_counts = {
        (a, b): a_counts[a] * b_counts[b] / 1200 for a in a_counts for b in b_counts
    }
    expected = [
        (*cell, observed[cell], mean)
        for cell, mean in expected_counts.items()
        if mean >= 3
    ]
    anomalies_df = surprising_cells(
        spark.createDataFrame(pairs, "a int, b int"), "a", "b", 3, 0
    )
    assert len(expected) == 89
    assert_same_rows(anomalies_df.drop("residual"), expected)


def test_change_drilldown_matches_reference(spark, data_dir):
    sql = f"SELECT *, year(sale_day) AS year FROM {DATED_SALES_SQL} WHERE year IN (2023, 2024)"
    sales, remaining_dims, expected = (
        fetch_records(sql, data_dir),
        ["state", "city", "type", "beds", "baths"],
        [],
    )
    while sales and remaining_dims:
        sums = defaultdict(lambda: [0, 0])
        for sale in sales:
            for dim in remaining_dims:
                sums[dim, sale[dim]][sale["year"] - 2023] += sale["price"] or 0
        *_, dim, value = min(
            (
                -abs(after - before),
                remaining_dims.index(dim),
                value is not None,
                str(value),
                dim,
                value,
            )
            for (dim, value), (before, after) in sums.items()
        )
        member = None if value is None else str(value)
        expected.append((len(expected) + 1, dim, member, *sums[dim, value]))
        sales = [sale for sale in sales if sale[dim] == value]
        remaining_dims.remove(dim)
    assert_same_rows(reports.explain_change_drilldown(spark, data_dir), expected)


def test_greedy_cuboid_selection_matches_reference(spark, data_dir):
    sales = fetch_records("SELECT * FROM home_sales", data_dir)
    grouping_sets = [
        [x for i, x in enumerate(WIDE_SALE_DIMENSIONS) if not n & 32 >> i]
        for n in range(64)
    ]
    sizes = [
        len({tuple(sale[dim] for dim in dims) for sale in sales})
        for dims in grouping_sets
    ]

    def query_cost(cuboid_ids):
        return sum(
            min(sizes[n] for n in cuboid_ids if set(x) <= set(grouping_sets[n]))
            for x in grouping_sets
        )

    selected = [0]
    expected = [(0, 0, sizes[0], 0, query_cost([0]))] if sales else []
    for step in range(1, 9):
        best_cost, best_id = min(
            (query_cost([*selected, cuboid_id]), cuboid_id) for cuboid_id in range(64)
        )
        if best_cost < query_cost(selected):
            expected.append(
                (
                    step,
                    best_id,
                    sizes[best_id],
                    query_cost(selected) - best_cost,
                    best_cost,
                )
            )
            selected.append(best_id)
    assert_same_rows(maintenance.select_cuboids_to_store(spark, data_dir), expected)
