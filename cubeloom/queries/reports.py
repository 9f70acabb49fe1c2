"""Reports on the sales cube."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide, year

from cubeloom.functions.dates import parse_date_text
from cubeloom.operators import discovery, reports
from cubeloom.operators.calendar import MonthRange, compare_periods
from cubeloom.plans.measures import total
from cubeloom.queries.shared_sql import DATED_SALES_SQL, PRICE_TOTAL_SQL
from cubeloom.queries.tables import read_sales


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly totals by city and type with prior periods, from 2022 through 2024."""
    series = compare_periods(
        read_sales(spark, data_dir),
        dimensions=["city", "type"],
        day=parse_date_text(col("sale_date")),
        months=MonthRange(datetime.date(2022, 1, 1), 36),
        measure=total("total", "price"),
    )
    return series.withColumnRenamed("month", "sale_month")


PERIOD_COMPARISON_SQL = f"""
WITH dated AS (SELECT * FROM {DATED_SALES_SQL} WHERE year(sale_day) BETWEEN 2022 AND 2024),
gapless AS (
    SELECT city, type, sale_month::DATE AS sale_month, {PRICE_TOTAL_SQL} AS total
    FROM (
        SELECT city, type, date_trunc('month', sale_day) AS sale_month, price FROM dated
        UNION ALL
        SELECT city, type, unnest(range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)), 0
        FROM (SELECT DISTINCT city, type FROM dated))
    GROUP BY ALL)
SELECT *, lag(total) OVER series AS previous_month, lag(total, 12) OVER series AS previous_year,
    sum(total) OVER (PARTITION BY city, type, year(sale_month) ORDER BY sale_month)::BIGINT
        AS year_to_date
FROM gapless WINDOW series AS (PARTITION BY city, type ORDER BY sale_month)"""


def crosstab_city_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot total price by city (rows) and main type (columns), with row and column totals."""
    pivot_values = {
        "house": "House",
        "apartment": "Apartment",
        "semi_detached": "Semi-Detached",
        "multi_unit": "Multi-Unit",
    }
    return reports.build_crosstab(
        read_sales(spark, data_dir), "city", "type", pivot_values, "price"
    )


CROSSTAB_CITY_BY_TYPE_SQL = """
SELECT grouping(city) = 1 AS is_total, city,
    sum(amount) FILTER (type = 'House')::BIGINT AS house,
    sum(amount) FILTER (type = 'Apartment')::BIGINT AS apartment,
    sum(amount) FILTER (type = 'Semi-Detached')::BIGINT AS semi_detached,
    sum(amount) FILTER (type = 'Multi-Unit')::BIGINT AS multi_unit,
    sum(amount) FILTER (
        (type IN ('House', 'Apartment', 'Semi-Detached', 'Multi-Unit')) IS NOT TRUE
    )::BIGINT AS other,
    sum(amount)::BIGINT AS total
FROM (SELECT *, coalesce(price, 0) AS amount FROM home_sales)
GROUP BY ROLLUP (city) HAVING count(*) > 0"""


def top_cells_with_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top five (city, type) cells by total price, plus a remainder row."""
    sales = read_sales(spark, data_dir)
    return reports.top_cells_with_rest(
        sales, ["state"], ["city", "type"], "price", count=5
    )


TOP_CELLS_WITH_REST_SQL = f"""
SELECT state, least(nth, 6)::INT AS place, if(nth <= 5, city, NULL) AS city,
    if(nth <= 5, type, NULL) AS type, count(*) AS cells, sum(total)::BIGINT AS total
FROM (
    SELECT state, city, type, {PRICE_TOTAL_SQL} AS total, row_number() OVER (
        PARTITION BY state ORDER BY total DESC, city NULLS FIRST, type NULLS FIRST) AS nth
    FROM home_sales GROUP BY state, city, type)
GROUP BY 1, 2, 3, 4"""


def share_of_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute parent share, overall share and sibling rank at the state, city and type levels."""
    return reports.compute_hierarchy_shares(
        read_sales(spark, data_dir), ["state", "city", "type"], "price"
    )


SHARE_OF_PARENT_SQL = f"""
SELECT *, total / nullif(sum(total) OVER siblings, 0) AS parent_share,
    total / nullif(sum(total) OVER (PARTITION BY depth), 0) AS overall_share,
    rank() OVER (siblings ORDER BY total DESC) AS sibling_rank
FROM (
    SELECT (3 - bit_count(grouping(city, type)))::INT AS depth, state, city, type,
        {PRICE_TOTAL_SQL} AS total
    FROM home_sales GROUP BY state, ROLLUP (city, type))
WINDOW siblings AS (PARTITION BY depth, if(depth > 1, state, NULL), if(depth > 2, city, NULL))"""


def drill_through_top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual sales in the top ten (city, type) cells by total price."""
    sales = reports.drill_through(
        read_sales(spark, data_dir), ["city", "type"], "price", count=10
    )
    return sales.select("sale_id", "place", "city", "type", "price", "cell_total")


DRILL_THROUGH_TOP_CELLS_SQL = """
SELECT sale_id,
    dense_rank() OVER (ORDER BY cell_total DESC, city NULLS FIRST, type NULLS FIRST)::INT AS place,
    city, type, price, cell_total
FROM (
    SELECT *, sum(coalesce(price, 0)) OVER (PARTITION BY city, type)::BIGINT AS cell_total
    FROM home_sales)
QUALIFY place <= 10"""


def compare_sales_to_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's price with the average of its finest cell with at least ten prices."""
    peer_groupings = [["city", "type", "beds"], ["city", "type"], ["type"]]
    sales = reports.with_peer_averages(
        read_sales(spark, data_dir), "sale_id", "price", peer_groupings, 10
    )
    ratio = try_divide("price", "peer_avg").alias("price_ratio")
    return sales.select("sale_id", "depth", "peer_count", "peer_avg", ratio)


COMPARE_SALES_TO_CELL_SQL = """
WITH peers AS (
    SELECT sale_id, price,
        [count(price) OVER (), count(price) OVER a, count(price) OVER b, count(price) OVER c] AS n,
        [avg(price) OVER (), avg(price) OVER a, avg(price) OVER b, avg(price) OVER c] AS means
    FROM home_sales
    WINDOW a AS (PARTITION BY type), b AS (PARTITION BY city, type),
        c AS (PARTITION BY city, type, beds))
SELECT sale_id,
    CASE WHEN n[4] >= 10 THEN 3 WHEN n[3] >= 10 THEN 2 WHEN n[2] >= 10 THEN 1 ELSE 0 END AS depth,
    n[depth + 1] AS peer_count, means[depth + 1] AS peer_avg,
    price / nullif(peer_avg, 0) AS price_ratio
FROM peers"""


def surprising_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (city, type) cells with sale counts far from those expected under independence."""
    return discovery.surprising_cells(
        read_sales(spark, data_dir),
        "city",
        "type",
        minimum_expected=3,
        minimum_residual=2,
    )


SURPRISING_CELLS_SQL = """
WITH likely AS (
    SELECT city, type, cities.n * types.n / (SELECT count(*) FROM home_sales) AS expected
    FROM (SELECT city, count(*) AS n FROM home_sales GROUP BY ALL) AS cities
    JOIN (SELECT type, count(*) AS n FROM home_sales GROUP BY ALL) AS types
        ON cities.n * types.n >= 3 * (SELECT count(*) FROM home_sales))
SELECT likely.city, likely.type, count(sale_id) AS observed, expected,
    (count(sale_id) - expected) / sqrt(expected) AS residual
FROM likely LEFT JOIN home_sales AS sale
    ON sale.city IS NOT DISTINCT FROM likely.city AND sale.type IS NOT DISTINCT FROM likely.type
GROUP BY likely.city, likely.type, expected HAVING abs(residual) >= 2"""


def fit_cuboid_to_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales by city, type and beds from the three two-dimensional marginals."""
    sales = read_sales(spark, data_dir)
    return discovery.fit_to_margins(sales, ["city", "type", "beds"], sweeps=10)


def explain_change_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down to the slice contributing most to the change in total price from 2023 to 2024."""
    return discovery.explain_change(
        read_sales(spark, data_dir),
        dimensions=["state", "city", "type", "beds", "baths"],
        fact="price",
        period=year(parse_date_text(col("sale_date"))),
        compared={"total_2023": 2023, "total_2024": 2024},
    )
