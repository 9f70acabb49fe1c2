"""Queries for the last fact per cell, staged key-value pairs and totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cubeloom.jobs import totals_job
from cubeloom.jobs.cuboid_job import run_cuboid_job
from cubeloom.operators import cuboid, last_facts
from cubeloom.plans.definition import CubeDefinition
from cubeloom.queries.shared_sql import (
    FLAT_SHAPES_SQL,
    JSON_CELLS_SQL,
    LAST_PRICES_SQL,
    PAIR_VALUES_SQL,
    PRICE_TOTAL_SQL,
)
from cubeloom.queries.tables import (
    SALES_CUBE,
    SALES_PAIRS,
    SHAPE_DOCUMENT_CUBE,
    read_sales,
    read_shapes,
    read_table,
    table_folder,
)
from cubeloom.sources import pairs
from cubeloom.sources.folder import Folder
from cubeloom.workspace import new_scratch_path

_ADDRESS_DIMENSIONS = ["type", "city", "street"]


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sum of all prices."""
    total = cuboid.grand_total(read_sales(spark, data_dir), "price")
    return totals_job.write_total(total, new_scratch_path(spark, "total"))


GRAND_TOTAL_SQL = f"""
SELECT 'total_sum' AS label, {PRICE_TOTAL_SQL} AS total FROM home_sales HAVING count(*) > 0"""


def write_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sum of all prices and read the output back as raw text."""
    path = new_scratch_path(spark, "total")
    totals_job.write_total(
        cuboid.grand_total(read_sales(spark, data_dir), "price"), path
    )
    return spark.read.text(path).toDF("line")


WRITE_TOTALS_SQL = f"SELECT label || chr(9) || total AS line FROM ({GRAND_TOTAL_SQL})"


def total_of_last_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the totals job to sum the latest price of each type and city."""
    staging_path = new_scratch_path(spark, "pairs")
    output_path = new_scratch_path(spark, "total")
    sales = read_sales(spark, data_dir)
    return totals_job.run_totals_job(
        sales, SALES_PAIRS, "sale_id", staging_path, output_path
    )


TOTAL_OF_LAST_FACTS_SQL = f"""
SELECT 'total_sum' AS label, sum(fact_value)::BIGINT AS total
FROM {LAST_PRICES_SQL} HAVING count(*) > 0"""


def total_of_last_facts_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the totals job on the schemaless export, summing each cell's last y in line order."""
    lines = read_table(spark, data_dir, "shape_json_lines")
    paths = [
        new_scratch_path(spark, purpose) for purpose in ("pairs", "total", "import")
    ]
    return totals_job.run_json_totals_job(lines, SHAPE_DOCUMENT_CUBE, *paths)


TOTAL_OF_LAST_FACTS_FROM_JSON_SQL = f"""
WITH lines AS {JSON_CELLS_SQL}
SELECT 'total_sum' AS label, sum(fact) AS total, count(*) AS pairs,
    (SELECT count(*) FROM lines WHERE fact IS NULL) AS bad_lines
FROM (SELECT arg_max(fact, line_id) AS fact FROM lines WHERE fact IS NOT NULL GROUP BY t)
HAVING pairs > 0"""


def stage_last_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest price per address as key-value pairs and read them back."""
    definition = CubeDefinition.of(_ADDRESS_DIMENSIONS, "price")
    staging_path = new_scratch_path(spark, "pairs")
    return totals_job.stage_last_facts(
        read_sales(spark, data_dir), definition, "sale_id", staging_path
    )


STAGE_LAST_FACTS_SQL = """
SELECT concat(type, '-', city, '-', street) AS dimensions,
    arg_max(coalesce(price, 0), sale_id)::BIGINT AS fact_value
FROM home_sales GROUP BY type, city, street"""


def write_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the totals job's key-value pairs and read them back as raw text."""
    path = new_scratch_path(spark, "pairs")
    totals_job.stage_last_facts(
        read_sales(spark, data_dir), SALES_PAIRS, "sale_id", path
    )
    return pairs.get_staging_folder(spark, path).read()


WRITE_PAIRS_SQL = rf"""
SELECT unnest(string_split(
    if(regexp_matches(k, '[",\r\n]'), '"' || replace(k, '"', '""') || '"', k) || ',' || fact_value,
    chr(10))) AS line
FROM (SELECT concat(type, '-', city) AS k, fact_value FROM {LAST_PRICES_SQL})"""


def sum_staged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the aggregation step, on externally staged pair files."""
    lines = read_table(spark, data_dir, "staged_pair_lines")
    output_path = new_scratch_path(spark, "total")
    quarantine_path = new_scratch_path(spark, "quarantine")
    return totals_job.sum_pair_lines(lines, output_path, quarantine_path)


SUM_STAGED_PAIRS_SQL = f"""
SELECT 'total_sum' AS label, sum(fact_value)::BIGINT AS total, count(fact_value) AS good_lines,
    count(*) - count(fact_value) AS bad_lines
FROM {PAIR_VALUES_SQL} HAVING good_lines > 0"""


def check_staged_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the totals job on pre-July 2024 and all loads; check both against the latest staged pairs."""
    sales = read_sales(spark, data_dir)
    definition = CubeDefinition.of(_ADDRESS_DIMENSIONS, "price")
    runs = {"earlier": sales.where(col("loaded_at") < "2024-07-01"), "latest": sales}
    staging_path = new_scratch_path(spark, "pairs")
    output_dir = new_scratch_path(spark, "totals")
    for name, df in runs.items():
        totals_job.run_totals_job(
            df, definition, "sale_id", staging_path, f"{output_dir}/{name}"
        )
    checks = {
        name: totals_job.check_staged_total(spark, staging_path, f"{output_dir}/{name}")
        for name in runs
    }
    earlier_df, latest_df = [
        df.select(lit(name).alias("run_name"), "*") for name, df in checks.items()
    ]
    return earlier_df.union(latest_df)


CHECK_STAGED_TOTAL_SQL = """
WITH cells AS (
    SELECT arg_max(coalesce(price, 0), sale_id) AS latest,
        arg_max(coalesce(price, 0), sale_id) FILTER (loaded_at < '2024-07-01') AS earlier
    FROM home_sales GROUP BY type, city, street),
runs AS (
    SELECT unnest(['earlier', 'latest']) AS run_name, count(*) AS pairs,
        sum(latest)::BIGINT AS staged_total,
        unnest([sum(earlier), sum(latest)])::BIGINT AS stored_total
    FROM cells HAVING pairs > 0)
SELECT *, staged_total - stored_total AS difference, (difference = 0) IS TRUE AS agrees FROM runs"""


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cuboid and totals jobs on the sales and reconcile their output with recomputed sums."""
    source = table_folder(spark, data_dir, "home_sales")
    target = Folder(spark, new_scratch_path(spark, "cells"))
    staging_path = new_scratch_path(spark, "pairs")
    output_path = new_scratch_path(spark, "total")
    documents = run_cuboid_job(source, SALES_CUBE, target, value_type="bigint")
    total = totals_job.run_totals_job(
        source.read(), SALES_CUBE, "sale_id", staging_path, output_path
    )
    staged_df = pairs.read_pairs(spark, staging_path)
    return totals_job.reconcile_totals(
        source.read(), "price", documents, staged_df, total
    )


RECONCILE_TOTALS_SQL = f"""
WITH source AS ({GRAND_TOTAL_SQL}), staged AS ({TOTAL_OF_LAST_FACTS_SQL})
SELECT *, expected_total - stored_total AS difference, expected_total = stored_total AS agrees
FROM (
    SELECT unnest(['cuboid_vs_source', 'total_vs_staged', 'total_vs_source']) AS comparison,
        unnest([source.total, staged.total, source.total]) AS expected_total,
        unnest([source.total, staged.total, staged.total]) AS stored_total
    FROM source JOIN staged USING (label))"""


def last_fact_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest y per area, color and height, with the count and sum of overwritten values."""
    shapes = read_shapes(spark, data_dir)
    return last_facts.summarize_overwritten_facts(
        shapes, ["area", "color", "h"], "y", "result_id"
    )


LAST_FACT_PER_CELL_SQL = f"""
SELECT area, color, h, max(result_id) AS last_id, arg_max(coalesce(y, 0), result_id) AS fact_value,
    count(*) - 1 AS overwritten, sum(if(nth > 1, coalesce(y, 0), 0)) AS overwritten_total
FROM (
    SELECT *, row_number() OVER (PARTITION BY area, color, h ORDER BY result_id DESC) AS nth
    FROM {FLAT_SHAPES_SQL})
GROUP BY ALL"""


def total_of_last_facts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the latest price of every address as of the end of each load month."""
    sales = read_sales(spark, data_dir)
    totals = last_facts.sum_last_facts_by_month(
        sales, _ADDRESS_DIMENSIONS, "price", "sale_id", "loaded_at"
    )
    return totals.withColumnRenamed("month", "load_month")


TOTAL_OF_LAST_FACTS_BY_MONTH_SQL = """
SELECT load_month, count(*) AS cells, sum(price)::BIGINT AS total
FROM (
    SELECT load_month, arg_max(coalesce(price, 0), sale_id) AS price
    FROM (SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS load_month FROM home_sales)
    JOIN home_sales ON date_trunc('month', loaded_at) <= load_month
    GROUP BY load_month, type, city, street)
GROUP BY ALL"""
