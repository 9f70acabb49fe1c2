"""Queries that reuse, refresh, update and compact materialized cuboids and target tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from cubeloom.functions.dates import month_start, parse_date_text
from cubeloom.jobs import cell_targets, incremental
from cubeloom.jobs.cell_store import CellStore
from cubeloom.jobs.edits import ChangeFeedCuboid, merge_change_feed
from cubeloom.jobs.stored_cubes import StoredCube
from cubeloom.operators.audit import find_mismatched_cells
from cubeloom.operators.cells import migrate_legacy_documents
from cubeloom.operators.cuboid import cuboid, build_cuboid_from_definition
from cubeloom.operators.edits import ChangeFeed, get_active_records
from cubeloom.plans.measures import (
    average,
    maximum,
    minimum,
    row_count,
    total,
    value_count,
)
from cubeloom.queries import tables
from cubeloom.queries.shared_sql import (
    DATED_SALES_SQL,
    EDITED_SALES_SQL,
    PRICE_TOTAL_SQL,
    SALE_KEY_SQL,
    SALE_MEASURES_SQL,
)
from cubeloom.queries.tables import SALES_CUBE, read_sales, read_table, sale_measures
from cubeloom.sources.folder import Folder
from cubeloom.sources.versioned import VersionedTable
from cubeloom.workspace import new_scratch_path

_CELL_DIMENSIONS = ["city", "type"]
_PRICE_EDITS = ChangeFeed("sale_id", [*_CELL_DIMENSIONS, "price"])


def resume_stopped_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales cuboid by load month, stopping before 2024 and resuming in a second run."""
    sales = read_sales(spark, data_dir)
    path = new_scratch_path(spark, "monthly-cells")
    build_args = (sales, "loaded_at", _CELL_DIMENSIONS, sale_measures(), path)
    incremental.build_by_load_month(*build_args, before=datetime.date(2024, 1, 1))
    return incremental.build_by_load_month(*build_args).read()


RESUME_STOPPED_BUILD_SQL = f"""
SELECT date_trunc('month', loaded_at)::DATE AS load_month, city, type, {SALE_MEASURES_SQL}
FROM home_sales GROUP BY ALL"""


def answer_from_stored_cuboid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up a materialized cuboid to state and type for sales with at least three beds."""
    dimensions = ["state", "city", "type", "beds"]
    measures = [
        *sale_measures(),
        value_count("prices", "price"),
        maximum("price_max", "price"),
    ]
    cube = StoredCube(spark, new_scratch_path(spark, "cube"), dimensions, measures)
    cube.build(read_sales(spark, data_dir), [dimensions])
    result = cube.answer(["state", "type"], where=col("beds") >= 3)
    avg_price = average("total", "prices").alias("price_avg")
    return result.select("state", "type", "sale_count", "total", avg_price, "price_max")


ANSWER_FROM_STORED_CUBOID_SQL = f"""
SELECT state, type, {SALE_MEASURES_SQL}, avg(price) AS price_avg, max(price) AS price_max
FROM home_sales WHERE beds >= 3 GROUP BY ALL"""


def select_cuboids_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the wide sales cube's base cuboid plus its eight most beneficial cuboids."""
    path = new_scratch_path(spark, "cube")
    measures = [total("total", "price")]
    cube = StoredCube(spark, path, tables.WIDE_SALE_DIMENSIONS, measures)
    return cube.build_most_useful(read_sales(spark, data_dir), count=8)


def refresh_cuboid_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales loaded before July 2024 by month and city, then merge in later loads."""
    month = month_start(parse_date_text(col("sale_date")))
    sales = read_sales(spark, data_dir).withColumn("sale_month", month)
    path = new_scratch_path(spark, "monthly-cells")
    dimensions = ["sale_month", "city"]
    store = CellStore(
        spark, path, dimensions, sale_measures(), partition=year("sale_month")
    )
    incremental.refresh(
        store, sales, "loaded_at", before="2024-07-01", row_id="sale_id"
    )
    previous_cells = store.read()
    incremental.refresh(store, sales, "loaded_at", row_id="sale_id")
    return incremental.classify_refreshed_cells(
        previous_cells, store.read(), dimensions, "sale_count", "total"
    )


REFRESH_CUBOID_BY_LOAD_SQL = f"""
SELECT date_trunc('month', sale_day)::DATE AS sale_month, city, {SALE_MEASURES_SQL},
    sum(coalesce(price, 0)) FILTER (loaded_at < '2024-07-01')::BIGINT AS total_before,
    CASE WHEN min(loaded_at) >= '2024-07-01' THEN 'added'
        WHEN max(loaded_at) >= '2024-07-01' THEN 'updated' ELSE 'kept' END AS outcome
FROM {DATED_SALES_SQL} GROUP BY ALL"""


def refresh_stored_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the (state, type, beds) cube from pre-2024 loads, then refresh it incrementally."""
    measures = [*sale_measures(), maximum("price_max", "price")]
    cube = StoredCube(
        spark, new_scratch_path(spark, "cube"), ["state", "type", "beds"], measures
    )
    for cutoff in ("2024-01-01", None):
        incremental.refresh(
            cube, read_sales(spark, data_dir), "loaded_at", cutoff, "sale_id"
        )
    return cube.read()


REFRESH_STORED_CUBE_SQL = f"""
SELECT grouping(state, type, beds)::INT AS rolled_up, state, type, beds, {SALE_MEASURES_SQL},
    max(price) AS price_max
FROM home_sales GROUP BY CUBE (state, type, beds) HAVING count(*) > 0"""


def upsert_sale_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the sales and return the merged table."""
    return merge_change_feed(
        path=new_scratch_path(spark, "sales"),
        records=read_sales(spark, data_dir),
        edits=read_table(spark, data_dir, "home_sale_edits"),
        feed=ChangeFeed("sale_id", list(tables.SALE_FIELDS)),
        set_aside=VersionedTable(spark, new_scratch_path(spark, "unusable-edits")),
    )


UPSERT_SALE_EDITS_SQL = f"SELECT * FROM {EDITED_SALES_SQL}"


def maintain_cuboid_under_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the sales cuboid with min and max prices, then apply the change feed."""
    measures = [
        *sale_measures(),
        minimum("price_min", "price"),
        maximum("price_max", "price"),
    ]
    path = new_scratch_path(spark, "cuboid")
    sales = read_sales(spark, data_dir)
    sales_cuboid = ChangeFeedCuboid(
        path, _CELL_DIMENSIONS, measures, sales, _PRICE_EDITS
    )
    sales_cuboid.apply(read_table(spark, data_dir, "home_sale_edits"))
    return sales_cuboid.read()


MAINTAIN_CUBOID_UNDER_EDITS_SQL = f"""
SELECT city, type, {SALE_MEASURES_SQL}, min(price) AS price_min, max(price) AS price_max
FROM {EDITED_SALES_SQL} GROUP BY ALL"""


def reconcile_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of a materialized sales cuboid that the change feed has made stale."""
    sales = read_sales(spark, data_dir)
    measures = [row_count("count"), total("total", "price")]
    store = Folder(spark, new_scratch_path(spark, "cells"))
    store.create(cuboid(sales, _CELL_DIMENSIONS, measures))
    edits = read_table(spark, data_dir, "home_sale_edits")
    current_sales = get_active_records(_PRICE_EDITS.edited(sales, edits))
    return find_mismatched_cells(
        store.read(),
        cuboid(current_sales, _CELL_DIMENSIONS, measures),
        _CELL_DIMENSIONS,
    )


RECONCILE_CELLS_SQL = f"""
SELECT city, type,
    CASE WHEN stored_count IS NULL THEN 'missing' WHEN source_count IS NULL THEN 'orphan'
        ELSE 'differs' END AS problem,
    stored_count, stored_total, source_count, source_total
FROM (
    SELECT city, type, nullif(count(*) FILTER (is_stored), 0) AS stored_count,
        sum(coalesce(price, 0)) FILTER (is_stored)::BIGINT AS stored_total,
        nullif(count(*) FILTER (NOT is_stored), 0) AS source_count,
        sum(coalesce(price, 0)) FILTER (NOT is_stored)::BIGINT AS source_total
    FROM (
        SELECT city, type, price, true AS is_stored FROM home_sales
        UNION ALL SELECT city, type, price, false FROM {EDITED_SALES_SQL})
    GROUP BY ALL)
WHERE stored_count IS DISTINCT FROM source_count OR stored_total IS DISTINCT FROM source_total"""


def compact_stored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact stored cells to the latest document per key and report its previous value."""
    target = VersionedTable(spark, new_scratch_path(spark, "cells"))
    return cell_targets.compact(
        read_table(spark, data_dir, "stored_cells"), "cell_id", target
    )


COMPACT_STORED_CELLS_SQL = """
SELECT dimensions, cell_id, fact_value, count(*) OVER (PARTITION BY dimensions) - 1 AS dropped,
    lead(fact_value) OVER history AS previous_value
FROM stored_cells WINDOW history AS (PARTITION BY dimensions ORDER BY cell_id DESC)
QUALIFY row_number() OVER history = 1"""


def upsert_stored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sales cuboid into the migrated legacy documents by cell key."""
    target = VersionedTable(spark, new_scratch_path(spark, "cells"))
    target.append(
        migrate_legacy_documents(read_table(spark, data_dir, "stored_cells"), "cell_id")
    )
    cells = build_cuboid_from_definition(read_sales(spark, data_dir), SALES_CUBE)
    return cell_targets.upsert_cells(cells, SALES_CUBE.columns, target)


UPSERT_STORED_CELLS_SQL = f"""
SELECT dimensions, coalesce(fresh.total, fact_value) AS fact_value,
    CASE WHEN cell_id IS NULL THEN 'inserted' WHEN fresh.total IS NULL THEN 'kept'
        ELSE 'replaced' END AS outcome
FROM ({COMPACT_STORED_CELLS_SQL})
FULL JOIN (
    SELECT {SALE_KEY_SQL} AS dimensions, {PRICE_TOTAL_SQL}::DOUBLE AS total
    FROM home_sales GROUP BY ALL) AS fresh USING (dimensions)"""


def rollup_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the (city, type) cube by parsing legacy cell keys."""
    documents = read_table(spark, data_dir, "stored_cells")
    quarantine = Folder(spark, new_scratch_path(spark, "quarantine"))
    return cell_targets.build_cube_from_keys(
        documents, "cell_id", _CELL_DIMENSIONS, quarantine
    )


ROLLUP_STORED_KEYS_SQL = f"""
SELECT grouping(city, type)::INT AS rolled_up, city, type, count(*) AS cells,
    sum(coalesce(fact_value, 0)) AS fact_value
FROM (
    SELECT fact_value, nullif(split_part(dimensions, '$', 1), '') AS city,
        nullif(split_part(dimensions, '$', 2), '') AS type
    FROM ({COMPACT_STORED_CELLS_SQL})
    WHERE len(string_split(dimensions, '$')) = 3 AND dimensions LIKE '%$')
GROUP BY CUBE (city, type) HAVING count(*) > 0"""
