"""Queries that build and materialize individual cuboids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cubeloom.functions import keys
from cubeloom.jobs.cuboid_job import (
    run_csv_cuboid_job,
    run_cuboid_job,
    run_headed_csv_cuboid_job,
    run_json_cuboid_job,
)
from cubeloom.operators import cells
from cubeloom.operators.audit import build_deduplicated_cuboid
from cubeloom.operators.cells import DOCUMENT_ID, KEY
from cubeloom.operators.cuboid import cuboid, build_cuboid_from_definition
from cubeloom.plans.definition import FACT_VALUE, CubeDefinition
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
    CSV_LEDGER_SQL,
    DECIMAL_TEXT_SQL,
    JSON_CELLS_SQL,
    PRICE_TOTAL_SQL,
    RECORD_FIELDS_SQL,
    SALE_FIELDS_SQL,
    SALE_KEY_SQL,
    SALE_MEASURES_SQL,
)
from cubeloom.queries.tables import (
    SALES_CUBE,
    read_sales,
    read_shapes,
    read_table,
    table_folder,
)
from cubeloom.sources.folder import Folder
from cubeloom.sources.versioned import VersionedTable
from cubeloom.workspace import new_scratch_path


def cuboid_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum prices by city and type."""
    return build_cuboid_from_definition(read_sales(spark, data_dir), SALES_CUBE)


CUBOID_SUM_SQL = (
    f"SELECT city, type, {PRICE_TOTAL_SQL} AS fact_value FROM home_sales GROUP BY ALL"
)


def label_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum prices by city and type, aliasing the dimensions to display names."""
    definition = CubeDefinition.from_names(
        {"city": "town", "type": "kind_of_home"}, "price"
    )
    return build_cuboid_from_definition(read_sales(spark, data_dir), definition)


LABEL_DIMENSIONS_SQL = f"""
SELECT city AS town, type AS kind_of_home, fact_value FROM ({CUBOID_SUM_SQL})"""


def cell_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hash-based cell ID for each distinct city and type pair."""
    distinct_keys = read_sales(spark, data_dir).select("city", "type").distinct()
    return distinct_keys.withColumn("cell_id", keys.cell_id("city", "type"))


CELL_ID_SQL = """
SELECT DISTINCT city, type, sha256(to_json([city, type])::VARCHAR) AS cell_id FROM home_sales"""


def cell_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the sales cuboid to cell documents for run 1."""
    return cells.build_cell_documents(
        cuboid_sum(spark, data_dir), SALES_CUBE.columns, run=1
    )


CELL_DOCUMENT_SQL = f"""
SELECT '0000000000000001-' || sha256(to_json([city, type])::VARCHAR) AS _id,
    {SALE_KEY_SQL} AS dimensions, fact_value::DOUBLE AS fact_value
FROM ({CUBOID_SUM_SQL})"""


def write_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the sales cuboid to an unversioned JSON Lines folder and read it back."""
    target = Folder(spark, new_scratch_path(spark, "cells"), "json")
    source = table_folder(spark, data_dir, "home_sales")
    return run_cuboid_job(source, SALES_CUBE, target).drop(DOCUMENT_ID)


WRITE_CELLS_SQL = f"SELECT dimensions, fact_value FROM ({CELL_DOCUMENT_SQL})"


def materialize_cuboid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the sum of y by area, color and height for blue shapes with area below 100."""
    documents = run_cuboid_job(
        source=table_folder(spark, data_dir, "shape_results"),
        definition=tables.SHAPE_CUBE,
        target=VersionedTable(spark, new_scratch_path(spark, "cells")),
        where="{color: 'blue', 'features.area': {$lt: 100}}",
    )
    return documents.withColumnRenamed(DOCUMENT_ID, "cell_id")


MATERIALIZE_CUBOID_SQL = """
SELECT '0000000000000001-'
        || sha256(to_json([features.area::VARCHAR, color, h::VARCHAR])::VARCHAR) AS cell_id,
    concat(features.area, '$', color, '$', h, '$') AS dimensions, sum(coalesce(y, 0)) AS fact_value
FROM shape_results WHERE color = 'blue' AND features.area < 100 GROUP BY ALL"""


def materialize_cuboid_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the shape cuboid from a JSON export whose fields may be absent or of any type."""
    stored_cells = run_json_cuboid_job(
        lines=read_table(spark, data_dir, "shape_json_lines"),
        definition=tables.SHAPE_DOCUMENT_CUBE,
        target=VersionedTable(spark, new_scratch_path(spark, "cells")),
        import_path=new_scratch_path(spark, "import"),
    )
    return cells.with_cell_key(stored_cells, tables.SHAPE_DOCUMENT_CUBE.columns)


MATERIALIZE_CUBOID_FROM_JSON_SQL = f"""
SELECT t[1] AS area, t[2] AS color, t[3] AS h,
    concat(t[1], '$', t[2], '$', t[3], '$') AS dimensions, sum(fact) AS fact_value
FROM {JSON_CELLS_SQL} WHERE fact IS NOT NULL GROUP BY ALL"""


def materialize_cuboid_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the sales CSV files and materialize the sum of prices by city and type."""
    stored_cells = run_csv_cuboid_job(
        lines=read_table(spark, data_dir, "home_csv_lines"),
        schema=tables.sale_schema(),
        definition=SALES_CUBE,
        target=VersionedTable(spark, new_scratch_path(spark, "cells")),
        import_path=new_scratch_path(spark, "import"),
    )
    cast_cells = stored_cells.withColumn(FACT_VALUE, col(FACT_VALUE).cast("double"))
    return cells.with_cell_key(cast_cells, SALES_CUBE.columns)


MATERIALIZE_CUBOID_FROM_CSV_SQL = f"""
SELECT city, type, {SALE_KEY_SQL} AS dimensions, {PRICE_TOTAL_SQL}::DOUBLE AS fact_value
FROM {CSV_LEDGER_SQL} WHERE status = 'loaded' GROUP BY ALL"""


def materialize_cuboid_by_csv_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the sales cuboid from CSV files without an explicit schema.

    Column names come from each file's header, and only prices are validated.
    """
    stored_cells = run_headed_csv_cuboid_job(
        lines=read_table(spark, data_dir, "home_csv_lines"),
        definition=SALES_CUBE,
        target=VersionedTable(spark, new_scratch_path(spark, "cells")),
        import_path=new_scratch_path(spark, "import"),
        file="file_id",
    )
    keyed_cells = cells.with_cell_key(stored_cells, SALES_CUBE.columns)
    return keyed_cells.withColumnRenamed("row_count", "sale_count")


MATERIALIZE_CUBOID_BY_CSV_HEADER_SQL = f"""
WITH split AS (
    SELECT *, list_transform({RECORD_FIELDS_SQL},
        lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')) AS f
    FROM home_csv_lines),
headers AS (
    SELECT file_id, line AS header, f AS names FROM split
    QUALIFY line_id = min(line_id) OVER (PARTITION BY file_id)),
sales AS (
    SELECT f[list_position(names, 'city')] AS city, f[list_position(names, 'type')] AS type,
        trim(f[list_position(names, 'price')], ' ') AS price
    FROM split JOIN headers USING (file_id) WHERE line NOT IN ('', header) AND len(f) = len(names))
SELECT city, type, concat(city, '$', type, '$') AS dimensions, count(*) AS sale_count,
    sum(coalesce(price::DOUBLE, 0)) AS fact_value
FROM sales WHERE price IS NULL OR regexp_full_match(price, {DECIMAL_TEXT_SQL}) GROUP BY ALL"""


def rerun_cuboid_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales job twice against a target with legacy cells and count documents per key."""
    target = VersionedTable(spark, new_scratch_path(spark, "cells"))
    target.append(
        cells.migrate_legacy_documents(
            read_table(spark, data_dir, "stored_cells"), "cell_id"
        )
    )
    for _ in range(2):
        run_cuboid_job(table_folder(spark, data_dir, "home_sales"), SALES_CUBE, target)
    return cuboid(
        target.read(), [KEY], [row_count("documents"), total("fact_total", FACT_VALUE)]
    )


RERUN_CUBOID_APPEND_SQL = f"""
WITH run AS ({WRITE_CELLS_SQL})
SELECT dimensions, count(*) AS documents, sum(coalesce(fact_value, 0)) AS fact_total
FROM (SELECT dimensions, fact_value FROM stored_cells UNION ALL FROM run UNION ALL FROM run)
GROUP BY ALL"""


def cuboid_by_subdocument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum y by color and the entire origin subdocument, serializing it to JSON once per cell."""
    aggregated = cuboid(
        read_shapes(spark, data_dir), ["origin", "color"], [total(FACT_VALUE, "y")]
    )
    return aggregated.select(
        keys.nested_to_json("origin").alias("origin_text"), "color", FACT_VALUE
    )


CUBOID_BY_SUBDOCUMENT_SQL = """
SELECT to_json(origin)::VARCHAR AS origin_text, color, sum(coalesce(y, 0)) AS fact_value
FROM shape_results GROUP BY ALL"""


def cuboid_by_whole_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum y by the entire tags array; element order and duplicates are significant."""
    aggregated = cuboid(
        read_shapes(spark, data_dir), ["tags"], [total(FACT_VALUE, "y")]
    )
    return aggregated.select(keys.nested_to_json("tags").alias("tags_text"), FACT_VALUE)


CUBOID_BY_WHOLE_ARRAY_SQL = """
SELECT to_json(tags)::VARCHAR AS tags_text, sum(coalesce(y, 0)) AS fact_value
FROM shape_results GROUP BY ALL"""


def cell_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored cell keys and staged pair keys that map to multiple (city, type) cells."""
    measures = tables.sale_measures()
    key_styles = {
        "dollar": keys.build_cell_key("city", "type"),
        "dash": keys.build_pair_key("type", "city"),
    }
    aggregated = cuboid(read_sales(spark, data_dir), ["city", "type"], measures)
    return cells.find_key_collisions(aggregated, key_styles, measures)


CELL_KEY_COLLISIONS_SQL = f"""
SELECT style, dimensions, count(DISTINCT [city, type]) AS cells, {SALE_MEASURES_SQL}
FROM (
    SELECT *, 'dollar' AS style, {SALE_KEY_SQL} AS dimensions FROM home_sales
    UNION ALL SELECT *, 'dash', concat(type, '-', city) FROM home_sales)
GROUP BY ALL HAVING cells > 1"""


def cuboid_many_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for price and floor area by city and type."""
    measures = [
        row_count("sale_count"),
        value_count("price_count", "price"),
        total("price_sum", "price"),
        minimum("price_min", "price"),
        maximum("price_max", "price"),
    ]
    size_measures = [total("size_sum", "sq__ft"), value_count("size_count", "sq__ft")]
    return cuboid(
        read_sales(spark, data_dir), ["city", "type"], measures + size_measures
    ).select(
        "city",
        "type",
        *[m.name for m in measures],
        average("price_sum", "price_count").alias("price_avg"),
        "size_sum",
        average("size_sum", "size_count").alias("size_avg"),
    )


CUBOID_MANY_MEASURES_SQL = f"""
SELECT city, type, count(*) AS sale_count, count(price) AS price_count,
    {PRICE_TOTAL_SQL} AS price_sum, min(price) AS price_min, max(price) AS price_max,
    avg(price) AS price_avg, sum(coalesce(sq__ft, 0))::BIGINT AS size_sum, avg(sq__ft) AS size_avg
FROM home_sales GROUP BY ALL"""


def cuboid_without_reimports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated sales cuboid and report the count and total of reimported rows."""
    sales = read_sales(spark, data_dir)
    aggregated = build_deduplicated_cuboid(
        sales, list(tables.SALE_FIELDS), ["city", "type"], "price"
    )
    return aggregated.withColumnRenamed("row_count", "sale_count")


CUBOID_WITHOUT_REIMPORTS_SQL = f"""
SELECT city, type, count(*) FILTER (nth = 1) AS sale_count,
    sum(if(nth = 1, coalesce(price, 0), 0))::BIGINT AS total,
    count(*) FILTER (nth > 1) AS extra_rows,
    sum(if(nth > 1, coalesce(price, 0), 0))::BIGINT AS extra_total
FROM (SELECT *, row_number() OVER (PARTITION BY {SALE_FIELDS_SQL}) AS nth FROM home_sales)
GROUP BY ALL"""
