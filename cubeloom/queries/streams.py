"""Streaming queries that replay a table in batches, restarting the job after each batch."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc, when

from cubeloom.jobs.cell_store import CellStore
from cubeloom.jobs.edits import ChangeFeedCuboid
from cubeloom.operators.cube import DEPTH
from cubeloom.operators.edits import ChangeFeed
from cubeloom.plans.definition import FACT_VALUE
from cubeloom.plans.measures import last_fact, total, value_count
from cubeloom.queries.cuboids import MATERIALIZE_CUBOID_FROM_JSON_SQL
from cubeloom.queries.shared_sql import (
    CSV_LEDGER_SQL,
    EDITED_SALES_SQL,
    FLAT_SHAPES_SQL,
    LAST_PRICES_SQL,
    SALE_MEASURES_SQL,
    SHAPE_MEASURES_SQL,
)
from cubeloom.queries.tables import (
    SHAPE_DOCUMENT_CUBE,
    read_sales,
    read_shapes,
    read_table,
    sale_measures,
    sale_schema,
    shape_measures,
)
from cubeloom.sources.folder import Folder
from cubeloom.sources.versioned import VersionedTable
from cubeloom.streaming import cuboids
from cubeloom.streaming.cuboids import HOUR_START, IS_LATE
from cubeloom.streaming.replay import replay_rows, replay_text_files
from cubeloom.workspace import new_scratch_path


def stream_cuboid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the (area, color, height) cuboid from a stream of shapes."""
    dimensions = ["area", "color", "h"]
    shapes = read_shapes(spark, data_dir).select(*dimensions, "y", "loaded_at")
    store = CellStore(
        spark, new_scratch_path(spark, "cells"), dimensions, shape_measures()
    )
    replay_rows(
        shapes, "loaded_at", lambda df, run: cuboids.maintain_cuboid(df, store, run)
    )
    return store.read()


STREAM_CUBOID_SQL = f"""
SELECT area, color, h, {SHAPE_MEASURES_SQL} FROM {FLAT_SHAPES_SQL} GROUP BY ALL"""


def stream_csv_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain city, state and grand totals from a stream of sales CSV files."""
    dimensions = [DEPTH, "state", "city"]
    store = CellStore(
        spark, new_scratch_path(spark, "cells"), dimensions, sale_measures()
    )
    quarantine = Folder(spark, new_scratch_path(spark, "quarantine"))
    replay_text_files(
        read_table(spark, data_dir, "home_csv_lines"),
        "file_id",
        lambda lines, run: cuboids.maintain_csv_rollup(
            lines, sale_schema(), store, quarantine, run
        ),
    )
    return store.read()


STREAM_CSV_ROLLUP_SQL = f"""
SELECT (2 - bit_count(grouping(state, city)))::INT AS depth, state, city, {SALE_MEASURES_SQL}
FROM {CSV_LEDGER_SQL} WHERE status = 'loaded' GROUP BY ROLLUP (state, city) HAVING count(*) > 0"""


def stream_json_cuboid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the shape cuboid from a stream of schemaless JSON Lines files."""
    cube = SHAPE_DOCUMENT_CUBE
    store = CellStore(
        spark, new_scratch_path(spark, "cells"), cube.columns, [cube.fact_measure()]
    )
    quarantine = Folder(spark, new_scratch_path(spark, "quarantine"))
    replay_text_files(
        read_table(spark, data_dir, "shape_json_lines"),
        "file_id",
        lambda lines, run: cuboids.maintain_json_cuboid(
            lines, cube, store, quarantine, run
        ),
    )
    return store.read()


STREAM_JSON_CUBOID_SQL = (
    f"SELECT * EXCLUDE (dimensions) FROM ({MATERIALIZE_CUBOID_FROM_JSON_SQL})"
)


def stream_last_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest prices by type and city, and their sum, from out-of-order sales."""
    sales = read_sales(spark, data_dir).select(
        "sale_id", "type", "city", "price", "loaded_at"
    )
    measures = last_fact(FACT_VALUE, col("price").cast("bigint"), "sale_id")
    store = CellStore(
        spark, new_scratch_path(spark, "pairs"), ["type", "city"], measures
    )
    totals = VersionedTable(spark, new_scratch_path(spark, "total"))
    replay_rows(
        sales,
        "loaded_at",
        lambda df, run: cuboids.maintain_cuboid_and_total(df, store, totals, run),
    )
    return store.read().withColumn("total_sum", totals.read().select("total").scalar())


STREAM_LAST_FACTS_SQL = f"""
SELECT *, sum(fact_value) OVER ()::BIGINT AS total_sum FROM {LAST_PRICES_SQL}"""


def stream_hourly_cuboid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shapes by event-time hour and color, counting rows over a day late separately."""
    shapes = read_shapes(spark, data_dir)
    is_late = col(IS_LATE)
    measures = [
        value_count("shape_count", when(~is_late, True)),
        total(FACT_VALUE, when(~is_late, col("y"))),
        value_count("late_count", when(is_late, True)),
    ]
    month = trunc(HOUR_START, "month")
    store = CellStore(
        spark, new_scratch_path(spark, "cells"), [HOUR_START, "color"], measures, month
    )
    side_output = Folder(spark, new_scratch_path(spark, "late-shapes"))
    replay_rows(
        shapes.select("result_id", "color", "y", "measured_at", "loaded_at"),
        "loaded_at",
        lambda df, run: cuboids.maintain_hourly_cuboid(
            df,
            "measured_at",
            "loaded_at",
            datetime.timedelta(hours=24),
            store,
            side_output,
            run,
        ),
    )
    return store.read()


STREAM_HOURLY_CUBOID_SQL = """
SELECT date_trunc('hour', measured_at) AS hour_start, color,
    count(*) FILTER (NOT late) AS shape_count, sum(if(late, 0, coalesce(y, 0))) AS fact_value,
    count(*) FILTER (late) AS late_count
FROM (SELECT *, loaded_at > measured_at + INTERVAL 24 HOUR AS late FROM shape_results)
WHERE measured_at IS NOT NULL GROUP BY ALL"""


def stream_edits_cuboid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the (state, city, type) sales cuboid from a streaming change feed."""
    dimensions = ["state", "city", "type"]
    feed = ChangeFeed("sale_id", [*dimensions, "price"])
    path = new_scratch_path(spark, "cuboid")
    sales = read_sales(spark, data_dir)
    sales_cuboid = ChangeFeedCuboid(path, dimensions, sale_measures(), sales, feed)
    edits = read_table(spark, data_dir, "home_sale_edits")
    replay_rows(
        edits,
        "sent_at",
        lambda df, run: cuboids.maintain_cuboid_from_change_feed(df, sales_cuboid, run),
    )
    return sales_cuboid.read()


STREAM_EDITS_CUBOID_SQL = f"""
SELECT state, city, type, {SALE_MEASURES_SQL} FROM {EDITED_SALES_SQL} GROUP BY ALL"""


def stream_cuboid_without_reimports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the (image, color) cuboid from a deduplicated stream of shapes."""
    dedup_keys = ["image_id", "color", "x", "y", "measured_at"]
    store = CellStore(
        spark, new_scratch_path(spark, "cells"), ["image_id", "color"], shape_measures()
    )
    replay_rows(
        read_shapes(spark, data_dir).select(*dedup_keys, "loaded_at"),
        "loaded_at",
        lambda df, run: cuboids.maintain_cuboid(
            cuboids.deduplicate_stream(df, dedup_keys), store, run
        ),
    )
    return store.read()


STREAM_CUBOID_WITHOUT_REIMPORTS_SQL = f"""
SELECT image_id, color, {SHAPE_MEASURES_SQL}
FROM (SELECT DISTINCT image_id, color, x, y, measured_at FROM shape_results) GROUP BY ALL"""
