"""Replay stored data through a streaming job to backfill its target or test restart recovery."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from cubeloom.sources.files import HadoopFileSystem
from cubeloom.sources.folder import Folder
from cubeloom.sources.lines import read_lines_stream
from cubeloom.streaming.batches import StreamConfig
from cubeloom.workspace import new_scratch_path

StreamingJob = Callable[[DataFrame, StreamConfig], StreamingQuery]

DEFAULT_NUM_DELIVERIES = 3

_DELIVERY_COLUMN = "delivery"


def replay_rows(
    df: DataFrame,
    arrival_col: str,
    job: StreamingJob,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay ``df`` as file deliveries ordered by ``arrival_col``, restarting ``job`` for each.

    ``spark.cubeloom.batchBytes`` determines how many micro-batches a delivery is split into.
    """
    scratch_path = new_scratch_path(df.sparkSession, "replay")
    input_folder = Folder(df.sparkSession, f"{scratch_path}/inbox", schema=df.schema)
    boundaries = df.agg(
        _compute_delivery_boundaries(arrival_col, num_deliveries)
    ).first()[0]
    deliveries_df = df.withColumn(
        _DELIVERY_COLUMN, _assign_delivery_number(df, arrival_col, boundaries)
    )
    _deliver_files(
        deliveries_df,
        [_DELIVERY_COLUMN],
        scratch_path,
        input_folder,
        lambda config: job(input_folder.watch(), config),
    )


def replay_text_files(
    lines_df: DataFrame,
    file_col: str,
    job: StreamingJob,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Like ``replay_rows``, but rebuild text files from a table of lines grouped by ``file_col``.

    A large file is delivered as several part files. If any line contains an embedded newline, a
    random token is used as the line separator so that records are not split.
    """
    spark = lines_df.sparkSession
    scratch_path = new_scratch_path(lines_df.sparkSession, "replay")
    boundaries, has_newlines = lines_df.agg(
        _compute_delivery_boundaries(file_col, num_deliveries),
        F.max(col("line").contains("\n")),
    ).first()
    separator = uuid.uuid4().hex if has_newlines else "\n"
    input_folder = Folder(
        spark, f"{scratch_path}/inbox", "text", {"lineSep": separator}
    )
    deliveries_df = lines_df.select(
        "line",
        file_col,
        _assign_delivery_number(lines_df, file_col, boundaries).alias(_DELIVERY_COLUMN),
    )
    _deliver_files(
        deliveries_df,
        [_DELIVERY_COLUMN, file_col],
        scratch_path,
        input_folder,
        lambda config: job(read_lines_stream(input_folder), config),
    )


def _compute_delivery_boundaries(arrival_col: str, num_deliveries: int) -> Column:
    """Return the inclusive ``arrival_col`` upper bounds of roughly equal-sized deliveries."""
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    return percentile_approx(arrival_col, quantiles, 100).cast("array<string>")


def _assign_delivery_number(
    df: DataFrame, arrival_col: str, boundaries: list[str] | None
) -> Column:
    arrival_type = df.schema[arrival_col].dataType
    exceeds_boundary = [
        col(arrival_col) > lit(boundary).cast(arrival_type)
        for boundary in (boundaries or [])[:-1]
    ]
    return sum(
        (condition.eqNullSafe(True).cast("int") for condition in exceeds_boundary),
        lit(0),
    )


def _deliver_files(
    deliveries_df: DataFrame,
    partition_cols: list[str],
    scratch_path: str,
    input_folder: Folder,
    start_query: Callable[[StreamConfig], StreamingQuery],
) -> None:
    """Stage all deliveries in one pass, then move each into ``input_folder`` and run the query."""
    spark = deliveries_df.sparkSession
    staging_path = f"{scratch_path}/waiting"
    fs = HadoopFileSystem(spark, scratch_path)
    Folder(spark, staging_path, input_folder.format, input_folder.options).create(
        deliveries_df, partition_cols
    )
    delivery_folders = [
        name for name in fs.names(staging_path) if name.startswith(_DELIVERY_COLUMN)
    ]
    if not delivery_folders:
        # Deliver one empty file so that the job still creates its target.
        delivery_folders = [_DELIVERY_COLUMN]
        empty_folder = Folder(
            spark,
            f"{staging_path}/{_DELIVERY_COLUMN}",
            input_folder.format,
            input_folder.options,
        )
        empty_folder.create(deliveries_df.drop(*partition_cols))
    for name in sorted(delivery_folders, key=lambda name: (len(name), name)):
        fs.move(f"{staging_path}/{name}", f"{input_folder.path}/{name}")
        start_query(StreamConfig(f"{scratch_path}/checkpoint")).awaitTermination()
