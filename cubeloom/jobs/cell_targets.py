"""Maintenance of cell document tables, where every rerun appends duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from cubeloom.functions.keys import cell_key_segment, is_valid_cell_key
from cubeloom.jobs.cuboid_job import next_run_id
from cubeloom.operators.cells import (
    DOCUMENT_ID,
    KEY,
    build_keyed_documents,
    with_cell_key,
)
from cubeloom.operators.cube import cube
from cubeloom.operators.cuboid import cuboid
from cubeloom.operators.joins import join_cells
from cubeloom.operators.last_facts import (
    get_latest_with_previous_value,
    get_latest_rows,
)
from cubeloom.plans.definition import FACT_VALUE
from cubeloom.plans.measures import row_count, total
from cubeloom.sources.folder import Folder
from cubeloom.sources.versioned import VersionedTable
from cubeloom.workspace import checkpoint


def compact(documents: DataFrame, order_by: str, target: VersionedTable) -> DataFrame:
    """Overwrite ``target`` with the latest document per key.

    ``documents`` may be read from ``target`` itself. Returns the retained documents, with the
    ``dropped`` document count and the ``previous_value`` for each key.
    """
    latest = checkpoint(
        get_latest_with_previous_value(documents, [KEY], FACT_VALUE, order_by)
    )
    target.replace(latest.select(*documents.columns))
    dropped_count = col("older").alias("dropped")
    return latest.select(KEY, order_by, FACT_VALUE, dropped_count, "previous_value")


def upsert_cells(
    cells: DataFrame, dimensions: Sequence[str], target: VersionedTable
) -> DataFrame:
    """Upsert summed cells into ``target``, leaving one document per key.

    Cells with colliding keys are summed together. Returns the target's keys and values with an
    ``outcome``: replaced, inserted or kept.
    """
    key_totals = cuboid(
        with_cell_key(cells, dimensions), [KEY], [total(FACT_VALUE, FACT_VALUE)]
    )
    updates = build_keyed_documents(key_totals, next_run_id(target))
    existing = (
        get_latest_rows(target.read(), [KEY], DOCUMENT_ID)
        if target.exists()
        else updates.limit(0)
    )

    def nest_columns(documents: DataFrame, alias: str) -> DataFrame:
        return documents.select(KEY, struct(*updates.columns).alias(alias))

    old, new = col("_old"), col("_new")
    outcome = (
        when(old.isNull(), "inserted").when(new.isNull(), "kept").otherwise("replaced")
    )
    joined = join_cells(
        nest_columns(existing, "_old"), nest_columns(updates, "_new"), [KEY], "full"
    )
    merged = checkpoint(
        joined.select(coalesce(new, old).alias("_kept"), outcome.alias("outcome"))
    )
    target.replace(merged.select("_kept.*"))
    outcomes = merged.select(f"_kept.{KEY}", "outcome")
    return join_cells(target.read(), outcomes, [KEY]).drop(DOCUMENT_ID)


def build_cube_from_keys(
    documents: DataFrame, order_by: str, dimensions: Sequence[str], quarantine: Folder
) -> DataFrame:
    """Build the full cube from the latest value per key, parsing ``dimensions`` from the keys.

    Use this when the source records are no longer available. Documents with malformed keys are
    quarantined.
    """
    is_valid = is_valid_cell_key(col(KEY), len(dimensions))
    reason = lit(f"the key does not have {len(dimensions)} segments").alias("reason")
    quarantine.create(documents.where(~is_valid).select(order_by, KEY, reason))
    segments = {
        name: cell_key_segment(col(KEY), i) for i, name in enumerate(dimensions)
    }
    cells = get_latest_rows(documents.where(is_valid), [KEY], order_by).withColumns(
        segments
    )
    return cube(cells, dimensions, [row_count("cells"), total(FACT_VALUE, FACT_VALUE)])
