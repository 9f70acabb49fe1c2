"""Convert cells to their storage formats: documents or key-value pairs with string keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, lit, lpad, struct

from cubeloom.functions import keys
from cubeloom.operators.cuboid import merge_cells
from cubeloom.plans.definition import FACT_VALUE
from cubeloom.plans.measures import Measure, row_count

DOCUMENT_ID, KEY = "_id", "dimensions"


def with_cell_key(cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Add the storage key column, ``dimensions``, after the dimension columns."""
    key = keys.build_cell_key(*_format_dimension_values(cells, dimensions))
    return cells.select(*dimensions, key.alias(KEY), *cells.drop(*dimensions).columns)


def build_cell_documents(
    cells: DataFrame, dimensions: Sequence[str], run: int, value_type: str = "double"
) -> DataFrame:
    """Build one document (``_id``, ``dimensions``, ``fact_value``) per cell.

    Each ID is the positive run number followed by a hash of the cell. IDs are stable across task
    retries, unique across cells and runs, and sort in run order.
    """
    formatted_values = _format_dimension_values(cells, dimensions)
    return cells.select(
        _document_id(run, keys.cell_id(*formatted_values)).alias(DOCUMENT_ID),
        keys.build_cell_key(*formatted_values).alias(KEY),
        col(FACT_VALUE).cast(value_type),
    )


def build_keyed_documents(values: DataFrame, run: int) -> DataFrame:
    """Build documents like ``build_cell_documents``, from input with one row per key."""
    return values.select(
        _document_id(run, keys.cell_id(KEY)).alias(DOCUMENT_ID), KEY, FACT_VALUE
    )


def migrate_legacy_documents(legacy_documents: DataFrame, id_col: str) -> DataFrame:
    """Convert legacy integer IDs to document IDs for run 0, preserving their sort order."""
    unsigned_id = col(id_col).cast("bigint").bitwiseXOR(lit(-(2**63)))
    document_id = _document_id(0, lpad(F.hex(unsigned_id), 16, "0"))
    return legacy_documents.select(document_id.alias(DOCUMENT_ID), KEY, FACT_VALUE)


def build_cell_pairs(cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build one (``dimensions``, ``fact_value``) pair per cell, with a dash-delimited key."""
    return cells.select(
        keys.build_pair_key(*_format_dimension_values(cells, dimensions)).alias(KEY),
        FACT_VALUE,
    )


def find_key_collisions(
    cells: DataFrame, formats: Mapping[str, Column], measures: Sequence[Measure]
) -> DataFrame:
    """Return the keys shared by two or more ``cells``, for each key format (``style``)."""
    entries = [
        struct(lit(name).alias("style"), key.alias(KEY))
        for name, key in formats.items()
    ]
    keyed = cells.select("*", inline(array(*entries)), lit(1).alias("cells"))
    key_counts = merge_cells(keyed, ["style", KEY], [row_count("cells"), *measures])
    return key_counts.where(col("cells") > 1)


def _document_id(run: int, suffix: Column) -> Column:
    return concat(lit(f"{run:016x}-"), suffix)


def _format_dimension_values(
    cells: DataFrame, dimensions: Sequence[str]
) -> list[Column]:
    return [
        keys.value_to_string(col(name), cells.schema[name].dataType)
        for name in dimensions
    ]
