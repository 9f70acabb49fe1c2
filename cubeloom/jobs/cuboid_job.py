"""Cuboid job: filter a collection, aggregate the fact by cell and write one document per cell."""

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cubeloom.errors import StorageError
from cubeloom.functions.evaluation import with_column_no_inline
from cubeloom.operators.cells import build_cell_documents
from cubeloom.operators.cuboid import cuboid, build_cuboid_from_definition
from cubeloom.plans.conditions import Condition, as_condition, build_row_predicate
from cubeloom.plans.definition import FACT_VALUE, CubeDefinition
from cubeloom.plans.measures import row_count
from cubeloom.sources import csv_lines
from cubeloom.sources.folder import Folder
from cubeloom.sources.json_lines import validate_cube_documents
from cubeloom.sources.lines import Import
from cubeloom.sources.versioned import VersionedTable
from cubeloom.workspace import checkpoint

Store = Folder | VersionedTable


def run_cuboid_job(
    source: Store,
    definition: CubeDefinition,
    target: Store,
    where: Condition | Column | str | None = None,
    overwrite: bool = False,
    value_type: str = "double",
) -> DataFrame:
    """Run the job on typed rows and return all documents in the target after the write.

    The definition and the filter condition are validated before anything is written.
    """
    cells = build_cuboid_from_definition(source.read(), definition, where)
    store_cells(cells, definition.columns, target, overwrite, value_type)
    return target.read()


def run_json_cuboid_job(
    lines: DataFrame,
    definition: CubeDefinition,
    target: Store,
    import_path: str,
    where: Condition | str | None = None,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Run the job on schemaless JSON lines and return the cells written.

    Each line is parsed once. Lines that are not documents, and matching documents with a
    non-numeric fact, are quarantined under ``import_path``. In ``strict`` mode they fail the job
    before anything is written.
    """
    validated = validate_cube_documents(lines, definition, as_condition(where))
    facts = Import.store(validated, import_path, strict)
    cells = checkpoint(
        cuboid(facts.table(), definition.columns, [definition.fact_measure()])
    )
    store_cells(cells, definition.columns, target, overwrite)
    return cells


def run_csv_cuboid_job(
    lines: DataFrame,
    schema: StructType,
    definition: CubeDefinition,
    target: Store,
    import_path: str,
    where: Condition | Column | str | None = None,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Import CSV lines under ``import_path``, run the job on them and return its cells."""
    definition.validate(schema)
    predicate = build_row_predicate(where, schema)
    facts = Import.store(
        csv_lines.validate_csv_lines(lines, schema), import_path, strict
    )
    cells = checkpoint(
        build_cuboid_from_definition(facts.table(), definition, predicate)
    )
    store_cells(cells, definition.columns, target, overwrite)
    return cells


def run_headed_csv_cuboid_job(
    lines: DataFrame,
    definition: CubeDefinition,
    target: Store,
    import_path: str,
    file: str = "file",
    where: Condition | str | None = None,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Like ``run_csv_cuboid_job``, but read column names from the header of each ``file``.

    All columns are imported as strings, and only the fact is validated. The returned cells also
    include a ``row_count`` column.
    """
    predicate = as_condition(where).on_documents(col("document"))
    validated = csv_lines.validate_lines_against_header(lines, file, definition.fact)
    records = Import.store(validated, import_path, strict).table()
    if where is not None:
        records = with_column_no_inline(
            records, "document", csv_lines.record_as_document()
        ).where(predicate)
    fields = [
        *map(csv_lines.named_text, definition.paths),
        csv_lines.named_number(definition.fact),
    ]
    facts = records.select(*fields).toDF(*definition.columns, FACT_VALUE)
    measures = [row_count("row_count"), definition.fact_measure()]
    cells = checkpoint(cuboid(facts, definition.columns, measures))
    store_cells(cells, definition.columns, target, overwrite)
    return cells


def store_cells(
    cells: DataFrame,
    dimensions: Sequence[str],
    target: Store,
    overwrite: bool = False,
    value_type: str = "double",
) -> None:
    """Append one document per cell, or replace a versioned target's contents if ``overwrite``.

    A ``value_type`` of ``bigint`` keeps integer sums exact beyond a double's 53 bits of precision.
    """
    documents = build_cell_documents(cells, dimensions, next_run_id(target), value_type)
    if not overwrite:
        target.append(documents)
    elif isinstance(target, VersionedTable):
        target.replace(documents)
    else:
        raise StorageError("only a versioned target can be overwritten")


def next_run_id(target: Store) -> int:
    """Return an increasing run ID: the next version of ``target``, or the time in microseconds."""
    return (
        target.version + 1
        if isinstance(target, VersionedTable)
        else time.time_ns() // 1000
    )
