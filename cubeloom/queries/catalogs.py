"""Queries that build cuboids from catalogs of cube definitions and saved filter conditions."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from cubeloom.jobs.catalogs import (
    run_definitions,
    run_document_conditions,
    run_row_conditions,
)
from cubeloom.plans.definition import MEASURES
from cubeloom.queries.tables import SHAPE_CUBE, SHAPE_DOCUMENT_CUBE, read_table
from cubeloom.sources.folder import Folder
from cubeloom.workspace import new_scratch_path


def materialize_defined_cuboids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a cuboid for each valid stored definition and report the invalid ones."""
    return _run_definition_catalog(spark, data_dir, "cube_definitions", ["sum"]).drop(
        "measure"
    )


def materialize_defined_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize cuboids for stored definitions that use sum, count, min, max or average."""
    return _run_definition_catalog(spark, data_dir, "measure_definitions", MEASURES)


def materialize_saved_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the shape cuboid for each valid saved condition and report the invalid ones."""
    cells = run_row_conditions(
        catalog=read_table(spark, data_dir, "saved_conditions"),
        rows=read_table(spark, data_dir, "shape_results"),
        definition=SHAPE_CUBE,
        target=Folder(spark, new_scratch_path(spark, "cuboids")),
        rejects=Folder(spark, new_scratch_path(spark, "rejected-conditions")),
    )
    return cells.drop("row_count")


def cuboid_under_any_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the shape cuboid for each saved condition on the schemaless export.

    Conditions also match array elements.
    """
    return _run_document_catalog(
        spark, data_dir, "saved_conditions", "shape_json_lines"
    )


def cuboid_under_document_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the shape cuboid for each document condition on the messier dump export.

    The conditions cover every predicate type.
    """
    return _run_document_catalog(
        spark, data_dir, "document_conditions", "shape_dump_lines"
    )


def _run_definition_catalog(
    spark: SparkSession, data_dir: str, catalog_table: str, measures: Collection[str]
) -> DataFrame:
    sources = {
        name: read_table(spark, data_dir, name)
        for name in ("home_sales", "shape_results")
    }
    return run_definitions(
        catalog=read_table(spark, data_dir, catalog_table),
        sources=sources,
        target=Folder(spark, new_scratch_path(spark, "cuboids")),
        rejects=Folder(spark, new_scratch_path(spark, "rejected-definitions")),
        measures=measures,
    )


def _run_document_catalog(
    spark: SparkSession, data_dir: str, catalog_table: str, source_table: str
) -> DataFrame:
    cells = run_document_conditions(
        catalog=read_table(spark, data_dir, catalog_table),
        lines=read_table(spark, data_dir, source_table),
        definition=SHAPE_DOCUMENT_CUBE,
        target=Folder(spark, new_scratch_path(spark, "cuboids")),
        rejects=Folder(spark, new_scratch_path(spark, "rejected-conditions")),
        import_path=new_scratch_path(spark, "import"),
    )
    return cells.withColumnRenamed("row_count", "shape_count")
