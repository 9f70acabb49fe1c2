"""Totals job, which sums the last fact of each cell, and reconciliation checks for job outputs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, IntegralType

from cubeloom.errors import DefinitionError
from cubeloom.operators.cells import build_cell_pairs
from cubeloom.operators.cuboid import grand_total
from cubeloom.operators.last_facts import get_last_facts
from cubeloom.plans.conditions import Condition
from cubeloom.plans.definition import FACT_VALUE, CubeDefinition
from cubeloom.plans.fields import field_column, field_type
from cubeloom.plans.measures import row_count, total_where, value_count
from cubeloom.sources import pairs
from cubeloom.sources.folder import Folder
from cubeloom.sources.json_lines import validate_cube_documents
from cubeloom.sources.lines import Import, bad_lines, require_valid_lines
from cubeloom.workspace import checkpoint

# Relative tolerance for rounding differences from summing the same doubles in a different order.
TOLERANCE = 1e-11

# Maps each comparison to the names of its (expected, stored) totals.
_COMPARISONS = {
    "cuboid_vs_source": ("source", "cuboid"),
    "total_vs_staged": ("staged", "total"),
    "total_vs_source": ("source", "total"),
}


def run_totals_job(
    source: DataFrame,
    definition: CubeDefinition,
    order_by: str,
    staging_path: str,
    output_path: str,
) -> DataFrame:
    """Stage each cell's last fact as text, sum the staged pairs and return the total written.

    To sum all facts instead, use ``grand_total``.
    """
    pairs.get_total_folder(source.sparkSession, output_path).require_absent()
    staged = stage_last_facts(source, definition, order_by, staging_path)
    return write_total(grand_total(staged, FACT_VALUE), output_path)


def run_json_totals_job(
    lines: DataFrame,
    definition: CubeDefinition,
    staging_path: str,
    output_path: str,
    import_path: str,
    strict: bool = False,
    order_by: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Run the job on schemaless JSON lines, ordered by the ``order_by`` columns.

    Fractional facts are not truncated. Returns the total written, with ``pairs`` and ``bad_lines``
    counts. Invalid lines never supersede a fact and are quarantined under ``import_path``. In
    ``strict`` mode they fail the job before anything is written.
    """
    spark = lines.sparkSession
    output = pairs.get_total_folder(spark, output_path, "double")
    output.require_absent()
    validated = validate_cube_documents(lines, definition, Condition({}))
    imported = Import.store(validated, import_path, strict)
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    facts = imported.table(sort_key.alias("_order"))
    cells = get_last_facts(facts, definition.columns, FACT_VALUE, "_order")
    pairs.write_pairs(build_cell_pairs(cells, definition.columns), staging_path)
    staged = pairs.read_pairs(spark, staging_path, "double")
    summary = checkpoint(grand_total(staged, FACT_VALUE, row_count("pairs")))
    output.create(summary.drop("pairs"))
    return summary.withColumn(
        "bad_lines", lit(imported.quarantine().count()).cast("bigint")
    )


def stage_last_facts(
    source: DataFrame, definition: CubeDefinition, order_by: str, staging_path: str
) -> DataFrame:
    """Overwrite the staging area with each cell's last integer fact and read the pairs back."""
    definition.validate(source.schema)
    if not isinstance(field_type(source.schema, definition.fact), IntegralType):
        raise DefinitionError(
            f"staged pairs need an integer fact, and {definition.fact!r} is none"
        )
    if field_type(source.schema, order_by) is None:
        raise DefinitionError(f"unknown order field {order_by!r}")
    fact = field_column(definition.fact)
    sort_key = field_column(order_by)
    projected = definition.project(
        source, fact.alias("_fact"), sort_key.alias("_order")
    )
    cells = get_last_facts(projected, definition.columns, "_fact", "_order")
    pairs.write_pairs(build_cell_pairs(cells, definition.columns), staging_path)
    return pairs.read_pairs(source.sparkSession, staging_path)


def sum_pair_lines(
    lines: DataFrame, output_path: str, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Write the total of unquoted pair lines and return it with ``good_lines`` and ``bad_lines``.

    Invalid lines are quarantined. In ``strict`` mode they fail the job before anything is written.
    """
    pairs.get_total_folder(lines.sparkSession, output_path).require_absent()
    validated = pairs.validate_pair_lines(lines)
    if strict:
        require_valid_lines(validated)
    else:
        Folder(lines.sparkSession, quarantine_path).create(bad_lines(validated))
    value = col("record")[FACT_VALUE]
    counts = [value_count("good_lines", value), value_count("bad_lines", "reason")]
    summary = checkpoint(
        grand_total(validated, value, *counts).where(col("good_lines") > 0)
    )
    pairs.get_total_folder(lines.sparkSession, output_path).create(
        summary.select("label", "total")
    )
    return summary


def write_total(total: DataFrame, output_path: str) -> DataFrame:
    """Write a ``grand_total`` to a new folder and read it back.

    The total is computed before the folder is created, so a failed run does not block a retry.
    """
    output = pairs.get_total_folder(
        total.sparkSession, output_path, dict(total.dtypes)["total"]
    )
    output.require_absent()
    output.create(checkpoint(total))
    return output.read()


def check_staged_total(
    spark: SparkSession,
    staging_path: str,
    output_path: str | None = None,
    value_type: str = "bigint",
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Sum the staged files and compare the result with the total at ``output_path``, if given.

    Returns one row of (pairs, staged_total, stored_total, difference, agrees), or no rows if there
    are neither pairs nor a total. A missing staging path or an invalid pair fails the check.
    Nothing is written.
    """
    values = pairs.read_pairs(spark, staging_path, value_type)
    values = values.withColumn("stored", lit(None).cast(value_type))
    if output_path is not None:
        output_df = pairs.get_total_folder(spark, output_path, value_type).read()
        stored = output_df.select(col("total").alias("stored"))
        values = values.unionByName(stored, allowMissingColumns=True)
    stored_total = total_where("stored_total", "stored", isnotnull("stored"))
    sums = grand_total(
        values, FACT_VALUE, value_count("pairs", "dimensions"), stored_total
    )
    return sums.select(
        "pairs",
        col("total").alias("staged_total"),
        "stored_total",
        (col("total") - col("stored_total")).alias("difference"),
        _totals_match(sums, "total", "stored_total", tolerance).alias("agrees"),
    )


def reconcile_totals(
    source: DataFrame,
    fact: str,
    documents: DataFrame,
    staged: DataFrame,
    total: DataFrame,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compare stored cell ``documents`` and a stored ``total`` with recomputed sums.

    The first two comparisons verify the job outputs. The third shows how much of the source total
    is lost by keeping only last facts. Sums of doubles are compared with a relative ``tolerance``.
    """
    totals = {
        "source": grand_total(source, field_column(fact)),
        "cuboid": grand_total(documents, FACT_VALUE),
        "staged": grand_total(staged, FACT_VALUE),
        "total": total,
    }
    tagged = [df.withColumn("figure", lit(name)) for name, df in totals.items()]
    pivoted = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("label")
        .agg(*[F.sum(when(col("figure") == x, col("total"))).alias(x) for x in totals])
    )
    comparisons = [
        struct(
            lit(name).alias("comparison"),
            col(expected).alias("expected_total"),
            col(stored).alias("stored_total"),
            (col(expected) - col(stored)).alias("difference"),
            _totals_match(pivoted, expected, stored, tolerance).alias("agrees"),
        )
        for name, (expected, stored) in _COMPARISONS.items()
    ]
    return pivoted.select(inline(array(*comparisons)))


def _totals_match(sums: DataFrame, left: str, right: str, tolerance: float) -> Column:
    is_equal = col(left).eqNullSafe(col(right))
    if not isinstance(sums.schema[left].dataType, DoubleType):
        return is_equal
    rel_diff = try_divide(
        F.abs(col(left) - col(right)), greatest(F.abs(left), F.abs(right))
    )
    return is_equal | (rel_diff <= tolerance).eqNullSafe(True)
