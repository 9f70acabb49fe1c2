"""Run the cuboid job for a catalog of definitions or conditions.

The catalog is processed in batches to keep query plan size bounded. Each batch is validated first
and invalid entries are written to the rejects folder. Valid entries share source scans, and each
cuboid is written to its own partition.
"""

import itertools
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_get,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from cubeloom import settings
from cubeloom.errors import ConditionError, DefinitionError
from cubeloom.functions.keys import CELL_KEY_TERMINATOR, build_cell_key
from cubeloom.functions.predicates import any_of
from cubeloom.operators.cuboid import cuboid, merge_cells
from cubeloom.plans.conditions import Condition
from cubeloom.plans.definition import FACT_VALUE, MEASURES, CubeDefinition
from cubeloom.plans.fields import field_column, field_type, is_text_or_integer
from cubeloom.plans.measures import (
    average,
    maximum,
    minimum,
    row_count,
    total,
    value_count,
)
from cubeloom.sources.folder import Folder
from cubeloom.sources.json_lines import (
    DOCUMENT,
    validate_documents,
    cube_fields,
    parse_json_lines,
)
from cubeloom.sources.lines import LOADED, Import
from cubeloom.sources.literal import create_local_dataframe

CUBE_ID, CONDITION_ID = "cube_id", "condition_id"

_DEFINITION_CELLS_SCHEMA = f"{CUBE_ID} bigint, measure string, labels string, dimensions string, {FACT_VALUE} double"
# Mergeable partial aggregates of a fact, and the ones each measure requires.
_AGGREGATES = {"sum": total, "count": value_count, "min": minimum, "max": maximum}
_AGGREGATES_BY_MEASURE = {
    **{name: [name] for name in _AGGREGATES},
    "avg": ["sum", "count"],
}


def run_definitions(
    catalog: DataFrame,
    sources: Mapping[str, DataFrame],
    target: Folder,
    rejects: Folder,
    measures: Collection[str] = MEASURES,
) -> DataFrame:
    """Build a cuboid for each catalog entry (``cube_id``, ``source_table``, ``definition_xml``).

    Dimensions must be string or integer fields, and the measure must be in ``measures``. Returns
    the stored cells, with the dimension display names in ``labels``, formatted like a cell key.
    """

    def parse_entry(entry: Row) -> tuple[str, CubeDefinition]:
        if entry.source_table not in sources:
            raise DefinitionError(f"unknown source {entry.source_table!r}")
        definition = CubeDefinition.from_xml(entry.definition_xml)
        _validate_definition(definition, sources[entry.source_table], measures)
        return entry.source_table, definition

    def build_cells(accepted: dict[int, tuple[str, CubeDefinition]]) -> DataFrame:
        cell_dfs = [
            create_local_dataframe(catalog.sparkSession, [], _DEFINITION_CELLS_SCHEMA)
        ]
        for (source, paths), definitions in _group_by_base_cuboid(accepted).items():
            cell_dfs.append(
                _aggregate_definition_group(sources[source], paths, definitions)
            )
        return reduce(DataFrame.unionByName, cell_dfs)

    return _run_catalog_in_batches(
        catalog, CUBE_ID, parse_entry, build_cells, target, rejects
    )


def run_row_conditions(
    catalog: DataFrame,
    rows: DataFrame,
    definition: CubeDefinition,
    target: Folder,
    rejects: Folder,
) -> DataFrame:
    """Build a filtered cuboid of typed rows for each ``condition_id`` and ``condition_text``.

    Only simple conditions on existing fields are accepted, so that a misspelt field is reported
    instead of silently matching nothing. Returns the stored cells.
    """

    def parse_entry(entry: Row) -> Column:
        condition = Condition.parse(entry.condition_text)
        condition.require_simple(rows.schema)
        return condition.on_rows(rows.schema)

    def build_cells(predicates: dict[int, Column]) -> DataFrame:
        facts = definition.project(
            rows.where(any_of(*predicates.values())), _met(predicates)
        )
        return _aggregate_by_condition(facts, predicates, definition)

    definition.validate(rows.schema)
    return _run_catalog_in_batches(
        catalog, CONDITION_ID, parse_entry, build_cells, target, rejects
    )


def run_document_conditions(
    catalog: DataFrame,
    lines: DataFrame,
    definition: CubeDefinition,
    target: Folder,
    rejects: Folder,
    import_path: str,
) -> DataFrame:
    """Like ``run_row_conditions``, but for JSON lines and with the full matching rules.

    The lines are parsed once and written to ``import_path``. Lines that are not valid documents or
    have a non-numeric fact are quarantined there.
    """

    def parse_entry(entry: Row) -> Column:
        return Condition.parse(entry.condition_text).on_documents(col("parsed"))

    def build_cells(predicates: dict[int, Column]) -> DataFrame:
        facts = loaded.select("record.*", _met(predicates))
        return _aggregate_by_condition(facts, predicates, definition)

    parsed = parse_json_lines(lines).withColumn("parsed", col(DOCUMENT))
    imported = Import.store(
        validate_documents(parsed, cube_fields(definition)), import_path
    )
    loaded = imported.folder.read().where(col("status") == LOADED)
    return _run_catalog_in_batches(
        catalog, CONDITION_ID, parse_entry, build_cells, target, rejects
    )


def _run_catalog_in_batches(
    catalog: DataFrame,
    id_column: str,
    parse_entry: Callable[[Row], object],
    build_cells: Callable[[dict], DataFrame],
    target: Folder,
    rejects: Folder,
) -> DataFrame:
    """Write each batch's cells to ``target`` and its invalid entries to ``rejects``."""
    spark = catalog.sparkSession
    target.require_absent()
    rejects.require_absent()
    entries = catalog.toLocalIterator()
    batch_size = settings.catalog_group_size(spark)
    while (batch := list(itertools.islice(entries, batch_size))) or not target.exists():
        accepted, rejected = {}, []
        for entry in batch:
            try:
                accepted[entry[id_column]] = parse_entry(entry)
            except (ConditionError, DefinitionError) as error:
                rejected.append((entry[id_column], str(error)))
        rejects.append(
            create_local_dataframe(
                spark, rejected, f"{id_column} bigint, reason string"
            )
        )
        target.append(build_cells(accepted), partition_by=[id_column])
    cells = target.read()
    return cells.select(id_column, *cells.drop(id_column).columns)


def _validate_definition(
    definition: CubeDefinition, rows: DataFrame, measures: Collection[str]
) -> None:
    definition.validate(rows.schema)
    if definition.measure not in measures:
        raise DefinitionError(
            f"the measure {definition.measure!r} is not among {list(measures)}"
        )
    if not isinstance(field_type(rows.schema, definition.fact), NumericType):
        raise DefinitionError(f"the fact {definition.fact!r} is not numeric")
    for path in definition.paths:
        if not is_text_or_integer(rows.schema, path):
            raise DefinitionError(f"{path!r} is not a text or integer field")


def _group_by_base_cuboid(
    accepted: Mapping[int, tuple[str, CubeDefinition]],
) -> dict[tuple, dict]:
    """Group definitions by the source and dimension paths of a base cuboid they roll up from."""
    groups = {}
    for cube_id in sorted(
        accepted, key=lambda entry_id: -len(accepted[entry_id][1].paths)
    ):
        source, definition = accepted[cube_id]
        candidates = (
            x for x in groups if x[0] == source and set(x[1]) >= set(definition.paths)
        )
        base_cuboid = next(candidates, (source, tuple(definition.paths)))
        groups.setdefault(base_cuboid, {})[cube_id] = definition
    return groups


def _aggregate_definition_group(
    rows: DataFrame, paths: Sequence[str], definitions: Mapping[int, CubeDefinition]
) -> DataFrame:
    """Aggregate the rows once by ``paths``, then roll up those base cells for each definition."""
    dimension_aliases = {path: f"_dimension{i}" for i, path in enumerate(paths)}
    required_aggs = {
        (d.fact, agg)
        for d in definitions.values()
        for agg in _AGGREGATES_BY_MEASURE[d.measure]
    }
    agg_aliases = {
        fact_agg: f"_figure{i}" for i, fact_agg in enumerate(sorted(required_aggs))
    }
    base_cells = cuboid(
        rows,
        [field_column(path).alias(name) for path, name in dimension_aliases.items()],
        [
            _AGGREGATES[agg](name, field_column(fact).cast("double"))
            for (fact, agg), name in agg_aliases.items()
        ],
    )

    def build_struct(cube_id: int, definition: CubeDefinition) -> Column:
        aggs = _AGGREGATES_BY_MEASURE[definition.measure]
        agg_columns = {agg: col(agg_aliases[definition.fact, agg]) for agg in aggs}
        values = [
            col(dimension_aliases[path]).cast("string") for path in definition.paths
        ]
        return struct(
            lit(cube_id).cast("bigint").alias(CUBE_ID),
            lit(definition.measure).alias("measure"),
            build_cell_key(*[lit(dim.name) for dim in definition.dimensions]).alias(
                "labels"
            ),
            array(*values, lit("")).alias("segments"),
            *[
                agg_columns.get(agg, lit(None)).cast("double").alias(agg)
                for agg in _AGGREGATES
            ],
        )

    cells = base_cells.select(
        inline(array(*itertools.starmap(build_struct, definitions.items())))
    )
    metadata_columns = [CUBE_ID, "measure", "labels"]
    if any(len(d.paths) < len(paths) for d in definitions.values()):
        measures = [agg_fn(agg, agg) for agg, agg_fn in _AGGREGATES.items()]
        cells = merge_cells(cells, [*metadata_columns, "segments"], measures)
    key = array_join("segments", CELL_KEY_TERMINATOR, null_replacement="")
    is_average = col("measure") == "avg"
    value = when(is_average, average("sum", "count")).otherwise(coalesce(*_AGGREGATES))
    return cells.select(
        *metadata_columns, key.alias("dimensions"), value.alias(FACT_VALUE)
    )


def _met(predicates: Mapping[int, Column]) -> Column:
    """Build a bitmask of the conditions that each row matches."""
    bits = [
        when(pred, 1 << bit).otherwise(0)
        for bit, pred in enumerate(predicates.values())
    ]
    return sum(bits, lit(0).cast("bigint")).alias("_met")


def _aggregate_by_condition(
    facts: DataFrame, condition_ids: Collection[int], definition: CubeDefinition
) -> DataFrame:
    """Pre-aggregate by condition bitmask, then explode and merge the cells per condition."""
    measures = [row_count("row_count"), *definition.fact_measures()]
    partial_cells = cuboid(
        facts.where("_met != 0"), ["_met", *definition.columns], measures
    )
    id_array = lit(list(condition_ids)).cast("array<bigint>")
    matched_ids = F.filter(id_array, lambda _, bit: bit_get("_met", bit) == 1)
    exploded = partial_cells.withColumn(CONDITION_ID, explode(matched_ids))
    return merge_cells(exploded, [CONDITION_ID, *definition.columns], measures)
