"""Command-line interface for cubeloom jobs. Paths may be on any file system Spark can access."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from cubeloom.errors import CubeloomError, DefinitionError
from cubeloom.jobs import cell_targets, cuboid_job, totals_job
from cubeloom.jobs.stored_cubes import StoredCube
from cubeloom.operators.cells import DOCUMENT_ID
from cubeloom.operators.cuboid import grand_total
from cubeloom.operators.profile import profile_fields
from cubeloom.plans.conditions import build_row_predicate
from cubeloom.plans.definition import FACT_VALUE, CubeDefinition
from cubeloom.plans.lattice import Lattice
from cubeloom.queries.directory import discover_queries
from cubeloom.session import start_session
from cubeloom.sources import pairs
from cubeloom.sources.files import HadoopFileSystem
from cubeloom.sources.folder import Folder
from cubeloom.sources.json_lines import read_documents
from cubeloom.sources.lines import read_lines
from cubeloom.sources.versioned import VersionedTable
from cubeloom.workspace import get_application_folder, checkpoint, new_scratch_path

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_OPTIONS = {
    "definition": {
        "required": True,
        "help": "XML file with the dimensions, fact and measure",
    },
    "source": {"required": True, "help": "file or folder to read"},
    "source-format": {
        "default": "parquet",
        "help": "parquet (default), orc, json or csv",
    },
    "schema": {"help": "columns of the source, like 'city string, price int'"},
    "where": {"help": "condition, like \"{color: 'blue', h: {$lt: 100}}\""},
    "target": {"required": True, "help": "table of stored cells"},
    "target-format": {"help": "parquet (default), orc or json"},
    "overwrite": {
        "action": "store_true",
        "help": "replace the target's cells instead of adding",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on a bad line instead of quarantining it",
    },
    "import-path": {"help": "new folder for imported rows and quarantined lines"},
    "order-by": {
        "help": "unique field that says which record is last; JSON goes by line"
    },
    "staging": {"required": True, "help": "folder of staged key,value pairs"},
    "output": {"required": True, "help": "folder of the total"},
    "quarantine": {
        "help": "new folder for bad lines; then every comma splits, even in quotes"
    },
    "value-type": {
        "default": "bigint",
        "choices": ["bigint", "double"],
        "help": "of the pairs",
    },
    "up-to": {
        "type": int,
        "help": "store only cuboids of at most this many dimensions",
    },
    "by": {"nargs": "*", "default": [], "help": "dimensions to group by"},
    "name": {"required": True, "help": "name of a function in cubeloom.queries"},
    "data-dir": {
        "required": True,
        "help": "folder of the tables that the queries read",
    },
}


class ReconciliationError(CubeloomError):
    """A job's stored output does not reconcile with its input."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show or save its result and return the exit status."""
    given = _build_parser().parse_args(argv)
    spark = start_session(given.master)
    try:
        result = given.command(spark, given)
        if given.save:
            Folder(spark, given.save).create(result)
        else:
            result.show(truncate=False)
    except (CubeloomError, AnalysisException) as error:
        print(f"cubeloom: {error}", file=sys.stderr)
        return 1
    return 0


def _run_cuboid(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Aggregate the fact by the dimensions and write one document per cell to the target."""
    definition = _load_definition(spark, given)
    target = VersionedTable(spark, given.target, given.target_format)
    kwargs = {"target": target, "where": given.where, "overwrite": given.overwrite}
    if given.source_format not in ("csv", "json"):
        return cuboid_job.run_cuboid_job(_source(spark, given), definition, **kwargs)

    lines = read_lines(spark, given.source)
    import_path = given.import_path or new_scratch_path(spark, "import")
    kwargs.update(import_path=import_path, strict=given.strict)
    if given.source_format == "json":
        cuboid_job.run_json_cuboid_job(lines, definition, **kwargs)
    elif given.schema:
        cuboid_job.run_csv_cuboid_job(
            lines, StructType.fromDDL(given.schema), definition, **kwargs
        )
    else:
        cuboid_job.run_headed_csv_cuboid_job(lines, definition, **kwargs)
    print(f"imported rows and quarantined lines: {import_path}", file=sys.stderr)
    return target.read()


def _run_totals(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Stage the last fact of each cell and write their total."""
    definition = _load_definition(spark, given)
    paths = (given.staging, given.output)
    if given.order_by:
        source = _source(spark, given).read()
        return totals_job.run_totals_job(source, definition, given.order_by, *paths)
    if given.source_format != "json":
        raise DefinitionError(
            "only JSON Lines have an order of their own; give --order-by"
        )
    lines = read_lines(spark, given.source)
    import_path = given.import_path or new_scratch_path(spark, "import")
    total = totals_job.run_json_totals_job(
        lines,
        definition,
        *paths,
        import_path,
        given.strict,
        order_by=["file", "line_id"],
    )
    print(f"imported rows and quarantined lines: {import_path}", file=sys.stderr)
    return total


def _run_sum_pairs(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Write the total of staged key,value files."""
    if not given.quarantine:
        staged = pairs.read_pairs(spark, given.source, given.value_type)
        return totals_job.write_total(grand_total(staged, FACT_VALUE), given.output)
    lines = read_lines(spark, given.source)
    return totals_job.sum_pair_lines(
        lines, given.output, given.quarantine, given.strict
    )


def _run_check(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Recompute the staged total and reconcile it with the output, source and target if given."""
    if not (given.source or given.definition or given.target):
        sums = totals_job.check_staged_total(
            spark, given.staging, given.output, given.value_type
        )
        sums = checkpoint(sums)
        if given.output and (mismatch := sums.where(~col("agrees")).first()):
            raise ReconciliationError(
                f"the pairs sum to {mismatch.staged_total}, not {mismatch.stored_total}"
            )
        return sums if given.output else sums.select("pairs", "staged_total")
    if not (given.source and given.definition and given.target and given.output):
        raise DefinitionError(
            "checking a source takes --definition, --source, --target, --output"
        )
    comparisons = totals_job.reconcile_totals(
        source=_source(spark, given).read(),
        fact=_load_definition(spark, given).fact,
        documents=VersionedTable(spark, given.target).read(),
        staged=pairs.read_pairs(spark, given.staging),
        total=pairs.get_total_folder(spark, given.output).read(),
    )
    mismatch = comparisons.where(
        ~col("agrees") & (col("comparison") != "total_vs_source")
    ).first()
    if mismatch is not None:
        raise ReconciliationError(
            f"{mismatch.comparison} differs by {mismatch.difference}"
        )
    return comparisons


def _run_compact(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Deduplicate the target, keeping the latest document per key."""
    target = VersionedTable(spark, given.target)
    return cell_targets.compact(target.read(), DOCUMENT_ID, target)


def _run_cube(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Materialise a cuboid for every subset of the dimensions."""
    definition = _load_definition(spark, given)
    df = _source(spark, given).read()
    cuboids = (
        None if given.up_to is None else Lattice(definition.columns).up_to(given.up_to)
    )
    cube = _open_stored_cube(spark, given.target, definition)
    cube.build(
        definition.project(df.where(build_row_predicate(given.where, df.schema))),
        cuboids,
    )
    return cube.read()


def _run_ask(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Query a stored cube."""
    cube = _open_stored_cube(spark, given.target, _load_definition(spark, given))
    return cube.answer(given.by, given.where)


def _run_profile(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """List the fields in JSON Lines files and their value types."""
    fields = profile_fields(read_documents(read_lines(spark, given.source)))
    return fields.orderBy(desc("documents"), "path")


def _run_query(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run a built-in query."""
    queries = discover_queries()
    if given.name not in queries:
        raise DefinitionError(
            f"unknown query; choose from {', '.join(sorted(queries))}"
        )
    print(
        f"whatever the query stores goes to {get_application_folder(spark)}",
        file=sys.stderr,
    )
    return queries[given.name](spark, given.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    read_opts = ["definition", "source", "source-format", "schema"]
    write_opts = ["target", "target-format", "overwrite", "strict", "import-path"]
    commands: dict[str, tuple[Command, list[str]]] = {
        "cuboid": (_run_cuboid, [*read_opts, "where", *write_opts]),
        "totals": (
            _run_totals,
            [*read_opts, "order-by", "staging", "output", "strict", "import-path"],
        ),
        "sum-pairs": (
            _run_sum_pairs,
            ["source", "output", "value-type", "quarantine", "strict"],
        ),
        "check": (
            _run_check,
            [*read_opts, "target", "staging", "output", "value-type"],
        ),
        "compact": (_run_compact, ["target"]),
        "cube": (_run_cube, [*read_opts, "where", "target", "up-to"]),
        "ask": (_run_ask, ["definition", "target", "by", "where"]),
        "profile": (_run_profile, ["source"]),
        "query": (_run_query, ["name", "data-dir"]),
    }
    parser = argparse.ArgumentParser(prog="cubeloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            argument = subparser.add_argument(f"--{option}", **_OPTIONS[option])
            argument.required &= name != "check" or option == "staging"
        subparser.add_argument(
            "--save", help="write the result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
    return parser


def _load_definition(spark: SparkSession, given: argparse.Namespace) -> CubeDefinition:
    fs = HadoopFileSystem(spark, given.definition)
    if not fs.exists(given.definition):
        raise DefinitionError(f"no definition at {given.definition}")
    return CubeDefinition.from_xml(fs.read_bytes(given.definition))


def _source(spark: SparkSession, given: argparse.Namespace) -> Folder:
    if given.source_format == "csv":
        return Folder.csv_with_header(spark, given.source, given.schema)
    return Folder(spark, given.source, given.source_format, schema=given.schema)


def _open_stored_cube(
    spark: SparkSession, path: str, definition: CubeDefinition
) -> StoredCube:
    return StoredCube(spark, path, definition.columns, definition.fact_measures())
