"""Tests for the cuboid job's aggregation results and persisted output."""

from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from cubeloom import (
    CubeDefinition,
    Folder,
    VersionedTable,
    run_csv_cuboid_job,
    run_cuboid_job,
    run_json_cuboid_job,
)
from cubeloom.errors import BadLineError, ConditionError, DefinitionError, StorageError
from cubeloom.operators.cells import build_cell_documents
from cubeloom.operators.cuboid import build_cuboid_from_definition
from cubeloom.sources.lines import Import
from cubeloom.sources.literal import create_local_dataframe
from tests.compare import assert_same_rows, collect_sorted_rows

AB_CUBE_DEFINITION = CubeDefinition.of(["a", "b"], "v")


@pytest.fixture
def source(spark, tmp_path):
    rows = [
        ("p$q", "r", 1),
        ("p", "q$r", 2),
        ("x", None, 3),
        ("x", "", 4),
        (None, "x", None),
    ]
    folder = Folder(spark, str(tmp_path / "source"))
    folder.create(create_local_dataframe(spark, rows, "a string, b string, v int"))
    return folder


def make_line_table(spark, *lines):
    return create_local_dataframe(
        spark, list(enumerate(lines)), "line_id bigint, line string"
    )


@pytest.mark.parametrize("kind", [Folder, VersionedTable])
@pytest.mark.parametrize("format", ["parquet", "json", "orc"])
def test_cells_with_colliding_keys_are_not_merged(
    spark, source, tmp_path, kind, format
):
    documents = run_cuboid_job(
        source, AB_CUBE_DEFINITION, kind(spark, str(tmp_path / "cells"), format)
    )
    expected = [
        ("p$q$r$", 1.0),
        ("p$q$r$", 2.0),
        ("x$$", 3.0),
        ("x$$", 4.0),
        ("$x$", 0.0),
    ]
    assert_same_rows(documents.drop("_id"), expected)
    assert documents.select("_id").distinct().count() == 5


def test_reruns_append_unless_overwrite_is_set(spark, source, tmp_path):
    target = VersionedTable(spark, str(tmp_path / "cells"))
    initial_rows = collect_sorted_rows(
        run_cuboid_job(source, AB_CUBE_DEFINITION, target)
    )
    all_rows = collect_sorted_rows(run_cuboid_job(source, AB_CUBE_DEFINITION, target))
    assert all_rows[:5] == initial_rows and len({row[0] for row in all_rows}) == 10
    assert (
        run_cuboid_job(
            source, AB_CUBE_DEFINITION, target, "{v: {$gt: 2}}", overwrite=True
        ).count()
        == 2
    )
    with pytest.raises(StorageError):
        run_cuboid_job(
            source,
            AB_CUBE_DEFINITION,
            Folder(spark, str(tmp_path / "plain")),
            overwrite=True,
        )


def test_invalid_definition_or_filter_fails_before_writing(spark, source, tmp_path):
    target = Folder(spark, str(tmp_path / "cells"))
    with pytest.raises(DefinitionError):
        run_cuboid_job(source, CubeDefinition.of(["c"], "v"), target)
    for condition in ("{v: {$about: 1}}", "{c: 1}"):
        with pytest.raises(ConditionError):
            run_cuboid_job(source, AB_CUBE_DEFINITION, target, condition)
    assert not target.exists()


@pytest.mark.parametrize(
    "dimensions, fact, measure, expected",
    [
        ([], "v", "sum", [("", 4e9)]),
        (["m.k"], "m.k", "sum", [("7$", 14.0), ("$", 0.0)]),
        (["m", "tags"], "text", "sum", [('{"k":7}$["a",null]$', 16.5), ("$$", 0.0)]),
        ([], "exact", "sum", [("", 0.3)]),
        ([], "text", "count", [("", 2.0)]),
        (["m.k"], "text", "min", [("7$", 1.5), ("$", None)]),
        ([], "text", "max", [("", 15.0)]),
    ],
)
def test_supports_nested_fields_string_facts_and_other_measures(
    spark, dimensions, fact, measure, expected
):
    df = create_local_dataframe(
        spark,
        [
            (2_000_000_000, {"k": 7}, ["a", None], " 1.5 ", Decimal("0.1")),
            (2_000_000_000, {"k": 7}, ["a", None], "+1.5e1", Decimal("0.2")),
            (None, None, None, None, None),
        ],
        "v int, m struct<k: int>, tags array<string>, text string, exact decimal(5, 1)",
    )
    definition = CubeDefinition.of(dimensions, fact, measure)
    documents = build_cell_documents(
        build_cuboid_from_definition(df, definition), definition.columns, run=1
    )
    assert collect_sorted_rows(documents.drop("_id")) == collect_sorted_rows(expected)
    assert build_cuboid_from_definition(df.limit(0), definition).isEmpty()


def test_non_numeric_string_fact_raises(spark):
    df = create_local_dataframe(
        spark, [("x", "y", "NaN")], "a string, b string, v string"
    )
    with pytest.raises(Exception, match="fact is not a number"):
        build_cuboid_from_definition(df, AB_CUBE_DEFINITION).collect()


def test_unparseable_value_raises_instead_of_defaulting_to_zero(spark, tmp_path):
    (tmp_path / "rows.json").write_text('{"a": "x", "b": "y", "v": "many"}\n')
    source = Folder(
        spark, str(tmp_path / "rows.json"), "json", schema="a string, b string, v int"
    )
    target = VersionedTable(spark, str(tmp_path / "cells"))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_cuboid_job(source, AB_CUBE_DEFINITION, target)
    assert not target.exists()


def run_on_json(spark, *args, **kwargs):
    lines = make_line_table(
        spark, '{"a": 1, "v": "2"}', '{"a": 1, "v": true}', '{"a": 1', '{"v": []}'
    )
    return run_json_cuboid_job(
        lines, AB_CUBE_DEFINITION, *args, where="{a: 1}", **kwargs
    )


def run_on_csv(spark, *args, **kwargs):
    lines = make_line_table(spark, "1,,2", "1,,two", '"1,,2', "a,b,v", "", "9,,2")
    schema = StructType.fromDDL("a int, b string, v int")
    return run_csv_cuboid_job(
        lines, schema, AB_CUBE_DEFINITION, *args, where="{a: 1}", **kwargs
    )


@pytest.mark.parametrize(
    "run, quarantined",
    [
        (run_on_json, [(1, "v is no number"), (2, "not one JSON object")]),
        (run_on_csv, [(1, "v is no int"), (2, "broken quoting")]),
    ],
)
def test_bad_lines_are_quarantined_or_raise_in_strict_mode(
    spark, tmp_path, run, quarantined
):
    target = VersionedTable(spark, str(tmp_path / "cells"))
    import_path = str(tmp_path / "import")
    with pytest.raises(BadLineError, match="line_id: 1"):
        run(spark, target, import_path, strict=True)
    assert not list(tmp_path.iterdir())

    run(spark, target, import_path)
    assert_same_rows(target.read().drop("_id"), [("1$$", 2.0)])
    quarantine_df = Import(Folder(spark, import_path)).quarantine()
    assert_same_rows(
        quarantine_df.where("line IS NOT NULL").select("line_id", "reason"), quarantined
    )
