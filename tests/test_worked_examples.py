"""Tests on small inputs with hand-computed expected results."""

import random

import pytest
from pyspark.sql.functions import lit, nullif

from cubeloom import Condition, CubeDefinition, StoredCube, VersionedTable
from cubeloom.errors import BadLineError
from cubeloom.jobs.cuboid_job import run_headed_csv_cuboid_job
from cubeloom.operators.cuboid import build_cuboid_from_definition
from cubeloom.queries import cubes, imports, reports
from cubeloom.sources.literal import create_local_dataframe
from tests.awkward_tables import write
from tests.compare import assert_same_rows


def make_line_table(*files):
    """Build line table records from files, each given as a list of lines."""
    lines = [(file_id, line) for file_id, file in enumerate(files) for line in file]
    return [
        {"line_id": n, "file_id": file_id, "line": x}
        for n, (file_id, x) in enumerate(lines)
    ]


def write_sales_table(folder, *sales):
    columns = ("state", "city", "type", "price")
    return write(folder, {"home_sales": [dict(zip(columns, sale)) for sale in sales]})


def test_pair_and_fact_imports_report_status_for_every_line(spark, tmp_path):
    tables = {
        "staged_pair_lines": make_line_table(["a,1", '"b,""c",2', "d,e,3", ""]),
        "shape_json_lines": make_line_table(['{"y": "1e1"}', "{}", '{"y": true}', "{"]),
    }
    data_dir = write(tmp_path, tables)
    assert_same_rows(
        imports.scan_pairs(spark, data_dir),
        [
            (0, "loaded", None, "a", 1),
            (1, "loaded", None, 'b,"c', 2),
            (2, "rejected", "value is no 32-bit integer", None, None),
            (3, "rejected", "no value", None, None),
        ],
    )
    facts_df = imports.fact_to_double(spark, data_dir).select("status", "fact_value")
    expected = [
        ("loaded", 10.0),
        ("loaded", 0.0),
        ("mistyped", None),
        ("malformed", None),
    ]
    assert_same_rows(facts_df, expected)
    for query in (imports.scan_pairs, imports.fact_to_double):
        with pytest.raises(BadLineError):
            query(spark, data_dir, strict=True)


def test_csv_import_uses_per_file_headers(spark, tmp_path, as_if_huge):
    records = make_line_table(
        [
            "k,v,note,k",
            "a, 1.5 ,any,z",
            '"a",4e9,"x,""y",z',
            "",
            "k,v,note,k",
            "a,1",
            "a,$1,,z",
        ],
        ['"v",k', "2,a", '"",""', '3,"a'],
        ["K,other", "a,7"],
        ['k,"v', "a,1"],
    )
    lines_df = create_local_dataframe(
        spark, [x.values() for x in records], "line_id long, file long, line string"
    )
    target_table = VersionedTable(spark, str(tmp_path / "cells"))
    import_path = str(tmp_path / "import")
    job_args = (lines_df, CubeDefinition.of(["k"], "v"), target_table, import_path)
    with pytest.raises(BadLineError):
        run_headed_csv_cuboid_job(*job_args, strict=True)
    assert not list(tmp_path.iterdir())

    assert_same_rows(
        run_headed_csv_cuboid_job(*job_args),
        [("a", 3, 4_000_000_003.5), (None, 2, 0.0)],
    )
    assert_same_rows(
        target_table.read().drop("_id"), [("a$", 4_000_000_003.5), ("$", 0.0)]
    )
    rows_by_line_id = {
        row.line_id: row for row in spark.read.parquet(import_path).collect()
    }
    assert rows_by_line_id[2].record == (
        ["k", "v", "note", "k"],
        ["a", "4e9", 'x,"y', "z"],
    )
    assert {
        line_id: row.reason for line_id, row in rows_by_line_id.items() if row.reason
    } == {
        5: "2 fields instead of 4",
        6: "v is no number",
        10: "broken quoting",
        14: "broken quoting in the header",
    }


@pytest.mark.parametrize(
    "measure, value",
    [("min", 2**53 + 1), ("max", 2**63 - 1), ("sum", 2**63 + 2**53), ("count", 2)],
)
def test_bigint_facts_aggregate_without_precision_loss(spark, measure, value):
    df = create_local_dataframe(
        spark, [(2**53 + 1,), (2**63 - 1,), (None,)], "v bigint"
    )
    (actual,) = build_cuboid_from_definition(
        df, CubeDefinition.of([], "v", measure)
    ).first()
    assert actual == value and not isinstance(actual, float)


def test_averages_roll_up_from_sums_and_counts(spark, tmp_path):
    df = create_local_dataframe(
        spark, [("a", 1), ("a", 2), ("b", 6), ("c", None)], "k string, v int"
    )
    definition = CubeDefinition.of(["k"], "v", "avg")
    cube = StoredCube(spark, str(tmp_path), ["k"], definition.fact_measures())
    cube.build(definition.project(df), [["k"]])
    assert_same_rows(
        build_cuboid_from_definition(df, definition),
        [("a", 1.5), ("b", 6.0), ("c", None)],
    )
    assert cube.answer([]).first().fact_value == 3


def test_supports_deeply_nested_or_conditions(spark):
    df = spark.range(5).toDF("v")
    condition = Condition.parse(
        "{$or: [{v: 1}, " * 60 + "{$or: [" * 900 + "{v: 3}" + "]}" * 960
    )
    condition.require_simple(df.schema)
    assert_same_rows(df.where(condition.on_rows(df.schema)), [(1,), (3,)])


@pytest.mark.parametrize("seed", range(3))
def test_evaluates_deeply_nested_mixed_logical_operators(spark, seed):
    rng = random.Random(seed)
    all_values = {None, *range(200)}
    condition_text = "{v: {$lt: 100}}"
    expected = set(range(100))
    for _ in range(70):
        a, b = rng.sample(range(200), 2)
        condition_text, expected = rng.choice(
            [
                (
                    f"{{$or: [{{v: {a}}}, {condition_text}], v: {{$ne: {b}}}}}",
                    (expected | {a}) - {b},
                ),
                (f"{{$and: [{condition_text}, {{v: {{$ne: {a}}}}}]}}", expected - {a}),
                (
                    f"{{$nor: [{condition_text}, {{v: {a}}}]}}",
                    all_values - expected - {a},
                ),
            ]
        )
    df = spark.range(201).select(nullif("id", lit(200)).alias("v"))
    filtered_df = df.where(Condition.parse(condition_text).on_rows(df.schema))
    assert {row.v for row in filtered_df.collect()} == expected


def test_shares_and_ranks_within_hierarchy(spark, tmp_path):
    data_dir = write_sales_table(
        tmp_path, ("S", "a", "x", 30), ("S", "b", "x", 30), (None, "a", "x", 40)
    )
    assert_same_rows(
        reports.share_of_parent(spark, data_dir).where("depth < 3"),
        [
            (1, "S", None, None, 60, 0.6, 0.6, 1),
            (1, None, None, None, 40, 0.4, 0.4, 2),
            (2, "S", "a", None, 30, 0.5, 0.3, 1),
            (2, "S", "b", None, 30, 0.5, 0.3, 1),
            (2, None, "a", None, 40, 1.0, 0.4, 1),
        ],
    )


def test_cells_outside_top_five_are_aggregated_into_one_row(spark, tmp_path):
    prices = {"g": 9, "b": 5, None: 5, "a": 5, "c": 2, "d": 2, "e": None}
    data_dir = write_sales_table(
        tmp_path, *[("S", city, "x", price) for city, price in prices.items()]
    )
    ranked_cities = enumerate(["g", None, "a", "b", "c"], 1)
    top_rows = [("S", rank, city, "x", 1, prices[city]) for rank, city in ranked_cities]
    remainder_row = ("S", 6, None, None, 2, 2)
    assert_same_rows(
        reports.top_cells_with_rest(spark, data_dir), [*top_rows, remainder_row]
    )


def test_crosstab_distinguishes_empty_cells_from_null_prices(spark, tmp_path):
    sales = [
        ("S", "a", "House", 7),
        ("S", "a", "house", 2),
        ("S", None, "Apartment", None),
    ]
    data_dir = write_sales_table(tmp_path, *sales)
    assert_same_rows(
        reports.crosstab_city_by_type(spark, data_dir),
        [
            (False, "a", 7, None, None, None, 2, 9),
            (False, None, None, 0, None, None, None, 0),
            (True, None, 7, 0, None, None, 2, 9),
        ],
    )


def test_shape_with_multiple_tags_counts_once_per_cell(spark, tmp_path):
    shapes = [{"tags": ["a", "b", "a"], "y": 1.0}, {"tags": [None], "y": 2.0}]
    actual = cubes.tag_cube(spark, write(tmp_path, {"shape_results": shapes}))
    tag_cells = [("a", None, 1, 1.0), ("b", None, 1, 1.0), (None, None, 1, 2.0)]
    expected = [(grouping_id, *cell) for grouping_id in (0, 1) for cell in tag_cells]
    assert_same_rows(
        actual, expected + [(grouping_id, None, None, 2, 3.0) for grouping_id in (2, 3)]
    )
