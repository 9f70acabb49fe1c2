"""End-to-end tests for the CLI commands, from input files to stored results."""

import shlex

import pytest

from cubeloom import VersionedTable
from cubeloom.cli import main
from tests.awkward_tables import definition_xml
from tests.compare import assert_same_rows

CSV_SOURCE_ARGS = (
    "--source @/sales.csv --source-format csv --schema 'id int, city string, price int'"
)
SALES_ARGS = f"--definition @/cube.xml {CSV_SOURCE_ARGS}"


@pytest.fixture
def run(tmp_path):
    """Return a CLI runner that expands ``@`` to a directory with a definition and sales data."""
    (tmp_path / "cube.xml").write_text(definition_xml([("Town", "city")], "price"))
    (tmp_path / "sales.csv").write_text(
        'id,city,price\n1,"A, B",10\n2,"A, B",20\n3,C,5\n'
    )
    (tmp_path / "sales.json").write_text(
        '{"city": ["C"], "price": "1.5"}\n{"price": 2}\n'
    )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in shlex.split(command)]
    )


def test_check_detects_cuboid_rerun_and_passes_after_compaction(run, capsys):
    check_command = (
        f"check {SALES_ARGS} --target @/cells --staging @/pairs --output @/total"
    )
    assert run(f"cuboid {SALES_ARGS} --target @/cells --target-format json") == 0
    assert (
        run(f"totals {SALES_ARGS} --order-by id --staging @/pairs --output @/total")
        == 0
    )
    assert "|total_sum|25 " in capsys.readouterr().out
    assert run(check_command) == 0
    assert run(f"cuboid {SALES_ARGS} --target @/cells") == 0
    assert run(check_command) == 1
    assert "cuboid_vs_source differs by -35" in capsys.readouterr().err
    assert run("compact --target @/cells") == 0
    assert run(check_command) == 0


def test_staged_files_are_summed_and_checked_without_the_source(run, tmp_path, capsys):
    assert (
        run(f"totals {SALES_ARGS} --order-by id --staging @/pairs --output @/total")
        == 0
    )
    assert run("sum-pairs --source @/pairs --output @/again") == 0
    assert capsys.readouterr().out.count("|total_sum|25 ") == 2
    assert (
        run("check --staging @/pairs")
        == run("check --staging @/pairs --output @/total")
        == 0
    )
    (tmp_path / "pairs" / "added.txt").write_text("D,1\n")
    assert run("check --staging @/pairs --output @/total") == 1
    assert "sum to 26, not 25" in capsys.readouterr().err


def test_schema_is_optional_for_json_totals_and_csv_cuboids(
    spark, run, tmp_path, capsys
):
    json_args = "--definition @/cube.xml --source @/sales.json --source-format json"
    assert run(f"totals {json_args} --staging @/pairs --output @/total") == 0
    assert "|total_sum|3.5 " in capsys.readouterr().out
    assert run("check --staging @/pairs --output @/total --value-type double") == 0
    csv_args = "--definition @/cube.xml --source @/sales.csv --source-format csv"
    assert run(f"cuboid {csv_args} --where '{{id: {{$gt: 1}}}}' --target @/cells") == 0
    stored_df = VersionedTable(spark, str(tmp_path / "cells")).read()
    assert_same_rows(stored_df.drop("_id"), [("A, B$", 20.0), ("C$", 5.0)])


def test_json_is_profiled_and_aggregated_with_filter(spark, run, tmp_path):
    assert run("profile --source @/sales.json --save @/fields") == 0
    assert spark.read.parquet(str(tmp_path / "fields")).count() == 3
    json_args = "--definition @/cube.xml --source @/sales.json --source-format json"
    assert run(f"""cuboid {json_args} --where "{{city: 'C'}}" --target @/cells""") == 0
    stored_df = VersionedTable(spark, str(tmp_path / "cells")).read()
    assert_same_rows(stored_df.drop("_id"), [('["C"]$', 1.5)])


def test_cube_is_stored_and_queried(spark, run, tmp_path):
    assert run(f"cube {SALES_ARGS} --target @/cube") == 0
    query_args = """--by Town --where "{Town: {$ne: 'C'}}" --save @/answer"""
    assert run(f"ask --definition @/cube.xml --target @/cube {query_args}") == 0
    assert_same_rows(spark.read.parquet(str(tmp_path / "answer")), [("A, B", 30)])


def test_runs_query_by_name(run, small_dir, capsys):
    assert run(f"query --name grand_total --data-dir {small_dir}") == 0
    assert "total_sum" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        f"cuboid {SALES_ARGS} --target @/cells --where '{{price'",
        f"cuboid --definition @/none.xml {CSV_SOURCE_ARGS} --target @/cells",
        "sum-pairs --source @/sales.csv --output @/cells --quarantine @/bad --strict",
        "cuboid --definition @/cube.xml --source @/none --target @/cells",
        "check --staging @/none",
        f"totals {SALES_ARGS} --staging @/cells --output @/total",
        "query --name none --data-dir @",
    ],
)
def test_invalid_input_reports_error_and_writes_no_output(run, tmp_path, capsys, line):
    assert run(line) == 1
    assert capsys.readouterr().err.startswith("cubeloom: ")
    assert not (tmp_path / "cells").exists()
