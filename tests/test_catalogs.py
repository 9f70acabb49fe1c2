"""Tests for definition and condition catalogs against a pure-Python reference."""

import math
import re
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from cubeloom import settings
from cubeloom.jobs.catalogs import run_definitions, run_row_conditions
from cubeloom.queries import catalogs
from cubeloom.queries.tables import SCHEMAS, SHAPE_CUBE, read_table
from cubeloom.sources.folder import Folder
from cubeloom.sources.literal import create_local_dataframe
from tests import plain_json
from tests.awkward_tables import definition_xml
from tests.compare import assert_same_rows, fetch_records
from tests.plain_json import at


def nan_last(value):
    return math.isnan(value), value


MEASURES = {
    "sum": sum,
    "count": len,
    "min": lambda facts: min(facts, key=nan_last, default=None),
    "max": lambda facts: max(facts, key=nan_last, default=None),
    "avg": lambda facts: fmean(facts) if facts else None,
}


def read_expected_conditions(data_dir, condition_ids, catalog="saved_conditions"):
    """Parse conditions without cubeloom. Assumes string literals contain no quotes or colons."""

    def parse_condition(text):
        return plain_json.document_of(
            re.sub(r"([\w$]+):", r'"\1":', text.replace("'", '"'))
        )

    return {
        row["condition_id"]: parse_condition(row["condition_text"])
        for row in fetch_records(f"SELECT * FROM {catalog}", data_dir)
        if row["condition_id"] in condition_ids
    }


def compute_expected_cells(data_dir, catalog, valid_ids):
    """Yield the expected cells for each valid definition, parsing the XML without cubeloom."""
    for entry in fetch_records(f"SELECT * FROM {catalog}", data_dir):
        if entry["cube_id"] not in valid_ids:
            continue
        xml, facts_by_cell = re.sub(
            "(?s)<!--.*?-->", "", entry["definition_xml"]
        ), defaultdict(list)
        paths, names, (fact, *_), (measure, *_) = [
            re.findall(f"<{tag}>(.*?)</{tag}>", xml.replace("&amp;", "&"))
            for tag in ("columnname", "name", "fact", "measure")
        ]
        name_by_path = dict(zip(paths, names))
        for row in fetch_records(f"SELECT * FROM {entry['source_table']}", data_dir):
            facts_by_cell[tuple(at(row, path) for path in name_by_path)] += {
                at(row, fact)
            } - {None}
        labels = "".join(f"{name}$" for name in name_by_path.values())
        for cell, values in facts_by_cell.items():
            key = "".join("$" if x is None else f"{x}$" for x in cell)
            value = MEASURES[measure](values)
            yield entry["cube_id"], measure, labels, key, (
                None if value is None else float(value)
            )


@pytest.mark.parametrize(
    "tables, valid",
    [("sample_dir", range(1, 9)), ("awkward_dir", range(-1, 4)), ("empty_dir", [])],
)
def test_materializes_cuboid_for_each_valid_definition(spark, request, tables, valid):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (x[0], *x[2:])
        for x in compute_expected_cells(data_dir, "cube_definitions", valid)
    ]
    assert_same_rows(catalogs.materialize_defined_cuboids(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_materializes_measure_for_each_valid_definition(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = compute_expected_cells(data_dir, "measure_definitions", range(101, 117))
    assert_same_rows(catalogs.materialize_defined_measures(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        catalogs.materialize_defined_measures,
        catalogs.materialize_saved_conditions,
        catalogs.cuboid_under_any_condition,
    ],
)
def test_results_are_independent_of_catalog_group_size(
    spark, small_dir, configure, query
):
    single_group_df = query(spark, small_dir)
    configure({settings.CATALOG_GROUP_SIZE: "5"})
    assert_same_rows(query(spark, small_dir), single_group_df)


def test_handles_large_catalog_with_many_column_paths(spark, tmp_path):
    wide_df = spark.range(4).withColumns({f"c{n}": col("id") % 2 for n in range(70)})
    entries = [(n, "wide", definition_xml([("C", f"c{n}")], "id")) for n in range(70)]
    catalog_df = create_local_dataframe(spark, entries, SCHEMAS["cube_definitions"])
    target = Folder(spark, str(tmp_path / "cells"))
    rejects = Folder(spark, str(tmp_path / "bad"))
    expected = [
        (n, "sum", "C$", *cell)
        for n in range(70)
        for cell in (("0$", 2.0), ("1$", 4.0))
    ]
    assert_same_rows(
        run_definitions(catalog_df, {"wide": wide_df}, target, rejects), expected
    )


def test_all_condition_operators_on_raw_export(spark, sample_dir):
    lines = fetch_records("SELECT line FROM shape_dump_lines", sample_dir)
    facts_by_cell = defaultdict(list)
    documents = [
        x
        for x in (plain_json.document_of(row["line"]) for row in lines)
        if x is not None
    ]
    for condition_id, condition in read_expected_conditions(
        sample_dir, range(101, 142), "document_conditions"
    ).items():
        for document in documents:
            if plain_json.fact(document) is not None and plain_json.matches_condition(
                document, condition
            ):
                facts_by_cell[condition_id, *plain_json.cell(document)].append(
                    plain_json.fact(document)
                )
    expected = [
        (*cell, len(values), sum(values)) for cell, values in facts_by_cell.items()
    ]
    assert_same_rows(
        catalogs.cuboid_under_document_conditions(spark, sample_dir), expected
    )


@pytest.mark.parametrize(
    "tables, valid",
    [("sample_dir", range(1, 16)), ("awkward_dir", range(-1, 5)), ("empty_dir", [])],
)
def test_materializes_cuboid_for_each_valid_condition(spark, request, tables, valid):
    data_dir = request.getfixturevalue(tables)
    sums = defaultdict(float)
    shapes = fetch_records("SELECT * FROM shape_results", data_dir)
    for condition_id, condition in read_expected_conditions(data_dir, valid).items():
        for shape in shapes:
            if plain_json.matches_condition(shape, condition):
                sums[
                    condition_id, at(shape, "features.area"), shape["color"], shape["h"]
                ] += (shape["y"] or 0)
    expected = [(*cell, value) for cell, value in sums.items()]
    assert_same_rows(catalogs.materialize_saved_conditions(spark, data_dir), expected)


@pytest.mark.parametrize(
    "tables, valid",
    [
        ("sample_dir", range(1, 16)),
        ("awkward_dir", [-1, 0, 1, 2, 3, 4, 5, 6, 8, 9]),
        ("empty_dir", []),
    ],
)
def test_conditions_on_documents(spark, request, tables, valid):
    data_dir = request.getfixturevalue(tables)
    facts_by_cell = defaultdict(list)
    lines = fetch_records("SELECT line FROM shape_json_lines", data_dir)
    documents = [
        x
        for x in (plain_json.document_of(row["line"]) for row in lines)
        if x is not None
    ]
    for condition_id, condition in read_expected_conditions(data_dir, valid).items():
        # For documents, {$lte: null} is equivalent to {$eq: null}.
        condition = {
            k: None if x == {"$lte": None} else x for k, x in condition.items()
        }
        for document in documents:
            if plain_json.fact(document) is not None and plain_json.matches_condition(
                document, condition
            ):
                facts_by_cell[condition_id, *plain_json.cell(document)].append(
                    plain_json.fact(document)
                )
    expected = [
        (*cell, len(values), sum(values)) for cell, values in facts_by_cell.items()
    ]
    assert_same_rows(catalogs.cuboid_under_any_condition(spark, data_dir), expected)


def test_reports_invalid_definitions_and_partitions_output_by_cube_id(
    spark, small_dir, tmp_path
):
    target = Folder(spark, str(tmp_path / "cells"))
    rejects = Folder(spark, str(tmp_path / "bad"))
    sources = {
        name: read_table(spark, small_dir, name)
        for name in ("home_sales", "shape_results")
    }
    run_definitions(
        read_table(spark, small_dir, "cube_definitions"), sources, target, rejects
    )
    reasons = dict(rejects.read().collect())
    assert sorted(reasons) == list(range(9, 16))
    assert (
        "county" in reasons[9]
        and "tally" in reasons[10]
        and "garden_plots" in reasons[14]
    )
    assert len(list((tmp_path / "cells").glob("cube_id=*"))) == 8


def test_reports_invalid_conditions_and_partitions_output_by_condition_id(
    spark, small_dir, tmp_path
):
    target = Folder(spark, str(tmp_path / "cells"))
    rejects = Folder(spark, str(tmp_path / "bad"))
    conditions_df, shapes_df = [
        read_table(spark, small_dir, x) for x in ("saved_conditions", "shape_results")
    ]
    run_row_conditions(conditions_df, shapes_df, SHAPE_CUBE, target, rejects)
    reasons = dict(rejects.read().collect())
    assert sorted(reasons) == [16, 17, 18, 19] and "$about" in reasons[16]
    red_df = spark.read.parquet(str(tmp_path / "cells" / "condition_id=2"))
    assert {row.color for row in red_df.collect()} == {"red"}
