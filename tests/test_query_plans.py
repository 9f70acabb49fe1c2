"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from cubeloom.operators.cuboid import build_cuboid_from_definition
from cubeloom.queries.directory import discover_queries
from cubeloom.queries.tables import SHAPE_CUBE, read_table


@pytest.fixture
def explain(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, small_dir, explain):
    return lambda name: explain(discover_queries()[name](spark, small_dir))


def test_typed_condition_is_pushed_down_to_scan(spark, small_dir, explain):
    shapes_df = read_table(spark, small_dir, "shape_results")
    condition = "{color: 'blue', 'features.area': {$lt: 99.5}}"
    plan = explain(build_cuboid_from_definition(shapes_df, SHAPE_CUBE, condition))
    assert "EqualTo(color,blue)" in plan and "LessThan(features.area,100)" in plan
    assert "struct<color:string,y:double,h:bigint,features:struct<area:bigint>>" in plan
    assert "partial_sum" in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("filter_array_contents", 0),
        ("cuboid_sum", 1),
        ("cuboid_many_measures", 1),
        ("regression_cube", 1),
        ("rollup_geography", 2),
        ("tag_cube", 2),
        ("tile_pyramid", 2),
        ("period_comparison", 2),
        ("distinct_count_cube", 3),
    ],
)
def test_plan_has_single_scan_bounded_shuffles_and_no_python_udfs(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1 and plan.count("Exchange") <= shuffles
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)


def test_distinct_count_cube_does_not_group_by_entity_per_cuboid(plan_of):
    grouping_keys = re.findall(
        r"Aggregate\(keys?=\[(.*?)\]", plan_of("distinct_count_cube")
    )
    assert {len(keys.split(", ")) for keys in grouping_keys if "rolled_up" in keys} == {
        4
    }


@pytest.mark.parametrize(
    "name", ["top_cells_with_rest", "rollup_stored_keys", "reconcile_cells"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*, Partial", plan_of(name))


@pytest.mark.parametrize("name", ["filter_presence_and_type", "fact_to_double"])
def test_each_json_line_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


def test_low_support_iceberg_cells_are_pruned_without_extra_shuffle(
    spark, sample_dir, explain
):
    plan = explain(discover_queries()["iceberg_cube"](spark, sample_dir))
    operators = " ".join(re.findall(r"\b(Generate|Exchange|Scan)\b", plan))
    assert operators.startswith("Generate Exchange Scan Generate Exchange Scan")


def test_join_with_small_cube_avoids_shuffle(plan_of):
    assert "Exchange hashpartitioning" not in plan_of("compare_sales_to_cell")


def test_large_cube_uses_salted_sort_merge_join(plan_of, as_if_huge):
    assert re.search(r"SortMergeJoin .*_salt", plan_of("compare_sales_to_cell"))


def test_cuboid_size_estimation_scans_once_and_shuffles_only_summaries(plan_of):
    plan = plan_of("estimate_cuboid_sizes")
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2
    assert "Exchange" not in plan[plan.index("MapInArrow") :]
