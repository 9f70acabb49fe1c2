"""Check that each query with reference SQL returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cubeloom.queries.directory import discover_queries, get_reference_sql
from tests.awkward_tables import build, with_extremes, without_values, write
from tests.compare import assert_matches_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


def check(spark, query_name, data_dir):
    try:
        assert_matches_sql(
            QUERIES[query_name](spark, data_dir),
            get_reference_sql(QUERIES[query_name]),
            data_dir,
        )
    except Exception as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


@pytest.fixture(scope="module")
def all_dirs(sample_dir, awkward_dir, empty_dir, tmp_path_factory):
    variant_dirs = [
        write(tmp_path_factory.mktemp(transform.__name__), transform(build(2)))
        for transform in (with_extremes, without_values)
    ]
    return [sample_dir, awkward_dir, empty_dir, *variant_dirs]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, name, all_dirs):
    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda data_dir: check(spark, name, data_dir), all_dirs))


@pytest.mark.parametrize(
    "name",
    [
        "compare_sales_to_cell",
        "cumulative_cuboid",
        "dense_cell_regions",
        "equal_depth_band_cuboid",
        "last_fact_per_cell",
        "maintain_cuboid_under_edits",
        "median_cube",
        "share_of_parent",
        "stream_cuboid_without_reimports",
        "surprising_cells",
    ],
)
def test_large_input_plan_matches_reference_sql(spark, name, awkward_dir, as_if_huge):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "filter_array_contents",
        "import_json_documents",
        "import_sales_csv",
        "period_comparison",
        "refresh_cuboid_by_load",
        "rollup_calendar",
        "stream_hourly_cuboid",
        "sum_staged_pairs",
        "tag_cube",
    ],
)
def test_results_are_independent_of_time_zone_and_ansi_mode(
    spark, name, awkward_dir, configure
):
    configure(
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ansi.enabled": "false",
        }
    )
    check(spark, name, awkward_dir)
