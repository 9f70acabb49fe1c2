"""Property-based tests for aggregation invariants."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cubeloom.operators.cube import cube
from cubeloom.operators.cuboid import cuboid, grand_total, merge_cells
from cubeloom.operators.last_facts import get_last_facts
from cubeloom.plans import measures
from cubeloom.sources.literal import create_local_dataframe
from tests.compare import assert_same_rows

RECORDS = st.lists(
    st.tuples(
        st.sampled_from([None, "", "a", "a$"]),
        st.sampled_from([None, 0, 1]),
        st.none() | st.integers(-(2**31), 2**31 - 1),
    ),
    min_size=1,
    max_size=30,
)

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def table(spark, records):
    indexed_rows = [(row_id, *record) for row_id, record in enumerate(records)]
    return create_local_dataframe(spark, indexed_rows, "id int, a string, b int, v int")


@few_examples
@given(RECORDS)
def test_every_cuboid_sums_to_the_grand_total(spark, records):
    df = table(spark, records)
    expected = sum(v or 0 for *_, v in records)
    cube_df = cube(df, ["a", "b"], [measures.total("total", "v")])
    assert_same_rows(
        cube_df.groupBy("rolled_up").sum("total"), [(i, expected) for i in range(4)]
    )
    assert_same_rows(grand_total(df, "v"), [("total_sum", expected)])


@few_examples
@given(RECORDS, st.integers(2, 5))
def test_merged_partial_aggregates_match_full_aggregation(
    spark, records, num_partitions
):
    all_measures = [
        measures.row_count("rows"),
        measures.value_count("values", "v"),
        measures.total("total", "v"),
        measures.total_where("total_of_ones", "v", col("b") == 1),
        measures.minimum("least", "v"),
        measures.maximum("greatest", "v"),
        *measures.last_fact("last", "v", "id"),
    ]
    df = table(spark, records)
    partial_df = cuboid(
        df.repartition(num_partitions),
        ["a", F.hash("id") % num_partitions],
        all_measures,
    )
    assert_same_rows(
        merge_cells(partial_df, ["a"], all_measures), cuboid(df, ["a"], all_measures)
    )


@few_examples
@given(RECORDS)
def test_later_facts_overwrite_earlier_ones(spark, records):
    last_by_cell = {(a, b): v or 0 for a, b, v in records}
    result_df = get_last_facts(
        table(spark, records).orderBy(F.hash("id")), ["a", "b"], "v", "id"
    )
    assert_same_rows(
        result_df.drop("last_id"),
        [(*cell, value) for cell, value in last_by_cell.items()],
    )
