"""Tests that label propagation co-locates linked documents and keeps shards balanced."""

import random
import zlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Row

from cubeloom.llm.sharding import select_feasible_moves, shard_documents
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_dataframe, generate_text, with_conflicting_columns


def validate_shard_assignments(assignments, num_shards, tolerance):
    """Assert that loads are balanced and slots contiguous, then return a doc_id-to-shard map."""
    loads = Counter()
    for row in assignments:
        loads[row.shard] += row.size
    mean_load = loads.total() / num_shards
    assert all(
        abs(loads[shard] - mean_load) <= tolerance * mean_load
        for shard in range(num_shards)
    ), loads
    for shard in loads:
        slots = sorted(row.slot for row in assignments if row.shard == shard)
        assert slots == list(range(len(slots)))
    return {row.doc_id: row.shard for row in assignments}


def test_duplicate_texts_share_a_shard_regardless_of_input_partitioning(spark):
    rows = [
        (n, generate_text(n % 40 if n < 160 else n, 5 + n % 40)) for n in range(1200)
    ]
    assignments = shard_documents(make_dataframe(spark, rows), 4).collect()
    shard_by_id = validate_shard_assignments(assignments, 4, 0.01)
    assert all(shard_by_id[n] == shard_by_id[n % 40] for n in range(160))
    assert collect_sorted_rows(
        shard_documents(make_dataframe(spark, rows[::-1], partitions=5), 4)
    ) == collect_sorted_rows(assignments)


def test_oversized_group_is_split_across_shards(spark, as_if_huge):
    rows = [(n, generate_text(n if n % 3 else "copy", 10)) for n in range(1500)]
    validate_shard_assignments(
        shard_documents(make_dataframe(spark, rows), 8, max_iterations=2).collect(),
        8,
        0.03,
    )


def test_small_groups_stay_colocated_despite_oversized_group(spark):
    small_group_rows = [(n, generate_text(n // 3, 12)) for n in range(600)]
    other_rows = [
        (n, generate_text(n if n >= 3600 else "copy", 10)) for n in range(600, 9000)
    ]
    shard_by_id = validate_shard_assignments(
        shard_documents(
            make_dataframe(spark, small_group_rows + other_rows), 8
        ).collect(),
        8,
        0.011,
    )
    assert not {n // 3 for n in range(600) if shard_by_id[n] != shard_by_id[n // 3 * 3]}


def test_unavoidable_cut_edges_do_not_stop_iteration_early(spark):
    rows = [(n, generate_text(n, 5 if n < 90 else 10)) for n in range(30_000)]
    small_group_edges = [(n, n // 3 * 3 + 2) for n in range(90)]
    edges_df = make_dataframe(
        spark,
        small_group_edges + [(90, n) for n in range(91, 12_000)],
        "a long, b long",
    )
    shard_by_id = validate_shard_assignments(
        shard_documents(make_dataframe(spark, rows), 8, edges_df).collect(), 8, 0.011
    )
    assert not [
        (a, b)
        for a, b in small_group_edges
        if shard_by_id[a] != shard_by_id[b] != shard_by_id[90]
    ]


def test_communities_are_colocated_under_tight_shard_capacity(spark):
    rng = random.Random(1)
    rows = [(n, generate_text(n, 10)) for n in range(800)]
    edges = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(800) for _ in range(4)
    ]
    dangling_edges = [(1, None), (2, 5000)]
    edges_df = make_dataframe(spark, edges + dangling_edges, "a long, b long")
    assignments_df = shard_documents(
        make_dataframe(spark, rows), 4, edges_df, tolerance=0.03, max_iterations=6
    )
    shard_by_id = validate_shard_assignments(assignments_df.collect(), 4, 0.035)
    random_cut_size = 0.75 * sum(a != b for a, b in edges)
    assert (
        sum(shard_by_id[a] != shard_by_id[b] for a, b in edges) < 0.25 * random_cut_size
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(1, 3), st.integers(1, 30)), max_size=30
    )
)
def test_selected_moves_respect_shard_capacity(moves):
    candidates = [
        Row(shard=source, wanted=(source + step) % 4, size=size, gain=1)
        for source, step, size in moves
    ]
    loads = np.array([100.0, 100, 120, 80])
    for move in select_feasible_moves(candidates, loads.copy(), 90, 110):
        loads[[move.shard, move.wanted]] += (-move.size, move.size)
    assert (loads <= [110, 110, 120, 110]).all() and (loads >= [90, 90, 90, 80]).all()


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "é"), (3, "é"), (None, "x"), (4, "long " * 200_000)]
    assignments = shard_documents(
        with_conflicting_columns(make_dataframe(spark, rows)), 16
    ).collect()
    validate_shard_assignments(assignments, 16, 16)
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_rows
    ]
    assert collect_sorted_rows(row[:3] for row in assignments) == collect_sorted_rows(
        expected
    )


def test_handles_empty_input(spark):
    assert shard_documents(make_dataframe(spark, []), 16).count() == 0
