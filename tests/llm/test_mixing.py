"""Weighted fair queueing keeps each source at its target proportion throughout the stream."""

import itertools
from collections import Counter

import pytest

from cubeloom.llm.mixing import cycling_weights, mix_sources, named_weights
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_dataframe, with_conflicting_columns

SCHEMA = "doc_id long, source string, text string"


@pytest.fixture(scope="module")
def rows():
    """Build sources B, a, é and null (in code point order) with 3,000, 100, 600 and 300 words."""
    sources = ["B"] * 300 + ["a"] * 10 + ["é"] * 60 + [None] * 30
    return [
        (n, source, "w " * (5 if n % 2 else 15)) for n, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(make_dataframe(spark, rows, SCHEMA), cycling_weights([1, 2, 3]))


def test_redistributes_shortfall_of_small_source(mix):
    usage = mix.usage().collect()
    sampled_words = Counter()
    targets = {row.source: row.target for row in usage}
    assert targets == pytest.approx({"a": 300, "é": 1800, None: 900, "B": 1000})
    for row in usage:
        sampled_words[row.source] += row.taken
        assert row.taken == row.copies * row.size <= 3 * row.size
    assert len(usage) == 400 and all(
        abs(sampled_words[x] - targets[x]) <= 15 for x in targets
    )


def test_schedule_is_ordered_by_finish_time_and_stays_proportional(mix):
    stream = sorted(mix.schedule().collect(), key=lambda row: row.start)
    ends = list(itertools.accumulate(row.size for row in stream))
    assert [row.start for row in stream] == [0, *ends[:-1]] and 3985 < ends[-1] <= 4000
    assert [row.finish_time for row in stream] == sorted(
        row.finish_time for row in stream
    )
    targets = {"a": 300, "é": 1800, None: 900, "B": 1000}
    running_totals = Counter()
    for row, end in zip(stream, ends):
        running_totals[row.source] += row.size
        assert row.finish_time == pytest.approx(
            running_totals[row.source] / targets[row.source]
        )
        assert all(
            abs(running_totals[x] - end * targets[x] / 4000) <= 30 for x in targets
        )
    downsampled_ids = [row.doc_id for row in stream if row.source == "B"]
    assert downsampled_ids != sorted(downsampled_ids) and len(
        set(downsampled_ids)
    ) == len(downsampled_ids)


def test_schedule_is_independent_of_partitioning_and_query_plan(
    spark, rows, mix, as_if_huge, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    repartitioned_mix = mix_sources(
        make_dataframe(spark, rows[::-1], SCHEMA, 7), cycling_weights([1, 2, 3])
    )
    assert collect_sorted_rows(repartitioned_mix.schedule()) == collect_sorted_rows(
        mix.schedule()
    )


def test_applying_a_mix_repeats_and_drops_documents(spark, rows, mix):
    docs = with_conflicting_columns(make_dataframe(spark, rows, SCHEMA))
    mixed = mix.apply(docs)
    assert mixed.columns == docs.columns
    assert collect_sorted_rows(mixed.select("doc_id")) == collect_sorted_rows(
        mix.schedule().select("doc_id")
    )


def test_edge_case_rows_with_named_weights(spark):
    rows = [(1, "x", "a b"), (1, "x", "a b"), (None, "x", "c\xa0d"), (2, "blank", None)]
    docs = with_conflicting_columns(
        make_dataframe(spark, [*rows, (3, "unlisted", "w " * 200_000)], SCHEMA),
        "target",
    )
    usage = mix_sources(docs, named_weights({"x": 1, "blank": 5}), budget=10).usage()
    assert collect_sorted_rows(
        usage.select("doc_id", "size", "target", "taken")
    ) == collect_sorted_rows(
        [
            (1, 2, 10.0, 4),
            (1, 2, 10.0, 4),
            (None, 1, 10.0, 2),
            (2, 0, 0.0, 0),
            (3, 200_000, 0.0, 0),
        ]
    )


def test_empty_input(spark):
    assert (
        mix_sources(make_dataframe(spark, [], SCHEMA), cycling_weights([1]))
        .usage()
        .count()
        == 0
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        named_weights({"x": -1})
