"""Seed matching and alignment detect benchmark contamination without flagging clean documents."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cubeloom.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    align,
    find_benchmark_matches,
    flag_contaminated,
    drop_contaminated,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    edited,
    make_dataframe,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION_PREFIX = "which of the following is true"
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def smith_waterman(left, right):
    scores = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            diagonal = scores[i][j] + (MATCH if a == b else MISMATCH)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] + GAP, scores[i + 1][j] + GAP
            )
    return max(map(max, scores))


@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == smith_waterman(item, passage)
        == smith_waterman(item, passage[start:end])
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_matches_equal_brute_force_alignment(spark, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    items = {n: f"{QUESTION_PREFIX} {generate_text(f'item{n}', 24)}" for n in range(5)}
    item_words = [items[n].split() for n in range(5)]
    passages = [
        *[items[0]] * 40,
        *[QUESTION_PREFIX] * 30,
        *[edited(items[1], n, n) for n in range(12)],
        *[" ".join(item_words[0][start : start + 15]) for start in range(16)],
        " ".join(
            item_words[2][:10]
            + ["some", "more"]
            + item_words[2][10:20]
            + item_words[2][23:]
        ),
        " ".join(item_words[3][10:24]),
        f"{items[3]} {generate_text('between', 200)} {items[4]}",
    ]
    docs = {
        n: f"{generate_text(n, 7)} {text} {generate_text(-n - 1.5, 7)}"
        for n, text in enumerate(passages)
    }
    scores = [
        (a, b, smith_waterman(item_words[b], docs[a].split()))
        for a in docs
        for b in items
    ]
    matches = find_benchmark_matches(
        make_dataframe(spark, docs.items()),
        make_dataframe(spark, items.items(), ITEM_SCHEMA),
    )
    expected = [row for row in scores if row[2] >= MATCH * 15]
    assert collect_sorted_rows(
        matches.select("doc_id", "item_id", "score")
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    "rows, holders, is_passage", [(300, 100, False), (300, 100, True), (30, 1, True)]
)
def test_detects_edited_copy_regardless_of_document_frequency(
    spark, rows, holders, is_passage
):
    item = generate_text("item", 40)
    # Synthetic near-duplicate: the item with every fourth word replaced.
    edited_item = " ".join(
        "other" if n % 4 == 3 else word for n, word in enumerate(item.split())
    )
    contaminated = [
        (n, f"{generate_text(n, 9)} {edited_item}" if is_passage else edited_item)
        for n in range(holders)
    ]
    clean = [
        (n, f"{generate_text(n, 30)} {generate_text('item', 6)}")
        for n in range(holders, rows)
    ]
    matches = find_benchmark_matches(
        make_dataframe(spark, contaminated + clean),
        make_dataframe(spark, [(7, item)], ITEM_SCHEMA),
    )
    assert collect_sorted_rows(
        matches.select("doc_id", "score")
    ) == collect_sorted_rows((n, 51) for n in range(holders))


def test_edge_case_rows(spark):
    item = generate_text("item", 20)
    items = [(7, item), (7, item), (8, item), (9, None), (10, ""), (None, "yes")]
    reformatted = item.replace(" ", ",\n").replace("a", "A")
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text('long', 150_000)} {reformatted}"),
        (4, item),
        (4, item),
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, [*rows, (None, "yes we can"), (5, "Yes!")]),
        "item_id best",
    )
    benchmark = with_conflicting_columns(
        make_dataframe(spark, items, ITEM_SCHEMA), "doc_id"
    )
    no_match = (False, None, 0.0, None, None)
    assert collect_sorted_rows(flag_contaminated(docs, benchmark)) == [
        (1, *no_match),
        (2, *no_match),
        (3, True, 7, 1.0, 150_000, 150_020),
        (4, True, 7, 1.0, 0, 20),
        (4, True, 7, 1.0, 0, 20),
        (5, True, None, 1.0, 0, 1),
        (None, *no_match),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and collect_sorted_rows(
        clean_docs.select("doc_id")
    ) == [(1,), (2,), (None,)]


def test_keeps_clean_rows_sharing_an_id_with_a_contaminated_row(spark):
    item = generate_text("item", 20)
    contaminated = [
        (doc_id, f"{generate_text(doc_id, 5)} {item}") for doc_id in (1, None)
    ]
    clean = [
        (doc_id, text)
        for doc_id in (1, None)
        for text in (generate_text("clean", 30), "", None)
    ]
    docs = make_dataframe(spark, contaminated + clean)
    benchmark = make_dataframe(spark, [(7, item)], ITEM_SCHEMA)
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(clean)
    flags = flag_contaminated(docs, benchmark).select("doc_id", "is_contaminated")
    assert collect_sorted_rows(flags) == collect_sorted_rows(
        (row[0], row in contaminated) for row in contaminated + clean
    )


def test_empty_tables(spark):
    docs = make_dataframe(spark, [(1, "a b c d")])
    benchmark = make_dataframe(spark, [(1, "a b c d")], ITEM_SCHEMA)
    assert drop_contaminated(docs, make_dataframe(spark, [], ITEM_SCHEMA)).count() == 1
    assert flag_contaminated(make_dataframe(spark, []), benchmark).count() == 0
