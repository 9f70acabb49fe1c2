"""Packed sequences contain little padding and decode losslessly to the input documents."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cubeloom.llm.byte_pairs import BytePairEncoder
from cubeloom.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    to_matrices,
    write_packs,
)
from cubeloom.llm.queries import resolve_rank_file
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_dataframe, generate_text, with_conflicting_columns

WHITESPACE_CHARS = " \n\t\r\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"'.é7字🙂",
    "s",
    "ll",
    "the",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(resolve_rank_file().read_bytes())


def segments(packs, row_length):
    """Validate position IDs and padding, and yield (doc_id, offset, token IDs) for each segment."""
    for row in packs:
        ids, positions = (
            np.frombuffer(row[x], "<u2") for x in ("token_ids", "position_ids")
        )
        assert len(ids) == len(positions) == row_length and set(
            ids[row.n_tokens :]
        ) <= {50256}
        assert (row.cu_seqlens[0], row.cu_seqlens[-1]) == (0, row.n_tokens)
        bounds = zip(
            row.doc_ids, row.doc_offsets, pairwise(row.cu_seqlens), strict=True
        )
        for doc_id, offset, (start, end) in bounds:
            assert positions[start:end].tolist() == list(range(end - start))
            yield doc_id, offset, ids[start:end].tolist()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=5
    )
)
@example(["ends blank\n\n", "begins with a word"])
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    expected = [encoder.encoding.encode_ordinary(text) for text in texts]
    assert [encoded.of(row).tolist() for row in range(len(texts))] == expected


@given(st.lists(st.integers(1, 16), max_size=60), st.integers(16, 20))
def test_best_fit_decreasing_matches_linear_search(lengths, capacity):
    remaining = []
    for length in sorted(lengths, reverse=True):
        if max(remaining, default=0) < length:
            remaining.append(capacity)
        remaining[
            remaining.index(min(space for space in remaining if space >= length))
        ] -= length
    row_indices, _ = best_fit_decreasing(np.array(lengths, int), capacity)
    assert sorted(capacity - np.bincount(row_indices, lengths)) == sorted(remaining)


def test_stored_packs_decode_to_original_documents(spark, encoder, tmp_path):
    texts = {n: generate_text(n, n % 23) for n in range(400)}
    texts |= {
        -1: generate_text("long", 50_000),
        -2: "a <|endoftext|> 🙂\0\r\n",
        -3: None,
    }
    docs = with_conflicting_columns(make_dataframe(spark, texts.items()))
    packs = pack_documents(docs, resolve_rank_file(), row_length=64, pool_bytes=100_000)
    stored = write_packs(packs, f"{tmp_path}/packs").collect()
    tokens_by_doc = defaultdict(list)
    for doc_id, offset, ids in sorted(segments(stored, 64)):
        assert offset == len(tokens_by_doc[doc_id]) and offset % 64 == 0
        tokens_by_doc[doc_id] += ids
    assert all(
        ids.index(encoder.end_id) == len(ids) - 1 for ids in tokens_by_doc.values()
    )
    decoded = {
        doc_id: encoder.encoding.decode(ids[:-1])
        for doc_id, ids in tokens_by_doc.items()
    }
    assert decoded == {doc_id: text or "" for doc_id, text in texts.items()}
    assert sum(row.n_tokens for row in stored) > 0.99 * 64 * len(stored)

    repartitioned_docs = make_dataframe(spark, reversed(texts.items()), partitions=7)
    assert collect_sorted_rows(
        pack_documents(repartitioned_docs, resolve_rank_file(), 64, 100_000)
    ) == collect_sorted_rows(stored)


def test_packs_duplicate_rows_and_null_ids(spark):
    docs = make_dataframe(spark, [(1, "again")] * 500 + [(None, "again")] * 3)
    packs = pack_documents(
        docs, resolve_rank_file(), row_length=8, pool_bytes=100
    ).collect()
    assert [doc_id for doc_id, _, _ in collect_sorted_rows(segments(packs, 8))] == [
        1
    ] * 500 + [None] * 3
    assert len({(row.pool, row.row) for row in packs}) == len(packs)


def test_matrices_mark_documents_and_padding_as_segments(spark):
    docs = make_dataframe(spark, [(1, "a a a a a"), (2, "")])
    rows = (
        pack_documents(docs, resolve_rank_file(), row_length=4).toArrow().sort_by("row")
    )
    matrices = to_matrices(rows, 4)
    assert matrices.token_ids.tolist() == [
        [64, 257, 257, 257],
        [257, 50256, 50256, 50256],
    ]
    assert matrices.position_ids.tolist() == [[0, 1, 2, 3], [0, 1, 0, 0]]
    assert matrices.cu_seqlens.tolist() == [0, 4, 6, 7, 8]


def test_empty_input(spark):
    assert pack_documents(make_dataframe(spark, []), resolve_rank_file()).count() == 0
