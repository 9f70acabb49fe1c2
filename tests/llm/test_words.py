"""Test the NumPy text helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cubeloom.llm.batches import pack_binary, slice_batches, unpack_binary
from cubeloom.llm.frames import with_exclusive_prefix_sum
from cubeloom.llm.words import hash_words, hash_ngrams, normalize_text
from tests.llm.corpus import make_dataframe

TEXTS = st.lists(st.text("abAé \t\n\x0b\x0c\r\x1c\xa0\0", max_size=30), max_size=8)


@given(TEXTS, st.integers(1, 6))
def test_ngram_hashes_match_iff_words_match(texts, ngram_size):
    ngram_hashes = hash_ngrams(
        hash_words(pa.array(["skipped", *texts]).slice(1)), ngram_size
    )
    expected = []
    for doc_index, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        starts = range(max(len(words) - ngram_size + 1, bool(words)))
        expected += [tuple(words[start : start + ngram_size]) for start in starts]
        assert len(ngram_hashes.of(doc_index)) == len(starts)
    pairs = set(zip(expected, ngram_hashes.values.tolist()))
    assert len(pairs) == len(set(expected)) == len(set(ngram_hashes.values.tolist()))


def test_normalize_text_lowercases_and_removes_punctuation():
    texts = normalize_text(pa.array(["Été—CHAUD, n°5!", "", "数据 set"])).to_pylist()
    assert [text.split() for text in texts] == [
        ["été", "chaud", "n", "5"],
        [],
        ["数", "据", "set"],
    ]


def test_slice_batches_limits_size_and_preserves_all_rows():
    batch = pa.record_batch({"text": ["aaa", "bb", "", "c" * 20, "d"]})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches([batch], "text", 5)
    ]
    assert slices == [["aaa", "bb", ""], ["c" * 20], ["d"]]


def test_unpack_binary_handles_sliced_array():
    values, offsets = unpack_binary(
        pack_binary(np.arange(6), np.array([0, 1, 1, 4, 6]))[1:3], np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])


def test_prefix_sum_accumulates_across_partitions_of_skewed_group(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(None if n % 4 else "rare", n, n % 7) for n in range(300)]
    input_df = make_dataframe(spark, rows, "kind string, n long, value long")
    result_df = with_exclusive_prefix_sum(
        input_df, "before", col("value"), ["n"], groups=["kind"]
    )
    assert {row.n: row.before for row in result_df.collect()} == {
        n: sum(value for other_kind, _, value in rows[:n] if other_kind == kind)
        for kind, n, _ in rows
    }
