"""The built-in corpus queries return the expected results on the sample tables."""

from collections import Counter

import pytest

from cubeloom.llm import queries
from cubeloom.llm.byte_pairs import BytePairEncoder
from tests.llm.corpus import get_physical_plan
from tests.llm.test_jaccard import (
    brute_force_similar_pairs,
    compute_connected_components,
    shingles,
)
from tests.llm.test_packing import segments
from tests.llm.test_sharding import validate_shard_assignments


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    documents = queries.read_table(spark, small_dir, "documents")
    return dict(documents.select("doc_id", "text").collect())


def test_near_duplicates_match_brute_force(spark, small_dir, texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = queries.near_duplicates(spark, small_dir).select("doc_id", "component_id")
    assert dict(groups.collect()) == compute_connected_components(
        sets, brute_force_similar_pairs(sets)
    )


def test_source_totals_are_within_one_document_of_target(spark, small_dir, texts):
    usage = queries.mixed_sources(spark, small_dir)
    sampled_words = Counter()
    assert "Python" not in get_physical_plan(usage)
    for row in (rows := usage.collect()):
        sampled_words[row.source] += row.taken
        assert row.size == len(texts[row.doc_id].encode().split())
    max_size = max(row.size for row in rows)
    assert len(rows) == len(texts) and all(
        abs(sampled_words[x.source] - x.target) < max_size for x in rows
    )


def test_shards_are_balanced_on_small_dataset(spark, small_dir, texts):
    assignments = queries.balanced_shards(spark, small_dir).collect()
    assert (
        validate_shard_assignments(assignments, queries.NUM_SHARDS, 0.05).keys()
        == texts.keys()
    )


def test_packed_rows_contain_token_ids_of_every_document(spark, small_dir, texts):
    encoder = BytePairEncoder(queries.resolve_rank_file().read_bytes())
    tokens_by_doc = {x: [] for x in texts}
    for doc_id, _, ids in sorted(
        segments(queries.packed_tokens(spark, small_dir).collect(), 2048)
    ):
        tokens_by_doc[doc_id] += ids
    encode = encoder.encoding.encode_ordinary
    assert tokens_by_doc == {
        doc_id: [*encode(text), encoder.end_id] for doc_id, text in texts.items()
    }


def test_flags_only_documents_containing_benchmark_items(spark, small_dir, texts):
    items = [
        row.text for row in queries.read_table(spark, small_dir, "benchmark").collect()
    ]
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    contaminated = queries.benchmark_contamination(spark, small_dir).where(
        "is_contaminated"
    )
    assert (
        expected_ids and {row.doc_id for row in contaminated.collect()} == expected_ids
    )


def test_every_document_has_valid_toxicity_scores(spark, small_dir, texts):
    rows = queries.toxicity_grades(spark, small_dir).collect()
    assert {row.doc_id for row in rows} == texts.keys()
    assert all(0 <= row.toxic_probability <= row.expected_severity <= 2 for row in rows)
