"""The metric-space similarity join matches a brute-force comparison of all pairs."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cubeloom.llm import jaccard, voronoi
from cubeloom.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from cubeloom.llm.voronoi import LinkCriteria, join_region, to_star_edges
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    edited,
    make_dataframe,
    generate_text,
    with_conflicting_columns,
    words,
)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_similar_pairs(sets, threshold=Fraction(4, 5)):
    pairs = itertools.combinations(sorted(sets), 2)
    sizes = {(a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs}
    return {
        pair: n / union
        for pair, (n, union) in sizes.items()
        if n and n >= threshold * union
    }


def compute_connected_components(ids, edges):
    labels = {node: node for node in ids}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


@pytest.fixture(scope="module")
def texts():
    """Build near-duplicate clusters, sliding windows, templated and shuffled texts, and edge cases."""
    base = generate_text("crowd", 120)
    chain_words = words("chain", 400)
    rng = random.Random(0)
    passages = [generate_text(f"passage{n}", 20) for n in range(9)]
    boundary_words = words("boundary", 54)
    corpus = [
        *[edited(base, n, n % 4) for n in range(90)],
        *[edited(edited(base, "cousin", 6), n, n % 2) for n in range(30)],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)],
        *[
            f"{generate_text('template', 70)} {generate_text(n, 5 + n % 12)}"
            for n in range(40)
        ],
        *[" ".join(rng.sample(passages, 8)) for _ in range(70)],
        *[" ".join(boundary_words[:count]) for count in (54, 44, 35)],
        *[generate_text(f"alone{n}", 30) for n in range(20)],
        *[None, "", " \n", "One two", "one\tTWO ", "É", "é"],
        *["a a a a a", "a a a a a a a", "a a a a"],
    ]
    rng.shuffle(corpus)
    return dict(enumerate(corpus, start=-20))


@settings(max_examples=60, deadline=None)
@given(
    st.integers(), st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(19, 20)])
)
def test_recursive_region_join_matches_brute_force(seed, threshold):
    rng = random.Random(seed)
    centres = [
        set(rng.sample(range(60), rng.randint(5, 40)))
        for _ in range(rng.randint(1, 30))
    ]
    noise_sets = [set(rng.sample(range(60), rng.randint(0, 4))) for _ in range(120)]
    sets = {n: rng.choice(centres) ^ noise for n, noise in enumerate(noise_sets)}
    region = (
        np.arange(120),
        [np.array(sorted(x)) for x in sets.values()],
        np.ones(120, bool),
    )
    expected = brute_force_similar_pairs(sets, threshold)
    all_edges = join_region(*region, LinkCriteria(threshold, every_link=True))
    assert {
        (min(a, b), max(a, b)): similarity for a, b, similarity in all_edges
    } == expected
    star_edges = to_star_edges(
        join_region(*region, LinkCriteria(threshold, every_link=False))
    )
    assert compute_connected_components(
        sets, star_edges
    ) == compute_connected_components(sets, expected)


def test_near_duplicate_cluster_avoids_quadratic_comparisons(monkeypatch):
    comparison_counts = []
    original_compare = voronoi._compare

    def spy_compare(sets, pivots, threshold):
        comparison_counts.append(len(sets) * len(pivots))
        return original_compare(sets, pivots, threshold)

    monkeypatch.setattr(voronoi, "_compare", spy_compare)
    sets = [np.append(np.delete(np.arange(50), n % 50), 100 + n) for n in range(3000)]
    edges = join_region(
        np.arange(3000), sets, np.ones(3000, bool), LinkCriteria(Fraction(4, 5), False)
    )
    assert len(to_star_edges(edges)) == 2999 and sum(comparison_counts) < 20 * 3000


@pytest.mark.parametrize("block", [jaccard.BLOCK_SHINGLES, 1500])
def test_groups_match_brute_force(spark, texts, block):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    component_ids = compute_connected_components(sets, brute_force_similar_pairs(sets))
    groups = find_near_duplicate_groups(
        make_dataframe(spark, texts.items()), block_shingles=block
    )
    expected = [(doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in texts]
    assert collect_sorted_rows(groups.drop("class_id")) == collect_sorted_rows(expected)


def test_finds_all_pairs_with_partitioning_tiling_and_salted_joins(
    spark, texts, as_if_huge
):
    pairs, members = find_similar_pairs(
        make_dataframe(spark, texts.items()), block_shingles=1500
    )
    class_ids = {row.doc_id: row.class_id for row in members.collect()}
    assert all(
        shingles(texts[a]) == shingles(texts[b]) and b <= a
        for a, b in class_ids.items()
    )
    expected = brute_force_similar_pairs(
        {class_id: shingles(texts[class_id]) for class_id in class_ids.values()}
    )
    assert collect_sorted_rows(pairs) == collect_sorted_rows(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert 0.8 in expected.values() and 1.0 not in expected.values()


def test_outliers_are_not_compared_with_entire_cluster(spark, monkeypatch):
    placement_counts = []
    original_placements = jaccard._placements

    def spy_placements(plan):
        placement_counts.append(original_placements(plan).count())
        return original_placements(plan)

    monkeypatch.setattr(jaccard, "_placements", spy_placements)
    base = generate_text("crowd", 150)
    texts = {n: edited(base, n, n % 5) for n in range(4000)}
    groups = find_near_duplicate_groups(
        make_dataframe(spark, texts.items()), block_shingles=20_000
    )
    num_similar = sum(
        bool(brute_force_similar_pairs({0: shingles(base), 1: shingles(text)}))
        for text in texts.values()
    )
    assert groups.where("component_id = 0").count() == num_similar < 3600
    assert sum(placement_counts) < 1.5 * len(texts)


def test_edge_case_rows(spark):
    long_text = generate_text("long", 150_000)
    short_text = generate_text("short", 9)
    rows = [
        (1, long_text),
        (2, edited(long_text, 0, 50)),
        (3, short_text),
        (3, short_text),
        (4, short_text),
        (None, short_text),
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, [*rows, (5, None), (6, None)])
    )
    groups = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    expected = [(1, 1), (2, 1), (3, 3), (3, 3), (4, 3), (5, 5), (6, 6), (None, None)]
    assert collect_sorted_rows(groups) == expected
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated.select("doc_id")) == [
        (1,),
        (3,),
        (5,),
        (6,),
        (None,),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_and_empty_texts(spark, rows):
    groups = find_near_duplicate_groups(make_dataframe(spark, rows))
    assert collect_sorted_rows(groups) == [
        (doc_id, 0, doc_id, doc_id) for doc_id, _ in rows
    ]
