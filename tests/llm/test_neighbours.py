"""Multi-probe LSH finds nearest neighbours with high recall and exact scores."""

import math

import numpy as np
import pytest

from cubeloom.llm.neighbours import HashIndex, VectorStore, compute_recall
from cubeloom.llm.queries import nearest_embeddings, read_table
from cubeloom.llm.stable_hashing import (
    HashFamily,
    HashTables,
    generate_perturbation_sets,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import make_dataframe, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(matrix, query_ids, k):
    for query_id in query_ids:
        scores = matrix.astype(float) @ matrix[query_id].astype(float)
        ranked_ids = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ]
        yield from (
            (query_id, rank, n, float(scores[n]))
            for rank, n in enumerate(ranked_ids[:k], 1)
        )


def generate_vectors(kind):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((3000, 24))
    if kind == "clusters":
        matrix = (
            rng.standard_normal((100, 24))[rng.integers(100, size=3000)] + matrix / 10
        )
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    if kind == "uneven lengths":
        matrix *= rng.lognormal(0, 1, (3000, 1))
    return matrix.astype(np.float32)


def test_perturbations_start_at_query_bucket_and_exclude_opposing_shifts():
    perturbations = generate_perturbation_sets(3, 1000)
    assert perturbations[:3].tolist() == [
        [0] * 6,
        [1, 0, 0, 0, 0, 0],
        [0, 1, 0, 0, 0, 0],
    ]
    assert len(np.unique(perturbations, axis=0)) == len(perturbations) == 3**3
    assert not (perturbations & perturbations[:, ::-1]).any()


def test_earlier_probes_have_higher_hit_rates():
    points = generate_vectors("plain").astype(float)
    neighbours = points + np.random.default_rng(1).standard_normal(points.shape) / 3
    neighbours /= np.linalg.norm(neighbours, axis=1, keepdims=True)
    family = HashFamily.draw(1.0, (24, 4, 8), 1.5, 64, 0)
    hit_rates = (family.probes(points) == family.buckets(neighbours)[:, :, None]).mean(
        axis=(0, 1)
    )
    means = [group.mean() for group in np.split(hit_rates, [1, 4, 16])]
    assert means == sorted(means, reverse=True) and means[-1] > 0


@pytest.mark.parametrize("kind", ["plain", "clusters", "uneven lengths"])
def test_meets_recall_target_on_held_out_queries(spark, kind):
    matrix = generate_vectors(kind)
    vectors = make_dataframe(spark, enumerate(matrix), VECTOR_SCHEMA)
    queries = vectors.where("vec_id % 10 = 0")
    store = VectorStore.of(vectors, 800, 128)
    index = HashIndex.tune(store, vectors.where("vec_id % 10 = 1"), 10)
    approximate = index.search(queries)
    exact = store.exact_search(queries, 10)
    assert_same_rows(exact, brute_force_knn(matrix, range(0, 3000, 10), 10))
    assert approximate.count() == 3000 and compute_recall(approximate, exact) >= 0.93
    if kind == "clusters":
        tables = HashTables(index.family, matrix)
        probes = index.family.probes(matrix[:50])
        assert np.mean(
            [len(tables.candidates(buckets)) for buckets in probes]
        ) < 0.05 * len(matrix)


def test_nearest_embeddings_meets_recall_target_on_sample_data(spark, sample_dir):
    rows = read_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    matrix = np.array([row.embedding for row in rows])
    exact = {
        (a, b) for a, _, b, _ in brute_force_knn(matrix, range(0, len(rows), 20), 20)
    }
    approximate = nearest_embeddings(spark, sample_dir).collect()
    assert len(approximate) == len(exact)
    assert len(
        exact & {(row.query_id, row.vec_id) for row in approximate}
    ) >= 0.93 * len(exact)
    expected_scores = [matrix[row.query_id] @ matrix[row.vec_id] for row in approximate]
    assert [row.score for row in approximate] == pytest.approx(
        expected_scores, rel=1e-12
    )


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    vectors = make_dataframe(
        spark, [(n, [0.1, 0.7, -0.3]) for n in range(600)], VECTOR_SCHEMA
    )
    queries = vectors.where("vec_id IN (1, 500)")
    neighbours = HashIndex.tune(VectorStore.of(vectors, 100), queries, 2).search(
        queries
    )
    assert collect_sorted_rows(neighbours.drop("score")) == [
        (1, 1, 0),
        (1, 2, 2),
        (500, 1, 0),
        (500, 2, 1),
    ]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (10, [1.0, 2.0]),
        (11, [-3.0]),
        (11, [-3.0]),
    ]
    vectors = with_conflicting_columns(
        make_dataframe(spark, rows, VECTOR_SCHEMA), "norm score block"
    )
    neighbours = HashIndex.tune(VectorStore.of(vectors), vectors, 20).search(vectors)
    assert collect_sorted_rows(neighbours) == [(10, 1, 11, -3.0), (11, 1, 10, -3.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, rows):
    vectors = make_dataframe(spark, rows, VECTOR_SCHEMA)
    assert (
        HashIndex.tune(VectorStore.of(vectors), vectors, 5).search(vectors).count() == 0
    )
