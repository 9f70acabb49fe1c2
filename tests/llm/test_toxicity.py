"""Tests that the ordinal model learns ordered thresholds and grades held-out documents.

The insults are nonsense words made up for these tests.
"""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from cubeloom.llm.ordinal import SparseRows, fit_ordinal
from cubeloom.llm.queries import read_table
from cubeloom.llm.toxicity import fit_severity
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_dataframe,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, grade int"
INSULTS = {0: [], 1: ["Grumblet,"], 2: ["snarkle"] * 2, 4: ["BLIGHTOID!"] * 4}


@pytest.fixture(scope="module")
def graded():
    rng = random.Random(0)
    vocabulary = words("plain", 300)
    grades = rng.choices(list(INSULTS), [5, 1, 1, 1], k=900)
    texts = [" ".join(rng.sample(vocabulary, 30) + INSULTS[grade]) for grade in grades]
    return list(zip(range(900), texts, grades))


@pytest.fixture(scope="module")
def model(spark, graded):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, [row[:2] for row in graded + graded[:5]]), "grade"
    )
    labels = [(doc_id, grade) for doc_id, _, grade in graded[:700]] + [
        (0, None),
        (None, 1),
        (9999, 4),
    ]
    return fit_severity(
        docs_df, make_dataframe(spark, labels * 2, LABEL_SCHEMA), max_examples=600
    )


def test_fit_ordinal_recovers_true_parameters():
    rng = np.random.default_rng(0)
    dense = rng.random((6000, 3)) * (rng.random((6000, 3)) < 0.5)
    levels = np.digitize(dense @ [3, 0, 1.5] + rng.logistic(size=6000), [0.5, 1.5, 3])
    matrix = SparseRows(*np.nonzero(dense), dense[np.nonzero(dense)], dense.shape)
    weights, thresholds = fit_ordinal(matrix, levels)
    assert [*weights, *thresholds] == pytest.approx([3, 0, 1.5, 0.5, 1.5, 3], abs=0.2)


def test_predicts_grades_for_held_out_documents(spark, graded, model):
    scores = model.score(
        make_dataframe(spark, [row[:2] for row in graded[700:]])
    ).collect()
    assert (
        model.grades.tolist() == [0, 1, 2, 4] and (np.diff(model.thresholds) > 0).all()
    )
    assert (
        all(row.grade == graded[row.doc_id][2] for row in scores) and len(scores) == 200
    )
    assert all(row.is_toxic == (row.grade > 0) for row in scores)
    assert all(abs(row.expected_severity - row.grade) < 0.3 for row in scores)


def test_binary_sample_labels_produce_three_grades(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    train_labels_df = labels_df.where(~is_held_out).withColumnRenamed("toxic", "grade")
    fitted_model = fit_severity(docs_df, train_labels_df, split_worst=True)
    results = (
        fitted_model.score(docs_df.where(is_held_out))
        .join(labels_df, "doc_id")
        .collect()
    )
    assert fitted_model.grades.tolist() == [0, 1, 2]
    assert np.mean([row.is_toxic for row in results if not row.toxic]) <= 0.03
    assert np.mean([row.is_toxic for row in results if row.toxic]) >= 0.6


def test_learns_insults_from_only_two_examples(spark, graded):
    rng = random.Random(1)
    vocabulary = words("plain", 300)
    rare_insults = words("rare insults", 5)
    texts = [
        " ".join(rng.sample(vocabulary, 30) + [word] * 3) for word in rare_insults * 3
    ]
    rare_rows = [(1000 + n, text, 1) for n, text in enumerate(texts)]
    train_rows = graded[:700] + rare_rows[:10]
    held_out_rows = graded[700:] + rare_rows[10:]
    labels_df = make_dataframe(
        spark,
        [(doc_id, min(grade, 1)) for doc_id, _, grade in train_rows],
        LABEL_SCHEMA,
    )
    fitted_model = fit_severity(
        make_dataframe(spark, [row[:2] for row in train_rows]),
        labels_df,
        split_worst=True,
    )
    filtered_df = fitted_model.drop_toxic(
        make_dataframe(spark, [row[:2] for row in held_out_rows])
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        row[:2] for row in held_out_rows if not row[2]
    )


def test_filters_edge_case_rows_without_shuffle(spark, model):
    long_text = generate_text("long", 150_000)
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "calm"),
        (None, "snarkle snarkles"),
        (3, long_text),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, [*rows, (4, f"{long_text} blightoid")]).checkpoint()
    )
    filtered_df = model.drop_toxic(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (1,),
        (2,),
        (2,),
        (3,),
        (None,),
    ]
    assert model.score(make_dataframe(spark, [])).count() == 0


@pytest.mark.parametrize("labels, grade", [([], 0), ([(1, 0)], 0), ([(1, 2)], 2)])
def test_single_grade_labels_produce_constant_model(spark, labels, grade):
    docs_df = make_dataframe(spark, [(1, "some words"), (2, None)])
    scores_df = fit_severity(
        docs_df, make_dataframe(spark, labels, LABEL_SCHEMA), split_worst=True
    ).score(docs_df)
    assert (
        collect_sorted_rows(scores_df.select("is_toxic", "expected_severity"))
        == [(grade > 0, grade)] * 2
    )
