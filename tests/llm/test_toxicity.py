"""Tests for ordinal regression parameter recovery and toxicity classification of held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from chargemart.llm import queries
from chargemart.llm.ordinal import SparseRows, fit_ordinal
from chargemart.llm.toxicity import (
    count_terms,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from chargemart.sources.lake import Lake, create_small_df
from tests.llm.brute_force import assert_rows
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    documents_df,
    generate_text,
)

# Synthetic insults by severity grade: 1 is mild, 2 is severe.
INSULTS = {0: [], 1: ["fopwig", "gawpy"], 2: ["vexhog", "zugwump"]}


def make_text_with_toxicity(seed: int, grade: int, n_words: int = 60) -> str:
    return " ".join(
        [
            generate_text(seed, n_words),
            *random.Random(seed).choices(INSULTS[grade] or [""], k=2),
        ]
    )


@pytest.fixture(scope="module")
def graded_model(spark):
    docs_df = documents_df(
        spark,
        [
            *((i, make_text_with_toxicity(i, i % 3)) for i in range(100, 400)),
            *EDGE_CASE_ROWS,
        ],
    )
    labels = [
        *((i, i % 3) for i in range(100, 400)),
        (101, 0),
        (1, 0),
        (2, None),
        (None, 2),
        (999, 2),
    ]
    return train_toxicity_model(
        docs_df,
        create_small_df(spark, labels, "doc_id bigint, severity int"),
        grade="severity",
    )


def test_fit_ordinal_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.random((20_000, 3)) < 0.3
    weights = np.array([0.0, 1.0, 3.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    grades = 10.0 * np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseRows(dense.shape, *dense.nonzero(), np.ones(dense.sum()))
    model = fit_ordinal(features, grades, l1=0, l2=0)
    assert model.grades.tolist() == [0, 10, 20, 30]
    assert np.allclose(model.weights, weights, atol=0.1) and np.allclose(
        model.thresholds, thresholds, atol=0.1
    )
    assert (model.probabilities(features) @ model.grades).mean() == pytest.approx(
        grades.mean(), rel=0.01
    )


def test_count_terms_includes_words_and_stems():
    counts, terms = count_terms(pa.array(["", "Éclat, éclat-ox", "ox"]))
    actual = set(
        zip(
            counts.rows,
            terms.take(counts.columns).to_pylist(),
            counts.values,
            strict=True,
        )
    )
    assert actual == {
        (1, "éclat", 2),
        (1, "écl*", 2),
        (1, "écla*", 2),
        (1, "ox", 1),
        (2, "ox", 1),
    }


def test_held_out_accuracy(spark, large_dir):
    lake = Lake(spark, large_dir)
    docs_df = lake.read("documents")
    labels_df = lake.read("labels")
    model = train_toxicity_model(docs_df, labels_df.filter("doc_id % 3 != 0"))
    held_out_df = labels_df.filter("doc_id % 3 = 0").select(
        "doc_id", col("toxic").alias("label")
    )
    scored_df = score_toxicity(docs_df, model).join(held_out_df, "doc_id")
    positive_rates_df = scored_df.groupBy("label").agg(avg(col("toxic").cast("int")))
    positive_rates = dict(positive_rates_df.collect())
    # About 1 in 14 samples labelled toxic is junk text with no insult left, so no model reaches 0.95 recall here.
    assert positive_rates[1] >= 0.88 and positive_rates[0] <= 0.005


def test_expected_severity_matches_grade_for_short_and_long_texts(spark, graded_model):
    rows = [
        (i, make_text_with_toxicity(i, i % 3, 20_000 if i < 1003 else 60))
        for i in range(1000, 1030)
    ]
    for row in score_toxicity(documents_df(spark, rows), graded_model).collect():
        assert (row.grade, row.toxic) == (row.doc_id % 3, row.doc_id % 3 > 0)
        assert row.severity == pytest.approx(row.grade, abs=0.25)


def test_drops_only_toxic_rows(spark, graded_model):
    docs_df = documents_df(
        spark,
        [*EDGE_CASE_ROWS, (12, "You VEXHOG!"), (None, make_text_with_toxicity(1, 1))],
    )
    assert_rows(
        drop_toxic(docs_df, graded_model).drop("n_chars"),
        [(*row, *COLLIDING_COLUMNS) for row in EDGE_CASE_ROWS],
    )
    assert drop_toxic(documents_df(spark, []), graded_model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(4, 0), (5, 0)], [(4, 0), (5, 0), (9, 1)], [(4, 0), (5, 1), (9, 1)]]
)
def test_uninformative_training_data_predicts_non_toxic(spark, labels):
    docs_df = documents_df(spark, EDGE_CASE_ROWS)
    model = train_toxicity_model(
        docs_df, create_small_df(spark, labels, "doc_id bigint, toxic int")
    )
    predictions_df = score_toxicity(docs_df, model).select("doc_id", "grade", "toxic")
    assert_rows(predictions_df, [(row[0], 0, False) for row in EDGE_CASE_ROWS])


def test_report_covers_every_document(spark, sample_dir, sample_rows):
    report_df = queries.toxicity_grades(spark, sample_dir).filter(
        "severity BETWEEN 0 AND 3 AND grade IN (0, 1, 2, 3)"
    )
    assert_rows(report_df.select("doc_id"), [row[:1] for row in sample_rows])
