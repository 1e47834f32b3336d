"""Tests for ordinal regression parameter recovery and toxicity on held-out synthetic texts."""

import random

import numpy as np
import pytest

from sortroom.llm import ordinal
from sortroom.llm.tables import read_corpus_table
from sortroom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.corpus import create_corpus_df, random_words
from tests.support import rows, values

# Synthetic toxic words for grades 1, 2 and 3.
INSULTS = [[], ["zorgish"], ["quaxer", "quaxing"], ["vrenth"]]


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(12)
    dense = (rng.random((8_000, 4)) < 0.3) * rng.uniform(0.5, 2, (8_000, 4))
    weights = np.array([0.0, 0.7, 1.5, 3.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    grades = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=8_000))
    features = ordinal.SparseRows(*np.nonzero(dense), dense[dense != 0], dense.shape)
    fitted = ordinal.fit_ordinal(features, grades, penalty=0.0)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.15)
    *_, threshold_gradient = ordinal.log_loss(
        features.times(fitted[0]), fitted[1], grades
    )
    assert np.abs(threshold_gradient).max() < 0.05


def test_predicts_grades_of_held_out_texts(large_scale_spark):
    rng, spark = random.Random(13), large_scale_spark
    grades = rng.choices(range(4), [6, 2, 1, 1], k=900)
    texts = []
    for grade in grades:
        toxic_words = [rng.choice(INSULTS[grade]).title() + "!"] if grade else []
        texts.append(
            " ".join(
                random_words(rng, rng.randrange(60))
                + toxic_words
                + random_words(rng, 9)
            )
        )
    labels = [
        *enumerate(grades[:600]),
        (None, 3),
        (700, None),
        (701, -1),
        (9_999, 3),
        (0, 0),
    ]
    documents_df = create_corpus_df(spark, "documents", list(enumerate(texts)))
    model = train_toxicity_model(
        documents_df,
        spark.createDataFrame(labels, "doc_id long, grade int"),
        max_examples=500,
    )
    assert len(model.thresholds) == 3 and list(model.thresholds) == sorted(
        model.thresholds
    )
    for row in rows(score_toxicity(documents_df.filter("doc_id >= 600"), model)):
        grade = grades[row["doc_id"]]
        assert (row["grade"], row["toxic"]) == (grade, grade > 0)
        assert row["severity"] == pytest.approx(grade, abs=0.3)


def test_grades_derived_from_binary_labels_generalize_to_held_out_documents(
    spark, sample_data
):
    data_dir = sample_data.replace("sf0.01", "sf0.1")
    documents_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(
        documents_df,
        labels_df.filter("doc_id % 4 != 0"),
        grade_column="toxic",
        flag_grades=3,
    )
    held_out_df = documents_df.join(
        labels_df.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic AS flag"),
        "doc_id",
    )
    predictions_df = score_toxicity(held_out_df, model).selectExpr(
        "flag", "int(toxic) AS rejected"
    )
    (_, false_positive_rate), (_, recall) = values(
        predictions_df.groupBy("flag").avg("rejected"), "flag", "avg(rejected)"
    )
    assert len(model.thresholds) == 3 and recall > 0.88 and false_positive_rate < 0.01


def test_edge_case_rows_match_hand_computed_scores(spark):
    model = ToxicityModel(("vrenth.", "quax"), (4.0, 2.0), (3.0, 4.0))
    input_rows = [
        (1, None),
        (2, ""),
        (3, "«VRENTH»"),
        (3, "«VRENTH»"),
        (4, "vrenths quaxed,quaxes quax"),
    ]
    input_rows.append((None, "calm " * 1_000_000 + "vrenth"))
    actual = values(
        score_toxicity(create_corpus_df(spark, "documents", input_rows), model),
        "doc_id",
        "toxic",
        "grade",
        "severity",
    )
    non_toxic = (False, 0, pytest.approx(0.0654, abs=1e-4))
    toxic = (True, 1, pytest.approx(1.2311, abs=1e-4))
    assert actual == [
        (None, *toxic),
        (1, *non_toxic),
        (2, *non_toxic),
        *[(3, *toxic)] * 2,
        (4, *toxic),
    ]


def test_model_trained_without_toxic_examples_predicts_non_toxic(spark):
    documents_df = create_corpus_df(spark, "documents", [(1, "vrenth"), (2, None)])
    model = train_toxicity_model(
        documents_df, spark.createDataFrame([(1, 0)], "doc_id long, grade int")
    )
    assert (
        values(score_toxicity(documents_df, model), "toxic", "severity")
        == [(False, 0.0)] * 2
    )
