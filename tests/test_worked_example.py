"""Tests that evaluation results match hand-calculated values for four synthetic tickets."""

import json

import pytest

from sortroom.plans import diagnostics, evaluation, model_output
from tests.support import index_by_key, rows, values, write_tables

DOCUMENTS = {
    1: ("Ticket IR77 sev High on Mon", [(7, 11, "IRNo"), (16, 20, "Severity")]),
    2: ("Ticket IR77 sev Low on Tue", [(7, 11, "IRNo"), (16, 19, "Severity")]),
    3: ("System down Mon", [(0, 6, "System"), (12, 15, "StartDate")]),
    4: ("Ticket IR77 closed", []),
}
HYPOTHESES = {
    1: [
        (0.6, [(7, 11, "IRNo"), (16, 20, "System")]),
        (0.3, [(7, 11, "IRNo"), (24, 27, "StartDate")]),
        (0.1, [(16, 20, "Severity")]),
    ],
    2: [(0.9, [(7, 11, "IRNo"), (23, 26, "StartDate")])],
    3: [(0.5, [(0, 6, "System"), (7, 11, "ORG"), (12, 15, "EndDate")])],
    4: [(0.7, [(7, 11, "IRNo")])],
}


def make_prediction(prediction_id, model_id, example_id, hypotheses):
    sentence, _ = DOCUMENTS[example_id]
    beams = [
        (prob, [(sentence[start:end], label) for start, end, label in spans], spans)
        for prob, spans in hypotheses
    ]
    return prediction_id, model_id, example_id, sentence, beams


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    predictions = [make_prediction(i, 1, i, HYPOTHESES[i]) for i in DOCUMENTS]
    labels = ["IRNo", "Severity", "System", "StartDate"]
    return write_tables(
        tmp_path_factory.mktemp("tickets"),
        training_examples=[
            (i, text, repr(spans), 1) for i, (text, spans) in DOCUMENTS.items()
        ],
        entity_catalog=[
            (i, label, True, None, None, 1) for i, label in enumerate(labels)
        ],
        model_registry=[{"model_id": 1, "use_case_id": 1, "threshold": 0.3}],
        predicted_docs=predictions,
    )


def test_confusion_matrix_at_corpus_and_document_scope(spark, data):
    matrix_df = evaluation.confusion_matrix_by_document(spark, data)
    assert matrix_df.count() == 25
    nonzero_df = matrix_df.filter("n + corpus_n > 0")
    assert values(nonzero_df, "row_label", "column_label", "corpus_n", "n") == [
        ("IRNo", "IRNo", 3, 2),
        ("System", "Severity", 1, 1),
        ("System", "System", 1, 1),
        ("others", "IRNo", 0, 1),
        ("others", "StartDate", 2, 2),
        ("others", "others", 2, 2),
    ]


@pytest.mark.parametrize(
    ("scope", "expected"),
    [
        ("corpus", (6, 4, 9, 66.6667, 55.5556, 53.3333)),
        ("document", (6, 3, 9, 50, 66.6667, 40)),
    ],
)
def test_model_metrics(spark, data, scope, expected):
    columns = (
        "annotated",
        "correct",
        "total",
        "precision_pct",
        "error_pct",
        "efficiency",
    )
    (actual,) = values(evaluation.model_metrics(spark, data, scope=scope), *columns)
    assert actual == pytest.approx(expected, abs=1e-4)


def test_explicit_threshold_overrides_model_threshold(spark, data):
    low_threshold_df = evaluation.basic_view(spark, data, threshold=0.1)
    assert values(low_threshold_df, "correct", "total") == [(5, 10)]
    view = index_by_key(
        rows(evaluation.advanced_view(spark, data, threshold=0.65)), "example_id"
    )
    assert [len(view[i]["prediction"]) for i in DOCUMENTS] == [0, 1, 0, 1]


def test_summary_counts_misclassifications_per_label(spark, data):
    (row,) = rows(evaluation.evaluation_json(spark, data))
    summary = index_by_key(json.loads(row["model_summary"]), "entity")
    assert summary["IRNo"]["not_recognized"] == -1
    assert summary["Severity"]["incorrect"] == {
        "IRNo": 0,
        "StartDate": 0,
        "System": 1,
        "others": 0,
    }


def test_advanced_view_keeps_documents_with_unknown_labels(spark, data):
    view = index_by_key(rows(evaluation.advanced_view(spark, data)), "example_id")
    predicted_entities = view[3]["prediction"][0]["entities"]
    assert [(e["is_annotated"], e["predict_label"]) for e in predicted_entities] == [
        (True, "System"),
        (False, "others"),
        (False, "others"),
    ]
    assert view[4]["prediction"][0]["entities"][0]["is_predicted"]


def test_matched_counts_include_every_matching_pair(spark, data):
    matched_df = model_output.matched_prediction_counts(spark, data)
    assert values(matched_df, "ent_text", "n") == [
        ("IR77", 8),
        ("Mon", 1),
        ("System", 1),
    ]


def test_span_scores(spark, data):
    assert values(diagnostics.span_scores(spark, data), "label", "tp", "fp", "fn") == [
        ("ALL", 3, 5, 3),
        ("EndDate", 0, 1, 0),
        ("IRNo", 2, 1, 0),
        ("ORG", 0, 1, 0),
        ("Severity", 0, 0, 2),
        ("StartDate", 0, 1, 1),
        ("System", 1, 1, 0),
    ]
