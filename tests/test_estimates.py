"""Test approximate aggregations against exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from sortroom.operators import estimates
from sortroom.plans import dashboards
from tests.support import group_by_key, index_by_key, rows, query_rows


@pytest.fixture(params=["sample_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= 0.03 * exact


def test_vocabulary_sizes(spark, data):
    counts = group_by_key(
        query_rows(data, "train_intent_classifiers"), "application_id"
    )
    actual = index_by_key(
        rows(dashboards.approx_vocabulary_sizes(spark, data)), "application_id"
    )
    assert actual.keys() == counts.keys()
    for application_id, row in actual.items():
        app_counts = counts[application_id]
        terms = [count["term"] for count in app_counts if count["n"]]
        class_sizes = {
            count["use_case_id"]: count["class_docs"] for count in app_counts
        }
        assert row["training_rows"] == sum(class_sizes.values())
        assert row["term_occurrences"] == sum(count["n"] for count in app_counts)
        assert is_within_tolerance(row["vocabulary_size"], len(set(terms)))
        assert is_within_tolerance(row["class_term_pairs"], len(terms))


def test_score_quantiles(spark, data):
    models = index_by_key(query_rows(data, "models"), "model_id")
    top_hypotheses = group_by_key(
        group_by_key(query_rows(data, "sound_hypotheses"), "beam_rank")[1], "model_id"
    )
    actual = index_by_key(
        rows(dashboards.approx_score_quantiles(spark, data)), "model_id"
    )
    assert actual.keys() == top_hypotheses.keys() & models.keys()
    for model_id, row in actual.items():
        scores = sorted(hypothesis["score"] for hypothesis in top_hypotheses[model_id])
        assert row["predictions"] == len(scores)
        assert row["below_threshold"] == sum(
            s < models[model_id]["threshold"] for s in scores
        )
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            min_rank = math.floor((q - 0.01) * len(scores))
            max_rank = math.ceil((q + 0.01) * len(scores))
            assert row[name] in scores[max(min_rank - 1, 0) : max_rank]


def assert_frequent_texts(actual, counts):
    totals = Counter()
    for (label, _), n in counts.items():
        totals[label] += n
    assert {
        key for key, n in counts.items() if 100 * n >= totals[key[0]]
    } <= actual.keys()
    for key, row in actual.items():
        assert row["label_total"] == totals[key[0]] <= 200 * counts[key]
        assert 200 * abs(row["n"] - counts[key]) <= row["label_total"]


def test_frequent_texts(spark, data):
    counts = Counter(
        (e["label"], e["ent_text"]) for e in query_rows(data, "kept_entities")
    )
    actual = rows(dashboards.approx_frequent_entity_texts(spark, data))
    assert_frequent_texts(index_by_key(actual, "label", "ent_text"), counts)


def test_frequent_texts_when_cardinality_exceeds_sketch_capacity(spark):
    text_sql = "CASE WHEN id % 100 = 0 THEN 'often' WHEN id % 250 = 1 THEN 'seldom' ELSE string(id) END"
    beam_sql = f"""named_struct('score', 1D,
                            'ents', array(named_struct('ent_text', {text_sql}, 'label', 'x')),
                            'locs', array(named_struct('start_pos', 0, 'end_pos', 1)))"""
    predictions = spark.range(200_000).selectExpr(
        "id prediction_id", "1 model_id", "id example_id", f"array({beam_sql}) beams"
    )
    models = spark.sql("SELECT 1 model_id, 1 use_case_id, 0.1D threshold")
    (row,) = rows(estimates.estimate_frequent_texts(predictions, models, 0.01))
    assert row["ent_text"] == "often" and abs(row["n"] - 2_000) <= 500
