"""Test the quality classifier on held-out documents, using synthetic clean and spam text."""

from __future__ import annotations

import numpy as np
import pytest

from raincheck.llm.boosting import BoostingParams, fit_boosted_trees
from raincheck.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    load_quality_model,
    save_quality_model,
    score_quality,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def make_document_text(doc_id: int) -> str:
    clean = generate_text(doc_id, 30 + doc_id % 50) + "."
    spam = (
        clean.upper().replace(" ", "!! ") if doc_id % 2 else "buy " * (30 + doc_id % 50)
    )
    return clean if doc_id % 3 else spam


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_document_text(n)) for n in range(300)]
    edge_case_labels = [(None, 0), (1, None), (2, 7), (4, 0), (5, 1), (9999, 0)]
    labels_df = spark.createDataFrame(
        [*((n, int(n % 3 > 0)) for n in range(300)), *edge_case_labels], LABELS_SCHEMA
    )
    docs_df = documents(spark, [*rows, *rows[:9], (None, None)])
    return fit_quality_model(docs_df, labels_df, max_rows=200)


def test_drops_only_spam_from_held_out_documents(spark, model):
    docs_df = documents(spark, [(n, make_document_text(n)) for n in range(300, 500)])
    assert sorted(drop_low_quality(docs_df, model).collect()) == sorted(
        docs_df.where("doc_id % 3 > 0").collect()
    )


def test_edge_case_rows_are_all_scored_by_text_only(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 300_000)]
    rows = [(doc_id, text) for doc_id in (None, 1, 1) for text in texts]
    scored = score_quality(documents(spark, rows), model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert len({(row.text or "", row.score) for row in scored}) == len(texts) - 1


def test_model_save_load_round_trip(spark, model, tmp_path):
    save_quality_model(spark, model, str(tmp_path / "model.json"))
    assert all(
        map(
            np.array_equal,
            load_quality_model(spark, str(tmp_path / "model.json")),
            model,
        )
    )


def test_boosted_trees_learn_feature_interaction_and_match_manual_traversal():
    features = np.random.default_rng(0).uniform(size=(3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    trees = fit_boosted_trees(
        features[:2000], labels[:2000].astype(float), BoostingParams()
    )
    probabilities = trees.probabilities(features)
    assert np.mean((probabilities[2000:] >= 0.5) == labels[2000:]) > 0.97

    margin = trees.bias
    num_internal_nodes = trees.feature.shape[1]
    for split_features, thresholds, leaf_values in zip(
        trees.feature, trees.threshold, trees.leaf
    ):
        node = 0
        while node < num_internal_nodes:
            node = 2 * node + (
                2 if features[0, split_features[node]] > thresholds[node] else 1
            )
        margin += leaf_values[node - num_internal_nodes]
    assert probabilities[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_empty_training_data_yields_neutral_score(spark):
    empty_df = documents(spark, [])
    model = fit_quality_model(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_quality(empty_df, model).collect() == []
    assert score_quality(documents(spark, [(1, "any")]), model).first().score == 0.5
