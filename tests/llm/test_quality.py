import zlib

import numpy as np
import pytest

from lendflow.llm.quality import drop_low_quality, fit_quality_model, score_quality
from lendflow.llm.queries import score_document_quality
from lendflow.llm.rule_ensemble import fit_rule_ensemble, fit_lasso_logistic
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus
from tests.support.tables import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    read_records,
    collect_rows,
)


def test_held_out_accuracy_for_both_labels(spark, data_dir):
    source = str(data_dir / "sf0.01")
    rows = collect_rows(score_document_quality(spark, source))
    doc_ids = [doc["doc_id"] for doc in read_records(source, "documents")]
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in doc_ids],
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for *_, score, predicted in rows
    )
    true_labels = {
        label["doc_id"]: label["quality"] for label in read_records(source, "labels")
    }
    for label in (0, 1):
        predictions = [
            pred
            for doc_id, held_out, _, pred in rows
            if held_out and true_labels.get(doc_id) == label
        ]
        assert np.mean(np.array(predictions) == label) > 0.9


def test_compiled_rule_ensemble_learns_conjunction_with_few_terms(spark):
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.3) & (features[:, 1] <= 0.6)).astype(float)
    model = fit_rule_ensemble(
        dict(zip("abc", features[:2000].T)), labels[:2000], penalty=0.005
    )
    assert 0 < len(model.weights) <= 12 and " and " in str(model)
    held_out_df = create_df(
        spark, "a double, b double, c double", features[2000:].tolist()
    )
    probabilities = np.array(
        collect_rows(held_out_df.select(model.probability()))
    ).ravel()
    assert np.mean((probabilities >= 0.5) == labels[2000:]) > 0.99


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(1)
    design_matrix = rng.random((2000, 12)) < 0.4
    labels = (rng.random(2000) < 0.2 + 0.6 * design_matrix[:, 0]).astype(float)
    intercept, weights = fit_lasso_logistic(design_matrix, labels, penalty=0.02)
    residuals = 1 / (1 + np.exp(-intercept - design_matrix @ weights)) - labels
    gradient = residuals @ design_matrix / len(labels)
    assert np.flatnonzero(weights).tolist() == [0]
    assert abs(residuals.mean()) < 1e-3 and gradient[0] == pytest.approx(
        -0.02, abs=1e-3
    )
    assert np.abs(gradient[1:]).max() <= 0.02


def test_handles_edge_case_rows_and_labels(spark):
    good_rows = [
        (i, "A plain sentence, as it goes. " * (1 + i % 5)) for i in range(10, 40)
    ]
    spam_rows = [(i, "BUY!! $$$ NOW!! " * (1 + i % 9)) for i in range(40, 70)]
    label_rows = [(i, int(i < 40)) for i in range(10, 70)] + [
        (None, 1),
        (10, None),
        (40, 1),
    ]
    labels_df = create_df(spark, "doc_id long, quality int", label_rows)
    model = fit_quality_model(
        make_corpus(spark, good_rows + spam_rows + good_rows),
        labels_df,
        max_examples=50,
    )

    expected = [good_rows[0], good_rows[0], (None, good_rows[1][1])]
    docs_df = make_corpus(
        spark,
        [*expected, spam_rows[0], (1, good_rows[0][1] + spam_rows[0][1] * 30_000)],
    )
    assert_same_rows(drop_low_quality(docs_df, model), make_corpus(spark, expected))
    scored_df = score_quality(make_corpus(spark, enumerate(EDGE_CASE_TEXTS)), model)
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_TEXTS)
    assert "Python" not in get_executed_plan(scored_df)


def test_keeps_all_documents_when_there_are_no_labels(spark):
    docs_df = make_corpus(spark, enumerate(EDGE_CASE_TEXTS))
    model = fit_quality_model(docs_df, create_df(spark, "doc_id long, quality int", []))
    assert_same_rows(drop_low_quality(docs_df, model), docs_df)
