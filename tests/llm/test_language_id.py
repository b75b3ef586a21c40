import random
import zlib

import numpy as np
import pytest

from lendflow.llm.gru import PAD_TOKEN_ID, Network
from lendflow.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from lendflow.llm.queries import predict_document_languages
from tests.llm.corpora import make_corpus
from tests.support.tables import assert_same_rows, read_records, collect_rows

# Two synthetic languages that share an alphabet and differ only in character order.
SYLLABLES = {"up": ["abc", "bcd", "cda"], "down": ["cba", "dcb", "adc"]}


def generate_text(language: str, num_words: int, seed: int = 0) -> str:
    return " ".join(random.Random(seed).choices(SYLLABLES[language], k=num_words))


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    languages = ["up"] * 30 + ["down"] * 3
    rows = [
        (doc_id, generate_text(language, 60, doc_id), language)
        for doc_id, language in enumerate(languages)
    ]
    rows += [
        (None, generate_text("up", 9), "up"),
        (90, None, "up"),
        (91, "no label", None),
    ]
    return fit_language_model(
        make_corpus(spark, rows, "lang string"), max_excerpts=200, steps=80
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(weights.astype(np.float64) for weights in Network.initial(3, 2, rng))
    )
    windows = np.array([[1, 2, 3, 1, 2], [3, 3, 1, PAD_TOKEN_ID, PAD_TOKEN_ID]])
    labels = np.array([0, 1])
    loss, gradients = network.loss_and_gradient(windows, labels)
    for weights, gradient in zip(network, gradients):
        perturbation = 1e-7 * rng.normal(size=weights.shape) * (gradient != 0)
        weights += perturbation
        loss_delta = network.loss_and_gradient(windows, labels)[0] - loss
        weights -= perturbation
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_network_uses_bidirectional_context_and_ignores_padding():
    network = Network.initial(4, 2, np.random.default_rng(0))
    middle_probs = network.probabilities(np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]))[
        0, 1
    ]
    assert len(set(middle_probs)) == 3
    padded_probs = network.probabilities(
        np.array([[1, 2, 3, PAD_TOKEN_ID, PAD_TOKEN_ID]])
    )
    assert (
        padded_probs[0, 1, 0] == pytest.approx(middle_probs[0])
        and not padded_probs[:, 3:].any()
    )


def test_held_out_accuracy(spark, data_dir):
    source = str(data_dir / "sf0.01")
    labels = {doc["doc_id"]: doc["lang"] for doc in read_records(source, "documents")}
    rows = collect_rows(predict_document_languages(spark, source))
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels],
    )
    assert all(0 <= score <= 1 for *_, score in rows)
    assert (
        np.mean(
            [
                labels[doc_id] == language
                for doc_id, is_held_out, language, _ in rows
                if is_held_out
            ]
        )
        > 0.97
    )


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    mixed_text = generate_text("up", 30_000) + " " + generate_text("down", 70_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3"),
        (None, generate_text("up", 20, 77)),
        (4, mixed_text),
        (4, mixed_text),
    ]
    predictions = identify_languages(make_corpus(spark, rows), model)
    assert_same_rows(
        predictions.selectExpr("doc_id", "lang_pred", "score > 0.5"),
        [
            *((doc_id, "und", False) for doc_id in (1, 2, 3)),
            (None, "up", True),
            *[(4, "down", True)] * 2,
        ],
    )
    assert predictions.filter("doc_id = 4").first().byte_shares["up"] == pytest.approx(
        0.3, abs=0.05
    )
    assert identify_languages(make_corpus(spark, []), model).isEmpty()


def test_model_without_training_data_predicts_undetermined(spark):
    untrained_model = fit_language_model(make_corpus(spark, [], "lang string"))
    predictions = identify_languages(
        make_corpus(spark, [(1, "words")]), untrained_model
    )
    assert_same_rows(predictions.select("lang_pred", "score"), [("und", 0.0)])
