import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from hayari.llm import gru
from hayari.llm.language import fit_language
from hayari.llm.queries import document_languages
from tests.llm.corpora import (
    create_documents_df,
    make_documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.compare import collect_rows
from tests.support.tables import read_rows

# Two synthetic languages that share an alphabet and differ only in character order.
TOY_CORPUS = [
    *make_documents(["abc " * n for n in range(5, 40)], lang="up"),
    *make_documents(["cba " * n for n in range(5, 40)], 100, lang="down"),
]


@pytest.fixture(scope="module")
def toy_model(spark):
    return fit_language(create_documents_df(spark, TOY_CORPUS), steps=60)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = gru.Weights(
        *(weight.astype(float) for weight in gru.Weights.random(3, 4, rng))
    )
    inputs = rng.integers(5, size=(7, 6))
    labels = rng.integers(4, size=6)
    inputs[4:, :2] = gru.PADDING
    _, gradients = gru.loss_and_gradients(weights, inputs, labels)
    for name, weight, gradient in zip(weights._fields, weights, gradients):
        step = 1e-6 * rng.normal(size=weight.shape)
        loss_plus, loss_minus = (
            gru.loss_and_gradients(
                weights._replace(**{name: perturbed}), inputs, labels
            )[0]
            for perturbed in (weight + step, weight - step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5, abs=0
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    rows = read_rows(data_root / "sf0.01", "documents")
    true_labels = {
        r["doc_id"]: r["lang"] for r in rows if zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "hidden"} if row["doc_id"] in true_labels else row
        for row in rows
    ]
    result = document_languages(spark, write_corpus(tmp_path, masked_rows)).collect()
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert {row.doc_id for row in result if row.held_out} == true_labels.keys()
    assert {row.lang_pred for row in result} == set(true_labels.values())
    assert (
        mean(row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out)
        >= 0.98
    )


def test_learns_rare_language_with_1_to_500_class_imbalance(spark, data_root):
    rows = [
        r for r in read_rows(data_root / "sf0.1", "documents") if r["n_chars"] > 500
    ]
    common, rare = (
        [r for r in rows if (r["lang"] == "fr") == is_rare] for is_rare in (0, 1)
    )
    num_rare_examples = len(common) // 500
    model = fit_language(
        create_documents_df(spark, common + rare[:num_rare_examples]), max_windows=4000
    )
    predictions = model.probabilities(
        pa.array([row["text"] for row in rare[-200:]])
    ).argmax(axis=1)
    assert (
        mean(model.languages[prediction] == "fr" for prediction in predictions) >= 0.9
    )


def test_labels_every_byte_and_mean_pools_document_probabilities(toy_model):
    text = "abc " * 25 + "cba " * 40_000
    byte_probs = toy_model.byte_probabilities(text)
    labels = np.array(toy_model.languages)[byte_probs.argmax(axis=1)]
    assert (
        len(labels) == len(text)
        and set(labels[:60]) == {"up"}
        and set(labels[130:]) == {"down"}
    )
    doc_probs = toy_model.probabilities(pa.array(["abc", text, ""]))[1]
    assert doc_probs == pytest.approx(byte_probs.mean(axis=0), abs=1e-5)


def test_texts_without_letters_are_undetermined(spark, toy_model):
    expected = {
        None: "und",
        "": "und",
        "12 + 3 😀": "und",
        "abc abc": "up",
        "cba cba": "down",
    }
    docs = with_conflicting_columns(
        create_documents_df(spark, [{"text": text} for text in expected] * 2)
    )
    predictions = collect_rows(docs.select("text", toy_model.identify(col("text"))))
    assert len(predictions) == 10
    assert all(pred["language"] == expected[text] for text, pred in predictions)
    assert all(
        (pred["score"] == 0) == (pred["language"] == "und") for _, pred in predictions
    )


def test_model_is_invariant_to_ids_order_duplicates_and_invalid_rows(spark, toy_model):
    invalid_rows = [
        {"text": None, "lang": "x"},
        {"text": "123", "lang": "y"},
        {"text": "abc"},
    ]
    rows = [row | {"doc_id": None} for row in TOY_CORPUS[::-1] * 2] + invalid_rows
    model = fit_language(
        with_conflicting_columns(create_documents_df(spark, rows, 5)), steps=60
    )
    assert model.languages == toy_model.languages
    assert all(map(np.array_equal, model.weights, toy_model.weights))


def test_model_without_training_examples_predicts_undetermined(spark):
    docs = create_documents_df(spark, make_documents(["abc"]))
    assert tuple(docs.select(fit_language(docs).identify(col("text"))).first()[0]) == (
        "und",
        0,
    )
