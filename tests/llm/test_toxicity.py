"""Test the toxicity classifier, including held-out accuracy. The toxic words are invented."""

import copy
import math

import numpy as np
import pytest

from tabwright.llm import jobs, text_cnn, toxicity
from tabwright.llm.text_cnn import hash_words_to_buckets, train
from tabwright.llm.toxicity import (
    ToxicitySettings,
    calibrate_thresholds,
    classify_toxicity,
)
from tabwright.runtime import literal_frame
from tests.brute_force import auc
from tests.compare import assert_rows
from tests.llm.samples import make_documents, generate_text

EXAMPLES = [
    (f"{generate_text(n, 40)} {'grblx' * (n % 2)} {generate_text(-n, 40)}", n % 2)
    for n in range(1, 101)
]


def make_labels(spark, rows):
    return literal_frame(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def network():
    return train(
        [(hash_words_to_buckets(text), label) for text, label in EXAMPLES], steps=2000
    )


def test_detects_toxic_word_at_any_position_in_long_text(network):
    words = generate_text(0, 30_000).split()
    assert network.score(" ".join(words)) < 0.3
    for position in (0, 8191, 8192, 29_999):
        assert (
            network.score(" ".join([*words[:position], "GRBLX!", *words[position:]]))
            > 0.3
        )


def test_scores_are_independent_of_pooling_batch_size(network, monkeypatch):
    expected = [network.score(text) for text, _ in EXAMPLES]
    monkeypatch.setattr(text_cnn, "_WINDOWS_AT_ONCE", 7)
    assert [network.score(text) for text, _ in EXAMPLES] == pytest.approx(
        expected, abs=1e-5
    )


def test_wide_filters_learn_word_order():
    def make_text(n):
        return f"{generate_text(n, 4)} {'zork blug' if n % 2 else 'blug zork'} {generate_text(-n - 999, 4)}"

    model = train([(hash_words_to_buckets(make_text(n)), n % 2) for n in range(1000)])
    assert (
        np.mean([(model.score(make_text(n)) > 0.5) == n % 2 for n in range(1000, 1200)])
        > 0.9
    )


def test_predicts_majority_class_for_uninformative_text():
    text = generate_text(1, 40)
    model = train(
        [(hash_words_to_buckets(text), int(n < 5)) for n in range(100)], steps=2000
    )
    assert model.score(text) < ToxicitySettings().default_threshold


@pytest.mark.parametrize("name", ["embeddings", "filters", "filter_bias", "output"])
def test_weight_update_matches_numerical_gradient(name):
    model = train(
        [(hash_words_to_buckets(text), label) for text, label in EXAMPLES], steps=20
    )
    text = EXAMPLES[0][0]
    updated_model = copy.deepcopy(model)
    updated_model.learn(hash_words_to_buckets(text), 0, pace=1.0)
    delta = getattr(model, name) - getattr(updated_model, name)
    index = np.unravel_index(np.abs(delta).argmax(), delta.shape)
    loss = -math.log1p(-model.score(text))
    getattr(model, name)[index] += 1e-3
    gradient = (-math.log1p(-model.score(text)) - loss) / 1e-3
    lr = (
        text_cnn.EMBEDDING_LEARNING_RATE
        if name == "embeddings"
        else text_cnn.LEARNING_RATE
    )
    assert delta[index] == pytest.approx(lr * gradient, rel=0.02)


def test_calibrates_thresholds_per_language(spark):
    class_scores = {
        "en": (0.1, 0.9),
        "de": (0.555, 0.8),
        "fr": (0.05, 0.155),
        None: (0.6, 0.9),
    }
    scored = [
        (n, lang, scores[n % 2])
        for lang, scores in class_scores.items()
        for n in range(60)
    ]
    scored += [(n, "es", 0.6 + n % 2 / 10) for n in range(10)]
    thresholds = calibrate_thresholds(
        literal_frame(spark, scored, "doc_id long, lang string, score double"),
        make_labels(spark, [(n, n % 2) for n in range(60)]),
    )
    assert_rows(thresholds, [("en", 0.3), ("de", 0.56), ("fr", 0.15)])


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train", lambda rows: [(x.tobytes(), y) for x, y in rows]
    )
    docs = make_documents(spark, [(n, text) for n, (text, _) in enumerate(EXAMPLES)])
    labels = make_labels(spark, [(n, 1 - n % 2) for n in range(1000)])
    config = ToxicitySettings(examples_per_class=10)
    sample = toxicity.fit_classifier(docs, labels, config)
    assert sorted(label for _, label in sample) == [0] * 10 + [1] * 10
    assert (
        toxicity.fit_classifier(docs.repartition(3), labels.repartition(5), config)
        == sample
    )
    assert (
        len(toxicity.fit_classifier(docs, labels, ToxicitySettings(sample_bytes=2000)))
        == 4
    )


def test_classification_handles_edge_case_rows_and_labels(spark):
    rows = [(n, text) for n, (text, _) in enumerate(EXAMPLES)]
    rows += [(200, None), (201, ""), (None, "you grblx"), (None, "you grblx"), rows[0]]
    valid_labels = [(n, label) for n, (_, label) in enumerate(EXAMPLES)]
    labels = make_labels(
        spark, [*valid_labels, (0, 0), (None, 1), (1, None), (3, 7), (200, 0)]
    )
    classified_df = classify_toxicity(make_documents(spark, rows), labels)
    expected = [(doc_id, "grblx" in (text or "")) for doc_id, text in rows]
    assert_rows(classified_df.select("doc_id", "rejected"), expected)
    assert classify_toxicity(make_documents(spark, []), labels).collect() == []
    assert (
        classify_toxicity(make_documents(spark, rows), labels.limit(0))
        .where("rejected")
        .isEmpty()
    )


def test_job_is_accurate_on_held_out_labels(spark, usual_dir):
    labels = jobs.read_table(spark, usual_dir, "labels").toPandas()
    scored = jobs.score_toxicity(spark, usual_dir).toPandas()
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    held_out = scored[scored.held_out].merge(labels)
    assert not held_out.doc_id.isin(
        jobs.training_labels(spark, usual_dir).toPandas().doc_id
    ).any()
    assert auc(held_out.score, held_out.toxic) > 0.97
    assert (held_out.rejected == held_out.toxic).mean() > 0.95
