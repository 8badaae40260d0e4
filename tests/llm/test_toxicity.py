"""The toxicity network: gradients, held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from tallyspark.llm import toxicity


def test_gradients_match_differences():
    network = toxicity.Network.fresh(np.random.default_rng(0))
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    draw = np.random.default_rng(1)
    inputs = draw.integers(1, 50, (5, 3, toxicity._INPUTS)).astype(np.int32)
    real, labels = np.array([[True] * 3] * 4 + [[True, False, True]]), np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        score = toxicity._sigmoid(network.logits(network.embed(inputs), real))
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    grads = network.gradients(inputs, real, labels)
    for name in ("ahead_in", "back_state", "ahead_bias", "look", "look_out", "out"):
        weights, at = network.weights[name], tuple(0 for _ in network.weights[name].shape)
        weights[at] += 1e-2
        above = loss()
        weights[at] -= 2e-2
        slope = (above - loss()) / 2e-2
        weights[at] += 1e-2
        assert abs(slope - grads[name][at]) < 1e-4 + 0.02 * abs(slope), name


def test_learns_from_labels_and_scores_every_text(spark):
    # Made-up texts: nonsense words, and a nonsense insult in the toxic ones.
    draw = random.Random(0)
    rows, vocabulary = [], ["".join(draw.choices("abcdefghij", k=5)) for _ in range(400)]
    for i in range(1500):
        words = draw.choices(vocabulary, k=draw.randint(5, 150))
        if i % 3 == 0:
            words[draw.randrange(len(words))] = draw.choice(["Zonkard!", "ZONKARDS", "zonkardish"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(-1, None, None), (-2, "", None), (None, "... !", None)], frame.schema)
    network = toxicity.learn_from(frame, frame.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(frame.unionAll(odd), network).select("record.*", "score", toxicity.held_out("record.doc_id").alias("new")).collect()
    assert len(scored) == 1503 and all(0 <= r.score <= 1 for r in scored)
    assert all(r.score == 0 for r in scored if r.toxic is None)
    fresh = [r for r in scored if r.new and r.toxic is not None]
    assert np.mean([(r.score >= 0.5) == r.toxic for r in fresh]) > 0.9


def test_without_labels_nothing_is_toxic(spark):
    frame = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    network = toxicity.learn_from(frame, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(frame, network).first().score < 0.5
