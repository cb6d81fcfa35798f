"""The byte network: exact slopes, whole texts, and accuracy on texts that it didn't learn from."""

import random

import numpy as np

from fleetlens.llm import quality

SCHEMA = "doc_id bigint, text string, quality string, quality_score int"


def made_up_text(pick, good):
    """Prose-like or noisy text, made up for the test."""
    words = ["".join(pick.choices("aeionrst", k=pick.randint(2, 8))) for _ in range(pick.randint(5, 400))]
    return " ".join(w if good else w + pick.choice(["***", "%%%"]) for w in words)


def test_slopes_equal_differences():
    rng = np.random.default_rng(2)
    weights = {k: np.array(w, np.float64) for k, w in quality.new_weights(rng).items()}
    weights["chunks_0"] += rng.normal(0, 0.2, quality.HIDDEN)  # an empty text has no slope where these are 0
    text = rng.integers(0, 256, (5, 2 * quality.HALF + quality.WIDTH - 1)).astype(np.uint8)
    sizes, owner, good = np.array([256, 256, 9, 256, 0]), np.array([0, 0, 1, 2, 2]), np.array([1.0, 0.0, 1.0])

    def loss():
        total = 0.0
        for d in range(3):
            found = quality.responses(text[owner == d], weights) * (np.arange(256) < sizes[owner == d, None])[..., None]
            means = found.sum(1) / np.maximum(sizes[owner == d], 1)[:, None]
            pooled = np.maximum(means @ weights["chunks"] + weights["chunks_0"], 0).max(0)
            p = 1 / (1 + np.exp(-(pooled @ weights["text"] + weights["text_0"])))
            total -= np.log(p if good[d] else 1 - p) / 3
        return total

    slopes = quality.gradients(text, sizes, owner, good, weights)
    for name, at in [("bytes", (1, text[0, 1], 3)), ("bytes", (0, text[2, 0], 2)), ("bytes_0", (5,)), ("chunks", (2, 7)),
                     ("chunks_0", (3,)), ("text", (4,)), ("text_0", ())]:
        kept, sides = np.array(weights[name]), []
        for move in (1e-4, -1e-4):
            weights[name] = np.array(kept)
            weights[name][at] += move
            sides.append(loss())
        weights[name] = kept
        assert abs((sides[0] - sides[1]) / 2e-4 - slopes[name][at]) < 1e-4, name


def test_long_texts_are_read_whole():
    weights = quality.new_weights(np.random.default_rng(3))
    text = made_up_text(random.Random(1), True).encode() * 200
    assert quality.probability(text, weights) != quality.probability(text[:-300] + b"%" * 300, weights)
    halves = [text[k:k + 2 * quality.HALF + quality.WIDTH - 1] for k in range(0, len(text) - quality.HALF, quality.HALF)]
    means = [quality.responses(np.frombuffer(h.ljust(259, b"\0"), np.uint8), weights)[:len(text) - k * quality.HALF].mean(0)
             for k, h in enumerate(halves)]
    chunks = np.maximum(np.array(means) @ weights["chunks"] + weights["chunks_0"], 0).max(0)
    assert np.isclose(quality.probability(text, weights), 1 / (1 + np.exp(-(chunks @ weights["text"] + weights["text_0"]))), atol=1e-5)


def test_accuracy_on_other_texts_and_odd_rows(spark):
    pick = random.Random(4)
    rows = [(k, made_up_text(pick, k % 3 > 0), "clash", 0) for k in range(600)]
    odd = [(1000, None, None, None), (1001, "", None, None), (None, "no id", None, None), rows[0], (1002, "x", None, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(400)] + [(1000, None), (None, 1), (0, 0)], "doc_id bigint, quality int")
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()
    assert len(scored) == len(rows) + len(odd)
    assert all(0 <= r.quality_score <= 1 for r in scored)
    right = [(r.quality_score >= 0.5) == (r.doc_id % 3 > 0) for r in scored if r.doc_id and 400 <= r.doc_id < 600]
    assert np.mean(right) > 0.95
    by_id = {r.doc_id: r.quality_score for r in scored}
    assert by_id[1000] == by_id[1001]


def test_without_labels_every_text_gets_one_half(spark):
    docs = spark.createDataFrame([(1, "a", "", 0)], SCHEMA)
    weights = quality.learn_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert [r.quality_score for r in quality.score_quality(docs, weights).collect()] == [0.5]
    assert quality.score_quality(docs.limit(0), weights).count() == 0
