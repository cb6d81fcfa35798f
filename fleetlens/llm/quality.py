"""Quality of texts from a convolutional network over their bytes, in numpy.

The first layer slides filters over the text's bytes. Each filter holds a weight for
every byte at every place, so a filter's response is a sum of looked-up weights. The
responses are averaged over chunks that overlap by half and cover the whole text. A
second layer looks at each chunk, the strongest response of all chunks counts, and
what remains is combined into one probability. So a few bad lines show in a long text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import portions

FILTERS, WIDTH = 16, 4  # filters of the first layer, and the bytes that each sees
HIDDEN = 24  # filters of the second layer
HALF = 128  # bytes in half a chunk

LABELLED_ROWS = 4_000  # labelled texts that the network is fitted on, at most
CHUNKS = 8  # chunks of each that it learns from, spread over the whole text
EPOCHS, BATCH, RATE, DECAY = 5, 32, 0.01, 1e-4

Weights = dict[str, np.ndarray]


def new_weights(rng: np.random.Generator) -> Weights:
    """Small random weights; all are single precision."""
    shapes = {"bytes": (WIDTH, 256, FILTERS), "bytes_0": (FILTERS,), "chunks": (FILTERS, HIDDEN), "chunks_0": (HIDDEN,),
              "text": (HIDDEN,), "text_0": ()}
    scale = {"bytes": 0.3, "chunks": 0.5, "text": 0.3}
    return {k: np.float32(rng.normal(0, scale[k], s) if k in scale else np.zeros(s)) for k, s in shapes.items()}


def responses(text: np.ndarray, weights: Weights) -> np.ndarray:
    """First-layer responses at all places of rows of bytes; the last ``WIDTH - 1`` bytes only end others."""
    size = text.shape[-1] - WIDTH + 1
    out = weights["bytes"][0][text[..., :size]]
    for k in range(1, WIDTH):
        out += weights["bytes"][k][text[..., k:k + size]]
    out += weights["bytes_0"]
    return np.maximum(out, 0, out=out)


def probability(text: bytes, weights: Weights) -> float:
    """The probability that a whole text is good."""
    halves = max(1, -(-len(text) // HALF))
    sums = np.zeros((halves, FILTERS), np.float32)
    padded = np.zeros(halves * HALF + WIDTH - 1, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    for start in range(0, halves, 512):  # a long text takes no more memory than 64 KB of it
        end = min(halves, start + 512)
        found = responses(padded[start * HALF:end * HALF + WIDTH - 1], weights)
        if end == halves:
            found[len(text) - start * HALF:] = 0
        sums[start:end] = found.reshape(end - start, HALF, FILTERS).sum(1)
    sizes = np.full(halves, HALF)
    sizes[-1] = max(1, len(text) - HALF * (halves - 1))
    if halves > 1:
        sums, sizes = sums[:-1] + sums[1:], sizes[:-1] + sizes[1:]
    chunks = np.maximum(sums / sizes[:, None] @ weights["chunks"] + weights["chunks_0"], 0)
    return float(1 / (1 + np.exp(-(chunks.max(0) @ weights["text"] + weights["text_0"]))))


def cut_chunks(text: bytes) -> list[bytes]:
    """Some chunks of a text, with the bytes after each that filters see, spread from its start to its end."""
    last = max(0, -(-len(text) // HALF) - 2)
    return [text[k * HALF:(k + 2) * HALF + WIDTH - 1] for k in np.unique(np.linspace(0, last, CHUNKS).astype(int))]


def gradients(text: np.ndarray, sizes: np.ndarray, owner: np.ndarray, good: np.ndarray, weights: Weights) -> Weights:
    """How the loss changes with each weight, for chunks of several texts; ``owner`` numbers the text of each."""
    inside = np.arange(2 * HALF) < sizes[:, None]
    found = responses(text, weights) * inside[..., None]
    share = np.float32(1 / np.maximum(sizes, 1))[:, None]
    means = found.sum(1) * share
    chunks = np.maximum(means @ weights["chunks"] + weights["chunks_0"], 0)
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    pooled = np.maximum.reduceat(chunks, starts)
    off = np.float32(1 / (1 + np.exp(-(pooled @ weights["text"] + weights["text_0"]))) - good) / np.float32(len(good))
    # Only the strongest chunk of each text and filter has a part in the result.
    strongest = (chunks == pooled[owner]) & (chunks > 0)
    back = off[owner, None] * weights["text"] * strongest
    down = (back @ weights["chunks"].T * share)[:, None] * (found > 0)
    places, down = text.astype(np.int64), down.reshape(-1, FILTERS)
    table = np.empty_like(weights["bytes"])
    for k in range(WIDTH):
        at = places[:, k:k + 2 * HALF].ravel()
        for f in range(FILTERS):
            table[k, :, f] = np.bincount(at, down[:, f], 256)
    return {"bytes": table, "bytes_0": down.sum(0), "chunks": means.T @ back, "chunks_0": back.sum(0),
            "text": off @ pooled, "text_0": off.sum()}


def fit(good: np.ndarray, chunks: list[list[bytes]], epochs: int = EPOCHS) -> Weights:
    """Fit the network on texts given by their chunks, by gradient descent with Adam."""
    rng = np.random.default_rng(0)
    weights = new_weights(rng)
    mean, square = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    sizes = np.array([min(len(c), 2 * HALF) for some in chunks for c in some])
    wide = 2 * HALF + WIDTH - 1
    text = np.frombuffer(b"".join(c.ljust(wide, b"\0") for some in chunks for c in some), np.uint8).reshape(-1, wide)
    count = np.array([len(some) for some in chunks])
    first, step, steps = np.cumsum(count) - count, 0, epochs * -(-len(good) // BATCH)
    for _ in range(epochs):
        order = rng.permutation(len(good))
        for start in range(0, len(order), BATCH):
            some = order[start:start + BATCH]
            rows = np.concatenate([np.arange(first[d], first[d] + count[d]) for d in some])
            slope = gradients(text[rows], sizes[rows], np.repeat(np.arange(len(some)), count[some]), good[some], weights)
            rate = RATE * (1 - step / steps)
            step += 1
            for k, w in weights.items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope[k]
                square[k] = 0.99 * square[k] + 0.01 * slope[k] ** 2
                move = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
                weights[k] = np.float32(w - rate * (move + DECAY * w))
    return weights


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> Weights:
    """Fit the network on at most ``most_rows`` documents whose ``quality`` in ``labels`` is 0 or 1, joined by ``doc_id``.

    Without any, all weights are 0 and every text gets one half.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg(F.min("quality").cast("int").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            chunks = [cut_chunks((t.as_py() or "").encode("utf-8")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "quality"]).columns, pa.array(chunks, pa.list_(pa.binary()))],
                                             ["doc_id", "quality", "chunks"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
            .mapInArrow(cut, "doc_id bigint, quality int, chunks array<binary>").toArrow())
    # Ids may repeat, so the chunks break ties: the same rows always come in the same order.
    rows = sorted(zip(*(rows.column(c).to_pylist() for c in ("doc_id", "chunks", "quality"))))
    if not rows:
        return {k: np.zeros_like(w) for k, w in new_weights(np.random.default_rng(0)).items()}
    _, chunks, good = zip(*rows)
    return fit(np.array(good, np.float32), list(chunks))


def score_quality(docs: DataFrame, weights: Weights) -> DataFrame:
    """Score whole texts: ``doc_id, quality_score`` (0 to 1, higher is better). A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            scores = [probability((t.as_py() or "").encode("utf-8"), shared.value) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "quality_score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, quality_score double")
