"""Near-duplicate texts with MinHash and sequential Bayesian verification.

Texts are sets of word shingles. Equal sets are handled once. Sets that agree in
all hashes of some band are candidates, and candidates of candidates form one
group; groups are compared on their own, large ones in pairs of blocks. Inside,
signatures are compared batch by batch: a pair leaves as soon as the posterior
probability that it is similar enough falls below the chosen miss probability.
Pairs that stay are confirmed on their full sets, unless the two texts are
already connected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.groups import block_pairs, components, likely_among
from fleetlens.llm.storage import saved
from fleetlens.llm.text import Fingerprints, lowered, mix, offsets, portions, shingles

BANDS, ROWS = 40, 6  # misses a pair of similarity 0.8 with a probability of 5e-6
BATCH = 40  # hashes compared at a time
MISS = 1e-6  # posterior probability of a similar pair below which it is dropped
BLOCK_BYTES = 8 << 20  # text in half of what a task compares

_random = np.random.default_rng(20240229)
FACTORS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)


def shingle_sets(texts: Iterable[str | None], size: int, prints: Fingerprints) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` blank-separated words."""
    return [np.unique(shingles(prints.of(lowered(t).split()), size)) for t in texts]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, that isn't empty, the smallest value of every hash function."""
    start = offsets(map(len, sets))[:-1]
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out, held = np.empty((len(sets), len(FACTORS)), np.uint32), np.empty_like(flat)
    for k, (factor, shift) in enumerate(zip(FACTORS, SHIFTS)):
        np.multiply(flat, factor, out=held)
        np.add(held, shift, out=held)
        out[:, k] = np.minimum.reduceat(held, start)
    return out


def least_matches(similarity: float, miss: float = MISS) -> list[int]:
    """After each batch, the fewest equal hashes with which a pair may still be similar enough.

    Hashes are compared by their last 8 bits. Before the first batch every
    similarity is held equally likely.
    """
    grid = np.linspace(0.0005, 0.9995, 1000)
    equal = grid + (1 - grid) / 256
    least = []
    for seen in range(BATCH, BANDS * ROWS + 1, BATCH):
        for matches in range(seen + 1):
            log = matches * np.log(equal) + (seen - matches) * np.log1p(-equal)
            weight = np.exp(log - log.max())
            if weight[grid >= similarity].sum() >= miss * weight.sum():
                break
        least.append(matches)
    return least


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, n_bytes``, a digest of the whole set, and band hashes of each text."""

    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints()
        for batch in portions(batches):
            sets = shingle_sets(batch.column("text").to_pylist(), size, prints)
            some = [s for s in sets if len(s)]
            full = np.array([len(s) > 0 for s in sets])
            digest = np.zeros((2, len(sets)), np.int64)
            bands = np.zeros((len(some), BANDS), np.uint64)
            if some:
                start, flat = offsets(map(len, some))[:-1], np.concatenate(some)
                for row, salt in enumerate((1, 2)):
                    digest[row, full] = np.add.reduceat(mix(flat + np.uint64(salt)), start).view(np.int64)
                hashes = signatures(some)
                bands += np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    bands = mix(bands + hashes[:, k::ROWS])
            lists = pa.ListArray.from_arrays(
                pa.array(offsets(full * BANDS).astype(np.int32)), pa.array(bands.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.compute.binary_length(batch.column("text")).cast(pa.int64()), pa.array(digest[0]),
                 pa.array(digest[1]), lists],
                ["doc_id", "n_shingles", "n_bytes", "digest", "digest2", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        make, "doc_id bigint, n_shingles bigint, n_bytes bigint, digest bigint, digest2 bigint, bands array<bigint>")


def link_groups(sketches: DataFrame) -> DataFrame:
    """Groups of texts that share a band, directly or through others: ``doc_id, group``."""
    bands = sketches.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    edges = bands.join(shared, "band").where("doc_id != first").selectExpr("doc_id as a", "first as b")
    return components(edges).selectExpr("node as doc_id", "component as group")


def compare_sets(sets: list[np.ndarray], short: np.ndarray, side: np.ndarray | None,
                 similarity: float, least: list[int]) -> np.ndarray:
    """Connect sets by similar pairs: for each, the first place that it is connected with.

    With ``side``, only sets of different sides are compared.
    """
    size = np.array([len(s) for s in sets])
    label = np.arange(len(sets))
    for k in range(1, len(sets)):
        near = np.minimum(size[:k], size[k]) >= similarity * np.maximum(size[:k], size[k])
        near &= label[:k] != label[k]
        if side is not None:
            near &= side[:k] != side[k]
        rest = np.flatnonzero(near)
        matches = np.zeros(len(rest), np.int64)
        for batch, fewest in enumerate(least):
            part = slice(batch * BATCH, (batch + 1) * BATCH)
            matches += (short[rest, part] == short[k, part]).sum(1)
            rest, matches = rest[matches >= fewest], matches[matches >= fewest]
            if not len(rest):
                break
        for other in rest[np.argsort(-matches, kind="stable")]:
            if label[other] == label[k]:
                continue
            a, b = sorted((sets[other], sets[k]), key=len)
            at = np.searchsorted(b, a)
            at[at == len(b)] = 0
            both = int((b[at] == a).sum())
            if both >= similarity * (len(a) + len(b) - both) - 1e-9:
                low, high = sorted((label[other], label[k]))
                label[label == high] = low
    return label


def link_texts(docs: DataFrame, size: int = 5, similarity: float = 0.8,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group whole texts by shared word shingles.

    A text's set has its distinct runs of ``size`` blank-separated words, or all its
    words if they are fewer. Texts link if intersection over union is at least
    ``similarity`` (0.8 or more). Returns for each row ``doc_id, n_shingles,
    component_id`` (the smallest id that links reach) and ``kept`` (whether that is
    its own). Texts without words and rows without an id link with nothing. Rows
    that share an id count as one text.
    """
    if similarity < 0.8:
        raise ValueError("the bands are laid out for similarities of 0.8 or more")
    sketches = saved(sketch(docs, size), "text-sketches")
    usable = sketches.where("doc_id is not null and n_shingles > 0")
    same = ["digest", "digest2", "n_shingles"]
    classes = saved(usable.groupBy(*same).agg(F.min("doc_id").alias("first")), "text-classes")
    firsts = usable.join(classes.selectExpr(*same, "first as doc_id"), [*same, "doc_id"])
    sizes = usable.groupBy("doc_id").agg(F.sum("n_bytes").alias("bytes"))
    members = saved(link_groups(firsts).join(sizes, "doc_id"), "text-groups")
    texts = likely_among(docs.select("doc_id", "text").where("text is not null"), members, "doc_id")
    dealt = texts.join(block_pairs(members, ["group"], "doc_id", "bytes", block_bytes), "doc_id")
    least = least_matches(similarity)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        sets = shingle_sets(table.column("text").to_pylist(), size, Fingerprints())
        full = np.array([len(s) > 0 for s in sets])
        table, sets = table.filter(pa.array(full)), [s for s in sets if len(s)]
        short = signatures(sets).astype(np.uint8)
        apart = table.column("low")[0] != table.column("high")[0]
        label = compare_sets(sets, short, table.column("block").to_numpy() if apart else None, similarity, least)
        ids = table.column("doc_id").to_numpy()
        linked = label != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[label][linked]})

    links = dealt.groupBy("group", "low", "high").applyInArrow(compare, "a bigint, b bigint")
    copies = usable.join(classes, same).where("doc_id != first").selectExpr("doc_id as a", "first as b")
    found = components(links.union(copies)).withColumnRenamed("node", "doc_id")
    return (sketches.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
