"""Passages that texts share, with small differences, by collinear chaining.

Texts are sampled by the smallest of each few neighbouring hashes of five words,
so equal passages give equal seeds. Each seed leads to the first document that
has it, not to all, so a passage in thousands of texts costs each of them once.
Parts of a passage may stand in other documents before the first that has all of
it. So where seeds are common, runs lead to their own first document too: each run
of as many words as a passage has at least, and pairs of seeds close to each other.
The seeds that a text shares with an earlier one are chained in order, longer
gaps costing more, with a Fenwick tree for the best chain so far. Chains are then
aligned word by word, which gives the passage's exact ends and its similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved
from fleetlens.llm.text import Fingerprints, mix, portions, shingles, without_spans, words

SEED = 5  # words in a seed
SPREAD = 12  # of so many seeds in a row, the smallest is kept
GAP_COST = 0.1  # of a word between two seeds, on either side; a seed earns its length
MARGIN = 60  # words beyond a chain that are compared too
REACH = 24  # words between seeds of a pair; over more, a gap costs more than a seed earns
PARTNERS = 3  # seeds after each that make a pair with it
STEP = 9  # words between the seeds that stand for a run of equal words
SLACK = 0.15  # how far the share of equal words may fall for a while inside a passage
PASSAGES = ("doc_id bigint, first_word int, end_word int, source_id bigint, source_first int, source_end int, "
            "similarity double, words_print bigint")


def seed_windows(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of the seeds of a text, and which of them each SPREAD neighbouring hashes give.

    Runs of one repeated seed give one.
    """
    if len(tokens) < SEED:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = shingles(tokens, SEED)
    near = np.lib.stride_tricks.sliding_window_view(hashes, min(SPREAD, len(hashes))).argmin(1)
    at, window = np.unique(near + np.arange(len(near)), return_inverse=True)
    found = hashes[at]
    new = np.concatenate(([True], found[1:] != found[:-1]))
    return at[new], found[new], (np.cumsum(new) - 1)[window]


def pick_seeds(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the seeds of a text."""
    return seed_windows(tokens)[:2]


def run_hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words, put together from runs of half the size."""
    out, width = mix(tokens), 1
    while width < size:
        step = min(width, size - width)
        out = mix(mix(out[:len(out) - step]) + out[step:])
        width += step
    return out


def find_seeds(texts: DataFrame) -> DataFrame:
    """``seed, doc_id, at, first`` of ``doc_id, words``; ``first`` marks a seed's first place in a text."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "words"):
            found = [pick_seeds(np.frombuffer(w.as_py(), np.uint16).astype(np.uint64)) for w in batch.column("words")]
            first = []
            for at, seeds in found:
                first.append(np.zeros(len(at), bool))
                first[-1][np.unique(seeds, return_index=True)[1]] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([s for _, s in found]).view(np.int64)),
                 pa.array(np.repeat(batch.column("doc_id").to_numpy(), [len(a) for a, _ in found])),
                 pa.array(np.concatenate([a for a, _ in found]).astype(np.int32)), pa.array(np.concatenate(first))],
                ["seed", "doc_id", "at", "first"])

    return texts.mapInArrow(find, "seed bigint not null, doc_id bigint not null, at int not null, first boolean not null")


def pick_runs(tokens: np.ndarray, shared: np.ndarray, common: np.ndarray,
              least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a text's runs, their places, and the words from a run's first seed to its last.

    ``shared`` are the text's seeds that other texts have, ``common`` those in three
    texts or more. Without a common seed, the seeds alone lead to the only other text.
    """
    at, seeds, window = seed_windows(tokens)
    often, known = np.isin(seeds, common), np.isin(seeds, shared)
    known_window, often_window = known[window], often[window]
    at, seeds, often = at[known], seeds[known], often[known]
    runs, places, gaps = [], [], []
    for k in range(1, PARTNERS + 1):
        gap = at[k:] - at[:-k]
        near = (gap <= REACH) & (often[k:] | often[:-k])
        runs.append(mix(mix(seeds[:-k][near]) + seeds[k:][near]))
        places.append(at[:-k][near])
        gaps.append(gap[near])
    # A run of words that another text has too has only shared seeds: the smallest of
    # each SPREAD hashes within it.
    inside = least - SEED - SPREAD + 2
    if len(tokens) >= least > SEED:
        whole = np.ones(len(tokens) - least + 1, bool)
        if inside > 0:
            for wanted, count in ((known_window, inside), (often_window, 1)):
                found = np.concatenate(([0], np.cumsum(wanted)))
                whole &= found[inside:] - found[:-inside] >= count
        if whole.any():
            places.append(np.flatnonzero(whole))
            runs.append(run_hashes(tokens, least)[whole])
            gaps.append(np.full(len(places[-1]), least - SEED))
    return np.concatenate(runs), np.concatenate(places), np.concatenate(gaps)


def find_runs(texts: DataFrame, least: int) -> DataFrame:
    """``run, doc_id, at, gap`` of ``doc_id, words, shared, common``, as ``pick_runs`` gives them."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "words", 1 << 18):
            for doc_id, text, *seeds in zip(*(batch.column(c) for c in ("doc_id", "words", "shared", "common"))):
                shared, common = (s.values.to_numpy().view(np.uint64) for s in seeds)
                tokens = np.frombuffer(text.as_py(), np.uint16).astype(np.uint64)
                runs, at, gap = pick_runs(tokens, shared, common, least)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.view(np.int64)), pa.array(np.full(len(runs), doc_id.as_py(), np.int64)),
                     pa.array(at.astype(np.int32)), pa.array(gap.astype(np.int32))], ["run", "doc_id", "at", "gap"])

    return texts.mapInArrow(find, "run bigint not null, doc_id bigint not null, at int not null, gap int not null")


def seeds_along(at: np.ndarray, gap: np.ndarray, source: np.ndarray,
                source_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of seeds in both texts, in order, that stand for shared seeds and runs."""
    ends = [np.stack((at, source)), np.stack((at + gap, source + source_gap))]
    long = gap > REACH
    if long.any():
        # Of runs that follow each other word by word, the first, the last and some between are enough.
        start, shift, size = at[long], (source - at)[long], int(gap[long][0])
        order = np.lexsort((start, shift))
        start, shift = start[order], shift[order]
        next_to = (np.diff(start) == 1) & (np.diff(shift) == 0)
        inner = np.concatenate(([False], next_to)) & np.concatenate((next_to, [False]))
        kept = ~inner | (start % size == 0)
        places = (start[kept, None] + np.append(np.arange(0, size, STEP), size)).ravel()
        along = np.stack((places, places + np.repeat(shift[kept], len(places) // kept.sum())))
        ends = [e[:, ~long] for e in ends] + [along]
    both = np.unique(np.concatenate(ends, axis=1), axis=1)
    return both[0], both[1]


def chains(at: np.ndarray, source: np.ndarray) -> list[list[int]]:
    """Chains of shared seeds that rise in both texts, the best first; each seed is in one at most.

    ``at`` is in order. A seed extends the chain for which earnings less gap costs
    are highest, or begins one. Gap costs are sums over both texts, so a Fenwick
    tree over the source's places holds each chain's score plus the cost up to there.
    """
    place = np.unique(source, return_inverse=True)[1] + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (int(place.max()) + 1)
    score, before, waiting = np.zeros(len(at)), np.full(len(at), -1), []
    cost = GAP_COST * (at + source)
    for k in range(len(at)):
        if waiting and at[waiting[-1]] < at[k]:  # seeds at one place can't follow each other
            for j in waiting:
                slot = int(place[j])
                while slot < len(tree):
                    tree[slot] = max(tree[slot], (score[j] + cost[j], j))
                    slot += slot & -slot
            waiting = []
        best, slot = (-np.inf, -1), int(place[k]) - 1
        while slot:
            best = max(best, tree[slot])
            slot -= slot & -slot
        gain = best[0] - cost[k]
        score[k] = SEED + max(0.0, gain)
        before[k] = best[1] if gain > 0 else -1
        waiting.append(k)
    out, used = [], np.zeros(len(at), bool)
    for k in np.argsort(-score, kind="stable"):
        chain = []
        while k >= 0 and not used[k]:
            used[k] = True
            chain.append(int(k))
            k = before[k]
        if len(chain) > 1:
            out.append(chain[::-1])
    return out


def common_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Marks the words of ``a`` in a longest common subsequence with ``b``."""
    hit = np.zeros(len(a), bool)
    if len(a) == len(b) and len(a) and (a == b).mean() > 0.5:
        return a == b
    low, short = 0, min(len(a), len(b))
    while low < short and a[low] == b[low]:
        low += 1
    high = 0
    while high < short - low and a[-1 - high] == b[-1 - high]:
        high += 1
    hit[:low] = hit[len(a) - high:] = True
    left, right = a[low:len(a) - high].tolist(), b[low:len(b) - high].tolist()
    if left and right:
        best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i in range(len(left) - 1, -1, -1):
            for j in range(len(right) - 1, -1, -1):
                best[i][j] = best[i + 1][j + 1] + 1 if left[i] == right[j] else max(best[i + 1][j], best[i][j + 1])
        i = j = 0
        while i < len(left) and j < len(right):
            if left[i] == right[j]:
                hit[low + i] = True
                i, j = i + 1, j + 1
            elif best[i + 1][j] >= best[i][j + 1]:
                i += 1
            else:
                j += 1
    return hit


def align(a: np.ndarray, b: np.ndarray, at: np.ndarray, source: np.ndarray, similarity: float,
          least: int) -> list[tuple[int, int, float]]:
    """Passages of ``a`` along a chain of seeds that it shares with ``b``: first word, end, share of equal words."""
    hit = np.zeros(len(a), bool)
    size = min(at[0], source[0])
    hit[at[0] - size:at[0]] = a[at[0] - size:at[0]] == b[source[0] - size:source[0]]
    for k in range(len(at) - 1):
        hit[at[k]:at[k + 1]] = common_words(a[at[k]:at[k + 1]], b[source[k]:source[k + 1]])
    size = min(len(a) - at[-1], len(b) - source[-1])
    hit[at[-1]:at[-1] + size] = a[at[-1]:at[-1] + size] == b[source[-1]:source[-1] + size]
    return equal_parts(hit, similarity, least)


def equal_parts(hit: np.ndarray, similarity: float, least: int) -> list[tuple[int, int, float]]:
    """Parts of ``hit`` whose share of marks is ``similarity`` or more: start, end and share.

    A part ends where it falls behind a somewhat lower share for good, so words beyond a
    passage don't count. Of each part, the longest stretch with the wanted share is taken.
    """
    low, out = similarity - SLACK, []
    edges = (np.flatnonzero(hit[1:] != hit[:-1]) + 1).tolist()
    start, end, total, best = 0, 0, 0.0, 0.0
    for at, following in zip([0, *edges], [*edges, len(hit)]):
        if len(hit) and hit[at]:
            total += (following - at) * (1 - low)
            if total >= best - 1e-9:
                best, end = total, following
        else:
            total -= (following - at) * low
        if total < -1e-9 or following == len(hit):
            if end - start >= least:
                share = hit[start:end].mean()
                first, last = (0, end - start) if share >= similarity else longest_stretch(hit[start:end], similarity)
                if last - first >= least:
                    out.append((start + first, start + last, float(hit[start + first:start + last].mean())))
            start, end, total, best = following, following, 0.0, 0.0
    return out


def longest_stretch(hit: np.ndarray, share: float) -> tuple[int, int]:
    """Start and end of the longest stretch between two marks in which at least ``share`` are marks."""
    surplus = np.concatenate(([0.0], np.cumsum(hit - share)))
    starts, ends = np.flatnonzero(hit), np.flatnonzero(hit) + 1
    if not len(starts):
        return 0, 0
    # From each start, the last end whose surplus is no lower; those after it only fall further.
    highest = np.maximum.accumulate(surplus[ends][::-1])[::-1]
    last = np.searchsorted(-highest, -(surplus[starts] - 1e-9), "right") - 1
    size = ends[last] - starts
    best = int(size.argmax())
    return int(starts[best]), int(ends[last[best]])


def shortened(text: str | None, prints: Fingerprints) -> np.ndarray:
    """Two bytes of the hash of each word."""
    return prints.of(words(text)).astype(np.uint16)


def words_print(words: np.ndarray) -> int:
    """A hash of short words, to know a passage again."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(np.ascontiguousarray(words).tobytes())).astype(np.int64))


def short_words(docs: DataFrame) -> DataFrame:
    """``doc_id, words``: two bytes of each word's hash. Runs of words differ in them almost surely."""

    def shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints()
        for batch in portions(batches):
            short = [shortened(t.as_py(), prints).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(short, pa.binary())], ["doc_id", "words"])

    return docs.mapInArrow(shorten, "doc_id bigint, words binary")


def chain_seeds(texts: DataFrame, least_words: int) -> DataFrame:
    """``doc_id, source_id`` and the places of chained seeds in both, for passages that may be long enough."""
    # Seeds and runs are dealt by their hashes once. Both the search for the first document that
    # has them and the join with it read that exchange, so they must use the same columns.
    seeds = find_seeds(texts).repartition("seed")
    shared = (seeds.groupBy("seed").agg(
        F.min(F.struct("doc_id", "at")).alias("source"), F.max("doc_id").alias("last"), (F.count_if("first") > 2).alias("common"))
        .where("source.doc_id < last")
        .select("seed", F.col("source.doc_id").alias("source_id"), F.col("source.at").alias("source_at"), "common"))
    found = saved(seeds.join(shared, "seed"), "shared-seeds")

    known = (found.groupBy("doc_id").agg(F.collect_set("seed").alias("shared"),
                                         F.collect_set(F.when(F.col("common"), F.col("seed"))).alias("common"))
             .where("size(common) > 0"))
    runs = find_runs(texts.join(known, "doc_id"), least_words).repartition("run")
    first_run = (runs.groupBy("run").agg(F.min(F.struct("doc_id", "at", "gap")).alias("source"), F.max("doc_id").alias("last"))
                 .where("source.doc_id < last")
                 .select("run", F.col("source.doc_id").alias("source_id"), F.col("source.at").alias("source_at"),
                         F.col("source.gap").alias("source_gap")))
    none = F.lit(0).alias("gap"), F.lit(0).alias("source_gap")
    places = ["doc_id", "source_id", "at", "gap", "source_at", "source_gap"]
    both = found.select("*", *none).select(places).unionByName(runs.join(first_run, "run").select(places))
    pairs = (both.where("doc_id > source_id").groupBy("doc_id", "source_id")
             .agg(F.collect_list(F.struct(places[2:])).alias("seeds"), F.max("gap").alias("longest"))
             .where("size(seeds) > 1 or longest > 0").drop("longest"))

    def chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("seeds")
            start = lists.offsets.to_numpy()
            places = [lists.values.field(k).to_numpy().astype(np.int64) for k in range(4)]
            rows, ats, sources = [], [], []
            for row in range(len(batch)):
                at, source = seeds_along(*(p[start[row]:start[row + 1]] for p in places))
                for found in chains(at, source):
                    a, b = at[found], source[found]
                    if a[-1] - a[0] + SEED + 2 * MARGIN >= least_words:
                        rows.append(row)
                        ats.append(a.tolist())
                        sources.append(b.tolist())
            chosen = batch.select(["doc_id", "source_id"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*chosen.columns, pa.array(ats, pa.list_(pa.int32())), pa.array(sources, pa.list_(pa.int32()))],
                ["doc_id", "source_id", "at", "source_at"])

    return pairs.mapInArrow(chain, "doc_id bigint, source_id bigint, at array<int>, source_at array<int>")


def shared_passages(docs: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Find passages of whole texts that stand in a document with a smaller id too.

    A passage has at least ``least_words`` words, of which the share ``similarity``
    also stands, in order, in the source. It is found for sure if ``least_words`` words
    in a row are the same, whatever other documents have of it, unless they repeat so
    few words that they give one seed. With differences it is found if two of its seeds
    or a pair of them lead to one document that has it; where other documents before
    have all of these, it can be missed. Returns ``doc_id, first_word, end_word,
    source_id, source_first, source_end, similarity, words_print`` (the source's places are
    those of the chain; the last is a hash of the words, for texts that share an id). The first document with a passage has no row for it, so removing
    what is returned keeps every passage once. Rows without text or id have none.
    """
    texts = saved(short_words(docs.select("doc_id", "text").where("doc_id is not null and text is not null")),
                  "short-words")

    def with_words(chained: DataFrame, key: str, places: str, name: str) -> DataFrame:
        """Add the words around the chain from the document that ``key`` names, and where they begin."""
        low = F.greatest(F.lit(0), F.element_at(places, 1) - MARGIN)
        high = F.element_at(places, -1) + SEED + MARGIN
        return (chained.join(texts.withColumnRenamed("doc_id", key), key)
                .withColumns({"low": low, "high": high})
                .withColumns({name: F.expr("substring(words, 1 + 2 * low, 2 * (high - low))"), f"{name}_low": F.col("low")})
                .drop("low", "high", "words"))

    both = with_words(with_words(chain_seeds(texts, least_words), "source_id", "source_at", "b"), "doc_id", "at", "a")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                a, b = np.frombuffer(r["a"], np.uint16), np.frombuffer(r["b"], np.uint16)
                at, source = np.array(r["at"]) - r["a_low"], np.array(r["source_at"]) - r["b_low"]
                if at[-1] >= len(a) or source[-1] >= len(b):
                    continue  # another text with the same id
                out += [(r["doc_id"], s + r["a_low"], e + r["a_low"], r["source_id"], r["source_at"][0],
                         r["source_at"][-1] + SEED, like, words_print(a[s:e]))
                        for s, e, like in align(a, b, at, source, similarity, least_words)]
            columns = list(zip(*out)) or [[]] * 8
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "first_word", "end_word", "source_id", "source_first", "source_end", "similarity", "words_print"])

    return both.mapInArrow(compare, PASSAGES).distinct()


def cut_passages(text: str, spans: list[dict], prints: Fingerprints) -> str:
    """Cut those spans that the text has: another text may have the same id."""
    tokens = shortened(text, prints)
    found = [(s["first_word"], s["end_word"]) for s in spans
             if words_print(tokens[s["first_word"]:s["end_word"]]) == s["words_print"]]
    return without_spans(text, found) if found else text


def remove_passages(docs: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Cut shared passages out of all texts but the first that has them; other columns stay as they are.

    Texts that share an id are told apart by their words.
    """
    spans = shared_passages(docs, least_words, similarity).groupBy("doc_id").agg(
        F.collect_set(F.struct("first_word", "end_word", "words_print")).alias("spans"))
    prints = Fingerprints()
    cut = F.udf(lambda text, found: cut_passages(text, found, prints) if text and found else text, "string", useArrow=True)
    kept = docs.alias("d").join(spans.alias("s"), "doc_id", "left")
    return kept.select(*(
        F.when(F.col("s.spans").isNull(), F.col("d.text")).otherwise(cut("d.text", "s.spans")).alias("text")
        if c == "text" else F.col("doc_id" if c == "doc_id" else f"d.`{c}`") for c in docs.columns))
