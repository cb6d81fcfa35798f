"""Group spelling variants of words: each word leads to a far more frequent one that is an edit away.

A word is a point whose coordinates count its letters. One inserted or deleted letter
changes one count by one, a replaced letter changes two, so near words lie within a
distance of two (sums of differences). A k-d tree splits the points of each word length
at letter counts. A search skips all boxes that are further away and compares only the
letters of what remains in order. The tree's upper part deals the words to cells that
tasks search on their own; each word also visits the other cells that it may have near
words in. Within a cell, the tree goes on down to a few words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved
from fleetlens.llm.text import portions

LETTERS = "a-zÀ-ÿ"  # after A-Z were lower-cased
HELD_WORDS = 1 << 17  # different words that a task counts before it hands them on
COORDINATES = 64  # letters are folded onto so many counts, which never moves two words apart
CELL_WORDS = 1 << 13  # words in a cell, about
SAMPLE_WORDS = 1 << 16  # words that the upper tree's splits are chosen from, about
LEAF_WORDS = 64
MOST_SAME = 3  # equal letters of a word that count, at most
RATIO = 5  # how much more frequent a word's form is


def count_words(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n``: runs of letters in whole texts, A-Z lower-cased, that are long and frequent enough."""
    run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in portions(batches):
            for text in batch.column("text"):
                held.update(run.findall((text.as_py() or "").encode("utf-8").lower().decode("utf-8")))
            if len(held) >= HELD_WORDS:
                yield as_batch(held)
                held = Counter()
        yield as_batch(held)

    def as_batch(held: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())],
                                          ["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All letters of the words as numbers, and the length of each word."""
    return (np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64),
            np.fromiter(map(len, words), np.int64, len(words)))


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of counts for each word, at most 255."""
    letters, lengths = code_points(words)
    places = np.repeat(np.arange(len(words)), lengths) * COORDINATES + letters % COORDINATES
    counts = np.bincount(places, minlength=len(words) * COORDINATES).reshape(len(words), COORDINATES)
    return np.minimum(counts, 255).astype(np.uint8)


def letter_steps(counts: np.ndarray) -> np.ndarray:
    """A one for each letter and each number up to its count, at most ``MOST_SAME``.

    Products of two such rows count what words have in common, so one matrix product
    gives all distances between two sets of words. Higher counts can only seem nearer.
    """
    return np.concatenate([counts > most for most in range(MOST_SAME)], 1).astype(np.float32)


class LetterTree:
    """A k-d tree over letter counts. Leaves are numbered from 0; ``members`` holds the points in each."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.nodes: list[tuple[int, int, int, int]] = []  # letter, highest count below, and both branches; or -1 and the leaf
        self.members: list[np.ndarray] = []
        waiting = [(np.arange(len(points)), -1, 0)]
        while waiting:
            inside, parent, side = waiting.pop()
            if parent >= 0:
                node = list(self.nodes[parent])
                node[2 + side] = len(self.nodes)
                self.nodes[parent] = tuple(node)
            split = self._split(points[inside]) if len(inside) > leaf_size else None
            if split is None:
                self.nodes.append((-1, len(self.members), -1, -1))
                self.members.append(inside)
            else:
                letter, most = split
                below = points[inside, letter] <= most
                waiting += [(inside[below], len(self.nodes), 0), (inside[~below], len(self.nodes), 1)]
                self.nodes.append((letter, most, -1, -1))

    @staticmethod
    def _split(points: np.ndarray) -> tuple[int, int] | None:
        """The letter and count that divide the points most evenly; None if all are equal there."""
        share = np.stack([(points <= most).mean(0) for most in range(MOST_SAME)])
        uneven = np.abs(share - 0.5)
        most, letter = np.unravel_index(uneven.argmin(), share.shape)
        return None if uneven[most, letter] == 0.5 else (int(letter), int(most))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf in whose box each point lies."""
        leaf = np.zeros(len(points), np.int64)
        for number, inside in self.search(points, 0):
            leaf[inside] = number
        return leaf

    def search(self, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves whose boxes some points have within reach, with those points. Boxes further away are skipped."""
        points = points.astype(np.int16)
        waiting = [(0, np.arange(len(points)), np.zeros(len(points), np.int64), {})]
        while waiting:
            number, inside, away, box = waiting.pop()
            if not len(inside):
                continue
            letter, most, *branches = self.nodes[number]
            if letter < 0:
                yield most, inside
                continue
            low, high = box.get(letter, (0, 1 << 14))
            counts = points[inside, letter]
            before = np.maximum(np.maximum(low - counts, counts - high), 0)
            for branch, bounds in zip(branches, ((low, most), (most + 1, high))):
                now = away - before + np.maximum(np.maximum(bounds[0] - counts, counts - bounds[1]), 0)
                near = now <= reach
                waiting.append((branch, inside[near], now[near], {**box, letter: bounds}))


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter, or by one more letter in ``long``."""
    size = short.shape[1]
    if long.shape[1] == size:
        return (short != long).sum(1) == 1
    from_start = np.logical_and.accumulate(short == long[:, :size], axis=1).sum(1)
    from_end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return from_start + from_end >= size


class Cell:
    """Words of one length in a box, which other words are compared with."""

    def __init__(self, words: list[str], times: np.ndarray):
        self.words, self.times = words, times
        self.counts = letter_counts(words)
        self.letters = code_points(words)[0].reshape(len(words), -1)
        self.tree = LetterTree(self.counts, LEAF_WORDS)
        self.steps = letter_steps(self.counts)
        self.size = self.steps.sum(1)

    def near(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of near words, in ``words`` (all of one length) and in the cell."""
        letters, lengths = code_points(words)
        letters, counts = letters.reshape(len(words), -1), letter_counts(words)
        steps = letter_steps(counts)
        size = steps.sum(1)
        reach = 2 if lengths[0] == self.letters.shape[1] else 1
        for leaf, some in self.tree.search(counts, reach):
            members = self.tree.members[leaf]
            for part in range(0, len(members), 4 * LEAF_WORDS):  # words of the same letters share a leaf, however many
                mine = members[part:part + 4 * LEAF_WORDS]
                for start in range(0, len(some), 4096):
                    theirs = some[start:start + 4096]
                    common = steps[theirs] @ self.steps[mine].T
                    a, b = np.nonzero(2 * common >= size[theirs, None] + (self.size[mine] - reach))
                    a, b = theirs[a], mine[b]
                    pair = letters[a], self.letters[b]
                    fits = one_edit_apart(*(pair if pair[0].shape[1] <= pair[1].shape[1] else pair[::-1]))
                    yield a[fits], b[fits]


def plant_trees(words: DataFrame, cell_words: int, sample_words: int) -> dict[int, LetterTree]:
    """For each word length, a tree whose leaves hold about ``cell_words`` of the words.

    Its splits come from about ``sample_words`` words, chosen by their hashes. They decide
    only where words are searched: every word is in a leaf, whether chosen or not.
    """
    total = words.count()
    chosen = F.pmod(F.xxhash64("word"), F.lit(max(total, 1))) < sample_words
    sample = [r.word for r in words.where(chosen).select("word").collect()]
    of_length: dict[int, list[str]] = {}
    for word in sample:
        of_length.setdefault(len(word), []).append(word)
    leaf = max(1, cell_words * len(sample) // max(total, 1))
    trees = {length: LetterTree(letter_counts(some), leaf) for length, some in of_length.items()}
    for tree in trees.values():
        tree.members = []
    return trees


def near_words(words: DataFrame, cell_words: int = CELL_WORDS, sample_words: int = SAMPLE_WORDS) -> DataFrame:
    """``word, n, n_near, best`` of distinct ``word, n``; ``best`` has the most frequent near word and its ``n``."""
    trees = words.sparkSession.sparkContext.broadcast(plant_trees(words, cell_words, sample_words))
    one_box = LetterTree(np.zeros((1, COORDINATES), np.uint8), 1)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "word", 1 << 17):
            names = batch.column("word").to_pylist()
            counts, lengths = letter_counts(names), np.fromiter(map(len, names), np.int64, len(names))
            for length in np.unique(lengths):
                some = np.flatnonzero(lengths == length)
                for other in range(int(length) - 1, int(length) + 2):
                    tree = trees.value.get(other, one_box)
                    home = tree.leaf_of(counts[some]) if other == length else None
                    for leaf, inside in tree.search(counts[some], 2 if other == length else 1):
                        yield cell_rows(batch, some[inside], other, leaf, True)
                        if home is not None and (here := home[inside] == leaf).any():
                            yield cell_rows(batch, some[inside[here]], other, leaf, False)

    def cell_rows(batch: pa.RecordBatch, rows: np.ndarray, length: int, leaf: int, visits: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*batch.select(["word", "n"]).take(pa.array(rows)).columns, pa.array(np.full(len(rows), length, np.int32)),
             pa.array(np.full(len(rows), leaf, np.int32)), pa.array([visits] * len(rows))],
            ["word", "n", "length", "leaf", "visits"])

    dealt = saved(words.mapInArrow(deal, "word string, n bigint, length int, leaf int, visits boolean"), "word-cells")
    # Words with the same letters can't be split by their counts, so large cells are cut by hashes.
    cell = ["length", "leaf"]
    blocks = dealt.where("not visits").groupBy(*cell).agg(F.ceil(F.count("*") / (2 * cell_words)).cast("int").alias("blocks"))
    home = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    placed = dealt.join(blocks, cell).withColumn("block", F.explode(
        F.when(F.col("visits"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(home)))).drop("blocks")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, words, times, found = None, [], [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                             for c in (*cell, "block", "visits")], 1)
            starts = np.flatnonzero(np.any(keys[1:] != keys[:-1], 1)) + 1
            for start, end in zip([0, *starts], [*starts, len(keys)]):
                *key, visits = keys[start].tolist()
                names, n = batch.column("word").slice(start, end - start).to_pylist(), batch.column("n").to_numpy()[start:end]
                if key != current:
                    current, words, times, found = key, [], [], None
                if not visits:
                    words += names
                    times.append(n)
                    continue
                found = found or Cell(words, np.concatenate(times))
                lengths = np.fromiter(map(len, names), np.int64, len(names))
                for length in np.unique(lengths):
                    some = np.flatnonzero(lengths == length)
                    yield nearest(found, [names[k] for k in some], n[some])

    def nearest(found: Cell, names: list[str], n: np.ndarray) -> pa.RecordBatch:
        near, best = np.zeros(len(names), np.int64), [None] * len(names)
        for a, b in found.near(names):
            np.add.at(near, a, 1)
            for k, j in zip(a.tolist(), b.tolist()):
                way = (-int(found.times[j]), found.words[j])
                best[k] = way if best[k] is None else min(best[k], way)
        kind = pa.struct([("less", pa.int64()), ("word", pa.string())])
        return pa.RecordBatch.from_arrays(
            [pa.array(names), pa.array(n), pa.array(near), pa.array([b and dict(less=b[0], word=b[1]) for b in best], kind)],
            ["word", "n", "n_near", "best"])

    ordered = placed.repartition(*cell, "block").sortWithinPartitions(*cell, "block", "visits")
    return (ordered.mapInArrow(compare, "word string, n bigint, n_near bigint, best struct<less: bigint, word: string>")
            .groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n", "n_near", F.struct(F.col("best.word").alias("word"), (-F.col("best.less")).alias("n")).alias("best")))


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``word, form`` to the last form: ``word, root``. Each pass doubles the steps taken."""
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        links = saved(links, "word-roots")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))


def group_spellings(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = RATIO) -> DataFrame:
    """Find each word's usual spelling in whole texts; only the column ``text`` is read.

    Words are runs of Latin letters, A-Z lower-cased, with at least ``least_letters`` letters
    and ``least_count`` occurrences. A word's ``form`` is the most frequent word one inserted,
    deleted or replaced letter away (of equal ones, the first in order), if it is at least
    ``ratio`` times as frequent; else null. ``root`` follows forms to the last. Returns one row for
    each word: ``word, n, form, form_n, root, n_near``. Null and empty texts have no words.
    """
    words = saved(count_words(docs, least_letters, least_count), "word-counts")
    near = near_words(words)
    usual = F.col("best.n") >= ratio * F.col("n")
    found = saved(near.select("word", "n", "n_near", F.when(usual, F.col("best.word")).alias("form"),
                              F.when(usual, F.col("best.n")).alias("form_n")), "word-forms")
    return (found.join(roots(found.where("form is not null")), "word", "left")
            .select("word", "n", "form", "form_n", F.coalesce("root", "word").alias("root"), "n_near"))
