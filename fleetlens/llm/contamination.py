"""Benchmark decontamination with a suffix automaton of the test items.

The automaton holds every run of words of all items in linear size. A text is
read once, word by word; the automaton's state tells the longest run of words up
to here that stands in some item. Where that run reaches the window length, its
last ``window`` words are an occurrence, and the state knows the items.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved, set_aside
from fleetlens.llm.text import portions, without_spans, words

ADDED = {"n_words", "spans", "items"}  # columns that a search adds
WINDOW = 10  # words that must stand together
BLOCK_BYTES = 1 << 20  # item text in one automaton, which every worker holds
FOUND = "n_words bigint, spans array<struct<first_word:bigint,end_word:bigint>>, items array<bigint>"


class ItemAutomaton:
    """A generalised suffix automaton of word sequences, with the windows that end in each state."""

    def __init__(self, items: Iterable[tuple[int | None, list[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(k, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in text])
                 for k, text in items if text]
        self.window, self.shortest = window, min((len(t) for _, t in items), default=window)
        self.shortest = min(self.shortest, window)
        for _, text in items:
            last = 0
            for word in text:
                last = self._extend(last, word)
        # Which items have the window that ends in a state.
        self.items: list[dict[int, set[int | None]]] = [{} for _ in self.moves]
        for key, text in items:
            state, size = 0, min(window, len(text))
            for count, word in enumerate(text, 1):
                state = self.moves[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if count >= size:
                    self.items[state].setdefault(size, set()).add(key)
        # The nearest state on the way to the root, itself included, where windows end.
        self.nearest = [0] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.length.__getitem__):
            self.nearest[state] = state if self.items[state] else self.nearest[self.link[state]]

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.moves.append(moves)
        return len(self.moves) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the run that ends ``state``'s move by ``word``, made apart if it is shorter."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.moves[target]))
        self.link[target] = copy
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def find(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[int | None]]:
        """Where windows stand in a text, as merged runs of words, and the items that have them."""
        moves, link, lengths, nearest = self.moves, self.link, self.length, self.nearest
        spans: list[tuple[int, int]] = []
        items: set[int | None] = set()
        state = length = 0
        for end, word in enumerate(map(self.vocabulary.get, text), 1):
            if word is None:
                state = length = 0
                continue
            target = moves[state].get(word)
            while target is None and state:
                state = link[state]
                length = lengths[state]
                target = moves[state].get(word)
            if target is None:
                continue
            state, length = target, length + 1
            if length < self.shortest:
                continue
            at, longest = nearest[state], 0
            while at:
                for size, keys in self.items[at].items():
                    if size <= length:
                        longest = max(longest, size)
                        items |= keys
                at = nearest[link[at]]
            if longest:
                first = end - longest
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, end))
        return spans, items


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find the words of whole texts that stand in benchmark items.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window`` words of an
    item in a row; an item with fewer words is one window. Returns ``docs`` with
    ``n_words``, ``spans`` (merged runs of words inside windows) and ``items`` (the
    ids of items with occurring windows, without null ids). Null and empty texts
    have no words. Benchmarks above ``block_bytes`` are searched for in blocks of
    items, one pass over the texts for each, so workers never hold all of it.
    """
    return _search(docs, benchmark, window, block_bytes, cut=False)


def _search(docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int, cut: bool) -> DataFrame:
    """What ``find_items`` returns; ``cut`` takes the words found out of the texts."""
    names = ADDED & set(map(str.lower, docs.columns))
    if names:
        raise ValueError(f"docs has columns named {sorted(names)}")
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null")
    items = items.distinct()  # copies of an item would all be in one block
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / block_bytes))
    found = docs.withColumns({"n_words": F.lit(0).cast("bigint"),
                              "spans": F.expr("cast(array() as array<struct<first_word:bigint,end_word:bigint>>)"),
                              "items": F.expr("cast(array() as array<bigint>)")})
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if block + 1 < blocks:
            found = saved(_add_block(found, chosen, window), "benchmark-blocks")
    return _add_block(found, chosen, window, cut=True) if cut else _add_block(found, chosen, window)


def _add_block(found: DataFrame, chosen: list[Row], window: int, cut: bool = False) -> DataFrame:
    """One pass over the texts with the automaton of one block of items.

    The last pass can ``cut`` what all have found. A step of its own for that would
    run beside this one, and double the Python workers of an executor.
    """
    held = found.sparkSession.sparkContext.broadcast([(r.item_id, r.text) for r in chosen])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton(((k, words(t)) for k, t in held.value), window)
        for batch in portions(batches):
            old = batch.select(["spans", "items"]).to_pylist()
            counts, spans, items, texts = [], [], [], []
            for value, before in zip(batch.column("text"), old):
                text = value.as_py()
                tokens = words(text)
                new, keys = automaton.find(tokens)
                runs = merged([(s["first_word"], s["end_word"]) for s in before["spans"]] + new)
                counts.append(len(tokens))
                spans.append(runs)
                items.append(sorted((keys - {None}).union(before["items"])))
                if cut:
                    texts.append(without_spans(text, [(r["first_word"], r["end_word"]) for r in runs]) if runs else text)
            at = {"n_words": counts, "spans": spans, "items": items} | ({"text": texts} if cut else {})
            yield pa.RecordBatch.from_arrays(
                [pa.array(at[f.name], f.type) if f.name in at else batch.column(f.name) for f in batch.schema],
                schema=batch.schema)

    return found.mapInArrow(scan, found.schema)


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Runs of words without overlaps, in order."""
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return [{"first_word": a, "end_word": b} for a, b in out]


def remove_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                 most_coverage: float = 0.5, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut benchmark passages out of texts; drop texts that are mostly benchmark.

    A text goes if more than ``most_coverage`` of its words are inside windows.
    Other columns stay as they are.
    """
    docs, own_columns = set_aside(docs, ADDED)
    found = _search(docs, benchmark, window, block_bytes, cut=True)
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s.end_word - s.first_word)
    return found.where(hit <= most_coverage * F.col("n_words")).select(own_columns)
