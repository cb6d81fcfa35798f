"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon starts from common insults and grows by words that labelled toxic
texts use and others don't. Its terms form a trie. A Levenshtein automaton runs
over that trie: its states hold all trie nodes that a word's letters so far can
reach with at most one edit, so one pass over a word tells whether any term is
near. What stands around a term tells a quotation from abuse.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved
from fleetlens.llm.text import CACHED_WORDS, WORD, Fingerprints, lowered, shingles, words

# Common insults that count even where no text is labelled.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

# Words near a term that report what somebody else said.
REPORTING = {b"said", b"says", b"called", b"quote", b"quoted", b"wrote", b"word", b"words", b"term"}
QUOTES = {b'"', "“".encode(), "”".encode(), "«".encode(), "»".encode(), "„".encode()}

ADDED = {"toxic_score", "toxic_terms"}  # columns that scoring adds
LABELLED_ROWS = 20_000  # labelled texts that the lexicon is fitted on, at most
MOST_TERMS = 1_000
LEAST_EVIDENCE = 25.0  # log-likelihood ratio that makes a word a term
CONTEXT = 5  # words on either side that tell a quotation
QUOTED = 0.25  # part of a term's weight that counts in a quotation
FUZZY_LENGTH = 5  # letters from which a term may be misspelled


class LexiconAutomaton:
    """Matches words to terms with at most one edit; states are made when first reached."""

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.term)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][letter]
            self.term[node] = term
        self._reset()

    def _reset(self) -> None:
        self.number: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.start = self._state({0: 0})

    def _state(self, edits: dict[int, int]) -> int:
        """The number of a set of trie nodes, each with the edits so far; skipped letters are edits."""
        for node in [n for n, e in edits.items() if e == 0]:
            for child in self.children[node].values():
                edits.setdefault(child, 1)
        key = frozenset(edits.items())
        if key not in self.number:
            self.number[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
        return self.number[key]

    def _move(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            reached[node] = min(edits, reached.get(node, edits))

        for node, edits in self.states[state]:
            if letter in self.children[node]:
                reach(self.children[node][letter], edits)
            if edits == 0:
                reach(node, 1)
                for child in self.children[node].values():
                    reach(child, 1)
        self.moves[state][letter] = new = self._state(reached)
        return new

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest term and its edits, or None. Short terms match only as they are."""
        if len(self.states) > CACHED_WORDS:
            self._reset()
        state = self.start
        for letter in word:
            move = self.moves[state].get(letter)
            state = self._move(state, letter) if move is None else move
            if not self.states[state]:
                return None
        near = [(edits, self.term[node]) for node, edits in self.states[state] if self.term[node]
                and (not edits or len(self.term[node]) >= FUZZY_LENGTH)]
        return min(near)[::-1] if near else None


@dataclass(frozen=True)
class Lexicon:
    """Terms with their log odds for toxic texts, as written and misspelled, and the odds without any."""

    prior: float
    exact: Mapping[str, float]
    misspelled: Mapping[str, float]


def one_of_each(labelled: DataFrame) -> DataFrame:
    """Keep one of most groups of near copies in ``toxic, text``: those with one smallest shingle hash."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints()
        for batch in batches:
            least = [int(shingles(prints.of(w), 3).min() >> np.uint64(1)) if (w := words(t.as_py())) else 0
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())],
                                             [*batch.schema.names, "least"])

    return (labelled.select("toxic", "text").mapInArrow(sketch, "toxic int, text string, least bigint")
            .groupBy("toxic", "least").agg(F.min("text").alias("text")).select("toxic", "text"))


def word_evidence(labelled: DataFrame) -> DataFrame:
    """How many toxic and other texts of ``toxic, text`` have each word: ``word, toxic, clean``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_class = Counter(), Counter()
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text")):
                by_class[toxic].update(set(words(text.as_py())))
            clean, toxic = by_class
            found = list(clean | toxic)
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.decode("utf-8") for w in found], pa.string()),
                 *(pa.array([c[w] for w in found], pa.int64()) for c in (toxic, clean))], ["word", "toxic", "clean"])

    return (labelled.select("toxic", "text").mapInArrow(count, "word string, toxic bigint, clean bigint")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Fit the lexicon on rows of ``toxic`` (0 or 1) and ``text``."""
    labelled = saved(one_of_each(labelled.where("toxic is not null and text is not null")), "labelled-texts")
    evidence = saved(word_evidence(labelled), "word-evidence")
    times = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    base = (times.get(1, 0) + 1) / (sum(times.values()) + 10)
    prior = math.log(base / (1 - base))
    share = (F.col("toxic") + 1e-9) / (F.col("toxic") + F.col("clean"))
    ratio = 2 * (F.col("toxic") * F.log(share / base) + F.col("clean") * F.log((1 - share + 1e-9) / (1 - base)))
    top = (evidence.where((ratio >= LEAST_EVIDENCE) & (share > base) & (F.col("toxic") >= 3 * F.col("clean")))
           .orderBy(ratio.desc(), "word").limit(MOST_TERMS).collect())

    def odds(toxic: float, clean: float) -> float:
        return math.log((toxic + 0.5) / (clean + 0.5)) - prior

    exact = {w: odds(8, 0) for w in INSULTS} | {r.word: odds(r.toxic, r.clean) for r in top}
    # Words that are near a term by chance show in clean texts: the less a misspelling tells.
    near: dict[str, list[int]] = {}
    for row in _near_words(evidence, list(exact)).collect():
        near[row.term] = [row.toxic, row.clean]
    misspelled = {t: max(0.0, min(odds(*near.get(t, (0.5, 0))), exact[t])) for t in exact}
    return Lexicon(prior, exact, misspelled)


def _near_words(evidence: DataFrame, terms: list[str]) -> DataFrame:
    """Evidence of the words one edit away from each term."""

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(terms)
        for batch in batches:
            found = [(m[0], t, c) for w, t, c in zip(*(batch.column(k).to_pylist() for k in ("word", "toxic", "clean")))
                     if (m := automaton.match(w)) and m[1]]
            yield pa.RecordBatch.from_pylist([dict(zip(("term", "toxic", "clean"), f)) for f in found], pa.schema(
                [("term", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())]))

    return (evidence.mapInArrow(match, "term string, toxic bigint, clean bigint")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


class TermWeights(dict):
    """What each word tells: its term and weight, or None; kept for the words seen last."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self.lexicon, self.automaton = lexicon, LexiconAutomaton(lexicon.exact)

    def __missing__(self, word: bytes) -> tuple[str, float] | None:
        if len(self) >= CACHED_WORDS:
            self.clear()
        match = self.automaton.match(word.decode("utf-8", "replace"))
        value = None
        if match:
            weight = (self.lexicon.misspelled if match[1] else self.lexicon.exact)[match[0]]
            value = (match[0], weight) if weight > 0 else None
        self[word] = value
        return value


def is_quoted(raw: bytes, at: re.Match, before: list[bytes], after: list[bytes]) -> bool:
    """Whether a term stands in quotation marks or near a word that reports speech."""
    left, right = raw[max(0, at.start() - 40):at.start()], raw[at.end():at.end() + 40]
    return any(q in left for q in QUOTES) and any(q in right for q in QUOTES) or not REPORTING.isdisjoint(
        before + after)


def toxicity(text: str | None, weights: TermWeights) -> tuple[float, list[str]]:
    """The probability that a text is toxic, and the terms found. Repeats of a term add nothing."""
    raw = lowered(text)
    tokens = WORD.findall(raw)
    hits = [k for k, found in enumerate(map(weights.__getitem__, tokens)) if found]
    best: dict[str, float] = {}
    if hits:
        places = list(WORD.finditer(raw))
        for k in hits:
            term, weight = weights[tokens[k]]
            if is_quoted(raw, places[k], tokens[max(0, k - CONTEXT):k], tokens[k + 1:k + 1 + CONTEXT]):
                weight *= QUOTED
            best[term] = max(weight, best.get(term, 0.0))
    odds = weights.lexicon.prior + sum(best.values())
    return 1 / (1 + math.exp(-min(odds, 30.0))), sorted(best)


def labelled_sample(docs: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> DataFrame:
    """``toxic`` and ``text`` of at most ``most_rows`` labelled documents, joined by ``doc_id``."""
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score whole texts for toxicity.

    ``labelled`` has ``toxic`` and ``text`` and fits the lexicon; ``labelled_sample``
    gives a bounded number of rows. Returns ``docs`` with ``toxic_score`` (0 to 1) and ``toxic_terms``.
    Null and empty texts have no terms and the score of a text without any.
    """
    names = ADDED & set(map(str.lower, docs.columns))
    if names:
        raise ValueError(f"docs has columns named {sorted(names)}")
    shared = docs.sparkSession.sparkContext.broadcast(learn_lexicon(labelled))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = TermWeights(shared.value)
        for batch in batches:
            scores, terms = zip(*(toxicity(t.as_py(), weights) for t in batch.column("text"))) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array(terms, pa.list_(pa.string()))],
                [*batch.schema.names, "toxic_score", "toxic_terms"])

    plain = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{plain}, toxic_score double, toxic_terms array<string>")
