"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm import spellings


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def grouped(times, ratio):
    """Form, root and number of near words of each word, found by comparing it with all others."""
    near = {w: [v for v in times if one_edit(w, v)] for w in times}
    best = {w: min(some, key=lambda v: (-times[v], v)) for w, some in near.items() if some}
    form = {w: v for w, v in best.items() if times[v] >= ratio * times[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (times[w], form.get(w), times.get(form.get(w)), root(w), len(near[w])) for w in times}


@pytest.mark.parametrize("cell_words", [1 << 13, 20])
def test_near_words_equal_a_comparison_of_all(spark, cell_words):
    pick = random.Random(5)
    # Few letters give many words of the same letters, in another order.
    names = {"".join(pick.choices("aábcdéñ", k=pick.choice([3, 4, 5, 6]))) for _ in range(600)}
    times = {w: pick.choice([1, 2, 7, 40, 900]) for w in names}
    words = spark.createDataFrame(list(times.items()), "word string, n bigint")
    want = grouped(times, 5)
    for row in spellings.near_words(words, cell_words, sample_words=100).collect():
        assert row.n_near == want[row.word][4]
        best = min((v for v in times if one_edit(row.word, v)), key=lambda v: (-times[v], v), default=None)
        assert (row.best.word, row.best.n) == (best, times.get(best))


def test_spellings_of_whole_texts(spark):
    # Misspellings made up for the test.
    texts = ["Garden " * 150, "gardeN, garxen. " * 5, "garxens\n" * 5, None, "", " ", "1garden2 Ünd ÜBERALL " * 6, "gar den", "a" * 5000]
    docs = spark.createDataFrame([(t, "clash") for t in texts * 2], "text string, word string")
    times = Counter({"garden": 322, "garxen": 10, "garxens": 10, "Überall": 12})
    got = {r.word: (r.n, r.form, r.form_n, r.root, r.n_near) for r in spellings.group_spellings(docs).collect()}
    assert got == grouped(times, 5)
    assert spellings.group_spellings(docs.limit(0)).count() == 0


def test_roots_follow_long_chains(spark):
    chain = [(f"w{k}", f"w{k + 1}") for k in range(21)]
    got = spellings.roots(spark.createDataFrame(chain, "word string, form string")).collect()
    assert {tuple(r) for r in got} == {(w, "w21") for w, _ in chain}


def test_tree_search_skips_only_distant_boxes():
    points = np.random.default_rng(1).integers(0, 4, (500, spellings.COORDINATES)).astype(np.uint8)
    points[:, 6:] = 0
    tree = spellings.LetterTree(points, 10)
    assert sorted(np.concatenate(tree.members)) == list(range(500))
    met = {(int(q), int(p)) for leaf, some in tree.search(points, 2) for q in some for p in tree.members[leaf]}
    near = {(a, b) for a in range(500) for b in np.flatnonzero(np.abs(points.astype(int) - points[a]).sum(1) <= 2).tolist()}
    assert near <= met
    assert len(met) < 500 * 500 / 2
