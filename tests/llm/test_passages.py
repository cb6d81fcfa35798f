"""Shared passages are found whatever other documents have of them."""

import random

import numpy as np
import pytest

from fleetlens.llm.passages import equal_parts, longest_stretch, remove_passages, shared_passages


def prose(rng, n):
    """Made-up words."""
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.mark.parametrize("sizes", [(30, 30), (20, 20, 20), (25, 25), (17, 17, 17)])
def test_passage_of_lines_that_stand_singly_in_earlier_documents(spark, sizes):
    rng, rows = random.Random(sum(sizes)), []
    for case in range(40):
        lines = [prose(rng, n) for n in sizes]
        for k, line in enumerate(lines):
            rows.append((case * 10 + k, prose(rng, 40) + line + prose(rng, 40)))
        for k in (8, 9):
            rows.append((case * 10 + k, prose(rng, 70) + sum(lines, []) + prose(rng, 30 + k)))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id bigint, text string")
    found = {(r.doc_id, r.source_id, r.first_word, r.end_word) for r in shared_passages(docs).collect()}
    assert found == {(c * 10 + 9, c * 10 + 8, 70, 70 + sum(sizes)) for c in range(40)}


def test_changed_word_in_a_passage_of_earlier_lines(spark):
    rng, rows = random.Random(5), []
    for case in range(40):
        lines = [prose(rng, 30), prose(rng, 30)]
        changed = sum(lines, [])
        changed[12] = "other"
        rows += [(case * 10 + k, prose(rng, 40) + line + prose(rng, 40)) for k, line in enumerate(lines)]
        rows += [(case * 10 + 8, sum(lines, []) + prose(rng, 50)), (case * 10 + 9, prose(rng, 50) + changed)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id bigint, text string")
    found = {(r.doc_id, r.source_id) for r in shared_passages(docs).collect()}
    assert found == {(c * 10 + 9, c * 10 + 8) for c in range(40)}


@pytest.mark.parametrize("share, least_found", [(1.0, 1.0), (0.95, 1.0), (0.9, 0.97), (0.85, 0.9)])
def test_passages_with_replaced_words(spark, share, least_found):
    rng, rows = random.Random(7), []
    for case in range(150):
        passage = prose(rng, 80)
        other = list(passage)
        for k in rng.sample(range(80), round(80 * (1 - share))):
            other[k] = f"new{rng.randrange(5000)}"
        rows += [(2 * case, prose(rng, 60) + passage + prose(rng, 60)), (2 * case + 1, prose(rng, 90) + other + prose(rng, 90))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id bigint, text string")
    found = {(r.doc_id, r.source_id): r for r in shared_passages(docs).collect()}
    assert set(found) <= {(2 * c + 1, 2 * c) for c in range(150)}
    assert len(found) >= least_found * 150
    assert all(r.similarity >= 0.8 and r.first_word >= 80 and r.end_word <= 180 for r in found.values())


def test_longest_stretch_equals_a_search():
    rng = np.random.default_rng(3)
    for size in rng.integers(0, 40, 60):
        hit = rng.random(size) < 0.7
        want = max((e - s for s in range(size) for e in range(s + 1, size + 1)
                    if hit[s] and hit[e - 1] and hit[s:e].mean() >= 0.8 - 1e-9), default=0)
        start, end = longest_stretch(hit, 0.8)
        assert end - start == want


def test_parts_end_where_a_passage_ends():
    hit = np.array([False] * 30 + [True] * 60 + [False] * 40 + [True, False] * 30 + [True] * 50 + [False])
    assert [p[:2] for p in equal_parts(hit, 0.8, 50)] == [(30, 90), (190, 240)]  # half-equal words before a passage stay out
    assert equal_parts(hit[:0], 0.8, 50) == equal_parts(hit[:30], 0.8, 50) == []


def test_texts_that_share_an_id_are_cut_apart(spark):
    rng = random.Random(8)
    passage, clean = prose(rng, 100), " ".join(prose(rng, 200))
    rows = [(1, " ".join(passage)), (2, " ".join(prose(rng, 20) + passage)), (2, clean)]
    left = remove_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).where("doc_id = 2").collect()
    assert sorted(len(r.text.split()) for r in left) == [20, 200]
    assert clean in {r.text for r in left}
