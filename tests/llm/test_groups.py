"""Operators that compare rows with each other, against brute force, on small tables with odd rows."""

import random

import numpy as np
import pytest

from fleetlens.llm import chats, near_texts, near_vectors, passages
from fleetlens.llm.groups import components, likely_among


def closure(ids, linked):
    """The smallest id that links reach, for each id."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def prose(rng, count):
    return [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(400)) for _ in range(count)]


def test_components(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(1000, 1040)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    want = closure({x for e in edges for x in e}, edges)
    assert got == {k: v for k, v in want.items() if k in got}
    assert all(a == b for a, b in edges if a not in got)


def test_filter_keeps_all_listed_rows_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, id) as doc_id", "id as word")
    listed = rows.where("word % 10 = 3").select("doc_id")
    kept = {r.doc_id for r in likely_among(rows, listed, "doc_id").collect()}
    assert kept >= set(range(3, 20_000, 10)) and len(kept) < 2_100
    assert likely_among(rows, listed.limit(0), "doc_id").count() == 0


@pytest.mark.parametrize("block", [8 << 20, 900])
def test_near_texts_equal_brute_force(spark, block):
    rng = random.Random(5)
    texts = [None, "", "one two", "One TWO", "one", " ".join(prose(rng, 3000))]
    for _ in range(6):
        base = prose(rng, 60)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(60)] = "new"
            texts.append(" ".join(copy))
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, *rows[7:9], (None, texts[7], None)], "doc_id bigint, text string, component string")
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 80 * len(a | b)]
    want = closure(range(len(texts)), links)
    got = near_texts.link_texts(docs, size=4, block_bytes=block).collect()
    assert len(got) == len(texts) + 3
    for row in got:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), want[row.doc_id])
            assert row.kept == (want[row.doc_id] == row.doc_id)


@pytest.mark.parametrize("block", [4096, 7])
def test_near_vectors_equal_brute_force(spark, block):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(12, 8))
    points = np.repeat(base, 5, axis=0) + rng.normal(size=(60, 8)) * 0.12
    points[3] = points[4] = points[40]
    rows = [(k, [float(x) for x in p], k % 2) for k, p in enumerate(points)]
    odd = [(100, None, 1), (101, [0.0] * 8, 1), (102, [float("nan")] * 8, 1), (103, rows[0][1], None), (104, [1.0, None], 1),
           (105, [1.0, 2.0], 1)]
    vectors = spark.createDataFrame([*rows, *odd, rows[0]], "vec_id bigint, embedding array<double>, label int")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    links = [(i, j) for i in range(60) for j in range(60) if i != j and near[i, j] and i % 2 == j % 2]
    want = closure([*range(60), *range(100, 106)], links)
    got = near_vectors.link_vectors(vectors, 0.98, pivots=4, block=block).collect()
    assert len(links) > 20 and len(got) == 67
    for row in got:
        assert row.n_links == sum(a == row.vec_id for a, _ in links)
        assert row.component_id == want[row.vec_id]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert near_texts.link_texts(docs).count() == near_vectors.link_vectors(vectors, 0.98).count() == 0
    assert passages.shared_passages(docs).count() == chats.format_chats(turns).count() == 0


def test_shared_passages(spark):
    rng = random.Random(11)
    passage = prose(rng, 70)
    fuzzy = [w if k not in (9, 15, 45, 60) else "other" for k, w in enumerate(passage)]
    parts = [prose(rng, 200) + passage + prose(rng, 50), prose(rng, 30) + passage, passage[:20] + prose(rng, 90),
             prose(rng, 40) + fuzzy + prose(rng, 40), ["same"] * 500, ["same"] * 400]
    rows = [(k, " ".join(p), k) for k, p in enumerate(parts)]
    docs = spark.createDataFrame([*rows, (9, None, 0), (10, "", 0), (None, rows[0][1], 0)], "doc_id bigint, text string, at int")
    found = {r.doc_id: r for r in passages.shared_passages(docs).collect() if r.doc_id < 4}
    assert set(found) == {1, 3}
    assert (found[1].first_word, found[1].end_word, found[1].source_id, found[1].similarity) == (30, 100, 0, 1.0)
    assert found[3].first_word == 40 and found[3].end_word == 110 and found[3].similarity >= 0.8
    left = {r.doc_id: r for r in passages.remove_passages(docs).collect()}
    assert left[0].text == rows[0][1] and left[2].text == rows[2][1] and left[9].text is None
    assert left[1].text.split() == parts[1][:30] and left[1].at == 1


def test_best_chain_keeps_order():
    at, source = np.array([0, 10, 20, 30, 400]), np.array([5, 15, 8, 35, 405])
    assert passages.chains(at, source)[0] in ([0, 1, 3], [0, 2, 3])


def test_snapshots_collapse(spark):
    # Chat turns made up for the test.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", None)]
    logs = {1: turns[:2], 2: turns, 3: turns[:3], 4: turns, 5: [("user", "hi")], 6: [("user", "other")],
            7: [("user", str(k)) for k in range(600)], 8: [("user", str(k)) for k in range(300)]}
    rows = [(c, k, *t) for c, log in logs.items() for k, t in enumerate(log)]
    table = spark.createDataFrame([*rows, rows[0], (None, 0, "user", "hi")], "conv_id bigint, turn bigint, role string, text string")
    got = chats.format_chats(table).orderBy("conv_id", "part").collect()
    assert [(r.conv_id, r.part, r.n_turns) for r in got] == [(2, 0, 4), (6, 0, 1), (7, 0, 256), (7, 1, 256), (7, 2, 88)]
    assert got[0].text.startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n")
    assert "".join(r.text for r in got[2:]).count("<|im_start|>") == 600
