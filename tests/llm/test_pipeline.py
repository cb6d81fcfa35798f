"""The cleaning stages on a small table whose columns clash with those that operators add."""

import random

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, n_chars bigint, items string, N_words int, toxic_score string"


def test_each_stage_removes_what_it_should(spark, scratch):
    pick = random.Random(5)
    prose = lambda size: " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(size))
    clean, copied, shared, item = prose(120), prose(200), prose(80), prose(12)
    texts = {1: clean, 2: copied, 3: copied + " end", 4: prose(90) + " " + shared, 5: shared + " " + prose(90),
             6: prose(60) + " " + item + " " + prose(60), 7: "you are an idiot", 8: None, 9: ""}  # 7 is made up for the test
    lessons = [(100 + k, f"you {k} idiot", 1) for k in range(5)] + [(200 + k, f"day {k} is nice", 0) for k in range(20)]
    spark.createDataFrame([(k, toxic) for k, _, toxic in lessons], "doc_id bigint, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [*texts.items(), *((k, text) for k, text, _ in lessons)]
    docs = spark.createDataFrame([(k, t, len(t or ""), "i", k % 9, "s") for k, t in rows], COLUMNS)

    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.saved(stage(spark, docs, scratch), "stages")
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        left[name] = {r.doc_id: r for r in docs.where("doc_id < 100").collect()}
        assert all((r["items"], r.N_words, r.toxic_score) == ("i", k % 9, "s") for k, r in left[name].items())
    assert set(left["toxicity"]) == set(texts) - {7}
    assert set(left["near-duplicate texts"]) == set(texts) - {3, 7}
    assert shared in left["shared passages"][4].text and shared not in left["shared passages"][5].text
    final = left["benchmark decontamination"]
    assert final[1].text == clean and item not in final[6].text and final[8].text is None
    assert final[6].n_chars == len(final[6].text)
