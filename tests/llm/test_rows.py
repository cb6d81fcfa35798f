"""Operators that treat each text on its own, against plain versions, on small tables with odd rows."""

import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetlens.llm import contamination, languages, licenses, pieces, token_counts, toxicity
from fleetlens.llm.text import without_spans, words

TEXTS = [None, "", " ", "  two  blanks and\nlines\t.", "ab" * 3000, "- - " * 40 + "=" * 70, " " * 50 + "end",
         "Größe, naïve café — 日本語 😀 \x00", "</s> <|endoftext|> it's 2024", "the cat the cat the dog", "▁x ▁▁y"]
SCHEMA = "doc_id bigint, text string, n_words string, score int"


def docs(spark, texts):
    rows = [(k, t, "clash", 0) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None, None), *rows[:1]], SCHEMA)


def test_pieces_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rows = pieces.encode_pieces(docs(spark, TEXTS), path).where("doc_id is not null").collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        ids = library.encode(TEXTS[row.doc_id] or "", add_eos=True)
        assert row.pieces == ids
        assert row.decoded == library.decode(ids)


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for frequent in (0, 5):
        for row in token_counts.count_tokens(docs(spark, TEXTS), path, frequent).where("doc_id is not null").collect():
            text = TEXTS[row.doc_id] or ""
            assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
            assert row.n_bytes == len(text.encode())


def test_new_pretokens_are_encoded_in_small_groups():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        library, sizes = token_counts.whole_text_tokenizer(file.read()), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return library.encode_batch_fast(texts, **options)

    known = token_counts.PretokenLengths(Counted(), {"the": 1})
    pretokens = {f"word{k}" for k in range(5000)}
    known.add(pretokens)
    assert sum(sizes) == 5000 and max(sizes) <= 1024
    assert all(known[p] == len(library.encode(p, add_special_tokens=False)) for p in pretokens)


def test_license_regions():
    template = licenses.Template("t", "give <<beginOptional>>me <<endOptional>>the <<var;name=x;words=1-2>> back")
    assert template.end_of_match(words("Give the old book back, now"), 0) == 5
    assert template.end_of_match(words("give me the book back"), 0) == 5
    assert template.end_of_match(words("give the back"), 0) is None
    assert template.end_of_match(words("give you the book back"), 0) is None
    with pytest.raises(ValueError):
        licenses.Template("t", "<<var;name=x;words=1-2>> back")


def test_license_scan_counts_every_place(spark):
    texts = ["CC-BY, cc by; All rights reserved", "gnu general public license", None, "cc cc by"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs(spark, texts)).where("doc_id is not null").collect()}
    found = {k: [(m.label, m.first_word) for m in r.matches if m.label in licenses.PHRASES] for k, r in rows.items()}
    assert found == {0: [("cc-by", 0), ("cc-by", 2), ("reserved", 4)], 1: [("gpl", 1)], 2: [], 3: [("cc-by", 1)]}


@pytest.mark.parametrize("block_bytes", [1 << 20, 30])
def test_benchmark_items_equal_a_search(spark, block_bytes):
    items = [(1, "a b c d e"), (2, "b c d x"), (3, "q"), (4, None), (5, ""), (6, "a b c d e"), (None, "z z")]
    texts = ["x a B c, d e f", "b c d", "q b c d x q", None, "", "a b c e", "z z z", "b c d x a b c d e"]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    window = 4
    got = contamination.find_items(docs(spark, texts).select("doc_id", "text"), benchmark, window, block_bytes)
    for row in got.where("doc_id is not null").collect():
        text, hit, keys = words(texts[row.doc_id]), set(), set()
        for key, item in items:
            item = words(item)
            size = min(window, len(item))
            for k in range(len(item) - size + 1 if size else 0):
                for at in range(len(text) - size + 1):
                    if text[at:at + size] == item[k:k + size]:
                        hit.update(range(at, at + size))
                        keys.add(key)
        assert {w for s in row.spans for w in range(s.first_word, s.end_word)} == hit
        assert row.items == sorted(keys - {None})


def test_copies_of_a_benchmark_item_are_searched_once(spark, monkeypatch):
    sizes, add = [], contamination._add_block
    monkeypatch.setattr(contamination, "_add_block", lambda found, chosen, window: (
        sizes.append(len(chosen)), add(found, chosen, window))[1])
    benchmark = spark.createDataFrame([(1, "a b c d")] * 50 + [(2, "e f g h")], "item_id bigint, text string")
    found = contamination.find_items(docs(spark, ["x a b c d"]).select("doc_id", "text"), benchmark, 4, 100)
    assert {tuple(r["items"]) for r in found.where("doc_id is not null").collect()} == {(1,)}
    assert sizes == [2]


@pytest.mark.parametrize("block_bytes", [1 << 20, 10])
def test_benchmark_items_are_cut_in_the_pass_that_finds_them(spark, block_bytes):
    benchmark = spark.createDataFrame([(1, "a b c d"), (2, "e f g h"), (3, "i j k l")], "item_id bigint, text string")
    texts = ["One a b c d two, three four e f g h five six i j k l. seven eight nine ten eleven twelve", "x a b c d", None, "", "clean text"]
    left = contamination.remove_items(docs(spark, texts), benchmark, 4, block_bytes=block_bytes)
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") + plan.count("ArrowEvalPython") == 1  # each would take a worker of its own
    assert {(r.doc_id, r.text, r.n_words) for r in left.collect()} == {
        (0, "One two, three four five six seven eight nine ten eleven twelve", "clash"), (2, None, "clash"),
        (3, "", "clash"), (4, "clean text", "clash"), (None, "no id", None)}


def test_cutting_words():
    assert without_spans("Ünd so, weiter und so fort.", [(1, 3)]) == "Ünd und so fort."
    assert without_spans("a b", [(0, 2), (1, 2)]) == ""


LESSONS = [("en", "the house and the garden of the king")] * 3 + [("de", "das Haus und der Garten des Königs")] * 3


def with_lessons(spark, texts, lessons):
    """Texts to name, numbered from 0, and after them texts whose language is known."""
    rows = [(k, text, None) for k, text in enumerate(texts)] + [(None, text, lang) for lang, text in lessons]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string").selectExpr(
        "*", "1 as best", "2 as gram", "3 as n0", "4 as bits")


def test_languages(spark):
    texts = ["the king and the house", "der König und das Haus", None, "12 ½ --", "", "the king and the house"]
    table = with_lessons(spark, texts, [*LESSONS, (None, "x"), ("en", None), ("fr", "12")])
    got = {r.doc_id: r for r in languages.identify_languages(table).where("doc_id is not null").collect()}
    assert [got[k].lang_pred for k in range(6)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert languages.identify_languages(table).count() == table.count()
    assert languages.identify_languages(table.limit(0)).count() == 0
    nothing = languages.identify_languages(with_lessons(spark, texts, [])).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_language_models_equal_a_plain_version(spark):
    texts = ["the king", "Gärten", "zzz 12 qed", "日本 the 日本", "a" * 500]
    counts = {}
    for lang, text in LESSONS:
        for word in languages.letter_words(text):
            padded = "   " + word + " "
            for k in range(len(padded) - 3):
                by_gram = counts.setdefault(lang, {})
                by_gram[padded[k:k + 4]] = by_gram.get(padded[k:k + 4], 0) + 1
    levels = {lang: [by_gram] for lang, by_gram in counts.items()}
    for below in levels.values():
        for _ in range(3):
            endings = {}
            for gram in below[-1]:
                endings[gram[1:]] = endings.get(gram[1:], 0) + 1
            below.append(endings)
    letters = len({g for below in levels.values() for g in below[-1]})

    def probability(lang, gram):
        if not gram:
            return 1 / (letters + 1)
        after = {g: n for g, n in levels[lang][4 - len(gram)].items() if g[:-1] == gram[:-1]}
        ending = probability(lang, gram[1:])
        if not after:
            return ending
        return (max(after.get(gram, 0) - 0.75, 0) + 0.75 * len(after) * ending) / sum(after.values())

    def bits(lang, text):
        padded = ["   " + word + " " for word in languages.letter_words(text)]
        grams = [p[k:k + 4] for p in padded for k in range(len(p) - 3)]
        return -sum(np.log2(probability(lang, g)) for g in grams) / len(grams)

    for shared_bytes in (1 << 20, 400, 0):  # all n-grams are shared, a few, none
        got = languages.identify_languages(with_lessons(spark, texts, LESSONS), shared_bytes)
        rows = {r.doc_id: r for r in got.where("doc_id is not null").collect()}
        for k, text in enumerate(texts):
            each = {lang: bits(lang, text) for lang in ("de", "en")}
            best = min(each, key=each.get)
            assert rows[k].lang_pred == best
            assert rows[k].score == pytest.approx(1 / sum(2 ** (each[best] - b) for b in each.values()), rel=1e-4)


def test_rare_language_next_to_a_large_one(spark):
    many = [("en", f"the {a}{b}{c} house") for a in "bcdfghklm" for b in "aeiou" for c in "nprstvwz"]
    table = with_lessons(spark, ["talo ja puutarha"], [*many, ("fi", "kuninkaan talo ja puutarha")])
    for shared_bytes in (1 << 20, 200):
        assert languages.identify_languages(table, shared_bytes).where("doc_id = 0").first().lang_pred == "fi"


def test_lexicon_automaton_equals_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    terms = ["idiot", "trash", "scum"]
    automaton = toxicity.LexiconAutomaton(terms)
    for word in ["idiot", "idiott", "diot", "idot", "1diot", "idoit", "thash", "scun", "scum", "tras", "", "idi", "xidiot"]:
        near = min((distance(word, t), t) for t in terms)
        fits = near[0] == 0 or near[0] == 1 and len(near[1]) >= toxicity.FUZZY_LENGTH
        assert automaton.match(word) == (near[::-1] if fits else None), word


def test_toxicity_of_abuse_quotation_and_odd_texts(spark):
    # Insults made up for the test.
    texts = ["you are an idiot", "you are an idoot", 'he said "idiot" twice', "a nice day", None, ""]
    labelled = spark.createDataFrame(
        [(1, f"you {k} idiot") for k in range(5)] + [(0, f"day {k} is nice") for k in range(20)], "toxic int, text string")
    got = {r.doc_id: r.toxic_score for r in toxicity.score_toxicity(docs(spark, texts), labelled).collect()}
    assert got[0] > got[1] > 0.3 > got[3]
    assert got[2] < got[0]
    assert got[3] == got[4] == got[5]
