"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over the letters of words. Spark
counts the n-grams of all texts and derives every probability with aggregations and
joins; n-grams that no language has taught get theirs from their endings. The most
frequent n-grams go to every worker as a sorted array of hashes with one column of
log probabilities for each language; that array has a fixed size. Texts send the few
n-grams that are not in it to a join with the table of all. No n-gram is left out, so
a rare language next to a very large one keeps its whole model.

A text gets the language whose model needs the fewest bits for a letter; texts that
need far more than that language's own texts do are rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved
from fleetlens.llm.text import CACHED_WORDS, Numbers, mix, portions

ORDER = 4  # letters in the longest n-grams
SHARED_BYTES = 32 << 20  # size of the array of frequent n-grams that every worker gets
DISCOUNT = 0.75
REJECT_BEYOND = 6.0  # standard errors above a language's own mean
LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


def letter_words(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    return LETTERS.findall(text.lower()) if text else []


def has_letter(word: str) -> bool:
    return word.isalpha() or any(map(str.isalpha, word))


def grams_of(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of words between blanks as rows of characters, and each row's word."""
    lead = " " * (order - 1)
    flat = np.frombuffer((lead + lead.join(w + " " for w in words)).encode("utf-32-le", "surrogatepass"), np.uint32)
    size = np.array([len(w) + order for w in words])
    start = np.cumsum(size) - size
    word = np.repeat(np.arange(len(words)), size - order + 1)
    first = np.repeat(start - (np.cumsum(size - order + 1) - (size - order + 1)), size - order + 1)
    at = first + np.arange(len(word))
    return flat[at[:, None] + np.arange(order)], word


def hashed(grams: np.ndarray) -> np.ndarray:
    out = np.full(len(grams), grams.shape[1], np.uint64)
    for column in grams.T:
        out = mix(out + column)
    return out


def count_grams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """Count letter n-grams by language in ``lang, text``: returns ``lang, gram, count``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            by_lang: dict[str | None, list[str]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                by_lang.setdefault(lang, []).extend(letter_words(text))
            for lang, found in by_lang.items():
                number = Numbers()
                times = np.bincount(number.of(found)) if found else []
                if not len(times):
                    continue
                grams, word = grams_of(list(number), order)
                _, first, which = np.unique(hashed(grams), return_index=True, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(first), pa.string()), pa.array(as_text(grams[first]), pa.string()),
                     pa.array(np.bincount(which, times[word]).astype(np.int64))], ["lang", "gram", "count"])

    return (texts.select("lang", "text").where("text is not null")
            .mapInArrow(count, "lang string, gram string, count bigint")
            .groupBy("lang", "gram").agg(F.sum("count").alias("count")))


def as_text(grams: np.ndarray) -> np.ndarray:
    """Rows of characters as strings."""
    return np.ascontiguousarray(grams).view(f"<U{grams.shape[1]}").ravel().astype(object)


def kneser_ney(grams: DataFrame, columns: list[str], order: int = ORDER) -> DataFrame:
    """Interpolated probabilities of n-grams in several languages.

    ``grams`` has ``gram`` and how often each language has it, one column a
    language. Returns ``gram`` and the same columns with the probability of the last
    letter after the others. An n-gram that a language lacks gets its ending's
    probability, weighted by what the discount leaves for unseen letters.
    """
    levels = [grams.select("gram", *columns)]
    for _ in range(order - 1):  # below the top: in how many different contexts an ending stands
        levels.append(levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(
            *(F.count_if(F.col(c) > 0).cast("double").alias(c) for c in columns)))
    taught = grams.where(reduce(Column.__or__, (F.col(c) > 0 for c in columns)))
    letters = taught.select(F.expr("right(gram, 1)")).distinct().count()
    lower = None
    for size, level in enumerate(reversed(levels), 1):
        context = Window.partitionBy(F.expr(f"substring(gram, 1, {size - 1})"))  # as many rows as letters, at most
        level = level.select("*", *(F.sum(c).over(context).alias(f"{c}_total") for c in columns),
                             *(F.count_if(F.col(c) > 0).over(context).alias(f"{c}_types") for c in columns))
        if lower is not None:
            endings = lower.select(F.col("gram").alias("ending"), *(F.col(c).alias(f"{c}_ending") for c in columns))
            level = level.join(endings, F.expr("substring(gram, 2) = ending"))

        def probability(c: str) -> Column:
            ending = F.lit(1 / (letters + 1)) if lower is None else F.col(f"{c}_ending")
            spare = DISCOUNT * F.col(f"{c}_types") * ending
            return F.when(F.col(f"{c}_total") > 0, (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + spare)
                          / F.col(f"{c}_total")).otherwise(ending)

        lower = level.select("gram", *(probability(c).alias(c) for c in columns))
    return lower


def frequent(model: DataFrame, most: int) -> DataFrame:
    """The most frequent n-grams of ``gram, seen``, at most ``most``, without sorting them all."""
    steps = F.floor(8 * F.log2("seen"))
    sizes = model.groupBy(steps.alias("step")).count().orderBy(F.desc("step")).collect()  # a few hundred rows
    held, least = 0, None
    for row in sizes:
        held += row["count"]
        if held > most:
            break
        least = row.step
    return model.where(steps >= least if least is not None else F.lit(False))


class FrequentGrams:
    """Bits for the last letter of frequent n-grams by language, in an array sorted by hash."""

    def __init__(self, grams: list[str], bits: np.ndarray, order: int):
        self.order = order
        key = hashed(np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32).reshape(-1, order))
        by_key = np.argsort(key)
        self.keys, self.bits = key[by_key], bits[by_key].astype(np.float32)

    def score_words(self, words: list[str]) -> tuple[np.ndarray, list[list[str]]]:
        """Bits for each word by language, then its letters; and each word's n-grams that aren't here.

        Words without a letter count for nothing.
        """
        grams, word = grams_of(words, self.order)
        size = np.array([len(w) + 1 if has_letter(w) else 0 for w in words], np.float32)
        key = hashed(grams)
        at = np.searchsorted(self.keys, key)
        known = np.zeros(len(key), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == key[inside]
        bits = np.zeros((len(key), self.bits.shape[1]), np.float32)
        bits[known] = self.bits[at[known]]
        bits = np.add.reduceat(bits, np.searchsorted(word, np.arange(len(words))), axis=0)
        bits[size == 0] = 0
        absent: list[list[str]] = [[] for _ in words]
        left = ~known & (size[word] > 0)
        for k, gram in zip(word[left], as_text(grams[left])):
            absent[k].append(gram)
        return np.column_stack((bits, size)), absent


def identify_languages(docs: DataFrame, shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """Name the language of whole texts.

    ``docs`` has ``doc_id, text, lang``. Texts with ``lang`` teach that language, and
    all are named; how a text is named depends on its own ``lang`` only through the
    models. Returns ``doc_id, lang_pred, score, accepted``, one row for each row of
    ``docs``. ``score`` is the share of the best language among all, each weighted
    by the probability of a letter; of equal languages the first by name wins.
    ``accepted`` is false where the text is unlike the language's own texts. Texts
    that are null or have no letter get ``und``, score 0 and aren't accepted, as
    does every text if nothing was learned. ``shared_bytes`` bounds the array of
    frequent n-grams and doesn't change the result.
    """
    counts = saved(count_grams(docs), "letter-grams")
    languages = sorted(r.lang for r in counts.where("lang is not null").select("lang").distinct().collect())
    if not languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(False).alias("accepted"))
    columns = [f"n{k}" for k in range(len(languages))]
    grams = saved(counts.groupBy("gram").agg(F.sum("count").alias("seen"), *(
        F.sum(F.when(F.col("lang") == name, F.col("count")).otherwise(0)).cast("double").alias(c)
        for name, c in zip(languages, columns))), "letter-grams-by-language")
    bits = kneser_ney(grams, columns).select("gram", *((-F.log2(c)).alias(f"{c}_bits") for c in columns))
    model = saved(grams.join(bits, "gram"), "language-models")

    # Bits for a letter of the languages' own texts: mean and spread.
    own = model.agg(*(F.sum(F.col(c) * F.pow(f"{c}_bits", F.lit(power))) / F.sum(c)
                      for power in (1, 2) for c in columns)).first()
    mean, square = np.array(own).reshape(2, -1)
    spread = np.sqrt(np.maximum(square - mean ** 2, 1e-6))

    by_language = [f"{c}_bits" for c in columns]
    top = frequent(model, shared_bytes // (8 + 4 * len(languages))).select("gram", *by_language).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(
        FrequentGrams(list(top["gram"]), top[by_language].to_numpy(np.float64), ORDER))
    return name_languages(_add_bits(docs, shared, model, by_language), languages, mean, spread)


def _add_bits(docs: DataFrame, shared, model: DataFrame, by_language: list[str]) -> DataFrame:
    """``doc_id, bits, letters``: bits for each whole text by language."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, table, absent = Numbers(), None, []
        for batch in portions(batches):
            if len(number) >= CACHED_WORDS:
                number, table, absent = Numbers(), None, []
            before = len(number)
            codes = [number.of(letter_words(t)) for t in batch.column("text").to_pylist()]
            if len(number) > before:
                new, left = shared.value.score_words(list(islice(number, before, None)))
                table = new if table is None else np.concatenate((table, new))
                absent += left
            partial = np.array([bool(a) for a in absent], bool)
            bits, others = np.zeros((len(codes), len(by_language) + 1)), []
            for row, c in enumerate(codes):
                left = Counter()
                if len(c):
                    bits[row] = table[c].sum(0, np.float64)
                    for k, times in zip(*np.unique(c[partial[c]], return_counts=True)):
                        for gram in absent[k]:
                            left[gram] += int(times)
                others.append(list(left.items()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(list(bits[:, :-1]), pa.list_(pa.float64())), pa.array(bits[:, -1]),
                 pa.array(others, pa.map_(pa.string(), pa.int64()))], ["doc_id", "bits", "letters", "others"])

    found = docs.select("doc_id", "text").mapInArrow(
        score, "doc_id bigint, bits array<double>, letters double, others map<string,bigint>")
    found = saved(found.withColumn("row", F.monotonically_increasing_id()), "language-bits")
    others = (found.select("row", F.explode("others").alias("gram", "times")).join(model, "gram")
              .groupBy("row").agg(F.array(*(F.sum(F.col("times") * F.col(c)) for c in by_language)).alias("more")))
    return found.join(others, "row", "left").select(
        "doc_id", "letters", F.when(F.col("more").isNull(), F.col("bits")).otherwise(
            F.zip_with("bits", "more", lambda a, b: a + b)).alias("bits"))


def name_languages(scored: DataFrame, languages: list[str], mean: np.ndarray, spread: np.ndarray) -> DataFrame:
    """The language with the fewest bits for a letter, its share, and whether the text fits it."""

    def of_best(values: Iterable) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), F.col("best"))

    some = F.col("letters") > 0
    least = F.array_min("per_letter")
    share = 1 / F.aggregate("per_letter", F.lit(0.0), lambda total, b: total + F.pow(F.lit(2.0), F.col("least") - b))
    return (scored.withColumn("per_letter", F.transform("bits", lambda b: b / F.greatest("letters", F.lit(1.0))))
            .withColumn("least", least).withColumn("best", F.array_position("per_letter", F.col("least")).cast("int"))
            .select("doc_id", F.when(some, of_best(languages)).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(some, share).otherwise(0.0).alias("score"),
                    (some & (F.col("least") <= of_best(mean.tolist()) + REJECT_BEYOND * of_best(spread.tolist())
                             / F.sqrt(F.greatest("letters", F.lit(1.0))))).alias("accepted")))
