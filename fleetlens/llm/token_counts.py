"""Token counts by looking up the lengths of pre-tokens.

A tokenizer that drops white space never joins characters across a blank, so a
text has as many tokens as its blank-separated pre-tokens have together. The
lengths of pre-tokens that are frequent in the corpus go to every worker as one
table of bounded size. Workers encode the others once and keep them for later
texts. No pre-token is shuffled: the frequent ones are found with sketches of
bounded size, which the tasks fill and Spark merges in two steps. The sketches
only decide what is looked up where; counts are exact.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.text import portions

FREQUENT = 20_000  # pre-tokens in the table that all workers get
TRACKED = 50_000  # counters of a sketch
FAN_IN = 64  # groups of tasks whose sketches are merged first
CACHED = 1 << 18  # pre-tokens that a worker keeps
AT_ONCE = 1024  # pre-tokens encoded in one call; each takes far more memory than its length
BLANKS = "[ \\n]+"


def frequent_pretokens(docs: DataFrame, most: int = FREQUENT, tracked: int = TRACKED) -> list[str]:
    """The most frequent pre-tokens of all texts, at most ``most``; frequencies are estimates."""
    pretoken = F.explode(F.split("text", BLANKS)).alias("pretoken")
    sketches = (docs.select(pretoken, F.pmod(F.spark_partition_id(), F.lit(FAN_IN)).alias("part"))
                .groupBy("part").agg(F.expr(f"approx_top_k_accumulate(pretoken, {tracked})").alias("sketch")))
    top = sketches.groupBy(F.lit(1)).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    rows = top.select(F.expr(f"inline(approx_top_k_estimate(sketch, {most}))")).select("item").collect()
    return [r.item for r in rows if r.item]


class PretokenLengths(dict):
    """Tokens in each pre-token: a fixed table, and what this worker has encoded itself."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        super().__init__()
        self.tokenizer, self.frequent = tokenizer, frequent

    def add(self, pretokens: set[str]) -> None:
        """Encode those that neither table has yet."""
        if len(self) >= CACHED:
            self.clear()
        if not self:
            self.update(self.frequent)
        for new in batched([p for p in pretokens if p not in self], AT_ONCE):
            self.update(zip(new, map(len, self.tokenizer.encode_batch_fast(list(new), add_special_tokens=False))))


def whole_text_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON definition, without truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(docs: DataFrame, tokenizer_path: str, frequent: int = FREQUENT) -> DataFrame:
    """Count the tokens of whole texts, without special tokens around them.

    ``tokenizer_path`` names the JSON definition of a tokenizer that drops white
    space; it is read where the job is submitted. Returns ``doc_id, n_bytes,
    n_tokens``, one row for each row of ``docs``; null and empty texts have 0 of both.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = whole_text_tokenizer(file.read())
    top = frequent_pretokens(docs, frequent) if frequent else []
    lengths = map(len, tokenizer.encode_batch_fast(top, add_special_tokens=False))
    # A worker keeps the broadcast object, and with it what it has encoded, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast(PretokenLengths(tokenizer, dict(zip(top, lengths))))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; each thread would hold memory
        known = shared.value
        split = re.compile(BLANKS).split
        for batch in portions(batches):
            texts = [split(t) if t else [] for t in batch.column("text").to_pylist()]
            known.add(set().union(*texts))
            counts = [sum(map(known.__getitem__, t)) for t in texts]
            sizes = [s or 0 for s in pa.compute.binary_length(batch.column("text")).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
