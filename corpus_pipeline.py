"""Clean a corpus for training a language model, stage by stage.

Toxic documents go, of near copies one stays, passages that documents share stay
once, benchmark items are cut out, and what remains is encoded. Each stage takes
the documents that the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm import contamination, near_texts, passages, pieces, queries, toxicity
from fleetlens.llm.storage import saved, set_aside


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold."""
    labelled = toxicity.labelled_sample(docs, queries.table(spark, sf_dir, "labels"))
    docs, own_columns = set_aside(docs, toxicity.ADDED)
    return toxicity.score_toxicity(docs, labelled).where(
        F.col("toxic_score") < queries.TOXIC_FROM).select(own_columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of rows with equal id and text."""
    copies = near_texts.link_texts(docs).where("not kept").select("doc_id").distinct()
    same = Window.partitionBy("doc_id", F.md5("text")).orderBy("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select("*", F.row_number().over(same).alias("row of text"))
    return kept.where("doc_id is null or `row of text` = 1").select(docs.columns)


def keep_passages_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document."""
    return _measured(passages.remove_passages(docs))


def cut_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items; documents that are mostly benchmark go."""
    return _measured(contamination.remove_items(docs, queries.table(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Subword ids of the documents that remain."""
    return pieces.encode_pieces(docs, queries.tokenizer_file(queries.PIECE_MODEL)).select("doc_id", "pieces")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicate texts", keep_one_of_near_copies),
    ("shared passages", keep_passages_once),
    ("benchmark decontamination", cut_benchmark_items),
    ("subword encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder; each result is written before the next stage reads it."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus")
    return docs
