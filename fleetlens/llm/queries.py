"""The corpus operators applied to whole stored tables.

Each function takes the session and the folder that holds one Parquet dataset
per table, and returns one row for each document, vector or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    chats,
    contamination,
    languages,
    licenses,
    near_texts,
    near_vectors,
    passages,
    pieces,
    quality,
    token_counts,
    toxicity,
)
from fleetlens.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
TOXIC_FROM = 0.3  # score from which a text counts as toxic
GOOD_FROM = 0.7  # score from which a text counts as good
TOKEN_LIMIT = 2048


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fourth document by the checksum of its id; models never learn from these."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence wording in each document: how often, where, under which labels."""
    found = licenses.scan_licenses(table(spark, base_dir, "documents"))
    base = F.filter("matches", lambda m: m.label.isin(*licenses.PHRASES))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")

    start = F.transform(base, lambda m: m.first_word)
    most = F.coalesce(F.array_max(F.transform("matches", lambda m: m.mandatory)), F.lit(0))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(start).alias("first_word"), F.array_max(start).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        (most / (most + 2)).alias("score"))


def piece_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subword ids of each document as a count and a digest, and a digest of the text decoded from them."""
    encoded = pieces.encode_pieces(table(spark, base_dir, "documents"), tokenizer_file(PIECE_MODEL))
    return encoded.select(
        "doc_id", F.size("pieces").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that stand in benchmark items, and which items those are."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = contamination.find_items(docs, table(spark, base_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s.end_word - s.first_word)
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled ones that aren't held out."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    labels = table(spark, base_dir, "labels").where(~held_out())
    scored = toxicity.score_toxicity(docs, toxicity.labelled_sample(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxic_score").alias("score"),
                         (F.col("toxic_score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of each document, learned from the labelled ones that aren't held out."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    weights = quality.learn_quality(docs, table(spark, base_dir, "labels").where(~held_out()))
    return quality.score_quality(docs, weights).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"))


def token_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a model's context."""
    docs = table(spark, base_dir, "documents")
    counted = token_counts.count_tokens(docs, tokenizer_file(WORD_TOKENIZER))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document, learned from the labelled ones that aren't held out."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", F.when(~held_out(), F.col("lang")).alias("lang"))
    named = languages.identify_languages(docs)
    return named.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def near_duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return near_texts.link_texts(table(spark, base_dir, "documents"), size=4, similarity=0.8)


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return near_vectors.link_vectors(table(spark, base_dir, "embeddings"), least_cosine=0.98)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.shared_passages(table(spark, base_dir, "documents"))


def training_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversations as training text, without snapshots of longer ones."""
    return chats.format_chats(table(spark, base_dir, "conversations"))
