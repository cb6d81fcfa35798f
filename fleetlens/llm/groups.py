"""Groups of linked rows: connected components, and comparisons inside large groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved

FILTER_WORDS = 1 << 18  # words of 64 bits in a broadcast filter, 2 MB of bits


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Link all neighbours of each ``a`` to the smallest of them and ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``a, b``: returns ``node, component``, the smallest node.

    Every round links larger neighbours to a node's smallest one, then smaller
    ones, until only links to each component's smallest node remain. Nodes
    without a link to another node don't appear.
    """
    links = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _toward_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smaller = _toward_smallest(larger)
        links = saved(smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(smaller.select("a", F.col("m").alias("b"))).where("a > b").distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now


def block_pairs(members: DataFrame, group: list[str], member: str, weight: str, most: int) -> DataFrame:
    """Deal each group's members to blocks of about ``most`` weight, and to every pair of blocks.

    Adds ``block`` and the pair ``low, high``. All members of two blocks meet in one
    pair, so a task that compares the rows of (group, low, high) holds two blocks
    at most, however large the group is.
    """
    blocks = members.groupBy(*group).agg(F.ceil(F.sum(weight) / most).cast("int").alias("blocks"))
    dealt = members.join(blocks, group).withColumn(
        "block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("blocks", "other"))


def likely_among(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` isn't in ``listed``, without moving the rows.

    Each listed key sets one bit of a filter whose size is fixed, so it can be
    broadcast however many keys there are. All rows with a listed key stay: a join
    with ``listed`` afterwards gives the same result and shuffles less.
    """
    hashed = F.xxhash64(key)
    word = F.pmod(hashed, F.lit(FILTER_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int"))
    words = listed.groupBy(word.alias("filter word")).agg(F.bit_or(bit).alias("filter bits"))
    return rows.join(
        F.broadcast(words), (word == F.col("filter word")) & (F.col("filter bits").bitwiseAND(bit) != 0), "left_semi")


def smallest_linked(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` places, the smallest one that it reaches by links."""
    label = np.arange(count)
    while True:
        new = label.copy()
        np.minimum.at(new, left, label[right])
        np.minimum.at(new, right, label[left])
        new = new[new]
        if (new == label).all():
            return label
        label = new
