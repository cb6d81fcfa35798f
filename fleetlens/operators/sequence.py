"""Ordered scans per key that stay balanced when one key holds most rows.

Per-monitor questions ("the previous reading", "the n-th sample", "runs of
consecutive samples") are window functions over ``PARTITION BY monitor_id``.
A plain window sends every row of one monitor to one task, and a single
busy monitor can hold a large share of all samples. Instead:

1. The caller names a segment: a span of time or a block of ids that follows
   the order. It is computed from the row alone, so nothing is sampled.
2. Window functions run per ``(key, segment)``, which is balanced.
3. A small table with one row per ``(key, segment)`` (its row count, last
   row and sums), aggregated before its shuffle, is scanned per key to carry
   values across segment boundaries: the last row before the segment and the
   number of rows and flagged rows before it.
4. That table is joined back. The rows already lie partitioned by segment, so
   they are shuffled once in all.

The result equals the plain window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = "_segment"
LOCAL_RANK = "_local_rank"
POSITION = "_position"

# One segment of a monitor's samples: an hour, or a block of ids for samples without a time.
SEGMENT_MS = 3_600_000
ID_BLOCK = 100_000


def ordered_scan(df: DataFrame, key: str, order: Sequence[str], segment: Column,
                 lag_columns: Sequence[str] = (), count_flags: Sequence[str] = ()) -> DataFrame:
    """Add per-key sequence columns to ``df``.

    For each name ``c`` in ``lag_columns`` adds ``prev_<c>``: the value of
    ``c`` on the preceding row of the same key in ``order`` (NULL on the
    key's first row). Adds ``_position``: the 1-based rank of the row within
    its key. For each boolean or integer column ``f`` in ``count_flags`` adds
    ``cum_<f>``: how many rows up to and including this one have ``f`` true, or
    the sum of their values.

    ``order`` names columns, ascending with nulls last. It must be a total order
    within a key (end it with a unique column) so that results do not depend on
    partitioning. ``segment`` is never null and never falls along that order.
    Rows whose key is null form one sequence.
    """
    rows = df.withColumn(SEGMENT, F.struct(F.col(key).alias("key"), segment.alias("part")))

    w = Window.partitionBy(SEGMENT).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn(LOCAL_RANK, F.row_number().over(w))
    for c in lag_columns:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w))
    for f in count_flags:
        local = local.withColumn(f"_run_{f}", F.sum(F.col(f).cast("long")).over(running))

    tail_aggs = [F.count(F.lit(1)).alias("_n")]
    if lag_columns:
        place = F.struct(*[x for c in order for x in (F.col(c).isNull(), F.col(c))])
        tail_aggs.append(F.max_by(F.struct(*lag_columns), place).alias("_tail"))
    tail_aggs += [F.sum(F.col(f).cast("long")).alias(f"_sum_{f}") for f in count_flags]
    tails = rows.groupBy(SEGMENT).agg(*tail_aggs)

    by_segment = Window.partitionBy(F.col(SEGMENT)["key"]).orderBy(SEGMENT)
    before = by_segment.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.col(SEGMENT), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")]
    if lag_columns:
        carry_cols.append(F.lag("_tail").over(by_segment).alias("_carry"))
    carry_cols += [F.coalesce(F.sum(f"_sum_{f}").over(before), F.lit(0)).alias(f"_offset_{f}")
                   for f in count_flags]

    out = local.join(tails.select(*carry_cols), SEGMENT, "left")
    first = F.col(LOCAL_RANK) == 1
    for c in lag_columns:
        out = out.withColumn(f"prev_{c}", F.when(first, F.col(f"_carry.`{c}`")).otherwise(F.col(f"_lag_{c}")))
    out = out.withColumn(POSITION, F.col(LOCAL_RANK) + F.col("_offset"))
    for f in count_flags:
        out = out.withColumn(f"cum_{f}", F.col(f"_run_{f}") + F.col(f"_offset_{f}"))
    drop = [SEGMENT, LOCAL_RANK, "_offset", "_carry"] + [f"_lag_{c}" for c in lag_columns]
    drop += [f"_run_{f}" for f in count_flags] + [f"_offset_{f}" for f in count_flags]
    return out.drop(*drop)


def latest_before(df: DataFrame, key: str, order: str, column: str, block: int = ID_BLOCK) -> DataFrame:
    """Add ``latest_<column>``: the last value that isn't null on earlier rows of the same key.

    ``order`` is an integer column, unique within a key. As in :func:`ordered_scan`, a key's
    rows are taken in blocks, and a small table carries values from block to block.
    """
    rows = df.withColumn(SEGMENT, F.struct(F.col(key).alias("key"), id_segment(order, block).alias("part")))
    inside = Window.partitionBy(SEGMENT).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_local", F.last(column, ignorenulls=True).over(inside))
    ends = rows.where(F.col(column).isNotNull()).groupBy(SEGMENT).agg(F.max_by(column, order).alias("_end"))
    across = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.select(SEGMENT).distinct().join(ends, SEGMENT, "left")
             .select(SEGMENT, "_end", F.col(f"{SEGMENT}.key").alias("_key"), F.col(f"{SEGMENT}.part").alias("_part"))
             .select(SEGMENT, F.last("_end", ignorenulls=True).over(across).alias("_carried")))
    # Keys that are null match nothing, and need nothing.
    return (local.join(parts, SEGMENT, "left").withColumn(f"latest_{column}", F.coalesce("_local", "_carried"))
            .drop(SEGMENT, "_local", "_carried"))


def id_segment(id_col: str, block: int = ID_BLOCK) -> Column:
    """Blocks of consecutive ids."""
    return F.floor(F.col(id_col) / F.lit(block))


def time_segment(time_col: str, span_ms: int = SEGMENT_MS) -> Column:
    """Spans of time; rows without a time come last."""
    span = F.floor(F.col(time_col) / F.lit(span_ms))
    return F.struct(span.isNull().alias("untimed"), F.coalesce(span, F.lit(0)).alias("part"))


# Samples of one monitor in time order; those without a time come last, by id.
SAMPLE_ORDER = ["fetched_at", "id"]


def sample_segment(span_ms: int = SEGMENT_MS) -> Column:
    """Spans of time, then blocks of ids for samples without a time."""
    span = F.floor(F.col("fetched_at") / F.lit(span_ms))
    return F.struct(span.isNull().alias("untimed"), F.coalesce(span, id_segment("id")).alias("part"))
