"""Sample contract checks and the append-only sample table.

The sample table is a Parquet folder laid out as
``<root>/batch=<batch id>/fetched_date=<day>/part-*.parquet``. Each append
writes one new ``batch=`` folder in overwrite mode, so a retried or
restarted append replaces its own files and never adds a sample twice, and
it never touches the files of earlier batches, which it may be reading.
Filters on ``fetched_date`` prune folders as usual.

``<root>/_batches`` has one row for each finished batch: its place in the order
of appends, its rows, and the range of ids set aside for it. The next append takes
its ids from there, without reading samples. Readers see the batches listed there,
so one that stopped halfway shows nothing until it is done again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import jsonfields as jf
from fleetlens.functions.timefmt import utc_day
from fleetlens.operators.replies import metric_cast_failures
from fleetlens.schemas import TABLE_DDL

SAMPLE_COLUMNS = ["id", "monitor_id", "system_info", "fetched_at"]


def sample_reasons(monitor_id: Column, doc: Column) -> Column:
    """Why a stored sample would be refused, in a fixed order (empty when acceptable)."""
    is_object = F.coalesce(jf.is_json_object_text(doc), F.lit(False))
    head = F.array_compact(F.array(F.when(monitor_id.isNull(), F.lit("null_monitor")),
                                   F.when(~is_object, F.lit("null_payload"))))
    return F.concat(head, F.when(is_object, metric_cast_failures(doc)).otherwise(F.array().cast("array<string>")))


def enforce_sample_contract(samples: DataFrame) -> DataFrame:
    """Every sample with ``accepted`` and the list of ``reasons`` it would be refused."""
    checked = samples.withColumn("reasons", sample_reasons(F.col("monitor_id"), F.col("system_info")))
    return checked.withColumn("accepted", F.size("reasons") == 0)


def split_samples(checked: DataFrame, root: str) -> None:
    """Write accepted and rejected samples to the folders ``accepted=true`` and ``accepted=false`` (together: the input).

    Both are written in one pass, so each sample is checked once.
    """
    (checked.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("accepted")
     .parquet(root))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def batch_path(root: str, batch_id: str) -> str:
    return os.path.join(root, f"batch={batch_id}")


BATCH_LOG = "batch string, number bigint, first_id bigint, last_id bigint, samples bigint"


def batch_log(spark: SparkSession, root: str) -> DataFrame:
    """The finished batches of a sample table, one short row each."""
    path = os.path.join(root, "_batches")
    reader = spark.read.schema(BATCH_LOG)
    return reader.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], BATCH_LOG)


def write_batch(rows: DataFrame, root: str, batch_id: str, ids: tuple[int, int] | None = None) -> None:
    """Write one batch of samples (id, monitor_id, system_info, fetched_at) under ``root``.

    The batch folder is overwritten as a whole, which makes the write
    idempotent; rows are range-partitioned on (day, monitor, time) so each
    file is a sorted slice and no day goes through a single task. ``ids`` is
    the first and last id set aside for the batch, by default those it has.
    """
    spark = rows.sparkSession
    out = rows.select(*SAMPLE_COLUMNS).withColumn("fetched_date", utc_day(F.col("fetched_at")))
    order = ["fetched_date", "monitor_id", F.col("fetched_at").asc_nulls_last(), "id"]
    (out.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("fetched_date")
     .parquet(batch_path(root, batch_id)))
    written = spark.read.schema("id bigint").parquet(batch_path(root, batch_id))
    least, most, count = written.agg(F.min("id"), F.max("id"), F.count("*")).first()
    first, last = ids or (least or 1, most or 0)
    log = batch_log(spark, root)
    known = log.where(F.col("batch") == batch_id).select("number").first()
    number = known.number if known else log.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
    spark.createDataFrame([(number, first, last, count)], BATCH_LOG.split(", ", 1)[1]).coalesce(1).write.mode(
        "overwrite").option("partitionOverwriteMode", "static").parquet(batch_path(os.path.join(root, "_batches"), batch_id))


def read_sample_table(spark: SparkSession, root: str) -> DataFrame:
    """The samples of all finished batches."""
    finished = [r.batch for r in batch_log(spark, root).select("batch").collect()]
    table = spark.read.schema(f"{TABLE_DDL['systemdata']}, batch string, fetched_date date").parquet(root)
    return table.where(F.col("batch").isin(finished))


def append_samples(spark: SparkSession, new_samples: DataFrame, root: str, batch_id: str,
                   order_col: str = "reply_seq") -> None:
    """Append ``new_samples`` (monitor_id, system_info, fetched_at, ``order_col``) as batch ``batch_id``.

    New ids follow ``order_col`` from one above the highest id set aside so far, so
    they are unique across the table. A batch that is written again keeps its ids,
    unless it has grown beyond them.
    """
    low, high = new_samples.agg(F.min(order_col), F.max(order_col)).first()
    span = -1 if low is None else high - low
    log = batch_log(spark, root)
    mine = log.where(F.col("batch") == batch_id).first()
    if mine and span <= mine.last_id - mine.first_id:
        first, last = mine.first_id, mine.last_id
    else:
        first = log.agg(F.coalesce(F.max("last_id"), F.lit(0))).first()[0] + 1
        last = first + span
    rows = new_samples.withColumn("id", F.col(order_col) - F.lit(low or 0) + F.lit(first))
    write_batch(rows, root, batch_id, (first, last))
