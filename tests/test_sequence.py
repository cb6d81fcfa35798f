import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.operators.sequence import ordered_scan


def test_ordered_scan_matches_plain_window_under_skew(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 40)   # one key holds most rows
        t = rnd.choice([None] + list(range(200)))
        rows.append((i, None if key == 2 else key, t, rnd.randint(0, 9), rnd.random() < 0.4))
    df = spark.createDataFrame(rows, "id long, k long, t long, v long, f boolean")
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    segment = F.struct(F.col("t").isNull(), F.coalesce(F.floor(F.col("t") / 15), F.floor(F.col("id") / 200)))
    got = ordered_scan(df, "k", ["t", "id"], segment, lag_columns=["v"], count_flags=["f"])
    w = Window.partitionBy("k").orderBy(*order)
    exp = df.select("id", F.lag("v").over(w).alias("pv"), F.row_number().over(w).alias("pos"),
                    F.sum(F.col("f").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cf"))
    a = {r.id: (r.prev_v, r._position, r.cum_f) for r in got.collect()}
    b = {r.id: (r.pv, r.pos, r.cf) for r in exp.collect()}
    assert a == b
