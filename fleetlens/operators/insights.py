"""Open-ended fleet insights: anomaly scores, memory forecasts, host clusters.

All three start from per-monitor statistics computed with partial
aggregation (mean, standard deviation, regression slope), so a busy
monitor is summarised on every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import metrics as mx
from fleetlens.session import checkpoint_root

CPU = "current_cpu_usage"
Z_THRESHOLD = 3.0
FORECAST_WINDOW_MS = 24 * 3_600_000


def cpu_anomaly_scores(samples: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Each CPU reading's z-score against its monitor's mean and standard deviation.

    The baseline is the monitor's whole history of non-null readings; a
    reading is flagged when ``|z| > threshold``. Monitors with fewer than
    two readings or no spread get a NULL score.
    """
    typed = mx.with_metrics(samples.select("id", "monitor_id", "fetched_at", "system_info"), columns=[CPU]) \
        .drop("system_info").withColumn("_cpu", F.col(CPU).cast("double"))
    base = typed.groupBy("monitor_id").agg(F.count("_cpu").alias("baseline_samples"),
                                           F.avg("_cpu").alias("baseline_mean"),
                                           F.stddev_samp("_cpu").alias("baseline_stddev"))
    j = typed.filter(F.col(CPU).isNotNull()).join(base, "monitor_id")
    z = F.when(F.col("baseline_stddev") > 0, (F.col("_cpu") - F.col("baseline_mean")) / F.col("baseline_stddev"))
    return j.select("id", "monitor_id", "fetched_at", CPU, "baseline_samples", "baseline_mean", "baseline_stddev",
                    z.alias("z_score"), F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False)).alias("is_anomaly"))


def monitor_cpu_zscores(samples: DataFrame) -> DataFrame:
    """Every sample with the mean and population deviation of its monitor's readings, and its distance in deviations."""
    typed = mx.with_metrics(samples.select("id", "monitor_id", "fetched_at", "system_info"), columns=[CPU]).drop("system_info")
    reading = F.col(CPU).cast("double")
    base = typed.groupBy("monitor_id").agg(F.avg(reading).alias("mean_cpu"), F.stddev_pop(reading).alias("stddev_cpu"),
                                           (F.min(CPU) < F.max(CPU)).alias("differs"))
    score = F.when(F.col("differs"), (reading - F.col("mean_cpu")) / F.col("stddev_cpu"))
    return typed.join(base, "monitor_id").select(
        "id", "monitor_id", "fetched_at", CPU, "mean_cpu", F.when(F.col("differs"), F.col("stddev_cpu")).when(
            F.col("mean_cpu").isNotNull(), 0.0).alias("stddev_cpu"), score.alias("zscore"))


def memory_exhaustion_forecast(samples: DataFrame, window_ms: int = FORECAST_WINDOW_MS,
                               low_free_bytes: int = mx.LOW_FREE_BYTES) -> DataFrame:
    """When each monitor's free memory will cross ``low_free_bytes``, from its recent linear trend.

    Uses the readings within ``window_ms`` before the monitor's latest
    reading; the least-squares line of free bytes over time gives the
    crossing time. ``forecast_at`` is NULL when the trend is not falling, and
    equals the latest time when free memory is already below the limit.
    """
    typed = mx.with_metrics(samples.filter(F.col("fetched_at").isNotNull())
                            .select("id", "monitor_id", "fetched_at", "system_info"),
                            columns=["memory_free_bytes"]).filter(F.col("memory_free_bytes").isNotNull())
    latest = typed.groupBy("monitor_id").agg(
        F.max_by(F.struct("fetched_at", "memory_free_bytes"), F.struct("fetched_at", "id")).alias("l"))
    recent = typed.join(latest, "monitor_id").filter(F.col("fetched_at") >= F.col("l.fetched_at") - F.lit(window_ms))
    y, x = F.col("memory_free_bytes").cast("double"), F.col("fetched_at").cast("double")
    fit = recent.groupBy("monitor_id").agg(
        F.count(F.lit(1)).alias("samples_used"), F.first("l.fetched_at").alias("latest_fetched_at"),
        F.first("l.memory_free_bytes").alias("latest_free_bytes"),
        F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_icpt"))
    crossing = (F.lit(float(low_free_bytes)) - F.col("_icpt")) / F.col("_slope")
    forecast = (F.when(F.col("latest_free_bytes") < F.lit(low_free_bytes), F.col("latest_fetched_at"))
                .when(F.col("_slope") < 0, F.greatest(crossing, F.col("latest_fetched_at").cast("double")).cast("bigint")))
    return fit.select("monitor_id", "samples_used", "latest_fetched_at", "latest_free_bytes",
                      (F.col("_slope") * F.lit(3_600_000.0)).alias("free_bytes_per_hour"),
                      forecast.alias("forecast_at"),
                      ((forecast - F.col("latest_fetched_at")) / F.lit(3_600_000.0)).alias("hours_to_limit"))


def monitor_profiles(samples: DataFrame) -> DataFrame:
    """Per monitor: mean CPU, mean committed share of installed memory, error share, sample count."""
    typed = mx.with_metrics(samples.select("monitor_id", "system_info"),
                            columns=[CPU, "committed_memory_bytes", "total_memory_bytes"])
    ratio = F.when(F.col("total_memory_bytes") > 0,
                   F.col("committed_memory_bytes").cast("double") / F.col("total_memory_bytes"))
    return typed.groupBy("monitor_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.coalesce(F.avg(F.col(CPU).cast("double")), F.lit(0.0)).alias("mean_cpu"),
        F.coalesce(F.avg(ratio), F.lit(0.0)).alias("mean_commit_ratio"),
        F.avg(mx.is_error_document(F.col("system_info")).cast("double")).alias("error_share"))


def monitor_clusters(samples: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group monitors with similar CPU, memory and error profiles (k-means on standardised features)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # Scaling and clustering pass over the profiles many times; the samples are parsed once.
    checkpoint_root(samples.sparkSession)
    prof = monitor_profiles(samples).checkpoint()
    feats = ["mean_cpu", "mean_commit_ratio", "error_share"]
    vec = VectorAssembler(inputCols=feats, outputCol="_raw").transform(prof)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select("monitor_id", "cluster", "samples", *feats)
