"""Fleet analytics over stored samples.

Inputs are ``systemdata``-shaped DataFrames (id, monitor_id, system_info,
fetched_at). Documents are parsed before any shuffle so that exchanges carry
compact typed columns, not JSON text. Per-monitor sequences go through
:func:`fleetlens.operators.sequence.ordered_scan`, which stays balanced when
one monitor holds a large share of the samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import keys as keyfn
from fleetlens.functions import metrics as mx
from fleetlens.functions.timefmt import utc_day, utc_text
from fleetlens.operators.sequence import POSITION, SAMPLE_ORDER, ordered_scan, sample_segment

CPU = "current_cpu_usage"
DEC = mx.PERCENT


def metrics_of(samples: DataFrame, columns: list[str]) -> DataFrame:
    """``id, monitor_id, fetched_at`` and the typed metrics ``columns`` of samples.

    A table that stores the typed metrics is read as it is; documents are parsed.
    """
    names = ["id", "monitor_id", "fetched_at"]
    if set(columns) <= set(samples.columns):
        return samples.select(*names, *columns)
    return mx.with_metrics(samples.select(*names, "system_info"), columns=columns).drop("system_info")


def extract_metrics(samples: DataFrame) -> DataFrame:
    """The fourteen typed metrics of every sample, one row per sample."""
    base = samples.select("id", "monitor_id", "fetched_at", "system_info")
    return mx.with_metrics(base).select("id", "monitor_id", "fetched_at", *mx.METRIC_OUTPUT)


def memory_pressure(samples: DataFrame, max_free_bytes: int = mx.LOW_FREE_BYTES) -> DataFrame:
    """Samples with under ``max_free_bytes`` free and over 90% of installed memory committed."""
    cols = ["system_name", "memory_free_bytes", "committed_memory_bytes", "total_memory_bytes"]
    typed = metrics_of(samples, cols)
    cond = mx.memory_pressure_condition(F.col("memory_free_bytes"), F.col("committed_memory_bytes"),
                                        F.col("total_memory_bytes"), max_free_bytes)
    return typed.filter(cond).select("id", "monitor_id", *cols, "fetched_at")


def cpu_sequence(samples: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed samples with ``prev_current_cpu_usage``: the preceding reading of the same monitor.

    All rows take part, error documents included (their NULL reading resets
    the baseline). Order within a monitor: fetched_at ascending, nulls last,
    then id.
    """
    wanted = list(dict.fromkeys([CPU] + (columns or [])))
    return ordered_scan(metrics_of(samples, wanted), "monitor_id", SAMPLE_ORDER, sample_segment(), lag_columns=[CPU])


def cpu_deltas(samples: DataFrame) -> DataFrame:
    """Every sample with its monitor's previous CPU reading and the change from it."""
    seq = cpu_sequence(samples)
    return seq.select(
        "id", "monitor_id", "fetched_at", CPU,
        F.col(f"prev_{CPU}").alias("previous_cpu_usage"),
        (F.col(CPU) - F.col(f"prev_{CPU}")).cast(DEC).alias("cpu_change"))


def _rise() -> F.Column:
    return F.col(CPU) - F.coalesce(F.col(f"prev_{CPU}"), F.lit(0).cast(DEC))


SPIKE_COLUMNS = ["id", "monitor_id", "system_name", "cpu_type", "current_cpu_usage", "user_cpu_usage",
                 "previous_cpu_usage", "running_threads", "tcp_connections", "processor_queue_length",
                 "context_switches_per_sec", "disk_free_percent", "disk_used_percent",
                 "memory_free_bytes", "memory_used_bytes", "fetched_at"]


def cpu_spikes(samples: DataFrame, threshold: int = mx.SPIKE_POINTS) -> DataFrame:
    """Samples whose CPU rose more than ``threshold`` points over the previous one, newest first.

    A missing previous reading counts as 0; the comparison is exact decimal.
    """
    wanted = [c for c in SPIKE_COLUMNS if c in mx.METRIC_COLUMNS]
    seq = cpu_sequence(samples, wanted)
    spikes = seq.filter(F.col(CPU).isNotNull() & (_rise() > F.lit(threshold)))
    out = spikes.withColumn("previous_cpu_usage", F.col(f"prev_{CPU}")).select(*SPIKE_COLUMNS)
    return out.orderBy(F.col("fetched_at").desc_nulls_first(), F.col("id").desc())


def spike_counts_by_monitor(samples: DataFrame, threshold: int = mx.SPIKE_POINTS) -> DataFrame:
    """Number of CPU spikes and the largest rise per monitor and UTC day."""
    seq = cpu_sequence(samples)
    spikes = seq.filter(F.col(CPU).isNotNull() & F.col("fetched_at").isNotNull()
                        & (_rise() > F.lit(threshold)))
    return (spikes.groupBy("monitor_id", utc_day(F.col("fetched_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("spikes"), F.max(_rise().cast(DEC)).alias("max_rise")))


TOP_COLUMNS = ["system_name", CPU, "previous_cpu_usage", "cpu_spike", "fetched_at"]


def cpu_changes(samples: DataFrame) -> DataFrame:
    """The CPU change of each sample whose document has the key SystemCPUPercent, from the one before of the same kind.

    A null reading counts as 0, and so does a missing one before the first.
    """
    if "has_cpu" in samples.columns:
        base = samples.where("has_cpu")
    else:
        base = samples.where(mx.has_key(F.col("system_info"), "SystemCPUPercent"))
    typed = metrics_of(base, ["system_name", CPU]).withColumn(CPU, F.coalesce(F.col(CPU), F.lit(0).cast(DEC)))
    seq = ordered_scan(typed, "monitor_id", SAMPLE_ORDER, sample_segment(), lag_columns=[CPU])
    prev = F.coalesce(F.col(f"prev_{CPU}"), F.lit(0).cast(DEC))
    return seq.select("id", "system_name", CPU, prev.alias("previous_cpu_usage"),
                      (F.col(CPU) - prev).cast(DEC).alias("cpu_spike"), "fetched_at")


def largest_changes(changes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest changes; ties go to the higher id."""
    return changes.orderBy(F.col("cpu_spike").desc(), F.col("id").desc()).limit(k)


def top_cpu_spikes(samples: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest CPU changes between consecutive readings over the whole fleet.

    Falls count too, so a change may be negative. Spark plans the sort-and-limit as a
    per-partition top-k followed by a merge of ``k`` rows per partition.
    """
    return largest_changes(cpu_changes(samples), k).select(TOP_COLUMNS)


def memory_pressure_episodes(samples: DataFrame) -> DataFrame:
    """Runs of consecutive memory-pressure samples per monitor.

    Any sample that is not under pressure (error documents included) ends a
    run. Within a run, position minus the running count of pressure samples
    is constant, which gives each run a key without moving a run's rows
    together before the (partially aggregated) group-by.
    """
    cols = ["memory_free_bytes", "committed_memory_bytes", "total_memory_bytes"]
    typed = mx.with_metrics(samples.select("id", "monitor_id", "fetched_at", "system_info"), columns=cols)
    flagged = typed.select(
        "id", "monitor_id", "fetched_at",
        F.coalesce(mx.memory_pressure_condition(F.col(cols[0]), F.col(cols[1]), F.col(cols[2])),
                   F.lit(False)).alias("pressure"))
    seq = ordered_scan(flagged, "monitor_id", SAMPLE_ORDER, sample_segment(), count_flags=["pressure"])
    runs = seq.filter("pressure").withColumn("_run", F.col(POSITION) - F.col("cum_pressure"))
    return (runs.groupBy("monitor_id", "_run")
            .agg(F.min_by("id", POSITION).alias("first_id"), F.max_by("id", POSITION).alias("last_id"),
                 F.count(F.lit(1)).alias("samples"),
                 F.min_by("fetched_at", POSITION).alias("start_fetched_at"),
                 F.max_by("fetched_at", POSITION).alias("end_fetched_at"))
            .drop("_run"))


def history_requests(api_calls: DataFrame) -> DataFrame:
    """Distinct monitor ids asked for in valid history calls."""
    calls = api_calls.filter((F.col("resource") == "monitor") & (F.col("action") == "history"))
    return (calls.select(keyfn.key_value(F.col("path_key")).alias("monitor_id"))
            .filter(F.col("monitor_id").isNotNull()).distinct())


def with_fetched_at_text(doc: F.Column, fetched_at: F.Column) -> F.Column:
    """The JSON object ``doc`` with top-level key fetched_at set to the formatted time.

    A fetched_at that the document already holds is taken out; if the document
    repeats keys further inside it stays, and the one set here, the last, wins. A
    NULL time is written as JSON null.
    """
    without = F.to_json(F.map_filter(F.from_json(doc, "map<string,variant>"), lambda key, _: key != "fetched_at"))
    doc = F.coalesce(F.when(F.array_contains(F.json_object_keys(doc), "fetched_at"), without), doc)
    value = F.when(fetched_at.isNull(), F.lit("null")).otherwise(
        F.concat(F.lit('"'), utc_text(fetched_at), F.lit('"')))
    member = F.concat(F.lit('"fetched_at":'), value)
    empty = F.coalesce(F.size(F.json_object_keys(doc)) == 0, F.lit(False))
    body = F.regexp_replace(doc, r"\}\s*\z", "")
    return F.when(empty, F.concat(F.lit("{"), member, F.lit("}"))) \
        .otherwise(F.concat(body, F.lit(","), member, F.lit("}")))


def monitor_history(samples: DataFrame, monitor_ids: DataFrame) -> DataFrame:
    """Every stored document of the requested monitors, with fetched_at set as text.

    ``monitor_ids`` has one column ``monitor_id``; it is deduplicated and
    applied as a semi join, so its size only bounds the output, not a
    broadcast.
    """
    wanted = monitor_ids.select("monitor_id").distinct()
    rows = samples.join(wanted, "monitor_id", "left_semi")
    out = rows.select("monitor_id", "id", "fetched_at",
                      with_fetched_at_text(F.col("system_info"), F.col("fetched_at")).alias("system_info"))
    return out.orderBy(F.col("monitor_id"), F.col("fetched_at").asc_nulls_last(), F.col("id"))


def monitor_latest_sample(samples: DataFrame) -> DataFrame:
    """The newest sample (largest fetched_at, then largest id) of every monitor.

    Documents are parsed first, so the group-by, which aggregates partially on
    each task, carries a few typed values instead of text.
    """
    timed = samples.filter(F.col("fetched_at").isNotNull()).select("id", "monitor_id", "fetched_at", "system_info")
    typed = mx.with_metrics(timed, columns=[CPU, "memory_free_bytes"]).withColumn(
        "is_error", mx.lacks_all_metrics(F.col("system_info")))
    newest = F.max_by(F.struct("id", "fetched_at", "is_error", CPU, "memory_free_bytes"), F.struct("fetched_at", "id"))
    return typed.groupBy("monitor_id").agg(newest.alias("s")).select("monitor_id", "s.*")


def last_sample_times(samples: DataFrame) -> DataFrame:
    """Largest non-null fetched_at per monitor."""
    return samples.groupBy("monitor_id").agg(F.max("fetched_at").alias("last_fetched_at"))


def stale_monitors(monitors: DataFrame, samples: DataFrame, threshold_ms: int = 3_600_000) -> DataFrame:
    """Active monitors with no sample within ``threshold_ms`` before the newest sample overall."""
    as_of = samples.agg(F.max("fetched_at")).scalar()
    active = monitors.filter(F.col("is_active")).select("monitor_id")
    last = active.join(last_sample_times(samples), "monitor_id", "left").withColumn("_as_of", as_of)
    listed = last.filter(F.col("last_fetched_at").isNull()
                         | (F.col("last_fetched_at") < F.col("_as_of") - F.lit(threshold_ms)))
    return listed.select("monitor_id", "last_fetched_at",
                         (F.col("_as_of") - F.col("last_fetched_at")).alias("silent_ms"))


def poll_error_rate(samples: DataFrame) -> DataFrame:
    """Share of samples that are collector error documents, per monitor and UTC day."""
    timed = samples.filter(F.col("fetched_at").isNotNull()).select(
        "monitor_id", utc_day(F.col("fetched_at")).alias("day"),
        mx.is_error_document(F.col("system_info")).cast("long").alias("err"))
    agg = timed.groupBy("monitor_id", "day").agg(F.count(F.lit(1)).alias("samples"),
                                                 F.sum("err").alias("error_samples"))
    return agg.withColumn("error_rate", F.col("error_samples") / F.col("samples"))


def orphan_samples(samples: DataFrame, monitors: DataFrame) -> DataFrame:
    """Samples whose monitor is not in the monitor table, summarised per unknown monitor id."""
    orphans = samples.select("monitor_id", "fetched_at").join(
        monitors.select("monitor_id"), "monitor_id", "left_anti")
    return orphans.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("samples"),
                                             F.min("fetched_at").alias("first_fetched_at"),
                                             F.max("fetched_at").alias("last_fetched_at"))


def duplicate_samples(samples: DataFrame) -> DataFrame:
    """Groups of samples equal in monitor, fetch time and document (as a JSON value).

    Documents are compared through a canonical JSON form (sorted keys,
    normalised numbers); the group key is a 256-bit digest of it so the
    shuffle carries 32 bytes instead of the document.
    """
    from fleetlens.functions.jsonfields import canonical_json
    keyed = samples.select("id", "monitor_id", "fetched_at",
                           F.sha2(canonical_json(F.col("system_info")), 256).alias("_doc"))
    groups = keyed.groupBy("monitor_id", "fetched_at", "_doc").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
    return groups.filter(F.col("copies") >= 2).drop("_doc")
