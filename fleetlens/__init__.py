"""fleetlens: Spark jobs for device-monitoring data.

The package turns raw collector replies into a time series of host samples,
answers fleet analytics over that series (memory pressure, CPU spikes,
rollups, percentiles), and keeps the inventory tables (credentials,
discovery profiles, monitors) valid and up to date with bulk operations.

Every operator is a function from DataFrames to DataFrames built from
Spark's own expressions, so Catalyst can prune columns, push filters into
the Parquet scans and plan the shuffles.
"""

__all__ = ["schemas", "session"]
