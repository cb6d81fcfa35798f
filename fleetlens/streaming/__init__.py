"""Structured Streaming versions of the sample analytics and reply ingest.

Sources are folders of Parquet files read with declared schemas. Every query
keeps its progress in a checkpoint; sinks are either Spark's file sink
(exactly-once through its commit log) or ``foreachBatch`` writers that put
each micro-batch in its own ``batch=<id>`` folder in overwrite mode, so a
replayed micro-batch replaces its own output instead of adding to it.
"""
