"""Jobs: each reads the stored tables from a folder and runs one operator.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds one Parquet
dataset per table (``systemdata.parquet``, ``replies.parquet`` ...), and
returns the result DataFrame. Jobs that write outputs place them under the
session's shared checkpoint folder and return a DataFrame read back from
what they wrote.
"""
