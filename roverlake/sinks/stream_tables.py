"""Storing stream tables for reuse, one Parquet table per stream,
partitioned by run.

A rerun replaces only the partitions (runs) it writes, through dynamic
partition overwrite, so rewriting a run never duplicates its rows and
leaves other runs alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ROWS_PER_FILE = 1 << 20


def in_files(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out for a write partitioned by ``keys``: few files per
    folder, and no large run in one task only."""
    return rows.repartition(*keys, F.expr(f"seq div {ROWS_PER_FILE}"))


def write_stream_table(stream: DataFrame, root: str, name: str) -> str:
    path = os.path.join(root, name)
    (in_files(stream, "run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))
    return path


def stored_summary(stored: DataFrame, name: str) -> DataFrame:
    return stored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("t_us").alias("min_t_us"),
        F.max("t_us").alias("max_t_us")).select(
        F.lit(name).alias("stream"), "run_id", "n_rows", "min_t_us", "max_t_us")
