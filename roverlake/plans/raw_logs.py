"""Jobs over the raw sample logs of a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roverlake.session import scratch_path
from roverlake.sinks.log_parts import PART_SAMPLES, write_log_parts
from roverlake.sinks.log_store import add_logs, stored_samples
from roverlake.sources.raw_logs import file_fields, log_fields
from roverlake.tables import TableSet


def logs_to_stream_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Turn raw logs into one table per navigation stream, partitioned by run,
    in a log store, which also lists rejected files with their reason.  A rerun
    with the same ``store`` adds only new files.  Returns the stored samples,
    numbered through each run's chunk files."""
    store = store or scratch_path(spark, "log-store")
    add_logs(TableSet(spark, root).sample_logs, store)
    return stored_samples(spark, store).select("run_id", "stream", "seq", "t_us", "x", "y", "z", "position_type")


def split_logs(spark: SparkSession, root: str, out_dir: str | None = None, part_samples: int = PART_SAMPLES) -> DataFrame:
    """Cut raw logs into log files of one stream and ``part_samples`` samples
    each, in the new folder ``out_dir``, beside a list of rejected files."""
    return write_log_parts(TableSet(spark, root).sample_logs, out_dir or scratch_path(spark, "log-parts"), part_samples)


def log_field_inventory(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every field found in the raw logs, with its types, counts and range.
    The new folder ``out_dir`` holds the counts of every file (``by_file``) and
    the rejected files with their reason (``rejected``)."""
    out = out_dir or scratch_path(spark, "log-fields")
    by_file = file_fields(TableSet(spark, root).sample_logs, os.path.join(out, "by_file"))
    by_file.where("reason IS NOT NULL").select("run_id", "log", "chunk_no", "reason").write.parquet(os.path.join(out, "rejected"))
    return log_fields(by_file)
