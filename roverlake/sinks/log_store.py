"""A growing store of navigation samples from raw logs.

``samples/stream=<name>/run_id=<run>`` holds one table per stream, partitioned
by run, and ``files`` one record per file taken in, with the samples it gave
per stream or the reason it was rejected.  Files are only ever added: first
their samples, then, as a single file that appears at once, their records.
Samples count only once their records are there, so a job that fails halfway
leaves nothing that readers see, and running it again stores no sample twice.
One job at a time may add to a store.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roverlake.operators.ordered import RunTable
from roverlake.session import scratch_label, scratch_path
from roverlake.sources.raw_logs import file_counts, read_samples, with_run_positions

FILES = "intake STRING, run_id STRING, log STRING, chunk_no BIGINT, stream STRING, n_samples BIGINT, reason STRING"
STORED = ("intake STRING, log STRING, chunk_no BIGINT, pos BIGINT, t_us BIGINT, x DOUBLE, y DOUBLE, z DOUBLE, "
          "position_type STRING, stream STRING, run_id STRING")
FILE = ["run_id", "log"]


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the store, empty before anything was added to it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored_files(spark: SparkSession, store: str) -> DataFrame:
    """Records of all files taken in."""
    return _table(spark, os.path.join(store, "files"), FILES)


def rejected_files(spark: SparkSession, store: str) -> DataFrame:
    """Files that could not be read, with the reason."""
    return stored_files(spark, store).where("reason IS NOT NULL").select(*FILE, "chunk_no", "reason")


def add_logs(files: DataFrame, store: str) -> None:
    """Take in the raw logs that the store does not know yet.  A file is known
    by its run and log, whatever it holds when it comes again."""
    spark, intake = files.sparkSession, scratch_label()
    known = RunTable.materialize(stored_files(spark, store).select(*FILE).distinct(), "known-files", key=FILE)
    new = known.attach(files, how="left_anti") if known.n_rows else files
    if not files.groupBy(*FILE).count().where("count > 1").isEmpty():
        new = new.dropDuplicates(FILE)
    samples = read_samples(new, scratch_path(spark, "log-samples")).withColumn("intake", F.lit(intake))
    columns = [column.split()[0] for column in STORED.split(", ")]
    (samples.where("stream IS NOT NULL").select(*columns).repartition("stream", *FILE)
     .write.mode("append").partitionBy("stream", "run_id").parquet(os.path.join(store, "samples")))
    records = file_counts(samples).withColumn("intake", F.lit(intake))
    if not records.isEmpty():
        (records.select(*[column.split()[0] for column in FILES.split(", ")]).coalesce(1)
         .write.mode("append").parquet(os.path.join(store, "files")))


def stored_samples(spark: SparkSession, store: str) -> DataFrame:
    """Samples of all files taken in, with their place in their file (``pos``)
    and in their run's whole stream (``seq``)."""
    samples = _table(spark, os.path.join(store, "samples"), STORED)
    return with_run_positions(samples, stored_files(spark, store), ("intake", *FILE, "stream"))
