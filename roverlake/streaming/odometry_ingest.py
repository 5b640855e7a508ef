"""Streaming ingest of odometry samples into a run-partitioned table.

New Parquet files of odometry samples appearing in a landing folder are
read as a stream with the declared schema and appended to a table
partitioned by ``run_id``.  The file source records which files it has
read and the file sink commits each micro-batch atomically, both in the
checkpoint, so a stopped query restarted on the same checkpoint resumes
where it left off without losing or repeating rows.  Late rows (with
earlier times) are kept as they are: this is an append of samples, not a
windowed aggregate, so no watermark drops anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roverlake.schemas import ODOMETRY
from roverlake.sinks.stream_tables import in_files

# Files taken per micro-batch, to bound the size of one commit.
FILES_PER_TRIGGER = 64


def start_odometry_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it processes every file
    present and then stops (a batch-like run that can be repeated)."""
    samples = (spark.readStream.schema(ODOMETRY)
               .option("maxFilesPerTrigger", FILES_PER_TRIGGER).parquet(landing))
    writer = (in_files(samples, "run_id").writeStream.format("parquet").outputMode("append")
              .partitionBy("run_id").option("path", table)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_once(spark: SparkSession, landing: str, table: str, checkpoint: str) -> None:
    """Run the ingest until the files present now are stored, then stop."""
    query = start_odometry_ingest(spark, landing, table, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stored_odometry_summary(spark: SparkSession, table: str) -> DataFrame:
    """Per run: rows stored and the largest seq stored.  Reading the sink
    folder goes through its commit log, so only committed files count."""
    stored = spark.read.schema(ODOMETRY).parquet(table)
    return stored.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.max("seq").alias("max_seq"))
