"""Streaming form of incremental ingest: as rows of the raw log listing
arrive, emit each (run, log, stream) input that has no conversion output,
once.

Listing rows are read as a stream of Parquet files; each micro-batch is
anti-joined with the conversion table (as it was when the query started),
and repeated inputs are dropped with streaming
de-duplication, whose state (one key per pending input) lives in the
checkpoint.  The file sink commits atomically, so restarts neither lose
nor repeat an input, and only listing files not yet read are processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roverlake.schemas import LOG_FILES
from roverlake.sources.log_listing import TRIPLE


def start_pending_logs(spark: SparkSession, listing_landing: str, converted: DataFrame,
                       out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    listing = spark.readStream.schema(LOG_FILES).parquet(listing_landing)
    done = converted.select(*TRIPLE).dropDuplicates()
    pending = (listing.select(*TRIPLE)
               .join(done, list(TRIPLE), "left_anti")
               .dropDuplicates(list(TRIPLE)))
    writer = (pending.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="10 seconds")
    return writer.start()


def pending_once(spark: SparkSession, listing_landing: str, converted: DataFrame, out: str,
                 checkpoint: str) -> None:
    query = start_pending_logs(spark, listing_landing, converted, out, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def emitted_pending(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*TRIPLE)
