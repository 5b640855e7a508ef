"""Raw sample logs taken in as they arrive.

New rows of a landing table, each a whole log file, are added to a log store
batch by batch.  Spark's checkpoint tells which rows were read; the store knows
which files it holds.  So a batch that runs again after a crash, or a file that
is sent again, adds nothing, and files may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roverlake.schemas import SAMPLE_LOGS
from roverlake.sinks.log_store import add_logs

FILES_PER_TRIGGER = 64


def start_log_ingest(spark: SparkSession, landing: str, store: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start taking in logs; with ``available_now`` the query stops once all
    that has arrived is stored."""

    def add(batch: DataFrame, _: int) -> None:
        add_logs(batch, store)

    arriving = spark.readStream.schema(SAMPLE_LOGS).option("maxFilesPerTrigger", FILES_PER_TRIGGER).parquet(landing)
    writer = arriving.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
