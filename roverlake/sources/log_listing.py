"""The raw log listing: which (run, log file, stream) inputs exist, which a
manifest asks for, and which have no conversion output yet.

The listing has one row per (run, log file, stream) found, sometimes
repeated; ``converted`` records finished conversions.  Both tables have far
more rows than runs, so the set difference is a shuffle join on the full
(run, log, stream) key, which spreads a busy run over many tasks.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roverlake.schemas import CONVERTED
from roverlake.sinks.stream_tables import in_files

TRIPLE = ("run_id", "log", "stream")

# Log files and streams a drive-KPI conversion reads, by log base name.
DEFAULT_MANIFEST = {
    "coyote3_odometry": ["coyote3_odometry.odometry_samples",
                         "coyote3_odometry.odometry_delta_samples"],
    "coyote3_imu": ["coyote3_imu.gps_solution"],
    "coyote3_geodesic2cart": ["coyote3_geodesic2cart.local_cartesian_position_out"],
    "coyote3_guidance_rappel": ["coyote3_guidance_rappel.winch_commands"],
}


def manifest_table(spark: SparkSession, manifest: dict[str, list[str]]) -> DataFrame:
    """A manifest (log base name -> stream names) as a small table."""
    rows = [(base, stream) for base, streams in manifest.items() for stream in streams]
    return spark.createDataFrame(rows, "log_base STRING, stream STRING")


def ingest_manifest(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Distinct listed (run, log, stream) inputs named by the manifest: the
    log's name up to its first '.' is a manifest key and the stream is
    listed under it.  ``chunk_no`` is the smallest listed for the triple."""
    base = F.substring_index(F.col("log"), ".", 1)
    # The manifest is a parameter of a few entries: broadcast it.
    matched = listing.withColumn("log_base", base).join(
        F.broadcast(manifest), ["log_base", "stream"], "left_semi")
    return matched.groupBy(*TRIPLE).agg(F.min("chunk_no").alias("chunk_no"))


def listed_inputs(listing: DataFrame) -> DataFrame:
    """One row per listed triple; chunk_no and n_samples of its most
    recently modified listing row."""
    latest = F.max_by(F.struct("chunk_no", "n_samples"), F.struct("modified_us", "chunk_no",
                                                                   "n_samples"))
    return listing.groupBy(*TRIPLE).agg(latest.alias("l")) \
        .select(*TRIPLE, "l.chunk_no", "l.n_samples")


def pending_inputs(listing: DataFrame, converted: DataFrame) -> DataFrame:
    """Listed triples without any conversion output (no staleness check)."""
    # Repeated conversions of one input are collapsed first (map-side), so
    # an input converted many times does not load one join task.
    done = converted.select(*TRIPLE).distinct()
    return listed_inputs(listing).join(done, list(TRIPLE), "left_anti")


# Stream tables that hold the samples of each known stream.  The nested
# sensor tables keep the chunk file (``log``) of every sample; the flat
# bundle tables hold a run's whole stream.
STREAM_TABLES = {
    "coyote3_odometry.odometry_samples": "odometry",
    "coyote3_odometry.odometry_delta_samples": "odometry_delta",
    "coyote3_imu.gps_solution": "gps_solution",
    "coyote3_geodesic2cart.local_cartesian_position_out": "gps_position",
    "velodyne.laser_scans": "depth_frames",
    "depth_map_converter.pointcloud": "point_clouds",
    "hbridge_reader.status_samples": "joint_states",
    "xsens.orientation_samples": "orientations",
}


def stream_table_map(spark: SparkSession) -> DataFrame:
    """The stream-to-table map as a small table."""
    return spark.createDataFrame(sorted(STREAM_TABLES.items()), "stream STRING, table STRING")


def sample_ranges(listing: DataFrame) -> DataFrame:
    """Where each log's samples lie in its run's stream: positions ``first``
    up to ``until`` (exclusive), from the listed counts of the logs before it
    in chunk order.  The last log also holds what the listing did not count."""
    order = Window.partitionBy("run_id", "stream").orderBy("chunk_no", "log")
    before = F.coalesce(F.sum("n_samples").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (listed_inputs(listing).withColumn("first", before)
            .withColumn("until", F.coalesce(F.lead("first").over(order), F.lit((1 << 63) - 1)))
            .select(*TRIPLE, "first", "until"))


def convert_pending(pending: DataFrame, listing: DataFrame, tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Store the samples of every pending input under ``out_root/<table>``,
    one partition per run and log; returns the rows written per input.

    Sensor tables name the log of each sample.  In a flat stream table a log's
    samples are found by position (:func:`sample_ranges`).  A log's partition
    is replaced as a whole, so a retry adds nothing; rows that an earlier
    conversion stored under another log (the last one listed then) stay there.
    """
    spark = pending.sparkSession
    small = pending.count() <= MAX_BROADCAST_KEYS
    ranges = pending.select(*TRIPLE).join(sample_ranges(listing), list(TRIPLE))
    written = spark.createDataFrame([], "run_id STRING, log STRING, stream STRING, n_rows BIGINT")
    for stream, table in sorted(STREAM_TABLES.items()):
        if table not in tables:
            continue
        rows, path = tables[table], f"{out_root}/{table}"
        keys = ranges.where(F.col("stream") == stream).drop("stream")
        side = F.broadcast(keys) if small else keys
        if "log" in rows.columns:
            found = rows.join(side.drop("first", "until"), ["run_id", "log"], "left_semi")
            schema = rows.schema
        else:
            found = rows.join(side, "run_id").where("seq >= first AND seq < until").drop("first", "until")
            schema = found.schema
            # An empty write makes the table on first use.
            spark.createDataFrame([], schema).write.mode("append").partitionBy("run_id", "log").parquet(path)
            earlier = spark.read.schema(schema).parquet(path).select("run_id", "seq", F.col("log").alias("stored_log"))
            found = found.join(earlier, (found["run_id"] == earlier["run_id"]) & (found["seq"] == earlier["seq"])
                               & (found["log"] != earlier["stored_log"]), "left_anti")
        (in_files(found, "run_id", "log").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id", "log").parquet(path))
        stored = spark.read.schema(schema).parquet(path).join(side.select("run_id", "log"), ["run_id", "log"], "left_semi")
        written = written.unionByName(stored.groupBy("run_id", "log").agg(F.count("*").alias("n_rows")).withColumn("stream", F.lit(stream)))
    return written


# Largest pending-key list that is broadcast to the sample tables.
MAX_BROADCAST_KEYS = 200_000


def conversion_records(spark: SparkSession, converted_path: str) -> DataFrame:
    """The conversion records stored at ``converted_path``; the table is
    created empty on first use, so a first run reads no records."""
    spark.createDataFrame([], CONVERTED).write.mode("append").parquet(converted_path)
    return spark.read.schema(CONVERTED).parquet(converted_path)


def record_conversions(pending: DataFrame, written: DataFrame, converted_path: str, without_path: str) -> None:
    """Append a conversion record for every pending input, with the rows
    really written, so that a rerun finds nothing pending.  Inputs that had no
    samples are recorded with 0 rows and named with a reason."""
    now_us = int(time.time() * 1_000_000)
    told = pending.select(*TRIPLE).join(written, list(TRIPLE), "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
    reason = F.when(F.col("stream").isin(*STREAM_TABLES), "no_samples").otherwise("no_table")
    told.where("n_rows = 0").select(*TRIPLE, reason.alias("reason")).write.mode("append").parquet(without_path)
    told.select(*TRIPLE, F.lit(now_us).cast("long").alias("converted_us"), "n_rows").write.mode("append").parquet(converted_path)
