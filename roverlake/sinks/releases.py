"""Releases of exported sensor files: complete, or not there at all.

Every release has a folder of its own.  Once all of its files and its manifest
are written, one more file names it as the current release; that file appears at
once.  A job that fails before leaves readers with the release they had.  Files
of earlier releases are no longer part of the dataset; their folders are left
to the storage's retention policy.
"""

from __future__ import annotations

import hashlib
import os
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roverlake.operators.chunks import EXPORT_NAMES
from roverlake.session import conf_int, scratch_label
from roverlake.sinks.files import file_store

RELEASES = "release STRING, published_us BIGINT"
MANIFEST = "path STRING, stream STRING, run_id STRING, t_us BIGINT, n_bytes BIGINT, sha256 STRING"


def written_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every exported file of a folder, as it lies there: path, table, run and
    time by its name, size and SHA-256 digest.

    The stored reports of the exports name the files, and tasks read them; the
    folder itself is never listed, which would bring every name to one place.
    """
    paths = None
    for table, (prefix, extension) in EXPORT_NAMES.items():
        report = spark.read.parquet(os.path.join(folder, "_report", table))
        name = F.substring_index("path", "/", -1)
        time_part = F.substring(name, F.lit(len(prefix) + 1), F.length(name) - len(prefix + extension))
        mine = (report.where("status = 'written'") if "status" in report.columns else report).select(
            "path", F.lit(table).alias("stream"), F.substring_index("path", "/", 1).alias("run_id"), time_part.cast("long").alias("t_us"))
        paths = mine if paths is None else paths.unionAll(mine)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_store(folder)
        for batch in batches:
            sizes, digests = [], []
            for path in batch.column(0).to_pylist():
                size, digest = 0, hashlib.sha256()
                with store.open_input_stream(f"{base}/{path}") as file:
                    while block := file.read(1 << 20):
                        size += len(block)
                        digest.update(block)
                sizes.append(size)
                digests.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                                             [column.split()[0] for column in MANIFEST.split(", ")])

    # Dealt out by number: a path is short, but the file behind it is not.
    dealt = paths.repartition(conf_int(spark, "spark.sql.shuffle.partitions", 200), "path").distinct()
    return dealt.mapInArrow(read, MANIFEST)


def publish(spark: SparkSession, dataset: str, export: Callable[[str], None]) -> DataFrame:
    """Let ``export`` write files into the folder it is given, then make them
    the current release of ``dataset``.  Returns the manifest."""
    release = scratch_label()
    folder = os.path.join(dataset, release)
    export(folder)
    written_files(spark, folder).write.parquet(os.path.join(folder, "_manifest"))
    row = spark.createDataFrame([(release, time.time_ns() // 1000)], RELEASES)
    row.coalesce(1).write.mode("append").parquet(os.path.join(dataset, "_releases"))
    return current_release(spark, dataset)


def current_release(spark: SparkSession, dataset: str) -> DataFrame:
    """The manifest of the latest complete release; its files lie in the
    dataset's folder ``release``."""
    latest = spark.read.schema(RELEASES).parquet(os.path.join(dataset, "_releases")).orderBy(F.desc("published_us")).first()
    manifest = spark.read.schema(MANIFEST).parquet(os.path.join(dataset, latest.release, "_manifest"))
    return manifest.withColumn("release", F.lit(latest.release))
