"""Raw logs cut into small ones of a single stream.

A long recording may fill one large file, or many with several streams each.
Parts hold a fixed number of samples of one stream of a run, counted through
all its files, so later jobs read only the stream they need, in parallel.
Samples are copied byte by byte.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roverlake.codecs.log_file import write_log
from roverlake.session import conf_override, scratch_path
from roverlake.sinks.files import store_report, write_rows
from roverlake.sources.raw_logs import file_counts, read_samples, with_run_positions
from roverlake.sources.sample_logs import SUFFIX

PART_SAMPLES = 2000

# A part may hold thousands of rasters; hand parts to Python one at a time.
PART_BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
REPORT = "run_id STRING, stream STRING, part BIGINT, n_samples BIGINT, first_us BIGINT, last_us BIGINT"


def write_log_parts(files: DataFrame, out: str, part_samples: int = PART_SAMPLES) -> DataFrame:
    """Write every stream of every run in parts, as logs named
    ``<run>/<stream>.<part>.log.msgpack`` in the new folder ``out``.

    Rejected files go to ``_rejects``, the returned report (one row per part)
    to ``_report``.  A stream without samples has no part.
    """
    samples = read_samples(files, scratch_path(files.sparkSession, "raw-samples"), streams=None, raw=True)
    samples.where("reason IS NOT NULL").select("run_id", "log", "chunk_no", "reason").write.parquet(os.path.join(out, "_rejects"))
    placed = with_run_positions(samples, file_counts(samples))
    parts = (placed.groupBy("run_id", "stream", F.expr(f"seq div {int(part_samples)}").alias("part"))
             .agg(F.array_sort(F.collect_list(F.struct("seq", "t_us", "sample"))).alias("rows"))
             .select("run_id", "stream", "part", F.col("rows.t_us").cast("array<string>").alias("times"), F.col("rows.sample").alias("samples"),
                     F.concat("run_id", F.lit("/"), F.url_encode("stream"), F.lit("."), "part", F.lit(".log" + SUFFIX)).alias("path")))

    def encode(row: dict) -> bytes:
        return write_log(row["stream"], list(row["samples"]), _times(row))

    def report(row: dict, _: int) -> dict:
        times = _times(row)
        return {"run_id": row["run_id"], "stream": row["stream"], "part": row["part"], "n_samples": len(times),
                "first_us": times[0], "last_us": times[-1]}

    with conf_override(files.sparkSession, PART_BATCH):
        return store_report(write_rows(parts, out, encode, REPORT, report), os.path.join(out, "_report"))


def _times(row: dict) -> list[int | None]:
    """Times of a part.  They come as text, as pandas would turn whole numbers
    beside a missing one into floats."""
    return [None if t is None else int(t) for t in row["times"]]
