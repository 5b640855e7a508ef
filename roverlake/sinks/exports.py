"""Per-sample file exports: depth frames as TIFF, point clouds as PLY,
joint states and orientation samples as JSON.

Spark computes each file's name and payload values with built-in
expressions (chunk first times, winners among samples sharing a path,
stacked raster channels, NaN-free JSON text); Python tasks only pack the
bytes and write the files (see :mod:`roverlake.sinks.files`).  Files go to
``out_root/<path>``; rejected frames and the per-file report are stored as
Parquet beside them, under names starting with ``_``.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roverlake.codecs.ply import encode_ply
from roverlake.codecs.tiff import encode_tiff
from roverlake.functions import depth as DF
from roverlake.operators import depth as D
from roverlake.operators.chunks import with_export_paths
from roverlake.operators.samples import joint_record_map, orientation_nan_to_null
from roverlake.session import conf_override
from roverlake.sinks.files import store_report, write_rows

# Raster rows are large; hand them to Python a few at a time.
RASTER_BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}


def _winners(samples: DataFrame, table: str, eligible=None) -> DataFrame:
    return with_export_paths(samples, table, eligible).where(F.col("winner")).drop("winner")


def _raster_bytes(row: dict) -> bytes:
    v, h = int(row["vertical_size"]), int(row["horizontal_size"])
    values = np.asarray(row["values"], dtype="f8")
    return encode_tiff(values.reshape(v, h, -1), row["header"])


def export_depth_tiff(frames: DataFrame, out_root: str) -> DataFrame:
    """Write each valid frame with a finite distance as a V x H x 3 float64
    TIFF (depth, remission, column time) with its JSON header; the frame of
    the highest seq wins a shared path.  Invalid frames go to
    ``_rejects/depth_frames``.  Returns one row per written file."""
    D.rejected_frames(frames).write.mode("overwrite").parquet(
        os.path.join(out_root, "_rejects", "depth_frames"))
    valid = _winners(frames, "depth_frames", DF.shape_reason().isNull())
    payload = valid.select(
        "path", "run_id", F.col("time.microseconds").alias("t_us"), "vertical_size",
        "horizontal_size", "vertical_projection", "horizontal_projection",
        DF.n_infinite().cast("long").alias("n_inf"),
        DF.header_json().alias("header"), DF.stacked_channels().alias("values"))
    schema = ("path STRING, run_id STRING, t_us BIGINT, vertical_size INT, horizontal_size INT, "
              "vertical_projection STRING, horizontal_projection STRING, n_inf BIGINT")
    keep = [c.split()[0] for c in schema.split(", ")]

    def report(row, _n):
        return {k: row[k] for k in keep}

    with conf_override(frames.sparkSession, RASTER_BATCH):
        return store_report(write_rows(payload, out_root, _raster_bytes, schema, report),
                            os.path.join(out_root, "_report", "depth_frames"))


def export_depth_preview(frames: DataFrame, out_root: str) -> DataFrame:
    """Write one single-channel float64 TIFF per valid frame: infinities
    replaced by the frame's largest finite depth, then normalized.  Invalid
    frames go to ``_rejects/depth_preview``."""
    D.rejected_frames(frames).write.mode("overwrite").parquet(
        os.path.join(out_root, "_rejects", "depth_preview"))
    norm = _winners(frames, "depth_frames", DF.shape_reason().isNull()).withColumn(
        "values", D.preview_values())
    payload = norm.select("path", "run_id", F.col("time.microseconds").alias("t_us"),
                          "vertical_size", "horizontal_size", DF.header_json().alias("header"),
                          "values")
    schema = "path STRING, run_id STRING, t_us BIGINT"

    def report(row, _n):
        return {"path": row["path"], "run_id": row["run_id"], "t_us": row["t_us"]}

    def encode(row):
        values = np.asarray(row["values"], dtype="f8")
        return encode_tiff(values.reshape(int(row["vertical_size"]), int(row["horizontal_size"])),
                           row["header"])

    with conf_override(frames.sparkSession, RASTER_BATCH):
        return store_report(write_rows(payload, out_root, encode, schema, report),
                            os.path.join(out_root, "_report", "depth_preview"))


def export_cloud_ply(clouds: DataFrame, out_root: str) -> DataFrame:
    """Write each non-empty cloud as a PLY of float32 x, y, z; empty clouds
    are reported as skipped.  One row per path."""
    win = _winners(clouds, "point_clouds").select(
        "path", "run_id", F.col("time.microseconds").alias("t_us"),
        F.coalesce(F.size("points"), F.lit(0)).cast("long").alias("n_points"),
        F.flatten(F.transform("points", lambda p: F.array(
            *[F.get(p["data"], i).cast("float") for i in range(3)]))).alias("xyz"))
    skipped = win.where(F.col("n_points") == 0).select(
        "path", "run_id", "t_us", F.lit("skipped").alias("status"), "n_points")
    schema = "path STRING, run_id STRING, t_us BIGINT, status STRING, n_points BIGINT"

    def encode(row):
        return encode_ply(np.asarray(row["xyz"], dtype="f4").reshape(-1, 3))

    def report(row, _n):
        return {"path": row["path"], "run_id": row["run_id"], "t_us": row["t_us"],
                "status": "written", "n_points": row["n_points"]}

    with conf_override(clouds.sparkSession, RASTER_BATCH):
        written = write_rows(win.where(F.col("n_points") > 0), out_root, encode, schema, report)
        return store_report(written.unionByName(skipped),
                            os.path.join(out_root, "_report", "point_clouds"))


def _text_bytes(row: dict) -> bytes:
    return row["text"].encode("utf-8")


def export_joint_json(joints: DataFrame, out_root: str) -> DataFrame:
    """Write each joint-state sample as a JSON object keyed by joint name
    (NaN as null); the highest seq, then the larger log, wins a shared
    path.  Returns one row per written path and joint."""
    win = _winners(joints, "joint_states").withColumn("joints", joint_record_map(joints))
    payload = win.select("path", F.to_json("joints", {"ignoreNullFields": "false"}).alias("text"))
    store_report(
        write_rows(payload, out_root, _text_bytes, "path STRING, n_bytes BIGINT",
                   lambda row, n: {"path": row["path"], "n_bytes": n}),
        os.path.join(out_root, "_report", "joint_states"))
    # Every winner has been written (a failed write fails the job).
    return win.select("path", F.explode("joints").alias("joint", "s")) \
        .select("path", "joint", "s.position", "s.speed", "s.effort")


def export_orientation_json(orientations: DataFrame, out_root: str) -> DataFrame:
    """Write each orientation sample whole as JSON with NaN as null at any
    depth (lists included); nulls are kept as fields.  One row per path."""
    fixed = orientation_nan_to_null(orientations)
    win = _winners(fixed, "orientations")
    payload = win.select("path", F.to_json(F.struct("time", "orientation", "position"),
                                           {"ignoreNullFields": "false"}).alias("text"))
    store_report(
        write_rows(payload, out_root, _text_bytes, "path STRING, n_bytes BIGINT",
                   lambda row, n: {"path": row["path"], "n_bytes": n}),
        os.path.join(out_root, "_report", "orientations"))
    # Every winner has been written (a failed write fails the job).
    return win.select("path", F.col("time.microseconds").alias("t_us"),
                      F.col("orientation.re").alias("re"), F.col("orientation.im").alias("im"),
                      F.col("position.data").alias("position"))
