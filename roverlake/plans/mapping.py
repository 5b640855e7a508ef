"""Mapping jobs: samples taken together, and maps of what was seen and driven."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roverlake.operators import mapping as M
from roverlake.session import scratch_path
from roverlake.tables import TableSet

LEFT_OUT = "_left_out"


def sensor_sync(spark: SparkSession, root: str) -> DataFrame:
    """For every depth frame, the odometry, orientation, joint-state and
    point-cloud samples taken closest in time, as input for mapping."""
    t = TableSet(spark, root)
    return M.sensor_sync(t.depth_frames, t.odometry, t.orientations, t.joint_states, t.point_clouds)


def cloud_map(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each run's point clouds as one map of 0.5 m cubes.  Clouds without a
    position or attitude are listed in ``_left_out`` in the new folder ``out_dir``."""
    t = TableSet(spark, root)
    poses = M.cloud_poses(t.point_clouds, t.odometry, t.orientations)
    missing = F.concat_ws(", ", *(F.when(F.col(name).isNull(), f"no {name}") for name in ("position", "attitude")))
    left_out = poses.df.select("run_id", "log", "seq", missing.alias("reason")).where("reason <> ''")
    left_out.write.parquet(os.path.join(out_dir or scratch_path(spark, "cloud-map"), LEFT_OUT))
    return M.cloud_map(t.point_clouds, poses)


def terrain_coverage(spark: SparkSession, root: str) -> DataFrame:
    """The ground each run covered, by square metre, with the number of visits."""
    return M.terrain_coverage(TableSet(spark, root).odometry)


def elevation_map(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Terrain height by 0.5 m square from laser depth frames.  Frames that
    cannot be used are listed in ``_left_out`` in the new folder ``out_dir``."""
    t = TableSet(spark, root)
    left_out = t.depth_frames.select("run_id", "log", "seq", M.left_out_reason().alias("reason")).where("reason IS NOT NULL")
    left_out.write.parquet(os.path.join(out_dir or scratch_path(spark, "elevation-map"), LEFT_OUT))
    return M.elevation_map(M.frame_columns(t.depth_frames), t.odometry, t.orientations)
