"""From sensor samples to maps: which samples belong together, where a sensor
looked from, and what lies in each cell of the ground.

Positions come from odometry, attitudes from orientation samples.  A pose is
used if it was taken within a second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roverlake.functions.depth import shape_reason
from roverlake.operators.motion import AXES
from roverlake.operators.nearest import with_nearest
from roverlake.operators.ordered import RunTable, with_previous
from roverlake.operators.tracks import finite

NEAR_US = 1_000_000
CELL_M = 0.5
POLAR = "POLAR"


def sensor_sync(frames: DataFrame, odometry: DataFrame, orientations: DataFrame, joints: DataFrame, clouds: DataFrame) -> DataFrame:
    """For every depth frame the samples taken closest in time, as log and
    position, and how much later than the frame they were taken."""
    def samples(table: DataFrame) -> DataFrame:
        return table.select("run_id", F.col("time.microseconds").alias("t_us"), "log", "seq")

    near = {"orientation": samples(orientations), "joint": samples(joints), "cloud": samples(clouds)}
    found = with_nearest(samples(frames), {"odometry": odometry.select("run_id", "t_us", "seq")} | near)
    columns = [F.col("odometry.seq").alias("odometry_seq"), (F.col("odometry.t_us") - F.col("t_us")).alias("odometry_gap_us")]
    for name in near:
        columns += [F.col(f"{name}.log").alias(f"{name}_log"), F.col(f"{name}.seq").alias(f"{name}_seq"),
                    (F.col(f"{name}.t_us") - F.col("t_us")).alias(f"{name}_gap_us")]
    return found.select("run_id", "log", "seq", "t_us", *columns)


def positions(odometry: DataFrame) -> DataFrame:
    """Odometry samples that can place something."""
    return odometry.where(finite(*AXES)).select("run_id", "t_us", "seq", *AXES)


def attitudes(orientations: DataFrame) -> DataFrame:
    """Orientation samples whose quaternion is finite and not zero, scaled to
    unit length: ``qw, qx, qy, qz``."""
    parts = orientations.select("run_id", F.col("time.microseconds").alias("t_us"), "log", "seq", F.col("orientation.re").alias("qw"),
                                *(F.get("orientation.im", F.lit(k)).alias(q) for k, q in enumerate(("qx", "qy", "qz"))))
    # By the largest part first, so that no square is lost or overflows.
    largest = F.greatest(*(F.abs(q) for q in ("qw", "qx", "qy", "qz")))
    parts = parts.where(finite("qw", "qx", "qy", "qz")).withColumn("largest", largest).where("largest > 0")
    scaled = parts.select("run_id", "t_us", "log", "seq", *((F.col(q) / F.col("largest")).alias(q) for q in ("qw", "qx", "qy", "qz")))
    length = F.sqrt(F.expr("qw * qw + qx * qx + qy * qy + qz * qz"))
    return scaled.select("run_id", "t_us", "log", "seq", *((F.col(q) / length).alias(q) for q in ("qw", "qx", "qy", "qz")))


def rotated(x: Column, y: Column, z: Column, q: Column) -> tuple[Column, Column, Column]:
    """A body-frame vector in the world's axes, for a unit quaternion ``q``."""
    w, a, b, c = (q[k] for k in ("qw", "qx", "qy", "qz"))
    # Twice the cross product of the quaternion's vector with the point.
    u, v, t = 2 * (b * z - c * y), 2 * (c * x - a * z), 2 * (a * y - b * x)
    return x + w * u + b * t - c * v, y + w * v + c * u - a * t, z + w * t + a * v - b * u


def cell(value: Column, size: float = CELL_M) -> Column:
    return F.floor(value / F.lit(size)).cast("long")


def cloud_poses(clouds: DataFrame, odometry: DataFrame, orientations: DataFrame) -> RunTable:
    """For every non-empty cloud the rover's ``position`` and ``attitude``, null
    where none was taken within a second."""
    asked = clouds.where(F.size("points") > 0).select("run_id", "log", "seq", F.col("time.microseconds").alias("t_us"))
    found = with_nearest(asked, {"position": positions(odometry), "attitude": attitudes(orientations)})
    near = [F.when(F.abs(F.col(f"{name}.t_us") - F.col("t_us")) <= NEAR_US, F.col(name)).alias(name) for name in ("position", "attitude")]
    return RunTable.materialize(found.select("run_id", "log", "seq", *near), "cloud-poses", key=("run_id", "log", "seq"))


def cloud_map(clouds: DataFrame, poses: RunTable) -> DataFrame:
    """Points and clouds in every 0.5 m cube of each run.  Points without three
    finite coordinates do not count.  Both counts are added up per cloud and
    cube before anything is shuffled."""
    placed = poses.attach(clouds.select("run_id", "log", "seq", "points")).where("position IS NOT NULL AND attitude IS NOT NULL")
    points = placed.select("run_id", "log", "seq", "position", "attitude", F.explode("points.data").alias("p"))
    points = points.select("run_id", "log", "seq", "position", "attitude", *(F.get("p", F.lit(k)).alias(a) for k, a in enumerate(AXES)))
    world = rotated(*(F.col(a) for a in AXES), F.col("attitude"))
    cells = [cell(v + F.col("position." + a)).alias("i" + a) for v, a in zip(world, AXES)]
    return points.where(finite(*AXES)).select("run_id", "log", "seq", *cells).groupBy("run_id", "ix", "iy", "iz").agg(
        F.count("*").alias("n_points"), F.countDistinct("log", "seq").alias("n_clouds"))


def terrain_coverage(odometry: DataFrame) -> DataFrame:
    """Samples and visits in every square metre of each run.  A visit is an
    unbroken stretch of samples in one cell; samples without finite x and y
    are skipped as if absent."""
    cells = odometry.where(finite("x", "y")).select("run_id", "seq", "t_us", cell(F.col("x"), 1.0).alias("cell_x"), cell(F.col("y"), 1.0).alias("cell_y"))
    moved = with_previous(cells, ["cell_x", "cell_y"])
    enters = ~F.col("has_prev") | (F.col("cell_x") != F.col("prev_cell_x")) | (F.col("cell_y") != F.col("prev_cell_y"))
    return moved.groupBy("run_id", "cell_x", "cell_y").agg(
        F.count("*").alias("n_samples"), F.count_if(enters).alias("n_visits"), F.min_by("t_us", "seq").alias("first_us"), F.max_by("t_us", "seq").alias("last_us"))


def left_out_reason() -> Column:
    """Why a depth frame cannot be placed on the ground, or null."""
    def angles(interval: str) -> Column:
        return (F.size(interval) == 2) & finite(F.get(interval, F.lit(0)), F.get(interval, F.lit(1)))

    return F.coalesce(
        shape_reason(),
        F.when(~(F.col("vertical_projection").eqNullSafe(POLAR) & F.col("horizontal_projection").eqNullSafe(POLAR)), "projection"),
        F.when(~F.coalesce(angles("vertical_interval") & angles("horizontal_interval"), F.lit(False)), "interval"))


def _angle(interval: str, k: Column, n: Column) -> Column:
    first, last = F.get(interval, F.lit(0)), F.get(interval, F.lit(1))
    return F.when(n > 1, first + k * (last - first) / (n - 1)).otherwise(first)


def frame_columns(frames: DataFrame) -> DataFrame:
    """One row per column of every usable depth frame: its time, horizontal
    angle ``h``, and the distances down the column as ``(v, d)``."""
    height, width = F.col("vertical_size"), F.col("horizontal_size")
    columns = frames.where(left_out_reason().isNull()).select("*", F.explode(F.sequence(F.lit(0), width - 1)).alias("column"))
    ray = F.transform(F.sequence(F.lit(0), height - 1), lambda i: F.struct(
        _angle("vertical_interval", i, height).alias("v"), F.get("distances", i * width + F.col("column")).alias("d")))
    return columns.select("run_id", "log", "seq", F.get("timestamps", F.col("column"))["microseconds"].alias("t_us"),
                          _angle("horizontal_interval", F.col("column"), width).alias("h"), F.filter(ray, lambda r: finite(r["d"])).alias("rays"))


def elevation_map(columns: DataFrame, odometry: DataFrame, orientations: DataFrame) -> DataFrame:
    """Points and their lowest and highest z in every 0.5 m square of each run.

    The rover moves while a frame is scanned, so each column is placed by
    itself: by the closest attitude, and by a position on the line between the
    odometry samples around its time, which lie at most a second apart.
    """
    found = with_nearest(columns.where(F.size("rays") > 0), {"position": positions(odometry), "attitude": attitudes(orientations)}, both=["position"])
    before, after = F.col("position.before"), F.col("position.after")
    posed = found.where((F.abs(F.col("attitude.t_us") - F.col("t_us")) <= NEAR_US) & (after["t_us"] - before["t_us"] <= NEAR_US))
    share = (F.col("t_us") - before["t_us"]) / (after["t_us"] - before["t_us"])
    points = posed.select("run_id", "attitude", "h", *((before[a] + share * (after[a] - before[a])).alias(a) for a in AXES), F.explode("rays").alias("ray"))
    v, h, d = F.col("ray.v"), F.col("h"), F.col("ray.d")
    x, y, z = rotated(d * F.cos(v) * F.cos(h), d * F.cos(v) * F.sin(h), -d * F.sin(v), F.col("attitude"))
    placed = points.select("run_id", cell(x + F.col("x")).alias("ix"), cell(y + F.col("y")).alias("iy"), (z + F.col("z")).alias("z"))
    return placed.groupBy("run_id", "ix", "iy").agg(F.count("*").alias("n_points"), F.min("z").alias("min_z"), F.max("z").alias("max_z"))
