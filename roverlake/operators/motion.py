"""Motion of a run: elapsed time, position deltas, step lengths, distance,
drive time and average speed.

Order is storage order (``seq``) throughout; timestamps are only values.
Times are integers until the last step: differences of microseconds are
taken first, then divided by 1e6.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roverlake.operators.ordered import RunTable, first_by_seq, last_by_seq, with_previous

AXES = ("x", "y", "z")


def micros_to_seconds(later: Column, earlier: Column) -> Column:
    """(later - earlier) microseconds as seconds, subtracting integers first."""
    return (later - earlier).cast("double") / F.lit(1e6)


def null_nan(c: Column) -> Column:
    """NaN becomes null; other values (including infinities) stay."""
    return F.nanvl(c, F.lit(None).cast("double"))


def step_length(prefix: str = "prev_") -> Column:
    """Euclidean length of the step from the previous row; null when there
    is no previous row or any coordinate involved is NaN."""
    sq = None
    for a in AXES:
        d = F.col(a) - F.col(prefix + a)
        sq = d * d if sq is None else sq + d * d
    return null_nan(F.sqrt(sq))


def first_times(stream: DataFrame) -> DataFrame:
    """Per run: t_us of the lowest-seq row (grouped partial aggregate)."""
    return stream.groupBy("run_id").agg(first_by_seq("t_us").alias("first_us"))


def elapsed_seconds(odometry: DataFrame) -> DataFrame:
    """Every odometry row with seconds since the run's lowest-seq row."""
    firsts = RunTable.materialize(first_times(odometry), "first-times")
    return (firsts.attach(odometry.select("run_id", "seq", "t_us"))
            .select("run_id", "seq", "t_us",
                    micros_to_seconds(F.col("t_us"), F.col("first_us")).alias("elapsed_s")))


def position_deltas(positions: DataFrame) -> DataFrame:
    """Change of each coordinate since the previous row of the run (null on
    the run's first row; NaN propagates)."""
    p = with_previous(positions, AXES)
    return p.select(
        "run_id", "seq", "t_us", "x", "y", "z",
        *[(F.col(a) - F.col("prev_" + a)).alias("d" + a) for a in AXES])


def step_distance(positions: DataFrame) -> DataFrame:
    """Length of each step between consecutive rows of a run."""
    p = with_previous(positions.select("run_id", "seq", *AXES), AXES)
    return p.select("run_id", "seq", step_length().alias("step_m"))


def path_length(positions: DataFrame) -> DataFrame:
    """Per run: the sum of 3-D step lengths between consecutive rows.

    A NaN coordinate removes both steps that touch its row (they are null,
    and ``sum`` skips nulls), so a gap is never bridged; zero or one row
    gives 0.0.
    """
    return (step_distance(positions)
            .groupBy("run_id")
            .agg(F.coalesce(F.sum("step_m"), F.lit(0.0)).alias("distance_m")))


def traveled_distance(odometry: DataFrame, gps_position: DataFrame) -> DataFrame:
    """Untrimmed path length per run, from odometry and from GPS positions."""
    return (path_length(odometry).select(F.lit("odometry").alias("source"), "run_id", "distance_m")
            .unionByName(path_length(gps_position)
                         .select(F.lit("gps_position").alias("source"), "run_id", "distance_m")))


def drive_time(odometry: DataFrame) -> DataFrame:
    """Per run: time of the highest-seq row minus that of the lowest-seq
    row; stops and gaps count, late rows at either end count as they are."""
    return (odometry.groupBy("run_id")
            .agg(micros_to_seconds(last_by_seq("t_us"), first_by_seq("t_us")).alias("drive_s"))
            .withColumn("drive_min", F.col("drive_s") / F.lit(60.0)))


def speed(distance: Column, seconds: Column) -> Column:
    """distance / seconds, null unless seconds > 0."""
    return F.when(seconds > 0, distance / seconds)


def average_speed(odometry: DataFrame) -> DataFrame:
    """Untrimmed odometry distance over drive time, per run."""
    dist = path_length(odometry)
    times = odometry.groupBy("run_id").agg(
        micros_to_seconds(last_by_seq("t_us"), first_by_seq("t_us")).alias("drive_s"))
    return (dist.join(times, "run_id")
            .select("run_id", "distance_m", "drive_s",
                    F.when(F.col("drive_s") != 0, F.col("distance_m") / F.col("drive_s"))
                    .alias("speed_mps")))
