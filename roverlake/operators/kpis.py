"""Per-run drive KPIs over trimmed odometry, and their totals by mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roverlake.operators.motion import AXES, micros_to_seconds, speed, step_length
from roverlake.operators.ordered import first_by_seq, last_by_seq, with_previous
from roverlake.operators.trim import BundleBounds, bundle_bounds

KPI_COLUMNS = ("run_id", "n_samples", "distance_m", "drive_s", "drive_min", "speed_mps")
REMOTE = "remote_controlled"


def kpis_of(positions: DataFrame, prefix: str = "") -> DataFrame:
    """Per run: sample count, path length (NaN steps skipped), drive time
    and speed over the given (already trimmed) positions."""
    p = with_previous(positions.select("run_id", "seq", "t_us", *AXES), AXES)
    agg = p.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(step_length()).alias("dist"),
        micros_to_seconds(last_by_seq("t_us"), first_by_seq("t_us")).alias("secs"))
    return agg.select(
        "run_id",
        F.col("n").alias(prefix + "n_samples"),
        F.coalesce(F.col("dist"), F.lit(0.0)).alias(prefix + "distance_m"),
        F.col("secs").alias(prefix + "drive_s"))


def finish_kpis(runs: DataFrame, kpis: DataFrame) -> DataFrame:
    """One row per run of ``runs``; runs without kept samples get
    n_samples 0, distance 0.0 and null time and speed."""
    j = runs.select("run_id").join(kpis, "run_id", "left")
    return j.select(
        "run_id",
        F.coalesce(F.col("n_samples"), F.lit(0)).cast("long").alias("n_samples"),
        F.coalesce(F.col("distance_m"), F.lit(0.0)).alias("distance_m"),
        F.col("drive_s"),
        (F.col("drive_s") / F.lit(60.0)).alias("drive_min"),
        speed(F.coalesce(F.col("distance_m"), F.lit(0.0)), F.col("drive_s")).alias("speed_mps"))


def run_kpis(odometry: DataFrame, logged_deltas: DataFrame, runs: DataFrame) -> DataFrame:
    """Distance, drive time and speed of every odometry run after its
    movement trims and configured start and end cuts."""
    bounds = bundle_bounds(odometry, logged_deltas, runs)
    return run_kpis_with(odometry, bounds)


def run_kpis_with(odometry: DataFrame, bounds: BundleBounds) -> DataFrame:
    kept = bounds.trim(odometry.select("run_id", "seq", "t_us", *AXES))
    return finish_kpis(bounds.table.df, kpis_of(kept))


def trajectory(odometry: DataFrame, logged_deltas: DataFrame, runs: DataFrame) -> DataFrame:
    """The kept odometry rows of each run, numbered from 0 in seq order.

    The vertex number is a rank within the run, computed without sending
    the run to one task: kept rows are counted per seq bucket, the counts of
    earlier buckets are summed in a small per-run window, and each row adds
    its rank within its bucket.
    """
    from roverlake.operators.ordered import dense_positions

    bounds = bundle_bounds(odometry, logged_deltas, runs)
    kept = bounds.trim(odometry.select("run_id", "seq", "t_us", *AXES))
    return dense_positions(kept, "vertex").select("run_id", "vertex", *AXES)


def control_mode(mode_col: str = "mode"):
    """'remote_controlled' only for an exact match; anything else,
    including null or an absent run, is autonomous."""
    return F.when(F.col(mode_col) == F.lit(REMOTE), F.lit(REMOTE)).otherwise(F.lit("autonomous"))


def with_mode(kpis: DataFrame, runs: DataFrame) -> DataFrame:
    modes = runs.select("run_id", "mode").dropDuplicates(["run_id"])
    return kpis.join(modes, "run_id", "left").withColumn("mode", control_mode())


def fleet_report(kpis_with_mode: DataFrame) -> DataFrame:
    """Totals per control mode; speed weighted by drive time."""
    has_speed = F.col("speed_mps").isNotNull()
    agg = kpis_with_mode.groupBy("mode").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum("distance_m").alias("distance_m"),
        F.coalesce(F.sum("drive_s"), F.lit(0.0)).alias("drive_s"),
        F.sum(F.when(has_speed, F.col("drive_s") * F.col("speed_mps"))).alias("_wsum"),
        F.sum(F.when(has_speed, F.col("drive_s"))).alias("_wtime"))
    return agg.select(
        "mode", "n_runs", "distance_m", "drive_s",
        (F.col("drive_s") / F.lit(60.0)).alias("drive_min"),
        F.when(F.col("_wtime") != 0, F.col("_wsum") / F.col("_wtime")).alias("speed_mps"))


def gps_odometry_report(odometry: DataFrame, logged_deltas: DataFrame, gps_position: DataFrame,
                        gps_solution: DataFrame, runs: DataFrame) -> DataFrame:
    """Odometry KPIs plus the GPS distance covered while the fix stays
    RTK_FIXED, per odometry run.

    The bundle is trimmed to movement at both ends with only the end cut
    (``from_s``), elapsed time counting from the first odometry row left
    after the start trim.  GPS positions are then cut at the first remaining
    status that is not RTK_FIXED.
    """
    from roverlake.operators.gps import cut_at_fix_loss, first_fix_loss

    bounds = bundle_bounds(odometry, logged_deltas, runs, use_until=False, origin_after_start=True)
    odo = bounds.trim(odometry.select("run_id", "seq", "t_us", *AXES))
    statuses = bounds.trim(gps_solution.select("run_id", "seq", "t_us", "position_type"))
    positions = bounds.trim(gps_position.select("run_id", "seq", "t_us", *AXES))
    loss = bounds.table.derived(first_fix_loss(statuses).select("run_id", "loss_us"))
    gps = kpis_of(cut_at_fix_loss(positions, loss), prefix="gps_") \
        .select("run_id", "gps_n_samples", "gps_distance_m")
    base = finish_kpis(bounds.table.df, kpis_of(odo))
    return (base.join(gps, "run_id", "left")
            .withColumn("gps_n_samples", F.coalesce(F.col("gps_n_samples"), F.lit(0)).cast("long"))
            .withColumn("gps_distance_m", F.coalesce(F.col("gps_distance_m"), F.lit(0.0))))
