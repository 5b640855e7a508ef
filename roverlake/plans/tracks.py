"""Jobs that hold odometry against GPS."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roverlake.operators import fusion
from roverlake.operators import tracks as K
from roverlake.session import scratch_path
from roverlake.sinks.files import store_table
from roverlake.tables import TableSet


def _pairs(spark: SparkSession, tables: TableSet) -> DataFrame:
    """Stored, as several steps read them."""
    return store_table(K.fixed_pairs(tables.gps_position, tables.gps_solution, tables.odometry), scratch_path(spark, "fixed-pairs"))


def odometry_gps_error(spark: SparkSession, root: str) -> DataFrame:
    """How far each run's odometry strays from its RTK-fixed GPS track once the
    two are aligned.  Runs without pairs have no errors."""
    t = TableSet(spark, root)
    runs = t.gps_position.select("run_id").distinct()
    return runs.join(K.alignment_error(_pairs(spark, t)), "run_id", "left").select(
        "run_id", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), "rmse_m", "max_error_m")


def fix_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch a run drove without RTK fix: how long, how far, and how
    much odometry drifted until the fix came back."""
    t = TableSet(spark, root)
    outages = store_table(K.fix_outages(t.gps_solution), scratch_path(spark, "fix-outages"))
    found = outages.join(K.outage_distance(outages, t.odometry), ["run_id", "first_seq"], "left")
    return found.join(K.outage_drift(outages, _pairs(spark, t)), ["run_id", "first_seq"], "left").select(
        "run_id", "first_seq", "start_us", "end_us", "n_statuses", F.coalesce("distance_m", F.lit(0.0)).alias("distance_m"), "drift_m")


def fused_track(spark: SparkSession, root: str) -> DataFrame:
    """One smooth track per run from odometry and RTK-fixed GPS together, in
    the GPS frame that all runs share."""
    t = TableSet(spark, root)
    return fusion.fused_track(t.odometry, _pairs(spark, t))
