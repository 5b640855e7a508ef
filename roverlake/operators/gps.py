"""GPS solution status: fix loss, status codes and status intervals.

A status is "fixed" only when ``position_type`` equals 'RTK_FIXED'
exactly (case and spaces matter); a null status counts as not fixed.
Spark's plain ``!=`` gives null for a null status, so the tests use the
null-safe comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roverlake.operators.motion import micros_to_seconds
from roverlake.operators.ordered import RunTable, with_next

FIXED = "RTK_FIXED"


def not_fixed() -> Column:
    return ~F.col("position_type").eqNullSafe(F.lit(FIXED))


def non_fixed_samples(solution: DataFrame) -> DataFrame:
    """Status samples whose solution type is not RTK_FIXED, nulls included."""
    return solution.where(not_fixed()).select("run_id", "seq", "t_us", "position_type")


def first_fix_loss(solution: DataFrame) -> DataFrame:
    """Per run: time and type of the lowest-seq status that is not fixed
    (null time when every status is fixed)."""
    order = F.when(not_fixed(), F.col("seq"))
    return solution.groupBy("run_id").agg(
        F.min_by("t_us", order).alias("loss_us"),
        F.min_by("position_type", order).alias("loss_type"))


def cut_at_fix_loss(positions: DataFrame, loss: RunTable) -> DataFrame:
    """Keep positions timed before their run's first fix loss; runs with no
    loss (or no statuses) keep every row.  A later return to RTK_FIXED does
    not restore rows."""
    cols = positions.columns
    j = loss.attach(positions, how="left")
    return j.where(F.col("loss_us").isNull() | (F.col("t_us") < F.col("loss_us"))).select(*cols)


def trim_at_fix_loss(positions: DataFrame, solution: DataFrame) -> DataFrame:
    loss = RunTable.materialize(first_fix_loss(solution).select("run_id", "loss_us"), "fix-loss")
    return cut_at_fix_loss(positions, loss)


def status_codes(solution: DataFrame) -> DataFrame:
    """Per run, codes 0, 1, ... for the distinct non-null solution types in
    code-point order; a null status gets code -1.

    The window runs over the distinct (run, type) pairs only, a table whose
    size is bounded by the number of runs times the number of types.
    """
    pairs = solution.select("run_id", "position_type").distinct()
    w = Window.partitionBy("run_id", F.col("position_type").isNull()).orderBy("position_type")
    return pairs.select(
        "run_id", "position_type",
        F.when(F.col("position_type").isNull(), F.lit(-1))
        .otherwise(F.dense_rank().over(w) - 1).cast("int").alias("code"))


def status_intervals(solution: DataFrame) -> DataFrame:
    """Each status holds from its own time to the next status's time, in
    seq order; the last status gives no interval and equal neighbours are
    not merged.  Each interval carries the run-level code of its type."""
    nxt = with_next(solution.select("run_id", "seq", "t_us", "position_type"), ["t_us"])
    intervals = nxt.where(F.col("has_next")).select(
        "run_id", "seq", F.col("t_us").alias("start_us"), F.col("next_t_us").alias("end_us"),
        "position_type")
    # Codes form a small table (runs x types), checked for size and then
    # broadcast; the type is matched null-safely through a two-part key.
    codes = RunTable.materialize(
        _type_key(status_codes(solution)).select("run_id", "_tnull", "_tkey", "code"),
        "status-codes")
    return (codes.attach(_type_key(intervals), how="left", on=["run_id", "_tnull", "_tkey"])
            .select("run_id", "seq", "start_us", "end_us", "position_type", "code"))


def _type_key(df: DataFrame) -> DataFrame:
    return (df.withColumn("_tnull", F.col("position_type").isNull())
            .withColumn("_tkey", F.coalesce(F.col("position_type"), F.lit(""))))


def status_durations(intervals: DataFrame) -> DataFrame:
    """Seconds each solution type held per run, summed over its intervals
    (negative intervals from late rows count as they are)."""
    return intervals.groupBy("run_id", "position_type").agg(
        F.sum(micros_to_seconds(F.col("end_us"), F.col("start_us"))).alias("seconds"),
        F.count(F.lit(1)).alias("n_intervals"))
