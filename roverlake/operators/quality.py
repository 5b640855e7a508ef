"""Data-quality and inventory summaries, to find bad logs before reports
and to plan exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roverlake.operators.motion import micros_to_seconds
from roverlake.operators.ordered import RunTable, first_by_seq, last_by_seq, with_previous

# Value columns checked for NaN or null, per stream table.
VALUE_COLUMNS = {
    "odometry": ("x", "y", "z"),
    "odometry_delta": ("dx", "dy", "dz"),
    "gps_position": ("x", "y", "z"),
    "gps_solution": ("position_type",),
}


def _bad_value(df: DataFrame, cols) -> Column:
    conds = []
    for c in cols:
        dtype = dict(df.dtypes)[c]
        conds.append(F.col(c).isNull() | F.isnan(F.col(c)) if dtype in ("double", "float")
                     else F.col(c).isNull())
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def stream_quality(name: str, stream: DataFrame) -> DataFrame:
    """Per run: rows, rows with a NaN or null value, timestamps repeating
    or going back relative to the previous row in seq order, and the
    times of the lowest and highest seq."""
    cols = VALUE_COLUMNS[name]
    flagged = stream.select("run_id", "seq", "t_us", _bad_value(stream, cols).alias("_bad"))
    p = with_previous(flagged, ["t_us"])
    return p.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_bad")).alias("n_nan"),
        F.count_if(F.col("t_us") == F.col("prev_t_us")).alias("n_repeat"),
        F.count_if(F.col("t_us") < F.col("prev_t_us")).alias("n_backward"),
        first_by_seq("t_us").alias("first_us"),
        last_by_seq("t_us").alias("last_us"),
    ).select(F.lit(name).alias("stream"), "run_id", "n_rows", "n_nan", "n_repeat",
             "n_backward", "first_us", "last_us")


def run_data_quality(streams: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in streams.items():
        part = stream_quality(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def sensor_inventory(sensors: dict[str, DataFrame]) -> DataFrame:
    """Per sensor table and run: samples, distinct chunk files and the
    sample time range."""
    out = None
    for name, df in sensors.items():
        part = (df.select("run_id", "log", F.col("time.microseconds").alias("t"))
                .groupBy("run_id").agg(
                    F.count(F.lit(1)).alias("n_samples"),
                    F.count_distinct("log").alias("n_logs"),
                    F.min("t").alias("min_us"), F.max("t").alias("max_us"))
                .select(F.lit(name).alias("stream"), "run_id", "n_samples", "n_logs",
                        "min_us", "max_us"))
        out = part if out is None else out.unionByName(part)
    return out


def idle_time(odometry: DataFrame, bounds: DataFrame) -> DataFrame:
    """Seconds idle before the first and after the last movement, for runs
    in odometry that move."""
    ends = odometry.groupBy("run_id").agg(first_by_seq("t_us").alias("odo_first"),
                                         last_by_seq("t_us").alias("odo_last"))
    return (ends.join(bounds.where(F.col("first_us").isNotNull()), "run_id")
            .select("run_id",
                    micros_to_seconds(F.col("first_us"), F.col("odo_first")).alias("head_s"),
                    micros_to_seconds(F.col("odo_last"), F.col("last_us")).alias("tail_s")))


def position_series(series: dict[str, DataFrame]) -> DataFrame:
    """x, y, z of each positions table against seconds since the first row
    of the same table and run."""
    out = None
    for name, df in series.items():
        firsts = RunTable.materialize(
            df.groupBy("run_id").agg(first_by_seq("t_us").alias("first_us")), f"firsts-{name}")
        part = firsts.attach(df).select(
            F.lit(name).alias("source"), "run_id", "seq",
            micros_to_seconds(F.col("t_us"), F.col("first_us")).alias("elapsed_s"), "x", "y", "z")
        out = part if out is None else out.unionByName(part)
    return out
