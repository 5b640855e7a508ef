"""Odometry against GPS: pairs of positions, the error of the whole track, and
what happens while the RTK fix is lost.

Every step works on pairs or on changes of status, found per stretch of a run,
so no task holds a whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roverlake.operators.gps import FIXED, not_fixed
from roverlake.operators.motion import AXES, step_length
from roverlake.operators.nearest import with_nearest
from roverlake.operators.ordered import RunTable, dense_positions, with_next, with_previous

PAIRED_US = 100_000  # farthest odometry sample that a GPS position is paired with
SPAN_US = 600_000_000  # outages meet odometry in spans of this length


def finite(*values: str | Column) -> Column:
    """Whether all values are there, and are neither NaN nor infinite."""
    found = F.lit(True)
    for value in values:
        found = found & F.coalesce(F.abs(value) < F.lit(float("inf")), F.lit(False))
    return found


def fixed_pairs(gps_position: DataFrame, gps_solution: DataFrame, odometry: DataFrame) -> DataFrame:
    """GPS positions taken under RTK fix with the closest odometry sample:
    ``run_id, seq, t_us``, the position ``gx, gy, gz``, and the sample's
    ``sample_seq`` and ``ox, oy, oz``.

    The status of a position is the last one at or before its time.  Rows with
    a missing, NaN or infinite coordinate do not take part, nor do positions
    without an odometry sample within 0.1 s.
    """
    positions = gps_position.where(finite(*AXES)).select("run_id", "seq", "t_us", *(F.col(a).alias("g" + a) for a in AXES))
    samples = odometry.where(finite(*AXES)).select("run_id", "t_us", "seq", *AXES)
    status = gps_solution.select("run_id", "t_us", (-F.col("seq")).alias("latest_first"), "position_type")
    found = with_nearest(positions, {"sample": samples, "status": status}, both=["status"])
    near = F.abs(F.col("sample.t_us") - F.col("t_us")) <= PAIRED_US
    return found.where(near & (F.col("status.before.position_type") == FIXED)).select(
        "run_id", "seq", "t_us", F.col("sample.seq").alias("sample_seq"), *("g" + a for a in AXES), *(F.col("sample." + a).alias("o" + a) for a in AXES))


def alignment_error(pairs: DataFrame) -> DataFrame:
    """Per run, the distances within ``pairs`` once odometry is turned about the
    vertical and shifted so that their squares add up to the least: ``n_pairs``,
    ``rmse_m`` and ``max_error_m``.

    Both tracks are moved to their own centre first; the best angle follows
    from two sums over what is left.  Positions far from the origin would
    otherwise cost the digits that matter.
    """
    columns = [side + a for side in "go" for a in AXES]
    centres = RunTable.materialize(pairs.groupBy("run_id").agg(*(F.avg(c).alias("mean_" + c) for c in columns)), "track-centres")
    moved = centres.attach(pairs).select("run_id", *((F.col(c) - F.col("mean_" + c)).alias(c) for c in columns))
    angles = moved.groupBy("run_id").agg(F.atan2(F.sum(F.expr("ox * gy - oy * gx")), F.sum(F.expr("ox * gx + oy * gy"))).alias("angle"))
    turned = centres.stored_derived(angles, "track-angles").attach(moved)
    squares = turned.select("run_id", F.expr(
        "power(cos(angle) * ox - sin(angle) * oy - gx, 2) + power(sin(angle) * ox + cos(angle) * oy - gy, 2) + power(oz - gz, 2)").alias("square"))
    return squares.groupBy("run_id").agg(F.count("*").alias("n_pairs"), F.sqrt(F.avg("square")).alias("rmse_m"), F.sqrt(F.max("square")).alias("max_error_m"))


def fix_outages(gps_solution: DataFrame) -> DataFrame:
    """Unbroken stretches of statuses that are not RTK_FIXED: ``first_seq,
    start_us``, the time of the fixed status after them, ``end_us`` (null if
    there is none), and ``n_statuses``."""
    numbered = dense_positions(gps_solution.select("run_id", "seq", "t_us", not_fixed().alias("lost")), "place")
    total = numbered.groupBy("run_id").agg(F.count("*").alias("total"))
    changes = with_previous(numbered, ["lost"]).where("lost <> coalesce(prev_lost, false)")
    stretches = with_next(changes, ["t_us", "place"]).where("lost").join(total, "run_id")
    return stretches.select("run_id", F.col("seq").alias("first_seq"), F.col("t_us").alias("start_us"), F.col("next_t_us").alias("end_us"),
                            (F.coalesce("next_place", "total") - F.col("place")).alias("n_statuses"))


def outage_distance(outages: DataFrame, odometry: DataFrame) -> DataFrame:
    """Metres driven during each outage: ``run_id, first_seq, distance_m``.

    Late statuses can make outages overlap, so a sample may count in several.
    Outages and samples meet by spans of time, not run by run.  Few outages fall
    into a span, so these are looked up, and the samples are not sorted for it.
    """
    times = odometry.groupBy("run_id").agg(F.min("t_us").alias("first_us"), F.max("t_us").alias("last_us"))
    span = f"div {SPAN_US}"
    spans = outages.join(times, "run_id").withColumn("until", F.least(F.coalesce("end_us", F.col("last_us") + 1), F.col("last_us") + 1)).withColumn(
        "since", F.greatest("start_us", "first_us")).where("since < until").select(
        "run_id", "first_seq", "since", "until", F.explode(F.expr(f"sequence(since {span}, (until - 1) {span})")).alias("span"))
    driven = odometry.withColumn("span", F.expr(f"t_us {span}")).join(spans.hint("shuffle_hash"), ["run_id", "span"]).where("t_us >= since AND t_us < until")
    steps = with_previous(driven.select("run_id", "first_seq", "seq", *AXES), AXES, keys=("run_id", "first_seq"))
    return steps.groupBy("run_id", "first_seq").agg(F.sum(step_length()).alias("distance_m"))


def outage_drift(outages: DataFrame, pairs: DataFrame) -> DataFrame:
    """How far odometry and GPS moved apart between the last pair before each
    outage and the first one after it: ``run_id, first_seq, drift_m``, only
    where both exist."""
    ends = outages.where("end_us IS NOT NULL").select("run_id", "first_seq", F.explode(F.array(
        F.struct(F.lit(True).alias("opens"), (F.col("start_us") - 1).alias("t_us")),
        F.struct(F.lit(False).alias("opens"), (F.col("end_us") - 1).alias("t_us")))).alias("end")).select("run_id", "first_seq", "end.*")
    apart = [(F.col("g" + a) - F.col("o" + a)).alias(a) for a in AXES]
    # The last pair before an outage has the highest position number, the first one after it the lowest.
    last_pairs = pairs.select("run_id", "t_us", (-F.col("seq")).alias("rank"), *apart)
    first_pairs = pairs.select("run_id", "t_us", F.col("seq").alias("rank"), *apart)
    found = with_nearest(ends, {"last": last_pairs, "first": first_pairs}, both=["last", "first"])
    met = found.groupBy("run_id", "first_seq").agg(
        *(F.max(F.when(F.col("opens"), F.col("last.before." + a))).alias("from_" + a) for a in AXES),
        *(F.max(F.when(~F.col("opens"), F.col("first.after." + a))).alias("to_" + a) for a in AXES))
    return met.select("run_id", "first_seq", F.sqrt(sum((F.col("to_" + a) - F.col("from_" + a)) ** 2 for a in AXES)).alias("drift_m")).where("drift_m IS NOT NULL")
