"""Trimming a run's stream bundle to its period of movement.

A bundle is the set of stream tables of one run (odometry, deltas, GPS
positions, GPS statuses), trimmed together by time.  The bounds come from
the odometry and delta streams:

* movement: a delta sample moves when its forward component ``dx`` is
  above zero (never NaN or null); runs without logged deltas use
  ``dx = x - previous x`` from odometry;
* start: keep ``t_us >= `` the time of the lowest-seq moving delta;
* start cut (``until_s``): drop rows up to and including the first
  odometry sample whose elapsed time exceeds the threshold;
* end: keep ``t_us <=`` the time of the highest-seq moving delta that
  survived the start trim;
* end cut (``from_s``): drop rows from the first remaining odometry sample
  whose elapsed time exceeds the threshold onward.

Each cut is looked up in the input of its own step, before that step's
movement trim.  A threshold that is null or not above zero is off.  No
movement, or a start cut that is never reached, leaves the run empty; an
end cut that is never reached removes nothing.

All bounds live in one small per-run table (:class:`BundleBounds`); every
stream is trimmed by a broadcast join against it, so the big tables are
never shuffled by run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roverlake.operators.motion import micros_to_seconds
from roverlake.operators.ordered import RunTable, first_by_seq, last_by_seq, with_previous
from roverlake.session import scratch_path
from roverlake.sinks.files import store_table


def is_moving(dx: str = "dx") -> Column:
    """dx > 0, with NaN and null not moving (NaN compares above every
    number in Spark, so it is excluded explicitly)."""
    c = F.col(dx)
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))


def moving_samples(deltas: DataFrame) -> DataFrame:
    """Delta samples whose forward component is positive."""
    return deltas.where(is_moving()).select("run_id", "seq", "t_us", "dx")


def derived_deltas(odometry: DataFrame) -> DataFrame:
    """dx = x - previous x for every odometry row (null on a run's first)."""
    p = with_previous(odometry.select("run_id", "seq", "t_us", "x"), ["x"])
    return p.select("run_id", "seq", "t_us", (F.col("x") - F.col("prev_x")).alias("dx"))


def _movement_aggs(deltas: DataFrame, suffix: str) -> DataFrame:
    moving = is_moving()
    return deltas.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows" + suffix),
        F.min_by("t_us", F.when(moving, F.col("seq"))).alias("first_us" + suffix),
        F.max_by("t_us", F.when(moving, F.col("seq"))).alias("last_us" + suffix),
        F.count_if(moving).alias("n_moving" + suffix))


def logging_runs(logged: DataFrame) -> RunTable:
    """Runs with logged delta rows, with their movement aggregates
    (``n_rows_l``, ``first_us_l``, ``last_us_l``, ``n_moving_l``); stored
    and counted, one row per run."""
    return RunTable.materialize(
        _movement_aggs(logged.select("run_id", "seq", "t_us", "dx"), "_l"), "logged-movement")


def unlogged(odometry: DataFrame, logging: RunTable) -> DataFrame:
    """Odometry rows of runs that log no deltas: only these runs need
    deltas derived through the ordered window."""
    cols = odometry.columns
    return (logging.attach(odometry, how="left").where(F.col("n_rows_l").isNull())
            .select(*cols))


def movement_bounds(odometry: DataFrame, logged: DataFrame) -> DataFrame:
    """Per run with any delta row: times of the lowest-seq and highest-seq
    moving delta and the number of moving deltas.

    A run's logged deltas are used when it has any, else deltas derived
    from its odometry.  Storage order decides, so ``first_us`` may exceed
    ``last_us`` when rows are late.  The two kinds of run are disjoint, so
    their rows are simply united.
    """
    lg = logging_runs(logged)
    odo = odometry.select("run_id", "seq", "t_us", "x")
    dv = _movement_aggs(derived_deltas(unlogged(odo, lg)), "_d")
    cols = ("first_us", "last_us", "n_moving")
    return (lg.df.select("run_id", *[F.col(c + "_l").alias(c) for c in cols])
            .unionByName(dv.select("run_id", *[F.col(c + "_d").alias(c) for c in cols])))


def cut_active(threshold: str) -> Column:
    return F.coalesce(F.col(threshold) > 0, F.lit(False))


def elapsed_from(origin: str) -> Column:
    return micros_to_seconds(F.col("t_us"), F.col(origin))


@dataclass
class BundleBounds:
    """Per-run trim bounds and the predicates that apply them.

    Columns of ``table.df``: run_id, origin_us (time that elapsed seconds
    count from), first_us, cut_until_us, until_on, last_us, cut_from_us,
    n_logged.
    """

    table: RunTable

    def start_kept(self) -> Column:
        t = F.col("t_us")
        return ((t >= F.col("first_us"))
                & (~F.col("until_on") | (t > F.col("cut_until_us"))))

    def end_kept(self) -> Column:
        t = F.col("t_us")
        return ((t <= F.col("last_us"))
                & (F.col("cut_from_us").isNull() | (t < F.col("cut_from_us"))))

    def kept(self) -> Column:
        return F.coalesce(self.start_kept() & self.end_kept(), F.lit(False))

    def trim(self, stream: DataFrame) -> DataFrame:
        """Rows of ``stream`` inside their run's bounds, original columns."""
        cols = stream.columns
        return self.table.attach(stream).where(self.kept()).select(*cols)


def _cut_time(table: RunTable, odometry: DataFrame, kept: Column | None,
              threshold: str, origin: str, name: str) -> DataFrame:
    """Per run: t_us of the lowest-seq odometry row (among ``kept`` rows)
    whose elapsed seconds from ``origin`` exceed ``threshold``."""
    cond = cut_active(threshold) & (elapsed_from(origin) > F.col(threshold))
    if kept is not None:
        cond = kept & cond
    return (table.attach(odometry.select("run_id", "seq", "t_us"))
            .where(F.coalesce(cond, F.lit(False)))
            .groupBy("run_id").agg(first_by_seq("t_us").alias(name)))


def bundle_bounds(odometry: DataFrame, logged: DataFrame, runs: DataFrame | None,
                  use_until: bool = True, origin_after_start: bool = False) -> BundleBounds:
    """Compute every run's trim bounds (one row per odometry run).

    ``use_until`` applies the start cut; ``origin_after_start`` measures
    elapsed time from the first odometry row left after the movement start
    trim instead of the first row of the log.
    """
    odo = odometry.select("run_id", "seq", "t_us", "x")
    lg_deltas = logged.select("run_id", "seq", "t_us", "dx")

    # Stage 0: runs with logged deltas (one row each, stored and counted).
    # Deltas are derived from odometry only for the other runs, so runs
    # that log deltas never go through the ordered window.
    lg = logging_runs(lg_deltas)

    # Stage 1: first odometry time, first movement (logged or derived), config.
    # The moving rows found by the ordered window are stored: the last
    # movement (stage 3) is looked up among them again.
    firsts = odo.groupBy("run_id").agg(first_by_seq("t_us").alias("log_first_us"))
    moving_derived = store_table(
        moving_samples(derived_deltas(unlogged(odo, lg))).select("run_id", "seq", "t_us"),
        scratch_path(odometry.sparkSession, "derived-movement"))
    dv = moving_derived.groupBy("run_id").agg(first_by_seq("t_us").alias("first_us_d"))
    base = (lg.derived(lg.df.select("run_id", "n_rows_l", "first_us_l"))
            .attach(firsts, how="left").join(dv, "run_id", "left"))
    if runs is not None:
        cfg = runs.select("run_id", "until_s", "from_s").dropDuplicates(["run_id"])
        base = base.join(cfg, "run_id", "left")
    else:
        base = base.withColumn("until_s", F.lit(None).cast("double")) \
                   .withColumn("from_s", F.lit(None).cast("double"))
    n_logged = F.coalesce(F.col("n_rows_l"), F.lit(0))
    base = base.select(
        "run_id", "log_first_us",
        F.when(n_logged > 0, F.col("first_us_l")).otherwise(F.col("first_us_d")).alias("first_us"),
        n_logged.alias("n_logged"),
        (F.col("until_s") if use_until else F.lit(None).cast("double")).alias("until_s"),
        "from_s",
        (cut_active("until_s") if use_until else F.lit(False)).alias("until_on"))
    stage1 = RunTable.materialize(base, "bounds")

    # Stage 2: start cut (from the untrimmed log) or the new elapsed origin.
    if origin_after_start:
        origin = (stage1.attach(odo.select("run_id", "seq", "t_us"))
                  .where(F.col("t_us") >= F.col("first_us"))
                  .groupBy("run_id").agg(first_by_seq("t_us").alias("origin_us")))
        s2 = stage1.df.join(origin, "run_id", "left") \
            .withColumn("cut_until_us", F.lit(None).cast("long"))
    else:
        cut = _cut_time(stage1, odo, None, "until_s", "log_first_us", "cut_until_us")
        s2 = stage1.df.join(cut, "run_id", "left") \
            .withColumn("origin_us", F.col("log_first_us"))
    stage2 = stage1.stored_derived(s2, "bounds-start")
    bounds2 = BundleBounds(stage2)
    start = bounds2.start_kept()

    # Stage 3: last movement and end cut, both among start-kept rows.
    moving = moving_samples(lg_deltas).select("run_id", "seq", "t_us").unionByName(moving_derived)
    last = (stage2.attach(moving).where(F.coalesce(start, F.lit(False)))
            .groupBy("run_id").agg(last_by_seq("t_us").alias("last_us")))
    cut_from = _cut_time(stage2, odo, start, "from_s", "origin_us", "cut_from_us")
    s3 = (stage2.df.join(last, "run_id", "left").join(cut_from, "run_id", "left")
          .select("run_id", "origin_us", "first_us", "cut_until_us", "until_on",
                  "last_us", "cut_from_us", "n_logged"))
    return BundleBounds(stage2.stored_derived(s3, "bounds"))


def trim_bundle(streams: dict[str, DataFrame], bounds: BundleBounds) -> DataFrame:
    """Union of every stream's kept rows as (stream, run_id, seq, t_us)."""
    out = None
    for name, df in streams.items():
        part = bounds.trim(df.select("run_id", "seq", "t_us")) \
            .select(F.lit(name).alias("stream"), "run_id", "seq", "t_us")
        out = part if out is None else out.unionByName(part)
    return out


def elapsed_cutoffs(odometry: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run with an active threshold, and per threshold ('until' or
    'from'): the time of the lowest-seq odometry row whose elapsed seconds
    (from the run's lowest-seq row) exceed it; null when none does or the
    run has no odometry."""
    wanted = (runs.select("run_id", F.explode(F.array(
        F.struct(F.lit("until").alias("which"), F.col("until_s").alias("threshold_s")),
        F.struct(F.lit("from").alias("which"), F.col("from_s").alias("threshold_s")))).alias("c"))
        .select("run_id", "c.which", "c.threshold_s")
        .where(F.coalesce(F.col("threshold_s") > 0, F.lit(False))))
    odo = odometry.select("run_id", "seq", "t_us")
    firsts = odo.groupBy("run_id").agg(first_by_seq("t_us").alias("log_first_us"))
    table = RunTable.materialize(wanted.join(firsts, "run_id", "left"), "thresholds")
    cuts = (table.attach(odo)
            .where(elapsed_from("log_first_us") > F.col("threshold_s"))
            .groupBy("run_id", "which").agg(first_by_seq("t_us").alias("cut_us")))
    return (table.df.join(cuts, ["run_id", "which"], "left")
            .select("run_id", "which", "threshold_s", "cut_us"))


def elapsed_cut_table(odometry: DataFrame, runs: DataFrame, which: str) -> RunTable:
    """Runs with an active ``which`` threshold and their cut time."""
    cuts = elapsed_cutoffs(odometry, runs).where(F.col("which") == which)
    return RunTable.materialize(cuts.select("run_id", "cut_us", F.lit(True).alias("cut_on")),
                                f"cut-{which}")


def trim_until_elapsed(stream: DataFrame, cuts: RunTable) -> DataFrame:
    """Drop rows up to and including the start cut; runs without a start
    threshold keep every row, runs whose threshold is never reached none."""
    cols = stream.columns
    j = cuts.attach(stream, how="left")
    keep = F.col("cut_on").isNull() | F.coalesce(F.col("t_us") > F.col("cut_us"), F.lit(False))
    return j.where(keep).select(*cols)


def trim_from_elapsed(stream: DataFrame, cuts: RunTable) -> DataFrame:
    """Drop rows from the end cut onward; an unreached cut removes nothing."""
    cols = stream.columns
    j = cuts.attach(stream, how="left")
    keep = F.col("cut_us").isNull() | (F.col("t_us") < F.col("cut_us"))
    return j.where(keep).select(*cols)


def trim_by_movement(stream: DataFrame, bounds: RunTable, side: str) -> DataFrame:
    """Keep rows timed at or after the first movement (``side='start'``) or
    at or before the last movement (``side='end'``); runs without movement
    keep nothing."""
    cols = stream.columns
    j = bounds.attach(stream)
    cond = F.col("t_us") >= F.col("first_us") if side == "start" else F.col("t_us") <= F.col("last_us")
    return j.where(F.coalesce(cond, F.lit(False))).select(*cols)


def tag_streams(streams: dict[str, DataFrame], transform) -> DataFrame:
    """Apply ``transform`` to each stream's (run_id, seq, t_us) rows and
    union the results as (stream, run_id, seq, t_us)."""
    out = None
    for name, df in streams.items():
        part = transform(df.select("run_id", "seq", "t_us")) \
            .select(F.lit(name).alias("stream"), "run_id", "seq", "t_us")
        out = part if out is None else out.unionByName(part)
    return out
