"""One smooth track from odometry and GPS.

Odometry is true to the step but drifts; GPS jitters but stays in place.  The
fused track keeps both sums of squares small: that of the differences between
its steps and those of odometry, and, with a small weight, that of its distances
to GPS.  What it adds to odometry, the shift, then runs in straight lines
between samples that have a GPS position, so only these need solving.

A GPS position pulls on shifts nearby; over a thousand such samples its pull
falls below 1e-20.  So a run is solved in stretches that overlap by as many,
and the result is that of the whole run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roverlake.operators.motion import AXES
from roverlake.operators.nearest import with_nearest
from roverlake.operators.ordered import dense_positions
from roverlake.operators.tracks import finite

GPS_WEIGHT = 0.0025
STRETCH = 20_000  # samples with a GPS position that are solved together
OVERLAP = 1000
PLACES = 1 << 18  # samples of a run that are interpolated together


def solve_shifts(places: np.ndarray, counts: np.ndarray, apart: np.ndarray, weight: float = GPS_WEIGHT) -> np.ndarray:
    """The shift at each of some samples in a row, found at ``places`` of the
    track, with ``counts`` GPS positions each that lie ``apart`` on average."""
    stiff = 1 / np.diff(places)
    pull = weight * counts
    middle = pull.copy()
    middle[1:] += stiff
    middle[:-1] += stiff
    start = apart[0].copy()  # far from the origin, digits would be lost
    right = pull[:, None] * (apart - start)
    for k, s in enumerate(stiff):
        share = s / middle[k]
        middle[k + 1] -= share * s
        right[k + 1] += share * right[k]
    found = right
    found[-1] /= middle[-1]
    for k in range(len(stiff) - 1, -1, -1):
        found[k] = (right[k] + stiff[k] * found[k + 1]) / middle[k]
    return found + start


def fused_track(odometry: DataFrame, pairs: DataFrame, stretch: int = STRETCH, overlap: int = OVERLAP) -> DataFrame:
    """The fused position of every odometry sample with finite coordinates:
    ``run_id, seq, t_us, x, y, z``, null in runs without a pair.

    ``pairs`` holds GPS positions with their odometry sample, as
    :func:`roverlake.operators.tracks.fixed_pairs` finds them.  The axes of both
    frames are taken as parallel.
    """
    samples = dense_positions(odometry.where(finite(*AXES)), "place")
    apart = pairs.groupBy("run_id", F.col("sample_seq").alias("seq")).agg(
        F.count("*").alias("n"), *(F.avg(F.col("g" + a) - F.col("o" + a)).alias("d" + a) for a in AXES))
    known = dense_positions(samples.select("run_id", "seq", "place").join(apart, ["run_id", "seq"]), "rank", order="place")
    spread = known.select("*", F.explode(F.expr(f"sequence(greatest(rank - {overlap}, 0) div {stretch}, (rank + {overlap}) div {stretch})")).alias("stretch"))
    shifts = ["d" + a for a in AXES]

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rank")
        found = solve_shifts(rows["place"].to_numpy(float), rows["n"].to_numpy(float), rows[shifts].to_numpy(float))
        rows = rows[["run_id", "place", "rank", "stretch"]].assign(**dict(zip(shifts, found.T)))
        return rows[rows["rank"] // stretch == rows["stretch"]].drop(columns=["rank", "stretch"])

    solved = spread.groupBy("run_id", "stretch").applyInPandas(solve, "run_id string, place long, dx double, dy double, dz double")
    asked = samples.select("run_id", "seq", F.col("t_us").alias("time"), *AXES, F.col("place").alias("t_us"))
    near = with_nearest(asked, {"known": solved.withColumnRenamed("place", "t_us")}, PLACES, both=["known"])  # nearest by place
    before, after = F.col("known.before"), F.col("known.after")
    share = (F.col("t_us") - before["t_us"]) / (after["t_us"] - before["t_us"])

    def shifted(axis: str):
        a, b = before["d" + axis], after["d" + axis]
        return (F.col(axis) + F.coalesce(a + share * (b - a), a, b)).alias(axis)

    return near.select("run_id", "seq", F.col("time").alias("t_us"), *map(shifted, AXES))
