"""Odometry held against GPS: compared with plain searches through whole runs
on the sample tables, and hand-worked cases."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roverlake.operators.tracks import SPAN_US, alignment_error, fix_outages, fixed_pairs, outage_distance
from roverlake.plans import tracks as jobs
from roverlake.session import conf_override
from tests.rowcompare import _near


def by_run(spark, root, table):
    """Rows of a table by run, in seq order."""
    found = defaultdict(list)
    for r in spark.read.parquet(os.path.join(root, table + ".parquet")).collect():
        found[r.run_id].append(r)
    return {run: sorted(rows, key=lambda r: r.seq) for run, rows in found.items()}


def whole(r):
    return all(v is not None and math.isfinite(v) for v in (r.x, r.y, r.z))


def plain_pairs(positions, solutions, odometry):
    found = []
    usable = [o for o in odometry if whole(o)]
    for p in filter(whole, positions):
        status = max((s for s in solutions if s.t_us <= p.t_us), key=lambda s: (s.t_us, s.seq), default=None)
        near = min(usable, key=lambda o: (abs(o.t_us - p.t_us), o.t_us, o.seq), default=None)
        if status and status.position_type == "RTK_FIXED" and near and abs(near.t_us - p.t_us) <= 100_000:
            found.append((p, near))
    return found


def xyz(rows):
    return np.array([(r.x, r.y, r.z) for r in rows], dtype=float).reshape(-1, 3)


def plain_error(pairs):
    if not pairs:
        return 0, None, None
    gps, odometry = (xyz(side) for side in zip(*pairs))
    gps, odometry = gps - gps.mean(axis=0), odometry - odometry.mean(axis=0)
    flat = (odometry[:, 0] + 1j * odometry[:, 1]), (gps[:, 0] + 1j * gps[:, 1])

    def distances(angle):
        return np.sqrt(np.abs(flat[0] * np.exp(1j * angle) - flat[1]) ** 2 + (odometry[:, 2] - gps[:, 2]) ** 2)

    low, width = 0.0, math.pi  # ever finer search for the best angle
    for _ in range(40):
        angles = np.linspace(low - width, low + width, 41)
        low, width = min(angles, key=lambda a: (distances(a) ** 2).sum()), width / 4
    return len(pairs), math.sqrt((distances(low) ** 2).mean()), distances(low).max()


def plain_outages(solutions, odometry, pairs):
    found, k = [], 0
    while k < len(solutions):
        if solutions[k].position_type == "RTK_FIXED":
            k += 1
            continue
        first = k
        while k < len(solutions) and solutions[k].position_type != "RTK_FIXED":
            k += 1
        start, end = solutions[first].t_us, solutions[k].t_us if k < len(solutions) else None
        driven = xyz([o for o in odometry if start <= o.t_us and (end is None or o.t_us < end)])
        steps = np.sqrt((np.diff(driven, axis=0) ** 2).sum(axis=1))
        before = max((p for p in pairs if p[0].t_us < start), key=lambda p: (p[0].t_us, p[0].seq), default=None)
        after = min((p for p in pairs if end is not None and p[0].t_us >= end), key=lambda p: (p[0].t_us, p[0].seq), default=None)
        drift = None
        if before and after:
            gps, moved = (xyz([after[i]]) - xyz([before[i]]) for i in (0, 1))
            drift = float(np.linalg.norm(gps - moved))
        found.append((solutions[first].seq, start, end, k - first, float(np.nansum(steps)), drift))
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_jobs_against_plain_search(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    positions, solutions, odometry = (by_run(spark, root, t) for t in ("gps_position", "gps_solution", "odometry"))
    pairs = {run: plain_pairs(positions[run], solutions.get(run, []), odometry.get(run, [])) for run in positions}
    errors = {r.run_id: tuple(r[1:]) for r in jobs.odometry_gps_error(spark, root).collect()}
    assert errors.keys() == positions.keys()
    assert all(_near(errors[run], plain_error(pairs[run])) for run in errors), errors
    expected = {(run, row[0]): row[1:] for run in solutions for row in plain_outages(solutions[run], odometry.get(run, []), pairs.get(run, []))}
    outages = {(r.run_id, r.first_seq): tuple(r[2:]) for r in jobs.fix_outages(spark, root).collect()}
    assert outages.keys() == expected.keys()
    assert all(_near(outages[key], expected[key]) for key in outages)


def test_a_turned_and_shifted_track_has_no_error(spark):
    angle, far = 2.5, 4e6
    rows = [("a", math.cos(k / 9) * k, math.sin(k / 7) * k, k / 50) for k in range(500)]
    pairs = spark.createDataFrame(rows, "run_id string, ox double, oy double, oz double").select(
        "*", (F.col("ox") * math.cos(angle) - F.col("oy") * math.sin(angle) + far).alias("gx"),
        (F.col("ox") * math.sin(angle) + F.col("oy") * math.cos(angle) - far).alias("gy"), (F.col("oz") + 7).alias("gz"))
    (found,) = alignment_error(pairs).collect()
    assert found.n_pairs == 500 and found.max_error_m < 1e-6


def test_pairing_rules(spark):
    track = "run_id string, seq long, t_us long, x double, y double, z double"
    gps = spark.createDataFrame([("a", k, t, 1.0, 1.0, 1.0) for k, t in enumerate((5, 100_000, 200_000, 900_000, 1_000_000))] + [("a", 9, 100_000, math.nan, 1.0, 1.0)], track)
    status = spark.createDataFrame([("a", 0, 10, "RTK_FIXED"), ("a", 1, 200_000, "RTK_FIXED"), ("a", 2, 200_000, None), ("a", 3, 800_000, "RTK_FIXED")],
                                   "run_id string, seq long, t_us long, position_type string")
    odometry = spark.createDataFrame([("a", 0, 50_000, 1.0, 0.0, 0.0), ("a", 1, 150_000, 2.0, 0.0, 0.0), ("a", 2, 100_000, math.inf, 0.0, 0.0),
                                      ("a", 3, 800_000, 4.0, 0.0, 0.0), ("a", 4, 800_000, 5.0, 0.0, 0.0)], track)
    # Before any status; between two equally close samples; a later status of the same time counts; the lower seq; too far.
    assert [(r.seq, r.ox) for r in fixed_pairs(gps, status, odometry).orderBy("seq").collect()] == [(1, 1.0), (3, 4.0)]


def test_outages_at_both_ends(spark):
    kinds = [None, "SINGLE", "RTK_FIXED", "RTK_FIXED", " RTK_FIXED", "RTK_FIXED", "SINGLE"]
    rows = spark.createDataFrame([("a", 10 * k, 100 + k, kind) for k, kind in enumerate(kinds)] + [("b", 0, 1, "RTK_FIXED")],
                                 "run_id string, seq long, t_us long, position_type string")
    assert sorted(map(tuple, fix_outages(rows).collect())) == [("a", 0, 100, 102, 2), ("a", 40, 104, 105, 1), ("a", 60, 106, None, 1)]


def test_distance_of_outages_that_overlap(spark):
    outages = spark.createDataFrame([("a", 0, 0, SPAN_US + 2), ("a", 5, SPAN_US, None), ("a", 9, 3 * SPAN_US, None), (None, 0, 0, None)],
                                    "run_id string, first_seq long, start_us long, end_us long")
    times = [SPAN_US - 1, SPAN_US, SPAN_US + 1, SPAN_US + 2, SPAN_US + 3]
    odometry = spark.createDataFrame([("a", k, t, 2.0 * k * k, 0.0, None if k == 4 else 1.0) for k, t in enumerate(times)] + [(None, 0, 5, 1.0, 1.0, 1.0)],
                                     "run_id string, seq long, t_us long, x double, y double, z double")
    with conf_override(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        found = outage_distance(outages, odometry)
        assert sorted(map(tuple, found.collect())) == [("a", 0, 8.0), ("a", 5, 16.0)]
        # Samples are many and outages few, so no join sorts the samples.
        joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [" in line and "span" in line]
    assert joins and all("ShuffledHashJoin" in line for line in joins)
