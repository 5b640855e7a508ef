"""Mapping jobs: compared with plain searches and vector algebra on the sample
tables, and hand-worked cells."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from roverlake import schemas as S
from roverlake.operators import mapping as M
from roverlake.plans import mapping as jobs
from tests.test_tracks import by_run, whole


def time_of(r):
    return r.t_us if "t_us" in r else r.time.microseconds


def nearest(t, rows):
    """The row closest in time: ties by earlier time, log and position."""
    return min(rows, key=lambda r: (abs(time_of(r) - t), time_of(r), r.log if "log" in r else "", r.seq), default=None)


def quaternion(r):
    q = [r.orientation.re, *(r.orientation.im or [])[:3]]
    return np.array(q) if len(q) == 4 and all(v is not None and math.isfinite(v) for v in q) and any(q) else None


def matrix(q):
    """Rotation matrix of a quaternion of any length."""
    w, x, y, z = q / np.linalg.norm(q)
    return np.array([[1 - 2 * (y * y + z * z), 2 * (x * y - w * z), 2 * (x * z + w * y)],
                     [2 * (x * y + w * z), 1 - 2 * (x * x + z * z), 2 * (y * z - w * x)],
                     [2 * (x * z - w * y), 2 * (y * z + w * x), 1 - 2 * (x * x + y * y)]])


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_samples_taken_together(spark, root):
    tables = {name: by_run(spark, root, name) for name in ("depth_frames", "odometry", "orientations", "joint_states", "point_clouds")}
    expected = []
    for run, frames in tables.pop("depth_frames").items():
        for f in frames:
            t, row = time_of(f), []
            for name, samples in tables.items():
                near = nearest(t, samples.get(run, []))
                found = (near.log, near.seq, time_of(near) - t) if near and "log" in near else (None, near and near.seq, near and time_of(near) - t)
                row += found[name == "odometry":]
            expected.append((run, f.log, f.seq, t, *row))
    assert sorted(map(tuple, jobs.sensor_sync(spark, root).collect()), key=str) == sorted(expected, key=str)


def test_clouds_in_one_map(spark, root, out_dir):
    odometry, orientations = by_run(spark, root, "odometry"), by_run(spark, root, "orientations")
    cells, left_out = defaultdict(Counter), set()
    for run, clouds in by_run(spark, root, "point_clouds").items():
        places, turns = [o for o in odometry.get(run, []) if whole(o)], [o for o in orientations.get(run, []) if quaternion(o) is not None]
        for c in filter(lambda c: c.points, clouds):
            place, turn = nearest(time_of(c), places), nearest(time_of(c), turns)
            if any(r is None or abs(time_of(r) - time_of(c)) > 1_000_000 for r in (place, turn)):
                left_out.add((run, c.log, c.seq))
                continue
            for p in c.points:
                data = np.array((p.data or [])[:3], dtype=float)
                if len(data) == 3 and np.isfinite(data).all():
                    world = matrix(quaternion(turn)) @ data + (place.x, place.y, place.z)
                    cells[run, *np.floor(world / 0.5).astype(int).tolist()][c.log, c.seq] += 1
    found = {tuple(r[:4]): tuple(r[4:]) for r in jobs.cloud_map(spark, root, out_dir).collect()}
    assert found == {key: (sum(n.values()), len(n)) for key, n in cells.items()}
    listed = spark.read.parquet(os.path.join(out_dir, jobs.LEFT_OUT)).collect()
    assert {(r.run_id, r.log, r.seq) for r in listed} == left_out


def test_terrain_from_depth_frames(spark, root, out_dir):
    odometry, orientations = by_run(spark, root, "odometry"), by_run(spark, root, "orientations")
    heights, used = defaultdict(list), set()
    for run, frames in by_run(spark, root, "depth_frames").items():
        places = sorted((o for o in odometry.get(run, []) if whole(o)), key=lambda o: (o.t_us, o.seq))
        turns = [o for o in orientations.get(run, []) if quaternion(o) is not None]
        for f in frames:
            rows, columns = f.vertical_size or 0, f.horizontal_size or 0
            d = np.array(f.distances or [], dtype=float)
            fits = rows > 0 and columns > 0 and len(d) == len(f.remissions or []) == rows * columns and len(f.timestamps or []) == columns
            spans = [f.vertical_interval, f.horizontal_interval]
            if not (fits and np.isfinite(d).any() and f.vertical_projection == f.horizontal_projection == "POLAR" and all(s and len(s) == 2 and np.isfinite(s).all() for s in spans)):
                continue
            used.add((run, f.log, f.seq))
            v, h = np.linspace(*f.vertical_interval, rows), np.linspace(*f.horizontal_interval, columns)
            for j in range(columns):
                t = f.timestamps[j].microseconds
                turn = nearest(t, turns)
                before, after = [o for o in places if o.t_us <= t], [o for o in places if o.t_us > t]
                before = min((o for o in before if o.t_us == before[-1].t_us), key=lambda o: o.seq, default=None)
                if turn is None or abs(time_of(turn) - t) > 1_000_000 or before is None or not after or after[0].t_us - before.t_us > 1_000_000:
                    continue
                share = (t - before.t_us) / (after[0].t_us - before.t_us)
                place = np.array([getattr(before, a) + share * (getattr(after[0], a) - getattr(before, a)) for a in "xyz"])
                for i in range(rows):
                    r = d[i * columns + j]
                    if np.isfinite(r):
                        ray = np.array([np.cos(v[i]) * np.cos(h[j]), np.cos(v[i]) * np.sin(h[j]), -np.sin(v[i])])
                        world = matrix(quaternion(turn)) @ (r * ray) + place
                        heights[run, *np.floor(world[:2] / 0.5).astype(int).tolist()].append(world[2])
    found = {tuple(r[:3]): tuple(r[3:]) for r in jobs.elevation_map(spark, root, out_dir).collect()}
    assert found.keys() == heights.keys()
    for key, z in heights.items():
        assert found[key][0] == len(z) and np.allclose(found[key][1:], (min(z), max(z)), atol=1e-6)
    frames = {(r.run_id, r.log, r.seq) for r in spark.read.parquet(os.path.join(root, "depth_frames.parquet")).collect()}
    listed = {(r.run_id, r.log, r.seq) for r in spark.read.parquet(os.path.join(out_dir, jobs.LEFT_OUT)).collect()}
    assert listed == frames - used


def test_visits(spark, root):
    expected = {}
    for run, rows in by_run(spark, root, "odometry").items():
        last = None
        for o in rows:
            if o.x is None or o.y is None or not (math.isfinite(o.x) and math.isfinite(o.y)):
                continue
            key = run, math.floor(o.x), math.floor(o.y)
            n, visits, first, _ = expected.get(key, (0, 0, o.t_us, None))
            expected[key] = n + 1, visits + (key != last), first, o.t_us
            last = key
    found = {tuple(r[:3]): tuple(r[3:]) for r in jobs.terrain_coverage(spark, root).collect()}
    assert found == expected


def test_visits_across_stretches_of_a_run(spark):
    spark.conf.set("roverlake.bucketRows", "3")
    try:
        xs = [0.5, 0.9, 0.1, 0.2, 1.5, math.nan, 1.2, -0.5, 0.3, 0.3]
        rows = [("a", 2 * k, 100 - k, x, 0.0, math.nan) for k, x in enumerate(xs)]
        found = sorted(map(tuple, M.terrain_coverage(spark.createDataFrame(rows, S.ODOMETRY)).collect()))
    finally:
        spark.conf.unset("roverlake.bucketRows")
    assert found == [("a", -1, 0, 1, 1, 93, 93), ("a", 0, 0, 6, 2, 100, 91), ("a", 1, 0, 2, 1, 96, 94)]
