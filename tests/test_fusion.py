"""The fused track against a dense least-squares solution of each whole run."""

from __future__ import annotations

import os

import numpy as np
import pytest

from roverlake.operators.fusion import fused_track
from roverlake.operators.tracks import fixed_pairs
from roverlake.plans import tracks as jobs
from roverlake.tables import TableSet
from tests.test_tracks import by_run, plain_pairs, whole, xyz


def plain_track(odometry, pairs):
    """Positions that minimise the sum as it is stated, all at once."""
    rows = [o for o in odometry if whole(o)]
    place, o = {r.seq: k for k, r in enumerate(rows)}, xyz(rows)
    start = xyz([g for g, _ in pairs[:1]])
    steps = np.diff(np.eye(len(rows)), axis=0)
    gps = np.zeros((len(pairs), len(rows)))
    gps[range(len(pairs)), [place[r.seq] for _, r in pairs]] = 0.05
    right = np.concatenate([np.diff(o, axis=0), 0.05 * (xyz([g for g, _ in pairs]) - start)])
    return {r.seq: p for r, p in zip(rows, np.linalg.lstsq(np.concatenate([steps, gps]), right, rcond=None)[0] + start)}


@pytest.fixture(scope="module")
def expected(spark, data_root):
    root = os.path.join(data_root, "odd")
    positions, solutions, odometry = (by_run(spark, root, t) for t in ("gps_position", "gps_solution", "odometry"))
    pairs = {run: plain_pairs(positions.get(run, []), solutions.get(run, []), rows) for run, rows in odometry.items()}
    short = sorted((run for run in odometry if pairs[run]), key=lambda run: len(odometry[run]))[:5]
    return root, {run: plain_track(odometry[run], pairs[run]) for run in short}, {run for run in odometry if not pairs[run]}, odometry


def test_track_against_dense_solution(spark, expected):
    root, tracks, without, odometry = expected
    found = {(r.run_id, r.seq): r for r in jobs.fused_track(spark, root).collect()}
    assert found.keys() == {(run, o.seq) for run, rows in odometry.items() for o in rows if whole(o)}
    for run, track in tracks.items():
        assert max(np.abs(xyz([found[run, seq]])[0] - p).max() for seq, p in track.items()) < 1e-6
    assert all((r.x is None) == (run in without) for (run, _), r in found.items())


def test_stretches_give_the_track_of_the_whole_run(spark, expected):
    root, tracks, _, _ = expected
    t = TableSet(spark, root)
    pairs = fixed_pairs(t.gps_position, t.gps_solution, t.odometry)
    run = max(tracks, key=lambda r: len(tracks[r]))
    whole_run, cut = ({r.seq: r for r in fused_track(t.odometry.where(t.odometry.run_id == run), pairs, *size).collect()} for size in ((10 ** 6, 0), (60, 400)))
    assert whole_run.keys() == cut.keys() and max(np.abs(xyz([whole_run[s]]) - xyz([cut[s]])).max() for s in cut) < 1e-6
