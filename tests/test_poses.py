"""Pose files: selection by name, time from the name, ordering, and
rejection of bad names and bodies."""

from __future__ import annotations

import json

from roverlake.sources import odometry_json as J


def body(x):
    return json.dumps({"data": {"covariance": [[0.0] * 6] * 6,
                                "orientation": {"w": 1.0, "x": 0.0, "y": 0.0, "z": 0.0},
                                "translation": [x, 0.0, 0.0]},
                       "metadata": {"childTime": {"microseconds": 1}, "msgVersion": 1}}, indent=2)


def test_poses_are_ordered_by_time_from_the_name(spark):
    rows = [("r", "odom_10.json", body(1.0)), ("r", "odom_9.json", body(2.0)),
            ("r", "odom_12_x.v2.json", body(3.0)), ("r", "odom_6.txt", body(4.0)),
            ("r", "_odom_1.json", body(5.0)), ("r", "odom_latest.json", body(6.0)),
            ("r", "odom_13.json", '{"data": {"translation": [1.0, 2.0')]
    parsed = J.parse_poses(spark.createDataFrame(rows, "run_id STRING, file_name STRING, "
                                                       "body STRING"))
    got = [(r.seq, r.t_us, r.x) for r in J.accepted_poses(parsed).orderBy("seq").collect()]
    assert got == [(0, 9, 2.0), (1, 10, 1.0), (2, 12, 3.0)]
    rejected = {r.file_name: r.reason for r in J.rejected_poses(parsed).collect()}
    assert rejected == {"odom_latest.json": "bad_name", "odom_13.json": "bad_body"}
