"""Hand-worked cases for depth frames, joint states, orientations, point
clouds and pose file names."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from roverlake import schemas as S
from roverlake.codecs.ply import decode_ply
from roverlake.functions.names import timestamp_from_filename
from roverlake.functions.records import nan_to_null
from roverlake.operators import samples as P
from roverlake.sinks import exports as X

INF = math.inf


def frame(spark, distances, remissions=None, times=(10, 20, 30), v=2, h=3, seq=0, t=100,
          log="velodyne.log"):
    remissions = remissions if remissions is not None else [0.5] * len(distances)
    row = ("r", log, seq, {"microseconds": t}, [{"microseconds": x} for x in times],
           [float(d) for d in distances], [float(x) for x in remissions], "linear", "linear",
           [0.0, 1.0], [0.0, 2.0], v, h)
    return spark.createDataFrame([row], S.DEPTH_FRAMES)


FRAME = [1, 2, INF, 3, 5, 4]


# --- Joint states and orientations. -------------------------------------

def joints(spark, names, elements):
    return spark.createDataFrame([("r", "hbridge.log", 0, {"microseconds": 5}, names, elements)],
                                 S.JOINT_STATES)


def test_joint_pairing_stops_at_shorter_list_and_last_name_wins(spark):
    e = [{"position": float(i), "speed": 0.0, "effort": 0.0} for i in range(3)]
    got = {r.joint: r.position for r in
           P.joint_state_map(joints(spark, ["a", "b", "a", "c"], e)).collect()}
    assert got == {"a": 2.0, "b": 1.0}


RECORD = "STRUCT<p: DOUBLE, q: ARRAY<DOUBLE>, r: DOUBLE>"


@pytest.mark.parametrize("into_lists, q", [(False, "NaN"), (True, None)])
def test_nan_to_null_records_and_lists(spark, into_lists, q):
    df = spark.sql(f"SELECT CAST(named_struct('p', double('NaN'), 'q', array(double('NaN')), "
                   f"'r', double('inf')) AS {RECORD}) AS rec")
    out = df.select(nan_to_null(F.col("rec"), df.schema["rec"].dataType, into_lists)
                    .alias("rec")).collect()[0].rec
    assert out.p is None and out.r == INF
    assert (str(out.q[0]) if out.q[0] is not None else None) == (None if q is None else "nan")


def test_cloud_points_round_to_single_precision(spark):
    clouds = spark.createDataFrame(
        [("r", "c.log", 0, {"microseconds": 1}, [{"data": [0.1, 0.2, 0.3, 9.0]}])],
        S.POINT_CLOUDS)
    p = P.cloud_points(clouds).collect()[0]
    assert float(p.x) == pytest.approx(0.10000000149011612, abs=0)


def test_cloud_export_names_folder_after_first_sample_even_if_empty(spark, out_dir):
    clouds = spark.createDataFrame(
        [("r", "c.log", 0, {"microseconds": 100}, []),
         ("r", "c.log", 1, {"microseconds": 200}, [{"data": [1.0, 2.0, 3.0]}])],
        S.POINT_CLOUDS)
    report = {r.path: r.status for r in X.export_cloud_ply(clouds, out_dir).collect()}
    assert report == {"r/cloud_100/cloud_100.ply": "skipped",
                      "r/cloud_100/cloud_200.ply": "written"}
    pts = decode_ply(open(os.path.join(out_dir, "r/cloud_100/cloud_200.ply"), "rb").read())
    assert pts.tolist() == [[1.0, 2.0, 3.0]]
    assert not os.path.exists(os.path.join(out_dir, "r/cloud_100/cloud_100.ply"))


@pytest.mark.parametrize("name, t", [
    ("odom_10.json", 10), ("odom_12_x.v2.json", 12), ("odometry_latest_3.json", None),
    ("joints_state_12.json", None), ("odom_6.txt", 6)])
def test_timestamp_from_filename(spark, name, t):
    df = spark.createDataFrame([(name,)], "file_name STRING")
    assert df.select(timestamp_from_filename(F.col("file_name"))).collect()[0][0] == t


def test_joint_json_files_hold_one_object_per_path(spark, out_dir):
    e = [{"position": math.nan, "speed": INF, "effort": 1.0},
         {"position": 2.0, "speed": 0.0, "effort": 0.0}]
    rows = [("r", "hb.log", 0, {"microseconds": 7}, ["a", "b"], e),
            # Same time as the first sample: the higher seq wins the path.
            ("r", "hb.log", 1, {"microseconds": 7}, ["c"], e[:1])]
    joints = spark.createDataFrame(rows, S.JOINT_STATES)
    report = X.export_joint_json(joints, out_dir).collect()
    assert {(r.path, r.joint) for r in report} == {("r/joints_state_7/joints_state_7.json", "c")}
    text = open(os.path.join(out_dir, "r/joints_state_7/joints_state_7.json")).read()
    assert json.loads(text.replace('"Infinity"', '"inf"')) == \
        {"c": {"position": None, "speed": "inf", "effort": 1.0}}


def test_orientation_json_keeps_nulls_as_fields(spark, out_dir):
    rows = [("r", "x.log", 0, {"microseconds": 3}, {"re": math.nan, "im": [math.nan, 1.0, 2.0]},
             None)]
    samples = spark.createDataFrame(rows, S.ORIENTATIONS)
    X.export_orientation_json(samples, out_dir).collect()
    doc = json.load(open(os.path.join(out_dir, "r/orientation_sample_3/orientation_sample_3.json")))
    assert doc == {"time": {"microseconds": 3}, "orientation": {"re": None, "im": [None, 1.0, 2.0]},
                   "position": None}


def test_depth_header_parses_back_to_the_frame_fields(spark, data_root):
    from roverlake.plans import sensors
    root = os.path.join(data_root, "odd")
    meta = sensors.depth_metadata(spark, root).alias("m")
    frames = spark.read.parquet(os.path.join(root, "depth_frames.parquet")).alias("f")
    joined = meta.join(frames, ["run_id", "log", "seq"])
    fields = ["vertical_projection", "horizontal_projection", "vertical_interval",
              "horizontal_interval", "vertical_size", "horizontal_size"]
    rows = joined.select(*[F.col(f"m.{c}").eqNullSafe(F.col(f"f.{c}")).alias(c) for c in fields],
                         F.col("m.header")).collect()
    assert rows and all(all(r[c] for c in fields) for r in rows)
    assert all(set(json.loads(r.header)) == set(fields) for r in rows)


def test_tiff_scan_gives_back_the_frame(spark, out_dir):
    from roverlake.session import conf_override
    from roverlake.sources.tiff import READ_BATCH, depth_frames_from_tiffs
    X.export_depth_tiff(frame(spark, FRAME, remissions=[0.1, 0.2, 0.3, 0.4, 0.5, 0.6]), out_dir)
    with conf_override(spark, READ_BATCH):
        got = depth_frames_from_tiffs(spark, out_dir).collect()
    assert len(got) == 1
    r = got[0]
    assert r.path == "r/depth_100/depth_100.tiff"
    assert r.distances == [1, 2, INF, 3, 5, 4]
    assert r.remissions == pytest.approx([0.1, 0.2, 0.3, 0.4, 0.5, 0.6])
    assert [t.microseconds for t in r.timestamps] == [10, 20, 30]
    assert (r.vertical_size, r.horizontal_size, r.vertical_interval) == (2, 3, [0.0, 1.0])
