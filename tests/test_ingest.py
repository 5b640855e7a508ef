"""Ingest on small hand-made rows: what is converted, stored and rejected."""

from __future__ import annotations

import os

import pytest

from roverlake import schemas as S
from roverlake.functions.depth import shape_reason
from roverlake.plans import ingest, kpis
from roverlake.sinks.files import file_store, write_atomic
from roverlake.sources import log_listing as L
from roverlake.sources.odometry_json import parse_poses, read_pose_files

STREAM = "coyote3_odometry.odometry_samples"
POSE = '{"data": {"translation": [%s, 0.0, 0.0]}}'


def listing(spark, *logs):
    return spark.createDataFrame([("0042", log, stream, chunk, n, 1, 1) for log, stream, chunk, n in logs],
                                 "run_id string, log string, stream string, chunk_no int, n_samples long, size_bytes long, modified_us long")


def convert(spark, listed, done, odometry, out):
    pending = L.pending_inputs(listed, done)
    written = L.convert_pending(pending, listed, {"odometry": odometry}, out)
    return {(r["log"], r["stream"]): r.n_rows for r in written.collect()}


def test_only_pending_logs_are_converted_and_nothing_twice(spark, out_dir):
    odometry = spark.createDataFrame([("0042", i, i, 0.0, 0.0, 0.0) for i in range(12)], S.TABLES["odometry"])
    nothing = spark.createDataFrame([], "run_id string, log string, stream string")
    done = spark.createDataFrame([("0042", "a.log", STREAM)], nothing.schema)
    # Ten samples listed, twelve there: the last log has the rest.
    listed = listing(spark, ("a.log", STREAM, 0, 4), ("a.1.log", STREAM, 1, 6))
    assert convert(spark, listed, done, odometry, f"{out_dir}/part") == {("a.1.log", STREAM): 8}
    # A retry before the record step replaces the log.
    assert convert(spark, listed, done, odometry, f"{out_dir}/part") == {("a.1.log", STREAM): 8}
    assert spark.read.parquet(f"{out_dir}/part/odometry").count() == 8
    # A log listed later finds its samples stored already.
    first = listing(spark, ("a.log", STREAM, 0, 4))
    assert convert(spark, first, nothing, odometry, f"{out_dir}/grow") == {("a.log", STREAM): 12}
    assert convert(spark, listed, done, odometry, f"{out_dir}/grow") == {}
    assert spark.read.parquet(f"{out_dir}/grow/odometry").count() == 12


def test_streams_without_a_table_are_named(spark, data_root, out_dir):
    ingest.ingest_incremental(spark, os.path.join(data_root, "sf0.01"), out_dir)
    named = spark.read.parquet(os.path.join(out_dir, "_without_samples")).where("reason = 'no_table'")
    assert {r.stream for r in named.collect()} == {"coyote3_guidance_rappel.winch_commands"}
    records = spark.read.parquet(os.path.join(out_dir, "_conversions"))
    assert records.where("stream like '%winch%' and n_rows <> 0").count() == 0
    stored = spark.read.parquet(os.path.join(out_dir, "odometry"))
    assert records.where(f"stream = '{STREAM}'").agg({"n_rows": "sum"}).first()[0] == stored.count()
    assert stored.count() == stored.select("run_id", "seq").distinct().count()


def test_run_ids_stay_text(spark, out_dir):
    root = f"{out_dir}/tables"
    for name in S.BUNDLE_STREAMS:
        fields = S.TABLES[name].fieldNames()
        row = tuple({"run_id": "0042", "position_type": "SINGLE"}.get(f, 1 if f in ("seq", "t_us") else 1.0) for f in fields)
        spark.createDataFrame([row], S.TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    assert {r.run_id for r in ingest.write_stream_tables(spark, root).collect()} == {"0042"}


def test_corrupt_sizes_reject_one_frame_only(spark):
    frames = spark.createDataFrame([(100_000, 100_000, [1.0]), (1, 1, [1.0])], "vertical_size int, horizontal_size int, distances array<double>")
    frames = frames.selectExpr("*", "distances AS remissions", "distances AS timestamps")
    assert [r[0] for r in frames.select(shape_reason()).collect()] == ["distances", None]


# Deliberately corrupted bodies, made up for the test.
@pytest.mark.parametrize("body", [POSE % 1 + " x", POSE % 1 + POSE % 2, POSE % 1 + "]", "[" + POSE % 1 + "]", POSE % '"NaN"', POSE % "NaN",
                                  POSE % 1 + "," + POSE % 2, POSE % "null", "", None, "7"])
def test_bodies_that_are_not_one_object_are_rejected(spark, body):
    rows = spark.createDataFrame([("r", "odometry_5.json", body), ("r", "odometry_6.json", "\n" + POSE % 1.5 + " \n")], "run_id string, file_name string, body string")
    assert {r.t_us: r.reason for r in parse_poses(rows).collect()} == {5: "bad_body", 6: None}


def test_pose_folders_and_json_kpis(spark, out_dir):
    """Two runs: one drives 0-1-3 m between idle ends, one never moves."""
    for run, xs in (("one", (0, 0, 1, 3, 3)), ("two", (5, 5))):
        for i, x in enumerate(xs):
            write_atomic(f"file:{out_dir}/logs", f"{run}/odom/odometry_{i}000000.json", (POSE % float(x)).encode())
    poses = read_pose_files(spark, f"{out_dir}/logs/*/odom")
    assert {r.run_id for r in poses.collect()} == {"one", "two"}
    poses.write.parquet(f"{out_dir}/odometry_json.parquet")
    spark.createDataFrame([], S.TABLES["rover_runs"]).write.parquet(f"{out_dir}/rover_runs.parquet")
    found = {r.run_id: (r.n_samples, r.distance_m, r.drive_s, r.speed_mps) for r in kpis.json_run_kpis(spark, out_dir).collect()}
    assert found == {"one": (2, 2.0, 1.0, 2.0), "two": (0, 0.0, None, None)}


def test_exports_refuse_stores_they_cannot_write():
    with pytest.raises(ValueError, match="nosuch"):
        file_store("nosuch://bucket/folder")
