"""Streaming jobs survive stops and restarts on their checkpoint: every
input row is stored once, and only files that are new are read again."""

from __future__ import annotations

import os

from roverlake import schemas as S
from roverlake.streaming.odometry_ingest import ingest_once, stored_odometry_summary
from roverlake.streaming.pending_logs import emitted_pending, pending_once


def _land(spark, rows, schema, folder, name):
    staged = folder + "_staged_" + name
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(staged):
        if f.endswith(".parquet"):
            os.replace(os.path.join(staged, f), os.path.join(folder, f"{name}-{f}"))


def test_odometry_ingest_restarts_without_loss_or_duplicates(spark, out_dir):
    landing, table, ckpt = (os.path.join(out_dir, p) for p in ("landing", "table", "ckpt"))
    first = [("a", i, 1000 + i, 0.0, 0.0, 0.0) for i in range(5)]
    # A late row: its time is earlier than the rows already stored.
    second = [("a", 5, 900, 1.0, 0.0, 0.0), ("b", 0, 50, 0.0, 0.0, 0.0)]
    _land(spark, first, S.ODOMETRY, landing, "w0")
    ingest_once(spark, landing, table, ckpt)
    _land(spark, second, S.ODOMETRY, landing, "w1")
    ingest_once(spark, landing, table, ckpt)
    ingest_once(spark, landing, table, ckpt)
    got = {r.run_id: (r.n_rows, r.max_seq) for r in stored_odometry_summary(spark, table).collect()}
    assert got == {"a": (6, 5), "b": (1, 0)}
    assert sorted(os.listdir(table)) == ["_spark_metadata", "run_id=a", "run_id=b"]


def test_pending_logs_are_emitted_once(spark, out_dir):
    landing, out, ckpt = (os.path.join(out_dir, p) for p in ("landing", "out", "ckpt"))
    converted = spark.createDataFrame([("a", "x.log", "s", 1, 1)], S.CONVERTED)
    row = ("a", "y.log", "s", 0, 10, 100, 5)
    _land(spark, [("a", "x.log", "s", 0, 10, 100, 5), row], S.LOG_FILES, landing, "w0")
    pending_once(spark, landing, converted, out, ckpt)
    # The same listing row is listed again, next to a new one.
    _land(spark, [row, ("b", "z.log", "s", 0, 1, 1, 1)], S.LOG_FILES, landing, "w1")
    pending_once(spark, landing, converted, out, ckpt)
    got = sorted(tuple(r) for r in emitted_pending(spark, out).collect())
    assert got == [("a", "y.log", "s"), ("b", "z.log", "s")]
