"""Raw sample logs, read in one walk: against a plain decode of the sample
tables, and on small logs that the tests make up, damaged ones included."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from roverlake import schemas as S
from roverlake.codecs.log_file import read_log, sample_values
from roverlake.codecs.msgpack import MessagePackError, pack, unpack, value_end
from roverlake.plans import raw_logs as jobs
from roverlake.sinks import log_store
from roverlake.sinks.log_store import add_logs, rejected_files, stored_samples
from roverlake.sources.raw_logs import NAVIGATION_STREAMS
from roverlake.streaming.log_ingest import start_log_ingest

ODOMETRY, _, SOLUTION, *_ = NAVIGATION_STREAMS


def plain_logs(spark, root):
    """Accepted files of a table folder, decoded whole, in run order."""
    logs = []
    for r in spark.read.parquet(os.path.join(root, "sample_logs.parquet")).collect():
        try:
            content = unpack(bytes(r.content))
        except MessagePackError:
            continue
        if isinstance(content, dict):
            logs.append((r.run_id, r.chunk_no, r.log, content))
    return sorted(logs, key=lambda x: x[:3])


def plain_samples(logs):
    """(run, stream) -> its (time, sample) pairs through all files."""
    found = defaultdict(list)
    for run, _, _, content in logs:
        for stream, samples in content.items():
            if not stream.endswith(".meta"):
                times = content.get(stream + ".meta", {}).get("timestamps", [])
                found[run, stream] += [(times[k] if k < len(times) else s["time"]["microseconds"], s) for k, s in enumerate(samples)]
    return found


def cell(x):
    return "NaN" if isinstance(x, float) and math.isnan(x) else x


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_stream_tables_parts_and_fields_against_plain_decode(spark, data_root, out_dir, folder):
    root = os.path.join(data_root, folder)
    logs = plain_logs(spark, root)
    samples = plain_samples(logs)
    expected = []
    for (run, stream), rows in samples.items():
        for seq, (t, s) in enumerate(rows):
            data = (s.get("position") or {}).get("data") or [None] * 3
            if stream in NAVIGATION_STREAMS:
                expected.append((run, stream, seq, t, *(cell(None if v is None else float(v)) for v in data), s.get("positionType")))
    found = [tuple(map(cell, r)) for r in jobs.logs_to_stream_tables(spark, root, os.path.join(out_dir, "store")).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)

    parts = jobs.split_logs(spark, root, os.path.join(out_dir, "parts"), part_samples=100).collect()
    assert sorted(map(tuple, parts)) == sorted(
        (run, stream, p, len(rows[p * 100:p * 100 + 100]), rows[p * 100][0], rows[p * 100:p * 100 + 100][-1][0])
        for (run, stream), rows in samples.items() for p in range(-(-len(rows) // 100)))
    for (run, stream), rows in samples.items():
        again = []
        for p in range(-(-len(rows) // 100)):
            with open(os.path.join(out_dir, "parts", run, f"{stream}.{p}.log.msgpack"), "rb") as part:
                content = unpack(part.read())
            again += zip(content[stream + ".meta"]["timestamps"], content[stream])
        assert repr(again) == repr(rows)

    fields = defaultdict(lambda: [0, set(), set(), 0, []])

    def walk(value, path, stream, sample):
        for key, v in value.items() if isinstance(value, dict) else (("[]", v) for v in value):
            at = f"{path}.{key}" if path else key
            kind = {dict: "map", list: "list", int: "integer", float: "float", str: "string", type(None): "nil"}[type(v)]
            row = fields[stream, at, kind]
            row[0] += 1
            row[1].add(sample)
            row[2].add(sample[0])
            row[3] += v != v
            if isinstance(v, (int, float)) and math.isfinite(v):
                row[4].append(float(v))
            if isinstance(v, (dict, list)):
                walk(v, at, stream, sample)

    for (run, stream), rows in samples.items():
        for k, (_, s) in enumerate(rows):
            walk(s, "", stream, (run, k))
    got = sorted(map(tuple, jobs.log_field_inventory(spark, root, os.path.join(out_dir, "fields")).collect()))
    assert got == sorted((*key, n, len(s), len(r), nan, min(v, default=None), max(v, default=None)) for key, (n, s, r, nan, v) in fields.items())


def log(**streams):
    """A made-up log: stream values by short name, and no logger's times."""
    names = {"odometry": ODOMETRY, "solution": SOLUTION}
    return pack({names.get(k, k): v for k, v in streams.items()})


def at(t, **fields):
    return {"time": {"microseconds": t}, **fields}


GOOD = log(odometry=[at(1, position={"data": [0, 1.5, math.inf]}), at(1, position={"data": [0, 1.5, math.inf]})], solution=[at(2, positionType="SINGLE")])
# Files damaged on purpose, for the test.
BAD = {"cut.log": GOOD[:-1], "more.log": GOOD + b"\xc0", "list.log": pack([1]), "none.log": b"", "number.log": b"\x07", "value.log": log(odometry=3),
       "item.log": log(odometry=[at(1), 5]), "key.log": b"\x81\x01\x90", "unused.log": b"\x81\xa1a\x91\xc1"}


def table(spark, rows):
    return spark.createDataFrame([(run, name, chunk, bytearray(content)) for run, name, chunk, content in rows], S.SAMPLE_LOGS)


def rows_of(spark, store):
    return sorted((r.run_id, r.stream, r.seq, r.t_us, r.log, r.pos) for r in stored_samples(spark, store).collect())


def test_broken_files_are_set_aside_with_a_reason(spark, out_dir):
    add_logs(table(spark, [("a", "x.log", 0, GOOD)] + [("a", name, 1, content) for name, content in BAD.items()]), out_dir)
    reasons = {r.log: r.reason for r in rejected_files(spark, out_dir).collect()}
    assert reasons.keys() == BAD.keys()
    assert (reasons["cut.log"], reasons["more.log"], reasons["list.log"], reasons["none.log"]) == ("truncated", "bytes after the map", "not a map", "empty file")
    assert rows_of(spark, out_dir) == [("a", SOLUTION, 0, 2, "x.log", 0), ("a", ODOMETRY, 0, 1, "x.log", 0), ("a", ODOMETRY, 1, 1, "x.log", 1)]


def test_adding_again_and_a_job_that_fails_before_its_records(spark, out_dir, monkeypatch):
    first, late = ("a", "x.10.log", 10, GOOD), ("a", "x.9.log", 9, GOOD)
    add_logs(table(spark, [first, first]), out_dir)
    add_logs(table(spark, [first]), out_dir)

    def fail(_):
        raise RuntimeError("made up: the job stops after its samples were written")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(log_store, "file_counts", fail)
        add_logs(table(spark, [first, late]), out_dir)
    assert len(rows_of(spark, out_dir)) == 3
    add_logs(table(spark, [first, late]), out_dir)
    odometry = [r[2:] for r in rows_of(spark, out_dir) if r[1] == ODOMETRY]
    assert odometry == [(0, 1, "x.9.log", 0), (1, 1, "x.9.log", 1), (2, 1, "x.10.log", 0), (3, 1, "x.10.log", 1)]


def test_empty_store(spark, out_dir):
    add_logs(table(spark, []), out_dir)
    assert rows_of(spark, out_dir) == [] and rejected_files(spark, out_dir).collect() == []


def test_logs_arriving_as_a_stream(spark, out_dir):
    landing, store, checkpoint = (os.path.join(out_dir, p) for p in ("landing", "store", "checkpoint"))
    waves = [[("a", "x.1.log", 1, GOOD), ("a", "cut.log", 2, GOOD[:-1])], [("a", "x.log", 0, GOOD), ("a", "x.1.log", 1, GOOD)], [("a", "cut.log", 2, GOOD[:-1])]]
    for wave in waves:
        table(spark, wave).write.mode("append").parquet(landing)
        for _ in range(2):
            start_log_ingest(spark, landing, store, checkpoint).awaitTermination()
    assert [r[2:] for r in rows_of(spark, store) if r[1] == ODOMETRY] == [(k, 1, name, k % 2) for k, name in enumerate(["x.log"] * 2 + ["x.1.log"] * 2)]
    assert [r.log for r in rejected_files(spark, store).collect()] == ["cut.log"]


def test_extensions_and_deep_nesting_are_stepped_over():
    extension = b"\x81\xa1e\x92\xd4\x01\x00\xc7\x03\x05abc"
    blob = b"\x81\xa1s\x91" + extension
    assert read_log(blob)["s"].bounds == [4, len(blob)]
    assert list(sample_values(blob, 4)) == [("e", "list", None), ("e.[]", "extension", None), ("e.[]", "extension", None)]
    deep = b"\x91" * 100_000 + b"\xc0"
    assert value_end(deep, 0) == len(deep)
    with pytest.raises(MessagePackError):
        value_end(deep[:-1], 0)
