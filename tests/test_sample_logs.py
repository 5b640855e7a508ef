"""MessagePack sample logs: the codec against bytes from the format
specification, and the log scan over files the test writes."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import types as T

from roverlake.codecs.msgpack import MessagePackError, pack, unpack
from roverlake.sources.sample_logs import scan_log_errors, scan_logs

# Encodings written out by hand from the format specification.
SPEC_BYTES = [
    (None, b"\xc0"), (True, b"\xc3"), (False, b"\xc2"), (5, b"\x05"), (-3, b"\xfd"),
    (0.5, b"\xcb\x3f\xe0\x00\x00\x00\x00\x00\x00"), ("ab", b"\xa2ab"),
    ([1, 2], b"\x92\x01\x02"), ({"a": 1}, b"\x81\xa1a\x01"),
]


@pytest.mark.parametrize("value, blob", SPEC_BYTES)
def test_codec_matches_specification_bytes(value, blob):
    assert unpack(blob) == value
    assert pack(value) == blob


def test_codec_reads_wider_forms():
    assert unpack(b"\xcd\x01\x00") == 256
    assert unpack(b"\xd0\x80") == -128
    assert unpack(b"\xca\x3f\x80\x00\x00") == 1.0
    assert unpack(b"\xd9\x03abc") == "abc"
    assert unpack(b"\xdc\x00\x01\xc0") == [None]
    assert unpack(b"\xc4\x02\x00\x01") == b"\x00\x01"


def test_codec_round_trips_nested_values():
    value = {"s": [{"time": {"microseconds": 1 << 50}, "x": [1.5, math.inf, -2.0]}] * 20,
             "long": "é" * 300, "n": -(1 << 40)}
    assert unpack(pack(value)) == value


def test_codec_rejects_truncated_and_extension_bytes():
    with pytest.raises(MessagePackError):
        unpack(b"\x92\x01")
    with pytest.raises(MessagePackError):
        unpack(b"\xd4\x01\x00")


SAMPLE = T.StructType([
    T.StructField("time", T.StructType([T.StructField("microseconds", T.LongType())])),
    T.StructField("value", T.DoubleType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])


def _write(root, run, log, content: bytes):
    os.makedirs(os.path.join(root, run), exist_ok=True)
    with open(os.path.join(root, run, log + ".msgpack"), "wb") as fh:
        fh.write(content)


def test_scan_keeps_list_order_stream_and_range(spark, out_dir):
    samples = [{"time": {"microseconds": 100 - i}, "value": float(i), "tags": ["t"], "extra": 1}
               for i in range(5)]
    _write(out_dir, "run_a", "imu.log", pack({"imu.samples": samples, "other": [{}]}))
    _write(out_dir, "run_a", "imu.1.log", pack({"imu.samples": samples[:2]}))
    _write(out_dir, "run_b", "imu.log", pack({"imu.samples": [{"value": math.nan}]}))
    _write(out_dir, "run_b", "broken.log", b"\x92\x01")
    glob = os.path.join(out_dir, "*")
    got = sorted((r.run_id, r.log, r.seq, r.time.microseconds if r.time else None, r.value)
                 for r in scan_logs(spark, glob, SAMPLE, "imu.samples").collect())
    assert got[:2] == [("run_a", "imu.1.log", 0, 100, 0.0), ("run_a", "imu.1.log", 1, 99, 1.0)]
    assert [g[2:4] for g in got[2:7]] == [(i, 100 - i) for i in range(5)]
    assert got[7][:4] == ("run_b", "imu.log", 0, None) and math.isnan(got[7][4])
    ranged = scan_logs(spark, glob, SAMPLE, "imu.samples", start=1, end=3)
    assert sorted((r.log, r.seq) for r in ranged.where("run_id = 'run_a'").collect()) == \
        [("imu.1.log", 1), ("imu.log", 1), ("imu.log", 2)]
    every = scan_logs(spark, glob, SAMPLE)
    assert {r.stream for r in every.collect()} == {"imu.samples", "other"}
    errors = [(r.run_id, r.log) for r in scan_log_errors(spark, glob).collect()]
    assert errors == [("run_b", "broken.log")]


def test_lazy_walk_matches_full_decode():
    from roverlake.codecs.msgpack import check, iter_map_arrays
    value = {"a": [{"x": i, "s": "é" * i} for i in range(40)], "b": [1.5, None], "c": 7}
    blob = pack(value)
    check(blob)
    assert [(k, i, v) for k, i, v in iter_map_arrays(blob)] == \
        [("a", i, v) for i, v in enumerate(value["a"])] + [("b", 0, 1.5), ("b", 1, None)]
    assert [v for _, _, v in iter_map_arrays(blob, "b")] == [1.5, None]
    with pytest.raises(MessagePackError):
        check(blob[:-1])
