"""Declared schemas of the rover tables.

Stream tables start with ``run_id, seq, t_us``: the run (recording
session), the zero-based position of the sample in storage order, and its
time in integer microseconds since the epoch (UTC, no zone).  Sensor tables
keep the nested sample record (``time.microseconds`` and the sensor
payload) plus the chunk file it came from (``log``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_KEY = [
    T.StructField("run_id", T.StringType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("t_us", T.LongType(), False),
]

_XYZ = [T.StructField(c, T.DoubleType()) for c in ("x", "y", "z")]
_DXYZ = [T.StructField(c, T.DoubleType()) for c in ("dx", "dy", "dz")]

TIME = T.StructType([T.StructField("microseconds", T.LongType())])

ODOMETRY = T.StructType(_KEY + _XYZ)
ODOMETRY_DELTA = T.StructType(_KEY + _DXYZ)
GPS_POSITION = T.StructType(_KEY + _XYZ)
GPS_SOLUTION = T.StructType(_KEY + [T.StructField("position_type", T.StringType())])

ROVER_RUNS = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("mode", T.StringType()),
    T.StructField("until_s", T.DoubleType()),
    T.StructField("from_s", T.DoubleType()),
    T.StructField("site", T.StringType()),
    T.StructField("rover", T.StringType()),
    T.StructField("started_us", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("notes", T.StringType()),
])

_SENSOR_KEY = [
    T.StructField("run_id", T.StringType(), False),
    T.StructField("log", T.StringType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("time", TIME, False),
]

DEPTH_FRAMES = T.StructType(_SENSOR_KEY + [
    T.StructField("timestamps", T.ArrayType(TIME)),
    T.StructField("distances", T.ArrayType(T.DoubleType())),
    T.StructField("remissions", T.ArrayType(T.DoubleType())),
    T.StructField("vertical_projection", T.StringType()),
    T.StructField("horizontal_projection", T.StringType()),
    T.StructField("vertical_interval", T.ArrayType(T.DoubleType())),
    T.StructField("horizontal_interval", T.ArrayType(T.DoubleType())),
    T.StructField("vertical_size", T.IntegerType()),
    T.StructField("horizontal_size", T.IntegerType()),
])

POINT = T.StructType([T.StructField("data", T.ArrayType(T.DoubleType()))])
POINT_CLOUDS = T.StructType(_SENSOR_KEY + [
    T.StructField("points", T.ArrayType(POINT), False),
])

JOINT = T.StructType([
    T.StructField("position", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("effort", T.DoubleType()),
])
JOINT_STATES = T.StructType(_SENSOR_KEY + [
    T.StructField("names", T.ArrayType(T.StringType()), False),
    T.StructField("elements", T.ArrayType(JOINT), False),
])

ORIENTATIONS = T.StructType(_SENSOR_KEY + [
    T.StructField("orientation", T.StructType([
        T.StructField("re", T.DoubleType()),
        T.StructField("im", T.ArrayType(T.DoubleType())),
    ]), False),
    T.StructField("position", T.StructType([
        T.StructField("data", T.ArrayType(T.DoubleType())),
    ])),
])

ODOMETRY_JSON = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("body", T.StringType(), False),
])

LOG_FILES = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("log", T.StringType(), False),
    T.StructField("stream", T.StringType(), False),
    T.StructField("chunk_no", T.IntegerType(), False),
    T.StructField("n_samples", T.LongType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("modified_us", T.LongType(), False),
])

CONVERTED = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("log", T.StringType(), False),
    T.StructField("stream", T.StringType(), False),
    T.StructField("converted_us", T.LongType(), False),
    T.StructField("n_rows", T.LongType(), False),
])

# Raw sample logs, one whole file per row.
SAMPLE_LOGS = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("log", T.StringType(), False),
    T.StructField("chunk_no", T.LongType(), False),
    T.StructField("content", T.BinaryType(), False),
])

# Body of one odometry pose file (JSON).  Covariance is 6 x 6, translation
# holds three values and dataEstimated seven flags.
POSE_BODY = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("covariance", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("orientation", T.StructType([
            T.StructField(c, T.DoubleType()) for c in ("w", "x", "y", "z")
        ])),
        T.StructField("translation", T.ArrayType(T.DoubleType())),
    ])),
    T.StructField("metadata", T.StructType([
        T.StructField("childTime", TIME),
        T.StructField("childframeId", T.StringType()),
        T.StructField("dataEstimated", T.ArrayType(T.BooleanType())),
        T.StructField("msgVersion", T.IntegerType()),
        T.StructField("parentTime", TIME),
        T.StructField("parentframeId", T.StringType()),
        T.StructField("producerId", T.StringType()),
    ])),
])

TABLES = {
    "rover_runs": ROVER_RUNS,
    "odometry": ODOMETRY,
    "odometry_delta": ODOMETRY_DELTA,
    "gps_position": GPS_POSITION,
    "gps_solution": GPS_SOLUTION,
    "depth_frames": DEPTH_FRAMES,
    "point_clouds": POINT_CLOUDS,
    "joint_states": JOINT_STATES,
    "orientations": ORIENTATIONS,
    "odometry_json": ODOMETRY_JSON,
    "log_files": LOG_FILES,
    "converted": CONVERTED,
    "sample_logs": SAMPLE_LOGS,
}

# The four flat stream tables that make up a run's KPI bundle.
BUNDLE_STREAMS = ("odometry", "odometry_delta", "gps_position", "gps_solution")
# The four nested sensor tables, each stored as chunk files ("logs").
SENSOR_STREAMS = ("depth_frames", "point_clouds", "joint_states", "orientations")
