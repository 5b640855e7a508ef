"""Sensor-sample jobs over a table folder: depth frames, point clouds,
joint states and orientations, and the chunk order of their logs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roverlake.operators import chunks as C
from roverlake.operators import depth as D
from roverlake.operators import samples as S
from roverlake.schemas import SENSOR_STREAMS
from roverlake.session import scratch_path
from roverlake.tables import TableSet


def depth_frame_stats(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, finite maximum and maximum depth of every frame."""
    return D.depth_frame_stats(TableSet(spark, root).depth_frames)


def validate_depth_shape(spark: SparkSession, root: str, out_dir: str | None = None,
                         strict: bool = False) -> DataFrame:
    """Each depth frame's validity and the reason for a rejection.

    Rejected frames are stored with their reason under
    ``out_dir/_rejects`` (by default a new folder under the checkpoint
    folder).  In strict mode the job instead fails on the first invalid
    frame.
    """
    frames = TableSet(spark, root).depth_frames
    if strict:
        D.require_valid(frames).write.format("noop").mode("overwrite").save()
    else:
        out = out_dir or scratch_path(spark, "depth-shape")
        D.rejected_frames(frames).write.mode("overwrite").parquet(os.path.join(out, "_rejects"))
    return D.validate_depth_shape(frames)


def depth_reshape(spark: SparkSession, root: str) -> DataFrame:
    """Valid frames laid out as V x H pixels of depth and remission."""
    return D.depth_reshape(TableSet(spark, root).depth_frames)


def depth_pixel_times(spark: SparkSession, root: str) -> DataFrame:
    """Every pixel of a valid frame with its column's timestamp."""
    return D.depth_pixel_times(TableSet(spark, root).depth_frames)


def depth_stack_channels(spark: SparkSession, root: str) -> DataFrame:
    """Depth, remission and time interleaved into one list per frame."""
    return D.depth_stack_channels(TableSet(spark, root).depth_frames)


def depth_split_channels(spark: SparkSession, root: str) -> DataFrame:
    """Interleaved frames split back into their three channels."""
    return D.depth_split_channels(depth_stack_channels(spark, root))


def depth_replace_inf(spark: SparkSession, root: str) -> DataFrame:
    """Frames with infinities replaced by their largest finite depth."""
    return D.depth_replace_inf(TableSet(spark, root).depth_frames)


def depth_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Frames scaled to the unit range by their own extremes."""
    return D.depth_normalize(TableSet(spark, root).depth_frames)


def depth_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Each frame's JSON header and its fields parsed back."""
    return D.depth_metadata(TableSet(spark, root).depth_frames)


def cloud_points(spark: SparkSession, root: str) -> DataFrame:
    """One row per point of every point cloud, in single precision."""
    return S.cloud_points(TableSet(spark, root).point_clouds)


def drop_empty_clouds(spark: SparkSession, root: str) -> DataFrame:
    """Point clouds marked kept (with points) or empty."""
    return S.drop_empty_clouds(TableSet(spark, root).point_clouds)


def joint_state_map(spark: SparkSession, root: str) -> DataFrame:
    """One row per joint-state sample and joint."""
    return S.joint_state_map(TableSet(spark, root).joint_states)


def nan_to_null_records(spark: SparkSession, root: str) -> DataFrame:
    """Joint element records with NaN replaced by null."""
    return S.nan_to_null_records(TableSet(spark, root).joint_states)


def nan_to_null_deep(spark: SparkSession, root: str) -> DataFrame:
    """Orientation samples with NaN replaced by null at any depth."""
    return S.nan_to_null_deep(TableSet(spark, root).orientations)


def flatten_samples(spark: SparkSession, root: str) -> DataFrame:
    """Orientation samples flattened to one column per field and index."""
    return S.flatten_samples(TableSet(spark, root).orientations)


def _sensors(t: TableSet) -> dict[str, DataFrame]:
    return {n: t[n] for n in SENSOR_STREAMS}


def union_chunks(spark: SparkSession, root: str) -> DataFrame:
    """All chunk files of each run's sensor streams with run-wide positions."""
    t = TableSet(spark, root)
    out = None
    for name, df in _sensors(t).items():
        part = C.union_chunks(df, t.log_files).select(
            F.lit(name).alias("stream"), "run_id", "log", "seq", "run_seq", "t_us")
        out = part if out is None else out.unionByName(part)
    return out


def first_sample(spark: SparkSession, root: str) -> DataFrame:
    """The first depth frame of each run in chunk order."""
    t = TableSet(spark, root)
    return C.first_sample(t.depth_frames, t.log_files)


def slice_samples(spark: SparkSession, root: str, start: int | None = 2000,
                  end: int | None = None) -> DataFrame:
    """Joint-state samples whose run-wide position is in [start, end)."""
    t = TableSet(spark, root)
    return C.slice_samples(C.union_chunks(t.joint_states, t.log_files), start, end) \
        .select("run_id", "log", "seq", "run_seq")


def export_paths(spark: SparkSession, root: str) -> DataFrame:
    """The export file path of every sensor sample and whether it wins."""
    return C.export_paths(_sensors(TableSet(spark, root)))


# --- Reference SQL (DuckDB dialect). -------------------------------------
# NaN is tested through its text form (DuckDB's isnan() can miss NaN values
# read from Parquet).

def _nan(x: str) -> str:
    return f"(CAST({x} AS VARCHAR) IN ('nan', '-nan'))"


def _finite(x: str) -> str:
    return f"(NOT {_nan(x)} AND abs({x}) <> 'inf'::DOUBLE)"


_SHAPE_REASON_SQL = f"""
CASE WHEN vertical_size IS NULL OR horizontal_size IS NULL
          OR vertical_size <= 0 OR horizontal_size <= 0 THEN 'bad_size'
     WHEN coalesce(len(distances), -1) <> vertical_size * horizontal_size THEN 'distances'
     WHEN coalesce(len(remissions), -1) <> vertical_size * horizontal_size THEN 'remissions'
     WHEN coalesce(len(timestamps), -1) <> horizontal_size THEN 'timestamps'
     {{finite}}
END"""

SHAPE_REASON_SQL = _SHAPE_REASON_SQL.format(
    finite=f"WHEN len(list_filter(distances, lambda d: {_finite('d')})) = 0 THEN 'no_finite'")
SHAPE_ONLY_REASON_SQL = _SHAPE_REASON_SQL.format(finite="")

VALIDATE_DEPTH_SHAPE_SQL = f"""
SELECT run_id, log, seq, r IS NULL AS valid, r AS reason
FROM (SELECT run_id, log, seq, {SHAPE_REASON_SQL} AS r FROM depth_frames)
"""

DEPTH_FRAME_STATS_SQL = f"""
SELECT run_id, log, seq,
       CASE WHEN n_nan > 0 THEN 'nan'::DOUBLE ELSE list_min(distances) END AS min_depth,
       list_max(list_filter(distances, lambda d: {_finite('d')})) AS finite_max,
       CASE WHEN n_nan > 0 THEN 'nan'::DOUBLE ELSE list_max(distances) END AS max_depth,
       n_inf, n_nan
FROM (SELECT *, coalesce(len(list_filter(distances, lambda d: {_nan('d')})), 0)::BIGINT AS n_nan,
             coalesce(len(list_filter(distances, lambda d: abs(d) = 'inf'::DOUBLE)), 0)::BIGINT AS n_inf
      FROM depth_frames)
"""

_SHAPE_VALID_SQL = f"(SELECT * FROM depth_frames WHERE ({SHAPE_ONLY_REASON_SQL}) IS NULL)"

DEPTH_RESHAPE_SQL = f"""
SELECT run_id, log, seq, CAST(i // horizontal_size AS INTEGER) AS row,
       CAST(i % horizontal_size AS INTEGER) AS col,
       distances[i + 1] AS depth, remissions[i + 1] AS remission
FROM (SELECT *, unnest(range(len(distances))) AS i FROM {_SHAPE_VALID_SQL})
"""

DEPTH_PIXEL_TIMES_SQL = f"""
SELECT run_id, log, seq, CAST(i // horizontal_size AS INTEGER) AS row,
       CAST(i % horizontal_size AS INTEGER) AS col,
       timestamps[i % horizontal_size + 1].microseconds AS time_us
FROM (SELECT *, unnest(range(len(distances))) AS i FROM {_SHAPE_VALID_SQL})
"""

DEPTH_STACK_CHANNELS_SQL = f"""
SELECT run_id, log, seq,
       flatten([[distances[i + 1], remissions[i + 1],
                 CAST(timestamps[i % horizontal_size + 1].microseconds AS DOUBLE)]
                FOR i IN range(len(distances))]) AS values
FROM {_SHAPE_VALID_SQL}
"""

DEPTH_SPLIT_CHANNELS_SQL = f"""
SELECT run_id, log, seq, distances AS depth, remissions AS remission,
       [CAST(timestamps[i % horizontal_size + 1].microseconds AS DOUBLE)
        FOR i IN range(len(distances))] AS time
FROM {_SHAPE_VALID_SQL}
"""

DEPTH_REPLACE_INF_SQL = """
SELECT run_id, log, seq,
       [CASE WHEN abs(d) = 'inf'::DOUBLE THEN fmax ELSE d END FOR d IN distances] AS distances
FROM (SELECT *, list_max(list_filter(distances, lambda d: """ + _finite("d") + """)) AS fmax
      FROM depth_frames)
WHERE fmax IS NOT NULL
"""

DEPTH_NORMALIZE_SQL = """
SELECT run_id, log, seq,
       [CASE WHEN n_nan > 0 THEN 'nan'::DOUBLE WHEN hi = lo THEN NULL
             ELSE (d - lo) / (hi - lo) END FOR d IN distances] AS normalized
FROM (SELECT *, list_min(list_filter(distances, lambda d: NOT """ + _nan("d") + """)) AS lo,
             list_max(list_filter(distances, lambda d: NOT """ + _nan("d") + """)) AS hi,
             len(list_filter(distances, lambda d: """ + _nan("d") + """)) AS n_nan
      FROM (""" + DEPTH_REPLACE_INF_SQL + """))
WHERE len(distances) > 0
"""

CLOUD_POINTS_SQL = """
SELECT run_id, log, seq, CAST(p - 1 AS INTEGER) AS p,
       CAST(points[p].data[1] AS FLOAT) AS x, CAST(points[p].data[2] AS FLOAT) AS y,
       CAST(points[p].data[3] AS FLOAT) AS z
FROM (SELECT *, unnest(range(1, len(points) + 1)) AS p FROM point_clouds)
"""

DROP_EMPTY_CLOUDS_SQL = """
SELECT run_id, log, seq, coalesce(len(points), 0) > 0 AS kept,
       CAST(coalesce(len(points), 0) AS INTEGER) AS n_points
FROM point_clouds
"""

JOINT_STATE_MAP_SQL = """
WITH pairs AS (
  SELECT run_id, log, seq, names, i, least(len(names), len(elements)) AS n,
         names[i] AS joint, elements[i] AS e
  FROM (SELECT *, unnest(range(1, least(len(names), len(elements)) + 1)) AS i FROM joint_states))
SELECT run_id, log, seq, joint, e.position AS position, e.speed AS speed, e.effort AS effort
FROM pairs
WHERE NOT list_contains(names[i + 1:n], joint)
"""

NAN_TO_NULL_RECORDS_SQL = """
SELECT run_id, log, seq, CAST(i - 1 AS INTEGER) AS i,
       CASE WHEN """ + _nan("elements[i].position") + """ THEN NULL ELSE elements[i].position END
         AS position,
       CASE WHEN """ + _nan("elements[i].speed") + """ THEN NULL ELSE elements[i].speed END AS speed,
       CASE WHEN """ + _nan("elements[i].effort") + """ THEN NULL ELSE elements[i].effort END
         AS effort
FROM (SELECT *, unnest(range(1, len(elements) + 1)) AS i FROM joint_states)
"""

NAN_TO_NULL_DEEP_SQL = """
SELECT run_id, log, seq,
       CASE WHEN """ + _nan("orientation.re") + """ THEN NULL ELSE orientation.re END AS re,
       [CASE WHEN """ + _nan("v") + """ THEN NULL ELSE v END FOR v IN orientation.im] AS im,
       [CASE WHEN """ + _nan("v") + """ THEN NULL ELSE v END FOR v IN position.data] AS position
FROM orientations
"""

FLATTEN_SAMPLES_SQL = """
SELECT run_id, log, seq, time.microseconds AS t_us, orientation.re AS orientation_re,
       orientation.im[1] AS orientation_im_0, orientation.im[2] AS orientation_im_1,
       orientation.im[3] AS orientation_im_2, position.data[1] AS position_data_0,
       position.data[2] AS position_data_1, position.data[3] AS position_data_2
FROM orientations
"""

_LOG_ORDER_SQL = """
SELECT s.run_id, s.log, count(*) AS n_rows, min(l.chunk_no) AS chunk_no,
       min(l.chunk_no) IS NULL AS unlisted
FROM (SELECT DISTINCT run_id, log, seq FROM {t}) s
LEFT JOIN (SELECT run_id, log, min(chunk_no) AS chunk_no FROM log_files GROUP BY run_id, log) l
  USING (run_id, log)
GROUP BY s.run_id, s.log
"""

_UNION_ONE_SQL = """
SELECT '{t}' AS stream, s.run_id, s.log, s.seq, s.seq + o.off AS run_seq,
       s.time.microseconds AS t_us
FROM {t} s JOIN (
  SELECT run_id, log, coalesce(sum(n_rows) OVER (PARTITION BY run_id ORDER BY unlisted, chunk_no, log
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM (""" + _LOG_ORDER_SQL + """)) o USING (run_id, log)
"""

UNION_CHUNKS_SQL = " UNION ALL ".join(_UNION_ONE_SQL.format(t=t) for t in SENSOR_STREAMS)

FIRST_SAMPLE_SQL = """
SELECT run_id, log, seq, t_us FROM (
  SELECT s.run_id, s.log, s.seq, s.time.microseconds AS t_us,
         row_number() OVER (PARTITION BY s.run_id ORDER BY o.unlisted, o.chunk_no, s.log, s.seq) AS rn
  FROM depth_frames s JOIN (""" + _LOG_ORDER_SQL.format(t="depth_frames") + """) o
    USING (run_id, log))
WHERE rn = 1
"""

SLICE_SAMPLES_SQL = """
SELECT run_id, log, seq, run_seq FROM (""" + _UNION_ONE_SQL.format(t="joint_states") + """)
WHERE run_seq >= 2000
"""

_PATHS_ONE_SQL = """
SELECT '{t}' AS stream, s.run_id, s.log, s.seq,
       s.run_id || '/{p}' || f.first_us || '/{p}' || s.time.microseconds || '{e}' AS path
FROM {t} s JOIN (SELECT run_id, log, arg_min(time.microseconds, seq) AS first_us FROM {t}
                 GROUP BY run_id, log) f USING (run_id, log)
"""

EXPORT_PATHS_SQL = """
SELECT stream, run_id, log, seq, path,
       row_number() OVER (PARTITION BY stream, path ORDER BY seq DESC, log DESC) = 1 AS winner
FROM (""" + " UNION ALL ".join(
    _PATHS_ONE_SQL.format(t=t, p=C.EXPORT_NAMES[t][0], e=C.EXPORT_NAMES[t][1])
    for t in SENSOR_STREAMS) + ")"
