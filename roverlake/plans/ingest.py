"""Ingest jobs over a table folder: JSON pose files, the raw log listing,
and stored stream tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roverlake.functions.names import timestamp_from_filename as filename_time
from roverlake.operators.motion import micros_to_seconds
from roverlake.operators.ordered import RunTable
from roverlake.schemas import BUNDLE_STREAMS, TABLES
from roverlake.session import scratch_label, scratch_path
from roverlake.sinks.files import store_table
from roverlake.sinks.stream_tables import stored_summary, write_stream_table
from roverlake.sources import log_listing as L
from roverlake.sources import odometry_json as J
from roverlake.tables import TableSet

REVIEW_CUT_S = 640.0


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir if out_dir is not None else scratch_path(spark, label)


def timestamp_from_filename(spark: SparkSession, root: str) -> DataFrame:
    """Every pose file row with the time taken from its name."""
    rows = TableSet(spark, root).odometry_json
    return rows.select("run_id", "file_name", filename_time(F.col("file_name")).alias("t_us"))


def _scan(spark: SparkSession, root: str, out_dir: str | None) -> DataFrame:
    parsed = J.parse_poses(TableSet(spark, root).odometry_json)
    out = _out(spark, out_dir, "poses")
    J.rejected_poses(parsed).write.mode("overwrite").parquet(os.path.join(out, "_rejects"))
    return J.accepted_poses(parsed)


def scan_odometry_json(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Pose files as a typed, time-ordered pose table per run; rejected
    files are stored with their reason under ``out_dir/_rejects``."""
    return _scan(spark, root, out_dir)


def split_position(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accepted poses with the translation split into x, y, z."""
    return _scan(spark, root, out_dir).select("run_id", "seq", "x", "y", "z",
                                              "qw", "qx", "qy", "qz")


def odometry_review(spark: SparkSession, root: str, out_dir: str | None = None,
                    cut_s: float = REVIEW_CUT_S) -> DataFrame:
    """Position series of JSON-logged runs, cut at ``cut_s`` seconds after
    each run's first pose (the first pose past it and later ones go)."""
    poses = _scan(spark, root, out_dir).select("run_id", "seq", "t_us", "x", "y", "z")
    firsts = poses.groupBy("run_id").agg(F.min_by("t_us", "seq").alias("first_us"))
    table = RunTable.materialize(firsts, "pose-firsts")
    timed = table.attach(poses).withColumn(
        "elapsed_s", micros_to_seconds(F.col("t_us"), F.col("first_us")))
    cuts = table.derived(
        timed.where(F.col("elapsed_s") > F.lit(cut_s)).groupBy("run_id")
        .agg(F.min_by("t_us", "seq").alias("cut_us")))
    kept = cuts.attach(timed, how="left").where(
        F.col("cut_us").isNull() | (F.col("t_us") < F.col("cut_us")))
    return kept.select("run_id", "seq", "t_us", "elapsed_s", "x", "y", "z")


def ingest_manifest(spark: SparkSession, root: str,
                    manifest: dict[str, list[str]] | None = None) -> DataFrame:
    """Listed (run, log, stream) inputs named by a manifest."""
    t = TableSet(spark, root)
    table = L.manifest_table(spark, L.DEFAULT_MANIFEST if manifest is None else manifest)
    return L.ingest_manifest(t.log_files, table)


def ingest_incremental(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Listed inputs that had no conversion output, converted once.

    The conversion records are the ``converted`` table plus those this job
    appended earlier under ``out_dir/_conversions``.  Only the samples of
    pending inputs are converted, into ``out_dir/<table>`` by run and log, and
    each conversion is recorded with the rows it wrote, so a rerun with the
    same ``out_dir`` finds nothing pending.  Inputs without samples are named
    with a reason under ``out_dir/_without_samples``.  Returns the inputs that were pending, stored
    under ``out_dir/_pending``.
    """
    t = TableSet(spark, root)
    out = _out(spark, out_dir, "ingest")
    records = os.path.join(out, "_conversions")
    earlier = L.conversion_records(spark, records)
    done = t.converted.select(*L.TRIPLE).unionByName(earlier.select(*L.TRIPLE))
    pending_path = os.path.join(out, "_pending", scratch_label())
    pending = store_table(L.pending_inputs(t.log_files, done), pending_path)
    written = L.convert_pending(pending, t.log_files, {n: t[n] for n in L.STREAM_TABLES.values()}, out)
    L.record_conversions(pending, written, records, os.path.join(out, "_without_samples"))
    return pending


def write_stream_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store each stream table partitioned by run under ``out_dir`` and
    report rows and time range per stream and run, read from the stored
    tables."""
    t = TableSet(spark, root)
    out = _out(spark, out_dir, "stream-tables")
    report = None
    for name in BUNDLE_STREAMS:
        path = write_stream_table(t[name], out, name)
        part = stored_summary(spark.read.schema(TABLES[name]).parquet(path), name)
        report = part if report is None else report.unionByName(part)
    return report


# --- Reference SQL (DuckDB dialect). -------------------------------------

TIMESTAMP_FROM_FILENAME_SQL = """
SELECT run_id, file_name,
       TRY_CAST(split_part(split_part(file_name, '.', 1), '_', 2) AS BIGINT) AS t_us
FROM odometry_json
"""

_POSES_SQL = """
WITH f AS (
  SELECT run_id, file_name,
         TRY_CAST(split_part(split_part(file_name, '.', 1), '_', 2) AS BIGINT) AS t_us,
         TRY_CAST(json_extract(body, '$.data.translation') AS DOUBLE[]) AS tr,
         json_extract(body, '$.data.orientation') AS q
  FROM odometry_json
  WHERE file_name LIKE '%.json' AND NOT starts_with(file_name, '_')
    AND NOT starts_with(file_name, '.') AND json_valid(body)),
ok AS (SELECT * FROM f WHERE t_us IS NOT NULL AND len(tr) = 3
       AND list_count(tr) = 3)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY t_us, file_name) - 1 AS seq,
       t_us, tr[1] AS x, tr[2] AS y, tr[3] AS z,
       CAST(q->>'w' AS DOUBLE) AS qw, CAST(q->>'x' AS DOUBLE) AS qx,
       CAST(q->>'y' AS DOUBLE) AS qy, CAST(q->>'z' AS DOUBLE) AS qz
FROM ok
"""

SPLIT_POSITION_SQL = "SELECT run_id, seq, x, y, z, qw, qx, qy, qz FROM (" + _POSES_SQL + ")"

ODOMETRY_REVIEW_SQL = """
WITH p AS (""" + _POSES_SQL + """),
e AS (SELECT *, (t_us - arg_min(t_us, seq) OVER (PARTITION BY run_id)) / 1e6 AS elapsed_s FROM p),
c AS (SELECT run_id, arg_min(t_us, seq) AS cut_us FROM e WHERE elapsed_s > 640 GROUP BY run_id)
SELECT e.run_id, e.seq, e.t_us, e.elapsed_s, e.x, e.y, e.z
FROM e LEFT JOIN c USING (run_id)
WHERE c.cut_us IS NULL OR e.t_us < c.cut_us
"""

INGEST_MANIFEST_SQL = """
WITH m(log_base, stream) AS (VALUES
  ('coyote3_odometry', 'coyote3_odometry.odometry_samples'),
  ('coyote3_odometry', 'coyote3_odometry.odometry_delta_samples'),
  ('coyote3_imu', 'coyote3_imu.gps_solution'),
  ('coyote3_geodesic2cart', 'coyote3_geodesic2cart.local_cartesian_position_out'),
  ('coyote3_guidance_rappel', 'coyote3_guidance_rappel.winch_commands'))
SELECT l.run_id, l.log, l.stream, min(l.chunk_no) AS chunk_no
FROM log_files l JOIN m ON split_part(l.log, '.', 1) = m.log_base AND l.stream = m.stream
GROUP BY l.run_id, l.log, l.stream
"""

INGEST_INCREMENTAL_SQL = """
SELECT run_id, log, stream,
       arg_max(chunk_no, (modified_us, chunk_no, n_samples)) AS chunk_no,
       arg_max(n_samples, (modified_us, chunk_no, n_samples)) AS n_samples
FROM log_files l
WHERE NOT EXISTS (SELECT 1 FROM converted c
                  WHERE c.run_id = l.run_id AND c.log = l.log AND c.stream = l.stream)
GROUP BY run_id, log, stream
"""

WRITE_STREAM_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS stream, run_id, count(*) AS n_rows, min(t_us) AS min_t_us,
              max(t_us) AS max_t_us FROM {n} GROUP BY run_id""" for n in BUNDLE_STREAMS)
