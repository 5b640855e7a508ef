"""GPS jobs over a table folder: fix-loss trims, status codes, status
intervals and durations, and the combined GPS and odometry report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roverlake.operators import gps as G
from roverlake.operators import kpis as K
from roverlake.plans.kpis import BUNDLE_DELTAS_SQL
from roverlake.session import scratch_path
from roverlake.sinks.files import store_table
from roverlake.tables import TableSet


def gps_odometry_report(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Per run: odometry KPIs and the GPS distance while RTK_FIXED holds.

    The report is stored as Parquet at ``out_path`` (by default a new
    folder under the checkpoint folder) and the stored table is returned.
    """
    t = TableSet(spark, root)
    report = K.gps_odometry_report(t.odometry, t.odometry_delta, t.gps_position,
                                   t.gps_solution, t.rover_runs)
    return store_table(report, out_path or scratch_path(spark, "gps-odometry-report"))


def non_fixed_samples(spark: SparkSession, root: str) -> DataFrame:
    """GPS statuses that are not RTK_FIXED, missing ones included."""
    return G.non_fixed_samples(TableSet(spark, root).gps_solution)


def first_fix_loss(spark: SparkSession, root: str) -> DataFrame:
    """Time and type of each run's first status that is not RTK_FIXED."""
    return G.first_fix_loss(TableSet(spark, root).gps_solution)


def trim_at_fix_loss(spark: SparkSession, root: str) -> DataFrame:
    """GPS positions of each run before its first loss of RTK fix."""
    t = TableSet(spark, root)
    return G.trim_at_fix_loss(t.gps_position, t.gps_solution)


def status_codes(spark: SparkSession, root: str) -> DataFrame:
    """Per-run codes of the distinct GPS solution types."""
    return G.status_codes(TableSet(spark, root).gps_solution)


def status_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Intervals during which each GPS status holds, with its code."""
    return G.status_intervals(TableSet(spark, root).gps_solution)


def gps_status_durations(spark: SparkSession, root: str) -> DataFrame:
    """Seconds each GPS solution type held per run."""
    return G.status_durations(status_intervals(spark, root))


# --- Reference SQL (DuckDB dialect). -------------------------------------

NON_FIXED_SAMPLES_SQL = """
SELECT run_id, seq, t_us, position_type FROM gps_solution
WHERE position_type IS DISTINCT FROM 'RTK_FIXED'
"""

FIRST_FIX_LOSS_SQL = """
SELECT run_id,
       arg_min(t_us, CASE WHEN position_type IS DISTINCT FROM 'RTK_FIXED' THEN seq END) AS loss_us,
       arg_min({'v': position_type},
               CASE WHEN position_type IS DISTINCT FROM 'RTK_FIXED' THEN seq END).v AS loss_type
FROM gps_solution GROUP BY run_id
"""

TRIM_AT_FIX_LOSS_SQL = """
WITH loss AS (SELECT run_id, arg_min(t_us, seq) AS loss_us FROM gps_solution
              WHERE position_type IS DISTINCT FROM 'RTK_FIXED' GROUP BY run_id)
SELECT p.run_id, p.seq, p.t_us, p.x, p.y, p.z
FROM gps_position p LEFT JOIN loss l USING (run_id)
WHERE l.loss_us IS NULL OR p.t_us < l.loss_us
"""

STATUS_CODES_SQL = """
SELECT run_id, position_type,
       CAST(CASE WHEN position_type IS NULL THEN -1
            ELSE dense_rank() OVER (PARTITION BY run_id, position_type IS NULL
                                    ORDER BY position_type) - 1 END AS INTEGER) AS code
FROM (SELECT DISTINCT run_id, position_type FROM gps_solution)
"""

STATUS_INTERVALS_SQL = """
WITH c AS (""" + STATUS_CODES_SQL + """),
i AS (SELECT run_id, seq, t_us AS start_us,
             lead(t_us) OVER (PARTITION BY run_id ORDER BY seq) AS end_us,
             lead(seq) OVER (PARTITION BY run_id ORDER BY seq) AS next_seq, position_type
      FROM gps_solution)
SELECT i.run_id, i.seq, i.start_us, i.end_us, i.position_type, c.code
FROM i LEFT JOIN c ON i.run_id = c.run_id AND i.position_type IS NOT DISTINCT FROM c.position_type
WHERE i.next_seq IS NOT NULL
"""

GPS_STATUS_DURATIONS_SQL = """
SELECT run_id, position_type, sum((end_us - start_us) / 1e6) AS seconds, count(*) AS n_intervals
FROM (""" + STATUS_INTERVALS_SQL + """) GROUP BY run_id, position_type
"""

# Bounds of the combined report: movement trims, end cut only, elapsed from
# the first odometry row left after the start trim.
_REPORT_BOUNDS_SQL = BUNDLE_DELTAS_SQL + """,
firsts AS (SELECT DISTINCT run_id FROM odometry),
fm AS (SELECT run_id, arg_min(t_us, seq) AS first_us FROM mv GROUP BY run_id),
b1 AS (SELECT f.run_id, fm.first_us, r.from_s, coalesce(r.from_s > 0, false) AS from_on
       FROM firsts f LEFT JOIN fm USING (run_id) LEFT JOIN rover_runs r USING (run_id)),
og AS (SELECT o.run_id, arg_min(o.t_us, o.seq) AS origin_us FROM odometry o JOIN b1 USING (run_id)
       WHERE o.t_us >= b1.first_us GROUP BY o.run_id),
b2 AS (SELECT b1.*, og.origin_us FROM b1 LEFT JOIN og USING (run_id)),
lm AS (SELECT m.run_id, arg_max(m.t_us, m.seq) AS last_us FROM mv m JOIN b2 USING (run_id)
       WHERE m.t_us >= b2.first_us GROUP BY m.run_id),
cf AS (SELECT o.run_id, arg_min(o.t_us, o.seq) AS cut_from_us FROM odometry o JOIN b2 USING (run_id)
       WHERE o.t_us >= b2.first_us AND b2.from_on AND (o.t_us - b2.origin_us) / 1e6 > b2.from_s
       GROUP BY o.run_id),
b3 AS (SELECT b2.*, lm.last_us, cf.cut_from_us FROM b2 LEFT JOIN lm USING (run_id)
       LEFT JOIN cf USING (run_id))
"""

_REPORT_KEPT_SQL = """
    s.t_us >= b3.first_us AND s.t_us <= b3.last_us
    AND (b3.cut_from_us IS NULL OR s.t_us < b3.cut_from_us)
"""

_STEP_SQL = """
SELECT run_id, seq, t_us,
       sqrt(power(x - lag(x) OVER w, 2) + power(y - lag(y) OVER w, 2)
            + power(z - lag(z) OVER w, 2)) AS step
FROM {src} WINDOW w AS (PARTITION BY run_id ORDER BY seq)
"""

GPS_ODOMETRY_REPORT_SQL = "WITH " + _REPORT_BOUNDS_SQL + """,
ko AS (SELECT s.* FROM odometry s JOIN b3 USING (run_id) WHERE """ + _REPORT_KEPT_SQL + """),
ks AS (SELECT s.* FROM gps_solution s JOIN b3 USING (run_id) WHERE """ + _REPORT_KEPT_SQL + """),
kp AS (SELECT s.* FROM gps_position s JOIN b3 USING (run_id) WHERE """ + _REPORT_KEPT_SQL + """),
loss AS (SELECT run_id, arg_min(t_us, seq) AS loss_us FROM ks
         WHERE position_type IS DISTINCT FROM 'RTK_FIXED' GROUP BY run_id),
kg AS (SELECT kp.* FROM kp LEFT JOIN loss USING (run_id)
       WHERE loss.loss_us IS NULL OR kp.t_us < loss.loss_us),
so AS (""" + _STEP_SQL.format(src="ko") + """),
sg AS (""" + _STEP_SQL.format(src="kg") + """),
ao AS (SELECT run_id, count(*) AS n, sum(CASE WHEN (CAST(step AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE step END) AS dist,
              (arg_max(t_us, seq) - arg_min(t_us, seq)) / 1e6 AS secs FROM so GROUP BY run_id),
ag AS (SELECT run_id, count(*) AS n, sum(CASE WHEN (CAST(step AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE step END) AS dist
       FROM sg GROUP BY run_id)
SELECT f.run_id, coalesce(ao.n, 0) AS n_samples, coalesce(ao.dist, 0.0) AS distance_m,
       ao.secs AS drive_s, ao.secs / 60 AS drive_min,
       CASE WHEN ao.secs > 0 THEN coalesce(ao.dist, 0.0) / ao.secs END AS speed_mps,
       coalesce(ag.n, 0) AS gps_n_samples, coalesce(ag.dist, 0.0) AS gps_distance_m
FROM firsts f LEFT JOIN ao USING (run_id) LEFT JOIN ag USING (run_id)
"""
