"""Drive KPI jobs over a table folder: per-run KPIs, mode totals, the
trimmed trajectory, and the untrimmed motion measures.

Each job takes ``(spark, root)``, where ``root`` is a folder holding the
rover tables as ``<table>.parquet``, and returns a lazy DataFrame.  The
``*_SQL`` constants state the same results as plain SQL over the tables
(window functions over whole runs, fine on one machine); the tests compare
the Spark jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roverlake.operators import kpis as K
from roverlake.operators import motion as M
from roverlake.session import scratch_path
from roverlake.plans.ingest import scan_odometry_json
from roverlake.schemas import TABLES
from roverlake.sinks.files import store_table
from roverlake.tables import TableSet


def run_kpis(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Distance, drive time and speed of every run after its trims.

    The per-run KPI table is stored as Parquet at ``out_path`` (by default
    a new folder under the checkpoint folder), replacing an earlier
    version, and the stored table is returned: reports built on it read
    one small table instead of recomputing the trims.
    """
    t = TableSet(spark, root)
    kpis = K.run_kpis(t.odometry, t.odometry_delta, t.rover_runs)
    return store_table(kpis, out_path or scratch_path(spark, "run-kpis"))


def json_run_kpis(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Distance, drive time and speed of every JSON-logged run after its
    trims: accepted poses stand in for odometry, and a pose moves if its x
    exceeds the one before.  Rejected pose files and the KPI table are stored
    under ``out_dir``."""
    out = out_dir or scratch_path(spark, "json-kpis")
    poses = scan_odometry_json(spark, root, out).select("run_id", "seq", "t_us", "x", "y", "z")
    poses = store_table(poses, f"{out}/poses")  # the trims read them several times
    no_deltas = spark.createDataFrame([], TABLES["odometry_delta"])
    return store_table(K.run_kpis(poses, no_deltas, TableSet(spark, root).rover_runs), f"{out}/kpis")


def fleet_report(spark: SparkSession, root: str, kpis_path: str | None = None) -> DataFrame:
    """Distance, drive time and time-weighted speed per control mode.

    ``kpis_path`` names a table that :func:`run_kpis` stored; without it the
    KPIs are computed first.
    """
    kpis = spark.read.parquet(kpis_path) if kpis_path else run_kpis(spark, root)
    return K.fleet_report(K.with_mode(kpis, TableSet(spark, root).rover_runs))


def mode_totals(spark: SparkSession, root: str, kpis_path: str | None = None) -> DataFrame:
    """Total distance and drive time per control mode."""
    return fleet_report(spark, root, kpis_path).select("mode", "distance_m", "drive_s")


def mode_weighted_speed(spark: SparkSession, root: str, kpis_path: str | None = None) -> DataFrame:
    """Mean speed per control mode, weighted by each run's drive time."""
    return fleet_report(spark, root, kpis_path).select("mode", "speed_mps")


def trajectory(spark: SparkSession, root: str) -> DataFrame:
    """The ordered 3-D path of each run after its trims."""
    t = TableSet(spark, root)
    return K.trajectory(t.odometry, t.odometry_delta, t.rover_runs)


def elapsed_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Seconds since the run's first odometry sample, per odometry row."""
    return M.elapsed_seconds(TableSet(spark, root).odometry)


def position_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Change of each odometry coordinate since the previous sample."""
    return M.position_deltas(TableSet(spark, root).odometry)


def step_distance(spark: SparkSession, root: str) -> DataFrame:
    """Euclidean length of each odometry step."""
    return M.step_distance(TableSet(spark, root).odometry)


def traveled_distance(spark: SparkSession, root: str) -> DataFrame:
    """Untrimmed path length per run from odometry and from GPS."""
    t = TableSet(spark, root)
    return M.traveled_distance(t.odometry, t.gps_position)


def drive_time(spark: SparkSession, root: str) -> DataFrame:
    """Untrimmed drive time per run."""
    return M.drive_time(TableSet(spark, root).odometry)


def average_speed(spark: SparkSession, root: str) -> DataFrame:
    """Untrimmed odometry distance over drive time per run."""
    return M.average_speed(TableSet(spark, root).odometry)


# --- Reference SQL (DuckDB dialect), one statement per job. -------------
# NaN is tested through its text form: DuckDB's isnan() can return false
# for NaN values read from Parquet.

# Deltas of a run: logged ones if it has any, else x minus the previous x.
BUNDLE_DELTAS_SQL = """
lg AS (SELECT run_id, seq, t_us, dx FROM odometry_delta),
dv AS (SELECT run_id, seq, t_us, x - lag(x) OVER (PARTITION BY run_id ORDER BY seq) AS dx
       FROM odometry),
deltas AS (SELECT * FROM lg
           UNION ALL
           SELECT * FROM dv WHERE run_id NOT IN (SELECT run_id FROM lg)),
mv AS (SELECT * FROM deltas WHERE dx > 0 AND NOT (CAST(dx AS VARCHAR) IN ('nan', '-nan')))
"""

# Per-run trim bounds of the KPI job (elapsed from the log's first row).
RUN_BOUNDS_SQL = BUNDLE_DELTAS_SQL + """,
firsts AS (SELECT run_id, arg_min(t_us, seq) AS log_first_us FROM odometry GROUP BY run_id),
fm AS (SELECT run_id, arg_min(t_us, seq) AS first_us FROM mv GROUP BY run_id),
b1 AS (SELECT f.run_id, f.log_first_us, fm.first_us, r.until_s, r.from_s,
              coalesce(r.until_s > 0, false) AS until_on,
              coalesce(r.from_s > 0, false) AS from_on
       FROM firsts f LEFT JOIN fm USING (run_id) LEFT JOIN rover_runs r USING (run_id)),
cu AS (SELECT o.run_id, arg_min(o.t_us, o.seq) AS cut_until_us
       FROM odometry o JOIN b1 USING (run_id)
       WHERE b1.until_on AND (o.t_us - b1.log_first_us) / 1e6 > b1.until_s
       GROUP BY o.run_id),
b2 AS (SELECT b1.*, cu.cut_until_us FROM b1 LEFT JOIN cu USING (run_id)),
lm AS (SELECT m.run_id, arg_max(m.t_us, m.seq) AS last_us
       FROM mv m JOIN b2 USING (run_id)
       WHERE m.t_us >= b2.first_us AND (NOT b2.until_on OR m.t_us > b2.cut_until_us)
       GROUP BY m.run_id),
cf AS (SELECT o.run_id, arg_min(o.t_us, o.seq) AS cut_from_us
       FROM odometry o JOIN b2 USING (run_id)
       WHERE o.t_us >= b2.first_us AND (NOT b2.until_on OR o.t_us > b2.cut_until_us)
         AND b2.from_on AND (o.t_us - b2.log_first_us) / 1e6 > b2.from_s
       GROUP BY o.run_id),
b3 AS (SELECT b2.*, lm.last_us, cf.cut_from_us
       FROM b2 LEFT JOIN lm USING (run_id) LEFT JOIN cf USING (run_id))
"""

KEPT_PREDICATE_SQL = """
    s.t_us >= b3.first_us AND (NOT b3.until_on OR s.t_us > b3.cut_until_us)
    AND s.t_us <= b3.last_us AND (b3.cut_from_us IS NULL OR s.t_us < b3.cut_from_us)
"""

RUN_KPIS_SQL = "WITH " + RUN_BOUNDS_SQL + """,
kept AS (SELECT s.* FROM odometry s JOIN b3 USING (run_id) WHERE """ + KEPT_PREDICATE_SQL + """),
steps AS (SELECT run_id, seq, t_us,
                 sqrt(power(x - lag(x) OVER w, 2) + power(y - lag(y) OVER w, 2)
                      + power(z - lag(z) OVER w, 2)) AS step
          FROM kept WINDOW w AS (PARTITION BY run_id ORDER BY seq)),
agg AS (SELECT run_id, count(*) AS n, sum(CASE WHEN (CAST(step AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE step END) AS dist,
               (arg_max(t_us, seq) - arg_min(t_us, seq)) / 1e6 AS secs
        FROM steps GROUP BY run_id)
SELECT f.run_id, coalesce(a.n, 0) AS n_samples, coalesce(a.dist, 0.0) AS distance_m,
       a.secs AS drive_s, a.secs / 60 AS drive_min,
       CASE WHEN a.secs > 0 THEN coalesce(a.dist, 0.0) / a.secs END AS speed_mps
FROM firsts f LEFT JOIN agg a USING (run_id)
"""

FLEET_REPORT_SQL = "WITH k AS (" + RUN_KPIS_SQL + """),
m AS (SELECT k.*, CASE WHEN r.mode = 'remote_controlled' THEN 'remote_controlled'
                       ELSE 'autonomous' END AS grp
      FROM k LEFT JOIN rover_runs r USING (run_id))
SELECT grp AS mode, count(*) AS n_runs, sum(distance_m) AS distance_m,
       coalesce(sum(drive_s), 0.0) AS drive_s, coalesce(sum(drive_s), 0.0) / 60 AS drive_min,
       CASE WHEN sum(drive_s) FILTER (WHERE speed_mps IS NOT NULL) <> 0
            THEN sum(drive_s * speed_mps) FILTER (WHERE speed_mps IS NOT NULL)
                 / sum(drive_s) FILTER (WHERE speed_mps IS NOT NULL) END AS speed_mps
FROM m GROUP BY grp
"""

MODE_TOTALS_SQL = "SELECT mode, distance_m, drive_s FROM (" + FLEET_REPORT_SQL + ")"
MODE_WEIGHTED_SPEED_SQL = "SELECT mode, speed_mps FROM (" + FLEET_REPORT_SQL + ")"

TRAJECTORY_SQL = "WITH " + RUN_BOUNDS_SQL + """
SELECT s.run_id, row_number() OVER (PARTITION BY s.run_id ORDER BY s.seq) - 1 AS vertex,
       s.x, s.y, s.z
FROM odometry s JOIN b3 USING (run_id) WHERE """ + KEPT_PREDICATE_SQL

ELAPSED_SECONDS_SQL = """
SELECT run_id, seq, t_us,
       (t_us - arg_min(t_us, seq) OVER (PARTITION BY run_id)) / 1e6 AS elapsed_s
FROM odometry
"""

POSITION_DELTAS_SQL = """
SELECT run_id, seq, t_us, x, y, z,
       x - lag(x) OVER w AS dx, y - lag(y) OVER w AS dy, z - lag(z) OVER w AS dz
FROM odometry WINDOW w AS (PARTITION BY run_id ORDER BY seq)
"""

STEP_DISTANCE_SQL = """
SELECT run_id, seq, CASE WHEN (CAST(s AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE s END AS step_m FROM (
  SELECT run_id, seq,
         sqrt(power(x - lag(x) OVER w, 2) + power(y - lag(y) OVER w, 2)
              + power(z - lag(z) OVER w, 2)) AS s
  FROM odometry WINDOW w AS (PARTITION BY run_id ORDER BY seq))
"""

_PATH_SQL = """
SELECT '{src}' AS source, run_id,
       coalesce(sum(CASE WHEN (CAST(s AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE s END), 0.0) AS distance_m
FROM (SELECT run_id, sqrt(power(x - lag(x) OVER w, 2) + power(y - lag(y) OVER w, 2)
                          + power(z - lag(z) OVER w, 2)) AS s
      FROM {src} WINDOW w AS (PARTITION BY run_id ORDER BY seq))
GROUP BY run_id
"""

TRAVELED_DISTANCE_SQL = (_PATH_SQL.format(src="odometry") + " UNION ALL "
                         + _PATH_SQL.format(src="gps_position"))

DRIVE_TIME_SQL = """
SELECT run_id, (arg_max(t_us, seq) - arg_min(t_us, seq)) / 1e6 AS drive_s,
       (arg_max(t_us, seq) - arg_min(t_us, seq)) / 1e6 / 60 AS drive_min
FROM odometry GROUP BY run_id
"""

AVERAGE_SPEED_SQL = """
SELECT d.run_id, d.distance_m, t.drive_s,
       CASE WHEN t.drive_s <> 0 THEN d.distance_m / t.drive_s END AS speed_mps
FROM (""" + _PATH_SQL.format(src="odometry") + """) d
JOIN (""" + DRIVE_TIME_SQL + """) t USING (run_id)
"""
