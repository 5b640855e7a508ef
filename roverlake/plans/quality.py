"""Data-quality and inventory jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roverlake.operators import quality as Q
from roverlake.operators import trim as TR
from roverlake.plans.bundle import _MOVEMENT_SQL
from roverlake.schemas import BUNDLE_STREAMS, SENSOR_STREAMS
from roverlake.tables import TableSet


def run_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per run and stream table: NaN rows, repeated and backward times."""
    t = TableSet(spark, root)
    return Q.run_data_quality({n: t[n] for n in BUNDLE_STREAMS})


def sensor_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per run and sensor table: samples, chunk files and time range."""
    t = TableSet(spark, root)
    return Q.sensor_inventory({n: t[n] for n in SENSOR_STREAMS})


def idle_time(spark: SparkSession, root: str) -> DataFrame:
    """Seconds each run idled before its first and after its last move."""
    t = TableSet(spark, root)
    return Q.idle_time(t.odometry, TR.movement_bounds(t.odometry, t.odometry_delta))


def position_series(spark: SparkSession, root: str) -> DataFrame:
    """Odometry and GPS positions against seconds since each series began."""
    t = TableSet(spark, root)
    return Q.position_series({"odometry": t.odometry, "gps_position": t.gps_position})


# --- Reference SQL (DuckDB dialect). -------------------------------------

_QUALITY_SQL = """
SELECT '{name}' AS stream, run_id, count(*) AS n_rows,
       count(*) FILTER (WHERE {bad}) AS n_nan,
       count(*) FILTER (WHERE t_us = prev_t) AS n_repeat,
       count(*) FILTER (WHERE t_us < prev_t) AS n_backward,
       arg_min(t_us, seq) AS first_us, arg_max(t_us, seq) AS last_us
FROM (SELECT *, lag(t_us) OVER (PARTITION BY run_id ORDER BY seq) AS prev_t FROM {name})
GROUP BY run_id
"""

_XYZ_BAD = "x IS NULL OR y IS NULL OR z IS NULL OR (CAST(x AS VARCHAR) IN ('nan', '-nan')) OR (CAST(y AS VARCHAR) IN ('nan', '-nan')) OR (CAST(z AS VARCHAR) IN ('nan', '-nan'))"

RUN_DATA_QUALITY_SQL = " UNION ALL ".join([
    _QUALITY_SQL.format(name="odometry", bad=_XYZ_BAD),
    _QUALITY_SQL.format(name="odometry_delta",
                        bad=_XYZ_BAD.replace("x", "dx").replace("y", "dy").replace("z", "dz")),
    _QUALITY_SQL.format(name="gps_position", bad=_XYZ_BAD),
    _QUALITY_SQL.format(name="gps_solution", bad="position_type IS NULL"),
])

SENSOR_INVENTORY_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS stream, run_id, count(*) AS n_samples, count(DISTINCT log) AS n_logs,
              min(time.microseconds) AS min_us, max(time.microseconds) AS max_us
       FROM {n} GROUP BY run_id""" for n in SENSOR_STREAMS)

IDLE_TIME_SQL = "WITH " + _MOVEMENT_SQL + """,
e AS (SELECT run_id, arg_min(t_us, seq) AS f, arg_max(t_us, seq) AS l FROM odometry GROUP BY run_id)
SELECT run_id, (mb.first_us - e.f) / 1e6 AS head_s, (e.l - mb.last_us) / 1e6 AS tail_s
FROM e JOIN mb USING (run_id) WHERE mb.first_us IS NOT NULL
"""

POSITION_SERIES_SQL = """
SELECT 'odometry' AS source, run_id, seq,
       (t_us - arg_min(t_us, seq) OVER (PARTITION BY run_id)) / 1e6 AS elapsed_s, x, y, z
FROM odometry
UNION ALL
SELECT 'gps_position', run_id, seq,
       (t_us - arg_min(t_us, seq) OVER (PARTITION BY run_id)) / 1e6, x, y, z
FROM gps_position
"""
