"""Odometry poses logged as one JSON file per pose.

A pose file is named ``<word>_<microseconds>[...].json``; its time comes
from the name, not from the metadata inside.  Files whose names do not end
in ``.json``, or start with ``_`` or ``.``, are not pose files and are
ignored.  A pose file is rejected when its name holds no integer time
(``bad_name``) or its body is not a JSON object with a three-number
``data.translation`` (``bad_body``).

Input rows are ``(run_id, file_name, body)``: either a stored table of
pose files or :func:`read_pose_files` over a folder of runs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from roverlake.functions.names import timestamp_from_filename
from roverlake.operators.ordered import dense_positions
from roverlake.schemas import POSE_BODY

# Poses of a run are ranked in time buckets of this many microseconds
# (about 18 minutes), so a long run is spread over many tasks.
POSE_BUCKET_US = 1 << 30


def read_pose_files(spark: SparkSession, runs_glob: str) -> DataFrame:
    """Pose files of run folders as (run_id, file_name, body).

    ``runs_glob`` names the folders that hold the files.  Where its last part
    is a plain name, as in ``/data/logs/*/odom``, that folder lies inside the
    run's, whose name is the run id; else (``/data/logs/*``) the files lie in
    the run's own folder.  Spark skips names
    starting with ``_`` or ``.``; only ``*.json`` files are read, without
    recursion.
    """
    df = (spark.read.format("text").option("wholetext", True)
          .option("pathGlobFilter", "*.json").load(runs_glob))
    path = F.col("_metadata.file_path")
    parts = F.split(path, "/")
    inside = not re.search(r"[*?\[{]", runs_glob.rstrip("/").rpartition("/")[2])
    return df.select(F.element_at(parts, -3 if inside else -2).alias("run_id"),
                     F.col("_metadata.file_name").alias("file_name"),
                     F.col("value").alias("body"))


def pose_files(rows: DataFrame) -> DataFrame:
    """Rows that are pose files by name."""
    name = F.col("file_name")
    return rows.where(name.endswith(".json") & ~name.startswith("_") & ~name.startswith("."))


def _single_object(body):
    """The body as a record, null unless it is exactly one JSON object: read
    as a list, other text around an object makes it malformed or longer."""
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), ArrayType(POSE_BODY),
                         {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})
    whole = body.rlike(r"^\s*\{") & body.rlike(r"\}\s*$") & (F.array_size(listed) == 1)
    return F.when(whole, F.get(listed, 0))


def parse_poses(rows: DataFrame) -> DataFrame:
    """Pose files with ``t_us`` from the name, the parsed body ``pose``, and
    ``reason`` (null for accepted files)."""
    parsed = (pose_files(rows)
              .withColumn("t_us", timestamp_from_filename(F.col("file_name")))
              .withColumn("pose", _single_object(F.col("body"))))
    tr = F.col("pose.data.translation")
    good_body = F.coalesce((F.size(tr) == 3) & F.forall(tr, lambda v: v.isNotNull()), F.lit(False))
    reason = (F.when(F.col("t_us").isNull(), F.lit("bad_name"))
              .when(~good_body, F.lit("bad_body")))
    return parsed.withColumn("reason", reason)


def rejected_poses(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("run_id", "file_name", "reason")


def accepted_poses(parsed: DataFrame) -> DataFrame:
    """Accepted poses as a typed, time-ordered table: ``seq`` counts from 0
    per run by time, then file name."""
    ok = parsed.where(F.col("reason").isNull())
    d, m = F.col("pose.data"), F.col("pose.metadata")
    typed = ok.select(
        "run_id", "t_us", "file_name",
        *[F.get(d["translation"], i).alias(a) for i, a in enumerate(("x", "y", "z"))],
        d["orientation"]["w"].alias("qw"), d["orientation"]["x"].alias("qx"),
        d["orientation"]["y"].alias("qy"), d["orientation"]["z"].alias("qz"),
        d["covariance"].alias("covariance"),
        m["childTime"]["microseconds"].alias("child_us"),
        m["parentTime"]["microseconds"].alias("parent_us"),
        m["childframeId"].alias("child_frame"), m["parentframeId"].alias("parent_frame"),
        m["producerId"].alias("producer_id"), m["msgVersion"].alias("msg_version"),
        m["dataEstimated"].alias("data_estimated"))
    ranked = dense_positions(typed, "seq", order=("t_us", "file_name"),
                             bucket=F.expr(f"t_us div {POSE_BUCKET_US}"))
    return ranked.select("run_id", "seq", "t_us", "file_name", "x", "y", "z", "qw", "qx", "qy",
                         "qz", "covariance", "child_us", "parent_us", "child_frame",
                         "parent_frame", "producer_id", "msg_version", "data_estimated")
