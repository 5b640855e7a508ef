"""Raw sample logs as rows: every sample of every file, and every file that
cannot be read with the reason, from one walk over its bytes.

Input is a table with one whole file per row (``run_id, log, chunk_no,
content``); a file is named by its run and log.  A file is accepted only
as a whole: one complete map from stream names to lists of samples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roverlake.codecs.log_file import read_log, sample_time, sample_values
from roverlake.codecs.msgpack import MessagePackError, map_fields
from roverlake.operators.ordered import RunTable
from roverlake.session import conf_override
from roverlake.sinks.files import store_table

# The streams that drive KPIs and trajectories are computed from.
NAVIGATION_STREAMS = (
    "coyote3_odometry.odometry_samples",
    "coyote3_odometry.odometry_delta_samples",
    "coyote3_imu.gps_solution",
    "coyote3_geodesic2cart.local_cartesian_position_out",
    "coyote3_guidance_rappel.winch_commands",
)

# Whole files are large; hand them to Python a few at a time.
FILE_BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}
ROWS_PER_BATCH = 4096

SAMPLES = ("run_id STRING, log STRING, chunk_no BIGINT, stream STRING, pos BIGINT, t_us BIGINT, "
           "x DOUBLE, y DOUBLE, z DOUBLE, position_type STRING, sample BINARY, reason STRING")
_ARROW = pa.schema([(name, {"STRING": pa.string(), "BIGINT": pa.int64(), "DOUBLE": pa.float64(),
                            "BINARY": pa.binary()}[kind])
                    for name, kind in (column.split() for column in SAMPLES.split(", "))])


def _coordinates(position) -> list[float | None]:
    data = position.get("data") if isinstance(position, dict) else None
    data = data if isinstance(data, list) else []
    return [float(v) if isinstance(v := data[k] if k < len(data) else None, (int, float))
            and not isinstance(v, bool) else None for k in range(3)]


def _rows(run_id: str, log: str, chunk_no: int, content: bytes, streams, raw: bool) -> Iterator[tuple]:
    """One row for the file itself, without a stream, then one per sample."""
    file = run_id, log, chunk_no
    try:
        found = read_log(content)
    except MessagePackError as problem:
        yield *file, None, None, None, None, None, None, None, None, str(problem)
        return
    yield *file, *[None] * 9
    for stream, (bounds, times) in found.items():
        if streams is not None and stream not in streams:
            continue
        for pos, (start, end) in enumerate(zip(bounds, bounds[1:])):
            fields = map_fields(content, start, ("time", "position", "positionType"))
            kind = fields.get("positionType")
            yield (*file, stream, pos, sample_time(fields, pos, times), *_coordinates(fields.get("position")),
                   kind if isinstance(kind, str) else None, content[start:end] if raw else None, None)


def read_samples(files: DataFrame, path: str, streams: Sequence[str] | None = NAVIGATION_STREAMS,
                 raw: bool = False) -> DataFrame:
    """Read raw logs once and store what they hold at ``path``.

    Every file gives a row without a ``stream``, with the ``reason`` if it was
    rejected, and every sample of the named ``streams`` (None: all) a row with
    its place in its list, ``pos``, its time ``t_us`` (the logger's, else its
    own), position and position type, null where absent.  With ``raw`` the
    bytes of the sample are kept too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for file in zip(*(batch.column(k) for k in range(4))):
                for row in _rows(*(value.as_py() for value in file), streams, raw):
                    rows.append(row)
                    if len(rows) == ROWS_PER_BATCH:
                        yield _batch(rows)
                        rows = []
        if rows:
            yield _batch(rows)

    with conf_override(files.sparkSession, FILE_BATCH):
        return store_table(files.select("run_id", "log", "chunk_no", "content").mapInArrow(run, SAMPLES), path)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _ARROW)], schema=_ARROW)


def file_counts(samples: DataFrame) -> DataFrame:
    """Per file and stream its number of samples; per file also a row without
    a stream, with the reason if the file was rejected."""
    return samples.groupBy("run_id", "log", "chunk_no", "stream", "reason").agg(F.count("pos").alias("n_samples"))


def with_run_positions(samples: DataFrame, counts: DataFrame, keys: Sequence[str] = ("run_id", "log", "stream")) -> DataFrame:
    """Add ``seq``, a sample's position in its run's whole stream: ``pos`` plus
    the samples of the run's earlier files, by chunk number and then name.
    Samples of files that ``counts`` does not list are left out."""
    earlier = (Window.partitionBy("run_id", "stream").orderBy("chunk_no", "log")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.where("stream IS NOT NULL").select(*keys, F.coalesce(F.sum("n_samples").over(earlier), F.lit(0)).alias("offset"))
    placed = RunTable.materialize(offsets, "file-offsets", key=keys).attach(samples)
    return placed.withColumn("seq", F.col("pos") + F.col("offset")).drop("offset")


FIELDS = ("run_id STRING, log STRING, chunk_no BIGINT, reason STRING, stream STRING, path STRING, type STRING, "
          "n_values BIGINT, n_samples BIGINT, n_nan BIGINT, min_value DOUBLE, max_value DOUBLE")


def _fields_of(content: bytes) -> Iterator[tuple]:
    """Per stream, path and kind of a log: what :func:`log_fields` counts."""
    for stream, (bounds, _) in read_log(content).items():
        found: dict[tuple[str, str], list] = {}
        for sample, start in enumerate(bounds[:-1]):
            for path, kind, number in sample_values(content, start):
                # values, samples, the last sample, NaN values, smallest and largest
                seen = found.setdefault((path, kind), [0, 0, -1, 0, None, None])
                seen[0] += 1
                if seen[2] != sample:
                    seen[1:3] = seen[1] + 1, sample
                if number is not None and math.isfinite(number):
                    number = float(number)
                    seen[4] = number if seen[4] is None or number < seen[4] else seen[4]
                    seen[5] = number if seen[5] is None or number > seen[5] else seen[5]
                elif number is not None and math.isnan(number):
                    seen[3] += 1
        for (path, kind), (values, samples, _, nan, low, high) in found.items():
            yield None, stream, path, kind, values, samples, nan, low, high


def file_fields(files: DataFrame, path: str) -> DataFrame:
    """Count the fields in every stream of every raw log, file by file, and
    store the counts at ``path``.  A rejected file gives one row with the
    ``reason``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"STRING": pa.string(), "BIGINT": pa.int64(), "DOUBLE": pa.float64()}
        names, kinds = zip(*(column.split() for column in FIELDS.split(", ")))
        for batch in batches:
            for file in zip(*(batch.column(k) for k in range(4))):
                *key, content = (value.as_py() for value in file)
                try:
                    rows = [(*key, *row) for row in _fields_of(content)]
                except MessagePackError as problem:
                    rows = [(*key, str(problem), *[None] * 8)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(zip(*rows), kinds)], names)

    with conf_override(files.sparkSession, FILE_BATCH):
        return store_table(files.select("run_id", "log", "chunk_no", "content").mapInArrow(run, FIELDS), path)


def log_fields(by_file: DataFrame) -> DataFrame:
    """Per stream, path and type: how many values there are, in how many
    samples and runs, how many are NaN, and the smallest and largest finite one."""
    return by_file.where("reason IS NULL").groupBy("stream", "path", "type").agg(
        F.sum("n_values").alias("n_values"), F.sum("n_samples").alias("n_samples"), F.countDistinct("run_id").alias("n_runs"),
        F.sum("n_nan").alias("n_nan"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))
