"""Extracted sample logs: one MessagePack file per log chunk, mapping each
stream name to the list of its samples in storage order.

Run folders hold the files as ``<root>/<run_id>/<log>.msgpack``.  They are
read with the binaryFile source, so each file is one input row and the
files are spread over executors (a single file is limited to 2 GiB and is
not split; parallelism comes from the number of chunk files).  Each Python
task decodes its own files and yields typed sample rows in Arrow batches of
at most ``batch_rows`` rows, decoding one sample at a time; nothing passes
through the driver.

Only the requested stream is kept (every stream when none is named, with a
``stream`` column), and an optional range ``[start, end)`` of list
positions; ``seq`` is the sample's position in its log's list.  One walk over
a file checks it whole and tells where its samples lie; only those asked for
are decoded.  A file that is not a map from stream names to lists of samples
gives no rows; :func:`scan_log_errors` lists such files with the reason.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roverlake.codecs.log_file import read_log
from roverlake.codecs.msgpack import MessagePackError, map_fields

SUFFIX = ".msgpack"


def _log_files(spark: SparkSession, logs_glob: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*" + SUFFIX)
            .load(logs_glob).select("path", "content"))


def _names(path: str) -> tuple[str, str]:
    parts = path.rstrip("/").split("/")
    return parts[-2], parts[-1][:-len(SUFFIX)] if parts[-1].endswith(SUFFIX) else parts[-1]


def scan_logs(spark: SparkSession, logs_glob: str, sample_schema: T.StructType,
              stream: str | None = None, start: int | None = None, end: int | None = None,
              batch_rows: int = 1024) -> DataFrame:
    """Sample rows ``run_id, log, [stream,] seq`` plus the fields of
    ``sample_schema`` (missing fields are null, extra ones dropped)."""
    key = [T.StructField("run_id", T.StringType(), False),
           T.StructField("log", T.StringType(), False)]
    if stream is None:
        key.append(T.StructField("stream", T.StringType(), False))
    key.append(T.StructField("seq", T.LongType(), False))
    out_schema = T.StructType(key + list(sample_schema.fields))
    arrow_schema = to_arrow_schema(out_schema)
    fields = [f.name for f in sample_schema.fields]

    def rows_of(run_id: str, log_name: str, content: bytes) -> Iterator[dict]:
        # Samples are decoded one at a time, so a large log is never held
        # as Python objects all at once.
        for name, (bounds, _) in read_log(content).items():
            if stream is not None and name != stream:
                continue
            for seq in range(len(bounds) - 1)[start:end]:
                row = {"run_id": run_id, "log": log_name, "seq": seq}
                if stream is None:
                    row["stream"] = name
                found = map_fields(content, bounds[seq], fields)
                row.update({f: found.get(f) for f in fields})
                yield row

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(),
                                     batch.column("content").to_pylist()):
                try:
                    for row in rows_of(*_names(path), content):
                        rows.append(row)
                        if len(rows) >= batch_rows:
                            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)
                            rows = []
                except MessagePackError:  # raised before the first row of a file
                    continue
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return _log_files(spark, logs_glob).mapInArrow(decode, out_schema)


def scan_log_errors(spark: SparkSession, logs_glob: str) -> DataFrame:
    """One row per log file that cannot be read: run_id, log, reason."""
    schema = T.StructType([T.StructField("run_id", T.StringType()),
                           T.StructField("log", T.StringType()),
                           T.StructField("reason", T.StringType())])
    arrow_schema = to_arrow_schema(schema)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bad = []
            for path, content in zip(batch.column("path").to_pylist(),
                                     batch.column("content").to_pylist()):
                try:
                    read_log(content)
                except MessagePackError as problem:
                    run_id, log_name = _names(path)
                    bad.append({"run_id": run_id, "log": log_name, "reason": str(problem)})
            if bad:
                yield pa.RecordBatch.from_pylist(bad, schema=arrow_schema)

    return _log_files(spark, logs_glob).mapInArrow(report, schema)
