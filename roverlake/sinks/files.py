"""Writing one file per row from Spark tasks.

Exports name a file per sample.  Each task writes the files of its own
rows directly to the output folder, which on a cluster must be storage
that every executor can reach (a shared or mounted file system).  A file
is written under a temporary name next to its target and then renamed, so
a retried or speculative task leaves either the old or the new complete
file, never a partial one.  Nothing passes through the driver.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from roverlake.session import plain_path


def file_store(root: str) -> tuple[fs.FileSystem, str]:
    """The file system that a path's scheme names, and the path within it.
    A scheme that cannot be written to is an error, never a local folder."""
    if not re.match(r"[A-Za-z][A-Za-z0-9+.-]+:", root) or root.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(plain_path(root))
    try:
        return fs.FileSystem.from_uri(root)
    except (pa.ArrowException, OSError) as e:
        raise ValueError(f"files cannot be exported to {root}: {e}") from e


def write_atomic(root: str, rel_path: str, payload: bytes) -> int:
    store, base = file_store(root)
    target = f"{base}/{rel_path}"
    store.create_dir(os.path.dirname(target), recursive=True)
    tmp = f"{target}.{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(tmp) as fh:
        fh.write(payload)
    store.move(tmp, target)
    return len(payload)


def write_rows(df: DataFrame, root: str, encode: Callable[[dict], bytes],
               report_schema: str, report: Callable[[dict, int], dict]) -> DataFrame:
    """For every row of ``df`` (which has a relative ``path``), write
    ``encode(row)`` to ``root/path`` and emit ``report(row, n_bytes)``.

    Returns the lazy report; callers run it once (e.g. by storing it).
    Rows are handed to Python in small Arrow batches, since a row may hold
    a whole raster.
    """

    file_store(root)  # fails here, before any task runs

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                n = write_atomic(root, row["path"], encode(row))
                out.append(report(row, n))
            if out:
                yield pd.DataFrame(out)

    return df.mapInPandas(run, report_schema)


def store_report(report: DataFrame, path: str) -> DataFrame:
    """Run a writing job once by storing its report, and return the stored
    report (reading it again does not rewrite any file)."""
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing an earlier version)
    and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)

