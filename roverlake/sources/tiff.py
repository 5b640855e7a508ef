"""Reading exported depth-frame TIFFs back into a frame table.

``binaryFile`` lists the files and hands their bytes to Python tasks in
small batches; each task decodes its files and returns the raster as one
flat list plus the header, and Spark splits the channels with built-in
expressions.  Each file is read by one task (a file cannot be split).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roverlake.codecs.tiff import decode_tiff
from roverlake.functions import depth as DF

READ_BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}

RASTER_SCHEMA = ("file STRING, rows INT, cols INT, channels INT, values ARRAY<DOUBLE>, "
                 "header STRING")


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            raster, desc = decode_tiff(bytes(content))
            rows, cols, channels = raster.shape
            out.append({"file": path, "rows": rows, "cols": cols, "channels": channels,
                        "values": raster.reshape(-1), "header": desc})
        if out:
            yield pd.DataFrame(out)


def read_depth_tiffs(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.tiff`` below ``root`` as (path relative to root, rows,
    cols, channels, interleaved values, parsed header fields).

    Run it with a small ``spark.sql.execution.arrow.maxRecordsPerBatch``
    (see :data:`READ_BATCH`), since each row holds a whole file."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.tiff").load(root).select("path", "content"))
    decoded = files.mapInPandas(_decode, RASTER_SCHEMA)
    prefix = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.regexp_replace(F.col("file"), "^file:", ""), "^" + _quote(prefix), "")
    return decoded.select(rel.alias("path"), "rows", "cols", "channels", "values",
                          DF.parse_header().alias("h"))


def _quote(text: str) -> str:
    import re
    return re.escape(text)


def depth_frames_from_tiffs(spark: SparkSession, root: str) -> DataFrame:
    """Exported three-channel depth TIFFs below ``root`` as a frame table:
    ``distances`` and ``remissions`` from channels 0 and 1, ``timestamps``
    from the first raster row of the time channel (each column's time), and
    the header fields.  Channels are split with built-in expressions."""
    raw = read_depth_tiffs(spark, root)
    column_times = F.slice(DF.channel("values", 2), 1, F.col("cols"))
    return raw.select(
        "path",
        DF.channel("values", 0).alias("distances"),
        DF.channel("values", 1).alias("remissions"),
        F.transform(column_times, lambda t: F.struct(t.cast("long").alias("microseconds")))
        .alias("timestamps"),
        *[F.col("h." + c).alias(c) for c in DF.HEADER_FIELDS])
