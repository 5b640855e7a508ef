"""Expressions over file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_from_filename(name: Column) -> Column:
    """The second '_'-separated token of the name before its first '.', as
    a 64-bit integer; null when it is missing or not an integer.
    ``odometry_12_x.v2.json`` gives 12, ``odometry_latest.json`` null."""
    stem = F.substring_index(name, ".", 1)
    token = F.split_part(stem, F.lit("_"), F.lit(2))
    return token.try_cast("bigint")
