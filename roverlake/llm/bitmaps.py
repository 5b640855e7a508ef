"""Fixed-size bitmaps of 64-bit hashes, small enough to send to every task.

A bitmap lets a scan skip rows that cannot find a partner in a later join.
It may let others through (the join drops them), never the reverse, so it
saves shuffling and does not change results.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


def bitmap_of(df: DataFrame, hashed: Column) -> np.ndarray:
    """The bitmap (``BITS`` bits, at most 4 MB) of a column of hashes."""
    slot = F.shiftrightunsigned(hashed, 39)
    words = (df.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")))
    bitmap = np.zeros(BITS >> 6, dtype=np.int64)
    found = words.toArrow()
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view(np.uint64)


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(65 - (64 * len(bitmap)).bit_length())  # as many high bits as number its bits
    return (bitmap[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
