"""Comparing a Spark result with rows from DuckDB as multisets, with a
relative tolerance on floats and NaN distinct from null."""

from __future__ import annotations

import math

import numpy as np


def canon(v):
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return f
    if isinstance(v, np.integer):
        return int(v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, canon(x)) for k, x in v.asDict().items()))
    if isinstance(v, np.ndarray):
        return tuple(canon(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), canon(x)) for k, x in v.items()))
    return v


def _near(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_near(x, y) for x, y in zip(a, b))
    return False


def _sort_key(row):
    return tuple((x is None, type(x).__name__, round(x, 4) if isinstance(x, float) else repr(x))
                 for x in row)


def assert_same_rows(spark_df, con, sql: str) -> int:
    """Assert that ``spark_df`` and the SQL result hold the same rows
    (columns matched by name); returns the row count."""
    cols = spark_df.columns
    got = sorted((tuple(canon(x) for x in r) for r in spark_df.collect()), key=_sort_key)
    res = con.execute(sql)
    ocols = [d[0] for d in res.description]
    assert sorted(ocols) == sorted(cols), (cols, ocols)
    pos = [ocols.index(c) for c in cols]
    want = sorted((tuple(canon(r[i]) for i in pos) for r in res.fetchall()), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(a, b) for a, b in zip(got, want) if not _near(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0][0]} != {bad[0][1]}"
    return len(got)
