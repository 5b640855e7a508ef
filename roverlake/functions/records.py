"""Expressions over nested sample records, built from the record's schema
so they work for whatever fields a sensor stream carries.

* :func:`nan_to_null` replaces NaN by null in floating fields of nested
  structs; with ``into_lists`` it also enters lists (and lists of
  structs).  Infinities are left alone.
* :func:`flatten_columns` turns nested structs into one column per field
  (names joined by ``_``), splitting chosen lists into one column per
  index and keeping other lists whole.
* :func:`joint_entries` pairs joint names with element records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _nan_fix(c: Column, dtype: T.DataType, into_lists: bool) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.nanvl(c, F.lit(None).cast(dtype))
    if isinstance(dtype, T.StructType):
        fixed = F.struct(*[_nan_fix(c.getField(f.name), f.dataType, into_lists).alias(f.name)
                           for f in dtype.fields])
        return F.when(c.isNull(), F.lit(None)).otherwise(fixed)
    if isinstance(dtype, T.ArrayType) and into_lists:
        return F.transform(c, lambda x: _nan_fix(x, dtype.elementType, into_lists))
    if isinstance(dtype, T.MapType) and into_lists:
        return F.transform_values(c, lambda _, v: _nan_fix(v, dtype.valueType, into_lists))
    return c


def nan_to_null(c: Column, dtype: T.DataType, into_lists: bool = False) -> Column:
    """NaN becomes null at any depth of records; lists are entered only
    with ``into_lists``."""
    return _nan_fix(c, dtype, into_lists)


def flatten_columns(schema: T.StructType, split: dict[str, int] | None = None,
                    keep: tuple[str, ...] = ()) -> list[Column]:
    """One column per leaf field of ``schema``.

    ``split`` maps a flattened list name (e.g. ``orientation_im``) to the
    number of index columns to make from it; missing elements are null.
    Columns named in ``keep`` are passed through as they are.
    """
    split = split or {}
    out: list[Column] = []

    def walk(c: Column, dtype: T.DataType, name: str):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(c.getField(f.name), f.dataType, f"{name}_{f.name}" if name else f.name)
        elif isinstance(dtype, T.ArrayType) and name in split:
            for i in range(split[name]):
                out.append(F.get(c, F.lit(i)).alias(f"{name}_{i}"))
        else:
            out.append(c.alias(name))

    for f in schema.fields:
        if f.name in keep:
            out.append(F.col(f.name))
        else:
            walk(F.col(f.name), f.dataType, f.name)
    return out


def joint_entries(names: str = "names", elements: str = "elements") -> Column:
    """Pairs (name, element) up to the shorter list, keeping for each name
    only its last pairing, in pairing order."""
    n = F.least(F.size(names), F.size(elements))
    pairs = F.arrays_zip(F.slice(F.col(names), 1, n).alias("name"),
                         F.slice(F.col(elements), 1, n).alias("element"))
    return F.filter(pairs, lambda p, i: ~F.exists(
        F.slice(F.col(names), i + 2, F.greatest(n - i - 1, F.lit(0))),
        lambda other: other.eqNullSafe(p["name"])))
