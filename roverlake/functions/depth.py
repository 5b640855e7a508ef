"""Column expressions over laser depth frames.

A frame holds ``distances`` and ``remissions`` as flat row-major lists of
V x H values (V = ``vertical_size``, H = ``horizontal_size``) and one
timestamp per column in ``timestamps``.  Everything here is a built-in
array expression evaluated inside the JVM; per-frame scalars (minimum,
maximum) are computed in their own projection before the per-pixel
lambdas use them, so each lambda reads a column instead of rescanning the
frame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_FIELDS = ("vertical_projection", "horizontal_projection", "vertical_interval",
                 "horizontal_interval", "vertical_size", "horizontal_size")

def _inf() -> Column:
    return F.lit(float("inf"))


def _size(c: str) -> Column:
    return F.coalesce(F.array_size(F.col(c)), F.lit(-1))


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != _inf())


def shape_reason(check_finite: bool = True) -> Column:
    """First failing check of a frame's raster shape, or null when valid."""
    # As long numbers: a corrupt header may name sizes whose product passes an int.
    v, h = F.col("vertical_size").cast("long"), F.col("horizontal_size").cast("long")
    reason = (F.when(v.isNull() | h.isNull() | (v <= 0) | (h <= 0), F.lit("bad_size"))
              .when(_size("distances") != v * h, F.lit("distances"))
              .when(_size("remissions") != v * h, F.lit("remissions"))
              .when(_size("timestamps") != h, F.lit("timestamps")))
    if check_finite:
        reason = reason.when(~F.exists("distances", is_finite), F.lit("no_finite"))
    return reason


def n_infinite(c: str = "distances") -> Column:
    return F.coalesce(F.array_size(F.filter(c, lambda x: F.abs(x) == _inf())), F.lit(0))


def n_nan(c: str = "distances") -> Column:
    return F.coalesce(F.array_size(F.filter(c, lambda x: F.isnan(x))), F.lit(0))


def finite_max(c: str = "distances") -> Column:
    """Largest finite value, null when there is none."""
    return F.array_max(F.filter(c, is_finite))


def nan_aware_min(c: str, nan_count: str) -> Column:
    """Minimum counting infinities; NaN when the list holds a NaN."""
    return F.when(F.col(nan_count) > 0, F.lit(float("nan"))).otherwise(F.array_min(F.col(c)))


def nan_aware_max(c: str, nan_count: str) -> Column:
    return F.when(F.col(nan_count) > 0, F.lit(float("nan"))).otherwise(F.array_max(F.col(c)))


def bind(body: Callable[[Column], Column], **values: Column) -> Column:
    """Evaluate ``values`` once per row and pass them to ``body`` as the
    fields of one struct.

    A per-element lambda that reads a per-frame scalar (a minimum, a
    maximum) as a column lets the optimizer inline that scalar's whole
    expression into the lambda when it collapses projections or infers
    filters, which makes the lambda quadratic in the frame size.  A lambda
    variable cannot be inlined, so binding the scalar through a one-element
    list keeps every frame linear.
    """
    bound = F.array(F.struct(*[v.alias(k) for k, v in values.items()]))
    return F.element_at(F.transform(bound, body), 1)


def inf_replaced(values: Column) -> Column:
    """Both infinities replaced by the list's largest finite value (null
    where the list has none); NaN stays."""
    def body(s: Column) -> Column:
        return F.transform(s["a"], lambda x: F.when(F.abs(x) == _inf(), s["fmax"]).otherwise(x))
    return bind(body, a=values, fmax=F.array_max(F.filter(values, is_finite)))


def normalized(values: Column) -> Column:
    """(x - lo) / (hi - lo) per value, lo and hi the list's own extremes;
    all NaN when the list holds a NaN, all null when hi equals lo."""
    def scaled(s: Column) -> Column:
        return F.transform(s["a"], lambda x: (
            F.when(s["nnan"] > 0, F.lit(float("nan")))
            .when(s["hi"] == s["lo"], F.lit(None).cast("double"))
            .otherwise((x - s["lo"]) / (s["hi"] - s["lo"]))))

    def stats(s: Column) -> Column:
        a = s["a"]
        return bind(scaled, a=a, lo=F.array_min(a), hi=F.array_max(a),
                    nnan=F.size(F.filter(a, lambda x: F.isnan(x))))
    return bind(stats, a=values)


def stacked_channels() -> Column:
    """distances[i], remissions[i], timestamps[i mod H] (as double), for
    every pixel i, flattened into one list of V*H*3 values."""
    return F.flatten(F.transform(
        F.col("distances"),
        lambda d, i: F.array(d, F.col("remissions")[i],
                             F.col("timestamps")[i % F.col("horizontal_size")]["microseconds"]
                             .cast("double"))))


def channel(values: str, k: int) -> Column:
    """Elements at positions congruent to k modulo 3."""
    return F.filter(values, lambda _, i: i % 3 == k)


def header_json() -> Column:
    """The frame's JSON header; every key is present, null values included."""
    return F.to_json(F.struct(*[F.col(c) for c in HEADER_FIELDS]), {"ignoreNullFields": "false"})


HEADER_SCHEMA = ("vertical_projection STRING, horizontal_projection STRING, "
                 "vertical_interval ARRAY<DOUBLE>, horizontal_interval ARRAY<DOUBLE>, "
                 "vertical_size INT, horizontal_size INT")


def parse_header(c: str = "header") -> Column:
    return F.from_json(F.col(c), HEADER_SCHEMA)
