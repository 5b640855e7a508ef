"""Order-aware building blocks that stay balanced when one run is huge.

A run's samples are ordered by ``seq``.  The obvious Spark expression for
"the previous sample" is ``lag(...).over(Window.partitionBy("run_id")
.orderBy("seq"))``, but that sends each run to a single task: with one run
holding a third of all rows, that task holds a third of the data.

:func:`with_previous` instead windows over ``(run, seq bucket)`` so that no
window partition holds more than ``bucket_rows`` samples, and repairs the
first row of each bucket with the last row of the previous non-empty
bucket, found from a small per-bucket aggregate.

Per-run scalars (first time, movement bounds, cut times) are grouped
aggregates with map-side partial aggregation, so a hot run costs one
partial row per input partition.  They are kept in a :class:`RunTable`,
which is written once to the shared checkpoint folder and counted; joins
against it are broadcast only when that count is below a limit, and fall
back to a shuffle join (split by adaptive skew handling) beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roverlake.session import conf_int, scratch_path

# Rows of one run per window partition in with_previous.
DEFAULT_BUCKET_ROWS = 1 << 18
# Largest per-run table that is broadcast (rows); setting
# "roverlake.maxBroadcastRows" overrides it.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def with_previous(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("run_id",),
                  order: str = "seq", prefix: str = "prev_",
                  bucket_rows: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the previous row of
    the same ``keys`` in ``order`` (null on the first row).

    ``order`` must be an integer column that is unique within ``keys``.
    Gaps in ``order`` are allowed: the previous row is the nearest lower one
    that is present in ``df``.  A ``has_prev`` flag tells a first row apart
    from a previous row whose values are null.
    """
    return _neighbour(df, cols, keys, order, prefix, bucket_rows, forward=False)


def with_next(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("run_id",),
              order: str = "seq", prefix: str = "next_",
              bucket_rows: int | None = None) -> DataFrame:
    """Add ``next_<c>`` for each column: its value on the next row of the
    same ``keys`` in ``order`` (null on the last row), plus ``has_next``."""
    return _neighbour(df, cols, keys, order, prefix, bucket_rows, forward=True)


def _neighbour(df, cols, keys, order, prefix, bucket_rows, forward):
    keys = list(keys)
    cols = list(cols)
    if bucket_rows is None:
        bucket_rows = conf_int(df.sparkSession, "roverlake.bucketRows", DEFAULT_BUCKET_ROWS)
    bucket = "_bucket"
    packed = F.struct(*[F.col(c).alias(c) for c in cols])
    based = df.withColumn(bucket, F.expr(f"`{order}` div {int(bucket_rows)}"))

    inner = Window.partitionBy(*keys, bucket).orderBy(order)
    step = F.lead if forward else F.lag
    near = based.withColumn("_near_in", step(packed).over(inner))

    # The row next to a bucket's first (or last) row lives in the nearest
    # non-empty neighbouring bucket: take each bucket's edge row from a
    # grouped aggregate and shift it by one bucket in a small window.  One
    # aggregate per column keeps it a hash aggregate; a struct would make
    # Spark sort all rows first.
    edge = F.min_by if forward else F.max_by
    edges = (based.groupBy(*keys, bucket)
             .agg(*[edge(F.col(c), F.col(order)).alias(f"_edge_{i}") for i, c in enumerate(cols)])
             .select(*keys, bucket,
                     F.struct(*[F.col(f"_edge_{i}").alias(c) for i, c in enumerate(cols)]).alias("_edge")))
    across = Window.partitionBy(*keys).orderBy(bucket)
    from_bucket = (edges
                   .withColumn("_near_out", step("_edge").over(across))
                   .where(F.col("_near_out").isNotNull())
                   .select(*keys, bucket, "_near_out"))

    joined = near.join(from_bucket, on=keys + [bucket], how="left")
    value = F.coalesce(F.col("_near_in"), F.col("_near_out"))
    out = joined.withColumn("has_next" if forward else "has_prev", value.isNotNull())
    for c in cols:
        out = out.withColumn(prefix + c, value.getField(c))
    return out.drop(bucket, "_near_in", "_near_out")


def first_by_seq(value: str | Column, order: str = "seq") -> Column:
    """Aggregate: the value on the lowest-``order`` row of the group."""
    return F.min_by(value, F.col(order))


def last_by_seq(value: str | Column, order: str = "seq") -> Column:
    """Aggregate: the value on the highest-``order`` row of the group."""
    return F.max_by(value, F.col(order))


class RunTable:
    """A small table with at most one row per run, with a known row count.

    ``materialize`` writes the table to the shared checkpoint folder (which
    also cuts its lineage, so a lost executor does not recompute the big
    aggregate behind it) and counts it.  Tables derived from it by an inner
    join on the run key have no more rows, so they share its bound.
    """

    def __init__(self, df: DataFrame, n_rows: int, key: Sequence[str] = ("run_id",)):
        self.df = df
        self.n_rows = n_rows
        self.key = list(key)

    @classmethod
    def materialize(cls, df: DataFrame, label: str, key: Sequence[str] = ("run_id",)) -> RunTable:
        spark = df.sparkSession
        path = scratch_path(spark, label)
        df.write.mode("errorifexists").parquet(path)
        stored = spark.read.parquet(path)
        return cls(stored, stored.count(), key)

    def derived(self, df: DataFrame) -> RunTable:
        """A table with no more rows than this one (e.g. grouped by run)."""
        return RunTable(df, self.n_rows, self.key)

    def stored_derived(self, df: DataFrame, label: str) -> RunTable:
        """Like :meth:`derived`, but written to the checkpoint folder first,
        so that later steps read the stored rows instead of recomputing the
        aggregates behind them (no second count is needed: the bound is
        inherited)."""
        spark = df.sparkSession
        path = scratch_path(spark, label)
        df.write.mode("errorifexists").parquet(path)
        return RunTable(spark.read.parquet(path), self.n_rows, self.key)

    def broadcastable(self) -> bool:
        limit = conf_int(self.df.sparkSession, "roverlake.maxBroadcastRows",
                         DEFAULT_MAX_BROADCAST_ROWS)
        return self.n_rows <= limit

    def attach(self, big: DataFrame, how: str = "inner", on: Sequence[str] | None = None) -> DataFrame:
        """Join per-run columns onto ``big``: a broadcast hash join (no
        shuffle of ``big``) when the table is small enough, else a shuffle
        join that adaptive execution splits for hot runs."""
        side = F.broadcast(self.df) if self.broadcastable() else self.df
        return big.join(side, on=list(on or self.key), how=how)


def dense_positions(df: DataFrame, name: str, keys: Sequence[str] = ("run_id",),
                    order: str | Sequence[str] = "seq", bucket: Column | None = None,
                    bucket_rows: int | None = None) -> DataFrame:
    """Add ``name``: the zero-based rank of each row within ``keys`` by the
    ``order`` columns (which must be unique within keys), counting only
    rows present in ``df``.

    Ranks are computed per bucket and offset by the row counts of the
    run's earlier buckets, which come from a small per-bucket aggregate, so
    no task holds more than one bucket of a run.  ``bucket`` must be a
    non-decreasing function of the order; by default it is the first order
    column divided by ``bucket_rows``.
    """
    keys = list(keys)
    order = [order] if isinstance(order, str) else list(order)
    if bucket is None:
        if bucket_rows is None:
            bucket_rows = conf_int(df.sparkSession, "roverlake.bucketRows", DEFAULT_BUCKET_ROWS)
        bucket = F.expr(f"`{order[0]}` div {int(bucket_rows)}")
    b = "_bucket"
    based = df.withColumn(b, bucket)
    inner = Window.partitionBy(*keys, b).orderBy(*order)
    ranked = based.withColumn("_rank_in", F.row_number().over(inner) - 1)
    counts = based.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, b,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ranked.join(offsets, on=keys + [b], how="left")
            .withColumn(name, (F.col("_rank_in") + F.col("_offset")).cast("long"))
            .drop(b, "_rank_in", "_offset"))
