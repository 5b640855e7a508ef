"""The row taken closest in time, earlier or later, in other tables.

Pairing every row with all rows of its run would grow with the square of a
run's length, and a window over whole runs would put a long run in one task.
So all tables are united and cut into stretches of time per run.  A stretch is
sorted once, by time, and one pass over it finds each table's last row and its
next; the rows nearest to a stretch from outside come from a small table with
both ends of every stretch.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH_US = 3_600_000_000


def with_nearest(rows: DataFrame, others: dict[str, DataFrame], stretch_us: int = STRETCH_US,
                 both: Collection[str] = ()) -> DataFrame:
    """Add one struct column per entry of ``others``: the row of that table with
    the same ``run_id`` whose ``t_us`` is closest to that of the row.

    Every table has ``run_id`` and ``t_us``; the struct holds the other table's
    columns except ``run_id``.  Ties go to the earlier time, then to the smaller
    values of the remaining columns, in their order.  The struct is null where
    the run has no row in the other table or a time is missing.  For
    the tables named in ``both``, the column holds two rows instead: ``before``
    (the latest at or before the row's time) and ``after`` (the earliest later one).
    """
    names = [*others]
    stretch = F.expr(f"t_us div {int(stretch_us)}")
    # Rows without a time get no match; they are spread over stretches.
    spread = F.pmod(F.xxhash64(*rows.columns), F.lit(4096))
    mine = rows.select("run_id", F.coalesce(stretch, spread).alias("stretch"), "t_us", F.lit(True).alias("asks"),
                       F.struct(*(c for c in rows.columns if c != "run_id")).alias("row"))
    tables = [mine]
    for name, table in others.items():
        found = F.struct("t_us", *(c for c in table.columns if c not in ("run_id", "t_us")))
        tables.append(table.where("t_us IS NOT NULL").select("run_id", stretch.alias("stretch"), "t_us", F.lit(False).alias("asks"), found.alias(name)))
    united = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)

    bounds = united.where("NOT asks").groupBy("run_id", "stretch").agg(
        *(F.min(F.when(F.col(n).isNotNull(), F.struct(-F.col("t_us"), n))).getField(n).alias(f"last_{n}") for n in names),
        *(F.min(n).alias(f"first_{n}") for n in names))
    asked = rows.where("t_us IS NOT NULL").select("run_id", stretch.alias("stretch")).distinct()
    by_stretch = bounds.unionByName(asked, allowMissingColumns=True).groupBy("run_id", "stretch").agg(
        *(F.first(f"{end}_{n}", ignorenulls=True).alias(f"{end}_{n}") for end in ("last", "first") for n in names))
    earlier, later = (Window.partitionBy("run_id").orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in ("stretch", F.desc("stretch")))
    outside = by_stretch.select(
        "run_id", "stretch", *(F.last(f"last_{n}", ignorenulls=True).over(earlier).alias(f"earlier_{n}") for n in names),
        *(F.last(f"first_{n}", ignorenulls=True).over(later).alias(f"later_{n}") for n in names))

    # Both windows take the rows as they are sorted once.  Sorting them again the other way would hold them twice.
    of_time = Window.partitionBy("run_id", "stretch", "t_us").orderBy("asks").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    of_stretch = Window.partitionBy("run_id", "stretch").orderBy("t_us", "asks")
    smallest = united.repartition("run_id", "stretch").select(
        "run_id", "stretch", "t_us", "asks", "row", *(F.when(F.col(n).isNotNull(), F.min(n).over(of_time)).alias(n) for n in names))
    near = smallest.select("run_id", "stretch", "t_us", "asks", "row",
                           *(F.last(n, ignorenulls=True).over(of_stretch).alias(f"before_{n}") for n in names),
                           *(F.expr(f"lead(`{n}`) IGNORE NULLS").over(of_stretch).alias(f"after_{n}") for n in names))
    near = near.where("asks").join(outside, ["run_id", "stretch"], "left")
    return near.select(*("run_id" if c == "run_id" else F.col("row")[c].alias(c) for c in rows.columns), *(_chosen(n, n in both).alias(n) for n in names))


def _chosen(name: str, both: bool) -> Column:
    time = F.col("t_us")
    before, after = (F.coalesce(F.col(f"{near}_{name}"), F.col(f"{far}_{name}")) for near, far in (("before", "earlier"), ("after", "later")))
    if both:
        return F.when(time.isNotNull(), F.struct(before.alias("before"), after.alias("after")))
    closer = after.isNull() | (time - before["t_us"] <= after["t_us"] - time)
    return F.when(time.isNotNull(), F.when(before.isNotNull() & closer, before).otherwise(after))
