"""Merkle manifest of a dataset: one root digest that vouches for every row.

Rows become leaves, ordered within their group (a source, say).  Runs of
``WIDTH`` neighbouring nodes are hashed into a parent, level by level, until
one node per group is left; the groups' last nodes form a tree of their own,
whose top is the root.  A row's proof lists the siblings on its way up, so a
single row can be checked against the root without the rest of the dataset.

Every level is one pass of lag and lead columns at fixed offsets over
stretches of nodes.  A column counts only where its offset stays inside the
node's run, which the node's slot and the run's length tell.  First children
hash their run into the parent; on the way down, each run's own proof lies
before its first child, and carries forward over it.  No window holds more
than a stretch, however large its group is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roverlake.llm.storage import stored

WIDTH = 16
RUNS = 128  # runs in a stretch
STEPS = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of a row's values.  A value counts as its length
    in UTF-8 bytes, a colon and its text, null as a hyphen, so that no two
    different rows are hashed from the same string."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _placed(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Number the nodes of every ``team`` by ``rank``: ``place`` from 0, of
    ``total``; and the largest total."""
    line = F.monotonically_increasing_id()  # part of the sort, and the place in it
    rows = stored(nodes.orderBy("team", "rank").withColumn("line", line).withColumn("part", F.shiftright("line", 33)), "merkle-order")
    team = W.partitionBy("team")
    parts = rows.groupBy("team", "part").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    parts = stored(parts.select(
        "team", "part", (F.col("first") - F.coalesce(F.sum("n").over(team.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))).alias("first"),
        F.sum("n").over(team).alias("total")), "merkle-parts")
    placed = rows.join(parts, ["team", "part"]).withColumn("place", F.col("line") - F.col("first"))
    return placed.drop("part", "line", "first", "rank"), parts.agg(F.max("total")).first()[0] or 0


def _siblings(width: int) -> tuple[W, list[Column], list[Column]]:
    """The window of a level, and a node's siblings before and after it."""
    window = W.partitionBy("team", F.expr(f"place div {width * RUNS}")).orderBy("place", F.col("total").asc_nulls_first())
    slot = F.col("place") % width
    length = F.least(F.lit(width), F.col("total") - F.col("place") + slot)
    before = [F.when(slot >= k, F.lag("digest", k).over(window)) for k in range(width - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("digest", k).over(window)) for k in range(1, width)]
    return window, before, after


def _levels(nodes: DataFrame, largest: int, width: int) -> list[DataFrame]:
    """The nodes themselves, their parents, and so on, until no team has two."""
    levels = [nodes]
    while largest > 1:
        _, _, after = _siblings(width)
        parents = levels[-1].where("total > 1").select("team", "place", "total", F.sha2(F.concat_ws("", "digest", *after), 256).alias("digest"))
        parents = parents.where(F.col("place") % width == 0).select(
            "team", F.expr(f"place div {width}").alias("place"), F.expr(f"(total + {width - 1}) div {width}").alias("total"), "digest")
        levels.append(stored(parents, "merkle-level"))
        largest = -(-largest // width)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of every team, and the level where it was reached."""
    return reduce(DataFrame.union, (nodes.where("total = 1").select("team", "digest", F.lit(i).alias("level")) for i, nodes in enumerate(levels)))


def _proved(levels: list[DataFrame], tops: DataFrame, width: int) -> DataFrame:
    """Add ``above`` to the lowest level: its ``steps`` up to the root, and
    the ``top`` of its team.  ``tops`` holds the same for each team's last node."""
    above = None
    for i in reversed(range(len(levels))):
        # What lies above a run (or a team's last node) stands before its first child.
        ends = tops.where(F.col("level") == i).select("team", F.lit(0).cast("long").alias("place"), "above")
        above = ends if above is None else ends.union(above.select("team", F.col("place") * width, "above"))
        window, before, after = _siblings(width)
        step = F.struct(F.concat_ws("", *before).alias("left"), F.concat_ws("", *after).alias("right"))
        nodes = levels[i].unionByName(above, allowMissingColumns=True).withColumn(
            "above", F.last("above", ignorenulls=True).over(window)).withColumn("step", step).where("total IS NOT NULL")
        steps = F.when(F.col("total") > 1, F.concat(F.array("step"), F.col("above.steps"))).otherwise(F.col("above.steps"))
        above = nodes.withColumn("above", F.struct(steps.alias("steps"), F.col("above.top").alias("top"))).drop("step")
    return above


def with_proofs(rows: DataFrame, leaf: str = "leaf", team: str = "source", order: str = "doc_id", width: int = WIDTH) -> DataFrame:
    """Build the tree over ``rows`` and give each row its place in it.

    ``leaf`` names the column with the row's digest.  Rows form a tree per
    value of ``team`` (null is a value of its own), by ascending ``order``, null
    first; rows that are equal in it go by digest.  Groups are ordered by UTF-8
    bytes, null first.  Adds ``subroot`` (the group's digest), ``root`` and
    ``proof``, an array with the siblings to the ``left`` and ``right`` on every
    level; other columns are kept, those of these names are replaced.  Repeated
    rows are leaves of their own.  An empty table gives an empty result.
    """
    made = ["subroot", "root", "proof"]
    rows = rows.drop(*made)
    leaves = stored(rows.select(F.struct(team).alias("team"), F.struct(order, leaf).alias("rank"), F.col(leaf).alias("digest"),
                                F.struct(*rows.columns).alias("row")), "merkle-leaves")
    levels = _levels(*_placed(leaves), width)
    subroots = stored(_tops(levels), "merkle-subroots")
    upper = _levels(*_placed(subroots.select(F.struct(F.lit(0)).alias("team"), F.col("team").alias("rank"), "digest", F.struct("team", "level").alias("row"))), width)
    top = _tops(upper)
    root = top.first()
    top = top.select("team", "level", F.struct(F.array().cast(STEPS).alias("steps"), F.col("digest").alias("top")).alias("above"))
    ends = _proved(upper, top, width).select("row.*", F.struct("above.steps", F.col("digest").alias("top")).alias("above"))
    return _proved(levels, stored(ends, "merkle-ends"), width).select(
        "row.*", F.col("above.top").alias("subroot"), F.lit(root.digest if root else None).cast("string").alias("root"), F.col("above.steps").alias("proof"))
