"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roverlake.llm.storage import stored


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them (itself
    included); with ``larger_only``, only those above the node."""
    if larger_only:
        near = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("low"))
    joined = near.join(least, F.col("a") == F.col("node"))
    if larger_only:
        found = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        found = joined.select("b", "low").unionAll(joined.select("a", "low")).toDF("a", "b")
    return found.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two columns of one orderable type; rows with nulls and
    links of a node with itself are ignored.  Returns ``node`` and
    ``component`` for all nodes but the smallest of each component.  Each
    round links neighbours to the smallest node near them, so the number of
    rounds grows with the logarithm of the longest path; every round is
    stored, and no group of neighbours is gathered into one task.
    """
    current = stored(links.toDF("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        current = stored(_stars(_stars(current, True), False), "links")
