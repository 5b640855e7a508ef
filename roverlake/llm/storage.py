"""Storing intermediate tables in the cluster's shared checkpoint folder.

A stored table cuts lineage: a lost executor costs the tasks it ran, not the
steps before them, and values numbered by position stay what they were.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roverlake.session import conf_int, conf_override, scratch_path

# A stored table is read from its files, never from the shuffles behind it.
DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def in_few_files(df: DataFrame) -> DataFrame:
    """``df`` in a few partitions for each core, or an eighth of the session's
    shuffle partitions if these are more.

    Each task goes through its partitions one after another, so it needs no
    more memory.  On a local file system an executor starts a process for every
    file that it writes, which for a moment counts as a second executor.
    """
    spark = df.sparkSession
    return df.coalesce(max(4 * spark.sparkContext.defaultParallelism, conf_int(spark, "spark.sql.shuffle.partitions", 200) // 8))


def _write(df: DataFrame, path: str) -> DataFrame:
    with conf_override(df.sparkSession, DROP_SHUFFLES):
        in_few_files(df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder; read it back."""
    return _write(df, scratch_path(df.sparkSession, label))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``stored`` whose tables are deleted when the block
    ends; what is read later must not depend on them."""
    made = []

    def store(df: DataFrame, label: str) -> DataFrame:
        made.append(scratch_path(spark, label))
        return _write(df, made[-1])

    try:
        yield store
    finally:
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, made):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
