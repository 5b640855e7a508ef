"""Reading the rover tables by their declared schemas.

A table folder holds one Parquet dataset per table, named
``<table>.parquet``.  Reading with the declared schema (rather than
inferring it) keeps types stable across scale and lets Spark prune columns
and push filters down to the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roverlake.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table folder with its declared schema."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    schema = TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    # Declared non-null key columns are checked by the writers upstream;
    # Spark reads Parquet columns as nullable, so restate the order only.
    return df.select(*[F.col(f.name) for f in schema.fields])


class TableSet:
    """Lazy access to the tables of one folder: ``tables.odometry`` etc."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self[name]
