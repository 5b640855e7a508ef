"""Exact duplicates against plain grouping of normalised texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from roverlake.llm.block_names import exact_duplicates

SCHEMA = "doc_id long, text string, keep_id string, name string, block string"


def expected(rows):
    texts = {(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows}
    groups = {}
    for i, t in texts:
        groups.setdefault(t, []).append(i)
    out = []
    for i, t in texts:
        ids = [x for x in groups[t] if x is not None]
        keep = min(ids) if ids else None
        out.append((i, keep, len(groups[t]), i == keep, hashlib.sha256(t.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_hash", [F.xxhash64, lambda block: F.length(block).cast("long")])
def test_same_groups_as_plain_grouping(spark, block_hash):
    """The second hash gives most blocks the same value, so content decides."""
    rng = random.Random(4)
    texts = [None, "", " ", "\t\n ", "a", "a ", "é" * 9, "é" * 10, "🙂b" * 7]
    texts += ["".join(rng.choice("ab \n") for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += [t if t is None else t.replace(" ", "\n ") for t in texts] + ["ab" * 500, "ab" * 500 + "a", "ab" * 499 + "ba"] * 2
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "\t\n "), (4, "other"), (None, "a"), (None, "alone")]
    docs = spark.createDataFrame([(i, t, "x", "y", None) for i, t in rows], SCHEMA).repartition(4)
    found = exact_duplicates(docs, block_chars=8, block_hash=block_hash).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
