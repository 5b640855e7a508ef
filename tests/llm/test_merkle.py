"""The tree against one built by hand in Python, and proofs of altered rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from roverlake.llm.merkle import folded, proof_digest, row_digest, with_proofs


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes, width):
    """The top of a list of digests, and the siblings of every entry by level."""
    proofs, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + width] for i in range(0, len(nodes), width)]
        for proof, i in zip(proofs, where):
            run = runs[i // width]
            proof.append((run[:i % width], run[i % width + 1:]))
        nodes, where = [h(*run) for run in runs], [i // width for i in where]
    return nodes[0], proofs


def by_hand(rows, width):
    """Per row (in order of source and id): leaf, subroot, root and siblings."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    made = {}
    for source in sources:
        mine = sorted(((r[0] is not None, r[0] or 0, h(*map(field, r))) for r in rows if r[1] == source))
        made[source] = [m[2] for m in mine], *climb([m[2] for m in mine], width)
    root, upper = climb([made[s][1] for s in sources], width)
    return sorted((leaf, made[s][1], root, h(*(x for left, right in proof + up for x in left + right)))
                  for s, up in zip(sources, upper) for leaf, proof in zip(made[s][0], made[s][2]))


@pytest.mark.parametrize("width", [2, 3, 16])
def test_tree_against_one_built_by_hand(spark, width):
    rng = random.Random(3)
    sizes = {"a": 1, "é": 2, "b": 16, "c": 17, None: 49, "": 33, "hot": 5000 if width == 16 else 700}
    rows = [(rng.randrange(10 ** 9), s, rng.choice(["Text", "é", "", None])) for s, n in sizes.items() for _ in range(n)]
    rows += [rows[0], rows[0], (None, "a", "x"), (None, "a", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    docs = docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("source"), F.col("text"))).withColumn("place", F.lit("kept"))
    docs = docs.withColumn("root", F.lit("replaced"))
    found = with_proofs(docs, width=width).withColumn("fold", folded(F.col("leaf"), F.col("proof"))).withColumn("all", proof_digest(F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, r["all"]) for r in found) == by_hand(rows, width)
    assert all(r.fold == r.root and r.place == "kept" for r in found)


def test_altered_row_fails_alone(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.col("id").cast("string").alias("text"))
    docs = docs.withColumn("leaf", row_digest(F.col("text"))).withColumn("copy", row_digest(F.when(F.col("doc_id") == 7, "70").otherwise(F.col("text"))))
    found = with_proofs(docs).where(folded(F.col("copy"), F.col("proof")) != F.col("root")).collect()
    assert [r.doc_id for r in found] == [7]


def test_one_row_and_none(spark):
    rows = spark.createDataFrame([(1, None, "x")], "doc_id long, source string, leaf string")
    (only,) = with_proofs(rows).collect()
    assert (only.subroot, only.root, only.proof) == ("x", "x", [])
    assert with_proofs(rows.limit(0)).collect() == []
