"""Targets against the sharing rule applied step by step, and the mix's
promises on small rows."""

import random
import re
from collections import defaultdict

import pytest

from roverlake.llm.mixing import mix_sources, mixed_documents, shard_ranges

SCHEMA = "doc_id long, text string, source string, size string, shard string"


def targets(sizes):
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        open_ = {s: w for s, w in weight.items() if s not in capped}
        left = total - sum(capped.values())
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        over = {s: 3 * sizes[s] for s in share if share[s] > 3 * sizes[s]}
        if not over:
            return capped | share
        capped |= over


def made_up_rows(seed, sources, count):
    rng = random.Random(seed)
    names = [None, "", "Z", "a", "é", "🙂"][:sources]
    return [(i, rng.choice([None, "", " ".join("w" * rng.randrange(1, 90))]) if rng.random() < .2 else "x " * rng.randrange(1, 200),
             names[min(len(names) - 1, int(rng.expovariate(1.0)))], "1", None) for i in range(count)]


@pytest.mark.parametrize("seed, sources, count, shard_words", [(1, 6, 2500, 20_000), (2, 3, 40, 10 ** 9), (3, 1, 5, 100)])
def test_mix_meets_targets(spark, seed, sources, count, shard_words):
    rows = made_up_rows(seed, sources, count)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = mix_sources(docs, blocks=64, shard_words=shard_words).collect()
    sizes, size = defaultdict(int), {}
    for i, text, source, *_ in rows:
        size[i] = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += size[i]
    wanted, taken = targets(dict(sizes)), defaultdict(int)
    assert sorted(r.doc_id for r in found) == list(range(count))
    for r in found:
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[r.source])
        assert r.target == pytest.approx(wanted[r.source])
        assert r.taken in {0, r.size, 2 * r.size, 3 * r.size}
        assert not r.size or len(r.shards) == r.taken // r.size
        taken[r.source] += r.taken
    for source, words in wanted.items():
        assert abs(taken[source] - words) <= 200
    again = mix_sources(docs.repartition(5), blocks=64, shard_words=shard_words).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    mixed = mixed_documents(docs, blocks=64, shard_words=shard_words)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(len(r.shards) for r in found)


def test_quotas_stay_exact_down_the_tree(spark):
    quotas = {1: 100, 2: 7, 3: 0, 4: 1}
    rows = shard_ranges(spark.createDataFrame(list(quotas.items()), "source_no int, quota long"), 8, 5).collect()
    for source, quota in quotas.items():
        held = sorted(x for r in rows if r.source_no == source for x in range(r.first, r["until"]))
        assert held == list(range(quota))
    per_shard = [sum(r["until"] - r.first for r in rows if r.shard == s) for s in range(8)]
    assert sum(per_shard) == 108 and max(per_shard) - min(per_shard) <= 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty).collect() == [] and mixed_documents(empty).collect() == []
