"""Removed bytes against a search for every string in all earlier documents."""

import hashlib
import os
import random

import pytest

from roverlake.llm import repeated_passages
from roverlake.llm.repeated_passages import remove_repeated_passages
from roverlake.llm.storage import stored
from roverlake.session import ensure_checkpoint_dir, plain_path


def brute_force(rows, length):
    seen, out = {}, {}
    texts = {i: (t or "").encode() for i, t in rows}
    for i, t in texts.items():
        for a in range(len(t) - length + 1):
            s = t[a:a + length]
            seen[s] = min(i, seen.get(s, i))
    for i, t in texts.items():
        gone = [False] * len(t)
        for a in range(len(t) - length + 1):
            if seen[t[a:a + length]] < i:
                gone[a:a + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("seed, shard_bytes", [(1, 4 << 20), (2, 3000)])
def test_same_bytes_as_searching_all_earlier_texts(spark, seed, shard_bytes):
    rng = random.Random(seed)
    word = lambda n: " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 8))) for _ in range(n))
    passages = [word(n) for n in (9, 15, 15, 40, 200)] + ["x" * 70, "ab" * 60]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 51, "a" * 200, word(3000)]
    for _ in range(150):
        text = "".join(rng.choice([word(rng.randrange(1, 30)), rng.choice(passages), rng.choice(passages)[rng.randrange(20):]]) for _ in range(rng.randrange(1, 6)))
        texts += [text] * rng.choice([1, 1, 1, 2])
    rng.shuffle(texts)
    rows = [(i * 5 - 20, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, place string").repartition(5)
    found = remove_repeated_passages(docs, shard_bytes=shard_bytes).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in found} == brute_force(rows, 50)


def test_common_passage_before_different_texts_fits_shards(spark, monkeypatch):
    """No task sorts all the stretches around a passage that most documents hold."""
    sort = repeated_passages.first_holders

    def bounded(contents, low, length):
        assert sum(map(len, contents)) < 12_000
        return sort(contents, low, length)

    monkeypatch.setattr(repeated_passages, "first_holders", bounded)
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage = letters(120)
    rows = [(i, letters(rng.randrange(90)) + passage + letters(rng.randrange(90))) for i in range(600)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), shard_bytes=3000).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == brute_force(rows, 50)


def test_odd_rows(spark):
    schema, text = "doc_id long, text string", "0123456789" * 6
    assert remove_repeated_passages(spark.createDataFrame([], schema)).collect() == []
    rows = [(2, text), (2, text), (None, text), (3, text + "é")]
    found = remove_repeated_passages(spark.createDataFrame(rows, schema), with_text=True).collect()
    assert sorted((r.doc_id or 9, r.n_removed, bytes(r.kept)) for r in found) == [(2, 0, text.encode())] * 2 + [(3, 60, "é".encode()), (9, 60, b"")]


def test_keeps_no_table_that_the_result_does_not_read(spark):
    folder = plain_path(ensure_checkpoint_dir(spark))
    before = set(os.listdir(folder))
    rows = [(i, "0123456789" * 6 + str(i) * 3) for i in range(20)] + [(20, "0123456789" * 6 + "000")]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    left = set(os.listdir(folder)) - before
    assert [x.rsplit("-", 1)[0] for x in left] == ["roverlake-covered"]
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == brute_force(rows, 50)


def test_stored_tables_have_few_files(spark):
    table = stored(spark.range(4000).repartition(400), "numbers")
    assert len(table.inputFiles()) <= 4 * spark.sparkContext.defaultParallelism
    assert table.agg({"id": "sum"}).first()[0] == 3999 * 2000
