"""Measures against a count by hand, the class prior on made-up scores, and
held-out accuracy on the sample tables."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roverlake.llm import text_quality as Q


def test_measures_against_a_count_by_hand():
    text = "Some some words, WORDS a1 a1!!\n" * 3
    found = Q.measures(pa.array([None, text, "", " \n "]))
    assert not found[[0, 2, 3]].any()
    runs = re.findall(r"[a-z]+|[A-Z]+|[0-9]+|[ \t]+|\n|[^\w\s]", text)
    kinds = [Q._KIND[run.encode()[0]] for run in runs]
    expected = np.zeros(Q.MEASURES)
    for pair in zip(kinds, kinds[1:]):
        expected[pair[0] * Q.KINDS + pair[1]] += 1 / (len(runs) - 1)
    # Words are compared with A-Z lowered: some some words, words a1 a1!!
    expected = np.log1p(100 * expected)
    expected[-2:] = -4 * np.log(1.02 - np.array([3 / 18, 13 / 18]))
    assert np.allclose(found[1], expected, atol=1e-6)


def test_long_text_in_pieces_and_neighbours(monkeypatch):
    texts = ["short one", "word, Other 12 " * 3000, None, "É " * 700, "x"]
    together = Q.measures(pa.array(texts))
    assert all(np.array_equal(together[i], Q.measures(pa.array([t], pa.string()))[0]) for i, t in enumerate(texts))
    monkeypatch.setattr(Q, "PIECE_BYTES", 1000)
    pieces = Q.measures(pa.array(texts))
    # A piece of 1000 bytes has at least 200 pairs; only those at its cuts differ.
    assert np.abs(np.expm1(pieces[:, :-2]) - np.expm1(together[:, :-2])).max() < 2


@pytest.mark.parametrize("share", [0.2, 0.5, 0.9])
def test_class_prior(share):
    rng = np.random.default_rng(1)
    good, other = rng.normal(2, 1, 4000), rng.normal(-2, 1, 4000)
    mixed = np.where(rng.random(4000) < share, rng.normal(2, 1, 4000), other)
    assert abs(Q.class_prior(good, mixed) - share) < 0.06


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    docs_01, labels_01 = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = Q.train(*Q.learning_sample(docs_01, labels_01, 1500))
    assert 0.75 < model.prior < 0.95
    rows = Q.score_quality(docs_01, model).join(labels_01, "doc_id").where(Q.held_out(F.col("doc_id"))).collect()
    assert rows and all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in rows)
    for quality in (0, 1):
        mine = [r for r in rows if r.quality == quality]
        assert sum(r.predicted == quality for r in mine) >= 0.97 * len(mine)
    # A few hundred documents are enough for a usable model.
    small = Q.score_quality(docs, Q.train(*Q.learning_sample(docs, labels))).join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in small) >= 0.9 * len(small)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (None, "a b c", "x"), (4, "Hello there. " * 200_000, "x"), (4, "Hello there.", None), (4, "Hello there.", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(4, 1), (4, 1), (None, 1), (9, None)], "doc_id long, quality int")
    found = Q.score_quality(docs, Q.train(*Q.learning_sample(docs, labels))).collect()
    assert [r.doc_id for r in found] == [r[0] for r in rows] and all(0 <= r.score <= 1 for r in found)
    assert [r.score for r in found[:3]] == [0, 0, 0] and found[5] == found[6]
    empty = docs.limit(0)
    assert Q.score_quality(empty, Q.train(*Q.learning_sample(empty, labels.limit(0)))).collect() == []
