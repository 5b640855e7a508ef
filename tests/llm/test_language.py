"""Held-out accuracy on the sample tables, and rows without a language."""

import zlib

from pyspark.sql import functions as F

from roverlake.llm.language import held_out, identify_languages, labelled_sample, train


def test_held_out_accuracy_and_order_of_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = train(*labelled_sample(docs, 200))
    found = identify_languages(docs, model)
    seen = found.where(held_out(F.col("doc_id")) & F.col("lang").isNotNull()).select("doc_id", "lang", "lang_pred", "accepted", "score").collect()
    assert seen and all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in seen)
    assert sum(r.lang == r.lang_pred for r in seen) >= 0.97 * len(seen)
    assert sum(r.accepted for r in seen) >= 0.99 * len(seen)
    assert all(0 <= r.score <= 1 for r in seen)
    # A text's result does not depend on its neighbours.
    alone = {r.doc_id: r.score for r in identify_languages(docs.limit(50).repartition(20), model).collect()}
    together = {r.doc_id: r.score for r in found.collect()}
    assert all(abs(together[i] - s) < 1e-9 for i, s in alone.items())


def test_language_with_long_texts_only(spark):
    rows = [(i, "the and of the house", "en") for i in range(60)] + [(100, "the cat " * 5000, "en")]
    rows += [(i, "le la les et maison " * 1500, "fr") for i in range(200, 212)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    texts, languages = labelled_sample(docs, 8)
    assert set(languages) == {"en", "fr"} and max(map(len, texts)) <= 20_000
    assert not any("cat" in t for t in texts)  # there are enough short ones


def test_odd_rows(spark):
    texts = ["the and of the house", "der und die das haus", "le la les et maison", "el los las y casa"]
    rows = [(i * 4 + j, t, "en de fr es".split()[j], "x") for i in range(40) for j, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = train(*labelled_sample(docs))
    odd = [(1, None, None, "x"), (2, "", "en", "x"), (3, "12 !? 🙂", None, "x"), (None, "é", None, "x"), (5, "the house " * 50_000, None, "x"),
           (5, "the house", None, None), (6, "數字", None, None)]
    found = identify_languages(spark.createDataFrame(odd, docs.schema).coalesce(1), model).collect()
    assert [r.lang_pred == "und" for r in found] == [True, True, True, False, False, False, False]
    assert [r.accepted for r in found[:3]] == [False] * 3 and found[4].lang_pred == found[5].lang_pred == "en"
    empty = docs.limit(0)
    assert identify_languages(empty, train(*labelled_sample(empty))).collect() == []
