"""Every stage and the whole pipeline on small rows: copies, missing values,
repeated rows, and columns named like those that stages work with."""

import os

import pytest

from corpus_pipeline import STAGES, drop_exact_duplicates, drop_near_duplicates, keep_known_languages, mix_to_weights, run, tokenize

SCHEMA = "doc_id long, text string, lang string, source string, score double, accepted string, lang_pred string, own_id string, place string, size long, row string"
EXTRA = (100.25, "a", "b", "c", "d", 7, "e")
TEXTS = {"en": "the cat and the dog of the house number", "de": "der hund und die katze das haus nummer"}


def documents(spark, rows):
    return spark.createDataFrame([(*row, *EXTRA) for row in rows], SCHEMA)


def corpus():
    """Two languages, each text of its own, and odd rows."""
    rows = [(i, f"{TEXTS[lang]} {i} {'x' * (i % 7)}", lang, "s1") for i, lang in enumerate(["en", "de"] * 60)]
    return rows + [(200, None, None, None), (201, "", "en", None), (202, rows[0][1], None, None), (202, rows[0][1], None, None), (None, rows[1][1], "de", "s2")]


@pytest.mark.parametrize("name, stage", STAGES[:-1])
def test_columns_and_their_values_stay(spark, name, stage):
    rows = corpus()
    found = stage(spark, documents(spark, rows), "")
    assert found.columns == documents(spark, []).columns
    kept = [tuple(r) for r in found.collect()]
    assert kept and {r[4:] for r in kept} == {EXTRA} and {r[:4] for r in kept} <= set(rows)
    assert stage(spark, documents(spark, rows[:0]), "").collect() == []


def test_languages_that_are_rejected_go(spark):
    kept = {r.doc_id for r in keep_known_languages(spark, documents(spark, corpus()), "").collect()}
    assert not kept & {200, 201} and len(kept) > 110


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_rows_with_missing_or_shared_ids(spark, drop):
    rows = [(1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f"), (2, "g h i j k l"), (3, "m n o p q r"), (3, "m n o p q r"),
            (None, "s t u v w x"), (None, "s t u v w x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, drop(spark, docs, "").collect()), key=str)
    assert found == [(1, "a b c d e f"), (2, "g h i j k l"), (3, "m n o p q r"), (None, "s t u v w x")]


def test_mix_and_tokens_of_missing_texts(spark):
    docs = documents(spark, [(1, None, None, None), (1, "", None, "a"), (2, "one two", None, "a"), (None, "three", None, None)])
    assert sum(len((r.text or "").split()) for r in mix_to_weights(spark, docs, "").collect()) in (2, 3, 4)
    assert sorted((r.doc_id or 0, r.n_tokens) for r in tokenize(spark, docs, "").collect()) == [(0, 1), (1, 0), (1, 0), (2, 2)]


def test_whole_pipeline(spark, out_dir):
    rows = corpus()
    documents(spark, rows).write.parquet(os.path.join(out_dir, "documents.parquet"))
    found = run(spark, out_dir).collect()
    assert found and all(r.n_tokens == len(r.ids) > 0 for r in found)
    assert not {200, 201, 202, None} & {r.doc_id for r in found}
