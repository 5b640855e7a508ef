"""From raw documents to tokenised training data, in five stages.

Each stage is a function of (spark, docs, sf_dir) over all documents that the
stage before kept.  ``run`` writes every stage's result as Parquet under the
checkpoint folder and hands it, read again, to the next one.

All stages but the last return the columns they were given, values and all,
whatever these are called beside ``doc_id`` and ``text`` (and ``lang`` and
``source``, where a stage reads them).  Every stage takes empty tables,
repeated rows, and null ids and texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roverlake.llm import jobs
from roverlake.llm.block_names import exact_duplicates
from roverlake.llm.byte_bpe import encode_documents
from roverlake.llm.jaccard_join import jaccard_components
from roverlake.llm.language import identify_languages, labelled_sample, train
from roverlake.llm.mixing import mixed_documents
from roverlake.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is rejected, and those whose text is null
    or has no letter."""
    others = [c for c in docs.columns if c != "text"]
    packed = docs.select("text", F.struct(*others).alias("row"))  # away from the columns that identification adds
    found = identify_languages(packed, train(*labelled_sample(docs))).where("accepted")
    return found.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def _without(docs: DataFrame, found: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Drop the rows whose ``doc_id`` is ``found``.

    Where ids are missing or shared, rows are first numbered in order of
    doc_id, null last, and found by that number, so each stands for itself.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.join(found(docs.select("doc_id", "text")), "doc_id", "left_anti").select(*docs.columns)
    place = F.monotonically_increasing_id()
    rows = docs.select(F.struct(*docs.columns).alias("row"), place.alias("place"))
    rows = rows.orderBy(F.col("row.doc_id").asc_nulls_last(), F.xxhash64("row.text"), "place").withColumn("place", place)
    rows = stored(rows, "rows")
    dropped = found(rows.select(F.col("place").alias("doc_id"), "row.text")).withColumnRenamed("doc_id", "place")
    return rows.join(dropped, "place", "left_anti").select("row.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the smallest id; one with a null
    id only if no other has its text.  Null counts as empty."""
    return _without(docs, lambda rows: exact_duplicates(rows).where("not kept").select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each linked group.
    Documents without words are linked with nothing and stay."""
    return _without(docs, lambda rows: jaccard_components(rows).where("doc_id <> component_id").select("doc_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights.  A
    null source is a source; documents without words cost nothing."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix, with digests of ids and round
    trip.  Null and empty texts have no tokens."""
    return encode_documents(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"), with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
