"""Training-data jobs over a table folder, each a function of (spark, root)
that applies one operator to the whole ``documents`` table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roverlake.llm import text_quality as quality
from roverlake.llm.block_names import exact_duplicates
from roverlake.llm.byte_bpe import encode_documents
from roverlake.llm.jaccard_join import jaccard_components
from roverlake.llm.language import held_out, identify_languages, labelled_sample, train
from roverlake.llm.mixing import mix_sources
from roverlake.llm.repeated_passages import remove_repeated_passages
from roverlake.llm.secrets import find_secrets
from roverlake.llm.term_fingerprints import compare_with_edits
from roverlake.llm.token_alignment import align_documents
from roverlake.llm.token_files import read_token_files, write_token_files
from roverlake.session import scratch_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "documents.parquet"))


def tokenizer_file(name: str) -> bytes:
    """A file of the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat the text of one with a smaller id."""
    return exact_duplicates(documents(spark, root))


def byte_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document under the 50k byte-level vocabulary."""
    return encode_documents(documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return jaccard_components(documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document enters a mix with sources weighted 5, 2, 1 in turn."""
    return mix_sources(documents(spark, root).select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", "taken", "shards")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that
    are not held out."""
    docs = documents(spark, root)
    found = identify_languages(docs.select("doc_id", "text"), train(*labelled_sample(docs)))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids to token files in a new folder under the
    checkpoint folder, and list what the files hold."""
    path = scratch_path(spark, "tokens")
    write_token_files(documents(spark, root), tokenizer_file("word_bpe_49k.json").decode(), path)
    return read_token_files(spark, path)


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, by position."""
    return find_secrets(documents(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return remove_repeated_passages(documents(spark, root))


def term_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it."""
    return compare_with_edits(documents(spark, root))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in every document."""
    return align_documents(documents(spark, root), tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is of good quality, learned from documents
    labelled good that are not held out, and from unlabelled ones."""
    docs = documents(spark, root)
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    found = quality.score_quality(docs, quality.train(*quality.learning_sample(docs, labels)))
    return found.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
