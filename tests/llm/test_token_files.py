"""Files read back against the tokenizer's own ids."""

import os
import tempfile
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from roverlake.llm import token_files
from roverlake.llm.token_files import pack, read_token_files, unpack, write_token_files

TOKENIZER = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
ODD = [None, "", " ", "A  b\t\nc ", "don't x's 'll", "É é́ ſ K ΣΑΣ ΑΣ. İ", "🙂👩‍👩‍👧 12345", "x" * 3000, "<|endoftext|> <|startoftext|>x", 
       "Straße, ÉTÉ!? H\u0331 \u1e96 end.\u0301 x%%% a<|endoftext|> 'S a' b's. µª ÿŸ @user (a) b) ~",
       "a b　c​d", "́a ́b"]


def test_coding_of_wide_ranks():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(0, np.uint32), np.array([2 ** 32 - 1, 0, 7], np.uint32), rng.integers(0, 2 ** 32, 200_001, dtype=np.uint32)):
        assert (unpack(*pack(ids), len(ids)) == ids).all()


def test_files_hold_the_tokenizers_ids_in_order(spark, data_root):
    rows = [(r.doc_id * 3 + 50, r.text) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    rows = sorted(rows + list(enumerate(ODD)) + [(3, ODD[3])], key=lambda r: r[0])
    path = tempfile.mkdtemp() + "/tokens"
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), TOKENIZER, path, block_ids=5000)
    found = sorted(read_token_files(spark, path, with_ids=True).collect(), key=lambda r: r.start)
    theirs, start = Tokenizer.from_str(TOKENIZER), 0
    assert [r.doc_id for r in found] == [i for i, _ in rows]
    for row, (_, text) in zip(found, rows):
        ids = theirs.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.ids, row.start, row.n_tokens) == (ids, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_words_remembered_and_forgotten(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 20)
    encoder, theirs = token_files.WordEncoder(TOKENIZER), Tokenizer.from_str(TOKENIZER)
    texts = [f"Word{i % 30} words, w{'x' * (i % 50)} ({ODD[i % len(ODD)]})" for i in range(200)]
    for first in range(0, 200, 10):
        found = encoder.encode(pa.array(texts[first:first + 10]), 1)
        assert [x.tolist() for x in found] == [theirs.encode(t, add_special_tokens=False).ids + [1] for t in texts[first:first + 10]]


def test_missing_ids_and_clashing_columns(spark):
    path = tempfile.mkdtemp() + "/tokens"
    rows = [(2, "b", "x"), (None, "a a", "y"), (None, None, None)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string"), TOKENIZER, path)
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, None, 2] and sorted(r.n_tokens for r in found) == [1, 2, 3]


def test_empty_table(spark):
    path = tempfile.mkdtemp() + "/tokens"
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, path)
    assert read_token_files(spark, path).collect() == []
