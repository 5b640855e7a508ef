"""Ids against the library that the rank files are made for, and round trips."""

import base64
import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken

from roverlake.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encode_documents, read_ranks

FILES = Path(os.environ["TOKENIZER_DIR"])
ODD = ["", " ", "a", "  two  spaces ", "don't we'll\n\n\tx", "naïve café 数字 １２ ½ ²", "🙂👩‍👩‍👧 é́", "a b c\x1cd\x1fe\x85f​g᠎h",
       "x" * 5000, "=" * 3000 + " " * 900, "<|endoftext|> <unk> ▁ <s>", "\x00\x01\x7f", "𐍈" * 50, "THE QUICK 12345678901234567890"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_same_ids_as_the_reference_library(name, data_root):
    import pyarrow.parquet as pq

    content = (FILES / name).read_bytes()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    theirs = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ours, rng = ByteBpe(read_ranks(content.splitlines())), random.Random(3)
    texts = ODD + [t or "" for t in pq.read_table(f"{data_root}/sf0.001/documents.parquet")["text"].to_pylist()]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x2FFF), rng.randrange(0x10000, 0x1FFFF)])) for _ in range(80)) for _ in range(200)]
    for text in texts:
        ids = ours.encode(text)
        assert ids.tolist() == theirs.encode_ordinary(text), text[:80]
        assert ours.decode(ids) == text.encode()


def test_documents(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, None, None), (3, "é" * 20_000, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    content = (FILES / "byte_bpe_50k.tiktoken").read_bytes()
    found = encode_documents(docs, content, with_ids=True).collect()
    assert [r.doc_id for r in found] == [1, 1, None, 3]
    for row, (_, text, _) in zip(found, rows):
        assert row.n_tokens == len(row.ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, row.ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_documents(docs.limit(0), content).collect() == []


def test_remembered_words_share_their_ids():
    """A worker keeps hundreds of thousands of words; each id is one object."""
    pairs = [bytes([a, b]) for a in b"abcdefgh" for b in b"stuvwxyz"]
    codec = ByteBpe([bytes([i]) for i in range(256)] + pairs)
    assert codec.encode("hzhz!hzas").tolist() == [319, 319, 33, 319, 256]
    kept = [i for ids in codec.known.values() for i in ids if i == 319]
    assert len(kept) == 3 and len(set(map(id, kept))) == 1
