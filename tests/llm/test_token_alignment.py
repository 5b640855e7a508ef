"""Alignment against one computed text by text with the libraries themselves."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import sentencepiece
from tokenizers import Tokenizer

from roverlake.llm import token_alignment
from roverlake.llm.token_alignment import Aligner, align_documents, byte_of_character

FILES = Path(os.environ["TOKENIZER_DIR"])
JSON, MODEL = (FILES / "byte_bpe_50k.json").read_text(), (FILES / "piece_bpe_32k.model").read_bytes()
ODD = [None, "", " ", "  ", "a  b\t\nc ", " lead", "trail ", "don't  x's 'll", "É é́ ſ ́b x", "🙂👩‍👩‍👧 12345", "x" * 3000, "<|endoftext|> <s> <0x41>",
       "a▁b stays away", "\x00a \x1cb \x1c c", "a　b c\xa0 d", "\r\n x \n\n y", "数字 と word", "tie tie tie"]


def by_hand(rows):
    first, second = Tokenizer.from_str(JSON), sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    first.encode_special_tokens = True
    value = byte_of_character()
    made, counts = [], Counter()
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text, num_threads=1) if text else []
        bytes_a = [bytes(value[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if text and not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            a, b = [], []
        ends_a = {sum(map(len, bytes_a[:i + 1])): i for i in range(len(a))}
        ends_b = {sum(map(len, bytes_b[:i + 1])): i for i in range(len(b))}
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            p, q = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
            links.append((a[p - 1], b[q - 1]))
            i, j = p, q
        counts.update(links)
        made.append((doc_id, len(a), len(b), groups, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return sorted((i, a, b, len(g), len(ls), sum(counts[x] == best[x[1]] for x in ls), sum(counts[x] for x in ls),
                   hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for i, a, b, g, ls in made)


def test_against_the_libraries(spark, data_root, monkeypatch):
    rows = [(r.doc_id + 100, r.text) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect() if len(r.text or "") < 5000]
    rows += list(enumerate(ODD)) + [(50 + i, ODD[4]) for i in range(5)] + [(4, ODD[4])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, copies string").repartition(3)
    expected = by_hand(rows)
    assert sorted(map(tuple, align_documents(docs, JSON, MODEL).collect())) == expected
    # The same where pairs are joined by a shuffle.
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 10)
    assert sorted(map(tuple, align_documents(docs, JSON, MODEL).collect())) == expected


def test_long_text_in_blocks(monkeypatch):
    text = " ".join(["one  two", "three\nfour", "größer"] * 500)
    whole = Aligner(JSON, MODEL).align(text)
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 100)
    blocks = Aligner(JSON, MODEL).align(text)
    assert whole[:4] == blocks[:4] and all((x == y).all() for x, y in zip(whole[4:], blocks[4:]))
    assert Aligner(JSON, MODEL).align("x " * 5000 + "▁")[:4] == (0, 0, 0, "")


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string")
    assert sorted(r.n_a for r in align_documents(docs, JSON, MODEL).collect()) == [0, 2]
    assert align_documents(docs.limit(0), JSON, MODEL).collect() == []
