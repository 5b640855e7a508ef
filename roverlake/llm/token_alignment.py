"""Alignment of two tokenizers over a corpus: which tokens end together.

One tokenizer is byte-level BPE, the other sentencepiece BPE with byte
fallback.  Both cut a text (with a space before it) into byte ranges; wherever
two ranges end at the same byte, the two tokens are linked, and the tokens up
to there form a group.  How often two ids are linked over the whole corpus
tells which token of one vocabulary stands for which of the other.

Texts are first reduced to distinct ones, by the texts themselves.  Each is
tokenised and aligned once, its pairs count as often as it occurs, and its
measures return to all documents that hold it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roverlake.llm.storage import stored

REMEMBERED = 250_000  # about how many words' alignments a worker keeps, and as many older ones
TOGETHER = 500  # words aligned as one text
BLOCK_CHARS = 1 << 20  # texts are tokenised in blocks of about this size
BROADCAST_PAIRS = 2_000_000  # about 80 MB
FREQUENT = 1000  # texts that make up more than one in so many documents
CUT = re.compile(r"(?<=\S) (?=\S)")
NEAR_SPACE = re.compile(r"^ |\s | \s| $").search
Aligned = tuple[int, int, str, tuple[int, ...]]  # numbers of tokens, groups as text, linked pairs

TEXTS = "key binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>"


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the others as the characters from U+0100 on, in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [i for i in range(256) if i not in plain]
    return {chr(i): i for i in plain} | {chr(256 + k): i for k, i in enumerate(others)}


class Aligner:
    """Both tokenizers behind a memory of words.

    Neither has a token that reaches over a single space between two other
    characters, so texts fall apart there, tokens and groups alike.
    """

    def __init__(self, byte_level_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_str(byte_level_json), SentencePieceProcessor(model_proto=piece_model)
        self.first.encode_special_tokens = True
        value = byte_of_character()
        names = [self.first.id_to_token(i) for i in range(self.first.get_vocab_size())]
        pieces = [(i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        self.bytes = [bytes(value[c] for c in name) if all(c in value for c in name) else name.encode() for name in names]
        self.bytes += [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces]
        self.sizes = np.array([*map(len, self.bytes)], dtype=np.int64)
        # Tokens are numbered through both vocabularies: inside a group first, then as the last of their side.
        numbers = [*range(len(names)), *range(len(pieces))]
        self.offset, self.total = len(names), len(numbers)
        self.written = [f"{i}," for i in numbers] + [f"{i}|" for i in range(len(names))] + [f"{i};" for i in range(len(pieces))]
        self.known: dict[str, Aligned | None] = {}
        self.older: dict[str, Aligned | None] = {}

    def _learn_together(self, words: list[str]) -> None:
        """Align words as one text and take it apart again.  A word whose bytes
        one of the tokenizers does not give back is remembered as None."""
        text = " ".join(words)
        a = np.array(self.first.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, dtype=np.int64)
        b = np.array(self.second.encode(text, num_threads=1), dtype=np.int64) + self.offset
        if any(b"".join(map(self.bytes.__getitem__, ids.tolist())) != b" " + text.encode() for ids in (a, b)):
            if len(words) == 1:
                self.known[words[0]] = None
            else:
                for half in (words[:len(words) // 2], words[len(words) // 2:]):
                    self._learn_together(half)
            return
        ends_a, ends_b = np.cumsum(self.sizes[a]), np.cumsum(self.sizes[b])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, common), np.searchsorted(ends_b, common)
        pairs = (a[last_a] << 32 | b[last_b] - self.offset).tolist()
        order = np.argsort(np.concatenate([np.searchsorted(common, ends_a) * 2, np.searchsorted(common, ends_b) * 2 + 1]), kind="stable")
        a[last_a] += self.total
        b[last_b] += self.total
        written = [*map(self.written.__getitem__, np.concatenate([a, b])[order].tolist())]
        stops = np.cumsum([len(word.encode()) + 1 for word in words])
        from_a = from_b = from_pair = 0
        for word, *upto in zip(words, *(np.searchsorted(ends, stops, side="right").tolist() for ends in (ends_a, ends_b, common))):
            to_a, to_b, to_pair = upto
            groups = "".join(written[from_a + from_b:to_a + to_b])[:-1]
            self.known[word] = to_a - from_a, to_b - from_b, groups, tuple(pairs[from_pair:to_pair])
            from_a, from_b, from_pair = upto

    def learn(self, words: Iterable[str]) -> None:
        """Align the words that are new; those not met for long are forgotten."""
        words = set(words)
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        new = words.difference(self.known)
        self.known.update((word, self.older[word]) for word in new.intersection(self.older))
        new = list(new.difference(self.older))
        alone = [word for word in new if word.strip() != word or not word or "▁" in word]  # these would change as part of a text
        together = [*set(new).difference(alone)]
        for first in range(0, len(together), TOGETHER):
            self._learn_together(together[first:first + TOGETHER])
        for word in alone:
            self._learn_together([word])

    @staticmethod
    def words(text: str) -> list[str]:
        return CUT.split(text) if NEAR_SPACE(text) else text.split(" ")

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        """Numbers of tokens in both vocabularies and of groups, the digest of
        the groups, the pairs linked (first id in the upper half) and how often."""
        n_a = n_b = n_groups = start = 0
        digest, found = hashlib.sha256(), []
        while start < len(text):
            cut = CUT.search(text, start + BLOCK_CHARS) if len(text) - start > BLOCK_CHARS else None
            block = text[start:cut.start() if cut else len(text)]
            words = self.words(block)
            try:
                aligned = [*map(self.known.__getitem__, words)]
            except KeyError:
                self.learn(words)
                aligned = [*map(self.known.__getitem__, words)]
            if None in aligned:
                return self.nothing()
            many_a, many_b, groups, pairs = zip(*aligned)
            digest.update((";" * (start > 0) + ";".join(groups)).encode())
            pairs, times = np.unique(np.fromiter(chain.from_iterable(pairs), dtype=np.int64), return_counts=True)
            n_a, n_b, n_groups = n_a + sum(many_a), n_b + sum(many_b), n_groups + int(times.sum())
            found.append((pairs, times))
            start = cut.end() if cut else len(text)
        if not found:
            return self.nothing()
        pairs, times = found[0]
        if len(found) > 1:
            pairs, which = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
            times = np.bincount(which, weights=np.concatenate([t for _, t in found])).astype(np.int64)
        return n_a, n_b, n_groups, digest.hexdigest(), pairs, times

    @staticmethod
    def nothing() -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        return 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)


@lru_cache(maxsize=1)
def _aligner(byte_level_json: str, piece_model: bytes) -> Aligner:
    """A worker keeps its tokenizers, and the words it knows, between tasks."""
    return Aligner(byte_level_json, piece_model)


def aligned_texts(docs: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """Every distinct text of ``docs`` (null counts as empty), by its SHA-256
    ``key``, with its ``copies``, measures and linked ``pairs``."""
    shared = docs.sparkSession.sparkContext.broadcast((byte_level_json, piece_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = part.column(2).to_pylist()
                aligner.learn(chain.from_iterable(aligner.words(text) for text in texts if len(text) <= BLOCK_CHARS))
                n_a, n_b, n_groups, digests, pairs, times = zip(*map(aligner.align, texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)), pa.array(digests, pa.string()),
                     *(pa.array(x, pa.list_(pa.int64())) for x in (pairs, times))],
                    ["key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])

    texts = docs.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.count("*").alias("copies"))
    return texts.select(F.unhex(F.sha2("text", 256)).alias("key"), "copies", "text").mapInArrow(run, TEXTS)


def pair_counts(texts: DataFrame) -> DataFrame:
    """How often each ``pair`` of ids is linked in all documents, ``count``,
    and whether no other partner of its second id is linked more often, ``best``."""
    pairs = texts.select("copies", F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair")).agg(
        F.sum(F.col("times") * F.col("copies")).alias("count"))
    of_second = W.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    return pairs.withColumn("best", F.col("count") == F.max("count").over(of_second))


def align_documents(docs: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """Measures of every document's alignment.

    Reads ``doc_id`` and ``text``, returns one row per row: ``doc_id``, ``n_a``
    and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links to the most
    frequent partner of the second id, ties included), ``count_sum`` (corpus-wide
    counts, summed over the links) and ``groups_sha256`` (of the groups' ids, as
    in ``a1,a2|b1;a3|b2,b3``).  Null and empty texts, and texts that a tokenizer
    does not give back byte by byte, have no tokens: zeros and an empty digest.
    """
    texts = stored(aligned_texts(docs, byte_level_json, piece_model).withColumn("line", F.monotonically_increasing_id()), "aligned-texts")
    counts = stored(pair_counts(texts), "pair-counts")
    counts = F.broadcast(counts) if counts.limit(BROADCAST_PAIRS + 1).count() <= BROADCAST_PAIRS else counts
    links = texts.select("line", F.inline(F.arrays_zip("pairs", "times"))).join(counts, F.col("pairs") == F.col("pair"))
    sums = links.groupBy("line").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                     F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    measures = stored(texts.drop("pairs", "times").join(sums, "line", "left").select(
        "key", "copies", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"), "text-measures")
    # Texts with very many copies are few; they go to every task, so that no task gets all their documents.
    often = F.col("copies") > (texts.agg(F.sum("copies")).first()[0] or 0) / FREQUENT
    keys = stored(docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("key")), "text-keys")
    frequent = F.broadcast(measures.where(often))
    others = keys.join(frequent, "key", "left_anti").join(measures.where(~often), "key")
    return keys.join(frequent, "key").union(others).drop("key", "copies")
