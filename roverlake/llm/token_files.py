"""Token ids in binary files, in byte-aligned variable-length coding.

A block of ids has a table of its ids by falling frequency; each id is stored
as its rank in that table, in as few bytes as hold it.  The lengths lie apart
from the ranks, four to a control byte, so a reader turns control bytes into
lengths by table lookup and gathers all ranks of a block at once.

Blocks are rows of a Parquet dataset: Spark commits them once, on any file
system, and a lost task leaves no half-written file.  Documents lie in
ascending doc_id order, through the parts (tasks) and the blocks of each.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roverlake.llm.words import slices, text_buffers

BLOCK_IDS = 1 << 20
COUNTED = 1 << 20  # ids below this are ranked by a table of counts
REMEMBERED = 400_000  # about how many words' ids a worker keeps, and as many older ones
TEXT_BYTES = 4 << 20  # texts are encoded together up to this size
LETTER_AND_SIGN = r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~])"  # an ASCII sign after a letter, but for the apostrophe
SMALL_LETTERS = "^[a-zß-öø-ÿ]+$"
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1  # bytes of the four ranks under a control byte
BLOCK = ("part int, block int, before long, n_ids long, doc_ids array<long>, sizes binary, ids_by_rank binary, "
         "control binary, ranks binary")


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ids by rank, control bytes and ranks of a block."""
    if len(ids) and ids.max() < COUNTED:  # a vocabulary's ids: count them without sorting
        counts = np.bincount(ids)
        values, which = np.flatnonzero(counts), ids
        order = np.argsort(-counts[values], kind="stable")
        place = np.empty(len(counts), dtype="<u4")
        place[values[order]] = np.arange(len(order))
    else:
        values, which, counts = np.unique(ids, return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        place = np.empty(len(order), dtype="<u4")
        place[order] = np.arange(len(order))
    ranks = place[which]
    sizes = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-len(ids) % 4 + len(ids), dtype=np.uint8)
    padded[:len(ids)] = sizes - 1
    control = padded[0::4] | padded[1::4] << 2 | padded[2::4] << 4 | padded[3::4] << 6
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    return values[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(ids_by_rank: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    sizes = LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:count]
    ranks = np.zeros((count, 4), dtype=np.uint8)
    ranks[np.arange(4) < sizes[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return np.frombuffer(ids_by_rank, dtype="<u4")[ranks.view("<u4").ravel()]


class WordMemory:
    """Ids of words: all of them in one array, and where each word's lie."""

    def __init__(self):
        self.number: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        """Words that are new here; the ids of word k end at ends[k]."""
        self.number.update(zip(words, range(len(self.ends) - 1, len(self.ends) - 1 + len(words))))
        self.ends = np.concatenate([self.ends, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])

    def ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words one after the other, and where each word's end."""
        each = pa.ListArray.from_arrays(pa.array(self.ends, pa.int32()), pa.array(self.ids)).take(pa.array(numbers))
        return each.flatten().to_numpy(), each.offsets.to_numpy()[1:].astype(np.int64) - each.offsets[0].as_py()


class WordEncoder:
    """The tokenizers library behind a memory of words.

    For tokenizers that lower-case, drop white space, keep letters apart from
    other signs and mark the end of a word.  No token reaches over a space, nor
    from a letter to a sign, so texts are cut there without a change of ids.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Normalising takes most of the library's time and leaves lower-case Latin letters as they are.
        self.plain = Tokenizer.from_str(json.dumps(json.loads(tokenizer_json) | {"normalizer": None}))
        self.closes = np.zeros(self.plain.get_vocab_size(), dtype=bool)
        suffix = self.plain.model.end_of_word_suffix
        self.closes[[number for token, number in self.plain.get_vocab().items() if token.endswith(suffix)]] = True
        self.known, self.older = WordMemory(), WordMemory()

    def _learn(self, words: list[str]) -> None:
        """Encode new words as one text; a token belongs to the word it starts in."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ends = np.cumsum([len(word) + 1 for word in words])
        places = np.fromiter((place for place, _ in found.offsets), dtype=np.int64, count=len(found.ids))
        self.known.add(words, np.array(found.ids, "<u4"), np.searchsorted(places, ends))

    def _learn_letters(self, words: list[str]) -> None:
        """The same for words of lower-case letters only, which end where a token closes a word."""
        ids = np.array(self.plain.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(words):
            raise ValueError("the tokenizer does not mark the end of every word")
        self.known.add(words, ids, ends)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Places of words in the newer memory.  Those that only the older one
        holds are taken over; when the newer one is full, it becomes the older."""
        if len(self.known.number) > REMEMBERED:
            self.known, self.older = WordMemory(), self.known
        found = _places(self.known, words.to_pylist())
        missing = np.flatnonzero(found < 0)
        new = words.take(pa.array(missing))
        earlier = _places(self.older, new.to_pylist())
        again = pa.array(earlier >= 0)
        self.known.add(new.filter(again).to_pylist(), *self.older.ids_of(earlier[earlier >= 0]))
        others = new.filter(pc.invert(again))
        letters = pc.match_substring_regex(others, SMALL_LETTERS)
        for some, learn in ((others.filter(letters).to_pylist(), self._learn_letters), (others.filter(pc.invert(letters)).to_pylist(), self._learn)):
            for first in range(0, len(some), 10_000):
                learn(some[first:first + 10_000])
        found[missing] = _places(self.known, new.to_pylist())
        return found

    def encode(self, texts: pa.Array, end: int) -> list[np.ndarray]:
        """Ids of each text (null counts as empty), without special tokens, then ``end``."""
        texts = texts.fill_null("")
        cut = pc.ascii_lower(pc.replace_substring_regex(texts, LETTER_AND_SIGN, r"\1 \2"))
        # A capital may not combine with a mark where the small letter does, and special tokens are names between signs.
        cut = pc.split_pattern(pc.if_else(pc.match_substring_regex(texts, r"\pM|<\|"), texts, cut), " ")
        places = cut.flatten().dictionary_encode()
        numbers = self._numbers(places.dictionary)  # before the memory is read: this may start a new one
        ids, ends = self.known.ids_of(numbers[places.indices.to_numpy()])
        of_text = np.concatenate([[0], ends])[np.cumsum(pc.list_value_length(cut).to_numpy())]
        with_ends = np.insert(ids, of_text, np.uint32(end))
        return np.split(with_ends, (of_text + np.arange(1, len(of_text) + 1))[:-1])


def _places(memory: WordMemory, words: list[str]) -> np.ndarray:
    """Where the memory holds each word, -1 where it does not."""
    return np.fromiter(map(memory.number.get, words, repeat(-1)), dtype=np.int64, count=len(words))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """A worker keeps its encoder, and the words it knows, between tasks."""
    return WordEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end: int = 1, block_ids: int = BLOCK_IDS) -> None:
    """Encode ``text`` (null counts as empty) of every row into a new folder.
    Rows lie in ascending ``doc_id`` order, null ids first; repeated rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block, before = _encoder(shared.value), TaskContext.get().partitionId(), 0, 0
        names, held, size = [], [], 0

        def row() -> pa.RecordBatch:
            table, control, data = pack(np.concatenate(held))
            sizes = np.array([len(x) for x in held], dtype="<u4").tobytes()
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([before], pa.int64()), pa.array([size], pa.int64()),
                 pa.array([names], pa.list_(pa.int64())), *(pa.array([x], pa.binary()) for x in (sizes, table, control, data))],
                ["part", "block", "before", "n_ids", "doc_ids", "sizes", "ids_by_rank", "control", "ranks"])

        for batch in batches:
            for first, last in slices(text_buffers(batch.column(1))[0], TEXT_BYTES):
                part_of = batch.slice(first, last - first)
                for doc_id, ids in zip(part_of.column(0).to_pylist(), encoder.encode(part_of.column(1), end)):
                    names.append(doc_id)
                    held.append(ids)
                    size += len(ids)
                    if size >= block_ids:
                        yield row()
                        block, before, names, held, size = block + 1, before + size, [], [], 0
        if held:
            yield row()

    docs.select("doc_id", "text").orderBy("doc_id").mapInArrow(run, BLOCK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document from the files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers) and, with ``with_ids``, ``ids``."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per file
    parts = parts.select("part", F.coalesce(F.sum("n").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["ids_by_rank"], row["control"], row["ranks"], row["n_ids"])
                sizes = np.frombuffer(row["sizes"], dtype="<u4").astype(np.int64)
                ends = np.cumsum(sizes)
                each = np.split(ids, ends[:-1])
                columns = [pa.array([row["part"]] * len(sizes), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                           pa.array(row["before"] + ends - sizes), pa.array(sizes), pa.array([zlib.crc32(x.tobytes()) for x in each], pa.int64())]
                names = ["part", "doc_id", "place", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(each, pa.list_(pa.int64())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    found = blocks.mapInArrow(run, "part int, doc_id long, place long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids)
    return found.join(parts, "part").select("doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
