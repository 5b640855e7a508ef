"""Byte-level BPE by a sentencepiece model built from the vocabulary alone.

A rank file lists byte strings in merge order.  Every byte maps to one
character, each byte string becomes a piece scored by its negative rank, and
the model is written out as sentencepiece's serialised form with the identity
normaliser: merging by best score is then merging by lowest rank.  Texts are
cut into pre-tokens by the split pattern, each is encoded by itself, and ids
turn back into bytes by the inverse mapping.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters for the 256 byte values: printable ASCII stands for itself, the
# others map to letters without special meaning to the library.
_TO_CHARACTERS = {i: i if 32 < i < 127 else 0x0400 + i for i in range(256)}
REMEMBERED = 600_000  # about how many words' ids a worker keeps


def read_ranks(lines: Iterable[bytes]) -> list[bytes]:
    """The vocabulary of a rank file (base64 token and rank per line)."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, whole number or 32-bit float."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """The serialised model; piece i has rank i, the unknown piece comes last."""
    pieces = [_field(1, mapped(token).encode()) + _field(2, float(-rank)) for rank, token in enumerate(vocabulary)]
    pieces.append(_field(1, "\u2581".encode()) + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces))  # model type 2 is BPE
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


def mapped(token: bytes) -> str:
    """A byte string in the model's characters."""
    return token.decode("latin-1").translate(_TO_CHARACTERS)


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: list[bytes], pattern: str = SPLIT_PATTERN):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(vocabulary))
        # A pre-token that is in the vocabulary is one id, even if no merges lead to it.
        found = self.processor.encode([mapped(token) for token in vocabulary], num_threads=1)
        self.unreached = {mapped(token): (i,) for i, token in enumerate(vocabulary) if found[i] != [i]}
        # The vocabulary file's readers take White_Space for \s, no separators beyond it.
        self.split = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        self.adjacent = re.compile(r"\s | \s").search
        self.numbers = list(range(len(vocabulary) + 1))  # one object for each id, however many words have it
        self.known: dict[str, tuple[int, ...]] = {}
        self.known_spaced: dict[str, tuple[int, ...]] = {}
        self.sizes = np.array([len(token) for token in vocabulary], dtype=np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)))[:-1]
        self.bytes = np.frombuffer(b"".join(vocabulary), dtype=np.uint8)

    def _encoded(self, tokens: list[str]) -> Iterator[tuple[int, ...]]:
        number = self.numbers.__getitem__
        found = (tuple(map(number, ids)) for ids in self.processor.encode(tokens, num_threads=1)) if tokens else iter(())
        if self.unreached:
            return (self.unreached.get(token, ids) for token, ids in zip(tokens, found))
        return found

    def _ids(self, known: dict[str, tuple[int, ...]], pieces: list[str], lead: str) -> Iterator[int]:
        """Ids of pieces that each cover whole pre-tokens, ``lead`` before each."""
        new = set(pieces).difference(known)
        if new:
            if len(known) > REMEMBERED:
                known.clear()
                new = set(pieces)
            # Words of ASCII letters are one pre-token, and map to themselves.
            plain = [piece for piece in new if piece.isascii() and piece.isalpha()]
            start = mapped(lead.encode())
            known.update(zip(plain, self._encoded([start + piece for piece in plain])))
            others = [(piece, [mapped(token.encode()) for token in self.split(lead + piece)]) for piece in new.difference(plain)]
            told = self._encoded([token for _, tokens in others for token in tokens])
            for piece, tokens in others:
                known[piece] = tuple(chain.from_iterable(islice(told, len(tokens))))
        return chain.from_iterable(map(known.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text.  A space between two other characters always
        starts a pre-token, so such texts are looked up word by word."""
        if self.adjacent(text):
            return np.fromiter(self._ids(self.known, self.split(text), ""), dtype=np.int32)
        first, *rest = text.split(" ")
        start = list(self._ids(self.known, self.split(first), ""))
        return np.fromiter(chain(start, self._ids(self.known_spaced, rest, " ")), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        where = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.bytes[where].tobytes()


@lru_cache(maxsize=1)
def _codec(rank_file: bytes, pattern: str) -> ByteBpe:
    """A worker keeps its encoder, and the words it knows, between tasks."""
    return ByteBpe(read_ranks(rank_file.splitlines()), pattern)


def encode_documents(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN, with_ids: bool = False) -> DataFrame:
    """Encode every whole text and decode the ids again.

    ``rank_file`` is the content of a rank file.  Reads ``doc_id`` and
    ``text`` (null counts as empty); returns one row per row: ``doc_id``,
    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by spaces),
    ``decoded_sha256`` (of the decoded bytes) and, with ``with_ids``, ``ids``.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(rank_file)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value, pattern)
        names = [str(i) for i in range(len(codec.sizes))]
        for batch in batches:
            counts, hashes, decoded, held = [], [], [], []
            for text in batch.column(1):
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids))
                hashes.append(hashlib.sha256(" ".join([names[i] for i in ids.tolist()]).encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
                if with_ids:
                    held.append(ids)
            columns = {"doc_id": batch.column(0), "n_tokens": pa.array(counts, pa.int64()),
                       "ids_sha256": pa.array(hashes, pa.string()), "decoded_sha256": pa.array(decoded, pa.string())}
            if with_ids:
                columns["ids"] = pa.array(held, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)
