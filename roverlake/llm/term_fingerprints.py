"""Document fingerprints from terms of middling frequency.

The lexicon holds the terms whose inverse document frequency over all texts
lies in a chosen band.  A text's distinct lexicon terms, in sorted order, are
hashed once for each of several random parts of the lexicon.  The parts are of
different sizes, so that an edited text keeps some of its hashes, whatever its
length; the share of equal hashes tells how alike two texts are.

Terms count by the slot their hash falls into; the lexicon is a fixed table
of 2^20 slots, whatever the number of terms in the corpus.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roverlake.llm.words import mix, slices, text_buffers, word_hashes

SLOT_BITS = 20
BAND = (1.0, 7.0)  # natural logarithm of documents over documents with the term
PARTS = np.repeat([1, 2, 3, 4, 5, 6], 8)  # part k holds one lexicon term in 2^PARTS[k]
STRETCHES = 100_000  # most stretches of doc_id order that are dealt to tasks


def _distinct_slots(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For stretches of texts: the first one's row, the number of distinct
    slots before each, and the slots, sorted within each text."""
    offsets, data = text_buffers(column)
    for first, last in slices(offsets):
        words, before = word_hashes(offsets[first:last + 1], data)
        rows = np.repeat(np.arange(last - first, dtype=np.uint64), np.diff(before))
        both = np.unique(rows << np.uint64(SLOT_BITS) | words >> np.uint64(64 - SLOT_BITS))
        yield first, np.searchsorted(both, np.arange(last - first + 1, dtype=np.uint64) << np.uint64(SLOT_BITS)), (
            both & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """Which slots hold terms of the band, counted over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(1 << SLOT_BITS, dtype=np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, _, slots in _distinct_slots(batch.column(0)):
                total += np.bincount(slots, minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(total[found], rows))], ["slot", "n"])

    counted = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    slot, n = counted["slot"].to_numpy(), counted["n"].to_numpy()
    total = max(1, int(n[slot < 0].sum()))
    chosen = np.zeros(1 << SLOT_BITS, dtype=bool)
    rarity = np.log(total / np.maximum(n, 1))
    chosen[slot[(slot >= 0) & (rarity >= band[0]) & (rarity <= band[1])]] = True
    return np.packbits(chosen)


def fingerprints(column: pa.Array, chosen: np.ndarray) -> np.ndarray:
    """One row of 16-bit hashes per text, one for each part of the lexicon;
    0 where the text has no term of the part.  A text without lexicon terms
    is hashed by all its terms."""
    terms = mix(np.arange(1, (1 << SLOT_BITS) + 1, dtype=np.uint64))
    out = np.zeros((len(column), len(PARTS)), dtype=np.uint16)
    for first, ends, slots in _distinct_slots(column):
        rows = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        inside = chosen[slots]
        some = np.bincount(rows[inside], minlength=len(ends) - 1) > 0
        keep = inside | ~some[rows]
        rows, hashed = rows[keep], terms[slots[keep]]
        if not len(rows):
            continue
        starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
        for k, rate in enumerate(PARTS):
            drawn = mix(hashed + np.uint64(k * 7919 + 1))
            member = drawn >> np.uint64(64 - int(rate)) == 0
            total = np.add.reduceat(np.where(member, drawn, np.uint64(0)), starts)
            any_ = np.logical_or.reduceat(member, starts)
            out[first + rows[starts], k] = np.where(any_, mix(total) % np.uint64(65535) + np.uint64(1), np.uint64(0))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal hashes among the parts in which either text has terms;
    1 for two texts without any."""
    either = (a != 0) | (b != 0)
    count = either.sum(axis=1)
    return np.where(count > 0, ((a == b) & either).sum(axis=1) / np.maximum(count, 1), (a == b).all(axis=1).astype(float))


def _stretches(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` so dealt out that each stretch of doc_id order
    lies sorted in one partition, followed by a copy (``guest``) of the row
    that comes after it.  Stretches are equally wide between the ends of the
    id range; null ids come last."""
    low, high = (docs.approxQuantile("doc_id", [0.002, 0.998], 0.001) or [0.0, 0.0])
    wanted = min(STRETCHES, docs.count() // 500 + 1)
    width = max(1, math.ceil((high - low) / wanted))
    inside = F.greatest(F.lit(int(low)), F.least(F.lit(int(high)), F.col("doc_id")))
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"), F.coalesce(
        F.floor((inside - int(low)) / width).cast("int") + 1, F.lit(STRETCHES + 2)).alias("stretch"))
    firsts = rows.groupBy("stretch").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), "tie")).alias("first"))
    order = W.orderBy("stretch")  # one row per stretch: a bounded table
    goes = F.coalesce(F.lag("stretch").over(order), F.max("stretch").over(W.partitionBy()))
    firsts = firsts.withColumn("goes_to", goes).select("stretch", "first", "goes_to")
    guests = (rows.join(F.broadcast(firsts), "stretch").where(
        (F.coalesce("doc_id", F.lit(0)) == F.col("first.id")) & F.col("tie").eqNullSafe(F.col("first.tie")))
        .select("doc_id", "text", "tie", F.col("goes_to").alias("stretch"), F.lit(True).alias("guest")))
    return (rows.withColumn("guest", F.lit(False)).unionByName(guests).repartition("stretch")
            .sortWithinPartitions("stretch", "guest", "doc_id", "tie"))


def compare_with_edits(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """Fingerprint every text and an edited form of it.

    In the edited text, the last half (rounded down) gives way to as many
    characters from the start of the next document by ``doc_id``, or all it
    has; the first document follows the last.  Returns one row per row:
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next``.  A null text counts
    as empty.  Rows with equal ids follow each other by a hash of the text;
    null ids come last.
    """
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(lexicon(docs, band))
    made = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def told(ids: list, texts: list[str], chosen: np.ndarray) -> pa.RecordBatch:
        """Results for all rows but the last, which only lends its text."""
        edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:])]
        own, other = fingerprints(pa.array(texts, pa.large_string()), chosen), fingerprints(pa.array(edited, pa.large_string()), chosen)
        text = lambda prints: pa.array([row.astype(">u2").tobytes().hex() for row in prints], pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()), text(own[:-1]), text(other),
             pa.array(likeness(own[:-1], other)), pa.array(likeness(own[:-1], own[1:]))], ["doc_id", *made])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = np.unpackbits(shared.value).astype(bool)
        ids, texts, size, over = [], [], 0, None  # rows of the stretch that wait for the next one
        for batch in batches:
            for doc_id, text, stretch, guest in zip(*(batch.column(i) for i in range(4))):
                stretch = stretch.as_py()
                if stretch == over:  # more copies of the row after the stretch
                    continue
                ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if guest.as_py() or size > 1 << 20:
                    if len(ids) > 1:
                        yield told(ids, texts, chosen)
                    ids, texts, size = ([], [], 0) if guest.as_py() else (ids[-1:], texts[-1:], len(texts[-1]))
                    over = stretch if guest.as_py() else over

    return _stretches(docs).select("doc_id", "text", "stretch", "guest").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
