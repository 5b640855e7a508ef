"""Passages that repeat across documents, removed byte by byte.

Every string of ``length`` bytes has an anchor: around the short string in it
that hashes lowest, some 30 bytes to the side where there is more room.  Equal
strings have equal anchors, so only stretches of text whose anchor occurs in two
or more documents can hold a repeated string.
Where all stretches with an anchor are equal, the first document that has one
keeps it; hashes tell that, and no text moves.  The others, each different one
once, are dealt to shards by anchor.  A shard sorts all suffixes of its stretches
by induction; neighbours with a common prefix of ``length`` bytes are one
repeated string, and the first document that holds it is the one that keeps it.
A whole text that an earlier document has too is removed as one passage; copies
of a text alone make no anchor common.
An anchor whose stretches exceed a shard, as where a common passage ends in ever
different text, goes to no shard: its strings are grouped one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roverlake.llm.bitmaps import bitmap_of, in_bitmap
from roverlake.llm.storage import in_few_files, passing_tables, stored
from roverlake.llm.suffix_arrays import shares_prefix, suffix_array
from roverlake.llm.words import mix, powers, slices, text_buffers

LENGTH = 50
GRAM = 12
BITMAP_BITS = 27  # the bitmap of shared anchors takes 16 MB
HELD = 1 << 20  # about how many stretches a task gathers before it sends them
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 30) - 1)
SHARD_BYTES = 2 << 20
LAST = (1 << 63) - 1  # the order of documents without an id


def _stretches(column: pa.Array, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of string starts with one anchor: row, anchor, hash of the whole
    stretch, first start within the text, number of starts, and the stretch's
    place in ``data``."""
    offsets, data = text_buffers(column)
    for first, last in slices(offsets):
        begin, end = int(offsets[first]), int(offsets[last])
        text = data[begin:end]
        count = len(text) - length + 1
        if count < 1:
            continue
        up, down = powers(len(text) + 1)
        running = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[:len(text)], out=running[1:])
        # Hash and place in one number: the least one names the leftmost place.
        least = (running[gram:] - running[:-gram]) * down[:len(text) - gram + 1]
        least ^= least >> np.uint64(32)
        least *= _SPREAD
        least &= ~_PLACE
        least |= np.arange(len(least), dtype=np.uint64)
        wide, span = 1, length - gram + 1
        while wide * 2 <= span:
            least = np.minimum(least[:-wide], least[wide:])
            wide *= 2
        if span > wide:
            least = np.minimum(least[:-(span - wide)], least[span - wide:])
        side = (length - gram) // 2
        least = (least & _PLACE).astype(np.int64)
        least -= np.where(least - np.arange(count) > side, side, 0)  # where the anchor starts
        starts = offsets[first:last] - begin
        whole = np.ones(count, dtype=bool)  # strings that end within their text
        across = ((offsets[first + 1:last + 1] - begin)[:, None] - np.arange(1, length)).ravel()
        whole[across[(across >= 0) & (across < count)]] = False
        change = least[1:] != least[:-1]
        opens, closes = whole.copy(), whole.copy()
        opens[1:] &= change | ~whole[:-1]
        closes[:-1] &= change | ~whole[1:]
        a, b = np.flatnonzero(opens), np.flatnonzero(closes)
        row = np.searchsorted(starts, a, side="right") - 1
        anchor = mix((running[least[a] + gram + side] - running[least[a]]) * down[least[a]])
        kind = mix((running[b + length] - running[a]) * down[a])
        yield row + first, anchor, kind, a - starts[row], b - a + 1, a + begin


def _distinct(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One position of every key, in the keys' order, and the least and greatest
    place among its own."""
    order = np.argsort(keys)
    cuts = np.flatnonzero(np.concatenate(([True], keys[order[1:]] != keys[order[:-1]])))
    return order[cuts], np.minimum.reduceat(places[order], cuts), np.maximum.reduceat(places[order], cuts)


def _shared_anchors(texts: DataFrame, length: int, gram: int) -> np.ndarray:
    """Bitmap of the anchors that occur in two or more different texts.

    A task sends four bytes for each different anchor, packed by bucket, and
    sends an anchor twice if it has met it in two texts.  There are 16 to 32
    buckets for each of the session's shuffle partitions.
    """
    bits = min(20, (16 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))).bit_length())
    buckets, slots = 1 << bits, 1 << BITMAP_BITS - bits

    def packed(anchors: list[np.ndarray], owners: list[np.ndarray]) -> pa.RecordBatch:
        anchor = np.concatenate(anchors)
        one, low, high = _distinct(anchor, np.concatenate(owners))
        anchor = np.repeat(anchor[one], 1 + (low != high))
        cuts = np.searchsorted(anchor >> np.uint64(64 - bits), np.arange(buckets + 1, dtype=np.uint64))
        codes = (anchor >> np.uint64(32 - bits)).astype("<u4")  # the 32 bits after those of the bucket
        buffers = [None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(codes)]
        batch = pa.RecordBatch.from_arrays(
            [pa.array(np.arange(buckets, dtype=np.int32)), pa.Array.from_buffers(pa.binary(), buckets, buffers)], ["bucket", "codes"])
        return batch.filter(pa.array(np.diff(cuts) > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, owners, held = [], [], 0
        for batch in batches:
            same = batch.column(0).to_numpy()
            for row, anchor, *_ in _stretches(batch.column(1), length, gram):
                anchors.append(anchor)
                owners.append(same[row])
                held += len(row)
                if held >= HELD:
                    yield packed(anchors, owners)
                    anchors, owners, held = [], [], 0
        if held:
            yield packed(anchors, owners)

    def repeated(table: pa.Table) -> pa.Table:
        codes = np.sort(np.frombuffer(b"".join(table["codes"].to_pylist()), dtype="<u4"))
        seen = np.zeros(slots, dtype=bool)
        seen[codes[1:][codes[1:] == codes[:-1]] >> np.uint32(32 + bits - BITMAP_BITS)] = True
        return pa.table({"bucket": table["bucket"][:1], "seen": pa.array([np.packbits(seen, bitorder="little").tobytes()], pa.binary())})

    found = (texts.select("same", "text").mapInArrow(run, "bucket int, codes binary")
             .groupBy("bucket").applyInArrow(repeated, "bucket int, seen binary").toArrow())
    bitmap = np.zeros((buckets, slots // 8), dtype=np.uint8)
    for bucket, seen in zip(found["bucket"].to_pylist(), found["seen"].to_pylist()):
        bitmap[bucket] = np.frombuffer(seen, dtype=np.uint8)
    return bitmap.ravel().view("<u8")


def _shared_stretches(texts: DataFrame, anchors: np.ndarray, length: int, gram: int) -> DataFrame:
    """Where each document has stretches with an anchor of the bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, ties = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for row, anchor, kind, first, starts, _ in _stretches(batch.column(1), length, gram):
                keep = np.flatnonzero(in_bitmap(anchors, anchor))
                row = row[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places[row]), pa.array(ties[row]), pa.array(anchor[keep].view(np.int64)), pa.array(kind[keep].view(np.int64)),
                     pa.array(first[keep].astype(np.int32)), pa.array(starts[keep].astype(np.int32))],
                    ["place", "tie", "anchor", "kind", "first", "starts"])

    return texts.select("place", "text", "tie").mapInArrow(run, "place long, tie long, anchor long, kind long, first int, starts int")


def _contents(texts: DataFrame, anchors: np.ndarray, length: int, gram: int) -> DataFrame:
    """The different stretches with an anchor of the bitmap, and the first and
    last document that has each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(0).to_numpy()
            _, data = text_buffers(batch.column(1))
            held = [[x[keep] for x in found] for found in _stretches(batch.column(1), length, gram)
                    if len(keep := np.flatnonzero(in_bitmap(anchors, found[1])))]
            if not held:
                continue
            row, anchor, kind, _, starts, at = map(np.concatenate, zip(*held))
            one, low, high = _distinct(kind, places[row])
            content = [data[a:a + n].tobytes() for a, n in zip(at[one], starts[one] + (length - 1))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[one].view(np.int64)), pa.array(kind[one].view(np.int64)), pa.array(content, pa.binary()), pa.array(low), pa.array(high)],
                ["anchor", "kind", "content", "low", "high"])

    found = texts.select("place", "text").mapInArrow(run, "anchor long, kind long, content binary, low long, high long")
    return found.groupBy("anchor", "kind", "content").agg(F.min("low").alias("low"), F.max("high").alias("high"))


def first_holders(contents: list[bytes], low: np.ndarray, length: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each stretch, runs of string starts whose string has the same first
    holder: offset, number of starts, holder.  ``low`` is the first document
    that has the stretch."""
    sizes = np.array([len(x) + 1 for x in contents], dtype=np.int64)
    text = np.frombuffer(b"\xff".join(contents) + b"\xff", dtype=np.uint8)  # no UTF-8 text has this byte
    order = suffix_array(text, length)
    group = np.cumsum(~shares_prefix(text, order, length)[order]) - 1
    owner = np.repeat(low, sizes)
    holder = np.empty(len(text), dtype=np.int64)
    holder[order] = np.minimum.reduceat(owner[order], np.flatnonzero(np.diff(group, prepend=-1)))[group]
    out, at = [], 0
    for size in sizes:
        own = holder[at:at + size - length]
        cuts = np.flatnonzero(np.diff(own, prepend=-1))
        out.append((cuts, np.diff(cuts, append=len(own)), own[cuts]))
        at += size
    return out


def _string_holders(kinds: DataFrame, length: int, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """What ``first_holders`` tells, string by string, for stretches of any
    total size: kind, offset, count, holder."""
    cut = F.expr(f"transform(sequence(1, length(content) - {length - 1}), i -> substring(content, i, {length}))")
    strings = kinds.select("kind", "low", "high", F.posexplode(cut).alias("offset", "string"))
    # Stored, so that the join can split a string that very many stretches hold.
    holders = store(strings.groupBy("string").agg(F.min("low").alias("holder"), F.max("high").alias("last"))
                    .where("holder < last").select("string", "holder"), "strings")
    return strings.join(holders, "string").where("holder < high").select(
        "kind", F.col("offset").cast("long").alias("offset"), F.lit(1).cast("long").alias("count"), "holder")


def _copies(texts: DataFrame, length: int) -> DataFrame:
    """Texts that an earlier document has too, covered from end to end: place,
    tie, begin, until."""
    rows = texts.select("place", "tie", "same", F.octet_length("text").cast("long").alias("until")).where(F.col("until") >= length)
    firsts = rows.groupBy("same", "until").agg(F.min("place").alias("low"), F.max("place").alias("high")).where("low < high").drop("high")
    return rows.join(firsts, ["same", "until"]).where("low < place").select("place", "tie", F.lit(0).cast("long").alias("begin"), "until")


def _holders(kinds: DataFrame, length: int, shard_bytes: int, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Runs of string starts in the stretches of ``kinds`` whose string an
    earlier document has: kind, offset, count, holder."""
    total = kinds.agg(F.sum(F.length("content"))).first()[0] or 0
    shards = total // shard_bytes + 1
    # At most one anchor for each shard.
    large = store(kinds.groupBy("anchor").agg(F.sum(F.length("content")).alias("bytes")).where(F.col("bytes") > shard_bytes).select("anchor"), "large-anchors")
    single = None
    if not large.isEmpty():
        single = _string_holders(kinds.join(F.broadcast(large), "anchor"), length, store)
        kinds = kinds.join(F.broadcast(large), "anchor", "left_anti")

    def run(table: pa.Table) -> pa.Table:
        low, high = table["low"].to_numpy(), table["high"].to_numpy()
        _, which, kinds_of = np.unique(table["anchor"].to_numpy(), return_inverse=True, return_counts=True)
        several = np.flatnonzero(kinds_of[which] > 1)
        if not len(several):
            return pa.table({name: pa.array([], pa.int64()) for name in ("kind", "offset", "count", "holder")})
        runs = first_holders(table["content"].take(pa.array(several)).to_pylist(), low[several], length)
        rows = np.repeat(several, [len(x[0]) for x in runs])
        offset, count, holder = map(np.concatenate, zip(*runs))
        keep = holder < high[rows]
        return pa.table({"kind": table["kind"].take(pa.array(rows[keep])), "offset": offset[keep], "count": count[keep], "holder": holder[keep]})

    found = (kinds.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
             .groupBy("shard").applyInArrow(run, "kind long, offset long, count long, holder long"))
    return found if single is None else found.unionAll(single)


def _repeats(texts: DataFrame, length: int, gram: int, shard_bytes: int, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Covered bytes of every document: place, tie, begin, until.  It depends on
    the tables that ``store`` keeps."""
    # Found twice, not stored: they take nearly as much room as the texts.
    stretches = _shared_stretches(texts, _shared_anchors(texts, length, gram), length, gram)
    anchors = store(stretches.groupBy("anchor").agg(
        F.min("kind").alias("kind"), F.max("kind").alias("other"), F.min("place").alias("low"), F.max("place").alias("high")).where("low < high"), "anchors")
    equal = anchors.where("kind = other").select("kind", F.lit(0).cast("long").alias("offset"), F.lit(None).cast("long").alias("count"), F.col("low").alias("holder"))
    with passing_tables(texts.sparkSession) as keep:
        kinds = keep(_contents(texts, bitmap_of(anchors.where("kind <> other"), F.col("anchor")), length, gram), "stretch-kinds")
        different = store(_holders(kinds, length, shard_bytes, keep), "holders")
    begin = F.col("first") + F.col("offset")
    parts = (stretches.select("place", "tie", "kind", "first", "starts").join(equal.unionAll(different), "kind").where("holder < place")
             .select("place", "tie", begin.alias("begin"), (begin + F.coalesce("count", "starts") + (length - 1)).alias("until")))
    return parts.unionAll(_copies(texts, length))


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, shard_bytes: int = SHARD_BYTES,
                             with_text: bool = False) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also
    starts in a document with a smaller ``doc_id``.

    Texts count as UTF-8 bytes, null as empty.  Returns one row per row:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` and, with ``with_text``, ``kept`` (bytes).  Documents
    without an id come after all others; rows that share an id are one
    document's parts and take nothing from each other.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("place"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("same", F.xxhash64("text"))
    # Texts are told apart by ``tie`` too, but only where rows share an id.
    alone = texts.groupBy("place").count().where("count > 1").isEmpty()
    texts = texts.withColumn("tie", F.lit(0).cast("long") if alone else F.col("same"))
    with passing_tables(docs.sparkSession) as store:
        covered = stored(_repeats(texts, length, gram, shard_bytes, store).groupBy("place", "tie").agg(
            F.collect_set(F.struct("begin", "until")).alias("ranges")), "covered")  # no more than a text has bytes
    some = bitmap_of(covered, F.xxhash64("place", "tie"))
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            offsets, texts_of = text_buffers(batch.column(1))
            begin, until = (x.to_numpy(zero_copy_only=False) for x in batch.column(2).flatten().flatten())
            ranges = np.cumsum([0, *pc.list_value_length(batch.column(2)).fill_null(0).to_pylist()])
            for row in range(batch.num_rows):
                data, own = texts_of[offsets[row]:offsets[row + 1]], slice(ranges[row], ranges[row + 1])
                if own.start == own.stop:
                    rows.append((len(data), 0, 0, hashlib.sha256(data).hexdigest(), data.tobytes() if with_text else None))
                    continue
                edge = np.bincount(begin[own], minlength=len(data) + 1) - np.bincount(until[own], minlength=len(data) + 1)
                gone = np.cumsum(edge)[:-1] > 0
                kept = data[~gone].tobytes()
                rows.append((len(data), int(gone.sum()), int((gone & ~np.concatenate(([False], gone[:-1]))).sum()), hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array(list(x), kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns][:5 + with_text], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:5 + with_text])

    def hits(batch: pa.RecordBatch) -> np.ndarray:
        return in_bitmap(some, batch.column(batch.num_columns - 1).to_numpy().view(np.uint64))

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows that may have repeats."""
        for batch in batches:
            yield batch.filter(pa.array(hits(batch)))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Results of the rows that have none."""
        ranges = pa.list_(pa.struct([("begin", pa.int64()), ("until", pa.int64())]))
        rest = (batch.filter(pa.array(~hits(batch))) for batch in batches)
        return cut(pa.RecordBatch.from_arrays([*x.columns[:2], pa.nulls(x.num_rows, ranges)], ["doc_id", "text", "ranges"]) for x in rest)

    key = F.xxhash64("place", "tie").alias("h")
    found = (texts.select("doc_id", "place", "tie", "text", key).mapInArrow(touched, "doc_id long, place long, tie long, text string, h long")
             .join(covered, ["place", "tie"], "left").select("doc_id", "text", "ranges").mapInArrow(cut, result))
    return in_few_files(found.unionAll(texts.select("doc_id", "text", key).mapInArrow(whole, result)))
