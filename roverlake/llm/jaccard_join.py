"""Exact similarity join of texts by the Jaccard distance of their shingles.

Jaccard distance is a metric, so the join works by regions around pivots:

1. *Pivots.*  Every shingle seen in two or more different sets is a landmark;
   the set of lowest key that holds it is its pivot.  Two sets within the
   distance bound share at least ``k`` of their rarest shingles (the bound
   fixes how many must be looked at), so both appear near a common pivot.
2. *Windows.*  A set is copied to every pivot near it except those whose
   landmarks are, together, fewer than half of what a partner must share: no
   partner can drop the other half too, so each linked pair still meets.
3. *Regions.*  A region orders its sets by distance to one of them.  By the
   triangle inequality only sets in a window of that order can be linked;
   each set outside the region's main component is compared with its window
   exactly, then serves as the next pivot.  A region too large for one task
   is split: sets linked to its pivot are dealt out in blocks, and the rest
   are compared with every block.

Shingles are compared by 64-bit hashes and equal sets by a 64-bit hash of the
set.  All sizes, links and components cover whole texts and all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roverlake.llm.bitmaps import bitmap_of, in_bitmap
from roverlake.llm.components import components
from roverlake.llm.storage import stored
from roverlake.llm.words import mix, shingle_sets

HEAT_BITS = 18
SLACK = 0.05  # share of a set by which more than the least common shingles are looked at
REGION_SHINGLES = 4_000_000  # most shingle hashes one task takes in at once (32 MB)


def _heat(texts: DataFrame, width: int) -> np.ndarray:
    """How common shingles are, by the top bits of their hash: a class for
    each of 2^18 slots, counted over all texts.  It orders shingles from rare
    to common; any common order gives the same links."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << HEAT_BITS, dtype=np.int64)
        for batch in batches:
            held, size = [], 0
            for _, found in shingle_sets(batch.column(0), width):
                held.append(found >> np.uint64(64 - HEAT_BITS))
                size += len(found)
                if size > 1 << 19:
                    total += np.bincount(np.concatenate(held).astype(np.int64), minlength=len(total))
                    held, size = [], 0
            if held:
                total += np.bincount(np.concatenate(held).astype(np.int64), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    counted = (texts.select("text").mapInArrow(count, "slot long, n long")
               .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(1 << HEAT_BITS)
    total[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    usual = max(total.mean(), 1.0)
    return np.clip(np.ceil(4 * np.log2(np.maximum(total, usual) / usual)), 0, 255).astype(np.uint8)


def _least_common(n: int, similarity: float) -> int:
    """Fewest shingles that a set of ``n`` shares with a linked one."""
    return math.ceil(n * similarity - 1e-9)


def _shared(n: int) -> int:
    return max(1, math.ceil(SLACK * n - 1e-9))


def _rarest(found: np.ndarray, heat: np.ndarray, similarity: float) -> np.ndarray:
    """The shingles of a set of which a linked set holds at least
    ``_shared`` too, whatever their order beyond these."""
    n = len(found)
    most = min(n, n - _least_common(n, similarity) + _shared(n))
    if most == n:
        return found
    order = heat[(found >> np.uint64(64 - HEAT_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)
    order |= found >> np.uint64(8)
    return found[np.argpartition(order, most - 1)[:most]]


def _key(found: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    if not len(found):
        return 0
    return int(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum() & np.uint64((1 << 63) - 1))


def _landmarks(texts: DataFrame, heat: np.ndarray, width: int, similarity: float) -> DataFrame:
    """Shingles among the rarest of two or more different sets, and the
    lowest key of such a set."""

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, keys, size = [], [], 0
            for _, found in shingle_sets(batch.column(0), width):
                if len(found):
                    hashes.append(_rarest(found, heat, similarity))
                    keys.append(np.full(len(hashes[-1]), _key(found), dtype=np.int64))
                    size += len(hashes[-1])
                if size > 1 << 17:
                    yield pair(hashes, keys)
                    hashes, keys, size = [], [], 0
            if hashes:
                yield pair(hashes, keys)

    def pair(hashes: list, keys: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(keys))], ["shingle", "key"])

    return (texts.select("text").mapInArrow(rare, "shingle long, key long")
            .groupBy("shingle").agg(F.min("key").alias("pivot"), F.max("key").alias("other"))
            .where("pivot <> other").select("shingle", "pivot"))


def _described(texts: DataFrame, heat: np.ndarray, landmarks: np.ndarray, width: int,
               similarity: float) -> DataFrame:
    """Size and key of every text's set, with its landmarks."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, near = [], [], []
            for _, found in shingle_sets(batch.column(1), width):
                sizes.append(len(found))
                keys.append(_key(found))
                rare = _rarest(found, heat, similarity) if len(found) else found
                near.append(rare[in_bitmap(landmarks, rare)].view(np.int64))
            ends = np.concatenate(([0], np.cumsum([len(x) for x in near]))).astype(np.int32)
            flat = np.concatenate(near) if near else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["doc_id", "n_shingles", "key", "near"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_shingles long, key long, near array<long>")


def _windows(described: DataFrame, landmarks: DataFrame, similarity: float) -> DataFrame:
    """The pivots whose regions each set must enter: key, n, pivot."""
    sets = described.where("size(near) > 0").groupBy("key").agg(
        F.first("n_shingles").alias("n"), F.first("near").alias("near"))
    hits = (sets.select("key", "n", F.explode("near").alias("shingle")).join(landmarks, "shingle")
            .groupBy("key", "n", "pivot").agg(F.count("*").alias("hits")))
    # What a partner must share: its own size may be smaller by the similarity.
    need = F.greatest(F.lit(1), F.ceil(F.ceil(F.col("n") * similarity - 1e-9) * SLACK - 1e-9))
    listed = hits.groupBy("key", "n").agg(
        F.sum("hits").alias("all_hits"), F.array_sort(F.collect_list(F.struct("hits", "pivot"))).alias("near"))
    # Pivots of one set are at most as many as its rare shingles.
    running = F.expr("""aggregate(near, struct(0L AS seen, cast(array() AS array<bigint>) AS kept),
        (s, x) -> struct(s.seen + x.hits AS seen,
                         IF(2 * (s.seen + x.hits) >= need, concat(s.kept, array(x.pivot)), s.kept) AS kept)).kept""")
    return (listed.withColumn("need", need).where("all_hits >= need")
            .select("key", "n", F.explode(running).alias("pivot")))


def _sets(texts: DataFrame, wanted: np.ndarray, width: int) -> DataFrame:
    """Keys and shingles of the sets that may be wanted, as bytes."""

    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, held, size = [], [], 0
            for _, found in shingle_sets(batch.column(0), width):
                key = _key(found)
                if len(found) and in_bitmap(wanted, np.array([key], dtype=np.uint64))[0]:
                    keys.append(key)
                    held.append(found.tobytes())
                    size += len(held[-1])
                if size > 1 << 23:
                    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(held, pa.binary())], ["key", "shingles"])
                    keys, held, size = [], [], 0
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(held, pa.binary())], ["key", "shingles"])

    return texts.select("text").mapInArrow(give, "key long, shingles binary")


def region_links(keys: np.ndarray, sets: list[np.ndarray], asks: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that join the sets of one region into their components.

    Sets with ``asks`` false are known to be linked with each other already.
    Every set outside the largest component, these included, is compared with
    all sets that the triangle inequality leaves, so no two components have a
    link left.
    """
    count = len(sets)
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.concatenate(([0], np.cumsum(sizes)))
    marked = np.zeros(len(values), dtype=bool)

    def distances(pivot: int, first: int, last: int) -> np.ndarray:
        marked[flat[ends[pivot]:ends[pivot + 1]]] = True
        common = np.add.reduceat(marked[flat[ends[first]:ends[last]]], ends[first:last] - ends[first], dtype=np.int64)
        marked[flat[ends[pivot]:ends[pivot + 1]]] = False
        return 1 - common / (sizes[first:last] + sizes[pivot] - common)

    bound = 1 - similarity
    # Order the region by distance to its first pivot: windows are ranges.
    middle = int(np.argmax(asks))
    away = distances(middle, 0, count)
    order = np.argsort(away, kind="stable")
    away, asks, keys = away[order], asks[order], keys[order]
    flat = np.concatenate([flat[ends[i]:ends[i + 1]] for i in order])
    sizes = sizes[order]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    label = np.arange(count)
    label[~asks] = label[~asks][0] if (~asks).any() else 0
    open_, links = np.ones(count, dtype=bool), []
    while True:
        main = np.bincount(label, minlength=count).argmax()
        left = np.flatnonzero(open_ & (label != main))
        if not len(left):
            return links
        pivot = int(left[0])
        open_[pivot] = False
        first = int(np.searchsorted(away, away[pivot] - bound - 1e-9))
        last = int(np.searchsorted(away, away[pivot] + bound + 1e-9, side="right"))
        near = first + np.flatnonzero(distances(pivot, first, last) <= bound + 1e-12)
        for other in np.unique(label[near]):
            if other != label[pivot]:
                links.append((int(keys[pivot]), int(keys[near[label[near] == other][0]])))
                label[label == other] = label[pivot]


def _joined_regions(rows: DataFrame, similarity: float) -> DataFrame:
    """Links within every (pivot, block) group of rows: key, shingles, asks."""

    def join(table: pa.Table) -> pa.Table:
        keys, first = np.unique(table["key"].to_numpy(), return_index=True)
        held = table["shingles"].take(pa.array(first)).to_pylist()
        asks = table["asks"].to_numpy()[first]
        found = region_links(keys, [np.frombuffer(x, dtype=np.uint64) for x in held], asks, similarity) if len(keys) > 1 else []
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    return rows.groupBy("pivot", "block").applyInArrow(join, "a long, b long")


def _split_regions(rows: DataFrame, similarity: float, most: int) -> tuple[DataFrame, DataFrame]:
    """Deal the rows of large regions out to blocks.

    Sets linked to the region's centre (its lowest key) need no comparison
    with each other, so each goes to one column of blocks; every other set is
    compared with all.  Returns the dealt rows and the links to centres.
    """

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asks = []
            for mine, centre in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_py(), dtype=np.uint64) for x in (mine, centre))
                common = len(np.intersect1d(a, b, assume_unique=True))
                asks.append(common < similarity * (len(a) + len(b) - common) - 1e-9)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(asks, pa.bool_())], ["pivot", "key", "shingles", "asks"])

    lowest = rows.groupBy("pivot").agg(F.min("key").alias("key"))
    centres = stored(rows.join(lowest, ["pivot", "key"]).select("pivot", F.col("key").alias("centre_key"), F.col("shingles").alias("centre")), "centres")
    told = stored(rows.join(centres, "pivot").select("pivot", "key", "shingles", "centre")
                  .mapInArrow(near, "pivot long, key long, shingles binary, asks boolean"), "regions")
    blocks = told.groupBy("pivot").agg(
        F.greatest(F.lit(1), F.ceil(F.sum(F.length("shingles")) / (4 * most))).cast("int").alias("wide"),
        F.greatest(F.lit(1), F.ceil(F.sum(F.when(F.col("asks"), F.length("shingles"))) / (4 * most))).cast("int").alias("deep"))
    dealt = told.join(blocks, "pivot").withColumn("h", F.xxhash64("key"))
    column = F.expr("transform(sequence(0, deep - 1), j -> pmod(h, wide) * deep + j)")
    row = F.expr("transform(sequence(0, wide - 1), i -> i * deep + pmod(h, deep))")
    out = dealt.select("pivot", "key", "shingles", "asks", F.explode(
        F.when(F.col("asks"), F.array_union(column, row)).otherwise(column)).alias("block"))
    known = told.where("not asks").join(centres.select("pivot", "centre_key"), "pivot")
    return out, known.select(F.col("centre_key").alias("a"), F.col("key").alias("b"))


def jaccard_components(docs: DataFrame, similarity: float = 0.8, width: int = 5,
                       region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Group documents by links of Jaccard similarity ``similarity`` or more
    between their sets of ``width``-word shingles.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest doc_id reachable by links, itself included).
    A null, empty or blank text has an empty set and no links.  Repeated rows
    come back as often as they went in; a null doc_id never names a component
    that has another one.
    """
    texts = docs.select("doc_id", "text")
    heat = _heat(texts, width)
    landmarks = stored(_landmarks(texts, heat, width, similarity), "landmarks")
    described = stored(_described(texts, heat, bitmap_of(landmarks, F.col("shingle")), width, similarity), "sets")
    windows = stored(_windows(described, landmarks, similarity), "windows")
    regions = windows.groupBy("pivot").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles")).where("sets > 1")
    windows = windows.join(regions.drop("sets"), "pivot")
    wanted = bitmap_of(windows, F.col("key"))
    sets = _sets(texts, wanted, width).groupBy("key").agg(F.first("shingles").alias("shingles"))
    rows = windows.select("pivot", "key", F.col("shingles").alias("region")).join(sets, "key")
    large = regions.where(F.col("shingles") > region_shingles)
    if large.isEmpty():
        links = _joined_regions(rows.select("pivot", F.lit(0).cast("long").alias("block"), "key", "shingles", F.lit(True).alias("asks")), similarity)
    else:
        rows = stored(rows, "regions")
        small = rows.where(F.col("region") <= region_shingles).select(
            "pivot", "key", "shingles", F.lit(True).alias("asks"), F.lit(0).cast("long").alias("block"))
        split, known = _split_regions(rows.where(F.col("region") > region_shingles), similarity, region_shingles)
        links = _joined_regions(small.unionByName(split), similarity).unionAll(known)
    joined = components(links)
    firsts = described.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"))
    named = firsts.join(joined, firsts["key"] == joined["node"], "left").select(
        "key", "first_id", F.coalesce("component", "key").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_key = named.join(lowest, "component").select("key", "component_id")
    return (described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("key")).alias("key"))
            .join(by_key, "key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
