"""Mixing sources to target weights by exact quotas of permuted blocks.

Documents are hashed into blocks within their source; block numbers are then
a random permutation of the source.  A source whose target is r times its
size is taken floor(r) times whole, plus the first blocks of the permutation
up to the words still missing; the block where the count is reached is taken
up to the document that brings it closest.

The drawn blocks are dealt to output shards down a binary tree.  At each node
the left half gets its number of blocks by drawing without replacement from
all that the node holds, so the split over sources is a multivariate
hypergeometric draw and every quota stays exact.  Each shard owns ranges of
the permuted blocks that no other shard has, and shuffles its documents by
itself.  All draws follow from hashes of a seed: reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roverlake.llm.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCKS = 4096  # fewest blocks of one source
BLOCK_DOCS = 1 << 14  # with more documents than so many a block, there are more blocks
SHARD_WORDS = 50_000_000
BROADCAST_ROWS = 200_000  # about 30 MB of plan
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source``, ``source_size``.  Sources by
    code point, null last, weigh ``weights`` in turn and share the sum of all
    sizes; a source stops at ``most`` times its size and the others share the
    excess by weight.  The common share per unit of weight is found by taking
    sources in the order in which they reach their limit.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    order = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
    share = (F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    rows = rows.withColumn("share", share).withColumn(
        "share", F.min(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "share"))).over(W.partitionBy())["share"])
    return rows.select("source", "source_size", F.least("limit", F.coalesce(F.col("share") * F.col("weight"), "limit")).alias("target"))


def _chance(seed: int, *parts: Column) -> Column:
    """A number from 0 up to 1 that follows from its arguments."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) / float(1 << 53)


def shard_ranges(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal ``quota`` blocks of every ``source_no`` to ``shards`` (a power of
    two): rows of ``source_no``, ``shard``, ``first``, ``until``."""
    node = quotas.groupBy().agg(F.array_sort(F.collect_list(F.struct(
        "source_no", F.lit(0).cast("long").alias("first"), F.col("quota").cast("long").alias("until")))).alias("ranges")).select(F.lit(0).cast("long").alias("shard"), "ranges")
    width = shards
    while width > 1:
        width //= 2
        # Walk through the node's blocks; each goes left with the chance
        # (places left on the left) / (blocks left): a draw without replacement.
        total = "aggregate(ranges, 0L, (n, r) -> n + r.until - r.first)"
        node = node.withColumn("total", F.expr(total)).withColumn("left", F.expr(f"""
            aggregate(ranges,
              struct((total + 1) div 2 AS places, total AS blocks, cast(array() AS array<bigint>) AS cuts),
              (s, r) -> named_struct(
                'places', s.places - aggregate(IF(r.until > r.first, sequence(r.first, r.until - 1), cast(array() AS array<bigint>)), 0L,
                  (k, i) -> k + IF(shiftrightunsigned(xxhash64({seed}L, shard, {width}, r.source_no, i), 11) / {float(1 << 53)!r}D * (s.blocks - (i - r.first)) < s.places - k, 1L, 0L)),
                'blocks', s.blocks - (r.until - r.first),
                'cuts', concat(s.cuts, array(s.places)))).cuts"""))
        cut = """transform(ranges, (r, i) -> named_struct('source_no', r.source_no,
            'first', {0}, 'until', {1}))"""
        # cuts[i]: places left before source i; the difference to the next is its share.
        took = "(r.first + left[i] - IF(i + 1 < size(left), left[i + 1], rest))"
        node = node.withColumn("rest", F.expr("0L")).select(F.explode(F.array(
            F.struct(F.col("shard").alias("shard"), F.expr(cut.format("r.first", took)).alias("ranges")),
            F.struct((F.col("shard") + width).alias("shard"), F.expr(cut.format(took, "r.until")).alias("ranges")))).alias("x")).select("x.*")
    return node.select("shard", F.explode("ranges").alias("r")).select("r.source_no", "shard", "r.first", "r.until").where("until > first")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 17,
                blocks: int | None = None, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Decide how often the mix takes each document, and into which shards.

    Reads ``doc_id``, ``source`` and ``text``; any further columns are kept
    only if they clash with no column below.  A document's size is its number
    of words (null text: 0).  Adds ``size``, ``source_size``, ``target`` (words
    wanted of the source), ``taken`` (size times repeats, at most ``most``) and
    ``shards`` (one entry per repeat).  A document without words is taken as
    often as its place in its source says, at no cost.  Repeated rows are
    documents of their own; a null source is a source.  Blocks grow in number
    with the documents, so that shards can be filled evenly at any size.
    """
    if blocks is None:
        blocks = BLOCKS << max(0, (docs.count() // (BLOCKS * BLOCK_DOCS)).bit_length())
    made = ["size", "source_size", "target", "taken", "shards"]
    others = [c for c in docs.columns if c not in {*made, "doc_id", "source"} and not c.startswith("_mix_")]
    sized = docs.select("doc_id", "source", *others, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "source"), F.lit(blocks)).alias("_mix_block"))
    totals = stored(sized.groupBy("source", "_mix_block").agg(F.sum("size").alias("words"), F.count("*").alias("docs")), "block-sizes")
    targets = stored(source_targets(totals.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
                     .withColumn("_mix_no", F.row_number().over(W.orderBy(F.col("source").isNull(), "source"))), "targets")
    # Whole passes, then blocks in permuted order while words are missing.
    spent = F.sum("words").over(W.partitionBy("_mix_no").orderBy("_mix_block"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1).cast("long")
    plan = totals.join(targets, totals["source"].eqNullSafe(targets["source"])).drop(totals["source"])
    plan = plan.withColumn("_mix_passes", passes).withColumn("missing", F.col("target") - F.col("_mix_passes") * F.col("source_size"))
    plan = plan.withColumn("_mix_open", F.col("missing") - spent + F.col("words"))
    plan = stored(plan.withColumn("_mix_part", F.when(F.col("_mix_open") >= F.col("words"), 2).when(F.col("_mix_open") > 0, 1).otherwise(0))
                  .withColumn("_mix_part", F.when(F.col("missing") <= 0, 0).otherwise(F.col("_mix_part")))
                  .withColumn("_mix_rank", F.row_number().over(W.partitionBy("_mix_no").orderBy("_mix_block")) - 1)
                  .withColumn("_mix_blocks", F.count("*").over(W.partitionBy("_mix_no")))
                  .withColumn("_mix_draws", F.col("_mix_passes") + (F.col("_mix_part") > 0).cast("int")), "block-plan")
    words = targets.agg(F.sum("target")).first()[0] or 0.0
    shards = 1
    while shards * shard_words < words:
        shards *= 2
    quotas = plan.groupBy(F.col("_mix_no").alias("source_no")).agg(F.sum("_mix_draws").alias("quota"))
    ranges = shard_ranges(quotas, shards, seed)
    # Draw number i of a source is block i modulo its blocks, pass by pass.
    draws = ranges.select(F.col("source_no").alias("_mix_no"), "shard", F.explode(F.sequence("first", F.col("until") - 1)).alias("draw"))
    dealt = (plan.select("_mix_no", "_mix_block", F.explode(F.when(F.col("_mix_draws") > 0, F.sequence(F.lit(0).cast("long"), F.col("_mix_draws") - 1))).alias("pass"),
                         "_mix_rank", "_mix_blocks")
             .select("_mix_no", "_mix_block", "pass", (F.col("pass") * F.col("_mix_blocks") + F.col("_mix_rank")).alias("draw"))
             .join(draws, ["_mix_no", "draw"]).groupBy("_mix_no", "_mix_block")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("pass", "shard"))), lambda x: x["shard"]).alias("_mix_shards")))
    plan = plan.join(dealt, ["_mix_no", "_mix_block"], "left").select(
        "source", "source_size", "target", "_mix_block", "_mix_passes", "_mix_part", "_mix_open",
        F.coalesce("_mix_shards", F.expr("cast(array() AS array<bigint>)")).alias("_mix_shards"))
    plan = stored(plan.withColumnRenamed("source", "_mix_source"), "mix-plan")
    # One block of each source at most is taken in part, up to the document
    # whose middle is nearest to the words still missing.
    place = F.struct(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    upto = F.sum("size").over(W.partitionBy("_mix_source").orderBy("place").rowsBetween(W.unboundedPreceding, 0))
    last = (_planned(sized.select("doc_id", "source", "size", "_mix_block"), plan.where("_mix_part = 1"))
            .withColumn("place", place).withColumn("upto", upto).where(F.col("upto") - F.col("size") / 2 <= F.col("_mix_open"))
            .groupBy("_mix_source", "_mix_block").agg(F.max("place").alias("_mix_last")))
    last = last.select(F.col("_mix_source").alias("_of"), F.col("_mix_block").alias("_in"), "_mix_last")
    plan = stored(plan.join(last, F.col("_mix_source").eqNullSafe(F.col("_of")) & (F.col("_mix_block") == F.col("_in")), "left").drop("_of", "_in"), "mix-plan")
    more = (F.col("_mix_part") == 2) | (F.col("_mix_part") == 1) & F.coalesce(place <= F.col("_mix_last"), F.lit(False))
    return _planned(sized, plan).withColumn("repeats", F.col("_mix_passes") + more.cast("int")).select(
        "doc_id", "source", *others, "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"),
        F.slice("_mix_shards", F.lit(1), F.col("repeats").cast("int")).alias("shards"))


def _planned(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents with the plan of their block.  A plan of few rows goes to
    every task, so that texts are not shuffled for it."""
    small = plan.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return sized.join(F.broadcast(plan) if small else plan, F.col("source").eqNullSafe(F.col("_mix_source")) & (
        sized["_mix_block"] == plan["_mix_block"])).drop(plan["_mix_block"])


def mixed_documents(docs: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per repeat, grouped by
    shard and shuffled within it."""
    packed = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("row"))
    taken = mix_sources(packed, seed=seed, **settings).select("row", F.posexplode("shards").alias("pass", "shard"))
    key = F.xxhash64(F.lit(seed + 2), "row.doc_id", "pass")
    return taken.repartition("shard", F.pmod(key, F.lit(64))).sortWithinPartitions("shard", key).select("row.*")
