"""Exact duplicates by naming blocks of text.

Every normalised text is cut into blocks of a fixed number of characters.
The distinct blocks are sorted, and a block's place in that order is its
integer name.  Then adjacent names are paired and the distinct pairs are
sorted and named in turn, until each text has one name.  Two texts end with
the same name after the same number of steps only if they are equal: no name
stands for two blocks or two pairs, whatever their hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roverlake.llm.storage import stored

BLOCK_CHARS = 16_384
SPACES = r"[\x20\x09-\x0D]+"
NO_PARTNER = -1  # names start at 0


def normalized(text: Column) -> Column:
    """A text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """Rows in sorted order with their place in it.  Places leave gaps
    between partitions; storing them keeps them fixed for later joins."""
    return stored(distinct.orderBy(*order).withColumn("name", F.monotonically_increasing_id()), "names")


def _block_names(blocks: DataFrame) -> DataFrame:
    """Replace ``block`` by its name.

    Blocks sort by hash, then content.  Where a hash belongs to one block
    only, the hash alone finds the name, so texts are shuffled once; the few
    blocks that share a hash are told apart by content.
    """
    contents = blocks.select("hash", "block").distinct()
    hashes = _numbered(contents.groupBy("hash").agg(F.count("*").alias("contents")), "hash")
    told = (blocks.drop("block").join(hashes.where("contents = 1").select("hash", "name"), "hash").drop("hash"))
    shared = hashes.where("contents > 1").select("hash")
    if shared.isEmpty():
        return told
    alike = stored(blocks.join(shared, "hash"), "blocks")
    names = _numbered(alike.select("hash", "block").distinct(), "hash", "block")
    # Odd numbers below NO_PARTNER: apart from every name given above.
    names = names.withColumn("name", -3 - 2 * F.col("name"))
    return told.unionByName(alike.join(names, ["hash", "block"]).drop("hash", "block"))


def text_names(texts: DataFrame, keys: list[str], block_chars: int = BLOCK_CHARS,
               block_hash=F.xxhash64) -> DataFrame:
    """One identity (``level``, ``name``) for each row of ``texts``, equal for
    equal ``text`` only.  ``keys`` tell the rows apart."""
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = texts.select(*keys, F.posexplode(F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(cut)).alias("place", "block"),
                          F.ceil(F.length("text") / block_chars).alias("blocks")).withColumn("hash", block_hash("block"))
    named = stored(_block_names(blocks), "block-names")
    done, level = named.where("blocks <= 1"), 0
    done = done.select(*keys, F.lit(0).alias("level"), "name")
    left = named.where("blocks > 1")
    while not left.isEmpty():
        level += 1
        pairs = left.groupBy(*keys, F.expr("place div 2").alias("place"), F.ceil(F.col("blocks") / 2).alias("blocks")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(NO_PARTNER)).alias("second"))
        names = _numbered(pairs.select("first", "second").distinct(), "first", "second")
        named = stored(pairs.join(names, ["first", "second"]).drop("first", "second"), "pair-names")
        done = done.unionByName(named.where("blocks <= 1").select(*keys, F.lit(level).alias("level"), "name"))
        left = named.where("blocks > 1")
    return done


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS, block_hash=F.xxhash64) -> DataFrame:
    """Which documents repeat another one's text, white space aside.

    Reads ``doc_id`` and ``text`` (null counts as empty); other columns are
    ignored.  Returns one row per document, dropped ones too: ``doc_id``,
    ``keep_id`` (smallest doc_id with that text), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.  Rows that repeat both doc_id and
    text count and return as one; a null doc_id stays only where no other
    document has the text.
    """
    kind = docs.schema["doc_id"].dataType
    texts = docs.select(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0).cast(kind)).alias("id"),
                        normalized(F.col("text")).alias("text")).withColumn("text_sha256", F.sha2("text", 256))
    named = text_names(texts, ["no_id", "id", "text_sha256"], block_chars, block_hash).distinct()
    named = named.withColumn("doc_id", F.when(~F.col("no_id"), F.col("id")))
    groups = named.groupBy("level", "name").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
