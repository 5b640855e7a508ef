"""Not-modified revisits of web archives, resolved to full responses.

A crawler that is told "not modified" stores a revisit record without a body.
Its body is that of the latest earlier full response for the same canonical
URL, provided the validators agree; its headers are that response's, updated
by those that a not-modified answer may change.

The as-of join works on stretches of time: within a stretch, the latest
response runs forward along the records; before its first response, the last
one of the earlier stretches counts.  A URL with very many captures is so
spread over many tasks, and only keys and validators are sorted, not bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

STRETCH_US = 3_600_000_000
# Headers that a 304 answer may bring up to date (RFC 9110, 15.4.5; RFC 9111, 3.2).
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port and fragment; an
    empty path is "/".  Other strings stay as they are."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    pattern = r"^(?i)(https?)://([^/?]*)(.*)$"
    scheme, host, rest = (F.regexp_extract(url, pattern, i) for i in (1, 2, 3))
    host = F.when(F.lower(scheme) == "http", F.regexp_replace(F.lower(host), ":80$", "")).otherwise(F.regexp_replace(F.lower(host), ":443$", ""))
    rest = F.when(F.startswith(rest, F.lit("/")), rest).otherwise(F.concat(F.lit("/"), rest))
    return F.when(url.rlike(pattern), F.concat(F.lower(scheme), F.lit("://"), host, rest)).otherwise(url)


def _headers(headers: Column) -> Column:
    """Names in lower case; of names that differ in case only, the least value stays."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.array_min(
        F.transform(F.filter(entries, lambda e: F.lower(e["key"]) == n), lambda e: e["value"]))))


def _tag(etag: Column) -> Column:
    return F.regexp_replace(F.trim(etag), "^W/", "")


def resolve_revisits(records: DataFrame, stretch_us: int = STRETCH_US) -> DataFrame:
    """Give every revisit its response.

    ``records`` has ``record_id`` (unique), ``url``, ``fetched_us``, ``status``,
    ``headers`` (map) and ``body``; other columns are ignored.  Status 200 is a
    full response, 304 a revisit.  Returns one row per revisit: ``record_id``,
    ``url`` (canonical), ``fetched_us``, ``outcome``, ``response_id``, ``headers``
    and ``body``.  Outcomes: ``resolved``; ``changed`` (a validator differs) and
    ``missing`` (no earlier response, or no URL or time), both without body and
    with the revisit's own headers.  At equal times the response comes first,
    and of several the one with the largest record_id counts.
    """
    held = records.select("record_id", canonical_url(F.col("url")).alias("url"), "fetched_us", "status", _headers(F.col("headers")).alias("headers"))
    keys = held.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", "fetched_us", (F.col("status") == 304).alias("revisit"), F.expr(f"fetched_us div {stretch_us}").alias("stretch"),
        _tag(F.col("headers")["etag"]).alias("etag"), F.col("headers")["last-modified"].alias("modified"))
    response = F.when(~F.col("revisit") & F.col("url").isNotNull() & F.col("fetched_us").isNotNull(),
                      F.struct("fetched_us", "record_id", "etag", "modified"))
    ends = keys.groupBy("url", "stretch").agg(F.max(response).alias("end"))
    ends = ends.select("url", "stretch", F.max("end").over(W.partitionBy("url").orderBy("stretch").rowsBetween(W.unboundedPreceding, -1)).alias("carried"))
    near = F.last(response, ignorenulls=True).over(W.partitionBy("url", "stretch").orderBy("fetched_us", "revisit", "record_id"))
    asked = (keys.withColumn("near", near).where("revisit").join(ends, ["url", "stretch"], "left")
             .select("record_id", "etag", "modified", F.coalesce("near", "carried").alias("r")))
    differs = F.when(F.col("etag").isNotNull() & F.col("r.etag").isNotNull(), F.col("etag") != F.col("r.etag")).otherwise(
        F.coalesce(F.col("modified") != F.col("r.modified"), F.lit(False)))
    outcome = F.when(F.col("r").isNull(), "missing").when(differs, "changed").otherwise("resolved")
    asked = asked.select("record_id", outcome.alias("outcome"), F.col("r.record_id").alias("response_id"))
    revisits = held.where("status = 304").join(asked, "record_id", "left")
    bodies = records.where("status = 200").select(F.col("record_id").alias("response_id"), _headers(F.col("headers")).alias("stored"), "body")
    allowed = F.map_filter("headers", lambda name, _: name.isin(*PERMITTED))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.map_contains_key("allowed", name)), F.col("allowed"))
    wanted = F.when(F.col("outcome") == "resolved", F.col("response_id"))
    return (revisits.withColumn("response_id", wanted).join(bodies, "response_id", "left").withColumn("allowed", allowed)
            .select("record_id", "url", "fetched_us", F.coalesce("outcome", F.lit("missing")).alias("outcome"), "response_id",
                    F.when(F.col("response_id").isNotNull(), merged).otherwise(F.col("headers")).alias("headers"), "body"))
