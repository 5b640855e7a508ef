"""Secrets in texts, linked where a credential comes in several parts.

Some strings are secrets by their form alone: assignments to a password-like
name, access key identifiers and long hexadecimal runs.  Others are weak
evidence: any 40 characters may be a secret key, any URL an endpoint.  These
are reported only where the complementary part, an access key identifier,
lies in the same scope, found by joining the intervals around identifiers
with the candidates of the same text.

A match's position follows from the lengths of all matches and of the pieces
between them, so everything runs as column expressions, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roverlake.functions.depth import bind

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
SECRET_KEY = r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"https?://[^\s\"'<>]+"
BASE = ("assign", "access", "hex")
SCOPE_CHARS = 400  # how far from an access identifier its other parts may lie

_SPAN = "array<struct<start: bigint, kind: int, until: bigint>>"
_TOGETHER = 100  # matches are placed in groups of this many: what a running aggregate holds is copied at every step


def _spans(text: Column, pattern: str, kind: int, group: int = 0, least: int = 1) -> Column:
    """Start, kind and end (exclusive, in characters) of all matches whose
    ``group`` has ``least`` characters or more."""
    quoted = F.lit(pattern)
    pieces = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.arrays_zip(F.transform(F.regexp_extract_all(text, quoted, F.lit(0)), F.length).alias("size"),
                           F.transform(F.regexp_extract_all(text, quoted, F.lit(group)), F.length).alias("part"), pieces.alias("gap"))
    none = F.array().cast(_SPAN)

    def after(at: Column, match: Column) -> Column:
        return at + match["gap"] + F.coalesce(match["size"], F.lit(0))

    def step(done: Column, match: Column) -> Column:
        span = F.struct((done["at"] + match["gap"]).alias("start"), F.lit(kind).alias("kind"), after(done["at"], match).alias("until"))
        keep = F.coalesce(match["part"] >= least, F.lit(False))  # the last piece has no match after it
        return F.struct(after(done["at"], match).alias("at"), F.when(keep, F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    def grouped(matches: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / _TOGETHER).cast("int")), lambda g: F.slice(matches, g * _TOGETHER + 1, _TOGETHER))

    def placed(groups: Column) -> Column:
        zero = F.lit(0).cast("long")
        lengths = F.transform(groups, lambda group: F.aggregate(group, zero, after))
        starts = F.aggregate(lengths, F.array(zero), lambda ends, n: F.concat(ends, F.array(F.element_at(ends, -1) + n)))
        return F.flatten(F.zip_with(groups, F.slice(starts, F.lit(1), F.size(groups)), lambda group, at: F.aggregate(
            group, F.struct(at.alias("at"), none.alias("found")), step)["found"]))

    groups = bind(lambda bound: grouped(bound["all"]), all=matches)
    spans = bind(lambda bound: placed(bound["groups"]), groups=groups)
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(x) for x in (*BASE, "secret_key", "endpoint")])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["until"].cast("string"))), ",")


def find_secrets(docs: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """Spans of secrets in every whole text (null counts as empty).

    Reads ``doc_id`` and ``text``; returns one row per row: ``doc_id``,
    ``n_assign``, ``n_access``, ``n_hex``, ``n_linked`` (parts found through an
    access identifier), ``base_sha256`` (of the first three kinds' spans) and
    ``spans``, as kind:start:end by start, joined by commas.
    """
    text = F.col("text")
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", _spans(text, ASSIGN, 0, 2, 6).alias("assign"), _spans(text, ACCESS, 1).alias("access"), _spans(text, HEX, 2).alias("hex"))
    weak = F.concat(_spans(text, SECRET_KEY, 3), _spans(text, ENDPOINT, 4))
    linked = F.filter(weak, lambda w: F.exists("access", lambda a: (
        w["start"] <= a["until"] + scope_chars) & (w["until"] >= a["start"] - scope_chars)))
    found = found.withColumn("linked", F.when(F.size("access") > 0, linked).otherwise(F.array().cast(_SPAN)))
    base = F.concat("assign", "access", "hex")
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in (*BASE, "linked")],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.concat(base, "linked")).alias("spans"))
