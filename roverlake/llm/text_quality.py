"""Text quality learned from good examples alone.

Web text comes without labels, save for some texts known to be good.  The
model learns from these and from unlabelled text, of which a share (the class
prior) is good too.  That share is estimated first; then a linear model
minimises the unbiased risk that follows from it: unlabelled texts count as
bad, less what the good ones among them contribute.  This part of the risk is
kept from falling below zero, as it would once the model fits its sample.

A text is described by how often kinds of characters follow each other (runs
of letters or digits count once) and by how much its words repeat.  Texts are
measured in pieces cut at fixed distances, so memory does not grow with a
text's length, nor does a result depend on other texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roverlake.llm.words import text_buffers, word_hashes

SAMPLE = 4000  # about how many good and how many unlabelled texts a model learns from
PIECE_BYTES = 1 << 17
BLOCK_WORDS = 64  # words repeat where they recur within so many
ROWS = 200  # texts measured together
GOOD = 0.7  # scores from here on count as good

# Kinds of bytes: punctuation marks by themselves, then white space, line
# ends, digits, capitals, small letters, bytes of other characters, controls.
SPACE, LINE, DIGIT, CAPITAL, SMALL, OTHER, CONTROL = range(len(string.punctuation), len(string.punctuation) + 7)
KINDS = CONTROL + 1
RUNS = (SPACE, DIGIT, CAPITAL, SMALL, OTHER)  # kinds that count once per run
MEASURES = KINDS * KINDS + 2


def _kinds() -> np.ndarray:
    kind = np.full(256, CONTROL, dtype=np.int64)
    kind[128:] = OTHER
    for characters, value in ((string.ascii_lowercase, SMALL), (string.ascii_uppercase, CAPITAL), (string.digits, DIGIT), (" \t", SPACE), ("\n\r", LINE)):
        kind[[*characters.encode()]] = value
    kind[[*string.punctuation.encode()]] = range(len(string.punctuation))
    return kind


_KIND = _kinds()
_RUNS = np.isin(np.arange(KINDS), RUNS)


def _counts(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per piece: how often each kind follows each other, and its numbers of
    words, words equal to the one before, and words met before in their block."""
    pieces = len(offsets) - 1
    kinds = _KIND[data[offsets[0]:offsets[-1]]]
    owner = np.repeat(np.arange(pieces), np.diff(offsets))
    new = np.ones(len(kinds), dtype=bool)
    new[1:] = (kinds[1:] != kinds[:-1]) | ~_RUNS[kinds[1:]] | (owner[1:] != owner[:-1])
    kinds, owner = kinds[new], owner[new]
    inside = owner[1:] == owner[:-1]
    follows = (owner[:-1] * KINDS + kinds[:-1])[inside] * KINDS + kinds[1:][inside]
    pairs = np.bincount(follows, minlength=pieces * KINDS * KINDS).reshape(pieces, -1)

    words, before = word_hashes(offsets, data)
    many = np.diff(before)
    owner = np.repeat(np.arange(pieces), many)
    block = owner.astype(np.uint64) << np.uint64(32) | ((np.arange(len(words)) - before[owner]) // BLOCK_WORDS).astype(np.uint64)
    same = np.zeros(len(words), dtype=bool)
    same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((words, block))
    again = np.zeros(len(words), dtype=bool)
    again[order[1:]] = (words[order[1:]] == words[order[:-1]]) & (block[order[1:]] == block[order[:-1]])
    return pairs, np.stack([many, np.bincount(owner[same], minlength=pieces), np.bincount(owner[again], minlength=pieces)], axis=1)


def measures(texts: pa.Array) -> np.ndarray:
    """One row of measures per text; all zero where it has no word."""
    bounds, data = text_buffers(texts)
    found = np.zeros((len(texts), MEASURES), dtype=np.float32)
    sizes = np.diff(bounds)
    # Pieces of whole texts follow each other, so one list of offsets tells them all.
    cuts = [np.arange(bounds[i], bounds[i + 1], PIECE_BYTES) for i in np.flatnonzero(sizes)]
    if not cuts:
        return found
    owner = np.repeat(np.flatnonzero(sizes), [*map(len, cuts)])
    offsets = np.append(np.concatenate(cuts), bounds[-1])
    pairs, words = np.zeros((len(texts), KINDS * KINDS)), np.zeros((len(texts), 3))
    first = 0
    while first < len(owner):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, side="right")) - 1)
        last = min(last, len(owner))
        some_pairs, some_words = _counts(offsets[first:last + 1], data)
        np.add.at(pairs, owner[first:last], some_pairs)
        np.add.at(words, owner[first:last], some_words)
        first = last
    some = words[:, 0] > 0
    found[some, :-2] = np.log1p(100 * pairs[some] / np.maximum(pairs[some].sum(axis=1), 1)[:, None])
    # A few repeated words are usual, so these count the more the fewer words are new.
    found[some, -2:] = -4 * np.log(1.02 - words[some, 1:] / words[some, :1])
    return found


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones, from scores of both.

    Above any score, unlabelled texts are at least as frequent as the good
    ones among them.  The bound is tightest where bad texts are rarest; a
    margin for chance keeps it from being taken where few texts are left.
    """
    levels = np.unique(good)
    of_good = 1 - np.searchsorted(np.sort(good), levels) / len(good)
    of_unlabelled = 1 - np.searchsorted(np.sort(unlabelled), levels) / len(unlabelled)
    margin = np.sqrt(np.log(40) / 2) * (len(good) ** -0.5 + len(unlabelled) ** -0.5)
    best = np.argmin((of_unlabelled + margin) / of_good)
    return float(np.clip(of_unlabelled[best] / of_good[best], 0.01, 0.99))


@dataclass
class QualityModel:
    """A linear model over measures, and the class prior it was trained for."""

    weights: np.ndarray
    bias: float
    prior: float = 0.5

    def score(self, found: np.ndarray) -> np.ndarray:
        """The chance that a text is good; 0 where it has no word."""
        return np.where(found.any(axis=1), _chance(found @ self.weights + self.bias), 0.0)


def _fit(good: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 300, rate: float = 0.03, decay: float = 0.01) -> tuple[np.ndarray, float]:
    """Weights that minimise the non-negative risk under ``prior``, or, where
    it is None, that tell good from unlabelled texts."""
    weights, bias = np.zeros(good.shape[1], np.float32), 0.0
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        of_good, of_unlabelled = ((x @ weights).astype(np.float64) + bias for x in (good, unlabelled))
        as_bad, rest = _chance(of_good) / len(good), _chance(of_unlabelled) / len(unlabelled)  # slopes of the logistic loss
        as_good = as_bad - 1 / len(good)
        if prior is None:
            on_good, on_unlabelled = as_good, rest
        elif np.logaddexp(0, of_unlabelled).mean() >= prior * np.logaddexp(0, of_good).mean():
            on_good, on_unlabelled = prior * (as_good - as_bad), rest
        else:  # the bad part of the risk fell below zero: undo it
            on_good, on_unlabelled = prior * as_bad, -rest
        slope = np.append(on_good.astype(np.float32) @ good + on_unlabelled.astype(np.float32) @ unlabelled + decay * weights, on_good.sum() + on_unlabelled.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1].astype(np.float32), bias - float(move[-1])
    return weights, bias


def train(good: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Learn from measures of good and of unlabelled texts.  Every other text
    is kept from the first fit, to estimate the class prior.  Without texts of
    either kind, every text scores 0.5."""
    good, unlabelled = (x[x.any(axis=1)] for x in (good, unlabelled))
    if len(good) < 2 or len(unlabelled) < 2:
        return QualityModel(np.zeros(MEASURES, np.float32), 0.0)
    weights, bias = _fit(good[::2], unlabelled[::2], None)
    prior = class_prior(good[1::2] @ weights + bias, unlabelled[1::2] @ weights + bias)
    return QualityModel(*_fit(good, unlabelled, prior), prior)


def held_out(doc_id: Column) -> Column:
    """Documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def _drawn(rows: DataFrame, most: int, salt: int) -> Column:
    """Whether a row is among about ``most`` that a hash of ``doc_id`` picks."""
    share = min(1.0, most / max(1, rows.count()))
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1 << 30)) < int(share * (1 << 30))


def learning_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Measures of about ``most`` texts labelled good, and of about as many
    texts of all kinds, whose labels are not looked at."""
    free = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text")
    known = labels.where("quality = 1").where(~held_out(F.col("doc_id"))).select("doc_id").distinct()
    known = known.where(_drawn(known, most, 1)).withColumn("good", F.lit(True))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                rows = pa.array([*measures(part.column(3))], pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], rows], ["doc_id", "good", "drawn", "measures"])

    # The picked labels are few, whatever the size of the corpus.
    rows = free.withColumn("drawn", _drawn(free, most, 2)).join(F.broadcast(known), "doc_id", "left")
    rows = rows.where("good OR drawn").select("doc_id", F.coalesce("good", F.lit(False)), "drawn", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(measured, f"doc_id {kind}, good boolean, drawn boolean, measures array<float>").toArrow().sort_by("doc_id")
    good, drawn = (found.filter(found[flag])["measures"].combine_chunks() for flag in ("good", "drawn"))
    return tuple(x.flatten().to_numpy(zero_copy_only=False).reshape(-1, MEASURES) for x in (good, drawn))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.7
    on) for every row.  Reads ``doc_id`` and ``text``; null and empty texts, and
    texts without a word, score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                score = shared.value.score(measures(part.column(1)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score, pa.float64()), pa.array((score >= GOOD).astype(np.int32))],
                                                 ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")
