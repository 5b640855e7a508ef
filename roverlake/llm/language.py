"""Language identification by averaged subword embeddings.

A text's subwords are the two- to four-byte strings inside its words, word
ends included.  Each hashes to an embedding; their average goes through a
linear softmax layer.  Both are trained by stochastic gradient descent on a
bounded sample per language.  Because the layers are linear, a prediction is
the average of one row of class weights per subword, computed for whole
batches at once.

Part of the sample is kept from training to calibrate the model: it sets the
temperature that makes scores match how often they are right, and the score
under which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UNDETERMINED = "und"
BUCKET_BITS = 15
WIDTH = 16
LENGTHS = (2, 3, 4)
SAMPLE = 2000  # most labelled texts per language that a model learns from
SAMPLE_CHARS = 20_000  # longer texts are learned from in pieces of this length
REJECTED = 0.001  # most right predictions, as a share, that calibration lets go
SURE = 0.5  # a higher score is never rejected
_SLICE = 1 << 18

_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_LETTER[128:] = True


def _subwords(texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of all subwords of lower-case texts, one array per length, and
    the stretch of each text in them (last byte included)."""
    stream = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    letter = _LETTER[stream]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    keep[np.flatnonzero(letter[1:] & ~letter[:-1])] = True  # the end before a word
    # A break of several bytes keeps two of them; drop the second.
    places = np.flatnonzero(keep)
    end = ~letter[places]
    places = places[~(end & np.concatenate(([False], end[:-1])))]
    dense = np.where(letter[places], stream[places], np.uint8(32)).astype(np.uint32)
    stops = np.cumsum([len(t) + 1 for t in texts])
    starts = stops - np.array([len(t) for t in texts])
    letters = np.flatnonzero(letter[places])
    low = np.searchsorted(places[letters], starts)
    high = np.searchsorted(places[letters], stops)
    some = high > low
    first = np.where(some, letters[np.minimum(low, len(letters) - 1)] - 1, 0) if len(letters) else np.zeros(len(texts), np.int64)
    last = np.where(some, letters[np.minimum(high, len(letters)) - 1] + 1, -1) if len(letters) else np.full(len(texts), -1)
    hashed, gram = [], dense
    for n in range(2, max(LENGTHS) + 1):
        gram = (gram[:-1] << np.uint32(8)) | dense[n - 1:]
        if n in LENGTHS:
            hashed.append((gram * np.uint32(2654435761) + np.uint32(n * 40503)) * np.uint32(2246822519) >> np.uint32(32 - BUCKET_BITS))
    return hashed, first, last


@dataclass
class LanguageModel:
    """Class weights per subword, ready to average."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, texts: list[bytes]) -> np.ndarray:
        hashed, first, last = _subwords(texts)
        total = np.zeros((len(texts), len(self.languages)))
        count = np.zeros(len(texts))
        for n, found in zip(LENGTHS, hashed):
            until = last - n + 2
            some = np.flatnonzero(until > first)
            if len(some):
                ranges = np.stack([first[some], until[some]], axis=1).ravel()
                rows = np.concatenate([self.weights[found], np.zeros((1, len(self.languages)), self.weights.dtype)])
                total[some] += np.add.reduceat(rows, ranges, axis=0, dtype=np.float64)[::2]
                count[some] += until[some] - first[some]
        return total / np.maximum(count, 1)[:, None] + self.bias

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language and its calibrated probability."""
        chances = _softmax(self.logits(texts) / self.temperature)
        return chances.argmax(axis=1), chances.max(axis=1)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def train(texts: list[str], languages: list[str], epochs: int = 4, rate: float = 2.0, seed: int = 5) -> LanguageModel:
    """Learn from labelled texts; every fifth is kept for calibration."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNDETERMINED], np.zeros((1 << BUCKET_BITS, 1), np.float32), np.zeros(1))
    label = np.array([names.index(x) for x in languages])
    bags = []  # kept small: the driver holds the whole sample in this form
    for text in texts:
        text = text.lower().encode()
        hashed, first, last = _subwords([text])
        found = np.concatenate([x[first[0]:max(first[0], last[0] - n + 2)] for n, x in zip(LENGTHS, hashed)])
        which, count = np.unique(found, return_counts=True)
        bags.append((which.astype(np.uint16), (count / max(1, count.sum())).astype(np.float32)))
    order = rng.permutation(len(texts))
    kept, learned = (order[::5], np.delete(order, np.s_[::5])) if len(order) >= 50 else (order, order)
    inner = rng.uniform(-0.1, 0.1, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    outer, bias = np.zeros((WIDTH, len(names)), np.float32), np.zeros(len(names), np.float32)
    steps, done = epochs * len(learned), 0
    for _ in range(epochs):
        for i in rng.permutation(learned):
            which, share = bags[i]
            step = np.float32(rate * (1 - done / steps))
            done += 1
            hidden = share @ inner[which]
            error = _softmax(hidden @ outer + bias)
            error[label[i]] -= 1
            back = outer @ error
            outer -= step * np.outer(hidden, error)
            bias -= np.float32(0.1) * step * error
            # Weight each update up: a subword's share of a text is small.
            inner[which] -= step * np.float32(10) * share[:, None] * back
    model = LanguageModel(names, inner @ outer, bias.astype(np.float64))
    logits = np.concatenate([model.logits([texts[i].lower().encode() for i in part]) for part in np.array_split(kept, len(kept) // 50 + 1) if len(part)])
    right = label[kept]
    losses = {t: -np.log(_softmax(logits / t)[np.arange(len(right)), right] + 1e-12).mean() for t in np.geomspace(0.05, 20, 61)}
    model.temperature = float(min(losses, key=losses.get))
    chances = _softmax(logits / model.temperature)
    good = chances.max(axis=1)[chances.argmax(axis=1) == right]
    model.threshold = float(min(SURE, np.quantile(good, REJECTED))) if len(good) else SURE
    return model


def held_out(doc_id: Column) -> Column:
    """Documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, most: int = SAMPLE, most_chars: int = SAMPLE_CHARS) -> tuple[list[str], list[str]]:
    """Up to ``most`` labelled texts of each language, chosen by a hash.

    A text of more than ``most_chars`` characters counts as several, cut to
    that length; they are drawn where a language has too few shorter texts.
    """
    long = F.length("text") > most_chars
    pieces = F.when(long, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{most_chars}}}"), F.lit(0))).otherwise(F.array("text"))
    rows = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
            .select("doc_id", "lang", long.alias("long"), F.explode(pieces).alias("text"))
            .select("text", "lang", "long", F.xxhash64("doc_id", "text").alias("h")))
    # Drawn in four parts: Spark cuts ranks this low before the shuffle, so a
    # common language does not send all its texts to one task.
    part = W.partitionBy("lang", F.pmod("h", F.lit(4))).orderBy("long", "h", "text")
    rows = rows.withColumn("place", F.row_number().over(part)).where(F.col("place") <= max(1, most // 4))
    found = rows.select("text", "lang", "h").toArrow().sort_by([("lang", "ascending"), ("h", "ascending"), ("text", "ascending")])
    return found["text"].to_pylist(), found["lang"].to_pylist()


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to ``docs``.

    Reads ``text`` only.  A null text, or one without any letter, gets
    ``und`` with score 0 and is not accepted; otherwise the likeliest
    learned language, accepted unless its score is below the model's
    threshold.  Columns of these three names are replaced.
    """
    made = ["lang_pred", "score", "accepted"]
    docs = docs.drop(*made)
    place = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(texts: pa.Array, model: LanguageModel) -> list[pa.Array]:
        lowered = pc.utf8_lower(texts.fill_null("").cast(pa.string())).cast(pa.binary()).to_pylist()
        which, score = model.predict(lowered)
        ascii_ = np.array([not t.isascii() for t in lowered])
        letter = np.array([t.upper() != t for t in lowered])  # an ASCII letter
        for i in np.flatnonzero(~letter & ascii_):
            letter[i] = any(map(str.isalpha, lowered[i].decode()))
        names = np.array(model.languages, dtype=object)[which]
        names[~letter] = UNDETERMINED
        score = np.where(letter, np.clip(score, 0, 1), 0.0)
        return [pa.array(names, pa.string()), pa.array(score), pa.array(letter & (score >= model.threshold))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            sizes = np.cumsum(pc.binary_length(batch.column(place)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            while first < batch.num_rows:
                upto = int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + _SLICE, side="right"))
                part = batch.slice(first, max(1, upto - first))
                first += part.num_rows
                yield pa.RecordBatch.from_arrays([*part.columns, *label(part.column(place), shared.value)], [*batch.schema.names, *made])

    schema = StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return docs.mapInArrow(run, schema)
