"""Word and shingle hashes of whole texts, computed over Arrow buffers.

Words are the runs of bytes other than ASCII white space, with A-Z lowered.
A word's 64-bit hash is a polynomial over its bytes (taken from one running
sum over the buffer, so no Python loop runs per word), mixed afterwards; a
shingle's hash combines the hashes of its words in order.  Texts are handled
in slices of a few hundred kilobytes, so memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a one-to-one map)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``n``."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than rows) and bytes of a string column, null
    counting as empty, without copying the text."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    if not wide and not pa.types.is_string(column.type):
        column = column.cast(pa.string())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return offsets, np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold up to ``most`` bytes (one row at least)."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts between ``offsets``, in order, and the
    number of words before each text (one more entry than texts)."""
    begin, end = int(offsets[0]), int(offsets[-1])
    text = _LOWER[data[begin:end]]
    if not len(text):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~_IS_SPACE[text]
    breaks = np.zeros(len(text) + 1, dtype=bool)
    breaks[offsets - begin] = True
    opens = solid.copy()
    opens[1:] &= ~solid[:-1] | breaks[1:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:] | breaks[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    up, down = powers(len(text) + 1)
    running = np.empty(len(text) + 1, dtype=np.uint64)
    running[0] = 0
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[:len(text)], out=running[1:])
    hashes = mix((running[ends + 1] - running[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets - begin)


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text.

    A text with fewer than ``width`` words has its whole word sequence as
    its only shingle; one without words has none.
    """
    offsets, data = text_buffers(column)
    for first, last in slices(offsets):
        words, before = word_hashes(offsets[first:last + 1], data)
        factors = [pow(_BASE, k + 1, 1 << 64) for k in range(width)]
        whole = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k, factor in enumerate(factors):
            whole += words[k:k + len(whole)] * np.uint64(factor)
        whole = mix(whole)
        for row in range(first, last):
            a, b = before[row - first], before[row - first + 1]
            if b - a >= width:
                found = np.sort(whole[a:b - width + 1])
                if len(found) > 1:
                    found = found[np.concatenate(([True], found[1:] != found[:-1]))]
                yield row, found
            elif b > a:
                short = sum(int(w) * f for w, f in zip(words[a:b], factors)) + int(b - a)
                yield row, mix(np.array([short & (1 << 64) - 1], dtype=np.uint64))
            else:
                yield row, np.zeros(0, dtype=np.uint64)
