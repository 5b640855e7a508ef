"""Suffix arrays of byte strings by induced sorting, in numpy.

Suffixes are classed as smaller or larger than their successor.  The
substrings between leftmost smaller suffixes are sorted by one round of
induction and named; names of neighbours are paired and named again until they
tell the suffixes apart, or reach further than asked; a second round of
induction then places all other suffixes.  A round goes once through the
buckets of first bytes and moves whole stretches of a bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it."""
    out = np.zeros(len(text), dtype=bool)
    change = np.flatnonzero(text[1:] != text[:-1])
    if len(change):
        out[:change[-1] + 1] = np.repeat(text[change] < text[change + 1], np.diff(change, prepend=-1))
    return out


def _sweep(text: np.ndarray, smaller: np.ndarray, wanted: bool, seeds: list[np.ndarray], buckets: Iterable[int],
           start: int | None = None) -> list[list[np.ndarray]]:
    """Place the suffixes of the ``wanted`` class: each suffix met, bucket by
    bucket, puts the one before it next in its own bucket."""
    found: list[list[np.ndarray]] = [[] for _ in range(256)]
    if start is not None:
        found[text[start]].append(np.array([start]))
    for c in buckets:
        queue = found[c]  # grows while it is read
        for turn in (queue, (seeds[c],)):
            for met in turn:
                before = met[met > 0] - 1
                before = before[smaller[before] == wanted]
                if not len(before):
                    continue
                first = text[before]
                order = np.argsort(first, kind="stable")
                before, first = before[order], first[order]
                cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
                for part, value in zip(np.split(before, cuts), first[np.append(0, cuts)]):
                    found[value].append(part)
    return found


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes, from that of the leftmost smaller ones."""
    none = np.zeros(0, dtype=np.int64)
    first = text[leftmost]
    order = np.argsort(first, kind="stable")
    seeds = np.split(leftmost[order], np.searchsorted(first[order], np.arange(1, 256)))
    larger = [np.concatenate(x) if x else none for x in _sweep(text, smaller, False, seeds, range(256), len(text) - 1)]
    small = _sweep(text, smaller, True, [x[::-1] for x in larger], range(255, -1, -1))
    return np.concatenate([y for c in range(256) for y in (larger[c], np.concatenate(small[c])[::-1] if small[c] else none)])


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of all suffixes of a byte array in sorted order; with ``depth``,
    those that share as many bytes may come in any order."""
    if not len(text):
        return np.zeros(0, dtype=np.int64)
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost)
    which = np.full(len(text), -1, dtype=np.int64)
    which[leftmost] = np.arange(len(leftmost))
    order = which[_induce(text, smaller, leftmost)]
    order = order[order >= 0]
    # Neighbours in that order get one name if their substrings are equal.
    sizes = np.diff(leftmost, append=len(text)) + 1
    a, b = order[:-1], order[1:]
    same = (sizes[a] == sizes[b]) & (a != len(leftmost) - 1) & (b != len(leftmost) - 1)
    pairs = np.flatnonzero(same)
    step = 0
    while len(pairs):
        inside = step < sizes[a[pairs]]
        pairs = pairs[inside]
        differ = text[leftmost[a[pairs]] + step] != text[leftmost[b[pairs]] + step]
        same[pairs[differ]] = False
        pairs, step = pairs[~differ], step + 1
    name = np.empty(len(leftmost), dtype=np.int64)
    name[order] = np.concatenate(([0], np.cumsum(~same)))
    reach = 1
    while name.max() < len(name) - 1 and (depth is None or reach < depth):
        after = np.zeros(len(name), dtype=np.int64)
        after[:-reach] = name[reach:] + 1
        name = np.unique(name * (len(name) + 1) + after, return_inverse=True)[1]
        reach *= 2
    return _induce(text, smaller, leftmost[np.argsort(name, kind="stable")])


def shares_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix by its start: whether the first ``length`` (8 or more)
    bytes equal those of the suffix before it in ``order``."""
    out = np.zeros(len(text), dtype=bool)
    padded = np.concatenate((text, np.zeros(8, dtype=np.uint8)))
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(text)].copy().view("<u8").ravel()
    own, other = order[1:], order[:-1]
    inside = np.maximum(own, other) + length <= len(text)
    own, other = own[inside], other[inside]
    for step in [*range(0, length - 8, 8), length - 8]:
        equal = eight[own + step] == eight[other + step]
        own, other = own[equal], other[equal]
    out[own] = True
    return out
