"""The metric-space join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from roverlake.llm.jaccard_join import jaccard_components, region_links

SCHEMA = "doc_id long, text string, key string, pivot string"


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    part = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((part[i], part[j]))
                part = {k: low if v == high else v for k, v in part.items()}
    return {i: (len(sets[i]), part[i]) for i in ids}


def made_up_texts(seed):
    """Random words with edited copies, a shared opening and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(400))
    texts = [None, "", " \t ", "one", "One", "one two three four", "ONE  two three\nfour", "one two three four five"]
    opening = " ".join(word() for _ in range(12))
    texts += [f"{opening} {' '.join(word() for _ in range(rng.randrange(1, 40)))}" for _ in range(60)]
    for size in (6, 30, 150, 900):
        base = [word() for _ in range(size)]
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, size // 25))):
                copy[rng.randrange(size)] = word()
            texts.append((" " if rng.random() < 0.8 else "\n\t").join(copy))
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed, region", [(1, 4_000_000), (2, 3000)])
def test_same_components_as_all_pairs(spark, seed, region):
    """A small region bound makes the large groups split into blocks."""
    rows = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA).repartition(5)
    found = jaccard_components(docs, region_shingles=region).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows)


def joined(count, links):
    """The lowest member of each one's component."""
    part = list(range(count))
    for i, j in links:
        part = [part[i] if x == part[j] else x for x in part]
    return [part.index(x) for x in part]


def test_sets_linked_to_a_centre_join_a_larger_chain():
    """A chain that outgrows the sets known to be linked is still compared with them."""
    rng = random.Random(4)
    blocks = [([120, 130, 110, 80, 100], 90)]  # the centre links the last two; the first three reach it by a chain
    blocks += [([rng.randrange(300) for _ in range(rng.randrange(2, 40))], rng.randrange(300)) for _ in range(300)]
    for starts, centre in blocks:
        known = [i for i, a in enumerate(starts) if abs(a - centre) <= 11]
        asks = np.array([i not in known for i in range(len(starts))])
        sets = [np.arange(a, a + 100, dtype=np.uint64) for a in starts]
        given = [(known[0], i) for i in known[1:]]
        # Ranges of 100 numbers are linked if they start at most 11 apart.
        wanted = [(i, j) for i, a in enumerate(starts) for j, b in enumerate(starts) if i < j and abs(a - b) <= 11]
        assert joined(len(starts), region_links(np.arange(len(starts)), sets, asks, 0.8) + given) == joined(len(starts), wanted + given)


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert jaccard_components(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(5, "a b c d e f", None, None)] * 2 + [(None, "a b c d e f", None, None), (None, "z", None, None)]
    found = sorted(map(tuple, jaccard_components(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found == [(5, 2, 5), (5, 2, 5), (None, 1, None), (None, 2, 5)]
