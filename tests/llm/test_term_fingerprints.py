"""Fingerprints of edited texts, against edits made one by one."""

import hashlib
import random

from roverlake.llm.term_fingerprints import compare_with_edits


def test_edits_and_likeness(spark):
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(50_000)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(80, 400))) for _ in range(1500)] + [None, "", "é", "🙂🙂 b"]
    rng.shuffle(texts)
    texts[7] = texts[8] = texts[900]
    rows = [(i * 7 if i < 1400 else 10 ** 12 + i, t, "x") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string, n_chars string").repartition(6)).collect()}
    assert len(found) == len(rows)
    for (i, text, _), (_, after, _) in zip(rows, rows[1:] + rows[:1]):
        text, half = text or "", len(text or "") // 2
        edited = text[:len(text) - half] + (after or "")[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert found[49].fingerprint == found[56].fingerprint == found[6300].fingerprint and found[49].near_next == 1
    long = [found[i] for i, t, _ in rows if len(t or "") > 100]
    assert sum(r.near_edited > r.near_next for r in long) > 0.9 * len(long)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert compare_with_edits(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "a b"), (1, "a b"), (None, "c"), (None, None), (2, "x " * 100_000)]
    assert len(compare_with_edits(spark.createDataFrame(rows, schema)).collect()) == 5
    alone = compare_with_edits(spark.createDataFrame([(3, "abcd")], schema)).collect()
    assert [(r.doc_id, r.edited_sha256) for r in alone] == [(3, hashlib.sha256(b"abab").hexdigest())]
