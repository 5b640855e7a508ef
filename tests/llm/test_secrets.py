"""Spans against plain regular expressions.  All credentials here are made up
for the test."""

import hashlib
import re
import time

from roverlake.llm.secrets import find_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
KEY = "AKIA" + "Z9" * 8
TEXTS = [None, "", "nothing", "🙂 Password = 'abcdef' é passwd:12345 TOKEN=token :abcdefg", "secret=token :abcdef",
         f"{KEY} x AKIA123 {'0af' * 9} {'0af' * 7}", "api_key: " + "ab12" * 6, "apikey=abcdef" * 3, "token=" + "f" * 30 + "\n" + KEY * 2,
         f"é{KEY}\n{'aB3/' * 10}\nhttps://s3.example.com/x", f"{'aB3/' * 10} https://s3.example.com/x", KEY + " " * 900 + "aB3/" * 10,
         " ".join(f"token={i:06d}" for i in range(700))]


def base_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_spans_and_links(spark):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)] + [(None, "a", None, None)] * 2, "doc_id long, text string, spans string, hex string")
    found = find_secrets(docs).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found[:len(TEXTS)]:
        base = base_spans(TEXTS[row.doc_id] or "")
        listed = [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in base]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == n for _, k, _ in base) for n in range(3)]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) | {""}
    by_id = {r.doc_id: r for r in found}
    assert by_id[9].n_linked == 2 and "secret_key:22:62,endpoint:63:87" in by_id[9].spans
    assert by_id[10].n_linked == by_id[11].n_linked == 0
    assert find_secrets(docs.limit(0)).collect() == []


def test_time_grows_with_the_matches(spark):
    """A list of made-up checksums; twice the lines must not take four times as long."""
    took = []
    for lines in (1000, 25_000, 50_000):
        text = "\n".join(f"{i:032x} file{i}" for i in range(lines))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string").coalesce(1)
        start = time.monotonic()
        (row,) = find_secrets(docs).collect()
        took.append(time.monotonic() - start)
        listed = ",".join(f"hex:{m.start()}:{m.end()}" for m in re.finditer("[0-9a-f]{24,}", text))
        assert row.n_hex == lines and row.spans == listed
    assert took[2] < 3 * took[1] + 2, took
