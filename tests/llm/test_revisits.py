"""Revisits against a walk through each URL's records in order.  All captures
are made up for the test."""

import random

from roverlake.llm.revisits import PERMITTED, resolve_revisits

SCHEMA = "record_id long, url string, fetched_us long, status int, headers map<string,string>, body string, outcome string"


def walk(rows):
    last, out = {}, {}
    for i, url, t, status, headers, body, _ in sorted(rows, key=lambda r: (r[2], r[3], r[0])):
        if status == 200:
            last[url] = (i, headers, body)
        elif url not in last:
            out[i] = ("missing", None, headers, None)
        elif last[url][1]["etag"].removeprefix("W/") != headers["etag"].removeprefix("W/"):
            out[i] = ("changed", None, headers, None)
        else:
            j, stored, body = last[url]
            out[i] = ("resolved", j, stored | {k: v for k, v in headers.items() if k in PERMITTED}, body)
    return out


def test_same_as_walking_each_url(spark):
    rng = random.Random(2)
    rows = [(i, f"http://h/{min(5, int(rng.expovariate(.7)))}", rng.randrange(3000), rng.choice([200, 304]),
             {"etag": rng.choice(['"a"', 'W/"a"', '"b"']), "date": str(i), "content-length": str(i)}, f"body {i}", None) for i in range(600)]
    found = resolve_revisits(spark.createDataFrame(rows, SCHEMA).repartition(4), stretch_us=100).collect()
    assert {r.record_id: (r.outcome, r.response_id, r.headers, r.body) for r in found} == walk(rows)


def test_urls_validators_and_odd_rows(spark):
    rows = [(1, "HTTP://Ex.org:80", 5, 200, {"ETag": "x", "Etag": "y", "A": "1"}, "one", None), (2, "http://ex.org/#top", 6, 304, None, None, None),
            (3, "http://ex.org/", 7, 304, {"Last-Modified": "m", "A": "2"}, None, None), (4, None, 7, 304, None, None, None),
            (5, "http://ex.org/", None, 304, {}, None, None), (6, "http://ex.org/", 5, 304, {"etag": "x"}, None, None), (7, "not a url", 1, 404, None, None, None)]
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: r.outcome for i, r in found.items()} == {2: "resolved", 3: "resolved", 4: "missing", 5: "missing", 6: "resolved"}
    assert found[3].headers == {"etag": "x", "a": "1", "last-modified": "m"} and found[3].body == "one"
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).collect() == []
