"""Revisits against a plain search for the latest earlier response.  URLs and headers are made up for the test."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from stockpareto.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, digest string, key int"


def test_canonical_urls(spark):
    urls = {"http://WWW.Example.com:80/a/?b=2&a=1&utm_source=x#top": "example.com/a?a=1&b=2", "https://example.com": "example.com",
            "example.com/?utm_id=1": "example.com", "https://e.com:8080/A?x": "e.com:8080/A?x", " ": None, None: None}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", canonical_url(F.col("url")).alias("key"))
    assert {r.url: r.key for r in rows.collect()} == urls


def test_latest_earlier_response_across_partitions(spark):
    rng = random.Random(7)
    rows = []
    for k in range(500):
        url = "http://hot.example.com/" if k % 3 else f"http://e.com/{rng.randrange(30)}"
        at = datetime(2024, 1, 1) + timedelta(minutes=rng.randrange(200))
        status = rng.choice([200, 304, 304, 304, 404])
        rows.append((k, rng.choice([url, None]) if k % 20 == 0 else url, None if k % 33 == 0 else at, status,
                     {"ETag": f'"{rng.randrange(2)}"', "Date": str(k), "Content-Length": str(k)}, f"d{k}" if status == 200 else None, 1))
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for k, url, at, status, headers, digest, _ in rows:
        r = got[k]
        if status != 304:
            assert (r.outcome, r.body_record_id, r.digest) == ("full", k, digest)
            continue
        earlier = [x for x in rows if url and at and x[1] == url and x[2] and x[3] == 200 and (x[2], x[0]) < (at, k)]
        full = max(earlier, key=lambda x: (x[2], x[0]), default=None)
        if full is None:
            assert (r.outcome, r.body_record_id) == ("missing", None)
        elif full[4]["ETag"] != headers["ETag"]:
            assert (r.outcome, r.body_record_id) == ("mismatch", None)
        else:
            assert (r.outcome, r.body_record_id, r.digest) == ("resolved", full[0], full[5])
            assert r.headers == {"etag": headers["ETag"], "date": str(k), "content-length": str(full[0])}


def test_validators_and_odd_headers(spark):
    at = datetime(2024, 1, 1)
    full = (1, "u.com", at, 200, {"ETag": 'W/"a"', "Last-Modified": "Mon", "X": "old", "x": "again"}, "d", 1)
    cases = {2: ({"etag": '"a"', "last-modified": "Tue"}, None, "resolved"), 3: ({"Last-Modified": "Tue"}, None, "mismatch"),
             4: ({}, "d", "resolved"), 5: ({}, "e", "mismatch"), 6: (None, None, "resolved"), 7: ({"X": "new"}, None, "resolved")}
    rows = [full, full] + [(k, "u.com", at, 304, h, d, 1) for k, (h, d, _) in cases.items()]
    got = [r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect() if r.record_id != 1]
    assert {r.record_id: r.outcome for r in got} == {k: outcome for k, (_, _, outcome) in cases.items()}
    assert next(r for r in got if r.record_id == 7).headers == {"etag": 'W/"a"', "last-modified": "Mon", "x": "new"}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
