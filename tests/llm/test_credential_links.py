"""Credential spans and masks against a plain Python search.  All names and keys here are made up for the test."""

import random
import re

from stockpareto.llm.credential_links import MASK, PARTS, credentials, redact_credentials

HEX, ACCESS, RANDOM = "0123456789abcdef" * 2, "AKIA" + "TESTKEY0" * 2, "Ab3" * 13 + "x"
ASSIGN = r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"


def _base(text):
    found = [("assign", m) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 6]
    found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    order = [part.kind for part in PARTS]
    return sorted(((m.start(), order.index(kind), m.end()) for kind, m in found))


def _texts():
    rng = random.Random(6)
    parts = [HEX, ACCESS, "AKIA", "token=", "Password: ", "api_key = '", "secret", "abc", "abcdef", "token: a", "=", " ",
             "\n", "é𝒳", "\"", "KEY", "0" * 23, "prose and more of it ", "AKIA" * 5]
    made = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(120)]
    return made + [None, "", "plain", ACCESS, f"{HEX} {HEX}", "é" * 5000 + ACCESS + "é" * 9000 + f" token={HEX}",
                   f"token={HEX} " * 500]


def test_strong_parts_equal_a_plain_search(spark):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, rank string")
    rows = credentials(docs).collect()
    assert len(rows) == len(texts)
    order = [part.kind for part in PARTS]
    for r in rows:
        got = [(s.start, order.index(s.kind), s.end) for s in r.spans if s.strong]
        assert got == _base(texts[r.id] or ""), texts[r.id]


def test_weak_parts_need_their_complements(spark):
    far = " far away" * 60
    texts = {"login: someone": [], RANDOM: [], f"login: someone {RANDOM}": ["login", "random"],
             f"login: someone {far} {RANDOM}": [], f"https://db.example.com/x {RANDOM}": [],
             f"{RANDOM} at https://db.example.com/x as {ACCESS}": ["random", "endpoint", "access"],
             f"https://db.example.com/x {ACCESS}": ["access"], "user=someone password=abc": []}
    docs = spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")
    assert {r.id: [s.kind for s in r.spans] for r in credentials(docs).collect()} == texts


def test_unlabelled_secrets_of_any_length_count_beside_their_access_identifier(spark):
    secrets = [("Ab3/" * 30)[:n] for n in (20, 32, 43, 64, 86)] + ["k3jx" * 8, "Ab3x" * 10 + "Ab3="]
    texts = {f"{ACCESS} {secret}": ["access", "random"] for secret in secrets} | dict.fromkeys(secrets, [])
    texts |= {"client_id = " + "Ab3x" * 6: [], f"{ACCESS} {ACCESS}": ["access", "access"], f"login: someone {ACCESS}": ["access"],
              f"{ACCESS} see example.com/Reports/2021/Summary": ["access"], f"{ACCESS} " + "plainletters" * 4: ["access"]}
    docs = spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")
    rows = credentials(docs).collect()
    assert {r.id: [s.kind for s in r.spans] for r in rows} == texts
    assert all(r.spans[-1].end == len(r.id) for r in rows if len(r.spans) == 2)


def test_masks_replace_the_spans_and_nothing_else(spark):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, `a.b` string")
    spans = {r.id: r.spans for r in credentials(docs).collect()}
    rows = redact_credentials(docs).collect()
    assert len(rows) == len(texts) and rows[0].asDict().keys() == {"doc_id", "text", "a.b"}
    for r in rows:
        text, out, upto = texts[r.doc_id], "", 0
        for s in spans[r.doc_id]:
            if s.start >= upto:
                out += text[upto:s.start] + MASK
            upto = max(upto, s.end)
        assert r.text == (None if text is None else out + text[upto:]), text


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, ACCESS), (1, ACCESS), (1, ACCESS), (2, None)], "doc_id long, text string")
    assert sorted((r.id or 0, len(r.spans)) for r in credentials(docs).collect()) == [(0, 1), (1, 1), (1, 1), (2, 0)]
    assert credentials(docs.limit(0)).count() == redact_credentials(docs.limit(0)).count() == 0
