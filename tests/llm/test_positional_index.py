"""Passages found through the positional index against a plain scan of every document."""

import random
import re

from stockpareto.llm import positional_index
from stockpareto.llm.positional_index import build_index, covered_words, drop_contaminated, find_passages


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _scan(text, items, size):
    words, hit, names = _words(text), set(), set()
    for name, item in items:
        own = _words(item)
        for i in range(max(len(own) - size + 1, 1) if own else 0):
            window = own[i:i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    names.add(name)
    return len(words), len(hit), names


def test_passages_equal_a_scan(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = ["a", "B", "cé", "Éd", "e1", "f", "g"]
    items = [(k, " ".join(rng.choices(vocabulary, k=n))) for k, n in enumerate([4, 5, 9, 12, 20, 3, 1, 0])]
    items += [(20, None), (21, "..."), (22, items[3][1]), (None, "zz zz")]
    texts = [", ".join(rng.choices(vocabulary[:rng.randrange(2, 8)], k=rng.randrange(80))) for _ in range(60)]
    texts += [f"x {items[4][1].upper()} y", f"x-{items[3][1]}" * 3, None, "", "?!", "zz zz zz", "a " * 5000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, phrases string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    for block_words, query_bytes in ((1 << 19, 1 << 24), (100, 60)):
        monkeypatch.setattr(positional_index, "BLOCK_WORDS", block_words)
        monkeypatch.setattr(positional_index, "QUERY_BYTES", query_bytes)
        rows = find_passages(build_index(docs), tests, window=5).withColumn("n_hit", covered_words("phrases")).collect()
        assert len(rows) == len(texts)
        for r in rows:
            got = r.n_words, r.n_hit, {None if p["item"] is None else int(p["item"]) for p in r.phrases}
            assert got == _scan(texts[r.id], items, 5), texts[r.id]
            assert {p["item"] for p in r.phrases} <= set(r.near_items)


def test_near_matches_allow_moved_words(spark):
    docs = spark.createDataFrame([(1, "p q one two x three four five r"), (2, "one two three a b c d e f four five"),
                                  (3, "five four one"), (4, "one two"), (5, "three four five")], "doc_id long, text string")
    tests = spark.createDataFrame([("t", "one two three four five")], "item_id string, text string")
    got = {r.id: (len(r.phrases), r.near_items) for r in find_passages(build_index(docs), tests, window=5).collect()}
    assert got == {1: (0, ["t"]), 2: (0, []), 3: (0, []), 4: (0, []), 5: (0, [])}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    tests = spark.createDataFrame([("t", "a b")], "item_id string, text string")
    got = sorted((r.id or 0, len(r.phrases)) for r in find_passages(build_index(docs), tests).collect())
    assert got == [(0, 1), (1, 1), (1, 1), (2, 0)]
    assert find_passages(build_index(docs.limit(0)), tests).count() == 0
    assert [len(r.phrases) for r in find_passages(build_index(docs), tests.limit(0)).collect()] == [0] * 4


def test_rows_without_test_passages_stay_whatever_their_columns(spark):
    item = "one two three four five six"
    rows = [(1, "a " + item, 1, 2), (1, "other words", 3, 4), (None, None, 5, 6), (2, item.upper(), 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, shared_key int")
    kept = drop_contaminated(docs, spark.createDataFrame([("i", item)], "item_id string, text string"), window=5)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect()), key=lambda r: r[2]) == rows[1:3]
