"""SimHash fingerprints and groups against a brute-force version."""

import random

import numpy as np
import xxhash

from stockpareto.llm import simhash


def _fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(fps, radius):
    root = list(range(len(fps)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(fps))]


def _near(rng, fp, bits):
    for bit in rng.sample(range(64), bits):
        fp ^= 1 << bit
    return fp


def test_linked_equals_all_pairs(monkeypatch):
    rng = random.Random(1)
    monkeypatch.setattr(simhash, "STEP", 7)
    runs = []
    for size in (1, 2, 3, 64, 65, 200, 1, 129):
        fps = [rng.getrandbits(64) for _ in range(size)]
        for k in range(size // 2):
            fps[k] = _near(rng, fps[rng.randrange(size)], rng.randrange(1, 7))
        runs.append(fps)
    flat = [fp for run in runs for fp in run]
    got = simhash.linked(np.array(flat, np.uint64), np.array([len(r) for r in runs]), 4)
    want, at = [], 0
    for run in runs:
        want += [at + k for k in _groups(run, 4)]
        at += len(run)
    assert got.tolist() == want


def test_near_links_join_what_all_pairs_join(spark, monkeypatch):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    fps = {_near(rng, centre, rng.randrange(4)) for _ in range(150)} | {rng.getrandbits(64) for _ in range(150)}
    fps |= {_near(rng, fp, 4) for fp in list(fps)[::3]} | {_near(rng, fp, 5) for fp in list(fps)[::7]}
    fps = sorted(fps)
    signed = {fp - (1 << 64) if fp >> 63 else fp: k for k, fp in enumerate(fps)}
    for cell in (8192, 20):
        monkeypatch.setattr(simhash, "CELL", cell)
        rows = simhash.near_links(spark.createDataFrame([(fp,) for fp in signed], "fp long")).collect()
        root = simhash._join(np.arange(len(fps)), np.array([signed[r.a] for r in rows]),
                             np.array([signed[r.b] for r in rows]))
        assert root.tolist() == _groups(fps, 4)


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 200))) for _ in range(60)]
    texts += [t.upper().replace(" ", "\n ") for t in texts[:9]] + [t + " more" for t in texts[:30]]
    texts += [None, "", " \t", "one two", "É one", "é one", "word " * 30000] + texts[:3]
    docs = spark.createDataFrame([(100 + 3 * k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, fp int")
    got = {r.id: r for r in simhash.near_duplicates(docs).collect()}
    fps = [_fingerprint(t) for t in texts]
    for k, root in enumerate(_groups(fps, 4)):
        r = got[100 + 3 * k]
        assert (r.fp % (1 << 64), r.component) == (fps[k], 100 + 3 * root), repr(texts[k])[:60]


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c"), (None, "other words here")],
                                 "doc_id long, text string")
    got = sorted((r.id or 0, r.component or 0) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_copy_of_every_text_stays_whatever_its_ids(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(40)) for x in "abc")
    for rows, left in (([(5, a), (7, a), (5, b), (3, b)], [(3, b), (5, a)]),
                       ([(1, a), (1, b), (1, b)], [(1, a), (1, b)]),
                       ([(None, a), (None, a), (None, b), (9, b), (None, c)], [(None, a), (9, b), (None, c)])):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        got = [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()]
        assert sorted(got, key=str) == sorted(left, key=str)
