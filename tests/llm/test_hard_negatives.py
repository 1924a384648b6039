"""Hard negatives against a search of all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from stockpareto.llm import hard_negatives
from stockpareto.llm.hard_negatives import mine_hard_negatives, whole_vectors


def _all_pairs(rows, is_anchor, positives=5, negatives=3):
    out = []
    for a, label, v in rows:
        if not is_anchor(a):
            continue
        scored = sorted(((-sum(x * y for x, y in zip(v, w, strict=False)), i, other) for i, other, w in rows if i != a))
        for s, p, _ in [x for x in scored if x[2] == label][:positives]:
            fit = [(-t, i) for t, i, other in scored if other != label and 50 * -s <= 100 * -t <= 95 * -s][:negatives]
            out += [(a, p, rank, i, -s, t) for rank, (t, i) in enumerate(fit, 1)]
    return sorted(out)


def _rows(n, width, labels, seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    made = []
    for k in range(n):
        v = [x + rng.gauss(0, 0.7) for x in rng.choice(centres)] if k % 9 else [1.0] * width
        size = math.sqrt(sum(x * x for x in v))
        made.append((k, rng.randrange(labels), [x / size for x in v]))
    return made


def test_equals_a_search_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "GROUP", 20)
    monkeypatch.setattr(hard_negatives, "SLICES", 3)
    rows = _rows(400, 12, 4, 1) + [(1000, 1, [0.0] * 12), (1010, 1, [0.5, 0.5]), (1011, 2, []), (1020, 2, [-0.5] * 12)]
    table = spark.createDataFrame([(i, e, v, "x") for i, e, v in rows], "vec_id long, label int, embedding array<float>, v string")
    whole = [(i, e, [math.floor(256 * float(np.float32(x))) for x in v]) for i, e, v in rows]
    got = mine_hard_negatives(whole_vectors(table), F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == _all_pairs(whole, lambda i: i % 10 == 0)


def test_a_search_stops_before_the_end_of_its_lists(monkeypatch):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-20, 20, (5000, 3))
    vectors[17] = [300, 300, 300]
    block = hard_negatives.Block(np.arange(5000), np.zeros(5000, int), vectors)
    reached = []
    whole = hard_negatives.Block.reached
    monkeypatch.setattr(hard_negatives.Block, "reached", lambda self, up, start, end: reached.append(end) or whole(self, up, start, end))
    search = hard_negatives.Search(-10**9, 10**9, 1)
    hard_negatives.search_block(block, -1, 0, np.array([1, 1, 1]), [search], True)
    assert search.ids.tolist() == [17] and reached[-1] < 100


def test_large_numbers_stay_exact():
    vectors = np.array([[1 << 24, 1 << 24], [1 << 24, (1 << 24) - 1], [1, 1]])
    block = hard_negatives.Block(np.arange(3), np.zeros(3, int), vectors)
    search = hard_negatives.Search(-(1 << 62), 1 << 62, 3)
    hard_negatives.search_block(block, 0, 0, vectors[0], [search], True)
    assert search.scores.tolist() == [(1 << 48) + (1 << 24) * ((1 << 24) - 1), 1 << 25]


def test_unusable_repeated_and_missing_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(None, 1, [1.0]), (0, 1, [1.0]), (0, 1, [1.0]), (0, 2, [9.0]), (1, None, [1.0]), (2, 1, None), (3, 1, [None]), (4, 1, [nan]),
            (5, 1, [-inf]), (6, 1, [0.5]), (7, 2, [0.4]), (8, 2, [3e38])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    vectors = whole_vectors(table)
    assert sorted((r.id, r.label, r.v[0]) for r in vectors.collect()) == [(0, 1, 256), (6, 1, 128), (7, 2, 102), (8, 2, 1 << 24)]
    got = mine_hard_negatives(vectors, F.col("id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 6, 1, 7, 256 * 128, 256 * 102)]
    assert mine_hard_negatives(vectors.limit(0), F.col("id") == 0).count() == 0
