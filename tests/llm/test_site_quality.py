"""Site quality: held-out accuracy, and the posteriors against a plain computation.  All documents are made up for the test."""

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from stockpareto.llm.site_quality import _strength, site_quality

SCHEMA = "doc_id long, text string, host string, path string, p string"


def _corpus(n=600):
    rng = random.Random(9)
    rows, good = [], {}
    for k in range(n):
        host = "big" if k % 3 == 0 else f"h{k % 40}"
        good[k] = int(rng.random() < (0.95 if host == "big" or k % 2 else 0.2))
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(5, 80))]
        rows.append((k, " ".join(words if good[k] else [w.upper() + "***" for w in words]), host, f"/{k % 2}", "x"))
    return rows, good


def _run(spark, rows, good, **more):
    labels = spark.createDataFrame([(k, g) for k, g in good.items()], "doc_id long, quality int")
    return site_quality(spark.createDataFrame(rows, SCHEMA), labels, "quality", "host", "path", **more)


def test_held_out_accuracy(spark):
    rows, good = _corpus()
    got = {r.id: r.p_quality for r in _run(spark, rows, {k: g for k, g in good.items() if k % 2}).collect()}
    held_out = [k for k in good if k % 2 == 0]
    assert sum((got[k] > 0.5) == good[k] for k in held_out) / len(held_out) > 0.97


def test_sparse_sections_stay_near_the_prior(spark):
    rows, good = _corpus()
    rows += [(1000, "plain words of a new site", "new", "/x", ""), (1001, "plain words of no site", None, "/x", "")]
    got = {r.id: r for r in _run(spark, rows, good).collect()}
    mean = sum(r.p_text for r in got.values()) / len(got)
    assert math.isclose(got[1000].p_site, mean, rel_tol=1e-9) and math.isclose(got[1001].p_site, mean, rel_tol=1e-9)
    assert math.isclose(got[1000].p_text, got[1000].p_quality, rel_tol=1e-6)
    even, odd = ([r.p_site for k, r in got.items() if k < 600 and k % 3 and k % 2 == side] for side in (0, 1))
    assert max(even) < mean < min(odd)


def test_nulls_repeats_missing_labels_and_empty_tables(spark):
    rows = [(1, None, None, None, None), (None, "", "h", None, ""), (2, "a b", "h", "/", ""), (2, "a b", "h", "/", ""),
            (3, "word " * 50000, "h", "/", "")]
    for good in ({}, {2: 1}, {1: 0, 2: 1, 3: None}):
        got = _run(spark, rows, good).collect()
        assert len(got) == 5 and all(0 < r.p_quality < 1 for r in got)
    assert _run(spark, [], {1: 1}).count() == 0


def _worth(groups):
    """Documents that a prior is worth, for (prior, scores) of each group."""
    within = sum(sum(x * x for x in xs) - sum(xs) ** 2 / len(xs) for _, xs in groups) / sum(len(xs) - 1 for _, xs in groups)
    n = sum(len(xs) for _, xs in groups)
    between = (sum(len(xs) * (sum(xs) / len(xs) - prior) ** 2 for prior, xs in groups) - len(groups) * within) / n
    return min(max(within / between, 1e-3), 1e6) if between > 0 else 1e6


def test_posteriors_equal_a_plain_computation(spark):
    rows, good = _corpus(400)
    got = {r.id: r for r in _run(spark, rows, good).collect()}
    mean = sum(r.p_text for r in got.values()) / len(got)
    hosts, paths = defaultdict(list), defaultdict(list)
    for k, _, host, path, _ in rows:
        hosts[host].append(got[k].p_text)
        paths[host, path].append(got[k].p_text)
    host_worth = _worth([(mean, xs) for xs in hosts.values()])

    def shrunk(prior, worth, total, n):
        return (prior * worth + total) / (worth + n)

    path_worth = _worth([(shrunk(mean, host_worth, sum(hosts[h]), len(hosts[h])), xs) for (h, _), xs in paths.items()])
    for k, _, host, path, _ in rows:
        p = got[k].p_text
        prior = shrunk(mean, host_worth, sum(hosts[host]) - p, len(hosts[host]) - 1)
        site = shrunk(prior, path_worth, sum(paths[host, path]) - p, len(paths[host, path]) - 1)
        assert math.isclose(got[k].p_site, site, rel_tol=1e-6)
        odds = p / (1 - p) * site / (1 - site) / (mean / (1 - mean))
        assert math.isclose(got[k].p_quality, odds / (1 + odds), rel_tol=1e-6)


def test_sites_count_if_they_differ_beyond_chance(spark):
    def worth(*means):
        rng = random.Random(3)
        groups = [[m + rng.gauss(0, 0.05) for _ in range(20)] for m in means]
        rows = [(sum(g), len(g), sum(x * x for x in g)) for g in groups]
        return _strength(spark.createDataFrame(rows, "host_sum double, host_n long, host_squares double"), "host", F.lit(0.5))

    assert worth(0.45, 0.55) < 5 and worth(*[0.5] * 20) > 100
