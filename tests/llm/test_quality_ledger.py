"""The quality ledger against a plain Python count, its policies and its ablation."""

import random
import re

from stockpareto.llm.quality_ledger import RULES, passes, policy_mask, rule_ablation, rule_ledger


def _measure(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def _texts():
    rng = random.Random(5)
    made = [" ".join(rng.choice("ab cd ef gh\n ij\t é,\n".split(" ")) for _ in range(rng.randrange(60)))
            for _ in range(60)]
    return made + [None, "", " ", "\n\n", " x", "a b c d e", "a b c d e a b c d e", "z " * 20000, "é𝒳 #|<\x0b\x85 \xa0",
                   "same line\nsame line\n\n \n same line", "one two three four five six\n" * 3]


def test_measurements_equal_a_plain_count(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS failed_bits")
    got = {r.doc_id: r for r in rule_ledger(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measure(text), repr(text)[:80]


def test_repeated_rows_and_null_ids_keep_a_row_each(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_words) for r in rule_ledger(docs).collect()) == [(0, 0), (1, 2), (1, 2)]
    assert rule_ledger(docs.limit(0)).count() == 0


def test_ablation_counts_what_each_rule_alone_removes(spark):
    docs = spark.createDataFrame(list(enumerate(_texts())), "doc_id long, text string")
    ledger = rule_ledger(docs).cache()
    bits = [r.failed_bits for r in ledger.collect()]
    mask = policy_mask("v1")
    got = {r.rule: (r.n_failed, r.n_only_this_rule) for r in rule_ablation(ledger, "v1").collect()}
    assert got == {rule.name: (sum(b >> k & 1 for b in bits), sum(b & mask == 1 << k for b in bits))
                   for k, rule in enumerate(RULES)}
    kept = ledger.filter(passes(ledger.failed_bits, "base")).count()
    assert kept == sum(b & policy_mask("base") == 0 for b in bits)
