"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter
from itertools import combinations

from stockpareto.llm.spelling import near_words, pivots, spelling_variants, word_counts


def _edits(word, alphabet):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in alphabet} | {a + c + b for a, b in cuts for c in alphabet}
    return near - {word}


def _words(seed, n, alphabet):
    rng = random.Random(seed)
    words = {"".join(rng.choices(alphabet, k=rng.randrange(5, 12))) for _ in range(n)}
    for word in list(words)[::2]:
        words.add(rng.choice(sorted(_edits(word, alphabet))))
    return {w for w in words if len(w) >= 5} | {"aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa", "babababa"}


def test_near_words_equal_all_edits(spark):
    for seed, alphabet in ((1, "ab"), (2, "abcé"), (3, "abcdefghijklmnopqrstuvwxyzß")):
        words = _words(seed, 1500, alphabet)
        table = spark.createDataFrame([(w,) for w in words], "word string")
        want = {(a, b) for a in words for b in _edits(a, alphabet) & words}
        rows = [tuple(r) for r in near_words(table).collect()]
        assert set(rows) == want and len(rows) == len(want)


def test_pivots_are_the_rarest_disjoint_pair():
    rng = random.Random(4)
    for _ in range(300):
        places = sorted(rng.sample(range(12), rng.randrange(3, 9)))
        prefix = [(place, rng.randrange(1, 30)) for place in places]
        frequency = dict(prefix)
        a, b = pivots(prefix)
        assert b >= a + 2
        assert frequency[a] + frequency[b] == min(frequency[x] + frequency[y] for x, y in combinations(places, 2) if y >= x + 2)


def test_forms_lead_to_the_most_frequent_spelling(spark):
    words = [("colour", 40), ("colur", 9), ("colr", 1), ("colurs", 3), ("colours", 20), ("coloura", 20), ("coloured", 4), ("alone", 5)]
    table = spark.createDataFrame([w for w in words if len(w[0]) >= 5], "word string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(table).collect()}
    assert got == {"colour": (None, "colour", 40, 3, None), "colur": ("colour", "colour", 9, 2, 40), "colurs": ("colours", "colour", 3, 2, 20),
                   "colours": ("colour", "colour", 20, 3, 40), "coloura": ("colour", "colour", 20, 2, 40), "coloured": (None, "coloured", 4, 0, None),
                   "alone": (None, "alone", 5, 0, None)}


def test_words_of_texts(spark):
    texts = ["Hello hello, HELLO! hell", "Élan élan Élan élan élan-vital", None, "", "naïve×naïve " * 3, "x" * 50000 + " short"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t)]
    want = {w: n for w, n in Counter(runs).items() if len(w) >= 5 and n >= 3}
    assert {r.word: r.n for r in word_counts(docs).collect()} == want == {"hello": 3, "naïve×naïve": 3}
    assert spelling_variants(word_counts(docs.limit(0))).count() == 0
