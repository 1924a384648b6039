"""Spelling variants of a corpus, found through pivotal grams.

Two words are near if one edit, a letter inserted, deleted or replaced, turns one into
the other.  A word's bigrams are ordered from the rarest to the most common over all
words; the first three are its prefix.  Two disjoint bigrams of the prefix, chosen by
dynamic programming so that they are rare together, are its pivots.  One edit can
destroy only one pivot.  So of two near words, the one whose prefix ends earlier in the
order has a pivot that is left in the other, and there lies in the prefix.  The pivots
are looked up in an index of all prefixes.

The position limits are strict: an edit lies on one side of the pivot left over, so the
other side is the same text in both words, and so is one half of the side with the
edit.  Both texts are part of the key, which keeps the lists of common bigrams short.
Every pair that meets is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpareto.session import materialize

#: Letters of western European words, as a regular expression.
WORD = r"([A-Za-zÀ-ÿ]+)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bigrams of a prefix for one edit: any three places hold two disjoint ones.
PREFIX = 3


def word_counts(texts: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)``: words of at least ``min_length`` letters that occur ``min_count`` times or more; A-Z count as a-z."""
    found = texts.select(F.explode(F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(WORD), F.lit(1))).alias("run"))
    runs = found.filter(F.length("run") >= min_length).groupBy("run").count()
    lowered = F.translate("run", _CAPITALS, _CAPITALS.lower())
    return runs.groupBy(lowered.alias("word")).agg(F.sum("count").alias("n")).filter(F.col("n") >= min_count)


def pivots(prefix: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two disjoint bigrams with the least frequencies together; ``prefix`` has (place, frequency) by place."""
    best, chosen = None, (0, 0)
    single: list[tuple[int, int]] = []  # the rarest bigram up to each place
    upto = 0
    for place, frequency in prefix:
        while upto < len(prefix) and prefix[upto][0] <= place - 2:
            at, own = prefix[upto]
            single.append(min((own, at), single[-1]) if single else (own, at))
            upto += 1
        if single and (best is None or single[-1][0] + frequency < best):
            best, chosen = single[-1][0] + frequency, (single[-1][1], place)
    return chosen


def _keys(word: str, place: int, spans: tuple[int, ...]) -> set[str]:
    """What a near word shares with this one if the bigram at ``place`` is left in both.

    ``spans`` are the lengths, less that of this word, which the side with the edit may
    have in the indexed word; its half is cut by that length.
    """
    end, out = place + 2, set()
    rest = len(word) - end
    for length in {max(rest + span, 0) for span in spans}:
        near, far = length // 2, length - length // 2
        out.add(f">{word[:end + near]}")
        if far <= rest:
            out.add(f">{word[:end]}>{word[len(word) - far:]}")
    for length in {max(place + span, 0) for span in spans}:
        near, far = length // 2, length - length // 2
        out.add(f"<{word[max(place - near, 0):]}")
        if far <= place:
            out.add(f"<{word[:far]}<{word[place:]}")
    return out


def _index_rows(frequencies: dict[str, int]):
    """Yields for every word its keys: those of its prefix, under which it is found, and those of its pivots, which look for others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            owner, hashes, looks = [], [], []
            for k, word in enumerate(batch.column(0).to_pylist()):
                grams = [(frequencies[word[i:i + 2]], word[i:i + 2]) for i in range(len(word) - 1)]
                last = sorted(grams)[PREFIX - 1]  # bigrams that tie with the last one belong to the prefix
                prefix = [(i, gram[0]) for i, gram in enumerate(grams) if gram <= last]
                stored = set().union(*[_keys(word, i, (0,)) for i, _ in prefix])
                asked = set().union(*[_keys(word, i, (-1, 0, 1)) for i in pivots(prefix)])
                for looking, keys in ((False, stored), (True, asked)):
                    owner += [k] * len(keys)
                    looks += [looking] * len(keys)
                    hashes += [xxhash.xxh64_intdigest(key.encode()) for key in keys]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner, pa.int64())), pa.array(looks, pa.bool_()),
                                              pa.array(np.array(hashes, np.uint64).view(np.int64))], names=["word", "looks", "key"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """``(a, b)``, in both directions, for all pairs of distinct ``word`` values one edit apart; words have five letters or more."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(places, lambda i: F.substring("word", i, 2))).alias("gram"))
    # At most one row per pair of letters, however many words there are.
    frequencies = dict(map(tuple, grams.groupBy("gram").count().collect()))
    keyed = materialize(words.select("word").mapInArrow(_index_rows(frequencies), "word string, looks boolean, key long"), "pivots")
    asked = keyed.filter("looks").select("key", F.col("word").alias("a"), F.length("word").alias("a_length"))
    stored = keyed.filter("NOT looks").select("key", F.col("word").alias("b"), F.length("word").alias("b_length"))
    close = (F.abs(F.col("a_length") - F.col("b_length")) <= 1) & (F.levenshtein("a", "b", 1) == 1)
    found = asked.join(stored, (asked["key"] == stored["key"]) & close).select("a", "b")
    return found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of every word lead; each step at least doubles the count, so they end."""
    heads = materialize(forms.select("word", F.coalesce("form", "word").alias("root")), "roots")
    while True:
        above = heads.filter("word != root").select(F.col("word").alias("root"), F.col("root").alias("next"))
        heads = materialize(heads.join(above, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if heads.filter("moved").isEmpty():
            return heads.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for a table of distinct words and their counts ``n``.

    ``form`` is the most frequent near word, the first in code-point order among
    equals, if it occurs at least ``ratio`` times as often as the word; else it is null.
    ``root`` follows the forms to the last one.  Words are of five letters or more.
    """
    def best(n: Column, word: Column) -> Column:
        return F.min(F.struct((-n).alias("n"), word.alias("word")))

    words = materialize(words.select("word", "n"), "words")
    near = near_words(words).join(words.select(F.col("word").alias("b"), "n"), "b")
    nearest = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best(F.col("n"), F.col("b")).alias("best"))
    follows = -F.col("best.n") >= ratio * F.col("n")
    forms = materialize(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(follows, F.col("best.word")).alias("form"),
        F.when(follows, -F.col("best.n")).alias("form_n")), "forms")
    return forms.join(_roots(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
