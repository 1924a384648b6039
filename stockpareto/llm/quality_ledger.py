"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores what was
measured and one bit per failed rule, so a policy (a named set of enforced
rules) is a bit mask applied later, and the effect of leaving a rule out is a
count over the distinct bit patterns instead of another pass over the texts.

A null text has no words.  Rows with a repeated or null id are measured one by
one.  Other input columns are ignored, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpareto.llm.columns import ASCII_SPACE, let, space_words

SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _repeated_window_words(words: Column) -> Column:
    """Words lying in a window of five words that occurs twice or more in the text.

    Windows are compared by a 64-bit hash of their words.  The start positions
    of repeated windows, in order, each cover the words up to the next start,
    five at most.
    """
    def covered(hashes: Column) -> Column:
        keyed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        last = F.size(hashes) - 1
        repeated = let(keyed, lambda s: F.filter(s, lambda x, k: (
            ((k > 0) & (F.get(s, k - 1)["h"] == x["h"])) | ((k < last) & (F.get(s, k + 1)["h"] == x["h"])))))
        starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda total, x: total + x))

    def count(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                             lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))
        return F.when(F.size(w) < WINDOW, F.lit(0).cast("long")).otherwise(let(hashes, lambda h: F.when(
            F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h))))

    return let(words, count)


def measurements(text: Column) -> dict[str, Column]:
    """What the rules look at, by name; every value is a long."""
    text = F.coalesce(text, F.lit(""))
    solid = F.regexp_replace(text, ASCII_SPACE + "+", "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    values = {
        "n_words": F.size(space_words(text)),
        "word_chars": F.length(solid),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_lines": F.size(lines),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeated_window_words(space_words(text)),
        "n_capitals": F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", "")),
    }
    return {name: value.cast("long") for name, value in values.items()}


@dataclass(frozen=True)
class Rule:
    """A named SQL condition over the measurements that a document should not meet."""

    name: str
    fails: str


#: A rule's place in this list is its bit in the ledger: append new rules, never reorder.
RULES = (
    Rule("too_few_words", "n_words < 10"),
    Rule("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "100 * n_symbols > 10 * word_chars"),
    Rule("duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("capitals", "100 * n_capitals > 50 * word_chars"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
)

#: Enforced rules by policy version.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": ("too_few_words", "repeated_windows", "symbols", "duplicate_lines", "capitals", "word_length"),
}


def policy_mask(policy: str, rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the rules that a policy enforces."""
    names = [rule.name for rule in rules]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per input row: the id, the measurements and ``failed_bits``."""
    measured = docs.select(F.col(id_col), *[c.alias(n) for n, c in measurements(F.col(text_col)).items()])
    bits = [F.when(F.expr(rule.fails), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, rule in enumerate(rules)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_bits", failed)


def passes(failed_bits: Column, policy: str) -> Column:
    """Whether a document meets every rule of a policy."""
    return failed_bits.bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ablation(ledger: DataFrame, policy: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per enforced rule: documents that fail it, and those kept again if it alone were dropped.

    The ledger is first counted by bit pattern, of which there are at most two
    to the number of rules, so the size of the corpus no longer matters.
    """
    mask = policy_mask(policy, rules)
    patterns = ledger.groupBy("failed_bits").count()
    enforced = F.explode(F.array(*[F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
                                   for k, rule in enumerate(rules) if mask >> k & 1]))
    return (patterns.select("failed_bits", "count", enforced.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed_bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0))
                 .alias("n_failed"),
                 F.sum(F.when(F.col("failed_bits").bitwiseAND(F.lit(mask)) == F.col("r.bit"), F.col("count"))
                       .otherwise(0)).alias("n_only_this_rule")))


def keep_passing(docs: DataFrame, policy: str, text_col: str = "text") -> DataFrame:
    """The rows whose texts meet every rule of a policy, with their own columns only."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    return rule_ledger(whole, "row", "text").filter(passes(F.col("failed_bits"), policy)).select("row.*")
