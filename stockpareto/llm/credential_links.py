"""Credentials in texts, with weak candidates confirmed by the parts that belong to them.

Some credentials show by their form alone.  Others do not: a login name, a random
string or a service address is harmless until the rest of the credential stands
beside it.  Every match of every pattern is a part with a place and a role (access
identifier, secret or endpoint).  An interval join within each text, a window over
a range of places, tells which roles lie in a part's scope; a weak part is reported
only if both an access identifier and a secret do.

Texts never leave their task in a search: only the places of parts are shuffled, one
text at a time, so a text with very many parts needs no more than a sort.  Places
count characters (code points) from 0, ends excluded.

A null text counts as empty.  Every input row gives one row, whatever its id, and
other columns may have any names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters before and after a part's start that make up its scope.
SCOPE = 300
MASK = "[REDACTED]"
#: Characters of a text that are rewritten at once.
_SLICE = 4096


@dataclass(frozen=True)
class Part:
    """A pattern for one kind of part; ``strong`` parts are reported on their own."""

    kind: str
    role: str
    pattern: str
    strong: bool
    #: A group of the pattern and the length it needs for the match to count.
    group: int = 0
    least: int = 0


_LOGIN = r"\b(?:user(?:name)?|login|client_?id|access_?key_?id)[\"']?"
#: A run of base64 characters with a digit: 40 of them, or 20 and more that have letters too.  With slashes it could be
#: a path, so both cases of letters are needed then, and no host before it.  Access identifiers and login names are
#: no secrets, or they would complete themselves.
_RANDOM = (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*+[0-9])(?:[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])"
           r"|(?=[A-Za-z0-9+/]{20})(?!AKIA[A-Z0-9]{16,}+(?![a-z+/]))(?<!(?i:" + _LOGIN + r"\x20{0,9}[:=]\x20{0,9}[\"']?))"
           r"(?:(?=[0-9+]*+[A-Za-z])[A-Za-z0-9+]{20,}+(?!/)"
           r"|(?<!\.)(?!//)(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])[A-Za-z0-9+/]{20,}+)={0,2})")

PARTS = (
    Part("assign", "secret", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
         True, group=2, least=6),
    Part("access", "access", "AKIA[A-Z0-9]{16,}", True),
    Part("hex", "secret", "[0-9a-f]{24,}", True),
    Part("login", "access",
         "(?i)" + _LOGIN + r"\x20*[:=]\x20*[\"']?[A-Za-z0-9@._+-]{3,}", False),
    Part("random", "secret", _RANDOM, False),
    Part("endpoint", "endpoint", r"(?i)\b(?:https?|ftp|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis)://[^\s\"'<>]+", False),
)


def _lengths(text: Column, rank: int, part: Part) -> Column:
    """Of every match: its number, the characters since the match before, its own length and whether it counts."""
    pattern = F.lit(part.pattern)
    between = F.transform(F.split(text, part.pattern, -1), F.length)
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    counts = (F.transform(F.regexp_extract_all(text, pattern, F.lit(part.group)), lambda g: F.length(g) >= part.least)
              if part.least else F.transform(matches, lambda _: F.lit(True)))
    rows = F.transform(F.arrays_zip(matches.alias("length"), counts.alias("counts"), between.alias("gap")),
                       lambda m, k: F.struct(F.lit(rank).alias("rank"), k.alias("number"), m["gap"].alias("gap"),
                                             m["length"].alias("length"), m["counts"].alias("counts")))
    none = F.array().cast("array<struct<rank:int,number:int,gap:int,length:int,counts:boolean>>")
    # What follows the last match has no length of its own.
    return F.when(text.rlike(part.pattern), F.filter(rows, lambda m: m["length"].isNotNull())).otherwise(none)


def linked_parts(docs: DataFrame, text_col: str, keep: Column, scope: int = SCOPE) -> DataFrame:
    """``(kept, spans)`` per input row: the column ``keep``, and the reported parts by start, then in the order of ``PARTS``.

    A span ``opens`` a stretch of reported text unless an earlier one reaches into it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), keep.alias("kept"),
                       F.concat(*[_lengths(text, k, part) for k, part in enumerate(PARTS)]).alias("parts"))
    # One row stands for the text itself and carries what is kept of it; its parts follow.
    header = F.array(F.lit(None).cast("struct<rank:int,number:int,gap:int,length:int,counts:boolean>"))
    parts = rows.select("row", "kept", F.posexplode(F.concat(header, "parts")).alias("place", "part")).select(
        "row", F.when(F.col("place") == 0, F.col("kept")).alias("kept"), "part.*")
    before = Window.partitionBy("row", "rank").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(before)
    placed = parts.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))

    def is_any(flags: list[bool]) -> Column:
        return F.coalesce(F.get(F.array(*map(F.lit, flags)), F.col("rank")), F.lit(False))

    nearby = Window.partitionBy("row").orderBy("start").rangeBetween(-scope, scope)
    linked = [F.max(F.col("counts") & is_any([part.role == role for part in PARTS])).over(nearby)
              for role in ("access", "secret")]
    reported = F.col("counts") & (is_any([part.strong for part in PARTS]) | (linked[0] & linked[1]))
    earlier = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.max(F.when(F.col("reported"), F.col("end"))).over(earlier), F.lit(0))
    span = F.when(F.col("reported"), F.struct("start", "rank", "end", "opens"))
    return (placed.withColumn("reported", reported).withColumn("opens", reach <= F.col("start")).groupBy("row")
            .agg(F.first("kept", ignorenulls=True).alias("kept"), F.sort_array(F.collect_list(span)).alias("spans"))
            .drop("row"))


def credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """``(id, spans)`` per input row; a span has ``kind``, ``start``, ``end`` and ``strong``."""
    names, strong = (F.array(*[F.lit(getattr(part, field)) for part in PARTS]) for field in ("kind", "strong"))
    found = linked_parts(docs, text_col, F.struct(F.col(id_col).alias("id")), scope)
    return found.select("kept.id", F.transform("spans", lambda s: F.struct(
        F.get(names, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.get(strong, s["rank"]).alias("strong"))).alias("spans"))


def _masked(text: Column, spans: Column) -> Column:
    """The text with every stretch of reported parts replaced by the mask, rewritten slice by slice."""
    def rewrite(piece: Column, k: Column) -> Column:
        first = k.cast("long") * _SLICE

        def plain(done: Column, length: Column) -> Column:
            return F.substring(piece, (done["upto"] - first + 1).cast("int"), length.cast("int"))

        def add(done: Column, s: Column) -> Column:
            mask = F.when(s["opens"] & (s["start"] >= first), F.lit(MASK)).otherwise("")
            between = plain(done, F.greatest(s["start"] - done["upto"], F.lit(0)))
            return F.struct(F.concat(done["text"], between, mask).alias("text"),
                            F.greatest(done["upto"], s["end"]).alias("upto"))

        own = F.filter(spans, lambda s: (s["end"] > first) & (s["start"] < first + _SLICE))
        return F.aggregate(own, F.struct(F.lit("").alias("text"), first.alias("upto")), add,
                           lambda done: F.concat(done["text"], plain(done, F.lit(_SLICE))))

    slices = F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % _SLICE), F.lit(0))
    return F.array_join(F.transform(slices, rewrite), "")


def redact_credentials(docs: DataFrame, text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """The same rows and columns, with every reported part of the text replaced by a mask.

    Texts in which no pattern matches pass unchanged and are not shuffled.
    """
    suspect = F.lit(False)
    for part in PARTS:
        suspect = suspect | F.coalesce(F.col(text_col).rlike(part.pattern), F.lit(False))
    found = linked_parts(docs.filter(suspect), text_col, F.struct(*[F.col(f"`{c}`") for c in docs.columns]), scope)
    return docs.filter(~suspect).unionByName(found.select(
        *[(_masked(F.col(f"kept.`{c}`"), F.col("spans")) if c == text_col else F.col(f"kept.`{c}`")).alias(c)
          for c in docs.columns]))
