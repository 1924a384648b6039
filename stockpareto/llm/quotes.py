"""Conversations rebuilt from messages that quote each other.

Replies repeat what they answer, marked with ``>``, once for every level.  Each
message is parsed into passages with their quote level.  The normalised text of a
passage is hashed, and a quoted passage is joined to the message that first said
it unquoted.  A message replies to the one from which most of its shallowest
known quotes come.  Following the replies upwards gives every message its
conversation, named by the first message, and its depth there.

Hashes are grouped before the join, so a sentence said in very many messages is
one row there, and chains of replies are followed by doubling steps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpareto.session import materialize

_MARKS = re.compile(r"(?:[ \t]*>)+")
_WORD = re.compile(r"\w+")
_ATTRIBUTION = re.compile(r"[^\n]*\b(?:wrote|schrieb|a écrit|escribió)\s*:\s*")


def parse_quotes(text: str | None) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text, and its passages as (quote level, words of the passage).

    A passage is a run of lines of one level without a blank line.  The line that
    names the author of a quote goes with the quote.
    """
    own, passages, level = [], [], None
    for line in (text or "").split("\n"):
        marks = _MARKS.match(line)
        depth = marks[0].count(">") if marks else 0
        content = line[marks.end():] if marks else line
        if depth and own and _ATTRIBUTION.fullmatch(own[-1]):
            own.pop()
            passages.pop()
            level = None
        if not depth:
            own.append(line)
        if not content.strip():
            level = None
            continue
        if depth != level or (not depth and _ATTRIBUTION.fullmatch(line)):
            passages.append((depth, []))
        level = depth
        passages[-1][1].extend(_WORD.findall(content.lower()))
    return "\n".join(own).strip(), [(depth, " ".join(words)) for depth, words in passages if words]


def _parsed(messages: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passage = pa.struct([("level", pa.int32()), ("hash", pa.binary()), ("words", pa.int64())])
        for batch in batches:
            texts, found = [], []
            for text in batch.column(2):
                own, passages = parse_quotes(text.as_py())
                texts.append(own)
                found.append([{"level": depth, "hash": _digest(words), "words": words.count(" ") + 1} for depth, words in passages])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(found, pa.list_(passage))], names=["id", "time", "text", "passages"])

    id_type, time_type = (messages.schema[c].dataType.simpleString() for c in ("id", "time"))
    return materialize(messages.mapInArrow(run, f"id {id_type}, time {time_type}, text string, "
                                                "passages array<struct<level:int,hash:binary,words:long>>"), "messages")


def _digest(words: str) -> bytes:
    import xxhash

    return xxhash.xxh128_digest(words.encode())


def _parents(parsed: DataFrame) -> DataFrame:
    """``(id, parent)`` of every message with an id; the parent is null for one that replies to no known message."""
    known = parsed.filter("id IS NOT NULL AND time IS NOT NULL")
    # One time per id, so that replies lead backwards in time and never in a circle.
    times = known.groupBy("id").agg(F.min("time").alias("time"))
    said = known.select("id", F.explode("passages").alias("p")).select("id", "p.*").join(times, "id")
    first = said.filter("level = 0").groupBy("hash").agg(F.min(F.struct("time", "id")).alias("origin"))
    votes = (said.filter("level > 0").join(first, "hash").filter(F.col("origin") < F.struct("time", "id"))
             .groupBy("id", "level", "origin").agg(F.sum("words").alias("words")))
    best = votes.groupBy("id").agg(F.max(F.struct((-F.col("level")).alias("near"), "words", "origin")).alias("best"))
    return (parsed.filter("id IS NOT NULL").select("id").distinct().join(best, "id", "left")
            .select("id", F.col("best.origin.id").alias("parent")))


def _places(parents: DataFrame) -> DataFrame:
    """``(id, top, depth)``: the message at the head of each chain of replies, and the steps to it.

    Every round doubles the steps of the messages that have not reached the head of
    their chain, and leaves the others alone.
    """
    start = parents.select("id", F.coalesce("parent", "id").alias("top"), F.col("parent").isNotNull().cast("long").alias("depth"))
    done, climbing = [start.filter("depth = 0")], start.filter("depth > 0")
    while not climbing.isEmpty():
        above = reduce(DataFrame.unionByName, done[1:], climbing).select(
            F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        step = materialize(climbing.join(above, "top", "left").select(
            "id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("climbs")), "replies")
        done.append(step.filter(~F.col("climbs")).drop("climbs"))
        climbing = step.filter("climbs").drop("climbs")
    return reduce(DataFrame.unionByName, done)


def rebuild_conversations(messages: DataFrame, id_col: str = "message_id", time_col: str = "sent_at",
                          text_col: str = "text") -> DataFrame:
    """One row per message without its quotes, every conversation in order of time.

    Columns: ``conversation_id`` (the id of its first message), ``id``, ``parent``, ``depth``,
    ``time`` and ``text``.  A reply is later than what it quotes; messages of one time
    are ordered by id.  A message without a time quotes nobody and is quoted by
    nobody, and one without an id is in no conversation.  Rows that repeat an id are
    one message to the others, sent at the earliest of their times, and a row each in
    the result.
    """
    parsed = _parsed(messages.select(F.col(id_col).alias("id"), F.col(time_col).alias("time"), F.col(text_col).alias("text")))
    parents = materialize(_parents(parsed), "parents")
    return (parsed.join(parents.join(_places(parents), "id"), "id", "left")
            .select(F.col("top").alias("conversation_id"), "id", "parent", "depth", "time", "text")
            .orderBy("conversation_id", "time", "id"))
