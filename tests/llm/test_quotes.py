"""Conversations rebuilt from replies.  All messages are made up for the test."""

import random

from stockpareto.llm.quotes import parse_quotes, rebuild_conversations

SCHEMA = "message_id long, sent_at long, text string, parent string"


def test_levels_passages_and_own_text():
    text = "Yes.\n\nAnn wrote:\n> > Is it\n>> open?\n> No,\n>\n> closed.\nAnd why?\n  \nBye"
    assert parse_quotes(text) == ("Yes.\n\nAnd why?\n  \nBye", [
        (0, "yes"), (2, "is it open"), (1, "no"), (1, "closed"), (0, "and why"), (0, "bye")])
    assert parse_quotes(None) == parse_quotes("") == ("", [])
    assert parse_quotes(">>> \n>") == ("", [])


def _replies(rng, n, chain):
    """Messages of random threads; each reply quotes its parent in full, one level deeper."""
    own, text, parent, depth, top = {}, {}, {}, {}, {}
    for k in range(n):
        own[k] = " ".join(f"w{rng.randrange(10**6)}" for _ in range(12))
        parent[k] = None if k == 0 or (not chain and rng.random() < 0.2) else k - 1 if chain else rng.randrange(k)
        above = parent[k]
        depth[k], top[k] = (0, k) if above is None else (depth[above] + 1, top[above])
        quoted = "" if above is None else "".join(f"> {line}\n" for line in text[above].split("\n")[-3:])
        text[k] = quoted + own[k]
    return own, text, parent, depth, top


def test_threads_come_back_whole(spark):
    for seed, chain in ((1, False), (2, True)):
        own, text, parent, depth, top = _replies(random.Random(seed), 70, chain)
        messages = spark.createDataFrame([(k, k // 3, text[k], "x") for k in own], SCHEMA)
        rows = rebuild_conversations(messages).collect()
        assert [(r.conversation_id, r.time, r.id) for r in rows] == sorted((top[k], k // 3, k) for k in own)
        for r in rows:
            assert (r.parent, r.depth, r.text) == (parent[r.id], depth[r.id], own[r.id])


def test_the_first_speaker_of_a_common_phrase_is_quoted(spark):
    rows = [(k, k, "thank you very much", "") for k in range(1, 40)] + [(50, 50, "> Thank you\n> very much!\nWelcome", "")]
    got = {r.id: (r.parent, r.conversation_id) for r in rebuild_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {k: (None, k) for k in range(1, 40)} | {50: (1, 1)}


def test_a_reply_between_two_messages_of_one_id_ends(spark):
    rows = [(1, 1, "first words", ""), (2, 5, "> first words\nsecond words", ""), (1, 10, "> second words\nmore", "")]
    got = sorted((r.id, r.time, r.conversation_id, r.parent) for r in rebuild_conversations(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(1, 1, 1, None), (1, 10, 1, None), (2, 5, 1, 1)]


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, 1, "hello there", ""), (1, 1, "hello there", ""), (2, None, "> hello there", ""), (3, 3, None, ""),
            (None, 4, "> hello there", ""), (5, 5, "> hello there\n" + "long " * 20000, ""), (6, 0, "> hello there", "")]
    messages = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.id or 0, r.conversation_id or 0, r.parent or 0) for r in rebuild_conversations(messages).collect())
    assert got == [(0, 0, 0), (1, 1, 0), (1, 1, 0), (2, 2, 0), (3, 3, 0), (5, 1, 1), (6, 6, 0)]
    assert rebuild_conversations(messages.limit(0)).count() == 0
