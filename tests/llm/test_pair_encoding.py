"""Encoding and decoding through the pair index against the tokenizers library on whole texts."""

import os
import random
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from stockpareto.llm import pair_encoding
from stockpareto.llm.pair_encoding import decode_tokens, encode_texts

WORDS = Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"


def _texts():
    rng = random.Random(5)
    parts = ["the", "Reading", "ééx", "漢字漢字", "ß,", "don't", "WE'LL", "a=b", " ", "\n", "\t ", "　", "\x85", " ", "😀😀", "12345", "\x00",
             "▁", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>x", "J̌", "ΑΣ", "İ", "́", "ﬁ", "x" * 40, "\x1c", "...", "٣٤", "é", "Å"]
    made = [rng.choice(["", " "]).join(rng.choices(parts, k=rng.randrange(300))) for _ in range(150)]
    letters = ["".join(rng.choices("aabnisteo", k=rng.randrange(1, 60))) for _ in range(500)]
    return made + [" ".join(letters), None, "", " ", "\n", "  a", "a" * 9000, "ab" * 5000, "漢" * 3000, " " * 5000, "ab " * 5000]


def test_ids_and_texts_equal_the_library(spark, monkeypatch):
    tokenizer, texts = Tokenizer.from_file(str(WORDS)), _texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, tokens string")
    monkeypatch.setattr(pair_encoding, "BATCH", 50)
    rows = decode_tokens(encode_texts(docs, str(WORDS)), str(WORDS)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = tokenizer.encode(texts[row.id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.tokens, "<u4").tolist() == want, repr(texts[row.id])[:80]
        assert row.text == tokenizer.decode(want, skip_special_tokens=False)


def test_workers_forget_and_learn_again(monkeypatch):
    monkeypatch.setattr(pair_encoding, "REMEMBERED", 3)
    encoder = pair_encoding.PairEncoder(WORDS.read_text())
    texts = ["one two three four five", "five six", "one"]
    assert [encoder.encode([t])[0] for t in texts] == encoder.encode(texts)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (1, None), (1, None)], "doc_id long, text string")
    assert sorted((r.id or 0, len(r.tokens)) for r in encode_texts(docs, str(WORDS)).collect()) == [(0, 4), (1, 0), (1, 0)]
    assert decode_tokens(encode_texts(docs.limit(0), str(WORDS)), str(WORDS)).count() == 0
