"""Token counts and packed sequences against the tokenizers run on whole texts."""

import os
import random
import tempfile
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stockpareto.llm import packing, token_counts

FOLDER = Path(os.environ["TOKENIZER_DIR"])
PIECES, WORDS = FOLDER / "piece_bpe_32k.model", FOLDER / "word_bpe_49k.json"


def _texts():
    rng = random.Random(4)
    parts = ["the", "Reading", "ééx", "漢字漢字", "ß,", "don't", "a=b", " ", "\n", "\t ", "　", "\x85", "😀😀", "12345",
             "▁", "<s>", "<|endoftext|>", "J̌", "ΑΣ", "İ", "́", "ﬁ", "x" * 40, "\x1c", "...", " "]
    made = [rng.choice(["", " "]).join(rng.choices(parts, k=rng.randrange(400))) for _ in range(60)]
    return made + [None, "", " ", "\n", "  a", "a" * 9000, "漢" * 5000, " " * 5000, "ab " * 5000]


def test_counts_equal_the_whole_text_encoded_at_once(spark):
    model, texts = sentencepiece.SentencePieceProcessor(model_file=str(PIECES)), _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for chunk, overlap in ((1 << 15, 256), (50, 4), (700, 64)):
        got = {r.id: (r.n_bytes, r.n_tokens)
               for r in token_counts.token_counts(docs, str(PIECES), chunk=chunk, overlap=overlap).collect()}
        assert got == {k: (len((t or "").encode()), len(model.encode(t or ""))) for k, t in enumerate(texts)}


def test_overlaps_widen_until_neighbours_agree():
    proto = PIECES.read_bytes()
    text = "start " + "e" * 3000 + " end of the text " * 40
    assert token_counts.count_spliced(proto, text, 100, 2) == len(token_counts._model(proto).encode(text))


def test_pieces_are_powers_of_two_and_join_to_the_documents(spark):
    tokenizer, texts = Tokenizer.from_file(str(WORDS)), _texts()
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack_by_powers_of_two(docs, str(WORDS), end_id=1, longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for k, text in enumerate(texts):
        own = sorted((r for r in rows if r.id == k), key=lambda r: r.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(r.tokens for r in own), "<u4").tolist() == ids, repr(text)[:60]
        assert [r.length for r in own] == packing.binary_pieces(len(ids), 64)
        assert all(r.length == len(r.tokens) // 4 <= 64 and r.doc_tokens == len(ids) for r in own)
        assert all(r.length.bit_count() == 1 for r in own)


def test_special_strings_count_in_small_letters_only():
    tokenizer, encoder = Tokenizer.from_file(str(WORDS)), packing.WordEncoder(WORDS.read_text())
    texts = ["One <|ENDOFTEXT|> two", "a<|EndOfText|>B", "<|STARTOFTEXT|>", "<|endoftext|> Three"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("run", [lambda d: token_counts.token_counts(d, str(PIECES)),
                                 lambda d: packing.pack_by_powers_of_two(d, str(WORDS), 1)])
def test_repeated_rows_null_ids_and_empty_tables(spark, run):
    docs = spark.createDataFrame([(None, "a"), (1, None), (1, None)], "doc_id long, text string")
    assert sorted(r.id or 0 for r in run(docs).collect() if r.asDict().get("start", 0) == 0) == [0, 1, 1]
    assert run(docs.limit(0)).count() == 0


def test_buckets_hold_one_length_each(spark):
    path = tempfile.mkdtemp() + "/buckets"
    docs = spark.createDataFrame([(1, "one two three four five six"), (2, "one")], "doc_id long, text string")
    packing.write_buckets(packing.pack_by_powers_of_two(docs, str(WORDS), 1), path)
    back = spark.read.parquet(path)
    assert back.filter("length * 4 != octet_length(tokens)").count() == 0
    assert {f"length={r.length}" for r in back.collect()} == {p for p in os.listdir(path) if p.startswith("length=")}
