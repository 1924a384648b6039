"""Training sequences without padding and without two documents in one sequence.

A document's token ids are cut into pieces whose lengths are powers of two, the
longest first, as in the binary form of their number.  Every piece is a sequence
of its own, so attention never crosses documents, and sequences of one length
form a bucket that batches are drawn from: no batch needs padding.

A null text counts as empty and still gives its end mark.  Rows with a repeated
or null id are packed one by one.  Other input columns are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 800_000
BATCH = 512
#: Words encoded in one call.
LINE = 128


class WordEncoder:
    """Token ids of texts by a tokenizer that ignores case and never looks across white space, word by word.

    Words repeat, so the ids of those seen are kept, as little-endian unsigned
    32-bit numbers.  New words of letters only are encoded many to a line, which
    costs less than one by one; the line's ids are told apart by the tokens that
    end a word.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        suffix = json.loads(definition)["model"]["end_of_word_suffix"]
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[k for token, k in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in found]

    def _learn(self, words: list[str]) -> None:
        single = [word for word in words if not word.isalpha()]
        plain = [word for word in words if word.isalpha()]
        lines = [plain[k:k + LINE] for k in range(0, len(plain), LINE)]
        for line, ids in zip(lines, self._ids([" ".join(line) for line in lines]), strict=True):
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) != len(line):  # a word of several parts
                single += line
                continue
            data, at = ids.tobytes(), [0, *(4 * cuts).tolist()]
            self.known.update((word.encode(), data[a:b]) for word, a, b in zip(line, at, at[1:], strict=False))
        self.known.update((word.encode(), ids.tobytes()) for word, ids in zip(single, self._ids(single), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = []
        for text in texts:
            data = text.encode()
            # A combining accent (U+0300 to U+036F) may join with a capital and not with its small letter,
            # and special strings such as <|endoftext|> count in small letters only.
            split.append((data if b"\xcc" in data or b"\xcd" in data or b"<|" in data else data.lower()).split())
        self._learn([word.decode() for word in set().union(*split).difference(self.known)])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def binary_pieces(n: int, longest: int) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``n``, in falling order."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_by_powers_of_two(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                          text_col: str = "text", longest: int = 2048) -> DataFrame:
    """One row per piece, each a whole sequence.

    Columns: ``id``; ``start`` and ``length`` among the document's ids, of which
    there are ``doc_tokens`` with the end mark; ``sequence_id``; and ``tokens``,
    the ids as little-endian unsigned 32-bit numbers.  ``tokenizer_file`` is read
    here and sent to the tasks.  ``longest`` is a power of two.
    """
    definition, end = Path(tokenizer_file).read_text(), np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                rows = batch.slice(at, BATCH)
                encoded = _encoder(definition).encode([text or "" for text in rows.column(1).to_pylist()])
                owner, start, length, total, tokens = [], [], [], [], []
                for k, ids in enumerate(encoded):
                    ids += end
                    n, done = len(ids) // 4, 0
                    for size in binary_pieces(n, longest):
                        owner.append(k)
                        start.append(done)
                        length.append(size)
                        total.append(n)
                        tokens.append(ids[4 * done:4 * (done + size)])
                        done += size
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(owner, pa.int64())), *[pa.array(x, pa.int64()) for x in (start, length, total)],
                     pa.array(tokens, pa.binary())], names=["id", "start", "length", "doc_tokens", "tokens"])

    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = ids.mapInArrow(run, f"id {ids.schema['id'].dataType.simpleString()}, start long, length long, "
                                 "doc_tokens long, tokens binary")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Writes sequences to one folder per length, ``path/length=<n>``, from which a loader draws even batches."""
    pieces.write.partitionBy("length").parquet(path)
