"""Exact token counts under a SentencePiece model, for texts of any length.

A huge text is never encoded in one piece.  It is cut into overlapping chunks,
each encoded with the offsets of its tokens, and two neighbours are spliced at a
place in their overlap where both start a token and where no tokenization can
reach across: the vocabulary has no piece that holds the character before and
the one after side by side, so no merge ever joins them.  If an overlap has no
such place it is widened, in the end to the whole of the earlier chunk.

A null text counts as empty.  Every input row gives one row; other columns are
ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts handed to the tokenizer at once.
BATCH = 128


@lru_cache(maxsize=2)
def _model(proto: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=proto)


@lru_cache(maxsize=2)
def _joined_pairs(proto: bytes) -> frozenset[str]:
    """Every two characters that stand side by side in a piece of the vocabulary."""
    model = _model(proto)
    pieces = (model.id_to_piece(k) for k in range(model.get_piece_size())
              if not (model.is_control(k) or model.is_byte(k) or model.is_unknown(k)))
    return frozenset(piece[k:k + 2] for piece in pieces for k in range(len(piece) - 1))


def count_spliced(proto: bytes, text: str, chunk: int, overlap: int) -> int:
    """Tokens of a text, encoded ``chunk`` characters at a time."""
    model, joined, spaced = _model(proto), _joined_pairs(proto), text.replace(" ", "▁")
    if model.normalize(text) != "▁" + spaced:
        return len(model.encode(text))  # characters that the model rewrites have no fixed places

    def begins(start: int, end: int) -> np.ndarray:
        pairs = model.encode(text[start:end], return_type="offset_mapping")["offsets"]
        return start + np.fromiter((a for a, _ in pairs), np.int64, len(pairs))

    total, start, end = 0, 0, min(chunk, len(text))
    left = begins(0, end)
    while end < len(text):
        width, upto, cut = overlap, min(end + chunk, len(text)), None
        while cut is None:
            # A chunk opens one character before the last cut: its own start may look like the start of a text.
            first = max(end - width, start - 1, 0)
            right = begins(first, upto)
            shared = np.intersect1d(left, right)
            shared = shared[(shared > max(first, start)) & (shared < end)]
            cut = next((int(k) for k in shared[::-1] if spaced[k - 1:k + 1] not in joined), None)
            if first <= max(start - 1, 0):
                break
            width *= 2
        if cut is not None:
            total += int(np.count_nonzero(left < cut))
            start = cut
        left, end = right[right >= start], upto
    return total + len(left)


def token_counts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = 1 << 15, overlap: int = 256) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` per input row: UTF-8 bytes, and tokens without begin or end marks.

    ``model_file`` is read here and sent to the tasks.  Texts of more than
    ``chunk`` characters are encoded in chunks overlapping by ``overlap``.
    """
    proto = Path(model_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                rows = batch.slice(at, BATCH)
                texts = [text or "" for text in rows.column(1).to_pylist()]
                short = iter(_model(proto).encode([t for t in texts if len(t) <= chunk], num_threads=1))
                counts = [len(next(short)) if len(t) <= chunk else count_spliced(proto, t, chunk, overlap)
                          for t in texts]
                sizes = [len(t.encode()) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                    names=["id", "n_bytes", "n_tokens"])

    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return ids.mapInArrow(run, f"id {ids.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
