"""Exact and near occurrences of test passages in a corpus, by a positional inverted index.

The corpus is indexed in blocks of documents.  A block stores, for every term,
the places where it stands (its postings).  To find a window of consecutive
test words, a block's postings of the window's rarest term give the candidate
places, and the postings of its other terms, each moved back by the term's place
in the window, are intersected with them from the rarest to the most common.

The index is stored once and searched for the test items in bounded sets, so
neither side has to fit into one task.  Terms are kept as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpareto.session import materialize

#: Words of a block of documents; a longer document is a block of its own.
BLOCK_WORDS = 1 << 19
#: Places left free between two documents of a block, so that no window reaches across.
GAP = 64
#: Text bytes of the test items searched for in one pass.
QUERY_BYTES = 16 << 20

_SEPARATORS = bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80))
_FOLD = bytes(c + 32 if 0x41 <= c <= 0x5A else 32 if c in _SEPARATORS else c for c in range(256))


def terms(text: str | None) -> np.ndarray:
    """Hashes of a text's words: runs of a-z, A-Z (as a-z), 0-9 and characters beyond ASCII."""
    import xxhash

    words = (text or "").encode().translate(_FOLD).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _index_row(ids: list, found: list[np.ndarray]) -> dict[str, object]:
    """A block's documents and postings; places are stored as steps from one to the next."""
    lengths = np.array([len(x) for x in found], np.int64)
    places = np.arange(lengths.sum()) + np.repeat(np.arange(len(found)) * GAP, lengths)
    words = np.concatenate(found)
    order = np.argsort(words, kind="stable")
    words, places = words[order], places[order].astype("<u4")
    new = np.flatnonzero(np.concatenate((words[:1] == words[:1], words[1:] != words[:-1])))
    return {"ids": ids, "lengths": lengths.tolist(), "terms": words[new].tobytes(),
            "counts": np.diff(np.append(new, len(words))).astype("<u4").tobytes(),
            "steps": np.diff(places, prepend=places[:1] * 0).tobytes()}


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored index: one row per block of documents, every input row being a document of its own."""
    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = ids.schema["id"].dataType.simpleString()
    names = ["ids", "lengths", "terms", "counts", "steps"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            made = _index_row(held, found)
            types = [pa.list_(id_arrow), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([made[n]], t) for n, t in zip(names, types, strict=True)], names=names)

        held, found, size, id_arrow = [], [], 0, None
        for batch in batches:
            id_arrow = batch.column(0).type
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                held.append(key.as_py())
                found.append(terms(text.as_py()))
                size += len(found[-1])
                if size >= BLOCK_WORDS:
                    yield row()
                    held, found, size = [], [], 0
        if held:
            yield row()

    blocks = ids.mapInArrow(run, f"ids array<{id_type}>, lengths array<long>, terms binary, counts binary, steps binary")
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()), "positional-index")


class Windows:
    """All windows of a set of test items; an item of fewer words than a window is one window."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        found = [(name, terms(text)) for name, text in items]
        found = [(name, words) for name, words in found if len(words)]
        self.names = [name for name, _ in found]
        self.words = np.concatenate([words for _, words in found]) if found else np.zeros(0, np.uint64)
        lengths = np.array([len(words) for _, words in found], np.int64)
        count = np.maximum(lengths - size + 1, 1)
        first = np.cumsum(lengths) - lengths
        self.item = np.repeat(np.arange(len(found)), count)
        self.start = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        self.length = np.repeat(np.minimum(lengths, size), count)


def _meet(candidates: np.ndarray, places: np.ndarray, slack: int) -> np.ndarray:
    """Candidates that have one of the ordered places within ``slack``."""
    at = np.searchsorted(places, candidates - slack)
    return candidates[(at < len(places)) & (places[np.minimum(at, len(places) - 1)] <= candidates + slack)]


def find(windows: Windows, index_terms: np.ndarray, counts: np.ndarray, places: np.ndarray,
         slack: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each window found in a block: its number, the places where it starts, and places of its rarest term in near matches."""
    if not len(index_terms) or not len(windows.words):
        return
    at = np.minimum(np.searchsorted(index_terms, windows.words), len(index_terms) - 1)
    rows = np.where(index_terms[at] == windows.words, counts[at], 0)
    ends = np.cumsum(counts)
    missing = np.concatenate(([0], np.cumsum(rows == 0)))
    for w in np.flatnonzero(missing[windows.start + windows.length] == missing[windows.start]).tolist():
        a, n = int(windows.start[w]), int(windows.length[w])
        order = np.argsort(rows[a:a + n], kind="stable").tolist()
        own = [places[ends[t] - counts[t]:ends[t]] - k for k, t in enumerate(at[a:a + n].tolist())]
        near = own[order[0]]
        for k in order[1:]:
            if not len(near):
                break
            near = _meet(near, own[k], slack)
        if len(near):
            exact = reduce(lambda c, k: _meet(c, own[k], 0) if len(c) else c, order[1:], near)
            yield w, exact, near + order[0]


def _merged(doc: np.ndarray, item: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping or touching windows of one item in one document as one passage."""
    order = np.lexsort((start, item, doc))
    doc, item, start, end = doc[order], item[order], start[order], (start + length)[order]
    # One item's windows have one length, so ends rise with starts.
    new = np.concatenate((doc[:1] == doc[:1], (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1 if len(first) else first
    return doc[first], item[first], start[first], end[last] - start[first]


def _search(windows: Windows, slack: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, lengths, *stored, block = (batch.column(k)[row] for k in range(6))
                index_terms = np.frombuffer(stored[0].as_py(), np.uint64)
                counts = np.frombuffer(stored[1].as_py(), "<u4").astype(np.int64)
                places = np.cumsum(np.frombuffer(stored[2].as_py(), "<u4"), dtype=np.uint32).astype(np.int64)
                lengths = np.array(lengths.as_py(), np.int64)
                first = np.cumsum(lengths) - lengths + GAP * np.arange(len(lengths))
                none = np.zeros(0, np.int64)
                exact, near = [(none, none, none, none)], [(none, none)]
                for w, starts, rare in find(windows, index_terms, counts, places, slack):
                    doc = np.searchsorted(first, starts, "right") - 1
                    exact.append((doc, np.full(len(doc), windows.item[w]), starts - first[doc],
                                  np.full(len(doc), windows.length[w])))
                    doc = np.searchsorted(first, rare, "right") - 1
                    near.append((doc, np.full(len(doc), windows.item[w])))
                phrases = [[] for _ in lengths]
                for d, i, s, n in zip(*(x.tolist() for x in _merged(*map(np.concatenate, zip(*exact, strict=True)))), strict=True):
                    phrases[d].append({"item": windows.names[i], "start": s, "length": n})
                close = [[] for _ in lengths]
                for d, i in np.unique(np.stack([np.concatenate(x) for x in zip(*near, strict=True)], axis=1), axis=0).tolist():
                    close[d].append(windows.names[i])
                phrase = pa.struct([("item", pa.string()), ("start", pa.int64()), ("length", pa.int64())])
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()] * n, pa.int64()), pa.array(range(n), pa.int64()), ids.values,
                     pa.array(lengths, pa.int64()), pa.array(phrases, pa.list_(phrase)), pa.array(close, pa.list_(pa.string()))],
                    names=["block", "place", "id", "n_words", "phrases", "near_items"])

    return run


def find_passages(index: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text",
                  window: int = 10, slack: int = 2) -> DataFrame:
    """What every indexed document has of the test items.

    Columns: ``id``; ``n_words``; ``phrases``, the passages (item, start, length in
    words) where windows of ``window`` consecutive item words occur exactly;
    ``near_items``, the items of which all words of a window lie within ``slack``
    words of their places.  Items without words match nothing; an item with a null
    name is found and has a null ``item``.
    """
    named = items.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).filter("text IS NOT NULL")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = total // QUERY_BYTES + 1
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    found = []
    for k in range(sets):
        rows = named.filter(F.pmod(F.xxhash64("item", "text"), F.lit(sets)) == k).collect()
        found.append(index.select("ids", "lengths", "terms", "counts", "steps", "block").mapInArrow(
            _search(Windows([(r.item, r.text) for r in rows], window), slack),
            f"block long, place long, id {id_type}, n_words long, "
            "phrases array<struct<item:string,start:long,length:long>>, near_items array<string>"))
    return (reduce(DataFrame.unionByName, found).groupBy("block", "place")
            .agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"),
                 F.flatten(F.collect_list("phrases")).alias("phrases"),
                 F.array_distinct(F.flatten(F.collect_list("near_items"))).alias("near_items"))
            .drop("block", "place"))


def covered_words(phrases: Column) -> Column:
    """Words of a document that lie in any of its passages."""
    spans = F.array_sort(F.transform(phrases, lambda p: F.struct(p["start"].alias("a"), (p["start"] + p["length"]).alias("b"))))
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, F.struct(zero.alias("total"), zero.alias("upto")), lambda s, x: F.struct(
        (s["total"] + F.greatest(zero, x["b"] - F.greatest(x["a"], s["upto"]))).alias("total"),
        F.greatest(s["upto"], x["b"]).alias("upto")), lambda s: s["total"])


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text") -> DataFrame:
    """The rows whose texts share no window of words with a test item, with their own columns only.

    Texts are told apart by a 64-bit hash, so ids may be null or repeated.
    """
    key = F.xxhash64(F.col(text_col))
    found = find_passages(build_index(docs.select(key.alias("key"), F.col(text_col).alias("text")), "key"), items, window=window)
    # Stored, so that its size is known and a short list is sent to the texts, not the texts to the list.
    shared = materialize(found.filter(F.size("phrases") > 0).select(F.col("id").alias("key")).distinct(), "contaminated")
    rows = docs.select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(shared, "key", "left_anti").select("row.*")
