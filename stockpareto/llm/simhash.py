"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint has 64 bits.  Documents are near duplicates when a chain of
fingerprints, each within a few bits of the next, joins them.

Distinct fingerprints meet in buckets: the 64 bits are cut into ``radius + 3``
blocks, so two fingerprints within the radius agree in three whole blocks at
least, and every choice of three blocks is a bucket key.  A bucket larger than
``CELL`` is dealt into cells that hold two of its parts each, so that every pair
of parts meets in one cell and no task holds a whole hot bucket.

Inside a task, fingerprints lie as bit planes: word ``w`` of plane ``b`` holds bit
``b`` of 64 fingerprints.  One fingerprint is compared with 64 others at once, by
adding up the differing planes in carry-save counters, and a block of 64 is
abandoned as soon as all of it lies beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpareto.llm.components import connected_components
from stockpareto.session import materialize

SEED = 42
CELL = 8192
#: Pairs of (fingerprint, block of 64) compared in one step; bounds a task's memory.
STEP = 1 << 15
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64 bits set in more than half of the hashes of a text's word shingles, repeats included.

    Words lie between ASCII white space; A-Z count as a-z.  A text of fewer
    words is one shingle; a null text or one without words gives 0.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle + 1, 1)
    cuts = zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in cuts), np.uint64, last)
    counts = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``(id, fp)`` per input row; ``fp`` is the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fp"])

    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return ids.mapInArrow(run, f"id {ids.schema['id'].dataType.simpleString()}, fp long")


def _bucket_keys(fp: Column, blocks: int) -> Column:
    """Every choice of three blocks of bits with the values there, as (choice, value) structs."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(1 << bit for k in chosen for bit in range(edges[k], edges[k + 1]))
             for chosen in combinations(range(blocks), 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(k).cast("short").alias("choice"), fp.bitwiseAND(F.lit(m).cast("long")).alias("value"))
                     for k, m in enumerate(signed)])


def _planes(fps: np.ndarray) -> np.ndarray:
    """Bit planes of fingerprints, 64 of them to a word; missing ones at the end are zero."""
    padded = np.zeros(-(-len(fps) // 64) * 64, np.uint64)
    padded[:len(fps)] = fps
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def _within(planes: np.ndarray, own: np.ndarray, word: np.ndarray, lanes: np.ndarray, radius: int) -> np.ndarray:
    """Of the ``lanes`` in block ``word``, those within the radius of the fingerprint ``own``, for every row."""
    out = np.zeros_like(lanes)
    at = np.arange(len(own))
    width = (radius + 1).bit_length()
    counters = [np.zeros(len(own), np.uint64) for _ in range(width)]
    for bit in range(64):
        carry = planes[bit][word] ^ (np.uint64(0) - ((own >> np.uint64(bit)) & np.uint64(1)))
        for counter in counters:
            carry, counter[:] = counter & carry, counter ^ carry
        lanes = lanes & ~carry  # the counter ran over
        if bit % 8 == 7:
            if bit >= radius:
                lanes = lanes & ~_above(counters, radius)
            left = np.flatnonzero(lanes)
            if len(left) < 0.7 * len(lanes) or bit == 63:
                at, own, word, lanes = at[left], own[left], word[left], lanes[left]
                counters = [c[left] for c in counters]
            if not len(at):
                return out
    out[at] = lanes
    return out


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose count, kept as binary digits from the lowest, is above the radius."""
    above, equal = np.zeros_like(counters[0]), np.full_like(counters[0], _ALL)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal = equal & counters[k]
        else:
            above, equal = above | (equal & counters[k]), equal & ~counters[k]
    return above


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index each index is joined to, after joining all pairs ``a``, ``b``."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def linked(fps: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """For fingerprints in runs of the given sizes: the first index in its run that each is joined to by near ones."""
    n, planes, root = len(fps), _planes(fps), np.arange(len(fps))
    end = np.repeat(np.cumsum(sizes), sizes)
    first = (np.arange(n) + 1) // 64  # only later members: each pair is looked at once
    blocks = np.maximum((end - 1) // 64 - first + 1, 0) * (np.arange(n) + 1 < end)
    upto = np.cumsum(blocks)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + STEP, "right")))
        count = blocks[at:to]
        own = np.repeat(np.arange(at, to), count)
        word = first[own] + np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
        low, high = np.maximum(own + 1 - 64 * word, 0), np.minimum(end[own] - 64 * word, 64)
        lanes = (_ALL << low.astype(np.uint64)) & (_ALL >> (64 - high).astype(np.uint64))
        near = _within(planes, fps[own], word, lanes, radius)
        hit = np.flatnonzero(near)
        for some in np.array_split(hit, len(hit) // 4096 + 1):
            row, lane = np.nonzero(np.unpackbits(near[some].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            root = _join(root, own[some][row], 64 * word[some][row] + lane)
        at = to
    return root


def _near_links(radius: int):
    """Reads rows sorted by cell and yields a link from each fingerprint to the first one it is joined to there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(table: pa.Table) -> pa.RecordBatch:
            cell = [table.column(k).to_numpy() for k in range(3)]
            fps = table.column(3).to_numpy().view(np.uint64)
            new = np.flatnonzero(np.concatenate(([True], np.any([c[1:] != c[:-1] for c in cell], axis=0))))
            root = linked(fps, np.diff(np.append(new, len(fps))), radius)
            moved = np.flatnonzero(root != np.arange(len(fps)))
            return pa.RecordBatch.from_arrays(
                [pa.array(fps[moved].view(np.int64)), pa.array(fps[root[moved]].view(np.int64))], names=["a", "b"])

        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            # The last cell may go on in the next batch.
            ends = np.any([c.to_numpy() != c[-1].as_py() for c in held.columns[:3]], axis=0)
            upto = int(np.flatnonzero(ends)[-1]) + 1 if ends.any() else 0
            if upto:
                yield links(held.slice(0, upto))
                held = held.slice(upto)
        if held is not None:
            yield links(held)

    return run


def near_links(distinct: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``(a, b)`` that join all of the distinct fingerprints ``fp`` within the radius, without listing all pairs."""
    keyed = distinct.select("fp", F.explode(_bucket_keys(F.col("fp"), radius + 3)).alias("key")).select("key.*", "fp")
    parts = F.ceil(F.col("n") / CELL).cast("int")
    shared = keyed.groupBy("choice", "value").agg(F.count("*").alias("n")).filter("n > 1")
    own = F.pmod(F.xxhash64("fp"), parts).cast("int")
    cells = (keyed.join(shared.hint("merge"), ["choice", "value"])
             .select("choice", "value", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
             .select("choice", "value", (F.least("own", "other") * F.lit(1 << 16) + F.greatest("own", "other"))
                     .cast("long").alias("cell"), "fp"))
    sorted_cells = cells.repartition("choice", "value", "cell").sortWithinPartitions("choice", "value", "cell")
    return sorted_cells.mapInArrow(_near_links(radius), "a long, b long").distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, radius: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(id, fp)`` per input row, ``(fp, group)`` per fingerprint, and ``(group, component)`` with the smallest id of each group.

    All of these grow with the documents, so joins with them are merge joins: a broadcast would pass through the driver.
    """
    marked = materialize(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = materialize(marked.groupBy("fp").agg(F.min("id").alias("least")), "fingerprint-groups")
    groups = connected_components(near_links(distinct.select("fp"), radius))
    named = (distinct.join(groups.hint("merge"), distinct["fp"] == groups["node"], "left")
             .select("fp", "least", F.coalesce("component", "fp").alias("group")))
    return marked, named.select("fp", "group"), named.groupBy("group").agg(F.min("least").alias("component"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    radius: int = 4) -> DataFrame:
    """``(id, fp, component)`` per input row: the component is the smallest id that near fingerprints lead to.

    Equal texts share a fingerprint, and texts without words share fingerprint
    0.  A row with a null id gets the component of its fingerprint and never
    names one, so a component known by null ids only is null.
    """
    marked, named, joined = _grouped(docs, id_col, text_col, shingle, radius)
    found = named.join(joined.hint("merge"), "group").select("fp", "component")
    return marked.join(found.hint("merge"), "fp").select("id", "fp", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                         radius: int = 4) -> DataFrame:
    """One row of every group of near duplicates, that of the smallest id, with its own columns only.

    Rows are told apart by their content, so different texts under one id are judged
    each on its own.  A row with a null id stays only if no copy of it has an id, and
    then one of them does.
    """
    name, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    content = F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind])
    key = F.struct(name.isNull().alias("unnamed"), name.alias("id"), F.xxhash64(text).alias("words"), content.alias("content"))
    _, _, kept = _grouped(docs.select(key.alias("key"), text.alias("text")), "key", "text", shingle, radius)
    rows = (docs.select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
            .join(kept.select(F.col("component").alias("key")).hint("merge"), "key", "left_semi"))
    same = Window.partitionBy("key").orderBy("key")
    return rows.withColumn("number", F.row_number().over(same)).filter("number = 1").select("row.*")
