"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

An anchor is paired with its nearest vectors of the same label, its positives, and
each positive with the nearest vectors of other labels whose scores lie in a window
below its own: close enough to teach something, too far to be mislabelled copies.

Anchors are searched in groups against all vectors, which stream past in blocks.  A
block keeps one sorted list of its vectors per dimension.  An anchor reads the lists
from their high ends where its component is positive and from their low ends
elsewhere, all to the same depth, and every vector met is scored in full.  What has
not been met yet scores at most the threshold, the anchor's product with the
components reached.  The block is done when the threshold is strictly below the
last score that each window still needs, so ties by id are settled as well.

Components become integers, so scores are exact.  The vectors are dealt by hash, so no
task depends on how labels or directions are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpareto.session import materialize

#: Anchors searched together, which all vectors pass once.
GROUP = 4096
#: Shares of the vectors that a group of anchors meets in tasks of their own.
SLICES = 16
#: Greatest component kept, so that scores fit 64 bits; normalised vectors stay far below.
LARGEST = 1 << 24
_ANY = 1 << 62


class Block:
    """Vectors with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        # Doubles hold products and sums exactly up to 2^53, and multiply faster than integers.
        small = float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1] < 1 << 52
        self.vectors = vectors.astype(np.float64 if small else np.int64)
        self.lists = np.argsort(vectors, axis=0, kind="stable").T

    def reached(self, up: np.ndarray, start: int, end: int) -> np.ndarray:
        """Rows at depths ``start`` to ``end`` of all lists, one row of the result per dimension."""
        n = len(self.ids)
        return np.where(up[:, None], self.lists[:, n - end:n - start][:, ::-1], self.lists[:, start:end])


@dataclass
class Search:
    """The best ``count`` vectors with scores from ``low`` to ``high``."""

    low: int
    high: int
    count: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def floor(self) -> int:
        """Lower scores cannot count any more."""
        return int(self.scores[-1]) if len(self.scores) == self.count else self.low

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.floor()) & (scores <= self.high)
        if fits.any():
            scores, ids = np.concatenate((self.scores, scores[fits])), np.concatenate((self.ids, ids[fits]))
            best = np.lexsort((ids, -scores))[:self.count]
            self.scores, self.ids = scores[best], ids[best]


def search_block(block: Block, anchor_id: int, label: int, vector: np.ndarray, searches: list[Search], same_label: bool) -> None:
    """Brings an anchor's searches up to date with a block."""
    n, vector = len(block.ids), vector.astype(block.vectors.dtype)
    up, met, depth = vector > 0, np.zeros(n, bool), 0
    while depth < n:
        end = min(n, max(2 * depth, n // 64, 1))
        rows = block.reached(up, depth, end)
        fresh = np.zeros(n, bool)
        fresh[rows.ravel()] = True
        fresh &= ~met
        met |= fresh
        found = np.flatnonzero(fresh & ((block.labels == label) == same_label) & (block.ids != anchor_id))
        scores, ids = (block.vectors[found] @ vector).astype(np.int64), block.ids[found]
        for search in searches:
            search.offer(scores, ids)
        threshold = int((vector * block.vectors[rows[:, -1], np.arange(len(vector))]).sum())
        if all(threshold < search.floor() for search in searches):
            return
        depth = end


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one width; shorter ones end in zeros."""
    lengths, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), values.dtype)
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _search(width: int, count: int, same_label: bool):
    """Reads cells, each with its anchors before its vectors, and yields the best finds of a cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, anchors = None, []

        def finds() -> pa.RecordBatch:
            found = [(a, w, s) for a, _, _, searches in anchors for w, s in enumerate(searches)]
            sizes = [len(s.ids) for _, _, s in found]
            none = [np.zeros(0, np.int64)]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array([a for a, _, _ in found], np.int64), sizes)),
                 pa.array(np.repeat(np.array([w for _, w, _ in found], np.int32), sizes)),
                 pa.array(np.concatenate(none + [s.ids for _, _, s in found])),
                 pa.array(np.concatenate(none + [s.scores for _, _, s in found]))], names=["anchor", "place", "found", "score"])

        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch.column(0).to_numpy()
            edges = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                if cells[start] != cell:
                    if anchors:
                        yield finds()
                    cell, anchors = cells[start], []
                rows = batch.slice(start, end - start)
                n = int(np.count_nonzero(rows.column(1).to_numpy(zero_copy_only=False)))  # anchors come first
                ids, labels = rows.column(2).to_numpy(), rows.column(3).to_numpy()
                vectors = _matrix(rows.column(4), width)
                anchors += [(int(ids[k]), int(labels[k]), vectors[k], [Search(w["low"], w["high"], count) for w in rows.column(5)[k].as_py()])
                            for k in range(n)]
                if n < len(ids):
                    block = Block(ids[n:], labels[n:], vectors[n:])
                    for anchor_id, label, vector, searches in anchors:
                        search_block(block, anchor_id, label, vector, searches, same_label)
        if anchors:
            yield finds()

    return run


def _nearest(anchors: DataFrame, vectors: DataFrame, width: int, count: int, same_label: bool) -> DataFrame:
    """``(anchor, place, found, score, rank)``: the best vectors of each window in an anchor's array ``windows``."""
    groups = anchors.count() // GROUP + 1
    dealt = F.xxhash64("id")
    columns = ["id", "label", "v", "windows"]
    asked = anchors.select((F.pmod(dealt, F.lit(groups)) * SLICES).alias("first"), F.lit(True).alias("is_anchor"), *columns).select(
        F.explode(F.sequence("first", F.col("first") + SLICES - 1)).alias("cell"), "is_anchor", *columns)
    passing = vectors.withColumn("windows", F.lit(None).cast(anchors.schema["windows"].dataType)).select(
        F.explode(F.sequence(F.pmod(dealt, F.lit(SLICES)), F.lit((groups - 1) * SLICES) + F.pmod(dealt, F.lit(SLICES)), F.lit(SLICES).cast("long")))
        .alias("cell"), F.lit(False).alias("is_anchor"), *columns)
    cells = (asked.unionByName(passing).repartition(groups * SLICES, "cell")
             .sortWithinPartitions("cell", F.col("is_anchor").desc()))
    finds = cells.mapInArrow(_search(width, count, same_label), "anchor long, place int, found long, score long")
    order = Window.partitionBy("anchor", "place").orderBy(F.col("score").desc(), "found")
    return finds.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _hundredth(value: Column) -> Column:
    """A hundredth of a whole number, rounded down."""
    return ((value - F.pmod(value, F.lit(100))) / 100).cast("long")


def whole_vectors(table: DataFrame, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                  scale: int = 256) -> DataFrame:
    """``(id, label, v)`` with components times ``scale``, rounded down.

    Rows with a null id, label or vector, or a component that is null or not finite,
    are left out.  Of rows that share an id, the least by label and components stays.
    """
    name, label, vector = (F.col(f"`{c}`") for c in (id_col, label_col, vector_col))
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    rows = table.filter(name.isNotNull() & label.isNotNull() & vector.isNotNull() & ~broken)
    return (rows.groupBy(name.cast("long").alias("id")).agg(F.min(F.struct(label.cast("long").alias("label"), whole.alias("v"))).alias("row"))
            .select("id", "row.label", "row.v"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has whole-number columns ``id`` and ``label`` and an array ``v`` of whole
    numbers, one row per id (see ``whole_vectors``); ``is_anchor`` picks the anchors
    among them.  A score is an inner product, and ties go to the smaller id.  A negative
    scores from ``low`` to ``high`` percent of its positive.  Anchors without positives
    and positives without such negatives have no rows.
    """
    vectors = materialize(vectors.select("id", "label", "v"), "vectors")
    width = max(vectors.agg(F.max(F.size("v"))).first()[0] or 0, 1)
    anchors = vectors.filter(is_anchor)
    everything = F.array(F.struct(F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high")))
    near = materialize(_nearest(anchors.withColumn("windows", everything), vectors, width, positives, True), "positives")
    window = F.struct((-_hundredth(F.col("score") * -low)).alias("low"), _hundredth(F.col("score") * high).alias("high"))
    windows = near.groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", window.alias("w")))).alias("w")).select(
        "id", F.col("w.w").alias("windows"))
    far = _nearest(anchors.join(windows, "id"), vectors, width, negatives, False)
    known = near.select(F.col("anchor"), (F.col("rank") - 1).alias("place"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(known, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
