"""Hard negatives for contrastive training: vectors of other labels that score nearly as well.

Anchors are compared with all vectors, in tasks that hold a share of the vectors and read the
anchors one block at a time.  In a block, a minimum spanning tree joins anchors to near ones.  A
vector's score at an anchor differs from that at the tree's parent by at most the length of the
edge times the vector's norm, so the parent's score bounds the child's, and only vectors whose
bounds overlap a window of wanted scores are scored again.  Scores are exact integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadro.llm.tables import saved

#: Bytes of vectors that a task holds at most, and rows that it should have at least.
HELD_BYTES = 256 << 20
LEAST_ROWS = 4096
#: Anchors in a block, and vectors scored at once.
BLOCK, SLICE = 512, 8192
#: Sums of products below this are exact as floating-point numbers.
EXACT = 2.0**53
FAR = 1 << 62


def spanning_tree(points: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Prim's minimum spanning tree: points with parents first, each one's parent (-1: none) and
    the length of the edge between them."""
    squares = (points * points).sum(axis=1)
    parent, edge, left = np.full(len(points), -1), np.full(len(points), np.inf), np.ones(len(points), bool)
    order, at = [], 0
    while len(order) < len(points):
        order.append(at)
        left[at] = False
        gaps = np.sqrt(np.maximum(squares + squares[at] - 2 * (points @ points[at]), 0))
        closer = left & (gaps < edge)
        edge[closer], parent[closer] = gaps[closer], at
        at = int(np.argmin(np.where(left, edge, np.inf)))
    return order, parent, edge


class _Slice:
    """Some vectors with their ids and labels."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.longest = self.norms.max()

    def scores(self, at: np.ndarray | slice, anchor: np.ndarray, norm: float) -> np.ndarray:
        if norm * self.longest < EXACT:
            return (self.vectors[at] @ anchor).astype(np.int64)
        return self.vectors[at].astype(np.int64) @ anchor.astype(np.int64)


class _Wanted:
    """The best ``keep`` scores in a window: higher ones first, then smaller ids."""

    def __init__(self, key: int | None, low: int, high: int, keep: int):
        self.key, self.low, self.high, self.keep = key, low, high, keep
        self.ids = self.scores = np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        inside = (scores >= self.low) & (scores <= self.high)
        ids, scores = np.append(self.ids, ids[inside]), np.append(self.scores, scores[inside])
        best = np.lexsort((ids, -scores))[: self.keep]
        self.ids, self.scores = ids[best], scores[best]
        if len(best) == self.keep:
            self.low = max(self.low, int(self.scores[-1]))


def search_block(slices: list[_Slice], block: _Slice, wanted: list[list[_Wanted]], same_label: bool) -> None:
    """Add to each anchor's windows what the slices have for them."""
    order, parent, edge = spanning_tree(block.vectors)
    for part in slices:
        low, high = np.empty((2, len(order), len(part.ids)))
        for i in order:
            if parent[i] < 0:
                low[i] = high[i] = part.scores(slice(None), block.vectors[i], block.norms[i])
            else:
                # Room for rounding in the bounds; the scores themselves are exact.
                reach = edge[i] * part.norms * (1 + 1e-9) + 1
                low[i], high[i] = low[parent[i]] - reach, high[parent[i]] + reach
            if not wanted[i]:
                continue
            fits = ((part.labels == block.labels[i]) == same_label) & (part.ids != block.ids[i])
            fits &= (high[i] >= min(w.low for w in wanted[i])) & (low[i] <= max(w.high for w in wanted[i]))
            at = np.flatnonzero(fits)
            exact = part.scores(at, block.vectors[i], block.norms[i])
            low[i, at] = high[i, at] = exact
            for w in wanted[i]:
                w.add(part.ids[at], exact)


def _slices(batch: pa.RecordBatch, size: int) -> Iterator[tuple[_Slice, pa.RecordBatch]]:
    for i in range(0, len(batch), size):
        piece = batch.slice(i, size)
        vectors = piece.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield _Slice(piece.column("vec_id").to_numpy(), piece.column("label").to_numpy(), vectors.reshape(len(piece), -1)), piece


def _best(vectors: DataFrame, anchors: DataFrame, parts: int, same_label: bool, keep: int) -> DataFrame:
    """anchor_id, key, high, vec_id, score and rank of the best scores in each window of ``anchors``
    (vec_id, label, vector, windows), over all ``vectors``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = [], None
        for batch in batches:
            kinds = batch.column("part").to_numpy() * 2 + batch.column("is_anchor").to_numpy(zero_copy_only=False)
            borders = [0, *(np.flatnonzero(np.diff(kinds)) + 1), len(batch)]
            for a, b in zip(borders[:-1], borders[1:], strict=True):
                if part != kinds[a] // 2:
                    held, part = [], kinds[a] // 2
                if kinds[a] % 2 == 0:
                    held += [s for s, _ in _slices(batch.slice(a, b - a), SLICE)]
                    continue
                for block, piece in _slices(batch.slice(a, b - a), BLOCK):
                    wanted = [[_Wanted(w["key"], w["low"], w["high"], keep) for w in windows] for windows in piece.column("windows").to_pylist()]
                    search_block(held, block, wanted, same_label)
                    found = [(i, w.key, w.high, x, s) for i, windows in zip(block.ids.tolist(), wanted, strict=True) for w in windows for x, s in zip(w.ids.tolist(), w.scores.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array([row[c] for row in found], pa.int64()) for c in range(5)], ["anchor_id", "key", "high", "vec_id", "score"])

    no_windows = F.lit(None).cast(anchors.schema["windows"].dataType)
    rows = vectors.withColumns({"windows": no_windows, "part": F.pmod(F.xxhash64("vec_id"), F.lit(parts)), "is_anchor": F.lit(False)})
    copies = anchors.withColumns({"part": F.expr(f"explode(sequence(0L, {parts - 1}L))"), "is_anchor": F.lit(True)})
    both = rows.unionByName(copies).repartition(parts, "part").sortWithinPartitions("part", "is_anchor", "label", "vec_id")
    found = both.mapInArrow(run, "anchor_id bigint, key bigint, high bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


def _prepared(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and the vector as whole numbers, for the rows that take part."""
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = rows.where("vec_id is not null and label is not null and vector is not null").where(finite)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(F.lit(float(scale)) * x).cast("double")))
    # Longer vectors could have scores beyond a long integer.
    rows = rows.where(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < float(FAR))
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return one.select("vec_id", "row.label", "row.vector")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For each anchor's ``positives`` best rows of its label, the ``negatives`` best rows of other labels
    that score at most as high as the positive, and at least ``least_percent`` of it.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id.  A score is the
    inner product of two vectors after each component x became floor(scale * x); equal scores go by vec_id.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score; a positive
    without negatives has no row.  Rows with a null id, label, vector or component, a component that is not
    finite, or a squared length of 2^62 or more after scaling take no part.  Of rows that repeat a vec_id
    one counts, with the least label and then the least vector.  Short vectors are filled up with zeros.
    Other columns are ignored.
    """
    rows = saved(_prepared(vectors, scale), "vectors")
    sizes = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = sizes.width or 1
    rows = rows.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), width)), 1, width))
    at_once = rows.sparkSession.sparkContext.defaultParallelism
    parts = max(math.ceil(sizes.n * width * 8 / HELD_BYTES), min(at_once, math.ceil(sizes.n / LEAST_ROWS)), 1)

    anchors = rows.where(is_anchor)
    everything = F.array(F.struct(F.lit(None).cast("bigint").alias("key"), F.lit(-FAR).alias("low"), F.lit(FAR).alias("high")))
    closest = _best(rows, anchors.withColumn("windows", everything), parts, True, positives)
    closest = saved(closest.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Below zero, no score is both at most the positive's and at least that share of it.
    low = F.expr(f"({least_percent} * positive_score + 99) div 100")
    window = F.struct(F.col("positive_id").alias("key"), low.alias("low"), F.col("positive_score").alias("high"))
    windows = closest.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    found = _best(rows, anchors.join(windows, "vec_id"), parts, False, negatives)
    return found.select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"),
    )
