"""Hard negatives: for anchors among embeddings, rows of other labels that score nearly as high as an anchor's positives.

Scores are inner products. A block of anchors is joined up by its shortest
spanning tree, and each batch of rows is scored along it: a row's score at an
anchor lies within the edge's length times the row's norm of its score at the
parent. Only rows whose bounds reach into a window that still matters are
scored exactly, so that nothing is missed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditkit.llm.vectors import commonest_length, matrix_of
from auditkit.session import job_dir

COLUMNS = {"anchor_id": "long", "positive_id": "long", "rank": "int", "negative_id": "long", "positive_score": "long", "negative_score": "long"}
SLICE_ROWS = 4096
EXACT = 2.0 ** 52


@dataclass(frozen=True)
class AnchorTree:
    """Anchors in an order in which each follows its parent; the first has none."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray

    def scores(self, vectors: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each anchor, the rows that ``wanted`` picks by their lowest and highest possible score, and their scores."""
        norms = np.sqrt((vectors.astype(float) ** 2).sum(1))
        largest = np.sqrt((self.vectors.astype(float) ** 2).sum(1).max())
        exact = float if norms.max(initial=0) * largest < EXACT else np.int64  # whole numbers either way
        vectors, anchors = vectors.astype(exact), self.vectors.astype(exact)
        low, high = np.empty((len(anchors), len(vectors))), np.empty((len(anchors), len(vectors)))
        for k, parent in enumerate(self.parents):
            reach = self.edges[k] * norms * (1 + 1e-9) + 1
            low[k], high[k] = (low[parent] - reach, high[parent] + reach) if k else (-reach, reach)
            rows = np.flatnonzero(wanted(k, low[k], high[k]))
            found = (vectors if len(rows) == len(vectors) else vectors[rows]) @ anchors[k]
            low[k, rows] = high[k, rows] = found
            yield k, rows, found.astype(np.int64)


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> AnchorTree:
    """The anchors' shortest spanning tree, grown from the first one; its own edge is its norm."""
    x = vectors.astype(float)
    squares = (x ** 2).sum(1)
    near, parent, order = np.full(len(x), np.inf), np.zeros(len(x), int), [0]
    place, edges = np.zeros(len(x), int), [np.sqrt(squares[0])]
    left = np.ones(len(x), bool)
    left[0] = False
    for _ in range(len(x) - 1):
        last = order[-1]
        apart = np.maximum(squares + squares[last] - 2 * (x @ x[last]), 0)
        closer = left & (apart < near)
        near[closer], parent[closer] = apart[closer], last
        best = int(np.argmin(np.where(left, near, np.inf)))
        place[best] = len(order)
        order.append(best)
        edges.append(np.linalg.norm(x[best] - x[parent[best]]))
        left[best] = False
    return AnchorTree(ids[order], labels[order], vectors[order], place[parent[order]], np.array(edges))


class _Best:
    """The rows that score highest in each of several windows, ties by smaller id."""

    def __init__(self, windows: int, size: int):
        self.size = size
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * windows
        self.least = np.full(windows, -np.inf)  # what a row must score to matter

    def add(self, window: int, scores: np.ndarray, ids: np.ndarray) -> None:
        take = scores >= self.least[window]
        if not take.any():
            return
        scores, ids = (np.concatenate(x) for x in zip(self.found[window], (scores[take], ids[take])))
        order = np.lexsort((ids, -scores))[:self.size]
        self.found[window] = scores[order], ids[order]
        if len(order) == self.size:
            self.least[window] = scores[order[-1]]

    def rows(self) -> pa.RecordBatch:
        at = np.repeat(np.arange(len(self.found)), [len(s) for s, _ in self.found])
        scores, ids = (np.concatenate(x) for x in zip(*self.found))
        return pa.RecordBatch.from_arrays([pa.array(at), pa.array(ids), pa.array(scores)], ["window", "id", "score"])


def _first(rows: DataFrame, search: Callable[[Iterator[tuple]], _Best], size: int) -> DataFrame:
    """Each window's first rows: found by each task among its own, then among those of all tasks."""
    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                yield part.column("id").to_numpy(), part.column("label").to_numpy(), matrix_of(part.column("vector"))
    found = rows.mapInArrow(lambda batches: iter([search(slices(batches)).rows()]), "window long, id long, score long")
    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _nearest_of_label(rows: DataFrame, tree: AnchorTree, size: int) -> DataFrame:
    def search(slices: Iterator[tuple]) -> _Best:
        best = _Best(len(tree.ids), size)
        for ids, labels, vectors in slices:
            of = lambda k, low, high: (labels == tree.labels[k]) & (ids != tree.ids[k]) & (high >= best.least[k])
            for k, at, scores in tree.scores(vectors, of):
                best.add(k, scores, ids[at])
        return best
    return _first(rows, search, size)


def _within(rows: DataFrame, tree: AnchorTree, anchor: np.ndarray, positive: np.ndarray, percent: tuple[int, int], size: int) -> DataFrame:
    """For each window, given by its anchor's place and its positive's score, the best rows of other labels."""
    start = np.searchsorted(anchor, np.arange(len(tree.ids) + 1))
    lowest, highest = (p * positive / 100 for p in percent)

    def search(slices: Iterator[tuple]) -> _Best:
        best = _Best(len(anchor), size)
        for ids, labels, vectors in slices:
            def of(k: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                own = slice(start[k], start[k + 1])
                if own.start == own.stop:
                    return np.zeros(len(low), bool)
                least = np.maximum(lowest[own], best.least[own]).min()
                return (labels != tree.labels[k]) & (high >= least - 1) & (low <= highest[own].max() + 1)
            for k, at, scores in tree.scores(vectors, of):
                for w in range(start[k], start[k + 1]):
                    fits = (percent[0] * positive[w] <= 100 * scores) & (100 * scores <= percent[1] * positive[w])
                    best.add(w, scores[fits], ids[at[fits]])
        return best
    return _first(rows, search, size)


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100),
         block_anchors: int = 2048) -> DataFrame:
    """Hard negatives of every anchor, for each of its positives.

    ``rows`` and ``anchors`` have an ``id``, a ``label`` and a ``vector`` of whole
    numbers. An anchor's positives are the first ``positives`` other rows of its
    label by score; a positive's negatives are the first ``negatives`` rows of
    other labels that score from ``percent[0]`` to ``percent[1]`` percent of it.
    Equal scores go by smaller id. Rows with a null in any of the three, or with
    a vector of another length than most, take no part. Rows that repeat count
    each time, but never as a partner of an anchor with their id; an anchor that
    repeats is searched for once.

    All rows are read for each block of about ``block_anchors`` anchors, which
    alone is sent to the tasks. Each block's result is stored under the
    checkpoint folder, so that a failure costs no more than one block.
    """
    spark = rows.sparkSession
    schema = ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items())
    length = commonest_length(rows, "vector")
    usable = lambda df: df.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector").where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") == length))
    rows = usable(rows)
    anchors = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("of")).select("id", "of.*")
    blocks = -(-anchors.count() // block_anchors)
    folder, stored = job_dir(spark, f"negatives-{uuid.uuid4().hex}"), []
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        if not own.num_rows:
            continue
        tree = spanning_tree(own["id"].to_numpy(), own["label"].to_numpy(), matrix_of(own["vector"]))
        near = _nearest_of_label(rows, tree, positives).orderBy("window", "rank").toArrow()
        anchor, positive, score = (near[c].to_numpy() for c in ("window", "id", "score"))
        windows = pa.table({"window": np.arange(len(anchor)), "anchor_id": tree.ids[anchor], "positive_id": positive, "positive_score": score})
        found = _within(rows, tree, anchor, score, percent, negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        stored.append(f"{folder}/{block}")
        found.join(F.broadcast(spark.createDataFrame(windows)), "window").select(*COLUMNS).write.parquet(stored[-1])
    return spark.read.schema(schema).parquet(*stored) if stored else spark.createDataFrame([], schema)
