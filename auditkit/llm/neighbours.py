"""Quality scores by vote of the most similar labelled documents.

Texts are described by how often words and word shapes occur: a shape is a word
with its letters, digits and repeats evened out, so that layout and junk
symbols count whatever the words are. The main directions of these counts over
labelled documents make a short vector of every text. Each document is compared
with all labelled ones, which are sent to every task, and those most like it
vote on its label by their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.llm.textarrays import SPACES, code_points, pieces_of, run_hashes, runs, table_of

WORDS, SHAPES = 1536, 510  # hashed features; two more count words that repeat the one before, and all-capital words
FEATURES = WORDS + SHAPES + 2
DIRECTIONS = 32
SHARPNESS = 16  # a neighbour votes with this power of its cosine
PIECE_CHARS = 2_000_000
BLOCK_ROWS = 128
CAPITALS = np.array([c for c in range(0x250) if chr(c).isupper()])


@dataclass(frozen=True)
class Neighbours:
    """Labelled documents as unit vectors with their labels, and how counts become such vectors."""
    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    voters: int

    def locate(self, frequencies: np.ndarray) -> np.ndarray:
        return _units(_units(frequencies * self.weights) @ self.directions)

    def vote(self, frequencies: np.ndarray) -> np.ndarray:
        """The share of label 1 among each row's nearest labelled documents, weighted by likeness."""
        likeness = self.locate(frequencies) @ self.vectors.T
        n = min(self.voters, likeness.shape[1])
        near = np.argpartition(-likeness, n - 1, axis=1)[:, :n]
        votes = np.maximum(np.take_along_axis(likeness, near, 1), 0) ** SHARPNESS
        # One vote by the share of all labels decides where nothing is alike.
        return ((votes * self.labels[near]).sum(1) + 0.01 * self.labels.mean()) / (votes.sum(1) + 0.01)


def _units(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _blocks(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    for piece in pieces_of(batch, text, PIECE_CHARS):
        for start in range(0, piece.num_rows, BLOCK_ROWS):
            yield piece.slice(start, BLOCK_ROWS)


def frequencies(texts: list[str | None]) -> np.ndarray:
    """Square roots of each feature's share in each text; all 0 for texts without words."""
    n = len(texts)
    points, offsets = code_points(texts)
    inside = ~np.isin(points, SPACES)
    starts, ends = runs(inside)
    text = np.searchsorted(offsets, starts, side="right") - 1
    hashes = run_hashes(points, starts, ends)
    letter, word = table_of("letter")[points], table_of("word")[points]
    upper = np.isin(points, CAPITALS)
    kinds = np.where(upper, 1, np.where(letter, 2, np.where(word, 3, points)))
    # Runs of one kind shrink to a single character.
    kept = inside & ((np.diff(kinds, prepend=0) != 0) | ~np.concatenate(([False], inside[:-1])))
    at = np.concatenate(([0], np.cumsum(kept)))
    shapes = run_hashes(kinds[kept].astype(np.uint32), at[starts], at[ends])
    again = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])))[:len(hashes)]
    capitals = np.concatenate(([0], np.cumsum(upper)))
    shouted = (capitals[ends] - capitals[starts] >= 2) & (2 * (capitals[ends] - capitals[starts]) > ends - starts)
    columns = [hashes % np.uint64(WORDS), WORDS + shapes % np.uint64(SHAPES), np.full(again.sum(), WORDS + SHAPES), np.full(shouted.sum(), WORDS + SHAPES + 1)]
    place = np.concatenate([t * FEATURES + c.astype(np.int64) for t, c in zip([text, text, text[again], text[shouted]], columns)])
    counts = np.bincount(place, minlength=n * FEATURES).reshape(n, FEATURES)
    return np.sqrt(counts / np.maximum(np.bincount(text, minlength=n), 1)[:, None]).astype(np.float32)


def _main_directions(rows: np.ndarray, n: int) -> np.ndarray:
    """The first right singular vectors, by repeated products with a random start."""
    draw = np.random.default_rng(0).normal(size=(rows.shape[1], n + 16)).astype(np.float32)
    for _ in range(6):
        draw = np.linalg.qr(rows.T @ (rows @ draw))[0]
    _, turn = np.linalg.eigh((rows @ draw).T @ (rows @ draw))
    return (draw @ turn[:, ::-1])[:, :n]


def train(labelled: DataFrame, text: str = "text", label: str = "quality", id_column: str = "doc_id", max_rows: int = 6000,
          voters: int = 15) -> Neighbours | None:
    """Locate about ``max_rows`` labelled documents, drawn by hash of the id.

    Rows with other labels than 0 and 1 don't count. None if there are none.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(text, F.col(label).cast("int").alias("label"), F.xxhash64(F.lit("neighbours"), id_column).alias("draw"))
    share = min(1.0, max_rows / max(1, rows.count()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _blocks(batch, text):
                found = frequencies(part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("label"), part.column("draw"), pa.array([row.astype(np.float16).tobytes() for row in found], pa.binary())], ["label", "draw", "x"])
    drawn = rows.where(F.pmod("draw", F.lit(1_000_000)) < int(share * 1_000_000))
    sample = drawn.mapInArrow(measure, "label int, draw long, x binary").toPandas().sort_values(["draw", "label", "x"])
    if not len(sample):
        return None
    x = np.empty((len(sample), FEATURES), np.float32)
    for row, found in zip(x, sample["x"]):
        row[:] = np.frombuffer(found, np.float16)
    weights = np.log((1 + len(x)) / (1 + (x > 0).sum(0))).astype(np.float32) + 0.1
    x *= weights
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
    directions = _main_directions(x, DIRECTIONS)
    return Neighbours(weights, directions, _units(x @ directions), sample["label"].to_numpy(dtype=np.float32), voters)


def score(docs: DataFrame, model: Neighbours | None, text: str = "text", output: str = "quality") -> DataFrame:
    """Add the probability, from 0 to 1, that a text has label 1.

    Null texts and texts without words have no neighbours; they get the share of
    label 1 among all labelled documents. Without a model, every text gets 1. An
    existing column of this name is replaced.
    """
    if model is None:
        return docs.withColumn(output, F.lit(1.0))

    @F.arrow_udf("double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [model.vote(frequencies(p.column(0).to_pylist())) for p in _blocks(pa.RecordBatch.from_arrays([texts], ["t"]), "t")]
            yield pa.array(np.concatenate(parts or [[]]).astype(float))
    return docs.withColumn(output, rate(F.col(text)))
