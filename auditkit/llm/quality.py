"""Quality rules for documents: plain counts, and a classifier for what counts don't catch.

The classifier is a logistic regression on hashed words and character
trigrams, trained on rows labelled good or bad. Its output is calibrated to a
probability on rows that it wasn't fitted to, and compared with a fixed threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.llm.textarrays import SPACES, code_points, fit_logistic, mix, pieces_of, run_hashes, runs, sum_by

FEATURES = 1 << 11  # for words, and as many for trigrams
PIECE_CHARS = 2_000_000
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityModel:
    """Weight of every hashed feature's frequency; slope and intercept turn their sum into log-odds of being good."""
    weights: np.ndarray
    slope: float
    intercept: float


def _seen_before(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether its text has an equal one earlier, and whether it has one at all."""
    order = np.lexsort((value, text))  # stable: equal values stay in their order
    same = (np.diff(text[order], prepend=-1) == 0) & np.concatenate(([False], value[order][1:] == value[order][:-1]))[:len(order)]
    earlier = np.empty(len(order), bool)
    earlier[order] = same
    found = np.empty(len(order), bool)
    found[order] = same | np.append(same[1:], False)[:len(order)]
    return earlier, found


class _Batch:
    """Words of a list of texts: runs of characters other than ASCII white space."""

    def __init__(self, texts: list[str | None]):
        self.n = len(texts)
        self.points, self.offsets = code_points(texts)
        self.inside = ~np.isin(self.points, SPACES)
        self.starts, self.ends = runs(self.inside)
        self.text = np.searchsorted(self.offsets, self.starts, side="right") - 1
        self.hashes = run_hashes(self.points, self.starts, self.ends)

    def counts(self) -> list[np.ndarray]:
        """The values of ``COUNTS`` for each text."""
        n, text = self.n, self.text
        symbols = np.flatnonzero(np.isin(self.points, [ord(c) for c in SYMBOLS]))
        symbol_text = np.searchsorted(self.offsets, symbols, side="right") - 1
        # Lines end at every line feed, of which code_points() adds one to each text.
        ends = np.flatnonzero(self.points == 10)
        starts = np.concatenate(([0], ends[:-1] + 1))[:len(ends)]
        words_until = np.searchsorted(self.starts, ends)
        full = np.diff(words_until, prepend=0) > 0
        line_text = np.searchsorted(self.offsets, starts[full], side="right") - 1
        repeated, _ = _seen_before(line_text, run_hashes(self.points, starts[full], ends[full]))
        h = self.hashes
        with np.errstate(over="ignore"):
            windows = mix(mix(h[:-2] * np.uint64(3) + h[1:-1]) * np.uint64(3) + h[2:])
        whole = text[:-2] == text[2:]
        at = np.flatnonzero(whole)
        _, again = _seen_before(text[at], windows[at])
        covered = np.zeros(len(h), bool)
        for i in range(3):
            covered[at[again] + i] = True
        tally = lambda groups: np.bincount(groups, minlength=n)
        return [tally(text), sum_by(self.ends - self.starts, text, n).astype(np.int64), tally(symbol_text), tally(line_text[repeated]), tally(text[covered])]

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashed words and their texts; hashed trigrams of characters, white space evened out, and their texts."""
        points = np.where(self.inside, self.points, 32).astype(np.uint64)
        with np.errstate(over="ignore"):
            trigrams = mix((points[:-2] * np.uint64(1 << 21) + points[1:-1]) * np.uint64(1 << 21) + points[2:]) % np.uint64(FEATURES)
        of = np.repeat(np.arange(self.n), np.diff(self.offsets))[:-2]
        return (self.hashes % np.uint64(FEATURES)).astype(np.int64), self.text, trigrams.astype(np.int64) + FEATURES, of

    def score(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights times the frequencies of words and of trigrams."""
        words, text, trigrams, of = self.features()
        mean = lambda f, t: sum_by(weights[f], t, self.n) / np.maximum(np.bincount(t, minlength=self.n), 1)
        return mean(words, text) + mean(trigrams, of)

    def frequencies(self) -> np.ndarray:
        words, text, trigrams, of = self.features()
        out = np.zeros((self.n, 2 * FEATURES), np.float32)
        for f, t in ((words, text), (trigrams, of)):
            out += (np.bincount(t * 2 * FEATURES + f, minlength=out.size) / np.repeat(np.maximum(np.bincount(t, minlength=self.n), 1), 2 * FEATURES)).reshape(out.shape)
        return out


def train(labelled: DataFrame, text: str = "text", label: str = "quality", id_column: str = "doc_id", max_rows: int = 4000) -> QualityModel | None:
    """Fit the classifier to about ``max_rows`` rows with label 1 (good) or 0, drawn by hash of the id.

    A quarter of them serves to calibrate it. None if a class is missing.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(text, F.col(label).cast("int").alias("label"), F.xxhash64(F.lit("quality"), id_column).alias("draw"))
    share = min(1.0, max_rows / max(1, rows.count()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                found = _Batch(part.column(text).to_pylist()).frequencies()
                yield pa.RecordBatch.from_arrays([part.column("label"), part.column("draw"), pa.array([row.tobytes() for row in found], pa.binary())], ["label", "draw", "x"])
    drawn = rows.where(F.pmod(F.shiftright("draw", 8), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = drawn.mapInArrow(measure, "label int, draw long, x binary").toPandas()
    if sample["label"].nunique() < 2:
        return None
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(len(sample), -1)
    y = sample["label"].to_numpy(dtype=np.float32)
    held = sample["draw"].to_numpy() % 4 == 0
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        held = np.zeros(len(y), bool)
    fitted, target = x[~held], y[~held]
    scale = np.sqrt((fitted ** 2).mean(0)) + 1e-4
    balance = np.where(target == 1, 0.5 / target.mean(), 0.5 / (1 - target.mean())).astype(np.float32)
    weights, velocity = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    scaled = fitted / scale
    mean = scaled.mean(0)
    scaled -= mean
    for _ in range(200):  # gradient steps with momentum
        p = 1 / (1 + np.exp(-np.clip(scaled @ weights, -30, 30)))
        slope = scaled.T @ ((p - target) * balance) / len(target) + 1e-3 * weights
        velocity = 0.9 * velocity - 0.01 * slope
        weights += velocity
    weights = weights / scale
    known = held if held.any() else ~held
    slope, intercept = fit_logistic((x[known] @ weights)[:, None], y[known])
    return QualityModel(weights.astype(np.float32), float(slope), float(intercept))


def rate(docs: DataFrame, model: QualityModel | None, text: str = "text", min_words: int = 50, max_repeat_percent: int = 50,
         min_quality: float = 0.5) -> DataFrame:
    """Add ``quality``: a struct of the counts, ``base_failed``, the ``probability`` of being good, and ``kept``.

    The base rules fail texts of fewer than ``min_words`` words (null texts have
    none) and texts of which more than ``max_repeat_percent`` of the words stand
    in three-word runs that occur more than once. Other texts are kept from
    ``min_quality`` on; without a model, all are. An existing column of this name is replaced.
    """
    def measure(texts: list[str | None]) -> pa.Array:
        batch = _Batch(texts)
        counts = batch.counts()
        failed = (counts[0] < min_words) | (100 * counts[4] > max_repeat_percent * counts[0])
        odds = batch.score(model.weights) * model.slope + model.intercept if model else np.full(len(texts), 30.0)
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        return pa.StructArray.from_arrays([*[pa.array(c, pa.int64()) for c in counts], pa.array(failed), pa.array(good), pa.array(~failed & (good >= min_quality))],
                                          [*COUNTS, "base_failed", "probability", "kept"])

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, probability double, kept boolean")
    def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [measure(p.column(0).to_pylist()) for p in pieces_of(pa.RecordBatch.from_arrays([texts], ["t"]), "t", PIECE_CHARS)]
            yield pa.concat_arrays(parts or [measure([])])
    return docs.withColumn("quality", quality(F.col(text)))
