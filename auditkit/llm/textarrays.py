"""Batches of texts as flat arrays of code points, so that numpy handles all their words at once."""

from __future__ import annotations

import unicodedata
from functools import cache
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACES = [0x20, *range(0x09, 0x0E)]


@cache
def table_of(kind: str) -> np.ndarray:
    """For each code point, whether it is a letter or mark ("letter"), or one of these or a digit ("word")."""
    kinds = {"letter": "LM", "word": "LMN"}[kind]
    return np.array([unicodedata.category(chr(c))[0] in kinds for c in range(0x110000)])


def pieces_of(batch: pa.RecordBatch, column: str, max_chars: int = 3_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts have at most ``max_chars`` bytes together; a longer text gets its own slice."""
    sizes = batch.column(column).cast(pa.large_string())
    ends = np.cumsum([len(s.as_buffer()) if s.is_valid else 0 for s in sizes], dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_chars, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def code_points(texts: list[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All texts' code points, each text followed by a line feed, and the offsets where texts start.

    Null texts are empty. Lower-casing may change a text's length.
    """
    texts = [((t.lower() if lower else t) if t else "") + "\n" for t in texts]
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), offsets


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and exclusive ends of the runs of true values; the last value must be false."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    return edges[::2], edges[1::2]


def run_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of stretches of code points, equal for equal stretches wherever they stand."""
    with np.errstate(over="ignore"):
        powers = np.full(len(points) + 1, _BASE)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum((points.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
        inverse = np.full(len(points) + 1, _BASE_INVERSE)
        inverse[0] = 1
        np.multiply.accumulate(inverse, out=inverse)
        return mix((sums[ends] - sums[starts]) * inverse[starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on each other."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def sum_by(values: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """Sums of values by group number."""
    return np.bincount(groups, weights=values, minlength=n)


def max_by(values: np.ndarray, groups: np.ndarray, n: int, empty: float) -> np.ndarray:
    """Largest value of each group; ``groups`` ascend."""
    out = np.full(n, empty)
    if len(values):
        at = np.flatnonzero(np.diff(groups, prepend=-1))
        out[groups[at]] = np.maximum.reduceat(values, at)
    return out


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton steps on a few features."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) / len(x) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + penalty * np.eye(x.shape[1])
        change = np.linalg.solve(curve, slope)
        weights -= change
        if np.abs(change).max() < 1e-8:
            break
    return weights


def fit_logistic_rows(rows: DataFrame, label: str, features: list[str], penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """``fit_logistic`` over a table of any size; each step sums up all its rows in Spark."""
    x, size = [*map(F.col, features), F.lit(1.0)], len(features) + 1
    upper = np.triu_indices(size)
    weights = np.zeros(size)
    for _ in range(steps):
        value = sum(c * float(w) for c, w in zip(x, weights))
        p = 1 / (1 + F.exp(-F.greatest(F.least(value, F.lit(30.0)), F.lit(-30.0))))
        slopes = [F.avg(c * (F.col("p") - F.col(label))) for c in x]
        curves = [F.avg(x[i] * x[j] * F.col("p") * (1 - F.col("p"))) for i, j in zip(*upper)]
        found = np.array(rows.select(label, *features, p.alias("p")).agg(*[c.alias(f"a{i}") for i, c in enumerate(slopes + curves)]).first(), float)
        curve = np.zeros((size, size))
        curve[upper] = found[size:]
        curve = curve + np.triu(curve, 1).T + penalty * np.eye(size)
        change = np.linalg.solve(curve, found[:size] + penalty * weights)
        weights -= change
        if np.abs(change).max() < 1e-8:
            break
    return weights
