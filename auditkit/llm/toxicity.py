"""Toxicity scores from two class-conditional language models.

One Kneser-Ney model is counted from toxic and one from ordinary labelled
documents. Both predict a word's next character from up to five before it,
discount what they have counted, and fall back on one distribution shared by
both, which in turn falls back on the number of contexts that a character
follows. An expression that is merely rare then has about the same probability
in both, and only those that toxic texts favour tell; working on characters,
the models also know compounds and inflections they have not seen.

Every pair of a context and a character is counted on its own, so the models
grow with the variety of the text they are counted from. A word's value depends
on the word alone and is worked out once for all its occurrences in a batch.
Log-likelihoods are normalised by length over short windows as well as over
the whole text, as a few toxic words in a long text would vanish in its mean.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.llm.textarrays import code_points, fit_logistic_rows, max_by, mix, pieces_of, run_hashes, runs, sum_by, table_of
from auditkit.session import checkpoint_root

CONTEXT_LENGTH = 5
DISCOUNT = 0.75
WINDOWS = (1, 6)  # words
PIECE_CHARS = 1_000_000


@dataclass(frozen=True)
class Ratios:
    """Log-ratios of the two models' probabilities: of characters met in a context, and of all others there.

    ``pairs`` and ``contexts`` are ascending 64-bit keys; what has none was never met and tells nothing.
    """
    pairs: np.ndarray
    pair_values: np.ndarray
    contexts: np.ndarray
    context_values: np.ndarray

    def of(self, contexts: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The log-ratio of each character after its context."""
        known, values = _look_up(self.pairs, self.pair_values, _pair_keys(contexts, characters))
        return np.where(known, values, _look_up(self.contexts, self.context_values, contexts)[1])


@dataclass(frozen=True)
class ToxicityModel:
    """``ratios`` of the two models' log-probabilities, and the ``weights`` that turn them into a score."""
    ratios: Ratios
    weights: np.ndarray


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted key is there, and its value or else 0."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.float32)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = keys[at] == wanted
    return known, np.where(known, values[at], np.float32(0))


def _pair_keys(contexts: np.ndarray, characters: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix(contexts * np.uint64(0x9E3779B97F4A7C15) + characters.astype(np.uint64) + np.uint64(1))


def _words(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """All words as their text and number; of each different word its hash, and where it starts among the characters that follow with their contexts."""
    points, offsets = code_points(texts, lower=True)
    starts, ends = runs(table_of("word")[points])
    text = np.searchsorted(offsets, starts, side="right") - 1
    hashes, one, number = np.unique(run_hashes(points, starts, ends), return_index=True, return_inverse=True)
    starts, lengths = starts[one], (ends - starts)[one]
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)  # of each character in its word
    at = place + np.repeat(starts, lengths)
    context = np.zeros(len(at), np.uint64)
    with np.errstate(over="ignore"):
        for back in range(1, CONTEXT_LENGTH + 1):
            context = mix(context * np.uint64(1 << 21) + np.where(place >= back, points[np.maximum(at - back, 0)], 0).astype(np.uint64) + np.uint64(back))
    return text, number, hashes, first, context, points[at]


def count_characters(labelled: DataFrame, text: str, label: str, fold: str) -> pa.Table:
    """How often each ``character`` follows each ``context``, as n00 to n11 by fold and label, over all rows."""
    names = ["n00", "n01", "n10", "n11"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces_of(batch, text, PIECE_CHARS):
                of, number, hashes, first, context, character = _words(part.column(text).to_pylist())
                kind = part.column("kind").to_numpy(zero_copy_only=False)[of]
                times = np.bincount(number * 4 + kind, minlength=4 * len(hashes)).reshape(-1, 4)
                times = np.repeat(times, np.diff(first, append=len(context)), axis=0)
                _, one, pair = np.unique(_pair_keys(context, character), return_index=True, return_inverse=True)
                sums = [np.bincount(pair, weights=times[:, k], minlength=len(one)).astype(np.int64) for k in range(4)]
                yield pa.RecordBatch.from_arrays([pa.array(context[one].view(np.int64)), pa.array(character[one].astype(np.int32)), *map(pa.array, sums)],
                                                 ["context", "character", *names])
    rows = labelled.select(text, (F.col(fold) * 2 + F.col(label)).cast("int").alias("kind"))
    return rows.mapInArrow(count, "context long, character int, " + ", ".join(f"{n} long" for n in names)) \
        .groupBy("context", "character").agg(*[F.sum(n).alias(n) for n in names]).toArrow()


def log_ratios(contexts: np.ndarray, characters: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> Ratios:
    """log P(character | context, toxic) - log P(character | context, ordinary), from the counts of each pair."""
    met = ordinary + toxic > 0
    contexts, characters, ordinary, toxic = contexts[met], characters[met], ordinary[met], toxic[met]
    different, of = np.unique(contexts, return_inverse=True)
    _, letter = np.unique(characters, return_inverse=True)
    followed = np.bincount(letter) + 0.1

    def parts(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # What is left for the backoff, and the total. One pseudo-count keeps contexts that were never seen at the backoff.
        return DISCOUNT * np.bincount(of, weights=n > 0, minlength=len(different)) + 1, np.bincount(of, weights=n, minlength=len(different)) + 1

    def discounted(n: np.ndarray, backoff: np.ndarray) -> np.ndarray:
        left, total = parts(n)
        return (np.maximum(n - DISCOUNT, 0) + left[of] * backoff) / total[of]
    shared = discounted(ordinary + toxic, (followed / followed.sum())[letter])
    values = np.log(discounted(toxic, shared)) - np.log(discounted(ordinary, shared))
    # For characters not met in a context, both models have the same backoff, which cancels out.
    (left_0, total_0), (left_1, total_1) = parts(ordinary), parts(toxic)
    others = np.log(left_1 / total_1) - np.log(left_0 / total_0)
    keys = _pair_keys(contexts, characters)
    order = np.argsort(keys)
    return Ratios(keys[order], values[order].astype(np.float32), different, others.astype(np.float32))


def features_of(texts: list[str | None], ratios: Ratios) -> np.ndarray:
    """Log-likelihood ratios per word: over the text, in its highest windows, and telling words.

    Of the latter, different ones count, as log and as share, so that repetition doesn't make a text toxic.
    """
    text, number, hashes, first, context, character = _words(texts)
    n = len(texts)
    sums = np.concatenate(([0.0], np.cumsum(ratios.of(context, character), dtype=float)))
    values = np.diff(sums[np.append(first, len(context))])[number]
    words = np.bincount(text, minlength=n)
    columns = [sum_by(values, text, n) / np.maximum(words, 1)]
    sums = np.concatenate(([0.0], np.cumsum(values)))
    at, start = np.arange(len(values)), np.cumsum(words) - words
    for width in WINDOWS:
        # A window ends at each word and reaches back to the text's start at most.
        begin = np.maximum(at + 1 - width, start[text])
        columns.append(max_by((sums[at + 1] - sums[begin]) / width, text, n, 0.0))
    high = values > 2
    different = np.unique(np.column_stack([text[high].astype(np.uint64), hashes[number[high]]]), axis=0)[:, 0].astype(np.int64)
    telling = np.bincount(different, minlength=n)
    return np.column_stack([*columns, np.log1p(telling), np.sqrt(telling / np.maximum(words, 1))])


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", id_column: str = "doc_id") -> ToxicityModel | None:
    """Count both models over all labelled rows, and weigh their ratios as they are on texts they don't know.

    For the weights, the rows are dealt into two folds by hash of the id, and
    each is measured by models counted from the other fold. Rows with other
    labels than 0 and 1 don't count. None if either class lacks text in a fold.
    """
    checkpoint_root(labelled.sparkSession)
    fold = F.pmod(F.xxhash64(F.lit("fold"), id_column), F.lit(2)).cast("int")
    rows = labelled.where(F.col(label).isin(0, 1)).select(text, F.col(label).cast("int").alias("label"), fold.alias("fold"))
    counts = count_characters(rows, text, "label", "fold")
    contexts, characters = counts["context"].to_numpy().view(np.uint64), counts["character"].to_numpy()
    n = {(f, k): counts[f"n{f}{k}"].to_numpy() for f in (0, 1) for k in (0, 1)}
    if not all(c.any() for c in n.values()):
        return None
    other = [log_ratios(contexts, characters, n[f, 0], n[f, 1]) for f in (1, 0)]
    names = [f"x{i}" for i in range(len(WINDOWS) + 3)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces_of(batch, text, PIECE_CHARS):
                for number, ratios in enumerate(other):
                    part = piece.filter(pc.equal(piece.column("fold"), number))
                    if part.num_rows:
                        found = features_of(part.column(text).to_pylist(), ratios)
                        yield pa.RecordBatch.from_arrays([part.column("label").cast(pa.float64()), *map(pa.array, found.T)], ["y", *names])
    measured = rows.mapInArrow(measure, ", ".join(f"{n} double" for n in ["y", *names])).checkpoint()
    return ToxicityModel(log_ratios(contexts, characters, n[0, 0] + n[1, 0], n[0, 1] + n[1, 1]), fit_logistic_rows(measured, "y", names))


def score(docs: DataFrame, model: ToxicityModel | None, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add a toxicity score from 0 to 1; null and empty texts get that of a text without telling words.

    Without a model every text gets 0. An existing column of this name is replaced.
    """
    if model is None:
        return docs.withColumn(output, F.lit(0.0))

    @F.arrow_udf("double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [features_of(p.column(0).to_pylist(), model.ratios) @ model.weights[:-1] + model.weights[-1]
                     for p in pieces_of(pa.RecordBatch.from_arrays([texts], ["t"]), "t", PIECE_CHARS)]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(parts or [[]]), -30, 30))))
    return docs.withColumn(output, rate(F.col(text)))
