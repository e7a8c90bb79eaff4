"""Language identification of texts that may mix languages.

Each language has a model of character trigrams, counted from labelled texts.
A word's script, from the ranges that scripts take in Unicode, leaves only the
languages that were seen in that script; the word then gets a score for each of
these. The Viterbi algorithm finds the best sequence of languages over a text's
words, in which every switch costs a penalty, so that single odd words don't
break up a passage. The text's language is that of most of its letters.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.llm.textarrays import code_points, mix, pieces_of, runs, table_of

UNKNOWN = "und"
TRIGRAMS = 1 << 15
PIECE_CHARS = 2_000_000
#: Scripts by the first code point of their ranges; "" starts a range of other scripts or none.
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0700, ""), (0x0750, "Arabic"), (0x0780, ""), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"), (0x0B00, ""), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, ""), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, ""),
    (0x3040, "Kana"), (0x3100, ""), (0x3130, "Hangul"), (0x3190, ""), (0x3400, "Han"), (0xA000, ""), (0xAC00, "Hangul"),
    (0xD7B0, ""), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB07, ""), (0xFF66, "Kana"), (0xFFA0, ""), (0x20000, "Han"), (0x32000, ""),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})


@dataclass(frozen=True)
class LanguageModel:
    """``scores[t, l]``: log-probability of trigram t in language l; ``scripts[s, l]``: whether l is written in script s."""
    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _words(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """Trigram numbers of all letters, and of all words: first letter among these, script, text, start and end there."""
    points, offsets = code_points(texts)
    starts, ends = runs(table_of("letter")[points])
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + np.repeat(starts - first, lengths)
    lower = points.astype(np.uint64)
    # ASCII and Latin-1 capitals; other scripts' capitals are learned as they are.
    lower[((points >= 65) & (points <= 90)) | ((points >= 0xC0) & (points <= 0xDE))] += np.uint64(32)
    lower[~table_of("letter")[points]] = 0
    with np.errstate(over="ignore"):
        before = np.where(at > 0, lower[at - 1], np.uint64(0))
        trigram = mix((before * np.uint64(1 << 21) + lower[at]) * np.uint64(1 << 21) + lower[at + 1]) % np.uint64(TRIGRAMS)
    ranges = np.array([start for start, _ in SCRIPT_RANGES])
    names = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])
    script = names[np.searchsorted(ranges, points[starts], side="right") - 1]
    text = np.searchsorted(offsets, starts, side="right") - 1
    return trigram.astype(np.int64), first, script, text, starts - offsets[text], ends - offsets[text]


def train(labelled: DataFrame, text: str = "text", label: str = "lang") -> LanguageModel:
    """Count trigrams and scripts by language over all rows with a label and a text.

    Each task sends one row per language and trigram bucket it met.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = TRIGRAMS + len(SCRIPTS)
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in pieces_of(batch, text, PIECE_CHARS):
                trigrams, first, script, of, _, _ = _words(part.column(text).to_pylist())
                labels = part.column(label).to_pylist()
                known = sorted(set(labels))
                number = np.array([known.index(x) for x in labels])
                lengths = np.diff(first, append=len(trigrams))
                cells = np.bincount(np.repeat(number[of], lengths) * size + trigrams, minlength=len(known) * size)
                cells += np.bincount(number[of] * size + TRIGRAMS + script, weights=lengths, minlength=len(known) * size).astype(np.int64)
                for i, name in enumerate(known):
                    counts[name] = counts.get(name, 0) + cells[i * size:(i + 1) * size]
        for name, n in counts.items():
            met = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(met), pa.string()), pa.array(met), pa.array(n[met])], ["lang", "cell", "n"])
    rows = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(text, label)
    total = rows.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(total["lang"].unique())
    counts = np.zeros((len(languages), TRIGRAMS + len(SCRIPTS)))
    counts[[languages.index(x) for x in total["lang"]], total["cell"].to_numpy(dtype=np.int64)] = total["n"].to_numpy(dtype=float)
    trigrams, scripts = counts[:, :TRIGRAMS] + 0.5, counts[:, TRIGRAMS:]
    scores = np.log(trigrams / trigrams.sum(1, keepdims=True)).T.astype(np.float32)
    # A script counts as a language's own from one letter in a thousand on, as texts quote others.
    return LanguageModel(languages, scores, (scripts > 0.001 * scripts.sum(1, keepdims=True)).T)


def best_path(scores: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi path: for each word the state of the best sequence of its text, where every switch costs ``penalty``.

    ``scores`` has a row for each word and ``text`` ascends. All texts advance
    together, so a step handles the n-th words of all texts that have one.
    """
    n_words, states = scores.shape
    if not n_words:
        return np.zeros(0, np.int64)
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    lengths = np.diff(starts, append=n_words)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts with more than t words
    came_from = np.empty((n_words, states), np.int16)
    stay = np.arange(states)
    total = scores[starts].astype(float)
    for t in range(1, lengths[0]):
        n = active[t]
        now = total[:n]
        top = now.argmax(1)
        switched = now[np.arange(n), top][:, None] - penalty
        came_from[starts[:n] + t] = np.where(now >= switched, stay, top[:, None])
        np.maximum(now, switched, out=now)
        now += scores[starts[:n] + t]
    path = np.empty(n_words, np.int64)
    state = total.argmax(1)
    for t in range(lengths[0] - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        path[at] = state[:n]
        if t:
            state[:n] = came_from[at, state[:n]]
    return path


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 8.0, output: str = "language") -> DataFrame:
    """Add ``output``, a struct of the text's ``name``, its share of letters as ``score``, ``known`` and ``spans``.

    Spans are the stretches of one language, as (name, start, end) in
    characters. ``known`` is the share of letters in scripts that a learned
    language uses; words in other scripts don't count unless the text has no
    others, when all languages are candidates. Null texts and texts without a
    letter are "und", with scores of 0 and no spans. An existing column of this
    name is replaced.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    span = pa.struct([("name", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def rate(texts: list[str | None]) -> pa.Array:
        trigrams, first, script, of, start, end = _words(texts)
        n = len(texts)
        allowed = model.scripts[script]
        known = allowed.any(1) if model.languages else np.zeros(len(first), bool)
        in_known, in_all = (np.bincount(of, weights=(end - start) * mask, minlength=n) for mask in (known, 1))
        if model.languages:
            foreign = in_known[of] == 0
            allowed, known = allowed | foreign[:, None], known | foreign
        letters = np.zeros((n, len(model.languages) + 1))
        offsets, runs_at, path = np.zeros(n + 1, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if known.any():
            word_scores = np.where(allowed, np.add.reduceat(model.scores[trigrams], first), -1e4)[known]
            lengths, of, start, end = (end - start)[known], of[known], start[known], end[known]
            path = best_path(word_scores, of, penalty)
            letters = np.bincount(of * letters.shape[1] + path, weights=lengths, minlength=letters.size).reshape(letters.shape)
            runs_at = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
            np.cumsum(np.bincount(of[runs_at], minlength=n), out=offsets[1:])
            last = np.append(runs_at[1:], len(path)) - 1
            start, end = start[runs_at], end[last]
        else:
            start, end = runs_at, runs_at
        sums = letters.sum(1)
        best = np.where(sums > 0, letters.argmax(1), len(names) - 1)
        score = letters.max(1) / np.maximum(sums, 1)
        spans = pa.StructArray.from_arrays([pa.array(names[path[runs_at]], pa.string()), pa.array(start, pa.int32()), pa.array(end, pa.int32())], fields=list(span))
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(in_known / np.maximum(in_all, 1)),
                                           pa.ListArray.from_arrays(pa.array(offsets), spans)], ["name", "score", "known", "spans"])

    @F.arrow_udf("name string, score double, known double, spans array<struct<name:string,start:int,end:int>>")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [rate(p.column(0).to_pylist()) for p in pieces_of(pa.RecordBatch.from_arrays([texts], ["t"]), "t", PIECE_CHARS)]
            yield pa.concat_arrays(parts or [rate([])])
    return docs.withColumn(output, language(F.col(text)))
