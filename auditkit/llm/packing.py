"""Packing of tokenised documents into sequences of a fixed length.

Documents are cut into pieces no longer than a sequence, and only the number
of pieces of each length decides how they are packed: a table of at most as
many rows as a sequence has tokens, whatever the size of the corpus.

Martello and Toth's reduction comes first. A set of pieces that fills a
sequence better than any other set with the same longest piece can be fixed
for good: a piece and its exact complement, or a piece and its best partner
when no two pieces fit beside it. What is left is packed best-fit: the longest
piece, then again and again the longest that still fits.

Each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import zlib
from dataclasses import dataclass
from itertools import chain
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditkit.llm.textarrays import pieces_of
from auditkit.session import checkpoint_root

#: How the byte-level vocabulary parts text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1_000_000
MAX_KNOWN_WORDS = 300_000


class Encoder:
    """Byte-level BPE that merges each word once and then remembers its ids.

    ``ranks_path`` names a file of base64 tokens and ranks. A text is parted
    before each single space, where the vocabulary never merges; texts with
    runs of spaces, whose parts depend on what follows, are encoded whole.
    ``special_tokens`` gives ids to strings that are one token wherever they
    stand; by default there are none, and all text is ordinary.
    """

    def __init__(self, ranks_path: str, special_tokens: dict[str, int] | None = None):
        import tiktoken
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = special_tokens or {}
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.encode = lambda text: encoding.encode(text, allowed_special="all") if any(token in text for token in special) else encoding.encode_ordinary(text)
        self.known: dict[str, list[int]] = {}

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null texts have none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = pc.or_(pc.match_substring(texts, "  "), pc.match_substring(texts, "\0")).to_numpy(zero_copy_only=False)
        parts = pc.split_pattern(pc.replace_substring(pc.if_else(pa.array(odd), "", texts), " ", "\0 "), "\0")
        words = parts.flatten().dictionary_encode()
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known.clear()
        found = []
        for word in words.dictionary.to_pylist():
            ids = self.known.get(word)
            if ids is None:
                ids = self.known[word] = self.encode(word)
            found.append(ids)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        # Lay the words' ids out in the order of the texts.
        at = words.indices.to_numpy()
        ends = np.cumsum(sizes[at])
        source = np.repeat((np.cumsum(sizes) - sizes)[at] - ends + sizes[at], sizes[at]) + np.arange(ends[-1] if len(ends) else 0)
        bounds = np.concatenate(([0], ends))[parts.offsets.to_numpy()]
        out = np.split(flat[source], bounds[1:-1])
        for i in np.flatnonzero(odd):
            out[i] = np.array(self.encode(texts[i].as_py()), np.uint32)
        return out


def tokenize(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text: str = "text", capacity: int = 1024,
             end_id: int = 2, special_tokens: dict[str, int] | None = None) -> DataFrame:
    """Pieces of all documents: id, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and where they were made.

    Every text ends with ``end_id``, so null and empty ones are one token long.
    Longer texts than ``capacity`` are cut so that all pieces but the first are
    full. ``task`` and ``nth`` number the pieces of each length within a task;
    the table has to be stored before it is used twice.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks_path, special_tokens)
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in pieces_of(batch, "text", PIECE_CHARS):
                rows = []
                for i, ids in enumerate(encoder.encode_all(part.column("text"))):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                    start = 0
                    for piece, stop in enumerate(stops):
                        rows.append((i, piece, start, stop - start, zlib.crc32(ids[start:stop]), seen[stop - start]))
                        seen[stop - start] += 1
                        start = stop
                of, *columns = np.array(rows, np.int64).reshape(-1, 6).T
                columns = [pa.array(c) for c in columns]
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(of)), *columns, pa.array(np.full(len(of), task))],
                                                 ["id", "piece", "start", "length", "ids_crc32", "nth", "task"])
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(
        cut, f"id {kind}, piece long, start long, length long, ids_crc32 long, nth long, task long")


@dataclass(frozen=True)
class Layout:
    """Runs of places: the pieces of one length with ranks from ``first`` on take offset ``offset`` of consecutive sequences.

    ``first`` counts all shorter pieces too, so it ascends over the whole table.
    """
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    n_sequences: int


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """``(copies, lengths)`` of the sequences' contents; ``counts[n]`` is the number of pieces of length n."""
    left = [int(c) for c in counts[:capacity + 1]]
    plan: list[tuple[int, list[int]]] = []

    def fix(copies: int, lengths: list[int]) -> None:
        for n in lengths:
            left[n] -= copies
        if copies:
            plan.append((copies, lengths))

    # Reduction: sets that no other set with the same longest piece improves on.
    for longest in range(capacity, 0, -1):
        room = capacity - longest
        if longest == capacity:
            fix(left[longest], [longest])
        elif 0 < room <= longest:
            fix(left[longest] // 2 if room == longest else min(left[longest], left[room]), [longest, room])
    for longest in range(capacity - 1, 0, -1):
        while left[longest]:
            room = capacity - longest
            present = [n for n in range(1, room + 1) if left[n] - (n == longest) > 0]
            if not present:
                fix(left[longest] if room < longest else 1, [longest])
                continue
            two_fit = 2 * present[0] <= room if left[present[0]] > 1 else len(present) > 1 and present[0] + present[1] <= room
            if two_fit:
                break
            partner = present[-1]
            fix(max(1, left[longest] // 2) if partner == longest else min(left[longest], left[partner]), [longest, partner])

    # Best fit for the rest, as many equal sequences at a time as there are pieces for.
    for longest in range(capacity, 0, -1):
        while left[longest]:
            content, room, n = [longest], capacity - longest, longest
            while room > 0:
                n = min(n, room)
                while n and left[n] <= content.count(n):
                    n -= 1
                if not n:
                    break
                content.append(n)
                room -= n
            fix(min(left[n] // content.count(n) for n in set(content)), content)
    return plan


def lay_out(counts: np.ndarray, capacity: int) -> Layout:
    """Where the pieces of each length and rank go under ``plan_sequences``."""
    before = np.cumsum(counts) - counts
    used = np.zeros(len(counts), np.int64)
    runs, sequence = [], 0
    for copies, lengths in plan_sequences(counts, capacity):
        offset = 0
        for n in lengths:
            runs.append((before[n] + used[n], sequence, offset))
            used[n] += copies
            offset += n
        sequence += copies
    first, at, offset = np.array(sorted(runs), np.int64).reshape(-1, 3).T
    return Layout(first, at, offset, sequence)


def pack(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text: str = "text", capacity: int = 1024, end_id: int = 2,
         special_tokens: dict[str, int] | None = None) -> DataFrame:
    """Pieces of all documents with their ``sequence_id`` and ``offset`` there; see ``tokenize`` for the other columns.

    Texts are tokenised once. Repeated rows are packed as often as they come.
    """
    checkpoint_root(docs.sparkSession)
    pieces = tokenize(docs, ranks_path, id_column, text, capacity, end_id, special_tokens).checkpoint()
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row for each length
        counts[row["length"]] = row["n"]
    layout, shorter = lay_out(counts, capacity), np.cumsum(counts) - counts
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = pieces.join(per_task.withColumn("earlier", F.sum("n").over(earlier) - F.col("n")), ["length", "task"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = shorter[length.to_numpy()] + rank.to_numpy()
        run = np.searchsorted(layout.first, key, side="right") - 1
        return pd.DataFrame({"sequence_id": layout.sequence[run] + key - layout.first[run], "offset": layout.offset[run]})
    return ranked.withColumn("place", place("length", F.col("earlier") + F.col("nth"))).select(
        F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
