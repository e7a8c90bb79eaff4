"""Mixing the sources of a corpus to target weights.

A source's weight is its share of all tokens raised to an exponent between 0
and 1 and normalised: 1 keeps the shares, smaller values even them out, so
that small sources are repeated. The exponent is found by bisection as the
smallest one that respects a limit on repetition, or the largest one that
reaches a target entropy. Each source is then read in passes. A pass is a
permutation of the source's blocks of documents, and the last pass ends where
the source's token budget does.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditkit.session import checkpoint_root


def bisect_exponent(meets: Callable[[list[float]], list[bool]], sections: int = 16, rounds: int = 5) -> float:
    """The least exponent of [0, 1] for which ``meets`` holds, given that it then holds for all larger ones.

    Each round asks for the bounds of several sections at once, since a round
    is a pass over the table of sources. 1 if no exponent tried meets the condition.
    """
    low, high = 0.0, 1.0
    if meets([0.0])[0]:
        return 0.0
    for _ in range(rounds):
        tried = [low + (high - low) * i / sections for i in range(1, sections)]
        answers = [*meets(tried), True]
        at = answers.index(True)
        low, high = ([low, *tried][at], [*tried, high][at])
    return high


def choose_exponent(sources: DataFrame, tokens: str = "tokens", max_passes: float | None = None,
                    min_entropy: float | None = None) -> float:
    """The exponent for a table with the tokens of each source.

    With ``max_passes``: the most even weights for which no source is read more
    often than that while the source read least is read once in full. With
    ``min_entropy``, from 0 to 1 as a share of the largest possible: the weights
    nearest to the actual shares whose entropy reaches it.
    """
    if (max_passes is None) == (min_entropy is None):
        raise ValueError("give either max_passes or min_entropy")
    total = F.sum(tokens)
    size = sources.agg(total.cast("double").alias("all"), F.count("*").alias("n"), F.min(tokens).alias("least"), F.max(tokens).alias("most")).first()
    if not size["n"] or size["n"] == 1:
        return 1.0
    if max_passes is not None:
        # Passes of the smallest source: only the extremes matter, so no further look at the table is needed.
        return bisect_exponent(lambda tried: [(size["most"] / size["least"]) ** (1 - a) <= max_passes for a in tried])
    log_share = F.log(F.col(tokens) / size["all"])

    def even_enough(tried: list[float]) -> list[bool]:
        terms = [x for i, a in enumerate(tried) for x in (
            F.sum(F.exp(a * log_share)).alias(f"z{i}"), F.sum(a * log_share * F.exp(a * log_share)).alias(f"e{i}"))]
        row = sources.agg(F.log(F.lit(float(size["n"]))).alias("limit"), *terms).select("limit", *[
            (F.log(f"z{i}") - F.col(f"e{i}") / F.col(f"z{i}")).alias(f"h{i}") for i in range(len(tried))]).first()
        return [row[f"h{i}"] >= min_entropy * row["limit"] for i in range(len(tried))]
    # Entropy falls as the exponent grows, so look for the least exponent's mirror image.
    return 1 - bisect_exponent(lambda tried: even_enough([1 - a for a in tried]))


def mix(docs: DataFrame, source: str = "source", text: str = "text", id_column: str = "doc_id",
        tokens: Column | None = None, max_passes: float | None = 2.0, min_entropy: float | None = None,
        budget: int | None = None, block_documents: int = 1000, seed: int = 0) -> DataFrame:
    """``docs``, each row once for every pass that reads it, with ``mix_pass`` and ``mix_position``.

    Rows in order of ``mix_position``, from 0 to 1, hold the sources in about
    their target weights in every stretch. ``tokens`` counts a row's tokens
    (default: its words). ``budget`` is the number of tokens to read; by
    default it is the smallest with which every document is read at least
    once, so that nothing is lost. Null sources form a source of their own;
    rows without tokens count as one token. Existing columns with the two
    names are replaced.

    A source's blocks are dealt by hash and hold about ``block_documents``
    documents, so that large sources are spread over many tasks; only the table
    of blocks is ordered by source.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("mix_pass", "mix_position")
    count = F.regexp_count(F.col(text), F.lit(r"\S+")) if tokens is None else tokens
    # The document travels as one struct, so that no column name of its own can clash.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source).cast("string").alias("source"),
                       F.greatest(F.coalesce(count, F.lit(1)), F.lit(1)).cast("long").alias("tokens"),
                       F.xxhash64(F.lit(seed), id_column, text).alias("draw"))
    sources = rows.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents")).checkpoint()
    exponent = choose_exponent(sources, max_passes=max_passes, min_entropy=min_entropy)
    scale = sources.agg(F.max("tokens").alias("most"), F.sum(F.pow("tokens", F.lit(exponent))).alias("z"),
                        F.max("documents").alias("documents")).first()
    if budget is None:
        passes = F.pow(F.lit(float(scale["most"] or 1)) / F.col("tokens"), F.lit(1 - exponent))
    else:
        passes = F.pow("tokens", F.lit(exponent)) / F.lit(scale["z"] or 1.0) * budget / F.col("tokens")
    block = F.pmod("draw", F.lit(max(1, -(-(scale["documents"] or 1) // block_documents)))).alias("block")

    # One row for each block and pass: where the block starts in that pass, and where the pass ends.
    own = sources.select(F.col("source").alias("of"), F.col("tokens").alias("source_tokens"), F.round(passes, 6).alias("passes"))
    blocks = rows.groupBy("source", block).agg(F.sum("tokens").alias("block_tokens"))
    turns = blocks.join(own, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "mix_pass", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil("passes").cast("int")))))
    permuted = Window.partitionBy("source", "mix_pass").orderBy(F.xxhash64(F.lit(seed), "mix_pass", "block"), "block")
    ends = F.round(F.least(F.lit(1.0), F.col("passes") - F.col("mix_pass") + 1) * F.col("source_tokens"))
    turns = turns.withColumn("starts", F.sum("block_tokens").over(permuted) - F.col("block_tokens")).withColumn("ends", ends) \
        .where("starts < ends").select("of", F.col("block").alias("in_block"), "mix_pass", "starts", "ends", "source_tokens", "passes")

    read = rows.select("*", block).join(turns, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in_block")))
    shuffled = Window.partitionBy("source", "block", "mix_pass").orderBy(F.xxhash64("mix_pass", "draw")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = F.col("starts") + F.sum("tokens").over(shuffled) - F.col("tokens")
    position = (F.col("mix_pass") - 1 + F.col("at") / F.col("source_tokens")) / F.col("passes")
    return read.withColumn("at", at).where("at < ends").select("doc.*", "mix_pass", position.alias("mix_position"))
