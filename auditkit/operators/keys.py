"""Counting by key and keeping the newest row per key.

Both aggregate with a map-side partial step (a hash aggregate for counts,
a sort-based one for the struct maximum), so a hot key is pre-aggregated in
every task before the shuffle instead of landing whole in one task, as a
window partitioned by that key would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditkit.functions.text import unambiguous_key


def key_counts(df: DataFrame, keys: list[str], count_col: str = "cnt") -> DataFrame:
    """Rows per key; NULL is an ordinary group value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def all_set(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def with_duplicate_count(df: DataFrame, keys: list[str],
                         count_col: str = "cnt_duplicados",
                         row_id: list[str] | None = None,
                         eligible: Column | None = None,
                         counts_from: DataFrame | None = None) -> DataFrame:
    """Attach each row's group size; 0 when any key part is NULL.

    Counts are pre-aggregated by the key columns and joined back on one string
    key: a join on the aggregate's own key would rely on its partitioning,
    which adaptive execution can't split for a hot key. Rows with a
    NULL key part get a per-row filler key that cannot match, so they spread
    across partitions instead of all hashing to the NULL bucket. Adaptive
    execution broadcasts the counts when they are small at runtime and
    otherwise splits a partition that a hot key still makes too large.
    Rows outside ``eligible`` are neither counted nor given a count.
    ``counts_from`` supplies the rows to count when a narrower frame with
    the same rows and key columns is cheaper to produce than ``df``.
    """
    row_id = row_id or ["load_id", "linea"]
    jk = "__dup_key"
    filler = F.concat(F.lit("n"), *[F.coalesce(F.col(c).cast("string"), F.lit("~"))
                                   for c in row_id])
    counted = all_set(keys) if eligible is None else (all_set(keys) & eligible)
    keyed = df.withColumn(jk, F.when(counted, unambiguous_key(
        *[F.col(k).cast("string") for k in keys])).otherwise(filler))
    counts = ((df if counts_from is None else counts_from).where(counted)
              .groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
              .select(unambiguous_key(*[F.col(k).cast("string") for k in keys]).alias(jk), count_col))
    out = keyed.join(counts, jk, "left")
    return out.withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0).cast("long"))) \
        .drop(jk)


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str],
                   payload: list[str]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_by`` tuple.

    ``max`` over a struct compares field by field, so ``payload`` breaks any
    remaining tie deterministically. Unlike ``dropDuplicates`` the choice
    follows the order, and unlike a window it aggregates map-side.
    """
    fields = order_by + [p for p in payload if p not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col("__best")[c].alias(c) for c in fields])
