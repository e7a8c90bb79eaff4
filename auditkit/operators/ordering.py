"""Global ordering and gap-free ranks without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the data is range-partitioned and sorted once, materialised with a
reliable checkpoint so partition contents are fixed, and each row's rank is
its partition's offset (from a per-partition count, one row per partition)
plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditkit.session import checkpoint_root


def review_sort_keys(ascending_nulls_last: list[str],
                     descending: list[str]) -> list[Column]:
    return ([F.col(c).desc_nulls_last() for c in descending]
            + [F.col(c).asc_nulls_last() for c in ascending_nulls_last])


def rank_in_order(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ranks 1..n following ``order``; tied rows take adjacent ranks."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    with_pos = (ordered.withColumn("__pid", F.spark_partition_id())
                .withColumn("__mid", F.monotonically_increasing_id()))
    sizes = with_pos.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the running total fits in a single task.
    offsets = sizes.withColumn(
        "__off", F.coalesce(F.sum("__n").over(
            Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    ranked = with_pos.join(F.broadcast(offsets.select("__pid", "__off")), "__pid")
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (ranked.withColumn(rank_col, (F.col("__off") + local + 1).cast("long"))
            .drop("__pid", "__mid", "__off"))


BLOCK = "__block"


def in_blocks(df: DataFrame, order: list[str]) -> DataFrame:
    """Rows dealt into blocks that follow each other in ``order``, of about equal size whatever the keys.

    Running values over a key's rows then need no task to hold them all: each
    block is worked through on its own, and what it passes on to the next ones
    is a single row. The blocks are checkpointed, so that they stay as they are.
    """
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*order).withColumn(BLOCK, F.spark_partition_id()).checkpoint()


def running_total(df: DataFrame, keys: list[str], order: list[str], value: str, output: str) -> DataFrame:
    """Add the sum of ``value`` over the rows of the same key that come before each row.

    ``keys`` and ``value`` are never null; ``order`` tells a key's rows apart.
    """
    rows = in_blocks(df, keys + order)
    blocks = rows.groupBy(*keys, BLOCK).agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy(*keys, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    passed = blocks.select(*keys, BLOCK, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__passed"))
    return rows.withColumn("__own", F.coalesce(F.sum(value).over(own), F.lit(0))).join(passed, [*keys, BLOCK]) \
        .withColumn(output, F.col("__own") + F.col("__passed")).drop("__own", "__passed", BLOCK)


def filled_forward(df: DataFrame, keys: list[str], position: str, columns: list[str], following: str) -> DataFrame:
    """Replace nulls in ``columns`` by the last value before them, and add the next row's ``position``.

    Both look only at rows of the same key, in order of ``position``. Among rows
    of one position, the last one knows the values of all of them.
    """
    rows = in_blocks(df, [*keys, position])
    own = Window.partitionBy(*keys, BLOCK).orderBy(position, *[F.col(c).isNull() for c in columns])
    other = Window.partitionBy(*keys).orderBy(BLOCK)
    latest = lambda c, window: F.last(c, ignorenulls=True).over(window)
    summary = rows.groupBy(*keys, BLOCK).agg(F.min(position).alias("__first"), *[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col(position))).alias(f"__{c}") for c in columns])
    passed = summary.select(*keys, BLOCK, F.lead("__first").over(other).alias("__next"), *[
        latest(f"__{c}", other.rowsBetween(Window.unboundedPreceding, -1)).alias(f"__{c}") for c in columns])
    filled = rows.withColumns({following: F.lead(position).over(own), **{
        c: latest(c, own.rowsBetween(Window.unboundedPreceding, 0)) for c in columns}}).join(passed, [*keys, BLOCK])
    return filled.withColumns({following: F.coalesce(following, "__next"), **{c: F.coalesce(c, f"__{c}") for c in columns}}) \
        .drop(BLOCK, "__next", *[f"__{c}" for c in columns])
