"""Embedding columns as fixed-point integers, whose sums and products don't depend on the order of rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fixed_point(vector: Column, scale: float, offset: int = 0, bits: int = 40) -> Column:
    """``floor(scale * entry) + offset`` of every entry, as an array of longs.

    Null for vectors that are null or empty or hold a null or non-finite entry.
    Entries beyond ``bits`` bits are held at that bound, so that sums of them fit a long.
    """
    bound = float(1 << bits)
    usable = (F.size(vector) > 0) & F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    whole = lambda v: F.floor(F.greatest(F.lit(-bound), F.least(F.lit(bound), v.cast("double") * scale))).cast("long") + offset
    return F.when(usable, F.transform(vector, whole))


def commonest_length(rows: DataFrame, vector: str) -> int:
    """Length that most vectors have, the longer one if two are as common; 0 without vectors."""
    first = rows.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return first["length"] if first else 0


def matrix_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, none of them null, as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
