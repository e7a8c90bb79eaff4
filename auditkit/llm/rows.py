"""What tells the rows of a table of documents apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(id_column: str, text: str) -> Column:
    """(``id``, ``hash``) of a document, equal only for rows that repeat.

    Among billions of documents some hashes of different texts are equal; with
    the id beside it, that can't make one document pass for another. Null ids
    equal each other here, as parts of a struct do.
    """
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(id_column, text).alias("hash"))
