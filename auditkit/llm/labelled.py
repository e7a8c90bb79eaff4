"""Documents to learn from: all that have a label, or a bounded draw of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.session import checkpoint_root

BITMAP_BITS = 8 * 4096  # of what bitmap_construct_agg returns


def _usable(labels: DataFrame, label: str, id_column: str) -> DataFrame:
    """Each id that is labelled 0 or 1, with the lower of contradicting labels."""
    return labels.where(F.col(label).isin(0, 1)).groupBy(id_column).agg(F.min(label).cast("int").alias(label))


def all_labelled(docs: DataFrame, labels: DataFrame, label: str, id_column: str = "doc_id") -> DataFrame:
    """The columns of ``docs`` and the label of every document labelled 0 or 1.

    A bitmap of hashed ids, 16 bits for each label, goes to the tasks that read
    the documents and rules out nearly all without a label, so that few other
    texts are shuffled. The result is stored, as learning reads it repeatedly.
    Of an id's contradicting labels the lower one counts; a column of the
    label's name in ``docs`` is replaced.
    """
    checkpoint_root(docs.sparkSession)
    usable = _usable(labels, label, id_column)
    maps = 16 * usable.count() // BITMAP_BITS + 1
    slot = F.pmod(F.xxhash64(F.col(id_column).cast(docs.schema[id_column].dataType)), F.lit(maps * BITMAP_BITS))
    number, at = F.floor(slot / BITMAP_BITS).alias("number"), (slot % BITMAP_BITS).alias("at")
    bitmaps = usable.select(number, at).groupBy("number").agg(F.bitmap_construct_agg("at").alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(F.col("at") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), F.col("at") % 8)) % 2 == 1
    rows = docs.select(F.struct(*[c for c in docs.columns if c != label]).alias("doc"), number, at)
    likely = rows.join(F.broadcast(bitmaps), "number").where(is_set).select("doc.*")
    # Hashing the labels spares sorting the texts.
    return likely.join(usable.hint("shuffle_hash"), id_column).checkpoint()


def draw_labelled(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, id_column: str = "doc_id") -> DataFrame:
    """The columns of ``docs`` and the label of about ``max_rows`` documents labelled 0 or 1, drawn by hash of the id.

    All of them, if there are no more. Only the drawn ids go to the tasks that
    read the documents, so no text is shuffled. Of an id's contradicting labels
    the lower one counts; a column of the label's name in ``docs`` is replaced.
    """
    usable = _usable(labels, label, id_column)
    share = min(1.0, max_rows / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64(F.lit("labelled"), id_column), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.drop(label).join(F.broadcast(drawn), id_column)
