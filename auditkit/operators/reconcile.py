"""Looking records up in reference data and cross-checking identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditkit.functions.text import blank_to_null, trim_spaces

JOIN_KEY = "__code_key"


def prepare_feed(feed: DataFrame) -> DataFrame:
    """The updates feed ready for lookup; every row kept, none deduplicated.

    The code is trimmed (an all-space code stays ''), the identity is
    trimmed with '' made NULL, and the other columns pass through.
    """
    return feed.select(
        trim_spaces(F.col("codigo")).alias("cod_usuario"),
        blank_to_null(F.col("cod_tip_id_ben")).alias("ben_tipo_id_mv"),
        blank_to_null(F.col("id_ben")).alias("ben_id_mv"),
        F.col("dias_laborados"),
        F.col("iva").alias("iva_pct_mv"),
        F.col("tipo_novedad").alias("tipo_novedad_diaria"),
        F.col("fecha_novedad"),
        F.col("justificacion"),
    )


def code_key(code: Column) -> Column:
    """Join key of a non-NULL trimmed code; 'k' keeps it apart from fillers."""
    return F.concat(F.lit("k"), trim_spaces(code))


def with_code_key(df: DataFrame, code_col: str = "cod_usuario",
                  row_id: tuple[str, ...] = ("load_id", "linea")) -> DataFrame:
    """Add the lookup key to the driving side.

    A NULL code matches nothing. Instead of hashing all such rows to one
    partition, each gets a filler key ('n' + its lineage) that no reference
    key can equal.
    """
    filler = F.concat(F.lit("n"), *[F.coalesce(F.col(c).cast("string"), F.lit("~"))
                                   for c in row_id])
    c = F.col(code_col)
    return df.withColumn(JOIN_KEY, F.when(c.isNotNull(), code_key(c)).otherwise(filler))


def lookup(df: DataFrame, ref: DataFrame, ref_code: str = "cod_usuario",
           carry: list[str] | None = None, found_col: str | None = None) -> DataFrame:
    """Left-join ``df`` (which has the lookup key) to ``ref`` on trimmed codes.

    Several matches multiply the row; none leaves NULLs. ``found_col``
    records whether a reference row matched, even if all its values are
    NULL. Adaptive execution broadcasts the reference side when its runtime
    size is small, and otherwise shuffles both sides on the key and splits
    partitions that a hot code makes too large.
    """
    carry = carry if carry is not None else [c for c in ref.columns if c != ref_code]
    right = ref.where(F.col(ref_code).isNotNull()).select(
        code_key(F.col(ref_code)).alias(JOIN_KEY),
        *([F.lit(1).alias(found_col)] if found_col else []),
        *carry)
    out = df.join(right, JOIN_KEY, "left")
    if found_col:
        out = out.withColumn(found_col, F.coalesce(F.col(found_col), F.lit(0)))
    return out


def match_flag(found: Column) -> Column:
    """1 when a reference row matched, else 0."""
    return F.when(found.isNotNull(), F.lit(1)).otherwise(F.lit(0))


def resolve_by_precedence(*candidates: Column) -> Column:
    """First non-NULL of the candidates, in order."""
    return F.coalesce(*candidates)


def identity_matches(pairs: list[tuple[Column, Column]]) -> Column:
    """Every declared value equals its resolved one after trimming, NULL as ''."""
    cond = F.lit(True)
    for declared, resolved in pairs:
        cond = cond & (F.coalesce(trim_spaces(declared), F.lit(""))
                       == F.coalesce(trim_spaces(resolved), F.lit("")))
    return cond
