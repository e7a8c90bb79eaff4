"""Text cleaning. Only U+0020 spaces are trimmed; tabs, newlines and
non-breaking spaces are part of the value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column | str) -> Column:
    """Strip U+0020 at both ends (Spark's ``trim`` removes only spaces)."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces at both ends and turn the empty string into NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def full_match(c: Column, body: str) -> Column:
    """True when the whole value matches ``body``.

    Anchored with ``\\A`` and ``\\z`` because Java's ``$`` also matches before
    a final newline, which would let ``"12\\n"`` pass a two-digit check.
    """
    return c.rlike(r"\A(?:" + body + r")\z")


def unambiguous_key(*cols: Column) -> Column:
    """One string that identifies a tuple of nullable strings exactly.

    Each part is length-prefixed, so no choice of separator can make two
    tuples collide, and NULL is distinct from every text.
    """
    parts = []
    for c in cols:
        parts.append(F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c),
                                F.lit("~")))
    return F.concat_ws("|", *parts)
