"""Strict typing of cleaned text.

A value either has the expected shape and converts exactly, or it is bad.
Each helper returns the typed value and a "bad" predicate, so callers can
either fail the job (``raise_error``) or set the row aside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditkit.functions.text import full_match

# Sign, digits with an optional fraction (either side may be empty, not both)
# and an optional exponent. NaN, infinities, commas and currency signs fail.
DECIMAL_SHAPE = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Year-month-day with dashes, optionally followed by a space or T and a time.
DATE_SHAPE = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
              r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,9})?)?)?")


def decimal_value(c: Column, precision: int = 18, scale: int = 6) -> Column:
    """Exact decimal of a cleaned value, rounded half away from zero.

    NULL for NULL input and for anything malformed or too large; use
    :func:`decimal_bad` to tell the two apart.
    """
    dt = T.DecimalType(precision, scale)
    return F.when(full_match(c, DECIMAL_SHAPE), c.try_cast(dt))


def decimal_bad(c: Column, precision: int = 18, scale: int = 6) -> Column:
    """True for a non-NULL value that is not a decimal fitting the type."""
    return c.isNotNull() & decimal_value(c, precision, scale).isNull()


def date_value(c: Column) -> Column:
    """Calendar date of a cleaned ``YYYY-MM-DD[ time]`` value, else NULL."""
    return F.when(full_match(c, DATE_SHAPE),
                  F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def date_bad(c: Column) -> Column:
    """True for a non-NULL value that is not a real calendar date."""
    return c.isNotNull() & date_value(c).isNull()


def or_fail(value: Column, bad: Column, message: Column) -> Column:
    """``value``, but abort the job on a row where ``bad`` holds."""
    return F.when(bad, F.raise_error(message)).otherwise(value)


def to_decimal(c: Column, precision: int = 18, scale: int = 6) -> Column:
    """Strict exact decimal of cleaned text: NULL stays NULL, malformed or
    oversized text aborts the job."""
    msg = F.concat(F.lit(f"not a decimal({precision},{scale}): "), c)
    return or_fail(decimal_value(c, precision, scale), decimal_bad(c, precision, scale), msg)


def to_calendar_date(c: Column, fmt: str | None = None) -> Column:
    """Strict date of cleaned text: ``YYYY-MM-DD[ time]`` by default, or the
    given pattern; NULL stays NULL, anything else aborts the job."""
    value = date_value(c) if fmt is None else F.try_to_date(c, fmt)
    msg = F.concat(F.lit("not a calendar date: "), c)
    return or_fail(value, c.isNotNull() & value.isNull(), msg)
