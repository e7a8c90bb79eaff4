"""Reading payload fields out of staged JSON text.

Payloads are parsed once per row with ``from_json`` into an all-string
struct, so nothing is inferred: keys match by exact code points (escaped and
raw forms of a character are the same key, decomposed accents are not), the
last of repeated keys wins, JSON null or a missing key gives NULL and a JSON
number keeps its text. A payload that is not a single JSON object lands in a
corrupt-record column instead of silently turning into NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditkit.functions.text import blank_to_null
from auditkit.functions.typing import (date_bad, date_value, decimal_bad,
                                       decimal_value)

CORRUPT = "_corrupt_payload"

TEXT, DECIMAL, DATE = "text", "decimal", "date"

# JSON whitespace around a document.
JSON_WHITESPACE = " \t\n\r"


# Everything up to a number outside strings, and the number. No part is read
# twice, so long payloads cost one pass.
BARE_NUMBER = r'''\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'''


def with_quoted_numbers(text: Column) -> Column:
    """A flat JSON object with its bare numbers as strings.

    The parser would read a bare fraction as a double, and so lose trailing
    zeros and all digits after about the fifteenth.
    """
    return F.when(text.rlike(r":\s*-?[0-9]"), F.regexp_replace(text, BARE_NUMBER, '$1"$2"')).otherwise(text)


def object_shaped(text: Column) -> Column:
    """Starts with '{' and ends with '}' once JSON whitespace is removed.

    Only the ends are inspected, so the check costs little on long payloads.
    """
    core = F.btrim(text, F.lit(JSON_WHITESPACE))
    return core.startswith("{") & core.endswith("}")


@dataclass(frozen=True)
class FieldSpec:
    """One payload key, the column it becomes and how it is typed."""
    key: str
    name: str
    kind: str = TEXT
    number: int | None = None


def extract_json_fields(df: DataFrame, payload: str, fields: list[FieldSpec],
                        corrupt_col: str = CORRUPT) -> DataFrame:
    """Add one raw string column per field plus the corrupt-record column.

    The parse sits inside a generator (``inline`` of a one-element array) so
    that filters on the extracted fields stay above it: otherwise Catalyst
    would push them below the projection and parse each payload again.
    """
    keys = []
    for f in fields:
        if f.key not in keys:
            keys.append(f.key)
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys]
                          + [T.StructField(corrupt_col, T.StringType())])
    parsed = F.from_json(with_quoted_numbers(F.col(payload)), schema,
                         {"mode": "PERMISSIVE",
                          "columnNameOfCorruptRecord": corrupt_col,
                          "allowSingleQuotes": "false"})
    base_cols = list(df.columns)
    out = df.select(*base_cols, F.inline(F.array(parsed)))
    out = out.toDF(*base_cols, *[f"__k{i}" for i in range(len(keys))], corrupt_col)
    text = F.col(payload)
    # The parser reads an empty payload as NULL, stops at the first object's
    # closing brace and takes NaN for a number. As the only element of an
    # array, a payload has to be one complete JSON value.
    one_value = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    corrupt = F.when(text.isNotNull() & (F.col(corrupt_col).isNotNull()
                                         | ~object_shaped(text) | ~one_value), text)
    return out.select(*base_cols,
                      *[F.col(f"__k{keys.index(f.key)}").alias(f.name) for f in fields],
                      corrupt.alias(corrupt_col))


def clean_fields(df: DataFrame, names: list[str]) -> DataFrame:
    """Trim U+0020 at both ends and make '' NULL, column by column."""
    return df.withColumns({n: blank_to_null(F.col(n)) for n in names})


def typed_value(f: FieldSpec, c: Column) -> Column:
    if f.kind == DECIMAL:
        return decimal_value(c)
    if f.kind == DATE:
        return date_value(c)
    return c


def bad_value(f: FieldSpec, c: Column) -> Column:
    if f.kind == DECIMAL:
        return decimal_bad(c)
    if f.kind == DATE:
        return date_bad(c)
    return F.lit(False)


def type_fields(df: DataFrame, fields: list[FieldSpec]) -> DataFrame:
    """Convert cleaned text columns to decimals and dates (bad values → NULL).

    Callers decide beforehand what happens to rows with bad values: fail
    the job or set the rows aside.
    """
    return df.withColumns({f.name: typed_value(f, F.col(f.name)).alias(f.name)
                           for f in fields if f.kind != TEXT})


def first_bad_field(fields: list[FieldSpec], kind: str) -> Column:
    """Number of the lowest field of ``kind`` holding a bad value, else NULL."""
    checks = [F.when(bad_value(f, F.col(f.name)), F.lit(f.number))
              for f in sorted(fields, key=lambda s: s.number) if f.kind == kind]
    return F.coalesce(*checks) if checks else F.lit(None).cast("int")


def drop_header_rows(df: DataFrame, key_col: str, header_text: str) -> DataFrame:
    """Drop rows whose raw, untrimmed key is NULL or equals its own title."""
    c = F.col(key_col)
    return df.where(c.isNotNull() & (c != F.lit(header_text)))


def drop_blank_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Drop rows whose trimmed key is NULL or empty."""
    return df.where(blank_to_null(F.col(key_col)).isNotNull())


def with_period(df: DataFrame, date_col: str, year_col: str = "anio",
                month_col: str = "mes") -> DataFrame:
    """Integer year and month of a date column (NULL when it is NULL)."""
    d = F.col(date_col)
    return df.withColumns({year_col: F.year(d).cast("int"),
                           month_col: F.month(d).cast("int")})
