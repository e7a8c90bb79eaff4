"""Declarative validation rules and the verdict.

A rule holds a *violation* predicate. A predicate that evaluates to NULL is
not a violation, as in a SQL ``CASE``: only explicit NULL tests fire on
missing values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditkit.functions.text import full_match


@dataclass(frozen=True)
class Rule:
    number: int
    name: str
    violation: Column

    def fires(self) -> Column:
        return F.coalesce(self.violation, F.lit(False))


def rule_required(number: int, name: str, *cols: str) -> Rule:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return Rule(number, name, cond)


def rule_lower_bound(number: int, name: str, col: str, bound, inclusive: bool,
                     required: bool = True) -> Rule:
    """Fails below ``bound`` (or at it when ``inclusive`` is False)."""
    c = F.col(col)
    low = c < F.lit(bound) if inclusive else c <= F.lit(bound)
    return Rule(number, name, (c.isNull() | low) if required else low)


def rule_date_order(number: int, name: str, start: str, end: str) -> Rule:
    return Rule(number, name, F.col(start) > F.col(end))


def rule_allowed_values(number: int, name: str, col: str, values: list[str]) -> Rule:
    return Rule(number, name, ~F.col(col).isin(values))


def pattern_violation(col: str, regex: str) -> Column:
    """Non-NULL and not wholly matching ``regex``; NULL is no violation."""
    c = F.col(col)
    return c.isNotNull() & ~full_match(c, regex)


def rule_pattern(number: int, name: str, checks: list[tuple[str, str]]) -> Rule:
    cond = F.lit(False)
    for col, regex in checks:
        cond = cond | pattern_violation(col, regex)
    return Rule(number, name, cond)


def rule_unique(number: int, name: str, count_col: str) -> Rule:
    return Rule(number, name, F.col(count_col) > F.lit(1))


def any_violation(rules: list[Rule]) -> Column:
    cond = F.lit(False)
    for r in rules:
        cond = cond | r.fires()
    return cond


def verdict(rules: list[Rule], ok: str = "OK", bad: str = "NO OK") -> Column:
    return F.when(any_violation(rules), F.lit(bad)).otherwise(F.lit(ok))


def with_verdict(df: DataFrame, rules: list[Rule], col: str = "estado_validacion_manual",
                 ok: str = "OK", bad: str = "NO OK") -> DataFrame:
    return df.withColumn(col, verdict(rules, ok, bad))


def failed_rules(rules: list[Rule]) -> Column:
    """Ascending array of the numbers of the rules a row breaks."""
    hits = F.array(*[F.when(r.fires(), F.lit(r.number)) for r in
                     sorted(rules, key=lambda r: r.number)])
    return F.filter(hits, lambda x: x.isNotNull())
