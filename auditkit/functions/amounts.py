"""Amount recalculation in exact decimals.

Inputs are ``decimal(18,6)`` and rates ``decimal(7,4)``; their products are
exact ``decimal(37,12)`` and ``decimal(29,8)``, so no digit is lost before
rounding. Every step rounds to cents half away from zero (Spark's ``round``
on decimals) and is cast back to ``decimal(18,2)``, and each step uses the
previous recomputed value, never the declared one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def zero() -> Column:
    return F.lit(Decimal("0"))


def z(c: Column) -> Column:
    """NULL read as zero."""
    return F.coalesce(c, zero())


def r2(c: Column) -> Column:
    """Round to two places, half away from zero, as ``decimal(18,2)``; NULL if it doesn't fit."""
    return F.round(c, 2).try_cast(MONEY)


def prorate(units: Column, unit_price: Column) -> Column:
    """Gross amount: days charged times the daily premium."""
    return r2(z(units) * z(unit_price))


def apply_discount(gross: Column, discount: Column) -> Column:
    """Discounted amount: the signed discount is added to the gross."""
    return r2(gross + z(discount))


def signed_tax(base: Column, rate_pct: Column) -> Column:
    """Tax on the discounted amount.

    Zero when the rate is NULL or zero, or the base is zero; otherwise the
    rounded absolute tax carries the sign of the base and the sign of the
    rate is ignored. Rounding is symmetric, so ``|rate| * base`` rounded
    equals the sign of the base times the rounded absolute product.
    """
    pct = F.abs(rate_pct) * F.lit(Decimal("0.01"))
    return F.when(F.coalesce(rate_pct, zero()) == zero(), zero().cast(MONEY)) \
        .when(base == zero(), zero().cast(MONEY)) \
        .otherwise(r2(pct * base))


def net_amount(base: Column, tax: Column) -> Column:
    """Net amount: the discounted amount plus its tax."""
    return r2(base + tax)


def within_tolerance(declared: Column, expected: Column, tol: Decimal) -> Column:
    """``|z(declared) - z(expected)| <= tol``: absolute, inclusive, never NULL."""
    return F.abs(z(declared) - z(expected)) <= F.lit(tol)


def signed_difference(declared: Column, expected: Column) -> Column:
    """``z(declared) - z(expected)`` as ``decimal(20,6)``."""
    return (z(declared) - z(expected)).cast("decimal(20,6)")
