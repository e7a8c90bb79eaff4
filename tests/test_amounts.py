from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from auditkit.functions import amounts as A
from pyspark.sql import functions as F

D = Decimal

# days, premium, discount, rate -> gross, base, tax, net
CASES = [
    ("10", "1000", "-500", "5", "10000.00", "9500.00", "475.00", "9975.00"),
    ("1", "0.005", "0", "0", "0.01", "0.01", "0.00", "0.01"),
    ("3", "33.335", "-0.005", "19", "100.01", "100.01", "19.00", "119.01"),
    ("1", "100", "-150", "19", "100.00", "-50.00", "-9.50", "-59.50"),
    ("1", "100", "-100", "19", "100.00", "0.00", "0.00", "0.00"),
    ("1", "100", "0", "-19", "100.00", "100.00", "19.00", "119.00"),
    ("1", "100", "10", None, "100.00", "110.00", "0.00", "110.00"),
    ("1", "0.10", "0", "5", "0.10", "0.10", "0.01", "0.11"),
    ("1", "0.10", "-0.20", "5", "0.10", "-0.10", "-0.01", "-0.11"),
    ("1.5", "0.003333", "0", "0", "0.00", "0.00", "0.00", "0.00"),
    (None, "100", None, "5", "0.00", "0.00", "0.00", "0.00"),
]


def _compute(spark, rows):
    df = spark.createDataFrame(
        rows, "days decimal(18,6), premium decimal(18,6), discount decimal(18,6), rate decimal(7,4)")
    df = df.withColumn("gross", A.prorate(F.col("days"), F.col("premium")))
    df = df.withColumn("base", A.apply_discount(F.col("gross"), F.col("discount")))
    df = df.withColumn("tax", A.signed_tax(F.col("base"), F.col("rate")))
    df = df.withColumn("net", A.net_amount(F.col("base"), F.col("tax")))
    return df.select("gross", "base", "tax", "net").collect()


def _d(x):
    return None if x is None else D(x)


def test_golden_amounts(spark):
    rows = [tuple(_d(x) for x in c[:4]) for c in CASES]
    got = _compute(spark, rows)
    for case, r in zip(CASES, got):
        assert tuple(r) == tuple(D(x) for x in case[4:]), case


def _r2(x: Decimal) -> Decimal:
    return x.quantize(D("0.01"), rounding=ROUND_HALF_UP)


def _z(v):
    return v if v is not None else D(0)


def _expected(days, premium, discount, rate):
    z = _z
    gross = _r2(z(days) * z(premium))
    base = _r2(gross + z(discount))
    if z(rate) == 0 or base == 0:
        tax = D("0.00")
    else:
        tax = _r2(abs(rate) / 100 * abs(base)) * (1 if base > 0 else -1)
    return gross, base, tax, _r2(base + tax)


money = st.decimals(min_value=D("-99999.999999"), max_value=D("99999.999999"), places=6,
                    allow_nan=False, allow_infinity=False)
rate = st.sampled_from([None, D(0), D(5), D(16), D(19), D(-19), D("12.3456")])


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), money), st.one_of(st.none(), money),
                          st.one_of(st.none(), money), rate), min_size=150, max_size=150))
def test_amounts_match_python_decimal(spark, rows):
    got = _compute(spark, rows)
    for inp, r in zip(rows, got):
        assert tuple(r) == _expected(*inp), inp


def test_tax_is_odd_in_the_base(spark):
    rows = [(D(1), D(b), D(0), D(r)) for b in ("0.10", "33.335", "12345.675") for r in ("5", "19")]
    neg = [(D(1), -p, d, r) for (_, p, d, r) in rows]
    pos, negs = _compute(spark, rows), _compute(spark, neg)
    for a, b in zip(pos, negs):
        assert a.tax == -b.tax


@pytest.mark.parametrize("declared,expected,ok", [
    ("10000.01", "10000.00", True), ("9999.99", "10000.00", True),
    ("10000.011", "10000.00", False), (None, "0.01", True), (None, "0.02", False)])
def test_tolerance_is_absolute_and_inclusive(spark, declared, expected, ok):
    df = spark.createDataFrame([(_d(declared), _d(expected))], "a decimal(18,6), b decimal(18,2)")
    got = df.select(A.within_tolerance(F.col("a"), F.col("b"), D("0.01"))).collect()[0][0]
    assert got is ok
