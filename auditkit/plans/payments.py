"""Payments of the collecting bank against what was billed.

Payment lines are staged like all others, as JSON text. Whatever is staged
again, as a line or as a whole file, counts once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.operators import keys as K
from auditkit.operators.fields import (CORRUPT, DATE, DECIMAL, TEXT, FieldSpec, clean_fields,
                                       extract_json_fields, first_bad_field, type_fields)
from auditkit.operators.ordering import filled_forward, running_total
from auditkit.operators.staging import keep_live_rows, spread_for_parsing
from auditkit.plans.billing import FIELD_NAMES

PAYMENT_FIELDS = [
    FieldSpec("CODIGO", "cod_usuario", TEXT, 1),
    FieldSpec("REFERENCIA_PAGO", "referencia", TEXT, 2),
    FieldSpec("VALOR_PAGADO", "valor_pagado", DECIMAL, 3),
    FieldSpec("FECHA_PAGO", "fecha_pago", DATE, 4),
]
NAMES = [f.name for f in PAYMENT_FIELDS]


def _parsed(staged: DataFrame) -> DataFrame:
    lines = spread_for_parsing(keep_live_rows(staged).select("load_id", "linea", "estado", "valor"))
    return clean_fields(extract_json_fields(lines, "valor", PAYMENT_FIELDS), NAMES)


def payments(staged: DataFrame) -> DataFrame:
    """Each different payment with a code, an amount and a date; other lines are left out."""
    return _readable(staged).select(*NAMES).distinct()


def _readable(staged: DataFrame) -> DataFrame:
    readable = type_fields(_parsed(staged).where(F.col(CORRUPT).isNull()), PAYMENT_FIELDS)
    return readable.where(K.all_set(["cod_usuario", "valor_pagado", "fecha_pago"]))


def unreadable(staged: DataFrame) -> DataFrame:
    """Live payment lines with a broken payload, amount or date, with the reason and the field's number.

    Header lines, whose code is its own title, are none of these.
    """
    number, date = (first_bad_field(PAYMENT_FIELDS, kind) for kind in (DECIMAL, DATE))
    reason = F.when(F.col(CORRUPT).isNotNull(), "bad_json") \
        .when(F.col("cod_usuario") == PAYMENT_FIELDS[0].key, None) \
        .when(number.isNotNull(), "bad_number").when(date.isNotNull(), "bad_date")
    field = F.when(F.col("reason") == "bad_number", number).when(F.col("reason") == "bad_date", date)
    return _parsed(staged).withColumn("reason", reason).where("reason is not null") \
        .select("load_id", "linea", "estado", "reason", field.cast("int").alias("field"), "valor")


def billed_months(records: DataFrame) -> DataFrame:
    """Different lines and their net amount per user code and month."""
    keys = ["cod_usuario", "anio", "mes"]
    return records.where(K.all_set(keys)).select(*FIELD_NAMES, "anio", "mes").distinct() \
        .groupBy(*keys).agg(F.count("*").alias("lines"), F.sum("nov_valor_neto").alias("billed_net"))


def reconcile(records: DataFrame, paid: DataFrame, tolerance: Decimal = Decimal("0.01")) -> DataFrame:
    """Billed and paid amounts per user code and month, and whether they agree.

    ``status`` is 'unknown' where nothing was billed, otherwise 'unpaid',
    'overpaid' or, within the tolerance, 'settled'. Repeats are removed on all
    fields and sums start before rows move, so a code with many lines is no burden.
    """
    keys = ["cod_usuario", "anio", "mes"]
    billed = billed_months(records)
    received = paid.groupBy("cod_usuario", F.year("fecha_pago").alias("anio"), F.month("fecha_pago").alias("mes")) \
        .agg(F.count("*").alias("payments"), F.sum("valor_pagado").alias("paid"))
    none = F.lit(0).cast("decimal(28,6)")
    both = billed.join(received, keys, "full").select(
        *keys, F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        F.coalesce("billed_net", none).alias("billed_net"), F.coalesce("paid", none).alias("paid"))
    over = F.col("paid") - F.col("billed_net")
    return both.withColumn("status", F.when(F.col("lines") == 0, "unknown").when(over < -tolerance, "unpaid")
                           .when(over > tolerance, "overpaid").otherwise("settled"))


def allocate(records: DataFrame, staged: DataFrame) -> DataFrame:
    """Which payment settles which billed month, oldest first, and what stays open or unused.

    Billed months and refunds are debts; payments and months with a negative
    amount are credits. Both queue up per user code, and each takes up the
    stretch of the running total that its amount adds. Where a debt's stretch
    and a credit's overlap, one settles the other. The starts of all stretches,
    in order, part the total into the rows of the result, so that no debt is
    paired with credits it doesn't meet.
    """
    months = billed_months(records).where("billed_net <> 0").select(
        "cod_usuario", F.make_date("anio", "mes", F.lit(1)).alias("date"), F.lit(None).cast("long").alias("load_id"), F.lit(None).cast("long").alias("linea"),
        F.col("billed_net").alias("value"), F.lit(None).cast("string").alias("referencia"), F.lit(False).alias("paid"))
    paid = _readable(staged).where("valor_pagado <> 0").groupBy(*NAMES).agg(F.min(F.struct("load_id", "linea")).alias("line")) \
        .select("cod_usuario", F.col("fecha_pago").alias("date"), "line.*", F.col("valor_pagado").alias("value"), "referencia", F.lit(True).alias("paid"))
    entries = months.unionByName(paid).withColumns({"owes": (F.col("value") > 0) != F.col("paid"), "amount": F.abs("value").cast("decimal(28,6)")})
    queued = running_total(entries, ["cod_usuario", "owes"], ["date", "paid", "load_id", "linea", "value", "referencia"], "amount", "start")

    of = F.struct("date", "load_id", "linea")
    starts = queued.select("cod_usuario", "start", F.when(F.col("owes"), of).alias("debt"), F.when(~F.col("owes"), of).alias("credit"))
    # Where a queue ends, its last entry does.
    nothing = F.struct(*[F.lit(None).cast(kind).alias(name) for name, kind in (("date", "date"), ("load_id", "long"), ("linea", "long"))])
    ends = entries.groupBy("cod_usuario", "owes").agg(F.sum("amount").alias("start")).select(
        "cod_usuario", "start", F.when(F.col("owes"), nothing).alias("debt"), F.when(~F.col("owes"), nothing).alias("credit"))
    met = filled_forward(starts.unionByName(ends), ["cod_usuario"], "start", ["debt", "credit"], "stop").where("stop > start")
    return met.select("cod_usuario", *[F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("debt", "credit") for name in ("date", "load_id", "linea")],
                      (F.col("stop") - F.col("start")).cast("decimal(28,6)").alias("amount"))
