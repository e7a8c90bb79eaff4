"""Laws of the audit: row counts, independence from partitioning, and a hot
key holding a third of all lines."""

import json
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from auditkit.plans import billing as B
from auditkit.plans import queries as Q
from tests.builders import base_payload, feed, payload, registry, staged
from tests.compare import normalise, spark_rows


def test_rows_equal_sum_of_feed_matches(spark, sf001):
    records = Q.adjustment_records(spark, sf001)
    fed = Q.affiliate_feed_clean(spark, sf001).where(F.col("cod_usuario").isNotNull()) \
        .groupBy("cod_usuario").count()
    expected = (records.join(fed, "cod_usuario", "left")
                .select(F.sum(F.greatest(F.coalesce("count", F.lit(0)), F.lit(1)))).collect()[0][0])
    assert Q.billing_audit(spark, sf001).count() == expected


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = normalise(spark_rows(Q.billing_audit_all_loads(spark, sf001)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = normalise(spark_rows(Q.billing_audit_all_loads(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_verdict_does_not_depend_on_rule_order(spark, sf001):
    from auditkit.operators.rules import verdict
    recs = B.with_duplicate_counts(Q.adjustment_records(spark, sf001))
    rules = B.audit_rules()
    a = recs.select(verdict(rules).alias("v")).groupBy("v").count().collect()
    b = recs.select(verdict(list(reversed(rules))).alias("v")).groupBy("v").count().collect()
    assert sorted(a) == sorted(b)


def test_hot_code_and_holder(spark):
    # Made-up lines: one placeholder code and holder carry a third of the
    # lines, spread over months so duplicate groups stay mixed.
    rows, n = [], 600
    for i in range(n):
        hot = i % 3 == 0
        month = (i // 3) % 12 + 1
        start = f"2024-{month:02d}-01"
        end = f"2024-{month:02d}-28"
        p = payload(tit_id="HOT" if hot else f"H{i}", cod_usuario="AF0000000100" if hot else f"U{i}",
                    nov_tipo="RET" if i % 2 else "AJE_POS", nov_fec_ini_facturacion=start,
                    nov_fec_fin_facturacion=end, nov_fec_ini_periodo=start,
                    nov_fec_fin_periodo=f"2024-{month:02d}-10")
        rows.append((1, i + 1, 1, p))
    rows.append((10, 1, 1, base_payload("AF0000000100", "CC", "777")))
    feed_rows = [("AF0000000100", "CC", "200", 1, Decimal(r), "ALTA", None, "x") for r in (5, 19, 0)]
    st, loads, fd = staged(spark, rows), registry(spark), feed(spark, feed_rows)
    out = B.billing_audit(st, loads, fd, sort=False)
    hot = out.where(F.col("cod_usuario") == "AF0000000100")
    assert hot.count() == (n // 3) * 3
    assert out.where(F.col("cod_usuario") != "AF0000000100").count() == n - n // 3
    expected = Counter()
    for _, _, _, p in rows[:-1]:
        d = json.loads(p)
        key = tuple(d[B.ADJUSTMENT_FIELDS[k].key] for k in (0, 1, 5, 15))
        expected[key] += 1
    for r in out.select("tit_tipo_id", "tit_id", "nov_tipo", "nov_fec_ini_facturacion",
                        "cnt_duplicados").collect():
        key = (r.tit_tipo_id, r.tit_id, r.nov_tipo, str(r.nov_fec_ini_facturacion))
        assert r.cnt_duplicados == expected[key]
    assert {r.estado_validacion_manual for r in hot.collect()} == {"NO OK"}
    assert {r.ben_id_cross for r in hot.collect()} == {"200"}


def test_implied_rate_too_large_is_reported_not_fatal(spark):
    from auditkit.plans import reports as P
    rows = spark.createDataFrame(
        [(1, 1, Decimal("19"), Decimal("0.000001"), Decimal("900000")),
         (1, 2, Decimal("19"), Decimal("100"), Decimal("19"))],
        "load_id bigint, linea bigint, iva_pct decimal(7,4), nov_valor_con_dcto decimal(18,6), "
        "nov_iva decimal(18,6)")
    got = P.implied_tax_rates(rows).collect()
    assert [(r.linea, r.implied_pct) for r in got] == [(1, None)]
