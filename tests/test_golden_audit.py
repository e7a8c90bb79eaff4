"""Hand-derived cases for typing, verdicts, lookups and order of the audit."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from auditkit.plans import billing as B
from tests.builders import MISSING, base_payload, baseline_inputs, payload

D = Decimal


def audit(spark, **kw):
    staged, loads, feed = baseline_inputs(spark, **kw)
    return B.billing_audit(staged, loads, feed).collect()


def one(spark, **kw):
    rows = audit(spark, **kw)
    assert len(rows) == 1, rows
    return rows[0]


def test_baseline(spark):
    r = one(spark)
    assert (r.anio, r.mes, r.cnt_duplicados, r.mv_encontrado) == (2024, 3, 1, 1)
    assert (r.calc_nov_valor_prorrateo, r.calc_nov_valor_con_dcto, r.calc_nov_iva,
            r.calc_nov_valor_neto) == (D("10000.00"), D("9500.00"), D("475.00"), D("9975.00"))
    assert all([r.aud_arch_ok_9, r.aud_arch_ok_11, r.aud_arch_ok_12, r.aud_arch_ok_13,
                r.aud_mv_ok_doc_ben])
    assert r.estado_validacion_manual == "OK"
    assert len(B.AUDIT_COLUMNS) == 43


@pytest.mark.parametrize("estado,load_id,kept", [(None, 1, True), (0, 1, False), (1, 2, False),
                                                 (2, 1, False)])
def test_row_selection(spark, estado, load_id, kept):
    staged, loads, feed = baseline_inputs(spark)
    staged = staged.where(F.col("load_id") != 1).unionByName(
        spark.createDataFrame([(load_id, 1, estado, payload())], staged.schema))
    assert (B.billing_audit(staged, loads, feed).count() == 1) is kept


def test_registry_is_not_consulted_for_the_audited_load(spark):
    r = one(spark, loads=[(10, "initial_base.csv", 1)])
    assert r.estado_validacion_manual == "OK"


@pytest.mark.parametrize("value", [MISSING, None])
def test_missing_code_drops_the_line(spark, value):
    assert audit(spark, line_payload=payload(cod_usuario=value)) == []


def test_null_payload_is_dropped(spark):
    staged, loads, feed = baseline_inputs(spark)
    staged = staged.unionByName(spark.createDataFrame([(1, 2, 1, None)], staged.schema))
    assert B.billing_audit(staged, loads, feed).count() == 1


def test_header_line_is_dropped(spark):
    header = payload(**{k: B.ADJUSTMENT_FIELDS[i].key for i, k in enumerate(B.FIELD_NAMES)})
    staged, loads, feed = baseline_inputs(spark, extra_staged=[(1, 0, 1, header)])
    assert B.billing_audit(staged, loads, feed).count() == 1


def test_padded_header_fails_the_job(spark):
    values = {k: B.ADJUSTMENT_FIELDS[i].key for i, k in enumerate(B.FIELD_NAMES)}
    values["cod_usuario"] = " " + values["cod_usuario"]
    staged, loads, feed = baseline_inputs(spark, extra_staged=[(1, 0, 1, payload(**values))])
    with pytest.raises(PySparkException):
        B.billing_audit(staged, loads, feed).collect()


@pytest.mark.parametrize("code", ["", "  "])
def test_blank_code_is_kept_and_matches_nothing(spark, code):
    r = one(spark, line_payload=payload(cod_usuario=code))
    assert r.cod_usuario is None and r.mv_encontrado == 0
    assert r.estado_validacion_manual == "OK"


def test_padded_code_is_trimmed(spark):
    assert one(spark, line_payload=payload(cod_usuario=" U1 ")).mv_encontrado == 1


def test_tab_stays_in_the_code(spark):
    r = one(spark, line_payload=payload(cod_usuario="U1\t"))
    assert r.cod_usuario == "U1\t" and r.mv_encontrado == 0


def test_unquoted_and_padded_numbers(spark):
    p = payload(nov_dias_cobrados=" 10 ")
    assert one(spark, line_payload=p).nov_dias_cobrados == D(10)
    p = payload().replace('"Días cobrados": "10"', '"Días cobrados": 10')
    assert one(spark, line_payload=p).nov_dias_cobrados == D(10)


@pytest.mark.parametrize("change", [
    {"nov_dias_cobrados": "abc"}, {"nov_dias_cobrados": "1,5"}, {"nov_iva": "$475"},
    {"nov_valor_neto": "N/A"}, {"nov_fec_fin_periodo": "2024-02-30"},
    {"nov_fec_fin_periodo": "2024"}, {"nov_fec_ini_facturacion": "15/03/2024"}])
def test_unparsable_values_fail_the_job(spark, change):
    staged, loads, feed = baseline_inputs(spark, line_payload=payload(**change))
    with pytest.raises(PySparkException):
        B.billing_audit(staged, loads, feed).collect()


def test_truncated_payload_fails_the_job(spark):
    # A payload cut off mid-line, made up for the test.
    staged, loads, feed = baseline_inputs(spark, line_payload=payload()[:120])
    with pytest.raises(PySparkException):
        B.billing_audit(staged, loads, feed).collect()


def test_date_with_time_part(spark):
    r = one(spark, line_payload=payload(nov_fec_fin_periodo="2024-03-10 00:00:00"))
    assert str(r.nov_fec_fin_periodo) == "2024-03-10"


def test_last_repeated_key_wins_and_escaped_keys_match(spark):
    p = payload().replace('"Tipo de Novedad": "AJE_POS"',
                          '"Tipo de Novedad": "XXX", "Tipo de Novedad": "RET"')
    r = one(spark, line_payload=p)
    assert r.nov_tipo == "RET" and r.estado_validacion_manual == "OK"
    escaped = payload().replace('"Código de usuario"', '"C\\u00f3digo de usuario"')
    assert one(spark, line_payload=escaped).cod_usuario == "U1"


def test_decomposed_key_does_not_match(spark):
    decomposed = payload().replace("Días cobrados", "Días cobrados")
    r = one(spark, line_payload=decomposed)
    assert r.nov_dias_cobrados is None and r.estado_validacion_manual == "NO OK"


@pytest.mark.parametrize("change,verdict", [
    ({"tit_id": ""}, "NO OK"), ({"ben_id": MISSING}, "NO OK"), ({"nov_grupo_etario": "  "}, "NO OK"),
    ({"nov_dias_cobrados": MISSING}, "NO OK"), ({"nov_dias_cobrados": "-1"}, "NO OK"),
    ({"nov_dias_cobrados": "0"}, "OK"), ({"nov_dias_cobrados": "1.5"}, "OK"),
    ({"nov_valor_prima_dia": MISSING}, "NO OK"), ({"nov_valor_prima_dia": "0"}, "NO OK"),
    ({"nov_valor_prima_dia": "-1"}, "NO OK"), ({"nov_fec_fin_periodo": MISSING}, "NO OK"),
    ({"nov_fec_ini_facturacion": MISSING}, "NO OK"), ({"nov_fec_fin_periodo": "2024-02-29"}, "NO OK"),
    ({"nov_fec_fin_periodo": "2024-03-01"}, "OK"), ({"nov_fec_fin_facturacion": "2024-02-29"}, "NO OK"),
    ({"nov_tipo": "aje_pos"}, "NO OK"), ({"nov_tipo": "XXX"}, "NO OK"), ({"nov_tipo": " RET "}, "OK"),
    ({"ser_dpto": "5"}, "NO OK"), ({"ser_dpto": "05\n"}, "NO OK"), ({"ser_ciudad": "0001"}, "NO OK"),
    ({"ser_dpto": MISSING, "ser_ciudad": MISSING}, "OK"),
    ({"ser_dpto": MISSING, "ser_ciudad": "1"}, "NO OK")])
def test_verdict_rules(spark, change, verdict):
    assert one(spark, line_payload=payload(**change)).estado_validacion_manual == verdict


def test_null_duplicate_key_counts_zero(spark):
    r = one(spark, line_payload=payload(nov_fec_ini_facturacion=MISSING))
    assert (r.anio, r.mes, r.cnt_duplicados) == (None, None, 0)
    assert one(spark, line_payload=payload(tit_id="")).cnt_duplicados == 0


def test_duplicates(spark):
    other_ben = (1, 2, 1, payload(ben_id="201"))
    rows = audit(spark, extra_staged=[other_ben])
    assert [(r.cnt_duplicados, r.estado_validacion_manual) for r in rows] == [(2, "NO OK")] * 2
    other_type = (1, 2, 1, payload(nov_tipo="RET"))
    rows = audit(spark, extra_staged=[other_type])
    assert {(r.cnt_duplicados, r.estado_validacion_manual) for r in rows} == {(1, "OK")}
    for extra in [(1, 2, 0, payload(ben_id="201")), (2, 2, 1, payload(ben_id="201"))]:
        rows = audit(spark, extra_staged=[extra])
        assert [(r.cnt_duplicados, r.estado_validacion_manual) for r in rows] == [(1, "OK")]


def test_declared_amount_tolerance(spark):
    r = one(spark, line_payload=payload(nov_valor_prorrateo="10000.011"))
    assert not r.aud_arch_ok_9 and r.aud_arch_ok_11 and r.estado_validacion_manual == "OK"
    assert one(spark, line_payload=payload(nov_valor_prorrateo="9999.99")).aud_arch_ok_9
    assert not one(spark, line_payload=payload(nov_iva=MISSING)).aud_arch_ok_12


def test_missing_tax_with_zero_rate(spark):
    feed = [("U1", "CC", "200", 10, D(0), "ALTA", None, "ok")]
    r = one(spark, line_payload=payload(nov_iva=MISSING), feed_rows=feed)
    assert r.aud_arch_ok_12 and not r.aud_arch_ok_13


def test_no_feed_row(spark):
    r = one(spark, feed_rows=[])
    assert r.mv_encontrado == 0 and r.calc_nov_iva == D("0.00")
    assert not r.aud_arch_ok_12 and not r.aud_arch_ok_13 and r.estado_validacion_manual == "OK"


def test_no_feed_and_no_base_identity_is_trivially_true(spark):
    staged, loads, feed = baseline_inputs(spark, feed_rows=[])
    staged = staged.where(F.col("load_id") == 1)
    r = B.billing_audit(staged, loads, feed).collect()[0]
    assert r.aud_mv_ok_doc_ben and r.ben_id_cross == "200"


def test_feed_identity_precedence(spark):
    feed = [("U1", "CC", "999", 10, D(5), "ALTA", None, "ok")]
    r = one(spark, feed_rows=feed)
    assert r.ben_id_cross == "999" and not r.aud_mv_ok_doc_ben and r.estado_validacion_manual == "OK"
    feed = [("U1", "TI", "  ", 10, D(5), "ALTA", None, "ok")]
    r = one(spark, feed_rows=feed)
    assert (r.ben_tipo_id_cross, r.ben_id_cross) == ("TI", "200")


def test_feed_fan_out(spark):
    feed = [("U1", "CC", "200", 10, D(5), "ALTA", None, "ok"),
            ("U1", "CC", "200", 10, D(19), "ALTA", None, "ok")]
    rows = audit(spark, feed_rows=feed)
    assert sorted(r.calc_nov_iva for r in rows) == [D("475.00"), D("1805.00")]
    assert {r.cnt_duplicados for r in rows} == {1}


def test_base_versions(spark):
    newer = [(11, 1, 1, base_payload("U1", "CC", "300"))]
    r = one(spark, feed_rows=[], extra_staged=newer)
    assert r.ben_id_cross == "300"
    for status in (0, None):
        loads = [(1, "manual.csv", 1), (10, "initial_base.csv", 1), (11, "initial_base.csv", status)]
        assert one(spark, feed_rows=[], extra_staged=newer, loads=loads).ben_id_cross == "200"
    dead_row = [(11, 1, 0, base_payload("U1", "CC", "300"))]
    assert one(spark, feed_rows=[], extra_staged=dead_row).ben_id_cross == "300"
    blank = [(11, 1, 1, base_payload("U1", "CC", ""))]
    assert one(spark, feed_rows=[], extra_staged=blank).ben_id_cross == "200"
    two = [(11, 1, 1, base_payload("U1", "CC", "300")), (11, 2, 1, base_payload("U1", "CC", "400"))]
    assert one(spark, feed_rows=[], extra_staged=two).ben_id_cross == "400"


def test_review_order(spark):
    lines = [
        (1, 1, 1, payload(tit_id="1", cod_usuario="U1")),           # OK, matched
        (1, 2, 1, payload(tit_id="2", cod_usuario="U9")),           # OK, unmatched
        (1, 3, 1, payload(tit_id="3", cod_usuario="U1", nov_tipo="XXX")),  # NO OK, matched
        (1, 4, 1, payload(tit_id="4", cod_usuario="U1",
                          nov_fec_ini_facturacion=MISSING)),        # NO OK, matched, no year
        (1, 5, 1, payload(tit_id="5", cod_usuario="U9", nov_tipo="XXX")),  # NO OK, unmatched
    ]
    staged, loads, feed = baseline_inputs(spark)
    staged = staged.where(F.col("load_id") != 1).unionByName(
        spark.createDataFrame(list(reversed(lines)), staged.schema))
    rows = B.billing_audit(staged, loads, feed).collect()
    assert [r.linea for r in rows] == [1, 2, 3, 4, 5]
    ranked = B.review_ranks(B.billing_audit(staged, loads, feed, sort=False)).collect()
    assert sorted((r.review_rank, r.linea) for r in ranked) == [(i, i) for i in range(1, 6)]


@pytest.mark.parametrize("text", ["", "   ", '{"a": "b"} trailing', "[1, 2]", '"text"'])
def test_non_object_payloads_are_quarantined(spark, text):
    # Malformed payloads made up for the test.
    staged, _, _ = baseline_inputs(spark)
    staged = spark.createDataFrame([(5, 1, 1, text)], staged.schema)
    rows = B.quarantined_lines(staged).collect()
    assert [(r.reason, r.field) for r in rows] == [("bad_json", None)]


def test_strict_column_casts(spark):
    from auditkit.functions.typing import to_calendar_date, to_decimal
    df = spark.createDataFrame([("1.5", "2024-03-05"), (None, None)], "n string, d string")
    rows = df.select(to_decimal(F.col("n")).alias("n"), to_calendar_date(F.col("d")).alias("d"),
                     to_calendar_date(F.lit("05/03/2024"), "dd/MM/yyyy").alias("f")).collect()
    assert rows[0].n == D("1.500000") and str(rows[0].d) == "2024-03-05"
    assert str(rows[0].f) == "2024-03-05" and rows[1].n is None and rows[1].d is None
    for bad in ["1,5", "NaN", "1e40"]:
        with pytest.raises(PySparkException):
            spark.createDataFrame([(bad,)], "n string").select(to_decimal(F.col("n"))).collect()
    with pytest.raises(PySparkException):
        spark.createDataFrame([("2024-02-30",)], "d string").select(
            to_calendar_date(F.col("d"))).collect()


def test_rejected_registry_entry_of_the_audited_upload_is_ignored(spark):
    loads = [(1, "manual.csv", 0), (10, "initial_base.csv", 1), (11, "initial_base.csv", 1)]
    assert one(spark, loads=loads).estado_validacion_manual == "OK"


def test_feed_days_worked_only_pass_through(spark):
    base = one(spark)
    from datetime import date
    feed = [("U1", "CC", "200", 99, D(5), "ALTA", date(2024, 3, 1), "ok")]
    r = one(spark, feed_rows=feed)
    assert r.mv_dias_laborados == 99
    same = [c for c in B.AUDIT_COLUMNS if c != "mv_dias_laborados"]
    assert [r[c] for c in same] == [base[c] for c in same]
