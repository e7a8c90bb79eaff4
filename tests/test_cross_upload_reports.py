"""Payments and reports across uploads, on rows made up for the tests."""

import json
from datetime import date
from decimal import Decimal

from auditkit.operators.fields import FieldSpec, extract_json_fields
from auditkit.plans import billing as B
from auditkit.plans import payments as M
from auditkit.plans import reports as P
from tests.builders import base_payload, payload, registry, staged


def pay(code, amount, day="2024-03-15", reference="R1"):
    return json.dumps({"CODIGO": code, "REFERENCIA_PAGO": reference, "VALOR_PAGADO": amount, "FECHA_PAGO": day})


def test_payments_are_matched_by_code_and_month(spark):
    lines = [payload(), payload(), payload(cod_usuario="U2"), payload(cod_usuario="U3"), payload(cod_usuario="U4")]
    paid = [pay("CODIGO", "VALOR_PAGADO", "FECHA_PAGO"), pay(" U1 ", 9975.01), pay("U1", "9975.01"), pay("U2", "5000"),
            pay("U2", "5000", reference="R2"), pay("U5", "1.5"), pay("U3", "1,5"), pay("U3", "7", "15/03/2024"), '{"CODIGO": "U3', None]
    records = B.all_adjustment_records(staged(spark, [(1, i, 1, v) for i, v in enumerate(lines)]))
    payment_lines = staged(spark, [(9, i, None, v) for i, v in enumerate(paid)] + [(9, 99, 0, pay("U4", "9975"))])
    found = {r.cod_usuario: (r.lines, r.payments, r.billed_net, r.paid, r.status) for r in M.reconcile(records, M.payments(payment_lines)).collect()}
    net = Decimal("9975")
    assert found == {"U1": (1, 1, net, Decimal("9975.01"), "settled"), "U2": (1, 2, net, 10000, "overpaid"),
                     "U3": (1, 0, net, 0, "unpaid"), "U4": (1, 0, net, 0, "unpaid"), "U5": (0, 1, 0, Decimal("1.5"), "unknown")}
    assert {(r.linea, r.reason, r.field) for r in M.unreadable(payment_lines).collect()} == {
        (6, "bad_number", 3), (7, "bad_date", 4), (8, "bad_json", None)}


def test_bare_numbers_keep_their_text(spark):
    texts = {'{"a": 1.50, "b": "x: 2.50 \\" 3"}': ("1.50", 'x: 2.50 " 3'), '{"a":123456789012.123456,"b":-1E+2}': ("123456789012.123456", "-1E+2"),
             '{"a": true, "b": null}': ("true", None)}
    rows = spark.createDataFrame([(t,) for t in texts], "v string")
    fields = [FieldSpec("a", "a"), FieldSpec("b", "b")]
    assert {r.v: (r.a, r.b) for r in extract_json_fields(rows, "v", fields, "bad").collect()} == texts
    broken = ['{"a": 1}}', '{"a": 1} {"a": 2}', '{"a": 1} x', '{"a": NaN}', '{"a": 01}', '{"a": 1.}', "[1]", ""]
    rows = spark.createDataFrame([(t,) for t in broken], "v string")
    assert [r.bad for r in extract_json_fields(rows, "v", fields, "bad").collect()] == broken


def test_quarantine_trend_counts_by_upload_date(spark):
    rows = [(1, 1, 1, payload()), (1, 2, 1, payload(nov_iva="1,5")), (1, 3, 1, payload(nov_iva="1,5")), (1, 4, 0, "{"), (10, 1, 1, "{"), (77, 1, None, "{")]
    found = {tuple(r) for r in P.quarantine_reason_trend(staged(spark, rows), registry(spark)).collect()}
    day = date(2024, 1, 1)
    assert found == {(day, "bad_number", 12, 2, 1, 4), (day, "bad_json", None, 1, 1, 4), (None, "bad_json", None, 1, 1, 1)}


def test_an_open_ended_period_takes_few_rows(spark):
    periods = spark.createDataFrame([(0, 3652058), (5, 5), (7, 8), (100, 130), (1, 3652057)], "s int, e int")
    for r in periods.select("s", "e", P.covering_ranges("s", "e").alias("ranges")).collect():
        days = sorted((x.cell * 8 ** x.level, (x.cell + 1) * 8 ** x.level) for x in r.ranges)
        assert len(days) < 100 and days[0][0] == r.s and days[-1][1] == r.e + 1
        assert all(a[1] == b[0] for a, b in zip(days, days[1:]))


def test_copies_of_an_upload_name_the_lowest(spark):
    rows = [(load, line, 1, text) for load in (3, 5, 8) for line, text in ((1, "a"), (2, None))] + [(4, 1, 1, "a"), (4, 2, 1, "b"), (5, 1, 0, "a")]
    assert {tuple(r) for r in P.reuploaded_loads(staged(spark, rows)).collect()} == {(5, 3, 2), (8, 3, 2)}


def test_holder_family_report(spark):
    codes = {"U1": {}, "U2": {"ben_id": "999"}, "U3": {"nov_grupo_etario": None}, "U4": {"nov_grupo_etario": "MAYOR"}, "U5": {}}
    lines = [(1, i, 1, payload(cod_usuario=code, **changes)) for i, (code, changes) in enumerate(codes.items())]
    base = [(10, i, 1, base_payload(code)) for i, code in enumerate(["U1", "U2", "U3", "U4"])] + [(10, 9, 1, "{")]
    ages = spark.createDataFrame([(10, " U1 ", "ADULTO"), (10, "U1", "JOVEN"), (10, "U2", " "), (10, "U3", "ADULTO"), (11, "U4", "JOVEN"), (10, None, "JOVEN")],
                                 "load_id long, codigo string, grupo_etario string")
    rows = staged(spark, lines + lines + base)
    report = P.holder_family_report(B.all_adjustment_records(rows), B.beneficiary_base_snapshot(rows, registry(spark), skip_unreadable=True), ages)
    assert [tuple(r) for r in report.collect()] == [("CC", "100", 2024, 3, ["U1", "U2", "U3", "U4", "U5"], ["U5"], ["U2"], ["U3"])]
