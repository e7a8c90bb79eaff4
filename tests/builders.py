"""Small hand-built inputs for golden cases.

Every record, code and document number here is made up for the tests.
"""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

from auditkit.plans.billing import ADJUSTMENT_FIELDS
from auditkit.sources import AFFILIATE_UPDATES_SCHEMA, LOAD_FIELDS_SCHEMA, LOADS_SCHEMA

KEYS = {f.name: f.key for f in ADJUSTMENT_FIELDS}

BASELINE = {
    "tit_tipo_id": "CC", "tit_id": "100", "ben_tipo_id": "CC", "ben_id": "200",
    "nov_grupo_etario": "ADULTO", "nov_tipo": "AJE_POS", "nov_dias_cobrados": "10",
    "nov_valor_prima_dia": "1000", "nov_valor_prorrateo": "10000", "nov_descuento": "-500",
    "nov_valor_con_dcto": "9500", "nov_iva": "475", "nov_valor_neto": "9975",
    "nov_fec_ini_periodo": "2024-03-01", "nov_fec_fin_periodo": "2024-03-10",
    "nov_fec_ini_facturacion": "2024-03-01", "nov_fec_fin_facturacion": "2024-03-31",
    "cod_usuario": "U1", "ser_dpto": "05", "ser_ciudad": "001",
}

MISSING = object()


def payload(**changes) -> str:
    """The baseline payload with fields replaced (MISSING drops a key)."""
    values = dict(BASELINE)
    values.update(changes)
    obj = {KEYS[k]: v for k, v in values.items() if v is not MISSING}
    return json.dumps(obj, ensure_ascii=False)


def staged(spark, rows):
    """rows: (load_id, linea, estado, valor) tuples."""
    return spark.createDataFrame(rows, LOAD_FIELDS_SCHEMA)


def base_payload(code, tipo="CC", num="200") -> str:
    return json.dumps({"CODIGO": code, "COD_TIP_ID_BEN": tipo, "ID_BEN": num})


def registry(spark, rows=None):
    from datetime import datetime
    rows = rows if rows is not None else [
        (1, "manual.csv", 1), (10, "initial_base.csv", 1), (11, "initial_base.csv", 1)]
    return spark.createDataFrame([(a, b, c, datetime(2024, 1, 1)) for a, b, c in rows],
                                 LOADS_SCHEMA)


def feed(spark, rows=None):
    rows = rows if rows is not None else [
        ("U1", "CC", "200", 10, Decimal("5"), "ALTA", date(2024, 3, 1), "ok")]
    return spark.createDataFrame(rows, AFFILIATE_UPDATES_SCHEMA)


def baseline_inputs(spark, extra_staged=(), line_payload=None, feed_rows=None, loads=None):
    rows = [(1, 1, 1, line_payload if line_payload is not None else payload()),
            (10, 1, 1, base_payload("U1"))] + list(extra_staged)
    return staged(spark, rows), registry(spark, loads), feed(spark, feed_rows)
