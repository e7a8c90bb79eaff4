"""Verdicts and failed rules against the rules written out in plain Python."""

import os
import re
from collections import Counter

import pytest

from auditkit.plans import queries as Q

TYPES = {"AJE_POS", "AJE_NEG", "RET", "AJE_INC"}


def after(start, end):
    return start is not None and end is not None and start > end


def failed(r, copies):
    """Numbers of the rules that a typed record fails; ``copies`` is its duplicate count."""
    code = lambda value, digits: value is None or re.fullmatch(f"[0-9]{{{digits}}}", value) is not None
    passes = {
        1: None not in (r.tit_tipo_id, r.tit_id),
        2: None not in (r.ben_tipo_id, r.ben_id),
        3: None not in (r.nov_grupo_etario, r.nov_tipo),
        4: r.nov_dias_cobrados is not None and r.nov_dias_cobrados >= 0,
        5: r.nov_valor_prima_dia is not None and r.nov_valor_prima_dia > 0,
        6: None not in (r.nov_fec_ini_periodo, r.nov_fec_fin_periodo),
        7: None not in (r.nov_fec_ini_facturacion, r.nov_fec_fin_facturacion),
        8: not after(r.nov_fec_ini_periodo, r.nov_fec_fin_periodo),
        9: not after(r.nov_fec_ini_facturacion, r.nov_fec_fin_facturacion),
        10: r.nov_tipo is None or r.nov_tipo in TYPES,
        11: code(r.ser_dpto, 2) and code(r.ser_ciudad, 3),
        12: copies <= 1,
    }
    return [number for number, fine in passes.items() if not fine]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_verdicts_follow_the_rules(spark, data_root, name):
    folder = os.path.join(data_root, name)
    records = Q.adjustment_records(spark, folder).collect()
    key = lambda r: (r.tit_tipo_id, r.tit_id, r.anio, r.mes, r.nov_tipo)
    copies = Counter(key(r) for r in records if None not in key(r))
    rules = [(r.linea, failed(r, copies[key(r)])) for r in records]
    verdicts = Counter((line, "NO OK" if broken else "OK") for line, broken in rules)
    assert Counter((r.linea, r.estado_validacion_manual) for r in Q.line_verdicts(spark, folder).collect()) == verdicts
    expected = Counter((line, tuple(broken)) for line, broken in rules if broken)
    assert Counter((r.linea, tuple(r.failed_rules)) for r in Q.audit_failed_rules(spark, folder).collect()) == expected
    if name == "sf0.01":
        assert len({number for _, broken in rules for number in broken}) >= 10
