"""Reports that compare uploads, persons and payments, against plain-Python
brute force over the same typed records (sf0.01 and the folder of odd rows)."""

import os
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from auditkit.operators import reconcile as R
from auditkit.operators.graph import connected_components
from auditkit.operators.ordering import running_total
from auditkit.plans import billing as B
from auditkit.plans import payments as M
from auditkit.plans import queries as Q
from auditkit.plans import uploads as U
from auditkit.sources import read_affiliate_updates, read_load_fields, read_loads, read_payment_fields
from tests.builders import payload, registry, staged


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def records(spark, folder):
    return B.all_adjustment_records(read_load_fields(spark, folder)).collect()


@pytest.fixture(scope="module")
def base(spark, folder):
    found = B.beneficiary_base_snapshot(read_load_fields(spark, folder), read_loads(spark, folder), skip_unreadable=True)
    return {r.cod_usuario: r for r in found.collect()}


def fields(r):
    return tuple(r[c] for c in B.FIELD_NAMES)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_near_reuploads(spark, folder, records):
    content = defaultdict(set)
    for r in records:
        content[r.load_id].add(fields(r))
    net = lambda rows: sum((r[B.FIELD_NAMES.index("nov_valor_neto")] or 0 for r in rows), Decimal(0))
    expected = [(b, a, len(content[a] & content[b]), len(content[b] - content[a]), len(content[a] - content[b]), net(content[b] - content[a]) - net(content[a] - content[b]))
                for a in content for b in content if a < b and len(content[a] & content[b]) >= 0.8 * len(content[a] | content[b])]
    assert rows_of(Q.near_reuploads(spark, folder)) == sorted(expected, key=repr) and expected


def test_near_reuploads_of_small_and_corrected_files(spark):
    """Uploads of one line, and of 40 with two corrected."""
    line = lambda i, **changes: payload(tit_id=str(i), **changes)
    files = {1: [line(1)], 2: [line(2)], 3: [line(1), line(1)], 4: [line(i) for i in range(40)],
             5: [line(i, **({"nov_valor_neto": "9976"} if i < 2 else {})) for i in range(40)], 6: [line(i) for i in range(80)]}
    lines = staged(spark, [(load, i, 1, text) for load, texts in files.items() for i, text in enumerate(texts)])
    assert rows_of(U.near_reuploads(B.all_adjustment_records(lines))) == [(3, 1, 1, 0, 0, 0), (5, 4, 38, 2, 2, 2)]


def test_billing_coverage(spark, folder, records):
    days, seen = defaultdict(Counter), set()
    for r in records:
        start, end = r.nov_fec_ini_periodo, r.nov_fec_fin_periodo
        if fields(r) in seen or None in (r.ben_tipo_id, r.ben_id, start, end) or start > end:
            continue
        seen.add(fields(r))
        for n in range((end - start).days + 1):
            days[r.ben_tipo_id, r.ben_id][start + timedelta(n)] += 1
    expected = []
    for person, covered in days.items():
        day, last = min(covered), max(covered)
        while day <= last:
            start, times = day, covered[day]
            while day <= last and covered[day] == times:
                day += timedelta(1)
            expected.append((*person, start, day - timedelta(1), (day - start).days, times))
    assert rows_of(Q.billing_coverage(spark, folder)) == sorted(expected, key=repr)


def grouped(links):
    """Groups of nodes tied by links, as sets."""
    group = {}
    for a, b in links:
        a, b = group.setdefault(a, {a}), group.setdefault(b, {b})
        if a is not b:
            a |= b
            group.update(dict.fromkeys(b, a))
    return group


def test_linked_families(spark, folder, records):
    people = [[p if None not in p else None for p in ((r.tit_tipo_id, r.tit_id), (r.ben_tipo_id, r.ben_id))] for r in records]
    group = grouped([(a or b, b or a) for a, b in people if a or b])
    holders = {a for a, _ in people if a}
    expected = [(*p, *min(g), len(g), len(g & holders)) for p, g in group.items()]
    assert rows_of(Q.linked_families(spark, folder)) == sorted(expected, key=repr)


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 900)] + [(3, 3), (4, None), (700, 1000), (1000, 1001)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a int, b int"), "a", "b").collect()}
    assert found == {a: min(g) for a, g in grouped([x for x in links if None not in x and x[0] != x[1]]).items()}


def test_reference_identity_conflicts(spark, folder, records, base):
    fed, differs = Counter(), lambda a, b: None not in (a, b) and a != b
    for r in R.prepare_feed(read_affiliate_updates(spark, folder)).collect():
        known = base.get(r.cod_usuario)
        if known and (differs(r.ben_tipo_id_mv, known.ben_tipo_id_base) or differs(r.ben_id_mv, known.ben_id_base)):
            fed[r.cod_usuario] += 1
    lines, net = Counter(), Counter()
    for r in records:
        lines[r.cod_usuario] += 1
        net[r.cod_usuario] += r.nov_valor_neto or 0
    expected = [(c, base[c].ben_tipo_id_base, base[c].ben_id_base, n, lines[c], Decimal(net[c])) for c, n in fed.items()]
    assert rows_of(Q.reference_identity_conflicts(spark, folder)) == sorted(((*e[:5], e[5].quantize(Decimal("1e-6"))) for e in expected), key=repr) and expected


def test_pending_base_impact_equals_two_audits(spark, folder):
    """The audit as it is against the audit with each pending upload registered as accepted."""
    lines, loads, feed = read_load_fields(spark, folder), read_loads(spark, folder), read_affiliate_updates(spark, folder)
    names = [(r.load_id, r.estado) for r in loads.collect() if r.nombre_archivo == B.BASE_FILE_NAME]
    pending = {i for i, status in names if status is None} - {i for i, status in names if status == 1}
    columns = ["load_id", "linea", "cod_usuario", "ben_tipo_id", "ben_id", "mv_iva_pct", "tipo_novedad_diaria", "fecha_novedad", "justificacion", "mv_dias_laborados"]

    def audit(registry_rows):
        snapshot = {r.cod_usuario: (r.ben_tipo_id_base, r.ben_id_base) for r in B.beneficiary_base_snapshot(lines, registry_rows, skip_unreadable=True).collect()}
        rows = B.billing_audit_all_loads(lines, registry_rows, feed).select(*columns, "ben_tipo_id_cross", "ben_id_cross", "aud_mv_ok_doc_ben").collect()
        return snapshot, sorted(rows, key=repr)
    before, old = audit(loads)
    expected = {}
    for upload in pending:
        accepted = loads.unionByName(loads.limit(1).selectExpr(f"{upload}L load_id", f"'{B.BASE_FILE_NAME}' nombre_archivo", "1 estado", "fecha_carga"))
        after, new = audit(accepted)
        # Rows of one line that differ only in the feed's identity may swap places; their counts stay the same.
        for a, b in zip(old, new):
            if a[-3:-1] != b[-3:-1]:
                key = (upload, a.cod_usuario, *before.get(a.cod_usuario, (None, None)), *after[a.cod_usuario])
                counts = expected.setdefault(key, [0, 0, 0])
                for i, n in enumerate((1, a[-1] and not b[-1], b[-1] and not a[-1])):
                    counts[i] += n
    assert rows_of(Q.pending_base_impact(spark, folder)) == sorted(((*k, *v) for k, v in expected.items()), key=repr) and expected


def test_rejected_and_failing_uploads_replace_nothing(spark):
    rows = [(1, 1, 1, payload()), (2, 1, 1, payload(nov_dias_cobrados="-1")), (3, 1, 1, payload(nov_grupo_etario="JOVEN")), (4, 1, 1, payload(ser_dpto="11"))]
    loads = registry(spark, [(1, "a.csv", 1), (2, "b.csv", 1), (3, "c.csv", 0), (4, "d.csv", 1), (4, "d.csv", 1), (4, None, None)])
    found = U.validated_adjustments(B.all_adjustment_records(staged(spark, rows[:3])), loads).collect()
    assert [(r.load_id, r.nov_grupo_etario) for r in found] == [(1, "ADULTO")]
    assert [r.load_id for r in U.validated_adjustments(B.all_adjustment_records(staged(spark, rows)), loads).collect()] == [4]


def test_payment_allocation(spark, folder, records):
    queues = defaultdict(lambda: ([], []))
    billed = defaultdict(Decimal)
    for r in {(*fields(r), r.anio, r.mes): r for r in records if None not in (r.cod_usuario, r.anio, r.mes)}.values():
        billed[r.cod_usuario, r.anio, r.mes] += r.nov_valor_neto or 0
    for (code, year, month), net in billed.items():
        if net:
            queues[code][net < 0].append((date(year, month, 1), 0, 0, 0, net, None, None))
    first = {}
    for r in M._readable(read_load_fields(spark, folder).unionByName(read_payment_fields(spark, folder))).collect():
        key = tuple(r[c] for c in M.NAMES)
        first[key] = min(first.get(key, (r.load_id, r.linea)), (r.load_id, r.linea))
    for (code, _, amount, day), line in first.items():
        if amount:
            queues[code][amount > 0].append((day, 1, *line, amount, *line))
    expected = []
    for code, (debts, credits) in queues.items():
        left = [[[abs(e[4]), e[0], *e[5:]] for e in sorted(side)] for side in (debts, credits)]
        while left[0] or left[1]:
            met = [side[0] if side else [None] * 4 for side in left]
            amount = min(m[0] for m in met if m[0] is not None)
            expected.append((code, *met[0][1:], *met[1][1:], amount))
            for side in left:
                if side:
                    side[0][0] -= amount
                    if not side[0][0]:
                        side.pop(0)
    assert rows_of(Q.payment_allocation(spark, folder)) == sorted(expected, key=repr) and expected


def test_running_totals_across_blocks(spark):
    rows = [(i % 2, i, 1) for i in range(1000)]
    df = running_total(spark.createDataFrame(rows, "k int, i int, n int"), ["k"], ["i"], "n", "before")
    assert df.where("before <> i div 2").count() == 0 and df.count() == 1000
