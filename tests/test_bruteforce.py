"""Jobs without reference SQL, checked against plain-Python brute force
over the same tables (sf0.01 and the folder of odd rows), or against their
stated error bounds."""

import json
import math
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from auditkit.plans import billing as B
from auditkit.plans import queries as Q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def staged_rows(folder):
    return pq.read_table(os.path.join(folder, "load_fields.parquet")).to_pylist()


def test_reuploaded_loads(spark, folder, staged_rows):
    content = defaultdict(set)
    for r in staged_rows:
        content[r["load_id"]].add((r["linea"], r["valor"]))
    expected = {}
    for lid in sorted(content):
        same = [o for o in sorted(content) if o < lid and content[o] == content[lid]]
        if same:
            expected[lid] = (same[0], len(content[lid]))
    got = {r.load_id: (r.original_load_id, r.lines) for r in Q.reuploaded_loads(spark, folder).collect()}
    assert got == expected


def test_payload_key_profile(spark, folder, staged_rows):
    counts = Counter()
    for r in staged_rows:
        if r["valor"] is None:
            continue
        try:
            pairs = json.loads(r["valor"], object_pairs_hook=lambda kv: kv)
        except ValueError:
            continue
        if not isinstance(pairs, list):
            continue
        for k in {k for k, _ in pairs}:
            counts[(r["load_id"], k)] += 1
    got = {(r.load_id, r.key): r.lines for r in Q.payload_key_profile(spark, folder).collect()}
    assert got == dict(counts)
    known = {f.key for f in B.ADJUSTMENT_FIELDS} | set(B.OTHER_KNOWN_KEYS)
    for r in Q.payload_key_profile(spark, folder).collect():
        assert r.expected == (r.key in known)


def _records(spark, folder, all_loads=False):
    q = Q._all_records if all_loads else Q._records
    return [r.asDict() for r in q(spark, folder).collect()]


def test_overlapping_periods(spark, folder):
    recs = _records(spark, folder, all_loads=True)
    keys = ("load_id", "ben_tipo_id", "ben_id", "nov_tipo")
    groups = defaultdict(set)
    for r in recs:
        s, e = r["nov_fec_ini_periodo"], r["nov_fec_fin_periodo"]
        if all(r[k] is not None for k in keys) and s is not None and e is not None and s <= e:
            groups[tuple(r[k] for k in keys)].add((r["linea"], s, e))
    expected = {}
    for key, items in groups.items():
        items = sorted(items)
        for i, (la, sa, ea) in enumerate(items):
            for lb, sb, eb in items[i + 1:]:
                if la == lb or not (sa <= eb and sb <= ea):
                    continue
                a, b = min(la, lb), max(la, lb)
                days = (min(ea, eb) - max(sa, sb)).days + 1
                k = (key[0], a, b)
                expected[k] = max(expected.get(k, 0), days)
    got = {(r.load_id, r.linea_a, r.linea_b): r.overlap_days
           for r in Q.overlapping_adjustment_periods(spark, folder).collect()}
    assert got == expected


def test_feed_latest_per_code(spark, folder):
    feed = [r.asDict() for r in Q.affiliate_feed_clean(spark, folder).collect()]
    by_code = defaultdict(list)
    for r in feed:
        if r["cod_usuario"] not in (None, ""):
            by_code[r["cod_usuario"]].append(r)
    got = {r.cod_usuario: r.asDict() for r in Q.feed_latest_per_code(spark, folder).collect()}
    assert set(got) == set(by_code)
    for code, rows in by_code.items():
        g = got[code]
        assert g["feed_rows"] == len(rows)
        dates = [r["fecha_novedad"] for r in rows if r["fecha_novedad"] is not None]
        assert g["fecha_novedad"] == (max(dates) if dates else None)
        picked = {k: v for k, v in g.items() if k != "feed_rows"}
        assert picked in rows


def test_feed_asof_lookup(spark, folder):
    recs = _records(spark, folder)
    feed = [r.asDict() for r in Q.affiliate_feed_clean(spark, folder).collect()]
    got = Counter()
    for r in Q.feed_asof_lookup(spark, folder).collect():
        got[(r.load_id, r.linea, r.asof_found, r.fecha_novedad)] += 1
    expected = Counter()
    for r in recs:
        best = None
        if r["cod_usuario"] is not None and r["nov_fec_ini_facturacion"] is not None:
            cands = [f["fecha_novedad"] for f in feed if f["cod_usuario"] == r["cod_usuario"]
                     and f["fecha_novedad"] is not None
                     and f["fecha_novedad"] <= r["nov_fec_ini_facturacion"]]
            best = max(cands) if cands else None
        expected[(r["load_id"], r["linea"], 1 if best else 0, best)] += 1
    assert got == expected


def test_top_net_discrepancies(spark, folder):
    rows = [r.asDict() for r in Q._amount_rows(spark, folder).collect()]
    diffs = sorted(
        ((abs((r["nov_valor_neto"] or Decimal(0)) - r["calc_nov_valor_neto"]), r["load_id"],
          r["linea"], r["iva_pct"]) for r in rows),
        key=lambda t: (-t[0], t[1], t[2], t[3] is None, t[3] or 0))
    got = Q.top_net_discrepancies(spark, folder).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, min(100, len(diffs)) + 1))
    assert [(r.abs_diff_neto, r.load_id, r.linea, r.iva_pct) for r in got] == diffs[:100]


def test_review_rank_is_a_valid_order(spark, folder):
    ranked = Q.billing_audit_review_order(spark, folder).collect()
    n = len(ranked)
    assert sorted(r.review_rank for r in ranked) == list(range(1, n + 1))

    def nl(v):
        return (v is None, v)

    def key(r):
        return (r.estado_validacion_manual != "OK", -r.mv_encontrado, nl(r.anio), nl(r.mes),
                nl(r.tit_tipo_id and r.tit_tipo_id.encode()), nl(r.tit_id and r.tit_id.encode()),
                nl(r.linea))
    by_rank = sorted(ranked, key=lambda r: r.review_rank)
    for a, b in zip(by_rank, by_rank[1:]):
        assert key(a) <= key(b)


def test_approx_distinct_holders(spark, folder):
    recs = _records(spark, folder, all_loads=True)
    exact = defaultdict(set)
    lines = Counter()
    for r in recs:
        lines[r["load_id"]] += 1
        if r["tit_tipo_id"] is not None and r["tit_id"] is not None:
            exact[r["load_id"]].add((r["tit_tipo_id"], r["tit_id"]))
    for r in Q.approx_distinct_holders(spark, folder).collect():
        n = len(exact[r.load_id])
        assert r.lines == lines[r.load_id]
        assert (r.approx_holders == n) if n < 100 else abs(r.approx_holders - n) <= 0.05 * n


def test_approx_discrepancy_quantiles(spark, folder):
    rows = [r.asDict() for r in Q._audit_all(spark, folder).collect()]
    per_load = defaultdict(list)
    for r in rows:
        per_load[r["load_id"]].append(float(abs((r["nov_valor_neto"] or Decimal(0))
                                                 - r["calc_nov_valor_neto"])))
    for r in Q.approx_discrepancy_quantiles(spark, folder).collect():
        d = sorted(per_load[r.load_id])
        assert r.audit_rows == len(d)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(d))
            lo, hi = d.index(v) + 1, len(d) - d[::-1].index(v)
            slack = 0.01 * len(d)
            assert lo - slack <= target <= hi + slack


def test_approx_top_user_codes(spark, folder):
    recs = _records(spark, folder, all_loads=True)
    counts = Counter(r["cod_usuario"] for r in recs if r["cod_usuario"] is not None)
    total = sum(counts.values())
    got = {r.cod_usuario: r.approx_lines for r in Q.approx_top_user_codes(spark, folder).collect()}
    for code, c in counts.items():
        if c >= 0.01 * total:
            assert code in got
        if c < 0.005 * total:
            assert code not in got
    for code, a in got.items():
        assert abs(a - counts[code]) <= 0.001 * total
