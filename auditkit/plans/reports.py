"""Reports built on the audit: rule breakdowns, profiles, duplicate and
lookup diagnostics, base versioning and approximate dashboard figures.

All of them aggregate with hash aggregation (map-side partial step first),
join pre-aggregated or reference-sized sides, and never gather a whole table
or an unbounded group in one task, except where the output itself is a list
(the lines of a duplicate group, the codes sharing a document).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditkit.functions import amounts as A
from auditkit.functions.text import blank_to_null, full_match, unambiguous_key
from auditkit.operators import keys as K
from auditkit.operators import reconcile as R
from auditkit.operators import rules as V
from auditkit.operators.fields import CORRUPT, extract_json_fields
from auditkit.operators.staging import active_loads, keep_live_rows, live_status
from auditkit.plans import billing as B

# Ranges of 8^0 to 8^7 days; the last is longer than half of all years a date can have.
LEVELS = 8
WIDTHS = f"array({', '.join(f'{8 ** level}L' for level in range(LEVELS))})"

FLAG_COLUMNS = ["aud_arch_ok_9", "aud_arch_ok_11", "aud_arch_ok_12", "aud_arch_ok_13"]


def _unpivot(df: DataFrame, ids: list[str], columns: list[tuple[object, list[str]]],
             label: str, value_names: list[str]) -> DataFrame:
    """Wide-to-long: one output row per entry of ``columns``.

    ``columns`` pairs a label literal with the value columns of that row.
    """
    structs = [F.struct(F.lit(lbl).alias(label),
                        *[F.col(c).alias(n) for c, n in zip(cols, value_names)])
               for lbl, cols in columns]
    return df.select(*ids, F.inline(F.array(*structs)))


# ------------------------------------------------------------------ rules

def audit_failed_rules(verdicts: DataFrame) -> DataFrame:
    """Records breaking at least one rule, with the ascending rule numbers."""
    rules = B.audit_rules()
    return (verdicts.select("load_id", "linea", V.failed_rules(rules).alias("failed_rules"))
            .where(F.size("failed_rules") > 0))


def rule_failure_counts(verdicts: DataFrame) -> DataFrame:
    """Per upload and rule (all twelve), the records breaking it."""
    rules = B.audit_rules()
    aggs = [F.count(F.lit(1)).alias("audited_lines")] + [
        F.sum(F.when(r.fires(), 1).otherwise(0)).cast("long").alias(f"r{r.number}")
        for r in rules]
    per_load = verdicts.groupBy("load_id").agg(*aggs)
    long = _unpivot(per_load, ["load_id", "audited_lines"],
                    [(r.number, [f"r{r.number}"]) for r in rules], "rule", ["failed_lines"])
    return long.select("load_id", F.col("rule").cast("int"), "failed_lines", "audited_lines")


REQUIRED_FIELDS = ["tit_tipo_id", "tit_id", "ben_tipo_id", "ben_id", "nov_grupo_etario",
                   "nov_tipo", "nov_dias_cobrados", "nov_valor_prima_dia",
                   "nov_fec_ini_periodo", "nov_fec_fin_periodo",
                   "nov_fec_ini_facturacion", "nov_fec_fin_facturacion"]


def rule_required_fields(records: DataFrame) -> DataFrame:
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS]),
                       lambda x: x.isNotNull())
    return (records.select("load_id", "linea", missing.alias("missing"))
            .where(F.size("missing") > 0))


def rule_lower_bounds(records: DataFrame) -> DataFrame:
    zero = F.lit(Decimal(0))
    fires = F.coalesce(F.col("nov_dias_cobrados") < zero, F.lit(False)) | \
        F.coalesce(F.col("nov_valor_prima_dia") <= zero, F.lit(False))
    return records.where(fires).select("load_id", "linea", "nov_dias_cobrados",
                                       "nov_valor_prima_dia")


def rule_date_order(records: DataFrame) -> DataFrame:
    adj = F.coalesce(F.col("nov_fec_ini_periodo") > F.col("nov_fec_fin_periodo"), F.lit(False))
    bil = F.coalesce(F.col("nov_fec_ini_facturacion") > F.col("nov_fec_fin_facturacion"),
                     F.lit(False))
    return (records.select("load_id", "linea", adj.alias("bad_adjustment"),
                           bil.alias("bad_billing"))
            .where(F.col("bad_adjustment") | F.col("bad_billing")))


def rule_allowed_types(records: DataFrame) -> DataFrame:
    c = F.col("nov_tipo")
    return records.where(c.isNotNull() & ~c.isin(B.ALLOWED_TYPES)).select(
        "load_id", "linea", "nov_tipo")


def rule_dane_codes(records: DataFrame) -> DataFrame:
    bad = V.pattern_violation("ser_dpto", B.DEPARTMENT_PATTERN) | \
        V.pattern_violation("ser_ciudad", B.CITY_PATTERN)
    return records.where(bad).select("load_id", "linea", "ser_dpto", "ser_ciudad")


def rule_unique(with_counts: DataFrame) -> DataFrame:
    return with_counts.where(F.col("cnt_duplicados") > 1).select(
        "load_id", "linea", "cnt_duplicados")


def days_exceed_period(records: DataFrame) -> DataFrame:
    period = (F.datediff("nov_fec_fin_periodo", "nov_fec_ini_periodo") + 1).cast("int")
    df = records.where(F.col("nov_dias_cobrados").isNotNull()
                       & F.col("nov_fec_ini_periodo").isNotNull()
                       & F.col("nov_fec_fin_periodo").isNotNull())
    df = df.withColumn("period_days", period)
    return df.where(F.col("nov_dias_cobrados") > F.col("period_days")).select(
        "load_id", "linea", "nov_dias_cobrados", "period_days")


# -------------------------------------------------------- verdict variants

def strict_verdict(audit: DataFrame) -> DataFrame:
    """'OK' only when the field verdict is OK, a feed row matched and all
    five reconciliation flags hold."""
    ok = (F.col("estado_validacion_manual") == "OK") & (F.col("mv_encontrado") == 1)
    for c in FLAG_COLUMNS + ["aud_mv_ok_doc_ben"]:
        ok = ok & F.col(c)
    return audit.select("load_id", "linea", "mv_iva_pct", "estado_validacion_manual",
                        F.when(ok, "OK").otherwise("NO OK").alias("strict_verdict"))


def flag_failure_counts(audit: DataFrame) -> DataFrame:
    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    five = FLAG_COLUMNS + ["aud_mv_ok_doc_ben"]
    any_false = F.lit(False)
    for c in five:
        any_false = any_false | ~F.col(c)
    return audit.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("audit_rows"),
        n(F.col("mv_encontrado") == 0).alias("unmatched_rows"),
        n(~F.col("aud_arch_ok_9")).alias("bad_prorrateo"),
        n(~F.col("aud_arch_ok_11")).alias("bad_con_dcto"),
        n(~F.col("aud_arch_ok_12")).alias("bad_iva"),
        n(~F.col("aud_arch_ok_13")).alias("bad_neto"),
        n(~F.col("aud_mv_ok_doc_ben")).alias("bad_identity"),
        n((F.col("estado_validacion_manual") == "OK") & any_false).alias("ok_but_flagged"))


# ------------------------------------------------------------ amounts

def amount_rows(records: DataFrame, feed_clean: DataFrame, tol: Decimal) -> DataFrame:
    """Records times matching feed rows, with recomputed amounts and flags."""
    df = B.feed_lookup(records, feed_clean)
    df = B.with_recomputed_amounts(df, "iva_pct_mv")
    return B.with_reconciliation(df, tol).withColumn("iva_pct", F.col("iva_pct_mv"))


def top_net_discrepancies(rows: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` rows with the largest absolute net difference (a top-k
    report: each task keeps its own best ``n`` before the final merge)."""
    diff = F.abs(A.z(F.col("nov_valor_neto")) - F.col("calc_nov_valor_neto")) \
        .cast("decimal(20,6)")
    df = rows.select("load_id", "linea", "iva_pct", diff.alias("abs_diff_neto"))
    order = [F.col("abs_diff_neto").desc(), F.col("load_id").asc(),
             F.col("linea").asc(), F.col("iva_pct").asc_nulls_last()]
    top = df.orderBy(*order).limit(n)
    # At most n rows remain, so a single-partition window is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "load_id", "linea", "iva_pct", "abs_diff_neto")


def implied_tax_rates(rows: DataFrame) -> DataFrame:
    base, tax = F.col("nov_valor_con_dcto"), F.col("nov_iva")
    df = rows.where(F.col("iva_pct").isNotNull() & base.isNotNull() & tax.isNotNull()
                    & (base != F.lit(Decimal(0))))
    # Compared unbounded; a rate too large for decimal(9,1) (a tiny base
    # with a large tax) is reported with a NULL rate instead of failing.
    implied = F.round(F.abs(tax) * F.lit(Decimal(100)) / F.abs(base), 1)
    df = df.withColumn("__implied", implied)
    return df.where(F.abs(F.col("__implied") - F.abs(F.col("iva_pct"))) > F.lit(Decimal("0.5"))) \
        .select("load_id", "linea", "iva_pct",
                F.col("__implied").try_cast("decimal(9,1)").alias("implied_pct"))


def declared_vs_recomputed_totals(audit: DataFrame) -> DataFrame:
    declared = F.sum(A.z(F.col("nov_valor_neto"))).cast("decimal(28,6)")
    expected = F.sum(F.col("calc_nov_valor_neto")).cast("decimal(28,2)")
    df = audit.groupBy("load_id", "anio", "mes").agg(
        F.count(F.lit(1)).alias("audit_rows"), declared.alias("declared_net"),
        expected.alias("expected_net"),
        F.sum(F.when(~F.col("aud_arch_ok_13"), 1).otherwise(0)).cast("long").alias("mismatched_rows"))
    return df.select("load_id", "anio", "mes", "audit_rows", "declared_net", "expected_net",
                     (F.col("declared_net") - F.col("expected_net")).cast("decimal(29,6)")
                     .alias("difference"), "mismatched_rows")


def approx_discrepancy_quantiles(audit: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per upload, approximate p50/p90/p99 of the absolute net difference.

    ``percentile_approx`` keeps a mergeable sketch per task; with accuracy
    10000 the rank error is at most 1/10000 of the rows.
    """
    d = F.abs(A.z(F.col("nov_valor_neto")) - F.col("calc_nov_valor_neto")).cast("double")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    df = audit.groupBy("load_id").agg(F.count(F.lit(1)).alias("audit_rows"), q.alias("q"))
    return df.select("load_id", "audit_rows", F.col("q")[0].alias("p50"),
                     F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# ---------------------------------------------------------- identity

def identity_rows(records: DataFrame, feed_clean: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Records times feed rows, with the resolved identity and its check."""
    df = B.with_reference(records, feed_clean, snapshot)
    return df.withColumns({"iva_pct": F.col("iva_pct_mv"), "aud_mv_ok_doc_ben": B.declared_identity_matches()})


# ----------------------------------------------------------- lookups

def feed_matches(records: DataFrame, feed_clean: DataFrame) -> DataFrame:
    df = B.feed_lookup(records, feed_clean)
    return df.select("load_id", "linea", "cod_usuario", "mv_encontrado",
                     F.col("dias_laborados").alias("mv_dias_laborados"),
                     F.col("iva_pct_mv").alias("mv_iva_pct"), "tipo_novedad_diaria",
                     "fecha_novedad", "justificacion", "ben_tipo_id_mv", "ben_id_mv")


def feed_fanout(records: DataFrame, feed_clean: DataFrame) -> DataFrame:
    """Codes matching two or more feed rows; both sides are counted per code
    before they meet, so a hot code costs one row per task, not its lines."""
    lines = (records.where(F.col("cod_usuario").isNotNull())
             .groupBy("cod_usuario").agg(F.count(F.lit(1)).alias("audited_lines")))
    feed = (feed_clean.where(F.col("cod_usuario").isNotNull())
            .groupBy("cod_usuario").agg(F.count(F.lit(1)).alias("feed_rows"))
            .where(F.col("feed_rows") >= 2))
    return lines.join(feed, "cod_usuario").select(
        "cod_usuario", "audited_lines", "feed_rows",
        (F.col("audited_lines") * F.col("feed_rows")).alias("result_rows"))


def base_matches(records: DataFrame, snapshot: DataFrame) -> DataFrame:
    df = R.lookup(R.with_code_key(records), snapshot, "cod_usuario",
                  ["ben_tipo_id_base", "ben_id_base"], found_col="base_found")
    return df.select("load_id", "linea", "cod_usuario", "base_found",
                     "ben_tipo_id_base", "ben_id_base")


def unmatched_users(records: DataFrame, feed_clean: DataFrame, snapshot: DataFrame) -> DataFrame:
    lines = (records.where(F.col("cod_usuario").isNotNull())
             .groupBy("cod_usuario").agg(F.count(F.lit(1)).alias("lines")))
    feed_codes = feed_clean.where(F.col("cod_usuario").isNotNull()).select("cod_usuario")
    base_codes = snapshot.select("cod_usuario")
    return (lines.join(feed_codes, "cod_usuario", "left_anti")
            .join(base_codes, "cod_usuario", "left_anti"))


def feed_latest_per_code(feed_clean: DataFrame) -> DataFrame:
    """One feed row per code carrying its latest change date."""
    df = feed_clean.where(F.col("cod_usuario").isNotNull() & (F.col("cod_usuario") != ""))
    cols = ["fecha_novedad", "ben_tipo_id_mv", "ben_id_mv", "dias_laborados", "iva_pct_mv",
            "tipo_novedad_diaria", "justificacion"]
    agg = df.groupBy("cod_usuario").agg(
        F.max(F.struct(*cols)).alias("__row"), F.count(F.lit(1)).alias("feed_rows"))
    return agg.select("cod_usuario", "__row.ben_tipo_id_mv", "__row.ben_id_mv",
                      "__row.dias_laborados", "__row.iva_pct_mv", "__row.tipo_novedad_diaria",
                      "__row.fecha_novedad", "__row.justificacion", "feed_rows")


def feed_asof_lookup(records: DataFrame, feed_clean: DataFrame) -> DataFrame:
    """Each record matched to the feed row in effect at its billing start.

    The feed is first reduced to one row per code and date. Records are
    reduced to their distinct inputs (lineage, code, billing start and the
    amounts) with a count of copies, so repeated staged lines are handled
    exactly and deterministically. Each input row then joins the dates of
    its code on or before its billing start (an equi-join on the code plus
    a range condition, never a cross product), keeps the latest, and is
    expanded back to one row per copy.
    """
    feed = feed_clean.where(F.col("cod_usuario").isNotNull()
                            & F.col("fecha_novedad").isNotNull())
    by_date = (feed.groupBy("cod_usuario", "fecha_novedad")
               .agg(F.max(F.struct("iva_pct_mv")).alias("__r"))
               .select(R.code_key(F.col("cod_usuario")).alias("__fk"),
                       F.col("fecha_novedad").alias("__fd"), F.col("__r.iva_pct_mv").alias("__rate")))
    inputs = ["load_id", "linea", "cod_usuario", "nov_fec_ini_facturacion",
              "nov_dias_cobrados", "nov_valor_prima_dia", "nov_descuento"]
    distinct = records.groupBy(*inputs).agg(F.count(F.lit(1)).alias("__copies"))
    rec = R.with_code_key(distinct)
    cond = (rec[R.JOIN_KEY] == by_date["__fk"]) & \
        (by_date["__fd"] <= rec["nov_fec_ini_facturacion"])
    joined = rec.join(by_date, cond, "left")
    best = joined.groupBy(*inputs, "__copies").agg(
        F.max(F.struct(F.col("__fd"), F.col("__rate"))).alias("__b"))
    df = best.select(*inputs, F.col("__b.__fd").alias("fecha_novedad"),
                     F.col("__b.__rate").alias("mv_iva_pct"),
                     F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int"))).alias("__n"))
    df = df.withColumn("asof_found", F.when(F.col("fecha_novedad").isNotNull(), 1).otherwise(0))
    df = B.with_recomputed_amounts(df, "mv_iva_pct")
    return df.select("load_id", "linea", "asof_found", "fecha_novedad", "mv_iva_pct",
                     "calc_nov_iva", "calc_nov_valor_neto")


def feed_duplicate_codes(feed_clean: DataFrame) -> DataFrame:
    df = feed_clean.where(F.col("cod_usuario").isNotNull() & (F.col("cod_usuario") != ""))
    agg = df.groupBy("cod_usuario").agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count_distinct(F.col("iva_pct_mv")).alias("rates"),
        F.count_distinct(F.struct("ben_tipo_id_mv", "ben_id_mv")).alias("identities"))
    return agg.where(F.col("feed_rows") >= 2).withColumn(
        "conflicting", (F.col("rates") > 1) | (F.col("identities") > 1))


# ------------------------------------------------------- base versions

def active_base_loads(staged: DataFrame, loads: DataFrame) -> DataFrame:
    act = active_loads(loads, B.BASE_FILE_NAME).groupBy("load_id").agg(
        F.min("fecha_carga").alias("fecha_carga"))
    lines = staged.groupBy("load_id").agg(F.count(F.lit(1)).alias("staged_lines"))
    return act.join(lines, "load_id", "left").select(
        "load_id", "fecha_carga", F.coalesce("staged_lines", F.lit(0)).cast("long")
        .alias("staged_lines"))


def _version_window() -> Window:
    return Window.partitionBy("cod_usuario").orderBy(
        F.col("load_id").asc(), F.col("linea").asc(),
        F.col("ben_tipo_id_base").asc_nulls_first(), F.col("ben_id_base").asc_nulls_first())


def base_version_history(base_rows: DataFrame) -> DataFrame:
    """Every distinct identity row of a code, numbered in upload order.

    The window is per code, and a code has at most one version per base
    line, so its partitions stay small.
    """
    df = base_rows.distinct()
    w = _version_window()
    df = df.withColumn("version", F.row_number().over(w).cast("int"))
    df = df.withColumn("is_current", F.col("version") ==
                       F.count(F.lit(1)).over(Window.partitionBy("cod_usuario")))
    return df.select("cod_usuario", "load_id", "linea", "version", "is_current",
                     "ben_tipo_id_base", "ben_id_base")


def base_identity_changes(history: DataFrame) -> DataFrame:
    w = Window.partitionBy("cod_usuario").orderBy("version")
    df = history.withColumns({
        "prev_ben_tipo_id": F.lag("ben_tipo_id_base").over(w),
        "prev_ben_id": F.lag("ben_id_base").over(w)})
    changed = ~(F.col("prev_ben_tipo_id").eqNullSafe(F.col("ben_tipo_id_base"))
                & F.col("prev_ben_id").eqNullSafe(F.col("ben_id_base")))
    return df.where((F.col("version") >= 2) & changed).select(
        "cod_usuario", "version", "load_id", "prev_ben_tipo_id", "prev_ben_id",
        "ben_tipo_id_base", "ben_id_base")


def shared_beneficiary_documents(snapshot: DataFrame) -> DataFrame:
    df = snapshot.where(F.col("ben_tipo_id_base").isNotNull() & F.col("ben_id_base").isNotNull())
    agg = df.groupBy("ben_tipo_id_base", "ben_id_base").agg(
        F.count_distinct("cod_usuario").alias("codes"),
        F.array_sort(F.collect_set("cod_usuario")).alias("cod_usuarios"))
    return agg.where(F.col("codes") >= 2)


# ------------------------------------------------------ staging hygiene

def repeated_staged_lines(staged: DataFrame) -> DataFrame:
    """(load_id, linea) keys staged more than once.

    Repeated keys are found from a narrow count (map-side combined); only
    their rows then travel with the payload text for the exact comparison.
    """
    keys = ["load_id", "linea"]
    repeated = (staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") >= 2))
    rows = staged.join(repeated.select(*keys), keys, "left_semi")
    detail = rows.groupBy(*keys).agg(
        F.count_distinct(F.struct("estado")).alias("statuses"),
        F.count_distinct(F.struct("valor")).alias("payloads"))
    return repeated.join(detail, keys).select(*keys, "copies", "statuses", "payloads")


def orphan_staged_loads(staged: DataFrame, loads: DataFrame) -> DataFrame:
    per_load = staged.groupBy("load_id").agg(F.count(F.lit(1)).alias("staged_lines"))
    return per_load.join(loads.select("load_id"), "load_id", "left_anti")


def registry_conflicts(loads: DataFrame) -> DataFrame:
    agg = loads.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_distinct(F.struct("nombre_archivo")).alias("names"),
        F.count_distinct(F.struct("estado")).alias("statuses"))
    return agg.where(F.col("registrations") >= 2).withColumn(
        "conflicting", (F.col("names") > 1) | (F.col("statuses") > 1))


def reuploaded_loads(staged: DataFrame) -> DataFrame:
    """Uploads whose distinct (linea, valor) set equals a lower upload's.

    Each upload gets an order-independent fingerprint from its distinct lines'
    SHA-256 digests, so the whole table is shuffled without its texts. Only
    uploads with equal fingerprints are compared text by text, each with the
    lowest of them.
    """
    digests = staged.select("load_id", "linea", F.unhex(F.sha2("valor", 256)).alias("digest")).distinct()
    terms = [F.sum(F.xxhash64(F.lit(i), "linea", "digest").cast("decimal(38,0)")).alias(f"f{i}") for i in range(2)]
    prints = digests.groupBy("load_id").agg(F.count("*").alias("lines"), *terms)
    same_print = ["lines", "f0", "f1"]
    copies = prints.join(prints.groupBy(*same_print).agg(F.min("load_id").alias("original_load_id")), same_print) \
        .where("original_load_id < load_id").select("load_id", "original_load_id", "lines")

    texts = lambda ids: staged.join(ids, "load_id").select(*ids.columns, "linea", "valor").distinct()
    copied = texts(copies)
    original = texts(copies.select(F.col("original_load_id").alias("load_id")).distinct()).select(
        F.col("load_id").alias("of"), F.col("linea").alias("at"), F.col("valor").alias("original_valor"))
    equal = copied.join(original, (F.col("original_load_id") == F.col("of")) & F.col("linea").eqNullSafe(F.col("at"))
                        & F.col("valor").eqNullSafe(F.col("original_valor")))
    return equal.groupBy(*copies.columns).agg(F.count("*").alias("equal_lines")) \
        .where("equal_lines = lines").select(*copies.columns)


def late_adjustments(records: DataFrame, loads: DataFrame, min_months: int = 3) -> DataFrame:
    first = loads.groupBy("load_id").agg(F.min("fecha_carga").alias("fecha_carga"))
    df = records.where(F.col("anio").isNotNull() & F.col("mes").isNotNull()).join(first, "load_id")
    late = (F.year("fecha_carga") * 12 + F.month("fecha_carga")
            - (F.col("anio") * 12 + F.col("mes"))).cast("int")
    return df.withColumn("months_late", late).where(F.col("months_late") >= min_months) \
        .select("load_id", "linea", "anio", "mes", "fecha_carga", "months_late")


# --------------------------------------------------- payload profiling

def payload_key_profile(staged: DataFrame) -> DataFrame:
    """Per upload, how many JSON-object payloads carry each top-level key."""
    checked = extract_json_fields(staged.select("load_id", "valor"), "valor", [])
    df = checked.where(F.col("valor").isNotNull() & F.col(CORRUPT).isNull())
    keys = F.explode(F.array_distinct(F.json_object_keys(F.col("valor")))).alias("key")
    counts = df.select("load_id", keys).groupBy("load_id", "key").agg(
        F.count(F.lit(1)).alias("lines"))
    known = [f.key for f in B.ADJUSTMENT_FIELDS] + B.OTHER_KNOWN_KEYS
    return counts.withColumn("expected", F.col("key").isin(known))


def field_blank_profile(staged: DataFrame) -> DataFrame:
    """Per upload and field: candidates with the field missing or blank."""
    df = B.parse_adjustment_lines(staged, clean=False)
    df = df.where(~B.bad_json() & B.is_candidate())
    aggs = [F.count(F.lit(1)).alias("candidates")]
    for f in B.ADJUSTMENT_FIELDS:
        c = F.col(f.name)
        aggs.append(F.sum(F.when(c.isNull(), 1).otherwise(0)).cast("long").alias(f"m_{f.name}"))
        aggs.append(F.sum(F.when(c.isNotNull() & (F.trim(c) == ""), 1).otherwise(0))
                    .cast("long").alias(f"b_{f.name}"))
    per_load = df.groupBy("load_id").agg(*aggs)
    long = _unpivot(per_load, ["load_id", "candidates"],
                    [(f.name, [f"m_{f.name}", f"b_{f.name}"]) for f in B.ADJUSTMENT_FIELDS],
                    "field", ["missing", "blank"])
    return long.select("load_id", "field", "missing", "blank", "candidates")


# ------------------------------------------------ cross-upload reports

def duplicate_groups(records: DataFrame) -> DataFrame:
    keys = ["load_id"] + B.DUP_KEYS
    df = records.where(K.all_set(B.DUP_KEYS))
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.array_sort(F.collect_list("linea")).alias("lineas"),
        F.count_distinct("ben_id").alias("beneficiaries"))
    return agg.where(F.col("lines") >= 2)


CROSS_KEYS = ["tit_tipo_id", "tit_id", "ben_tipo_id", "ben_id", "anio", "mes", "nov_tipo"]


def cross_load_duplicates(records: DataFrame) -> DataFrame:
    df = records.where(K.all_set(CROSS_KEYS))
    agg = df.groupBy(*CROSS_KEYS).agg(
        F.count_distinct("load_id").alias("loads"),
        F.array_sort(F.collect_set("load_id")).alias("load_ids"),
        F.count(F.lit(1)).alias("lines"))
    return agg.where(F.col("loads") >= 2)


def holder_month_declared(verdicts: DataFrame) -> DataFrame:
    keys = ["tit_tipo_id", "tit_id", "anio", "mes"]
    df = verdicts.where(K.all_set(keys))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("estado_validacion_manual") == "OK", 1).otherwise(0))
        .cast("long").alias("ok_lines"),
        F.sum(A.z(F.col("nov_valor_neto"))).cast("decimal(28,6)").alias("declared_net"))


def verdict_counts_by_period(verdicts: DataFrame) -> DataFrame:
    ok = F.col("estado_validacion_manual") == "OK"
    return verdicts.groupBy("anio", "mes", "nov_tipo").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias("ok_lines"),
        F.sum(F.when(~ok, 1).otherwise(0)).cast("long").alias("no_ok_lines"))


def holder_family_report(records: DataFrame, snapshot: DataFrame, age_groups: DataFrame) -> DataFrame:
    """Per holder and billing month, the user codes billed and those that the base doesn't know or contradicts.

    A code's age groups are those sent along with the upload that its snapshot
    row comes from. Where the base has no value, nothing is contradicted.
    """
    holder = ["tit_tipo_id", "tit_id", "anio", "mes"]
    listed = age_groups.select("load_id", blank_to_null(F.col("codigo")).alias("cod_usuario"), blank_to_null(F.col("grupo_etario")).alias("group")) \
        .groupBy("load_id", "cod_usuario").agg(F.collect_set("group").alias("groups"))
    base = snapshot.join(listed, ["load_id", "cod_usuario"], "left").select("cod_usuario", "ben_tipo_id_base", "ben_id_base", "groups")
    billed = records.where(K.all_set([*holder, "cod_usuario"])) \
        .select(*holder, "cod_usuario", "ben_tipo_id", "ben_id", "nov_grupo_etario").distinct()
    found = R.lookup(R.with_code_key(billed, row_id=("tit_id",)), base, "cod_usuario", ["ben_tipo_id_base", "ben_id_base", "groups"], found_col="in_base")
    differs = lambda declared, known: F.col(known).isNotNull() & ~F.col(declared).eqNullSafe(F.col(known))
    other_age = (F.size("groups") > 0) & ~F.coalesce(F.array_contains("groups", F.col("nov_grupo_etario")), F.lit(False))

    def codes(where: Column, name: str) -> Column:
        return F.array_sort(F.collect_set(F.when(where, F.col("cod_usuario")))).alias(name)
    return found.groupBy(*holder).agg(
        codes(F.lit(True), "beneficiaries"), codes(F.col("in_base") == 0, "not_in_base"),
        codes(differs("ben_tipo_id", "ben_tipo_id_base") | differs("ben_id", "ben_id_base"), "identity_mismatches"),
        codes(other_age, "age_mismatches"))


def dane_code_profile(records: DataFrame) -> DataFrame:
    valid = F.coalesce(full_match(F.col("ser_dpto"), B.DEPARTMENT_PATTERN)
                       & full_match(F.col("ser_ciudad"), B.CITY_PATTERN), F.lit(False))
    return records.groupBy("ser_dpto", "ser_ciudad").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(A.z(F.col("nov_valor_neto"))).cast("decimal(28,6)").alias("net_declared"),
    ).withColumn("valid_code", valid)


def covering_ranges(start: str, end: str) -> Column:
    """The fewest aligned ranges of 1, 8, 64, ... days that make up a period, as (level, cell).

    Days are numbered from 0. A month takes up to 18 ranges and 9,999 years take
    under 100. Written as one SQL expression over all levels, which is analysed
    and compiled far faster than one for each of them.
    """
    first, stop = f"(({start} + w - 1) div w)", f"(({end} + 1) div w)"
    above, above_stop = f"(({start} + 8 * w - 1) div (8 * w))", f"(({end} + 1) div (8 * w))"
    # What whole ranges of the next level hold is left to them.
    held = f"(w < {8 ** (LEVELS - 1)} and {above} < {above_stop})"
    cells = lambda low, high: f"if({low} < {high}, sequence({low}, {high} - 1), cast(array() as array<bigint>))"
    parts = [cells(first, f"if({held}, 8 * {above}, {stop})"), cells(f"if({held}, 8 * {above_stop}, {stop})", stop)]
    return F.expr(f"flatten(transform({WIDTHS}, (w, level) -> transform(concat({', '.join(parts)}), cell -> struct(level, cell))))")


def overlapping_adjustment_periods(records: DataFrame) -> DataFrame:
    """Pairs of lines of one upload charging the same beneficiary and type
    for overlapping days.

    Two inclusive periods overlap exactly when one starts on a day the
    other covers. Each record is listed under the ranges of days that make up
    its period and matched with the records that *start* within these, so
    every candidate is a real overlap. A record's rows grow with the logarithm
    of its length, and no beneficiary's lines are all paired with each other.
    """
    keys = ["load_id", "ben_tipo_id", "ben_id", "nov_tipo"]
    s, e = F.col("nov_fec_ini_periodo"), F.col("nov_fec_fin_periodo")
    day = lambda date: F.datediff(date, F.lit("0001-01-01").cast("date"))
    base = records.where(K.all_set(keys + ["nov_fec_ini_periodo", "nov_fec_fin_periodo"]) & (s <= e)) \
        .select(*keys, "linea", day(s).alias("s"), day(e).alias("e")).distinct()
    cover = base.select("*", F.inline(covering_ranges("s", "e")))
    starts = base.select(*keys, F.col("linea").alias("other"), F.col("s").alias("other_s"), F.col("e").alias("other_e"),
                         F.expr(f"inline(transform({WIDTHS}, (w, level) -> struct(level, s div w as cell)))"))
    days = F.least("e", "other_e") - F.greatest("s", "other_s") + 1
    return cover.join(starts, [*keys, "level", "cell"]).where("linea <> other") \
        .groupBy("load_id", F.least("linea", "other").alias("linea_a"), F.greatest("linea", "other").alias("linea_b"),
                 "ben_tipo_id", "ben_id", "nov_tipo") \
        .agg(F.max(days).cast("int").alias("overlap_days"))


def quarantine_reason_trend(staged: DataFrame, loads: DataFrame) -> DataFrame:
    """Quarantined lines per upload date, reason and field, beside all live lines of that date.

    An upload's date is that of its earliest registry row; uploads without one
    share the NULL date.
    """
    dates = loads.groupBy("load_id").agg(F.to_date(F.min("fecha_carga")).alias("fecha"))
    live = keep_live_rows(staged).groupBy("load_id").agg(F.count("*").alias("n")) \
        .join(dates, "load_id", "left").groupBy(F.col("fecha").alias("live_fecha")).agg(F.sum("n").alias("live_rows"))
    unreadable = B.quarantined_lines(staged).groupBy("load_id", "reason", "field").agg(F.count("*").alias("n")) \
        .join(dates, "load_id", "left").groupBy("fecha", "reason", "field") \
        .agg(F.sum("n").alias("lines"), F.count("load_id").alias("loads"))
    return unreadable.join(live, F.col("fecha").eqNullSafe(F.col("live_fecha"))) \
        .select("fecha", "reason", "field", "lines", "loads", "live_rows")


# ----------------------------------------------------- approximations

def approx_distinct_holders(records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct holders per upload from a mergeable HLL sketch.

    With 2^14 buckets the relative standard error is under 1%; small
    cardinalities are held as exact coupon lists inside the sketch.
    """
    holder = F.when(F.col("tit_tipo_id").isNotNull() & F.col("tit_id").isNotNull(),
                    unambiguous_key(F.col("tit_tipo_id"), F.col("tit_id")))
    df = records.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_agg(holder, lg_config_k).alias("__sk"))
    return df.select("load_id", "lines",
                     F.hll_sketch_estimate("__sk").cast("long").alias("approx_holders"))


def approx_top_user_codes(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Codes holding at least ``share`` of all audited lines.

    Counts are pre-aggregated per task, so a hot code costs one row per task
    in the shuffle; the total is a scalar subquery, not a join. The counts
    are exact, which meets any error bound.
    """
    df = records.where(F.col("cod_usuario").isNotNull())
    counts = df.groupBy("cod_usuario").agg(F.count(F.lit(1)).alias("approx_lines"))
    # The total sums the per-code counts; the aggregation's exchange is reused.
    total = counts.select(F.sum("approx_lines")).scalar()
    return counts.where(F.col("approx_lines") >= total * F.lit(share))


# ------------------------------------------------------ control totals

def load_control_totals(staged: DataFrame, feed_clean: DataFrame) -> DataFrame:
    """Per upload: staged, live, quarantined, header, audited, OK and NO OK
    lines, duplicates and feed misses, all before the feed join.

    Live lines are parsed twice, once to count duplicates; line classes,
    verdicts and feed misses come out of one aggregation per upload.
    """
    staged_counts = staged.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.sum(F.when(live_status(), 1).otherwise(0)).cast("long").alias("live_rows"))
    audited = F.col("line_class") == "audited"
    lines = B.line_verdicts(B.classified_records(staged), eligible=audited)
    # Codes are made distinct before they become keys: a join on the distinct
    # column itself would rely on its partitioning, which can't be split.
    codes = (feed_clean.where(F.col("cod_usuario").isNotNull()).select("cod_usuario").distinct()
             .select(R.code_key(F.col("cod_usuario")).alias(R.JOIN_KEY), F.lit(1).alias("__fed")))
    lines = R.with_code_key(lines).join(codes, R.JOIN_KEY, "left")

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    per_load = lines.groupBy("load_id").agg(
        n(F.col("reason").isNotNull()).alias("quarantined_rows"),
        n(F.col("line_class").isin("no_code", "header")).alias("header_or_no_code_rows"),
        n(audited).alias("audited_rows"),
        n(audited & (F.col("estado_validacion_manual") == "OK")).alias("ok_rows"),
        n(audited & (F.col("estado_validacion_manual") == "NO OK")).alias("no_ok_rows"),
        n(audited & (F.col("cnt_duplicados") > 1)).alias("dup_rows"),
        n(audited & F.col("__fed").isNull()).alias("unmatched_rows"))
    out = staged_counts.join(per_load, "load_id", "left")
    counts = ["quarantined_rows", "header_or_no_code_rows", "audited_rows", "ok_rows",
              "no_ok_rows", "dup_rows", "unmatched_rows"]
    return out.select("load_id", "staged_rows", "live_rows",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
