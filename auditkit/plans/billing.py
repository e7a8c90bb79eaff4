"""The billing adjustment audit.

Lines of an upload are typed from their JSON payloads, duplicates are
counted per holder, billing month and adjustment type, each record is looked
up in the updates feed and the beneficiary base, its amounts are recomputed
and reconciled with the declared ones, and twelve field rules give it a
verdict. The verdict deliberately ignores the reconciliation flags; see
:mod:`auditkit.plans.reports` for the stricter variant.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditkit.functions import amounts as A
from auditkit.functions.text import blank_to_null
from auditkit.operators import keys as K
from auditkit.operators import reconcile as R
from auditkit.operators import rules as V
from auditkit.operators.fields import (CORRUPT, DATE, DECIMAL, TEXT, FieldSpec,
                                       bad_value, clean_fields, extract_json_fields,
                                       first_bad_field, type_fields, with_period)
from auditkit.operators.ordering import rank_in_order
from auditkit.operators.staging import (active_loads, keep_live_rows,
                                        rows_of_loads, scan_load, spread_for_parsing)

# The 20 payload keys of an adjustment file, in field-number order, with the
# column each becomes. Keys are matched exactly, accents included.
ADJUSTMENT_FIELDS = [
    FieldSpec("Tipo de documento de identificación del titular", "tit_tipo_id", TEXT, 1),
    FieldSpec("Número de documento de identificación del titular", "tit_id", TEXT, 2),
    FieldSpec("Tipo de documento de identificación del Beneficiario", "ben_tipo_id", TEXT, 3),
    FieldSpec("Número de documento de identificación del Beneficiario", "ben_id", TEXT, 4),
    FieldSpec("Grupo etario del Beneficiario", "nov_grupo_etario", TEXT, 5),
    FieldSpec("Tipo de Novedad", "nov_tipo", TEXT, 6),
    FieldSpec("Días cobrados", "nov_dias_cobrados", DECIMAL, 7),
    FieldSpec("Valor de la prima diaria", "nov_valor_prima_dia", DECIMAL, 8),
    FieldSpec("Valor de la Novedad", "nov_valor_prorrateo", DECIMAL, 9),
    FieldSpec("Descuento de Fidelidad", "nov_descuento", DECIMAL, 10),
    FieldSpec("Valor de la novedad con descuento", "nov_valor_con_dcto", DECIMAL, 11),
    FieldSpec("Valor IVA", "nov_iva", DECIMAL, 12),
    FieldSpec("Valor Neto de la Novedad", "nov_valor_neto", DECIMAL, 13),
    FieldSpec("Fecha inicio periodo de la novedad", "nov_fec_ini_periodo", DATE, 14),
    FieldSpec("Fecha fin periodo de la novedad", "nov_fec_fin_periodo", DATE, 15),
    FieldSpec("Fecha inicio de periodo", "nov_fec_ini_facturacion", DATE, 16),
    FieldSpec("Fecha fin de periodo", "nov_fec_fin_facturacion", DATE, 17),
    FieldSpec("Código de usuario", "cod_usuario", TEXT, 18),
    FieldSpec("Código DANE Departamento", "ser_dpto", TEXT, 19),
    FieldSpec("Código DANE Ciudad", "ser_ciudad", TEXT, 20),
]
FIELD_NAMES = [f.name for f in ADJUSTMENT_FIELDS]
CODE_FIELD = ADJUSTMENT_FIELDS[17]
# A header line repeats its keys as values; this one identifies it.
HEADER_CODE_TEXT = CODE_FIELD.key

# Keys of a base file (initial_base.csv): user code and beneficiary identity.
BASE_FIELDS = [
    FieldSpec("CODIGO", "cod_usuario", TEXT, 1),
    FieldSpec("COD_TIP_ID_BEN", "ben_tipo_id_base", TEXT, 2),
    FieldSpec("ID_BEN", "ben_id_base", TEXT, 3),
]
BASE_FILE_NAME = "initial_base.csv"

# Other keys that legitimately occur in staged payloads: free-text remarks on
# adjustment lines and the columns of payment files.
OTHER_KNOWN_KEYS = ["Observaciones", "CODIGO", "COD_TIP_ID_BEN", "ID_BEN",
                    "REFERENCIA_PAGO", "VALOR_PAGADO", "FECHA_PAGO"]

# Adjustment types the verdict accepts, compared case-sensitively.
ALLOWED_TYPES = ["AJE_POS", "AJE_NEG", "RET", "AJE_INC"]

# Department codes have two digits and city codes three (ASCII only).
DEPARTMENT_PATTERN = "[0-9]{2}"
CITY_PATTERN = "[0-9]{3}"

DUP_KEYS = ["tit_tipo_id", "tit_id", "anio", "mes", "nov_tipo"]
RAW_CODE = "__raw_code"


@dataclass(frozen=True)
class AuditParams:
    """Run parameters: the audited upload and the amount tolerance."""
    load_id: int = 1
    tolerance: Decimal = Decimal("0.01")


# ---------------------------------------------------------------- typing

def parse_adjustment_lines(staged: DataFrame, load_id: int | None = None,
                           clean: bool = True) -> DataFrame:
    """Live lines (one upload, or all) with the 20 fields extracted.

    Adds the untrimmed user code as ``__raw_code`` and the corrupt-record
    column. With ``clean`` the 20 fields are trimmed, '' made NULL.
    """
    df = scan_load(staged, load_id) if load_id is not None else staged
    df = spread_for_parsing(keep_live_rows(df).select("load_id", "linea", "estado", "valor"))
    df = extract_json_fields(df, "valor", ADJUSTMENT_FIELDS)
    df = df.withColumn(RAW_CODE, F.col(CODE_FIELD.name))
    return clean_fields(df, FIELD_NAMES) if clean else df


def is_candidate() -> Column:
    """Raw user code present, not JSON null and not exactly the header title."""
    raw = F.col(RAW_CODE)
    return raw.isNotNull() & (raw != F.lit(HEADER_CODE_TEXT))


def bad_json() -> Column:
    return F.col("valor").isNotNull() & F.col(CORRUPT).isNotNull()


def any_bad_value() -> Column:
    cond = F.lit(False)
    for f in ADJUSTMENT_FIELDS:
        if f.kind != TEXT:
            cond = cond | bad_value(f, F.col(f.name))
    return cond


def _where_readable_or_fail(df: DataFrame) -> DataFrame:
    """Keep candidate lines; abort on an unreadable payload or value.

    One predicate, evaluated in this order, so that a malformed payload
    fails even on a line that would be dropped, while a header line is
    dropped before its values are typed.
    """
    where = F.concat(F.lit(" (load_id="), F.col("load_id").cast("string"),
                     F.lit(", linea="), F.col("linea").cast("string"), F.lit(")"))
    pred = (F.when(bad_json(), F.raise_error(F.concat(F.lit("payload is not a JSON object"), where)))
            .when(~is_candidate(), F.lit(False))
            .when(any_bad_value(), F.raise_error(F.concat(F.lit("unparsable number or date"), where)))
            .otherwise(F.lit(True)))
    return df.where(pred)


def classify_lines(parsed: DataFrame) -> DataFrame:
    """Tag each live line: quarantine reason and field, and its class.

    ``reason`` is 'bad_json', 'bad_number' or 'bad_date' for quarantined
    lines; ``line_class`` is also 'no_code', 'header' or 'audited'.
    """
    num = first_bad_field(ADJUSTMENT_FIELDS, DECIMAL)
    date = first_bad_field(ADJUSTMENT_FIELDS, DATE)
    reason = (F.when(bad_json(), F.lit("bad_json"))
              .when(~is_candidate(), F.lit(None).cast("string"))
              .when(num.isNotNull(), F.lit("bad_number"))
              .when(date.isNotNull(), F.lit("bad_date")))
    df = parsed.withColumn("reason", reason)
    field = (F.when(F.col("reason") == "bad_number", num)
             .when(F.col("reason") == "bad_date", date).cast("int"))
    cls = F.coalesce(F.col("reason"),
                     F.when(F.col(RAW_CODE).isNull(), F.lit("no_code"))
                     .when(~is_candidate(), F.lit("header")),
                     F.lit("audited"))
    return df.withColumns({"field": field, "line_class": cls})


def _finish_records(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    df = type_fields(df, ADJUSTMENT_FIELDS)
    df = with_period(df, "nov_fec_ini_facturacion")
    return df.select(*FIELD_NAMES, "load_id", "linea", "anio", "mes", *extra)


def adjustment_records(staged: DataFrame, load_id: int = 1) -> DataFrame:
    """Typed records of one upload; an unreadable line fails the job."""
    df = parse_adjustment_lines(staged, load_id)
    return _finish_records(_where_readable_or_fail(df))


def duplicate_key_rows(staged: DataFrame, load_id: int = 1) -> DataFrame:
    """The duplicate-key columns of one upload's audited records.

    Parses only the five fields the key and the header check need, which
    costs about a third less than the full parse. It agrees with
    :func:`adjustment_records` whenever that succeeds, since there an
    unreadable line fails the job instead of being left out.
    """
    needed = [f for f in ADJUSTMENT_FIELDS
              if f.name in ("tit_tipo_id", "tit_id", "nov_tipo", "nov_fec_ini_facturacion",
                            CODE_FIELD.name)]
    df = spread_for_parsing(keep_live_rows(scan_load(staged, load_id)).select("load_id", "valor"))
    df = extract_json_fields(df, "valor", needed).withColumn(RAW_CODE, F.col(CODE_FIELD.name))
    df = clean_fields(df, [f.name for f in needed]).where(is_candidate())
    df = with_period(type_fields(df, needed), "nov_fec_ini_facturacion")
    return df.select("load_id", *DUP_KEYS)


def all_adjustment_records(staged: DataFrame) -> DataFrame:
    """Typed records of every upload; unreadable lines are left out."""
    df = classify_lines(parse_adjustment_lines(staged))
    return _finish_records(df.where(F.col("line_class") == "audited"))


def classified_records(staged: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every live line of every upload, typed where readable, with its class."""
    return _finish_records(classify_lines(parse_adjustment_lines(staged)),
                           ("estado", "reason", "field", "line_class") + tuple(extra))


def quarantined_lines(staged: DataFrame) -> DataFrame:
    """Live lines a typed audit cannot read, with the reason and field."""
    df = classify_lines(parse_adjustment_lines(staged))
    return df.where(F.col("reason").isNotNull()).select(
        "load_id", "linea", "estado", "reason", "field", "valor")


# ------------------------------------------------------------ reference data

def base_load_rows(staged: DataFrame, loads: DataFrame, skip_unreadable: bool = False) -> DataFrame:
    """Lines of accepted base uploads, code trimmed and identity cleaned.

    Any line status counts. A NULL payload is dropped; a payload that is not
    a JSON object fails the job, or is dropped with ``skip_unreadable``.
    """
    lines = staged.where(F.col("valor").isNotNull()).select("load_id", "linea", "valor")
    df = spread_for_parsing(rows_of_loads(lines, active_loads(loads, BASE_FILE_NAME)))
    df = extract_json_fields(df, "valor", BASE_FIELDS)
    unreadable = F.lit(False) if skip_unreadable else F.raise_error(F.concat(
        F.lit("base payload is not a JSON object (load_id="),
        F.col("load_id").cast("string"), F.lit(", linea="),
        F.col("linea").cast("string"), F.lit(")")))
    pred = F.when(F.col(CORRUPT).isNotNull(), unreadable) \
        .otherwise(blank_to_null(F.col("cod_usuario")).isNotNull())
    return df.where(pred).select(
        "load_id", "linea",
        blank_to_null(F.col("cod_usuario")).alias("cod_usuario"),
        blank_to_null(F.col("ben_tipo_id_base")).alias("ben_tipo_id_base"),
        blank_to_null(F.col("ben_id_base")).alias("ben_id_base"))


def beneficiary_base_snapshot(staged: DataFrame, loads: DataFrame, skip_unreadable: bool = False) -> DataFrame:
    """Current identity per code: the line of the newest accepted base upload
    listing it (highest load_id, then highest linea). A newer blank identity
    replaces an older filled one."""
    rows = base_load_rows(staged, loads, skip_unreadable)
    latest = K.latest_per_key(rows, ["cod_usuario"], ["load_id", "linea"],
                              ["ben_tipo_id_base", "ben_id_base"])
    return latest.select("cod_usuario", "ben_tipo_id_base", "ben_id_base",
                         "load_id", "linea")


# ------------------------------------------------------------------ rules

def audit_rules() -> list[V.Rule]:
    """The twelve field rules of the verdict, numbered as reported."""
    return [
        V.rule_required(1, "holder_document", "tit_tipo_id", "tit_id"),
        V.rule_required(2, "beneficiary_document", "ben_tipo_id", "ben_id"),
        V.rule_required(3, "age_group_and_type", "nov_grupo_etario", "nov_tipo"),
        V.rule_lower_bound(4, "days_charged", "nov_dias_cobrados", Decimal(0), inclusive=True),
        V.rule_lower_bound(5, "daily_premium", "nov_valor_prima_dia", Decimal(0), inclusive=False),
        V.rule_required(6, "adjustment_dates", "nov_fec_ini_periodo", "nov_fec_fin_periodo"),
        V.rule_required(7, "billing_dates", "nov_fec_ini_facturacion", "nov_fec_fin_facturacion"),
        V.rule_date_order(8, "adjustment_period_order", "nov_fec_ini_periodo", "nov_fec_fin_periodo"),
        V.rule_date_order(9, "billing_period_order", "nov_fec_ini_facturacion", "nov_fec_fin_facturacion"),
        V.rule_allowed_values(10, "adjustment_type", "nov_tipo", ALLOWED_TYPES),
        V.rule_pattern(11, "dane_codes", [("ser_dpto", DEPARTMENT_PATTERN),
                                          ("ser_ciudad", CITY_PATTERN)]),
        V.rule_unique(12, "unique_holder_month_type", "cnt_duplicados"),
    ]


def with_duplicate_counts(records: DataFrame, eligible: Column | None = None,
                          key_rows: DataFrame | None = None) -> DataFrame:
    """Group size per upload, holder, billing month and type (0 on a NULL part).

    ``key_rows`` (see :func:`duplicate_key_rows`) lets the counts come from
    a narrow parse instead of the typed records.
    """
    return K.with_duplicate_count(records, ["load_id"] + DUP_KEYS, eligible=eligible,
                                  counts_from=key_rows)


def line_verdicts(records: DataFrame, eligible: Column | None = None,
                  key_rows: DataFrame | None = None) -> DataFrame:
    """Records with duplicate counts and the field-rule verdict."""
    return V.with_verdict(with_duplicate_counts(records, eligible, key_rows), audit_rules())


# ------------------------------------------------------------------ audit

AUDIT_COLUMNS = FIELD_NAMES + [
    "load_id", "linea", "anio", "mes", "cnt_duplicados",
    "calc_nov_valor_prorrateo", "calc_nov_valor_con_dcto", "calc_nov_iva",
    "calc_nov_valor_neto", "aud_arch_ok_9", "aud_arch_ok_11", "aud_arch_ok_12",
    "aud_arch_ok_13", "mv_encontrado", "mv_dias_laborados", "mv_iva_pct",
    "tipo_novedad_diaria", "fecha_novedad", "justificacion", "ben_tipo_id_cross",
    "ben_id_cross", "aud_mv_ok_doc_ben", "estado_validacion_manual",
]

FEED_CARRY = ["ben_tipo_id_mv", "ben_id_mv", "dias_laborados", "iva_pct_mv",
              "tipo_novedad_diaria", "fecha_novedad", "justificacion"]


def with_recomputed_amounts(df: DataFrame, rate_col: str) -> DataFrame:
    gross = A.prorate(F.col("nov_dias_cobrados"), F.col("nov_valor_prima_dia"))
    df = df.withColumn("calc_nov_valor_prorrateo", gross)
    df = df.withColumn("calc_nov_valor_con_dcto", A.apply_discount(
        F.col("calc_nov_valor_prorrateo"), F.col("nov_descuento")))
    df = df.withColumn("calc_nov_iva", A.signed_tax(
        F.col("calc_nov_valor_con_dcto"), F.col(rate_col)))
    return df.withColumn("calc_nov_valor_neto", A.net_amount(
        F.col("calc_nov_valor_con_dcto"), F.col("calc_nov_iva")))


def reconciliation_flags(tol: Decimal) -> dict[str, Column]:
    """The four tolerance flags, named by the audited field's number."""
    pairs = {"aud_arch_ok_9": ("nov_valor_prorrateo", "calc_nov_valor_prorrateo"),
             "aud_arch_ok_11": ("nov_valor_con_dcto", "calc_nov_valor_con_dcto"),
             "aud_arch_ok_12": ("nov_iva", "calc_nov_iva"),
             "aud_arch_ok_13": ("nov_valor_neto", "calc_nov_valor_neto")}
    # An amount too large for its type is NULL and never agrees with the declared one.
    return {k: F.col(e).isNotNull() & A.within_tolerance(F.col(d), F.col(e), tol) for k, (d, e) in pairs.items()}


def with_reconciliation(df: DataFrame, tol: Decimal) -> DataFrame:
    return df.withColumns(reconciliation_flags(tol))


def feed_lookup(records: DataFrame, feed_clean: DataFrame) -> DataFrame:
    """Records joined to their feed rows (several multiply, none leaves NULLs)."""
    keyed = R.with_code_key(records)
    return R.lookup(keyed, feed_clean, "cod_usuario", FEED_CARRY, found_col="mv_encontrado")


def with_reference(records: DataFrame, feed_clean: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Records times their feed rows, with the base identity of their code and the resolved identity.

    The feed and the base are joined to each other first, so that the records
    take one join, of which adaptive execution can split a hot code.
    """
    base_cols = ["ben_tipo_id_base", "ben_id_base"]
    fed = feed_clean.where(F.col("cod_usuario").isNotNull()).select("cod_usuario", *FEED_CARRY, F.lit(1).alias("fed"))
    reference = fed.join(snapshot.select("cod_usuario", *base_cols), "cod_usuario", "full")
    df = R.lookup(R.with_code_key(records), reference, "cod_usuario", [*FEED_CARRY, *base_cols, "fed"])
    return df.withColumns({
        "mv_encontrado": F.coalesce("fed", F.lit(0)),
        "ben_tipo_id_cross": R.resolve_by_precedence(
            F.col("ben_tipo_id_mv"), F.col("ben_tipo_id_base"), F.col("ben_tipo_id")),
        "ben_id_cross": R.resolve_by_precedence(
            F.col("ben_id_mv"), F.col("ben_id_base"), F.col("ben_id")),
    })


def declared_identity_matches() -> Column:
    """The line's beneficiary document is the resolved one."""
    return R.identity_matches([(F.col("ben_tipo_id"), F.col("ben_tipo_id_cross")),
                               (F.col("ben_id"), F.col("ben_id_cross"))])


def audit_records(records: DataFrame, feed_clean: DataFrame, snapshot: DataFrame,
                  tol: Decimal = Decimal("0.01"), key_rows: DataFrame | None = None) -> DataFrame:
    """The 43-column audit of typed records (any number of uploads).

    Duplicate counts are taken before the feed join, which may multiply rows.
    """
    df = with_reference(with_duplicate_counts(records, key_rows=key_rows), feed_clean, snapshot)
    df = df.withColumns({"mv_dias_laborados": F.col("dias_laborados"), "mv_iva_pct": F.col("iva_pct_mv")})
    df = with_recomputed_amounts(df, "mv_iva_pct")
    df = df.withColumns({
        **reconciliation_flags(tol),
        "aud_mv_ok_doc_ben": declared_identity_matches(),
        "estado_validacion_manual": V.verdict(audit_rules()),
    })
    return df.select(*AUDIT_COLUMNS)


REVIEW_DESC = ["estado_validacion_manual", "mv_encontrado"]
REVIEW_ASC = ["anio", "mes", "tit_tipo_id", "tit_id", "linea"]


def review_order(df: DataFrame) -> DataFrame:
    """Passing, then matched lines first; then period, holder and line,
    ascending with NULLs last. One global sort, as the last step."""
    return df.orderBy(*[F.col(c).desc_nulls_last() for c in REVIEW_DESC],
                      *[F.col(c).asc_nulls_last() for c in REVIEW_ASC])


def review_ranks(df: DataFrame, rank_col: str = "review_rank") -> DataFrame:
    """Gap-free rank of each audit row in review order."""
    order = ([F.col(c).desc_nulls_last() for c in REVIEW_DESC]
             + [F.col(c).asc_nulls_last() for c in REVIEW_ASC])
    return rank_in_order(df, order, rank_col)


def billing_audit(staged: DataFrame, loads: DataFrame, feed: DataFrame,
                  params: AuditParams = AuditParams(), sort: bool = True) -> DataFrame:
    """Audit one upload; an unreadable audited line fails the job."""
    records = adjustment_records(staged, params.load_id)
    out = audit_records(records, R.prepare_feed(feed),
                        beneficiary_base_snapshot(staged, loads), params.tolerance,
                        key_rows=duplicate_key_rows(staged, params.load_id))
    return review_order(out) if sort else out


def billing_audit_all_loads(staged: DataFrame, loads: DataFrame, feed: DataFrame,
                            tol: Decimal = Decimal("0.01")) -> DataFrame:
    """Audit every upload on its own in one pass; unreadable lines are left
    out (see :func:`quarantined_lines`) and nothing fails the job."""
    return audit_records(all_adjustment_records(staged), R.prepare_feed(feed),
                         beneficiary_base_snapshot(staged, loads, skip_unreadable=True), tol)
