"""Named jobs over a data folder holding ``load_fields``, ``loads``,
``affiliate_updates`` and ``payment_fields`` Parquet tables.

Each function takes a session and the folder and returns a DataFrame; none
triggers an action unless its job is to maintain a stored table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditkit.functions import amounts as A
from auditkit.operators import keys as K
from auditkit.operators import reconcile as R
from auditkit.operators.staging import keep_live_rows, scan_load
from auditkit.plans import billing as B
from auditkit.plans import identity as I
from auditkit.plans import payments as M
from auditkit.plans import reports as P
from auditkit.plans import uploads as U
from auditkit.session import job_dir
from auditkit.sources import (read_affiliate_updates, read_base_age_groups, read_load_fields, read_loads,
                              read_payment_fields)

AUDITED_LOAD = 1


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_load_fields(spark, data_dir)


def _inputs(spark: SparkSession, data_dir: str):
    return (read_load_fields(spark, data_dir), read_loads(spark, data_dir),
            read_affiliate_updates(spark, data_dir))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.adjustment_records(_staged(spark, data_dir), AUDITED_LOAD)


def _audit(spark: SparkSession, data_dir: str, sort: bool = False) -> DataFrame:
    staged, loads, feed = _inputs(spark, data_dir)
    return B.billing_audit(staged, loads, feed, B.AuditParams(AUDITED_LOAD), sort=sort)


def _audit_all(spark: SparkSession, data_dir: str) -> DataFrame:
    staged, loads, feed = _inputs(spark, data_dir)
    return B.billing_audit_all_loads(staged, loads, feed)


def _feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited records of the audited upload joined to the cleaned feed."""
    records = _records(spark, data_dir)
    feed = R.prepare_feed(read_affiliate_updates(spark, data_dir))
    return B.feed_lookup(records, feed)


# ----------------------------------------------------------- lines and fields

def live_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live staged lines of the audited upload, as stored."""
    staged = _staged(spark, data_dir)
    return keep_live_rows(scan_load(staged, AUDITED_LOAD)).select(
        "load_id", "linea", "estado", "valor")


def payload_fields_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 fields of each live line as raw text; a non-object payload fails."""
    df = B.parse_adjustment_lines(_staged(spark, data_dir), AUDITED_LOAD, clean=False)
    df = df.where(F.when(B.bad_json(), F.raise_error(F.concat(
        F.lit("payload is not a JSON object (linea="), F.col("linea").cast("string"),
        F.lit(")")))).otherwise(F.lit(True)))
    return df.select(*B.FIELD_NAMES, "load_id", "linea")


def payload_fields_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 fields of each audited line as trimmed text, blanks as NULL."""
    df = B.parse_adjustment_lines(_staged(spark, data_dir), AUDITED_LOAD)
    pred = (F.when(B.bad_json(), F.raise_error(F.concat(
        F.lit("payload is not a JSON object (linea="), F.col("linea").cast("string"),
        F.lit(")")))).otherwise(B.is_candidate()))
    return df.where(pred).select(*B.FIELD_NAMES, "load_id", "linea")


def header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live lines dropped before typing: header lines and lines without a code."""
    df = B.parse_adjustment_lines(_staged(spark, data_dir), AUDITED_LOAD, clean=False)
    raw = F.col(B.RAW_CODE)
    reason = (F.when(B.bad_json(), F.raise_error(F.concat(
        F.lit("payload is not a JSON object (linea="), F.col("linea").cast("string"),
        F.lit(")"))))
        .when(raw.isNull(), F.lit("no_code"))
        .when(raw == F.lit(B.HEADER_CODE_TEXT), F.lit("header")))
    return (df.select("load_id", "linea", reason.cast("string").alias("reason"))
            .where(F.col("reason").isNotNull()))


def adjustment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed adjustment records of the audited upload."""
    return _records(spark, data_dir)


def record_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing year and month of each audited line."""
    return _records(spark, data_dir).select(
        "load_id", "linea", "nov_fec_ini_facturacion", "anio", "mes")


# ------------------------------------------------------------ duplicates

def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited lines per holder, billing year and month, and adjustment type."""
    return K.key_counts(_records(spark, data_dir), B.DUP_KEYS, "cnt")


def _key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.duplicate_key_rows(_staged(spark, data_dir), AUDITED_LOAD)


def _verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.line_verdicts(_records(spark, data_dir), key_rows=_key_rows(spark, data_dir))


def records_with_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each audited line with the size of its holder-month-type group."""
    return B.with_duplicate_counts(_records(spark, data_dir),
                                   key_rows=_key_rows(spark, data_dir)).select(
        "load_id", "linea", *B.DUP_KEYS, "cnt_duplicados")


def line_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """OK / NO OK per audited line from the twelve field rules alone."""
    return _verdicts(spark, data_dir).select(
        "load_id", "linea", "cnt_duplicados", "estado_validacion_manual")


# ----------------------------------------------------------- reference data

def affiliate_feed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The updates feed with trimmed codes and blank-normalised identity."""
    return R.prepare_feed(read_affiliate_updates(spark, data_dir))


def beneficiary_base_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current beneficiary identity per user code from accepted base uploads."""
    staged, loads, _ = _inputs(spark, data_dir)
    return B.beneficiary_base_snapshot(staged, loads)


# ------------------------------------------------------------ amounts

def recomputed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected gross, discounted, tax and net amounts per line and feed match."""
    df = B.with_recomputed_amounts(_feed_rows(spark, data_dir), "iva_pct_mv")
    return df.select("load_id", "linea", F.col("iva_pct_mv").alias("iva_pct"),
                     "calc_nov_valor_prorrateo", "calc_nov_valor_con_dcto",
                     "calc_nov_iva", "calc_nov_valor_neto")


def _reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    df = B.with_recomputed_amounts(_feed_rows(spark, data_dir), "iva_pct_mv")
    return B.with_reconciliation(df, B.AuditParams().tolerance).withColumn(
        "iva_pct", F.col("iva_pct_mv"))


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each declared amount is within tolerance of its recomputed value."""
    return _reconciled(spark, data_dir).select(
        "load_id", "linea", "iva_pct", "aud_arch_ok_9", "aud_arch_ok_11",
        "aud_arch_ok_12", "aud_arch_ok_13")


def amount_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with an amount outside tolerance, with signed differences."""
    df = _reconciled(spark, data_dir)
    flags = ["aud_arch_ok_9", "aud_arch_ok_11", "aud_arch_ok_12", "aud_arch_ok_13"]
    any_bad = ~(F.col(flags[0]) & F.col(flags[1]) & F.col(flags[2]) & F.col(flags[3]))
    return df.where(any_bad).select(
        "load_id", "linea", "iva_pct", *flags,
        A.signed_difference(F.col("nov_valor_prorrateo"), F.col("calc_nov_valor_prorrateo")).alias("diff_prorrateo"),
        A.signed_difference(F.col("nov_valor_con_dcto"), F.col("calc_nov_valor_con_dcto")).alias("diff_con_dcto"),
        A.signed_difference(F.col("nov_iva"), F.col("calc_nov_iva")).alias("diff_iva"),
        A.signed_difference(F.col("nov_valor_neto"), F.col("calc_nov_valor_neto")).alias("diff_neto"))


# ------------------------------------------------------------ the audit

def billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 43-column audit of the audited upload, in review order."""
    return _audit(spark, data_dir, sort=True)


def billing_audit_review_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit with a gap-free rank in review order."""
    ranked = B.review_ranks(_audit(spark, data_dir))
    return ranked.select("review_rank", "load_id", "linea", "anio", "mes",
                         "tit_tipo_id", "tit_id", "mv_encontrado", "mv_iva_pct",
                         "estado_validacion_manual")


def billing_audit_all_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload audited on its own; unreadable lines are left out."""
    return _audit_all(spark, data_dir)


def staged_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live lines the typed audit cannot read, with reason and field."""
    return B.quarantined_lines(_staged(spark, data_dir))


# ------------------------------------------------------- shared inputs

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.prepare_feed(read_affiliate_updates(spark, data_dir))


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.beneficiary_base_snapshot(read_load_fields(spark, data_dir),
                                       read_loads(spark, data_dir))


def _all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.all_adjustment_records(_staged(spark, data_dir))


def _all_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.line_verdicts(_all_records(spark, data_dir))


def _amount_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.amount_rows(_records(spark, data_dir), _feed(spark, data_dir),
                         B.AuditParams().tolerance)


def _all_amount_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.amount_rows(_all_records(spark, data_dir), _feed(spark, data_dir),
                         B.AuditParams().tolerance)


# ------------------------------------------------------------ rules

def audit_failed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers of the rules each failing line breaks."""
    return P.audit_failed_rules(_verdicts(spark, data_dir))


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload and rule, how many audited lines break it."""
    return P.rule_failure_counts(_all_verdicts(spark, data_dir))


def rule_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines missing any field the verdict requires, and which."""
    return P.rule_required_fields(_records(spark, data_dir))


def rule_lower_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with negative days or a premium at or below zero."""
    return P.rule_lower_bounds(_records(spark, data_dir))


def rule_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose adjustment or billing period starts after it ends."""
    return P.rule_date_order(_records(spark, data_dir))


def rule_allowed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose adjustment type is not an allowed code."""
    return P.rule_allowed_types(_records(spark, data_dir))


def rule_dane_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a malformed department or city code."""
    return P.rule_dane_codes(_records(spark, data_dir))


def rule_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines sharing holder, billing month and type with another line."""
    return P.rule_unique(B.with_duplicate_counts(_records(spark, data_dir),
                                                 key_rows=_key_rows(spark, data_dir)))


def days_exceed_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines charging more days than their adjustment period holds."""
    return P.days_exceed_period(_records(spark, data_dir))


def strict_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict that also needs a feed match, reconciled amounts and identity."""
    return P.strict_verdict(_audit(spark, data_dir))


def flag_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload, audit rows failing each reconciliation flag."""
    return P.flag_failure_counts(_audit_all(spark, data_dir))


def load_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload control totals from staging to verdict."""
    return P.load_control_totals(_staged(spark, data_dir), _feed(spark, data_dir))


# ------------------------------------------------------------ amounts

def top_net_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 rows with the largest absolute net difference."""
    return P.top_net_discrepancies(_amount_rows(spark, data_dir), 100)


def implied_tax_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose declared tax implies another rate than the feed's."""
    return P.implied_tax_rates(_amount_rows(spark, data_dir))


def declared_vs_recomputed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload and month, declared against recomputed net totals."""
    return P.declared_vs_recomputed_totals(_all_amount_rows(spark, data_dir))


def approx_discrepancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of the net difference per upload."""
    return P.approx_discrepancy_quantiles(_all_amount_rows(spark, data_dir))


# ----------------------------------------------------------- identity

def _identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.identity_rows(_records(spark, data_dir), _feed(spark, data_dir),
                           _snapshot(spark, data_dir))


def resolved_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The beneficiary identity each line should carry: feed, base, or own."""
    return _identity(spark, data_dir).select(
        "load_id", "linea", "iva_pct", "ben_tipo_id", "ben_id", "ben_tipo_id_cross",
        "ben_id_cross")


def identity_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each line's declared identity equals the resolved one."""
    return _identity(spark, data_dir).select(
        "load_id", "linea", "iva_pct", "ben_tipo_id", "ben_id", "ben_tipo_id_cross",
        "ben_id_cross", "aud_mv_ok_doc_ben")


# ------------------------------------------------------------ lookups

def feed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited lines joined to their feed rows by trimmed code."""
    return P.feed_matches(_records(spark, data_dir), _feed(spark, data_dir))


def feed_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes matching several feed rows, and the audit rows they add."""
    return P.feed_fanout(_records(spark, data_dir), _feed(spark, data_dir))


def base_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited lines looked up in the beneficiary snapshot."""
    return P.base_matches(_records(spark, data_dir), _snapshot(spark, data_dir))


def unmatched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes found neither in the feed nor in the base snapshot."""
    return P.unmatched_users(_records(spark, data_dir), _feed(spark, data_dir),
                             _snapshot(spark, data_dir))


def feed_latest_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feed row per code: its latest change."""
    return P.feed_latest_per_code(_feed(spark, data_dir))


def feed_asof_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line matched to the feed row in effect at its billing start."""
    return P.feed_asof_lookup(_records(spark, data_dir), _feed(spark, data_dir))


def feed_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes with several feed rows and whether those rows disagree."""
    return P.feed_duplicate_codes(_feed(spark, data_dir))


# ------------------------------------------------------- base versions

def active_base_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted base uploads with their upload time and staged line count."""
    return P.active_base_loads(_staged(spark, data_dir), read_loads(spark, data_dir))


def base_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of accepted base uploads with code and identity cleaned."""
    return B.base_load_rows(_staged(spark, data_dir), read_loads(spark, data_dir))


def base_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every identity a code has had across accepted base uploads."""
    return P.base_version_history(base_load_rows(spark, data_dir))


def base_identity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes whose identity changed between consecutive base versions."""
    return P.base_identity_changes(base_version_history(spark, data_dir))


def shared_beneficiary_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beneficiary documents held by more than one code in the snapshot."""
    return P.shared_beneficiary_documents(_snapshot(spark, data_dir))


# ---------------------------------------------------- staging hygiene

def repeated_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload lines staged more than once, with distinct statuses and payloads."""
    return P.repeated_staged_lines(_staged(spark, data_dir))


def orphan_staged_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged uploads with no registry entry."""
    return P.orphan_staged_loads(_staged(spark, data_dir), read_loads(spark, data_dir))


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads registered more than once and whether the entries disagree."""
    return P.registry_conflicts(read_loads(spark, data_dir))


def reuploaded_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads whose lines exactly copy an earlier upload."""
    return P.reuploaded_loads(_staged(spark, data_dir))


def late_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines billing a month three or more months before their upload."""
    return P.late_adjustments(_all_records(spark, data_dir), read_loads(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload, how often each payload key occurs and whether it is known."""
    return P.payload_key_profile(_staged(spark, data_dir))


def field_blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload and field, candidate lines with it missing or blank."""
    return P.field_blank_profile(_staged(spark, data_dir))


# ----------------------------------------------- cross-upload reports

def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate holder-month-type groups per upload, with their lines."""
    return P.duplicate_groups(_all_records(spark, data_dir))


def cross_load_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjustments present in more than one upload."""
    return P.cross_load_duplicates(_all_records(spark, data_dir))


def holder_month_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holder and billing month: lines, passing lines, declared net."""
    return P.holder_month_declared(_all_verdicts(spark, data_dir))


def verdict_counts_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """OK and NO OK counts per billing month and type."""
    return P.verdict_counts_by_period(_all_verdicts(spark, data_dir))


def quarantine_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable lines per upload date, reason and field, to watch file quality."""
    return P.quarantine_reason_trend(_staged(spark, data_dir), read_loads(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed against paid amounts per user code and month."""
    staged = _staged(spark, data_dir)
    payments = staged.unionByName(read_payment_fields(spark, data_dir))
    return M.reconcile(B.all_adjustment_records(staged), M.payments(payments))


def unreadable_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the payment files that reconciliation leaves out, for review."""
    return M.unreadable(read_payment_fields(spark, data_dir))


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which payment settles which billed month, oldest first, and what stays open or unused."""
    staged = _staged(spark, data_dir)
    return M.allocate(B.all_adjustment_records(staged), staged.unionByName(read_payment_fields(spark, data_dir)))


def near_reuploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads that repeat an earlier one with few lines changed, and by how much the net amount differs."""
    return U.near_reuploads(_all_records(spark, data_dir))


def billing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days billed never, once or more often for each beneficiary, as stretches."""
    return U.billing_coverage(_all_records(spark, data_dir))


def linked_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders and beneficiaries grouped by whom they are billed with, through any number of steps."""
    return U.linked_families(_all_records(spark, data_dir))


def reference_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """User codes whose updates feed contradicts the base, with the billing affected."""
    staged, loads, feed = _inputs(spark, data_dir)
    return I.reference_identity_conflicts(B.all_adjustment_records(staged), R.prepare_feed(feed),
                                          B.beneficiary_base_snapshot(staged, loads, skip_unreadable=True))


def pending_base_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows that each pending base upload would change if it were accepted."""
    staged, loads, feed = _inputs(spark, data_dir)
    return I.pending_base_impact(staged, loads, B.all_adjustment_records(staged), R.prepare_feed(feed))


def holder_family_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beneficiaries billed per holder and month, and those that disagree with the base."""
    staged, loads = _staged(spark, data_dir), read_loads(spark, data_dir)
    return P.holder_family_report(B.all_adjustment_records(staged), B.beneficiary_base_snapshot(staged, loads, skip_unreadable=True),
                                  read_base_age_groups(spark, data_dir))


def dane_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and declared net per department and city code."""
    return P.dane_code_profile(_all_records(spark, data_dir))


def overlapping_adjustment_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of lines of one upload charging overlapping days."""
    return P.overlapping_adjustment_periods(_all_records(spark, data_dir))


def approx_distinct_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct holders per upload."""
    return P.approx_distinct_holders(_all_records(spark, data_dir))


def approx_top_user_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """User codes holding at least 1% of audited lines."""
    return P.approx_top_user_codes(_all_records(spark, data_dir))


# ------------------------------------------- streams and stored tables


def _arriving_lines(data_dir: str) -> str:
    """The staged lines' table as a stream's source: a pattern, as Spark streams a plain path only if it is a folder."""
    return os.path.join(data_dir, "{load_fields.parquet}")
