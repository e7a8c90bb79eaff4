"""Contradictions between the updates feed and the beneficiary base, and what a new base would change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.functions import amounts as A
from auditkit.operators import keys as K
from auditkit.operators import reconcile as R
from auditkit.plans import billing as B

BASE = ["ben_tipo_id_base", "ben_id_base"]


def reference_identity_conflicts(records: DataFrame, feed_clean: DataFrame, snapshot: DataFrame) -> DataFrame:
    """User codes whose feed contradicts the base on the beneficiary's document, with the lines billed to them.

    A value missing on either side is no conflict. All sides are counted per
    code before they meet, so a hot code costs one row per task.
    """
    fed = feed_clean.where(F.col("cod_usuario").isNotNull()).groupBy("cod_usuario", "ben_tipo_id_mv", "ben_id_mv").agg(F.count("*").alias("rows"))
    conflicts = fed.join(snapshot.select("cod_usuario", *BASE), "cod_usuario") \
        .where("ben_tipo_id_mv <> ben_tipo_id_base or ben_id_mv <> ben_id_base") \
        .groupBy("cod_usuario", *BASE).agg(F.sum("rows").alias("feed_rows"))
    billed = records.where(F.col("cod_usuario").isNotNull()).groupBy("cod_usuario") \
        .agg(F.count("*").alias("lines"), F.sum(A.z(F.col("nov_valor_neto"))).alias("net"))
    return conflicts.join(billed, "cod_usuario", "left").select(
        "cod_usuario", *BASE, "feed_rows", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("net", F.lit(0)).cast("decimal(28,6)").alias("declared_net"))


def pending_base_uploads(loads: DataFrame) -> DataFrame:
    """Ids of base uploads that are registered without a status and never as accepted."""
    of_base = loads.where(F.col("nombre_archivo") == B.BASE_FILE_NAME)
    return of_base.groupBy("load_id").agg(F.count_if(F.col("estado").isNull()).alias("pending"), F.count_if(F.col("estado") == 1).alias("accepted")) \
        .where("pending > 0 and accepted = 0").select("load_id")


def pending_base_impact(staged: DataFrame, loads: DataFrame, records: DataFrame, feed_clean: DataFrame) -> DataFrame:
    """For each pending base upload on its own, the codes whose audit rows its acceptance would change.

    Nothing is stored. Audit rows are counted by code and identities before
    they meet the uploads, so that a hot code or many pending uploads stay cheap.
    """
    snapshot = B.beneficiary_base_snapshot(staged, loads, skip_unreadable=True)
    as_accepted = pending_base_uploads(loads).select("load_id", F.lit(B.BASE_FILE_NAME).alias("nombre_archivo"), F.lit(1).alias("estado"))
    listed = K.latest_per_key(B.base_load_rows(staged, as_accepted, skip_unreadable=True), ["load_id", "cod_usuario"], ["linea"], BASE)
    new = listed.select("cod_usuario", F.col("load_id").alias("base_load_id"), *[F.col(c).alias(f"new_{c}") for c in BASE])
    # An upload older than a code's present row changes nothing for that code.
    replaced = new.join(snapshot.select("cod_usuario", *BASE, "load_id"), "cod_usuario", "left") \
        .where("load_id is null or load_id < base_load_id").drop("load_id")

    fed = feed_clean.where(F.col("cod_usuario").isNotNull()).groupBy("cod_usuario", "ben_tipo_id_mv", "ben_id_mv").agg(F.count("*").alias("feed_rows"))
    billed = records.where(F.col("cod_usuario").isNotNull()).groupBy("cod_usuario", "ben_tipo_id", "ben_id").agg(F.count("*").alias("lines"))
    rows = billed.join(fed, "cod_usuario", "left").withColumn("rows", F.col("lines") * F.coalesce("feed_rows", F.lit(1)))

    def resolved(prefix: str) -> list:
        return [R.resolve_by_precedence(F.col(f"{c}_mv"), F.col(f"{prefix}{c}_base"), F.col(c)) for c in ("ben_tipo_id", "ben_id")]
    before, after = resolved(""), resolved("new_")
    matches = lambda found: R.identity_matches(list(zip([F.col("ben_tipo_id"), F.col("ben_id")], found)))
    changed = ~(before[0].eqNullSafe(after[0]) & before[1].eqNullSafe(after[1]))
    count = lambda where, name: F.sum(F.when(where, F.col("rows")).otherwise(0)).alias(name)
    return replaced.join(rows, "cod_usuario").where(changed) \
        .groupBy("base_load_id", "cod_usuario", *BASE, *[f"new_{c}" for c in BASE]) \
        .agg(F.sum("rows").alias("audit_rows"), count(matches(before) & ~matches(after), "newly_failing"),
             count(~matches(before) & matches(after), "newly_matching"))
