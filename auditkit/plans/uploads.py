"""Comparing uploads by what they bill: near copies, stretches billed, families, and the adjustments to publish."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditkit.functions import amounts as A
from auditkit.functions.text import unambiguous_key
from auditkit.operators import keys as K
from auditkit.operators.graph import connected_components
from auditkit.plans import billing as B

# Signatures of uploads: so many smallest hashes, compared so many at a time.
BINS, BAND = 200, 4


def record_digest() -> Column:
    """16 bytes that are equal for records equal in all 20 fields, NULLs alike."""
    return F.unhex(F.md5(unambiguous_key(*[F.col(c).cast("string") for c in B.FIELD_NAMES])))


def near_reuploads(records: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of uploads that share at least ``percent`` of the different records that either of them has.

    Records are dealt into bins by hash, and each upload is described by the
    smallest hash of each bin. Only uploads that agree on some four bins in a row
    are compared record by record. Of pairs that share 90 % or more, none is
    likely to be missed: each band of bins agrees with probability 0.66, and
    there are 50. A record's other lines and its place in the file don't matter.
    """
    content = records.groupBy("load_id", record_digest().alias("digest")).agg(F.first(A.z(F.col("nov_valor_neto"))).alias("net"))
    sizes = content.groupBy("load_id").agg(F.count("*").alias("size"), F.sum("net").alias("net"))
    least = content.select("load_id", F.xxhash64("digest").alias("hash")) \
        .groupBy("load_id", F.pmod("hash", F.lit(BINS)).alias("bin")).agg(F.min("hash").alias("hash"))
    bands = least.groupBy("load_id", F.floor(F.col("bin") / BAND).alias("band")) \
        .agg(F.array_sort(F.collect_list(F.struct("bin", "hash"))).alias("hashes"))  # no more than BAND of them
    as_earlier = lambda df, *names: df.withColumnsRenamed({n: f"earlier_{n}" for n in ("load_id", *names)})
    pairs = bands.join(as_earlier(bands), ["band", "hashes"]).where("earlier_load_id < load_id").select("load_id", "earlier_load_id").distinct()
    pairs = pairs.join(sizes, "load_id").join(as_earlier(sizes, "size", "net"), "earlier_load_id") \
        .where(100 * F.least("size", "earlier_size") >= percent * F.greatest("size", "earlier_size"))
    lines = content.select("load_id", "digest")
    shared = pairs.select("load_id", "earlier_load_id").join(lines, "load_id").join(as_earlier(lines), ["earlier_load_id", "digest"]) \
        .groupBy("load_id", "earlier_load_id").agg(F.count("*").alias("shared"))
    found = pairs.join(shared, ["load_id", "earlier_load_id"])
    return found.where(100 * F.col("shared") >= percent * (F.col("size") + F.col("earlier_size") - F.col("shared"))).select(
        "load_id", "earlier_load_id", "shared", (F.col("size") - F.col("shared")).alias("added"),
        (F.col("earlier_size") - F.col("shared")).alias("removed"), (F.col("net") - F.col("earlier_net")).cast("decimal(28,6)").alias("net_change"))


def billing_coverage(records: DataFrame) -> DataFrame:
    """Per beneficiary, stretches of days covered by the same number of different records, gaps included.

    Starts and ends are summed up per day first, so that the sweep over a
    beneficiary's days takes no more rows than there are days, however often
    they are billed.
    """
    keys = ["ben_tipo_id", "ben_id"]
    start, end = F.col("nov_fec_ini_periodo"), F.col("nov_fec_fin_periodo")
    periods = records.where(K.all_set(keys) & (start <= end)) \
        .select(*keys, start.alias("start"), end.alias("end"), record_digest().alias("digest")).distinct()
    changes = periods.select(*keys, F.inline(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("change")), F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("change"))))) \
        .groupBy(*keys, "day").agg(F.sum("change").alias("change")).where("change <> 0")
    days = Window.partitionBy(*keys).orderBy("day")
    swept = changes.select(*keys, F.col("day").alias("start_date"), F.date_sub(F.lead("day").over(days), 1).alias("end_date"),
                           F.sum("change").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("records"))
    return swept.where("end_date is not null").select(
        *keys, "start_date", "end_date", (F.datediff("end_date", "start_date") + 1).alias("days"), "records")


def linked_families(records: DataFrame) -> DataFrame:
    """Every document billed, with the family it belongs to through all holders and beneficiaries billed together.

    A family is named by its first document. An incomplete document names nobody.
    """
    def person(kind: str, number: str) -> Column:
        return F.when(K.all_set([kind, number]), F.struct(F.col(kind).alias("tipo_id"), F.col(number).alias("id")))
    links = records.select(person("tit_tipo_id", "tit_id").alias("holder"), person("ben_tipo_id", "ben_id").alias("beneficiary")).distinct()
    people = links.select(F.inline(F.array(F.struct(F.col("holder").alias("person"), F.lit(1).alias("holds")),
                                           F.struct(F.col("beneficiary").alias("person"), F.lit(0).alias("holds"))))) \
        .where("person is not null").groupBy("person").agg(F.max("holds").alias("holds"))
    roots = connected_components(links.where("holder is not null and beneficiary is not null"), "holder", "beneficiary")
    members = people.join(roots.withColumnRenamed("node", "person"), "person", "left") \
        .select("person", "holds", F.coalesce("root", "person").alias("family"))
    # Counted by the family's two columns and joined on the struct, so that a large family can be split.
    sizes = members.groupBy(F.col("family.tipo_id").alias("family_tipo_id"), F.col("family.id").alias("family_id")) \
        .agg(F.count("*").alias("persons"), F.sum("holds").alias("holders"))
    named = sizes.select(F.struct(F.col("family_tipo_id").alias("tipo_id"), F.col("family_id").alias("id")).alias("family"), "*")
    return members.join(named, "family").select("person.tipo_id", "person.id", "family_tipo_id", "family_id", "persons", "holders")


ADJUSTMENT = ["tit_tipo_id", "tit_id", "ben_tipo_id", "ben_id", "anio", "mes", "nov_tipo"]


def validated_adjustments(records: DataFrame, loads: DataFrame) -> DataFrame:
    """Passing lines of accepted uploads, each adjustment once, from the newest upload that has it.

    A newer line that fails, or whose upload isn't accepted, replaces nothing.
    """
    accepted = loads.where("estado = 1").select("load_id")
    passing = B.line_verdicts(records.join(accepted, "load_id", "left_semi")).where("estado_validacion_manual = 'OK'")
    columns = [*B.FIELD_NAMES, "load_id", "linea", "anio", "mes"]
    return K.latest_per_key(passing, ADJUSTMENT, ["load_id", "linea"], [c for c in columns if c not in ADJUSTMENT]).select(*columns)
