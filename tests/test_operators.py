"""Unit tests of the reusable operators on small hand-built frames."""

from decimal import Decimal

from pyspark.sql import functions as F

from auditkit.functions.text import blank_to_null, unambiguous_key
from auditkit.operators import keys as K
from auditkit.operators import reconcile as R
from auditkit.operators.fields import drop_blank_keys, drop_header_rows
from auditkit.operators.ordering import rank_in_order
from auditkit.operators.staging import active_loads, keep_live_rows, spread_for_parsing


def test_drop_header_rows_uses_the_raw_value(spark):
    df = spark.createDataFrame([("Código",), (" Código",), (None,), ("U1",)], "c string")
    assert sorted(r.c for r in drop_header_rows(df, "c", "Código").collect()) == [" Código", "U1"]


def test_drop_blank_keys_trims_spaces_only(spark):
    df = spark.createDataFrame([("",), ("  ",), ("\t",), (None,), (" U1 ",)], "c string")
    assert sorted(r.c for r in drop_blank_keys(df, "c").collect()) == ["\t", " U1 "]


def test_blank_to_null_keeps_tabs_and_nbsp(spark):
    df = spark.createDataFrame([(" a ",), ("  ",), ("\ta",), (" ",)], "c string")
    got = [r.v for r in df.select(blank_to_null(F.col("c")).alias("v")).collect()]
    assert got == ["a", None, "\ta", " "]


def test_keep_live_rows_and_active_loads(spark):
    rows = spark.createDataFrame([(1, None), (2, 1), (3, 0), (4, 2)], "id int, estado int")
    assert sorted(r.id for r in keep_live_rows(rows).collect()) == [1, 2]
    reg = spark.createDataFrame(
        [(1, "initial_base.csv", 1), (2, "Initial_Base.csv", 1), (3, "initial_base.csv", None),
         (4, " initial_base.csv", 1), (5, "initial_base.csv", 0)],
        "load_id bigint, nombre_archivo string, estado int")
    assert [r.load_id for r in active_loads(reg).collect()] == [1]


def test_key_counts_groups_nulls_and_duplicate_count_does_not(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "a"), (1, 3, None), (1, 4, None), (1, 5, "b")],
                               "load_id bigint, linea bigint, k string")
    counts = {r.k: r.cnt for r in K.key_counts(df, ["k"]).collect()}
    assert counts == {"a": 2, None: 2, "b": 1}
    attached = {r.linea: r.cnt_duplicados for r in K.with_duplicate_count(df, ["k"]).collect()}
    assert attached == {1: 2, 2: 2, 3: 0, 4: 0, 5: 1}
    only_a = K.with_duplicate_count(df, ["k"], eligible=F.col("linea") != 2).collect()
    assert {r.linea: r.cnt_duplicados for r in only_a} == {1: 1, 2: 0, 3: 0, 4: 0, 5: 1}


def test_latest_per_key(spark):
    df = spark.createDataFrame([("U1", 10, 1, "a"), ("U1", 11, 1, None), ("U1", 11, 0, "z"),
                                ("U2", 5, 9, "b")], "code string, load_id int, linea int, v string")
    got = {r.code: (r.load_id, r.linea, r.v) for r in
           K.latest_per_key(df, ["code"], ["load_id", "linea"], ["v"]).collect()}
    assert got == {"U1": (11, 1, None), "U2": (5, 9, "b")}


def test_lookup_and_match_flag(spark):
    recs = spark.createDataFrame([(1, 1, "U1"), (1, 2, None), (1, 3, "U9"), (1, 4, "U2")],
                                 "load_id bigint, linea bigint, cod_usuario string")
    ref = spark.createDataFrame([(" U1 ", 5), ("U1", 6), ("U2", None), (None, 7), ("", 8)],
                                "cod_usuario string, v int")
    out = R.lookup(R.with_code_key(recs), ref, "cod_usuario", ["v"], found_col="found")
    got = sorted((r.linea, r.found, r.v) for r in out.collect())
    assert got == [(1, 1, 5), (1, 1, 6), (2, 0, None), (3, 0, None), (4, 1, None)]
    flags = out.select(R.match_flag(F.when(F.col("found") == 1, F.lit("x"))).alias("m")).collect()
    assert sorted(r.m for r in flags) == [0, 0, 1, 1, 1]


def test_identity_matches_reads_null_as_empty(spark):
    df = spark.createDataFrame([(None, "", True), (" a", "a", True), ("a", "A", False)],
                               "a string, b string, ok boolean")
    got = df.select(R.identity_matches([(F.col("a"), F.col("b"))]).alias("m"), "ok").collect()
    assert all(r.m == r.ok for r in got)


def test_unambiguous_key_separates_tuples(spark):
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), (None, "x"), ("", "x")], "a string, b string")
    keys = [r.k for r in df.select(unambiguous_key(F.col("a"), F.col("b")).alias("k")).collect()]
    assert len(set(keys)) == 4


def test_rank_in_order_is_gap_free_with_ties(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(500)], "g int, i int").repartition(5)
    ranked = rank_in_order(df, [F.col("g").asc()], "r").collect()
    assert sorted(r.r for r in ranked) == list(range(1, 501))
    by_rank = sorted(ranked, key=lambda r: r.r)
    assert [r.g for r in by_rank] == sorted(r.g for r in by_rank)


def test_spread_for_parsing_follows_the_setting_alone(spark):
    rows = spark.range(10, numPartitions=2)
    assert spread_for_parsing(rows) is rows
    spark.conf.set("spark.auditkit.parsePartitions", "5")
    try:
        assert spread_for_parsing(rows).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset("spark.auditkit.parsePartitions")

def test_decimal_literals_are_exact(spark):
    from auditkit.functions.amounts import within_tolerance
    df = spark.createDataFrame([(Decimal("100.01"), Decimal("100.00"))], "a decimal(18,6), b decimal(18,2)")
    assert df.select(within_tolerance(F.col("a"), F.col("b"), Decimal("0.01"))).collect()[0][0]


def test_payload_must_be_one_json_object_and_times_must_exist(spark):
    from auditkit.functions.typing import date_value
    from auditkit.operators.fields import CORRUPT, FieldSpec, extract_json_fields
    payloads = ['{"a":"1"}', '{"a":"1"}}', '{"a":"1"} {"a":"2"}', '{"a":"1"} junk}', '{"a":NaN}', '{"a":01}', '{"a":"1"']
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, p string")
    found = extract_json_fields(rows, "p", [FieldSpec("a", "a")]).where(F.col(CORRUPT).isNull()).collect()
    assert [r.i for r in found] == [0]
    dates = spark.createDataFrame([("2024-01-01 23:59",), ("2024-01-01 25:99",)], "d string").select(date_value(F.col("d")).alias("d"))
    assert [r.d is None for r in dates.collect()] == [False, True]


def test_hot_key_is_split_when_duplicates_are_counted(spark):
    from auditkit.operators.keys import with_duplicate_count
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(60000, numPartitions=8).selectExpr("1 load_id", "id linea", "if(id % 2 = 0, 'hot', cast(id as string)) k")
        counted = with_duplicate_count(rows, ["k"])
        assert sum(r.cnt_duplicados == 30000 for r in counted.collect()) == 30000
        assert "skew=true" in counted._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
