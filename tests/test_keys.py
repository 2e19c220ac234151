"""Dense ids, key swaps and the general operators, against brute-force versions."""

import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridform.operators.columns import MissingColumnsError, strict_drop, strict_rename
from gridform.operators.keys import Dimension, build_dimension, dense_ids, substitute_key, substitute_keys
from gridform.operators.quality import duplicate_rows
from gridform.operators.repair import apply_patches
from gridform.operators.sets import union_shared, union_with_origin
from gridform.plans.checks import denormalize_consumptions, row_balance
from gridform.plans.facts import readings_with_own_dimensions

import pytest


def keys_frame(spark, n=5000, parts=7):
    # Invented keys with a repeated prefix, empty-looking values and a NULL.
    rows = [(f"{(i * 7919) % n:05d}" if i % 97 else None,) for i in range(n)]
    return spark.createDataFrame(rows, "k string").repartition(parts)


def test_dense_ids_match_a_global_window(spark):
    df = keys_frame(spark).distinct()
    ids, n = dense_ids(df, [F.col("k").asc_nulls_last()], "kid", partitions=5)
    ref = df.select("k", (F.row_number().over(Window.orderBy(F.col("k").asc_nulls_last())) - 1).alias("rid"))
    assert n == df.count()
    got = {r["k"]: r["kid"] for r in ids.collect()}
    want = {r["k"]: r["rid"] for r in ref.collect()}
    assert got == want
    assert sorted(got.values()) == list(range(n))


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = keys_frame(spark).distinct()
    a, _ = dense_ids(df.repartition(3), [F.col("k").asc_nulls_last()], "kid", partitions=2)
    b, _ = dense_ids(df.repartition(11), [F.col("k").asc_nulls_last()], "kid", partitions=9)
    c, _ = dense_ids(df.coalesce(1), [F.col("k").asc_nulls_last()], "kid")
    assert sorted(a.collect()) == sorted(b.collect()) == sorted(c.collect())


def test_substitute_key_is_null_safe_and_broadcast_agnostic(spark):
    facts = spark.createDataFrame([("a", 1), (None, 2), ("b", 3), ("zz", 4), ("a", 5)], "k string, v int")
    dim = build_dimension(
        facts.select("k").distinct().where(F.col("k") != "zz").unionByName(
            spark.createDataFrame([(None,)], "k string")
        ).distinct(),
        "k",
        "kid",
        [F.col("k").asc_nulls_last()],
        ["k"],
    )
    small = substitute_key(facts, dim, "k")
    large = substitute_key(facts, dim, "k", broadcast_max_rows=0)
    assert sorted(small.collect()) == sorted(large.collect())
    assert sorted((r["v"], r["kid"]) for r in small.collect()) == [(1, 0), (2, 2), (3, 1), (5, 0)]
    kept = substitute_key(facts, dim, "k", how="left")
    assert sorted((r["v"], r["kid"]) for r in kept.collect())[3] == (4, None)


def test_duplicate_rows_keeps_every_copy(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "x"), ("a", 2, "y"), (None, 1, "z"), (None, 1, "w"), ("b", None, "q")],
        "a string, b int, c string",
    )
    got = sorted(duplicate_rows(df, ["a", "b"]).collect(), key=str)
    assert sorted(map(tuple, got), key=str) == sorted(
        [("a", 1, "x"), ("a", 1, "x"), (None, 1, "z"), (None, 1, "w")], key=str
    )


def test_strict_rename_and_drop_fail_early(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(MissingColumnsError):
        strict_rename(df, {"b": "c"})
    with pytest.raises(MissingColumnsError):
        strict_drop(df, ["b"])


def test_unions_keep_shared_columns_and_flag_origin(spark):
    test_side = spark.createDataFrame([(1, "t", "only_test")], "k int, v string, extra string")
    train_side = spark.createDataFrame([("r", 2, "b1"), ("r", 2, "b1")], "v string, k int, batch string")
    shared = union_shared(train_side, test_side)
    assert shared.columns == ["v", "k"] and shared.count() == 3
    flagged = union_with_origin(test_side, train_side, flag="test")
    assert flagged.columns == ["v", "k", "test"]
    assert sorted(tuple(r) for r in flagged.collect()) == [("r", 2, False), ("r", 2, False), ("t", 1, True)]


def test_patches_apply_by_null_safe_key_without_multiplying(spark):
    df = spark.createDataFrame([("a", 1, 10), (None, 2, 20), ("c", 3, 30)], "k string, j int, v int")
    patches = spark.createDataFrame([("a", 1, 11), (None, 2, 21), (None, 2, 25)], "k string, j int, nv int")
    out = apply_patches(df, patches, ["k", "j"], {"v": "nv"})
    assert sorted(out.collect(), key=str) == sorted(
        spark.createDataFrame([("a", 1, 11), (None, 2, 21), ("c", 3, 30)], df.schema).collect(), key=str
    )


def test_hot_key_on_the_shuffle_path_is_split(spark):
    # One invented account holds a third of the rows; the dimension is forced onto the shuffle path.
    rows = [("HOT", i) for i in range(20000)] + [(f"K{i % 2000:05d}", i) for i in range(40000)]
    facts = spark.createDataFrame(rows, "k string, v int").repartition(8)
    dim = build_dimension(facts.select("k").distinct(), "k", "kid", [F.col("k").asc_nulls_last()], ["k"])
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        shuffled = substitute_key(facts, dim, "k", broadcast_max_rows=0)
        got = sorted(shuffled.collect())
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == sorted(substitute_key(facts, dim, "k").collect())
    assert len(got) == 60000
    assert "skew=true" in plan


def test_fill_correct_translate_and_category_order(spark):
    from gridform.operators.columns import list_position, restrict_to_list
    from gridform.operators.repair import correct_values, default_for_blank, fill_missing, translate

    df = spark.createDataFrame(
        [("Π", "TRAIN", None), ("Π", "TEST", "x"), ("π", "TRAIN", ""), ("Σ", "TRAIN", "y")],
        "s string, d string, t string",
    )
    fixed = correct_values(df, {"s": {"Π": "π"}}, where=F.col("d") == "TRAIN")
    assert [r["s"] for r in fixed.collect()] == ["π", "Π", "π", "Σ"]
    filled = fill_missing(df, {"t": "none"})
    assert [r["t"] for r in filled.collect()] == ["none", "x", "", "y"]
    blanks = df.select(default_for_blank("t", "unknown").alias("t"))
    assert [r["t"] for r in blanks.collect()] == ["unknown", "x", "unknown", "y"]
    labels = df.select(translate("s", {"π": "pi", "Σ": "sigma"}).alias("l"))
    assert [r["l"] for r in labels.collect()] == [None, None, "pi", "sigma"]
    levels = spark.createDataFrame([("MED",), ("LOW",), ("HIGH",), (None,), ("low",)], "v string")
    kept = levels.select(restrict_to_list("v", ["LOW", "MED"]).alias("v"))
    assert [r["v"] for r in kept.collect()] == ["MED", "LOW", None, None, None]
    ordered = levels.orderBy(list_position("v", ["LOW", "MED"]).asc_nulls_last(), F.col("v").asc_nulls_last())
    assert [r["v"] for r in ordered.collect()][:2] == ["LOW", "MED"]


def shuffled_columns(df):
    """The columns that each shuffle by key of the plan moves."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning", plan)


def large_dimension(table, key, id_col):
    """A dimension that claims more rows than may be broadcast."""
    return Dimension(table, key, id_col, 2_000_000)


@pytest.fixture
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_several_large_keys_are_swapped_in_one_shuffle_of_the_facts(spark, no_broadcast):
    # Invented keys: NULLs, a key that one dimension lacks and one that it lists twice.
    facts = spark.createDataFrame([("a", "x", 1), ("a", "x", 1), (None, "y", 2), ("b", None, 3), ("no", "x", 4), ("b", "y", 5)], "k string, m string, v int")
    k = large_dimension(spark.createDataFrame([(0, "a"), (1, "b"), (2, None)], "kid bigint, k string"), "k", "kid")
    m = large_dimension(spark.createDataFrame([(0, "x"), (1, "y"), (2, "y"), (3, None)], "mid bigint, m string"), "m", "mid")
    swapped = substitute_keys(facts, {"k": k, "m": m}).select("v", "kid", "mid")
    assert sum("v#" in columns for columns in shuffled_columns(swapped)) == 1
    one_by_one = substitute_key(substitute_key(facts, k, "k"), m, "m").select("v", "kid", "mid")
    assert sorted(swapped.collect()) == sorted(one_by_one.collect())
    assert swapped.count() == 7


def test_row_balance_looks_up_distinct_keys(spark, no_broadcast):
    rows = spark.createDataFrame([("a",), ("a",), ("no",), (None,)], "k string")
    dim = large_dimension(spark.createDataFrame([(0, "a"), (1, "a"), (2, None)], "kid bigint, k string"), "k", "kid")
    balance = row_balance("facts", rows, substitute_key(rows, dim, "k"), [("k", dim)])
    assert [tuple(r) for r in balance.collect()] == [("facts", 4, 5, 1, 2)]
    assert any("count#" in columns for columns in shuffled_columns(balance))


def test_denormalizing_shuffles_the_facts_once(spark, no_broadcast):
    facts = spark.createDataFrame([(0, 1, 0, 1, 2.5), (0, 1, 0, 1, 2.5), (1, 1, 0, 0, None)], "account_id bigint, successor bigint, rate_id bigint, meter_id bigint, energy double")
    facts = facts.withColumn("date", F.lit(None).cast("date"))
    accounts = large_dimension(spark.createDataFrame([(0, "a"), (1, None)], "account_id bigint, ACCT_NBR string"), "ACCT_NBR", "account_id")
    meters = large_dimension(spark.createDataFrame([(0, "x"), (1, None)], "meter_id bigint, MS_METER_NBR string"), "MS_METER_NBR", "meter_id")
    rates = Dimension(spark.createDataFrame([(0, "day", "01")], "rate_id bigint, rate_name string, rate string"), "rate", "rate_id", 1)
    whole = denormalize_consumptions(facts, accounts, meters, rates)
    assert sorted(map(str, whole.drop("date").collect())) == sorted(
        map(str, spark.createDataFrame([("a", 1, "01", "day", None, 2.5)] * 2 + [(None, 1, "01", "day", "x", None)], whole.drop("date").schema).collect())
    )
    assert sum("energy#" in columns for columns in shuffled_columns(whole)) == 1


def test_own_dimensions_compute_the_readings_once(spark):
    readings = spark.createDataFrame([("a", 1, "01", "x", 2.5, None)], "ACCT_NBR string, successor bigint, rate string, MS_METER_NBR string, energy double, date date")
    names = spark.createDataFrame([("01", "day")], "rate string, rate_name string")
    facts = readings_with_own_dimensions(readings, names)
    assert [tuple(r) for r in facts.collect()] == [(0, 1, 0, 0, 2.5, None)]
    assert any("/readings-" in file for file in facts.inputFiles())
