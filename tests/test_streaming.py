"""Readings as a stream: routing equals the batch facts, and a restart neither repeats nor loses rows."""

from pyspark.sql import functions as F

from gridform import jobs
from gridform.plans.job import normalize_and_publish
from gridform.sources.extracts import read_extracts
from gridform.sources.tables import read_published
from gridform.streaming.readings import (
    route_readings,
    routed,
    start_rejects,
    start_routing,
    start_unknown_accounts,
    streamed_quarantined_readings,
    unknown_accounts,
)

from .conftest import data_dir


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_with_restart_equals_batch(spark, scratch_dir):
    src = data_dir("odd")
    published = f"{scratch_dir}/published"
    normalize_and_publish(spark, read_extracts(spark, src), published)
    # Split the readings into three arriving files.
    readings = spark.read.parquet(f"{src}/meter_readings.parquet")
    landing = f"{scratch_dir}/landing"
    parts = readings.randomSplit([1.0, 1.0, 1.0], seed=7)
    parts[0].write.parquet(f"{landing}/batch=0")
    sink, ckpt = f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    start_routing(spark, f"{landing}/*", published, sink, ckpt).awaitTermination()
    parts[1].write.parquet(f"{landing}/batch=1")
    parts[2].write.parquet(f"{landing}/batch=2")
    # Restart from the same checkpoint: only the new files are read.
    start_routing(spark, f"{landing}/*", published, sink, ckpt).awaitTermination()
    got = sorted_rows(routed(spark, sink, "accepted"))
    want = sorted_rows(jobs.consumption_facts(spark, src))
    assert got == want
    assert routed(spark, sink, "quarantined").count() == 0
    rejects = sorted_rows(routed(spark, sink, "rejected"))
    batch_rejects = jobs.quarantined_dates(spark, src).where(F.col("source_table") == "meter_readings")
    assert rejects == sorted_rows(batch_rejects)


def test_quarantine_and_unknown_accounts(spark, scratch_dir):
    src = data_dir("sf0.001")
    source = f"{scratch_dir}/in"
    spark.read.parquet(f"{src}/meter_readings.parquet").write.parquet(source)
    start_rejects(spark, f"{source}", f"{scratch_dir}/rej", f"{scratch_dir}/rejck").awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/rej").count() == (
        jobs.quarantined_dates(spark, src).where(F.col("source_table") == "meter_readings").count()
    )
    known = spark.read.parquet(f"{src}/account_records.parquet").select("ACCT_NBR")
    start_unknown_accounts(spark, source, known, f"{scratch_dir}/upd", f"{scratch_dir}/updck").awaitTermination()
    got = {r["ACCT_NBR"]: r["rows"] for r in unknown_accounts(spark, f"{scratch_dir}/upd").collect()}
    typed = jobs.typed_meter_readings(spark, src)
    members = {r["ACCT_NBR"] for r in known.distinct().collect()}
    want = {}
    for r in typed.select("ACCT_NBR").collect():
        if r["ACCT_NBR"] not in members:
            want[r["ACCT_NBR"]] = want.get(r["ACCT_NBR"], 0) + 1
    assert got == want


def test_unknown_keys_are_quarantined(spark, scratch_dir):
    published = f"{scratch_dir}/published"
    normalize_and_publish(spark, read_extracts(spark, data_dir("sf0.001")), published)
    src = data_dir("odd")
    sink, ckpt = f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    start_routing(spark, f"{src}/meter_readings.parque[t]", published, sink, ckpt, base_path=src).awaitTermination()
    tables = read_published(spark, published)
    known = {
        "ACCT_NBR": {r[0] for r in tables["accounts"].select("ACCT_NBR").collect()},
        "MS_METER_NBR": {r[0] for r in tables["meters"].select("MS_METER_NBR").collect()},
        "rate": {r[0] for r in tables["rates"].select("rate").collect()},
    }
    typed = jobs.conformed_readings(spark, src).collect()
    unknown = [r for r in typed if any(r[c] not in known[c] for c in known)]
    quarantined = routed(spark, sink, "quarantined").collect()
    assert len(quarantined) == len(unknown) > 0
    assert sorted(((r["ACCT_NBR"], r["MS_METER_NBR"], r["rate"]) for r in quarantined), key=str) == sorted(
        ((r["ACCT_NBR"], r["MS_METER_NBR"], r["rate"]) for r in unknown), key=str
    )
    rejected = routed(spark, sink, "rejected").count()
    raw_rows = spark.read.parquet(f"{src}/meter_readings.parquet").count()
    known_rows = len(typed) - len(unknown)
    accepted = routed(spark, sink, "accepted").count()
    assert accepted >= known_rows
    assert known_rows + len(unknown) + rejected == raw_rows


def test_each_reading_takes_one_route(spark):
    """Made-up readings; tariff T is listed twice, and no member has the account B."""
    columns = "ACCT_NBR string, SUCCESSOR string, BS_RATE string, MS_METER_NBR string, CSS_MS_HS_USE string, MEASUREMENT_DATE string, delivery string"
    raw = [
        ("A", "1", "T", "m", "5", "2019-03-01", "TEST"),
        ("B", "1", "T", "m", "6", "2019-03-02", "TEST"),
        ("A", "2", "T", "m", "7", "soon", "TEST"),
        (None, "3", "U", None, "8", None, "TEST"),
    ]
    dims = [
        spark.createDataFrame([("A", 0), (None, 1)], "ACCT_NBR string, account_id bigint"),
        spark.createDataFrame([("m", 0), (None, 1)], "MS_METER_NBR string, meter_id bigint"),
        spark.createDataFrame([("T", 0), ("T", 1), ("U", 2)], "rate string, rate_id bigint"),
    ]
    for most in (100, 0):
        rows = route_readings(spark.createDataFrame(raw, columns), *dims, broadcast_max_rows=most).collect()
        ids = sorted((r["successor"], r["account_id"], r["meter_id"], r["rate_id"], r["energy"]) for r in rows if r["outcome"] == "accepted")
        assert ids == [(1, 0, 0, 0, 5.0), (1, 0, 0, 1, 5.0), (3, 1, 1, 2, 8.0)]
        others = sorted((r["outcome"], r["ACCT_NBR"], r["energy"], r["raw_value"], r["raw_SUCCESSOR"]) for r in rows if r["outcome"] != "accepted")
        assert others == [("quarantined", "B", 6.0, None, None), ("rejected", None, None, "soon", "2")]


def test_readings_are_looked_up_without_a_sort(spark):
    dims = [
        spark.createDataFrame([("A", 0)], "ACCT_NBR string, account_id bigint"),
        spark.createDataFrame([("m", 0)], "MS_METER_NBR string, meter_id bigint"),
        spark.createDataFrame([("T", 0)], "rate string, rate_id bigint"),
    ]
    raw = read_extracts(spark, data_dir("odd"), ["meter_readings"])["meter_readings"]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = route_readings(raw, *dims, broadcast_max_rows=0)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("ShuffledHashJoin") >= 3
    assert "SortMergeJoin" not in plan


def test_a_batch_is_read_once(spark, scratch_dir):
    src = data_dir("odd")
    published = f"{scratch_dir}/published"
    normalize_and_publish(spark, read_extracts(spark, src), published)
    dims = read_published(spark, published)
    plan = route_readings(read_extracts(spark, src, ["meter_readings"])["meter_readings"], dims["accounts"], dims["meters"], dims["rates"])
    files = [line for line in plan._jdf.queryExecution().optimizedPlan().toString().splitlines() if "CSS_MS_HS_USE" in line and "Relation" in line]
    assert len(files) == 1


def test_new_customers_of_a_later_delivery_are_quarantined(spark):
    src = data_dir("sf0.001")
    readings = jobs.typed_meter_readings(spark, src)
    later = readings.where("delivery = 'TEST'")
    found = streamed_quarantined_readings(spark, src)
    assert 0 < found.count() <= later.count()
    new_meters = later.join(readings.where("delivery = 'TRAIN'").select("MS_METER_NBR"), "MS_METER_NBR", "left_anti").where("MS_METER_NBR IS NOT NULL")
    assert found.join(new_meters, "MS_METER_NBR", "left_semi").count() == new_meters.count()
