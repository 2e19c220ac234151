"""Theft risk scores: held-out quality and independence from partitioning."""

import pytest
from pyspark.sql import functions as F

from gridform import jobs
from gridform.plans.model import RAW_COLUMNS
from gridform.plans.scoring import reading_features

from .conftest import data_dir


def test_holdout_auc_and_stable_scores(spark):
    src = data_dir("sf0.01")
    auc = jobs.theft_holdout_auc(spark, src).collect()[0]["value"]
    assert auc >= 0.65
    scores = jobs.theft_scores(spark, src)
    rows = sorted(map(tuple, scores.collect()), key=str)
    assert all(0.0 <= r[2] <= 1.0 for r in rows)
    assert len(rows) == len({(r[0], r[1]) for r in rows})
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, jobs.theft_scores(spark, src).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == rows


def test_order_of_readings_changes_no_score(spark, scratch_dir):
    src = data_dir("sf0.01")
    for table in RAW_COLUMNS:
        df = spark.read.parquet(f"{src}/{table}.parquet")
        if table == "meter_readings":
            df = df.repartition(7, F.rand(5)).sortWithinPartitions(F.rand(6))
        df.write.parquet(f"{scratch_dir}/{table}.parquet")
    given, mixed = (sorted(map(tuple, jobs.theft_scores(spark, d).collect()), key=str) for d in (src, scratch_dir))
    assert given == mixed


def test_thefts_of_scored_customers_change_no_score(spark, scratch_dir):
    src = data_dir("sf0.01")
    tables = {t: spark.read.parquet(f"{src}/{t}.parquet") for t in RAW_COLUMNS}
    # Made up: TRAIN customers put on the scoring list, and a theft for every customer on it.
    listed = tables["account_records"].where("delivery = 'TRAIN'").select("ACCT_NBR", "SUCCESSOR").limit(40).withColumn("PREDICTION", F.lit(None).cast("string"))
    listed = tables["scoring_list"].unionByName(listed)
    thefts = listed.select(*[F.col(c) if c in ("ACCT_NBR", "SUCCESSOR") else F.lit(None).cast("string").alias(c) for c in tables["theft_cases"].columns])
    for folder in ("a", "b"):
        for table, df in tables.items():
            df = listed if table == "scoring_list" else df
            if table == "theft_cases":
                without = tables["theft_cases"].join(listed, ["ACCT_NBR", "SUCCESSOR"], "left_anti").select(df.columns)
                df = without if folder == "a" else without.unionByName(thefts)
            df.write.parquet(f"{scratch_dir}/{folder}/{table}.parquet")
    without, with_thefts = (sorted(map(tuple, jobs.theft_scores(spark, f"{scratch_dir}/{f}").collect()), key=str) for f in ("a", "b"))
    assert without == with_thefts


def test_readings_are_typed_once_for_their_features(spark):
    # Made-up readings; two share an energy, one has none that counts.
    rows = [("a", 1, 2.0, "2020-01-01"), ("a", 1, 2.0, "2020-01-11"), ("a", 1, 5.0, "2020-01-21"), ("a", 1, 1e15, "2020-01-21")]
    readings = spark.createDataFrame(rows, "ACCT_NBR string, successor int, energy double, date string").withColumn("date", F.to_date("date"))
    features = reading_features(readings)
    found = features.first().asDict()
    assert found["variation"] == pytest.approx(3**0.5 / 3)
    assert found["trend"] == pytest.approx(365.25 * 0.15 / 3)
    assert found["late_share"] == pytest.approx(3.5 / 2)
    assert found["nonpositive"] == 0
    # What was typed is read back from a stored table.
    assert features.inputFiles()
