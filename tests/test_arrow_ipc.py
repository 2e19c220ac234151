"""Arrow IPC export and import: an exact round trip with dates, NULLs and non-ASCII text."""

import datetime as dt

from pyspark.sql import functions as F

from gridform.sources.arrow_ipc import export_arrow, import_arrow, round_trip, same_rows


def test_round_trip_is_exact(spark, scratch_dir):
    rows = [
        (1, "Τριφασική", 1.5, dt.date(2014, 3, 4), True),
        (None, None, None, None, None),
        (3, "", -0.0, dt.date(1678, 1, 1), False),
        (1, "Τριφασική", 1.5, dt.date(2014, 3, 4), True),
    ]
    df = spark.createDataFrame(rows, "id bigint, name string, x double, d date, f boolean").repartition(3)
    listing = export_arrow(df, f"{scratch_dir}/t")
    assert sum(r["rows"] for r in listing.collect()) == 4
    back = import_arrow(spark, f"{scratch_dir}/t")
    assert back.schema == df.schema
    assert same_rows(df, back)
    report = round_trip({"t2": df}, f"{scratch_dir}/more").collect()
    assert [(r["table_name"], r["rows"], r["same"]) for r in report] == [("t2", 4, True)]


def test_each_file_is_read_by_a_task_of_its_own(spark, scratch_dir):
    df = spark.range(1000, numPartitions=23)
    export_arrow(df, f"{scratch_dir}/many")
    back = import_arrow(spark, f"{scratch_dir}/many")
    assert back.rdd.getNumPartitions() == 23
    assert back.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 100


def test_tables_that_differ_in_copies_only_are_not_the_same(spark):
    once, twice = spark.createDataFrame([(1,), (None,)], "id int"), spark.createDataFrame([(1,), (None,), (None,)], "id int")
    assert same_rows(twice, twice) and not same_rows(once, twice) and not same_rows(twice, once)
