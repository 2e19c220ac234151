"""Typing rules for raw text values and the free-form date repair, on small built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridform.functions.attributes import phase_and_power
from gridform.functions.dates import date_text_values, mixed_date
from gridform.functions.values import decimal_value, integer_value, iso_date, token_flag, unreadable_iso_date
from gridform.plans.model import PHASES


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_integer_and_decimal_text(spark):
    df = one_column(spark, ["1", "+7", "-3", " 4", "4 ", "1.0", "NA", "", None, "99999999999999999999", "12\n"])
    got = [r[0] for r in df.select(integer_value("v")).collect()]
    assert got == [1, 7, -3, None, None, None, None, None, None, None, None]
    df = one_column(spark, ["8", "8.5", "8,5", "-0.25", ".5", "5.", "NA", "0", None])
    got = [r[0] for r in df.select(decimal_value("v")).collect()]
    assert got == [8.0, 8.5, None, -0.25, None, None, None, 0.0, None]


def test_iso_dates(spark):
    texts = ["2019-3-1", "2019-03-01", "2020-02-29", "2019-02-29", "2019-02-30", "31/12/2019",
             "1199-11-22", "1678-01-01", "2261-12-31", "2262-01-01", " 2019-03-01", "", None]
    df = one_column(spark, texts).select(iso_date("v").alias("d"), unreadable_iso_date("v").alias("bad"))
    got = [(r["d"], r["bad"]) for r in df.collect()]
    assert got == [
        (dt.date(2019, 3, 1), False),
        (dt.date(2019, 3, 1), False),
        (dt.date(2020, 2, 29), False),
        (None, True),
        (None, True),
        (None, True),
        (None, True),
        (dt.date(1678, 1, 1), False),
        (dt.date(2261, 12, 31), False),
        (None, True),
        (None, True),
        (None, False),
        (None, False),
    ]


def test_status_tokens(spark):
    df = one_column(spark, ["compl", "incompl", "COMPL", "complete", "-", None])
    got = [r[0] for r in df.select(token_flag("v", ["compl"], ["incompl"])).collect()]
    assert got == [True, False, None, None, None, None]


# Day-first texts and the dates they must give; None means rejected.
DATE_VECTORS = [
    ("01/02/2010", dt.date(2010, 2, 1)),
    ("02-03-2011", dt.date(2011, 3, 2)),
    ("03.04.2012", dt.date(2012, 4, 3)),
    ("04052013", dt.date(2013, 5, 4)),
    ("5/6/14", dt.date(2014, 6, 5)),
    ("040513", dt.date(2013, 5, 4)),
    ("31/12/99", dt.date(2099, 12, 31)),
    ("7/8/2015 10:30", dt.date(2015, 8, 7)),
    ("1012013", dt.date(2013, 12, 10)),
    ("1985-1-1", dt.date(2085, 9, 1)),
    ("2010-02-01", dt.date(2002, 10, 20)),
    (" 05.06.2014", dt.date(2014, 6, 5)),
    ("2014-03-04", None),
    ("1122013", None),
    ("01//02/2010", None),
    ("31/02/2015", None),
    ("1/2/201", None),
    ("n.a.", None),
]


@pytest.mark.parametrize("text,expected", DATE_VECTORS)
def test_mixed_date_vectors(spark, text, expected):
    md = mixed_date("v")
    row = one_column(spark, [text]).select(md.parsed.alias("p"), md.rejected.alias("r")).collect()[0]
    assert row["p"] == expected
    assert row["r"] is (expected is None)


def test_mixed_date_parts_and_missing(spark):
    df = one_column(spark, ["1985-1-1", None, "", "1012013", "1985-1-1"])
    values = {r["raw_value"]: r for r in date_text_values(df, ["v"]).collect()}
    assert set(values) == {"1985-1-1", "1012013"}
    assert (values["1985-1-1"]["day"], values["1985-1-1"]["month"], values["1985-1-1"]["year"]) == (1, 9, 2085)
    assert (values["1012013"]["day"], values["1012013"]["month"], values["1012013"]["year"]) == (10, 12, 2013)
    md = mixed_date("v")
    nulls = one_column(spark, [None, ""]).select(md.parsed, md.rejected).collect()
    assert [tuple(r) for r in nulls] == [(None, None), (None, None)]


def test_phase_and_power(spark):
    texts = ["Τριφασική 25 kVA", "Τριφασική 100kVA ΜΤ", "Τριφασική παροχή", "Τριφασική  35 kVA",
             "μονοφασική 5 kVA", "Μονοφασική", "Μονοφασική 8 kVA οικιακή", None, "Άλλη"]
    phase, power = phase_and_power("v", PHASES)
    got = [tuple(r) for r in one_column(spark, texts).select(phase, power).collect()]
    assert got == [
        ("Τριφασική", 25),
        ("Τριφασική", 100),
        ("Τριφασική", None),
        ("Τριφασική", None),
        (None, None),
        (None, None),
        ("Μονοφασική", 8),
        (None, None),
        (None, None),
    ]


def test_blank_text_is_null_everywhere(spark):
    df = one_column(spark, ["", "x "]).select(F.when(F.col("v") != "", F.col("v")).alias("v"))
    assert [r[0] for r in df.collect()] == [None, "x "]
