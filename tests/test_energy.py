"""Energy reports: hand-written expectations, and the SQL of their rules on tables with nulls and repeats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridform import jobs
from gridform.operators.quantiles import counted_quantiles, group_quantiles
from gridform.plans import energy as E
from gridform.plans import sql_equivalents as S

from .conftest import data_dir, duck_over

READINGS = "ACCT_NBR string, successor long, rate string, MS_METER_NBR string, energy double, date date"
PERIODS = "ACCT_NBR string, successor long, supplier string, next_supplier string, startdate date, enddate date"


def d(text):
    return dt.date.fromisoformat(text) if text else None


def readings(spark, rows):
    """Made-up readings: account, successor, meter, energy, date."""
    return spark.createDataFrame([(a, s, "r", m, e, d(t)) for a, s, m, e, t in rows], READINGS)


def by_key(rows, keys):
    return {tuple(r[:keys]): [pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in r[keys:]] for r in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql,keys",
    [
        (jobs.supplier_monthly_energy, S.SUPPLIER_MONTHLY_ENERGY, 2),
        (jobs.customer_monthly_energy, S.CUSTOMER_MONTHLY_ENERGY, 3),
        (jobs.peer_energy_comparison, S.PEER_ENERGY_COMPARISON, 4),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_report_matches_sql(spark, folder, job, sql, keys):
    source = data_dir(folder)
    wanted = duck_over(source).sql(sql)
    found = job(spark, source)
    assert found.columns == list(wanted.columns)
    rows = wanted.fetchall()
    assert len(rows) > 20
    assert {tuple(r[:keys]): list(r[keys:]) for r in found.collect()} == by_key(rows, keys)


def test_latest_then_lowest_supplier_is_credited(spark):
    rows = [("a", 1, "m", 5.0, "2020-01-10"), ("a", 1, "m", 5.0, "2020-01-10"), ("a", 1, "n", None, "2020-01-10"), ("a", 1, "m", 7.0, "2020-02-29")]
    rows += [("a", 1, "m", 1.0, "2020-03-01"), ("a", 2, "m", 2.0, "2020-01-10"), (None, 1, "m", 3.0, "2020-01-10"), ("a", 1, "m", None, "2019-12-31")]
    periods = [
        ("a", 1, "β", None, d("2020-01-01"), d("2020-02-29")),
        ("a", 1, "γ", None, d("2020-01-01"), None),
        ("a", 1, "α", None, d("2019-12-01"), d("2020-03-31")),
        ("a", 1, "α", None, d("2020-02-01"), d("2020-01-01")),
        (None, 1, "δ", None, d("2019-01-01"), None),
    ]
    once = E.supplier_monthly_energy(readings(spark, rows), spark.createDataFrame(periods, PERIODS))
    twice = E.supplier_monthly_energy(readings(spark, rows), spark.createDataFrame(periods * 2, PERIODS))
    expected = {
        (d("2019-12-01"), "α", 1, None),
        (d("2020-01-01"), "β", 2, 5.0),
        (d("2020-02-01"), "β", 1, 7.0),
        (d("2020-03-01"), "γ", 1, 1.0),
        (d("2020-01-01"), None, 2, 5.0),
    }
    assert set(map(tuple, once.collect())) == expected == set(map(tuple, twice.collect()))


def test_energy_is_spread_over_the_days_between_readings(spark):
    rows = [
        ("a", 1, "m", 10.0, "2020-01-31"),
        ("a", 1, "m", 60.0, "2020-03-31"),  # 60 days: 29 in February, 31 in March
        ("a", 1, "m", None, "2020-04-10"),
        ("a", 1, "m", -20.0, "2020-04-20"),
        ("a", 1, "n", 0.0, "2020-06-05"),
        (None, None, None, 3.0, "2020-01-01"),
    ]
    found = {tuple(r[:3]): r["energy"] for r in E.customer_monthly_energy(readings(spark, rows)).collect()}
    assert found == {
        ("a", 1, d("2020-01-01")): 10.0,
        ("a", 1, d("2020-02-01")): pytest.approx(29.0),
        ("a", 1, d("2020-03-01")): pytest.approx(31.0),
        ("a", 1, d("2020-04-01")): -20.0,
        ("a", 1, d("2020-06-01")): 0.0,
        (None, None, d("2020-01-01")): 3.0,
    }


def test_quantiles_of_a_hot_group_and_ties(spark):
    # Made-up values: one group holds most rows, most of them equal.
    values = [("hot", 0.0)] * 300 + [("hot", float(i)) for i in range(101)] + [(None, 2.0), (None, 5.0), ("none", None)]
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(values)], "g string, v double, id long").repartition(7)
    shares = {"mid": 0.5, "high": 0.9}
    counts = df.where("v IS NOT NULL").groupBy("g", "v").agg(F.count("*").alias("n"))
    found = {r["g"]: tuple(r)[1:] for r in group_quantiles(df, ["g"], "v", shares, ties=["id"]).collect()}
    assert found == {r["g"]: pytest.approx(tuple(r)[1:]) for r in counted_quantiles(counts, ["g"], "v", "n", shares).collect()}
    assert found == {"hot": (401, 0.0, pytest.approx(60.0)), None: (2, 3.5, pytest.approx(4.7))}
    plan = counted_quantiles(counts, ["g"], "v", "n", shares)._jdf.queryExecution().executedPlan().toString()
    assert sum("- Sort [" in line for line in plan.splitlines()) == 1
    percentiles = df.where("g = 'hot'").selectExpr("percentile(v, 0.5)", "percentile(v, 0.9)").first()
    assert found["hot"][1:] == tuple(pytest.approx(p) for p in percentiles)


def test_readings_of_a_day_are_added_up_in_one_shuffle(spark):
    rows = readings(spark, [("a", 1, "m", 1.0, "2020-01-01"), ("a", 1, "m", 1.0, "2020-01-01"), ("a", 1, "n", 2.0, "2020-01-01")])
    days = E.dated_readings(rows).groupBy(*E.CUSTOMER, "date").agg(F.sum("energy").alias("energy"))
    assert [tuple(r) for r in days.collect()] == [("a", 1, d("2020-01-01"), 3.0)]
    assert days._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hashpartitioning") == 1
