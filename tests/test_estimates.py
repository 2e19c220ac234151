"""Approximate distinct counts and dimension sizes, against exact counts."""

from pyspark.sql import functions as F

from gridform import jobs
from gridform.plans.ingest import ingest_all
from gridform.sources.extracts import read_extracts

from .conftest import data_dir


def test_input_distinct_estimates_within_five_percent(spark):
    src = data_dir("sf0.01")
    estimates = {(r["table_name"], r["column_name"]): r["approx_distinct"] for r in jobs.typed_input_distincts(spark, src).collect()}
    ing = ingest_all(read_extracts(spark, src))
    for table, result in ing.items():
        exact = result.rows.agg(*[F.countDistinct(c).alias(c) for c in result.rows.columns]).collect()[0]
        for column in result.rows.columns:
            want = exact[column]
            got = estimates[(table, column)]
            assert abs(got - want) <= 0.05 * want, (table, column, got, want)


def test_dimension_size_estimates_within_two_percent(spark):
    src = data_dir("sf0.01")
    estimates = {r["dimension"]: r["approx_members"] for r in jobs.dimension_size_estimates(spark, src).collect()}
    exact = {
        "accounts": jobs.accounts(spark, src).count(),
        "meters": jobs.meters(spark, src).count(),
        "methods": jobs.methods(spark, src).count(),
        "places": jobs.places(spark, src).count(),
        "powers": jobs.powers(spark, src).count(),
        "rates": jobs.rates(spark, src).count(),
        "suppliers": jobs.suppliers(spark, src).count(),
        "uses": jobs.uses(spark, src).count(),
    }
    for name, want in exact.items():
        assert abs(estimates[name] - want) <= 0.02 * want, (name, estimates[name], want)
