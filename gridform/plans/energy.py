"""Energy reports from irregular meter readings.

Readings say how much energy was used since the reading before. These reports bring them
to calendar months, to the supplier in charge and to comparable customers. Exact repeats of
a reading count once.

All of them first add up what was read on the same day. A customer then has at most one
row for each day (or one for each meter and day), however many readings came in, so no
customer is too large for a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import maybe_broadcast, null_safe_condition
from ..operators.quantiles import group_quantiles

CUSTOMER = ("ACCT_NBR", "successor")
SERIES = (*CUSTOMER, "MS_METER_NBR")


def dated_readings(readings: DataFrame) -> DataFrame:
    """The distinct conformed readings that have a date.

    They are dealt out by customer and date, so adding up the readings of a day needs no
    second shuffle.
    """
    return readings.where(F.col("date").isNotNull()).repartition(*CUSTOMER, "date").distinct()


def month_of(date: Column | str) -> Column:
    """The first day of a date's month."""
    return F.trunc(date, "month")


def supplier_monthly_energy(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Readings and energy of each month and supplier: `month, supplier, readings, energy`.

    A reading is credited to the supplier whose period covers its date, first and last day
    included; an open period never ends. If several cover it, the one that started last
    counts, then the supplier lowest in code point order. Readings that no period covers
    have a NULL supplier. Customers without an account number or successor match no period.
    """
    days = (
        dated_readings(readings)
        .groupBy(*CUSTOMER, "date")
        .agg(F.count("*").alias("readings"), F.sum("energy").alias("energy"))
    )
    known = periods.where("supplier IS NOT NULL AND startdate IS NOT NULL").select(
        F.col("ACCT_NBR").alias("__account"), F.col("successor").alias("__successor"), "supplier", "startdate", "enddate"
    )
    covers = (
        (F.col("ACCT_NBR") == F.col("__account"))
        & (F.col("successor") == F.col("__successor"))
        & (F.col("date") >= F.col("startdate"))
        & (F.col("enddate").isNull() | (F.col("date") <= F.col("enddate")))
    )
    # The least of these has the latest start, then the lowest supplier.
    rank = F.when(F.col("supplier").isNotNull(), F.struct(-F.unix_date("startdate"), F.col("supplier").alias("supplier")))
    credited = (
        days.join(known.distinct(), covers, "left")
        .groupBy(*CUSTOMER, "date", "readings", "energy")
        .agg(F.min(rank)["supplier"].alias("supplier"))
    )
    return (
        credited.groupBy(month_of("date").alias("month"), "supplier")
        .agg(F.sum("readings").alias("readings"), F.sum("energy").alias("energy"))
        .select("month", "supplier", "readings", "energy")
    )


def customer_monthly_energy(readings: DataFrame) -> DataFrame:
    """Energy used by each customer in each month: `ACCT_NBR, successor, month, energy`.

    The energy of a reading is spread evenly over the days since the meter was read last,
    its own day included; the first reading of a meter counts for its own day. A reading
    without an energy adds nothing, but ends one span and begins the next. Months in which
    no reading's days lie have no row. NULL is an account, successor and meter like any other.
    """
    days = dated_readings(readings).groupBy(*SERIES, "date").agg(F.sum("energy").alias("energy"))
    last_read = F.lag("date").over(Window.partitionBy(*SERIES).orderBy("date"))
    spans = days.withColumn("since", F.coalesce(last_read, F.date_sub("date", 1))).where(F.col("energy").isNotNull())
    # One row for each month that a span touches, not for each of its days.
    months = spans.withColumn("month", F.explode(F.sequence(month_of(F.date_add("since", 1)), month_of("date"), F.expr("INTERVAL 1 MONTH"))))
    first = F.greatest(F.date_add("since", 1), F.col("month"))
    last = F.least("date", F.last_day("month"))
    share = (F.datediff(last, first) + 1) / F.datediff("date", "since")
    return months.groupBy(*CUSTOMER, "month").agg(F.sum(F.col("energy") * share).alias("energy"))


def customer_daily_energy(readings: DataFrame) -> DataFrame:
    """Energy a day between a customer's first and last reading: `ACCT_NBR, successor, daily_energy`.

    What was read on the first day was used before it and doesn't count. Customers with
    readings on fewer than two days, or without an energy after the first, have no row.
    """
    days = dated_readings(readings).groupBy(*CUSTOMER, "date").agg(F.sum("energy").alias("energy"))
    first = F.min("date").over(Window.partitionBy(*CUSTOMER))
    later = days.withColumn("first", first).where("date > first")
    return (
        later.groupBy(*CUSTOMER)
        .agg((F.sum("energy") / F.datediff(F.max("date"), F.min("first"))).alias("daily_energy"))
        .where(F.col("daily_energy").isNotNull())
    )


def peer_energy_comparison(readings: DataFrame, records: DataFrame, broadcast_max_rows: int = 1_000_000) -> DataFrame:
    """Each customer's daily energy beside the median of its peers.

    Peers have the same use and power code in their records, where NULL is a code of its
    own. A customer whose records show several such pairs is compared in each of them, one
    without a record in none. `ratio` is NULL where the median is 0.
    """
    customers = customer_daily_energy(readings)
    groups = records.select(F.col("ACCT_NBR").alias("__account"), F.col("successor").alias("__successor"), "use", "power_name").distinct()
    same = null_safe_condition(customers, groups, [("ACCT_NBR", "__account"), ("successor", "__successor")])
    members = customers.join(groups, same).select(*CUSTOMER, "use", "power_name", "daily_energy")
    medians = group_quantiles(members, ["use", "power_name"], "daily_energy", {"peer_median": 0.5}, ties=CUSTOMER).select(
        F.col("use").alias("__use"), F.col("power_name").alias("__power"), F.col("members").alias("peers"), "peer_median"
    )
    medians = maybe_broadcast(medians, medians.count(), broadcast_max_rows)
    return members.join(medians, null_safe_condition(members, medians, [("use", "__use"), ("power_name", "__power")])).select(
        *CUSTOMER,
        "use",
        "power_name",
        "daily_energy",
        "peers",
        "peer_median",
        F.when(F.col("peer_median") != 0, F.col("daily_energy") / F.col("peer_median")).alias("ratio"),
    )
