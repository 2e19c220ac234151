"""Exact quantiles of groups of any size.

Spark's `percentile` keeps all distinct values of a group in the memory of one task. Two
ways avoid that:

- `group_quantiles` numbers the rows of all groups in one global sort, which deals a large
  group out over many tasks, and picks the rows at the wanted places by their number;
- `counted_quantiles` takes the counts of the distinct values and adds them up in order.
  It is faster where values repeat, as meter readings in whole units do: a group then
  costs one task no more than a sort of its distinct values, which can spill to disk.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .keys import dense_ids


def group_quantiles(
    df: DataFrame, group: Sequence[str], value: str, shares: Mapping[str, float], ties: Sequence[str] = ()
) -> DataFrame:
    """One row per group: its columns, `members` (values counted) and a column for each of `shares`.

    `shares` maps a column name to the share of values below the quantile: 0.5 is the
    median. A quantile between two values is interpolated, as `percentile` does. NULL
    values don't count, and a group with no other values has no row; NULL is a group of
    its own. `ties` names columns that tell rows with equal values apart, so that a value
    shared by many rows is dealt out too; they never change the result.
    """
    group = list(group)
    rows = df.where(F.col(value).isNotNull()).select(*group, F.col(value).cast("double").alias("__value"), *[F.col(c).alias(f"__tie_{c}") for c in ties])
    order = [F.col(c).asc_nulls_first() for c in rows.columns]
    ranked, _ = dense_ids(rows, order, "__place")
    groups = ranked.groupBy(*group).agg(F.min("__place").alias("__first"), F.count("*").alias("members"))
    wanted = []
    for name, share in shares.items():
        exact = F.lit(float(share)) * (F.col("members") - 1)
        low = F.floor(exact)
        above = exact - low
        wanted += [
            F.struct(F.lit(name).alias("name"), (F.col("__first") + low).alias("place"), (1 - above).alias("weight")),
            F.struct(F.lit(name).alias("name"), (F.col("__first") + low + 1).alias("place"), above.alias("weight")),
        ]
    wanted = (
        groups.select(*group, "members", F.explode(F.array(*wanted)).alias("__w"))
        .where("__w.weight > 0")
        .select(*group, "members", "__w.*")
    )
    values = ranked.select(F.col("__place").alias("place"), "__value")
    picked = wanted.join(values, "place")
    each = [F.sum(F.when(F.col("name") == name, F.col("__value") * F.col("weight"))).alias(name) for name in shares]
    return picked.groupBy(*group, "members").agg(*each)


def counted_quantiles(
    counts: DataFrame, group: Sequence[str], value: str, times: str, shares: Mapping[str, float], totals: Mapping[str, Column] | None = None
) -> DataFrame:
    """The quantiles of `group_quantiles` from one row per group and value, which occurs `times` times.

    The columns `totals`, by name, are added up for each group along the way. Values must not be NULL.
    """
    # Both windows have the same order, so the rows are sorted once.
    ordered = Window.partitionBy(*group).orderBy(value)
    placed = counts.select(
        "*",
        F.sum(times).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("members"),
        F.sum(times).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__upto"),
    )
    each = []
    for name, share in shares.items():
        exact = F.lit(float(share)) * (F.col("members") - 1)
        low = F.floor(exact)

        def holds(place):
            return ((place < F.col("__upto")) & (place >= F.col("__upto") - F.col(times))).cast("double")

        weight = holds(low) * (1 - (exact - low)) + holds(low + 1) * (exact - low)
        each.append(F.sum(F.when(weight > 0, F.col(value) * weight)).alias(name))
    return placed.groupBy(*group).agg(F.max("members").alias("members"), *each, *[F.try_sum(c).alias(name) for name, c in (totals or {}).items()])
