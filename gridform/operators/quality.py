"""Data-quality checks that return DataFrames instead of printing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import null_safe_condition


def duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every row whose key (NULL equal to NULL) occurs in two or more rows.

    All copies are returned, not only the extra ones. Keys are counted with
    a map-side-combined aggregate first and the offending keys are then
    semi-joined back, so a key held by a large share of the rows is never
    gathered into one task the way a window over the key would gather it.
    """
    key = list(key)
    repeated = (
        df.groupBy(*[F.col(k).alias(f"__dup_{k}") for k in key])
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )
    cond = null_safe_condition(df, repeated, [(k, f"__dup_{k}") for k in key])
    return df.join(repeated, cond, "left_semi")


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, type and non-NULL count of every column, one row per column.

    One aggregate counts all columns in a single pass; only its one result
    row is turned into a row per column.
    Output columns: `table_name, column_name, data_type, rows, non_null`.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(f"non_null_{i}") for i, c in enumerate(df.columns)]
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table_name).alias("table_name"),
                        F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col("rows").alias("rows"),
                        F.col(f"non_null_{i}").alias("non_null"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        )
    )


def approx_distinct(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL values of every column, one row per column.

    Columns are unpivoted into `(column, value as text)` pairs and one
    grouped HyperLogLog++ aggregate estimates them all; sketches are merged
    map-side, so only one small sketch per column and partition is
    shuffled. Casting to text keeps values distinct exactly when they were
    distinct. `rsd` is the relative standard deviation of each estimate.
    """
    cols = df.columns
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("position"), F.col(c).cast("string").alias("value"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("__p")
    ).select("__p.position", "__p.value")
    estimates = pairs.groupBy("position").agg(F.approx_count_distinct("value", rsd).alias("d"))
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), "position int, column_name string")
    return (
        F.broadcast(names)
        .join(estimates, "position", "left")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            F.coalesce(F.col("d"), F.lit(0)).cast("double").alias("approx_distinct"),
        )
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union tables with the same columns, by name."""
    return reduce(DataFrame.unionByName, frames)
