"""Unions of split deliveries and key universes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_shared(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union tables on the columns they all share, matched by name.

    Columns that only some sides have are dropped rather than filled with
    NULL, and repeated rows are kept. Columns come in the order of `first`.
    """
    frames = (first, *others)
    shared = [c for c in first.columns if all(c in f.columns for f in others)]
    return reduce(DataFrame.unionByName, [f.select(*shared) for f in frames])


def union_with_origin(
    flagged: DataFrame, unflagged: DataFrame, flag: str = "test", order_from: str = "unflagged"
) -> DataFrame:
    """Union two deliveries on shared columns and mark the rows of `flagged`.

    The flag column is true for rows of `flagged` and false for the other
    side. Shared columns take the order of the side named by `order_from`.
    """
    lead, other = (unflagged, flagged) if order_from == "unflagged" else (flagged, unflagged)
    shared = [c for c in lead.columns if c in other.columns]
    return flagged.select(*shared, F.lit(True).alias(flag)).unionByName(
        unflagged.select(*shared, F.lit(False).alias(flag))
    )


def key_universe(sources: Sequence[tuple[DataFrame, str]], name: str) -> DataFrame:
    """Distinct values of one key over several tables or columns.

    Each source is `(table, column)`. NULL counts as one value. The union is
    aggregated once, so each side is combined map-side before the shuffle.
    """
    parts = [df.select(F.col(col).alias(name)) for df, col in sources]
    return reduce(DataFrame.union, parts).distinct()
