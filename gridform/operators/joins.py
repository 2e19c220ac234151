"""Join helpers: NULL-safe conditions and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that joins may broadcast without measuring
# bytes. Dimension rows here are a key, an id and a few short labels, so a
# million rows stays within tens of megabytes per executor.
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000


def null_safe_condition(
    left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]
) -> Column:
    """`left.a <=> right.b AND ...`: NULL keys match each other.

    Spark still plans this as an equi-join (hash or sort-merge on the key
    and its NULL flag), so it costs no more than `=`.
    """
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def sized_for_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when `df` has at most `max_rows` rows, by a count in which each task sends one number."""
    return df.count() <= max_rows


def maybe_broadcast(df: DataFrame, rows: int, max_rows: int) -> DataFrame:
    """Broadcast `df` if its known row count allows; else leave it to a shuffle join."""
    return F.broadcast(df) if rows <= max_rows else df
