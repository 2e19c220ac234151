"""Strict column handling: renames, drops and selections that fail early.

Spark's own `withColumnsRenamed` and `drop` ignore names that are not
there. A raw extract with a missing or misspelt column must instead stop
the job before any row is read, so these helpers check the schema first.
Schema checks touch only metadata (for Parquet, the file footers).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """A table lacks columns that a step requires."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "table") -> None:
    """Raise `MissingColumnsError` if any of `columns` is absent from `df`."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")


def strict_rename(df: DataFrame, mapping: Mapping[str, str], table: str = "table") -> DataFrame:
    """Rename columns, failing if a source column is missing."""
    require_columns(df, mapping.keys(), table)
    return df.withColumnsRenamed(dict(mapping))


def strict_drop(df: DataFrame, columns: Iterable[str], table: str = "table") -> DataFrame:
    """Drop columns, failing if one is missing."""
    columns = list(columns)
    require_columns(df, columns, table)
    return df.drop(*columns)


def restrict_to_list(c: Column | str, values) -> Column:
    """Keep a value only if it is exactly one of `values`; others become NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(list(values)), c)


def list_position(c: Column | str, values) -> Column:
    """1-based position of a value in a declared category list, NULL if absent.

    Ordering on this expression sorts by category order rather than text.
    """
    c = F.col(c) if isinstance(c, str) else c
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), c)
    return F.when(pos > 0, pos)
