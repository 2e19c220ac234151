"""Value repairs: constant fills, known corrections, keyed patches, code labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import null_safe_condition, sized_for_broadcast


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs per column by a constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def correct_values(
    df: DataFrame, corrections: Mapping[str, Mapping[str, str]], where: Column | None = None
) -> DataFrame:
    """Replace known bad values, whole-value and case-sensitive, per column.

    `corrections` maps a column to `{bad: good}`. Other values pass through.
    With `where`, only rows satisfying it are corrected.
    """
    out = {}
    for c, mapping in corrections.items():
        value = F.col(c)
        for bad, good in mapping.items():
            cond = F.col(c) == F.lit(bad)
            if where is not None:
                cond = cond & where
            value = F.when(cond, F.lit(good)).otherwise(value)
        out[c] = value
    return df.withColumns(out)


def default_for_blank(c: Column | str, value: str) -> Column:
    """NULL or empty text becomes `value`."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.when(c != F.lit(""), c), F.lit(value))


def translate(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Label codes through a fixed mapping; unlisted values give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def apply_patches(
    df: DataFrame,
    patches: DataFrame,
    key: Sequence[str],
    updates: Mapping[str, str],
    broadcast_max_rows: int = 1_000_000,
) -> DataFrame:
    """Overwrite chosen cells from a table of keyed corrections.

    `patches` holds the key columns and, for each target column in
    `updates`, the column carrying its new value (`{target: patch_col}`).
    A row whose key equals a patch key (NULL matching NULL) takes the new
    values; other rows are unchanged. No row is ever multiplied: patches
    that share a key are reduced to one, taking the smallest new value of
    each column so that the choice does not depend on row order. The patch
    table is broadcast when its counted size allows, else joined by shuffle.
    """
    key = list(key)
    tagged = (
        patches.groupBy(*[F.col(k).alias(f"__patch_{k}") for k in key])
        .agg(*[F.min(src).alias(f"__patch_new_{tgt}") for tgt, src in updates.items()])
        .withColumn("__patched", F.lit(True))
    )
    if sized_for_broadcast(tagged, broadcast_max_rows):
        tagged = F.broadcast(tagged)
    cond = null_safe_condition(df, tagged, [(k, f"__patch_{k}") for k in key])
    joined = df.join(tagged, cond, "left")
    hit = F.col("__patched").isNotNull()
    out = joined.withColumns(
        {tgt: F.when(hit, F.col(f"__patch_new_{tgt}")).otherwise(F.col(tgt)) for tgt in updates}
    )
    return out.select(*df.columns)
