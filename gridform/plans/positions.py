"""Corrections addressed by a row's position in a delivered file.

A request row can be named only by where it sits in the TRAIN file, as a
fix handed over with the data ("row 1806225 has the wrong completion
date"). Spark has no row index, but Parquet scans expose each row's file
and its index within that file. The position among TRAIN rows is resolved
in two steps: TRAIN rows are counted per file (one row per file), the file
holding the position is found from the running counts, then that file's
rows are counted per block of `BLOCK_ROWS` consecutive row indexes, and
only the block holding the position is ranked. No task sorts more than one
block, the driver only sees one count per file and per block of one file,
and no global sort of the table is needed.

A position beyond the end of the file changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import model

# The fix handed over with the service requests: the TRAIN row at this
# 0-based position gets this completion date.
POSITIONAL_PATCH_ROW = 1806225
POSITIONAL_PATCH_DATE = "2014-03-04"

# Row indexes per block when resolving a position.
BLOCK_ROWS = 1_000_000


def _locate(counts, position):
    """The entry whose running count range holds `position`, and the count before it."""
    before = 0
    for key, n in counts:
        if position < before + n:
            return key, before
        before += n
    return None, before


def patch_at_position(
    raw: DataFrame, position: int, column: str, value: str, delivery: str = model.TRAIN_DELIVERY
) -> DataFrame:
    """Set `column` to `value` in the `delivery` row at 0-based `position` in file order.

    `raw` must be a direct Parquet scan, so that each row's file and index
    within the file are known. Files are taken in path order.
    """
    located = raw.withColumns(
        {
            "__file": F.col("_metadata.file_path"),
            "__index": F.col("_metadata.row_index"),
            "__block": F.floor(F.col("_metadata.row_index") / F.lit(BLOCK_ROWS)),
        }
    )
    in_delivery = F.col("delivery") == F.lit(delivery)
    chosen = located.where(in_delivery)
    per_file = sorted((r["__file"], r["count"]) for r in chosen.groupBy("__file").count().collect())
    target_file, before = _locate(per_file, position)
    if target_file is None:
        return raw
    per_block = sorted(
        (r["__block"], r["count"])
        for r in chosen.where(F.col("__file") == F.lit(target_file)).groupBy("__block").count().collect()
    )
    target_block, within = _locate(per_block, position - before)
    target = (target_file, target_block)
    local = position - before - within
    ranked = (
        located.where(
            in_delivery & (F.col("__file") == F.lit(target[0])) & (F.col("__block") == F.lit(target[1]))
        )
        .select("__file", "__index", F.row_number().over(Window.orderBy("__index")).alias("__rank"))
        .where(F.col("__rank") == local + 1)
        .select("__file", "__index", F.lit(True).alias("__hit"))
    )
    patched = located.join(F.broadcast(ranked), ["__file", "__index"], "left")
    return patched.select(
        *[
            (F.when(F.col("__hit"), F.lit(value)).otherwise(F.col(c)) if c == column else F.col(c)).alias(c)
            for c in raw.columns
        ]
    )
