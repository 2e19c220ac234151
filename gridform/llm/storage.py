"""Bounded batches and membership filters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Slots of a membership filter; its bits take 1 MB however many ids it holds.
FILTER_SLOTS = 1 << 23
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let Python tasks of this session take texts in batches of about BATCH_BYTES.

    Spark counts rows by default, and 10,000 long texts fill the memory of an
    executor several times over on their way to Python. A limit that the session
    was given stays.
    """
    if BATCH_LIMIT not in spark.conf.getAll:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


def filter_slot(key: Column) -> Column:
    """The slot of a membership filter that `key` falls into."""
    return F.pmod(F.xxhash64(key), F.lit(FILTER_SLOTS)).cast("int")


def packed_filter(slots: DataFrame) -> np.ndarray:
    """A membership filter as packed bits, from the slots (column `slot`) of its keys.

    Rows whose slot is not set certainly hold none of the keys, so they can be
    skipped before a join; the join itself stays exact. The size is fixed. As the
    filter fills up it skips fewer rows and never changes a result.
    """
    words = (
        slots.select(F.expr("shiftright(slot, 6)").alias("word"), F.expr("shiftleft(1L, slot & 63)").alias("bits"))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
        .to_pandas()
    )
    packed = np.zeros(FILTER_SLOTS // 64, np.int64)
    packed[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return packed


def in_filter(packed: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """True where the slot is set."""
    return (packed[slots >> 6] >> (slots & 63)) & 1 == 1
