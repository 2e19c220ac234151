"""Scans of raw extracts: Parquet text tables or pipe-separated files.

Raw extracts keep every column as text. Both readers return the same shape
(one string column per raw column, read by header name), so everything
downstream types the values itself and never trusts a reader's inference:
codes such as `011` and `*` must stay text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.columns import require_columns
from ..plans.model import RAW_COLUMNS
from .delimited import read_delimited


def spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Spread a scan over all cores when it yields fewer partitions than there are.

    A Parquet file splits at row groups, so a small extract may come as one
    or two partitions and leave most cores idle while its text is typed.
    Large inputs already have many partitions and pass through unchanged.
    """
    try:
        cores = spark.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without access to partition counts (remote clients) keep the scan as is.
        return df
    return df.repartition(cores) if partitions < cores else df


def read_text_table(
    spark: SparkSession,
    path: str,
    columns: Iterable[str] | None = None,
    table: str = "extract",
    spread_small: bool = False,
) -> DataFrame:
    """Read a Parquet table of text columns, checking required columns first.

    With `spread_small`, a scan with fewer partitions than cores is spread
    over them (see `spread`). It is off by default: measured on small
    extracts, the extra shuffle of raw text costs more than the parallel
    typing gains, and large inputs never need it.
    """
    df = spark.read.parquet(path)
    if columns is not None:
        columns = list(columns)
        require_columns(df, columns, table)
        df = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    return spread(df, spark) if spread_small else df


def read_extracts(
    spark: SparkSession,
    source_dir: str,
    tables: Iterable[str] | None = None,
    fmt: str = "parquet",
    spread_small: bool = False,
) -> dict[str, DataFrame]:
    """Read the raw extracts found under `source_dir`, one per table name.

    Parquet tables are `<source_dir>/<table>.parquet`; delimited ones are
    `<source_dir>/<table>.csv`. Every table's required columns are checked
    here, before any row is read.
    """
    names = list(tables) if tables is not None else list(RAW_COLUMNS)
    out = {}
    for name in names:
        cols = RAW_COLUMNS[name]
        if fmt == "parquet":
            out[name] = read_text_table(spark, f"{source_dir}/{name}.parquet", cols, name, spread_small)
        elif fmt == "csv":
            out[name] = read_delimited(spark, f"{source_dir}/{name}.csv", cols, table=name)
        else:
            raise ValueError(f"unknown extract format {fmt!r}")
    return out
