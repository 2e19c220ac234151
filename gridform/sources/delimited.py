"""Delimited files as they are delivered: each with a header of its own.

Deliveries come as many pipe-separated files. Their headers may name the columns in
different orders or name more than are needed, fields may be quoted, lines may end in
LF or CRLF, and a few lines have a field too many or too few. Here every line is read by
the header of its own file, in one distributed pass, and lines that do not fit it are
listed instead of being padded, cut or lost.

Two kinds of input give the same table of lines (`LINE_COLUMNS`): files in storage
(`file_lines`), of any size, and a table with the whole text of each file
(`content_lines`), as message queues and archives deliver them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.columns import MissingColumnsError
from ..plans.model import RAW_COLUMNS

LINE_COLUMNS = ("file_name", "source_table", "delivery", "arrived", "header", "line")
MALFORMED_TABLE = "malformed_lines"

# A whole field in double quotes, in which a quote is doubled.
QUOTED = r'"(?:[^"]++|"")*+"'


def split_fields(line: Column, sep: str = "|") -> Column:
    """The fields of a line as an array of texts, quotes taken off.

    A field counts as quoted only if the quotes enclose all of it; any other quote is an
    ordinary character. Lines without quotes take a shorter way.
    """
    mark = "\\" + sep
    fields = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(rf"{mark}({QUOTED}(?={mark}|\z)|[^{mark}]*)"), F.lit(1))
    bare = F.transform(
        fields,
        lambda f: F.when(f.rlike(rf"^{QUOTED}\z"), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )
    return F.when(F.contains(line, F.lit('"')), bare).otherwise(F.split(line, mark, -1))


def content_lines(files: DataFrame, sep: str = "|") -> DataFrame:
    """The lines below the header of each file in a table of whole texts.

    `files` has the columns file_name, source_table, delivery, arrived and content. Empty
    lines are skipped; NULL content has no lines.
    """
    lines = F.filter(F.split("content", r"\r?\n", -1), lambda x: x != "")
    return (
        files.withColumn("lines", lines)
        .withColumn("header", split_fields(F.get("lines", F.lit(0)), sep))
        .select(
            "file_name",
            "source_table",
            "delivery",
            "arrived",
            "header",
            F.explode(F.expr("slice(lines, 2, greatest(size(lines) - 1, 0))")).alias("line"),
        )
    )


def _file_texts(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Every line that is not empty: file_name, arrived, block (where its part of the file starts), line."""
    text = F.col("value") if encoding.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    return (
        spark.read.text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").cast("date").alias("arrived"),
            F.col("_metadata.file_block_start").alias("block"),
            text.alias("line"),
        )
        .where(F.col("line") != "")
    )


def _headers(texts: DataFrame, sep: str) -> DataFrame:
    """The first line of each file, and its fields: file_name, first, header."""
    return (
        texts.where("block = 0")
        .withColumn("place", F.monotonically_increasing_id())
        .groupBy("file_name")
        .agg(F.min_by("line", "place").alias("first"))
        .withColumn("header", split_fields(F.col("first"), sep))
    )


def file_lines(
    spark: SparkSession, path: str, source_table: str = "", delivery: str | None = None, sep: str = "|", encoding: str = "UTF-8"
) -> DataFrame:
    """The lines below the header of each file under `path`.

    Large files are read in parallel; the header is the first line that is not empty. A
    later line that repeats it is skipped too, as files put together from several have
    such lines. `arrived` is the day a file was last changed. `encoding` may be any that
    Spark's `decode` takes and that keeps line ends as single bytes.
    """
    texts = _file_texts(spark, path, encoding)
    return (
        texts.join(_headers(texts, sep), "file_name")
        .where("line <> first")
        .select("file_name", F.lit(source_table).alias("source_table"), F.lit(delivery).cast("string").alias("delivery"), "arrived", "header", "line")
    )


def _fits(columns: Column) -> Column:
    """Whether a line has as many fields as its header, and the header all `columns`."""
    return (F.size("fields") == F.size("header")) & (F.size(F.array_except(columns, F.col("header"))) == 0)


def _names(columns: Sequence[str]) -> Column:
    return F.array(*[F.lit(c) for c in columns])


def well_formed_rows(lines: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), sep: str = "|") -> DataFrame:
    """`columns` as text from every line that fits its header, after the columns `keep` of `lines`.

    Repeated lines stay repeated, and columns not asked for are ignored.
    """
    fields = lines.withColumn("fields", split_fields(F.col("line"), sep)).where(_fits(_names(columns)))
    return fields.select(*keep, *[F.get("fields", (F.array_position("header", c) - 1).cast("int")).alias(c) for c in columns])


def malformed_lines(lines: DataFrame, columns: Mapping[str, Sequence[str]], sep: str = "|") -> DataFrame:
    """The lines that do not fit, with their file: source_table, file_name, arrived, line.

    `columns` names what each source table needs. Lines of other tables are ignored.
    """
    needed = F.create_map(*[x for table, names in columns.items() for x in (F.lit(table), _names(names))])
    return (
        lines.where(F.col("source_table").isin(list(columns)))
        .withColumn("fields", split_fields(F.col("line"), sep))
        .where(~_fits(F.element_at(needed, F.col("source_table"))))
        .select("source_table", "file_name", "arrived", "line")
    )


def delivered_columns(table: str) -> list[str]:
    """The columns that files of an extract must have: all but the name of the delivery."""
    return [c for c in RAW_COLUMNS[table] if c != "delivery"]


def extract_rows(lines: DataFrame, table: str) -> DataFrame:
    """The raw rows of one extract, with the name and day of the file each came in."""
    keep = ["file_name", "arrived", *(["delivery"] if "delivery" in RAW_COLUMNS[table] else [])]
    return well_formed_rows(lines.where(F.col("source_table") == table), delivered_columns(table), keep)


def extract_malformed_lines(lines: DataFrame) -> DataFrame:
    """The malformed lines of all extracts."""
    return malformed_lines(lines, {table: delivered_columns(table) for table in RAW_COLUMNS})


def land_extracts(lines: DataFrame, folder: str, concurrent_jobs: int = 4) -> str:
    """Write the raw rows of every extract to `<folder>/<table>.parquet`; return `folder`.

    The files are parsed once here, however many tables are built from them later. An
    extract that got no file has an empty table. Malformed lines go to a table of their own
    beside the extracts.
    """
    tables = {table: extract_rows(lines, table) for table in RAW_COLUMNS}
    tables[MALFORMED_TABLE] = extract_malformed_lines(lines)
    with ThreadPoolExecutor(max_workers=concurrent_jobs) as pool:
        written = [pool.submit(df.write.parquet, f"{folder}/{name}.parquet") for name, df in tables.items()]
        for job in written:
            job.result()
    return folder


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    sep: str = "|",
    encoding: str = "UTF-8",
    table: str = "extract",
    null_values: Sequence[str] = (),
) -> DataFrame:
    """Read delimited files with header rows, every column as text.

    Each file under `path` is read by its own header. Without `columns`, the result has
    the columns that all files share, in the order of the first file. If no file has all
    of `columns`, the read stops before any row is read. Lines that do not fit are left
    out; `malformed_lines` lists them.

    Empty fields, quoted or not, become NULL, and so does any field exactly equal to one
    of `null_values` (such as `NA`); by default only empty fields do, so codes are never
    lost.
    """
    found = _headers(_file_texts(spark, path, encoding), sep).groupBy("header").agg(F.min("file_name").alias("file_name"))
    headers = [r["header"] for r in found.orderBy("file_name").collect()]
    if columns is None:
        columns = [c for c in headers[0] if all(c in h for h in headers)] if headers else []
    elif not any(set(columns) <= set(h) for h in headers):
        absent = [c for c in columns if not any(c in h for h in headers)] or columns
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(absent)}")
    rows = well_formed_rows(file_lines(spark, path, table, sep=sep, encoding=encoding), list(columns), sep=sep)
    missing = ["", *null_values]
    return rows.select(*[F.when(~F.col(c).isin(missing), F.col(c)).alias(c) for c in columns])
