"""Web archives (WARC 1.1): writing pages as records, and reading archives in parallel.

A record starts with the line `WARC/1.1`, and its header tells how long it is. The same
line can also stand in the payload of a page, so a task that starts reading in the middle
of a file cannot tell a record from a look-alike. Archives are therefore read in two steps:

1. Every task cuts its part of a file wherever a record may start, and notes where the
   record that seems to start there would end: a link to the next one.
2. Only records that links reach from the start of their file are real. Links are first
   followed within each part. What is left is one link from part to part, and these are
   followed by pointer jumping, which doubles the distance covered with every pass.

A payload that contained look-alikes comes in several pieces, which are put together again.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored


VERSION = "WARC/1.1"
MAGIC = "WARC/"
END = "\r\n\r\n"
# Where archives are cut: the end of a record and the first letters of the next.
CUT = END + MAGIC
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_of_hex(digits: Column) -> Column:
    """A SHA-1 in upper-case base 32, as archives write it, from its 40 hexadecimal digits."""
    # Five hexadecimal digits make four of base 32.
    letters = [
        F.substring(F.lit(BASE32), F.shiftright(F.conv(F.substring(digits, 5 * group + 1, 5), 16, 10).cast("int"), shift).bitwiseAND(31) + 1, F.lit(1))
        for group in range(8)
        for shift in (15, 10, 5, 0)
    ]
    return F.concat(*letters)


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value. Line ends in values are escaped."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), clean), F.lit(""))


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None, shortest_revisit: int = 0) -> None:
    """Write a record for each row of `pages` (page_id, url, html) to archives in `folder`, one a task.

    Of the pages with the same payload of at least `shortest_revisit` bytes, the one with
    the largest page_id is written out as a response; the others become revisits, which
    name it and hold no payload. Pages with a null id become revisits of those with one.

    A null html counts as an empty payload. Rows that repeat an id and its payload are
    written alike. Null urls are left out. Other columns are ignored. An empty table
    gives archives without records.
    """
    written = F.date_format(F.lit(date or dt.datetime.now(dt.timezone.utc)), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("bigint").alias("size"), F.sha1(html).alias("digest"))
    # Only payloads that occur twice have a row here, and it holds no payload.
    copied = stored(
        pages.where(F.col("size") >= shortest_revisit)
        .groupBy(F.col("digest").alias("same_digest"), F.col("size").alias("same_size"))
        .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("copies"))
        .where("copies > 1 AND kept_id IS NOT NULL")
        .drop("copies"),
        "copied-payloads",
    )
    joined = pages.join(copied, (F.col("digest") == F.col("same_digest")) & (F.col("size") == F.col("same_size")), "left")
    revisit = F.col("kept_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))

    def name(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), page_id, F.lit(">"))

    record = F.concat(
        F.lit(f"{VERSION}\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        _header("WARC-Record-ID", F.coalesce(name(F.col("page_id")), F.lit("<urn:page:>"))),
        _header("WARC-Date", written),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_of_hex(F.col("digest")))),
        _header("WARC-Refers-To", F.when(revisit, name(F.col("kept_id")))),
        _header("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", F.octet_length(block)),
        F.lit(END),
        block,
    )
    joined.select(record.alias("value")).write.option("lineSep", END).text(folder)


def _walk(records: pd.DataFrame, from_entries: bool) -> pd.DataFrame:
    """Follow the links of the candidates of one part of a file.

    From every candidate, `leaves` becomes the first link that leads out of the part. With
    `from_entries`, only the candidates that links reach from an entry stay instead.
    """
    records = records.sort_values("at", ignore_index=True)
    at, after = records["at"].to_numpy(), records["after"].to_numpy()
    place = np.searchsorted(at, after)
    inside = (place < len(at)) & (at[np.minimum(place, len(at) - 1)] == after)
    if from_entries:
        real = records["entry"].to_numpy(bool).copy()
        for i in range(len(at)):
            if real[i] and inside[i]:
                real[place[i]] = True
        return records[real]
    leaves = after.copy()
    for i in range(len(at) - 1, -1, -1):
        if inside[i]:
            leaves[i] = leaves[place[i]]
    return records.assign(leaves=leaves)


def _exits(records: pd.DataFrame) -> pd.DataFrame:
    return _walk(records, False)[["file", "at", "leaves"]]


def _real(records: pd.DataFrame) -> pd.DataFrame:
    return _walk(records, True)[["file", "at", "after", "piece"]]


def real_records(candidates: DataFrame, first: int) -> DataFrame:
    """(file, at, after, piece) of the candidates that links reach from the start of their file.

    `candidates` has the columns file, part, at, after and piece: a record seems to start
    at `at`, and the next one at `after`, further on. Files start at `first`.
    """
    exits = stored(candidates.groupBy("file", "part").applyInPandas(_exits, "file string, at bigint, leaves bigint"), "exits")
    # Links from part to part start where another part's links lead, or at the start of a file.
    targets = exits.select("file", F.col("leaves").alias("at")).distinct()
    links = stored(
        exits.join(targets, ["file", "at"], "left_semi").where(F.col("at") != first).union(exits.where(F.col("at") == first)), "links"
    )
    reached = links.where(F.col("at") == first).select("file", "at")
    while True:
        # `links` lead 1, 2, 4, ... parts ahead; `reached` are the first 1, 2, 4, ... entries.
        ahead = links.join(reached, ["file", "at"], "left_semi").select("file", F.col("leaves").alias("at"))
        entries = links.select("file", "at")
        grown = stored(reached.union(ahead.join(entries, ["file", "at"], "left_semi")).distinct(), "reached")
        if grown.count() == reached.count():
            break
        reached = grown
        onward = links.select("file", F.col("at").alias("leaves"), F.col("leaves").alias("further"))
        links = stored(
            links.join(onward, ["file", "leaves"], "left").select("file", "at", F.coalesce("further", "leaves").alias("leaves")), "links"
        )
    entries = reached.withColumn("entry", F.lit(True))
    marked = candidates.join(entries, ["file", "at"], "left").withColumn("entry", F.coalesce("entry", F.lit(False)))
    return marked.groupBy("file", "part").applyInPandas(_real, "file string, at bigint, after bigint, piece bigint")


def _field(head: Column, name: str) -> Column:
    """A header field, null if it is missing."""
    return F.nullif(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1), F.lit(""))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in `path`, plain or compressed: one row each.

    Columns: file; record_type, record_id, url, payload_digest and refers_to, texts as in
    the header, null if missing; and payload (binary, for web responses without the HTTP
    header).

    A record that its file ends within is left out, and so is all that follows a wrong
    length, since nothing tells where the next record starts. Archives without records
    give no rows.
    """
    text = F.col("value")
    named = text.startswith(MAGIC)
    head = F.substring_index(text, END, 1)
    shaped = F.substring(text, 1, 16).rlike(rf"^({MAGIC})?[0-9]+[.][0-9]+\r\n")
    length = F.when(shaped, _field(head, "Content-Length").try_cast("bigint"))
    pieces = stored(
        spark.read.option("lineSep", CUT)
        .text(path)
        .select(
            F.monotonically_increasing_id().alias("piece"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("part"),
            F.octet_length(text).cast("bigint").alias("size"),
            named.alias("named"),
            # Bytes from here to the next record, without its first letters.
            (F.octet_length(head) + len(END) + length + len(END)).alias("link"),
            "value",
        ),
        "archive-pieces",
        compression="zstd",
    )
    # A piece starts after those before it in its part, and its part after those before it in the file.
    held = pieces.groupBy("file", "part").agg(F.sum(F.col("size") + len(CUT)).alias("held"))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("file", "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    earlier = Window.partitionBy("file", "part").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.drop("value").withColumn("at", F.coalesce(F.sum(F.col("size") + len(CUT)).over(earlier), F.lit(0)))
    starts = stored(
        starts.join(held, ["file", "part"])
        .withColumn("at", F.col("at") + F.col("before"))
        .select("piece", "file", "part", "size", "named", "at", (F.col("at") + F.col("link") + len(MAGIC)).alias("after")),
        "piece-starts",
    )
    # Only the first piece of a file still has the first letters of its record.
    candidates = starts.where("after IS NOT NULL AND named = (at = 0)").select("file", "part", "at", "after", "piece")
    real = stored(real_records(candidates, 0), "real-records")

    # Pieces that are a whole record need no more than a look; the others are few and join up.
    known = starts.join(real.select("piece", F.col("at").alias("record")), "piece", "left")
    whole = F.col("record").isNotNull() & (F.col("at") + F.col("size") + len(CUT) >= F.col("after"))
    partial = known.where(~whole)
    owner = F.last("record", ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    partial = stored(partial.select("piece", "at", owner.alias("record")), "partial-records")
    single = pieces.join(partial.select("piece"), "piece", "left_anti").select("file", "value")
    joined = (
        pieces.join(partial.where("record IS NOT NULL"), "piece")
        .groupBy("file", "record")
        .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
        .select("file", F.array_join("parts.value", CUT).alias("value"))
    )
    content = F.col("value").cast("binary")
    body = F.octet_length("head") + len(END)
    records = (
        single.union(joined)
        .withColumn("head", F.substring_index("value", END, 1))
        .withColumn("length", _field(F.col("head"), "Content-Length").cast("bigint"))
        .where(F.octet_length("value") >= body + F.col("length"))
    )
    http = F.coalesce(F.lower(_field(F.col("head"), "Content-Type")).startswith("application/http"), F.lit(False))
    block = F.substring(content, body + 1, F.col("length").cast("int"))
    skipped = F.when(http, F.octet_length(F.substring_index(block.cast("string"), END, 1)) + len(END)).otherwise(0)
    return records.select(
        "file",
        _field(F.col("head"), "WARC-Type").alias("record_type"),
        _field(F.col("head"), "WARC-Record-ID").alias("record_id"),
        _field(F.col("head"), "WARC-Target-URI").alias("url"),
        _field(F.col("head"), "WARC-Payload-Digest").alias("payload_digest"),
        _field(F.col("head"), "WARC-Refers-To").alias("refers_to"),
        F.substring(content, body + skipped + 1, (F.col("length") - skipped).cast("int")).alias("payload"),
    )
