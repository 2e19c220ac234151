"""Meter readings as they arrive: Structured Streaming over the readings extract.

Readings files land in a folder; each micro-batch is typed with the same
expressions as the batch ingest, and every row is routed to exactly one
outcome:

- `accepted`: typed and swapped for ids against the published dimensions
  (a stream-static join, so the dimensions stay fixed while the stream runs);
- `quarantined`: typed, but an account, meter or tariff code is not a
  published member;
- `rejected`: the measurement date could not be read.

Outcomes go to Spark's file sink, partitioned by outcome. The sink and the
checkpoint together make delivery exactly-once: after a stop and restart,
no row is repeated or lost, whatever the batch sizes were.
"""

from __future__ import annotations

import glob as _glob
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import blank_to_null, unreadable_iso_date
from ..operators.joins import DEFAULT_BROADCAST_MAX_ROWS, maybe_broadcast
from ..plans import model
from ..plans.dimensions import build_dimensions
from ..plans.ingest import REJECT_COLUMNS, ingest_meter_readings, typed_readings
from ..session import scratch_path
from ..sources.extracts import read_extracts
from ..sources.tables import publish_tables, read_published

RAW_SCHEMA = ", ".join(f"{c} string" for c in model.RAW_COLUMNS["meter_readings"])
FACT_COLUMNS = ("account_id", "successor", "rate_id", "meter_id", "energy", "date")


def single_file_glob(path: str) -> tuple[str, str]:
    """A glob matching exactly one file, and its folder as the base path.

    File stream sources watch folders or globs, not single files; the last
    character of the name is wrapped in a character class so the glob can
    only ever match the file itself.
    """
    folder, name = os.path.split(path.rstrip("/"))
    return f"{folder}/{_glob.escape(name[:-1])}[{name[-1]}]", folder


def readings_stream(
    spark: SparkSession, source: str, base_path: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Raw readings as a stream; `source` is a folder or glob of Parquet text files."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(source)


def _members(dim: DataFrame, key: str, id_col: str, max_rows: int) -> DataFrame:
    """One row for each key of a dimension, with its ids: two where a code is listed twice.

    Each micro-batch reads them anew from the published Parquet, whose footers also
    tell the row count that decides about a broadcast. A dimension above that bound is
    shuffled, and each task looks its readings up in its share of the keys. The readings
    are never sorted, so an account that many of them share fills no task's memory.
    """
    ids = dim.groupBy(F.col(key).alias(f"__{id_col}_key")).agg(F.collect_list(id_col).alias(f"__{id_col}s"))
    return F.broadcast(ids) if dim.count() <= max_rows else ids.hint("shuffle_hash")


def route_readings(
    raw: DataFrame,
    accounts: DataFrame,
    meters: DataFrame,
    rates: DataFrame,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Type raw readings and route each row to accepted, quarantined or rejected.

    Works on batch and streaming DataFrames alike, and reads `raw` once: every
    reading looks up the ids of its three keys, and the outcome follows from what
    was found. An accepted reading gives a row for each id of its codes (two where a
    code is listed twice, as in the batch facts); all others give one row. The
    output has an `outcome` column, the fact columns (accepted rows), the natural
    keys (quarantined rows) and the reject columns (rejected rows).
    """
    kept = raw.select(
        "*",
        F.when(unreadable_iso_date("MEASUREMENT_DATE"), F.struct("MEASUREMENT_DATE", "ACCT_NBR", "SUCCESSOR")).alias("__bad"),
    )
    typed = typed_readings(kept, keep=["__bad"])
    routed_rows = typed.select(
        "__bad",
        "ACCT_NBR",
        "MS_METER_NBR",
        F.col("BS_RATE").alias("rate"),
        F.col("SUCCESSOR").alias("successor"),
        F.col("CSS_MS_HS_USE").alias("energy"),
        F.col("MEASUREMENT_DATE").alias("date"),
    )
    sides = [(rates, "rate", "rate_id"), (accounts, "ACCT_NBR", "account_id"), (meters, "MS_METER_NBR", "meter_id")]
    for dim, key, id_col in sides:
        ids = _members(dim, key, id_col, broadcast_max_rows)
        routed_rows = routed_rows.join(ids, routed_rows[key].eqNullSafe(ids[f"__{id_col}_key"]), "left").drop(f"__{id_col}_key")
    unknown = F.col("__rate_ids").isNull() | F.col("__account_ids").isNull() | F.col("__meter_ids").isNull()
    outcome = F.when(F.col("__bad").isNotNull(), "rejected").when(unknown, "quarantined").otherwise("accepted")
    routed_rows = routed_rows.withColumn("outcome", outcome)
    accepted, quarantined, rejected = (F.col("outcome") == name for name in ("accepted", "quarantined", "rejected"))
    for _, _, id_col in sides:
        none = F.array(F.lit(None).cast("bigint"))
        routed_rows = routed_rows.withColumn(id_col, F.explode(F.when(accepted, F.col(f"__{id_col}s")).otherwise(none)))
    return routed_rows.select(
        "outcome",
        "account_id",
        F.when(~rejected, F.col("successor")).alias("successor"),
        "rate_id",
        "meter_id",
        F.when(~rejected, F.col("energy")).alias("energy"),
        F.when(~rejected, F.col("date")).alias("date"),
        *[F.when(quarantined, F.col(c)).alias(c) for c in ("ACCT_NBR", "MS_METER_NBR", "rate")],
        F.when(rejected, F.lit("meter_readings")).alias("source_table"),
        F.when(rejected, F.lit("MEASUREMENT_DATE")).alias("column_name"),
        F.col("__bad.MEASUREMENT_DATE").alias("raw_value"),
        F.col("__bad.ACCT_NBR").alias("raw_ACCT_NBR"),
        F.col("__bad.SUCCESSOR").alias("raw_SUCCESSOR"),
    )


def start_routing(
    spark: SparkSession,
    source: str,
    published_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    base_path: str | None = None,
    files_per_batch: int | None = None,
    spread_to: int | None = None,
    delivery: str | None = None,
):
    """Start the routing stream against the published dimensions; returns the query.

    Routed rows go to `sink_dir` (Parquet, partitioned by outcome) with
    progress in `checkpoint_dir`; restarting with the same folders resumes
    where the stopped run left off. `spread_to` spreads each micro-batch
    over that many tasks before typing, for batches of few small files. With
    `delivery`, only the readings of that delivery take part.
    """
    dims = read_published(spark, published_dir)
    stream = readings_stream(spark, source, base_path, files_per_batch)
    if delivery is not None:
        stream = stream.where(F.col("delivery") == delivery)
    if spread_to:
        stream = stream.repartition(spread_to)
    routed = route_readings(stream, dims["accounts"], dims["meters"], dims["rates"])
    return (
        routed.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def routed(spark: SparkSession, sink_dir: str, outcome: str) -> DataFrame:
    """The rows of one outcome written so far by the routing stream."""
    df = spark.read.parquet(sink_dir).where(F.col("outcome") == F.lit(outcome))
    if outcome == "accepted":
        return df.select(*FACT_COLUMNS)
    if outcome == "rejected":
        return df.select(
            "source_table",
            "column_name",
            "raw_value",
            F.col("raw_ACCT_NBR").alias("ACCT_NBR"),
            F.col("raw_SUCCESSOR").alias("SUCCESSOR"),
        )
    return df.select("ACCT_NBR", "MS_METER_NBR", "rate", "successor", "energy", "date")


def start_rejects(
    spark: SparkSession, source: str, sink_dir: str, checkpoint_dir: str, base_path: str | None = None
):
    """Start a stream that appends readings with unreadable dates to a quarantine table."""
    raw = readings_stream(spark, source, base_path)
    rejects = raw.where(unreadable_iso_date("MEASUREMENT_DATE")).select(
        F.lit("meter_readings").alias("source_table"),
        F.lit("MEASUREMENT_DATE").alias("column_name"),
        F.col("MEASUREMENT_DATE").alias("raw_value"),
        "ACCT_NBR",
        "SUCCESSOR",
    )
    return (
        rejects.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def start_unknown_accounts(
    spark: SparkSession,
    source: str,
    known_accounts: DataFrame,
    updates_dir: str,
    checkpoint_dir: str,
    base_path: str | None = None,
):
    """Start a stateful stream counting readings of accounts that `known_accounts` lacks.

    State (per unknown account: rows, first and last date) lives in the
    checkpoint's state store. Each micro-batch appends the accounts it
    changed, tagged with the batch id, to `updates_dir`; a retried batch
    writes identical rows, so `unknown_accounts` reads the latest row per
    account and repeats do no harm.
    """
    known = known_accounts.select(F.col("ACCT_NBR").alias("__known")).distinct()
    known = maybe_broadcast(known.withColumn("__hit", F.lit(True)), known.count(), DEFAULT_BROADCAST_MAX_ROWS)
    readings = ingest_meter_readings(readings_stream(spark, source, base_path)).rows
    unknown = (
        readings.join(known, readings["ACCT_NBR"].eqNullSafe(known["__known"]), "left")
        .where(F.col("__hit").isNull())
        .groupBy("ACCT_NBR")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("MEASUREMENT_DATE").alias("first_date"),
            F.max("MEASUREMENT_DATE").alias("last_date"),
        )
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(updates_dir)

    return (
        unknown.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def unknown_accounts(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The latest state of every unknown account written by `start_unknown_accounts`."""
    updates = spark.read.parquet(updates_dir)
    latest = updates.groupBy("ACCT_NBR").agg(
        F.max_by(F.struct("rows", "first_date", "last_date"), "batch_id").alias("s")
    )
    return latest.select(
        "ACCT_NBR",
        F.col("s.rows").cast("bigint").alias("rows"),
        F.col("s.first_date").alias("first_date"),
        F.col("s.last_date").alias("last_date"),
    )


# Ready-made runs over a folder of raw extracts ------------------------------------


def _readings_source(source_dir: str) -> tuple[str, str]:
    return single_file_glob(f"{source_dir.rstrip('/')}/meter_readings.parquet")


def _route_folder(spark: SparkSession, source_dir: str, known: str | None = None, delivery: str | None = None) -> str:
    """Publish the dimensions that readings need, stream the readings through them, return the sink.

    The dimensions cover all rows, or those of the delivery `known`, from the tables that
    tell deliveries apart. The stream brings the readings of `delivery`, or all.
    """
    raw = read_extracts(spark, source_dir, (*model.CUSTOMER_TABLES, "rate_codes"))
    if known is not None:
        of_deliveries = {t: df for t, df in raw.items() if "delivery" in df.columns}
        raw = {"rate_codes": raw["rate_codes"], **{t: df.where(F.col("delivery") == known) for t, df in of_deliveries.items()}}
    published = scratch_path(spark, "published")
    dims = build_dimensions(raw, ["accounts", "meters", "rates"])
    publish_tables(spark, {name: dim.table for name, dim in dims.items()}, published)
    run = scratch_path(spark, "stream-routing")
    source, base = _readings_source(source_dir)
    cores = spark.sparkContext.defaultParallelism
    start_routing(
        spark, source, published, f"{run}/sink", f"{run}/checkpoint", base, spread_to=cores, delivery=delivery
    ).awaitTermination()
    return f"{run}/sink"


def streamed_consumption_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the dimensions, stream the readings through them, return the accepted facts."""
    return routed(spark, _route_folder(spark, source_dir), "accepted")


def streamed_reading_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the readings and return the quarantine of unreadable dates."""
    run = scratch_path(spark, "stream-rejects")
    source, base = _readings_source(source_dir)
    query = start_rejects(spark, source, f"{run}/sink", f"{run}/checkpoint", base)
    query.awaitTermination()
    return spark.read.parquet(f"{run}/sink").select(*REJECT_COLUMNS)


def streamed_unknown_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the readings and return accounts the customer records do not know."""
    records = spark.read.parquet(f"{source_dir.rstrip('/')}/account_records.parquet")
    known = records.select(blank_to_null("ACCT_NBR").alias("ACCT_NBR"))
    run = scratch_path(spark, "stream-unknown")
    source, base = _readings_source(source_dir)
    query = start_unknown_accounts(spark, source, known, f"{run}/updates", f"{run}/checkpoint", base)
    query.awaitTermination()
    return unknown_accounts(spark, f"{run}/updates")


def streamed_quarantined_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings of the TEST delivery whose account, meter or tariff the TRAIN delivery does not know."""
    return routed(spark, _route_folder(spark, source_dir, model.TRAIN_DELIVERY, model.TEST_DELIVERY), "quarantined")
