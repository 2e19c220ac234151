"""Training shards that all have the mixture of the whole corpus.

Proportional stratified interleaving: rows are shuffled by a seeded hash and ranked
within their source, and a row's rank as a fraction of its source says where in the
whole sequence it belongs. Cut anywhere, the sequence holds every source in its
overall proportion, to within a row or two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keys import dense_ids
from ..session import stored


def interleaved_shards(documents: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of `documents` (doc_id, text, source).

    Shards 0 to `shards - 1` differ by at most one row; `slot` numbers the rows of a
    shard from 0 in training order. `size` is the length of the text in UTF-8 bytes
    plus one, `text_crc32` its checksum; a null text counts as empty. Rows without a
    source are a source of their own. Repeated rows are dealt out one by one. With
    fewer rows than shards, some shards stay empty. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("shuffled", F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))
    ties = [F.col(c) for c in ("shuffled", "doc_id", "text_crc32", "size")]

    ranked, total = dense_ids(rows, [F.col("source"), *ties], "place")
    sources = stored(ranked.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("rows")), "sources")
    spread = (
        ranked.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("fraction", (F.col("place") - F.col("first") + 0.5) / F.col("rows"))
        .select("doc_id", "source", "size", "text_crc32", "shuffled", "fraction")
    )
    ordered, _ = dense_ids(spread, [F.col("fraction"), *ties, F.col("source")], "place")
    return ordered.withColumn("shard", F.expr(f"cast(place * {shards} div {max(total, 1)} as int)")).select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (F.col("place") - F.expr(f"(cast(shard as bigint) * {total} + {shards - 1}) div {shards}")).alias("slot"),
    )
