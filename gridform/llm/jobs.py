"""Ready-made jobs over a folder of corpus tables, each `(spark, folder) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path, stored
from . import byte_bpe
from .language import identify_languages, learn_languages
from .licenses import scan_licenses, train_license_model
from .mixing import mix_sources
from .near_duplicates import near_duplicates
from .quality import judge_quality
from .repeated_lines import repeated_lines
from .sharding import interleaved_shards
from .toxicity import learn_toxicity, score_toxicity
from .vector_search import nearest_by_inner_product
from .web_archives import base32_of_hex, read_archives, write_archives
from .whitening import covariance, fit_whitening, usable, whiten

# The tree of sources: lists and running text, then language, then source.
SOURCE_TREE = {"domain": "CASE WHEN text LIKE '% | %' THEN 'lists' ELSE 'prose' END", "language": "lang", "origin": "source"}
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    return judge_quality(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, and whether it is the one to keep."""
    return near_duplicates(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes decoded from them.

    The rank file is looked up in the folder that TOKENIZER_DIR names.
    """
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    tokens = byte_bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), rank_file).drop("text")
    return byte_bpe.decode(tokens, rank_file).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _fold(folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by models that never saw the documents held out."""
    documents = _table(spark, folder, "documents")
    models = learn_languages(documents.where(_fold(5) != 0))
    return identify_languages(documents.select("doc_id", "text"), models).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "accepted"
    )


def repeated_line_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each document that repeat an earlier line of the corpus."""
    return repeated_lines(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document, by a model that never saw the labels held out."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = learn_toxicity(documents, labels.where(_fold(3) != 1))
    return score_toxicity(documents, model).withColumn("held_out", _fold(3) == 1).select("doc_id", "held_out", "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, on a grid of 256 steps a unit."""
    grid = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.when(~odd, grid).alias("vector"))
    return nearest_by_inner_product(vectors, F.col("id") % 50 == 0).select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("bigint").alias("score")
    )


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal row counts, each with the mixture of all sources."""
    return interleaved_shards(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mixture as large as the corpus, in which small sources count for more."""
    mixed = mix_sources(_table(spark, folder, "documents"), SOURCE_TREE, epochs=4)
    return mixed.select("doc_id", "lang", "source", "epoch")


def license_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs about a licence, with its family."""
    documents = _table(spark, folder, "documents")
    return scan_licenses(documents, train_license_model(documents))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each web page as read back from the archives it was written to, with size and digest of its payload."""
    archives = scratch_path(spark, "archives")
    write_archives(_table(spark, folder, "pages"), archives)

    def page(name: str) -> Column:
        return F.regexp_extract(name, r"<urn:page:(-?[0-9]+)>", 1).try_cast("bigint")

    records = stored(
        read_archives(spark, archives).select(
            page("record_id").alias("page_id"),
            F.octet_length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            page("refers_to").alias("refers_to"),
        ),
        "archived-pages",
    )
    responses = records.where("record_type = 'response'")
    named = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(named, "refers_to")
    return responses.unionByName(revisits).select(
        "page_id", "payload_bytes", base32_of_hex(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to"
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings along their eight strongest components, on a grid of 1024 steps a unit.

    `deviation` is the squared distance from the mean, times the square of the count, null
    where that exceeds a bigint.
    """
    grid = F.transform("embedding", lambda c: (F.floor(1024 * c.cast("double")) + 100000).cast("double"))
    vectors = stored(_table(spark, folder, "embeddings").where(usable("embedding")).select("vec_id", grid.alias("vector")), "grid-vectors")
    fit = fit_whitening(vectors)
    columns = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if fit is None or not len(fit.eigenvalues):
        return spark.createDataFrame([], columns)
    whitened = whiten(vectors, fit)
    size = len(fit.eigenvalues)
    _, _, spread = covariance(whitened, "whitened", size)
    error = max(abs(spread[i][j] - (i == j)) for i in range(size) for j in range(size))
    apart = F.zip_with("vector", F.lit([int(s) for s in fit.sums]), lambda x, s: F.lit(fit.count) * x.cast("bigint") - s)
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    return (
        whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
        .withColumn("explained", F.get(F.lit([float(e / fit.trace) for e in fit.eigenvalues]), F.col("place")))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(fit.count).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            "explained",
            F.lit(float(error)).alias("identity_error"),
        )
    )
