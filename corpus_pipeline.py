"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the
columns of `docs`; the last returns their token ids. `run` writes the result of each
stage as Parquet to the session's shared checkpoint folder and reads it back for the
next, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.llm import byte_bpe
from gridform.llm.jobs import RANK_FILE, SOURCE_TREE
from gridform.llm.language import identify_languages, learn_languages
from gridform.llm.mixing import mix_sources
from gridform.llm.near_duplicates import near_duplicates
from gridform.llm.repeated_lines import drop_repeated_lines, is_long
from gridform.session import stored

# Share of all words that the mixture takes; the rest comes off oversized sources.
MIXED_SHARE = 0.95


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the labelled languages; text that looks like none of them goes."""
    return identify_languages(docs, learn_languages(docs)).where("accepted").select(*docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines seen earlier in the corpus; those left without a word go.

    So does a document that lost more than half of its text and every longer line: what
    is left are the short lines of a copy.
    """
    rest = drop_repeated_lines(docs.withColumn("_whole", F.length("text"))).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    rest = rest.where((2 * F.length("text") >= F.col("_whole")) | F.exists(F.split("text", "\n"), is_long))
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents mixed to target weights by kind of text, language and source, none twice."""
    return mix_sources(docs, SOURCE_TREE, budget_share=MIXED_SHARE).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed token ids of each document, checked by decoding them again.

    The rank file is looked up in the folder that TOKENIZER_DIR names.
    """
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    tokens = byte_bpe.decode(byte_bpe.encode(docs, rank_file), rank_file)
    return tokens.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("restored"),
    )


STAGES = [
    ("language", known_language),
    ("line_dedup", fresh_lines),
    ("near_dedup", one_of_each_group),
    ("mixing", mixed),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
