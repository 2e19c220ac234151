"""Near-duplicate documents, found with bottom-k sketches of one hash function.

A document is the set of its distinct runs of five words, lower-cased A-Z. Two
documents are linked when their sets overlap by at least `similarity` (Jaccard),
and a group is everything that links connect.

1. Each text is read once and reduced to the size of its set, a 128-bit key of
   the whole set and its sketch: the `SKETCH` smallest hash values. Texts with
   equal sets form a class, and from here on only one text of a class counts,
   so thousands of copies cost as much as one.
2. Inverted lists of retained values bring together documents that may be
   linked. A linked pair shares most of its sketch, so it also meets when each
   document keeps only its rarest values; passages that half the corpus quotes
   are common values and open no lists. Long lists are cut into blocks.
3. In each list, the sketch of the union of two documents estimates their
   similarity. Pairs far below the threshold are dropped; what stays connected
   forms a candidate group.
4. The texts of candidate groups are read again and their links confirmed on
   full sets. Only a spanning forest of the confirmed links leaves a task, never
   all pairs of a group.

A pair at the threshold misses step 2 or 3 with a probability below `MISS`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .components import components
from .storage import bound_batches, filter_slot, in_filter, packed_filter
from .words import shingle_sets, split_words, text_chunks

SHINGLE_WORDS = 5
SKETCH = 32
MISS = 1e-6
# Members of one block of an inverted list, and shingles of one block of a candidate group.
LIST_BLOCK = 4096
GROUP_BLOCK = 1 << 19


def least_shared(percent: int, size: int = SKETCH, miss: float = MISS) -> int:
    """Values of the union's sketch that a pair at the threshold shares, but for a chance of `miss`."""
    p, below = percent / 100, 0.0
    for shared in range(size + 1):
        below += comb(size, shared) * p**shared * (1 - p) ** (size - shared)
        if below > miss:
            return max(shared, 1)
    return size


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, bounds in text_chunks(batch):
            sizes, keys, sketches = [], [], []
            for found in shingle_sets(split_words(data, bounds, fold_case=True), SHINGLE_WORDS):
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                sketches.append(found[:SKETCH].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, len(sizes)),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(sketches, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "sketch"],
            )


def _rare_postings(texts: DataFrame, percent: int) -> DataFrame:
    """(value, doc_id, sketch): each text under the rarest of its retained values that others share."""
    shared = least_shared(percent)
    share = f"{percent} / 100"
    # A set that fits into its sketch shares ceil(share * n) values, less those that a larger partner's sketch lacks.
    least = F.when(
        F.col("n_shingles") <= SKETCH,
        F.expr(f"greatest(1, ceil({share} * n_shingles) - greatest(0, ceil(n_shingles / ({share})) - {SKETCH}))"),
    ).otherwise(shared)
    values = texts.select("doc_id", (F.size("sketch") - least + 1).alias("lists"), F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1")
    own = Window.partitionBy("doc_id")
    chosen = (
        values.join(common, "value")
        .withColumn("unique", F.col("kept") - F.count("*").over(own))
        .withColumn("rank", F.row_number().over(own.orderBy("texts", "value")))
        .where("rank + unique <= lists")
        .select("value", "doc_id")
    )
    return chosen.join(texts.select("doc_id", "sketch"), "doc_id")


def block_pairs(members: DataFrame, group: str, weight: str, limit: int) -> DataFrame:
    """`members` with the block pairs (one, two) of its group in which each one meets others.

    A group of at most `limit` (sum of weights) is one block. A larger one is dealt
    by `member_id` into as many as it needs, and each member meets every block once.
    Groups of a single member are left out. `members` is read twice.
    """
    sizes = (
        members.groupBy(group)
        .agg(F.count("*").alias("n"), F.ceil(F.sum(weight) / limit).cast("int").alias("blocks"))
        .where("n > 1")
    )
    return (
        members.join(sizes, group)
        .withColumn("own", F.pmod(F.xxhash64("member_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select(*members.columns, F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    )


def in_blocks(members: DataFrame, group: str, weight: str, limit: int) -> DataFrame:
    """One row for each pair of blocks of each group, with the column `member` of all in them as `members`."""
    placed = block_pairs(stored(members, "members"), group, weight, limit)
    return placed.groupBy(group, "one", "two").agg(F.collect_list("member").alias("members"))


def union_estimates(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Share of the union's sketch that both texts hold, for `sketch` against each row of `others`.

    Rows are sorted and filled up with the largest value.
    """
    size, filler = len(sketch), np.iinfo(np.uint64).max
    merged = np.sort(np.concatenate([np.broadcast_to(sketch, others.shape), others], axis=1), axis=1)
    twice = np.zeros(merged.shape, bool)
    twice[:, 1:] = merged[:, 1:] == merged[:, :-1]
    real = merged != filler
    distinct = np.cumsum(~twice & real, axis=1)
    counted = real & (distinct <= size)
    return (twice & counted).sum(axis=1) / np.maximum(np.minimum(distinct[:, -1], size), 1)


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """A spanning forest of the graph on 0..n-1, where `linked(i, others)` marks neighbours of i."""
    rest, links = np.arange(n), []
    while len(rest) > 1:
        waiting, rest = [int(rest[0])], rest[1:]
        while waiting and len(rest):
            at = waiting.pop()
            found = linked(at, rest)
            near = rest[found].tolist()
            links += [(at, other) for other in near]
            waiting += near
            rest = rest[~found]
    return links


def _edges(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = ids[np.array(links, np.int64).reshape(-1, 2)]
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def _members(row: pa.Scalar | pa.Array, field: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, flat values and value bounds of one block's members."""
    values = row.field(field)
    bounds = np.asarray(values.offsets, np.int64)
    flat = np.asarray(values.values, np.int64).view(np.uint64)
    return np.asarray(row.field("doc_id"), np.int64), flat, bounds


def _candidate_links(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, flat, bounds = _members(batch.column("members")[k].values, "sketch")
                sketches = np.full((len(ids), SKETCH), np.iinfo(np.uint64).max)
                sizes = np.diff(bounds)
                columns = np.arange(bounds[0], bounds[-1]) - np.repeat(bounds[:-1], sizes)
                sketches[np.repeat(np.arange(len(ids)), sizes), columns] = flat[bounds[0] : bounds[-1]]
                yield _edges(ids, spanning_links(len(ids), lambda i, rest: union_estimates(sketches[i], sketches[rest]) >= least))

    return run


def _full_sets(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_filter(wanted, np.asarray(batch.column("slot"), np.int64))))
            for first, data, bounds in text_chunks(batch):
                sets = [s.view(np.int64) for s in shingle_sets(split_words(data, bounds, fold_case=True), SHINGLE_WORDS)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(sets)), pa.array(sets, pa.list_(pa.int64()))],
                    ["doc_id", "shingles"],
                )

    return run


def _confirmed_links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, flat, bounds = _members(batch.column("members")[k].values, "shingles")
                n, sizes = len(ids), np.diff(bounds)
                _, shingle, texts = np.unique(flat[bounds[0] : bounds[-1]], return_inverse=True, return_counts=True)
                owner = np.repeat(np.arange(n), sizes)[np.argsort(shingle, kind="stable")]
                begins = np.cumsum(texts) - texts

                def linked(i: int, rest: np.ndarray) -> np.ndarray:
                    own = shingle[bounds[i] - bounds[0] : bounds[i + 1] - bounds[0]]
                    own = own[texts[own] > 1]
                    many = texts[own]
                    at = np.arange(many.sum()) + np.repeat(begins[own] - (np.cumsum(many) - many), many)
                    both = np.bincount(owner[at], minlength=n)[rest]
                    return 100 * both >= percent * (sizes[i] + sizes[rest] - both)

                yield _edges(ids, spanning_links(n, linked))

    return run


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `documents` (doc_id, text).

    `component_id` is the smallest doc_id that links of at least `percent` per
    cent similarity reach, the row's own included; `kept` is true for that one
    document. A text shorter than five words is one shingle. A null or empty text
    has none and stays alone. Rows that repeat a doc_id are the same document:
    all of them stay or go. A row without a doc_id can't stand for a group: it
    goes if a text equal to its own has an id, and else stays, with a null
    component. Other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketched = stored(
        texts.mapInArrow(_sketches, "doc_id bigint, n_shingles bigint, set_key binary, sketch array<bigint>"), "sketches"
    )
    classes = sketched.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    firsts = classes.where("first_id IS NOT NULL")
    distinct_texts = stored(
        sketched.join(firsts, "set_key")
        .where("doc_id = first_id")
        .dropDuplicates(["doc_id"])
        .select("doc_id", "n_shingles", "sketch"),
        "distinct-texts",
    )

    edge = "a bigint, b bigint"
    postings = _rare_postings(distinct_texts, percent).select(
        "value", F.col("doc_id").alias("member_id"), F.struct("doc_id", "sketch").alias("member"), F.lit(1).alias("one_member")
    )
    lists = in_blocks(postings, "value", "one_member", LIST_BLOCK).select("members")
    candidates = stored(components(lists.mapInArrow(_candidate_links(least_shared(percent) / SKETCH), edge)), "candidates")

    wanted = packed_filter(candidates.select(filter_slot(F.col("node")).alias("slot")))
    sets = texts.withColumn("slot", filter_slot(F.col("doc_id"))).where("doc_id IS NOT NULL")
    members = (
        sets.mapInArrow(_full_sets(wanted), "doc_id bigint, shingles array<bigint>")
        .join(candidates.withColumnRenamed("node", "doc_id"), "doc_id")
        .dropDuplicates(["doc_id"])
        .select(
            "component",
            F.col("doc_id").alias("member_id"),
            F.size("shingles").alias("size"),
            F.struct("doc_id", "shingles").alias("member"),
        )
    )
    groups = in_blocks(members, "component", "size", GROUP_BLOCK).select("members")
    linked = components(groups.mapInArrow(_confirmed_links(percent), edge))

    grouped = classes.join(linked.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("group_id")
    )
    return (
        sketched.select("doc_id", "n_shingles", "set_key")
        .join(grouped, "set_key", "left")
        .withColumn("component_id", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("group_id")))
        .select("doc_id", "n_shingles", "component_id", (F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())).alias("kept"))
    )
