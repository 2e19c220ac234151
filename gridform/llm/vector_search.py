"""Exact search for the vectors with the highest inner product.

Candidates are dealt into shards, and each shard builds a ball tree: nested balls
that hold half of their parent's vectors each. The inner product of a query with
anything in a ball is at most `query . centre + |query| * radius`, so a ball whose
bound is below the query's k-th best score so far cannot matter. Balls are visited
in the order of that bound. A first pass over one shard gives every query a k-th
score that all shards then start from.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored


# Vectors of a shard, queries that search it together, and vectors of the smallest balls.
SHARD_ROWS = 16384
QUERY_ROWS = 4096
LEAF_ROWS = 256


@dataclass
class Ball:
    centre: np.ndarray
    radius: float
    rows: slice
    parts: tuple[Ball, Ball] | None


def ball_tree(vectors: np.ndarray, order: np.ndarray, start: int = 0) -> Ball:
    """A tree over `vectors[order]`; reorders `order` so that each ball is a slice of it."""
    own = vectors[order]
    centre = own.mean(axis=0)
    distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
    parts = None
    if len(order) > LEAF_ROWS and distance.max() > 0:
        far = own[distance.argmax()]
        other = own[((own - far) ** 2).sum(axis=1).argmax()]
        half = len(order) // 2
        order[:] = order[np.argpartition(own @ (other - far), half)]
        parts = ball_tree(vectors, order[:half], start), ball_tree(vectors, order[half:], start + half)
    return Ball(centre, float(distance.max()), slice(start, start + len(order)), parts)


def search(queries: np.ndarray, own_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of the k best vectors for each query, its own id left out.

    Vectors that score below `least` are not needed. Missing ones score minus infinity.
    """
    order = np.arange(len(vectors))
    root = ball_tree(vectors, order)
    vectors, ids = vectors[order], ids[order]
    length = np.sqrt((queries**2).sum(axis=1))
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(ball: Ball, asking: np.ndarray) -> np.ndarray:
        return queries[asking] @ ball.centre + length[asking] * (ball.radius * (1 + 1e-9)) + 1e-6

    everyone = np.arange(len(queries))
    heap = [(0.0, 0, root, everyone, bound(root, everyone))]
    pushed = 1
    while heap:
        _, _, ball, asking, limit = heapq.heappop(heap)
        needed = limit >= np.maximum(scores[asking, -1], least[asking])
        asking = asking[needed]
        if not len(asking):
            continue
        if ball.parts:
            for part in ball.parts:
                limit = bound(part, asking)
                heapq.heappush(heap, (-float(limit.max()), pushed, part, asking, limit))
                pushed += 1
            continue
        product = queries[asking] @ vectors[ball.rows].T
        near = np.broadcast_to(ids[ball.rows], product.shape)
        product = np.where(near == own_ids[asking, None], -np.inf, product)
        all_scores = np.concatenate([scores[asking], product], axis=1)
        all_ids = np.concatenate([found[asking], near], axis=1)
        best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        scores[asking] = np.take_along_axis(all_scores, best, axis=1)
        found[asking] = np.take_along_axis(all_ids, best, axis=1)
    return scores, found


def _search_blocks(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sides = []
                for side in ("queries", "candidates"):
                    rows = batch.column(side)[i].values
                    flat = np.asarray(rows.field("vector").flatten(), float)
                    sides.append((np.asarray(rows.field("id"), np.int64), flat.reshape(len(rows), -1), rows))
                (own, queries, asked), (ids, vectors, _) = sides
                scores, found = search(queries, own, np.asarray(asked.field("least"), float), vectors, ids, k)
                real = np.isfinite(scores)
                columns = [np.repeat(own, real.sum(axis=1)), found[real], scores[real]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

    return run


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """The k best of each query, as a sorted array of (-score, id)."""
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("loss"), "id")))
    return pairs.groupBy("query_id").agg(F.slice(ranked, 1, k).alias("best"))


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, id, score): the k vectors with the highest inner product for each query.

    `vectors` has a unique `id` and an array `vector`. Queries are the rows where
    `is_query` holds, candidates all rows but the query's own. Equal scores rank by
    smaller id. Vectors that are null, empty or hold a null or non-finite component take no
    part, nor do rows without an id; a query only meets vectors of its own length.
    With fewer than k candidates, all are returned.
    """
    finite = "id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    usable = stored(
        vectors.withColumn("asks", F.coalesce(is_query, F.lit(False)))
        .select(F.col("id").cast("bigint").alias("id"), F.col("vector").cast("array<double>").alias("vector"), "asks")
        .where(finite)
        .withColumn("length", F.size("vector")),
        "vectors",
    )
    counts = usable.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    shards, blocks = ceil(max(counts["all"], 1) / SHARD_ROWS), ceil(max(counts["asking"], 1) / QUERY_ROWS)
    candidates = usable.select("id", "vector", "length", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"))
    queries = usable.where("asks").select("id", "vector", "length", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block"))

    def every(n: int) -> Column:
        return F.explode(F.expr(f"sequence(0L, {n - 1}L)"))

    def answers(asked: DataFrame, shards_of: DataFrame) -> DataFrame:
        key = ["shard", "block", "length"]
        left = asked.groupBy(*key).agg(F.collect_list(F.struct("id", "vector", "least")).alias("queries"))
        right = shards_of.withColumn("block", every(blocks)).groupBy(*key).agg(F.collect_list(F.struct("id", "vector")).alias("candidates"))
        return left.join(right, key).select("queries", "candidates").mapInArrow(_search_blocks(k), "query_id bigint, id bigint, score double")

    first = queries.withColumn("shard", F.lit(0).cast("bigint")).withColumn("least", F.lit(float("-inf")))
    opening = stored(_best(answers(first, candidates.where("shard = 0")), k), "first-answers")
    reached = opening.select(F.col("query_id").alias("id"), F.when(F.size("best") == k, -F.element_at("best", k)["loss"]).alias("reached"))
    rest = (
        queries.join(reached, "id", "left")
        .withColumn("least", F.coalesce("reached", F.lit(float("-inf"))))
        .withColumn("shard", F.explode(F.expr(f"sequence(1L, {shards - 1}L)")) if shards > 1 else F.lit(-1).cast("bigint"))
    )
    known = opening.select("query_id", F.explode("best").alias("hit")).select("query_id", "hit.id", (-F.col("hit.loss")).alias("score"))
    pairs = known.union(answers(rest, candidates.where("shard > 0")))
    return _best(pairs, k).select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.id", (-F.col("hit.loss")).alias("score")
    )
