"""Mixing sources to target weights.

Sources form a tree, for instance domain, language, source. A token budget flows
from the root to the leaves: the children of a node share its budget by weight. A
child that has fewer tokens than its share, counting at most `epochs` passes over
them, passes the rest on to its siblings; only what all of them together cannot
supply goes back to the parent's siblings.

Each leaf then reads its documents in seeded random order, a new order each epoch,
until its budget is spent. As that order follows a hash, a leaf's choice boils down
to one cut-off value, and documents are selected where they are read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


WORD_COUNT = r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"
_BUCKET_BITS = 52  # the upper 12 bits of the shuffle hash tell the bucket


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], budget: float, epochs: int, weights: Mapping[str, Mapping[str, float]], smoothing: float) -> DataFrame:
    """`leaves` (levels..., tokens) with the tokens to read from each, in a column `budget`."""
    allowed = F.lit(True)
    for level, values in weights.items():
        allowed &= F.coalesce(F.col(level).isin([v for v, w in values.items() if w > 0]), F.lit(False))
    nodes = leaves.withColumn("capacity", F.when(allowed, F.col("tokens").cast("double") * epochs).otherwise(0.0))
    nodes = nodes.withColumn("budget", F.least(F.lit(float(budget)), F.sum("capacity").over(Window.partitionBy())))
    for depth, level in enumerate(levels):
        parent, node = list(levels[:depth]), list(levels[: depth + 1])
        if level in weights:
            known = [x for value, weight in weights[level].items() for x in (F.lit(value), F.lit(float(weight)))]
            weight = F.coalesce(F.create_map(*known)[F.col(level)], F.lit(0.0)) if known else F.lit(0.0)
        else:
            weight = F.pow(F.col("node_tokens"), F.lit(smoothing))
        children = (
            nodes.groupBy(*node)
            .agg(F.sum("capacity").alias("most"), F.sum("tokens").cast("double").alias("node_tokens"), F.first("budget").alias("given"))
            .withColumn("weight", F.when(F.col("most") > 0, weight).otherwise(0.0))
            .withColumn("reach", F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(0.0))
        )
        # Raise all shares together; `filled` is what the siblings hold when this child is used up.
        family = Window.partitionBy(*parent)
        rising = family.orderBy("reach", *node).rowsBetween(Window.unboundedPreceding, 0)
        filled = F.sum("most").over(rising) + F.col("reach") * (F.sum("weight").over(family) - F.sum("weight").over(rising))
        children = children.withColumn("used_up", filled <= F.col("given") * (1 + 1e-12))
        spent = F.sum(F.when(F.col("used_up"), F.col("most")).otherwise(0.0)).over(family)
        open_weight = F.sum(F.when(F.col("used_up"), 0.0).otherwise(F.col("weight"))).over(family)
        share = F.when(F.col("used_up"), F.col("most")).otherwise((F.col("given") - spent) * F.col("weight") / open_weight)
        shares = children.select(*[F.col(c).alias(f"_{c}") for c in node], F.least("most", share).alias("share"))
        same = F.lit(True)
        for c in node:
            same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
        nodes = nodes.join(shares, same).withColumn("budget", F.col("share")).select(*leaves.columns, "capacity", "budget")
    return nodes.drop("capacity")


def mix_sources(
    documents: DataFrame,
    levels: Mapping[str, Column | str],
    budget_share: float = 1.0,
    epochs: int = 1,
    weights: Mapping[str, Mapping[str, float]] | None = None,
    smoothing: float = 0.7,
    seed: int = 0,
) -> DataFrame:
    """`documents` mixed to target weights, with the number of the pass in a new column `epoch`.

    `levels` names the levels of the tree from the root down, each with its column or
    expression. `weights` gives the target weights of a level's values; values it does
    not list are left out. Levels without an entry weigh each value by its tokens to
    the power of `smoothing`, so small sources count for more than their size. The
    budget is `budget_share` of all tokens (words); no document is read more than
    `epochs` times.

    A null level value is a value of its own. A null or empty text has no tokens and
    costs nothing. Rows that repeat a doc_id are taken or left together. An empty
    table stays empty.
    """
    if "epoch" in documents.columns:
        raise ValueError("the table already has a column 'epoch'")
    names = list(levels)
    expressions = [F.expr(e).alias(n) if isinstance(e, str) else e.alias(n) for n, e in levels.items()]
    leaf = F.to_json(F.struct(*expressions))
    read = stored(
        documents.select("doc_id", *expressions, leaf.alias("_leaf"), F.coalesce(F.expr(WORD_COUNT), F.lit(0)).cast("bigint").alias("tokens")),
        "leaf-documents",
    )
    leaves = stored(read.groupBy("_leaf", *names).agg(F.sum("tokens").alias("tokens")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, names, budget_share * total, epochs, weights or {}, smoothing)
    plan = stored(
        budgets.withColumn("whole", F.coalesce(F.floor((F.col("budget") + 0.5) / F.col("tokens")), F.when(F.col("budget") >= 0, epochs)))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("tokens")))
        .select("_leaf", F.col("whole").cast("int").alias("whole"), "rest"),
        "leaf-plan",
    )

    def order(whole: str) -> Column:
        return F.xxhash64(F.lit(seed), whole, "doc_id")

    shuffled = read.join(plan.where("rest > 0"), "_leaf").select("_leaf", "rest", "tokens", order("whole").alias("order"))
    bucket = F.shiftright("order", _BUCKET_BITS).alias("bucket")
    before = Window.partitionBy("_leaf").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last_buckets = stored(
        shuffled.groupBy("_leaf", "rest", bucket)
        .agg(F.sum("tokens").alias("held"))
        .withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
        .where("before <= rest AND before + held > rest")
        .select("_leaf", "bucket", "before"),
        "last-buckets",
    )
    in_bucket = shuffled.withColumn("bucket", bucket).join(last_buckets, ["_leaf", "bucket"])
    running = F.col("before") + F.sum("tokens").over(Window.partitionBy("_leaf").orderBy("order"))
    cuts = (
        in_bucket.withColumn("fits", running <= F.col("rest"))
        .groupBy("_leaf")
        .agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("order"))), F.shiftleft(F.min("bucket"), _BUCKET_BITS) - 1).alias("cut"))
    )
    chosen = stored(plan.join(cuts, "_leaf", "left").select("_leaf", "whole", "cut"), "leaf-cuts")

    # Names that no column of the documents has.
    chosen = chosen.select("_leaf", F.col("whole").alias("_leaf_whole"), F.col("cut").alias("_leaf_cut"))
    passes = F.when(order("_leaf_whole") <= F.col("_leaf_cut"), F.col("_leaf_whole") + 1).otherwise(F.col("_leaf_whole"))
    return (
        documents.withColumn("_leaf", leaf)
        .join(chosen, "_leaf")
        .withColumn("_passes", passes)
        .where("_passes > 0")
        .withColumn("epoch", F.explode(F.expr("sequence(0, _passes - 1)")))
        .select(*documents.columns, "epoch")
    )
