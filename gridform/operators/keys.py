"""Dimensions with dense surrogate ids, and the swap of natural keys for ids.

A dimension's ids are ranks: 0 to n-1 in a stated sort order, with no gaps.
Numbering rows in order with one unpartitioned window would move every key
into a single task, so `dense_ids` numbers them the distributed way:

1. sort globally (a range-partitioned shuffle; each task holds one
   contiguous, sorted slice of the rows);
2. in the same pass, tag every row with its slice number and its position
   inside the slice, and write the tagged rows as a table in the session's
   checkpoint folder. The tags are taken while the slice is written, so a
   later read cannot disagree with them even though range bounds are
   sampled afresh each time a sort runs;
3. count the rows of each slice (one small row per slice) and turn the
   counts into running offsets;
4. a row's id is its slice's offset plus its position inside the slice.

Ids therefore depend only on the sort order, never on partitioning or the
order rows arrived in. The written table also cuts the lineage, so later
joins never repeat the sort, and a lost executor only costs a re-read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .joins import DEFAULT_BROADCAST_MAX_ROWS, maybe_broadcast, null_safe_condition, sized_for_broadcast

# monotonically_increasing_id() keeps the partition index above this bit
# and the row's position within its partition below it.
_ROW_BITS = 33


def dense_ids(
    df: DataFrame, order: Sequence[Column], id_col: str, partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Number the rows of `df` 0..n-1 in `order`; return the table and n.

    `order` should be total (break ties by every column) for the ids to be
    reproducible; rows equal in all columns may take their ids in either
    order, which leaves the table unchanged as a multiset. `partitions`
    fixes the number of sorted slices; by default the session's shuffle
    settings and adaptive execution choose it.
    """
    spark = df.sparkSession
    if partitions is None:
        ranged = df.orderBy(*order)
    else:
        ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    tagged = ranged.select(
        *df.columns,
        F.spark_partition_id().alias("__slice"),
        F.monotonically_increasing_id().alias("__seq"),
    )
    path = scratch_path(spark, "dense-ids")
    tagged.write.parquet(path)
    stored = spark.read.parquet(path)
    counts = sorted((r["__slice"], r["count"]) for r in stored.groupBy("__slice").count().collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    offset_table = spark.createDataFrame(offsets, "__slice int, __offset bigint")
    numbered = stored.join(F.broadcast(offset_table), "__slice").withColumn(
        id_col,
        F.col("__offset")
        + F.col("__seq")
        - F.shiftleft(F.col("__slice").cast("bigint"), _ROW_BITS),
    )
    return numbered.select(id_col, *df.columns), total


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its natural key, id column and exact row count."""

    table: DataFrame
    key: str
    id_col: str
    rows: int


def build_dimension(
    members: DataFrame,
    key: str,
    id_col: str,
    order: Sequence[Column],
    columns: Sequence[str],
    lookup: DataFrame | None = None,
    lookup_key: str | None = None,
    lookup_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    partitions: int | None = None,
) -> Dimension:
    """Build a dimension from the distinct keys observed in the facts.

    `members` holds one row per distinct key in column `key`. With a
    `lookup`, each member is described by a NULL-safe left join: unknown
    codes stay with NULL attributes, unused lookup rows go, and a code
    listed twice gives two rows. Ids follow `order`; the output columns are
    `id_col` then `columns`.
    """
    described = members
    if lookup is not None:
        lk = lookup_key or key
        right = lookup.withColumnRenamed(lk, "__lookup_key")
        if sized_for_broadcast(right, lookup_max_rows):
            right = F.broadcast(right)
        described = members.join(right, members[key].eqNullSafe(right["__lookup_key"]), "left").drop(
            "__lookup_key"
        )
    numbered, rows = dense_ids(described.select(*columns), order, id_col, partitions)
    return Dimension(table=numbered, key=key, id_col=id_col, rows=rows)


def substitute_key(
    fact: DataFrame,
    dim: Dimension,
    on: str,
    id_as: str | None = None,
    how: str = "inner",
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    keep_key: bool = False,
) -> DataFrame:
    """Swap the natural key column `on` of `fact` for the dimension id.

    The match is NULL-safe, so a NULL key takes the id of the NULL member.
    With `how="inner"` a fact row whose key is not a member is dropped;
    with `how="left"` it is kept with a NULL id. A key with several
    dimension rows multiplies its fact rows. Small dimensions (by their
    exact row count) are broadcast; large ones are joined by shuffle, where
    adaptive execution splits partitions of hot keys.
    """
    id_as = id_as or dim.id_col
    side = dim.table.select(F.col(dim.key).alias("__dim_key"), F.col(dim.id_col).alias(id_as))
    side = maybe_broadcast(side, dim.rows, broadcast_max_rows)
    joined = fact.join(side, fact[on].eqNullSafe(side["__dim_key"]), how).drop("__dim_key")
    return joined if keep_key else joined.drop(on)


def substitute_keys(
    fact: DataFrame, dims: Mapping[str, Dimension], broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Swap several natural keys of `fact`, given as `{column: dimension}`, for their dimension ids.

    The result is that of one inner `substitute_key` after another, but the rows of
    `fact` are shuffled once at most. Where several dimensions are too large to be
    broadcast, the distinct combinations of their keys get the ids first. Rows then
    join these by the whole combination, which also deals out a key that many rows
    share. `fact` is read twice for that.
    """
    large = [on for on, dim in dims.items() if dim.rows > broadcast_max_rows]
    if len(large) < 2:
        large = []
    rows = fact
    for on, dim in dims.items():
        if on not in large:
            rows = substitute_key(rows, dim, on, broadcast_max_rows=broadcast_max_rows)
    if not large:
        return rows
    ids = fact.select(*large).distinct()
    for on in large:
        ids = substitute_key(ids, dims[on], on, broadcast_max_rows=broadcast_max_rows, keep_key=True)
    ids = ids.withColumnsRenamed({on: f"__{on}" for on in large})
    return rows.join(ids, null_safe_condition(rows, ids, [(on, f"__{on}") for on in large])).drop(*large, *[f"__{on}" for on in large])
