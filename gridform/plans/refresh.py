"""Merging a new delivery into published tables without re-reading earlier deliveries.

Ids are ranks, so a new key shifts every later id and all fifteen tables
must be republished. What need not be redone is the typing and key swap of
the earlier raw rows. When the new delivery brings no code tables, every
earlier dimension row stays a row of the grown dimension, so:

1. each dimension is rebuilt from its published members plus the keys of
   the new delivery (dimension-sized work);
2. a mapping from each old id to its new id is made by joining the old and
   new dimension on all their natural columns (dimension-sized);
3. published fact rows swap old ids for new ids through those mappings
   (integer joins, broadcast when the mapping is small), and only the new
   delivery's rows are typed and factored against the new dimensions;
4. everything is published together as one run.

The result equals a full rebuild over all deliveries (a row-wise key swap
of old plus new rows is the union of both swaps). A delivery with code
tables can change the description rows of existing codes, so it falls
back to the full rebuild of `job.publish_delivery`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import DEFAULT_BROADCAST_MAX_ROWS, maybe_broadcast
from ..operators.quality import union_all
from ..sources.tables import is_published, published_inputs, publish_tables, read_published
from . import model
from .dimensions import build_dimensions
from .ingest import all_rejects, ingest_all
from .job import SORTED_OUTPUTS, conform_all, fact_tables, output_counts, publish_delivery, raw_row_counts, read_delivery

CODE_TABLES = ("power_codes", "rate_codes", "supplier_codes", "use_codes")

# Natural columns of each dimension, which identify a row across runs.
DIMENSION_COLUMNS = {
    "accounts": ("account_id", ("ACCT_NBR",)),
    "meters": ("meter_id", ("MS_METER_NBR",)),
    "methods": ("method_id", ("method", "method_eng")),
    "places": ("place_id", ("place", "place_eng")),
    "powers": ("power_id", ("phase", "power", "description", "power_name")),
    "rates": ("rate_id", ("rate_name", "rate")),
    "suppliers": ("supplier_id", ("supplier_name", "supplier")),
    "uses": ("use_id", ("use_name", "use")),
}

# The id columns of each fact table and the dimension each refers to.
FACT_IDS = {
    "factored_consumptions": (("account_id", "accounts"), ("rate_id", "rates"), ("meter_id", "meters")),
    "factored_locations": (("account_id", "accounts"),),
    "factored_powerthefts": (("account_id", "accounts"), ("method_id", "methods"), ("place_id", "places")),
    "factored_records": (("account_id", "accounts"), ("power_id", "powers"), ("use_id", "uses")),
    "factored_representations": (
        ("account_id", "accounts"),
        ("supplier_id", "suppliers"),
        ("next_supplier_id", "suppliers"),
    ),
    "factored_requests": (("account_id", "accounts"),),
    "tests": (("account_id", "accounts"),),
}


def id_mapping(old: DataFrame, new: DataFrame, id_col: str, columns) -> DataFrame:
    """`old_id, new_id` for every row of an old dimension, matched on its natural columns.

    Rows equal in all natural columns (a code listed twice with the same
    text) are paired in id order, so no old id maps to two new ids.
    """
    def ranked(df, alias):
        w = Window.partitionBy(*columns).orderBy(id_col)
        return df.select(
            F.col(id_col).alias(alias), *columns, F.row_number().over(w).alias(f"{alias}_copy")
        )

    a, b = ranked(old, "old_id"), ranked(new, "new_id")
    cond = a["old_id_copy"] == b["new_id_copy"]
    for c in columns:
        cond = cond & a[c].eqNullSafe(b[c])
    return a.join(b, cond).select("old_id", "new_id")


def remap(fact: DataFrame, id_col: str, mapping: DataFrame, rows: int, max_rows: int) -> DataFrame:
    """Swap old ids in `id_col` for new ones; a NULL id stays NULL."""
    side = maybe_broadcast(
        mapping.select(F.col("old_id").alias(f"__old_{id_col}"), F.col("new_id").alias(f"__new_{id_col}")),
        rows,
        max_rows,
    )
    joined = fact.join(side, fact[id_col] == side[f"__old_{id_col}"], "left")
    return joined.select(
        *[F.col(f"__new_{id_col}").alias(id_col) if c == id_col else F.col(c) for c in fact.columns]
    )


def _empty_raw(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in model.RAW_COLUMNS[table]))


def refresh_with_delivery(
    spark: SparkSession,
    out_dir: str,
    delivery_dir: str,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    missing_date: str = model.DEFAULT_MISSING_DATE,
    request_patches: DataFrame | None = None,
) -> DataFrame:
    """Merge `delivery_dir` into the tables published under `out_dir`; return the new manifest.

    A delivery that is published already changes nothing, so a job can be
    repeated. `missing_date` and `request_patches` must be those of the
    published run for the result to equal a rebuild.
    """
    if is_published(spark, out_dir, delivery_dir):
        return output_counts(spark, out_dir)
    folders = published_inputs(spark, out_dir)
    arrived = read_delivery(spark, delivery_dir)
    if not folders or any(t in arrived for t in CODE_TABLES):
        return publish_delivery(spark, out_dir, delivery_dir, missing_date, request_patches)
    published = read_published(spark, out_dir)
    earlier = [read_delivery(spark, f) for f in folders]
    new_raw = {t: arrived.get(t, _empty_raw(spark, t)) for t in model.RAW_TABLES}
    for t in CODE_TABLES:
        parts = [d[t] for d in earlier if t in d]
        if not parts:
            raise ValueError(f"no earlier delivery holds {t}")
        new_raw[t] = union_all(parts)
    priors = {name: published[name] for name in DIMENSION_COLUMNS}
    dims = build_dimensions(new_raw, list(DIMENSION_COLUMNS), priors=priors)

    mappings = {}
    for name, (id_col, columns) in DIMENSION_COLUMNS.items():
        mapping = id_mapping(published[name], dims[name].table, id_col, list(columns))
        mappings[name] = (mapping, dims[name].rows)

    ingested = ingest_all(new_raw)
    cached: list[DataFrame] = []
    new_facts = fact_tables(conform_all(ingested, missing_date, request_patches), dims, cached)
    outputs = {name: dims[name].table for name in model.DIMENSION_TABLES}
    for fact, ids in FACT_IDS.items():
        old = published[fact]
        for id_col, dim in ids:
            mapping, rows = mappings[dim]
            old = remap(old, id_col, mapping, rows, broadcast_max_rows)
        merged = old.unionByName(new_facts[fact])
        outputs[fact] = merged.distinct() if fact == "factored_locations" else merged
    outputs["rejects"] = union_all([published["rejects"], all_rejects(ingested)])
    try:
        manifest = publish_tables(
            spark, outputs, out_dir, sort_by=SORTED_OUTPUTS, inputs=[*folders, delivery_dir], arrived=raw_row_counts(arrived)
        )
    finally:
        for df in cached:
            df.unpersist()
    return manifest.where(F.col("table_name").isin(list(model.OUTPUT_TABLES)))
