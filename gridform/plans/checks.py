"""Data-quality reports over the typed inputs and the published tables.

Each report is a DataFrame that a person or an alert can read: which keys
repeat, which codes have no description, which rows disagree with the
customer split, where rows were dropped or multiplied. Reports aggregate
first (map-side combined) and join the small aggregate back, so a hot key
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import blank_to_null
from ..operators.columns import list_position
from ..operators.joins import DEFAULT_BROADCAST_MAX_ROWS, sized_for_broadcast
from ..operators.keys import Dimension, dense_ids, substitute_keys
from ..operators.quality import approx_distinct, duplicate_rows, profile, union_all
from ..session import stored
from . import model


def _maybe_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    return F.broadcast(df) if sized_for_broadcast(df, max_rows) else df


def split_disagreements(
    typed: Mapping[str, DataFrame], records: DataFrame
) -> DataFrame:
    """Rows whose delivery file disagrees with their customer's record flag.

    `typed` maps raw table names (readings, periods, requests) to their
    typed rows; `records` is the conformed records table whose `test` flag
    is authoritative. Flags are first reduced to one row per customer.
    """
    flags = _maybe_small(
        records.groupBy(
            F.col("ACCT_NBR").alias("__acct"), F.col("successor").alias("__succ")
        ).agg(
            F.max(F.col("test").cast("int")).alias("__any_test"),
            F.max((~F.col("test")).cast("int")).alias("__any_train"),
            F.countDistinct("test").alias("flags_seen"),
        )
    )
    parts = []
    for source, rows in typed.items():
        joined = rows.join(
            flags,
            rows["ACCT_NBR"].eqNullSafe(flags["__acct"]) & rows["SUCCESSOR"].eqNullSafe(flags["__succ"]),
            "inner",
        )
        is_test = F.col("delivery") == F.lit(model.TEST_DELIVERY)
        differs = F.when(is_test, F.col("__any_train") == 1).otherwise(F.col("__any_test") == 1)
        parts.append(
            joined.where(differs).select(
                F.lit(source).alias("source"),
                "ACCT_NBR",
                "SUCCESSOR",
                "delivery",
                F.col("flags_seen").cast("bigint").alias("flags_seen"),
            )
        )
    return union_all(parts)


def orphan_customer_keys(sources: Mapping[str, DataFrame], records: DataFrame) -> DataFrame:
    """Customer pairs used by a table but absent from the records, with row counts."""
    known = _maybe_small(
        records.select(F.col("ACCT_NBR").alias("__acct"), F.col("successor").alias("__succ")).distinct()
    )
    parts = []
    for source, rows in sources.items():
        counted = rows.groupBy("ACCT_NBR", "successor").agg(F.count(F.lit(1)).alias("rows"))
        cond = counted["ACCT_NBR"].eqNullSafe(known["__acct"]) & counted["successor"].eqNullSafe(
            known["__succ"]
        )
        parts.append(
            counted.join(known, cond, "left_anti").select(
                F.lit(source).alias("source"), "ACCT_NBR", "successor", F.col("rows").cast("bigint")
            )
        )
    return union_all(parts)


def power_code_rank(powers: DataFrame) -> DataFrame:
    """Conformed power codes ranked by phase list order, kVA, description, code; NULLs last."""
    order = [
        list_position("phase", model.PHASES).asc_nulls_last(),
        F.col("power").asc_nulls_last(),
        F.col("description").asc_nulls_last(),
        F.col("power_name").asc_nulls_last(),
    ]
    ranked, _ = dense_ids(powers.select("phase", "power", "description", "power_name"), order, "rank")
    return ranked


def undescribed_codes(dims: Mapping[str, Dimension]) -> DataFrame:
    """Dimension members whose code table gives no name."""
    specs = [
        ("suppliers", "supplier_id", "supplier", "supplier_name"),
        ("rates", "rate_id", "rate", "rate_name"),
        ("powers", "power_id", "power_name", "description"),
        ("uses", "use_id", "use", "use_name"),
    ]
    return union_all(
        [
            dims[name]
            .table.where(F.col(label).isNull())
            .select(F.lit(name).alias("dimension"), F.col(id_col).alias("id"), F.col(code).alias("code"))
            for name, id_col, code, label in specs
        ]
    )


def profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count, type and non-NULL count of every column of every table."""
    return union_all([profile(df, name) for name, df in tables.items()])


def approx_distincts(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL values of every column of every table."""
    return union_all([approx_distinct(df, name, rsd) for name, df in tables.items()])


def row_balance(
    fact_table: str,
    rows_in: DataFrame,
    rows_out: DataFrame,
    inner_keys: Sequence[tuple[str, Dimension]],
) -> DataFrame:
    """How many input rows a fact lost to key swaps and how many it gained.

    `inner_keys` are the `(column, dimension)` swaps that drop a row whose
    key is not a member. A row is dropped when any of them misses; `extra`
    counts rows added because a key matched several dimension rows. The input
    rows are counted by their keys, and only the distinct keys are looked up.
    """
    flagged = rows_in.groupBy(*[col for col, _ in inner_keys]).agg(F.count("*").alias("__in"))
    miss = F.lit(False)
    for i, (col, dim) in enumerate(inner_keys):
        keys = _maybe_small(
            dim.table.select(F.col(dim.key).alias(f"__k{i}")).distinct().withColumn(f"__hit{i}", F.lit(True))
        )
        flagged = flagged.join(keys, flagged[col].eqNullSafe(keys[f"__k{i}"]), "left")
        miss = miss | F.col(f"__hit{i}").isNull()
    tallies = flagged.select(
        "__in", F.lit(0).alias("__out"), F.when(miss, F.col("__in")).otherwise(0).alias("__miss")
    ).unionByName(rows_out.select(F.lit(0).alias("__in"), F.lit(1).alias("__out"), F.lit(0).alias("__miss")))
    totals = tallies.agg(
        F.coalesce(F.sum("__in"), F.lit(0)).alias("rows_in"),
        F.coalesce(F.sum("__out"), F.lit(0)).alias("rows_out"),
        F.coalesce(F.sum("__miss"), F.lit(0)).alias("dropped"),
    )
    return totals.select(
        F.lit(fact_table).alias("fact_table"),
        F.col("rows_in").cast("bigint"),
        F.col("rows_out").cast("bigint"),
        F.col("dropped").cast("bigint"),
        (F.col("rows_out") - (F.col("rows_in") - F.col("dropped"))).cast("bigint").alias("extra"),
    )


def repeated_lookup_codes(code_tables: Mapping[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Codes listed more than once in a code table, with copies and distinct names.

    `code_tables` maps a table name to `(typed rows, code column, name
    column)`. NULL counts as one code and as one name.
    """
    parts = []
    for table, (df, code, name) in code_tables.items():
        parts.append(
            df.groupBy(F.col(code).alias("code"))
            .agg(
                F.count(F.lit(1)).alias("copies"),
                (F.countDistinct(name) + F.max(F.col(name).isNull().cast("int"))).alias("names"),
            )
            .where(F.col("copies") > 1)
            .select(
                F.lit(table).alias("table_name"),
                "code",
                F.col("copies").cast("bigint"),
                F.col("names").cast("bigint"),
            )
        )
    return union_all(parts)


def values_outside_lists(checks: Sequence[tuple[str, str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Non-empty raw values outside a column's declared list, with their row counts.

    Each check is `(table name, column, raw rows, allowed values)`.
    """
    parts = []
    for table, column, df, allowed in checks:
        v = blank_to_null(column)
        parts.append(
            df.where(v.isNotNull() & ~F.col(column).isin(list(allowed)))
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "value",
                F.col("rows").cast("bigint"),
            )
        )
    return union_all(parts)


def reversed_date_pairs(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose start date is later than their end date, both present."""
    return union_all(
        [
            df.where(F.col("startdate") > F.col("enddate")).select(
                F.lit(source).alias("source"), "ACCT_NBR", "successor", "startdate", "enddate"
            )
            for source, df in sources.items()
        ]
    )


def reversed_request_patches(requests: DataFrame) -> DataFrame:
    """One patch per distinct reversed request, setting completion to the request date."""
    return (
        requests.where(F.col("startdate") > F.col("enddate"))
        .select("ACCT_NBR", "successor", "startdate", "enddate")
        .distinct()
        .withColumn("new_enddate", F.col("startdate"))
    )


def duplicate_record_keys(records: DataFrame) -> DataFrame:
    """Records whose customer pair, meant to be unique, occurs more than once."""
    return duplicate_rows(records, ["ACCT_NBR", "successor"])


def duplicate_location_accounts(locations: DataFrame) -> DataFrame:
    """Locations of accounts with more than one distinct position."""
    return duplicate_rows(locations, ["account_id"])


def denormalize_consumptions(
    facts: DataFrame, accounts: Dimension, meters: Dimension, rates: Dimension
) -> DataFrame:
    """Factored readings with the natural keys and tariff name joined back by id.

    The facts are stored first, as they are read once for their ids and once for their rows.
    """

    def keys_by_id(dim: Dimension) -> Dimension:
        return Dimension(dim.table, key=dim.id_col, id_col=dim.key, rows=dim.rows)

    df = substitute_keys(stored(facts, "facts"), {"account_id": keys_by_id(accounts), "meter_id": keys_by_id(meters)})
    r = _maybe_small(rates.table.select(F.col("rate_id").alias("__rate_id"), "rate", "rate_name"))
    df = df.join(r, df["rate_id"] == r["__rate_id"])
    return df.select("ACCT_NBR", "successor", "rate", "rate_name", "MS_METER_NBR", "energy", "date")


def approx_members(
    keys: DataFrame,
    key: str,
    keep_null: bool = True,
    lookup: DataFrame | None = None,
    lookup_key: str | None = None,
    rsd: float = 0.005,
) -> DataFrame:
    """Estimated member count of a dimension before its ids are assigned.

    Distinct keys are estimated with a HyperLogLog++ sketch (plus one for
    the NULL member when kept). Codes listed n times in the lookup add
    n - 1 rows each; those few codes are counted exactly by joining the
    small list of repeated codes to the keys.
    """
    k = F.col(key)
    base = keys.agg(
        (
            F.approx_count_distinct(k, rsd)
            + (F.coalesce(F.max(k.isNull().cast("int")), F.lit(0)) if keep_null else F.lit(0))
        ).alias("__n")
    )
    if lookup is None:
        return base.select(F.col("__n").cast("double").alias("approx_members"))
    lk = lookup_key or key
    repeated = F.broadcast(
        lookup.groupBy(F.col(lk).alias("__code"))
        .agg((F.count(F.lit(1)) - 1).alias("__more"))
        .where(F.col("__more") > 0)
    )
    used = keys.select(k.alias("__used"))
    if not keep_null:
        used = used.where(F.col("__used").isNotNull())
    extra = (
        used.join(repeated, F.col("__used").eqNullSafe(F.col("__code")))
        .select("__code", "__more")
        .distinct()
        .agg(F.coalesce(F.sum("__more"), F.lit(0)).alias("__extra"))
    )
    both = base.select(F.col("__n").cast("double").alias("v")).unionByName(
        extra.select(F.col("__extra").cast("double").alias("v"))
    )
    return both.agg(F.sum("v").alias("approx_members"))
