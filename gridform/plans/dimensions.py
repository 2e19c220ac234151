"""The eight dimensions of the model.

A dimension holds the keys that occur in the facts, never the whole code
table: members are collected from the raw rows (rejected rows included, so
ids do not move when a date is fixed later), described from the code table
where there is one, and numbered densely in the dimension's own order.
Text compares by code point, which is Spark's binary string order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import blank_to_null
from ..operators.keys import Dimension, build_dimension
from ..operators.repair import translate
from ..operators.sets import key_universe
from . import model
from .conform import conform_powers, conform_rates, conform_suppliers, conform_uses
from .ingest import corrected_supply_periods, ingest_code_table


def _keys(df: DataFrame, column: str, name: str) -> tuple[DataFrame, str]:
    return df.select(blank_to_null(column).alias(name)), name


def key_dimension(members: DataFrame, key: str, id_col: str, partitions=None) -> Dimension:
    """A plain key dimension: distinct keys numbered in binary text order, NULL last."""
    return build_dimension(
        members.select(key).distinct(),
        key,
        id_col,
        [F.col(key).asc_nulls_last()],
        [key],
        partitions=partitions,
    )


def rate_dimension(rate_keys: DataFrame, rate_names: DataFrame) -> Dimension:
    """Tariff codes observed in `rate_keys.rate`, named from `rate_names` (rate, rate_name)."""
    order = [F.col("rate_name").asc_nulls_first(), F.col("rate").asc_nulls_first()]
    return build_dimension(
        rate_keys.select("rate").distinct(), "rate", "rate_id", order, ["rate_name", "rate"], lookup=rate_names
    )


def _with_prior(sources, prior: DataFrame | None, column: str):
    """Member sources plus the members of an earlier dimension, if given."""
    return list(sources) + ([(prior, column)] if prior is not None else [])


def accounts_dimension(
    raw: Mapping[str, DataFrame],
    tables: Sequence[str] = model.CUSTOMER_TABLES,
    partitions=None,
    prior: DataFrame | None = None,
) -> Dimension:
    """Every account number of the customer tables; NULL is a member, sorted last.

    `prior` (an earlier accounts table) adds its members, so a dimension can
    grow by a new delivery without re-reading earlier ones; the same holds
    for every builder here.
    """
    members = key_universe(
        _with_prior([_keys(raw[t], "ACCT_NBR", "ACCT_NBR") for t in tables if t in raw], prior, "ACCT_NBR"),
        "ACCT_NBR",
    )
    return build_dimension(
        members,
        "ACCT_NBR",
        "account_id",
        [F.col("ACCT_NBR").asc_nulls_last()],
        ["ACCT_NBR"],
        partitions=partitions,
    )


def meters_dimension(raw: Mapping[str, DataFrame], partitions=None, prior: DataFrame | None = None) -> Dimension:
    """Every meter number of the readings; NULL is a member, sorted last."""
    members = key_universe(
        _with_prior([_keys(raw["meter_readings"], "MS_METER_NBR", "MS_METER_NBR")], prior, "MS_METER_NBR"),
        "MS_METER_NBR",
    )
    return build_dimension(
        members,
        "MS_METER_NBR",
        "meter_id",
        [F.col("MS_METER_NBR").asc_nulls_last()],
        ["MS_METER_NBR"],
        partitions=partitions,
    )


def _labelled(raw_thefts: DataFrame, column: str, name: str, labels, id_col: str, prior=None) -> Dimension:
    members = (
        key_universe(_with_prior([_keys(raw_thefts, column, name)], prior, name), name)
        .where(F.col(name).isNotNull())
        .select(name, translate(name, labels).alias(f"{name}_eng"))
    )
    return build_dimension(
        members, name, id_col, [F.col(name).asc(), F.col(f"{name}_eng").asc()], [name, f"{name}_eng"]
    )


def methods_dimension(raw: Mapping[str, DataFrame], prior: DataFrame | None = None) -> Dimension:
    """Detection methods seen in theft cases with English labels; no NULL member."""
    return _labelled(raw["theft_cases"], "DETECTION_METHOD", "method", model.METHOD_LABELS, "method_id", prior)


def places_dimension(raw: Mapping[str, DataFrame], prior: DataFrame | None = None) -> Dimension:
    """Tampering places seen in theft cases with English labels; no NULL member."""
    return _labelled(raw["theft_cases"], "DETECTION_PLACE", "place", model.PLACE_LABELS, "place_id", prior)


def powers_dimension(raw: Mapping[str, DataFrame], prior: DataFrame | None = None) -> Dimension:
    """Power codes used by records, described from the code table."""
    members = key_universe(
        _with_prior([_keys(raw["account_records"], "PARNO", "power_name")], prior, "power_name"), "power_name"
    )
    lookup = conform_powers(ingest_code_table(raw["power_codes"], "power_codes").rows)
    order = [
        F.col("power_name").asc_nulls_first(),
        F.col("power").asc_nulls_first(),
        F.col("description").asc_nulls_first(),
        F.col("phase").asc_nulls_first(),
    ]
    return build_dimension(
        members,
        "power_name",
        "power_id",
        order,
        ["phase", "power", "description", "power_name"],
        lookup=lookup,
    )


def rates_dimension(raw: Mapping[str, DataFrame], prior: DataFrame | None = None) -> Dimension:
    """Tariff codes used by readings, named from the code table, in name order."""
    members = key_universe(_with_prior([_keys(raw["meter_readings"], "BS_RATE", "rate")], prior, "rate"), "rate")
    return rate_dimension(members, conform_rates(ingest_code_table(raw["rate_codes"], "rate_codes").rows))


def suppliers_dimension(raw: Mapping[str, DataFrame], prior: DataFrame | None = None) -> Dimension:
    """Current and next suppliers of the periods, after the TRAIN corrections."""
    periods = corrected_supply_periods(raw["supply_periods"])
    members = key_universe(
        _with_prior(
            [_keys(periods, "SUPPLIER", "supplier"), _keys(periods, "SUPPLIER_TO", "supplier")], prior, "supplier"
        ),
        "supplier",
    ).where(F.col("supplier").isNotNull())
    lookup = conform_suppliers(ingest_code_table(raw["supplier_codes"], "supplier_codes").rows)
    order = [F.col("supplier_name").asc_nulls_first(), F.col("supplier").asc_nulls_first()]
    return build_dimension(
        members, "supplier", "supplier_id", order, ["supplier_name", "supplier"], lookup=lookup
    )


def uses_dimension(raw: Mapping[str, DataFrame], prior: DataFrame | None = None) -> Dimension:
    """Use codes of the records, named from the code table, in code text order."""
    members = key_universe(_with_prior([_keys(raw["account_records"], "XRHSH", "use")], prior, "use"), "use")
    lookup = conform_uses(ingest_code_table(raw["use_codes"], "use_codes").rows)
    order = [F.col("use").asc_nulls_last(), F.col("use_name").asc_nulls_last()]
    return build_dimension(members, "use", "use_id", order, ["use_name", "use"], lookup=lookup)


BUILDERS = {
    "accounts": accounts_dimension,
    "meters": meters_dimension,
    "methods": methods_dimension,
    "places": places_dimension,
    "powers": powers_dimension,
    "rates": rates_dimension,
    "suppliers": suppliers_dimension,
    "uses": uses_dimension,
}


def build_dimensions(
    raw: Mapping[str, DataFrame],
    names: Sequence[str],
    concurrent_jobs: int = 4,
    priors: Mapping[str, DataFrame] | None = None,
) -> dict[str, Dimension]:
    """Build the named dimensions; independent builds run as concurrent Spark jobs.

    `priors` maps a dimension name to an earlier version of it whose
    members are kept.
    """
    priors = priors or {}

    def build(name):
        if name in priors:
            return BUILDERS[name](raw, prior=priors[name])
        return BUILDERS[name](raw)

    with ThreadPoolExecutor(max_workers=max(1, min(concurrent_jobs, len(names)))) as pool:
        futures = {name: pool.submit(build, name) for name in names}
        return {name: f.result() for name, f in futures.items()}


def all_dimensions(raw: Mapping[str, DataFrame], concurrent_jobs: int = 4) -> dict[str, Dimension]:
    """Build the eight dimensions; independent builds run as concurrent Spark jobs."""
    return build_dimensions(raw, list(BUILDERS), concurrent_jobs)
