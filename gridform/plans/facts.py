"""Fact tables: conformed rows with natural keys swapped for dimension ids.

Every swap is a NULL-safe join (see `operators.keys.substitute_key`).
Small code dimensions are joined first, by broadcast, so that the larger
account and meter swaps see rows that are already narrow.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from ..operators.keys import Dimension, substitute_key, substitute_keys
from ..session import stored
from .dimensions import key_dimension, rate_dimension


def factor_consumptions(
    readings: DataFrame, accounts: Dimension, meters: Dimension, rates: Dimension
) -> DataFrame:
    """Readings with account, meter and tariff ids; repeated readings stay."""
    df = substitute_keys(readings, {"rate": rates, "ACCT_NBR": accounts, "MS_METER_NBR": meters})
    return df.select("account_id", "successor", "rate_id", "meter_id", "energy", "date")


def readings_with_own_dimensions(readings: DataFrame, rate_names: DataFrame) -> DataFrame:
    """Readings with ids from dimensions built over these readings alone.

    Accounts and meters are the readings' own distinct keys; tariffs are
    their distinct codes named from `rate_names` (`rate, rate_name`). The
    readings are stored first, so whatever they derive from is computed once.
    """
    readings = stored(readings, "readings")
    accounts = key_dimension(readings.select("ACCT_NBR"), "ACCT_NBR", "account_id")
    meters = key_dimension(readings.select("MS_METER_NBR"), "MS_METER_NBR", "meter_id")
    rates = rate_dimension(readings.select("rate"), rate_names)
    return factor_consumptions(readings, accounts, meters, rates)


def factor_powerthefts(
    thefts: DataFrame, accounts: Dimension, methods: Dimension, places: Dimension
) -> DataFrame:
    """Thefts with account, method and place ids; cases lacking a method or place drop out."""
    df = substitute_key(thefts, methods, "method")
    df = substitute_key(df, places, "place")
    df = substitute_key(df, accounts, "ACCT_NBR")
    return df.select(
        "account_id", "successor", "method_id", "place_id", "energy", "date", "confirmdate"
    )


def factor_records_and_locations(
    records: DataFrame, accounts: Dimension, powers: Dimension, uses: Dimension, persist: bool = True
) -> DataFrame:
    """Records with account, power and use ids, still carrying coordinates.

    The result feeds both the records and the locations; it is persisted so
    that writing both computes it once.
    """
    df = substitute_key(records, powers, "power_name")
    df = substitute_key(df, uses, "use")
    df = substitute_key(df, accounts, "ACCT_NBR")
    df = df.select(
        "account_id",
        "successor",
        "voltage",
        "capacity",
        "power_id",
        "use_id",
        "control",
        "x",
        "y",
        "test",
    )
    return df.persist(StorageLevel.MEMORY_AND_DISK) if persist else df


def factor_locations(records_and_locations: DataFrame) -> DataFrame:
    """Distinct positions per account; an account with two positions keeps both."""
    return records_and_locations.select("account_id", "x", "y").distinct()


def factor_records(records_and_locations: DataFrame) -> DataFrame:
    """Records without coordinates; voltage is plain text."""
    return records_and_locations.drop("x", "y")


def factor_representations(
    periods: DataFrame, accounts: Dimension, suppliers: Dimension
) -> DataFrame:
    """Supplier periods with ids; periods without a current supplier drop out."""
    df = substitute_key(periods, suppliers, "supplier")
    df = substitute_key(df, suppliers, "next_supplier", id_as="next_supplier_id", how="left")
    df = substitute_key(df, accounts, "ACCT_NBR")
    return df.select(
        "account_id", "successor", "supplier_id", "next_supplier_id", "startdate", "enddate"
    )


def factor_requests(requests: DataFrame, accounts: Dimension) -> DataFrame:
    df = substitute_key(requests, accounts, "ACCT_NBR")
    return df.select("account_id", "successor", "type", "status", "startdate", "enddate")


def factor_tests(tests: DataFrame, accounts: Dimension) -> DataFrame:
    """Customers to be scored, every row kept (a key outside the accounts keeps a NULL id)."""
    df = substitute_key(tests, accounts, "ACCT_NBR", how="left")
    return df.select("account_id", "successor")
