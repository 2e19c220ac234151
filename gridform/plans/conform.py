"""Conformed tables: the model's column names, lists and repairs applied.

Each function takes the typed rows of one extract (see `ingest`) and
returns the table the dimensions and facts are built from. Both
deliveries are already one table; only customer records keep the split,
as the `test` flag that decides who is scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.attributes import phase_and_power
from ..functions.dates import date_text_values, repaired_date, unreadable_mixed_date
from ..operators.columns import restrict_to_list, strict_drop, strict_rename
from ..operators.repair import apply_patches, default_for_blank
from . import model

# Columns of a keyed request patch: the four key columns and the new end date.
REQUEST_PATCH_KEY = ("ACCT_NBR", "successor", "startdate", "enddate")
REQUEST_PATCH_COLUMNS = (*REQUEST_PATCH_KEY, "new_enddate")


def conform_readings(readings: DataFrame) -> DataFrame:
    df = strict_rename(
        readings,
        {
            "SUCCESSOR": "successor",
            "BS_RATE": "rate",
            "CSS_MS_HS_USE": "energy",
            "MEASUREMENT_DATE": "date",
        },
        "meter_readings",
    )
    return strict_drop(df, ["delivery"], "meter_readings").select(
        "ACCT_NBR", "successor", "rate", "MS_METER_NBR", "energy", "date"
    )


def conform_records(records: DataFrame) -> DataFrame:
    df = strict_rename(
        records,
        {
            "SUCCESSOR": "successor",
            "VOLTAGE": "voltage",
            "CONTRACT_CAPACITY": "capacity",
            "PARNO": "power_name",
            "XRHSH": "use",
            "ACCT_CONTROL": "control",
            "ACCT_WGS84_X": "x",
            "ACCT_WGS84_Y": "y",
        },
        "account_records",
    )
    return df.select(
        "ACCT_NBR",
        "successor",
        restrict_to_list("voltage", model.VOLTAGES).alias("voltage"),
        "capacity",
        "power_name",
        "use",
        "control",
        "x",
        "y",
        (F.col("delivery") == F.lit(model.TEST_DELIVERY)).alias("test"),
    )


def conform_supply_periods(periods: DataFrame) -> DataFrame:
    df = strict_rename(
        periods,
        {
            "SUCCESSOR": "successor",
            "SUPPLIER": "supplier",
            "SUPPLIER_TO": "next_supplier",
            "START_DATE": "startdate",
            "END_DATE": "enddate",
        },
        "supply_periods",
    )
    return strict_drop(df, ["delivery"], "supply_periods").select(
        "ACCT_NBR", "successor", "supplier", "next_supplier", "startdate", "enddate"
    )


def empty_request_patches(spark) -> DataFrame:
    """The default keyed patch table for service requests: no corrections."""
    return spark.createDataFrame(
        [],
        "ACCT_NBR string, successor bigint, startdate date, enddate date, new_enddate date",
    )


def conform_requests(requests: DataFrame, patches: DataFrame | None = None) -> DataFrame:
    """Requests with blank types labelled unknown and keyed date patches applied.

    `patches` has the columns `REQUEST_PATCH_COLUMNS`: a request whose four
    key values match a patch (NULL matching NULL) gets `new_enddate` as its
    completion date. With no patches the dates are unchanged.
    """
    df = strict_rename(
        requests,
        {
            "SUCCESSOR": "successor",
            "REQUEST_TYPE": "type",
            "COMPL_REQUEST_STATUS": "status",
            "REQUEST_DATE": "startdate",
            "COMPLETION_DATE": "enddate",
        },
        "service_requests",
    )
    df = strict_drop(df, ["delivery"], "service_requests").select(
        "ACCT_NBR",
        "successor",
        default_for_blank("type", model.UNKNOWN_REQUEST_TYPE).alias("type"),
        "status",
        "startdate",
        "enddate",
    )
    if patches is not None:
        df = apply_patches(df, patches, REQUEST_PATCH_KEY, {"enddate": "new_enddate"})
    return df


def conform_thefts(thefts: DataFrame, missing_date: str = model.DEFAULT_MISSING_DATE) -> DataFrame:
    """Thefts with both detection dates repaired; missing dates take `missing_date`.

    Rows whose detection-date text cannot be read are left out (they are in
    the rejects of `ingest_theft_cases`).
    """
    df = strict_rename(
        thefts,
        {
            "SUCCESSOR": "successor",
            "INITIAL_DETECTION_DATE": "date",
            "DETECTION_DATE": "confirmdate",
            "NON_REGISTERED_ENERGY": "energy",
            "DETECTION_METHOD": "method",
            "DETECTION_PLACE": "place",
        },
        "theft_cases",
    )
    df = strict_drop(df, ["HMANAF"], "theft_cases").where(~unreadable_mixed_date("date") & ~unreadable_mixed_date("confirmdate"))
    fill = F.lit(missing_date).cast("date")
    return df.select(
        "ACCT_NBR",
        "successor",
        F.coalesce(repaired_date("date"), fill).alias("date"),
        F.coalesce(repaired_date("confirmdate"), fill).alias("confirmdate"),
        "energy",
        "method",
        "place",
    )


def conform_powers(powers: DataFrame) -> DataFrame:
    """Power codes with phase and kVA read from the description."""
    df = strict_rename(powers, {"PARNO": "power_name", "DESCRIPTION": "description"}, "power_codes")
    phase, power = phase_and_power("description", model.PHASES)
    return df.select(phase.alias("phase"), power.alias("power"), "description", "power_name")


def conform_rates(rates: DataFrame) -> DataFrame:
    df = strict_rename(rates, {"BS_RATE": "rate", "DESCRIPTION": "rate_name"}, "rate_codes")
    return df.select("rate", "rate_name")


def conform_suppliers(suppliers: DataFrame) -> DataFrame:
    df = strict_rename(
        suppliers, {"SUPPLIER": "supplier", "SUPPLIER_NAME": "supplier_name"}, "supplier_codes"
    )
    return df.select("supplier", "supplier_name")


def conform_uses(uses: DataFrame) -> DataFrame:
    df = strict_rename(uses, {"XRHSH": "use", "DESCRIPTION": "use_name"}, "use_codes")
    return df.select("use", "use_name")


def conform_tests(tests: DataFrame) -> DataFrame:
    df = strict_drop(tests, ["PREDICTION"], "scoring_list")
    return strict_rename(df, {"SUCCESSOR": "successor"}, "scoring_list").select(
        "ACCT_NBR", "successor"
    )


def mixed_date_values(thefts_raw: DataFrame) -> DataFrame:
    """Each distinct detection-date text with its parts, parsed date or rejection.

    Texts are compared byte for byte; NULL and empty texts are not listed.
    """
    return date_text_values(thefts_raw, ["INITIAL_DETECTION_DATE", "DETECTION_DATE"])
