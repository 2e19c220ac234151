"""Typing of the raw extracts, with a quarantine for unreadable dates.

Each `ingest_*` function takes one raw text table and returns `Ingested`:
the typed rows, and the rejects (one row per raw row and date column that
could not be read). NULL and empty text are NULL everywhere; other text is
kept byte for byte, so codes keep leading zeros and trailing spaces. A bad
date never ends the job: its row goes to the rejects instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import unreadable_mixed_date
from ..functions.values import (
    blank_to_null,
    decimal_value,
    integer_value,
    iso_date,
    token_flag,
    unreadable_iso_date,
)
from ..operators.columns import require_columns
from ..operators.repair import correct_values
from ..operators.quality import union_all
from . import model

REJECT_COLUMNS = ("source_table", "column_name", "raw_value", "ACCT_NBR", "SUCCESSOR")


@dataclass(frozen=True)
class Ingested:
    """Typed rows of one extract and the rows quarantined from it."""

    rows: DataFrame
    rejects: DataFrame


def _rejects(raw: DataFrame, table: str, checks: Sequence[tuple[str, Column]], keep: Sequence[str]) -> DataFrame:
    """One row per raw row and failing column, in a single pass over `raw`; `keep` are carried along.

    A cheap filter keeps only rows with some failing check; only those few
    rows are unpacked into one row per failing column.
    """
    flagged = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).alias("raw_value"),
                failed.alias("failed"),
            )
            for name, failed in checks
        ]
    )
    failing = F.filter(flagged, lambda x: F.coalesce(x["failed"], F.lit(False)))
    any_failed = None
    for _, failed in checks:
        c = F.coalesce(failed, F.lit(False))
        any_failed = c if any_failed is None else any_failed | c
    exploded = raw.where(any_failed).select("ACCT_NBR", "SUCCESSOR", *keep, F.explode(failing).alias("__r"))
    return exploded.select(
        F.lit(table).alias("source_table"),
        F.col("__r.column_name").alias("column_name"),
        F.col("__r.raw_value").alias("raw_value"),
        F.col("ACCT_NBR").cast("string").alias("ACCT_NBR"),
        F.col("SUCCESSOR").cast("string").alias("SUCCESSOR"),
        *keep,
    )


def _no_rejects(raw: DataFrame, keep: Sequence[str]) -> DataFrame:
    """An empty rejects table, for extracts without dates to type."""
    return raw.where(F.lit(False)).select(*[F.lit(None).cast("string").alias(c) for c in REJECT_COLUMNS], *keep)


def _accepted(raw: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    bad = None
    for _, failed in checks:
        c = F.coalesce(failed, F.lit(False))
        bad = c if bad is None else bad | c
    return raw.where(~bad) if bad is not None else raw


def _text(name: str) -> Column:
    return blank_to_null(name).alias(name)


def typed_readings(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Readings with typed values, those with an unreadable date (NULL here) included."""
    return raw.select(
        *keep,
        _text("ACCT_NBR"),
        integer_value("SUCCESSOR").alias("SUCCESSOR"),
        _text("BS_RATE"),
        _text("MS_METER_NBR"),
        decimal_value("CSS_MS_HS_USE").alias("CSS_MS_HS_USE"),
        iso_date("MEASUREMENT_DATE").alias("MEASUREMENT_DATE"),
        F.col("delivery"),
    )


def ingest_meter_readings(raw: DataFrame, keep: Sequence[str] = ()) -> Ingested:
    """Readings: successor as bigint, energy as double, measurement date as date."""
    require_columns(raw, model.RAW_COLUMNS["meter_readings"], "meter_readings")
    checks = [("MEASUREMENT_DATE", unreadable_iso_date("MEASUREMENT_DATE"))]
    return Ingested(typed_readings(_accepted(raw, checks), keep), _rejects(raw, "meter_readings", checks, keep))


def ingest_account_records(raw: DataFrame, keep: Sequence[str] = ()) -> Ingested:
    """Customer records: successor, capacity and coordinates typed; codes stay text."""
    require_columns(raw, model.RAW_COLUMNS["account_records"], "account_records")
    rows = raw.select(
        *keep,
        _text("ACCT_NBR"),
        integer_value("SUCCESSOR").alias("SUCCESSOR"),
        _text("VOLTAGE"),
        decimal_value("CONTRACT_CAPACITY").alias("CONTRACT_CAPACITY"),
        _text("PARNO"),
        _text("XRHSH"),
        _text("ACCT_CONTROL"),
        decimal_value("ACCT_WGS84_X").alias("ACCT_WGS84_X"),
        decimal_value("ACCT_WGS84_Y").alias("ACCT_WGS84_Y"),
        F.col("delivery"),
    )
    return Ingested(rows, _no_rejects(raw, keep))


def corrected_supply_periods(raw: DataFrame) -> DataFrame:
    """Apply the known corrections of the TRAIN file, before any typing.

    Start dates of year 1199 become 1999 and the supplier letter `Π`
    becomes `π` in both supplier columns; TEST rows are untouched.
    """
    require_columns(raw, model.RAW_COLUMNS["supply_periods"], "supply_periods")
    return correct_values(
        raw,
        {
            "START_DATE": model.TRAIN_START_DATE_CORRECTIONS,
            "SUPPLIER": model.TRAIN_SUPPLIER_CORRECTIONS,
            "SUPPLIER_TO": model.TRAIN_SUPPLIER_CORRECTIONS,
        },
        where=F.col("delivery") == F.lit(model.TRAIN_DELIVERY),
    )


def ingest_supply_periods(raw: DataFrame, keep: Sequence[str] = ()) -> Ingested:
    """Supplier periods: TRAIN corrections, then start and end dates typed."""
    fixed = corrected_supply_periods(raw)
    checks = [
        ("START_DATE", unreadable_iso_date("START_DATE")),
        ("END_DATE", unreadable_iso_date("END_DATE")),
    ]
    rows = _accepted(fixed, checks).select(
        *keep,
        _text("ACCT_NBR"),
        integer_value("SUCCESSOR").alias("SUCCESSOR"),
        _text("SUPPLIER"),
        _text("SUPPLIER_TO"),
        iso_date("START_DATE").alias("START_DATE"),
        iso_date("END_DATE").alias("END_DATE"),
        F.col("delivery"),
    )
    return Ingested(rows, _rejects(fixed, "supply_periods", checks, keep))


def ingest_service_requests(raw: DataFrame, keep: Sequence[str] = ()) -> Ingested:
    """Service requests: status tokens as booleans, request and completion dates typed."""
    require_columns(raw, model.RAW_COLUMNS["service_requests"], "service_requests")
    checks = [
        ("REQUEST_DATE", unreadable_iso_date("REQUEST_DATE")),
        ("COMPLETION_DATE", unreadable_iso_date("COMPLETION_DATE")),
    ]
    rows = _accepted(raw, checks).select(
        *keep,
        _text("ACCT_NBR"),
        integer_value("SUCCESSOR").alias("SUCCESSOR"),
        _text("REQUEST_TYPE"),
        token_flag("COMPL_REQUEST_STATUS", model.STATUS_TRUE, model.STATUS_FALSE).alias(
            "COMPL_REQUEST_STATUS"
        ),
        iso_date("REQUEST_DATE").alias("REQUEST_DATE"),
        iso_date("COMPLETION_DATE").alias("COMPLETION_DATE"),
        F.col("delivery"),
    )
    return Ingested(rows, _rejects(raw, "service_requests", checks, keep))


THEFT_TEXT_DATES = ("INITIAL_DETECTION_DATE", "DETECTION_DATE")


def ingest_theft_cases(raw: DataFrame, keep: Sequence[str] = ()) -> Ingested:
    """Theft cases: HMANAF typed, the two free-form detection dates kept as text.

    The rejects also list detection-date texts that the mixed-format repair
    cannot read, so that every quarantined date is reported in one place.
    """
    require_columns(raw, model.RAW_COLUMNS["theft_cases"], "theft_cases")
    strict = [("HMANAF", unreadable_iso_date("HMANAF"))]
    rows = _accepted(raw, strict).select(
        *keep,
        _text("ACCT_NBR"),
        integer_value("SUCCESSOR").alias("SUCCESSOR"),
        _text("INITIAL_DETECTION_DATE"),
        _text("DETECTION_DATE"),
        iso_date("HMANAF").alias("HMANAF"),
        decimal_value("NON_REGISTERED_ENERGY").alias("NON_REGISTERED_ENERGY"),
        _text("DETECTION_METHOD"),
        _text("DETECTION_PLACE"),
    )
    loose = [(c, unreadable_mixed_date(c)) for c in THEFT_TEXT_DATES]
    return Ingested(rows, _rejects(raw, "theft_cases", [*loose, *strict], keep))


def ingest_scoring_list(raw: DataFrame, keep: Sequence[str] = ()) -> Ingested:
    """Customers to be scored: successor typed, the empty prediction kept as text."""
    require_columns(raw, model.RAW_COLUMNS["scoring_list"], "scoring_list")
    rows = raw.select(
        *keep,
        *keep, _text("ACCT_NBR"), integer_value("SUCCESSOR").alias("SUCCESSOR"), _text("PREDICTION")
    )
    return Ingested(rows, _no_rejects(raw, keep))


def ingest_code_table(raw: DataFrame, table: str, keep: Sequence[str] = ()) -> Ingested:
    """A code table, every column as text with empty text read as NULL."""
    cols = model.RAW_COLUMNS[table]
    require_columns(raw, cols, table)
    rows = raw.select(*keep, *[_text(c) for c in cols])
    return Ingested(rows, _no_rejects(raw, keep))


INGESTERS = {
    "meter_readings": ingest_meter_readings,
    "account_records": ingest_account_records,
    "supply_periods": ingest_supply_periods,
    "service_requests": ingest_service_requests,
    "theft_cases": ingest_theft_cases,
    "scoring_list": ingest_scoring_list,
}


def ingest(raw: DataFrame, table: str, keep: Sequence[str] = ()) -> Ingested:
    """Type one raw table by name.

    The columns `keep`, such as the file a row came in, pass through unchanged: they lead
    the typed rows and follow the rejects.
    """
    if table in INGESTERS:
        return INGESTERS[table](raw, keep)
    return ingest_code_table(raw, table, keep)


def ingest_all(raw: Mapping[str, DataFrame]) -> dict[str, Ingested]:
    """Type every raw table; all required columns are checked before any work."""
    for name, df in raw.items():
        require_columns(df, model.RAW_COLUMNS[name], name)
    return {name: ingest(df, name) for name, df in raw.items()}


def all_rejects(ingested: Mapping[str, Ingested]) -> DataFrame:
    """The quarantine of every table, one row per rejected row and date column."""
    return union_all([ingested[n].rejects for n in model.RAW_TABLES if n in ingested])
