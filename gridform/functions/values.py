"""Column expressions that read raw extract text into typed values.

Every raw column arrives as text. These helpers turn one text column into
one typed column with built-in Spark expressions only, so they stay inside
whole-stage code generation. A value that does not follow its rule becomes
NULL; the date helpers also say whether a non-empty text was unreadable, so
that callers can quarantine the row instead of losing it silently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits. `\z` is the very end of the text; `$` would allow a line end after it.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# An optional sign, digits, and an optional decimal point followed by digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+([.][0-9]+)?\z"
# Four-digit year, one- or two-digit month and day, separated by dashes.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Years a typed date may take; outside this range a date counts as unreadable.
MIN_YEAR = 1678
MAX_YEAR = 2261


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; any other text is kept byte for byte."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def integer_value(c: Column | str) -> Column:
    """Text of an optional sign and ASCII digits as a bigint, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def decimal_value(c: Column | str) -> Column:
    """Text of a plain decimal number as a double, else NULL (`NA`, `8,5`)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def token_flag(c: Column | str, true_tokens, false_tokens) -> Column:
    """Exact tokens read as booleans; any other value is NULL."""
    c = _col(c)
    return F.when(c.isin(list(true_tokens)), F.lit(True)).when(
        c.isin(list(false_tokens)), F.lit(False)
    )


def days_in_month(y: Column, m: Column) -> Column:
    """Number of days of month `m` (1-12) in year `y` of the proleptic Gregorian calendar."""
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def calendar_date(y: Column, m: Column, d: Column) -> Column:
    """The date of integer parts, or NULL unless they form a real date in the year range.

    Validity is checked with arithmetic first; the date is only built for
    valid parts, so no invalid value ever reaches `make_date`.
    """
    valid = (
        y.between(MIN_YEAR, MAX_YEAR)
        & m.between(1, 12)
        & (d >= 1)
        & (d <= days_in_month(y, m))
    )
    return F.when(F.coalesce(valid, F.lit(False)), F.make_date(y, m, d))


def iso_date(c: Column | str) -> Column:
    """Year-month-day text as a date: a real calendar date in the year range.

    Unpadded months and days are accepted (`2019-3-1`); anything else,
    such as `31/12/2019` or `2019-02-30`, gives NULL. The year range is
    checked on the four year digits, so the date is parsed only once.
    """
    c = _col(c)
    shaped = c.rlike(ISO_DATE_TEXT) & F.substring(c, 1, 4).try_cast("int").between(MIN_YEAR, MAX_YEAR)
    return F.when(shaped, F.try_to_date(c, "yyyy-M-d"))


def unreadable_iso_date(c: Column | str) -> Column:
    """True when the text is non-empty but not a readable year-month-day date."""
    c = _col(c)
    return blank_to_null(c).isNotNull() & iso_date(c).isNull()
