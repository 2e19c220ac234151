"""Repair of free-form day-month-year dates.

Detection dates are typed by hand in many layouts: `5/6/2014`,
`05.06.2014`, `05062014`, `050614`, with a trailing time or a leading space.
The repair reads them all with one loose rule, as built-in expressions:

1. every character that is not an ASCII digit becomes one dash (runs are
   kept, so `01//02` becomes `01--02`);
2. the leftmost match of day (1-2 digits), optional dash, month (1-2
   digits), optional dash, year (2-4 digits) gives the parts, each as long
   as regular-expression backtracking allows; the match need not cover the
   whole text;
3. a year below 100 gains 2000, so `99` is 2099;
4. the parts must form a real calendar date in the accepted year range.

A text that fails any step is rejected; the callers decide whether a
rejection ends the job or sends the row to a quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .values import blank_to_null, calendar_date

# Day, month and year with an optional dash between them.
DAY_MONTH_YEAR = r"([0-9]{1,2})-?([0-9]{1,2})-?([0-9]{2,4})"
# Years below this value are read as years of the 2000s.
SHORT_YEAR_LIMIT = 100
SHORT_YEAR_CENTURY = 2000


@dataclass(frozen=True)
class MixedDate:
    """The expressions of one repaired date column."""

    day: Column
    month: Column
    year: Column
    parsed: Column
    rejected: Column


def mixed_date(c: Column | str) -> MixedDate:
    """Build the repair expressions for one text column, with all parts of the date.

    NULL and empty text give NULL parts, a NULL date and `rejected` NULL,
    so that a missing value can be filled separately from a bad one.
    """
    text = blank_to_null(F.col(c) if isinstance(c, str) else c)
    dashed = F.regexp_replace(text, r"[^0-9]", "-")
    matched = dashed.rlike(DAY_MONTH_YEAR)

    def part(i: int) -> Column:
        return F.when(matched, F.regexp_extract(dashed, DAY_MONTH_YEAR, i).cast("bigint"))

    day, month, short_year = part(1), part(2), part(3)
    year = F.when(short_year < SHORT_YEAR_LIMIT, short_year + SHORT_YEAR_CENTURY).otherwise(
        short_year
    )
    parsed = calendar_date(year, month, day)
    rejected = F.when(text.isNotNull(), parsed.isNull())
    return MixedDate(day=day, month=month, year=year, parsed=parsed, rejected=rejected)


def date_text_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each distinct non-empty text of `columns`, with its parts, parsed date and rejection.

    Texts are compared byte for byte. Parsing runs once per distinct text,
    so a table with many rows but few distinct date texts parses little.
    """
    texts = None
    for c in columns:
        part = df.select(blank_to_null(c).alias("raw_value"))
        texts = part if texts is None else texts.unionByName(part)
    texts = texts.where(F.col("raw_value").isNotNull()).distinct()
    md = mixed_date("raw_value")
    return texts.select(
        "raw_value",
        md.day.alias("day"),
        md.month.alias("month"),
        md.year.alias("year"),
        md.parsed.alias("parsed"),
        md.rejected.alias("rejected"),
    )


def repaired_date(c: Column | str) -> Column:
    """The date that `mixed_date` reads from a text, as one short expression.

    Each step works on the value of the one before instead of repeating its expression,
    so whole tables can be read in place, without a shuffle.
    """
    dashed = F.regexp_replace(blank_to_null(c), r"[^0-9]", "-")

    def parts(text: Column) -> Column:
        numbers = [F.regexp_extract(text, DAY_MONTH_YEAR, i).cast("bigint").alias(name) for i, name in ((1, "day"), (2, "month"), (3, "year"))]
        return F.when(text.rlike(DAY_MONTH_YEAR), F.struct(*numbers))

    def date(p: Column) -> Column:
        year = F.when(p["year"] < SHORT_YEAR_LIMIT, p["year"] + SHORT_YEAR_CENTURY).otherwise(p["year"])
        return calendar_date(year, p["month"], p["day"])

    return F.get(F.transform(F.transform(F.array(dashed), parts), date), F.lit(0))


def unreadable_mixed_date(c: Column | str) -> Column:
    """True when the text is not empty but gives no date."""
    return blank_to_null(c).isNotNull() & repaired_date(c).isNull()
