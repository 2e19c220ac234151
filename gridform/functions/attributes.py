"""Attributes read from free-text descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def phase_and_power(description: Column | str, phases) -> tuple[Column, Column]:
    """Find a supply phase word and the kVA figure that follows it.

    The leftmost place where one of `phases` (exact, case-sensitive) is
    followed by exactly one space gives the phase; the ASCII digits right
    after that space give the power as a bigint, NULL if there are none.
    With no such place, both are NULL. `Τριφασική  35 kVA` (two spaces)
    therefore has a phase but no power.
    """
    d = F.col(description) if isinstance(description, str) else description
    words = "|".join(phases)
    pattern = f"({words}) ([0-9]*)"
    found = d.rlike(pattern)
    phase = F.when(found, F.regexp_extract(d, pattern, 1))
    digits = F.regexp_extract(d, pattern, 2)
    power = F.when(found & (digits != F.lit("")), digits.try_cast("bigint"))
    return phase, power
