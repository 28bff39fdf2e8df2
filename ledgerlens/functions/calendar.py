"""Calendar arithmetic on month and quarter indexes.

A month index counts calendar months from year 0 (``year * 12 + month - 1``);
a quarter index is the month index divided by three.  Indexes turn "the
month before" into integer subtraction, so streaks and frames never depend
on text ordering or time zones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH = "month"
QUARTER = "quarter"
GRAINS = (MONTH, QUARTER)
MONTHS_PER_PERIOD = {MONTH: 1, QUARTER: 3}


def month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def quarter_index(d: Column) -> Column:
    return F.floor(month_index(d) / 3).cast("int")


def period_index(d: Column, grain: str) -> Column:
    if grain == MONTH:
        return month_index(d)
    if grain == QUARTER:
        return quarter_index(d)
    raise ValueError(f"unknown grain {grain!r}")


def period_start_from_index(index: Column, grain: str) -> Column:
    """First day of the month or quarter with the given index."""
    months = index * MONTHS_PER_PERIOD[grain]
    return F.make_date(F.floor(months / 12).cast("int"), (months % 12 + 1).cast("int"), F.lit(1))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def quarter_start(d: Column) -> Column:
    return F.trunc(d, "quarter")
