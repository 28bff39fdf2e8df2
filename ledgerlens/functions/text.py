"""Reading the raw text columns of invoice and line-item records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A date: 4-digit year, 1- or 2-digit month and day joined by '-', optionally
# followed by a space and a time of day (hh:mm, hh:mm:ss or hh:mm:ss.fff).
DATE_TEXT_PATTERN = (
    r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})"
    r"( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?\z"
)
# An amount: optional minus, digits, optionally '.' and one or two digits.
AMOUNT_TEXT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def is_missing(column: Column, data_type: T.DataType | None = None) -> Column:
    """True when a value is absent: NULL, or the empty string for text columns.

    A single space is a value.
    """
    if data_type is None or isinstance(data_type, T.StringType):
        return column.isNull() | (column == F.lit(""))
    return column.isNull()


def parse_date(text: Column) -> Column:
    """Typed date of a ``yyyy-M-d`` text, NULL when it does not name a real day.

    The time of day, when present, is dropped.  Other layouts (``03/05/2021``),
    junk (``n/a``) and impossible days (``2022-02-30``) give NULL.
    """
    return F.when(text.rlike(DATE_TEXT_PATTERN), text.try_cast("date"))


def parse_amount(text: Column, data_type: T.DecimalType = T.DecimalType(18, 2)) -> Column:
    """Typed amount of a plain decimal text; NULL for thousands commas and other forms."""
    return F.when(text.rlike(AMOUNT_TEXT_PATTERN), text.try_cast(data_type))
