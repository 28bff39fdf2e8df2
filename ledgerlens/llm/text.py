"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: the space and the control characters 9 to 13.
SPACE_CLASS = r"\x20\x09-\x0D"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, even where ``body`` loops over it."""
    return F.transform(F.array(value), body)[0]


def whole_text(text: Column) -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(text, F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a non-null text: its longest runs without white space, in order."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARACTERS))
    empty = F.array().cast("array<string>")
    return F.when(trimmed == "", empty).otherwise(F.split(trimmed, f"[{SPACE_CLASS}]+"))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays (``lower`` also changes letters such as É)."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
