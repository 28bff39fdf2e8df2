"""Column expressions used by the operators: parsing, calendars and exact money."""

from ledgerlens.functions.calendar import (
    month_index,
    month_start,
    period_index,
    period_start_from_index,
    quarter_index,
    quarter_start,
)
from ledgerlens.functions.money import round_ratio_half_away
from ledgerlens.functions.text import is_missing, parse_amount, parse_date

__all__ = [
    "is_missing",
    "month_index",
    "month_start",
    "parse_amount",
    "parse_date",
    "period_index",
    "period_start_from_index",
    "quarter_index",
    "quarter_start",
    "round_ratio_half_away",
]
