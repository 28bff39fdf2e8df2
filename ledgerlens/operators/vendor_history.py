"""What a vendor's own history tells: mistyped ids, lasting changes of spend and billing cycles.

A vendor's dates and months are gathered into one row, whose length the
calendar bounds however many invoices there are.
"""

from __future__ import annotations

from bisect import insort
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import GRAINS, period_index, period_start_from_index
from ledgerlens.operators.cadence import missed_periods
from ledgerlens.operators.spend import monthly_spend
from ledgerlens.schema import VENDOR

SHORTEST_STRETCH = 4
# A cut must save this many times the usual change from one month to the next.
CUT_COST = 5
CYCLE_DAYS = (7, 60)
FEWEST_DATES = 8


def _with_one_left_out(word: Column) -> Column:
    """A word and all that is left of it without one of its characters.

    Two words that differ by one character inserted, removed or replaced have one of these in common.
    """
    without = F.transform(F.sequence(F.lit(1), F.char_length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.char_length(word))))
    return F.array_distinct(F.concat(F.array(word), without))


def vendor_id_typos(inv: DataFrame) -> DataFrame:
    """Missed periods for which an invoice may have come under a mistyped vendor id.

    A stray id has one invoice only, dated in the missed period, and differs
    from the vendor's id by one character.
    """
    once = inv.groupBy(VENDOR).agg(F.min("invoice_id").alias("invoice_id"), F.max("invoice_id").alias("last"), F.collect_set("invoice_date").alias("dates"))
    strays = once.filter(F.col("invoice_id") == F.col("last")).select(F.col(VENDOR).alias("stray_vendor_id"), "invoice_id", F.explode("dates").alias("invoice_date"))
    period = F.array(*(F.struct(F.lit(g).alias("grain"), period_start_from_index(period_index(F.col("invoice_date"), g), g).alias("period_start")) for g in GRAINS))
    dated = strays.select("stray_vendor_id", "invoice_id", "invoice_date", F.inline(period)).groupBy("stray_vendor_id", "invoice_id", "grain", "period_start")
    found = dated.agg(F.min("invoice_date").alias("invoice_date")).withColumn("part", F.explode(_with_one_left_out(F.col("stray_vendor_id"))))
    missed = missed_periods(inv).withColumn("part", F.explode(_with_one_left_out(F.col(VENDOR))))
    pairs = missed.join(found, ["grain", "period_start", "part"]).filter(F.levenshtein(VENDOR, "stray_vendor_id") == 1)
    return pairs.select("grain", VENDOR, "period_start", "stray_vendor_id", "invoice_id", "invoice_date").distinct()


def _twice_median(ordered: list[int]) -> int:
    return ordered[(len(ordered) - 1) // 2] + ordered[len(ordered) // 2]


def level_shifts(values: list[int]) -> list[tuple[int, int, int]]:
    """Cheapest cutting of a series: for each cut its place and twice the medians before and after it.

    A cutting costs every value's distance from the median of its stretch, and
    each cut ``CUT_COST`` times the median change between neighbours.
    """
    n = len(values)
    if n < 2 * SHORTEST_STRETCH:
        return []
    # Costs are doubled, since a median can lie halfway between two whole numbers.
    per_cut = CUT_COST * _twice_median(sorted(abs(b - a) for a, b in zip(values, values[1:], strict=False)))
    best: list[tuple | None] = [None] * n
    for start in range(n - SHORTEST_STRETCH, -1, -1):
        stretch: list[int] = []
        cost = 0
        for end in range(start + 1, n + 1):
            value = values[end - 1]
            if stretch:
                # A new value adds its distance from the medians that the stretch had.
                cost += 2 * max(stretch[(len(stretch) - 1) // 2] - value, value - stretch[len(stretch) // 2], 0)
            insort(stretch, value)
            rest = best[end] if end < n else (0, 0, [])
            if len(stretch) >= SHORTEST_STRETCH and rest is not None:
                cut = end < n
                # Of equal costs, the fewest cuts and then the earliest.
                found = (cost + rest[0] + per_cut * cut, rest[1] + cut, [end] * cut + rest[2])
                best[start] = found if best[start] is None else min(best[start], found)
    cuts = [0, *best[0][2], n]
    medians = [_twice_median(sorted(values[a:b])) for a, b in zip(cuts, cuts[1:], strict=False)]
    return list(zip(cuts[1:-1], medians, medians[1:], strict=False))


def spend_level_shifts(inv: DataFrame) -> DataFrame:
    """Months from which a vendor's monthly spend stays higher or lower than before."""

    def rounded(twice_cents: int) -> Decimal:
        """Half a cent is rounded away from zero."""
        cents = (abs(twice_cents) + 1) // 2
        return Decimal(cents if twice_cents >= 0 else -cents).scaleb(-2)

    @F.pandas_udf("array<struct<place: int, level_before: decimal(38,2), level_after: decimal(38,2)>>")
    def shifts(series: pd.Series) -> pd.Series:
        found = (level_shifts([int(cents) for cents in values]) for values in series)
        return pd.Series([[{"place": place, "level_before": rounded(a), "level_after": rounded(b)} for place, a, b in own] for own in found])

    cents = (F.col("spend") * 100).cast("decimal(38,0)").alias("cents")
    series = monthly_spend(inv).groupBy(VENDOR).agg(F.sort_array(F.collect_list(F.struct("month", cents))).alias("series"))
    found = series.select(VENDOR, "series.month", F.explode(shifts("series.cents")).alias("cut"))
    return found.select(VENDOR, F.get("month", F.col("cut.place")).alias("month"), "cut.level_before", "cut.level_after")


def billing_cycle(dates: np.ndarray) -> tuple[int, int, int] | None:
    """Length, missed due days and next due day of the cycle that fits sorted days best, if any does.

    A date is on cycle up to a day before or after a due day.  Nine of ten dates
    must be, and three of four due days between the first and last must be met.
    """
    best = None
    for length in range(CYCLE_DAYS[0], CYCLE_DAYS[1] + 1):
        rest = dates % length
        on_day = np.bincount(rest, minlength=length)
        on_cycle = on_day + np.roll(on_day, 1) + np.roll(on_day, -1)
        for phase in np.flatnonzero(10 * on_cycle >= 9 * len(dates)):
            met = (dates - phase + 1) // length
            off = dates - phase - met * length
            met, off = met[off <= 1], off[off <= 1]
            span, kept = int(met[-1] - met[0]) + 1, len(np.unique(met))
            if 4 * kept >= 3 * span:
                found = (-len(met), int(np.abs(off).sum()), length, int(phase + (met[-1] + 1) * length), span - kept)
                best = found if best is None else min(best, found)
    return best and (best[2], best[4], best[3])


def irregular_billing_cycles(inv: DataFrame) -> DataFrame:
    """Vendors that bill every so many days, with the due days they missed and the next one."""

    @F.pandas_udf("cycle_days int, missed int, next_due int")
    def cycles(dates: pd.Series) -> pd.DataFrame:
        found = [billing_cycle(np.asarray(own, dtype=np.int64)) or (None,) * 3 for own in dates]
        return pd.DataFrame(found, columns=["cycle_days", "missed", "next_due"], dtype="Int32")

    days = inv.groupBy(VENDOR).agg(F.sort_array(F.collect_set(F.unix_date("invoice_date"))).alias("dates"))
    found = days.filter(F.size("dates") >= FEWEST_DATES).select(VENDOR, cycles("dates").alias("cycle")).select(VENDOR, "cycle.*")
    return found.filter(F.col("cycle_days").isNotNull()).select(VENDOR, "cycle_days", "missed", F.date_from_unix_date("next_due").alias("next_due_date"))
