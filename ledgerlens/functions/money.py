"""Exact decimal rounding for money ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = T.DecimalType(38, 0)


def round_ratio_half_away(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded to ``scale`` decimals, halves away from zero.

    Both inputs must be whole numbers (decimals of scale 0 or integers).  The
    result is exact: it is computed as a floor division on whole decimals,
    never through a rounded intermediate quotient.  NULL when the denominator
    is zero.
    """
    a = numerator.cast(_WHOLE)
    b = denominator.cast(_WHOLE)
    unit = F.lit(10**scale).cast(_WHOLE)
    top = F.abs(a) * unit * 2 + F.abs(b)
    bottom = F.abs(b) * 2
    floored = ((top - top % bottom) / bottom).cast(_WHOLE)
    sign = F.signum(a) * F.signum(b)
    scaled = F.when(sign < 0, -floored).otherwise(floored)
    result = (scaled.cast(T.DecimalType(38, 0)) / unit).cast(T.DecimalType(38, scale))
    return F.when(b != 0, result)
