"""The alert rule: a two-sided relative deviation test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Forecasts are compared after rounding to this many decimals, so that float
# noise such as 1e-15 against an actual of 0 does not raise an alert.
COMPARE_DECIMALS = 6


def tolerance_breach(actual: Column, expected: Column, tolerance: Column) -> Column:
    """True when the actual value strays too far from the (clamped) forecast.

    Both zero: no alert. Exactly one zero: alert. Otherwise alert when
    |e - r| / e or |e - r| / r exceeds the tolerance (strictly). The result is
    null when the forecast is null.
    """
    e = F.round(F.greatest(expected, F.lit(0.0)), COMPARE_DECIMALS)
    r = actual.cast("double")
    diff = F.abs(e - r)
    return (
        F.when(e.isNull() | r.isNull(), F.lit(None).cast("boolean"))
        .when((e == 0) & (r == 0), F.lit(False))
        .when((e == 0) | (r == 0), F.lit(True))
        .otherwise((F.try_divide(diff, e) > tolerance) | (F.try_divide(diff, r) > tolerance))
    )
