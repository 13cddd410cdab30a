"""Exact means, ratios and rounding as Spark column expressions.

Floating-point sums depend on the order rows meet in, which varies with
partitioning, and an order-dependent last bit can flip a rounding tie and with it a
risk threshold.  These helpers therefore sum exact decimals and divide once, then
round the decimal quotient: ``bround`` rounds half to even, ``round`` half away from
zero.  Doubles are first read as their shortest decimal form at a fixed scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal(c: Column | str, scale: int = 6, precision: int = 18) -> Column:
    """A double (or integer) as an exact decimal at ``scale`` places."""
    return _col(c).cast(f"decimal({precision},{scale})")


def exact_mean(c: Column | str, scale: int = 6, precision: int = 18, sum_scale: int = 18) -> Column:
    """Aggregate: mean of non-null values as a decimal quotient; null when there are none.

    Values are read at ``scale`` places and summed exactly; the sum is widened to
    ``decimal(38, sum_scale)`` so that the single division keeps ``sum_scale``
    places, enough to decide every rounding tie and to give a correctly rounded
    double.  Lower ``sum_scale`` for columns whose sums may exceed 10^20.
    """
    value = as_decimal(c, scale, precision)
    return quotient(F.sum(value), F.count(value), sum_scale)


def quotient(total: Column, count: Column, sum_scale: int = 18) -> Column:
    """``total / count`` as an exact decimal quotient with ``sum_scale`` places; null on 0.

    Used both on live aggregates and on stored sums and counts, so a mean finalised
    from merged partial sums equals the mean over all rows at once.
    """
    count = count.cast("decimal(19,0)")
    return F.try_divide(total.cast(f"decimal(38,{sum_scale})"), F.when(count > 0, count))


def mean_half_even(c: Column | str, places: int, scale: int = 6, precision: int = 18) -> Column:
    """Aggregate: mean rounded half to even, as double."""
    return F.bround(exact_mean(c, scale, precision), places).cast("double")


def mean_half_up(c: Column | str, places: int, scale: int = 6, precision: int = 18) -> Column:
    """Aggregate: mean rounded half away from zero, as double (SQL ``ROUND``)."""
    return F.round(exact_mean(c, scale, precision), places).cast("double")


def exact_mean_double(c: Column | str, scale: int = 6, precision: int = 18) -> Column:
    """Aggregate: unrounded mean as double, independent of summation order."""
    return exact_mean(c, scale, precision).cast("double")


def pct_half_even(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator * 100`` on exact decimals, rounded half to even.

    Null when the denominator is 0 or null.  Operands should be integers or
    decimals with at most 2 places.
    """
    num = (numerator.cast("decimal(20,2)") * F.lit(100)).cast("decimal(22,2)")
    den = denominator.cast("decimal(20,2)")
    return F.bround(F.try_divide(num, F.when(den != 0, den)), places).cast("double")


def ratio_half_even(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` on exact decimals, rounded half to even; null on 0."""
    num = numerator.cast("decimal(22,2)")
    den = denominator.cast("decimal(20,2)")
    return F.bround(F.try_divide(num, F.when(den != 0, den)), places).cast("double")


def double_half_even(c: Column | str, places: int, scale: int = 12) -> Column:
    """Round a double half to even at ``places``, reading it at ``scale`` places."""
    return F.bround(as_decimal(c, scale, 30), places).cast("double")
