"""Exact decimal rounding.

Means and ratios are computed as DECIMAL sums divided by counts and rounded
half up (away from zero) on the decimal value, so the result does not depend
on floating-point summation order across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(c: Column, scale: int, precision: int = 18) -> Column:
    """Round a decimal or integer column half away from zero to `scale` places."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def ratio_half_up(num: Column, den: Column, scale: int, precision: int = 18) -> Column:
    """`num / den` rounded half up to `scale` places; NULL when `den` is 0 or NULL.

    `den` must be integral. With a DECIMAL(30,8) numerator over a DECIMAL(20,0)
    denominator Spark keeps 16 decimal places in the quotient, so rounding it
    to the target scale gives the exactly rounded ratio.
    """
    q = F.try_divide(num.cast("decimal(30,8)"), den.cast("decimal(20,0)"))
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def mean_half_up(c: Column, scale: int, precision: int = 18) -> Column:
    """Aggregate: exact mean of the non-NULL values of `c`, rounded half up.

    NULL when there are no values.
    """
    return ratio_half_up(F.sum(c.cast("decimal(30,8)")), F.count(c), scale, precision)
