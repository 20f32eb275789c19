"""Expansion of a period into its recurring monthly dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_dates(start, end):
    """Array column of monthly dates from `start` through `end`.

    Each date is the previous one plus one calendar month, so the day of
    month only ever drifts down after a short month: 31 Jan, 29 Feb, 29 Mar.
    Empty when `end` is before `start`; NULL when either is NULL.

    The number of steps is bounded by the month distance between the two
    dates, so a row never expands beyond its own period.
    """
    steps = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    chain = F.aggregate(
        F.sequence(F.lit(1), F.greatest(steps, F.lit(1))),
        F.array(start),
        lambda acc, _k: F.concat(acc, F.array(F.add_months(F.element_at(acc, -1), 1))),
    )
    return F.when(end >= start, F.filter(chain, lambda d: d <= end)).otherwise(
        F.when(end.isNotNull() & start.isNotNull(), F.array().cast("array<date>"))
    )


def expand_recurring(df: DataFrame, start: str, end: str, out_col: str) -> DataFrame:
    """One row per monthly occurrence from `start` through `end` (see `monthly_dates`).

    Rows whose period is empty produce no row.
    """
    return df.withColumn(out_col, F.explode(monthly_dates(F.col(start), F.col(end))))
