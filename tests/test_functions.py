"""Column functions checked against plain-Python definitions on many random values."""

import calendar
import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from servery.functions.numeric import ratio_half_up
from servery.operators.recurring import monthly_dates


def add_month(d: dt.date) -> dt.date:
    y, m = (d.year, d.month + 1) if d.month < 12 else (d.year + 1, 1)
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def brute_monthly(start, end):
    out, d = [], start
    while d <= end:
        out.append(d)
        d = add_month(d)
    return out


def brute_week(d: dt.date) -> int:
    # Week 1 runs from 1 January to the first Sunday; every Monday starts a new week.
    week, day = 1, dt.date(d.year, 1, 1)
    while day < d:
        day += dt.timedelta(days=1)
        if day.weekday() == 0:
            week += 1
    return week


def test_monthly_dates_match_repeated_month_steps(spark):
    rng = random.Random(7)
    base = dt.date(2019, 1, 1)
    pairs = []
    for _ in range(400):
        s = base + dt.timedelta(days=rng.randrange(0, 900))
        pairs.append((s, s + dt.timedelta(days=rng.randrange(-40, 500))))
    pairs += [(dt.date(2020, 1, 31), dt.date(2020, 12, 31)), (dt.date(2020, 3, 31), dt.date(2020, 3, 30))]
    df = spark.createDataFrame(pairs, "s date, e date")
    got = [(r.s, r.e, list(r.d)) for r in df.select("s", "e", monthly_dates(F.col("s"), F.col("e")).alias("d")).collect()]
    for s, e, dates in got:
        assert dates == brute_monthly(s, e), (s, e)


def test_ratio_rounds_half_away_from_zero(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(-100000, 100000), rng.randrange(1, 400)) for _ in range(500)]
    rows += [(1005, 1000), (-1005, 1000), (1, 8), (-1, 8), (7, 0)]
    df = spark.createDataFrame(rows, "n long, d long")
    for n, d, q in df.select("n", "d", ratio_half_up(F.col("n"), F.col("d"), 2).alias("q")).collect():
        if d == 0:
            assert q is None
        else:
            exact = (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert q == exact, (n, d, q, exact)
