import datetime as dt
import math

import pytest

from servery.plans.delivery import ratings as R
from servery.plans.delivery import reports as X
from servery.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = [
    ("load_runner_ratings", R.run_load_runner_ratings, R.LOAD_RUNNER_RATINGS_SQL),
    ("build_delivery_report", X.run_build_delivery_report, X.BUILD_DELIVERY_REPORT_SQL),
    ("runner_scorecard", X.run_runner_scorecard, X.RUNNER_SCORECARD_SQL),
    ("delivery_daily_kpis", X.run_delivery_daily_kpis, X.DELIVERY_DAILY_KPIS_SQL),
    ("courier_weekly_throughput", X.run_courier_weekly_throughput, X.COURIER_WEEKLY_THROUGHPUT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, duck_odd, name, job, sql):
    assert_same_rows(job(spark, data_dir("odd")), duck_odd, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_at_sf001(spark, duck_sf001, name, job, sql):
    assert_same_rows(job(spark, data_dir("sf0.01")), duck_sf001, sql)


def _rating_rows():
    t = dt.datetime(2021, 3, 1, 12)
    # Made-up ratings for the test: a revision, a tie on date, NULLs and an over-long comment.
    return [
        (1, 3, "ok", t), (1, 5, "great", t + dt.timedelta(days=20)),
        (2, None, "x", t), (2, 4, None, t), (2, 4, "a", t),
        (3, 2, "y" * 161, t + dt.timedelta(days=1)), (3, 1, "meh", t),
        (4, 9, "out of range", t), (4, 9, "out of range", t),
    ]


def test_upsert_is_order_free_and_idempotent(spark, scratch):
    rows = _rating_rows()
    schema = SCHEMAS["runner_ratings"]
    one = f"{scratch}/ratings-one"
    R.load_runner_ratings(spark.createDataFrame(rows, schema), one, "all")
    first = sorted(tuple(r) for r in R.load_runner_ratings(spark.createDataFrame(rows, schema), one, "all").collect())
    split = f"{scratch}/ratings-split"
    R.load_runner_ratings(spark.createDataFrame(rows[5:], schema), split, "b")
    R.load_runner_ratings(spark.createDataFrame(rows[:5], schema), split, "a")
    second = sorted(tuple(r) for r in R.load_runner_ratings(spark.createDataFrame(rows[:5], schema), split,
                                                             "a").collect())
    assert first == second
    got = {r[0]: (r[1], r[2]) for r in first}
    assert got == {1: (5, "great"), 2: (4, "a"), 3: (1, "meh"), 4: (9, "out of range")}


def _rank_ok(values, value, q, tolerance_frac=0.01):
    """`value` is one of `values` and some rank of it lies within the allowed distance of ceil(q * n)."""
    s = sorted(values)
    n = len(s)
    if value not in s:
        return False
    lo = s.index(value) + 1
    hi = n - s[::-1].index(value)
    target = math.ceil(q * n)
    tol = tolerance_frac * n + 1
    return lo - tol <= target <= hi + tol


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_duration_quantiles_meet_rank_bounds(spark, folder):
    con = duck_for(data_dir(folder))
    from servery.plans.delivery.cleaning import DELIVERIES_CTE
    exact = {}
    for runner, dur in con.execute(
            f"SELECT runner_id, duration_minutes FROM {DELIVERIES_CTE} WHERE duration_minutes IS NOT NULL").fetchall():
        exact.setdefault(runner, []).append(dur)
    got = X.run_approx_duration_quantiles(spark, data_dir(folder)).collect()
    assert {r.runner_id for r in got} == set(exact)
    for r in got:
        assert r.n == len(exact[r.runner_id])
        assert _rank_ok(exact[r.runner_id], r.p50_mins, 0.5)
        assert _rank_ok(exact[r.runner_id], r.p90_mins, 0.9)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_wait_median_meets_rank_bounds(spark, folder):
    con = duck_for(data_dir(folder))
    from servery.plans.delivery.cleaning import DELIVERIES_CTE
    exact = {}
    for hour, wait in con.execute(f"""
            WITH o AS (SELECT order_id, min(order_time) AS t FROM customer_orders GROUP BY 1)
            SELECT hour(o.t), date_diff('minute', o.t, d.pickup_time)
            FROM o JOIN {DELIVERIES_CTE} d ON o.order_id = d.order_id WHERE d.pickup_time IS NOT NULL""").fetchall():
        exact.setdefault(hour, []).append(wait)
    got = X.run_approx_wait_by_hour(spark, data_dir(folder)).collect()
    assert {r.hour for r in got} == set(exact)
    for r in got:
        assert r.orders == len(exact[r.hour])
        assert _rank_ok(exact[r.hour], r.median_wait, 0.5)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_monthly_active_customers_within_two_percent(spark, folder):
    con = duck_for(data_dir(folder))
    exact = dict(con.execute("SELECT CAST(date_trunc('month', order_time) AS DATE), count(DISTINCT customer_id) "
                             "FROM customer_orders GROUP BY 1").fetchall())
    got = {r.month: r.active_customers for r in X.run_approx_monthly_active_customers(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.02 * n


def test_quantiles_on_small_odd_groups(spark):
    rows = [
        (1, 1, None, None, None, ""),  # no duration: not counted
        (2, 1, None, None, 10, ""),
        (3, 2, None, None, 7, ""),     # a courier with a single trip
        (4, 3, None, None, 5, ""), (5, 3, None, None, 5, ""), (6, 3, None, None, 5, ""),  # all tied
        (7, 4, None, None, 1, ""), (8, 4, None, None, 2, ""), (9, 4, None, None, 3, ""),
        (10, 4, None, None, 4, ""), (11, 4, None, None, 100, ""),
    ]
    df = spark.createDataFrame(rows, "order_id long, runner_id long, pickup_time timestamp_ntz, "
                                     "distance_km decimal(9,2), duration_minutes int, cancellation string")
    got = {r.runner_id: (r.n, r.p50_mins, r.p90_mins) for r in X.approx_duration_quantiles(df).collect()}
    assert got == {1: (1, 10, 10), 2: (1, 7, 7), 3: (3, 5, 5), 4: (5, 3, 100)}
