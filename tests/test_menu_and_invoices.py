"""Invoices, plan tenure, points, menu analysis, courier load and the delivery audit: hand-worked rows and reference SQL."""

import calendar
import datetime as dt
import functools
import json
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from servery.plans import invoices, loyalty, menu_analysis, subscriptions
from servery.plans.delivery import audit
from servery.sources.tables import Tables, table_path
from tests.conftest import data_dir

D = dt.date.fromisoformat


# ---------------------------------------------------------------------------
# Invoices

PLANS = [(0, "trial", 0), (1, "basic monthly", 10), (2, "pro monthly", 20), (3, "pro annual", 200), (4, "churn", None)]


def invoiced(spark, rows, through=None):
    subs = spark.createDataFrame([(1, p, D(d)) for d, p in rows], "customer_id long, plan_id int, start_date date")
    plans = spark.createDataFrame(PLANS, "plan_id int, plan_name string, price int").selectExpr(
        "plan_id", "plan_name", "cast(price as decimal(9,2)) price")
    out = invoices.subscription_invoices(subs, plans, D(through) if through else None).collect()
    return [(str(r.payment_date), r.plan_id, int(r.amount)) for r in sorted(out, key=lambda r: r.payment_date)]


def test_short_months_keep_their_payment_day(spark):
    assert invoiced(spark, [("2020-01-31", 1)], "2020-04-30") == [
        ("2020-01-31", 1, 10), ("2020-02-29", 1, 10), ("2020-03-31", 1, 10), ("2020-04-30", 1, 10)]
    assert invoiced(spark, [("2020-02-29", 3)], "2024-03-01") == [
        ("2020-02-29", 3, 200), ("2021-02-28", 3, 200), ("2022-02-28", 3, 200), ("2023-02-28", 3, 200), ("2024-02-29", 3, 200)]


def test_leaving_basic_between_payment_days_is_credited(spark):
    assert invoiced(spark, [("2020-01-01", 1), ("2020-01-11", 2), ("2020-02-12", 4)]) == [
        ("2020-01-01", 1, 10), ("2020-01-11", 2, 10), ("2020-02-11", 2, 20)]
    assert invoiced(spark, [("2020-01-01", 1), ("2020-02-01", 3)]) == [("2020-01-01", 1, 10), ("2020-02-01", 3, 200)]


def test_move_to_annual_waits_and_may_lapse(spark):
    start = [("2020-01-10", 2), ("2020-01-20", 3)]
    assert invoiced(spark, start, "2020-03-01") == [("2020-01-10", 2, 20), ("2020-02-10", 3, 200)]
    # On a payment day it holds at once.
    assert invoiced(spark, [start[0], ("2020-02-10", 3)]) == [("2020-01-10", 2, 20), ("2020-02-10", 3, 200)]
    # Any row up to the payment day lets it lapse, also one that repeats the plan in force.
    assert invoiced(spark, [*start, ("2020-02-10", 2)], "2020-03-10") == [
        ("2020-01-10", 2, 20), ("2020-02-10", 2, 20), ("2020-03-10", 2, 20)]
    assert invoiced(spark, [*start, ("2020-02-01", 4)], "2020-03-10") == [("2020-01-10", 2, 20)]
    assert invoiced(spark, [*start, ("2020-02-11", 1)], "2020-03-10") == [("2020-01-10", 2, 20), ("2020-02-10", 3, 200), ("2020-02-11", 1, 10)]


@functools.cache
def later(day, months):
    """`day` so many months later, or the last day of a shorter month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def billed_day_by_day(rows, through):
    """(day, plan, amount) from a walk over every day of one customer's history."""
    prices = {p: price for p, _, price in PLANS}
    by_day = defaultdict(int)
    for day, plan in rows:
        by_day[day] = max(by_day[day], plan)
    out, plan, since, waits, credit = [], None, None, False, False
    day = min(by_day)
    while day <= through:
        pays = lambda: since is not None and any(later(since, k) == day for k in range(0, 60, 12 if plan == 3 else 1))
        new = by_day.get(day)
        if new is not None:
            waits = False
            if plan == 2 and new == 3:
                waits = True
            elif new != plan:
                credit = plan == 1 and new in (2, 3) and not pays()
                plan, since = new, day
        if waits and pays():
            plan, since, waits = 3, day, False
        if plan in (1, 2, 3) and pays():
            out.append((day, plan, prices[plan] - (prices[1] if credit else 0)))
            credit = False
        day += dt.timedelta(1)
    return out


def test_invoices_equal_a_walk_over_every_day(spark):
    t = Tables(spark, data_dir("odd"))
    subs = t.subscriptions.where("customer_id is not null and plan_id is not null and start_date is not null")
    histories = defaultdict(list)
    for r in subs.collect():
        histories[r.customer_id].append((r.start_date, r.plan_id))
    through = max(day for rows in histories.values() for day, _ in rows)
    plans = spark.createDataFrame(PLANS, "plan_id int, plan_name string, price int").selectExpr(
        "plan_id", "plan_name", "cast(price as decimal(9,2)) price")
    got = Counter((r.customer_id, r.payment_date, r.plan_id, int(r.amount)) for r in invoices.subscription_invoices(subs, plans).collect())
    assert got == Counter((c, *one) for c, rows in histories.items() for one in billed_day_by_day(rows, through))


def test_invoices_replace_those_of_an_earlier_run(spark, scratch):
    out = f"{scratch}/invoices"
    first = invoices.run_subscription_invoices(spark, data_dir("sf0.001"), out_dir=out).count()
    fewer = invoices.run_subscription_invoices(spark, data_dir("sf0.001"), D("2020-06-30"), out)
    assert 0 < fewer.count() < first and fewer.selectExpr("max(payment_date)").first()[0] <= D("2020-06-30")


# ---------------------------------------------------------------------------
# Other reports


def test_tenure_with_repeats_same_day_changes_and_a_cut_off(spark):
    rows = [(1, 0, "2020-01-01"), (1, 1, "2020-01-08"), (1, 1, "2020-02-01"), (1, 2, "2020-02-07"), (2, 0, "2020-01-01"), (2, 1, "2020-01-01"),
            (3, 0, "2020-06-01")]
    subs = spark.createDataFrame([(c, p, D(d)) for c, p, d in rows], "customer_id long, plan_id int, start_date date")
    plans = spark.createDataFrame([p[:2] for p in PLANS], "plan_id int, plan_name string")
    got = {r.plan_id: tuple(r)[2:] for r in subscriptions.plan_tenure(subs, plans, D("2020-02-10")).collect()}
    assert got == {0: (2, 0, 3.5, 3.5), 1: (2, 1, 35.0, 35.0), 2: (1, 1, 3.0, 3.0)}


def test_last_balance_is_the_total_of_all_points(spark):
    out = loyalty.run_points_statement(spark, data_dir("sf0.01"))
    last = out.groupBy("customer_id").agg({"points_earned": "sum", "points_balance": "max"})
    assert last.where("`sum(points_earned)` <> `max(points_balance)`").count() == 0


def test_failing_delivery_rows_are_kept_as_they_came(spark, scratch):
    report = {r.check_name: r.rows_failed for r in audit.run_delivery_data_audit(spark, data_dir("odd"), f"{scratch}/audit").collect()}
    stored = spark.read.parquet(*[str(p) for p in Path(scratch, "audit").glob("delivery_failures-*")]).collect()
    assert Counter(r.check_name for r in stored) == Counter({k: v for k, v in report.items() if v})
    raw = {(r.order_id, r.distance) for r in spark.read.parquet(table_path(data_dir("odd"), "runner_orders")).collect()}
    unreadable = [json.loads(r.row) for r in stored if r.check_name == "courier_row_unreadable"]
    assert unreadable and all((r["order_id"], r.get("distance")) in raw for r in unreadable)


def test_recommendations_beat_popularity_where_tastes_differ(spark):
    # Made-up customers of two tastes who buy most of eight products; one purchase of each is hidden.
    rng = np.random.default_rng(4)
    liked = np.where(np.arange(600)[:, None] % 2 == np.arange(16) // 8, 0.7, 0.08 + 0.01 * (np.arange(16) % 8))
    bought = rng.random(liked.shape) < liked
    hidden = {int(c): int(rng.choice(np.flatnonzero(bought[c]))) for c in range(600) if bought[c].sum() > 1}
    rows = [(str(c), p) for c, p in zip(*map(lambda x: x.tolist(), np.nonzero(bought)), strict=True) if hidden.get(c) != p]
    sales = spark.createDataFrame(rows * 2, "customer_id string, product_id long")
    menu = spark.createDataFrame([(p, f"dish {p}", 5) for p in range(16)], "product_id long, product_name string, price int")
    out = menu_analysis.menu_recommendations(sales, menu).collect()
    assert not {(r.customer_id, r.product_id) for r in out} & set(rows)
    assert len(out) == 16 * len({c for c, _ in rows}) - len(set(rows))
    places = {(r.customer_id, r.product_id): r.place for r in out}
    popular = Counter(p for _, p in rows)
    ours, theirs = [], []
    for c, p in hidden.items():
        rest = [q for q in range(16) if (str(c), q) in places]
        ours.append(1 / places[str(c), p])
        theirs.append(1 / (1 + sum(popular[q] > popular[p] for q in rest)))
    assert np.mean(ours) > 1.3 * np.mean(theirs)
    assert menu_analysis.menu_recommendations(sales.limit(0), menu).count() == 0
