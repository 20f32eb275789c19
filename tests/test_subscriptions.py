import datetime as dt
from decimal import Decimal

import pytest

from servery.plans import billing as P
from servery.plans import subscriptions as S
from servery.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, data_dir

CASES = [
    ("customer_journey", S.run_customer_journey, S.CUSTOMER_JOURNEY_SQL),
    ("total_customers", S.run_total_customers, S.TOTAL_CUSTOMERS_SQL),
    ("trials_by_month", S.run_trials_by_month, S.TRIALS_BY_MONTH_SQL),
    ("plan_events_after", S.run_plan_events_after, S.PLAN_EVENTS_AFTER_SQL),
    ("churn_rate", S.run_churn_rate, S.CHURN_RATE_SQL),
    ("post_trial_churn", S.run_post_trial_churn, S.POST_TRIAL_CHURN_SQL),
    ("post_trial_plans", S.run_post_trial_plans, S.POST_TRIAL_PLANS_SQL),
    ("plan_snapshot", S.run_plan_snapshot, S.PLAN_SNAPSHOT_SQL),
    ("annual_upgrades", S.run_annual_upgrades, S.ANNUAL_UPGRADES_SQL),
    ("days_to_annual", S.run_days_to_annual, S.DAYS_TO_ANNUAL_SQL),
    ("days_to_annual_buckets", S.run_days_to_annual_buckets, S.DAYS_TO_ANNUAL_BUCKETS_SQL),
    ("downgrades", S.run_downgrades, S.DOWNGRADES_SQL),
    ("plan_transition_matrix", S.run_plan_transition_matrix, S.PLAN_TRANSITION_MATRIX_SQL),
    ("trial_cohort_retention", S.run_trial_cohort_retention, S.TRIAL_COHORT_RETENTION_SQL),
    ("plan_mix_projection", S.run_plan_mix_projection, S.PLAN_MIX_PROJECTION_SQL),
    ("build_payment_ledger", P.run_build_payment_ledger, P.BUILD_PAYMENT_LEDGER_SQL),
    ("customer_payments", P.run_customer_payments, P.CUSTOMER_PAYMENTS_SQL),
    ("monthly_recurring_revenue", P.run_monthly_recurring_revenue, P.MONTHLY_RECURRING_REVENUE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, duck_odd, name, job, sql):
    assert_same_rows(job(spark, data_dir("odd")), duck_odd, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_at_sf001(spark, duck_sf001, name, job, sql):
    assert_same_rows(job(spark, data_dir("sf0.01")), duck_sf001, sql)


def test_journey_of_customers_in_the_tables(spark, duck_sf001):
    ids = (1001, 1002, 1011, 1013, 1015, 1016, 1018, 1019)
    sql = S.CUSTOMER_JOURNEY_SQL.replace(str(S.EXAMPLE_CUSTOMERS), str(ids))
    df = S.run_customer_journey(spark, data_dir("sf0.01"), ids)
    assert df.count() > 8
    assert_same_rows(df, duck_sf001, sql)


def d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def plans(spark):
    return spark.createDataFrame(
        [(0, "trial", Decimal("0.00")), (1, "basic monthly", Decimal("9.50")), (2, "pro monthly", Decimal("21.00")),
         (3, "pro annual", Decimal("205.00")), (4, "churn", None)], SCHEMAS["plans"])


LEDGER_CASES = [
    ("month-end drift", [(0, "2020-08-24"), (1, "2020-08-31")],
     [("2020-08-31", "9.50"), ("2020-09-30", "9.50"), ("2020-10-30", "9.50"), ("2020-11-30", "9.50"),
      ("2020-12-30", "9.50")]),
    ("mid-period upgrade", [(1, "2020-10-05"), (2, "2020-11-20")],
     [("2020-10-05", "9.50"), ("2020-11-05", "9.50"), ("2020-11-20", "11.50"), ("2020-12-20", "21.00")]),
    ("upgrade on the billing day", [(2, "2020-06-29"), (3, "2020-08-29")],
     [("2020-06-29", "21.00"), ("2020-07-29", "21.00"), ("2020-08-29", "205.00")]),
    ("exactly 30 days", [(1, "2020-04-10"), (3, "2020-05-10")], [("2020-04-10", "9.50"), ("2020-05-10", "205.00")]),
    ("a full february is credited", [(1, "2020-02-10"), (3, "2020-03-10")],
     [("2020-02-10", "9.50"), ("2020-03-10", "195.50")]),
    ("churn on the billing day", [(2, "2020-03-10"), (4, "2020-05-10")],
     [("2020-03-10", "21.00"), ("2020-04-10", "21.00")]),
    ("credit across a churn", [(1, "2020-12-01"), (4, "2020-12-05"), (2, "2020-12-20")],
     [("2020-12-01", "9.50"), ("2020-12-20", "11.50")]),
    ("negative amount", [(3, "2020-12-01"), (2, "2020-12-10")], [("2020-12-01", "205.00"), ("2020-12-10", "-184.00")]),
    ("same-day change", [(1, "2020-12-05"), (2, "2020-12-05")], [("2020-12-05", "21.00")]),
    ("earlier year", [(1, "2019-12-01")], []),
]


@pytest.mark.parametrize("name,rows,expected", LEDGER_CASES, ids=[c[0] for c in LEDGER_CASES])
def test_ledger_rules(spark, plans, name, rows, expected):
    subs = spark.createDataFrame([(7, p, d(s)) for p, s in rows], SCHEMAS["subscriptions"])
    got = sorted((r.payment_date.isoformat(), str(r.amount)) for r in P.payment_schedule(subs, plans).collect())
    assert got == expected


def test_repeated_plan_bills_twice_and_shares_rank(spark, plans):
    subs = spark.createDataFrame([(7, 1, d("2020-11-01")), (7, 1, d("2020-12-01")), (7, 1, d("2020-12-01"))],
                                 SCHEMAS["subscriptions"])
    got = sorted((r.payment_date.isoformat(), r.payment_order) for r in P.payment_schedule(subs, plans).collect())
    assert got == [("2020-11-01", 1), ("2020-12-01", 2), ("2020-12-01", 2)]


def test_rebuilding_a_year_keeps_other_years(spark, plans, scratch):
    out = f"{scratch}/ledger-years"
    subs = spark.createDataFrame([(7, 1, d("2020-12-01")), (7, 2, d("2021-03-01"))], SCHEMAS["subscriptions"])
    P.build_payment_ledger(subs, plans, out, 2020)
    P.build_payment_ledger(subs, plans, out, 2021)
    P.build_payment_ledger(subs, plans, out, 2020)
    assert P.read_ledger(spark, out, 2020).count() == 1
    assert P.read_ledger(spark, out, 2021).count() == 10


def test_a_year_without_payments_replaces_what_was_stored(spark, plans, scratch):
    out = f"{scratch}/ledger-empty"
    subs = spark.createDataFrame([(7, 1, d("2020-12-01"))], SCHEMAS["subscriptions"])
    assert P.read_ledger(spark, out, 2020).count() == 0
    assert P.build_payment_ledger(subs, plans, out, 2020).count() == 1
    assert P.build_payment_ledger(subs.limit(0), plans, out, 2020).count() == 0


def test_payments_of_a_year_without_any(spark):
    assert P.run_customer_payments(spark, data_dir("sf0.001"), year=1990).count() == 0


def test_bucket_edges(spark):
    rows = [(i, 0, d("2020-01-01")) for i in range(6)]
    for i, days in enumerate([0, 29, 30, 359, 360, 900]):
        rows.append((i, 3, d("2020-01-01") + dt.timedelta(days=days)))
    subs = spark.createDataFrame(rows, SCHEMAS["subscriptions"])
    got = sorted((r.period, r.customer_count) for r in S.days_to_annual_buckets(subs).collect())
    assert got == [("0 - 30 days", 2), ("31 - 60 days", 1), ("331 - 360 days", 1), ("361 - 390 days", 2)]


def test_trials_by_calendar_month_split_years(spark):
    subs = spark.createDataFrame([(1, 0, d("2020-03-05")), (2, 0, d("2021-03-09")), (2, 0, d("2021-03-09")),
                                  (3, 1, d("2020-03-01"))], SCHEMAS["subscriptions"])
    assert sorted(tuple(r) for r in S.trials_by_month(subs).collect()) == [(3, 2)]
    by_start = sorted((r.month.isoformat(), r.customer_count) for r in S.trials_by_month(subs, "month_start").collect())
    assert by_start == [("2020-03-01", 1), ("2021-03-01", 1)]


def test_events_or_distinct_customers(spark, plans):
    subs = spark.createDataFrame([(1, 0, d("2020-01-01")), (1, 4, d("2020-02-01")), (1, 1, d("2020-03-01")),
                                  (1, 4, d("2020-04-01")), (2, 0, d("2020-01-01")), (2, 3, d("2020-02-01")),
                                  (2, 3, d("2020-06-01"))], SCHEMAS["subscriptions"])
    assert S.churn_rate(subs).collect()[0].customers_churned == 2
    assert S.churn_rate(subs, distinct_customers=True).collect()[0].customers_churned == 1
    assert S.annual_upgrades(subs, plans).collect()[0].customer_count == 2
    assert S.annual_upgrades(subs, plans, distinct_customers=True).collect()[0].customer_count == 1
