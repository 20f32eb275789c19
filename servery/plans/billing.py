"""Billing ledger: one payment row per monthly or annual charge of a billing year.

Rules, in the order they apply:

1. Repeated plan rows count once; keep rows starting in the year.
2. Order each customer's rows by start date, then plan id. Trial, annual and
   churn rows end on their start; monthly plans end the day before the next
   row when its plan differs, otherwise on 31 December.
3. A period yields its start date and then each previous payment date plus
   one calendar month (31 Jan, 29 Feb, 29 Mar) through its end; none when
   the end precedes the start.
4. Trial and churn rows are dropped.
5. Per customer by payment date (ties by plan id): an upgrade to pro monthly
   or pro annual less than 30 days after a payment on another plan is
   charged the difference of the two list prices; anything else is charged
   the list price.
6. payment_order ranks a customer's payments by date.

Scale notes. Both windows partition by customer id, so the whole ledger is
one shuffle plus two sorts; the monthly expansion happens inside each row
with a bounded array (at most one element per month of the period). The
stored ledger is partitioned by year and rebuilt one year at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servery.operators.recurring import expand_recurring
from servery.plans.subscriptions import (
    BASIC,
    CHURN,
    EXAMPLE_CUSTOMERS,
    PRO_ANNUAL,
    PRO_MONTHLY,
    TRIAL,
    history,
    year_range,
)
from servery.sources.sinks import is_stored, output_root, read_or_empty, source_key, write_table
from servery.sources.tables import Tables

LEDGER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("plan_id", T.IntegerType()),
    T.StructField("plan_name", T.StringType()),
    T.StructField("payment_date", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("payment_order", T.IntegerType()),
])
# Customers shown in the worked example of the ledger.
EXAMPLE_LEDGER_CUSTOMERS = tuple(c for c in EXAMPLE_CUSTOMERS if c != 1011)
CREDIT_WINDOW_DAYS = 30


def payment_schedule(subs: DataFrame, plans: DataFrame, year: int = 2020) -> DataFrame:
    """The ledger of `year` (see the module docstring for the rules)."""
    h = history(subs.where(year_range(year))).join(plans, "plan_id")
    year_end = F.lit(dt.date(year, 12, 31))
    monthly = F.col("plan_id").isin(BASIC, PRO_MONTHLY)
    end = (
        F.when(~monthly, F.col("start_date"))
        .when(F.col("next_plan_id").isNotNull() & (F.col("next_plan_id") != F.col("plan_id")),
              F.date_sub("next_start_date", 1))
        .otherwise(year_end)
    )
    payments = (
        expand_recurring(h.withColumn("_end", end), "start_date", "_end", "payment_date")
        .select("customer_id", "plan_id", "plan_name", "price", "payment_date")
        .where(~F.col("plan_id").isin(TRIAL, CHURN))
    )
    w = Window.partitionBy("customer_id").orderBy("payment_date", "plan_id")
    prev = payments.withColumns({
        "_prev_plan": F.lag("plan_id").over(w),
        "_prev_date": F.lag("payment_date").over(w),
        "_prev_price": F.lag("price").over(w),
    })
    credited = (
        F.col("plan_id").isin(PRO_MONTHLY, PRO_ANNUAL)
        & (F.col("_prev_plan") != F.col("plan_id"))
        & (F.datediff("payment_date", "_prev_date") < CREDIT_WINDOW_DAYS)
    )
    amount = F.when(credited, F.col("price") - F.col("_prev_price")).otherwise(F.col("price"))
    rank_w = Window.partitionBy("customer_id").orderBy("payment_date")
    return prev.select(
        "customer_id", "plan_id", "plan_name", "payment_date",
        amount.cast("decimal(18,2)").alias("amount"),
        F.rank().over(rank_w).alias("payment_order"),
    )


def ledger_path(out_dir: str, year: int) -> str:
    return f"{out_dir}/payments/year={year}"


def build_payment_ledger(subs: DataFrame, plans: DataFrame, out_dir: str, year: int = 2020) -> DataFrame:
    """Store the ledger of `year` in its own folder under `out_dir/payments`.

    The year's stored rows are replaced as a whole, also by no rows; other
    years stay. Returns the stored rows of the year.
    """
    write_table(payment_schedule(subs, plans, year), ledger_path(out_dir, year))
    return read_ledger(subs.sparkSession, out_dir, year)


def read_ledger(spark: SparkSession, out_dir: str, year: int) -> DataFrame:
    """Stored ledger rows of one year; none if the year was never stored."""
    return read_or_empty(spark, ledger_path(out_dir, year), LEDGER_SCHEMA)


def customer_payments(ledger: DataFrame, customer_ids=EXAMPLE_LEDGER_CUSTOMERS) -> DataFrame:
    return ledger.where(F.col("customer_id").isin(list(customer_ids)))


def monthly_recurring_revenue(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(F.trunc("payment_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("customer_id").alias("paying_customers"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def run_payment_schedule(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    """The ledger of `year` computed from the given tables, without storing it."""
    t = Tables(spark, tables_dir)
    return payment_schedule(t.subscriptions, t.plans, year)


def ledger_root(spark: SparkSession, tables_dir: str, out_dir: str | None) -> str:
    """Where ledgers are stored: `out_dir`, or a folder of the warehouse for each input folder."""
    return out_dir or f"{output_root(spark)}/ledger-{source_key(tables_dir)}"


def run_build_payment_ledger(spark: SparkSession, tables_dir: str, year: int = 2020,
                             out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return build_payment_ledger(t.subscriptions, t.plans, ledger_root(spark, tables_dir, out_dir), year)


def run_customer_payments(spark: SparkSession, tables_dir: str, customer_ids=EXAMPLE_LEDGER_CUSTOMERS,
                          year: int = 2020, out_dir: str | None = None) -> DataFrame:
    """The chosen customers' rows of the stored ledger; a year not stored yet is built first."""
    out = ledger_root(spark, tables_dir, out_dir)
    if not is_stored(spark, ledger_path(out, year)):
        run_build_payment_ledger(spark, tables_dir, year, out)
    return customer_payments(read_ledger(spark, out, year), customer_ids)


def run_monthly_recurring_revenue(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monthly_recurring_revenue(payment_schedule(t.subscriptions, t.plans, year))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). generate_series with a one-month step adds a month
# to the previous value, which is the drifting schedule the rules ask for.

BUILD_PAYMENT_LEDGER_SQL = """
WITH r AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions
           WHERE start_date >= DATE '2020-01-01' AND start_date < DATE '2021-01-01'),
n AS (SELECT r.*, p.plan_name, p.price,
             lead(r.plan_id) OVER w AS next_plan, lead(r.start_date) OVER w AS next_start
      FROM r JOIN plans p ON r.plan_id = p.plan_id
      WINDOW w AS (PARTITION BY r.customer_id ORDER BY r.start_date, r.plan_id)),
e AS (SELECT *, CASE WHEN plan_id NOT IN (1, 2) THEN start_date
                     WHEN next_plan IS NOT NULL AND next_plan <> plan_id THEN next_start - 1
                     ELSE DATE '2020-12-31' END AS end_date FROM n),
s AS (SELECT customer_id, plan_id, plan_name, price,
             CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP),
                                         INTERVAL 1 MONTH)) AS DATE) AS payment_date
      FROM e WHERE end_date >= start_date AND plan_id NOT IN (0, 4)),
l AS (SELECT *, lag(plan_id) OVER w AS pp, lag(payment_date) OVER w AS pd, lag(price) OVER w AS pr
      FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY payment_date, plan_id))
SELECT customer_id, plan_id, plan_name, payment_date,
       CAST(CASE WHEN plan_id IN (2, 3) AND pp <> plan_id AND payment_date - pd < 30 THEN price - pr
                 ELSE price END AS DECIMAL(18,2)) AS amount,
       CAST(rank() OVER (PARTITION BY customer_id ORDER BY payment_date) AS INTEGER) AS payment_order
FROM l
"""

CUSTOMER_PAYMENTS_SQL = f"SELECT * FROM ({BUILD_PAYMENT_LEDGER_SQL}) WHERE customer_id IN {EXAMPLE_LEDGER_CUSTOMERS}"

MONTHLY_RECURRING_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS payments,
       count(DISTINCT customer_id) AS paying_customers, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM ({BUILD_PAYMENT_LEDGER_SQL}) GROUP BY 1
"""
