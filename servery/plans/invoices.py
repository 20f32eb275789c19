"""Subscription invoices over a customer's whole plan history.

The business's rules: monthly plans are paid on the day they start and on that
day of every later month, the annual plan on that day of every later year. A
move from pro monthly to pro annual waits for the next payment day, and lapses
if the customer changes anything before. Any other change holds at once; who
leaves the basic plan for a pro plan between two payment days gets the basic
price off the first payment.

What a plan change does depends on all changes before it, so each customer's
history runs through a small state machine, inside one row. Only the highest
plan of a day counts, so a history has at most one entry per calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servery.plans.subscriptions import BASIC, PRO_ANNUAL, PRO_MONTHLY
from servery.sources.sinks import output_root, read_stored, source_key, write_table
from servery.sources.tables import Tables

CHANGES = "array<struct<plan:int,since:date>>"


def payment_day(start: Column, day: Column) -> Column:
    """The first monthly payment day on or after `day`, of a plan paid since `start`."""
    months = (F.year(day) - F.year(start)) * 12 + F.month(day) - F.month(start)
    same_month = F.add_months(start, months)
    return F.when(same_month >= day, same_month).otherwise(F.add_months(start, months + 1))


def plan_changes(rows: Column, through: Column) -> Column:
    """The plans in force, with the day each began, from a customer's sorted (start_date, plan_id) rows."""
    def state(changes: Column, annual_from: Column) -> Column:
        return F.struct(changes.cast(CHANGES).alias("changes"), annual_from.cast("date").alias("annual_from"))

    def begun(changes: Column, plan: Column, since: Column) -> Column:
        return F.concat(changes, F.array(F.struct(plan.cast("int").alias("plan"), since.cast("date").alias("since"))))

    def settled(before: Column, day: Column) -> Column:
        """The changes, with a waiting move to annual if it began before `day`."""
        begins = before["annual_from"] < day
        return F.when(begins, begun(before["changes"], F.lit(PRO_ANNUAL), before["annual_from"])).otherwise(before["changes"])

    def step(before: Column, row: Column) -> Column:
        changes, day, plan = settled(before, row["start_date"]), row["start_date"], row["plan_id"]
        now = F.try_element_at(changes, F.lit(-1))
        waits = (now["plan"] == PRO_MONTHLY) & (plan == PRO_ANNUAL)
        return (F.when(now["plan"] == plan, state(changes, F.lit(None)))
                .when(waits, state(changes, payment_day(now["since"], day)))
                .otherwise(state(begun(changes, plan, day), F.lit(None))))

    return F.aggregate(rows, state(F.array(), F.lit(None)), step, lambda last: settled(last, F.date_add(through, 1)))


def subscription_invoices(subs: DataFrame, plans: DataFrame, through: dt.date | None = None) -> DataFrame:
    """One row per payment up to `through` (default: the latest start date): customer_id, plan_id, plan_name, payment_date, amount."""
    last = subs.agg((F.lit(through) if through else F.max("start_date")).alias("through"))
    daily = (subs.groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id"))
             .join(F.broadcast(last), F.col("start_date") <= F.col("through")))
    rows = daily.groupBy("customer_id", "through").agg(F.array_sort(F.collect_list(F.struct("start_date", "plan_id"))).alias("rows"))
    changes = rows.select("customer_id", "through", plan_changes(F.col("rows"), F.col("through")).alias("changes"))
    spells = changes.select("customer_id", "through", F.posexplode("changes").alias("k", "now"), "changes").select(
        "customer_id", F.col("now.plan").alias("plan_id"), "now.since",
        F.least("through", F.date_sub(F.try_element_at("changes", F.col("k") + 2)["since"], 1)).alias("until"),
        F.when(F.col("k") > 0, F.try_element_at("changes", F.greatest("k", F.lit(1)))).alias("before"))

    every = F.when(F.col("plan_id") == PRO_ANNUAL, 12).otherwise(1)
    months = (F.year("until") - F.year("since")) * 12 + F.month("until") - F.month("since")
    paid = (spells.where(F.col("plan_id").isin(BASIC, PRO_MONTHLY, PRO_ANNUAL) & (F.col("until") >= F.col("since")))
            .withColumn("month", F.explode(F.sequence(F.lit(0), months, every)))
            .withColumn("payment_date", F.add_months("since", F.col("month"))).where("payment_date <= until"))
    midway = (F.col("before.plan") == BASIC) & (payment_day(F.col("before.since"), F.col("since")) != F.col("since"))
    credited = (F.col("month") == 0) & F.col("plan_id").isin(PRO_MONTHLY, PRO_ANNUAL) & midway
    basic = plans.where(F.col("plan_id") == BASIC).agg(F.max("price").alias("basic_price"))
    return (paid.join(F.broadcast(plans), "plan_id").join(F.broadcast(basic))
            .select("customer_id", "plan_id", "plan_name", "payment_date",
                    (F.col("price") - F.when(credited, F.col("basic_price")).otherwise(0)).cast("decimal(18,2)").alias("amount")))


def run_subscription_invoices(spark: SparkSession, tables_dir: str, through: dt.date | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Store the invoices of all customers, replacing those of an earlier run, and read them back."""
    t = Tables(spark, tables_dir)
    path = f"{out_dir or output_root(spark)}/invoices-{source_key(tables_dir)}"
    write_table(subscription_invoices(t.subscriptions, t.plans, through), path)
    return read_stored(spark, path)
