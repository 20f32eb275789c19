"""Video subscriptions: plan histories, churn, upgrades, snapshots and cohorts.

`subscriptions` holds one row per plan change; a plan is in force until the
customer's next row. Rows arrive in no order, exact repeats occur and count
once, and same-day changes are ordered by plan id.

Scale notes. Histories are processed per customer with windows partitioned
by customer id; a history is at most a few hundred rows, so a task never
holds more than one customer's rows at a time. Repeated rows are removed
inside the same window that computes previous and next rows (adjacent equal
rows under the ordering), so de-duplication and transitions share one
shuffle. Totals and shares are grouped aggregates with partial aggregation;
a population size is a one-row aggregate broadcast to its counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servery.functions.numeric import ratio_half_up
from servery.operators.history import state_as_of, time_to_event, transitions
from servery.operators.shares import histogram, share_of_total
from servery.plans.sqltext import half_up_ratio
from servery.sources.tables import Tables

TRIAL, BASIC, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4
# Customer ids used by the worked examples of the customer journey.
EXAMPLE_CUSTOMERS = (1001, 1002, 1011, 1013, 1015, 1016, 1018, 1019)


def history_window():
    """Each customer's rows ordered by start date, then plan id."""
    return Window.partitionBy("customer_id").orderBy("start_date", "plan_id")


def history(subs: DataFrame) -> DataFrame:
    """Distinct plan rows with the previous and next row of the same customer.

    Adds prev_plan_id, prev_start_date, next_plan_id and next_start_date,
    ordering each customer's rows by start date, then plan id.
    """
    w = history_window()
    marked = subs.select("customer_id", "plan_id", "start_date").withColumns({
        "_pd": F.lag("start_date").over(w),
        "_pp": F.lag("plan_id").over(w),
    })
    distinct = marked.where(
        F.col("_pd").isNull() | (F.col("_pd") != F.col("start_date")) | (F.col("_pp") != F.col("plan_id"))
    ).drop("_pd", "_pp")
    # Same partitioning and order as the window above, so no second shuffle.
    return transitions(distinct, "customer_id", "start_date", "plan_id", tie_break=["plan_id"])


def distinct_rows(subs: DataFrame) -> DataFrame:
    return subs.select("customer_id", "plan_id", "start_date").distinct()


def customer_count(subs: DataFrame, alias: str = "customers") -> DataFrame:
    """One row: the number of distinct customers."""
    return subs.select("customer_id").distinct().agg(F.count(F.lit(1)).alias(alias))


def plan_spells(subs: DataFrame, cut_off: dt.date | None = None) -> DataFrame:
    """(customer_id, plan_id, start_date, end_date, open): unbroken stays on a plan up to `cut_off`.

    Rows that repeat the plan in force continue its spell. A customer's last
    spell is open and ends on `cut_off` (default: the latest start date).
    """
    last = subs.agg((F.lit(cut_off) if cut_off else F.max("start_date")).alias("cut_off"))
    known = subs.join(F.broadcast(last), F.col("start_date") <= F.col("cut_off"))
    w = history_window()
    begins = known.withColumn("_before", F.lag("plan_id").over(w)).where("_before is null or _before <> plan_id")
    ended = begins.withColumn("end_date", F.lead("start_date").over(w))
    return ended.select("customer_id", "plan_id", "start_date", F.coalesce("end_date", "cut_off").alias("end_date"),
                        F.col("end_date").isNull().alias("open"))


def plan_tenure(subs: DataFrame, plans: DataFrame, cut_off: dt.date | None = None) -> DataFrame:
    """Per plan, its spells, how many are open, and their mean and exact median days.

    The median is taken over counts per number of days, which stay few however
    many spells a plan has.
    """
    days = F.datediff("end_date", "start_date")
    return plan_spells(subs, cut_off).groupBy("plan_id").agg(
        F.count("*").alias("spells"), F.count_if("open").alias("open_spells"),
        F.avg(days).alias("average_days"), F.median(days).alias("median_days"),
    ).join(F.broadcast(plans), "plan_id").select("plan_id", "plan_name", "spells", "open_spells", "average_days", "median_days")


def year_range(year: int):
    """Half-open date range of a year, written so Parquet can skip row groups."""
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    return (F.col("start_date") >= F.lit(start)) & (F.col("start_date") < F.lit(end))


def customer_journey(subs: DataFrame, plans: DataFrame, customer_ids=EXAMPLE_CUSTOMERS) -> DataFrame:
    chosen = subs.where(F.col("customer_id").isin(list(customer_ids)))
    days = F.datediff("start_date", "prev_start_date")
    return history(chosen).join(plans, "plan_id").select(
        "customer_id", "plan_name", "start_date",
        days.alias("days_difference"),
        F.round(days * F.lit(0.0329).cast("decimal(5,4)"), 0).cast("int").alias("months_difference"),
    )


def total_customers(subs: DataFrame) -> DataFrame:
    return customer_count(subs, "total_customers")


def trials_by_month(subs: DataFrame, by: str = "month_number") -> DataFrame:
    """Trial starts per month number, years merged (`by="month_number"`), or per
    calendar month, as the month's first day (`by="month_start"`)."""
    if by not in ("month_number", "month_start"):
        raise ValueError("by must be 'month_number' or 'month_start'")
    trials = distinct_rows(subs.where(F.col("plan_id") == TRIAL))
    month = F.month("start_date") if by == "month_number" else F.trunc("start_date", "month")
    return trials.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("customer_count"))


def plan_events_after(subs: DataFrame, plans: DataFrame, year: int = 2020) -> DataFrame:
    later = distinct_rows(subs.where(F.col("start_date") >= F.lit(dt.date(year + 1, 1, 1))))
    return later.join(plans, "plan_id").groupBy("plan_name").agg(F.count(F.lit(1)).alias("events"))


def churn_rate(subs: DataFrame, distinct_customers: bool = False) -> DataFrame:
    """Churn events (or, with `distinct_customers=True`, customers who ever
    churned) and their share of all customers, 1 dp."""
    churned = F.count_if(F.col("plan_id") == CHURN)
    per_customer = distinct_rows(subs).groupBy("customer_id").agg(
        (F.least(churned, F.lit(1)) if distinct_customers else churned).alias("_churns")
    )
    totals = per_customer.agg(
        F.sum("_churns").cast("bigint").alias("customers_churned"), F.count(F.lit(1)).alias("_n")
    )
    return totals.select(
        "customers_churned", ratio_half_up(F.col("customers_churned") * 100, F.col("_n"), 1).alias("percent_of_total")
    )


def post_trial_churn(subs: DataFrame) -> DataFrame:
    h = history(subs)
    per_customer = h.groupBy("customer_id").agg(
        F.count_if((F.col("plan_id") == TRIAL) & (F.col("next_plan_id") == CHURN)).alias("_n")
    )
    totals = per_customer.agg(
        F.sum("_n").cast("bigint").alias("count_churned_post_trial"), F.count(F.lit(1)).alias("_total")
    )
    return totals.select(
        "count_churned_post_trial",
        ratio_half_up(F.col("count_churned_post_trial") * 100, F.col("_total"), 0).alias("percent_of_total"),
    )


def post_trial_plans(subs: DataFrame, plans: DataFrame) -> DataFrame:
    moves = history(subs).where((F.col("plan_id") == TRIAL) & F.col("next_plan_id").isNotNull())
    counts = (
        moves.groupBy(F.col("next_plan_id").alias("plan_id"))
        .agg(F.count(F.lit(1)).alias("customers_post_trial"))
        .join(plans, "plan_id")
        .select("plan_name", "customers_post_trial")
    )
    return share_of_total(counts, "customers_post_trial", customer_count(subs), scale=2)


def plan_snapshot(subs: DataFrame, plans: DataFrame, as_of: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    rows = distinct_rows(subs.where(F.col("start_date") <= F.lit(as_of)))
    current = state_as_of(rows, "customer_id", "start_date", as_of)
    counts = current.join(plans, "plan_id").groupBy("plan_name").agg(F.count(F.lit(1)).alias("customer_count"))
    return share_of_total(counts, "customer_count", customer_count(rows), scale=2)


def annual_upgrades(subs: DataFrame, plans: DataFrame, year: int = 2020,
                    distinct_customers: bool = False) -> DataFrame:
    """Annual plan starts in `year`: events, or distinct customers with `distinct_customers=True`."""
    rows = distinct_rows(subs.where((F.col("plan_id") == PRO_ANNUAL) & year_range(year)))
    count = F.count_distinct("customer_id") if distinct_customers else F.count(F.lit(1))
    return rows.join(plans, "plan_id").groupBy("plan_name").agg(count.alias("customer_count"))


def days_to_annual(subs: DataFrame) -> DataFrame:
    d = time_to_event(subs, "customer_id", "start_date", PRO_ANNUAL, "plan_id", "days")
    return d.agg(ratio_half_up(F.sum("days"), F.count("days"), 0).cast("bigint").alias("average_days"))


def days_to_annual_buckets(subs: DataFrame, width: int = 30, buckets: int = 12, closed: str = "left") -> DataFrame:
    """Days to an annual start in `width`-day periods. By default day 30 falls in
    `31 - 60 days`; `closed="right"` puts each day in the period its label names."""
    d = time_to_event(subs, "customer_id", "start_date", PRO_ANNUAL, "plan_id", "days")
    return histogram(d, "days", width, buckets, "period", "customer_count", "average_days", closed)


def downgrades(subs: DataFrame, year: int = 2020) -> DataFrame:
    h = history(subs.where(year_range(year)))
    down = (F.col("plan_id") == PRO_MONTHLY) & (F.col("next_plan_id") == BASIC)
    return h.agg(F.sum(F.when(down, 1).otherwise(0)).cast("bigint").alias("customers_downgraded"))


def plan_transition_matrix(subs: DataFrame, plans: DataFrame) -> DataFrame:
    moves = history(subs).where(F.col("next_plan_id").isNotNull())
    counts = moves.groupBy("plan_id", "next_plan_id").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.avg(F.datediff("next_start_date", "start_date")).alias("average_days"),
    )
    src = plans.select("plan_id", F.col("plan_name").alias("from_plan"))
    dst = plans.select(F.col("plan_id").alias("next_plan_id"), F.col("plan_name").alias("to_plan"))
    return counts.join(src, "plan_id").join(dst, "next_plan_id").select(
        "from_plan", "to_plan", "moves", "distinct_customers", "average_days"
    )


def trial_cohort_retention(subs: DataFrame, months: int = 12) -> DataFrame:
    """Per trial-start month and m = 0..months: cohort size and customers on a paid plan at
    the end of the m-th month after the cohort month.

    A plan is in force at the ends of the months from its start to before the
    customer's next start, so each row is expanded to those months alone.
    """
    month = lambda day: F.year(day) * 12 + F.month(day)
    customer = Window.partitionBy("customer_id")
    rows = subs.select(
        "plan_id", "start_date",
        F.lead("start_date").over(customer.orderBy("start_date", "plan_id")).alias("_next"),
        F.trunc(F.min(F.when(F.col("plan_id") == TRIAL, F.col("start_date"))).over(customer), "month").alias("cohort_month"),
    )
    since = month(F.col("start_date")) - month(F.col("cohort_month"))
    until = F.coalesce(month(F.col("_next")) - month(F.col("cohort_month")) - 1, F.lit(months))
    covered = rows.withColumns({"_from": F.greatest(since, F.lit(0)), "_to": F.least(until, F.lit(months))}).where(
        F.col("cohort_month").isNotNull() & (F.col("_from") <= F.col("_to")))
    return covered.select("cohort_month", "plan_id", F.explode(F.sequence("_from", "_to")).alias("months_since")).groupBy(
        "cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count_if(F.col("plan_id").isin(BASIC, PRO_MONTHLY, PRO_ANNUAL)).alias("paying"),
    )


def transition_probabilities(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """(plan_id, next_plan_id, p): share of moves out of each plan going to each plan.

    A plan that nobody leaves keeps its customers (p = 1 to itself). The
    result has at most one row per pair of plans.
    """
    moves = history(subs).where(F.col("next_plan_id").isNotNull()).groupBy("plan_id", "next_plan_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("plan_id")
    probs = moves.select("plan_id", "next_plan_id", (F.col("_n") / F.sum("_n").over(w)).alias("p"))
    stays = plans.select("plan_id").join(moves.select("plan_id").distinct(), "plan_id", "left_anti").select(
        "plan_id", F.col("plan_id").alias("next_plan_id"), F.lit(1.0).alias("p")
    )
    return probs.unionByName(stays)


def plan_mix_projection(subs: DataFrame, plans: DataFrame, steps: int = 12, start_plan: int = TRIAL) -> DataFrame:
    """Share of customers on each plan after 1..steps plan changes, starting from `start_plan`.

    A Markov chain over the observed transition probabilities. Counting the
    transitions is the only work that grows with the data; the chain itself
    has one state per plan, so the transition matrix is folded into a single
    row (a map of maps) and all steps are computed inside that row with
    higher-order functions, as one small job.
    """
    probs = transition_probabilities(subs, plans)
    rows = probs.groupBy("plan_id").agg(
        F.map_from_entries(F.collect_list(F.struct("next_plan_id", "p"))).alias("row")
    )
    chain = plans.select("plan_id").join(rows, "plan_id", "left").agg(
        F.array_sort(F.collect_list("plan_id")).alias("ids"),
        F.map_from_entries(F.collect_list(F.struct("plan_id", "row"))).alias("m"),
    )
    ids, m = F.col("ids"), F.col("m")
    n = F.size(ids)

    def p(i, j):
        return F.coalesce(F.try_element_at(F.try_element_at(m, ids[i]), j), F.lit(0.0))

    def step(v):
        return F.transform(ids, lambda j: F.aggregate(
            F.sequence(F.lit(0), n - 1), F.lit(0.0), lambda acc, i: acc + v[i] * p(i, j)
        ))

    start = F.transform(ids, lambda i: F.when(i == start_plan, 1.0).otherwise(0.0))
    path = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)), F.array(start),
        lambda acc, _k: F.concat(acc, F.array(step(F.element_at(acc, -1)))),
    )
    per_step = chain.select(ids, F.posexplode(F.slice(path, 2, steps)).alias("k", "v"))
    return per_step.select(
        (F.col("k") + 1).cast("int").alias("step"),
        F.posexplode("v").alias("i", "share"),
        "ids",
    ).select("step", F.col("ids")[F.col("i")].alias("plan_id"), "share")


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def run_customer_journey(spark: SparkSession, tables_dir: str, customer_ids=EXAMPLE_CUSTOMERS) -> DataFrame:
    t = Tables(spark, tables_dir)
    return customer_journey(t.subscriptions, t.plans, customer_ids)


def run_total_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_customers(Tables(spark, tables_dir).subscriptions)


def run_trials_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trials_by_month(Tables(spark, tables_dir).subscriptions)


def run_plan_events_after(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan_events_after(t.subscriptions, t.plans, year)


def run_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_rate(Tables(spark, tables_dir).subscriptions)


def run_post_trial_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_trial_churn(Tables(spark, tables_dir).subscriptions)


def run_post_trial_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return post_trial_plans(t.subscriptions, t.plans)


def run_plan_snapshot(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan_snapshot(t.subscriptions, t.plans, as_of)


def run_annual_upgrades(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    t = Tables(spark, tables_dir)
    return annual_upgrades(t.subscriptions, t.plans, year)


def run_days_to_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return days_to_annual(Tables(spark, tables_dir).subscriptions)


def run_days_to_annual_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return days_to_annual_buckets(Tables(spark, tables_dir).subscriptions)


def run_downgrades(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    return downgrades(Tables(spark, tables_dir).subscriptions, year)


def run_plan_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan_transition_matrix(t.subscriptions, t.plans)


def run_trial_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trial_cohort_retention(Tables(spark, tables_dir).subscriptions)


def run_plan_mix_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan_mix_projection(t.subscriptions, t.plans)


def run_plan_tenure(spark: SparkSession, tables_dir: str, cut_off: dt.date | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan_tenure(t.subscriptions, t.plans, cut_off)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_DISTINCT = "(SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions)"
_NEXT = f"""(SELECT *, lead(plan_id) OVER w AS next_plan_id, lead(start_date) OVER w AS next_start_date,
                 lag(start_date) OVER w AS prev_start_date
          FROM {_DISTINCT} WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id))"""
_CUSTOMERS = "(SELECT count(DISTINCT customer_id) FROM subscriptions)"


def _pct(num: str, den: str, scale: int) -> str:
    return half_up_ratio(f"({num}) * 100", den, scale)


CUSTOMER_JOURNEY_SQL = f"""
SELECT s.customer_id, p.plan_name, s.start_date,
       CAST(s.start_date - s.prev_start_date AS INTEGER) AS days_difference,
       CAST(round((s.start_date - s.prev_start_date) * 0.0329) AS INTEGER) AS months_difference
FROM {_NEXT} s JOIN plans p ON s.plan_id = p.plan_id
WHERE s.customer_id IN {EXAMPLE_CUSTOMERS}
"""

TOTAL_CUSTOMERS_SQL = "SELECT count(DISTINCT customer_id) AS total_customers FROM subscriptions"

TRIALS_BY_MONTH_SQL = f"""
SELECT CAST(month(start_date) AS INTEGER) AS month, count(*) AS customer_count
FROM {_DISTINCT} WHERE plan_id = 0 GROUP BY 1
"""

PLAN_EVENTS_AFTER_SQL = f"""
SELECT p.plan_name, count(*) AS events FROM {_DISTINCT} s JOIN plans p ON s.plan_id = p.plan_id
WHERE year(s.start_date) > 2020 GROUP BY p.plan_name
"""

CHURN_RATE_SQL = f"""
SELECT count(*) FILTER (WHERE plan_id = 4) AS customers_churned,
       {_pct("count(*) FILTER (WHERE plan_id = 4)", "count(DISTINCT customer_id)", 1)} AS percent_of_total
FROM {_DISTINCT}
"""

POST_TRIAL_CHURN_SQL = f"""
SELECT count(*) FILTER (WHERE plan_id = 0 AND next_plan_id = 4) AS count_churned_post_trial,
       {_pct("count(*) FILTER (WHERE plan_id = 0 AND next_plan_id = 4)", "count(DISTINCT customer_id)", 0)}
         AS percent_of_total
FROM {_NEXT}
"""

POST_TRIAL_PLANS_SQL = f"""
SELECT p.plan_name, count(*) AS customers_post_trial,
       {_pct("count(*)", _CUSTOMERS, 2)} AS percent_of_total
FROM {_NEXT} s JOIN plans p ON s.next_plan_id = p.plan_id
WHERE s.plan_id = 0 GROUP BY p.plan_name
"""

PLAN_SNAPSHOT_SQL = f"""
WITH r AS (SELECT * FROM {_DISTINCT} WHERE start_date <= DATE '2020-12-31'),
k AS (SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY start_date DESC) AS rk FROM r)
SELECT p.plan_name, count(*) AS customer_count,
       {_pct("count(*)", "(SELECT count(DISTINCT customer_id) FROM r)", 2)} AS percent_of_total
FROM k JOIN plans p ON k.plan_id = p.plan_id WHERE rk = 1 GROUP BY p.plan_name
"""

ANNUAL_UPGRADES_SQL = f"""
SELECT p.plan_name, count(*) AS customer_count FROM {_DISTINCT} s JOIN plans p ON s.plan_id = p.plan_id
WHERE s.plan_id = 3 AND year(s.start_date) = 2020 GROUP BY p.plan_name
"""

_DAYS = """(SELECT a.customer_id, a.start_date - f.first AS days
   FROM (SELECT DISTINCT customer_id, start_date FROM subscriptions WHERE plan_id = 3) a
   JOIN (SELECT customer_id, min(start_date) AS first FROM subscriptions GROUP BY customer_id) f
   USING (customer_id))"""

DAYS_TO_ANNUAL_SQL = f"""
SELECT CAST({half_up_ratio("sum(days)", "count(days)", 0)} AS BIGINT) AS average_days FROM {_DAYS}
"""

DAYS_TO_ANNUAL_BUCKETS_SQL = f"""
WITH b AS (SELECT days, least(days // 30 + 1, 13) AS bucket FROM {_DAYS})
SELECT CASE WHEN bucket = 1 THEN '0 - 30 days'
            ELSE CAST((bucket - 1) * 30 + 1 AS VARCHAR) || ' - ' || CAST(bucket * 30 AS VARCHAR) || ' days' END
         AS period,
       count(*) AS customer_count,
       CAST({half_up_ratio("sum(days)", "count(days)", 0)} AS BIGINT) AS average_days
FROM b GROUP BY bucket
"""

DOWNGRADES_SQL = """
WITH r AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions WHERE year(start_date) = 2020),
n AS (SELECT *, lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan_id FROM r)
SELECT CAST(sum(CASE WHEN plan_id = 2 AND next_plan_id = 1 THEN 1 ELSE 0 END) AS BIGINT) AS customers_downgraded
FROM n
"""

PLAN_TRANSITION_MATRIX_SQL = f"""
SELECT a.plan_name AS from_plan, b.plan_name AS to_plan, count(*) AS moves,
       count(DISTINCT s.customer_id) AS distinct_customers,
       avg(s.next_start_date - s.start_date) AS average_days
FROM {_NEXT} s JOIN plans a ON s.plan_id = a.plan_id JOIN plans b ON s.next_plan_id = b.plan_id
GROUP BY a.plan_name, b.plan_name
"""

TRIAL_COHORT_RETENTION_SQL = f"""
WITH r AS {_DISTINCT},
c AS (SELECT customer_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS cohort_month
      FROM r WHERE plan_id = 0 GROUP BY customer_id),
m AS (SELECT c.*, CAST(g.m AS INTEGER) AS months_since,
             last_day(c.cohort_month + to_months(CAST(g.m AS INTEGER))) AS at
      FROM c, range(0, 13) g(m)),
f AS (SELECT m.customer_id, m.cohort_month, m.months_since,
             arg_max(r.plan_id, (r.start_date, r.plan_id)) AS plan_id
      FROM m JOIN r ON m.customer_id = r.customer_id AND r.start_date <= m.at
      GROUP BY ALL)
SELECT cohort_month, months_since, count(*) AS cohort_size,
       count(*) FILTER (WHERE plan_id IN (1, 2, 3)) AS paying
FROM f GROUP BY cohort_month, months_since
"""


def _projection_sql(steps: int = 12) -> str:
    parts = [
        f"""n AS (SELECT plan_id, next_plan_id, count(*) AS k FROM {_NEXT} WHERE next_plan_id IS NOT NULL GROUP BY ALL)""",
        """p AS (SELECT plan_id, next_plan_id, k / sum(k) OVER (PARTITION BY plan_id) AS prob FROM n
                UNION ALL
                SELECT plan_id, plan_id, 1.0 FROM plans WHERE plan_id NOT IN (SELECT plan_id FROM n))""",
        "s0 AS (SELECT plan_id, CASE WHEN plan_id = 0 THEN 1.0 ELSE 0.0 END AS share FROM plans)",
    ]
    for k in range(1, steps + 1):
        parts.append(
            f"""s{k} AS (SELECT pl.plan_id, coalesce(m.share, 0.0) AS share FROM plans pl LEFT JOIN
                (SELECT p.next_plan_id AS plan_id, sum(s.share * p.prob) AS share
                 FROM s{k - 1} s JOIN p ON s.plan_id = p.plan_id GROUP BY p.next_plan_id) m
                ON pl.plan_id = m.plan_id)"""
        )
    union = " UNION ALL ".join(
        f"SELECT {k} AS step, plan_id, CAST(share AS DOUBLE) AS share FROM s{k}" for k in range(1, steps + 1)
    )
    return "WITH " + ",\n".join(parts) + "\n" + union


PLAN_MIX_PROJECTION_SQL = _projection_sql()

PLAN_TENURE_SQL = """
WITH r AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
b AS (SELECT * FROM (SELECT *, lag(plan_id) OVER w AS before FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id))
      WHERE before IS DISTINCT FROM plan_id),
s AS (SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_start FROM b),
d AS (SELECT plan_id, next_start IS NULL AS is_open,
             coalesce(next_start, (SELECT max(start_date) FROM subscriptions)) - start_date AS days FROM s)
SELECT d.plan_id, p.plan_name, count(*) AS spells, count(*) FILTER (WHERE is_open) AS open_spells,
       avg(days) AS average_days, median(days) AS median_days
FROM d JOIN plans p ON d.plan_id = p.plan_id GROUP BY 1, 2
"""
