"""Restaurant loyalty scheme: spend, visits, favourite items, membership and points.

Inputs are `diner_sales` (one row per item bought, identical rows are
separate purchases), the fixed `menu` and `members` (one row per enrolment;
a customer may have enrolled more than once, and their join date is the
earliest one).

Scale notes. One house card holds about 5% of all sales, so nothing here
sorts a customer's sales in one task. Jobs that pick days per customer find
these days first, with a grouped min/max, and join them to the sales by
customer and day; only the sales of picked days are counted and named. The
member-purchase ranking ranks distinct (customer, day) pairs, which are few
per customer, then joins the rank to the sales. Other jobs count sales per
(customer, day, product), which map-side aggregation does before the
shuffle. The menu is a fixed table of a few dozen rows, so the sales-to-menu
join is a broadcast hash join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servery.functions.text import name_equals
from servery.operators.cleaning import with_row_id
from servery.operators.ranking import nearest_events, single_best, top_by_group_extreme
from servery.sources.sinks import checkpoint_root, read_stored, staging_root, write_table
from servery.sources.tables import Tables

BONUS_PRODUCT = "sushi"
BASE_RATE = 10
BONUS_RATE = 20


def menu_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales of products on the menu, with name and price. Other sales are dropped."""
    return sales.join(menu, "product_id").select(
        "customer_id", "order_date", "product_id", "product_name", "price"
    )


def menu_sale_counts(sales: DataFrame, menu: DataFrame, *also: str) -> DataFrame:
    """Menu sales counted per (customer, day, product), with name and price, as `n`.

    Columns of `sales` named in `also` are counted apart and kept.

    Map-side partial aggregation shrinks even the busiest card to at most
    one row per product and day before anything is shuffled.
    """
    counts = sales.groupBy("customer_id", "order_date", "product_id", *also).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(menu, "product_id")


def expand_counts(df: DataFrame, count_col: str = "n") -> DataFrame:
    """One row per unit of `count_col`: turns counted sales back into individual sales."""
    return df.withColumn("_unit", F.explode(F.array_repeat(F.lit(0), F.col(count_col).cast("int")))).drop(
        "_unit", count_col
    )


def member_join_dates(members: DataFrame) -> DataFrame:
    """One row per member: the earliest of their enrolment dates."""
    return members.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))


def points_rate(name_col: str = "product_name", bonus: str = BONUS_PRODUCT,
                base: int = BASE_RATE, bonus_rate: int = BONUS_RATE):
    return F.when(name_equals(F.col(name_col), bonus), F.lit(bonus_rate)).otherwise(F.lit(base))


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    return menu_sales(sales, menu).groupBy("customer_id").agg(
        F.sum("price").cast("bigint").alias("total_spent")
    )


def visit_days(sales: DataFrame) -> DataFrame:
    # Distinct (customer, day) first: partial aggregation collapses the hot
    # card's sales to at most one row per day before anything is shuffled.
    return (
        sales.select("customer_id", "order_date").distinct()
        .groupBy("customer_id").agg(F.count("order_date").alias("total_days_visited"))
    )


def first_purchase(sales: DataFrame, menu: DataFrame) -> DataFrame:
    # The first days are picked before counting: joining them deals the sales
    # out by customer and day, where the few that are left can be counted.
    on_menu = sales.join(menu, "product_id", "left_semi")
    first_day = top_by_group_extreme(on_menu, ["customer_id"], "order_date", largest=False)
    return menu_sale_counts(first_day, menu).select(
        "customer_id", F.col("product_name").alias("first_item_purchased"), "order_date"
    ).distinct()


def top_product(sales: DataFrame, menu: DataFrame) -> DataFrame:
    counts = menu_sales(sales, menu).groupBy("product_name").agg(
        F.count(F.lit(1)).alias("times_purchased")
    )
    return single_best(counts, [F.desc("times_purchased"), F.asc("product_name")])


def max_id_product_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    ms = menu_sales(sales, menu)
    top_id = ms.agg(F.max("product_id").alias("product_id"))
    return (
        ms.join(F.broadcast(top_id), "product_id")
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("times_purchased"))
    )


def favourite_products(sales: DataFrame, menu: DataFrame) -> DataFrame:
    counts = menu_sales(sales, menu).groupBy("customer_id", "product_name").agg(
        F.count(F.lit(1)).alias("times_purchased")
    )
    return top_by_group_extreme(counts, ["customer_id"], "times_purchased").select(
        "customer_id", F.col("product_name").alias("favourite_item"), "times_purchased"
    )


def first_member_purchase(sales: DataFrame, menu: DataFrame, members: DataFrame,
                          distinct: bool = False) -> DataFrame:
    """Sales on each member's first purchase day on or after joining; one row per
    sale, or per distinct item name with `distinct=True`."""
    picked = nearest_events(
        sales.join(menu, "product_id", "left_semi"), member_join_dates(members), "customer_id",
        "order_date", "join_date", direction="forward", inclusive=True,
    )
    counts = menu_sale_counts(picked, menu, "join_date")
    rows = counts if distinct else expand_counts(counts)
    out = rows.select(
        "customer_id", F.col("product_name").alias("first_item_purchased"), "join_date", "order_date"
    )
    return out.distinct() if distinct else out


def last_premember_purchase(sales: DataFrame, menu: DataFrame, members: DataFrame,
                            distinct: bool = False) -> DataFrame:
    """Sales on each member's last purchase day before joining; one row per sale,
    or per distinct item name with `distinct=True`."""
    picked = nearest_events(
        sales.join(menu, "product_id", "left_semi"), member_join_dates(members), "customer_id",
        "order_date", "join_date", direction="backward", inclusive=False,
    )
    counts = menu_sale_counts(picked, menu, "join_date")
    rows = counts if distinct else expand_counts(counts)
    out = rows.select(
        "customer_id", F.col("product_name").alias("last_item_purchased"), "order_date", "join_date"
    )
    return out.distinct() if distinct else out


def premember_spend(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    before = menu_sale_counts(sales, menu).join(member_join_dates(members), "customer_id").where(
        F.col("order_date") < F.col("join_date")
    )
    return before.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("total_items"),
        F.sum(F.col("price") * F.col("n")).cast("bigint").alias("total_amount_spent"),
    )


def loyalty_points(sales: DataFrame, menu: DataFrame, bonus: str = BONUS_PRODUCT,
                   base: int = BASE_RATE, bonus_rate: int = BONUS_RATE) -> DataFrame:
    return menu_sales(sales, menu).groupBy("customer_id").agg(
        F.sum(F.col("price") * points_rate(bonus=bonus, base=base, bonus_rate=bonus_rate))
        .cast("bigint").alias("total_points")
    )


def promo_points(sales: DataFrame, menu: DataFrame, members: DataFrame, promo_days: int = 7,
                 promo_rate: int = BONUS_RATE, bonus: str = BONUS_PRODUCT,
                 base: int = BASE_RATE, bonus_rate: int = BONUS_RATE) -> DataFrame:
    """Window sales (join date to join date + `promo_days`, inclusive) earn
    `promo_rate` per unit; January sales outside that window earn the normal
    rates. Only members with both kinds of sale are returned."""
    s = menu_sale_counts(sales, menu).join(member_join_dates(members), "customer_id")
    in_window = F.col("order_date").between(F.col("join_date"), F.date_add("join_date", promo_days))
    in_january = (F.month("order_date") == 1) & ~in_window
    amount = F.col("price") * F.col("n")
    per = s.groupBy("customer_id").agg(
        F.sum(F.when(in_window, amount * promo_rate)).alias("_window_pts"),
        F.sum(F.when(in_january, amount * points_rate(bonus=bonus, base=base,
                                                      bonus_rate=bonus_rate))).alias("_jan_pts"),
    )
    return per.where(F.col("_window_pts").isNotNull() & F.col("_jan_pts").isNotNull()).select(
        "customer_id", (F.col("_window_pts") + F.col("_jan_pts")).cast("bigint").alias("total_points_january")
    )


def points_statement(sales: DataFrame, menu: DataFrame, members: DataFrame, promo_days: int = 7,
                     promo_rate: int = BONUS_RATE) -> DataFrame:
    """Per member and month with a sale, the points earned and the balance at its end.

    Sales from the join date to `promo_days` later earn `promo_rate`, all
    others the normal rates. Balances add up monthly sums, so the busiest
    member has one row per month in them.
    """
    s = menu_sale_counts(sales, menu).join(member_join_dates(members), "customer_id")
    promoted = F.col("order_date").between(F.col("join_date"), F.date_add("join_date", promo_days))
    points = F.col("price") * F.col("n") * F.when(promoted, promo_rate).otherwise(points_rate())
    monthly = s.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum(points).cast("bigint").alias("points_earned"))
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("points_balance", F.sum("points_earned").over(so_far))


def customer_segments(sales: DataFrame, menu: DataFrame, scores: int = 5) -> DataFrame:
    """Last visit, visit days and spend of every customer, each with a score from 1 to `scores` among all customers.

    A score is 1 plus the whole part of `scores` times the share of customers
    with a smaller value. It rises by one at the value of every customer whose
    place in the order completes another share, so only these few border
    values are brought to the driver, and the order is made by ranges.
    """
    totals = menu_sale_counts(sales, menu).groupBy("customer_id").agg(
        F.max("order_date").alias("last_visit"), F.count_distinct("order_date").alias("visit_days"),
        F.sum(F.col("price") * F.col("n")).cast("bigint").alias("total_spent"))
    checkpoint_root(sales.sparkSession)
    customers = totals.checkpoint()
    total = customers.count()
    places = [-(-k * total // scores) for k in range(1, scores)] if total else []
    scored = {}
    for measure, score in [("last_visit", "recency_score"), ("visit_days", "frequency_score"), ("total_spent", "spend_score")]:
        placed = with_row_id(customers.select(measure), [measure], "place").where(F.col("place").isin(places))
        border = {r["place"]: r[measure] for r in placed.collect()}
        scored[score] = sum([(F.col(measure) > F.lit(border[place])).cast("int") for place in places], F.lit(1))
    return customers.withColumns(scored)


def loyalty_monthly_members(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per month: new members, and menu sales and spend split by member status at the sale.

    A member is new in the month of their earliest enrolment; a sale is a
    member sale when the customer's earliest enrolment is on or before it.
    Months with sales or new members appear; missing measures are 0.
    """
    joins = member_join_dates(members)
    counted = menu_sale_counts(sales, menu).join(joins, "customer_id", "left")
    is_member = F.col("join_date") <= F.col("order_date")
    amount = F.col("price") * F.col("n")
    spend = counted.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.sum(F.when(is_member, F.col("n")).otherwise(0)).cast("bigint").alias("member_sales"),
        F.sum(F.when(is_member, amount).otherwise(0)).cast("bigint").alias("member_spend"),
        F.sum(F.when(is_member, 0).otherwise(amount)).cast("bigint").alias("non_member_spend"),
    )
    new = joins.groupBy(F.trunc("join_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_members")
    )
    return new.join(spend, "month", "full").select(
        "month",
        F.coalesce("new_members", F.lit(0)).alias("new_members"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("member_sales", "member_spend",
                                                                     "non_member_spend")],
    )


def member_flag_joined(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every sale against every enrolment row of its customer (left join).

    Sales are joined as counts per (customer, day, product), so a card with a
    large share of sales adds few join rows. The counts are dealt out anew
    before they are expanded, or one task would write all sales of that card.
    """
    joined = menu_sale_counts(sales, menu).join(members, "customer_id", "left")
    tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return expand_counts(joined.repartition(tasks, "customer_id", "order_date", "product_name")).select(
        "customer_id", "order_date", "product_name", "price",
        F.when(F.col("join_date") <= F.col("order_date"), "Y").otherwise("N").alias("member"),
    )


def member_purchase_rows(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every menu sale with a member flag (earliest enrolment on or before the
    sale) and, for member sales, the dense rank of the sale's date among the
    customer's member-sale dates.

    The days are ranked first and joined to the sales by customer and day.
    Sales dealt out that way can be counted where they are, so they are
    shuffled once, before they get names and prices. The number of tasks is
    set, as a few merged ones would each count more sales in memory.
    """
    days = sales.join(menu, "product_id", "left_semi").select("customer_id", "order_date").distinct()
    member_days = days.join(member_join_dates(members), "customer_id").where(F.col("join_date") <= F.col("order_date"))
    ranked_days = member_days.select("customer_id", "order_date", F.dense_rank().over(
        Window.partitionBy("customer_id").orderBy("order_date")).alias("ranking"))
    tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = sales.repartition(tasks, "customer_id", "order_date")
    ranked = dealt.join(ranked_days, ["customer_id", "order_date"], "left")
    return expand_counts(menu_sale_counts(ranked, menu, "ranking")).select(
        "customer_id", "order_date", "product_name", "price",
        F.when(F.col("ranking").isNotNull(), "Y").otherwise("N").alias("member"), "ranking",
    )


def customer_loyalty_summary(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    priced = sales.join(menu, "product_id", "left")
    # One pass at (customer, day) grain, then per customer: counts the days
    # and adds up spend and points without a distinct-aggregate expansion.
    per_day = priced.groupBy("customer_id", "order_date").agg(
        F.sum("price").alias("_spent"),
        F.sum(F.col("price") * points_rate()).alias("_points"),
    )
    per_customer = per_day.groupBy("customer_id").agg(
        F.coalesce(F.sum("_spent"), F.lit(0)).cast("bigint").alias("total_spent"),
        F.count("order_date").alias("total_days_visited"),
        F.coalesce(F.sum("_points"), F.lit(0)).cast("bigint").alias("total_points"),
    )
    return per_customer.join(member_join_dates(members), "customer_id", "left").select(
        "customer_id", "total_spent", "total_days_visited", "total_points", "join_date",
        F.when(F.col("join_date").isNotNull(), "Y").otherwise("N").alias("member"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def run_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return customer_spend(t.diner_sales, t.menu)


def run_visit_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_days(Tables(spark, tables_dir).diner_sales)


def run_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return first_purchase(t.diner_sales, t.menu)


def run_top_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_product(t.diner_sales, t.menu)


def run_max_id_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return max_id_product_sales(t.diner_sales, t.menu)


def run_favourite_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return favourite_products(t.diner_sales, t.menu)


def run_first_member_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return first_member_purchase(t.diner_sales, t.menu, t.members)


def run_last_premember_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return last_premember_purchase(t.diner_sales, t.menu, t.members)


def run_premember_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return premember_spend(t.diner_sales, t.menu, t.members)


def run_loyalty_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return loyalty_points(t.diner_sales, t.menu)


def run_promo_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return promo_points(t.diner_sales, t.menu, t.members)


def run_points_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return points_statement(t.diner_sales, t.menu, t.members)


def run_loyalty_monthly_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return loyalty_monthly_members(t.diner_sales, t.menu, t.members)


def run_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return customer_segments(t.diner_sales, t.menu)


def run_member_flag_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return member_flag_joined(t.diner_sales, t.menu, t.members)


def run_member_purchase_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the member purchase report table and read it back."""
    t = Tables(spark, tables_dir)
    path = f"{out_dir or staging_root(spark, tables_dir)}/member_purchase_report"
    write_table(member_purchase_rows(t.diner_sales, t.menu, t.members), path)
    return read_stored(spark, path)


def run_customer_loyalty_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return customer_loyalty_summary(t.diner_sales, t.menu, t.members)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the input tables, used by the
# tests to check each job on whole tables.

_MENU_SALES = "(SELECT s.customer_id, s.order_date, s.product_id, m.product_name, m.price " \
              "FROM diner_sales s JOIN menu m ON s.product_id = m.product_id)"
_JOIN_DATES = "(SELECT customer_id, min(join_date) AS join_date FROM members GROUP BY customer_id)"

CUSTOMER_SPEND_SQL = f"""
SELECT customer_id, CAST(sum(price) AS BIGINT) AS total_spent
FROM {_MENU_SALES} GROUP BY customer_id
"""

VISIT_DAYS_SQL = """
SELECT customer_id, count(DISTINCT order_date) AS total_days_visited
FROM diner_sales GROUP BY customer_id
"""

FIRST_PURCHASE_SQL = f"""
WITH ms AS {_MENU_SALES},
first AS (SELECT customer_id, min(order_date) AS d FROM ms GROUP BY customer_id)
SELECT DISTINCT ms.customer_id, ms.product_name AS first_item_purchased, ms.order_date
FROM ms JOIN first f ON ms.customer_id = f.customer_id AND ms.order_date = f.d
"""

TOP_PRODUCT_SQL = f"""
SELECT product_name, count(*) AS times_purchased
FROM {_MENU_SALES} GROUP BY product_name
ORDER BY times_purchased DESC, product_name LIMIT 1
"""

MAX_ID_PRODUCT_SALES_SQL = f"""
WITH ms AS {_MENU_SALES}
SELECT product_name, count(*) AS times_purchased
FROM ms WHERE product_id = (SELECT max(product_id) FROM ms)
GROUP BY product_name
"""

FAVOURITE_PRODUCTS_SQL = f"""
WITH c AS (SELECT customer_id, product_name, count(*) AS n FROM {_MENU_SALES} GROUP BY ALL),
r AS (SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY n DESC) AS rk FROM c)
SELECT customer_id, product_name AS favourite_item, n AS times_purchased FROM r WHERE rk = 1
"""

PREMEMBER_SPEND_SQL = f"""
SELECT ms.customer_id, count(*) AS total_items, CAST(sum(ms.price) AS BIGINT) AS total_amount_spent
FROM {_MENU_SALES} ms JOIN {_JOIN_DATES} j USING (customer_id)
WHERE ms.order_date < j.join_date GROUP BY ms.customer_id
"""

LOYALTY_POINTS_SQL = f"""
SELECT customer_id,
       CAST(sum(price * CASE WHEN lower(rtrim(product_name)) = 'sushi' THEN 20 ELSE 10 END) AS BIGINT)
         AS total_points
FROM {_MENU_SALES} GROUP BY customer_id
"""

PROMO_POINTS_SQL = f"""
WITH s AS (SELECT ms.*, j.join_date,
                  ms.order_date BETWEEN j.join_date AND j.join_date + INTERVAL 7 DAY AS in_window
           FROM {_MENU_SALES} ms JOIN {_JOIN_DATES} j USING (customer_id)),
p AS (SELECT customer_id,
             sum(CASE WHEN in_window THEN price * 20 END) AS w,
             sum(CASE WHEN month(order_date) = 1 AND NOT in_window
                      THEN price * CASE WHEN lower(rtrim(product_name)) = 'sushi' THEN 20 ELSE 10 END
                 END) AS j
      FROM s GROUP BY customer_id)
SELECT customer_id, CAST(w + j AS BIGINT) AS total_points_january FROM p
WHERE w IS NOT NULL AND j IS NOT NULL
"""

LOYALTY_MONTHLY_MEMBERS_SQL = f"""
WITH j AS {_JOIN_DATES},
s AS (SELECT CAST(date_trunc('month', ms.order_date) AS DATE) AS month,
             count(*) FILTER (WHERE j.join_date <= ms.order_date) AS member_sales,
             coalesce(sum(ms.price) FILTER (WHERE j.join_date <= ms.order_date), 0) AS member_spend,
             coalesce(sum(ms.price) FILTER (WHERE NOT coalesce(j.join_date <= ms.order_date, false)), 0)
               AS non_member_spend
      FROM {_MENU_SALES} ms LEFT JOIN j USING (customer_id) GROUP BY 1),
n AS (SELECT CAST(date_trunc('month', join_date) AS DATE) AS month, count(*) AS new_members FROM j GROUP BY 1)
SELECT coalesce(n.month, s.month) AS month, coalesce(n.new_members, 0) AS new_members,
       CAST(coalesce(s.member_sales, 0) AS BIGINT) AS member_sales,
       CAST(coalesce(s.member_spend, 0) AS BIGINT) AS member_spend,
       CAST(coalesce(s.non_member_spend, 0) AS BIGINT) AS non_member_spend
FROM n FULL JOIN s ON n.month = s.month
"""

MEMBER_FLAG_JOINED_SQL = f"""
SELECT ms.customer_id, ms.order_date, ms.product_name, ms.price,
       CASE WHEN m.join_date <= ms.order_date THEN 'Y' ELSE 'N' END AS member
FROM {_MENU_SALES} ms LEFT JOIN members m ON ms.customer_id = m.customer_id
"""

CUSTOMER_LOYALTY_SUMMARY_SQL = """
WITH p AS (SELECT s.customer_id, s.order_date, m.price, m.product_name
           FROM diner_sales s LEFT JOIN menu m ON s.product_id = m.product_id),
a AS (SELECT customer_id,
             CAST(coalesce(sum(price), 0) AS BIGINT) AS total_spent,
             count(DISTINCT order_date) AS total_days_visited,
             CAST(coalesce(sum(price * CASE WHEN lower(rtrim(product_name)) = 'sushi' THEN 20 ELSE 10 END), 0)
                  AS BIGINT) AS total_points
      FROM p GROUP BY customer_id),
j AS (SELECT customer_id, min(join_date) AS join_date FROM members GROUP BY customer_id)
SELECT a.customer_id, total_spent, total_days_visited, total_points, j.join_date,
       CASE WHEN j.join_date IS NOT NULL THEN 'Y' ELSE 'N' END AS member
FROM a LEFT JOIN j USING (customer_id)
"""

POINTS_STATEMENT_SQL = """
WITH j AS (SELECT customer_id, min(join_date) AS join_date FROM members GROUP BY 1),
p AS (SELECT s.customer_id, CAST(date_trunc('month', s.order_date) AS DATE) AS month,
             m.price * CASE WHEN s.order_date BETWEEN j.join_date AND j.join_date + 7 THEN 20
                            WHEN lower(rtrim(m.product_name)) = 'sushi' THEN 20 ELSE 10 END AS points
      FROM diner_sales s JOIN menu m ON s.product_id = m.product_id JOIN j ON s.customer_id = j.customer_id),
e AS (SELECT customer_id, month, CAST(sum(points) AS BIGINT) AS points_earned FROM p GROUP BY 1, 2)
SELECT *, CAST(sum(points_earned) OVER (PARTITION BY customer_id ORDER BY month) AS BIGINT) AS points_balance FROM e
"""

CUSTOMER_SEGMENTS_SQL = """
WITH c AS (SELECT customer_id, max(order_date) AS last_visit, count(DISTINCT order_date) AS visit_days,
                  CAST(sum(price) AS BIGINT) AS total_spent
           FROM diner_sales JOIN menu USING (product_id) GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_visit) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM c
"""
