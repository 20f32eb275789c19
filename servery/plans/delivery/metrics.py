"""Order volume and mix: what was ordered, by whom, when, and with which changes.

"Lines" are cleaned order lines (one per pizza, identical lines are separate
pizzas); "deliveries" are typed courier rows. All counts here are grouped
aggregates that Spark combines partially before the shuffle, so a customer
or courier holding a large share of rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servery.functions.numeric import ratio_half_up
from servery.functions.timecalc import full_day_name
from servery.operators.ranking import single_best
from servery.plans.delivery.cleaning import CLEAN_LINES_CTE, DELIVERIES_CTE, clean_order_lines, typed_deliveries
from servery.plans.delivery.common import delivered_lines, lines_with_delivery
from servery.plans.sqltext import half_up_ratio
from servery.sources.tables import Tables


def items_ordered(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count(F.lit(1)).alias("total_pizzas_ordered"))


def unique_orders(lines: DataFrame) -> DataFrame:
    return lines.select("order_id").distinct().agg(F.count(F.lit(1)).alias("unique_customer_orders"))


def deliveries_by_runner(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("runner_id").agg(F.count("pickup_time").alias("successful_orders"))


def delivered_by_product(lines: DataFrame, names: DataFrame, deliveries: DataFrame) -> DataFrame:
    return (
        lines_with_delivery(lines.select("order_id", "pizza_id"), deliveries.select("order_id", "pickup_time"))
        .join(names, "pizza_id")
        .groupBy("pizza_name")
        .agg(F.count("pickup_time").alias("total_delivered"))
    )


def product_mix_wide(lines: DataFrame, names: DataFrame, patterns=("meatlovers", "vegetarian")) -> DataFrame:
    """Per customer, one count column per name pattern (substring, case ignored)."""
    named = lines.join(names, "pizza_id")
    return named.groupBy("customer_id").agg(*[
        F.count_if(F.col("pizza_name").ilike(f"%{p}%")).alias(p) for p in patterns
    ])


def product_mix_long(lines: DataFrame, names: DataFrame) -> DataFrame:
    return lines.join(names, "pizza_id").groupBy("customer_id", "pizza_name").agg(
        F.count(F.lit(1)).alias("total_orders")
    )


def largest_delivery(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    sizes = delivered_lines(lines.select("order_id"), deliveries).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_pizzas_delivered")
    )
    return single_best(sizes, [F.desc("total_pizzas_delivered"), F.asc("order_id")])


def _changed(c: str):
    return F.trim(F.col(c)) != F.lit("")


def changed_items(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    changed = _changed("exclusions") | _changed("extras")
    return delivered_lines(lines, deliveries).groupBy("customer_id").agg(
        F.count_if(changed).alias("at_least_1_change"),
        F.count_if(~changed).alias("no_changes"),
    )


def doubly_changed_items(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    both = _changed("exclusions") & _changed("extras")
    return delivered_lines(lines, deliveries).agg(
        F.sum(F.when(both, 1).otherwise(0)).cast("bigint").alias("exclusions_and_extras")
    )


def customer_reorder_gap(lines: DataFrame) -> DataFrame:
    """Per customer: orders, first and last order day, and mean days between consecutive orders.

    The gaps between a customer's consecutive orders add up to the days
    from the first to the last order, so their mean needs no per-customer
    ordering: (last - first) / (orders - 1), exact and rounded half up to
    2 places, NULL for a single order. A customer holding a large share of
    orders is therefore aggregated in parts like any other.
    """
    orders = lines.groupBy("customer_id", "order_id").agg(F.min(F.to_date("order_time")).alias("day"))
    per = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("day").alias("first_order_date"),
        F.max("day").alias("last_order_date"),
    )
    return per.withColumn(
        "average_gap_days",
        ratio_half_up(F.datediff("last_order_date", "first_order_date"), F.col("orders") - 1, 2),
    )


def customer_reorder_within_days(lines: DataFrame, days: int = 30) -> DataFrame:
    """Per month of an order: orders, and orders whose customer ordered again within `days` days.

    An order counts as reordered when the customer's next order (by order
    day) falls at most `days` days later; another order on the same day
    counts. The next order is found on distinct (customer, day) rows, of
    which even the busiest customer has at most one per calendar day, so no
    task holds a large customer's full order history.
    """
    orders = lines.groupBy("customer_id", "order_id").agg(F.min(F.to_date("order_time")).alias("day"))
    per_day = orders.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("customer_id").orderBy("day")
    with_next = per_day.withColumn("_next", F.lead("day").over(w))
    next_close = (F.col("_next").isNotNull() & (F.datediff("_next", "day") <= days)).cast("long")
    return with_next.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.sum("n").cast("bigint").alias("orders"),
        F.sum(F.col("n") - 1 + next_close).cast("bigint").alias("reordered"),
    ).withColumn("reorder_pct", ratio_half_up(F.col("reordered") * 100, F.col("orders"), 2))


def volume_by_hour(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.hour("order_time").alias("hour")).agg(F.count(F.lit(1)).alias("pizzas_ordered"))


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    return lines.groupBy(full_day_name(F.col("order_time")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("pizzas_ordered")
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def _lines(t: Tables) -> DataFrame:
    return clean_order_lines(t.customer_orders)


def _deliveries(t: Tables) -> DataFrame:
    return typed_deliveries(t.runner_orders)


def run_items_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_ordered(Tables(spark, tables_dir).customer_orders)


def run_unique_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_orders(Tables(spark, tables_dir).customer_orders)


def run_deliveries_by_runner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries_by_runner(_deliveries(Tables(spark, tables_dir)))


def run_delivered_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return delivered_by_product(t.customer_orders, t.pizza_names, _deliveries(t))


def run_product_mix_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return product_mix_wide(t.customer_orders, t.pizza_names)


def run_product_mix_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return product_mix_long(t.customer_orders, t.pizza_names)


def run_largest_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return largest_delivery(t.customer_orders, _deliveries(t))


def run_changed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return changed_items(_lines(t), _deliveries(t))


def run_doubly_changed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return doubly_changed_items(_lines(t), _deliveries(t))


def run_customer_reorder_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_reorder_gap(Tables(spark, tables_dir).customer_orders)


def run_customer_reorder_within_30_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_reorder_within_days(Tables(spark, tables_dir).customer_orders, 30)


def run_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume_by_hour(Tables(spark, tables_dir).customer_orders)


def run_volume_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume_by_weekday(Tables(spark, tables_dir).customer_orders)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

ITEMS_ORDERED_SQL = "SELECT count(*) AS total_pizzas_ordered FROM customer_orders"

UNIQUE_ORDERS_SQL = "SELECT count(DISTINCT order_id) AS unique_customer_orders FROM customer_orders"

DELIVERIES_BY_RUNNER_SQL = f"""
SELECT runner_id, count(pickup_time) AS successful_orders FROM {DELIVERIES_CTE} GROUP BY runner_id
"""

DELIVERED_BY_PRODUCT_SQL = f"""
SELECT n.pizza_name, count(r.pickup_time) AS total_delivered
FROM customer_orders c JOIN {DELIVERIES_CTE} r ON c.order_id = r.order_id
JOIN pizza_names n ON c.pizza_id = n.pizza_id
GROUP BY n.pizza_name
"""

PRODUCT_MIX_WIDE_SQL = """
SELECT c.customer_id,
       count(*) FILTER (WHERE n.pizza_name ILIKE '%meatlovers%') AS meatlovers,
       count(*) FILTER (WHERE n.pizza_name ILIKE '%vegetarian%') AS vegetarian
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
GROUP BY c.customer_id
"""

PRODUCT_MIX_LONG_SQL = """
SELECT c.customer_id, n.pizza_name, count(*) AS total_orders
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
GROUP BY c.customer_id, n.pizza_name
"""

LARGEST_DELIVERY_SQL = f"""
SELECT c.order_id, count(*) AS total_pizzas_delivered
FROM customer_orders c JOIN {DELIVERIES_CTE} r ON c.order_id = r.order_id
WHERE r.pickup_time IS NOT NULL
GROUP BY c.order_id ORDER BY total_pizzas_delivered DESC, c.order_id LIMIT 1
"""

CHANGED_ITEMS_SQL = f"""
SELECT c.customer_id,
       count(*) FILTER (WHERE trim(c.exclusions) <> '' OR trim(c.extras) <> '') AS at_least_1_change,
       count(*) FILTER (WHERE NOT (trim(c.exclusions) <> '' OR trim(c.extras) <> '')) AS no_changes
FROM {CLEAN_LINES_CTE} c JOIN {DELIVERIES_CTE} r ON c.order_id = r.order_id
WHERE r.pickup_time IS NOT NULL
GROUP BY c.customer_id
"""

DOUBLY_CHANGED_ITEMS_SQL = f"""
SELECT CAST(sum(CASE WHEN trim(c.exclusions) <> '' AND trim(c.extras) <> '' THEN 1 ELSE 0 END) AS BIGINT)
         AS exclusions_and_extras
FROM {CLEAN_LINES_CTE} c JOIN {DELIVERIES_CTE} r ON c.order_id = r.order_id
WHERE r.pickup_time IS NOT NULL
"""

CUSTOMER_REORDER_GAP_SQL = f"""
WITH o AS (SELECT customer_id, order_id, min(CAST(order_time AS DATE)) AS day FROM customer_orders GROUP BY 1, 2),
p AS (SELECT customer_id, count(*) AS orders, min(day) AS first_order_date, max(day) AS last_order_date
      FROM o GROUP BY customer_id)
SELECT *, {half_up_ratio("(last_order_date - first_order_date)", "(orders - 1)", 2)} AS average_gap_days FROM p
"""

CUSTOMER_REORDER_WITHIN_30_DAYS_SQL = f"""
WITH o AS (SELECT customer_id, order_id, min(CAST(order_time AS DATE)) AS day FROM customer_orders GROUP BY 1, 2),
n AS (SELECT *, lead(day) OVER (PARTITION BY customer_id ORDER BY day, order_id) AS next_day FROM o),
f AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month,
             CASE WHEN next_day IS NOT NULL AND next_day - day <= 30 THEN 1 ELSE 0 END AS r FROM n)
SELECT month, count(*) AS orders, CAST(sum(r) AS BIGINT) AS reordered,
       {half_up_ratio("sum(r) * 100", "count(*)", 2)} AS reorder_pct
FROM f GROUP BY month
"""

VOLUME_BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour, count(*) AS pizzas_ordered
FROM customer_orders GROUP BY 1
"""

VOLUME_BY_WEEKDAY_SQL = """
SELECT dayname(order_time) AS weekday, count(*) AS pizzas_ordered FROM customer_orders GROUP BY 1
"""
