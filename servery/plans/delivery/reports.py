"""Operational reports over orders, deliveries and ratings.

* delivery report: one stored row per rated order with timing, speed and size;
* courier scorecard: orders, deliveries, success rate, speed and rating;
* weekly courier throughput: deliveries, speed and rating per courier and week;
* daily KPIs: orders, pizzas, delivered, cancelled and unassigned per day;
* approximate distinct customers per month and duration and wait quantiles.

Lines are collapsed to one row per order (or order and day) before they
meet the deliveries, so every join here is one row per order on each side.
The approximate measures use Spark's mergeable sketches (HyperLogLog and
the quantile summary of percentile_approx), which aggregate partially on
each task and never bring a group's values together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servery.functions.numeric import ratio_half_up
from servery.functions.timecalc import minute_boundaries, month_start
from servery.plans.delivery.cleaning import DELIVERIES_CTE, typed_deliveries
from servery.plans.delivery.couriers import delivery_success, runner_speed, trip_speed
from servery.plans.delivery.ratings import CURRENT_RATINGS_CTE, current_ratings, loadable_ratings
from servery.plans.sqltext import half_up_ratio, mean_of_ratios_half_up
from servery.sources.sinks import read_stored, staging_root, write_table
from servery.sources.tables import Tables

# Log2 of the number of buckets of the distinct-count sketch. 2^16 buckets
# give a relative standard error of about 0.4%, five standard errors inside
# the 2% a monthly count may be off by.
DISTINCT_LG_K = 16
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def order_summary(lines: DataFrame) -> DataFrame:
    """One row per order: a customer and order time from its lines, and its line count."""
    return lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("total_pizzas"),
    )


def delivery_report(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per rated order with lines and a delivery row; `ratings` one per order."""
    joined = order_summary(lines).join(deliveries, "order_id").join(ratings.select("order_id", "rating"), "order_id")
    return joined.select(
        "customer_id", "order_id", "runner_id", "rating", "order_time", "pickup_time",
        minute_boundaries(F.col("order_time"), F.col("pickup_time")).alias("time_between_order_and_pickup"),
        F.col("duration_minutes").alias("delivery_duration"),
        trip_speed().alias("speed_km_h"),
        "total_pizzas",
    )


def build_delivery_report(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame, out_dir: str) -> DataFrame:
    path = f"{out_dir}/delivery_report"
    write_table(delivery_report(lines, deliveries, ratings), path)
    return read_stored(lines.sparkSession, path)


def runner_scorecard(runners: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    success = delivery_success(deliveries).select("runner_id", "total_orders", "successful_deliveries")
    speed = runner_speed(deliveries).select("runner_id", "average_speed_km_h")
    rated = (
        deliveries.where(F.col("pickup_time").isNotNull()).select("order_id", "runner_id")
        .join(ratings.where(F.col("rating").between(1, 5)).select("order_id", "rating"), "order_id")
        .groupBy("runner_id").agg(ratio_half_up(F.sum("rating"), F.count("rating"), 2).alias("average_rating"))
    )
    card = runners.join(success, "runner_id", "left").join(speed, "runner_id", "left").join(rated, "runner_id", "left")
    total = F.coalesce(F.col("total_orders"), F.lit(0))
    delivered = F.coalesce(F.col("successful_deliveries"), F.lit(0))
    return card.select(
        "runner_id", "registration_date",
        total.alias("total_orders"), delivered.alias("successful_deliveries"),
        ratio_half_up(delivered * 100, total, 2).alias("success_pct"),
        "average_speed_km_h", "average_rating",
    )


def courier_weekly_throughput(deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per courier and Monday-starting week of pickup: deliveries, mean trip speed, mean rating.

    Speeds are exact means of the unrounded trip speeds (NULL speeds
    ignored); ratings are the current 1-5 ratings of the week's deliveries.
    Both are rounded half up to 2 places.
    """
    picked = deliveries.where(F.col("pickup_time").isNotNull()).withColumn(
        "week_start", F.date_sub(F.to_date("pickup_time"), F.weekday("pickup_time"))
    )
    rated = picked.join(ratings.where(F.col("rating").between(1, 5)).select("order_id", "rating"),
                        "order_id", "left")
    speed = trip_speed(scale=None)
    return rated.groupBy("runner_id", "week_start").agg(
        F.count(F.lit(1)).alias("deliveries"),
        ratio_half_up(F.sum(speed), F.count(speed), 2).alias("average_speed_km_h"),
        ratio_half_up(F.sum("rating"), F.count("rating"), 2).alias("average_rating"),
    )


def delivery_daily_kpis(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    per_order_day = lines.groupBy("order_id", F.to_date("order_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("_lines")
    )
    d = deliveries.select("order_id", "pickup_time", "duration_minutes", F.lit(True).alias("_assigned"))
    joined = per_order_day.join(d, "order_id", "left")
    delivered = F.col("pickup_time").isNotNull()
    return joined.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").cast("bigint").alias("pizzas"),
        F.count_if(delivered).alias("delivered_orders"),
        F.count_if(F.col("_assigned") & F.col("pickup_time").isNull()).alias("cancelled_orders"),
        F.count_if(F.col("_assigned").isNull()).alias("unassigned_orders"),
        ratio_half_up(F.sum(F.when(delivered, F.col("duration_minutes"))),
                      F.count(F.when(delivered, F.col("duration_minutes"))), 2).alias("average_duration_mins"),
    )


def approx_monthly_active_customers(lines: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Distinct ordering customers per month from mergeable HyperLogLog sketches.

    Each task builds one compact sketch per month and only the sketches are
    shuffled and merged, however many customers order.
    """
    return lines.groupBy(month_start(F.col("order_time")).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("active_customers")
    )


def approx_duration_quantiles(deliveries: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("duration_minutes", [0.5, 0.9], accuracy)
    return (
        deliveries.where(F.col("duration_minutes").isNotNull())
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("runner_id", "n", F.col("_q")[0].cast("int").alias("p50_mins"),
                F.col("_q")[1].cast("int").alias("p90_mins"))
    )


def approx_wait_by_hour(lines: DataFrame, deliveries: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    orders = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    delivered = orders.join(deliveries.where(F.col("pickup_time").isNotNull()).select("order_id", "pickup_time"),
                            "order_id")
    wait = minute_boundaries(F.col("order_time"), F.col("pickup_time"))
    return delivered.groupBy(F.hour("order_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(wait, 0.5, accuracy).cast("bigint").alias("median_wait"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def run_build_delivery_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    ratings = current_ratings(loadable_ratings(t.runner_ratings))
    return build_delivery_report(t.customer_orders, typed_deliveries(t.runner_orders), ratings,
                                 out_dir or staging_root(spark, tables_dir))


def run_runner_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return runner_scorecard(t.runners, typed_deliveries(t.runner_orders),
                            current_ratings(loadable_ratings(t.runner_ratings)))


def run_courier_weekly_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return courier_weekly_throughput(typed_deliveries(t.runner_orders),
                                     current_ratings(loadable_ratings(t.runner_ratings)))


def run_delivery_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return delivery_daily_kpis(t.customer_orders, typed_deliveries(t.runner_orders))


def run_approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_monthly_active_customers(Tables(spark, tables_dir).customer_orders)


def run_approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_duration_quantiles(typed_deliveries(Tables(spark, tables_dir).runner_orders))


def run_approx_wait_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx_wait_by_hour(t.customer_orders, typed_deliveries(t.runner_orders))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

BUILD_DELIVERY_REPORT_SQL = f"""
WITH o AS (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time,
                  count(*) AS total_pizzas FROM customer_orders GROUP BY order_id)
SELECT o.customer_id, o.order_id, d.runner_id, r.rating, o.order_time, d.pickup_time,
       date_diff('minute', o.order_time, d.pickup_time) AS time_between_order_and_pickup,
       d.duration_minutes AS delivery_duration,
       {half_up_ratio("d.distance_km * 6000", "d.duration_minutes", 2, num_scale=2)} AS speed_km_h,
       o.total_pizzas
FROM o JOIN {DELIVERIES_CTE} d ON o.order_id = d.order_id JOIN {CURRENT_RATINGS_CTE} r ON o.order_id = r.order_id
"""

RUNNER_SCORECARD_SQL = f"""
WITH d AS {DELIVERIES_CTE},
s AS (SELECT runner_id, count(*) AS total_orders, count(pickup_time) AS successful_deliveries
      FROM d GROUP BY runner_id),
v AS (SELECT runner_id,
             {mean_of_ratios_half_up("distance_km * 6000", "duration_minutes", 2, num_scale=2)} AS average_speed_km_h
      FROM d WHERE distance_km IS NOT NULL GROUP BY runner_id),
r AS (SELECT d.runner_id, sum(r.rating) AS rs, count(r.rating) AS rn
      FROM d JOIN {CURRENT_RATINGS_CTE} r ON d.order_id = r.order_id
      WHERE d.pickup_time IS NOT NULL AND r.rating BETWEEN 1 AND 5 GROUP BY d.runner_id)
SELECT x.runner_id, x.registration_date,
       coalesce(s.total_orders, 0) AS total_orders, coalesce(s.successful_deliveries, 0) AS successful_deliveries,
       {half_up_ratio("coalesce(s.successful_deliveries, 0) * 100", "coalesce(s.total_orders, 0)", 2)} AS success_pct,
       v.average_speed_km_h,
       {half_up_ratio("r.rs", "r.rn", 2)} AS average_rating
FROM runners x LEFT JOIN s ON x.runner_id = s.runner_id LEFT JOIN v ON x.runner_id = v.runner_id
LEFT JOIN r ON x.runner_id = r.runner_id
"""

COURIER_WEEKLY_THROUGHPUT_SQL = f"""
WITH d AS (SELECT *, CAST(date_trunc('week', pickup_time) AS DATE) AS week_start
           FROM {DELIVERIES_CTE} WHERE pickup_time IS NOT NULL),
r AS (SELECT order_id, rating FROM {CURRENT_RATINGS_CTE} WHERE rating BETWEEN 1 AND 5)
SELECT d.runner_id, d.week_start, count(*) AS deliveries,
       {mean_of_ratios_half_up("d.distance_km * 6000", "d.duration_minutes", 2, num_scale=2)}
         AS average_speed_km_h,
       {half_up_ratio("sum(r.rating)", "count(r.rating)", 2)} AS average_rating
FROM d LEFT JOIN r ON d.order_id = r.order_id
GROUP BY d.runner_id, d.week_start
"""

DELIVERY_DAILY_KPIS_SQL = f"""
WITH o AS (SELECT order_id, CAST(order_time AS DATE) AS order_date, count(*) AS n
           FROM customer_orders GROUP BY 1, 2),
j AS (SELECT o.*, d.order_id IS NOT NULL AS assigned, d.pickup_time, d.duration_minutes
      FROM o LEFT JOIN {DELIVERIES_CTE} d ON o.order_id = d.order_id)
SELECT order_date, count(*) AS orders, CAST(sum(n) AS BIGINT) AS pizzas,
       count(*) FILTER (WHERE pickup_time IS NOT NULL) AS delivered_orders,
       count(*) FILTER (WHERE assigned AND pickup_time IS NULL) AS cancelled_orders,
       count(*) FILTER (WHERE NOT assigned) AS unassigned_orders,
       {half_up_ratio("sum(duration_minutes) FILTER (WHERE pickup_time IS NOT NULL)",
                      "count(duration_minutes) FILTER (WHERE pickup_time IS NOT NULL)", 2)} AS average_duration_mins
FROM j GROUP BY order_date
"""
