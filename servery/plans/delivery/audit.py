"""Cross-checks of the raw delivery tables, with the failing rows set aside.

Every row of a table is judged by all of its checks at once and stored once
per check that it fails; the counts are those of the stored rows, so report
and evidence cannot differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servery.plans.delivery.cleaning import TYPED_DELIVERY_ROWS_CTE, typed_deliveries, typed_delivery_rows
from servery.sources.sinks import output_root, read_stored, source_key, write_table
from servery.sources.tables import Tables

# The checks of each table, in the order of the report.
CHECKS = {
    "customer_orders": ("line_without_courier_row", "line_unknown_pizza"),
    "runner_orders": ("courier_row_without_order", "courier_row_unknown_runner", "courier_row_unreadable", "courier_row_early_pickup"),
    "runner_ratings": ("rating_out_of_range", "rating_undelivered"),
}


def known(rows: DataFrame, key: str, mark: str) -> DataFrame:
    """The different values of `key`, marked for a left join."""
    return rows.select(key).distinct().withColumn(mark, F.lit(True))


def failing(rows: DataFrame, table: str, columns: list[str], tests: dict[str, Column]) -> DataFrame:
    """(check_name, table_name, order_id, row): one row per row of `rows` and test that holds; row is its JSON."""
    if tuple(tests) != CHECKS[table]:
        raise ValueError(f"{table} is tested by {CHECKS[table]}")
    names = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]))
    return rows.select(F.explode(names).alias("check_name"), F.lit(table).alias("table_name"), "order_id",
                       F.to_json(F.struct(*columns)).alias("row"))


def failing_rows(orders: DataFrame, couriers: DataFrame, runners: DataFrame, ratings: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """All rows that fail a check, once per check; see `failing`."""
    lines = (orders.join(known(couriers, "order_id", "_handed"), "order_id", "left")
             .join(F.broadcast(known(pizza_names, "pizza_id", "_named")), "pizza_id", "left"))
    ordered = orders.groupBy("order_id").agg(F.min("order_time").alias("_ordered"), F.lit(True).alias("_has_lines"))
    typed = typed_delivery_rows(couriers.withColumn("_raw", F.struct(*couriers.columns)), keep=("_raw",))
    handed = typed.join(ordered, "order_id", "left").join(known(runners, "runner_id", "_hired"), "runner_id", "left")
    readable = F.col("quarantine_reason").isNull()
    delivered = known(typed_deliveries(couriers).where("pickup_time is not null"), "order_id", "_delivered")
    rated = ratings.join(delivered, "order_id", "left")
    return failing(lines, "customer_orders", orders.columns, {
        "line_without_courier_row": F.col("_handed").isNull(),
        "line_unknown_pizza": F.col("_named").isNull(),
    }).union(failing(handed, "runner_orders", ["_raw.*"], {
        "courier_row_without_order": F.col("_has_lines").isNull(),
        "courier_row_unknown_runner": F.col("_hired").isNull(),
        "courier_row_unreadable": ~readable,
        "courier_row_early_pickup": readable & (F.col("pickup_time") < F.col("_ordered")),
    })).union(failing(rated, "runner_ratings", ratings.columns, {
        "rating_out_of_range": F.col("rating").isNull() | ~F.col("rating").between(1, 5),
        "rating_undelivered": F.col("_delivered").isNull(),
    }))


def delivery_data_audit(tables: dict[str, DataFrame], failures: DataFrame) -> DataFrame:
    """(check_name, rows_checked, rows_failed) for every check, also those that nothing fails."""
    spark = failures.sparkSession
    sizes = None
    for table in CHECKS:
        size = tables[table].agg(F.count("*").alias("rows_checked")).withColumn("table_name", F.lit(table))
        sizes = size if sizes is None else sizes.union(size)
    checks = spark.createDataFrame([(c, t) for t, names in CHECKS.items() for c in names], "check_name string, table_name string")
    failed = failures.groupBy("check_name").agg(F.count("*").alias("rows_failed"))
    return (checks.join(F.broadcast(sizes), "table_name").join(F.broadcast(failed), "check_name", "left")
            .select("check_name", "rows_checked", F.coalesce("rows_failed", F.lit(0)).alias("rows_failed")))


def run_delivery_data_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the failing rows under `delivery_failures-<input>`, replacing those of an earlier run, and count them."""
    t = Tables(spark, tables_dir)
    path = f"{out_dir or output_root(spark)}/delivery_failures-{source_key(tables_dir)}"
    write_table(failing_rows(t.customer_orders, t.runner_orders, t.runners, t.runner_ratings, t.pizza_names), path)
    return delivery_data_audit({name: t.read(name) for name in CHECKS}, read_stored(spark, path))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

DELIVERY_DATA_AUDIT_SQL = f"""
WITH t AS {TYPED_DELIVERY_ROWS_CTE},
o AS (SELECT order_id, min(order_time) AS ordered FROM customer_orders GROUP BY 1),
c AS (SELECT count(*) AS n FROM customer_orders), r AS (SELECT count(*) AS n FROM runner_orders),
g AS (SELECT count(*) AS n FROM runner_ratings)
SELECT 'line_without_courier_row' AS check_name, (SELECT n FROM c) AS rows_checked, count(*) AS rows_failed
FROM customer_orders WHERE order_id NOT IN (SELECT order_id FROM runner_orders)
UNION ALL SELECT 'line_unknown_pizza', (SELECT n FROM c), count(*)
FROM customer_orders WHERE pizza_id NOT IN (SELECT pizza_id FROM pizza_names)
UNION ALL SELECT 'courier_row_without_order', (SELECT n FROM r), count(*)
FROM runner_orders WHERE order_id NOT IN (SELECT order_id FROM customer_orders)
UNION ALL SELECT 'courier_row_unknown_runner', (SELECT n FROM r), count(*)
FROM runner_orders WHERE runner_id NOT IN (SELECT runner_id FROM runners)
UNION ALL SELECT 'courier_row_unreadable', (SELECT n FROM r), count(*) FROM t WHERE quarantined
UNION ALL SELECT 'courier_row_early_pickup', (SELECT n FROM r), count(*)
FROM t JOIN o ON t.order_id = o.order_id WHERE NOT quarantined AND pickup_time < ordered
UNION ALL SELECT 'rating_out_of_range', (SELECT n FROM g), count(*)
FROM runner_ratings WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5
UNION ALL SELECT 'rating_undelivered', (SELECT n FROM g), count(*)
FROM runner_ratings WHERE order_id NOT IN (SELECT order_id FROM t WHERE NOT quarantined AND pickup_time IS NOT NULL)
"""
