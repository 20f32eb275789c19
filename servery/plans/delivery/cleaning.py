"""Cleaning and typing of the raw pizza-delivery tables.

`customer_orders` holds one row per pizza with hand-typed modifier lists;
`runner_orders` one row per order handed to a courier, with pickup time,
distance and duration as free text. The jobs here normalise them into
typed tables that every other delivery job reads:

* order lines: modifier lists with every spelling of "none" made `''`,
  numbered 1..N, with one bridge row per listed exclusion and extra;
* deliveries: typed pickup time, distance in km, duration in minutes, and a
  quarantine for values that cannot be typed;
* recipe components: one row per topping token of each recipe.

All cleaning is one projection over the scan (no shuffle), except the line
numbering, which range-partitions the lines once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servery.functions.text import is_missing_text
from servery.operators.cleaning import clean_columns, explode_list, with_row_id
from servery.sources.sinks import read_stored, staging_root, write_table
from servery.sources.tables import Tables

LINE_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]
DELIVERY_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance_km", "duration_minutes", "cancellation"]

PICKUP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Characters stripped from both ends of a distance before it is read as a number.
DISTANCE_STRIP = "%kmKM "


def _blank_if_missing(c: Column) -> Column:
    return F.when(is_missing_text(c), F.lit("")).otherwise(c)


def clean_order_lines(customer_orders: DataFrame) -> DataFrame:
    """Order lines with `exclusions` and `extras` set to `''` when they spell "none"."""
    return clean_columns(customer_orders.select(*LINE_COLUMNS), {
        "exclusions": _blank_if_missing(F.col("exclusions")),
        "extras": _blank_if_missing(F.col("extras")),
    })


def number_order_lines(lines: DataFrame) -> DataFrame:
    """Add `record_id` 1..N, repeatable on the same input (see `with_row_id`)."""
    numbered = with_row_id(lines, ["order_id", "order_time", "customer_id", "pizza_id", "exclusions", "extras"])
    return numbered.select("record_id", *LINE_COLUMNS)


def line_exclusions(lines: DataFrame) -> DataFrame:
    """Bridge table: one row per (record_id, exclusion token); `''` for an empty list."""
    return explode_list(lines, "exclusions", "exclusions_id", ["record_id"])


def line_extras(lines: DataFrame) -> DataFrame:
    """Bridge table: one row per (record_id, extra token); `''` for an empty list."""
    return explode_list(lines, "extras", "extras_id", ["record_id"])


def typed_delivery_rows(runner_orders: DataFrame, duration_rule: str = "first_two", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every courier row with typed columns and a `quarantine_reason`.

    The reason is NULL when all non-missing values converted; otherwise it
    names the values that did not. A duration is read from its first two
    characters (`duration_rule="first_two"`, so `125 min` gives 12), or from
    all its leading digits (`duration_rule="digits"`, giving 125). The columns
    `keep` of the input come along.
    """
    if duration_rule not in ("first_two", "digits"):
        raise ValueError("duration_rule must be 'first_two' or 'digits'")
    pickup_raw, dist_raw, dur_raw = F.col("pickup_time"), F.col("distance"), F.col("duration")
    pickup_ok_text = pickup_raw.rlike(PICKUP_PATTERN)
    pickup = F.when(pickup_ok_text, pickup_raw.try_cast("timestamp_ntz"))
    distance_num = F.btrim(dist_raw, F.lit(DISTANCE_STRIP)).try_cast("decimal(38,10)")
    distance = F.round(distance_num, 2).try_cast("decimal(9,2)")
    if duration_rule == "first_two":
        duration = F.trim(F.left(dur_raw, F.lit(2))).try_cast("int")
    else:
        duration = F.nullif(F.regexp_extract(F.trim(dur_raw), r"^(\d+)", 1), F.lit("")).try_cast("int")

    typed = clean_columns(runner_orders, {
        "pickup_time": F.when(~is_missing_text(pickup_raw), pickup),
        "distance_km": F.when(~is_missing_text(dist_raw), distance),
        "duration_minutes": F.when(~is_missing_text(dur_raw), duration),
        "cancellation": F.when(is_missing_text(F.col("cancellation")) | (F.col("cancellation") == ""),
                               F.lit("")).otherwise(F.col("cancellation")),
        "_bad_pickup": ~is_missing_text(pickup_raw) & pickup.isNull(),
        "_bad_distance": ~is_missing_text(dist_raw) & distance.isNull(),
        "_bad_duration": ~is_missing_text(dur_raw) & duration.isNull(),
        "_pickup_text": pickup_raw,
        "_distance_text": dist_raw,
        "_duration_text": dur_raw,
    })
    reason = F.concat_ws(
        "; ",
        F.when(F.col("_bad_pickup"), F.concat(F.lit("pickup_time not yyyy-MM-dd HH:mm:ss: "), F.col("_pickup_text"))),
        F.when(F.col("_bad_distance"), F.concat(F.lit("distance not a number: "), F.col("_distance_text"))),
        F.when(F.col("_bad_duration"), F.concat(F.lit("duration not whole minutes: "), F.col("_duration_text"))),
    )
    return typed.select(
        *DELIVERY_COLUMNS,
        "_pickup_text", "_distance_text", "_duration_text", *keep,
        F.when(F.col("_bad_pickup") | F.col("_bad_distance") | F.col("_bad_duration"), reason)
        .alias("quarantine_reason"),
    )


def typed_deliveries(runner_orders: DataFrame, duration_rule: str = "first_two") -> DataFrame:
    """Typed courier rows whose values all converted (the deliveries table)."""
    return typed_delivery_rows(runner_orders, duration_rule).where(F.col("quarantine_reason").isNull()).select(
        *DELIVERY_COLUMNS
    )


def quarantined_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Courier rows held back, with their original text and the reason."""
    return quarantined_deliveries_from_typed(typed_delivery_rows(runner_orders))


def recipe_components(pizza_recipes: DataFrame) -> DataFrame:
    """One row per topping token of each recipe, as trimmed text; repeats kept."""
    return explode_list(pizza_recipes, "toppings", "topping_id", ["pizza_id"])


# ---------------------------------------------------------------------------
# Staging jobs: write the cleaned tables


def stage_order_lines(customer_orders: DataFrame, out_dir: str) -> DataFrame:
    """Write `order_lines`, `line_exclusions` and `line_extras` under `out_dir`
    and return the stored lines. A rerun replaces all three with the same ids.

    The numbered lines are stored first and the bridge tables are derived
    from the stored copy, so the numbering is computed once.
    """
    spark = customer_orders.sparkSession
    lines_path = f"{out_dir}/order_lines"
    write_table(number_order_lines(clean_order_lines(customer_orders)), lines_path)
    lines = read_stored(spark, lines_path)
    write_table(line_exclusions(lines), f"{out_dir}/line_exclusions")
    write_table(line_extras(lines), f"{out_dir}/line_extras")
    return lines


def stage_deliveries(runner_orders: DataFrame, out_dir: str) -> DataFrame:
    """Write `deliveries` and `delivery_quarantine` under `out_dir`; return the deliveries."""
    spark = runner_orders.sparkSession
    rows_path = f"{out_dir}/delivery_rows"
    # Type every row once and store it; both outputs are split from the stored copy.
    write_table(typed_delivery_rows(runner_orders), rows_path)
    rows = read_stored(spark, rows_path)
    write_table(rows.where(F.col("quarantine_reason").isNull()).select(*DELIVERY_COLUMNS),
                f"{out_dir}/deliveries")
    write_table(quarantined_deliveries_from_typed(rows), f"{out_dir}/delivery_quarantine")
    return read_stored(spark, f"{out_dir}/deliveries")


def quarantined_deliveries_from_typed(rows: DataFrame) -> DataFrame:
    """The quarantine view of `typed_delivery_rows` output."""
    return rows.where(F.col("quarantine_reason").isNotNull()).select(
        "order_id", "runner_id",
        F.col("_pickup_text").alias("pickup_time"),
        F.col("_distance_text").alias("distance"),
        F.col("_duration_text").alias("duration"),
        "quarantine_reason",
    )


def stage_recipes(pizza_recipes: DataFrame, out_dir: str) -> DataFrame:
    spark = pizza_recipes.sparkSession
    path = f"{out_dir}/recipe_components"
    write_table(recipe_components(pizza_recipes), path)
    return read_stored(spark, path)


def run_stage_order_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return stage_order_lines(Tables(spark, tables_dir).customer_orders, out_dir or staging_root(spark, tables_dir))


def run_stage_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return stage_deliveries(Tables(spark, tables_dir).runner_orders, out_dir or staging_root(spark, tables_dir))


def run_stage_recipes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return stage_recipes(Tables(spark, tables_dir).pizza_recipes, out_dir or staging_root(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

CLEAN_LINES_CTE = """
(SELECT order_id, customer_id, pizza_id,
        CASE WHEN exclusions IS NULL OR lower(exclusions) LIKE '%null%' THEN '' ELSE exclusions END AS exclusions,
        CASE WHEN extras IS NULL OR lower(extras) LIKE '%null%' THEN '' ELSE extras END AS extras,
        order_time
 FROM customer_orders)
"""

TYPED_DELIVERY_ROWS_CTE = """
(SELECT order_id, runner_id,
        CASE WHEN pickup_time IS NULL OR lower(pickup_time) LIKE '%null%' THEN NULL
             ELSE try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        CASE WHEN distance IS NULL OR lower(distance) LIKE '%null%' THEN NULL
             ELSE TRY_CAST(round(TRY_CAST(trim(distance, '%kmKM ') AS DECIMAL(38,10)), 2) AS DECIMAL(9,2))
        END AS distance_km,
        CASE WHEN duration IS NULL OR lower(duration) LIKE '%null%' THEN NULL
             ELSE TRY_CAST(trim(left(duration, 2)) AS INTEGER) END AS duration_minutes,
        CASE WHEN cancellation IS NULL OR lower(cancellation) LIKE '%null%' OR cancellation = '' THEN ''
             ELSE cancellation END AS cancellation,
        (pickup_time IS NOT NULL AND lower(pickup_time) NOT LIKE '%null%'
           AND (NOT regexp_matches(pickup_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                OR try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') IS NULL))
        OR (distance IS NOT NULL AND lower(distance) NOT LIKE '%null%'
            AND TRY_CAST(round(TRY_CAST(trim(distance, '%kmKM ') AS DECIMAL(38,10)), 2) AS DECIMAL(9,2)) IS NULL)
        OR (duration IS NOT NULL AND lower(duration) NOT LIKE '%null%'
            AND TRY_CAST(trim(left(duration, 2)) AS INTEGER) IS NULL) AS quarantined
 FROM runner_orders)
"""

DELIVERIES_CTE = f"""
(SELECT order_id, runner_id, pickup_time, distance_km, duration_minutes, cancellation
 FROM {TYPED_DELIVERY_ROWS_CTE} WHERE NOT quarantined)
"""

STAGE_ORDER_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY order_id, order_time, customer_id, pizza_id, exclusions, extras)
            AS BIGINT) AS record_id, *
FROM {CLEAN_LINES_CTE}
"""

STAGE_DELIVERIES_SQL = f"SELECT * FROM {DELIVERIES_CTE}"

STAGE_RECIPES_SQL = """
SELECT pizza_id, trim(t.token) AS topping_id
FROM pizza_recipes, unnest(string_split(toppings, ',')) AS t(token)
"""
