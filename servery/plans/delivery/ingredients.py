"""Ingredients: standard recipes, popular extras and exclusions, line labels and usage.

Recipes and toppings are fixed catalogues of a few rows. Per-line work is
done on arrays inside the row: each line carries its pizza's recipe (a
broadcast hash join on pizza id) and its own token lists, and topping names
come from a one-row id-to-name map that is broadcast to every task. Lines
are therefore labelled without any shuffle, and usage totals are grouped
aggregates combined partially before the only shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servery.functions.text import split_tokens
from servery.functions.timecalc import month_start
from servery.operators.modifiers import apply_modifiers, recipe_ingredients, remaining_ingredients
from servery.operators.ranking import single_best
from servery.plans.delivery.cleaning import (
    CLEAN_LINES_CTE,
    DELIVERIES_CTE,
    LINE_COLUMNS,
    clean_order_lines,
    recipe_components,
    typed_deliveries,
)
from servery.plans.delivery.common import delivered_lines
from servery.sources.tables import Tables


def topping_name_map(toppings: DataFrame) -> DataFrame:
    """One row, one column `topping_names`: topping id (as decimal text) to name.

    A global aggregate always yields exactly one row, so broadcasting it is
    safe; its width is the size of the topping catalogue.
    """
    return toppings.agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("topping_id").cast("string"), F.col("topping_name")))
        ).alias("topping_names")
    )


def _names_of(tokens, names_map):
    """Sorted names of the tokens that name a topping; repeats kept."""
    matched = F.filter(tokens, lambda t: F.map_contains_key(names_map, t))
    return F.array_sort(F.transform(matched, lambda t: F.element_at(names_map, t)))


def standard_ingredients(names: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    tokens = recipe_components(recipes)
    named = tokens.join(
        toppings.select(F.col("topping_id").cast("string").alias("topping_id"), "topping_name"), "topping_id"
    ).join(names, "pizza_id")
    return named.groupBy("pizza_name").agg(
        F.array_join(F.array_sort(F.collect_list("topping_name")), ", ").alias("standard_ingredients")
    )


def _top_token(lines: DataFrame, toppings: DataFrame, list_col: str, count_col: str) -> DataFrame:
    tokens = lines.select(F.explode(split_tokens(F.col(list_col))).alias("token"))
    counts = tokens.join(
        toppings.select(F.col("topping_id").cast("string").alias("token"), "topping_name"), "token"
    ).groupBy("topping_name").agg(F.count(F.lit(1)).alias(count_col))
    return single_best(counts, [F.desc(count_col), F.asc("topping_name")])


def top_extra(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    return _top_token(lines, toppings, "extras", "times_added")


def top_exclusion(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    return _top_token(lines, toppings, "exclusions", "times_removed")


def order_item_labels(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """`Name`, `Name - Exclude a, b`, `Name - Extra c` or both parts, for every line."""
    with_maps = lines.join(names, "pizza_id", "left").crossJoin(F.broadcast(topping_name_map(toppings))).withColumns({
        "_excl": split_tokens(F.col("exclusions")), "_extra": split_tokens(F.col("extras")),
    })
    nm = F.col("topping_names")
    excluded = F.array_join(_names_of(F.col("_excl"), nm), ", ")
    added = F.array_join(_names_of(F.col("_extra"), nm), ", ")
    has_excl = F.trim(F.col("exclusions")) != ""
    has_extra = F.trim(F.col("extras")) != ""
    label = (
        F.when(~has_excl & ~has_extra, F.col("pizza_name"))
        .when(has_excl & ~has_extra, F.concat(F.col("pizza_name"), F.lit(" - Exclude "), excluded))
        .when(~has_excl & has_extra, F.concat(F.col("pizza_name"), F.lit(" - Extra "), added))
        .otherwise(F.concat(F.col("pizza_name"), F.lit(" - Exclude "), excluded, F.lit(" - Extra "), added))
    )
    return with_maps.select(*LINE_COLUMNS, label.alias("order_item"))


def ingredient_lists(lines: DataFrame, names: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """`Name: a, 2xb, c`: recipe ingredients left after exclusions, extras doubled."""
    recipe = recipe_ingredients(recipes, toppings)
    # Split before the joins: they keep the optimizer from moving the splits
    # into the functions applied to every single ingredient.
    split = lines.withColumns({"_excl": split_tokens(F.col("exclusions")), "_extra": split_tokens(F.col("extras"))})
    joined = split.join(recipe, "pizza_id").join(names, "pizza_id")
    entries = remaining_ingredients(F.col("ingredients"), F.col("_excl"), F.col("_extra"))
    anything_left = F.size(F.array_except("ingredient_ids", "_excl")) > 0
    return joined.where(anything_left).select(
        *LINE_COLUMNS, F.concat(F.col("pizza_name"), F.lit(": "), F.array_join(entries, ", ")).alias("ingredient_list")
    )


def _usage(lines: DataFrame, recipes: DataFrame, toppings: DataFrame, keys=()) -> DataFrame:
    """Ingredient quantities summed per `keys` and topping name.

    Lines are first counted per distinct (keys, pizza, exclusions, extras);
    map-side aggregation collapses them to the few modifier combinations
    that occur, so the recipe logic runs once per combination, not per pizza.
    """
    combos = lines.groupBy(*keys, "pizza_id", "exclusions", "extras").agg(F.count(F.lit(1)).alias("_n"))
    used = apply_modifiers(combos, recipes, toppings).select(*keys, "_n", F.explode("ingredients").alias("i"))
    return used.groupBy(*keys, F.col("i.topping_name").alias("topping_name")).agg(
        F.sum(F.col("i.quantity") * F.col("_n")).cast("bigint").alias("times_used")
    )


def ingredient_usage(lines: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    return _usage(lines, recipes, toppings)


def topping_demand_by_month(lines: DataFrame, deliveries: DataFrame, recipes: DataFrame,
                            toppings: DataFrame) -> DataFrame:
    delivered = delivered_lines(lines, deliveries, columns=()).withColumn(
        "month", month_start(F.col("order_time"))
    )
    return _usage(delivered, recipes, toppings, keys=("month",))


def ingredient_waste(lines: DataFrame, deliveries: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per ingredient, the quantity on delivered pizzas, and on those ordered but never delivered.

    Orders without any delivery record count as undelivered. The two
    quantities add up to `ingredient_usage`; the share is null when both are 0.
    """
    picked = deliveries.where(F.col("pickup_time").isNotNull()).select("order_id", F.lit(True).alias("_picked"))
    marked = lines.join(picked.distinct(), "order_id", "left").withColumn("_delivered", F.col("_picked").isNotNull())
    used = _usage(marked, recipes, toppings, keys=("_delivered",))
    delivered = F.sum(F.when(F.col("_delivered"), F.col("times_used")).otherwise(0)).cast("bigint")
    undelivered = F.sum(F.when(F.col("_delivered"), 0).otherwise(F.col("times_used"))).cast("bigint")
    total = F.col("used_delivered") + F.col("used_undelivered")
    return used.groupBy("topping_name").agg(
        delivered.alias("used_delivered"), undelivered.alias("used_undelivered")
    ).withColumn("undelivered_share", F.when(total > 0, F.col("used_undelivered") / total))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def run_standard_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return standard_ingredients(t.pizza_names, t.pizza_recipes, t.pizza_toppings)


def run_top_extra(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_extra(clean_order_lines(t.customer_orders), t.pizza_toppings)


def run_top_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_exclusion(clean_order_lines(t.customer_orders), t.pizza_toppings)


def run_order_item_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return order_item_labels(clean_order_lines(t.customer_orders), t.pizza_names, t.pizza_toppings)


def run_ingredient_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingredient_lists(clean_order_lines(t.customer_orders), t.pizza_names, t.pizza_recipes,
                            t.pizza_toppings)


def run_ingredient_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingredient_usage(clean_order_lines(t.customer_orders), t.pizza_recipes, t.pizza_toppings)


def run_topping_demand_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return topping_demand_by_month(clean_order_lines(t.customer_orders), typed_deliveries(t.runner_orders),
                                   t.pizza_recipes, t.pizza_toppings)


def run_ingredient_waste(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingredient_waste(clean_order_lines(t.customer_orders), typed_deliveries(t.runner_orders),
                            t.pizza_recipes, t.pizza_toppings)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). Lines get a row number so identical lines stay apart.

_LINES_N = f"(SELECT row_number() OVER () AS rid, * FROM {CLEAN_LINES_CTE})"
_RECIPE = """(SELECT DISTINCT r.pizza_id, t.topping_id, t.topping_name
   FROM (SELECT pizza_id, trim(unnest(string_split(toppings, ','))) AS tid FROM pizza_recipes) r
   JOIN pizza_toppings t ON r.tid = CAST(t.topping_id AS VARCHAR))"""
_FLAGS = """list_contains(list_transform(string_split(l.extras, ','), lambda x: trim(x)), CAST(r.topping_id AS VARCHAR))
            AS is_extra,
          list_contains(list_transform(string_split(l.exclusions, ','), lambda x: trim(x)),
                        CAST(r.topping_id AS VARCHAR)) AS is_excluded"""

STANDARD_INGREDIENTS_SQL = """
WITH tok AS (SELECT pizza_id, trim(unnest(string_split(toppings, ','))) AS tid FROM pizza_recipes)
SELECT n.pizza_name, string_agg(t.topping_name, ', ' ORDER BY t.topping_name) AS standard_ingredients
FROM tok JOIN pizza_toppings t ON tok.tid = CAST(t.topping_id AS VARCHAR)
JOIN pizza_names n ON tok.pizza_id = n.pizza_id
GROUP BY n.pizza_name
"""

TOP_EXTRA_SQL = f"""
WITH tok AS (SELECT trim(unnest(string_split(extras, ','))) AS tid FROM {CLEAN_LINES_CTE})
SELECT t.topping_name, count(*) AS times_added
FROM tok JOIN pizza_toppings t ON tok.tid = CAST(t.topping_id AS VARCHAR)
GROUP BY t.topping_name ORDER BY times_added DESC, t.topping_name LIMIT 1
"""

TOP_EXCLUSION_SQL = f"""
WITH tok AS (SELECT trim(unnest(string_split(exclusions, ','))) AS tid FROM {CLEAN_LINES_CTE})
SELECT t.topping_name, count(*) AS times_removed
FROM tok JOIN pizza_toppings t ON tok.tid = CAST(t.topping_id AS VARCHAR)
GROUP BY t.topping_name ORDER BY times_removed DESC, t.topping_name LIMIT 1
"""

ORDER_ITEM_LABELS_SQL = f"""
WITH l AS {_LINES_N},
ex AS (SELECT rid, string_agg(t.topping_name, ', ' ORDER BY t.topping_name) AS names
       FROM (SELECT rid, trim(unnest(string_split(exclusions, ','))) AS tid FROM l) u
       JOIN pizza_toppings t ON u.tid = CAST(t.topping_id AS VARCHAR) GROUP BY rid),
ad AS (SELECT rid, string_agg(t.topping_name, ', ' ORDER BY t.topping_name) AS names
       FROM (SELECT rid, trim(unnest(string_split(extras, ','))) AS tid FROM l) u
       JOIN pizza_toppings t ON u.tid = CAST(t.topping_id AS VARCHAR) GROUP BY rid)
SELECT l.order_id, l.customer_id, l.pizza_id, l.exclusions, l.extras, l.order_time,
       CASE WHEN trim(l.exclusions) = '' AND trim(l.extras) = '' THEN n.pizza_name
            WHEN trim(l.extras) = '' THEN n.pizza_name || ' - Exclude ' || coalesce(ex.names, '')
            WHEN trim(l.exclusions) = '' THEN n.pizza_name || ' - Extra ' || coalesce(ad.names, '')
            ELSE n.pizza_name || ' - Exclude ' || coalesce(ex.names, '') || ' - Extra ' || coalesce(ad.names, '')
       END AS order_item
FROM l LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id
LEFT JOIN ex ON l.rid = ex.rid LEFT JOIN ad ON l.rid = ad.rid
"""

INGREDIENT_LISTS_SQL = f"""
WITH l AS {_LINES_N},
f AS (SELECT l.rid, r.topping_name, {_FLAGS} FROM l JOIN {_RECIPE} r ON l.pizza_id = r.pizza_id),
k AS (SELECT rid, string_agg(CASE WHEN is_extra THEN '2x' || topping_name ELSE topping_name END, ', '
                              ORDER BY topping_name) AS entries
      FROM f WHERE NOT is_excluded GROUP BY rid)
SELECT l.order_id, l.customer_id, l.pizza_id, l.exclusions, l.extras, l.order_time,
       n.pizza_name || ': ' || k.entries AS ingredient_list
FROM l JOIN k ON l.rid = k.rid JOIN pizza_names n ON l.pizza_id = n.pizza_id
"""

INGREDIENT_USAGE_SQL = f"""
WITH l AS {_LINES_N},
f AS (SELECT r.topping_name, {_FLAGS} FROM l JOIN {_RECIPE} r ON l.pizza_id = r.pizza_id)
SELECT topping_name, CAST(sum(CASE WHEN is_extra THEN 2 WHEN is_excluded THEN 0 ELSE 1 END) AS BIGINT) AS times_used
FROM f GROUP BY topping_name
"""

TOPPING_DEMAND_BY_MONTH_SQL = f"""
WITH l AS (SELECT c.* FROM {CLEAN_LINES_CTE} c JOIN {DELIVERIES_CTE} d ON c.order_id = d.order_id
           WHERE d.pickup_time IS NOT NULL),
f AS (SELECT CAST(date_trunc('month', l.order_time) AS DATE) AS month, r.topping_name, {_FLAGS}
      FROM l JOIN {_RECIPE} r ON l.pizza_id = r.pizza_id)
SELECT month, topping_name,
       CAST(sum(CASE WHEN is_extra THEN 2 WHEN is_excluded THEN 0 ELSE 1 END) AS BIGINT) AS times_used
FROM f GROUP BY month, topping_name
"""

INGREDIENT_WASTE_SQL = f"""
WITH l AS (SELECT c.*, EXISTS (SELECT 1 FROM {DELIVERIES_CTE} d
                               WHERE d.order_id = c.order_id AND d.pickup_time IS NOT NULL) AS delivered
           FROM {CLEAN_LINES_CTE} c),
f AS (SELECT l.delivered, r.topping_name, {_FLAGS} FROM l JOIN {_RECIPE} r ON l.pizza_id = r.pizza_id),
q AS (SELECT topping_name, delivered, CASE WHEN is_extra THEN 2 WHEN is_excluded THEN 0 ELSE 1 END AS n FROM f)
SELECT topping_name, CAST(sum(CASE WHEN delivered THEN n ELSE 0 END) AS BIGINT) AS used_delivered,
       CAST(sum(CASE WHEN delivered THEN 0 ELSE n END) AS BIGINT) AS used_undelivered,
       sum(CASE WHEN delivered THEN 0 ELSE n END) / nullif(sum(n), 0) AS undelivered_share
FROM q GROUP BY topping_name
"""
