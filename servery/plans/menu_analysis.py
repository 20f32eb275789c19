"""What the restaurant's sales say about its menu: demand at each price, and what is bought together.

Sales are counted per day and product, or reduced to one basket per visit,
before anything else happens. Both are small however many sales there are,
since the menu is a fixed table, so the busiest loyalty card weighs nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servery.sources.tables import Tables


def daily_units(sales: DataFrame, menu: DataFrame, menu_prices: DataFrame) -> DataFrame:
    """(product_id, product_name, order_date, units, day_price) of menu products, at the price of the day.

    Where several prices cover a day, the one that began last holds, then the
    highest; where none does, the price on the menu.
    """
    sold = sales.groupBy("product_id", "order_date").agg(F.count("*").alias("units")).join(F.broadcast(menu), "product_id")
    prices = menu_prices.select(F.col("product_id").alias("priced"), F.col("price").alias("offer"), "valid_from", "valid_to")
    covers = ((F.col("product_id") == F.col("priced")) & (F.col("order_date") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("order_date") <= F.col("valid_to"))))
    return (sold.join(F.broadcast(prices), covers, "left")
            .groupBy("product_id", "product_name", "order_date", "units", "price")
            .agg(F.max(F.struct("valid_from", "offer")).alias("best"))
            .select("product_id", "product_name", "order_date", "units", F.coalesce("best.offer", "price").alias("day_price")))


def menu_price_elasticity(sales: DataFrame, menu: DataFrame, menu_prices: DataFrame) -> DataFrame:
    """Per product and month with a sale, units, spend, mean price, and how units moved against the price.

    elasticity is the change in units over the mean of both months, divided by
    the same for the mean price; NULL unless the product sold in the month
    before at another mean price.
    """
    monthly = (daily_units(sales, menu, menu_prices)
               .groupBy("product_id", "product_name", F.trunc("order_date", "month").alias("month"))
               .agg(F.sum("units").alias("units"), F.sum(F.col("units") * F.col("day_price")).cast("bigint").alias("spend"))
               .withColumn("average_price", F.col("spend") / F.col("units")))
    w = Window.partitionBy("product_id").orderBy("month")
    follows = F.lag("month").over(w) == F.add_months("month", -1)
    units, price = (F.when(follows, F.lag(c).over(w)) for c in ("units", "average_price"))
    both = monthly.withColumns({"_units": units, "_price": price})
    moved = (F.col("units") - F.col("_units")) / ((F.col("units") + F.col("_units")) / 2)
    against = ((F.col("average_price") + F.col("_price")) / 2) / (F.col("average_price") - F.col("_price"))
    return both.select("product_id", "month", "product_name", "units", "spend", "average_price",
                       F.when(F.col("average_price") != F.col("_price"), moved * against).alias("elasticity"))


def baskets(sales: DataFrame, menu: DataFrame, *keys: str) -> DataFrame:
    """(basket, times): each different set of menu products bought under one value of `keys`, and how often it occurs."""
    listed = sales.join(F.broadcast(menu.select("product_id")), "product_id").select(*keys, "product_id").distinct()
    return (listed.groupBy(*keys).agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
            .groupBy("basket").agg(F.count("*").alias("times")))


def pair_counts(found: DataFrame) -> DataFrame:
    """(product_a, product_b, times) over `baskets`; a product with itself counts the baskets that hold it."""
    return (found.select("basket", "times", F.explode("basket").alias("product_a"))
            .select("product_a", F.explode("basket").alias("product_b"), "times").where("product_a <= product_b")
            .groupBy("product_a", "product_b").agg(F.sum("times").alias("times")))


def items_bought_together(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of products bought on one visit: on how many, their share of each product's visits, and the lift over chance.

    A visit is a customer on a day. Visits become sets of products, equal sets
    are counted, and only these are taken apart into pairs.
    """
    found = baskets(sales, menu, "customer_id", "order_date")
    counts = pair_counts(found)
    alone = counts.where("product_a = product_b")
    named = lambda side: alone.join(menu, alone["product_a"] == menu["product_id"]).select(
        F.col("product_a").alias(f"product_{side}"), F.col("product_name").alias(f"name_{side}"), F.col("times").alias(f"with_{side}"))
    pairs = (counts.where("product_a < product_b").join(F.broadcast(named("a")), "product_a").join(F.broadcast(named("b")), "product_b")
             .join(F.broadcast(found.agg(F.sum("times").alias("all_visits")))))
    visits = F.col("times")
    return pairs.select("product_a", "product_b", "name_a", "name_b", visits.alias("visits"),
                        (visits / F.col("with_a")).alias("share_a"), (visits / F.col("with_b")).alias("share_b"),
                        (visits.cast("double") * F.col("all_visits") / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"))


def taste_weights(sales: DataFrame, menu: DataFrame, ridge: float = 100.0) -> DataFrame:
    """(liked, product_id, weight): how much having bought one product says about another; liked is null for the base.

    Each product is predicted from all others by ridge regression over
    customers. That needs only how many customers bought each pair, a table of
    the menu's size squared, which is all that leaves the cluster.
    """
    found = baskets(sales, menu, "customer_id").cache()
    customers = found.agg(F.sum("times")).first()[0] or 0
    counts = pair_counts(found).collect()
    found.unpersist()
    ids = sorted({r.product_a for r in counts})
    place = {product: k for k, product in enumerate(ids)}
    together = np.zeros((len(ids), len(ids)))
    for r in counts:
        a, b = place[r.product_a], place[r.product_b]
        together[a, b] = together[b, a] = r.times
    rows = []
    if ids:
        share = np.diag(together) / customers
        inverse = np.linalg.inv(together - customers * np.outer(share, share) + ridge * np.eye(len(ids)))
        weights = -inverse / np.diag(inverse)
        np.fill_diagonal(weights, 0.0)
        rows = [(ids[a], ids[b], float(weights[a, b])) for a in range(len(ids)) for b in range(len(ids)) if a != b]
        rows += [(None, ids[b], float(share[b] - share @ weights[:, b])) for b in range(len(ids))]
    return sales.sparkSession.createDataFrame(rows, "liked long, product_id long, weight double")


def menu_recommendations(sales: DataFrame, menu: DataFrame, ridge: float = 100.0) -> DataFrame:
    """(customer_id, product_id, product_name, score, place): all menu products a customer has not bought, the likeliest first.

    Products that nobody bought yet have no row.
    """
    weights = taste_weights(sales, menu, ridge)
    base = weights.where("liked is null").select("product_id", F.col("weight").alias("base"))
    table = weights.where("liked is not null").groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("liked", "weight"))).alias("weights"))
    scored = F.broadcast(base.join(table, "product_id", "left").join(menu.select("product_id", "product_name"), "product_id"))
    bought = (sales.join(F.broadcast(menu.select("product_id")), "product_id").select("customer_id", "product_id").distinct()
              .groupBy("customer_id").agg(F.collect_set("product_id").alias("bought")))
    score = F.aggregate("bought", F.col("base"), lambda total, one: total + F.coalesce(F.try_element_at("weights", one), F.lit(0.0)))
    open_to = bought.join(scored, ~F.array_contains("bought", F.col("product_id"))).select("customer_id", "product_id", "product_name", score.alias("score"))
    w = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return open_to.withColumn("place", F.row_number().over(w))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def run_menu_price_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return menu_price_elasticity(t.diner_sales, t.menu, t.menu_prices)


def run_items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return items_bought_together(t.diner_sales, t.menu)


def run_menu_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return menu_recommendations(t.diner_sales, t.menu)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

MENU_PRICE_ELASTICITY_SQL = """
WITH s AS (SELECT m.product_id, m.product_name, CAST(date_trunc('month', s.order_date) AS DATE) AS month,
                  coalesce((SELECT p.price FROM menu_prices p
                            WHERE p.product_id = s.product_id AND p.valid_from <= s.order_date
                              AND (p.valid_to IS NULL OR p.valid_to >= s.order_date)
                            ORDER BY p.valid_from DESC, p.price DESC LIMIT 1), m.price) AS price
           FROM diner_sales s JOIN menu m ON s.product_id = m.product_id),
g AS (SELECT product_id, month, product_name, count(*) AS units, CAST(sum(price) AS BIGINT) AS spend,
             sum(price) / count(*) AS average_price FROM s GROUP BY 1, 2, 3)
SELECT g.*, CASE WHEN b.average_price <> g.average_price THEN
         (g.units - b.units) / ((g.units + b.units) / 2) * ((g.average_price + b.average_price) / 2)
         / (g.average_price - b.average_price) END AS elasticity
FROM g LEFT JOIN g b ON b.product_id = g.product_id AND b.month = g.month - INTERVAL 1 MONTH
"""

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH v AS (SELECT DISTINCT s.customer_id, s.order_date, s.product_id, m.product_name
           FROM diner_sales s JOIN menu m ON s.product_id = m.product_id),
n AS (SELECT product_id, count(*) AS visits FROM v GROUP BY 1),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, a.product_name AS name_a, b.product_name AS name_b,
             count(*) AS visits
      FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_id < b.product_id
      GROUP BY 1, 2, 3, 4)
SELECT p.*, p.visits / a.visits AS share_a, p.visits / b.visits AS share_b,
       p.visits * (SELECT count(*) FROM (SELECT DISTINCT customer_id, order_date FROM v)) / (a.visits * b.visits) AS lift
FROM p JOIN n a ON a.product_id = p.product_a JOIN n b ON b.product_id = p.product_b
"""
