"""Jobs on small tables whose results were worked out by hand."""

import datetime as dt
from decimal import Decimal

from servery.operators.cleaning import with_row_id
from servery.plans import loyalty
from servery.plans.delivery.cleaning import typed_deliveries
from servery.sources.tables import SCHEMAS


def at(text):
    return dt.datetime.fromisoformat(f"2021-01-01 {text}")


def orders(spark, rows):
    return spark.createDataFrame([(o, 1, p, None, None, at(t)) for o, p, t in rows], SCHEMAS["customer_orders"])


def deliveries(spark, rows):
    return typed_deliveries(spark.createDataFrame(rows, SCHEMAS["runner_orders"]))


def test_member_purchases_around_the_joining_day(spark):
    day = lambda d: dt.date(2021, 1, d)
    sales = spark.createDataFrame([("a", day(1), 1), ("a", day(3), 2), ("a", day(5), 1), ("a", day(7), 2), ("b", day(1), 1)],
                                  SCHEMAS["diner_sales"])
    menu = spark.createDataFrame([(1, "ramen", 12), (2, "curry", 15)], SCHEMAS["menu"])
    members = spark.createDataFrame([("a", day(5))], SCHEMAS["members"])
    assert [r.first_item_purchased for r in loyalty.first_member_purchase(sales, menu, members).collect()] == ["ramen"]
    assert [r.last_item_purchased for r in loyalty.last_premember_purchase(sales, menu, members).collect()] == ["curry"]
    ranks = {(r.customer_id, r.order_date.day): r.ranking for r in loyalty.member_purchase_rows(sales, menu, members).collect()}
    assert ranks == {("a", 1): None, ("a", 3): None, ("a", 5): 1, ("a", 7): 2, ("b", 1): None}


def test_row_numbers_have_no_gaps_when_spark_repeats_the_shuffle(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(0, 300_000, 1, 12).selectExpr("hash(id) % 1000 AS k", "id")
        ids = with_row_id(rows, ["k", "id"]).selectExpr("min(record_id)", "max(record_id)", "count(DISTINCT record_id)")
        assert tuple(ids.collect()[0]) == (1, 300_000, 300_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
